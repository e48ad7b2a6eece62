"""Erasure: ticket parsing, triage, form matching, table rewrites and status."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from larder.plans import erasure
from larder.sources import catalog

TICKET_SCHEMA = "id bigint, requester_id bigint, status string, tags array<string>, description string"


def _tickets(spark, descriptions, status="hold", tags=("delete_request",)):
    # Made-up ticket descriptions for the test.
    rows = [(i + 1, 100 + i, status, list(tags), d) for i, d in enumerate(descriptions)]
    return spark.createDataFrame(rows, TICKET_SCHEMA)


def test_parse_rules(spark):
    descs = [
        "UserID: 007\nEmail: A@x.org\nCommitment: false",
        "UserID: 7\nEmail: a@x\n",  # trailing newline voids
        "UserID: 7\nNote: a: b",  # three parts voids
        None,
        "UserID: 5\nUserID: 6\nEmail: e\nCommitment: no",
        "UserID: abc\nEmail: e\nCommitment: 0",
        "UserID: 99999999999999999999\nEmail: e",
        "UserID:  12 \r\nEmail: e\r\nCommitment: TRUE",
        "",
    ]
    rows = {r.id: r for r in erasure.parse_tickets(_tickets(spark, descs)).collect()}
    assert (rows[1].parsed, rows[1].user_id, rows[1].user_id_text, rows[1].email, rows[1].commitment) == (
        True, 7, "007", "A@x.org", False)
    assert not rows[2].parsed and not rows[3].parsed and not rows[4].parsed and not rows[9].parsed
    assert rows[2].user_id is None and rows[2].commitment is False
    assert (rows[5].user_id, rows[5].commitment, rows[5].commitment_text) == (6, True, "no")
    assert (rows[6].user_id, rows[6].user_id_text, rows[6].commitment) == (None, "abc", False)
    assert rows[7].user_id is None
    assert (rows[8].user_id, rows[8].email, rows[8].commitment) == (12, "e\r", True)


def test_triage_first_match_wins(spark):
    descs = [
        "UserID: 1\nEmail: a@x\nCommitment: false",  # valid
        "UserID: 2\nEmail: b@x\nCommitment: true",  # exception beats commitment
        "UserID: 3\nEmail: c@x\nCommitment: no",  # commitment
        "UserID: 4\nCommitment: false",  # no email
        "UserID: 5\nEmail: e@x\n",  # bad
    ]
    tickets = _tickets(spark, descs).unionByName(
        _tickets(spark, ["UserID: 9\nEmail: z"], status="open").withColumn("id", F.lit(50).cast("bigint"))
    )
    exceptions = spark.createDataFrame([(2,), (2,), (None,)], "user_id bigint")
    got = {r.ticket_id: r.label for r in erasure.triage_requests(tickets, exceptions).collect()}
    assert got == {1: "valid", 2: "exception", 3: "commitment", 4: "bad_request", 5: "bad_request"}


def _requests(spark):
    return spark.createDataFrame(
        [(1, 100, 7, "Me@X.org"), (2, 101, 8, "nobody@x")],
        "ticket_id bigint, requester_id bigint, user_id bigint, email string",
    )


def _forms(spark):
    return spark.createDataFrame(
        [
            ("f1", "r1", "7", None),
            ("f2", "r2", "7", "other@x"),
            ("f1", "r3", None, "me@x.ORG"),
            ("f1", "r3", None, "me@x.ORG"),  # exact repeat
            ("f3", "r4", "9", "me@x.org"),  # filed under another user's id
            ("f1", "r5", " 7", None),  # padded id does not match
        ],
        "form_id string, response_id string, userid string, email string",
    )


def test_requests_merge_forms(spark):
    matches = erasure.identity_form_matches(_requests(spark), _forms(spark))
    assert sorted(r.response_id for r in matches.collect()) == ["r1", "r2", "r3", "r4"]
    got = {r.ticket_id: r.forms for r in erasure.erasure_requests(_requests(spark), matches).collect()}
    assert got[1] == {"f1": ["r1", "r3"], "f2": ["r2"]}
    assert got[2] == {}


def test_erase_removes_only_requesters(spark, workdir):
    db = catalog.scratch_database(spark, workdir + "/db")
    orders = spark.createDataFrame([(1, 7), (2, 7), (3, 8), (3, 8), (4, 5), (5, None)], "order_id bigint, customer_id bigint")
    catalog.replace_table(orders, f"{db}.orders")
    catalog.replace_table(_forms(spark), f"{db}.forms")
    matches = erasure.identity_form_matches(_requests(spark), _forms(spark))
    requests = catalog.snapshot_table(erasure.erasure_requests(_requests(spark), matches), f"{db}.requests")
    targets = [
        erasure.ErasureTarget("orders", f"{db}.orders"),
        erasure.ErasureTarget("forms", f"{db}.forms", ("form_id", "response_id")),
    ]
    report = {r.table_name: (r.rows_removed, r.rows_remaining) for r in erasure.erase_subjects(spark, targets, requests).collect()}
    assert report == {"orders": (4, 2), "forms": (4, 2)}
    assert sorted((r.order_id, r.customer_id) for r in spark.table(f"{db}.orders").collect()) == [(4, 5), (5, None)]
    audit = erasure.erasure_audit(spark, targets, requests).collect()
    assert len(audit) == 4 and all(r.rows_left == 0 for r in audit)
    assert sorted(t.name for t in spark.catalog.listTables(db)) == ["forms", "orders", "requests"]


def test_status_first_unmet_step(spark):
    reqs = spark.createDataFrame([(1,), (2,), (3,), (4,)], "ticket_id bigint")
    ok = [(t, s, 200) for t in (1, 2, 3) for s in erasure.STEPS]
    outcomes = [o for o in ok if not (o[0] == 1 and o[1] == "core_delete")] + [(1, "core_delete", 404)]
    outcomes = [o for o in outcomes if not (o[0] == 2 and o[1] == "soft_delete")] + [(2, "soft_delete", 404)]
    outcomes = [o for o in outcomes if not (o[0] == 3 and o[1] == "ticket_close")]
    df = spark.createDataFrame(outcomes, "ticket_id bigint, step string, status_code int")
    got = {r.ticket_id: (r.complete, r.first_failed_step) for r in erasure.erasure_status(reqs, df).collect()}
    assert got == {1: (True, None), 2: (False, "soft_delete"), 3: (False, "ticket_close"), 4: (False, "feedback_delete")}


def test_dispatch_stops_after_failure(spark):
    reqs = erasure.erasure_requests(_requests(spark), erasure.identity_form_matches(_requests(spark), _forms(spark)))

    class Stores:
        # Made-up outside stores for the test: ticket 2's messaging store is down.
        def __call__(self, step, request):
            if request["ticket_id"] == 2 and step == "messaging_delete":
                raise ConnectionError("down")
            return 404 if step == "core_delete" else 200

    out = erasure.dispatch_actions(reqs, Stores, requests_per_task=2).collect()
    steps = {t: [r.step for r in out if r.ticket_id == t] for t in (1, 2)}
    assert steps[1] == list(erasure.STEPS)
    assert steps[2] == list(erasure.SIDE_STEPS)
    assert [r.error for r in out if r.ticket_id == 2 and r.step == "messaging_delete"][0].startswith("ConnectionError")


def test_response_keys_by_join_equal_keys_from_maps(spark):
    matches = erasure.identity_form_matches(_requests(spark), _forms(spark))
    reqs = erasure.erasure_requests(_requests(spark), matches)
    by_map = sorted(tuple(r) for r in erasure.request_form_keys(reqs).collect())
    by_join = sorted(tuple(r) for r in erasure.request_response_keys(reqs, matches).collect())
    assert by_map == by_join == [(1, "f1", "r1"), (1, "f1", "r3"), (1, "f2", "r2")]


def test_dispatch_passes_idempotency_keys(spark):
    reqs = erasure.erasure_requests(_requests(spark), erasure.identity_form_matches(_requests(spark), _forms(spark)))

    class Recorder:
        # A made-up store for the test: fails unless the key names the ticket and step.
        def __call__(self, step, request):
            return 200 if request["idempotency_key"] == f"{request['ticket_id']}:{step}" else 500

    out = erasure.dispatch_actions(reqs, Recorder, requests_per_task=1).collect()
    assert out and all(r.status_code == 200 for r in out)


def test_stopped_run_goes_on_with_every_form_id(spark, workdir):
    db = catalog.scratch_database(spark, workdir + "/stopped")
    catalog.replace_table(_forms(spark), f"{db}.forms")
    tickets = _tickets(spark, ["UserID: 7\nEmail: me@x.org\nCommitment: false"])
    nobody = spark.createDataFrame([], "user_id bigint")
    targets = [erasure.ErasureTarget("forms", f"{db}.forms", ("form_id", "response_id"))]

    def unreachable():
        raise ConnectionError("made up for the test")

    class FormStore:
        # A made-up store for the test: answers only requests that name the forms.
        def __call__(self, step, request):
            return 200 if request["forms"] == {"f1": ["r1", "r3"], "f2": ["r2"]} else 500

    def run(actions):
        return erasure.erasure_run(spark, tickets, nobody, spark.table(f"{db}.forms"), targets, actions, db, "day").collect()

    with pytest.raises(Exception, match="made up for the test"):
        run(unreachable)
    assert spark.table(f"{db}.forms").count() == 2
    for _ in range(2):
        assert [tuple(r) for r in run(FormStore)] == [(1, True, None)]
    assert sorted(t.name for t in spark.catalog.listTables(db)) == ["erasure_status_day", "forms"]
