"""Privacy erasure: support tickets to validated requests to deletes.

Every day, support tickets tagged ``delete_request`` and on hold are parsed
(their description holds ``Key: value`` lines), triaged (bad request,
protected account, customer under commitment, valid), completed with the
requester's form responses (found by user id or by e-mail), and then each
requester's rows are removed from every customer table.  Actions against
outside stores are applied per request and their outcomes reported.

Scale notes: ticket parsing is pure Column expressions (split, transform,
filter, forall) -- no Python per row.  Requests are few compared with the
tables they erase from, but nothing assumes it: matching and erasure are
semi/anti joins keyed on the customer id or the (form, response) pair,
which adaptive execution turns into broadcast joins when the request side
is small.  Per-request groups (forms, response ids, step outcomes) are
bounded by one person's data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.relational import merge_matches, stack
from larder.sources import catalog, versions
from larder.sources.tables import read_tables

DELETE_TAG = "delete_request"
HOLD_STATUS = "hold"

LABEL_VALID = "valid"
LABEL_EXCEPTION = "exception"
LABEL_COMMITMENT = "commitment"
LABEL_BAD = "bad_request"

# Steps of an erasure, in the order they run and are reported.
STEPS = (
    "feedback_delete",
    "messaging_delete",
    "forms_delete",
    "core_delete",
    "ticket_close",
    "soft_delete",
    "hard_delete",
)
# Side stores cleared before the core record.
SIDE_STEPS = ("feedback_delete", "messaging_delete", "forms_delete")

# Non-2xx answers that still mean the step is done (the record was already gone).
ACCEPTED_CODES = {
    "core_delete": (404,),
    "soft_delete": (422,),
    "hard_delete": (404, 422),
}

# Customer tables keyed by customer id, erased by the requester's user id.
CUSTOMER_KEYED_TABLES = ("customers", "addresses", "oven_orders", "meal_orders", "survey_responses")
FORM_TABLE = "form_responses"
ERASED_TABLES = CUSTOMER_KEYED_TABLES + (FORM_TABLE,)

_WS = r"^\s+|\s+$"
_INT = r"^[+-]?[0-9]+$"


def _field(pairs: Column, key: str) -> Column:
    """The last value of ``key`` among the parsed pairs (a repeated key keeps its last value)."""
    return F.try_element_at(F.filter(pairs, lambda p: p["k"] == F.lit(key)), F.lit(-1))["v"]


def _is_bool(v: Column) -> Column:
    return F.lower(v).isin("true", "false")


def _as_int(v: Column) -> Column:
    """Integer reading of a value: trimmed, optional sign, ASCII digits, within 64 bits."""
    t = F.regexp_replace(v, _WS, "")
    return F.when(~_is_bool(v) & t.rlike(_INT), t.try_cast("bigint"))


def _truth(v: Column, as_int: Column) -> Column:
    """Truth of a typed value: booleans as written, integers when nonzero, text when non-empty."""
    return (
        F.when(v.isNull(), F.lit(False))
        .when(_is_bool(v), F.lower(v) == "true")
        .when(as_int.isNotNull(), as_int != 0)
        .otherwise(F.length(v) > 0)
    )


def parse_tickets(tickets: DataFrame, description: str = "description") -> DataFrame:
    """Typed request fields from each ticket's ``Key: value`` description.

    The description is split at every newline and each line at ': ';
    a line that does not give exactly two parts voids the whole ticket (so
    does a trailing newline).  Values whose lower case is true/false are
    booleans, trimmed signed digit strings within 64 bits are integers,
    anything else stays text as written.  The work is staged (pairs, then
    raw values, then typed values) so every expression is computed once.
    """
    keep = [c for c in tickets.columns if c in ("status", "tags")]
    parts = F.transform(F.split(F.col(description), "\n", -1), lambda line: F.split(line, ": ", -1))
    split = tickets.select("id", "requester_id", *keep, parts.alias("_parts"), F.col(description).isNotNull().alias("_has"))
    ok = F.col("_has") & F.forall("_parts", lambda p: F.size(p) == 2)
    paired = split.select(
        "id", "requester_id", *keep, ok.alias("parsed"),
        F.when(ok, F.transform("_parts", lambda p: F.struct(p[0].alias("k"), p[1].alias("v")))).alias("_pairs"),
    )
    raw = paired.select(
        "id", "requester_id", *keep, "parsed",
        _field(F.col("_pairs"), "UserID").alias("user_id_text"),
        _field(F.col("_pairs"), "Email").alias("email"),
        _field(F.col("_pairs"), "Commitment").alias("commitment_text"),
    )
    typed = raw.select(
        "*", _as_int(F.col("user_id_text")).alias("user_id"), _as_int(F.col("commitment_text")).alias("_commit_int")
    )
    return typed.select(
        "id", "requester_id", "parsed", "user_id", "user_id_text", "email", "commitment_text",
        F.when(F.col("parsed"), _truth(F.col("commitment_text"), F.col("_commit_int"))).otherwise(F.lit(False)).alias("commitment"),
        *keep,
    )


def select_tickets(tickets: DataFrame, tag: str = DELETE_TAG, status: str = HOLD_STATUS) -> DataFrame:
    """Tickets carrying the erasure tag (exact) with the given status (exact)."""
    return tickets.where(F.array_contains("tags", tag) & (F.col("status") == status))


def triage_requests(tickets: DataFrame, exception_ids: DataFrame) -> DataFrame:
    """Label every selected ticket; the first matching rule wins.

    bad_request (unparsable, or no integer user id), exception (protected
    account), commitment (any truthy Commitment value), bad_request (no
    e-mail), else valid.
    """
    parsed = parse_tickets(select_tickets(tickets))
    protected = exception_ids.select(F.col("user_id").cast("bigint").alias("user_id")).where(
        F.col("user_id").isNotNull()
    ).distinct().withColumn("_protected", F.lit(True))
    joined = parsed.join(protected, "user_id", "left")
    label = (
        F.when(~F.col("parsed") | F.col("user_id").isNull(), F.lit(LABEL_BAD))
        .when(F.col("_protected"), F.lit(LABEL_EXCEPTION))
        .when(F.col("commitment"), F.lit(LABEL_COMMITMENT))
        .when(F.col("email").isNull(), F.lit(LABEL_BAD))
        .otherwise(F.lit(LABEL_VALID))
    )
    return joined.select(
        F.col("id").alias("ticket_id"), "requester_id", "user_id", "email", label.alias("label")
    )


def valid_requests(triaged: DataFrame) -> DataFrame:
    return triaged.where(F.col("label") == LABEL_VALID).drop("label")


def identity_form_matches(requests: DataFrame, form_responses: DataFrame) -> DataFrame:
    """Form responses matching a request by user id (exact text) or e-mail (any case).

    The ``OR`` becomes one equi-join on a tagged key: every form row offers
    its ``("id", userid)`` and ``("mail", lower(email))`` keys, every request
    the same two, so the (large) form table is read once and no nested loop
    is needed.  Rows matched both ways, and exact repeats, appear once.
    """
    cols = ["form_id", "response_id", "userid", "email"]
    offered = form_responses.select(
        *cols,
        F.explode(
            F.array(
                F.struct(F.lit("id").alias("kind"), F.col("userid").alias("value")),
                F.struct(F.lit("mail").alias("kind"), F.lower("email").alias("value")),
            )
        ).alias("_key"),
    ).select(*cols, F.col("_key.kind").alias("_kind"), F.col("_key.value").alias("_value"))
    wanted = merge_matches(
        requests.select(F.lit("id").alias("_kind"), F.col("user_id").cast("string").alias("_value")),
        requests.select(F.lit("mail").alias("_kind"), F.lower("email").alias("_value")),
    ).where(F.col("_value").isNotNull())
    return offered.join(wanted, ["_kind", "_value"], "left_semi").select(*cols).distinct()


def _identity() -> Column:
    return F.coalesce(F.col("userid"), F.lower("email"))


def response_ids_by_identity(matches: DataFrame) -> DataFrame:
    """Distinct response ids per identity and form, as a sorted array."""
    return (
        matches.select(_identity().alias("identity"), "form_id", "response_id")
        .where(F.col("identity").isNotNull())
        .groupBy("identity", "form_id")
        .agg(F.array_sort(F.collect_set("response_id")).alias("response_ids"))
    )


def responses_by_identity(matches: DataFrame) -> DataFrame:
    """Response ids per identity and form, joined with ', '."""
    return response_ids_by_identity(matches).select(
        "identity", "form_id", F.array_join("response_ids", ", ").alias("response_ids")
    )


def identity_index(matches: DataFrame) -> DataFrame:
    """One row per identity: a map from form id to its sorted response ids."""
    per_form = response_ids_by_identity(matches)
    return per_form.groupBy("identity").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("form_id", "response_ids")))).alias("forms")
    )


def erasure_requests(requests: DataFrame, matches: DataFrame) -> DataFrame:
    """Each valid request with all its form responses: ``form_id -> sorted ids``.

    The request looks up the identity index twice, by user id and by the
    lower-cased e-mail, and the two maps are merged form by form (a form
    found both ways gets the union of its ids); no match gives an empty map.
    """
    index = identity_index(matches)
    reqs = requests.select("ticket_id", "requester_id", "user_id", F.lower("email").alias("email"))
    by_id = index.select(F.col("identity").alias("_id_key"), F.col("forms").alias("_by_id"))
    by_mail = index.select(F.col("identity").alias("_mail_key"), F.col("forms").alias("_by_mail"))
    joined = reqs.join(by_id, F.col("user_id").cast("string") == F.col("_id_key"), "left").join(
        by_mail, F.col("email") == F.col("_mail_key"), "left"
    )
    empty = F.create_map().cast("map<string,array<string>>")
    merged = F.map_zip_with(
        F.coalesce("_by_id", empty),
        F.coalesce("_by_mail", empty),
        lambda k, a, b: F.array_sort(
            F.array_distinct(F.concat(F.coalesce(a, F.array().cast("array<string>")), F.coalesce(b, F.array().cast("array<string>"))))
        ),
    )
    return joined.select("ticket_id", "requester_id", "user_id", "email", merged.alias("forms"))


def request_form_keys(requests: DataFrame) -> DataFrame:
    """(ticket_id, form_id, response_id) for every response id in the requests' forms."""
    return requests.select("ticket_id", F.explode("forms").alias("form_id", "ids")).select(
        "ticket_id", "form_id", F.explode("ids").alias("response_id")
    )


def request_response_keys(requests: DataFrame, matches: DataFrame) -> DataFrame:
    """The same keys as ``request_form_keys``, found by joins instead of the collected maps.

    Each request looks up the matched responses filed under its user id and
    its lower-cased e-mail; nothing is gathered per person, so a requester
    with very many responses is spread over many tasks.
    """
    filed = matches.select(_identity().alias("identity"), "form_id", "response_id").where(
        F.col("identity").isNotNull()
    )
    ids = stack(
        requests.select("ticket_id", F.col("user_id").cast("string").alias("identity")),
        requests.select("ticket_id", F.lower("email").alias("identity")),
    ).where(F.col("identity").isNotNull())
    return ids.join(filed, "identity").select("ticket_id", "form_id", "response_id").distinct()


# ---------------------------------------------------------------------------
# Erasing rows
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class ErasureTarget:
    """A table to erase from: its catalog name and how its rows name a requester."""

    label: str
    table: str
    keys: tuple[str, ...] = ("customer_id",)


def _response_keys(requests: DataFrame, response_keys: DataFrame | None) -> DataFrame:
    return request_form_keys(requests) if response_keys is None else response_keys


def subject_keys(requests: DataFrame, target: ErasureTarget, response_keys: DataFrame | None = None) -> DataFrame:
    """Distinct key values of ``target`` that belong to a request."""
    if target.keys == ("customer_id",):
        return requests.select(F.col("user_id").alias("customer_id")).where(
            F.col("customer_id").isNotNull()
        ).distinct()
    if target.keys == ("form_id", "response_id"):
        return _response_keys(requests, response_keys).select("form_id", "response_id").distinct()
    key = target.keys[0]
    return requests.select(F.col("user_id").alias(key)).where(F.col(key).isNotNull()).distinct()


def erase_subjects(
    spark: SparkSession,
    targets: list[ErasureTarget],
    requests: DataFrame,
    response_keys: DataFrame | None = None,
) -> DataFrame:
    """Remove requesters' rows from the target tables; report counts per table.

    A table's hits are counted first, reading only its key columns; a table
    without any is left as it is.  Of a versioned table only the parts with
    hits are rewritten, other tables are rebuilt whole.  Readers find the
    old rows or the remaining ones at any time.  Old files are dropped
    last; if a run stops before that, the next one does it, also for tables
    in which it finds no more rows.  A user id found nowhere is simply a
    zero count.  ``requests`` and ``response_keys`` usually derive from the
    very tables being rewritten, so pass frozen copies
    (``catalog.snapshot_table``).
    """
    report = []
    for target in targets:
        keys = subject_keys(requests, target, response_keys)
        remaining = lambda rows, k=keys: rows.join(k, k.columns, "left_anti")
        versions.remove_leftovers(spark, target.table)
        rows = spark.table(target.table).count()
        if versions.is_versioned(spark, target.table):
            removed = versions.rewrite_matching(spark, target.table, keys, remaining)
        else:
            removed = spark.table(target.table).join(keys, keys.columns, "left_semi").count()
            if removed:
                columns = spark.table(target.table).columns
                catalog.rebuild_table(spark, target.table, lambda old: remaining(old).select(*(f"`{c}`" for c in columns)))
        report.append((target.label, removed, rows - removed))
    return spark.createDataFrame(report, "table_name string, rows_removed bigint, rows_remaining bigint")


def erasure_audit(
    spark: SparkSession,
    targets: list[ErasureTarget],
    requests: DataFrame,
    response_keys: DataFrame | None = None,
) -> DataFrame:
    """Rows still holding each request's key, per request and table (all should be 0)."""
    parts = []
    for target in targets:
        if target.keys == ("form_id", "response_id"):
            req_keys = _response_keys(requests, response_keys).select("ticket_id", "form_id", "response_id").distinct()
        else:
            req_keys = requests.select("ticket_id", F.col("user_id").alias(target.keys[0])).where(
                F.col(target.keys[0]).isNotNull()
            )
        table = spark.table(target.table).select(*target.keys)
        left = req_keys.join(table, list(target.keys)).groupBy("ticket_id").agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            requests.select("ticket_id")
            .join(left, "ticket_id", "left")
            .select("ticket_id", F.lit(target.label).alias("table_name"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("rows_left"))
        )
    return stack(*parts)


# ---------------------------------------------------------------------------
# Actions against outside stores and their status
# ---------------------------------------------------------------------------


def step_succeeded(step: Column, code: Column) -> Column:
    """2xx is success; some steps also accept 'already gone' answers."""
    ok = (code >= 200) & (code < 300)
    for name, codes in ACCEPTED_CODES.items():
        ok = ok | ((step == name) & code.isin(*codes))
    return F.coalesce(ok, F.lit(False))


def erasure_status(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Each request's completion and the first step (in run order) that did not succeed.

    Outcomes are ``(ticket_id, step, status_code)`` rows; a missing outcome
    counts as a failure.  Per ticket, the succeeded steps form a set of at
    most seven names, and the first failed step is the first name of
    ``STEPS`` not in it -- no ticket-by-step grid is built.
    """
    done = (
        outcomes.where(step_succeeded(F.col("step"), F.col("status_code")))
        .groupBy("ticket_id")
        .agg(F.collect_set("step").alias("_ok"))
    )
    steps = F.array(*[F.lit(s) for s in STEPS])
    joined = requests.select("ticket_id").distinct().join(done, "ticket_id", "left")
    ok = F.coalesce(F.col("_ok"), F.array().cast("array<string>"))
    failed = F.filter(steps, lambda s: ~F.array_contains(ok, s))
    first = F.try_element_at(failed, F.lit(1))
    return joined.select("ticket_id", first.isNull().alias("complete"), first.alias("first_failed_step"))


Action = Callable[[str, dict], int]
"""An outside-store action: ``act(step, request) -> HTTP-like status code``."""

OUTCOME_SCHEMA = "ticket_id bigint, step string, status_code int, error string"


def dispatch_actions(
    requests: DataFrame, action_factory: Callable[[], Action], requests_per_task: int = 200
) -> DataFrame:
    """Apply the erasure steps to every request; one outcome row per request and step run.

    The side stores are cleared first; the core delete, ticket close, soft
    and hard deletes follow in order, each only after the steps before it
    succeeded.  An exception becomes a row with status 0 and the error, so
    one failing request never stops the others.  Spark may rerun a task,
    so actions must be idempotent (deleting twice is harmless).
    """
    cols = ["ticket_id", "requester_id", "user_id", "email", "forms"]
    tasks = max(1, -(-requests.count() // requests_per_task))
    work = requests.select(*cols).repartition(tasks, "ticket_id")

    def good(step: str, code: int) -> bool:
        return 200 <= code < 300 or code in ACCEPTED_CODES.get(step, ())

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        act = action_factory()
        for pdf in frames:
            out = []
            for rec in pdf.to_dict("records"):
                forms = rec.get("forms")
                rec["forms"] = {k: list(v) for k, v in dict(forms).items()} if forms is not None else {}

                def call(step: str) -> bool:
                    # The key lets a store ignore a repeat of the same step after a task rerun.
                    request = dict(rec, idempotency_key=f"{rec['ticket_id']}:{step}")
                    try:
                        code, err = int(act(step, request)), None
                    except Exception as exc:  # reported as an outcome row
                        code, err = 0, f"{type(exc).__name__}: {exc}"
                    out.append((rec["ticket_id"], step, code, err))
                    return good(step, code)

                side_ok = all([call(step) for step in SIDE_STEPS])
                if side_ok:
                    for step in STEPS[len(SIDE_STEPS):]:
                        if not call(step):
                            break
            yield pd.DataFrame(out, columns=["ticket_id", "step", "status_code", "error"])

    return work.mapInPandas(run, OUTCOME_SCHEMA)


# ---------------------------------------------------------------------------
# Jobs over a folder of raw tables
# ---------------------------------------------------------------------------


def run_parse_tickets(spark: SparkSession, root: str) -> DataFrame:
    return parse_tickets(read_tables(spark, root, "tickets")["tickets"]).drop("status", "tags")


# ---------------------------------------------------------------------------
# The daily erasure run
# ---------------------------------------------------------------------------


def erasure_run(
    spark: SparkSession,
    tickets: DataFrame,
    exception_ids: DataFrame,
    form_responses: DataFrame,
    targets: list[ErasureTarget],
    action_factory: Callable[[], Action],
    work_database: str,
    run_id: str,
) -> DataFrame:
    """Tickets to complete requests, rows erased everywhere, outside actions, status per request.

    Requests and their response keys are frozen in work tables first, as
    they are read from the tables being rewritten; so are the outcomes of the
    outside actions and the status.  A run that stopped goes on from there
    when it is started again with the same ``run_id``: the outside stores
    still learn every form id, also after the form table was erased.  At the
    end only the status table stays; the others hold personal data.
    """
    requests_table, keys_table, outcomes_table, status_table = (
        f"{work_database}.erasure_{part}_{run_id}" for part in ("requests", "keys", "outcomes", "status")
    )
    if not catalog.table_exists(spark, status_table):
        valid = valid_requests(triage_requests(tickets, exception_ids))
        matches = identity_form_matches(valid, form_responses)
        requests = catalog.freeze_once(erasure_requests(valid, matches), requests_table)
        keys = catalog.freeze_once(request_response_keys(requests, matches), keys_table)
        erase_subjects(spark, targets, requests, keys)
        outcomes = catalog.freeze_once(dispatch_actions(requests, action_factory), outcomes_table)
        catalog.freeze_once(erasure_status(requests, outcomes.where(F.col("error").isNull())), status_table)
    for table in (requests_table, keys_table, outcomes_table):
        catalog.drop_table(spark, table)
    return spark.table(status_table)
