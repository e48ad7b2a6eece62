"""Enrichment: pending customers, request lines, numbering, batches, payloads, decoding, calls."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from larder.operators.numbering import assign_batches, global_row_number
from larder.plans import enrich


def test_pending_not_in_semantics(spark):
    customers = spark.createDataFrame(
        [(1, "a"), (2, "b"), (None, "n")], "customer_id bigint, email string"
    ).withColumns({"first_name": F.lit(None).cast("string"), "last_name": F.lit(None).cast("string")})
    done = spark.createDataFrame([(1,), (None,)], "customer_id bigint")
    got = sorted(r.customer_id for r in enrich.pending_customers(customers, done).collect())
    assert got == [2]
    empty = spark.createDataFrame([(None,)], "customer_id bigint")
    got = enrich.pending_customers(customers, empty).collect()
    assert sorted(r.email for r in got) == ["a", "b", "n"]
    assert enrich.pending_customers(customers, done, full_refresh=True).count() == 3


def test_request_line_layout(spark):
    people = spark.createDataFrame(
        [(7, None, None, None), (8, "A|B", "Z", "e@x"), (None, "x", "y", "z")],
        "customer_id bigint, first_name string, last_name string, email string",
    )
    addr = spark.createDataFrame(
        [(8, "1 Main", None, "Town", "il", "01234", None), (8, "1 Main", None, "Town", "il", "01234", None)],
        "customer_id bigint, line_1 string, line_2 string, city string, state string, zip_cd string, phone_number string",
    )
    got = sorted((r.customer_id or 0, r.request_body or "") for r in enrich.customer_request_lines(people, addr).collect())
    assert got == [(0, ""), (7, "|||||||||7"), (8, "A|B|Z|1 Main||Town|il|01234|e@x||8"), (8, "A|B|Z|1 Main||Town|il|01234|e@x||8")]


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_numbering_is_gap_free_and_ordered(spark, partitions):
    df = spark.range(0, 1000).select((F.col("id") % 97).alias("k"), F.col("id").cast("string").alias("v"))
    out = global_row_number(df, ["k", "v"], partitions=partitions).collect()
    nums = sorted(r.row_number for r in out)
    assert nums == list(range(1, 1001))
    by_num = [(r.k, r.v) for r in sorted(out, key=lambda r: r.row_number)]
    assert by_num == sorted(by_num)


def test_batches_cut(spark):
    df = spark.range(1, 602).withColumnRenamed("id", "row_number")
    rows = {r.row_number: (r.batch_id, r.slot) for r in assign_batches(df, 300).collect()}
    assert rows[300] == (0, 300) and rows[301] == (1, 1) and rows[601] == (2, 1)


def test_payloads_keep_every_character(spark):
    lines = spark.createDataFrame(
        [(1, 'Zoë|"quoted"|back\\slash'), (2, None), (3, "x")], "customer_id bigint, request_body string"
    )
    batches = enrich.pending_batches(lines, size=2)
    payloads = {r.batch_id: (r.lines, json.loads(r.payload)) for r in enrich.batch_payloads(batches).collect()}
    assert payloads[0] == (2, {"rec1": 'Zoë|"quoted"|back\\slash', "rec2": None})
    assert payloads[1] == (1, {"rec1": "x"})
    assert list(json.loads(enrich.batch_payloads(batches).where("batch_id = 0").collect()[0].payload)) == ["rec1", "rec2"]
    with pytest.raises(ValueError):
        enrich.pending_batches(lines, size=301)


def test_batch_count_empty(spark):
    empty = spark.createDataFrame([], "customer_id bigint, request_body string")
    r = enrich.batch_count(empty).collect()[0]
    assert (r.lines, r.batches) == (0, 0)


def test_attribute_list_numeric_order(spark):
    ids = spark.createDataFrame([(10,), (9,), (100,), (None,), (9,)], "id bigint")
    assert enrich.attribute_list(ids).collect()[0].erich_values == "9,9,10,100"
    none = spark.createDataFrame([(None,)], "id bigint")
    assert enrich.attribute_list(none).collect()[0].erich_values == ""


def test_decode_pairs_header_and_values(spark):
    responses = spark.createDataFrame(
        [(0, json.dumps({"csv_header": "a|b|a", "rec1": "1|2|3", "rec2": "4|", "xrec3y": "5|6|7|8", "other": "9"}))],
        "batch_id bigint, response string",
    )
    got = {r.slot: r.record for r in enrich.decode_responses(responses).collect()}
    assert got == {1: {"a": "3", "b": "2"}, 2: {"a": "4", "b": ""}, 3: {"a": "7", "b": "6"}}


def test_enrich_batches_retries_and_reports_failures(spark):
    payloads = spark.createDataFrame([(0, '{"rec1":"x"}'), (1, '{"rec1":"y"}')], "batch_id bigint, payload string")
    attrs = spark.createDataFrame([(3,), (1,)], "id bigint")

    class Flaky:
        # A made-up service for the test: batch 1 always fails, batch 0 fails once.
        def __init__(self):
            self.seen = set()

        def __call__(self, attributes, layout, payload):
            if "y" in payload:
                raise RuntimeError("service down")
            if payload not in self.seen:
                self.seen.add(payload)
                raise RuntimeError("timeout")
            return json.dumps({"attrs": attributes, "layout": layout})

    out = {r.batch_id: r for r in enrich.enrich_batches(payloads, attrs, Flaky, batches_per_task=2, sleep=lambda s: None).collect()}
    assert out[0].ok and out[0].attempts == 2 and json.loads(out[0].response)["attrs"] == "1,3"
    assert not out[1].ok and out[1].attempts == enrich.CALL_RETRIES + 1 and "service down" in out[1].error


def test_numbering_splits_a_hot_group_of_identical_rows(spark):
    hot = spark.range(0, 2500).select(F.lit(7).cast("bigint").alias("k"), F.lit("same").alias("v"))
    cold = spark.range(0, 500).select((F.col("id") + 100).alias("k"), F.col("id").cast("string").alias("v"))
    out = global_row_number(hot.unionByName(cold), ["k", "v"], partitions=4)
    rows = out.collect()
    assert sorted(r.row_number for r in rows) == list(range(1, 3001))
    assert all(r.k == 7 for r in rows if r.row_number <= 2500)
    per_part = out.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in per_part) < 3000


def test_enrichment_run_drops_its_work_table_and_skips_landed(spark, workdir):
    import datetime as dt

    from larder.sources import catalog

    # Made-up customers and a fake service that echoes every record back.
    customers = spark.createDataFrame(
        [(1, "A", "B", "a@x"), (2, "C", None, "c@x"), (3, None, None, None)],
        "customer_id bigint, first_name string, last_name string, email string",
    )
    addresses = spark.createDataFrame(
        [(1, "1 Main", None, "Town", "IL", "60601", None), (1, "2 Side", None, "Town", "IL", "60601", None)],
        "customer_id bigint, line_1 string, line_2 string, city string, state string, zip_cd string, phone_number string",
    )
    attributes = spark.createDataFrame([(5,), (2,)], "id bigint")

    class Echo:
        def __call__(self, attribute_list, layout, payload):
            return json.dumps({"csv_header": layout, **json.loads(payload)})

    db = catalog.scratch_database(spark, workdir + "/db")
    args = (customers, addresses, attributes, Echo, workdir + "/landing", f"{db}.responses", db)
    first = enrich.customer_enrichment(spark, *args, run_id="r1", loaded_at=dt.datetime(2026, 1, 1), size=2)
    assert sorted(r.batch_id for r in first.collect()) == [0, 1]
    raw = spark.table(f"{db}.responses")
    assert sorted(r.customer_id for r in raw.collect()) == [1, 1, 2, 3]
    assert {r.filename for r in raw.collect()} == {"parsed_responses_r1_batch0.json", "parsed_responses_r1_batch1.json"}
    second = enrich.customer_enrichment(spark, *args, run_id="r2", loaded_at=dt.datetime(2026, 1, 2), size=2)
    assert second.count() == 0 and spark.table(f"{db}.responses").count() == 4
    names = {t.name for t in spark.catalog.listTables(db)}
    assert not any(n.startswith("enrichment_work_") for n in names)
