"""Which texts count as JSON, and whose value a repeated key takes."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from larder.functions.json import is_json, json_text, pairs_last_wins, promote_json_key
from larder.plans.logs import normalize_logs

VALID = [' {"a": 1} ', '{"a":{"b":1,"b":2}}', '[{"a":1,"a":2}]', '{"a":1,"a":2}', "null", "5", '"x"', "[]", "-1.5e3"]
INVALID = ['{"a":1} {"b":2}', '{"a":1}}', "[1] [2]", "5 tasks", "", " ", "1,2", '{"a":1,"a":2} x}', '1,"#end"] x', "{'a':1}", "[1"]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(t,) for t in [*VALID, *INVALID]], "t string")


def test_whole_text_must_be_one_value(texts):
    rows = texts.select("t", is_json(F.col("t")).alias("ok"), json_text(F.col("t")).alias("kept")).collect()
    assert {r.t for r in rows if r.ok} == set(VALID)
    assert all((r.kept == r.t.strip()) if r.ok else r.kept is None for r in rows)


def test_repeated_key_takes_its_last_value(texts):
    rows = promote_json_key(texts, "t", "$.a", "int", "a").where("""t = '{"a":1,"a":2}'""").collect()
    assert [r.a for r in rows] == [2]


def test_log_records_are_always_valid(texts):
    logs = texts.select(F.lit("s").alias("source"), F.lit("x").alias("stream"), F.lit(0).cast("bigint").alias("timestamp"), F.col("t").alias("message"))
    for row in normalize_logs(logs.withColumn("level", F.lit(20).cast("bigint"))).collect():
        record = json.loads(row.record)
        assert "timestamp" in record and (record.get("event") in INVALID + VALID or "a" in record)


def test_pairs_are_made_once_and_keep_the_last_value(spark):
    pairs = pairs_last_wins(F.split("names", ","), F.split("fields", ","))
    rows = [("a,b,a", "1,2,3"), ("a,b,a", "1,2"), ("a", "1,2"), (None, "1")]
    records = spark.createDataFrame(rows, "names string, fields string")
    per_field = records.select(pairs).columns[0].split("lambdafunction(", 1)[1]
    assert "split(" not in per_field  # else each field splits the record again
    found = records.select(F.map_from_entries(pairs).alias("m")).collect()
    assert [r.m for r in found] == [{"b": "2", "a": "3"}, {"a": "1", "b": "2"}, {"a": "1"}, None]
