"""Incidents, unknown failures, order spells and table profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from larder.plans import incidents, logs, profiles, spells
from larder.sources.tables import read_table
from tests.oracle import assert_same, duck

MINUTE = 60_000
FAILED = "Marking run r failed"
LOGS = "source string, stream string, level bigint, timestamp bigint, message string"


def test_sample_results_equal_sql(spark, medium_dir):
    con = duck(medium_dir)
    found = incidents.incidents(incidents.failure_slots(logs.filter_logs(read_table(spark, medium_dir, "log_events"))))
    assert_same(found, con, incidents.FAILURE_INCIDENTS_SQL)
    assert_same(incidents.run_unknown_failures(spark, medium_dir), con, incidents.UNKNOWN_FAILURES_SQL)
    assert_same(spells.run_order_spells(spark, medium_dir), con, spells.ORDER_SPELLS_SQL)


def test_incidents_end_after_a_gap(spark):
    # Made-up events: the third comes exactly a gap after the second, the fourth a millisecond more than that.
    times = [10 * MINUTE, 29 * MINUTE, 59 * MINUTE, 89 * MINUTE + 1, None]
    events = spark.createDataFrame([("task", f"s{i % 2}", 40, at, FAILED) for i, at in enumerate(times)], LOGS)
    rows = incidents.incidents(incidents.failure_slots(events)).orderBy("started_at").collect()
    epoch = dt.datetime(1970, 1, 1)
    spans = [(r.started_at and (r.started_at - epoch).seconds // 60, r.events, r.streams) for r in rows]
    assert spans == [(None, 1, 1), (10, 3, 2), (89, 1, 1)]


def test_unknown_failures_share_a_wording(spark):
    # Made-up messages.
    messages = ["load_17 of 20", '{"event": "load_3 of 4"}', '{"event": 5}', "", FAILED]
    events = spark.createDataFrame([("task", "s", 40, 1, m) for m in messages], LOGS)
    found = {r.template: r.events for r in incidents.unknown_failures(events).collect()}
    assert found == {"load_# of #": 2, '{"event": #}': 1, "": 1}


def test_order_spells(spark):
    orders = [(1, 300), (1, 301), (1, 301), (1, 304), (2, 306), (2, None)]
    df = spark.createDataFrame(orders, "customer_id bigint, term_id bigint").withColumns(
        {"order_size": F.lit(None).cast("bigint"), "meal_arr": F.lit("1.50").cast("decimal(18,2)")}
    )
    rows = sorted(tuple(r) for r in spells.order_spells(df).drop("meals", "revenue").collect())
    assert rows == [(1, 300, 301, 3, None, 2), (1, 304, 304, 1, 2, 2), (2, 306, 306, 1, None, 0)]


def test_profile_counts_odd_values(spark):
    rows = [("", [None, "a"], True), ("é", ["a"], None), ("z", ["a"], False), (None, None, None), ("", [], None)]
    df = spark.createDataFrame(rows, "t string, l array<string>, b boolean")
    found = {r.column_name: tuple(r)[2:] for r in profiles.table_profile(df, "odd").collect()}
    assert found == {"t": (5, 1, 3, "", "é"), "l": (5, 1, 3, None, None), "b": (5, 3, 2, "false", "true")}
    assert {tuple(r)[2:] for r in profiles.table_profile(df.limit(0), "none").collect()} == {(0, 0, 0, None, None)}


def test_profile_of_every_raw_table(spark, small_dir):
    con = duck(small_dir)
    for row in profiles.run_table_profile(spark, small_dir).collect():
        column = f'"{row.column_name}"'
        total, filled, distinct = con.execute(f"SELECT COUNT(*), COUNT({column}), COUNT(DISTINCT {column}) FROM {row.table_name}").fetchone()
        assert (row.row_count, row.nulls) == (total, total - filled)
        assert abs(row.distinct_values - distinct) <= 0.05 * distinct, row
