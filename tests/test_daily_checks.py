"""Daily checks that read only what is new."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from larder.plans import checks
from larder.sources import catalog, versions


def test_daily_checks_read_new_parts_only(spark, workdir, monkeypatch):
    db = catalog.scratch_database(spark, workdir)
    orders = f"{db}.meal_orders"
    schema = "order_time timestamp_ntz, customer_id bigint, term_id bigint"
    rows = lambda day, *terms: spark.createDataFrame([(dt.datetime(2025, 1, day), term or 0, term) for term in terms], schema)
    read = []
    rows_of = versions.rows_of
    monkeypatch.setattr(versions, "rows_of", lambda spark, name, parts: read.append(len(parts)) or rows_of(spark, name, parts))
    spec = [checks.LoadedAt("meal_orders", "order_time")]

    def run():
        fresh = checks.daily_freshness(spark, {"meal_orders": orders}, db, dt.datetime(2025, 1, 4), spec).first()
        whole = checks.source_freshness({"meal_orders": spark.table(orders)}, dt.datetime(2025, 1, 4), spec).first()
        assert fresh == whole
        missing = checks.daily_violations(spark, orders, f"{db}.term_checks", {"meal_term_present": F.col("term_id").isNull()}).first()
        return fresh.newest.day if fresh.newest else None, missing.violations, missing.passed

    versions.replace(rows(1, 300, None, 301), orders)
    assert run() == (1, 1, False)
    versions.append(rows(3, 302, None), orders)
    assert run() == (3, 2, False)
    assert run() == (3, 2, False)
    assert read == [1, 1, 1, 1]
    # Rows that are removed no longer count.
    nobody = spark.createDataFrame([(0,)], "customer_id bigint")
    versions.rewrite_matching(spark, orders, nobody, lambda old: old.join(nobody, "customer_id", "left_anti"))
    assert run() == (3, 0, True)
