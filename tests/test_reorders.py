"""Reorder scores against what customers did in the weeks after the cutoff."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from larder.plans import export, reorders
from larder.sources.tables import read_tables


@pytest.mark.parametrize("cutoff", [dt.date(2025, 12, 1), dt.date(2025, 7, 7)])
def test_scores_foretell_orders(spark, medium_dir, cutoff):
    tables = read_tables(spark, medium_dir, "customers", "meal_orders")
    orders = tables["meal_orders"]
    before = orders.where(F.col("order_time") < F.lit(cutoff))
    scores = {r.customer_id: r.score for r in reorders.reorder_scores(tables["customers"], orders, cutoff).collect()}
    again = {r.customer_id: r.score for r in reorders.reorder_scores(tables["customers"], before.repartition(5), cutoff).collect()}
    assert scores.keys() == again.keys() and all(abs(scores[c] - again[c]) < 1e-12 for c in scores)
    asked = export.eligible_customers(tables["customers"]).join(before, "customer_id", "left_semi")
    assert sorted(scores) == sorted(r.customer_id for r in asked.select("customer_id").collect())
    end = cutoff + dt.timedelta(days=28)
    after = {r.customer_id for r in orders.where((F.col("order_time") >= F.lit(cutoff)) & (F.col("order_time") < F.lit(end))).collect()}
    did = {c: c in after for c in scores}
    share = sum(did.values()) / len(did)
    loss = lambda p: -sum(math.log(p(c) if did[c] else 1 - p(c)) for c in did) / len(did)
    assert all(0 < s < 1 for s in scores.values())
    assert loss(scores.get) < loss(lambda _: share)
    assert abs(sum(scores.values()) - sum(did.values())) < 0.25 * sum(did.values())


def test_few_customers_get_scores_inside_the_range(spark):
    customers = spark.createDataFrame(
        [(1, "A", "B", "a@x", False, False)],
        "customer_id bigint, first_name string, last_name string, email string, is_internal_account boolean, is_employee boolean",
    )
    orders = spark.createDataFrame([(1, dt.datetime(2025, 11, 30))], "customer_id bigint, order_time timestamp_ntz")
    (row,) = reorders.reorder_scores(customers, orders).collect()
    assert 0 < row.score < 1
    assert reorders.reorder_scores(customers, orders.limit(0)).count() == 0
