"""Observed retention and projected meal demand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from larder.plans import cohorts
from tests.oracle import assert_same, duck


def test_retention_matches_reference_sql(spark, medium_dir):
    assert_same(cohorts.run_cohort_retention(spark, medium_dir), duck(medium_dir), cohorts.COHORT_RETENTION_SQL)


def test_projection_by_hand(spark):
    weeks = [dt.date(2026, 1, 5) + dt.timedelta(weeks=i) for i in range(3)]
    sales = spark.createDataFrame([(weeks[0], 100.0), (weeks[1], 200.0)], "week_start date, ovens double")
    mix = spark.createDataFrame([("big", 0.75), ("small", 0.25)], "cohort string, share double")
    curves = spark.createDataFrame(
        [("big", 0, 0.5, 1.0, 4.0), ("big", 1, 0.5, 0.5, 4.0), ("small", 0, 1.0, 1.0, 2.0)],
        "cohort string, week bigint, attach_rate double, retention double, meals_per_order double",
    )
    # An oven brings 0.75 * 2 + 0.25 * 2 = 2 meals in its first week and 0.75 * 1 in its second.
    got = {r.week_start: r.meals for r in cohorts.project_meal_demand(sales, mix, curves).collect()}
    assert got == {weeks[0]: 200.0, weeks[1]: 475.0, weeks[2]: 150.0}


def test_steady_sales_and_orders_go_on(spark):
    # Made up for the test: one oven a week, and every buyer orders 3 meals in each of the 4 weeks from the purchase.
    start = dt.datetime(2024, 1, 1)
    customers = spark.range(104).select(F.col("id").alias("customer_id"), F.lit("").alias("first_name"), F.lit("").alias("last_name"),
                                        F.lit("").alias("email"), F.lit(False).alias("is_internal_account"), F.lit(False).alias("is_employee"))
    ovens = [(i, start + dt.timedelta(weeks=i), "complete", " Oven" if i % 2 else "oven") for i in range(104)]
    meals = [(i, at + dt.timedelta(weeks=w, days=2), 3) for i, at, _, _ in ovens for w in range(4) if i + w < 104]
    oven_orders = spark.createDataFrame(ovens, "customer_id bigint, order_time timestamp_ntz, status string, oven_order_sku string")
    meal_orders = spark.createDataFrame(meals, "customer_id bigint, order_time timestamp_ntz, order_size bigint")
    rows = cohorts.meal_demand_projection(customers, oven_orders, meal_orders, "2025-12-29", 6).orderBy("week_start").collect()
    assert [r.week_start for r in rows] == [dt.date(2025, 12, 29) + dt.timedelta(weeks=i) for i in range(6)]
    assert [r.from_past_sales for r in rows] == pytest.approx([9, 6, 3, 0, 0, 0])
    assert [r.meals for r in rows] == pytest.approx([12] * 6)
    nothing = cohorts.meal_demand_projection(customers, oven_orders.limit(0), meal_orders, "2025-12-29", 6).collect()
    assert [r.meals for r in nothing] == [0.0] * 6
