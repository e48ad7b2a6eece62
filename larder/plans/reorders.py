"""Chance of each customer's next meal order, learned from how customers like them went on.

A customer's habit is told by how often they ordered of late.  Looking back
from past dates over a year, the share of customers with a habit who ordered
in the weeks after is the score of those who have it now.  Everything is
counts, so scores don't depend on the order of rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.plans.export import eligible_customers
from larder.sources.tables import read_tables

EXAMPLE_CUTOFF = dt.date(2025, 12, 1)

#: Days in which the next order is awaited, and in which past ones count as late.
AHEAD_DAYS = 28
RECENT_DAYS = 56

#: Past dates to learn from, one awaited period apart.
LOOKS_BACK = 12

#: Customers that the overall share counts for beside those with a habit.
PRIOR_WEIGHT = 2


def _habit(day: dt.date) -> Column:
    """A customer's orders as seen on ``day``: whether there were any, how many of late, and whether one followed."""
    ordered, start, end = F.col("ordered_on"), day - dt.timedelta(days=RECENT_DAYS), day + dt.timedelta(days=AHEAD_DAYS)
    recent = F.count_if((ordered >= F.lit(start)) & (ordered < F.lit(day)))
    return F.struct(
        F.lit(day).alias("day"),
        (F.min("ordered_on") < F.lit(day)).alias("known"),
        # Doubling steps: 0, 1, 2 to 3, 4 to 7 and so on.
        F.length(F.ltrim(F.bin(recent), F.lit("0"))).alias("habit"),
        F.max(((ordered >= F.lit(day)) & (ordered < F.lit(end))).cast("int")).alias("followed"),
    )


def reorder_scores(customers: DataFrame, meal_orders: DataFrame, cutoff: dt.date = EXAMPLE_CUTOFF) -> DataFrame:
    """``customer_id`` and ``score``, the chance of an order within ``AHEAD_DAYS`` from ``cutoff``.

    One row per contactable customer with an order before ``cutoff``; later
    orders are never looked at.  Scores lie strictly between 0 and 1.
    """
    days = [cutoff - dt.timedelta(days=AHEAD_DAYS * back) for back in range(LOOKS_BACK + 1)]
    orders = meal_orders.where(F.col("order_time") < F.lit(cutoff)).select("customer_id", F.to_date("order_time").alias("ordered_on"))
    habits = orders.groupBy("customer_id").agg(F.array(*(_habit(day) for day in days)).alias("habits"))
    seen = eligible_customers(customers).select("customer_id").join(habits, "customer_id").select("customer_id", F.inline("habits"))
    known = seen.where((F.col("day") < F.lit(cutoff)) & F.col("known"))
    overall = known.agg(((F.count_if(F.col("followed") == 1) + 0.5) / (F.count(F.lit(1)) + 1)).alias("share")).scalar()
    learned = known.groupBy("habit").agg(F.count(F.lit(1)).alias("n"), F.sum("followed").alias("n_followed"))
    current = seen.where(F.col("day") == F.lit(cutoff)).join(learned, "habit", "left")
    n, n_followed = (F.coalesce(name, F.lit(0)) for name in ("n", "n_followed"))
    return current.select("customer_id", ((n_followed + PRIOR_WEIGHT * overall) / (n + PRIOR_WEIGHT)).alias("score"))


def run_reorder_scores(spark: SparkSession, root: str, cutoff: dt.date = EXAMPLE_CUTOFF) -> DataFrame:
    tables = read_tables(spark, root, "customers", "meal_orders")
    return reorder_scores(tables["customers"], tables["meal_orders"], cutoff)
