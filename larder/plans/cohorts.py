"""What oven buyers go on to order: observed retention, and the meal demand it lets expect.

A cohort is a group of buyers, by the month of their first oven or by the
oven they bought.  Weeks are counted from each buyer's own first order, and
a week counts only once it is over, so that young cohorts don't look as if
they had stopped ordering.

The projection folds two series: the ovens sold each week, past and
expected, and the meals that an average buyer orders in each week after the
purchase.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.dates import as_date
from larder.operators.skew import frequent_keys, spread_join
from larder.plans.export import EXPORTED_OVEN_STATUSES, eligible_customers
from larder.sources.tables import read_tables

WEEKS = 79
EXAMPLE_AS_OF = dt.date(2026, 1, 1)
#: Weeks to project, and weeks of sales whose mean is expected to go on.
HORIZON = 26
RECENT_WEEKS = 12


def oven_buyers(customers: DataFrame, oven_orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Eligible customers with their first oven order before ``as_of``.

    Returns ``customer_id``, ``start`` (its date), ``purchase_month``, ``oven``
    (its SKU without case and spaces; of several orders at one time the
    first in order) and ``observed``, the number of weeks that are over.
    """
    bought = oven_orders.where(F.col("status").isin(*EXPORTED_OVEN_STATUSES) & (F.col("order_time") < F.lit(as_of).cast("timestamp_ntz")))
    oven = F.upper(F.trim("oven_order_sku"))
    first = bought.groupBy("customer_id").agg(F.min(F.struct("order_time", oven.alias("oven"))).alias("first"))
    start = F.col("first.order_time").cast("date")
    return first.join(eligible_customers(customers).select("customer_id"), "customer_id", "left_semi").select(
        "customer_id",
        start.alias("start"),
        F.trunc(start, "month").alias("purchase_month"),
        F.coalesce("first.oven", F.lit("")).alias("oven"),
        F.least(F.floor(F.datediff(F.lit(as_of), start) / 7), F.lit(WEEKS)).cast("int").alias("observed"),
    )


def _per_week(counts: DataFrame, cohort: str, first: str, name: str) -> DataFrame:
    """Number of buyers in each week from ``first`` to their last observed one, from counts of equal buyers."""
    weeks = F.explode(F.sequence(F.col(first), F.col("observed") - 1)).alias("week")
    spans = counts.where(F.col(first) < F.col("observed"))
    return spans.select(cohort, weeks, "n").groupBy(cohort, "week").agg(F.sum("n").alias(name))


def retention(buyers: DataFrame, meal_orders: DataFrame, cohort: str) -> DataFrame:
    """How each cohort's buyers order meals, week by week after their purchase.

    ``buyers`` counts those who have observed the week, ``active`` those of
    them who ordered in it, ``attached`` those who ordered in it or before;
    ``orders`` and ``meals`` are what they ordered in it.  Orders become one
    row per buyer and week before anything else, and buyers with equal
    weeks are counted before these are laid out.
    """
    placed = meal_orders.select("customer_id", F.col("order_time").cast("date").alias("day"), F.coalesce("order_size", F.lit(0)).alias("size"))
    who = buyers.select("customer_id", cohort, "start", "observed")
    mine = spread_join(placed, who, "customer_id", "inner", frequent_keys(placed, "customer_id"))
    week = F.floor(F.datediff("day", "start") / 7).cast("int")
    weekly = (
        mine.withColumn("week", week)
        .where((F.col("day") >= F.col("start")) & (F.col("week") < F.col("observed")))
        .groupBy("customer_id", cohort, "observed", "week")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("size").alias("meals"))
    )
    active = weekly.groupBy(cohort, "week").agg(F.count(F.lit(1)).alias("active"), F.sum("orders").alias("orders"), F.sum("meals").alias("meals"))
    joined = weekly.groupBy("customer_id", cohort, "observed").agg(F.min("week").alias("joined"))
    attached = joined.groupBy(cohort, "observed", "joined").agg(F.count(F.lit(1)).alias("n"))
    everyone = buyers.groupBy(cohort, "observed").agg(F.count(F.lit(1)).alias("n")).withColumn("bought", F.lit(0))
    counts = ["buyers", "active", "attached", "orders", "meals"]
    table = (
        _per_week(everyone, cohort, "bought", "buyers")
        .join(active, [cohort, "week"], "left")
        .join(_per_week(attached, cohort, "joined", "attached"), [cohort, "week"], "left")
    )
    return table.select(cohort, F.col("week").cast("bigint"), *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts))


def cohort_retention(
    customers: DataFrame, oven_orders: DataFrame, meal_orders: DataFrame, as_of: dt.date | str = EXAMPLE_AS_OF
) -> DataFrame:
    """Retention and attach rate of each month's oven buyers in the 79 weeks after their purchase."""
    as_of = as_date(as_of)
    counts = retention(oven_buyers(customers, oven_orders, as_of), meal_orders, "purchase_month")
    return counts.withColumns({"retention": F.col("active") / F.col("buyers"), "attach_rate": F.col("attached") / F.col("buyers")})


def project_meal_demand(sales: DataFrame, mix: DataFrame, curves: DataFrame) -> DataFrame:
    """Meals expected in each week from the ovens sold in that week and before.

    ``sales`` has ``week_start`` and ``ovens``; ``mix`` each cohort's
    ``share`` of the buyers; ``curves``, for each ``cohort`` and ``week``
    after the purchase, the ``attach_rate`` (share of buyers who order meals
    at all by then), the ``retention`` (share of those who order in that
    week) and ``meals_per_order`` of those who do.  A week that no curve
    reaches gets nothing.  Returns ``week_start`` and ``meals``.
    """
    per_oven = F.sum(F.col("share") * F.col("attach_rate") * F.col("retention") * F.col("meals_per_order"))
    kernel = curves.join(mix, "cohort").groupBy("week").agg(per_oven.alias("per_oven"))
    later = sales.select("week_start", "ovens", F.explode(F.sequence(F.lit(0), F.lit(WEEKS - 1))).alias("week"))
    due = F.date_add("week_start", F.col("week") * 7)
    return later.join(kernel.withColumn("week", F.col("week").cast("int")), "week").groupBy(due.alias("week_start")).agg(F.sum(F.col("ovens") * F.col("per_oven")).alias("meals"))


def meal_demand_projection(
    customers: DataFrame, oven_orders: DataFrame, meal_orders: DataFrame, as_of: dt.date | str = EXAMPLE_AS_OF, horizon: int = HORIZON
) -> DataFrame:
    """Weekly meal demand of oven buyers for ``horizon`` weeks from the Monday on or after ``as_of``.

    Past sales are the buyers won each week; the mean of the last
    ``RECENT_WEEKS`` is expected for the weeks to come.  Mix and curves are
    those observed for each oven.  ``from_past_sales`` is the part of the
    demand that doesn't hang on that expectation.
    """
    as_of = as_date(as_of)
    monday = as_of + dt.timedelta(days=-as_of.weekday() % 7)
    buyers = oven_buyers(customers, oven_orders, as_of)
    won = buyers.groupBy(F.trunc("start", "week").alias("week_start")).agg(F.count(F.lit(1)).cast("double").alias("ovens"))
    recent = won.where(F.col("week_start").between(F.lit(monday - dt.timedelta(weeks=RECENT_WEEKS)), F.lit(monday - dt.timedelta(days=1))))
    weeks = F.explode(F.array(*(F.lit(monday + dt.timedelta(weeks=i)) for i in range(horizon))))
    expected = recent.agg((F.coalesce(F.sum("ovens"), F.lit(0.0)) / RECENT_WEEKS).alias("ovens")).select(weeks.alias("week_start"), "ovens")
    by_oven = buyers.withColumnRenamed("oven", "cohort")
    mix = by_oven.groupBy("cohort").agg((F.count(F.lit(1)) / F.lit(max(1, buyers.count()))).alias("share"))
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    curves = retention(by_oven, meal_orders, "cohort").select(
        "cohort",
        "week",
        share("attached", "buyers").alias("attach_rate"),
        share("active", "attached").alias("retention"),
        share("meals", "active").alias("meals_per_order"),
    )
    past = project_meal_demand(won, mix, curves).withColumnRenamed("meals", "from_past_sales")
    new = project_meal_demand(expected, mix, curves).withColumnRenamed("meals", "from_expected_sales")
    parts = [F.coalesce(c, F.lit(0.0)).alias(c) for c in ("from_past_sales", "from_expected_sales")]
    projected = expected.select("week_start").join(past, "week_start", "left").join(new, "week_start", "left").select("week_start", *parts)
    return projected.withColumn("meals", F.col("from_past_sales") + F.col("from_expected_sales"))


# ---------------------------------------------------------------------------
# Jobs over a folder of raw tables
# ---------------------------------------------------------------------------

_TABLES = ("customers", "oven_orders", "meal_orders")


def run_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return cohort_retention(**read_tables(spark, root, *_TABLES))


def run_meal_demand_projection(spark: SparkSession, root: str) -> DataFrame:
    return meal_demand_projection(**read_tables(spark, root, *_TABLES))


# Reference SQL (DuckDB): retention as of 2026-01-01, buyer by buyer and week by week.
COHORT_RETENTION_SQL = """
WITH b AS (
  SELECT o.customer_id, CAST(MIN(order_time) AS DATE) AS start FROM oven_orders o
  JOIN customers c ON c.customer_id = o.customer_id AND NOT is_internal_account AND NOT is_employee
  WHERE status IN ('refunded', 'backordered', 'complete') AND order_time < TIMESTAMP '2026-01-01' GROUP BY 1
), w AS (
  SELECT customer_id, CAST(date_trunc('month', start) AS DATE) AS purchase_month, week, start + CAST(7 * week AS INTEGER) AS day
  FROM b, range(79) r(week) WHERE start + CAST(7 * week + 7 AS INTEGER) <= DATE '2026-01-01'
), a AS (
  SELECT w.customer_id, purchase_month, week, COUNT(m.meal_order_id) AS orders, COALESCE(SUM(m.order_size), 0) AS meals
  FROM w LEFT JOIN meal_orders m ON m.customer_id = w.customer_id AND CAST(m.order_time AS DATE) >= day AND CAST(m.order_time AS DATE) < day + 7
  GROUP BY 1, 2, 3
), t AS (
  SELECT *, MAX(orders) OVER (PARTITION BY customer_id ORDER BY week) > 0 AS joined FROM a
)
SELECT purchase_month, week, COUNT(*) AS buyers, COUNT(*) FILTER (orders > 0) AS active, COUNT(*) FILTER (joined) AS attached,
  CAST(SUM(orders) AS BIGINT) AS orders, CAST(SUM(meals) AS BIGINT) AS meals,
  COUNT(*) FILTER (orders > 0) / COUNT(*) AS retention, COUNT(*) FILTER (joined) / COUNT(*) AS attach_rate
FROM t GROUP BY 1, 2
"""
