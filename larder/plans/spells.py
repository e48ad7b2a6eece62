"""Spells of weekly meal orders: when customers order week after week, pause and come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.sources.tables import read_table


def order_spells(meal_orders: DataFrame) -> DataFrame:
    """One row per customer and longest run of terms with an order in each.

    ``skipped_before`` and ``skipped_after`` are the terms without an order
    to the neighbouring spells; after the latest spell they run up to the
    table's last term.  Orders without a term don't count.  Orders are added
    up per customer and term before the shuffle, so that a busy account is
    no more than one row per term to the windows.
    """
    termed = meal_orders.where(F.col("term_id").isNotNull())
    terms = termed.groupBy("customer_id", "term_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_size").alias("meals"), F.sum("meal_arr").alias("revenue")
    )
    # Consecutive terms keep the same distance to their position.
    run = F.col("term_id") - F.row_number().over(Window.partitionBy("customer_id").orderBy("term_id"))
    spells = terms.withColumn("run", run).groupBy("customer_id", "run").agg(
        F.min("term_id").alias("first_term"),
        F.max("term_id").alias("last_term"),
        F.sum("orders").alias("orders"),
        F.coalesce(F.sum("meals"), F.lit(0)).cast("bigint").alias("meals"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
    )
    in_order = Window.partitionBy("customer_id").orderBy("first_term")
    after_all = termed.agg(F.max("term_id") + 1).scalar()
    following = F.coalesce(F.lead("first_term").over(in_order), after_all)
    return spells.select(
        "customer_id", "first_term", "last_term", "orders", "meals", "revenue",
        (F.col("first_term") - F.lag("last_term").over(in_order) - 1).alias("skipped_before"),
        (following - F.col("last_term") - 1).alias("skipped_after"),
    )


def run_order_spells(spark: SparkSession, root: str) -> DataFrame:
    return order_spells(read_table(spark, root, "meal_orders"))


ORDER_SPELLS_SQL = """
WITH t AS (
  SELECT DISTINCT customer_id, term_id FROM meal_orders WHERE term_id IS NOT NULL
), starts AS (
  SELECT customer_id, term_id AS first_term FROM t
  WHERE NOT EXISTS (SELECT 1 FROM t p WHERE p.customer_id IS NOT DISTINCT FROM t.customer_id AND p.term_id = t.term_id - 1)
), spans AS (
  SELECT s.customer_id, first_term, lead(first_term) OVER (PARTITION BY s.customer_id ORDER BY first_term) AS next_term
  FROM starts s
), spells AS (
  SELECT s.customer_id, s.first_term, s.next_term, MAX(o.term_id) AS last_term, COUNT(*) AS orders,
    SUM(coalesce(o.order_size, 0)) AS meals, SUM(coalesce(o.meal_arr, 0)) AS revenue
  FROM spans s JOIN meal_orders o ON o.customer_id IS NOT DISTINCT FROM s.customer_id
    AND o.term_id >= s.first_term AND (s.next_term IS NULL OR o.term_id < s.next_term)
  GROUP BY ALL
)
SELECT customer_id, first_term, last_term, orders, CAST(meals AS BIGINT) AS meals, revenue,
  first_term - 1 - lag(last_term) OVER (PARTITION BY customer_id ORDER BY first_term) AS skipped_before,
  coalesce(next_term - 1, (SELECT MAX(term_id) FROM meal_orders)) - last_term AS skipped_after
FROM spells
"""
