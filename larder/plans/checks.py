"""Table maintenance checks: source freshness and data tests.

Freshness grades how old each raw table's newest row is against warn and
error ages.  Data tests count the rows that break a rule (unique keys,
known references, required values, no exact repeats).  Each check is one
aggregate over its table -- partial aggregation happens before any
shuffle, and reference checks are anti-joins -- and the per-check rows are
stacked into one small report.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.dates import timestamp_literal
from larder.operators.relational import stack
from larder.plans.logs import event_time_utc
from larder.sources import catalog, versions
from larder.sources.tables import read_tables

DEFAULT_WARN_HOURS = 24.0
DEFAULT_ERROR_HOURS = 72.0

# Clock of the registered freshness example.
EXAMPLE_AS_OF = dt.datetime(2026, 1, 2, 0, 0, 0)


@dataclass(frozen=True)
class LoadedAt:
    """Where a table records when a row arrived: a timestamp column or epoch milliseconds."""

    table: str
    column: str
    epoch_ms: bool = False

    def expr(self) -> Column:
        c = F.col(self.column)
        return event_time_utc(c) if self.epoch_ms else c.cast("timestamp_ntz")


# Loaded-at column of each raw table.
LOADED_AT = (
    LoadedAt("oven_orders", "order_time"),
    LoadedAt("meal_orders", "order_time"),
    LoadedAt("shipments", "shipped_at"),
    LoadedAt("survey_responses", "responded_at"),
    LoadedAt("form_responses", "submitted_at"),
    LoadedAt("tickets", "created_at"),
    LoadedAt("log_events", "timestamp", epoch_ms=True),
)


def source_freshness(
    tables: dict[str, DataFrame],
    as_of: dt.datetime,
    specs=LOADED_AT,
    warn_hours: float = DEFAULT_WARN_HOURS,
    error_hours: float = DEFAULT_ERROR_HOURS,
) -> DataFrame:
    """One row per table: newest loaded-at value, its age in hours and pass/warn/error.

    A table with no value at all is an error.
    """
    parts = []
    for spec in specs:
        newest = tables[spec.table].agg(F.max(spec.expr()).alias("newest"))
        parts.append(newest.select(F.lit(spec.table).alias("table_name"), "newest"))
    return grade_freshness(stack(*parts), as_of, warn_hours, error_hours)


def grade_freshness(
    newest: DataFrame, as_of: dt.datetime, warn_hours: float = DEFAULT_WARN_HOURS, error_hours: float = DEFAULT_ERROR_HOURS
) -> DataFrame:
    """Add ``age_hours`` and ``status`` to each table's ``newest`` time."""
    clock = timestamp_literal(as_of)
    age = F.timestamp_diff("MICROSECOND", F.col("newest"), clock).cast("double") / F.lit(3.6e9)
    status = (
        F.when(F.col("age_hours").isNull(), F.lit("error"))
        .when(F.col("age_hours") <= warn_hours, F.lit("pass"))
        .when(F.col("age_hours") <= error_hours, F.lit("warn"))
        .otherwise(F.lit("error"))
    )
    return newest.withColumn("age_hours", age).withColumn("status", status)


def measure_parts(spark: SparkSession, table: str, results_table: str, measures: dict[str, Column]) -> DataFrame:
    """One row for each part of a versioned table with these aggregates of its rows.

    Results are kept in ``results_table`` (one for each table and set of
    measures), so a daily run reads only the parts that were loaded or
    rewritten since.  Parts that are gone no longer count, and an empty part
    has no row.  Merge the rows with the aggregate that fits: maxima by
    ``max``, counts by ``sum``.
    """
    parts = versions.current_version(spark, table).parts
    known: set[str] = set()
    if catalog.table_exists(spark, results_table):
        known = {row.part for row in spark.table(results_table).select("part").collect()}
    if new := parts - known:
        rows = versions.rows_of(spark, table, new)
        measured = rows.groupBy(versions.PART).agg(*(measure.alias(name) for name, measure in measures.items()))
        results = measured.withColumnRenamed(versions.PART, "part")
        versions.declare(spark, results_table, results.schema)
        versions.append(results, results_table)
    return spark.table(results_table).where(F.col("part").isin(*parts))


def daily_freshness(
    spark: SparkSession, tables: dict[str, str], results_database: str, as_of: dt.datetime, specs=LOADED_AT
) -> DataFrame:
    """``source_freshness`` of versioned tables (label to catalog name) that reads only new parts."""
    parts = []
    for spec in specs:
        results = measure_parts(spark, tables[spec.table], f"{results_database}.{spec.table}_newest", {"newest": F.max(spec.expr())})
        parts.append(results.agg(F.max("newest").alias("newest")).select(F.lit(spec.table).alias("table_name"), "newest"))
    return grade_freshness(stack(*parts), as_of)


def daily_violations(spark: SparkSession, table: str, results_table: str, violations: dict[str, Column]) -> DataFrame:
    """One report row for each named condition that no row of a versioned table should meet; reads only new parts."""
    counts = measure_parts(spark, table, results_table, {name: F.count_if(condition) for name, condition in violations.items()})
    return stack(*(check_row(name, counts.agg(F.sum(name).alias("n"))) for name in violations))


def check_row(name: str, violations: DataFrame) -> DataFrame:
    """Report row of one check from a one-row DataFrame holding ``n``."""
    return violations.select(
        F.lit(name).alias("check_name"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("violations"),
    ).withColumn("passed", F.col("violations") == 0)


def count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def duplicate_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Rows whose non-NULL key occurs more than once (all copies count)."""
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("c"))
    return per_key.agg(F.sum(F.when(F.col("c") > 1, F.col("c"))).alias("n"))


def repeated_rows(df: DataFrame) -> DataFrame:
    """Copies beyond the first of every exactly repeated row."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("c"))
    return per_row.agg(F.sum(F.col("c") - 1).alias("n"))


def data_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Violating-row counts of the standard data tests over the raw tables."""
    customers = tables["customers"].select("customer_id")
    oven = tables["oven_orders"].select(F.lit("oven").alias("order_kind"), F.col("oven_order_id").alias("order_id"), "customer_id")
    meal = tables["meal_orders"].select(F.lit("meal").alias("order_kind"), F.col("meal_order_id").alias("order_id"), "customer_id")
    orders = oven.unionByName(meal)
    checks = [
        check_row("customer_id_unique", duplicate_key_rows(customers, "customer_id")),
        check_row("order_customer_known", count_rows(orders.join(customers, "customer_id", "left_anti"))),
        check_row(
            "shipment_order_known",
            count_rows(
                tables["shipments"].select("order_kind", "order_id").join(
                    orders.select("order_kind", "order_id"), ["order_kind", "order_id"], "left_anti"
                )
            ),
        ),
        check_row("meal_term_present", tables["meal_orders"].agg(F.count_if(F.col("term_id").isNull()).alias("n"))),
        check_row("address_once", repeated_rows(tables["addresses"])),
        check_row("log_once", repeated_rows(tables["log_events"])),
    ]
    return stack(*checks)


# ---------------------------------------------------------------------------
# Jobs over a folder of raw tables
# ---------------------------------------------------------------------------


def run_source_freshness(spark: SparkSession, root: str, as_of: dt.datetime = EXAMPLE_AS_OF) -> DataFrame:
    tables = read_tables(spark, root, *[s.table for s in LOADED_AT])
    return source_freshness(tables, as_of)


def run_data_checks(spark: SparkSession, root: str) -> DataFrame:
    tables = read_tables(spark, root, "customers", "addresses", "oven_orders", "meal_orders", "shipments", "log_events")
    return data_checks(tables)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above.
# ---------------------------------------------------------------------------

# Freshness at 2026-01-02 00:00 with warn 24 h and error 72 h.
SOURCE_FRESHNESS_SQL = """
WITH n AS (
  SELECT 'oven_orders' AS table_name, MAX(order_time) AS newest FROM oven_orders
  UNION ALL SELECT 'meal_orders', MAX(order_time) FROM meal_orders
  UNION ALL SELECT 'shipments', MAX(shipped_at) FROM shipments
  UNION ALL SELECT 'survey_responses', MAX(responded_at) FROM survey_responses
  UNION ALL SELECT 'form_responses', MAX(submitted_at) FROM form_responses
  UNION ALL SELECT 'tickets', MAX(created_at) FROM tickets
  UNION ALL SELECT 'log_events', MAX(TIMESTAMP '1970-01-01' + to_milliseconds(timestamp)) FROM log_events
), a AS (
  SELECT table_name, newest,
    CAST(epoch_us(TIMESTAMP '2026-01-02 00:00:00') - epoch_us(newest) AS DOUBLE) / 3.6e9 AS age_hours
  FROM n
)
SELECT table_name, newest, age_hours,
  CASE WHEN age_hours IS NULL THEN 'error' WHEN age_hours <= 24 THEN 'pass'
       WHEN age_hours <= 72 THEN 'warn' ELSE 'error' END AS status
FROM a
"""

DATA_CHECKS_SQL = """
WITH o AS (
  SELECT 'oven' AS kind, oven_order_id AS order_id, customer_id FROM oven_orders
  UNION ALL SELECT 'meal', meal_order_id, customer_id FROM meal_orders
), c AS (
  SELECT 'customer_id_unique' AS check_name,
    (SELECT COALESCE(SUM(c), 0) FROM (SELECT COUNT(*) AS c FROM customers WHERE customer_id IS NOT NULL
      GROUP BY customer_id HAVING COUNT(*) > 1)) AS violations
  UNION ALL SELECT 'order_customer_known',
    (SELECT COUNT(*) FROM o WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id))
  UNION ALL SELECT 'shipment_order_known',
    (SELECT COUNT(*) FROM shipments s WHERE NOT EXISTS
      (SELECT 1 FROM o WHERE o.order_id = s.order_id AND o.kind = s.order_kind))
  UNION ALL SELECT 'meal_term_present', (SELECT COUNT(*) FROM meal_orders WHERE term_id IS NULL)
  UNION ALL SELECT 'address_once', (SELECT COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM addresses)) FROM addresses)
  UNION ALL SELECT 'log_once', (SELECT COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM log_events)) FROM log_events)
)
SELECT check_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM c
"""
