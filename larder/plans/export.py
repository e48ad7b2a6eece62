"""Weekly order export for the direct-mail partner.

Every Monday the partner receives last reporting week's oven and meal orders
of contactable customers: one row per shipment in a fixed 28-column layout,
written as a CSV named after the week.  The module also holds the pieces the
export is made of (eligibility, first survey channel, order/shipment join,
week selection) and two reports built from them: a multi-week backfill and
the list of orders no weekly export ever delivers (Sunday orders).

Plan shape: the week's date range is a literal range predicate on the bare
``order_time`` column, so it is pushed into both order scans.  Each order
kind joins its own shipments on ``order_id`` (a selective build side that
lets Spark prune the shipment scan with a runtime filter), the two kinds
are stacked, and customers and survey answers are joined once on
``customer_id``.  No side is forced to broadcast: adaptive execution picks
the strategy from measured sizes and splits the skewed test-kitchen key.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from larder.functions import dates
from larder.operators.skew import frequent_keys, spread_join
from larder.operators.relational import attach_optional, conform_layout
from larder.sources.files import write_named_files
from larder.sources.scratch import checkpoint_root
from larder.sources.tables import read_tables

# Oven order statuses that count as a sale for the partner (exact match).
EXPORTED_OVEN_STATUSES = ("refunded", "backordered", "complete")

# The partner's 28-column layout, in file order.
EXPORT_COLUMNS = (
    "customer_number",
    "billing_first_name",
    "billing_last_name",
    "billing_company_name",
    "billing_primary_address",
    "billing_xline_address",
    "billing_city",
    "billing_state",
    "billing_zipcode",
    "shipping_first_name",
    "shipping_last_name",
    "shipping_company_name",
    "shipping_primary_address",
    "shipping_xline_address",
    "shipping_city",
    "shipping_state",
    "shipping_zipcode",
    "email_address",
    "order_number",
    "date_of_activity",
    "line_item_demand",
    "units",
    "channel_indicator",
    "sku",
    "item_description",
    "size",
    "category",
    "sub_category",
)

EXPORT_TABLES = ("customers", "oven_orders", "meal_orders", "shipments", "survey_responses")

# Run date of the registered example job: the export delivered on Monday 2025-06-09
# covers Monday 2025-06-02 to Saturday 2025-06-07.
EXAMPLE_RUN_DATE = dt.date(2025, 6, 9)
# Range of the registered backfill example: every week closing in the first half of 2025.
EXAMPLE_BACKFILL_FROM = dt.date(2025, 1, 1)
EXAMPLE_BACKFILL_TO = dt.date(2025, 6, 30)
# Range of the registered delivery example.
EXAMPLE_DELIVERY_FROM = dt.date(2024, 1, 1)
EXAMPLE_DELIVERY_TO = dt.date(2025, 12, 31)

_MONEY = "decimal(18,2)"


def is_contactable() -> Column:
    """Neither an internal account nor an employee; a NULL flag excludes the row."""
    return (F.col("is_internal_account") == F.lit(False)) & (F.col("is_employee") == F.lit(False))


def eligible_customers(customers: DataFrame) -> DataFrame:
    """Customers who may be contacted, columns copied unchanged."""
    return customers.where(is_contactable()).select("customer_id", "first_name", "last_name", "email")


def first_answers(survey_responses: DataFrame) -> DataFrame:
    """Survey rows that are a customer's first answer (``nth = 1``); several may exist."""
    return survey_responses.where(F.col("nth") == 1).select(
        "customer_id", F.col("first_exposure_source").alias("channel")
    )


def first_touch_channel(customers: DataFrame, survey_responses: DataFrame) -> DataFrame:
    """Each customer with the channel of every first survey answer (NULL when none)."""
    return attach_optional(customers.select("customer_id"), first_answers(survey_responses), "customer_id")


def oven_order_rows(oven_orders: DataFrame, exported_only: bool) -> DataFrame:
    """Oven orders in the common order shape; ``exported_only`` applies the status rule."""
    src = oven_orders
    if exported_only:
        src = src.where(F.col("status").isin(*EXPORTED_OVEN_STATUSES))
    return src.select(
        F.lit("oven").alias("order_kind"),
        F.col("oven_order_id").alias("order_id"),
        "customer_id",
        "order_time",
        F.col("oven_purchase_price").cast(_MONEY).alias("line_item_demand"),
        F.lit(1).cast("bigint").alias("units"),
        F.col("oven_order_sku").alias("sku"),
        F.lit("oven order").alias("item_description"),
        F.lit("oven").alias("category"),
    )


def meal_order_rows(meal_orders: DataFrame) -> DataFrame:
    """Meal-kit orders in the common order shape; the SKU is the term id as text."""
    return meal_orders.select(
        F.lit("meal").alias("order_kind"),
        F.col("meal_order_id").alias("order_id"),
        "customer_id",
        "order_time",
        F.col("meal_arr").cast(_MONEY).alias("line_item_demand"),
        F.col("order_size").cast("bigint").alias("units"),
        F.col("term_id").cast("string").alias("sku"),
        F.lit("meals order").alias("item_description"),
        F.lit("meals").alias("category"),
    )


_SHIPMENT_COLUMNS = (
    "order_id",
    "destination_name",
    "destination_address_line1",
    "destination_address_line2",
    "destination_city",
    "destination_state",
    "destination_zip_cd",
)


def _shipments_of(shipments: DataFrame, kind: str, columns=_SHIPMENT_COLUMNS) -> DataFrame:
    return shipments.where(F.col("order_kind") == kind).select(*columns)


def shipped_orders(
    oven_rows: DataFrame, meal_rows: DataFrame, shipments: DataFrame, columns=_SHIPMENT_COLUMNS
) -> DataFrame:
    """One row per shipment of each order, both kinds stacked (duplicates kept)."""
    oven = oven_rows.join(_shipments_of(shipments, "oven", columns), "order_id")
    meal = meal_rows.join(_shipments_of(shipments, "meal", columns), "order_id")
    return oven.unionByName(meal)


# Types of the layout columns; the columns not listed are text.
_EXPORT_TYPES = {
    "customer_number": "bigint",
    "order_number": "bigint",
    "date_of_activity": "timestamp_ntz",
    "line_item_demand": _MONEY,
    "units": "bigint",
}
EXPORT_LAYOUT = [(c, _EXPORT_TYPES.get(c, "string")) for c in EXPORT_COLUMNS]

# Where each filled layout column comes from; the other twelve are always NULL.
EXPORT_MAPPING = {
    "customer_number": "customer_id",
    "shipping_last_name": "destination_name",
    "shipping_primary_address": "destination_address_line1",
    "shipping_xline_address": "destination_address_line2",
    "shipping_city": "destination_city",
    "shipping_state": "destination_state",
    "shipping_zipcode": "destination_zip_cd",
    "email_address": "email",
    "order_number": "order_id",
    "date_of_activity": "order_time",
    "line_item_demand": "line_item_demand",
    "units": "units",
    "channel_indicator": "channel",
    "sku": "sku",
    "item_description": "item_description",
    "category": "category",
}


def conform_export_layout(rows: DataFrame) -> DataFrame:
    """Rename and pad joined rows into the partner's 28-column layout (typed NULLs elsewhere)."""
    return conform_layout(rows, EXPORT_LAYOUT, EXPORT_MAPPING)


def _export_rows(tables: dict[str, DataFrame], order_filter: Column) -> DataFrame:
    oven = oven_order_rows(tables["oven_orders"].where(order_filter), exported_only=True)
    meal = meal_order_rows(tables["meal_orders"].where(order_filter))
    shipped = shipped_orders(oven, meal, tables["shipments"])
    people = eligible_customers(tables["customers"]).select("customer_id", "email")
    # Customers get their channels first, so that the orders, with their busiest accounts, are joined to them once.
    reached = attach_optional(people, first_answers(tables["survey_responses"]), "customer_id")
    frequent = frequent_keys(oven.select("customer_id").unionByName(meal.select("customer_id")), "customer_id")
    return spread_join(shipped, reached, "customer_id", "inner", frequent)


def weekly_order_export(
    tables: dict[str, DataFrame], run_date: dt.date | str, include_end: bool = False
) -> DataFrame:
    """Last reporting week's eligible orders in the partner layout, one row per shipment.

    Oven orders count with status exactly refunded, backordered or complete;
    meal orders count whatever their status.  An order repeats once per
    shipment and once per first survey answer of its customer.
    """
    window = dates.in_reporting_week(F.col("order_time"), run_date, include_end)
    return conform_export_layout(_export_rows(tables, window))


def order_export_backfill(
    tables: dict[str, DataFrame], from_date: dt.date | str, to_date: dt.date | str
) -> DataFrame:
    """The weekly export of every week whose closing Sunday lies in ``[from_date, to_date]``.

    Computed in one pass instead of one job per week: each order is tagged
    with the Sunday that closes its week, and the scan is bounded by the
    first week's start and the last week's end.  Sunday orders belong to no
    week, exactly as in the single-week export.
    """
    first_end = dates.first_sunday_on_or_after(from_date)
    last_end = dates.week_end(to_date)
    if last_end < first_end:
        bounds = F.lit(False)
    else:
        lower = first_end - dt.timedelta(days=6)
        bounds = (F.col("order_time") >= dates.midnight(lower)) & (
            F.col("order_time") < dates.midnight(last_end)
        )
    order_filter = bounds & ~dates.is_sunday(F.col("order_time"))
    laid_out = conform_export_layout(_export_rows(tables, order_filter))
    week_start = F.date_sub(dates.sunday_week_end(F.col("date_of_activity")), 6)
    return laid_out.select(week_start.alias("week_start"), *EXPORT_COLUMNS)


def reporting_week_orders(
    oven_orders: DataFrame,
    meal_orders: DataFrame,
    run_date: dt.date | str,
    include_end: bool = False,
) -> DataFrame:
    """Orders of both kinds placed in the reporting week of ``run_date`` (no status rule)."""
    start, end, _ = dates.reporting_week(run_date, include_end)
    window = dates.in_reporting_week(F.col("order_time"), run_date, include_end)
    cols = ["order_kind", "order_id", "customer_id", "order_time"]
    oven = oven_order_rows(oven_orders.where(window), exported_only=False).select(*cols)
    meal = meal_order_rows(meal_orders.where(window)).select(*cols)
    return oven.unionByName(meal).select(
        *cols, F.lit(start).alias("week_start"), F.lit(end).alias("week_end")
    )


def order_shipments(
    customers: DataFrame, oven_orders: DataFrame, meal_orders: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Every shipment with its order and that order's (existing) customer."""
    cols = ["order_id", "customer_id", "order_time"]
    oven = oven_order_rows(oven_orders, exported_only=False).select(*cols)
    meal = meal_order_rows(meal_orders).select(*cols)
    ship_cols = ("order_id", "shipment_id", "order_kind", "shipped_at", "destination_zip_cd")
    shipped = shipped_orders(oven, meal, shipments, columns=ship_cols)
    frequent = frequent_keys(oven.select("customer_id").unionByName(meal.select("customer_id")), "customer_id")
    return spread_join(shipped, customers.select("customer_id"), "customer_id", "left_semi", frequent).select(
        "shipment_id", "order_id", "order_kind", "customer_id", "order_time", "shipped_at",
        "destination_zip_cd",
    )


def unexported_orders(
    customers: DataFrame, oven_orders: DataFrame, meal_orders: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Eligible, shipped orders placed on a Sunday: no weekly export ever delivers them.

    Shipments only prove existence here, so they enter as a semi-join on
    the (kind, order id) key and an order with many shipments stays one row.
    """
    sunday = dates.is_sunday(F.col("order_time"))
    cols = ["order_kind", "order_id", "customer_id", "order_time"]
    oven = oven_order_rows(oven_orders.where(sunday), exported_only=True).select(*cols)
    meal = meal_order_rows(meal_orders.where(sunday)).select(*cols)
    orders = oven.unionByName(meal)
    shipped_keys = shipments.select("order_kind", "order_id")
    people = eligible_customers(customers).select("customer_id")
    return orders.join(shipped_keys, ["order_kind", "order_id"], "left_semi").join(
        people, "customer_id", "left_semi"
    ).select(*cols)


# ---------------------------------------------------------------------------
# CSV rendering and delivery
# ---------------------------------------------------------------------------

# Options that make Spark's CSV writer emit standard CSV: quotes doubled
# (not backslash-escaped), values untrimmed, NULL as an empty field and an
# empty string as "".
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    # No comment character: otherwise a value starting with '#' would be quoted.
    "comment": "\u0001",
}


def export_name(start: dt.date, end: dt.date) -> str:
    """Folder name of one week's export, holding its start and end dates."""
    return f"order_export_{start:%Y%m%d}_{end:%Y%m%d}"


def csv_lines(df: DataFrame) -> DataFrame:
    """Render rows as CSV text lines, header first, as the partner's file holds them.

    Each row becomes one ``line`` via the JVM-side ``to_csv`` with the same
    options as the file writer; the header is one extra row.
    """
    header = df.sparkSession.range(1).select(F.lit(csv_header(df.columns)).alias("line"))
    return header.unionByName(df.select(csv_line(df.columns).alias("line")))


def csv_line(columns: Sequence[str]) -> Column:
    """The columns of a row as one CSV record."""
    options = {k: v for k, v in CSV_WRITE_OPTIONS.items() if k not in ("header", "encoding")}
    line = F.to_csv(F.struct(*columns), options)
    if len(columns) == 1:
        # A single NULL field renders as an empty line, which to_csv cannot return.
        line = F.when(F.col(columns[0]).isNull(), F.lit("")).otherwise(line)
    return line


def csv_header(columns: Sequence[str]) -> str:
    return ",".join(_quote_header(c) for c in columns)


def _quote_header(name: str) -> str:
    if any(ch in name for ch in ',"\r\n'):
        return '"' + name.replace('"', '""') + '"'
    return name


def write_csv_export(df: DataFrame, out_dir: str, start: dt.date, end: dt.date) -> str:
    """Write one week's export as a header CSV folder named with its dates.

    The week's folder is overwritten, so a rerun replaces the earlier copy
    of the same week (and nothing else under ``out_dir``); an empty week
    still produces a header-only file.  Each part file starts with the
    header line.
    """
    path = f"{out_dir.rstrip('/')}/{export_name(start, end)}"
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """The rows of written exports with their types; an empty text stays apart from NULL."""
    reading = {"multiLine": "true", "lineSep": "\n", "nullValue": "\u0000", "emptyValue": ""}
    schema = ", ".join(f"{name} {kind}" for name, kind in EXPORT_LAYOUT)
    return spark.read.options(**CSV_WRITE_OPTIONS | reading).schema(schema).csv(path)


def reporting_weeks(from_date: dt.date | str, to_date: dt.date | str) -> list[dt.date]:
    """First days of the reporting weeks whose closing Sunday lies in ``[from_date, to_date]``."""
    first_end = dates.first_sunday_on_or_after(from_date)
    count = (dates.week_end(to_date) - first_end).days // 7 + 1
    return [first_end + dt.timedelta(days=7 * i - 6) for i in range(count)]


def write_backfill(df: DataFrame, out_dir: str, from_date: dt.date | str, to_date: dt.date | str) -> None:
    """Write the backfill of a date range as one CSV folder per week, ``week=<start>_<end>``.

    Every week of the range is replaced, and no other: a week that has no
    rows (any more) becomes a header-only file.
    """
    weeks = {f"{s:%Y%m%d}_{s + dt.timedelta(days=6):%Y%m%d}": s for s in reporting_weeks(from_date, to_date)}
    if not weeks:
        return
    filled = Observation()
    week = F.concat(
        F.date_format("week_start", "yyyyMMdd"), F.lit("_"), F.date_format(F.date_add("week_start", 6), "yyyyMMdd")
    )
    counts = [F.count_if(F.col("week_start") == F.lit(start)).alias(name) for name, start in weeks.items()]
    (
        df.observe(filled, *counts)
        .withColumn("week", week)
        .drop("week_start")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_WRITE_OPTIONS)
        .partitionBy("week")
        .csv(out_dir)
    )
    nothing = df.sparkSession.createDataFrame([], df.drop("week_start").schema).coalesce(1)
    for name, rows in filled.get.items():
        if rows == 0:
            nothing.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(f"{out_dir.rstrip('/')}/week={name}")


def deliver_weekly_files(
    tables: dict[str, DataFrame], out_dir: str, from_date: dt.date | str, to_date: dt.date | str
) -> None:
    """Write each reporting week's export as the one plain CSV file that the partner receives.

    All weeks are selected in one pass.  A week's file starts with the
    header, also if nothing follows; it replaces the week's earlier file and
    appears only when complete.
    """
    spark = tables["customers"].sparkSession
    starts = reporting_weeks(from_date, to_date)
    weeks = spark.createDataFrame([(s,) for s in starts], "week_start date")
    name = F.concat(
        F.lit("Direct_Mail_"), F.col("week_start").cast("string"), F.lit("-"),
        F.date_add("week_start", 6).cast("string"), F.lit(".csv"),
    ).alias("file")
    header = weeks.select(name, F.lit(0).alias("ord"), F.lit(csv_header(EXPORT_COLUMNS)).alias("line"))
    body = order_export_backfill(tables, from_date, to_date).select(
        name, F.lit(1).alias("ord"), csv_line(EXPORT_COLUMNS).alias("line")
    )
    write_named_files(header.unionByName(body), out_dir)


def deliver_week(export: DataFrame, out_dir: str, start: dt.date, end: dt.date) -> None:
    """Write one week's export as the plain CSV file that the partner receives, in place of the week's earlier file."""
    file = F.lit(f"Direct_Mail_{start}-{end}.csv").alias("file")
    header = export.sparkSession.range(1).select(file, F.lit(0).alias("ord"), F.lit(csv_header(export.columns)).alias("line"))
    body = export.select(file, F.lit(1).alias("ord"), csv_line(export.columns).alias("line"))
    write_named_files(header.unionByName(body), out_dir)


def delivered_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The delivered files' fields as text, headers included, with ``file_name`` and the ``position`` in it."""
    options = CSV_WRITE_OPTIONS | {"header": "false", "multiLine": "true", "lineSep": "\n", "nullValue": "\u0000", "emptyValue": ""}
    schema = ", ".join(f"{c} string" for c in EXPORT_COLUMNS)
    rows = spark.read.options(**options).option("pathGlobFilter", "Direct_Mail_*.csv").schema(schema).csv(out_dir)
    # A record may span lines, so one task reads a file from its start to its end.
    return rows.select(F.col("_metadata.file_name").alias("file_name"), F.monotonically_increasing_id().alias("position"), *EXPORT_COLUMNS)


def delivered_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """The records of the delivered files as text, headers included."""
    return delivered_rows(spark, out_dir).select("file_name", csv_line(EXPORT_COLUMNS).alias("record"))


# ---------------------------------------------------------------------------
# Jobs over a folder of raw tables
# ---------------------------------------------------------------------------


def run_weekly_order_export(
    spark: SparkSession, root: str, run_date: dt.date | str = EXAMPLE_RUN_DATE,
    include_end: bool = False,
) -> DataFrame:
    return weekly_order_export(read_tables(spark, root, *EXPORT_TABLES), run_date, include_end)


def run_order_export_backfill(
    spark: SparkSession, root: str, from_date: dt.date | str = EXAMPLE_BACKFILL_FROM,
    to_date: dt.date | str = EXAMPLE_BACKFILL_TO,
) -> DataFrame:
    return order_export_backfill(read_tables(spark, root, *EXPORT_TABLES), from_date, to_date)


def run_order_export_csv(
    spark: SparkSession, root: str, run_date: dt.date | str = EXAMPLE_RUN_DATE,
    include_end: bool = False,
) -> DataFrame:
    return csv_lines(run_weekly_order_export(spark, root, run_date, include_end))


def _export_folder(spark: SparkSession, out_dir: str | None) -> str:
    """``out_dir``, or a new folder for shared work files."""
    return out_dir or f"{checkpoint_root(spark)}/order-export-{uuid.uuid4().hex}"


def run_written_week(
    spark: SparkSession, root: str, run_date: dt.date | str = EXAMPLE_RUN_DATE, out_dir: str | None = None
) -> DataFrame:
    """Write last week's export to its dated folder and read it back."""
    start, end, _ = dates.reporting_week(run_date)
    return read_csv_export(spark, write_csv_export(run_weekly_order_export(spark, root, run_date), _export_folder(spark, out_dir), start, end))


def run_written_backfill(
    spark: SparkSession, root: str, from_date: dt.date | str = EXAMPLE_BACKFILL_FROM,
    to_date: dt.date | str = EXAMPLE_BACKFILL_TO, out_dir: str | None = None,
) -> DataFrame:
    """Write the export of every week in the range to its own folder and read all of them back."""
    folder = _export_folder(spark, out_dir)
    write_backfill(run_order_export_backfill(spark, root, from_date, to_date), folder, from_date, to_date)
    week = F.regexp_extract(F.col("_metadata.file_path"), "week=([0-9]{8})_", 1)
    rows = read_csv_export(spark, f"{folder}/week=*")
    return rows.select(F.to_date(week, "yyyyMMdd").alias("week_start"), *EXPORT_COLUMNS)


def run_written_csv(
    spark: SparkSession, root: str, run_date: dt.date | str = EXAMPLE_RUN_DATE, out_dir: str | None = None
) -> DataFrame:
    """Deliver last week's CSV file and read its records back, the header among them."""
    folder = _export_folder(spark, out_dir)
    start, end, _ = dates.reporting_week(run_date)
    deliver_week(run_weekly_order_export(spark, root, run_date), folder, start, end)
    return delivered_records(spark, folder).select(F.col("record").alias("line"))


def run_weekly_order_export_delivery(
    spark: SparkSession, root: str, from_date: dt.date | str = EXAMPLE_DELIVERY_FROM,
    to_date: dt.date | str = EXAMPLE_DELIVERY_TO, out_dir: str | None = None,
) -> DataFrame:
    """Deliver the weeks' files to ``out_dir`` (default: a new folder for shared work files) and read them back."""
    out_dir = _export_folder(spark, out_dir)
    deliver_weekly_files(read_tables(spark, root, *EXPORT_TABLES), out_dir, from_date, to_date)
    return delivered_records(spark, out_dir)


def run_eligible_customers(spark: SparkSession, root: str) -> DataFrame:
    return eligible_customers(read_tables(spark, root, "customers")["customers"])


def run_first_touch_channel(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "customers", "survey_responses")
    return first_touch_channel(t["customers"], t["survey_responses"])


def run_order_shipments(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "customers", "oven_orders", "meal_orders", "shipments")
    return order_shipments(t["customers"], t["oven_orders"], t["meal_orders"], t["shipments"])


def run_reporting_week_orders(
    spark: SparkSession, root: str, run_date: dt.date | str = EXAMPLE_RUN_DATE,
    include_end: bool = False,
) -> DataFrame:
    t = read_tables(spark, root, "oven_orders", "meal_orders")
    return reporting_week_orders(t["oven_orders"], t["meal_orders"], run_date, include_end)


def run_unexported_orders(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "customers", "oven_orders", "meal_orders", "shipments")
    return unexported_orders(t["customers"], t["oven_orders"], t["meal_orders"], t["shipments"])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the example jobs above, used by the tests to
# check the Spark plans against an independent engine.
# ---------------------------------------------------------------------------

_EXPORT_ROWS_SQL = """
WITH people AS (
  SELECT customer_id, email FROM customers
  WHERE is_internal_account = false AND is_employee = false
), firsts AS (
  SELECT customer_id, first_exposure_source AS channel FROM survey_responses WHERE nth = 1
), o AS (
  SELECT 'oven' AS kind, oven_order_id AS order_id, customer_id, order_time,
         CAST(oven_purchase_price AS DECIMAL(18,2)) AS demand, CAST(1 AS BIGINT) AS units,
         oven_order_sku AS sku, 'oven order' AS item_description, 'oven' AS category
  FROM oven_orders WHERE status IN ('refunded', 'backordered', 'complete')
  UNION ALL
  SELECT 'meal', meal_order_id, customer_id, order_time, CAST(meal_arr AS DECIMAL(18,2)),
         order_size, CAST(term_id AS VARCHAR), 'meals order', 'meals'
  FROM meal_orders
)
SELECT o.customer_id AS customer_number,
  NULL::VARCHAR AS billing_first_name, NULL::VARCHAR AS billing_last_name,
  NULL::VARCHAR AS billing_company_name, NULL::VARCHAR AS billing_primary_address,
  NULL::VARCHAR AS billing_xline_address, NULL::VARCHAR AS billing_city,
  NULL::VARCHAR AS billing_state, NULL::VARCHAR AS billing_zipcode,
  NULL::VARCHAR AS shipping_first_name, s.destination_name AS shipping_last_name,
  NULL::VARCHAR AS shipping_company_name, s.destination_address_line1 AS shipping_primary_address,
  s.destination_address_line2 AS shipping_xline_address, s.destination_city AS shipping_city,
  s.destination_state AS shipping_state, s.destination_zip_cd AS shipping_zipcode,
  p.email AS email_address, o.order_id AS order_number, o.order_time AS date_of_activity,
  o.demand AS line_item_demand, o.units AS units, f.channel AS channel_indicator, o.sku AS sku,
  o.item_description AS item_description, NULL::VARCHAR AS size, o.category AS category,
  NULL::VARCHAR AS sub_category
FROM o
JOIN shipments s ON s.order_id = o.order_id AND s.order_kind = o.kind
JOIN people p ON p.customer_id = o.customer_id
LEFT JOIN firsts f ON f.customer_id = o.customer_id
"""

# Weekly export for run date 2025-06-09: orders from 2025-06-02 up to 2025-06-08 midnight.
WEEKLY_ORDER_EXPORT_SQL = f"""
SELECT * FROM ({_EXPORT_ROWS_SQL}) x
WHERE date_of_activity >= TIMESTAMP '2025-06-02 00:00:00'
  AND date_of_activity < TIMESTAMP '2025-06-08 00:00:00'
"""

# Backfill of every week closing on a Sunday from 2025-01-05 to 2025-06-29.
ORDER_EXPORT_BACKFILL_SQL = f"""
SELECT CAST(date_trunc('week', date_of_activity) AS DATE) AS week_start, x.*
FROM ({_EXPORT_ROWS_SQL}) x
WHERE isodow(date_of_activity) <> 7
  AND date_of_activity >= TIMESTAMP '2024-12-30 00:00:00'
  AND date_of_activity < TIMESTAMP '2025-06-29 00:00:00'
"""

ELIGIBLE_CUSTOMERS_SQL = """
SELECT customer_id, first_name, last_name, email FROM customers
WHERE is_internal_account = false AND is_employee = false
"""

FIRST_TOUCH_CHANNEL_SQL = """
SELECT c.customer_id, s.first_exposure_source AS channel
FROM customers c LEFT JOIN survey_responses s ON s.customer_id = c.customer_id AND s.nth = 1
"""

ORDER_SHIPMENTS_SQL = """
WITH o AS (
  SELECT 'oven' AS kind, oven_order_id AS order_id, customer_id, order_time FROM oven_orders
  UNION ALL
  SELECT 'meal', meal_order_id, customer_id, order_time FROM meal_orders
)
SELECT s.shipment_id, s.order_id, s.order_kind, o.customer_id, o.order_time, s.shipped_at,
       s.destination_zip_cd
FROM shipments s JOIN o ON o.order_id = s.order_id AND o.kind = s.order_kind
WHERE o.customer_id IN (SELECT customer_id FROM customers)
"""

# Reporting week of run date 2025-06-09: 2025-06-02 .. 2025-06-08, Sunday left out.
REPORTING_WEEK_ORDERS_SQL = """
WITH o AS (
  SELECT 'oven' AS order_kind, oven_order_id AS order_id, customer_id, order_time FROM oven_orders
  UNION ALL
  SELECT 'meal', meal_order_id, customer_id, order_time FROM meal_orders
)
SELECT order_kind, order_id, customer_id, order_time,
       DATE '2025-06-02' AS week_start, DATE '2025-06-08' AS week_end
FROM o
WHERE order_time >= TIMESTAMP '2025-06-02 00:00:00' AND order_time < TIMESTAMP '2025-06-08 00:00:00'
"""

UNEXPORTED_ORDERS_SQL = """
WITH o AS (
  SELECT 'oven' AS order_kind, oven_order_id AS order_id, customer_id, order_time FROM oven_orders
  WHERE status IN ('refunded', 'backordered', 'complete')
  UNION ALL
  SELECT 'meal', meal_order_id, customer_id, order_time FROM meal_orders
)
SELECT order_kind, order_id, customer_id, order_time FROM o
WHERE isodow(order_time) = 7
  AND EXISTS (SELECT 1 FROM shipments s WHERE s.order_id = o.order_id AND s.order_kind = o.order_kind)
  AND customer_id IN (SELECT customer_id FROM customers
                      WHERE is_internal_account = false AND is_employee = false)
"""


def _csv_field_sql(name: str, dtype: str) -> str:
    if dtype == "string":
        return (
            f"CASE WHEN {name} IS NULL THEN '' WHEN {name} = '' THEN '\"\"' "
            f"WHEN regexp_matches({name}, '[,\"\\r\\n]') THEN '\"' || replace({name}, '\"', '\"\"') || '\"' "
            f"ELSE {name} END"
        )
    if dtype == "timestamp_ntz":
        return f"COALESCE(strftime({name}, '%Y-%m-%d %H:%M:%S.%f'), '')"
    return f"COALESCE(CAST({name} AS VARCHAR), '')"


# The weekly export of 2025-06-09 rendered as CSV lines, header first.
ORDER_EXPORT_CSV_SQL = (
    "SELECT '" + ",".join(EXPORT_COLUMNS) + "' AS line UNION ALL SELECT "
    + " || ',' || ".join(_csv_field_sql(n, t) for n, t in EXPORT_LAYOUT)
    + " AS line FROM (" + WEEKLY_ORDER_EXPORT_SQL + ") w"
)
