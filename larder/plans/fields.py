"""Derived fields the jobs rely on, as one small report per raw table.

The workflows use a handful of scalar rules over and over: text joins and
case folding on contact fields, anchored and unanchored patterns on log
streams, NULL and range handling on orders, the reporting calendar,
integer arithmetic on box sizes, casts between text and numbers, list
handling on menus and JSON fields in log messages.  Each report below puts
those rules side by side over a whole table, so a data team can inspect
them on real rows (and the tests can compare them with another engine).
All are built-in expressions evaluated in the scan stage: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import dates
from larder.functions.json import is_json, json_variant
from larder.sources.tables import read_tables

EXAMPLE_AS_OF = "2026-01-01"


def contact_fields(customers: DataFrame) -> DataFrame:
    """Text rules on contact fields: joined names, folded e-mail, domain, separators."""
    email = F.col("email")
    return customers.select(
        "customer_id",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        F.lower(email).alias("email_lower"),
        F.upper(F.try_element_at(F.split(email, "@", -1), F.lit(2))).alias("email_domain"),
        F.contains(F.lower(email), F.lit("example")).alias("example_domain"),
        F.contains(F.col("first_name"), F.lit("|")).alias("name_has_separator"),
        F.replace(F.col("first_name"), F.lit("|"), F.lit(" ")).alias("first_name_clean"),
    )


def stream_kinds(log_events: DataFrame) -> DataFrame:
    """Pattern rules on log rows: anchored match, search anywhere, full match."""
    return log_events.select(
        "stream",
        "timestamp",
        F.col("stream").rlike(r"^dag_id=").alias("task_stream"),
        F.regexp_extract("stream", r"^dag_id=([^/]*)/", 1).alias("dag_id"),
        F.col("message").rlike(r"return code [0-9]+").alias("exit_event"),
        F.col("message").rlike(r"^[0-9]+$").alias("numeric_message"),
    )


def order_size_bands(meal_orders: DataFrame) -> DataFrame:
    """NULL and range rules on meal orders: defaults, NULL-if-zero, bands, lists, ranges."""
    size = F.col("order_size")
    return meal_orders.select(
        "meal_order_id",
        F.coalesce(F.col("meal_arr"), F.lit(0).cast("decimal(18,2)")).alias("revenue"),
        F.nullif(size, F.lit(0)).alias("size_or_null"),
        F.when(size.isNull(), F.lit("unknown")).when(size <= 2, F.lit("small")).when(size <= 6, F.lit("medium"))
        .otherwise(F.lit("large")).alias("band"),
        F.col("term_id").isNull().alias("term_missing"),
        size.isin(2, 4, 6, 8, 10).alias("even_size"),
        size.between(3, 6).alias("mid_size"),
    )


def order_calendar(oven_orders: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Calendar rules on oven orders: day, weekday, reporting week, ISO text and epoch both ways, age in days.

    The age counts up to ``as_of``, by default the current time.
    """
    day = F.to_date("order_time")
    end = dates.sunday_week_end(F.col("order_time"))
    iso = F.date_format("order_time", "yyyy-MM-dd'T'HH:mm:ss")
    epoch = F.timestamp_diff("SECOND", F.to_timestamp(F.lit("1970-01-01")), F.col("order_time"))
    return oven_orders.select(
        "oven_order_id",
        day.alias("order_date"),
        F.dayofweek(day).alias("weekday"),
        F.date_sub(end, 6).alias("week_start"),
        end.alias("week_end"),
        iso.alias("order_time_text"),
        epoch.alias("order_epoch"),
        F.to_date(F.timestamp_seconds(epoch)).alias("epoch_date"),
        F.hour(F.try_to_timestamp(iso)).alias("order_hour"),
        F.date_diff(F.current_timestamp() if as_of is None else as_of, day).alias("age_days"),
    )


def meal_box_math(meal_orders: DataFrame) -> DataFrame:
    """Arithmetic on meal orders: boxes of four (rounded up), remainder, per-meal revenue."""
    size = F.col("order_size")
    return meal_orders.select(
        "meal_order_id",
        F.ceil(size / F.lit(4)).cast("bigint").alias("boxes"),
        (size % 4).alias("leftover"),
        F.round(F.col("meal_arr") / F.nullif(size, F.lit(0)), 4).cast("decimal(18,4)").alias("revenue_per_meal"),
        (size * 2).alias("doubled"),
        (F.col("term_id") + 1).alias("next_term"),
    )


def ticket_casts(tickets: DataFrame) -> DataFrame:
    """Casts on tickets: numbers to text and back, timestamps to dates, lenient number reads."""
    text = F.col("requester_id").cast("string")
    first_line = F.split(F.col("description"), "\n", -1)[0]
    digits = F.regexp_extract(first_line, r"([0-9]+)", 1)
    return tickets.select(
        "id",
        text.alias("requester_text"),
        text.try_cast("bigint").alias("requester_back"),
        F.col("created_at").cast("date").alias("created_date"),
        F.when(digits != "", digits.try_cast("bigint")).alias("first_number"),
    )


def menu_meal_lists(menu_meals: DataFrame) -> DataFrame:
    """List and map rules on menu meals: joined text, sizes, lookups, union without repeats.

    ``conflict_kinds`` merges two maps from meal id to the kind of conflict
    (a side swap wins) and renders them in order of the ids.
    """
    swaps = F.col("sideswap_menu_meal_ids")
    conflicts = F.col("anticombo_menu_meal_ids")

    def kinds(ids: Column, kind: str) -> Column:
        known = F.array_distinct(F.array_compact(F.coalesce(ids, F.array().cast("array<bigint>"))))
        return F.map_from_arrays(known, F.transform(known, lambda _: F.lit(kind)))

    merged = F.map_zip_with(kinds(swaps, "swap"), kinds(conflicts, "other"), lambda _, swap, other: F.coalesce(swap, other))
    rendered = F.transform(F.array_sort(F.map_keys(merged)), lambda k: F.concat_ws(":", k.cast("string"), F.element_at(merged, k)))
    return menu_meals.select(
        "id",
        F.array_join(F.transform(swaps, lambda x: x.cast("string")), ",").alias("sideswaps_text"),
        F.size(swaps).alias("sideswap_count"),
        F.try_element_at(swaps, F.lit(1)).alias("first_sideswap"),
        F.array_sort(F.array_distinct(F.concat(swaps, conflicts))).alias("all_conflicts"),
        F.array_join(rendered, ",").alias("conflict_kinds"),
        F.try_element_at(merged, F.try_element_at(conflicts, F.lit(1))).alias("first_conflict_kind"),
    )


def log_message_fields(log_events: DataFrame) -> DataFrame:
    """JSON rules on log messages: validity, a member read from the parsed value, rendering."""
    v = json_variant(F.col("message"))
    return log_events.select(
        "stream",
        "timestamp",
        is_json(F.col("message")).alias("valid_json"),
        F.try_variant_get(v, "$.event", "string").alias("event"),
        F.to_json(F.struct("source", "level")).alias("origin"),
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of raw tables
# ---------------------------------------------------------------------------


def run_contact_fields(spark: SparkSession, root: str) -> DataFrame:
    return contact_fields(read_tables(spark, root, "customers")["customers"])


def run_stream_kinds(spark: SparkSession, root: str) -> DataFrame:
    return stream_kinds(read_tables(spark, root, "log_events")["log_events"])


def run_order_size_bands(spark: SparkSession, root: str) -> DataFrame:
    return order_size_bands(read_tables(spark, root, "meal_orders")["meal_orders"])


def run_order_calendar(spark: SparkSession, root: str) -> DataFrame:
    return order_calendar(read_tables(spark, root, "oven_orders")["oven_orders"], F.lit(EXAMPLE_AS_OF).cast("date"))


def run_meal_box_math(spark: SparkSession, root: str) -> DataFrame:
    return meal_box_math(read_tables(spark, root, "meal_orders")["meal_orders"])


def run_ticket_casts(spark: SparkSession, root: str) -> DataFrame:
    return ticket_casts(read_tables(spark, root, "tickets")["tickets"])


def run_menu_meal_lists(spark: SparkSession, root: str) -> DataFrame:
    return menu_meal_lists(read_tables(spark, root, "menu_meals")["menu_meals"])


def run_log_message_fields(spark: SparkSession, root: str) -> DataFrame:
    return log_message_fields(read_tables(spark, root, "log_events")["log_events"])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the reports above.
# ---------------------------------------------------------------------------

CONTACT_FIELDS_SQL = """
SELECT customer_id, first_name || ' ' || last_name AS full_name, lower(email) AS email_lower,
  upper(string_split(email, '@')[2]) AS email_domain, contains(lower(email), 'example') AS example_domain,
  contains(first_name, '|') AS name_has_separator, replace(first_name, '|', ' ') AS first_name_clean
FROM customers
"""

STREAM_KINDS_SQL = """
SELECT stream, timestamp, regexp_matches(stream, '^dag_id=') AS task_stream,
  regexp_extract(stream, '^dag_id=([^/]*)/', 1) AS dag_id,
  regexp_matches(message, 'return code [0-9]+') AS exit_event,
  regexp_matches(message, '^[0-9]+$') AS numeric_message
FROM log_events
"""

ORDER_SIZE_BANDS_SQL = """
SELECT meal_order_id, COALESCE(meal_arr, 0) AS revenue, NULLIF(order_size, 0) AS size_or_null,
  CASE WHEN order_size IS NULL THEN 'unknown' WHEN order_size <= 2 THEN 'small'
       WHEN order_size <= 6 THEN 'medium' ELSE 'large' END AS band,
  term_id IS NULL AS term_missing, order_size IN (2, 4, 6, 8, 10) AS even_size,
  order_size BETWEEN 3 AND 6 AS mid_size
FROM meal_orders
"""

ORDER_CALENDAR_SQL = """
SELECT oven_order_id, CAST(order_time AS DATE) AS order_date, dayofweek(order_time) + 1 AS weekday,
  CAST(order_time AS DATE) + CAST((7 - isodow(order_time)) % 7 AS INTEGER) - 6 AS week_start,
  CAST(order_time AS DATE) + CAST((7 - isodow(order_time)) % 7 AS INTEGER) AS week_end,
  strftime(order_time, '%Y-%m-%dT%H:%M:%S') AS order_time_text,
  CAST(floor(epoch(order_time)) AS BIGINT) AS order_epoch, CAST(order_time AS DATE) AS epoch_date,
  CAST(hour(order_time) AS INTEGER) AS order_hour,
  CAST(DATE '2026-01-01' - CAST(order_time AS DATE) AS INTEGER) AS age_days
FROM oven_orders
"""

# Per-meal revenue rounded half away from zero in exact integer arithmetic (positive sizes).
MEAL_BOX_MATH_SQL = """
SELECT meal_order_id, CAST(ceil(order_size / 4) AS BIGINT) AS boxes, order_size % 4 AS leftover,
  CAST(sign(meal_arr) * ((CAST(abs(meal_arr) * 100 AS BIGINT) * 200 + NULLIF(order_size, 0))
        // (2 * NULLIF(order_size, 0))) AS DECIMAL(18,0)) / 10000 AS revenue_per_meal,
  order_size * 2 AS doubled, term_id + 1 AS next_term
FROM meal_orders
"""

TICKET_CASTS_SQL = r"""
SELECT id, CAST(requester_id AS VARCHAR) AS requester_text,
  TRY_CAST(CAST(requester_id AS VARCHAR) AS BIGINT) AS requester_back,
  CAST(created_at AS DATE) AS created_date,
  CASE WHEN regexp_extract(string_split(description, chr(10))[1], '([0-9]+)', 1) <> ''
       THEN TRY_CAST(regexp_extract(string_split(description, chr(10))[1], '([0-9]+)', 1) AS BIGINT) END AS first_number
FROM tickets
"""

MENU_MEAL_LISTS_SQL = """
SELECT id, array_to_string(sideswap_menu_meal_ids, ',') AS sideswaps_text,
  len(sideswap_menu_meal_ids) AS sideswap_count, sideswap_menu_meal_ids[1] AS first_sideswap,
  list_sort(list_distinct(list_concat(sideswap_menu_meal_ids, anticombo_menu_meal_ids))) AS all_conflicts,
  array_to_string(list_transform(
    list_sort(list_distinct(list_concat(COALESCE(sideswap_menu_meal_ids, []), COALESCE(anticombo_menu_meal_ids, [])))),
    lambda x: x || ':' || CASE WHEN list_contains(sideswap_menu_meal_ids, x) THEN 'swap' ELSE 'other' END), ',') AS conflict_kinds,
  CASE WHEN list_contains(sideswap_menu_meal_ids, anticombo_menu_meal_ids[1]) THEN 'swap'
       WHEN anticombo_menu_meal_ids[1] IS NOT NULL THEN 'other' END AS first_conflict_kind
FROM menu_meals
"""

# Valid JSON, the event member of objects without repeated keys, and the rendered origin.
LOG_MESSAGE_FIELDS_SQL = """
SELECT stream, timestamp, COALESCE(json_valid(message), false) AS valid_json,
  CASE WHEN json_valid(message) AND json_type(message) = 'OBJECT'
        AND len(json_keys(message)) = len(list_distinct(json_keys(message)))
       THEN json_extract_string(message, '$.event') END AS event,
  CAST(json_object('source', source, 'level', level) AS VARCHAR) AS origin
FROM log_events
"""
