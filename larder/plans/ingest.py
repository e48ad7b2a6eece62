"""File ingestion jobs: partner mail responses, messaging export, cohort inputs, sales projections.

* Mail responses: partner files named ``*CLIENT_OUTPUT_*.TXT`` arrive in an
  inbox.  New ones are converted from pipe-delimited text to gzipped JSON
  lines (ragged lines quarantined) and loaded once into the raw mail table
  with their output key and load time.
* Messaging export: one daily Parquet drop is routed into eight raw tables
  by a name found in the file path, loading columns by name.
* Cohort inputs: CSV files replace the cohort-mix and assumption tables;
  the daily sales projection is appended by column name with a load time.

Listings read file metadata only; every file body is read by Spark tasks.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from larder.functions.dates import timestamp_literal
from larder.functions.json import json_text
from larder.operators.relational import only_new
from larder.sources import catalog, versions
from larder.sources.files import (
    delimited_records,
    infer_table,
    list_files,
    load_by_name,
    relative_path,
    write_named_files,
)
from larder.sources.loads import incremental_load

# Partner response files: the upper-cased name must fully match (the dot matches any character).
RESPONSE_FILE_PATTERN = r"(.*)CLIENT_OUTPUT_(.*).TXT"
# Folder of the landing area that holds downloaded partner files.
LANDING_PREFIX = "data_downloads/"

RAW_MAIL_COLUMNS = ("raw_data", "filename", "updated")
# A converted partner file, relative to the converted root; the load knows it by its path alone.
OUTPUT_FILE = r"^(.+)$"

# Daily sales projection table, as declared.
SALES_PROJECTION_SCHEMA = StructType(
    [
        StructField("oven_sales_date", DateType()),
        StructField("estimated_d2c_sales", DecimalType(38, 0)),
        StructField("estimated_marketplace_sales", DecimalType(38, 0)),
        StructField("estimated_other_sales", DecimalType(38, 0)),
    ]
)
SALES_PROJECTION_FILE = "extended_daily_sales_projections.csv"

# Cohort characteristics whose mix files are delivered by default.
DEFAULT_CHARACTERISTICS = ("purchase_month", "on_commitment", "price_bucket")
# Mix file of a characteristic, relative to the delivery root.
MIX_FILE = "retention_curve_characteristics/{name}/cohort_mix.csv"
# Assumption tables and the files that replace them.
ASSUMPTION_FILES = {
    "cohort_mix_unknown_ratio": "retention_curve_characteristics/cohort_mix_unknown_ratio.csv",
    "oven_sales_six_week_attach_rates": "six_week_attach_rates.csv",
    "oven_sales_meals_per_order_assumptions": "meals_per_order_assumptions.csv",
}
SALES_PROJECTION_TABLE = "extended_daily_oven_sales_projections"

# Retention curves: one weekly retention value per week since the first order.
RETENTION_WEEKS = 79


def retention_curve_schema(weeks: int = RETENTION_WEEKS) -> StructType:
    """Declared retention-curve table: id, definition, creation time, ``week_0``..``week_<weeks-1>``."""
    fields = [
        StructField("id", StringType()),
        StructField("curve_definition_id", StringType()),
        StructField("created", TimestampType()),
    ]
    return StructType(fields + [StructField(f"week_{i}", DoubleType()) for i in range(weeks)])

# Messaging export tables, routed by a name found in each file's path.
MESSAGING_TABLES = (
    "broadcasts", "campaigns", "campaign_actions", "deliveries", "metrics", "outputs", "people", "subjects",
)
MESSAGING_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        StructField("ts", TimestampNTZType()),
        StructField("user_id", LongType()),
        StructField("event_type", StringType()),
        StructField("value", DoubleType()),
        StructField("props", StringType()),
    ]
)


# ---------------------------------------------------------------------------
# Partner mail responses
# ---------------------------------------------------------------------------


def output_key(landing_key: Column) -> Column:
    """Landing key without a final '.txt' (any case), with '.gz' appended."""
    return F.concat(F.regexp_replace(landing_key, r"(?i)\.txt$", ""), F.lit(".gz"))


def file_manifest(spark: SparkSession, inbox: str, pattern: str = RESPONSE_FILE_PATTERN) -> DataFrame:
    """Partner files whose upper-cased name fully matches ``pattern``, with their keys."""
    files = list_files(spark, inbox, recursive=False)
    landing = F.concat(F.lit(LANDING_PREFIX), F.col("name"))
    return files.where(F.upper("name").rlike("^(?:" + pattern + ")$")).select(
        "name", landing.alias("landing_key"), output_key(landing).alias("output_key"), "path"
    )


def unprocessed_files(manifest: DataFrame, landed_keys: DataFrame, fetch_all: bool = False) -> DataFrame:
    """Listed files whose landing key was not landed before (exact key), or all with ``fetch_all``."""
    if fetch_all:
        return manifest
    landed = landed_keys.select(F.col("landing_key")).where(F.col("landing_key").isNotNull())
    return manifest.join(landed, "landing_key", "left_anti").select(*manifest.columns)


def convert_partner_files(
    spark: SparkSession, files: DataFrame, out_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Convert each listed file to one file of gzipped JSON lines, named by its output key under ``out_dir``.

    Returns the written records ``(output_key, record)`` read back from the
    files, and the ragged lines ``(output_key, line)`` that were held back.
    Records keep the order of their lines.  A file without records gives an
    empty file.
    """
    parsed = delimited_records(spark, files.select("path"))
    name = F.element_at(F.split("path", "/"), -1)
    keyed = parsed.withColumn("output_key", output_key(F.concat(F.lit(LANDING_PREFIX), name)))
    good = keyed.where(~F.col("ragged"))
    lines = good.select(F.col("output_key").alias("file"), F.col("position").alias("ord"), F.col("record").alias("line"))
    write_named_files(lines, out_dir, "gzip", [r.output_key for r in files.select("output_key").collect()])
    rejects = keyed.where(F.col("ragged")).select("output_key", "line")
    landed = spark.read.schema("value string").option("recursiveFileLookup", "true").text(out_dir)
    written = landed.select(relative_path(F.col("_metadata.file_path"), out_dir).alias("output_key"), F.col("value").alias("record"))
    return written, rejects


def raw_mail_reader(spark: SparkSession, out_dir: str, loaded_at: dt.datetime):
    """Reader of converted files: one raw row per JSON line with its output key and load time."""

    def read(paths: list[str]) -> DataFrame:
        return spark.read.text(paths).select(
            json_text(F.col("value")).alias("raw_data"),
            relative_path(F.col("_metadata.file_path"), out_dir).alias("filename"),
            timestamp_literal(loaded_at, ntz=False).alias("updated"),
        )

    return read


def mail_response_ingest(
    spark: SparkSession,
    inbox: str,
    out_dir: str,
    raw_table: str,
    landed_table: str,
    quarantine_table: str,
    loaded_at: dt.datetime,
    fetch_all: bool = False,
) -> DataFrame:
    """Daily mail-response ingestion; returns the raw mail table.

    New partner files (not landed before, or all with ``fetch_all``) are
    converted; ragged lines go to the quarantine table; landing keys are
    recorded; then converted files not loaded before are appended to the
    raw table.  Rerunning with no new file adds nothing, and a restart
    after a stop loads each converted file exactly once (load ledger).
    """
    manifest = file_manifest(spark, inbox)
    if catalog.table_exists(spark, landed_table):
        landed = spark.table(landed_table)
    else:
        landed = spark.createDataFrame([], "landing_key string, landed_at timestamp")
    todo = unprocessed_files(manifest, landed, fetch_all).cache()
    try:
        if todo.limit(1).count() > 0:
            _, rejects = convert_partner_files(spark, todo, out_dir)
            stamp = timestamp_literal(loaded_at, ntz=False)
            # Files that a stopped run converted are converted again; their ragged lines are kept once.
            held_back = rejects.withColumn("quarantined_at", stamp)
            versions.declare(spark, quarantine_table, held_back.schema)
            versions.append(only_new(held_back, spark.table(quarantine_table), ["output_key"]), quarantine_table)
            keys = todo.select("landing_key", stamp.alias("landed_at"))
            if catalog.table_exists(spark, landed_table):
                catalog.append_rows(keys.join(spark.table(landed_table).select("landing_key"), "landing_key", "left_anti"), landed_table)
            else:
                catalog.replace_table(keys, landed_table)
    finally:
        todo.unpersist()
    # Each converted file is loaded once, even if converted again.
    incremental_load(
        spark, out_dir, raw_table, raw_mail_reader(spark, out_dir, loaded_at), loaded_at=loaded_at,
        unit=OUTPUT_FILE,
    )
    return spark.table(raw_table)


# ---------------------------------------------------------------------------
# Messaging export
# ---------------------------------------------------------------------------


def messaging_pattern(name: str) -> str:
    """Files of a messaging table: the name anywhere in the path, then any character and 'parquet'."""
    return f".*{name}.*.parquet"


def messaging_fanout_load(
    spark: SparkSession, drop_root: str, database: str, loaded_at: dt.datetime, names=MESSAGING_TABLES
) -> DataFrame:
    """Append each table's files of the drop (each file once) and return the loaded rows.

    A file whose path matches several names feeds each of those tables.
    Columns are matched by name, ignoring case and order.
    """

    def reader(paths: list[str]) -> DataFrame:
        return spark.read.schema(MESSAGING_SCHEMA).parquet(*paths)

    out = None
    for name in names:
        table = f"{database}.{name}"
        incremental_load(spark, drop_root, table, reader, pattern=messaging_pattern(name), loaded_at=loaded_at)
        if catalog.table_exists(spark, table):
            rows = spark.table(table).select(F.lit(name).alias("table_name"), *MESSAGING_SCHEMA.fieldNames())
            out = rows if out is None else out.unionByName(rows)
    if out is None:
        out = spark.createDataFrame(
            [], StructType([StructField("table_name", StringType())] + list(MESSAGING_SCHEMA.fields))
        )
    return out


# ---------------------------------------------------------------------------
# Cohort inputs and sales projections
# ---------------------------------------------------------------------------


def declare_sales_projection(spark: SparkSession, table: str) -> None:
    schema = StructType(list(SALES_PROJECTION_SCHEMA.fields) + [StructField("loaded_at", TimestampType())])
    versions.declare(spark, table, schema)


def sales_projection_load(
    spark: SparkSession, landing: str, table: str, loaded_at: dt.datetime,
    file_name: str = SALES_PROJECTION_FILE,
) -> DataFrame:
    """Append each newly delivered projection file by column name, stamped with ``loaded_at``.

    The table is created only when absent.  Files are keyed by path and
    modification time, so a replaced file of the same name loads again and
    an unchanged one does not.
    """
    declare_sales_projection(spark, table)

    def read(paths: list[str]) -> DataFrame:
        rows = load_by_name(spark, paths, SALES_PROJECTION_SCHEMA)
        return rows.withColumn("loaded_at", timestamp_literal(loaded_at, ntz=False))

    incremental_load(spark, landing, table, read, pattern=re.escape(file_name), loaded_at=loaded_at)
    return spark.table(table)


def cohort_inputs(
    spark: SparkSession,
    root: str,
    database: str,
    loaded_at: dt.datetime,
    characteristics=DEFAULT_CHARACTERISTICS,
) -> DataFrame:
    """Replace the mix and assumption tables from their CSV files; append the sales projection.

    Returns one row per table touched with its row count.
    """
    base = root.rstrip("/")
    report = []
    for name in characteristics:
        table = f"{database}.{name}_mix"
        catalog.replace_table(infer_table(spark, f"{base}/{MIX_FILE.format(name=name)}"), table)
        report.append(table)
    for name, rel in ASSUMPTION_FILES.items():
        table = f"{database}.{name}"
        catalog.replace_table(infer_table(spark, f"{base}/{rel}"), table)
        report.append(table)
    sales = f"{database}.{SALES_PROJECTION_TABLE}"
    sales_projection_load(spark, base, sales, loaded_at)
    report.append(sales)
    parts = [spark.table(t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows") for t in report]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
