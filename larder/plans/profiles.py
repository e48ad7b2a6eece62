"""Profiles of the raw tables, which show a broken or changed delivery before jobs run on it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, TimestampNTZType, TimestampType

from larder.sources.tables import read_tables

RAW_TABLES = (
    "customers", "addresses", "oven_orders", "meal_orders", "shipments", "survey_responses",
    "tickets", "form_responses", "meal_skus", "production", "menu_meals", "log_events",
)

#: Size of the sketches that count different values, as a power of two: a standard error of 0.7 %.
SKETCH_SIZE = 14


def as_text(value: Column, kind: DataType) -> Column:
    """A value as reports show it; a list's entries are joined by commas, without those that are NULL."""
    if isinstance(kind, ArrayType):
        return F.array_join(value, ",")
    if isinstance(kind, (TimestampType, TimestampNTZType)):
        return F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return value.cast("string")


def table_profile(df: DataFrame, name: str) -> DataFrame:
    """One row per column of ``df``: rows, NULLs, different values, smallest and largest value.

    The number of different values is estimated, everything else is exact.
    An empty text is a value; lists have no smallest or largest.  The table
    is read once, whatever its number of columns.
    """
    profiles = []
    for field in df.schema:
        value = F.col(f"`{field.name}`")
        listed = isinstance(field.dataType, ArrayType)
        # Sketches skip empty texts, and hashes of lists skip their NULLs; a hash of the text does neither.
        digest = F.when(value.isNotNull(), F.xxhash64(F.to_json(value) if listed else value))
        ends = [F.lit(None).cast("string")] * 2 if listed else [as_text(f(value), field.dataType) for f in (F.min, F.max)]
        profiles.append(
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                F.count(F.lit(1)).alias("row_count"),
                F.count_if(value.isNull()).alias("nulls"),
                F.hll_sketch_estimate(F.hll_sketch_agg(digest, SKETCH_SIZE)).cast("double").alias("distinct_values"),
                ends[0].alias("smallest"),
                ends[1].alias("largest"),
            )
        )
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def run_table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profiles of all raw tables."""
    tables = read_tables(spark, root, *RAW_TABLES)
    return reduce(DataFrame.unionByName, (table_profile(tables[name], name) for name in RAW_TABLES))
