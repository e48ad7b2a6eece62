"""Catalog table maintenance: declare, append, snapshot and rebuild.

Plain Parquet tables in Spark's built-in catalog cannot be updated in place
(no UPDATE, DELETE or MERGE) and cannot be overwritten while being read.
A change therefore writes a new table and then lets the old name point to
the new files, which is one step of the catalog: readers find the old rows
or the new ones.  The old files are dropped last.

Only a change of columns needs two renames.  A run that stops between them
leaves no table under the name; ``restore_table`` puts the old one back.
Tables that change often, or that must never be missing then either, are
better kept as versioned tables (``larder.sources.versions``).

What a stopped run left behind is dropped by the next change of the same
table.  One writer per table at a time.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


#: Property of a new table: the location of the rows that it replaces.
_REPLACES = "larder.replaces"
#: Endings of the names under which old and new rows are kept during a change.
_OLD, _NEW = "__old_[0-9]+", "__new_[0-9a-f]{8}"


def quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def declare_table(spark: SparkSession, name: str, schema: StructType) -> bool:
    """Create an empty table with a declared schema only when it is absent.

    Returns True when the table was created by this call.
    """
    if table_exists(spark, name):
        return False
    spark.createDataFrame([], schema).write.mode("ignore").format("parquet").saveAsTable(name)
    return True


def append_rows(df: DataFrame, name: str) -> None:
    """Append rows to an existing table, matching columns by position."""
    df.write.insertInto(name)


def replace_table(df: DataFrame, name: str) -> None:
    """Replace a table's schema and rows with ``df`` (must not read ``name`` itself)."""
    df.write.mode("overwrite").format("parquet").saveAsTable(name)


def snapshot_table(df: DataFrame, name: str) -> DataFrame:
    """Freeze a result as a table so every later read sees the same rows."""
    replace_table(df, name)
    return df.sparkSession.table(name)


def freeze_once(df: DataFrame, name: str) -> DataFrame:
    """The table ``name``, written from ``df`` unless an earlier attempt of the same run completed it.

    The rows are written under a fresh name and renamed, so a table under ``name`` is always whole.
    """
    spark = df.sparkSession
    if not table_exists(spark, name):
        remove_leftovers(spark, name)
        new_name = f"{name}__new_{uuid.uuid4().hex[:8]}"
        replace_table(df, new_name)
        spark.sql(f"ALTER TABLE {quote(new_name)} RENAME TO {quote(name)}")
    return spark.table(name)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table and its files at once, past any trash folder: dropped rows may be personal data."""
    spark.sql(f"DROP TABLE IF EXISTS {quote(name)} PURGE")


def tables_named(spark: SparkSession, name: str, ending: str) -> list[str]:
    """Full names of the tables called ``name`` and an ending that matches this pattern."""
    *database, table = name.split(".")
    pattern = re.compile(re.escape(table) + ending, re.IGNORECASE)
    return [".".join([*database, t.name]) for t in spark.catalog.listTables(".".join(database) or None) if pattern.fullmatch(t.name)]


def restore_table(spark: SparkSession, name: str) -> None:
    """Put the old copy back under ``name`` if a change stopped between its renames; else do nothing."""
    asides = [] if table_exists(spark, name) else tables_named(spark, name, _OLD)
    if asides:
        spark.sql(f"ALTER TABLE {quote(max(asides))} RENAME TO {quote(name)}")


def put_aside(spark: SparkSession, name: str) -> None:
    """Free the name of a table that is about to be replaced."""
    spark.sql(f"ALTER TABLE {quote(name)} RENAME TO {quote(f'{name}__old_{time.time_ns()}')}")


def _location(spark: SparkSession, name: str) -> str:
    return spark.sql(f"DESCRIBE TABLE EXTENDED {quote(name)}").where("col_name = 'Location'").first().data_type


def _move(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"ALTER TABLE {quote(name)} SET LOCATION '{location}'")


def remove_leftovers(spark: SparkSession, name: str) -> None:
    """Drop what stopped changes of ``name`` left behind: new rows never published, and old ones."""
    restore_table(spark, name)
    for aside in tables_named(spark, name, _OLD):
        drop_table(spark, aside)
    for new_name in tables_named(spark, name, _NEW):
        _drop_replaced(spark, name, new_name)


def _drop_replaced(spark: SparkSession, name: str, new_name: str) -> None:
    """Drop ``new_name`` with the files that ``name`` doesn't use: the old ones once the new ones are published."""
    if table_exists(spark, name) and spark.catalog.getTable(name).tableType != "VIEW" and _location(spark, name) == _location(spark, new_name):
        replaced = spark.sql(f"SHOW TBLPROPERTIES {quote(new_name)} ('{_REPLACES}')").first().value
        _move(spark, new_name, replaced)
    drop_table(spark, new_name)


def swap_in(spark: SparkSession, name: str, new_name: str) -> None:
    """Let ``name`` have the rows and columns of table ``new_name``; the old rows are dropped last."""
    old, new = spark.table(name), spark.table(new_name)
    partitioned = any(column.isPartition for column in spark.catalog.listColumns(name))
    if old.dtypes == new.dtypes and not partitioned:
        spark.sql(f"ALTER TABLE {quote(new_name)} SET TBLPROPERTIES ('{_REPLACES}' = '{_location(spark, name)}')")
        _move(spark, name, _location(spark, new_name))
    else:
        put_aside(spark, name)
        spark.sql(f"ALTER TABLE {quote(new_name)} RENAME TO {quote(name)}")
    remove_leftovers(spark, name)


def rebuild_table(
    spark: SparkSession, name: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Replace table ``name`` by ``transform`` of its current rows.

    The new rows are written in full under a fresh name before they are
    published, so a failed transform or write leaves the old table readable.
    """
    remove_leftovers(spark, name)
    new_name = f"{name}__new_{uuid.uuid4().hex[:8]}"
    try:
        replace_table(transform(spark.table(name)), new_name)
    except Exception:
        drop_table(spark, new_name)
        raise
    swap_in(spark, name, new_name)
    return spark.table(name)


def scratch_database(spark: SparkSession, location: str, label: str = "larder") -> str:
    """Create a fresh database stored at ``location`` and return its name."""
    name = f"{label}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name
