"""Load-once appends of landed files into catalog tables.

A load lists the landing folder (metadata only), drops the files already
recorded in the table's ledger -- keyed by relative path *and*
modification time, so a file replaced under the same name is loaded again
-- reads only the new files in one Spark read and appends them.  The
table is created when missing; a full refresh replaces the table and the
ledger with everything currently landed.  A second run with nothing new
appends nothing.

Rows and the record of their files are committed in one step.  The ledger
(``<table>__loaded_files``) names the load of each file and is written
first; its entries count only if the versioned table has that load's rows.
A load that stops at any point is therefore done in full by the next run,
or not again.  One loader per table at a time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources import catalog, versions
from larder.sources.files import list_files

LEDGER_SUFFIX = "__loaded_files"
LEDGER_SCHEMA = "relative_path string, modification_time timestamp, loaded_at timestamp, load string"

Reader = Callable[[list[str]], DataFrame]
"""Reads a list of file paths into the rows to load."""


def ledger_name(table: str) -> str:
    return table + LEDGER_SUFFIX


def new_files(
    spark: SparkSession,
    root: str,
    table: str,
    pattern: str | None = None,
    full_refresh: bool = False,
    unit: str | None = None,
) -> DataFrame:
    """Landed files under ``root`` (optionally matching ``pattern``) not yet in the ledger.

    Files are keyed by relative path and modification time.  With ``unit``
    (a regex whose first group names the folder a file belongs to, or the
    file itself), the key is that name alone: what was loaded once is not
    loaded again even if its files are rewritten.
    """
    files = list_files(spark, root)
    if pattern is not None:
        files = files.where(F.col("relative_path").rlike("^(?:" + pattern + ")$"))
    if unit is not None:
        files = files.withColumn("_unit", F.regexp_extract("relative_path", unit, 1))
    ledger = ledger_name(table)
    if full_refresh or not versions.is_versioned(spark, table) or not catalog.table_exists(spark, ledger):
        return files
    complete = versions.current_version(spark, table).loads()
    seen = spark.table(ledger).where(F.col("load").isin(*complete)).select("relative_path", "modification_time")
    if unit is not None:
        return files.join(seen.select(F.col("relative_path").alias("_unit")), "_unit", "left_anti")
    return files.join(seen, ["relative_path", "modification_time"], "left_anti")


def incremental_load(
    spark: SparkSession,
    root: str,
    table: str,
    read: Reader,
    pattern: str | None = None,
    full_refresh: bool = False,
    loaded_at: dt.datetime | None = None,
    unit: str | None = None,
) -> int:
    """Append the rows of newly landed files to ``table``; returns the number of new files.

    Only file names and times reach the driver (to hand the reader an
    explicit file list); rows never do.  See ``new_files`` for ``unit``.
    """
    catalog.restore_table(spark, table)
    todo = new_files(spark, root, table, pattern, full_refresh, unit).cache()
    try:
        cols = ["path", "relative_path", "modification_time"] + (["_unit"] if unit is not None else [])
        listing = todo.select(*cols).collect()
        if not listing:
            return 0
        replace = full_refresh or not catalog.table_exists(spark, table)
        load = versions.new_label()
        stamp = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        if unit is None:
            keys = [(r.relative_path, r.modification_time, stamp, load) for r in listing]
        else:
            keys = [(u, None, stamp, load) for u in sorted({r._unit for r in listing})]
        entries = spark.createDataFrame(keys, LEDGER_SCHEMA)
        catalog.declare_table(spark, ledger_name(table), entries.schema)
        catalog.append_rows(entries, ledger_name(table))
        data = read([r.path for r in listing])
        if replace:
            versions.replace(data, table, load=load)
        else:
            versions.append(data, table, load=load)
        return len(listing)
    finally:
        todo.unpersist()
