"""Versioned tables: readers see each change as a whole, whenever its run stops.

A versioned table is a view over a table of rows that is partitioned into
*parts*.  The view names the parts that count.  A change writes new parts
beside the old ones, which no reader notices, and then redefines the view:
one step of the catalog that publishes all new rows and takes back all old
ones.  What a stopped run left behind is in no view; ``remove_leftovers``
drops it, and so does the next change.

A part belongs to the load that wrote it and may hold a share of the keys
(``split_by``), so that a change of one customer's rows rewrites one part
and not the table.  One writer per table at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.sources import catalog

#: Column of the table of rows that names each row's part.
PART = "_part"
_ROWS = "__rows_"


class Version(NamedTuple):
    """What a versioned table consists of: its table of rows and the parts of it that count."""

    rows: str
    parts: frozenset[str]

    def loads(self) -> set[str]:
        """Labels of the loads whose rows are in the table, also of those whose rows were all removed since."""
        return {part.split("-")[0] for part in self.parts}


def is_versioned(spark: SparkSession, name: str) -> bool:
    return catalog.table_exists(spark, name) and spark.catalog.getTable(name).tableType == "VIEW"


def current_version(spark: SparkSession, name: str) -> Version:
    """The version that readers of ``name`` see now."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {catalog.quote(name)}").where("col_name = 'View Text'").first()
    rows, parts = re.fullmatch(r".* FROM (\S+) WHERE \S+ IN \((.*)\)", described.data_type, re.DOTALL).groups()
    return Version(rows.replace("`", ""), frozenset(re.findall(r"'([^']+)'", parts)))


def rows_of(spark: SparkSession, name: str, parts: Iterable[str]) -> DataFrame:
    """The rows in some parts of a versioned table, with their part; no file of another part is read."""
    return spark.table(current_version(spark, name).rows).where(F.col(PART).isin(*parts))


def _publish(spark: SparkSession, name: str, columns: list[str], version: Version) -> None:
    """Make ``version`` the one that readers see: a single change of the catalog."""
    parts = ", ".join(f"'{part}'" for part in sorted(version.parts)) or "''"
    selected = ", ".join(f"`{column}`" for column in columns)
    query = f"SELECT {selected} FROM {catalog.quote(version.rows)} WHERE `{PART}` IN ({parts})"
    verb = "ALTER" if catalog.table_exists(spark, name) else "CREATE"
    spark.sql(f"{verb} VIEW {catalog.quote(name)} AS {query}")


def new_label() -> str:
    """A label that no load has yet."""
    return uuid.uuid4().hex[:12]


def _in_parts(df: DataFrame, load: str, split_by: list[str] | None, parts: int) -> tuple[DataFrame, frozenset[str]]:
    """``df`` with the part of each row, and all parts of this load."""
    if not split_by:
        return df.withColumn(PART, F.lit(f"{load}-0")), frozenset([f"{load}-0"])
    share = F.pmod(F.xxhash64(*split_by), F.lit(parts)).cast("string")
    # Rebalanced rather than dealt by part, so that a key with many rows is written by several tasks.
    placed = df.withColumn(PART, F.concat(F.lit(f"{load}-"), share)).hint("rebalance", F.col(PART))
    return placed, frozenset(f"{load}-{i}" for i in range(parts))


def replace(df: DataFrame, name: str, split_by: list[str] | None = None, parts: int = 16, load: str | None = None) -> None:
    """Create the versioned table ``name`` from ``df``, or replace its rows and columns.

    ``df`` may read ``name`` itself.  A plain table under this name is put
    aside for the moment in which the view takes its place; if a run stops
    right there, ``catalog.restore_table`` (which every change calls first)
    puts it back.
    """
    spark = df.sparkSession
    catalog.restore_table(spark, name)
    rows = f"{name}{_ROWS}{new_label()}"
    placed, labels = _in_parts(df, load or new_label(), split_by, parts)
    placed.write.partitionBy(PART).format("parquet").saveAsTable(rows)
    if catalog.table_exists(spark, name) and not is_versioned(spark, name):
        catalog.put_aside(spark, name)
    _publish(spark, name, df.columns, Version(rows, labels))
    remove_leftovers(spark, name)


def declare(spark: SparkSession, name: str, schema: StructType) -> bool:
    """Create an empty versioned table if there is none under this name; True if it was created."""
    catalog.restore_table(spark, name)
    if catalog.table_exists(spark, name):
        return False
    replace(spark.createDataFrame([], schema), name)
    return True


def append(df: DataFrame, name: str, split_by: list[str] | None = None, parts: int = 16, load: str | None = None) -> None:
    """Add the rows of ``df``, matching columns by name, in one step; ``load`` labels them (see ``Version.loads``)."""
    spark = df.sparkSession
    if not is_versioned(spark, name):
        replace(spark.table(name), name)
    before = current_version(spark, name)
    columns = spark.table(name).columns
    placed, labels = _in_parts(df.select(*(f"`{c}`" for c in columns)), load or new_label(), split_by, parts)
    placed.write.insertInto(before.rows)
    _publish(spark, name, columns, Version(before.rows, before.parts | labels))


def rewrite_matching(spark: SparkSession, name: str, keys: DataFrame, change: Callable[[DataFrame], DataFrame]) -> int:
    """Change the parts of a versioned table that hold rows with one of ``keys``; returns the number of such rows.

    ``keys`` has columns of the table.  ``change`` gets all rows of those
    parts and returns what shall be in their place; the files of other
    parts stay as they are.  Afterwards nothing is left of the old rows.
    """
    remove_leftovers(spark, name)
    before = current_version(spark, name)
    live = spark.table(before.rows).where(F.col(PART).isin(*before.parts))
    # One row for each part, whatever the number of rows.
    hits = {r[PART]: r["count"] for r in live.join(keys, keys.columns, "left_semi").groupBy(PART).count().collect()}
    if hits:
        stamp = new_label()
        renamed = {part: f"{part.split('.')[0]}.{stamp}" for part in hits}
        columns = spark.table(name).columns
        changed = change(live.where(F.col(PART).isin(*hits))).select(*(f"`{c}`" for c in columns), PART)
        moved = changed.withColumn(PART, F.concat(F.substring_index(PART, ".", 1), F.lit(f".{stamp}"))).hint("rebalance", F.col(PART))
        moved.write.insertInto(before.rows)
        _publish(spark, name, columns, Version(before.rows, before.parts - set(hits) | set(renamed.values())))
        remove_leftovers(spark, name)
    return sum(hits.values())


def _drop_parts(spark: SparkSession, rows: str, parts: Iterable[str]) -> None:
    listed = ", ".join(f"PARTITION (`{PART}` = '{part}')" for part in parts)
    if listed:
        spark.sql(f"ALTER TABLE {catalog.quote(rows)} DROP IF EXISTS {listed} PURGE")


def remove_leftovers(spark: SparkSession, name: str) -> None:
    """Drop rows that changes of ``name`` took back or never published, files included, past any trash folder."""
    catalog.remove_leftovers(spark, name)
    if not is_versioned(spark, name):
        return
    version = current_version(spark, name)
    stored = {r.partition.split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {catalog.quote(version.rows)}").collect()}
    _drop_parts(spark, version.rows, sorted(stored - version.parts))
    for table in catalog.tables_named(spark, name, _ROWS + "[0-9a-f]{12}"):
        if table.lower() != version.rows.lower():
            catalog.drop_table(spark, table)
