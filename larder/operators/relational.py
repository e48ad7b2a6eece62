"""Small relational building blocks shared by the jobs.

Each is a thin, declarative composition of DataFrame operations, kept here
so the jobs read as the business rules they implement.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def conform_layout(df: DataFrame, layout: list[tuple[str, str]], mapping: Mapping[str, Column | str]) -> DataFrame:
    """Project ``df`` onto a fixed layout of ``(name, type)`` pairs.

    Columns named in ``mapping`` take that expression (a column name or a
    Column, literals included); every other layout column is a typed NULL.
    """
    cols = []
    for name, dtype in layout:
        src = mapping.get(name)
        if src is None:
            expr = F.lit(None)
        elif isinstance(src, str):
            expr = F.col(src)
        else:
            expr = src
        cols.append(expr.cast(dtype).alias(name))
    return df.select(*cols)


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Rows matching ``cond`` get the assigned values; other rows are unchanged.

    The result is a new DataFrame; store it with ``catalog.rebuild_table``.
    A NULL condition leaves the row unchanged, as SQL ``UPDATE ... WHERE`` does.
    """
    return df.withColumns(
        {name: F.when(F.coalesce(cond, F.lit(False)), value).otherwise(F.col(name)) for name, value in assignments.items()}
    )


def only_new(df: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key is absent from ``target`` (``NOT EXISTS``); NULL keys always pass."""
    return df.join(target.select(*keys).distinct(), keys, "left_anti")


def attach_optional(df: DataFrame, other: DataFrame, on: list[str] | str) -> DataFrame:
    """Left join: unmatched rows are kept, rows with several matches repeat."""
    return df.join(other, on, "left")


def distinct_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Duplicate rows removed after projecting ``columns`` (all when omitted)."""
    return (df.select(*columns) if columns else df).distinct()


def stack(*dfs: DataFrame) -> DataFrame:
    """``UNION ALL`` by column name; duplicates kept."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def merge_matches(*dfs: DataFrame) -> DataFrame:
    """``UNION`` by column name: a row found several ways counts once."""
    return stack(*dfs).distinct()
