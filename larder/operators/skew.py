"""Joins whose frequent keys are spread over many tasks.

A shuffle sends all rows of a key to one task, which an account with a
large share of all orders would keep busy long after the others.  Such keys
are found first, by one pass over the key column that keeps a bounded
summary.  Their rows are dealt over ``PIECES`` pieces, each of which meets
a copy of the other side's rows; all other keys are joined as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Share of all rows from which on a key is split, and the pieces that it is split into.
FREQUENT = 0.01
PIECES = 64


def frequent_keys(df: DataFrame, key: str, share: float = FREQUENT) -> list:
    """Every value that ``share`` of the rows or more have in column ``key``, and at most 1 / ``share`` values in all."""
    return [value for value in df.select(key).dropna().stat.freqItems([key], share).first()[0] or [] if value is not None]


def spread_join(df: DataFrame, other: DataFrame, key: str, how: str, frequent: list, pieces: int = PIECES) -> DataFrame:
    """``df.join(other, key, how)`` with the rows of the ``frequent`` keys in ``df`` dealt over many tasks.

    ``how`` is a join that keeps no unmatched row of ``other``: inner, left,
    left_semi or left_anti.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"{how} joins would repeat unmatched rows of the other side")
    if not frequent:
        return df.join(other, key, how)
    is_frequent = F.coalesce(F.col(key).isin(*frequent), F.lit(False))
    piece = F.when(is_frequent, F.pmod(F.xxhash64(*df.columns), F.lit(pieces)).cast("int")).otherwise(0)
    copies = F.when(is_frequent, F.sequence(F.lit(0), F.lit(pieces - 1))).otherwise(F.array(F.lit(0)))
    dealt = df.withColumn("_piece", piece)
    return dealt.join(other.withColumn("_piece", F.explode(copies)), [key, "_piece"], how).drop("_piece")
