"""Which rows a model doesn't learn from."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(key: str, folds: int, fold: int) -> Column:
    """True for rows kept from training: the checksum of the key's text modulo ``folds`` is ``fold``."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))
