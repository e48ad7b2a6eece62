"""Records dealt to weighted shards by rendezvous hashing.

Every shard draws a score for a record from the record's key and its own
number, ``-ln(u) / weight`` with u uniform in (0, 1); the lowest score wins.
A key's shard thus depends on the key and the shards alone, shards fill in
proportion to their weights, and a further shard takes records only into
itself: no record moves between the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.storage import freeze
from larder.sources.tables import read_table

SHARDS = 16

_POSITION_BITS = 33


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """Number of the shard that ``key`` belongs to; a null key is a key like any other."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    scores = []
    for shard, weight in enumerate(weights):
        # The upper 53 bits of the hash, moved half a step off zero.
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(1 << 53)
        scores.append(F.struct((-F.log(uniform) / weight).alias("score"), F.lit(shard).alias("shard")))
    return (F.least(*scores) if len(scores) > 1 else scores[0])["shard"]


def with_slots(df: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    A shard's rows are numbered within each partition of the input; the
    partitions before it in the same shard give its offset.  So no task
    holds a whole shard, and rows with equal keys need no tie-break.
    """
    part = F.shiftright("_row", _POSITION_BITS)
    rows = freeze(df.withColumn("_row", F.monotonically_increasing_id())).withColumn("_part", part)
    sizes = rows.groupBy(shard, "_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per shard and partition of the input: its size doesn't follow the number of rows.
    offsets = freeze(sizes.select(shard, "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")))
    within = F.row_number().over(Window.partitionBy(shard, "_part").orderBy("_row")) - 1
    return (
        rows.withColumn("_within", within)
        .join(offsets, [shard, "_part"])
        .withColumn(slot, (F.col("_offset") + F.col("_within")).cast("bigint"))
        .drop("_row", "_part", "_within", "_offset")
    )


def assign_shards(df: DataFrame, key: str, weights: list[float]) -> DataFrame:
    """Add ``shard`` and ``slot``, the gapless position in the shard.

    All rows stay, those with null or repeated keys included; columns with
    the two names are replaced.  An empty table stays empty.
    """
    return with_slots(df.drop("shard", "slot").withColumn("shard", rendezvous_shard(F.col(key), weights)))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard (``shard=<n>``) as Parquet."""
    sharded.write.partitionBy("shard").parquet(path)


def run_sharding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
    return assign_shards(documents, "doc_id", [1.0] * SHARDS).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
