"""Gap-free global row numbering without a single-partition window.

``row_number() OVER (ORDER BY k)`` with no partition moves every row into
one task.  Instead:

1. collapse identical rows into one record with its count (map-side, before
   the shuffle), then expand it back to rows tagged with a deterministic
   tiebreak -- so even a group of identical rows holding a third of the
   input is sorted by many tasks, not one;
2. range-partition on the order keys plus the tiebreak and sort each
   partition (the keys are now unique, so the order is total);
3. take each row's partition (``spark_partition_id``) and position within
   it (the lower 33 bits of ``monotonically_increasing_id``, documented as
   the record number within the partition) in the sorting tasks;
4. freeze rows with their positions -- a reliable checkpoint or a table
   snapshot -- so every later read sees the same numbers;
5. add each partition's offset, the running count of the partitions before
   it.  The offsets table has one row per partition, a size fixed by the
   partition count and not by the data, so it is broadcast.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.sources.scratch import checkpoint_root

_POSITION_BITS = 33


def global_row_number(
    df: DataFrame,
    order: list[str],
    name: str = "row_number",
    partitions: int | None = None,
    freeze: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Number rows 1..N in ascending order of the ``order`` columns, without gaps.

    Rows equal on every order column are numbered in an arbitrary but
    frozen order.  ``freeze`` stores the located rows (default: a reliable
    checkpoint under the session's ``spark.checkpoint.dir``); pass a table
    snapshot to control when the frozen copy is dropped.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = df.columns
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    rows = grouped.select(*cols, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_n"))).alias("_k"))
    keys = list(order) + [c for c in cols if c not in order] + ["_k"]
    ranged = rows.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    # Partition and position are taken in the sorting tasks themselves, then frozen with the rows.
    located = ranged.drop("_k").withColumns(
        {
            "_part": F.spark_partition_id().cast("bigint"),
            "_pos": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)),
        }
    )
    if freeze is None:
        checkpoint_root(spark)
        frozen = located.checkpoint(eager=True)
    else:
        frozen = freeze(located)
    sizes = frozen.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_size").over(running), F.lit(0)).alias("_offset")
    )
    numbered = frozen.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_pos") + 1).cast("bigint")
    )
    return numbered.drop("_part", "_pos", "_offset")


def assign_batches(df: DataFrame, size: int, number: str = "row_number") -> DataFrame:
    """Cut numbered rows into batches: ``batch_id = (n-1) div size``, ``slot = (n-1) mod size + 1``."""
    if not 1 <= size:
        raise ValueError("batch size must be positive")
    k = F.col(number) - 1
    return df.withColumns(
        {
            "batch_id": F.expr(f"(`{number}` - 1) div {int(size)}").cast("bigint"),
            "slot": (k % F.lit(size) + 1).cast("bigint"),
        }
    )
