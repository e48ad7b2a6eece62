"""Connected components of a link table of any size.

Each task first reduces the links it has to a forest: one link from each
node to the smallest one that they connect it to.  If what is left of all
links fits in one task, that task finishes the components.  If not, links
are turned into stars around the smallest id of each component by two
alternating steps, each of which keeps the components as they are:

* *large star*: every node links its larger neighbours to its smallest one;
* *small star*: every node links its smaller neighbours, and itself, to the
  smallest of them.

The number of rounds grows with the logarithm of the longest chain.  Links
are never gathered: a node's smallest neighbour is an aggregate, frozen and
joined back, so that adaptive execution can split the node that holds a
large share of all links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from larder.sources.scratch import checkpoint_root


#: Links that one task may join on its own, about 200 bytes of memory each.
TASK_LINKS = 1_000_000


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _to_smallest(links: DataFrame, freeze: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``links`` (a, b) with ``low``: the smallest of a and the b that it links to."""
    lowest = freeze(links.groupBy("a").agg(F.min("b").alias("_b")).select("a", F.least("a", "_b").alias("low")))
    return links.join(lowest, "a")


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every node of some links with the smallest node that they connect it to."""
    parent, schema = {}, None

    def root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for batch in batches:
        schema = batch.schema
        for a, b in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            parent.setdefault(a, a)
            parent.setdefault(b, b)
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    if schema:
        nodes = list(parent)
        yield pa.RecordBatch.from_arrays([pa.array(nodes, schema.types[0]), pa.array(map(root, nodes), schema.types[1])], schema.names)


def connected_components(links: DataFrame, freeze: Callable[[DataFrame], DataFrame] = _checkpoint) -> DataFrame:
    """``node`` and ``component`` (the smallest id in reach) of every node in ``links``.

    ``links`` holds two columns of ids, in either direction.  Repeated links
    and links of a node to itself are allowed; links with a null end are
    ignored.  A node that only links to itself is its own component.
    ``freeze`` stores an intermediate result (default: a reliable checkpoint).
    """
    x, y = (F.col(f"`{c}`") for c in links.columns)
    ends = links.where(x.isNotNull() & y.isNotNull()).select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b"))
    forest = StructType([StructField(field.name, field.dataType) for field in ends.schema])
    given = freeze(ends.mapInArrow(_forest, forest))
    if given.count() <= TASK_LINKS:
        return freeze(given.coalesce(1).mapInArrow(_forest, forest).toDF("node", "component"))
    edges = given.where("a <> b").distinct()
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, freeze).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        pulled = _to_smallest(large, freeze)
        small = pulled.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = freeze(small.unionByName(pulled.select("a", F.col("low").alias("b"))).distinct())
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = given.select(F.col("b").alias("node")).unionByName(given.select(F.col("a").alias("node"))).distinct()
    return roots.join(edges.select(F.col("a").alias("node"), F.col("b").alias("_low")), "node", "left").select(
        "node", F.coalesce("_low", "node").alias("component")
    )
