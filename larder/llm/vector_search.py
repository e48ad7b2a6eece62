"""Exact top-k inner-product search by histogram selection.

Every query is scored against every vector, in blocks, and the scores are
thrown away again; what is kept are histograms.  Each task counts its
scores per query in equal buckets and reports only the highest buckets, as
many as hold k scores.  The sums over all tasks tell the bucket in which a
query's k-th highest score lies; the next round looks at that bucket alone,
until it is one score wide.  A last round returns the vectors that reach
their query's k-th score, ties broken by the smaller id.

Only the current block of queries is broadcast, and a task reports k rows
per query at most, so neither grows with the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.storage import freeze, freeze_as_table
from larder.sources.tables import read_table

TOP = 5
QUERY_SHARE = 50
SCALE = 256

#: Queries broadcast at once, buckets per query and round, scores held at once.
QUERY_BLOCK = 4096
BUCKETS = 1024
SCORES = 4_000_000


def quantize(df: DataFrame, key: str, vector: str, scale: int = SCALE) -> DataFrame:
    """``id`` and ``v``: each component's integer part after scaling.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    usable = F.col(vector).isNotNull() & F.forall(vector, finite)
    return df.where(usable).select(F.col(key).cast("bigint").alias("id"), whole.alias("v"))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of numbers; shorter vectors are filled up with zeros, longer ones cut, which no inner product notices."""
    lengths = np.asarray(vectors.value_lengths())
    flat = np.asarray(vectors.flatten()).astype(np.float64)
    if (lengths == width).all():
        return flat.reshape(len(lengths), width)
    rows = np.zeros((len(lengths), width))
    for row, end, n in zip(rows, np.cumsum(lengths), lengths, strict=True):
        n_used = min(n, width)
        row[:n_used] = flat[end - n : end - n + n_used]
    return rows


class QueryBlock:
    """Queries sorted by their row, with the range of scores in which each k-th one lies."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray, matrix: np.ndarray, largest: float, k: int):
        self.rows, self.ids, self.matrix = rows, ids, matrix
        # No inner product exceeds the product of the norms.
        reach = np.ceil(np.sqrt((matrix**2).sum(axis=1)) * largest) + 1
        self.low, self.high = -reach, reach + 1
        self.width = np.ceil((self.high - self.low) / BUCKETS)
        self.missing = np.full(len(ids), k)

    def narrow(self, query: np.ndarray, bucket: np.ndarray, above: np.ndarray) -> None:
        """Go on in the bucket found for each query; those without one have fewer than k scores and take all."""
        few = np.setdiff1d(np.flatnonzero(self.high > self.low), query)
        self.low[few] = self.high[few] = -np.inf
        self.low[query] += bucket * self.width[query]
        self.missing[query] -= above
        done = self.width == 1
        self.high = np.where(done, self.low, self.low + self.width)
        self.width = np.ceil(self.width / BUCKETS)

    def scores(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ids of some vectors, which of them are null, and scores (vectors by queries); a query doesn't meet itself."""
        rows = max(1, SCORES // len(self.ids))
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                ids, unnamed = np.asarray(part.column(0).fill_null(0)), np.asarray(part.column(0).is_null())
                found = _matrix(part.column(1), self.matrix.shape[1]) @ self.matrix.T
                numbers = np.asarray(part.column(2))
                place = np.minimum(np.searchsorted(self.rows, numbers), len(self.rows) - 1)
                own = np.flatnonzero(self.rows[place] == numbers)
                found[own, place[own]] = -np.inf
                yield ids, unnamed, found


def _count_buckets(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: QueryBlock = shared.value
        n = len(block.ids)
        counts = np.zeros(n * BUCKETS, np.int64)
        first = np.arange(n) * BUCKETS
        for _, _, scores in block.scores(batches):
            inside = (scores >= block.low) & (scores < block.high)
            bucket = np.floor((scores - block.low) / block.width)
            counts += np.bincount((bucket + first)[inside].astype(np.int64), minlength=n * BUCKETS)
        counts = counts.reshape(n, BUCKETS)
        above = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
        query, bucket = np.nonzero((counts > 0) & (above < block.missing[:, None]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (query, bucket, counts[query, bucket], block.missing[query])],
            ["query", "bucket", "n", "missing"],
        )

    return run


def _reaching(shared, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def best(query: np.ndarray, ids: np.ndarray, unnamed: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, ...]:
        order = np.lexsort((ids, unnamed, -score, query))
        rank = np.arange(len(query)) - np.searchsorted(query[order], query[order])
        first = order[rank < k]
        return query[first], ids[first], unnamed[first], score[first]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: QueryBlock = shared.value
        kept = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool), np.zeros(0))
        for ids, unnamed, scores in block.scores(batches):
            vector, query = np.nonzero((scores >= block.low) & (scores > -np.inf))
            new = (query, ids[vector], unnamed[vector], scores[vector, query])
            kept = best(*(np.concatenate(pair) for pair in zip(kept, new, strict=True)))
        query, ids, unnamed, score = kept
        yield pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (block.rows[query], block.ids[query])]
            + [pa.array(ids, mask=unnamed), pa.array(score.astype(np.int64))],
            ["query_row", "query_id", "vec_id", "score"],
        )

    return run


def _search_block(vectors: DataFrame, block: QueryBlock, k: int) -> DataFrame:
    """The k best vectors of each query of a block."""
    broadcast = SparkContext.getOrCreate().broadcast
    down = Window.partitionBy("query").orderBy(F.desc("bucket"))
    while (block.high > block.low).any():
        counts = vectors.mapInArrow(_count_buckets(broadcast(block)), "query bigint, bucket bigint, n bigint, missing bigint")
        summed = counts.groupBy("query", "bucket", "missing").agg(F.sum("n").alias("n"))
        above = summed.withColumn("above", F.sum("n").over(down) - F.col("n"))
        # One bucket per query: the driver sees no more rows than the block has queries.
        found = above.where((F.col("above") < F.col("missing")) & (F.col("above") + F.col("n") >= F.col("missing")))
        rows = np.array(found.select("query", "bucket", "above").collect(), np.int64).reshape(-1, 3)
        block.narrow(*rows.T)
    reaching = vectors.mapInArrow(_reaching(broadcast(block), k), "query_row bigint, query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), F.asc_nulls_last("vec_id")))
    return freeze(reaching.withColumn("rank", rank).where(F.col("rank") <= k))


def search(df: DataFrame, is_query: Column, k: int = TOP, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k vectors with the highest inner products for each row where ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; all
    others if fewer than k.  ``is_query`` is a condition on column ``id``.
    Vectors are quantized first (see ``quantize``); scores are exact below
    2**53.  A query doesn't find itself, but other rows with its id; each of
    several queries with one id gets its own ranks.  Vectors with a null id are found
    like others, last among equal scores, but are no queries, since nothing
    would tell whose results they are.  No queries give no rows.
    """
    vectors = freeze_as_table(quantize(df, key, vector).withColumn("row", F.monotonically_increasing_id()), "vectors")
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    largest = vectors.agg(F.max(norm)).first()[0] or 0.0
    queries = vectors.where(is_query & F.col("id").isNotNull()).select("row", "id", "v")
    blocks = -(-queries.count() // QUERY_BLOCK)
    results = []
    for number in range(blocks):
        rows = sorted(queries.where(F.pmod(F.xxhash64("row"), F.lit(blocks)) == number).collect())
        if rows:
            width = max(len(row.v) for row in rows)
            matrix = _matrix(pa.array([row.v for row in rows], pa.list_(pa.int64())), width)
            numbers, ids = (np.array([row[i] for row in rows]) for i in range(2))
            results.append(_search_block(vectors, QueryBlock(numbers, ids, matrix, largest, k), k))
    if not results:
        return df.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    return reduce(DataFrame.unionByName, results).select("query_id", "rank", "vec_id", "score")


def run_vector_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest vectors of every fiftieth embedding."""
    return search(read_table(spark, tables_dir, "embeddings"), F.col("id") % QUERY_SHARE == 0)
