"""Hard negatives for contrastive training, mined by slots of scores.

An anchor's positives are its nearest rows of the same label.  A hard
negative of a positive has another label and a score just below the
positive's: inside a window between two shares of it.  The windows of an
anchor's positives overlap, so searching each of them would look at most
rows several times.

Instead the windows' upper limits cut the scores into disjoint slots.
Every row falls into one slot at most, and tasks keep the best k of each
slot only.  A window reaches from its upper limit down over all lower
slots; put in descending order, the slots' best rows from there on are the
window's best rows, and the first k of them that are above its lower limit
answer it.

All rows are scored against all anchors, a block of anchors at a time.
Only that block is broadcast, and a task returns k rows per slot at most.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from larder.llm.storage import freeze, freeze_as_table, fresh_path

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: Shares of a positive's score, in percent, between which those of its negatives lie.
LOW_PERCENT, HIGH_PERCENT = 30, 90

#: Anchors broadcast at once, and scores held at once.
ANCHOR_BLOCK = 2048
SCORES = 2_000_000

_RESULT = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
_FOUND = "anchor bigint, slot int, row bigint, id bigint, score bigint"


class Anchors(NamedTuple):
    """A block of anchors; slot j of anchor i holds the scores up to ``limits[i, j]`` and above ``limits[i, j + 1]``."""

    rows: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    limits: np.ndarray
    same_label: bool
    k: int


def _best(found: dict[str, np.ndarray], k: int) -> dict[str, np.ndarray]:
    """The k best of each anchor and slot: highest score, then smallest id, then first row."""
    order = np.lexsort((found["row"], found["id"], -found["score"], found["slot"], found["anchor"]))
    group = found["anchor"][order] * (1 << 20) + found["slot"][order]
    rank = np.arange(len(group)) - np.searchsorted(group, group)
    return {name: values[order[rank < k]] for name, values in found.items()}


def _combine(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Score rows against a block of anchors and keep the k best of each slot."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors: Anchors = shared.value
        n, slots = len(anchors.rows), anchors.limits.shape[1] - 1
        kept = {name: np.zeros(0, np.int64) for name in ("anchor", "slot", "row", "id", "score")}
        # The k-th best score of each slot so far; lower ones are out.
        least = np.full((slots, n), -np.inf)
        step = max(anchors.k, SCORES // n)
        for batch in batches:
            width = anchors.vectors.shape[1]
            vectors = np.asarray(batch.column("v").flatten(), np.float64).reshape(-1, width)
            rows, ids, labels = (np.asarray(batch.column(c), np.int64) for c in ("row", "id", "label"))
            for at in range(0, len(rows), step):
                part = slice(at, at + step)
                scores = vectors[part] @ anchors.vectors.T
                allowed = (labels[part, None] == anchors.labels) == anchors.same_label
                if anchors.same_label:
                    allowed &= rows[part, None] != anchors.rows
                scores[~allowed] = -np.inf
                new = []
                for slot in range(slots):
                    inside = (scores <= anchors.limits[:, slot]) & (scores > anchors.limits[:, slot + 1]) & (scores >= least[slot])
                    if len(scores) > anchors.k:
                        # The best k of this part alone rule out most of its rows.
                        ranked = np.partition(np.where(inside, scores, -np.inf), -anchors.k, axis=0)[-anchors.k]
                        least[slot] = np.maximum(least[slot], ranked)
                        inside &= scores >= ranked
                    vector, anchor = np.nonzero(inside)
                    new.append((anchor, np.full(len(anchor), slot), rows[part][vector], ids[part][vector], scores[vector, anchor]))
                added = dict(zip(kept, map(np.concatenate, zip(*new, strict=True)), strict=True))
                if len(added["row"]):
                    kept = _best({name: np.concatenate((kept[name], added[name])).astype(np.int64) for name in kept}, anchors.k)
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchors.rows[kept["anchor"]]), pa.array(kept["slot"], pa.int32()), *(pa.array(kept[c]) for c in ("row", "id", "score"))],
            ["anchor", "slot", "row", "id", "score"],
        )

    return run


def _slot_winners(vectors: DataFrame, shared, k: int) -> DataFrame:
    """The k best rows of each anchor's slots over all tasks."""
    rank = F.row_number().over(Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id", "row"))
    return vectors.mapInArrow(_combine(shared), _FOUND).withColumn("rank", rank).where(F.col("rank") <= k)


def _mine_block(vectors: DataFrame, block: list[Row], positives: int, negatives: int, low: int, high: int, path: str) -> None:
    """Write the negatives of a block of anchors, in order of their rows, to ``path``."""
    broadcast = vectors.sparkSession.sparkContext.broadcast
    rows, labels = (np.array([anchor[c] for anchor in block], np.int64) for c in ("row", "label"))
    matrix = np.array([anchor.v for anchor in block], np.float64)
    everything = np.tile([np.inf, -np.inf], (len(block), 1))
    shared = broadcast(Anchors(rows, labels, matrix, everything, True, positives))
    near = _slot_winners(vectors, shared, positives)
    chosen = freeze(near.select("anchor", "rank", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))
    shared.destroy()
    # A fixed number of rows for each anchor of the block.
    limits = np.full((len(block), positives + 1), -np.inf)
    for anchor, rank, score in chosen.select("anchor", "rank", "positive_score").collect():
        limits[np.searchsorted(rows, anchor), rank - 1] = high * score // 100
    shared = broadcast(Anchors(rows, labels, matrix, limits, False, negatives))
    # The slots' winners in descending order: a window is a stretch of them.
    candidate = F.struct((-F.col("score")).alias("below"), "id", "row")
    merged = _slot_winners(vectors, shared, negatives).groupBy("anchor").agg(F.sort_array(F.collect_list(candidate)).alias("candidates"))
    inside = lambda c: (100 * -c["below"]).between(low * F.col("positive_score"), high * F.col("positive_score"))
    window = F.slice(F.filter("candidates", inside), 1, negatives)
    ids = vectors.sparkSession.createDataFrame([(anchor.row, anchor.id) for anchor in block], "anchor bigint, anchor_id bigint")
    mined = chosen.drop("rank").join(merged, "anchor").join(ids, "anchor").select("*", F.posexplode(window).alias("place", "negative"))
    mined.select(
        "anchor_id",
        "positive_id",
        (F.col("place") + 1).alias("rank"),
        F.col("negative.id").alias("negative_id"),
        "positive_score",
        (-F.col("negative.below")).alias("negative_score"),
    ).write.parquet(path)
    shared.destroy()


def mine(
    df: DataFrame,
    is_anchor: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    low_percent: int = LOW_PERCENT,
    high_percent: int = HIGH_PERCENT,
) -> DataFrame:
    """The hardest negatives of each anchor's positives.

    Each component is cut to a whole number after scaling by ``SCALE``;
    scores are inner products, exact below 2**53.  Higher scores come
    first, then smaller ids.  Returns ``anchor_id``, ``positive_id``,
    ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``: for each of the first ``positives`` rows with the
    anchor's label, the first ``negatives`` rows of other labels whose
    score lies between the two shares of the positive's.  ``is_anchor`` is
    a condition on column ``id``.

    Rows with a null id or label, or with a vector that is null or holds a
    null or non-finite component, take no part.  Rows that share an id are
    rows of their own.  Shorter vectors count as filled up with zeros.  A
    positive without negatives gives no rows, and so does an empty table.
    Other columns are left out.
    """
    spark = df.sparkSession
    named = df.select(F.col(f"`{key}`").cast("bigint").alias("id"), F.col(f"`{vector}`").alias("v"), F.col(f"`{label}`").alias("label"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = named.dropna().where(F.forall("v", finite))
    whole = F.transform("v", lambda x: F.floor(x.cast("double") * SCALE))
    row = F.monotonically_increasing_id().alias("row")
    vectors = freeze_as_table(usable.select(row, "id", F.xxhash64("label").alias("label"), whole.alias("v")), "vectors")
    width = vectors.agg(F.max(F.size("v"))).first()[0] or 1
    vectors = vectors.withColumn("v", F.slice(F.concat("v", F.array_repeat(F.lit(0).cast("bigint"), width)), 1, width))
    anchors = vectors.where(is_anchor)
    blocks = -(-anchors.count() // ANCHOR_BLOCK)
    folder = fresh_path(spark, "negatives")
    paths = []
    for number in range(blocks):
        block = anchors.where(F.pmod(F.xxhash64("row"), F.lit(blocks)) == number).collect()
        if block:
            paths.append(f"{folder}/{number}")
            _mine_block(vectors, sorted(block), positives, negatives, low_percent, high_percent, paths[-1])
    return spark.read.schema(_RESULT).parquet(*paths) if paths else spark.createDataFrame([], _RESULT)
