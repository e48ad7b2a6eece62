"""Documents packed into as few fixed-length training sequences as possible.

Only documents longer than a sequence are cut.  Pieces that fill a sequence
are placed at once; the others are a bin-packing problem, solved by a
grouping genetic algorithm on many islands:

* The pieces are dealt evenly into *problems* of about ``PROBLEM_PIECES``,
  small enough for one task and large enough that the last, part-filled
  sequence of each hardly counts.
* Several *islands* work on each problem, each with its own population,
  which starts with sequences filled in random order.  A child takes the best-filled whole sequences of one parent, then those of
  the other parent that hold no piece twice; pieces left over go to the
  fullest sequence that has room (best fit).  An island stops as soon as
  the total length proves that no packing can be better; if that takes long,
  the packing by length joins its population.
* After each epoch every island sends its *elite*, its best packing, to the
  next island of its problem.
* Sequences with much room left are then opened and their pieces packed
  once more, together with those of other problems.

The task count grows with the pieces; no task sees more than a few problems.
"""

from __future__ import annotations

import random
import struct
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.storage import freeze
from larder.llm.tokenizing import read_definition, token_ids, tokenizer_file
from larder.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 4096

PROBLEM_PIECES = 1000
ISLANDS = 2
ISLANDS_PER_TASK = 8
EPOCHS = 2
GENERATIONS = 6
POPULATION = 6
#: Sequences with a larger share of room left are opened for the second packing.
REOPEN_SHARE = 0.005


def cut_documents(
    df: DataFrame, definition, text: str = "text", capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """One row per piece: the columns of ``df`` and ``piece``, ``start``, ``length`` and packed ``ids``.

    A document is the ids of its whole text and ``end_id``; a null or empty
    text is that id alone.  Columns of ``df`` with the new names are replaced.
    """
    kept = df.drop("piece", "start", "length", "ids")
    end = F.lit(bytearray(struct.pack("<I", end_id)))
    tokens = kept.withColumn("_tokens", F.concat(F.coalesce(token_ids(F.col(text), definition), F.lit(bytearray())), end))
    width = 4 * capacity
    last = F.expr(f"cast((octet_length(_tokens) - 1) div {width} as int)")
    cut = F.transform(F.sequence(F.lit(0), last), lambda i: F.col("_tokens").substr(i * width + 1, F.lit(width)))
    return tokens.select(*kept.columns, F.posexplode(cut).alias("piece", "ids")).select(
        *kept.columns,
        "piece",
        (F.col("piece").cast("bigint") * capacity).alias("start"),
        (F.octet_length("ids") / 4).cast("bigint").alias("length"),
        "ids",
    )


class Packing:
    """Groups of pieces (positions in the list of lengths) that fit a sequence each."""

    def __init__(self, groups: list[list[int]], lengths: list[int]):
        self.groups = groups
        self.fills = [sum(lengths[i] for i in group) for group in groups]

    def quality(self) -> tuple[int, int]:
        """Fewer groups are better; among equals, uneven fill, which leaves room in one place."""
        return len(self.groups), -sum(f * f for f in self.fills)


def best_fit(groups: list[list[int]], pieces: list[int], lengths: list[int], capacity: int) -> list[list[int]]:
    """Put ``pieces`` in order into the fullest group with room, or a new one."""
    groups = [list(g) for g in groups]
    room = sorted((capacity - sum(lengths[i] for i in g), k) for k, g in enumerate(groups))
    for i in pieces:
        at = bisect_left(room, (lengths[i], -1))
        if at == len(room):
            groups.append([i])
            insort(room, (capacity - lengths[i], len(groups) - 1))
        else:
            left, k = room.pop(at)
            groups[k].append(i)
            insort(room, (left - lengths[i], k))
    return groups


def in_order(pieces: list[int], lengths: list[int], capacity: int) -> list[list[int]]:
    """Fill one group after the other with ``pieces`` as they come."""
    groups, room = [], 0
    for i in pieces:
        if lengths[i] > room:
            groups.append([])
            room = capacity
        groups[-1].append(i)
        room -= lengths[i]
    return groups


def cross(a: Packing, b: Packing, lengths: list[int], capacity: int, draw: random.Random) -> Packing:
    """A child with well-filled whole groups of both parents; displaced pieces are fitted in again."""
    used: set[int] = set()
    groups = []
    for parent, share in ((a, draw.uniform(0.4, 0.9)), (b, 1.0)):
        order = sorted(range(len(parent.groups)), key=lambda k: (-parent.fills[k], draw.random()))
        for k in order[: int(share * len(order))]:
            if parent.fills[k] >= 0.98 * capacity and used.isdisjoint(parent.groups[k]):
                groups.append(parent.groups[k])
                used.update(parent.groups[k])
    displaced = sorted((i for i in range(len(lengths)) if i not in used), key=lambda i: -lengths[i] * draw.uniform(0.9, 1))
    return Packing(best_fit(groups, displaced, lengths, capacity), lengths)


def evolve(lengths: list[int], elites: list[list[list[int]]], capacity: int, seed: int) -> list[list[int]]:
    """One epoch of one island: the best packing found from the given ones."""
    fewest = -(-sum(lengths) // capacity)
    draw = random.Random(seed)
    by_length = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    people = [Packing(g, lengths) for g in elites]
    while len(people) < POPULATION:
        people.append(Packing(in_order(draw.sample(by_length, len(by_length)), lengths, capacity), lengths))
    best = min(people, key=Packing.quality)
    for generation in range(GENERATIONS):
        if generation == GENERATIONS // 2:
            # Crossings alone have not reached the bound: let the packing by length take part.
            people[-1] = Packing(best_fit([], by_length, lengths, capacity), lengths)
            best = min(best, people[-1], key=Packing.quality)
        for _ in range(POPULATION):
            if len(best.groups) == fewest:
                return best.groups
            a, b = draw.sample(people, 2)
            people.append(cross(a, b, lengths, capacity, draw))
            best = min(best, people[-1], key=Packing.quality)
            people.remove(max(people, key=Packing.quality))
    return best.groups


ISLAND_SCHEMA = "problem bigint, island int, rows array<bigint>, lengths array<bigint>, elites array<array<array<int>>>"
PLACE_SCHEMA = "row bigint, bin bigint, fill bigint, offset bigint"


def _pack_open(pieces: DataFrame, capacity: int) -> DataFrame:
    """Place ``pieces`` (row, length): the bin of each, the bin's fill and the piece's offset in it."""
    problems = max(1, round(pieces.count() / PROBLEM_PIECES))
    # Islands are few bytes and much work, so their tasks are sized by number.
    tasks = -(-problems * ISLANDS // ISLANDS_PER_TASK)
    dealt = pieces.groupBy(F.pmod(F.xxhash64("row"), F.lit(problems)).alias("problem")).agg(
        F.sort_array(F.collect_list(F.struct("length", "row"))).alias("pieces")
    )
    islands = dealt.select(
        "problem",
        F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
        F.col("pieces.row").alias("rows"),
        F.col("pieces.length").alias("lengths"),
        F.array().cast("array<array<array<int>>>").alias("elites"),
    )

    def epoch(number: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for one in batch.to_pylist():
                    seed = (one["problem"] * ISLANDS + one["island"]) * EPOCHS + number
                    one["elites"] = [evolve(one["lengths"], one["elites"], capacity, seed)]
                    yield pa.RecordBatch.from_pylist([one], schema=batch.schema)

        return run

    for number in range(EPOCHS):
        if number:
            to = F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island")
            migrants = islands.select("problem", to, F.col("elites").alias("guests"))
            islands = islands.join(migrants, ["problem", "island"]).select(
                "problem", "island", "rows", "lengths", F.concat("elites", "guests").alias("elites")
            )
        islands = freeze(islands.repartition(tasks, "problem", "island").mapInArrow(epoch(number), ISLAND_SCHEMA))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one in batch.to_pylist():
                lengths, out = one["lengths"], []
                for k, members in enumerate(one["elites"][0]):
                    fill = sum(lengths[i] for i in members)
                    starts = accumulate((lengths[i] for i in members), initial=0)
                    out += [(one["rows"][i], one["problem"] << 24 | k, fill, at) for i, at in zip(members, starts, strict=False)]
                columns = [pa.array(c, pa.int64()) for c in zip(*out, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["row", "bin", "fill", "offset"])

    order = F.struct(F.size(F.col("elites")[0]), "island")
    best = islands.groupBy("problem").agg(F.min_by(F.struct("rows", "lengths", "elites"), order).alias("best"))
    return best.select("problem", "best.*").mapInArrow(place, PLACE_SCHEMA)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Offsets in a sequence start at 0 and leave no gap.  Every row is placed,
    repeated rows included; all other columns stay, and columns with the
    names that are added are replaced.  No pieces give no sequences.
    """
    pieces = freeze(pieces.drop("sequence_id", "offset").withColumn("_row", F.monotonically_increasing_id()))
    rows = pieces.select(F.col("_row").alias("row"), "length")
    first = freeze(_pack_open(rows.where(F.col("length") < capacity), capacity))
    loose = F.col("fill") < (1 - REOPEN_SHARE) * capacity
    again = freeze(_pack_open(first.where(loose).join(rows, "row").select("row", "length"), capacity))
    bins = F.count_distinct("bin").alias("n")
    if again.agg(bins).first().n >= first.where(loose).agg(bins).first().n:
        again, loose = again.limit(0), F.lit(False)
    # The lowest two bits tell full pieces, the first packing and the second apart.
    placed = (
        rows.where(F.col("length") == capacity)
        .select("row", (F.col("row") * 4).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
        .unionByName(first.where(~loose).select("row", (F.col("bin") * 4 + 1).alias("sequence_id"), "offset"))
        .unionByName(again.select("row", (F.col("bin") * 4 + 2).alias("sequence_id"), "offset"))
    )
    return pieces.join(placed.withColumnRenamed("row", "_row"), "_row").drop("_row")


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences: packed pieces' ids joined in order, one row per ``sequence_id``."""
    members = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(members.alias("members")).select(
        "sequence_id", F.aggregate("members.ids", F.lit(bytearray()), lambda all_ids, ids: F.concat(all_ids, ids)).alias("ids")
    )


def pack_documents(documents: DataFrame, vocabulary_dir: str | None = None) -> DataFrame:
    """Place every document (doc_id, text) in sequences; a checksum stands for each piece's ids."""
    definition = read_definition(tokenizer_file(TOKENIZER, vocabulary_dir))
    pieces = cut_documents(documents.select("doc_id", "text"), definition)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def run_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the documents table into sequences of at most 4096 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
