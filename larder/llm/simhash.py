"""Near-duplicate documents by 64-bit SimHash fingerprints.

Each shingle of a text's words is hashed; a bit of the fingerprint is set
where more than half of the hashes have it.  Texts that differ little get
fingerprints that differ in few bits.

Pairs of fingerprints within the allowed distance are found without
comparing all.  A fingerprint is mapped to a point: the numbers of set bits
in its 2-bit segments.  Changing one bit changes one count by one, so the
Manhattan distance between two points is never more than the number of
differing bits.  The segments are cut into ``BLOCKS`` groups; points that
are within ``BLOCKS`` + 1 steps or less over all groups are within one step
in at least one group.  The grid join therefore looks up each point's own
cell and those one step up, group by group, and then counts the differing
bits of the pairs it finds.

Equal fingerprints are linked once through their smallest document.  In a
crowd of similar texts most links say nothing new, so links are found in
two passes: first to the smallest fingerprint of each cell, then only
between fingerprints that the first pass left in different components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.storage import freeze
from larder.operators.components import connected_components
from larder.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42

SEGMENTS = 32
BLOCKS = 3


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text: words between ASCII white space, A-Z in lower case."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))) or [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(shingles))
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprints of whole texts as signed 64-bit integers; a text without words (or null) gets 0."""

    @F.arrow_udf("bigint")
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            values = (fingerprint(t.as_py() or b"", shingle_words) for t in texts.cast(pa.binary()))
            yield pa.array(np.fromiter(values, np.uint64, len(texts)).view(np.int64))

    return compute(text)


def _cells(prints: DataFrame) -> DataFrame:
    """Each fingerprint's cell in every block of segments, and the cells one step up."""
    # Each count (0, 1 or 2) takes its segment's place: "both bits" is its upper bit, "one bit" its lower.
    lower, upper = F.lit(0x5555555555555555), F.shiftrightunsigned("fp", 1)
    one = F.col("fp").bitwiseXOR(upper).bitwiseAND(lower)
    both = F.shiftleft(F.col("fp").bitwiseAND(upper).bitwiseAND(lower), 1)
    counts = one.bitwiseOR(both)
    bounds = [SEGMENTS * b // BLOCKS for b in range(BLOCKS + 1)]
    cells = []
    for block, (low, high) in enumerate(zip(bounds, bounds[1:], strict=False)):
        own = F.shiftrightunsigned("counts", 2 * low).bitwiseAND(F.lit((1 << 2 * (high - low)) - 1))
        steps = [F.when(F.shiftrightunsigned(own, 2 * s).bitwiseAND(F.lit(3)) < 2, own + F.lit(1 << 2 * s)) for s in range(high - low)]
        cells.append(F.struct(F.lit(block).alias("block"), own.alias("own"), F.array_compact(F.array(*steps)).alias("up")))
    return prints.withColumn("counts", counts).select(*prints.columns, F.inline(F.array(*cells)))


def similar_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``fp`` and ``group`` of distinct fingerprints: equal groups are linked by steps of at most ``max_bits`` bits."""
    if max_bits > 2 * BLOCKS - 1:
        raise ValueError(f"{BLOCKS} blocks find all pairs up to {2 * BLOCKS - 1} bits only")
    near = lambda a, b: F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_bits
    cells = _cells(prints).select("fp", "block", "own")
    lowest = cells.groupBy("block", "own").agg(F.min("fp").alias("low"))
    to_lowest = cells.join(lowest, ["block", "own"]).where(near("fp", "low")).select("fp", "low")
    grouped = connected_components(to_lowest, freeze).toDF("fp", "group")
    labelled = freeze(prints.join(grouped, "fp", "left").select("fp", F.coalesce("group", "fp").alias("group")))
    placed = _cells(labelled)
    here = placed.select("block", F.col("own").alias("cell"), F.col("fp").alias("a"), F.col("group").alias("group_a"))
    # A cell meets itself and those one step up.
    step = lambda cell, same: F.struct(cell.alias("cell"), F.lit(same).alias("same"))
    steps = F.concat(F.array(step(F.col("own"), True)), F.transform("up", lambda cell: step(cell, False)))
    there = placed.select("block", F.inline(steps), F.col("fp").alias("b"), F.col("group").alias("group_b"))
    linked = (F.col("group_a") != F.col("group_b")) & (~F.col("same") | (F.col("a") < F.col("b"))) & near("a", "b")
    links = here.join(there, ["block", "cell"]).where(linked).select("group_a", "group_b")
    merged = connected_components(links, freeze).toDF("group", "component")
    return labelled.join(merged, "group", "left").select("fp", F.coalesce("component", "group").alias("group"))


def near_duplicates(
    documents: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``documents`` with ``fingerprint`` and ``component_id``.

    The component is the smallest key that can be reached over links of at
    most ``max_bits`` differing bits, a document's own included.  Texts
    without words share fingerprint zero.  Repeated rows stay; columns with
    the two new names are replaced; an empty table stays empty.
    """
    prints = freeze(documents.drop("fingerprint", "component_id").withColumn("_fp", fingerprints(F.col(text), shingle_words)).drop(text))
    first = freeze(prints.groupBy(F.col("_fp").alias("fp")).agg(F.min(key).alias("first")))
    groups = freeze(similar_fingerprints(first.select("fp"), max_bits).join(first, "fp"))
    smallest = groups.groupBy("group").agg(F.min("first").alias("component_id"))
    components = freeze(groups.join(smallest, "group").select(F.col("fp").alias("_fp"), "component_id"))
    return prints.join(components, "_fp").withColumn("fingerprint", F.lower(F.lpad(F.hex("_fp"), 16, "0"))).drop("_fp")


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicates(documents).select("doc_id", "fingerprint", "component_id")
