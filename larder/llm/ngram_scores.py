"""Language-model scores from a log-frequency Bloom filter.

The model is a bigram model with Dirichlet smoothing.  Its bigram counts
are quantised to powers of two and kept in a Bloom filter: a bigram of
level q is inserted q times, as (bigram, 1) to (bigram, q), and its level is
read back by probing until one is missing.  The filter never loses an
n-gram; it may take a few unseen ones for seen once.

Counting covers every training text.  Tasks count hashed tokens and pairs
of tokens in blocks and send sorted arrays, cut by hash into *slices* whose
number follows the size of the corpus.  Each slice's reducer adds up its
counts and builds its own part of the filter.

The model stays where its slices are, whatever its size.  Texts are scored
in blocks: a block asks each slice for the distinct tokens and pairs that
fall into it, the slice looks them up in its counts and its filter, and the
answers meet the block's texts again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.folds import held_out
from larder.llm.storage import freeze_as_table
from larder.sources.tables import read_table

#: Weight of the unigram model, as a number of observations of each history.
STRENGTH = 64.0
PROBES = 4
BITS_PER_ENTRY = 10

#: Bytes of training text per slice, bytes of text scored together, tokens counted and looked up at once.
SLICE_BYTES = 16 << 20
SEGMENT_BYTES = 4 << 20
COUNT_TOKENS = 4_000_000
LOOKUP_TOKENS = 500_000

#: Stands for the end of a text, and for the history of its first word; no word holds a blank.
END = xxhash.xxh64_intdigest(b" ")
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)

MODEL_SCHEMA = "slice int, slice_bits int, tokens binary, counts binary, total bigint, bits binary"


def token_hashes(text: bytes) -> np.ndarray:
    """Hashes of a text's words, A-Z in lower case, and of its end."""
    words = text.lower().split()
    words.append(b" ")
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _scramble(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(29))) * _MIX[1]
    return values ^ (values >> np.uint64(32))


def pair_hashes(tokens: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it; ``tokens`` are one or more whole texts."""
    history = np.roll(tokens, 1)
    history[0] = END
    return _scramble(history * _MIX[0] + tokens * _MIX[2])


def _slice_of(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), np.int64)


def _cut(hashes: np.ndarray, bits: int) -> list[np.ndarray]:
    """Ascending hashes by slice; a slice may have none."""
    return np.split(np.arange(len(hashes)), np.searchsorted(_slice_of(hashes, bits), np.arange(1, 1 << bits)))


def pack(hashes: np.ndarray) -> bytes:
    """Ascending hashes as their gaps, equal bytes side by side: most high bytes are zero and compress well."""
    return np.diff(hashes, prepend=np.zeros(1, np.uint64)).astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    gaps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T)
    return np.cumsum(gaps.view("<u8").ravel(), dtype=np.uint64)


def _positions(pairs: np.ndarray, level: int, size: np.ndarray) -> Iterator[np.ndarray]:
    """Bits that stand for (pair, level), within a slice of ``size`` bits."""
    seed = _scramble(pairs + np.uint64(level) * _MIX[:1])
    stride = (seed >> np.uint64(33)) | np.uint64(1)
    for probe in range(PROBES):
        yield ((seed & np.uint64(0xFFFFFFFF)) + np.uint64(probe) * stride) % size


class Tally:
    """Sums counts by hash; what has come in is merged whenever it outgrows the sums."""

    def __init__(self) -> None:
        self.parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        self.waiting = 0

    def add(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        self.parts.append((hashes, counts.astype(np.int64)))
        self.waiting += len(hashes)
        if self.waiting > max(COUNT_TOKENS, len(self.parts[0][0])):
            self.total()

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct hashes in ascending order and their counts."""
        hashes, counts = (np.concatenate(column) for column in zip(*self.parts, strict=True))
        distinct, place = np.unique(hashes, return_inverse=True)
        sums = np.zeros(len(distinct), np.int64)
        np.add.at(sums, place, counts)
        self.parts, self.waiting = [(distinct, sums)], 0
        return distinct, sums


def build_filter(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The filter's bits for the pairs of one slice, packed."""
    levels = np.frexp(counts.astype(np.float64))[1]
    size = 8 * (int(levels.sum()) * BITS_PER_ENTRY // 8 + 8)
    bits = np.zeros(size, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        for place in _positions(pairs[levels >= level], level, np.uint64(size)):
            bits[place] = True
    return np.packbits(bits, bitorder="little")


def train(df: DataFrame, text: str = "text") -> DataFrame:
    """Count all texts; one row per slice with its tokens' exact counts and its part of the filter."""
    size = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    bits = max(0, (size // SLICE_BYTES).bit_length())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: list[np.ndarray] = []

        def rows() -> pa.RecordBatch:
            tokens = np.concatenate(block)
            parts = []
            for kind, hashes in enumerate((tokens, pair_hashes(tokens))):
                hashes, counts = np.unique(hashes, return_counts=True)
                counts = counts.astype("<u4")
                parts += [(i, kind, pack(hashes[at]), counts[at].tobytes()) for i, at in enumerate(_cut(hashes, bits)) if len(at)]
            kinds = (pa.int32(), pa.int32(), pa.binary(), pa.binary())
            columns = [pa.array(c, kind) for c, kind in zip(zip(*parts, strict=True), kinds, strict=True)]
            return pa.RecordBatch.from_arrays(columns, ["slice", "kind", "hashes", "counts"])

        held = 0
        for batch in batches:
            for value in batch.column(0):
                block.append(token_hashes(value.as_py() or b""))
                held += len(block[-1])
                if held >= COUNT_TOKENS:
                    yield rows()
                    block, held = [], 0
        if block:
            yield rows()

    def merge(key: tuple, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, pairs = Tally(), Tally()
        for part in parts:
            for kind, hashes, counts in zip(part["kind"], part["hashes"], part["counts"], strict=True):
                (pairs if kind else tokens).add(unpack(hashes), np.frombuffer(counts, "<u4"))
        known, counts = tokens.total()
        row = [key[0], bits, known.tobytes(), counts.tobytes(), int(counts.sum()), build_filter(*pairs.total()).tobytes()]
        yield pd.DataFrame([row], columns=["slice", "slice_bits", "tokens", "counts", "total", "bits"])

    texts = df.select(F.col(text).cast("binary"))
    counted = texts.mapInArrow(count, "slice int, kind int, hashes binary, counts binary")
    return freeze_as_table(counted.groupBy("slice").applyInPandas(merge, MODEL_SCHEMA), "ngram-model")


@dataclass
class Segment:
    """Token counts of some neighbouring slices, the filter of these or others, and the model's totals."""

    slice_bits: int
    all_tokens: int
    all_types: int
    token_slices: range
    filter_slices: range
    tokens: np.ndarray
    counts: np.ndarray
    bits: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def counts_of(self, tokens: np.ndarray) -> np.ndarray:
        """Exact counts in the training texts."""
        if not len(self.tokens):
            return np.zeros(len(tokens), np.int64)
        distinct, place = np.unique(tokens, return_inverse=True)
        at = np.minimum(np.searchsorted(self.tokens, distinct), len(self.tokens) - 1)
        return np.where(self.tokens[at] == distinct, self.counts[at], 0)[place]

    def levels_of(self, pairs: np.ndarray) -> np.ndarray:
        """Quantised counts: each pair is probed level by level until it is missing."""
        levels = np.zeros(len(pairs), np.int64)
        left = np.arange(len(pairs))
        part = _slice_of(pairs, self.slice_bits) - self.filter_slices.start
        level = 0
        while len(left):
            level += 1
            starts, hit = self.starts[part[left]], np.ones(len(left), bool)
            for place in _positions(pairs[left], level, self.sizes[part[left]]):
                bit = starts + place.astype(np.int64)
                hit &= (self.bits[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
            left = left[hit]
            levels[left] = level
        return levels


def _segment(row: dict, totals: tuple[int, int, int]) -> Segment:
    """One slice of the model."""
    only, bits = range(row["slice"], row["slice"] + 1), np.frombuffer(row["bits"], np.uint8)
    tokens, counts = np.frombuffer(row["tokens"], np.uint64), np.frombuffer(row["counts"], np.int64)
    return Segment(*totals, only, only, tokens, counts, bits, np.zeros(1, np.int64), np.array([8 * len(bits)], np.uint64))


def _together(sizes: list[int], most: int) -> Iterator[slice]:
    """Neighbours of at most ``most`` in all, or one alone."""
    start = held = 0
    for i, size in enumerate(sizes):
        if i > start and held + size > most:
            yield slice(start, i)
            start, held = i, 0
        held += size
    yield slice(start, len(sizes))


def _look_up(asked: list[bytes], find) -> list[np.ndarray]:
    """``find`` applied to each array of hashes, many small ones at a time."""
    found = []
    for run in _together([len(a) // 8 for a in asked], LOOKUP_TOKENS):
        hashes = [unpack(a) for a in asked[run]]
        found += np.split(find(np.concatenate(hashes)), np.cumsum([len(h) for h in hashes])[:-1])
    return found


def score(df: DataFrame, model: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` per row, beside its key.

    A null text is scored as an empty one, which has one token, its end.
    Without training texts every token is unknown.  Repeated rows stay.
    """
    size = df.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 1)).first()[0] or 0
    trained = model.agg(F.max("slice_bits"), F.sum("total"), F.sum(F.octet_length("tokens") / 8)).first()
    slice_bits, all_tokens, all_types = totals = tuple(int(total or 0) for total in trained)
    block = F.pmod(F.xxhash64(key, text), F.lit(size // SEGMENT_BYTES + 1))
    texts = df.select(F.col(key).alias("_key"), F.col(text).cast("binary").alias("_text"), block.alias("_block"))

    def hashed(table: pa.Table) -> list[np.ndarray]:
        return [token_hashes(value.as_py() or b"") for value in table["_text"]]

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        tokens = np.concatenate(hashed(table))
        distinct = np.unique(tokens), np.unique(pair_hashes(tokens))
        cut = zip(*(_cut(hashes, slice_bits) for hashes in distinct), strict=True)
        rows = [(i, *(pack(hashes[at]) for hashes, at in zip(distinct, places, strict=True))) for i, places in enumerate(cut) if any(map(len, places))]
        slices, *asked = zip(*rows, strict=True)
        columns = {"slice": pa.array(slices, pa.int32()), "_block": pa.array([key[0].as_py()] * len(rows), pa.int64())}
        return pa.table(columns | {name: pa.array(a, pa.binary()) for name, a in zip(("tokens", "pairs"), asked, strict=True)})

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        tokens, pairs = asked["tokens"].to_pylist(), asked["pairs"].to_pylist()
        if known.num_rows and len(tokens):
            segment = _segment(known.to_pylist()[0], totals)
            counts, levels = _look_up(tokens, segment.counts_of), _look_up(pairs, segment.levels_of)
        else:
            counts, levels = ([np.zeros(len(a) // 8, np.int64) for a in kind] for kind in (tokens, pairs))
        found = {"counts": [c.astype("<i8").tobytes() for c in counts], "levels": [n.astype(np.uint8).tobytes() for n in levels]}
        columns = {"slice": asked["slice"], "_block": asked["_block"]}
        return pa.table(columns | {name: pa.array(a, pa.binary()) for name, a in found.items()})

    def add_up(table: pa.Table, answers: pa.Table) -> pa.Table:
        words = hashed(table)
        tokens = np.concatenate(words)
        answers = answers.sort_by("slice")
        counts = np.frombuffer(b"".join(answers["counts"].to_pylist()), "<i8")[np.unique(tokens, return_inverse=True)[1]]
        levels = np.frombuffer(b"".join(answers["levels"].to_pylist()), np.uint8)[np.unique(pair_hashes(tokens), return_inverse=True)[1]]
        base = (counts + 1) / (all_tokens + all_types + 1)
        # Each token is predicted once and is a history once, the end of a text standing before its first word.
        seen = np.where(levels > 0, np.exp2(levels.astype(np.float64) - 1), 0)
        share = np.log10(seen + STRENGTH * base) - np.log10(counts + STRENGTH)
        lengths = np.array([len(w) for w in words], np.int64)
        of = np.repeat(np.arange(len(words)), lengths)
        known, base, share = (np.bincount(of, c, len(words)) for c in (counts > 0, np.log10(base), share))
        columns = {"n_tokens": lengths, "n_known": known.astype(np.int64), "base_score": base, "score": share}
        return pa.table({"_key": table["_key"]} | {name: pa.array(c) for name, c in columns.items()})

    asked = texts.groupBy("_block").applyInArrow(ask, "slice int, _block bigint, tokens binary, pairs binary")
    answers = asked.groupBy("slice").cogroup(model.groupBy("slice")).applyInArrow(answer, "slice int, _block bigint, counts binary, levels binary")
    scored = texts.groupBy("_block").cogroup(answers.groupBy("_block")).applyInArrow(
        add_up, f"_key {dict(df.dtypes)[key]}, n_tokens bigint, n_known bigint, base_score double, score double"
    )
    return scored.select(F.col("_key").alias(key), "n_tokens", "n_known", F.lit(all_tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def run_ngram_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by a model of six sevenths of them."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept_out = held_out("doc_id", 7, 2)
    scored = score(documents, train(documents.where(~kept_out))).withColumn("held_out", kept_out)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
