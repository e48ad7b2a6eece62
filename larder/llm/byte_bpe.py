"""Byte-level BPE: encode texts by merge ranks, decode ids to bytes.

A text is split into pre-tokens by a pattern; within each, the adjacent
pair whose joined bytes have the lowest rank is merged, the leftmost first,
until no pair has a rank.  The pairs wait in a ``RankQueue``: one bucket per
rank holds the positions where such a pair starts, and a bitmap over a
bitmap tells the lowest rank in use by finding the first set bit.  A merge
changes only its neighbours' pairs; their old entries stay in the buckets
and are skipped when they come up.  So a pre-token of n bytes takes about
n log n steps, also one that is a whole book without a space.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
import regex
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.tokenizing import PieceCache, tokenizer_file
from larder.sources.tables import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

_WORD = 256
#: What the encoder remembers: merging a word again takes far longer than a lookup.
CACHE_BYTES = 96_000_000


class RankQueue:
    """Positions by rank; the lowest rank comes first, then the lowest position."""

    def __init__(self, ranks: int):
        self.buckets: dict[int, list[int]] = {}
        self.words = [0] * (ranks // _WORD + 1)
        self.used_words = 0

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket is None:
            self.buckets[rank] = [position]
            word = rank // _WORD
            self.words[word] |= 1 << rank % _WORD
            self.used_words |= 1 << word
        else:
            heappush(bucket, position)

    def pop(self) -> tuple[int, int]:
        word = (self.used_words & -self.used_words).bit_length() - 1
        bits = self.words[word]
        rank = word * _WORD + (bits & -bits).bit_length() - 1
        bucket = self.buckets[rank]
        position = heappop(bucket)
        if not bucket:
            del self.buckets[rank]
            self.words[word] = bits & (bits - 1)
            if not self.words[word]:
                self.used_words &= self.used_words - 1
        return rank, position


class ByteBpe:
    """Encoder for one table of merge ranks (token bytes to id)."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.queue = RankQueue(max(ranks.values()))

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one pre-token."""
        find, queue, n = self.ranks.get, self.queue, len(piece)
        whole = find(piece)
        if whole is not None:
            return [whole]
        # Part i spans piece[i:after[i]]; waiting[i] is the rank of the pair that part i starts.
        after = list(range(1, n + 1))
        before = list(range(-1, n))
        waiting: list[int | None] = [None] * n
        for i in range(n - 1):
            rank = waiting[i] = find(piece[i : i + 2])
            if rank is not None:
                queue.push(rank, i)
        while queue.used_words:
            rank, i = queue.pop()
            if waiting[i] != rank:
                continue
            joined = after[i]
            waiting[joined] = None
            end = after[i] = after[joined]
            before[end] = i
            rank = waiting[i] = find(piece[i : after[end]]) if end < n else None
            if rank is not None:
                queue.push(rank, i)
            left = before[i]
            if left >= 0:
                rank = waiting[left] = find(piece[left:end])
                if rank is not None:
                    queue.push(rank, left)
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[piece[i : after[i]]])
            i = after[i]
        return ids

    def encode_many(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        out = []
        for text in texts:
            ids: list[int] = []
            for piece in self.split(text):
                ids += self.merge(piece.encode())
            out.append(struct.pack(f"<{len(ids)}I", *ids))
        return out


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Merge ranks from a rank file: a base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


def read_ranks(path: str):
    """A rank file, broadcast: its size is that of the vocabulary."""
    with open(path, "rb") as file:
        return SparkContext.getOrCreate().broadcast(file.read())


@lru_cache(maxsize=2)
def _encoder(lines: bytes) -> PieceCache:
    return PieceCache(ByteBpe(parse_ranks(lines)).encode_many, CACHE_BYTES)


@lru_cache(maxsize=2)
def _token_bytes(lines: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in parse_ranks(lines).items()}


def _decode(packed: Iterable[bytes], lines: bytes) -> pa.Array:
    find = _token_bytes(lines).__getitem__
    return pa.array((b"".join(map(find, memoryview(ids).cast("I"))) for ids in packed), pa.binary())


def encode(df: DataFrame, ranks, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add column ``ids``: the packed ids of each whole text.

    A null or empty text has no ids.  A column already named ``ids`` is
    replaced; all other columns and every row stay, repeated rows included.
    """

    @F.arrow_udf("binary")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(ranks.value)
        for texts in batches:
            for packed in encoder.encode_blocks(texts):
                yield pa.array(packed, pa.binary())

    return df.withColumn(ids, encode_texts(F.col(text)))


def decode(df: DataFrame, ranks, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add column ``decoded``: the bytes that packed ids stand for; null ids give none."""

    @F.arrow_udf("binary")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for packed in batches:
            yield _decode((value.as_py() or b"" for value in packed), ranks.value)

    return df.withColumn(decoded, decode_ids(F.col(ids)))


def encode_and_decode(df: DataFrame, ranks, text: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the columns of ``encode`` and then ``decode`` in one pass over the texts.

    One Python worker per task does both, a block of texts at a time, so a
    task holds one encoder and never the ids of a whole batch.
    """

    @F.arrow_udf("ids binary, decoded binary")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(ranks.value)
        for texts in batches:
            for packed in encoder.encode_blocks(texts):
                columns = [pa.array(packed, pa.binary()), _decode(packed, ranks.value)]
                yield pa.StructArray.from_arrays(columns, ["ids", "decoded"])

    pairs = df.withColumn("_tokens", both(F.col(text)))
    return pairs.withColumns({ids: F.col("_tokens.ids"), decoded: F.col("_tokens.decoded")}).drop("_tokens")


def run_byte_bpe(spark: SparkSession, tables_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of its ids and of the decoded bytes."""
    ranks = read_ranks(tokenizer_file(RANK_FILE, vocabulary_dir))
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_and_decode(documents, ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
