"""Token ids of a corpus as compressed byte planes.

Documents are sorted by id and tokenized where they are sorted.  A task
strings its documents' ids together in *segments* of a million ids or more
that end with a document.  Within a segment, fixed-size blocks of ids are
transposed into byte planes (all lowest bytes, then all second bytes, ...)
and each plane is compressed with zstandard on its own: the high planes of
a small vocabulary are all zero and vanish.

A segment is one self-contained value:

* header ``<4s4I``: magic, ids per block, blocks, documents, bytes per id;
* document ids (int64) and their numbers of ids (uint32);
* the chunk index: the compressed size (uint32) of each plane of each block;
* the planes, block by block;
* only if an id is null: a byte per document, 0 where its id is.

Segments are stored as rows of a Parquet folder, which gives atomic writes,
retries of lost tasks and any file system that Spark reaches.  Columns
beside the segment say which ids it holds, null ones aside, so a reader can
pick segments without touching their planes.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.storage import fresh_path
from larder.llm.tokenizing import library_cache, read_definition, tokenizer_file
from larder.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
END_ID = 0

BLOCK_IDS = 65_536
SEGMENT_IDS = 1_000_000

_MAGIC = b"TPL1"
_HEADER = struct.Struct("<4s4I")
_ID_BYTES = 4

SEGMENT_SCHEMA = "part int, part_start bigint, n_ids bigint, first_key bigint, last_key bigint, segment binary"


def pack_segment(keys: list[int | None], documents: list[bytes], block_ids: int = BLOCK_IDS) -> bytes:
    """One segment from documents' keys and packed ids."""
    ids = np.frombuffer(b"".join(documents), np.uint8).reshape(-1, _ID_BYTES)
    compress = zstandard.ZstdCompressor(level=3).compress
    planes = [
        compress(np.ascontiguousarray(plane).tobytes())
        for at in range(0, len(ids), block_ids)
        for plane in ids[at : at + block_ids].T
    ]
    blocks = len(planes) // _ID_BYTES
    return b"".join(
        [
            _HEADER.pack(_MAGIC, block_ids, blocks, len(keys), _ID_BYTES),
            np.array([0 if key is None else key for key in keys], "<i8").tobytes(),
            np.array([len(d) // _ID_BYTES for d in documents], "<u4").tobytes(),
            np.array([len(p) for p in planes], "<u4").tobytes(),
            *planes,
            bytes(key is not None for key in keys) if None in keys else b"",
        ]
    )


def unpack_segment(segment: bytes) -> Iterator[tuple[int | None, int, bytes]]:
    """Each document's key, position in the segment and packed ids."""
    magic, _, blocks, documents, width = _HEADER.unpack_from(segment)
    if magic != _MAGIC:
        raise ValueError("not a segment of token ids")
    at = _HEADER.size
    keys = np.frombuffer(segment, "<i8", documents, at)
    at += keys.nbytes
    lengths = np.frombuffer(segment, "<u4", documents, at).astype(np.int64)
    at += 4 * documents
    sizes = np.frombuffer(segment, "<u4", blocks * width, at).astype(np.int64)
    ends = at + sizes.nbytes // 2 + np.cumsum(sizes)
    expand = zstandard.ZstdDecompressor().decompress
    planes = [np.frombuffer(expand(segment[e - s : e]), np.uint8) for e, s in zip(ends, sizes, strict=True)]
    ids = b"".join(np.stack(planes[b : b + width], axis=1).tobytes() for b in range(0, len(planes), width))
    stops = np.cumsum(lengths)
    known = segment[ends[-1] :] or b"\1" * documents
    for key, has_key, stop, length in zip(keys.tolist(), known, stops.tolist(), lengths.tolist(), strict=True):
        yield key if has_key else None, stop - length, ids[(stop - length) * width : stop * width]


def write_token_files(
    df: DataFrame, path: str, definition, key: str = "doc_id", text: str = "text", end_id: int = END_ID
) -> None:
    """Write the ids of every whole text to ``path``, in ascending order of ``key``.

    Each document ends with ``end_id``; a null or empty text is that id
    alone.  Rows with equal keys keep a stable order by their text's hash;
    those with a null key come first and keep it.
    Other columns are ignored.  An empty table writes an empty folder.
    """
    end = struct.pack("<I", end_id)
    rows = df.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    rows = rows.withColumn("tie", F.xxhash64("text"))
    ordered = rows.repartitionByRange("key", "tie").sortWithinPartitions("key", "tie").select("key", "text")

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, cache = TaskContext.get().partitionId(), library_cache(definition.value)
        keys: list[int | None] = []
        documents: list[bytes] = []
        start = size = 0

        def row() -> pa.RecordBatch:
            first = next((key for key in keys if key is not None), None)
            values = [part, start, size, first, keys[-1], pack_segment(keys, documents)]
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            names = [c.split()[0] for c in SEGMENT_SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names)

        for batch in batches:
            for key_value, ids in zip(batch.column(0), cache.encode_array(batch.column(1)), strict=True):
                keys.append(key_value.as_py())
                documents.append(ids + end)
                size += len(documents[-1]) // _ID_BYTES
                if size >= SEGMENT_IDS:
                    yield row()
                    keys, documents, start, size = [], [], start + size, 0
        if keys:
            yield row()

    ordered.mapInArrow(segments, SEGMENT_SCHEMA).write.option("compression", "uncompressed").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a folder: its key, ``start`` (ids of all documents before it) and packed ``ids``."""
    stored = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    # One row per task that wrote: as many as the sort had partitions, whatever the size of the data.
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    placed = stored.join(F.broadcast(offsets), "part").select(
        (F.col("offset") + F.col("part_start")).alias("start"), "segment"
    )

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, segment in zip(batch.column(0), batch.column(1), strict=True):
                keys, positions, ids = zip(*unpack_segment(segment.as_py()), strict=True)
                starts = np.array(positions, np.int64) + start.as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array(starts), pa.array(ids, pa.binary())], ["key", "start", "ids"]
                )

    return placed.mapInArrow(documents, "key bigint, start bigint, ids binary")


def run_token_files(spark: SparkSession, tables_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Write every document's ids to files and read them back: place, count and checksum per document."""
    path = fresh_path(spark, "token-files")
    definition = read_definition(tokenizer_file(TOKENIZER, vocabulary_dir))
    write_token_files(read_table(spark, tables_dir, "documents"), path, definition)
    return read_token_files(spark, path).select(
        F.col("key").alias("doc_id"),
        "start",
        (F.octet_length("ids") / _ID_BYTES).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
