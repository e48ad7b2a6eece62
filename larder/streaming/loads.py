"""Streaming form of the load-once file loader.

A file stream over a landing folder takes each newly landed file exactly
once: the checkpoint records which files were read and which batches were
committed to the sink, so a restart after a stop neither skips nor repeats
a file.  Run it on a schedule with ``availableNow`` (process what has
landed, then stop) or continuously.  A file rewritten under the same path
is not read again; a full refresh needs a new checkpoint and a new table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.functions.json import json_text
from larder.sources.files import relative_path


def raw_json_lines_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw rows from JSON-lines files (plain or gzipped) landing under ``landing``.

    ``raw_data`` is the line when valid JSON (else NULL), ``filename`` the
    file's path relative to ``landing`` and ``updated`` the load time.
    """
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(landing)
    return lines.select(
        json_text(F.col("value")).alias("raw_data"),
        relative_path(F.col("_metadata.file_path"), landing).alias("filename"),
        F.current_timestamp().alias("updated"),
    )


def start_append(
    stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True, name: str | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet table folder with exactly-once file-sink commits."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(table_path)


def stream_load(
    spark: SparkSession, landing: str, table_path: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Load every file landed since the last run into the raw table, then stop."""
    return start_append(raw_json_lines_stream(spark, landing, max_files_per_trigger), table_path, checkpoint)
