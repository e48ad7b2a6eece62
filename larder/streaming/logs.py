"""Streaming log jobs: ship filtered, normalised events and keep failure counts current.

Both read the raw log events as a file stream, so micro-batches may bring
events in any order; neither depends on event time, so no watermark is
needed and late events count like any other.

* Shipping appends each kept event, rendered as a UTC record and line, to a
  Parquet log table (file sink: exactly-once with the checkpoint).
* Failure counts and incidents keep running counts in the stream's state
  store; every micro-batch publishes its result from the complete counts, so
  a replayed batch after a restart gives the same rows again instead of
  counting twice.  The result is a versioned table: readers see the rows of
  one micro-batch or the next, never a missing table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from larder.plans.incidents import GAP_MINUTES, failure_slots, incidents
from larder.plans.logs import DEFAULT_DENY_TEXTS, DEFAULT_MIN_LEVEL, ERROR_RULES, filter_logs, log_error_counts, normalize_logs
from larder.sources import versions

LOG_SCHEMA = StructType(
    [
        StructField("source", StringType()),
        StructField("stream", StringType()),
        StructField("level", LongType()),
        StructField("timestamp", LongType()),
        StructField("message", StringType()),
    ]
)


def log_event_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LOG_SCHEMA).format("parquet").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing)


def shipped_log_stream(events: DataFrame, levels=None, deny=DEFAULT_DENY_TEXTS, default_level=DEFAULT_MIN_LEVEL) -> DataFrame:
    return normalize_logs(filter_logs(events, levels, deny, default_level))


def start_log_shipping(
    spark: SparkSession, landing: str, table_path: str, checkpoint: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append every shipped event to the log table."""
    stream = shipped_log_stream(log_event_stream(spark, landing, max_files_per_trigger))
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(table_path)


def _start_publishing(
    counts: DataFrame, result: Callable[[DataFrame], DataFrame], table: str, checkpoint: str, available_now: bool
) -> StreamingQuery:
    """Publish ``result`` of the complete counts in the versioned table after every micro-batch."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Reading the batch anew would update the state anew.
        batch.persist()
        try:
            versions.replace(result(batch), table)
        finally:
            batch.unpersist()

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_error_counts(
    spark: SparkSession, landing: str, table: str, checkpoint: str,
    available_now: bool = True, max_files_per_trigger: int | None = None, rules=ERROR_RULES,
) -> StreamingQuery:
    """Keep per-(source, label) failure counts current in a versioned table."""
    counts = log_error_counts(filter_logs(log_event_stream(spark, landing, max_files_per_trigger)), rules)
    return _start_publishing(counts, lambda batch: batch, table, checkpoint, available_now)


def start_failure_incidents(
    spark: SparkSession, landing: str, table: str, checkpoint: str, gap_minutes: int = GAP_MINUTES,
    available_now: bool = True, max_files_per_trigger: int | None = None, rules=ERROR_RULES,
) -> StreamingQuery:
    """Keep the list of failure incidents current in a versioned table.

    The state holds one row per label, slot of ``gap_minutes`` and failing
    stream, for good: an event may be late by any time and still extend an
    incident or join two.
    """
    slots = failure_slots(filter_logs(log_event_stream(spark, landing, max_files_per_trigger)), gap_minutes, rules)
    return _start_publishing(slots, lambda batch: incidents(batch, gap_minutes), table, checkpoint, available_now)
