"""Failures over time: incidents as on-call staff see them, and messages that no rule knows yet.

An incident is a run of one known failure whose events follow each other
within a gap.  Events are first counted per time slot as long as the gap:
two events of one slot always belong together, so incidents can be told
from the slots, and a label has few of them however many events it has.
Counts of slots add up in any order, which lets a stream keep them current
while late events still extend incidents or join two into one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.json import json_variant
from larder.plans.logs import ERROR_RULES, FILTER_LOGS_SQL, LOG_ERROR_RANK_SQL, error_label, filter_logs
from larder.sources.tables import read_table

GAP_MINUTES = 30

#: Level from which a message that no rule knows is worth a look (ERROR).
UNKNOWN_MIN_LEVEL = 40


def failure_slots(shipped: DataFrame, gap_minutes: int = GAP_MINUTES, rules=ERROR_RULES) -> DataFrame:
    """Known failures per label, time slot and stream: ``events`` and the ``first`` and ``last`` of them."""
    slot = F.floor(F.col("timestamp") / F.lit(gap_minutes * 60_000)).alias("slot")
    labelled = shipped.select(error_label(F.col("message"), rules).alias("label"), slot, "stream", "timestamp")
    return labelled.where(F.col("label").isNotNull()).groupBy("label", "slot", "stream").agg(
        F.count(F.lit(1)).alias("events"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
    )


def incidents(slots: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One row per incident from ``failure_slots``: its label, span, events and number of streams.

    An event belongs to the incident of its label's previous event if it
    comes at most ``gap_minutes`` later.  Events without a time form one
    incident without a span.
    """
    in_order = Window.partitionBy("label").orderBy(F.asc_nulls_first("slot"))
    spans = slots.groupBy("label", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    follows = F.coalesce(F.col("first") - F.lag("last").over(in_order) <= gap_minutes * 60_000, F.lit(False))
    numbered = spans.select("label", "slot", (~follows).cast("int").alias("opens")).select(
        F.col("label").alias("_label"), F.col("slot").alias("_slot"),
        F.sum("opens").over(in_order).alias("incident"),
    )
    same_slot = (F.col("label") == F.col("_label")) & F.col("slot").eqNullSafe(F.col("_slot"))
    return slots.join(numbered, same_slot).groupBy("label", "incident").agg(
        F.timestamp_millis(F.min("first")).alias("started_at"),
        F.timestamp_millis(F.max("last")).alias("ended_at"),
        F.sum("events").alias("events"),
        F.count_distinct("stream").alias("streams"),
    ).drop("incident")


def _said(message: Column) -> Column:
    """What a message says: the text member ``event`` of a JSON object, else the message itself."""
    event = F.try_variant_get(json_variant(message), "$.event", "variant")
    return F.when(F.schema_of_variant(event) == "STRING", F.try_variant_get(event, "$", "string")).otherwise(message)


def unknown_failures(shipped: DataFrame, min_level: int = UNKNOWN_MIN_LEVEL, rules=ERROR_RULES) -> DataFrame:
    """Messages of at least ``min_level`` that no rule knows, grouped by their wording.

    Messages that differ in their numbers only share a ``template``, in
    which '#' stands for each number.
    """
    unknown = shipped.where((F.col("level") >= min_level) & error_label(F.col("message"), rules).isNull())
    template = F.regexp_replace(_said(F.col("message")), "[0-9]+", "#")
    return unknown.groupBy(template.alias("template")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("stream").alias("streams"),
        F.timestamp_millis(F.min("timestamp")).alias("first_seen"),
        F.timestamp_millis(F.max("timestamp")).alias("last_seen"),
    )


def run_unknown_failures(spark: SparkSession, root: str) -> DataFrame:
    return unknown_failures(filter_logs(read_table(spark, root, "log_events")))


FAILURE_INCIDENTS_SQL = f"""
WITH shipped AS ({FILTER_LOGS_SQL}), e AS (
  SELECT [{", ".join(f"'{label}'" for label, _ in ERROR_RULES)}][{LOG_ERROR_RANK_SQL} + 1] AS label, stream, timestamp FROM shipped
), opened AS (
  SELECT *, coalesce(timestamp - lag(timestamp) OVER (PARTITION BY label ORDER BY timestamp) <= 1800000, false) AS follows
  FROM e WHERE label IS NOT NULL
), numbered AS (
  SELECT *, SUM(CASE WHEN follows THEN 0 ELSE 1 END) OVER (PARTITION BY label ORDER BY timestamp) AS incident FROM opened
)
SELECT label, make_timestamp(MIN(timestamp) * 1000) AS started_at, make_timestamp(MAX(timestamp) * 1000) AS ended_at,
  COUNT(*) AS events, COUNT(DISTINCT stream) AS streams
FROM numbered GROUP BY label, incident
"""

UNKNOWN_FAILURES_SQL = f"""
WITH shipped AS ({FILTER_LOGS_SQL}), e AS (
  SELECT stream, timestamp, CASE WHEN json_valid(message) THEN
      CASE WHEN json_type(message, '$.event') = 'VARCHAR' THEN message ->> '$.event' ELSE message END
    ELSE message END AS said
  FROM shipped WHERE level >= 40 AND {LOG_ERROR_RANK_SQL} IS NULL
)
SELECT regexp_replace(said, '[0-9]+', '#', 'g') AS template, COUNT(*) AS events, COUNT(DISTINCT stream) AS streams,
  make_timestamp(MIN(timestamp) * 1000) AS first_seen, make_timestamp(MAX(timestamp) * 1000) AS last_seen
FROM e GROUP BY template
"""
