"""Log shipping rules and log analysis over the service and task log table.

The raw log table holds one row per event: source, stream, level, epoch
millisecond timestamp and message.  The jobs here decide which events are
shipped (per-source minimum level, denied noise, processor streams that
leak into task logs), render shipped events as UTC records and printable
lines, cut each task's log at the task's end, collapse exact repeats, and
count known failure messages by an ordered list of rules.

Everything is Column expressions and aggregates: rule lists and level
tables become CASE expressions (no join), JSON handling uses the VARIANT
functions, and per-stream task ends are a grouped aggregate joined back on
the stream (no window over a hot stream: the scheduler stream alone holds a
tenth of all events).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.json import json_variant
from larder.sources.tables import read_tables

# Default minimum level shipped for every source (INFO).
DEFAULT_MIN_LEVEL = 20

# Messages never shipped (case-sensitive substrings).
DEFAULT_DENY_TEXTS = ("The basic metric validator will be deprecated",)

# Task log streams of this prefix belong to the file processor, not to a task.
PROCESSOR_STREAM_PREFIX = "dag_processor/"

# The event that marks the end of a task, and how long after it events still belong to the task.
TASK_END_PREFIX = "Task exited with return code"
TASK_GRACE_MS = 30_000

# Known failure messages: label and case-sensitive regex searched anywhere; the first match wins.
ERROR_RULES = (
    ("psycopg2", r"psycopg2\.OperationalError"),
    ("DagImportTimeout", r"airflow\.exceptions\.AirflowTaskTimeout: DagBag import timeout for .+ after"),
    ("TaskTimeout", r"airflow\.exceptions\.AirflowTaskTimeout"),
    ("TaskQueueingFailure", r"could not queue task"),
    ("AdoptedTaskStillPending", r"Adopted tasks were still pending after"),
    ("CeleryCommandFailure", r"Celery command failed on host:"),
    ("CeleryTaskExecutionFailure", r"Failed to execute task"),
    ("ExecuteCommandCalledProcessError", r"execute_command encountered a CalledProcessError"),
    ("DagFileProcessorManagerNoHeartbeat",
     r"DagFileProcessorManager \(PID=.+\) last sent a heartbeat .+ seconds ago! Restarting it"),
    ("DagRunFailure", r"Marking run .+ failed"),
    ("DagRunDeadlock", r"Deadlock; marking run .+ failed"),
    ("TaskInstanceFailure", r"Recording the task instance as FAILED"),
    ("SIGTERM", r"Received SIGTERM\. Terminating subprocesses."),
    ("DagNotFound", r"Couldn't find dag .+ in DagBag/DB!"),
    ("ExecutionDateInFuture", r"Execution date is in future:"),
    ("JobKilled", r"Job .+ was killed before it finished (likely due to running out of memory)"),
)

LOG_COLUMNS = ("source", "stream", "level", "timestamp", "message")


def safe_stream(stream: Column) -> Column:
    """Stream name with every ':' replaced by '_' (as log stores require)."""
    return F.replace(stream, F.lit(":"), F.lit("_"))


def event_time_utc(ms: Column) -> Column:
    """Epoch milliseconds as a UTC wall-clock ``timestamp_ntz`` (independent of session zone)."""
    return F.timestamp_add("MILLISECOND", ms, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def iso_utc(ms: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00``; the fraction is left out when zero."""
    wall = event_time_utc(ms)
    frac = F.pmod(ms, F.lit(1000))
    fraction = F.when(frac != 0, F.concat(F.lit("."), F.lpad((frac * 1000).cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.concat(F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss"), fraction, F.lit("+00:00"))


def log_line(ms: Column, message: Column) -> Column:
    """``[YYYY-MM-DD HH:MM:SS,mmm] message``."""
    wall = event_time_utc(ms)
    millis = F.lpad(F.pmod(ms, F.lit(1000)).cast("string"), 3, "0")
    return F.concat(F.lit("["), F.date_format(wall, "yyyy-MM-dd HH:mm:ss"), F.lit(","), millis, F.lit("] "), message)


def _min_level(source: Column, levels: dict[str, int] | None, default: int) -> Column:
    expr = F.lit(default)
    if levels:
        chain = None
        for name, lvl in levels.items():
            chain = F.when(source == name, F.lit(lvl)) if chain is None else chain.when(source == name, F.lit(lvl))
        expr = chain.otherwise(F.lit(default))
    return expr


def keep_event(
    levels: dict[str, int] | None = None,
    deny: tuple[str, ...] = DEFAULT_DENY_TEXTS,
    default_level: int = DEFAULT_MIN_LEVEL,
) -> Column:
    """Shipping predicate: level high enough, no denied text, not a processor stream in task logs."""
    ok = F.col("level") >= _min_level(F.col("source"), levels, default_level)
    for text in deny:
        ok = ok & ~F.col("message").contains(text)
    leaked = (F.col("source") == "task") & F.col("stream").startswith(PROCESSOR_STREAM_PREFIX)
    return ok & ~leaked


def filter_logs(
    logs: DataFrame,
    levels: dict[str, int] | None = None,
    deny: tuple[str, ...] = DEFAULT_DENY_TEXTS,
    default_level: int = DEFAULT_MIN_LEVEL,
) -> DataFrame:
    """Events that are shipped, repeats kept, with store-safe stream names."""
    return logs.where(keep_event(levels, deny, default_level)).select(
        "source", safe_stream(F.col("stream")).alias("stream"), "level", "timestamp", "message"
    )


def _with_record(df: DataFrame, ms: str = "timestamp", message: str = "message", out: str = "record") -> DataFrame:
    """Add the JSON record of each event (see ``normalize_logs``).

    Staged so each row parses its message at most once, and only when the
    message looks like an object: later stages reuse the parsed members.
    """
    msg = F.col(message)
    trimmed = F.btrim(msg, F.lit(" \t\r\n\f\u000b"))
    staged = df.withColumns(
        {
            "_iso": iso_utc(F.col(ms)),
            "_closed": F.coalesce(trimmed.startswith("{") & trimmed.endswith("}"), F.lit(False)),
        }
    )
    staged = staged.withColumn(
        "_members",
        F.when(F.col("_closed"), F.try_variant_get(json_variant(msg), "$", "map<string,variant>")),
    )
    iso = F.col("_iso")
    stamp = F.parse_json(F.concat(F.lit('"'), iso, F.lit('"')))
    as_object = F.to_json(
        F.map_concat(
            F.map_filter("_members", lambda k, v: k != "timestamp"), F.create_map(F.lit("timestamp"), stamp)
        )
    )
    wrapped = F.to_json(F.struct(iso.alias("timestamp"), msg.alias("event")))
    record = F.when(F.col("_members").isNotNull(), as_object).otherwise(wrapped)
    return staged.withColumn(out, record).drop("_iso", "_closed", "_members")


def normalize_logs(logs: DataFrame) -> DataFrame:
    """UTC-stamped JSON records and printable lines, one per event (repeats kept).

    A message that is a JSON object keeps its members with ``timestamp``
    set to the ISO time; any other message is wrapped as
    ``{"timestamp": ..., "event": message}``.  Of a repeated
    key the last value counts.
    """
    ms = F.col("timestamp")
    base = logs.select(
        "source",
        "stream",
        "timestamp",
        "message",
        F.timestamp_millis(ms).alias("event_time"),
        log_line(ms, F.col("message")).alias("line"),
    )
    return _with_record(base).select("source", "stream", "timestamp", "event_time", "record", "line")


def task_logs(logs: DataFrame, grace_ms: int = TASK_GRACE_MS) -> DataFrame:
    """Each task stream's events up to ``grace_ms`` after the task ended (all if no end yet).

    Task streams and their ends come from one grouped aggregate (one row per
    stream), joined back on the stream; other streams fall away in the join.
    """
    is_task = (F.col("source") == "task") & ~F.col("stream").startswith(PROCESSOR_STREAM_PREFIX)
    ends = (
        logs.groupBy("stream")
        .agg(
            F.max(is_task.cast("int")).alias("_task"),
            F.max(F.when(F.col("message").startswith(TASK_END_PREFIX), F.col("timestamp"))).alias("_end"),
        )
        .where(F.col("_task") == 1)
        .drop("_task")
    )
    kept = logs.join(ends, "stream").where(
        F.col("_end").isNull() | (F.col("timestamp") <= F.col("_end") + F.lit(grace_ms))
    )
    return kept.select(safe_stream(F.col("stream")).alias("stream"), "timestamp", "level", "message")


#: Names of the log streams of task attempts, and the message with which one ends.
TASK_STREAM = r"\Adag_id=([^/]+)/run_id=([^/]+)/task_id=([^/]+)/attempt=([0-9]{1,9})\.log\z"
TASK_EXIT = r"\ATask exited with return code (-?[0-9]{1,9})\z"


def error_label(message: Column, rules=ERROR_RULES) -> Column:
    """Label of the first rule whose regex is found in the message; NULL when none."""
    expr = None
    for label, pattern in rules:
        hit = message.rlike(pattern)
        expr = F.when(hit, F.lit(label)) if expr is None else expr.when(hit, F.lit(label))
    return expr


def log_error_counts(shipped: DataFrame, rules=ERROR_RULES) -> DataFrame:
    """Matching events per source and label (partial aggregation before the shuffle)."""
    labelled = shipped.select("source", error_label(F.col("message"), rules).alias("label"))
    return (
        labelled.where(F.col("label").isNotNull())
        .groupBy("source", "label")
        .agg(F.count(F.lit(1)).cast("bigint").alias("events"))
    )


def task_attempt_report(logs: DataFrame, rules=ERROR_RULES) -> DataFrame:
    """One row per task stream: when the attempt ran, how it ended and its first known failure.

    Streams are told by their whole name; all their rows count, whatever
    their source or level.  The latest exit event tells the end (of several
    at one time the largest code), and the earliest message that a failure
    rule knows is the first error (of several at one time the rule listed
    first).  Everything is one aggregate, combined before the shuffle.
    """
    names = [F.regexp_extract("stream", TASK_STREAM, i + 1) for i in range(4)]
    code = F.regexp_extract("message", TASK_EXIT, 1)
    labels = F.array(*(F.lit(label) for label, _ in rules))
    rule = F.array_position(labels, error_label(F.col("message"), rules))
    ended = F.max(F.when(code != "", F.struct("timestamp", code.try_cast("bigint").alias("code"))))
    failed = F.min(F.when(rule > 0, F.struct("timestamp", rule.cast("int").alias("rule"))))
    attempts = logs.where(F.col("stream").rlike(TASK_STREAM)).groupBy("stream").agg(
        F.count(F.lit(1)).alias("events"), F.min("timestamp").alias("started"), ended.alias("ended"), failed.alias("failed")
    )
    state = F.when(F.col("ended").isNull(), "running").when(F.col("ended.code") == 0, "success").otherwise("failed")
    return attempts.select(
        "stream",
        *(name.alias(label) for name, label in zip(names, ("dag_id", "run_id", "task_id"), strict=False)),
        names[3].cast("bigint").alias("attempt"),
        "events",
        F.timestamp_millis("started").alias("started_at"),
        F.timestamp_millis("ended.timestamp").alias("ended_at"),
        F.col("ended.code").alias("exit_code"),
        state.alias("state"),
        F.try_element_at(labels, F.col("failed.rule")).alias("first_error"),
    )


def dedupe_raw_rows(logs: DataFrame) -> DataFrame:
    """One row per distinct event with its number of exact copies."""
    return logs.groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).cast("bigint").alias("copies"))


# ---------------------------------------------------------------------------
# Jobs over a folder of raw tables
# ---------------------------------------------------------------------------


def _logs(spark: SparkSession, root: str) -> DataFrame:
    return read_tables(spark, root, "log_events")["log_events"]


def run_filter_logs(spark: SparkSession, root: str) -> DataFrame:
    return filter_logs(_logs(spark, root))


def run_normalize_logs(spark: SparkSession, root: str) -> DataFrame:
    return normalize_logs(_logs(spark, root))


def run_task_logs(spark: SparkSession, root: str) -> DataFrame:
    return task_logs(_logs(spark, root))


def run_log_error_counts(spark: SparkSession, root: str) -> DataFrame:
    return log_error_counts(filter_logs(_logs(spark, root)))


def run_task_attempt_report(spark: SparkSession, root: str) -> DataFrame:
    return task_attempt_report(_logs(spark, root))


def run_dedupe_raw_rows(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_raw_rows(_logs(spark, root))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above.
# ---------------------------------------------------------------------------

FILTER_LOGS_SQL = """
SELECT source, replace(stream, ':', '_') AS stream, level, timestamp, message FROM log_events
WHERE level >= 20
  AND NOT contains(message, 'The basic metric validator will be deprecated')
  AND NOT (source = 'task' AND starts_with(stream, 'dag_processor/'))
"""

TASK_LOGS_SQL = """
WITH tasks AS (
  SELECT DISTINCT stream FROM log_events
  WHERE source = 'task' AND NOT starts_with(stream, 'dag_processor/')
), ends AS (
  SELECT stream, MAX(CASE WHEN starts_with(message, 'Task exited with return code') THEN timestamp END) AS e
  FROM log_events GROUP BY stream
)
SELECT replace(l.stream, ':', '_') AS stream, l.timestamp, l.level, l.message
FROM log_events l JOIN tasks t ON t.stream = l.stream JOIN ends e ON e.stream = l.stream
WHERE e.e IS NULL OR l.timestamp <= e.e + 30000
"""

LOG_ERROR_COUNTS_SQL = (
    "WITH f AS (" + FILTER_LOGS_SQL + "), l AS (SELECT source, CASE "
    + " ".join(
        "WHEN regexp_matches(message, '" + pattern.replace("'", "''") + "') THEN '" + label + "'"
        for label, pattern in ERROR_RULES
    )
    + " END AS label FROM f) "
    + "SELECT source, label, COUNT(*) AS events FROM l WHERE label IS NOT NULL GROUP BY source, label"
)

LOG_ERROR_RANK_SQL = "CASE " + " ".join(
    "WHEN regexp_matches(message, '" + pattern.replace("'", "''") + f"') THEN {rank}" for rank, (_, pattern) in enumerate(ERROR_RULES)
) + " END"

TASK_ATTEMPT_REPORT_SQL = rf"""
WITH e AS (
  SELECT *, string_split(stream, '/') AS names, {LOG_ERROR_RANK_SQL} AS rule,
    TRY_CAST(nullif(regexp_extract(message, '\ATask exited with return code (-?[0-9]{{1,9}})\z', 1), '') AS BIGINT) AS code
  FROM log_events
  WHERE regexp_full_match(stream, 'dag_id=[^/]+/run_id=[^/]+/task_id=[^/]+/attempt=[0-9]{{1,9}}\.log')
), t AS (
  SELECT stream, any_value(names) AS names, COUNT(*) AS events, MIN(timestamp) AS started,
    MAX(timestamp) FILTER (code IS NOT NULL) AS ended,
    MAX({{'at': timestamp, 'code': code}}) FILTER (code IS NOT NULL) AS last,
    MIN({{'at': timestamp, 'rule': rule}}) FILTER (rule IS NOT NULL) AS first
  FROM e GROUP BY stream
)
SELECT stream, names[1][8:] AS dag_id, names[2][8:] AS run_id, names[3][9:] AS task_id,
  CAST(replace(names[4][9:], '.log', '') AS BIGINT) AS attempt, events,
  make_timestamp(started * 1000) AS started_at, make_timestamp(ended * 1000) AS ended_at, last.code AS exit_code,
  CASE WHEN last IS NULL THEN 'running' WHEN last.code = 0 THEN 'success' ELSE 'failed' END AS state,
  [{", ".join(f"'{label}'" for label, _ in ERROR_RULES)}][first.rule + 1] AS first_error
FROM t
"""

DEDUPE_RAW_ROWS_SQL = """
SELECT source, stream, level, timestamp, message, COUNT(*) AS copies
FROM log_events GROUP BY source, stream, level, timestamp, message
"""

_NORMALIZE_SQL = r"""
WITH t AS (
  SELECT source, stream, timestamp, message,
    make_timestamp(timestamp * 1000) AS wall,
    strftime(make_timestamp(timestamp * 1000), '%Y-%m-%dT%H:%M:%S')
      || CASE WHEN timestamp % 1000 <> 0 THEN '.' || lpad(CAST((timestamp % 1000) * 1000 AS VARCHAR), 6, '0') ELSE '' END
      || '+00:00' AS iso
  FROM ({source}) e
)
SELECT source, stream, timestamp, wall AS event_time,
  CASE WHEN json_valid(message) AND json_type(message) = 'OBJECT'
       THEN CAST(json_merge_patch(message, json_object('timestamp', iso)) AS VARCHAR)
       ELSE CAST(json_object('timestamp', iso, 'event', message) AS VARCHAR) END AS record,
  '[' || strftime(wall, '%Y-%m-%d %H:%M:%S') || ',' || lpad(CAST(timestamp % 1000 AS VARCHAR), 3, '0') || '] ' || message AS line
FROM t
"""

# Records and lines of every event; record is compared as parsed JSON.
NORMALIZE_LOGS_SQL = _NORMALIZE_SQL.replace("{source}", "SELECT * FROM log_events")

# The shipped events (filter_logs with defaults), normalised.
LOG_SHIPPING_SQL = _NORMALIZE_SQL.replace("{source}", FILTER_LOGS_SQL)
