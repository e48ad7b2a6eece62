"""Log shipping rules, rendering and analysis."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from larder.plans import checks, logs
from tests.oracle import assert_same, duck

LOG_SCHEMA = "source string, stream string, level bigint, timestamp bigint, message string"


@pytest.fixture(scope="module")
def con(medium_dir):
    return duck(medium_dir)


@pytest.mark.parametrize(
    "job, sql",
    [
        (logs.run_dedupe_raw_rows, logs.DEDUPE_RAW_ROWS_SQL),
        (logs.run_filter_logs, logs.FILTER_LOGS_SQL),
        (logs.run_task_logs, logs.TASK_LOGS_SQL),
        (logs.run_log_error_counts, logs.LOG_ERROR_COUNTS_SQL),
        (checks.run_source_freshness, checks.SOURCE_FRESHNESS_SQL),
        (checks.run_data_checks, checks.DATA_CHECKS_SQL),
    ],
)
def test_matches_reference_sql(spark, medium_dir, con, job, sql):
    assert_same(job(spark, medium_dir), con, sql)


def _iso(ms: int) -> str:
    t = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=ms)
    return t.isoformat()


def _expected_record(ms: int, message: str) -> dict:
    try:
        obj = json.loads(message)
    except ValueError:
        obj = None
    if isinstance(obj, dict):
        obj["timestamp"] = _iso(ms)
        return obj
    return {"timestamp": _iso(ms), "event": message}


def _expected_line(ms: int, message: str) -> str:
    t = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
    return "[" + t.strftime("%Y-%m-%d %H:%M:%S") + "," + f"{ms % 1000:03d}" + "] " + message


def test_normalize_matches_python(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/log_events.parquet")
    got = logs.normalize_logs(raw).collect()
    src = raw.collect()
    assert len(got) == len(src)
    want = sorted((r.timestamp, json.dumps(_expected_record(r.timestamp, r.message), sort_keys=True), _expected_line(r.timestamp, r.message)) for r in src)
    have = sorted((r.timestamp, json.dumps(json.loads(r.record), sort_keys=True), r.line) for r in got)
    assert have == want


def test_normalize_odd_messages(spark):
    # Made-up log messages for the test.
    rows = [
        ("task", "s", 20, 1764547285000, '{"a": 1, "a": 2, "timestamp": "old"}'),
        ("task", "s", 20, 1764547285123, '[1, 2]'),
        ("task", "s", 20, 1764547285123, ''),
        ("task", "s", 20, 1764547285001, '{"event": "x", "level": info'),
        ("task", "s", 20, 1764547285001, '{}'),
        ("task", "s", 20, 1764547285001, '{"a": 1} trailing'),
    ]
    out = logs.normalize_logs(spark.createDataFrame(rows, LOG_SCHEMA)).collect()
    for r, (_, _, _, ms, msg) in zip(sorted(out, key=lambda r: (r.timestamp, r.line)), sorted(rows, key=lambda x: (x[3], _expected_line(x[3], x[4])))):
        assert json.loads(r.record) == _expected_record(ms, msg), (msg, r.record)
    assert _iso(1764547285000) == "2025-12-01T00:01:25+00:00"


def test_filter_and_task_cut(spark):
    rows = [
        ("task", "dag_id=d/run_id=a:b/task_id=t", 20, 1000, "start"),
        ("task", "dag_id=d/run_id=a:b/task_id=t", 10, 1500, "debug noise"),
        ("task", "dag_id=d/run_id=a:b/task_id=t", 20, 2000, "Task exited with return code 0"),
        ("worker", "dag_id=d/run_id=a:b/task_id=t", 20, 32000, "late but in grace"),
        ("task", "dag_id=d/run_id=a:b/task_id=t", 20, 32001, "too late"),
        ("task", "dag_processor/x.log", 30, 1000, "leaked"),
        ("scheduler", "scheduler", 30, 1000, "The basic metric validator will be deprecated soon"),
        ("task", "open", 20, 5, "no end yet"),
    ]
    df = spark.createDataFrame(rows, LOG_SCHEMA)
    shipped = [r.message for r in logs.filter_logs(df).collect()]
    assert sorted(shipped) == sorted(["start", "Task exited with return code 0", "late but in grace", "too late", "no end yet"])
    assert all(":" not in r.stream for r in logs.filter_logs(df).collect())
    cut = sorted(r.message for r in logs.task_logs(df).collect())
    assert cut == sorted(["start", "debug noise", "Task exited with return code 0", "late but in grace", "no end yet"])


def test_error_rules_first_match(spark):
    rows = [
        ("a", "s", 40, 1, "airflow.exceptions.AirflowTaskTimeout: DagBag import timeout for x.py after 30s"),
        ("a", "s", 40, 2, "airflow.exceptions.AirflowTaskTimeout: other"),
        ("a", "s", 40, 3, "Job 7 was killed before it finished (likely due to running out of memory)"),
        ("a", "s", 40, 4, "Job 7 was killed before it finished likely due to running out of memory"),
        ("b", "s", 40, 5, "Deadlock; marking run r failed"),
        ("b", "s", 40, 6, "Marking run r failed"),
    ]
    got = {(r.source, r.label): r.events for r in logs.log_error_counts(spark.createDataFrame(rows, LOG_SCHEMA)).collect()}
    assert got == {("a", "DagImportTimeout"): 1, ("a", "TaskTimeout"): 1, ("a", "JobKilled"): 1, ("b", "DagRunDeadlock"): 1, ("b", "DagRunFailure"): 1}


def test_dedupe_copies_sum(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/log_events.parquet")
    out = logs.dedupe_raw_rows(raw)
    assert out.agg({"copies": "sum"}).collect()[0][0] == raw.count()


def test_normalize_matches_reference_sql(spark, medium_dir, con):
    record = 4
    assert_same(logs.run_normalize_logs(spark, medium_dir), con, logs.NORMALIZE_LOGS_SQL, json_cols=(record,))


def test_attempts_end_with_their_latest_exit(spark):
    task = "dag_id=d/run_id=r:1/task_id=t/attempt=2.log"
    rule = logs.ERROR_RULES[0][0]
    events = [
        (task, 10, "start"),
        (task, 40, "Task exited with return code 0"),
        (task, 50, "Task exited with return code -9"),
        (task, 50, "Task exited with return code 1"),
        (task, 60, "Task exited with return code 1."),
        ("dag_id=d/run_id=r/task_id=t/attempt=1.log", 5, "hello"),
        ("dag_id=d/run_id=r/task_id=/attempt=1.log", 5, "hello"),
        ("scheduler", 5, "Task exited with return code 1"),
    ]
    got = {r.stream: r for r in logs.task_attempt_report(spark.createDataFrame(events, "stream string, timestamp bigint, message string")).collect()}
    assert len(got) == 2 and rule
    row = got.pop(task)
    assert (row.dag_id, row.run_id, row.task_id, row.attempt, row.events, row.exit_code, row.state) == ("d", "r:1", "t", 2, 5, 1, "failed")
    (other,) = got.values()
    assert (other.state, other.ended_at, other.exit_code, other.first_error) == ("running", None, None, None)


def test_attempt_report_matches_reference_sql(spark, medium_dir):
    assert_same(logs.run_task_attempt_report(spark, medium_dir), duck(medium_dir), logs.TASK_ATTEMPT_REPORT_SQL)
