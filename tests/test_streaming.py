"""Streaming loaders and log jobs: each run takes only new files; restarts neither lose nor repeat."""

from __future__ import annotations

import gzip
import json
import os

from larder.plans import logs
from larder.sources import catalog
from larder.streaming import loads as stream_loads
from larder.streaming import logs as stream_logs

LOG_SCHEMA = "source string, stream string, level bigint, timestamp bigint, message string"

# Made-up log events for the test.
EVENTS = [
    ("task", "dag_id=d/run_id=a:b/task_id=t", 40, 1000, "Recording the task instance as FAILED"),
    ("task", "dag_id=d/run_id=a:b/task_id=t", 40, 999, "Recording the task instance as FAILED"),
    ("scheduler", "scheduler", 40, 5, "Marking run r1 failed"),
    ("scheduler", "scheduler", 40, 5, "Marking run r1 failed"),
    ("worker", "w", 10, 7, "Marking run r2 failed"),
    ("worker", "w", 30, 8, '{"event": "Failed to execute task x", "timestamp": "old"}'),
    ("task", "dag_processor/f.log", 40, 9, "Marking run r3 failed"),
]


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def _land(spark, rows, folder):
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_error_counts_stream_matches_batch_across_restarts(spark, workdir):
    landing, ckpt = f"{workdir}/in", f"{workdir}/ckpt"
    table = f"{catalog.scratch_database(spark, f'{workdir}/db')}.counts"
    _land(spark, EVENTS[:3], f"{landing}/a")
    _run(stream_logs.start_error_counts(spark, landing, table, ckpt, max_files_per_trigger=1))
    _land(spark, EVENTS[3:], f"{landing}/b")
    _run(stream_logs.start_error_counts(spark, landing, table, ckpt, max_files_per_trigger=1))
    _run(stream_logs.start_error_counts(spark, landing, table, ckpt))  # nothing new
    streamed = {(r.source, r.label): r.events for r in spark.table(table).collect()}
    batch = logs.log_error_counts(logs.filter_logs(spark.createDataFrame(EVENTS, LOG_SCHEMA)))
    assert streamed == {(r.source, r.label): r.events for r in batch.collect()}
    assert streamed[("task", "TaskInstanceFailure")] == 2 and streamed[("scheduler", "DagRunFailure")] == 2


def test_late_event_joins_incidents_across_restarts(spark, workdir):
    landing, ckpt = f"{workdir}/in", f"{workdir}/ckpt"
    table = f"{catalog.scratch_database(spark, f'{workdir}/db')}.incidents"
    seen = []
    for minute in (0, 50, 25, 200):
        event = ("scheduler", f"s{minute}", 40, minute * 60_000, "Marking run r1 failed")
        _land(spark, [event], f"{landing}/at={minute}")
        _run(stream_logs.start_failure_incidents(spark, landing, table, ckpt))
        seen.append(sorted((r.events, r.streams) for r in spark.table(table).collect()))
    assert seen == [[(1, 1)], [(1, 1), (1, 1)], [(3, 3)], [(1, 1), (3, 3)]]


def test_log_shipping_stream_matches_batch(spark, workdir):
    landing, table, ckpt = f"{workdir}/in", f"{workdir}/out", f"{workdir}/ckpt"
    _land(spark, EVENTS[:4], f"{landing}/a")
    _run(stream_logs.start_log_shipping(spark, landing, table, ckpt))
    _land(spark, EVENTS[4:], f"{landing}/b")
    _run(stream_logs.start_log_shipping(spark, landing, table, ckpt))
    _run(stream_logs.start_log_shipping(spark, landing, table, ckpt))
    got = sorted((r.stream, r.timestamp, json.dumps(json.loads(r.record), sort_keys=True), r.line)
                 for r in spark.read.parquet(table).collect())
    want_df = logs.normalize_logs(logs.filter_logs(spark.createDataFrame(EVENTS, LOG_SCHEMA)))
    want = sorted((r.stream, r.timestamp, json.dumps(json.loads(r.record), sort_keys=True), r.line)
                  for r in want_df.collect())
    assert got == want and len(got) == 5


def test_stream_load_takes_each_file_once(spark, workdir):
    landing, table, ckpt = f"{workdir}/land", f"{workdir}/raw", f"{workdir}/ckpt"
    os.makedirs(f"{landing}/k=1")
    with gzip.open(f"{landing}/k=1/a.json.gz", "wt") as h:
        h.write('{"lead_id": "1"}\nnot json\n')
    _run(stream_loads.stream_load(spark, landing, table, ckpt))
    _run(stream_loads.stream_load(spark, landing, table, ckpt))
    assert spark.read.parquet(table).count() == 2
    os.makedirs(f"{landing}/k=2")
    with open(f"{landing}/k=2/b.json", "w") as h:
        h.write('[1, 2]\n')
    _run(stream_loads.stream_load(spark, landing, table, ckpt))
    rows = sorted((r.filename, r.raw_data or "") for r in spark.read.parquet(table).collect())
    assert rows == [("k=1/a.json.gz", ""), ("k=1/a.json.gz", '{"lead_id": "1"}'), ("k=2/b.json", "[1, 2]")]
