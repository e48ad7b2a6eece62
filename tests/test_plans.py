"""Plan shape of the table jobs: no cartesian products, no single-task windows, no Python rows."""

from __future__ import annotations

import contextlib
import io

import pytest

from larder.plans import (
    export,
    fields,
    incidents,
)

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInPandas")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def unpartitioned_windows(plan: str) -> list[str]:
    """Window specs whose first item is an ordering or the frame: no PARTITION BY."""
    found = []
    for spec in plan.split("windowspecdefinition(")[1:]:
        first = spec.split(",")[0]
        if first.startswith("specifiedwindowframe") or " ASC NULLS" in first or " DESC NULLS" in first:
            found.append(first)
    return found


def test_window_check_detects_unpartitioned(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(5).withColumn("g", F.col("id") % 2)
    assert unpartitioned_windows(_plan(df.withColumn("r", F.row_number().over(Window.orderBy("id")))))
    assert not unpartitioned_windows(_plan(df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy("id")))))


def test_export_week_reaches_the_scan(spark, small_dir):
    plan = _plan(export.run_weekly_order_export(spark, small_dir))
    assert "GreaterThanOrEqual(order_time,2025-06-02T00:00)" in plan
    assert "LessThan(order_time,2025-06-08T00:00)" in plan
    assert "In(status, [backordered,complete,refunded])" in plan
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "destination_name" in line]
    assert scans and all("shipped_at" not in s for s in scans)
