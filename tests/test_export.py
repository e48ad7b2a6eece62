"""Weekly order export and the reports built from its parts."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import io
import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from larder.functions import dates
from larder.plans import export
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def con(medium_dir):
    return duck(medium_dir)


@pytest.mark.parametrize(
    "job, sql",
    [
        (export.run_weekly_order_export, export.WEEKLY_ORDER_EXPORT_SQL),
        (export.run_order_export_csv, export.ORDER_EXPORT_CSV_SQL),
        (export.run_order_export_backfill, export.ORDER_EXPORT_BACKFILL_SQL),
        (export.run_eligible_customers, export.ELIGIBLE_CUSTOMERS_SQL),
        (export.run_first_touch_channel, export.FIRST_TOUCH_CHANNEL_SQL),
        (export.run_order_shipments, export.ORDER_SHIPMENTS_SQL),
        (export.run_reporting_week_orders, export.REPORTING_WEEK_ORDERS_SQL),
        (export.run_unexported_orders, export.UNEXPORTED_ORDERS_SQL),
    ],
)
def test_matches_reference_sql(spark, medium_dir, con, job, sql):
    assert_same(job(spark, medium_dir), con, sql)


def test_written_exports_hold_the_same_rows(spark, small_dir, workdir):
    small = duck(small_dir)
    assert_same(export.run_written_week(spark, small_dir, out_dir=workdir), small, export.WEEKLY_ORDER_EXPORT_SQL)
    assert_same(export.run_written_backfill(spark, small_dir, out_dir=f"{workdir}/weeks"), small, export.ORDER_EXPORT_BACKFILL_SQL)
    for _ in range(2):  # the second run replaces the file
        assert_same(export.run_written_csv(spark, small_dir, out_dir=f"{workdir}/csv"), small, export.ORDER_EXPORT_CSV_SQL)
    assert [f for f in os.listdir(f"{workdir}/csv") if f.endswith(".csv")] == ["Direct_Mail_2025-06-02-2025-06-08.csv"]


def test_week_bounds():
    for run in ("1998-11-22", "1998-11-23", "1998-11-28"):
        start, end, upper = dates.reporting_week(run)
        assert (start, end, upper) == (dt.date(1998, 11, 16), dt.date(1998, 11, 22), dt.date(1998, 11, 22))
    assert dates.reporting_week("1998-11-23", include_end=True)[2] == dt.date(1998, 11, 23)


def _tables(spark):
    customers = spark.createDataFrame(
        [
            Row(customer_id=1, first_name="A", last_name="B", email="a@x", is_internal_account=False, is_employee=False),
            Row(customer_id=2, first_name="C", last_name="D", email="c@x", is_internal_account=False, is_employee=None),
            Row(customer_id=3, first_name="E", last_name="F", email="e@x", is_internal_account=True, is_employee=False),
        ],
        "customer_id bigint, first_name string, last_name string, email string, is_internal_account boolean, is_employee boolean",
    )
    ts = dt.datetime
    oven = spark.createDataFrame(
        [
            (10, 1, ts(1998, 11, 17, 9), "99.50", "SKU", "complete"),
            (11, 1, ts(1998, 11, 18, 9), "10.00", "SKU", "Complete"),
            (12, 1, ts(1998, 11, 22, 9), "10.00", "SKU", "refunded"),  # Sunday: left out
            (13, 2, ts(1998, 11, 17, 9), "10.00", "SKU", "complete"),  # NULL flag
        ],
        "oven_order_id bigint, customer_id bigint, order_time timestamp_ntz, oven_purchase_price string, oven_order_sku string, status string",
    ).withColumn("oven_purchase_price", F.col("oven_purchase_price").cast("decimal(18,2)"))
    meal = spark.createDataFrame(
        [(20, 1, ts(1998, 11, 16, 0), 4, 301, None), (21, 3, ts(1998, 11, 16, 1), 2, 301, None)],
        "meal_order_id bigint, customer_id bigint, order_time timestamp_ntz, order_size bigint, term_id bigint, meal_arr decimal(18,2)",
    )
    shipments = spark.createDataFrame(
        [
            (1, 10, "oven", "N, \"Q\"", "L1", None, "C", "IL", "01234", ts(1998, 11, 18)),
            (2, 10, "oven", "N", "L1", "", "C", "IL", "01234", ts(1998, 11, 18)),
            (3, 20, "meal", "N", "L1", None, "C", "IL", "01234", ts(1998, 11, 18)),
            (4, 21, "meal", "N", "L1", None, "C", "IL", "01234", ts(1998, 11, 18)),
            (5, 12, "oven", "N", "L1", None, "C", "IL", "01234", ts(1998, 11, 23)),
            (6, 20, "oven", "wrong kind", "L1", None, "C", "IL", "01234", ts(1998, 11, 18)),
        ],
        "shipment_id bigint, order_id bigint, order_kind string, destination_name string, destination_address_line1 string, destination_address_line2 string, destination_city string, destination_state string, destination_zip_cd string, shipped_at timestamp_ntz",
    )
    survey = spark.createDataFrame(
        [(1, 1, "radio"), (1, 1, "tv"), (1, 2, "web")],
        "customer_id bigint, nth bigint, first_exposure_source string",
    )
    return {"customers": customers, "oven_orders": oven, "meal_orders": meal, "shipments": shipments, "survey_responses": survey}


def test_export_edge_cases(spark):
    out = export.weekly_order_export(_tables(spark), "1998-11-23")
    rows = out.collect()
    # Order 10: two shipments x two first answers; order 20: one shipment x two answers.
    assert sorted((r.order_number, r.channel_indicator) for r in rows) == sorted(
        [(10, "radio"), (10, "tv"), (10, "radio"), (10, "tv"), (20, "radio"), (20, "tv")]
    )
    assert {r.sku for r in rows if r.order_number == 20} == {"301"}
    assert all(r.units == 4 for r in rows if r.order_number == 20)
    assert len(out.columns) == 28
    with_end = export.weekly_order_export(_tables(spark), "1998-11-23", include_end=True)
    assert 12 in {r.order_number for r in with_end.collect()}


def test_backfill_equals_union_of_weeks(spark):
    t = _tables(spark)
    back = export.order_export_backfill(t, "1998-11-01", "1998-11-30").drop("week_start")
    single = None
    for end in ("1998-11-01", "1998-11-08", "1998-11-15", "1998-11-22", "1998-11-29"):
        week = export.weekly_order_export(t, end)
        single = week if single is None else single.unionByName(week)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, single.collect()), key=repr)


def test_unexported_sunday_orders(spark):
    t = _tables(spark)
    got = export.unexported_orders(t["customers"], t["oven_orders"], t["meal_orders"], t["shipments"])
    assert [(r.order_kind, r.order_id) for r in got.collect()] == [("oven", 12)]


def test_csv_round_trip(spark, workdir):
    week = export.weekly_order_export(_tables(spark), "1998-11-23")
    start, end, _ = dates.reporting_week("1998-11-23")
    path = export.write_csv_export(week, workdir, start, end)
    assert path.endswith("order_export_19981116_19981122")
    export.write_csv_export(week, workdir, start, end)  # a rerun replaces the week
    text = "".join(open(f, encoding="utf-8").read() for f in sorted(glob.glob(path + "/part-*.csv")))
    parsed = [r for r in csv.reader(io.StringIO(text)) if r != list(export.EXPORT_COLUMNS)]
    assert len(parsed) == week.count()
    lines = [r.line for r in export.csv_lines(week).collect()]
    assert lines.count(",".join(export.EXPORT_COLUMNS)) == 1
    from_lines = [r for r in csv.reader(io.StringIO("\n".join(lines) + "\n"))][1:]
    assert sorted(from_lines) == sorted(parsed)
    assert any('"N, ""Q"""' in line for line in lines)
    assert any(',"",' in line for line in lines)  # empty string kept apart from NULL


def test_empty_week_writes_header(spark, workdir):
    week = export.weekly_order_export(_tables(spark), "2001-01-08")
    start, end, _ = dates.reporting_week("2001-01-08")
    path = export.write_csv_export(week, workdir, start, end)
    text = "".join(open(f, encoding="utf-8").read() for f in glob.glob(path + "/part-*.csv"))
    assert text.splitlines()[0] == ",".join(export.EXPORT_COLUMNS)


def test_csv_lines_quote_only_when_needed(spark):
    values = [" x ", "a,b", 'q"q', "cr\rx", "lf\nx", "", None, "#hash", "Zoë", "\\back"]
    df = spark.createDataFrame([(v, 1) for v in values], "v string, n int")
    lines = [r.line for r in export.csv_lines(df).collect()]
    assert lines[0] == "v,n"
    want = [" x ,1", '"a,b",1', '"q""q",1', '"cr\rx",1', '"lf\nx",1', '"",1', ",1", "#hash,1", "Zoë,1", "\\back,1"]
    assert sorted(lines[1:]) == sorted(want)
    single = spark.createDataFrame([(None,), ("a",)], "v string")
    assert sorted(r.line for r in export.csv_lines(single).collect()) == ["", "a", "v"]


def test_backfill_folders_per_week_and_rerun_replaces_only_its_weeks(spark, workdir):
    t = _tables(spark)
    out = f"{workdir}/backfill"
    november = ("1998-11-15", "1998-11-28")
    export.write_backfill(export.order_export_backfill(t, *november), out, *november)
    weeks = sorted(os.path.basename(p) for p in glob.glob(out + "/week=*"))
    assert weeks == ["week=19981109_19981115", "week=19981116_19981122"]
    # A later range holding other rows leaves the earlier week's folder in place.
    shifted = {k: v for k, v in t.items()}
    shifted["oven_orders"] = t["oven_orders"].withColumn("order_time", F.col("order_time") + F.expr("INTERVAL 14 DAYS"))
    shifted["meal_orders"] = t["meal_orders"].withColumn("order_time", F.col("order_time") + F.expr("INTERVAL 14 DAYS"))
    december = ("1998-12-01", "1998-12-06")
    export.write_backfill(export.order_export_backfill(shifted, *december), out, *december)
    weeks = sorted(os.path.basename(p) for p in glob.glob(out + "/week=*"))
    assert weeks == ["week=19981109_19981115", "week=19981116_19981122", "week=19981130_19981206"]
    first = f"{out}/week=19981116_19981122"
    assert spark.read.option("header", True).csv(first).count() == export.weekly_order_export(t, "1998-11-23").count()
    # The orders have moved away from the first range: its weeks become header-only.
    export.write_backfill(export.order_export_backfill(shifted, *november), out, *november)
    (part,) = glob.glob(first + "/part-*")
    assert open(part, encoding="utf-8").read() == ",".join(export.EXPORT_COLUMNS) + "\n"


def test_delivery_writes_one_complete_file_per_week(spark, workdir):
    t = _tables(spark)
    name = F.concat("destination_name", F.lit('\nsecond "line", end'))
    t["shipments"] = t["shipments"].withColumn("destination_name", F.when(F.col("shipment_id") == 1, name).otherwise(F.col("destination_name")))
    out = f"{workdir}/delivery"
    weeks = ("1998-11-15", "1998-11-22")
    files = ["Direct_Mail_1998-11-09-1998-11-15.csv", "Direct_Mail_1998-11-16-1998-11-22.csv"]
    header = ",".join(export.EXPORT_COLUMNS)
    want = sorted([(files[0], header)] + [(files[1], r.line) for r in export.csv_lines(export.weekly_order_export(t, weeks[1])).collect()])
    for _ in range(2):  # a second run leaves the same files
        export.deliver_weekly_files(t, out, *weeks)
        assert sorted(f for f in os.listdir(out) if not f.startswith(".")) == files
        assert sorted(map(tuple, export.delivered_records(spark, out).collect())) == want
    assert open(f"{out}/{files[0]}", encoding="utf-8", newline="").read() == header + "\n"
    text = open(f"{out}/{files[1]}", encoding="utf-8", newline="").read()
    assert text == header + "\n" + text[len(header) + 1 :] and text.count(header) == 1 and text.endswith("\n")
