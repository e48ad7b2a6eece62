"""Copies of a person's records, and their removal from files exchanged with partners."""

from __future__ import annotations

import gzip
import json
import os

from pyspark.sql import functions as F

from larder.plans import export, subjects
from larder.sources.files import write_named_files
from larder.sources.tables import read_tables

REQUESTS = "ticket_id bigint, requester_id bigint, user_id bigint, email string"


def test_each_request_gets_all_records(spark, small_dir, workdir):
    tables = read_tables(spark, small_dir, *subjects.SUBJECT_TABLES)
    tables["addresses"] = tables["addresses"].unionByName(tables["addresses"])
    buyer = tables["oven_orders"].join(tables["addresses"], "customer_id", "left_semi").agg(F.min("customer_id")).first()[0]
    asker = tables["tickets"].first().requester_id
    requests = spark.createDataFrame([(1, asker, buyer, "a@x"), (2, asker, buyer, None), (3, asker, -5, "b@x")], REQUESTS)
    for _ in range(2):  # the second run replaces the files
        rows = subjects.write_subject_files(subjects.subject_records(tables, requests), workdir).collect()
    assert {f for f in os.listdir(workdir) if f.endswith(".jsonl")} == {"1.jsonl", "2.jsonl", "3.jsonl"}
    assert {r.table_name for r in rows if r.ticket_id == 3} == {"tickets"}
    orders = {kind: {r[0] for r in tables[f"{kind}_orders"].where(F.col("customer_id") == buyer).select(f"{kind}_order_id").collect()}
              for kind in ("oven", "meal")}
    sent = [r for r in tables["shipments"].collect() if r.order_id in orders[r.order_kind]]
    for ticket in (1, 2):
        mine = [r for r in rows if r.ticket_id == ticket]
        for name in ("customers", "addresses", "oven_orders", "meal_orders", "survey_responses"):
            held = tables[name].where(F.col("customer_id") == buyer).count()
            assert sum(r.copies for r in mine if r.table_name == name) == held, name
        assert sum(r.copies for r in mine if r.table_name == "shipments") == len(sent)
    address = next(r.record for r in rows if r.table_name == "addresses")
    assert set(address) == set(tables["addresses"].columns)  # NULL fields are kept


def test_people_are_erased_from_response_files(spark, workdir):
    # Made-up response files.
    files = {"in/a.gz": [7, 1, 7, 2], "in/b.gz": [1, 1], "in/c.gz": [7]}
    lines = [(f, i, json.dumps({"lead_id": str(p), "n": i})) for f, people in files.items() for i, p in enumerate(people)]
    write_named_files(spark.createDataFrame(lines, "file string, ord int, line string"), workdir, "gzip")
    untouched = os.stat(f"{workdir}/in/b.gz").st_mtime_ns
    requests = spark.createDataFrame([(1, 1, 7, "a@x"), (2, 1, 7, None)], REQUESTS)

    def erase():
        report = subjects.erase_from_files(subjects.response_lines(spark, workdir), requests, workdir, "gzip")
        return sorted(tuple(r) for r in report.collect())

    assert erase() == [("in/a.gz", 2, 2, True), ("in/b.gz", 0, 2, False), ("in/c.gz", 1, 0, True)]
    with gzip.open(f"{workdir}/in/a.gz", "rt") as left:
        assert left.read() == '{"lead_id": "1", "n": 1}\n{"lead_id": "2", "n": 3}\n'
    with gzip.open(f"{workdir}/in/c.gz", "rt") as left:
        assert left.read() == ""
    assert os.stat(f"{workdir}/in/b.gz").st_mtime_ns == untouched
    assert all(removed == 0 and not rewritten for _, removed, _, rewritten in erase())


def test_people_are_erased_from_delivered_files(spark, small_dir, workdir):
    export.run_weekly_order_export_delivery(spark, small_dir, out_dir=workdir)
    before = export.delivered_rows(spark, workdir).collect()
    person = next(r.customer_number for r in before if r.customer_number not in (None, "customer_number"))
    texts = {f: open(f"{workdir}/{f}", newline="", encoding="utf-8").read() for f in os.listdir(workdir) if f.endswith(".csv")}
    nobody = spark.createDataFrame([(1, 1, -1, None)], REQUESTS)
    requests = spark.createDataFrame([(1, 1, int(person), None)], REQUESTS)
    assert not any(r.rewritten for r in subjects.erase_from_files(subjects.delivered_lines(spark, workdir), nobody, workdir).collect())
    report = subjects.erase_from_files(subjects.delivered_lines(spark, workdir), requests, workdir).collect()
    assert sum(r.records_removed for r in report) == sum(r.customer_number == person for r in before)
    for row in report:
        now = open(f"{workdir}/{row.file_name}", newline="", encoding="utf-8").read()
        assert now.startswith("customer_number,") or now.startswith(texts[row.file_name].split("\n")[0])
        # What is left are the old lines, in their old order.
        old = iter(texts[row.file_name].split("\n"))
        assert all(line in old for line in now.split("\n"))
    assert person not in {r.customer_number for r in export.delivered_rows(spark, workdir).collect()}
