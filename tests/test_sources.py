"""File sources, sinks and the load-once ledger, on small files written by the tests."""

from __future__ import annotations

import gzip
import json
import os
import time

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.functions.json import is_json
from larder.plans import ingest
from larder.sources import catalog, files, loads


def _write(path: str, text: str, gz: bool = False) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    opener = gzip.open if gz else open
    with opener(path, "wt", encoding="utf-8", newline="") as h:
        h.write(text)


def test_csv_scan_trims_and_tolerates_ragged_rows(spark, workdir):
    _write(f"{workdir}/a.csv", " id , name , phone \n 1 , Ann , 555 \n 2 , Bob \n 3 , Cy , 1 , extra \n 4 ,  , \n")
    rows = files.csv_scan(spark, workdir, "id bigint, name string, phone string").orderBy("id").collect()
    assert [tuple(r) for r in rows] == [(1, "Ann", "555"), (2, "Bob", None), (3, "Cy", "1"), (4, None, None)]


def test_tolerant_load_flags_bad_records(spark, workdir):
    _write(f"{workdir}/o.csv", "id,price,at\n1,9.50,2025-01-01 10:00:00.000001\n2,n/a,2025-01-02 00:00:00.000000\n3,,\n4,1.00,yesterday\n")
    schema = StructType.fromDDL("id bigint, price decimal(18,2), at timestamp_ntz")
    loaded = files.tolerant_load(spark, workdir, schema)
    flags = {r.id: r.rejected for r in loaded.collect()}
    assert flags == {1: False, 2: True, 3: False, 4: True}
    good, bad = files.split_rejects(loaded)
    assert sorted(r.id for r in good.collect()) == [1, 3]
    assert sorted((r.id, r.price) for r in bad.collect()) == [("2", "n/a"), ("4", "1.00")]


def test_infer_table_integers_or_text(spark, workdir):
    _write(f"{workdir}/s.csv", 'Meal_ID,Term,Title,Code\n1,300,"Soup, hot",007\n2,,Stew,x\n3,301, "Pie" ,12\n')
    df = files.infer_table(spark, f"{workdir}/s.csv")
    assert df.dtypes == [("meal_id", "bigint"), ("term", "bigint"), ("title", "string"), ("code", "string")]
    assert sorted(tuple(r) for r in df.collect()) == [(1, 300, "Soup, hot", "007"), (2, None, "Stew", "x"), (3, 301, "Pie", "12")]


def test_load_by_name_matches_headers(spark, workdir):
    _write(f"{workdir}/1.csv", "A,b,EXTRA\n1,x,z\n")
    _write(f"{workdir}/2.csv", "B,a\ny,2\n")
    schema = StructType.fromDDL("a bigint, b string, c string")
    df = files.load_by_name(spark, [f"{workdir}/1.csv", f"{workdir}/2.csv"], schema)
    assert sorted(tuple(r) for r in df.collect()) == [(1, "x", None), (2, "y", None)]


def test_delimited_records_quotes_empties_and_ragged(spark, workdir):
    # Made-up partner file for the test.
    _write(f"{workdir}/in/R_CLIENT_OUTPUT_1.TXT", 'id|name|note\n1|"A|B"|"say ""hi"""\n2||\n3|short\n4|a|b|c\n')
    _write(f"{workdir}/in/R_CLIENT_OUTPUT_2.TXT", "z|id\nq|9\n")
    listing = files.list_files(spark, f"{workdir}/in")
    got = files.delimited_records(spark, listing).collect()
    good = [json.loads(r.record) for r in got if not r.ragged]
    assert {"id": "1", "name": "A|B", "note": 'say "hi"'} in good
    assert {"id": "2", "name": "", "note": ""} in good
    assert {"z": "q", "id": "9"} in good
    assert sorted(r.line for r in got if r.ragged) == ["3|short", "4|a|b|c"]


def test_manifest_and_unprocessed(spark, workdir):
    for name in ("A_CLIENT_OUTPUT_1.TXT", "a_client_output_2.txt", "A_CLIENT_OUTPUT_3XTXT", "A_CLIENT_OUTPUT_4.csv", "SUMMARY.TXT"):
        _write(f"{workdir}/inbox/{name}", "id\n1\n")
    m = ingest.file_manifest(spark, f"{workdir}/inbox")
    got = {r.name: (r.landing_key, r.output_key) for r in m.collect()}
    assert got == {
        "A_CLIENT_OUTPUT_1.TXT": ("data_downloads/A_CLIENT_OUTPUT_1.TXT", "data_downloads/A_CLIENT_OUTPUT_1.gz"),
        "a_client_output_2.txt": ("data_downloads/a_client_output_2.txt", "data_downloads/a_client_output_2.gz"),
        "A_CLIENT_OUTPUT_3XTXT": ("data_downloads/A_CLIENT_OUTPUT_3XTXT", "data_downloads/A_CLIENT_OUTPUT_3XTXT.gz"),
    }
    landed = spark.createDataFrame([("data_downloads/A_CLIENT_OUTPUT_1.TXT",), ("data_downloads/a_client_output_2.txt.bak",)], "landing_key string")
    left = sorted(r.name for r in ingest.unprocessed_files(m, landed).collect())
    assert left == ["A_CLIENT_OUTPUT_3XTXT", "a_client_output_2.txt"]
    assert ingest.unprocessed_files(m, landed, fetch_all=True).count() == 3


def test_json_validity_rules(spark):
    texts = ['{"a": 1}', '{"a": 1, "a": 2}', "[1, 2]", "5", " 5 ", "5 tasks", '{"a": 1} x', "", "null", '"s"', "true", "nope", '{"a": 1', "-0.5e3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.ok for r in df.select("t", is_json(F.col("t")).alias("ok")).collect()}

    def python_ok(t):
        try:
            json.loads(t)
            return True
        except ValueError:
            return False

    assert got == {t: python_ok(t) for t in texts}


def test_json_raw_scan_plain_and_gzip(spark, workdir):
    _write(f"{workdir}/j/a.jsonl", '{"a": 1}\nbroken {\n\n[1]\n')
    _write(f"{workdir}/j/sub/b.jsonl.gz", '"x"\n', gz=True)
    rows = sorted((r.filename, r.raw_data or "") for r in files.json_raw_scan(spark, f"{workdir}/j").collect())
    assert rows == sorted([("a.jsonl", '{"a": 1}'), ("a.jsonl", ""), ("a.jsonl", ""), ("a.jsonl", "[1]"), ("sub/b.jsonl.gz", '"x"')])


def test_staged_scan_prefix_and_pattern(spark, workdir):
    df = spark.createDataFrame([(1, "IL"), (2, "TX"), (3, "IL")], "id bigint, state string")
    df.where("id = 1").write.parquet(f"{workdir}/st/meal/2025-01")
    df.where("id = 2").write.parquet(f"{workdir}/st/meal/2025-02")
    df.where("id = 3").write.parquet(f"{workdir}/st/meal/2025-05")
    df.write.parquet(f"{workdir}/st/oven/2025-01")
    out = files.staged_scan(spark, f"{workdir}/st", prefix="meal/", pattern=r".*/2025-0[1-3]/.*", columns=["id"], where=F.col("state") == "IL")
    assert [r.id for r in out.collect()] == [1]


def test_incremental_load_once_rerun_new_and_refresh(spark, workdir):
    db = catalog.scratch_database(spark, f"{workdir}/db")
    table = f"{db}.t"
    landing = f"{workdir}/landing"
    schema = StructType.fromDDL("id bigint")

    def reader(paths):
        return files.with_lineage(spark.read.schema(schema).parquet(*paths), landing)

    spark.range(0, 5).write.parquet(f"{landing}/day=1")
    assert loads.incremental_load(spark, landing, table, reader) > 0
    assert spark.table(table).count() == 5
    assert loads.incremental_load(spark, landing, table, reader) == 0
    assert spark.table(table).count() == 5
    spark.range(5, 8).write.parquet(f"{landing}/day=2")
    loads.incremental_load(spark, landing, table, reader)
    assert spark.table(table).count() == 8
    loads.incremental_load(spark, landing, table, reader, full_refresh=True)
    assert sorted(r.id for r in spark.table(table).collect()) == list(range(8))
    assert {r.source_file.split("/")[0] for r in spark.table(table).collect()} == {"day=1", "day=2"}


def test_replaced_file_loads_again(spark, workdir):
    db = catalog.scratch_database(spark, f"{workdir}/db")
    table = f"{db}.sales"
    land = f"{workdir}/sales"
    header = "OVEN_SALES_DATE, Estimated_Other_Sales, estimated_d2c_sales, ESTIMATED_MARKETPLACE_SALES, notes\n"
    _write(f"{land}/{ingest.SALES_PROJECTION_FILE}", header + " 2024-01-01 , 1.5 , 2.5 , -2.5 , x \n")
    import datetime as dt

    ingest.sales_projection_load(spark, land, table, dt.datetime(2026, 1, 1))
    ingest.sales_projection_load(spark, land, table, dt.datetime(2026, 1, 2))
    rows = spark.table(table).collect()
    assert [(r.estimated_other_sales, r.estimated_d2c_sales, r.estimated_marketplace_sales) for r in rows] == [(2, 3, -3)]
    time.sleep(0.01)
    _write(f"{land}/{ingest.SALES_PROJECTION_FILE}", header + " 2024-01-01 , 1.5 , 2.5 , -2.5 , x \n 2024-01-02 , 0.4 , 0 , 0 , y \n")
    path = f"{land}/{ingest.SALES_PROJECTION_FILE}"
    st = os.stat(path)
    os.utime(path, (st.st_atime, st.st_mtime + 5))
    ingest.sales_projection_load(spark, land, table, dt.datetime(2026, 1, 3))
    assert spark.table(table).count() == 3


def test_promote_json_key(spark):
    from larder.functions.json import promote_json_key

    df = spark.createDataFrame([('{"lead_id": "12"}',), ('{"lead_id": "x"}',), ("{}",), ("nope",), ('{"lead_id": 7}',)], "raw string")
    got = [r.customer_id for r in promote_json_key(df, "raw", "$.lead_id", "bigint", "customer_id").collect()]
    assert got == [12, None, None, None, 7]


def test_small_named_files_are_written_by_many_tasks(spark, workdir, monkeypatch):
    tasks = set()
    put_in_place = files._put_in_place

    def watch(spark, staging, *args):
        tasks.update(name.split("-")[1] for _, _, names in os.walk(staging) for name in names if name.startswith("part-"))
        put_in_place(spark, staging, *args)

    monkeypatch.setattr(files, "_put_in_place", watch)
    rows = spark.range(80).select(F.concat(F.lit("f"), F.col("id") % 40).alias("file"), F.col("id").alias("ord"), F.col("id").cast("string").alias("line"))
    for _ in range(2):  # the second time replaces the files
        files.write_named_files(rows, workdir)
    assert len(tasks) > 1
    texts = {name: open(f"{workdir}/{name}").read() for name in os.listdir(workdir) if not name.startswith(".")}
    assert texts == {f"f{i}": f"{i}\n{i + 40}\n" for i in range(40)}


def test_lines_without_an_order_are_streamed_to_their_files(spark, workdir):
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    rows = spark.range(900).select(F.concat(F.lit("in/f"), F.col("id") % 3).alias("file"), F.col("id").cast("string").alias("line"))
    files.write_named_files(rows, workdir)
    found = {i: sorted(map(int, open(f"{workdir}/in/f{i}").read().split())) for i in range(3)}
    assert found == {i: list(range(i, 900, 3)) for i in range(3)}
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
