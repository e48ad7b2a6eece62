"""Web archives and vector search against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from larder.llm import vector_search, warc
from larder.llm.storage import fresh_path

# Made up for the test: pages that hold the text of archive records.
RECORD = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
PAGES = [
    (1, "http://a/ b\r\n", "x" * 10),
    (2, None, RECORD * 3 + "WARC/1.1\r\n"),
    (3, "", None),
    (4, "u", "WARC/1.1\r\nWARC/1.1\r\n" * 3),
    (5, "u", ""),
    (6, "u", "\r\n\r\n"),
    (7, "u", "é" * 70_000 + RECORD + "ü" * 30_000),
    (8, "u", "x" * 10),
]


def test_archives_reject_magic_inside_payloads(spark):
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string")
    path, before = fresh_path(spark, "test"), spark.conf.get("spark.sql.files.maxPartitionBytes")
    warc.write_warc(pages.coalesce(1), path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = {r.record_id: r for r in warc.read_warc(spark, path).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == len(PAGES)
    originals = {1: 8, 3: 5}
    for page, _, html in PAGES:
        row = rows[f"<urn:page:{page}>"]
        if page in originals:
            assert (row.type, row.refers_to, row.payload) == ("revisit", f"<urn:page:{originals[page]}>", b"")
        else:
            assert (row.type, row.refers_to, bytes(row.payload)) == ("response", None, (html or "").encode())
    empty = fresh_path(spark, "test")
    warc.write_warc(pages.limit(0), empty)
    assert warc.read_warc(spark, empty).count() == 0


def test_pages_without_a_key_revisit_their_payload(spark):
    rows = [(None, None, "same"), (1, None, "same"), (2, None, "same"), (None, None, "other")]
    path = fresh_path(spark, "test")
    warc.write_warc(spark.createDataFrame(rows, "page_id bigint, url string, html string"), path)
    found = sorted((str(r.record_id), r.type, str(r.refers_to)) for r in warc.read_warc(spark, path).collect())
    assert found == [
        ("<urn:page:1>", "revisit", "<urn:page:2>"),
        ("<urn:page:2>", "response", "None"),
        ("None", "response", "None"),
        ("None", "revisit", "<urn:page:2>"),
    ]


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 7)
    draw = random.Random(2)
    vectors = [[draw.randrange(-40, 40) / 16 for _ in range(6)] for _ in range(150)]
    vectors += [vectors[0]] * 50 + [None, [None] * 6, [float("nan")] * 6]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<float>").repartition(5)
    usable = [(i, [int(16 * x) for x in v]) for i, v in enumerate(vectors[:200])]
    want = []
    for i, v in usable[::10]:
        scored = sorted((-256 * sum(a * b for a, b in zip(v, u, strict=True)), j) for j, u in usable if j != i)
        want += [(i, rank + 1, j, -score) for rank, (score, j) in enumerate(scored[:5])]
    assert sorted(map(tuple, vector_search.search(df, F.col("id") % 10 == 0).collect())) == sorted(want)
    assert vector_search.search(df.limit(0), F.col("id") % 10 == 0).count() == 0
    few = vector_search.search(df.where("vec_id < 3"), F.col("id") == 0)
    assert [r.rank for r in few.orderBy("rank").collect()] == [1, 2]


def test_vectors_without_an_id_are_found(spark):
    rows = [(0, [1.0, 0.0]), (None, [3.0, 0.0]), (1, [2.0, 5.0]), (2, [1.0, 1.0]), (None, [1.0, 2.0]), (None, None)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").repartition(2)
    found = vector_search.search(df, F.col("id").isNull() | (F.col("id") == 0), k=3).orderBy("rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in found] == [(0, None, 3 << 16), (0, 1, 2 << 16), (0, 2, 1 << 16)]


def test_rows_with_a_repeated_id_are_told_apart(spark):
    rows = [(0, [1.0]), (0, [2.0]), (1, [3.0]), (1, [3.0])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").repartition(3)
    found = [(r.query_id, r.rank, r.vec_id, r.score >> 16) for r in vector_search.search(df, F.col("id") == 0, k=3).collect()]
    assert sorted(found) == sorted([(0, 1, 1, 3), (0, 2, 1, 3), (0, 3, 0, 2), (0, 1, 1, 6), (0, 2, 1, 6), (0, 3, 0, 2)])


def test_search_with_empty_vectors(spark):
    df = spark.createDataFrame([(0, []), (1, []), (2, [1.0])], "vec_id bigint, embedding array<float>")
    found = vector_search.search(df, F.col("id") == 0)
    assert sorted((r.rank, r.vec_id, r.score) for r in found.collect()) == [(1, 1, 0), (2, 2, 0)]
