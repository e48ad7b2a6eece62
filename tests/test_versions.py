"""Tables under change: what readers find, and what stays on disk, wherever a run stops."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from larder.plans import erasure
from larder.sources import catalog, files, loads, versions

ERASED = 7


class Stopped(Exception):
    """Made up for the tests: the run ends here."""


@pytest.fixture()
def stop_after(monkeypatch):
    """Let the next run stop before its n-th change of the catalog."""
    plain = SparkSession.sql

    def arm(changes: int | None) -> None:
        left = [changes]

        def sql(self, statement, *args, **kwargs):
            if left[0] is not None and statement.split()[0] in ("ALTER", "CREATE", "DROP"):
                if left[0] == 0:
                    raise Stopped(statement)
                left[0] -= 1
            return plain(self, statement, *args, **kwargs)

        monkeypatch.setattr(SparkSession, "sql", sql)

    return arm


def stored_ids(spark, folder: str) -> set[int]:
    """Every customer id in any Parquet file under the folder, whatever table it belongs to."""
    paths = glob.glob(f"{folder}/**/*.parquet", recursive=True)
    return {r.customer_id for r in spark.read.schema("customer_id bigint").parquet(*paths).collect()} if paths else set()


@pytest.mark.parametrize("versioned", [True, False])
def test_erasure_that_stops_anywhere(spark, workdir, stop_after, versioned):
    requests = spark.createDataFrame([(1, ERASED)], "ticket_id bigint, user_id bigint")
    everyone = spark.range(20).select(F.col("id").alias("customer_id"), F.lit("x").alias("name"))
    for changes in range(20):
        folder = f"{workdir}/stop{changes}"
        table = f"{catalog.scratch_database(spark, folder)}.customers"
        versions.replace(everyone, table, ["customer_id"], 3) if versioned else catalog.replace_table(everyone, table)
        targets = [erasure.ErasureTarget("customers", table)]
        stop_after(changes)
        try:
            erasure.erase_subjects(spark, targets, requests)
            ended = True
        except Stopped:
            ended = False
        stop_after(None)
        assert spark.table(table).count() in (19, 20)
        report = erasure.erase_subjects(spark, targets, requests).first()
        assert report.rows_remaining == 19 and spark.table(table).where(F.col("customer_id") == ERASED).count() == 0
        assert stored_ids(spark, folder) == set(range(20)) - {ERASED}
        if ended:
            break
    assert ended and changes > 1


def test_erasing_one_customer_rewrites_one_part(spark, workdir):
    table = f"{catalog.scratch_database(spark, workdir)}.orders"
    orders = spark.range(400).select((F.col("id") % 40).alias("customer_id"), "id")
    versions.replace(orders, table, ["customer_id"], parts=8)
    before = set(glob.glob(f"{workdir}/**/*.parquet", recursive=True))
    one = spark.createDataFrame([(ERASED,)], "customer_id bigint")
    removed = versions.rewrite_matching(spark, table, one, lambda rows: rows.join(one, "customer_id", "left_anti"))
    after = set(glob.glob(f"{workdir}/**/*.parquet", recursive=True))
    assert removed == 10 and spark.table(table).count() == 390
    assert len({path.rsplit("/", 2)[1] for path in before - after}) == 1 and len(before & after) >= 7


def test_load_that_stops_anywhere_loads_each_file_once(spark, workdir, stop_after):
    landing = f"{workdir}/landing"
    spark.range(5).write.parquet(f"{landing}/day=1")

    def read(paths):
        return files.with_lineage(spark.read.schema("id bigint").parquet(*paths), landing)

    for changes in range(20):
        table = f"{catalog.scratch_database(spark, f'{workdir}/db{changes}')}.days"
        stop_after(None)
        loads.incremental_load(spark, landing, table, read)
        more = f"{landing}/day={changes + 2}"
        spark.range(100 * (changes + 1), 100 * (changes + 1) + 3).write.parquet(more)
        stop_after(changes)
        try:
            loads.incremental_load(spark, landing, table, read)
            ended = True
        except Stopped:
            assert spark.table(table).count() == 5 + 3 * changes
            ended = False
        stop_after(None)
        loads.incremental_load(spark, landing, table, read)
        ids = [r.id for r in spark.table(table).collect()]
        assert len(ids) == len(set(ids)) == 5 + 3 * (changes + 1)
        if ended:
            break
    assert ended and changes > 0


def test_stop_between_rows_and_publication(spark, workdir, monkeypatch):
    table = f"{catalog.scratch_database(spark, workdir)}.t"
    versions.replace(spark.range(3), table)

    def stop(*args):
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(versions, "_publish", stop)
        versions.append(spark.range(3, 6), table)
    assert spark.table(table).count() == 3
    versions.append(spark.range(6, 8), table)
    assert sorted(r.id for r in spark.table(table).collect()) == [0, 1, 2, 6, 7]


def test_columns_change_in_one_step(spark, workdir):
    table = f"{catalog.scratch_database(spark, workdir)}.t"
    assert versions.declare(spark, table, spark.range(1).schema) and not versions.declare(spark, table, spark.range(1).schema)
    versions.append(spark.range(4), table)
    versions.replace(spark.table(table).select("id", F.lit("slc").alias("facility")), table)
    assert [tuple(r) for r in spark.table(table).orderBy("id").collect()] == [(i, "slc") for i in range(4)]
    assert len(spark.catalog.listTables(table.split(".")[0])) == 2


def test_plain_table_becomes_versioned(spark, workdir):
    table = f"{catalog.scratch_database(spark, workdir)}.t"
    catalog.replace_table(spark.range(4), table)
    versions.append(spark.range(4, 5), table)
    assert versions.is_versioned(spark, table) and spark.table(table).count() == 5
