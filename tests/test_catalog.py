"""Table declaration and append helpers."""

from __future__ import annotations

from larder.plans import ingest
from larder.sources import catalog


def test_declare_only_when_absent(spark, workdir):
    db = catalog.scratch_database(spark, workdir + "/db")
    name = f"{db}.t"
    df = spark.createDataFrame([(1, "a")], "id bigint, v string")
    assert catalog.declare_table(spark, name, df.schema) is True
    catalog.append_rows(df, name)
    assert catalog.declare_table(spark, name, df.schema) is False
    assert spark.table(name).count() == 1
    catalog.declare_table(spark, f"{db}.curves", ingest.retention_curve_schema())
    cols = spark.table(f"{db}.curves").columns
    assert len(cols) == 82 and cols[3] == "week_0" and cols[-1] == "week_78"


def test_rebuild_after_a_stop_between_the_renames(spark, workdir):
    db = catalog.scratch_database(spark, workdir + "/swap")
    catalog.replace_table(spark.range(5), f"{db}.Numbers")
    spark.sql(f"ALTER TABLE {db}.Numbers RENAME TO {db}.Numbers__old_1")
    assert catalog.rebuild_table(spark, f"{db}.Numbers", lambda old: old.where("id > 1")).count() == 3
    assert [t.name for t in spark.catalog.listTables(db)] == ["numbers"]
