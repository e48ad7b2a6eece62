"""Relational building blocks."""

from __future__ import annotations

from pyspark.sql import functions as F

from larder.operators.relational import conform_layout, merge_matches, only_new, stack, update_where


def test_conform_layout_pads_with_typed_nulls(spark):
    df = spark.createDataFrame([(1, "a")], "id bigint, name string")
    out = conform_layout(df, [("id", "bigint"), ("label", "string"), ("kind", "string"), ("n", "int")],
                         {"id": "id", "label": F.col("name"), "kind": F.lit("x")})
    assert out.dtypes == [("id", "bigint"), ("label", "string"), ("kind", "string"), ("n", "int")]
    assert tuple(out.collect()[0]) == (1, "a", "x", None)


def test_update_where_null_condition_keeps_row(spark):
    df = spark.createDataFrame([(1, None), (2, 5), (None, 7)], "t bigint, c bigint")
    out = update_where(df, F.col("t") == 1, {"c": F.lit(9).cast("bigint")})
    assert sorted((repr(tuple(r)) for r in out.collect())) == sorted(repr(t) for t in [(1, 9), (2, 5), (None, 7)])


def test_only_new_null_keys_pass(spark):
    df = spark.createDataFrame([(1, 2), (2, 1), (None, 1)], "a bigint, b bigint")
    target = spark.createDataFrame([(1, 2), (1, 2), (None, 1)], "a bigint, b bigint")
    assert sorted(map(repr, (tuple(r) for r in only_new(df, target, ["a", "b"]).collect()))) == sorted([repr((2, 1)), repr((None, 1))])


def test_stack_keeps_and_merge_drops_repeats(spark):
    a = spark.createDataFrame([(1,), (1,)], "x bigint")
    b = spark.createDataFrame([(1,), (2,)], "x bigint")
    assert stack(a, b).count() == 4
    assert sorted(r.x for r in merge_matches(a, b).collect()) == [1, 2]
