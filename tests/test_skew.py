"""Joins with a key that holds a large share of the rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from larder.operators import skew
from larder.plans import export
from larder.sources.tables import read_tables

HOT = 1


@pytest.fixture()
def plain_shuffles(spark):
    """Joins by shuffle alone: neither broadcasts nor adaptive splits hide a busy task."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_spread_join_equals_join(spark, plain_shuffles, how):
    orders = spark.range(3000).select("id", F.when(F.col("id") % 3 == 0, HOT).when(F.col("id") % 50 != 1, F.col("id") % 700).alias("account"))
    accounts = spark.createDataFrame([(i, name) for i in (HOT, 5, 5, 6, None) for name in "xy"], "account bigint, name string")
    frequent = skew.frequent_keys(orders, "account")
    assert HOT in frequent and len(frequent) <= 1 / skew.FREQUENT
    spread = skew.spread_join(orders, accounts, "account", how, frequent)
    assert sorted(map(str, spread.collect())) == sorted(map(str, orders.join(accounts, "account", how).collect()))
    if how == "inner":
        tasks = spread.where(F.col("account") == HOT).select(F.spark_partition_id()).distinct().count()
        assert tasks == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert skew.frequent_keys(orders.limit(0), "account") == []


def test_busiest_account_is_spread_over_tasks(spark, plain_shuffles, small_dir):
    tables = read_tables(spark, small_dir, "customers", "oven_orders", "meal_orders", "shipments")
    shipped = export.order_shipments(*tables.values())
    busiest = shipped.groupBy("customer_id").count().orderBy(F.desc("count")).first().customer_id
    placed = shipped.where(F.col("customer_id") == busiest)
    assert placed.select(F.spark_partition_id()).distinct().count() > 1
