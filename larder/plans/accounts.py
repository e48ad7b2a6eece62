"""Accounts that belong to one person or household."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.components import connected_components
from larder.operators.relational import stack
from larder.sources.tables import read_tables


def _comparable(email: Column) -> Column:
    return F.nullif(F.lower(F.trim(email)), F.lit(""))


def linked_accounts(customers: DataFrame, form_responses: DataFrame) -> DataFrame:
    """Each account's group: the accounts that share e-mail addresses, directly or through others.

    An account uses its own address and those of the form responses filed
    under its id.  Addresses are compared without surrounding spaces and in
    lower case.  Every account of an address is linked to the smallest one
    only, so an address that many accounts use makes no more links than it
    has accounts.  Returns ``customer_id``, ``group_id`` (the smallest
    account of the group) and ``accounts``, the size of the group.
    """
    accounts = customers.select("customer_id").distinct()
    filed = form_responses.select(F.trim("userid").alias("userid"), "email").join(
        accounts.withColumn("userid", F.col("customer_id").cast("string")), "userid"
    )
    used = stack(customers.select("customer_id", "email"), filed.select("customer_id", "email"))
    addresses = used.select("customer_id", _comparable(F.col("email")).alias("email")).dropna().distinct()
    smallest = addresses.groupBy("email").agg(F.min("customer_id").alias("first"))
    links = addresses.join(smallest, "email").where("customer_id <> first").select("customer_id", "first")
    groups = connected_components(links).withColumnRenamed("node", "customer_id")
    grouped = accounts.join(groups, "customer_id", "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("group_id")
    )
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("accounts"))
    return grouped.join(sizes, "group_id").select("customer_id", "group_id", "accounts")


def run_linked_accounts(spark: SparkSession, root: str) -> DataFrame:
    tables = read_tables(spark, root, "customers", "form_responses")
    return linked_accounts(tables["customers"], tables["form_responses"])


LINKED_ACCOUNTS_SQL = """
WITH RECURSIVE used AS (
  SELECT customer_id, lower(trim(email, ' ')) AS email FROM customers
  UNION
  SELECT c.customer_id, lower(trim(f.email, ' ')) FROM form_responses f
  JOIN customers c ON CAST(c.customer_id AS VARCHAR) = trim(f.userid, ' ')
), links AS (
  SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM used a JOIN used b ON a.email = b.email AND a.email <> ''
), reached AS (
  SELECT customer_id, customer_id AS other FROM customers
  UNION
  SELECT r.customer_id, l.b FROM reached r JOIN links l ON l.a = r.other
), grouped AS (
  SELECT customer_id, MIN(other) AS group_id FROM reached GROUP BY customer_id
)
SELECT customer_id, group_id, COUNT(*) OVER (PARTITION BY group_id) AS accounts FROM grouped
"""
