"""Accounts linked by e-mail addresses; all addresses are made up for the tests."""

from __future__ import annotations

from larder.plans import accounts
from tests.oracle import assert_same, duck


def test_chains_of_addresses_form_one_group(spark):
    customers = spark.createDataFrame(
        [(5, "A@x.org "), (3, "b@x.org"), (9, "c@x.org"), (1, None), (2, ""), (4, " "), (7, "z@x.org"), (8, "z@x.org")],
        "customer_id bigint, email string",
    )
    forms = spark.createDataFrame(
        [(" 3 ", "a@X.org"), ("3", "a@x.org"), ("9", "B@x.org"), ("07", "c@x.org"), (None, "z@x.org"), ("99", "a@x.org")],
        "userid string, email string",
    )
    got = {r.customer_id: (r.group_id, r.accounts) for r in accounts.linked_accounts(customers, forms).collect()}
    assert got == {5: (3, 3), 3: (3, 3), 9: (3, 3), 1: (1, 1), 2: (2, 1), 4: (4, 1), 7: (7, 2), 8: (7, 2)}


def test_matches_reference_sql(spark, small_dir):
    assert_same(accounts.run_linked_accounts(spark, small_dir), duck(small_dir), accounts.LINKED_ACCOUNTS_SQL)
