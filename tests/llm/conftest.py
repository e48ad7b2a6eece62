"""Rows made up for the tests: nulls, empty and odd texts, repeats and a column whose name clashes."""

from __future__ import annotations

import pytest

LONG = "überlanges wort " * 3000 + "x" * 20_000
TEXTS = [
    None,
    "",
    " \n\t ",
    "The cat sat on the mat and looked at the dog across the road today.",
    "The cat sat on the mat and looked at the dog across the road today.",
    "the  CAT \n\n sat on | the mat <|endoftext|> don't stop!!   now \n \n x",
    "漢字と仮名 12345 ½ é é \U0001f600",
    LONG,
]


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.fixture(scope="session")
def texts(spark):
    rows = [(i, t, "en" if i % 2 else None, "web", -1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, ids int").repartition(3)


@pytest.fixture(scope="session")
def no_texts(texts):
    return texts.limit(0)
