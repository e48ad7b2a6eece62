"""Stages of the corpus pipeline over documents with unusual ids and columns."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string"


def made_up_texts(n: int) -> list[str]:
    draw = random.Random(7)
    return [" ".join("".join(draw.choices("abcdefgh", k=draw.randrange(2, 9))) for _ in range(60)) for _ in range(n)]


def test_a_rejected_document_takes_no_other_with_it(spark):
    clean = made_up_texts(4)
    rows = [*zip([None, None, 7, 7], clean, strict=True), (None, "too short"), (7, "too short"), (8, None)]
    docs = spark.createDataFrame([(*row, "en", "web") for row in rows], SCHEMA).repartition(3)
    kept = corpus_pipeline.good_quality(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == sorted(clean)


def test_only_near_duplicates_are_merged(spark):
    a, b, c, d = made_up_texts(4)
    rows = [(None, a), (None, b), (7, c), (7, d), (7, d), (9, a), (3, a.upper()), (None, b)]
    docs = spark.createDataFrame([(*row, "en", "web") for row in rows], SCHEMA).repartition(3)
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == sorted([(a.upper(), 3), (b, None), (c, 7), (d, 7)])


@pytest.mark.parametrize("stage", [corpus_pipeline.good_quality, corpus_pipeline.known_language])
def test_stages_leave_other_columns_alone(spark, stage):
    docs = spark.createDataFrame([(i, text, "en", "web") for i, text in enumerate(made_up_texts(3))], SCHEMA)
    names = ["start", "scale", "log_det", "score", "lang_pred", "ambiguous", "held_out", "row", "document"]
    docs = docs.withColumns({name: F.concat(F.lit(name), "doc_id") for name in names})
    assert sorted(stage(spark, docs, "").collect()) == sorted(docs.collect())
