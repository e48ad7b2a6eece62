"""Hard negatives against a plain search through all rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from larder.llm import hard_negatives


def search(rows: list[tuple[int, list[int], str]], anchors: list[int]) -> list[tuple]:
    found = []
    for at in anchors:
        anchor, vector, label = rows[at]
        scored = sorted((-sum(a * b for a, b in zip(vector, v, strict=True)), i, kind, j) for j, (i, v, kind) in enumerate(rows) if j != at)
        for positive, i, _, _ in [s for s in scored if s[2] == label][:5]:
            hard = [s for s in scored if s[2] != label and 30 * -positive <= 100 * -s[0] <= 90 * -positive]
            found += [(anchor, i, rank + 1, n[1], -positive, -n[0]) for rank, n in enumerate(hard[:10])]
    return sorted(found)


def test_mining_equals_plain_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 6)
    monkeypatch.setattr(hard_negatives, "SCORES", 200)
    draw = random.Random(8)
    vectors = [[draw.randrange(-20, 60) for _ in range(4)] for _ in range(200)]
    # A third of the rows are one vector, and one id names several rows.
    rows = [(min(i, 290), v, draw.choice("abc")) for i, v in enumerate(vectors + [vectors[0]] * 100)]
    odd = [(301, None, "a"), (302, [1.0, None], "a"), (303, [float("nan")] * 4, "b"), (None, [1.0] * 4, "a"), (300, [1.0] * 4, None)]
    table = [(i, [x / 256 for x in v], kind) for i, v, kind in rows] + odd
    df = spark.createDataFrame(table, "vec_id bigint, embedding array<double>, label string").withColumn("rank", F.lit(-1)).repartition(5)
    mined = hard_negatives.mine(df, F.col("id") % 10 == 0)
    assert sorted(map(tuple, mined.collect())) == search(rows, [i for i, row in enumerate(rows) if row[0] % 10 == 0])


def test_few_rows(spark):
    rows = [(0, [1.0], 1), (1, [1.0, 2.0], 1), (2, [0.5], 2), (3, [-1.0], 2), (4, [0.95], 2)]
    df = spark.createDataFrame(rows, "vec_id int, embedding array<float>, label int")
    found = hard_negatives.mine(df, F.col("id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 1 << 16, 1 << 15)]
    assert hard_negatives.mine(df, F.col("id") == 99).count() == 0
    assert hard_negatives.mine(df.limit(0), F.col("id") == 0).count() == 0
