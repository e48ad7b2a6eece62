"""Connected components against a plain search."""

from __future__ import annotations

import random

import pytest

from larder.operators import components


def search(links: list[tuple]) -> dict:
    near: dict = {}
    for a, b in links:
        if a is not None and b is not None:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        todo = [] if start in found else [start]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += near[node]
    return found


@pytest.mark.parametrize("task_links", [0, components.TASK_LINKS])
def test_components_in_one_task_and_in_many(spark, monkeypatch, task_links):
    monkeypatch.setattr(components, "TASK_LINKS", task_links)
    draw = random.Random(6)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(140)]
    # A long chain, a star, repeated links, a node linked to itself only, and open ends.
    links += [(i, i + 1) for i in range(400, 440)] + [(500, i) for i in range(501, 540)] + links[:20] + [(600, 600), (None, 7), (8, None)]
    df = spark.createDataFrame(links, "x bigint, y bigint").repartition(7)
    rows = components.connected_components(df).collect()
    assert {r.node: r.component for r in rows} == search(links) and len(rows) == len(search(links))
    assert components.connected_components(df.limit(0)).count() == 0


def test_components_of_names(spark):
    df = spark.createDataFrame([("b", "ä"), ("c", "b")], "x string, y string")
    assert {tuple(r) for r in components.connected_components(df).collect()} == {(n, "b") for n in "bcä"}
