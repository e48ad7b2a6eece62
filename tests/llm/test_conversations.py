"""Repair of conversations; all turns are made up for the tests."""

from __future__ import annotations

import random
from functools import cache

import pytest

from larder.llm import conversations


def every_repair(roles: str, faults: str) -> tuple[int, str]:
    """The cheapest edits among all, found by trying them."""

    @cache
    def rest(i: int, after: str, inserts: int) -> tuple[int, str] | None:
        options = [(0, "")] if i == len(roles) and after in ("", "a") else []

        def edit(cost: int, letter: str, end: tuple[int, str] | None) -> None:
            if end:
                options.append((cost + end[0], letter + end[1]))

        role = "a" if after == "u" else "u"
        if inserts:
            edit(2, "I", rest(i, role, inserts - 1))
        if i < len(roles):
            edit(3, "D", rest(i + 1, after, inserts))
            if faults[i] not in "bd":
                cut = int(faults[i] == "t")
                if after == "" and roles[i] == "s":
                    edit(cut, "K", rest(i + 1, "s", inserts))
                edit(cut + 2 * (roles[i] != role), "K" if roles[i] == role else "R", rest(i + 1, role, inserts))
        return min(options, default=None)

    return rest(0, "", len(roles) + 2)


def test_cheapest_repair_equals_exhaustive_search():
    draw = random.Random(4)
    for _ in range(1500):
        roles = "".join(draw.choices("suauaua?", k=draw.randrange(9)))
        faults = "".join(draw.choices("----tbd", k=len(roles)))
        assert conversations.cheapest_repair(roles, faults) == every_repair(roles, faults)


def test_long_conversation_keeps_its_sound_turns():
    roles = "s" + "ua" * 3000
    assert conversations.cheapest_repair(roles, "-" * len(roles)) == (0, "K" * len(roles))
    broken = roles[:2000] + roles[2001:]
    cost, audit = conversations.cheapest_repair(broken, "-" * len(broken))
    assert (cost, audit.count("I"), audit.count("K")) == (2, 1, len(broken))


@pytest.fixture(scope="module")
def repaired(spark):
    turns = [
        (1, 0, "system", "Be kind."),
        (1, 1, "user", "Hello?"),
        (1, 2, "assistant", "Hi!"),
        (2, 0, "assistant", "Yes."),
        (2, 1, "assistant", "Yes."),
        (2, 5, "user", " \t"),
        (2, 7, "user", "and then"),
        (3, None, None, "Who am I?"),
        (3, 4, "assistant", "No one."),
        (4, None, "user", None),
        (None, 1, "user", "One."),
        (None, 2, "assistant", "Two."),
    ]
    df = spark.createDataFrame([(*t, 0) for t in turns], "id int, turn bigint, role string, text string, cost int")
    return {r.id: r for r in conversations.repair(df.repartition(3), "id").collect()}


def test_faults_are_counted_once(repaired):
    faults = {i: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal) for i, r in repaired.items()}
    assert faults == {1: (0, 0, 0, 0, 0), 2: (4, 1, 1, 1, 2), 3: (0, 0, 0, 0, 1), 4: (0, 1, 0, 0, 0), None: (0, 0, 0, 0, 0)}


def test_repaired_turns_follow_the_audit(repaired):
    sound = [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Hi!")]
    assert (repaired[1].cost, repaired[1].audit, list(map(tuple, repaired[1].repaired))) == (0, "KKK", sound)
    assert (repaired[3].audit, list(map(tuple, repaired[3].repaired))) == ("RK", [("user", "Who am I?"), ("assistant", "No one.")])
    assert (repaired[4].audit, repaired[4].repaired) == ("D", [])
    # Filling in the question costs less than turning both roles around.
    assert (repaired[2].cost, repaired[2].audit) == (2 + 3 + 3 + 3, "IKDDD")
    assert list(map(tuple, repaired[2].repaired)) == [("user", ""), ("assistant", "Yes.")]


def test_no_conversations(spark):
    assert conversations.repair(spark.createDataFrame([], "conv_id int, turn int, role string, text string")).count() == 0
