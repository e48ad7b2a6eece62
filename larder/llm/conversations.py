"""Repair of conversations whose turns don't alternate.

A conversation is sound if it is empty or an optional system turn followed
by pairs of a user turn and an assistant turn: ``s?(ua)+``.  Faulty ones
are repaired by the cheapest edits: turns are kept, given the other role,
deleted, or filled in without text.

The turns are aligned to the grammar's string of each feasible length by
the Wagner-Fischer table of edit costs.  The strings of all lengths end
alike, so one table serves them all: its columns count the characters
still to come.  A simple repair in place gives the first cost to beat
(the incumbent); cells that are further from the diagonal than this cost
allows cannot lie on a cheapest path and are left out, as Ukkonen showed.
Of equally cheap edits, the backtraced audits are compared.

Edits depend on each turn's role and fault only, never on its words.
Python therefore gets two characters a turn; texts stay in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Cost of giving a turn the other role, of deleting one, of filling one in, and of keeping one that is cut short.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
ROLES = {"u": "user", "a": "assistant"}

_NEVER = np.int64(1 << 40)


def _in_place(roles: str) -> int:
    """Cost of making ``roles`` alternate from user to assistant without moving one."""
    wrong = sum(role != "ua"[i % 2] for i, role in enumerate(roles))
    if len(roles) % 2 == 0:
        return REROLE * wrong
    # One turn is filled in, after the last or before the first.
    shifted = sum(role != "au"[i % 2] for i, role in enumerate(roles))
    return REROLE * min(wrong, shifted) + INSERT


class _Table:
    """Cheapest cost of turning the turns from the i-th on into the last ``left`` characters of the grammar's string."""

    def __init__(self, roles: str, faults: str):
        self.turns = list(zip(roles, faults, strict=True))
        live = "".join(role for role, fault in self.turns if fault not in "bd")
        kept_faults = TRUNCATED * faults.count("t")
        bounds = [_in_place(live)]
        if live[:1] == "s":
            bounds.append(_in_place(live[1:]) if live[1:] else 2 * INSERT)
        slack = min(min(bounds) + kept_faults, DELETE * len(live))
        self.below = slack // DELETE
        self.places = np.arange(self.below + slack // INSERT + 1)
        #: Turns that need not be deleted, from the i-th on.
        self.live = np.append(np.cumsum([fault not in "bd" for _, fault in self.turns][::-1])[::-1], 0).astype(int)
        # Rows at a distance of about the square root are kept; those between are computed again when they are asked for.
        self.stride = max(1, int(len(self.turns) ** 0.5))
        self.saved, self.block = {}, {}
        left = self.places - self.below
        row = np.where(left >= 0, INSERT * left, _NEVER)
        for i in range(len(self.turns), -1, -1):
            row = row if i == len(self.turns) else self._before(row, i)
            if i % self.stride == 0 or i == len(self.turns):
                self.saved[i] = row

    def _before(self, row: np.ndarray, i: int) -> np.ndarray:
        """The row of turn ``i`` from that of the turn after it."""
        role, fault = self.turns[i]
        if fault in "bd":
            return row + DELETE
        left = self.places + self.live[i] - self.below
        change = np.where(left % 2 == 1, REROLE * (role != "a"), REROLE * (role != "u")) + TRUNCATED * (fault == "t")
        used = np.where(left > 0, row + change, _NEVER)
        deleted = np.append(row[1:], _NEVER) + DELETE
        # Filling in turns moves along the row.
        steps = INSERT * self.places
        best = np.minimum.accumulate(np.minimum(used, deleted) - steps) + steps
        return np.where(left >= 0, best, _NEVER)

    def row(self, i: int) -> np.ndarray:
        if i in self.saved:
            return self.saved[i]
        if i not in self.block:
            last = min((i // self.stride + 1) * self.stride, len(self.turns))
            row, self.block = self.saved[last], {}
            for j in range(last - 1, i - i % self.stride, -1):
                row = self.block[j] = self._before(row, j)
        return self.block[i]

    def cost(self, i: int, left: int) -> int:
        place = left - self.live[i] + self.below
        return int(self.row(i)[place]) if 0 <= place < len(self.places) else int(_NEVER)

    def lengths(self, i: int, least: int) -> tuple[np.ndarray, int]:
        """Even numbers of characters, ``least`` or more, that cost the least from turn ``i`` on; and that cost."""
        left = self.places + self.live[i] - self.below
        costs = np.where((left % 2 == 0) & (left >= least), self.row(i), _NEVER)
        return left[costs == costs.min()], int(costs.min())

    def audit(self, i: int, lengths: set[int]) -> str:
        """The cheapest edits from turn ``i`` on into any of ``lengths``, which cost the same; the least in ASCII order.

        Equal edits lead all lengths to the same turn, so they are followed together for as long as they agree.
        """
        edits = []
        while i < len(self.turns) or 0 not in lengths:
            role = self.turns[i][0] if i < len(self.turns) else None
            cost = self.cost(i, next(iter(lengths)))
            deleted = {left for left in lengths if role and cost == DELETE + self.cost(i + 1, left)}
            filled = {left - 1 for left in lengths if left and cost == INSERT + self.cost(i, left - 1)}
            if deleted:
                edit, lengths = "D", deleted
            elif filled:
                edit, lengths = "I", filled
            else:
                kept = {left for left in lengths if role == "ua"[left % 2]}
                edit, lengths = ("K" if kept else "R"), {left - 1 for left in kept or lengths}
            edits.append(edit)
            i += edit != "I"
        return "".join(edits)


@lru_cache(maxsize=20_000)
def _repair_short(roles: str, faults: str) -> tuple[int, str]:
    return _repair(roles, faults)


def _repair(roles: str, faults: str) -> tuple[int, str]:
    table = _Table(roles, faults)
    lengths, cheapest = table.lengths(0, 0)
    audit = table.audit(0, set(lengths.tolist()))
    # The string of an odd length keeps a system turn and deletes all before it.  Of equal costs, the last such turn
    # has the least audit.
    system = None
    for i, (role, fault) in enumerate(table.turns):
        if DELETE * i > cheapest:
            break
        if role == "s" and fault not in "bd":
            lengths, cost = table.lengths(i + 1, 2)
            cost += DELETE * i + TRUNCATED * (fault == "t")
            if cost < cheapest:
                audit = None
            if cost <= cheapest:
                cheapest, system = cost, (i, set(lengths.tolist()))
    if system:
        i, lengths = system
        found = "D" * i + "K" + table.audit(i + 1, lengths)
        audit = found if audit is None else min(audit, found)
    return cheapest, audit


def cheapest_repair(roles: str, faults: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of one conversation.

    ``roles`` holds each turn's role as one character (``s``, ``u``, ``a``
    or any other), ``faults`` each turn's fault: ``b`` or ``d`` for a blank
    or duplicate turn, which must go, ``t`` for one cut short, else ``-``.
    The audit has one character an edit, in order: Delete, Insert, Keep
    and Rerole; it is the least in ASCII order of all that cost the same.
    """
    return _repair_short(roles, faults) if len(roles) <= 64 else _repair(roles, faults)


def _remaining(audit: str) -> list[dict]:
    """Where each turn of the repaired conversation comes from, and its role if that is new."""
    left, turn, result = len(audit) - audit.count("D"), 0, []
    for edit in audit:
        if edit != "D":
            role = None if edit == "K" else ROLES["ua"[left % 2]]
            result.append({"turn": None if edit == "I" else turn, "role": role})
            left -= 1
        turn += edit != "I"
    return result


_EDITS = pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("turns", pa.list_(pa.struct([("turn", pa.int32()), ("role", pa.string())])))])


def _edits(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for roles, faults in batches:
        repairs = map(cheapest_repair, roles.to_pylist(), faults.to_pylist())
        yield pa.array([{"cost": cost, "audit": audit, "turns": _remaining(audit)} for cost, audit in repairs], _EDITS)


def repair(df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation of ``df``: its faults and its cheapest repair.

    Turns are taken in order of ``turn``, nulls first, then of role and
    text.  Each turn's first fault counts: ``blank`` (null or white space),
    ``duplicate`` (role and text of an earlier turn) or ``truncated`` (no
    full stop, exclamation or question mark at its end).  ``gaps`` counts
    missing turn numbers, ``illegal`` neighbours whose roles may not follow
    each other.  ``cost`` and ``audit`` are those of ``cheapest_repair``;
    ``repaired`` lists role and text of the turns after the repair.

    Conversations with a null id are one conversation.  Other columns are
    left out; an empty table gives no rows.  A conversation is one training
    sample and is returned as one value, so it has to fit in a task; copies
    of a conversation are spread by their ids.
    """
    names = {"conversation": conversation, "turn": turn, "role": role, "text": text}
    rows = df.select(*(F.col(f"`{c}`").alias(name) for name, c in names.items())).repartition("conversation")
    ending = F.rtrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\f\r"))
    fault = (
        F.when(ending == "", "b")
        .when(F.col("copy") > 1, "d")
        .when(~F.right(ending, F.lit(1)).isin(*".!?"), "t")
        .otherwise("-")
    )
    # Numbered within the exchange by conversation, which the grouping below uses again.
    copies = Window.partitionBy("conversation", "role", "text").orderBy("turn")
    initial = F.coalesce(F.substring("role", 1, 1), F.lit(""))
    turns = F.struct("turn", "role", "text", "copy", fault.alias("fault"), F.when(initial.isin(*"sua"), initial).otherwise("?").alias("initial"))
    whole = rows.withColumn("copy", F.row_number().over(copies)).groupBy("conversation").agg(F.sort_array(F.collect_list(turns)).alias("turns"))
    joined = lambda field: F.array_join(F.col(f"turns.{field}"), "")
    numbers = F.array_compact("turns.turn")
    missing = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers))
    count = lambda letter: (F.length("faults") - F.length(F.translate("faults", letter, ""))).cast("bigint")
    legal = F.regexp_count("roles", F.lit("(?=su|ua|au)"))
    coded = whole.select("conversation", "turns", missing.alias("gaps"), joined("initial").alias("roles"), joined("fault").alias("faults"))
    edits = F.arrow_udf(_edits, "cost bigint, audit string, turns array<struct<turn: int, role: string>>")
    edited = coded.withColumn("edits", edits("roles", "faults"))
    source = lambda edit: F.get("turns", edit["turn"])
    result = lambda edit: F.struct(
        F.coalesce(edit["role"], source(edit)["role"]).alias("role"), F.coalesce(source(edit)["text"], F.lit("")).alias("text")
    )
    return edited.select(
        F.col("conversation").alias(conversation),
        F.coalesce("gaps", F.lit(0)).cast("bigint").alias("gaps"),
        count("b").alias("blank"),
        count("d").alias("duplicate"),
        count("t").alias("truncated"),
        (F.length("roles") - 1 - legal).cast("bigint").alias("illegal"),
        "edits.cost",
        "edits.audit",
        F.transform("edits.turns", result).alias("repaired"),
    )
