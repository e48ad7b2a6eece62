r"""Spans of personal data in whole texts.

Each kind of data has a rule (``RULES``).  Its regular expression proposes
spans, its check confirms them (the Luhn sum of card numbers, the mod-97
remainder of bank accounts, the range of address parts), and words close to
a span raise or lower its score.  Kinds whose form says enough are always
reported; the others, such as a phone number without a country code, need
the score.

Only built-in expressions are used.  Spark's functions return matches
without their places, so each text is also split at the matches; running
sums over the lengths of both give the places.  The patterns never go back
over text that they read, so very long texts take time in proportion:
``\G`` and the look-behinds start an attempt only where a run of characters
starts or the last match ended.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources.tables import read_table

#: Score from which spans of the kinds that need one are reported.
MIN_SCORE = 0.5
#: What words near a span add to its score, or take from it.
CONTEXT = 0.3
#: Characters before and after a span in which those words count.
BEFORE, AFTER = 50, 25


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_card(match: Column) -> Column:
    return F.length(_digits(match)).between(12, 19) & F.call_function("luhn_check", _digits(match))


def _is_account(match: Column) -> Column:
    """The account number, its first four characters moved to the end and letters read as 10 to 35, leaves 1 by 97."""
    compact = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(compact, 5, 40), F.substring(compact, 1, 4))
    values = F.transform(F.split(moved, ""), lambda c: F.conv(c, 36, 10).cast("int"))
    remainder = F.aggregate(values, F.lit(0), lambda r, v: (r * F.when(v > 9, 100).otherwise(10) + v) % 97)
    return F.length(compact).between(15, 34) & (remainder == 1)


class Rule(NamedTuple):
    """How one kind of personal data is found; ``always`` kinds are reported whatever their score."""

    kind: str
    pattern: str
    confirmed: Callable[[Column], Column]
    trust: float
    always: bool
    near: str
    cue: str = "[0-9]"


_PHONE_WORDS = r"\b(?:phone|tel|telephone|call|mobile|cell|fax|whatsapp|telefon|handy|anruf|téléphone|appelez|teléfono|llame)\b"

RULES = [
    Rule(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
        0.8,
        True,
        r"\b(?:e-?mail|mail|contact|write|courriel|correo|kontakt)\b",
        "@",
    ),
    Rule(
        "ip",
        r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda match: match.rlike(r"\A(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|\z)){4}\z"),
        0.6,
        True,
        r"\b(?:ip|address|host|login|client|adresse|dirección)\b",
    ),
    Rule(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        _is_card,
        0.7,
        True,
        r"\b(?:card|visa|mastercard|amex|credit|debit|carte|karte|tarjeta)\b",
    ),
    Rule(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: F.length(_digits(match)).between(9, 15),
        0.6,
        True,
        _PHONE_WORDS,
        r"\+",
    ),
    Rule(
        "bank_account",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[0-9]{1,3})?)(?![A-Za-z0-9])",
        _is_account,
        0.6,
        False,
        r"\b(?:iban|account|bank|transfer|compte|konto|cuenta)\b",
    ),
    Rule(
        "social_security",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        lambda match: F.lit(True),
        0.3,
        False,
        r"\b(?:ssn|social security|taxpayer|tax id)\b",
    ),
    Rule(
        "local_phone",
        r"(?<![0-9+().-][\x20().-]{0,3})(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
        lambda match: F.lit(True),
        0.3,
        False,
        _PHONE_WORDS,
    ),
]

#: Words that make numbers something else than personal data.
OTHER_USES = r"\b(?:version|release|order|invoice|isbn|serial|part|model|example|commande|bestellung|pedido)\b"


def _running_sum(values: Column) -> Column:
    """Sum of each element and all before it, by adding the element 1, 2, 4, ... places before."""
    strides = F.filter(F.array(*(F.lit(1 << i) for i in range(31))), lambda stride: stride < F.size(values))

    def add(sums: Column, stride: Column) -> Column:
        before = F.slice(F.concat(F.array_repeat(F.lit(0), stride), sums), 1, F.size(sums))
        return F.zip_with(sums, before, lambda a, b: a + b)

    return F.aggregate(strides, values, add)


def _spans(order: int, rule: Rule, min_score: float) -> Column:
    """The confirmed matches of a rule with their places and scores."""

    def span(match: Column, i: Column) -> Column:
        gaps, end = f"{rule.kind}_gaps", F.get(f"{rule.kind}_ends", i)
        near = F.lower(F.concat_ws(" ", F.get(gaps, i)["tail"], F.get(gaps, i + 1)["head"]))
        change = F.when(near.rlike(rule.near), CONTEXT).when(near.rlike(OTHER_USES), -CONTEXT).otherwise(0.0)
        score = F.round(F.lit(rule.trust) + change, 2)
        fields = (end - F.length(match)).alias("start"), F.lit(order).alias("order"), end.alias("end"), score.alias("score")
        return F.when(rule.confirmed(match), F.struct(*fields))

    found = F.array_compact(F.transform(f"{rule.kind}_found", span))
    return F.coalesce(found if rule.always else F.filter(found, lambda s: s["score"] >= min_score), F.array())


def find_personal_data(df: DataFrame, text: str = "text", min_score: float = MIN_SCORE) -> DataFrame:
    """``df`` without its text, with ``spans``: kind, start, end and score of each piece of personal data.

    Places count code points from 0, ends are exclusive.  Spans are sorted
    by start, then in the order of ``RULES``; those of one kind don't
    overlap.  A null or empty text has none.  Repeated rows and other
    columns stay; a column named ``spans`` is replaced.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in df.columns if c not in (text, "spans")] or [F.lit(None).alias("none")])
    found = df.select(others.alias("others"), F.col(text).alias("text"))
    matches, gaps = {}, {}
    for rule in RULES:
        edges = lambda gap: F.struct(F.length(gap).alias("n"), F.left(gap, F.lit(AFTER)).alias("head"), F.right(gap, F.lit(BEFORE)).alias("tail"))
        hinted = F.col("text").rlike(rule.cue)
        matches[f"{rule.kind}_found"] = F.when(hinted, F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0)))
        gaps[f"{rule.kind}_gaps"] = F.when(F.size(f"{rule.kind}_found") > 0, F.transform(F.split("text", rule.pattern), edges))
    found = found.withColumns(matches).withColumns(gaps).drop("text")
    ends = {}
    for rule in RULES:
        lengths = F.zip_with(f"{rule.kind}_gaps", f"{rule.kind}_found", lambda gap, match: gap["n"] + F.coalesce(F.length(match), F.lit(0)))
        ends[f"{rule.kind}_ends"] = _running_sum(lengths)
    found = found.withColumns(ends)
    spans = [_spans(order, rule, min_score) for order, rule in enumerate(RULES)]
    kinds = F.array(*(F.lit(rule.kind) for rule in RULES))
    named = lambda s: F.struct(F.get(kinds, s["order"]).alias("kind"), s["start"], s["end"], s["score"])
    found = found.select("others", F.transform(F.sort_array(F.flatten(F.array(*spans))), named).alias("spans"))
    return found.select(*(F.col("others")[c].alias(c) for c in df.columns if c not in (text, "spans")), "spans")


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of the personal data in every document."""
    found = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    sure = [rule.kind for rule in RULES if rule.always]
    of = lambda *kinds: F.filter("spans", lambda span: span["kind"].isin(*kinds))
    counts = [F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in sure]
    digest = F.sha2(spans_text(of(*sure)), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, spans_text(F.col("spans")).alias("spans"))
