"""Personal data found in texts; every number and address here is made up for the tests."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from larder.llm import personal_data
from tests.llm.conftest import TEXTS

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

MADE_UP = [
    "a@b.c_d@e.fg x@y. @z.com é\U0001f600 first.last+tag@mail.example.org",
    "1.2.3.4.5.6.7.8 256.1.1.1 000255.0.0.1 1..2.3.4 99999999999999999999.1.1.1",
    "4111 1111 1111 1111 4111-1111-1111-1112 0000000000000 5 4-1 4111111111111111,4111111111111111",
    "+1 (988) 555-2485 +1-2 +123456789012345 +1234567890123456 +(1) 2 ++49 30 1234567.",
    "1 " * 20_000 + "9" * 50_000 + " " + "a." * 20_000 + "@" + "b.c" * 20_000,
]


def passes(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(n - 9 * (n > 9) for n in doubled) % 10 == 0
    return kind != "phone" or 9 <= len(digits) <= 15


def test_spans_equal_those_of_plain_patterns(spark, texts, no_texts):
    made_up = spark.createDataFrame(list(enumerate(MADE_UP, len(TEXTS))), "doc_id bigint, text string")
    rows = personal_data.find_personal_data(texts.select("doc_id", "text").unionByName(made_up)).collect()
    assert len(rows) == len(TEXTS) + len(MADE_UP)
    for row in rows:
        text = (TEXTS + MADE_UP)[row.doc_id] or ""
        order = {kind: i for i, kind in enumerate(PATTERNS)}
        want = sorted(
            (m.start(), order[kind], m.end()) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if passes(kind, m[0])
        )
        assert [(s.start, order[s.kind], s.end) for s in row.spans if s.kind in order] == want
    assert personal_data.find_personal_data(no_texts).count() == 0


def test_checksums_and_nearby_words_decide(spark):
    cases = [
        ("Please transfer it to GB82 WEST 1234 5698 7654 32 today", ["bank_account:22:49"]),
        ("Please transfer it to GB83 WEST 1234 5698 7654 32 today", []),
        ("DE89370400440532013000", ["bank_account:0:22"]),
        ("my social security number is 123-45-6789", ["social_security:29:40"]),
        ("order 123-45-6789", []),
        ("Call me: (988) 555-2485", ["local_phone:9:23"]),
        ("part (988) 555-2485", []),
        ("call +1 (988) 555-2485", ["phone:5:22"]),
    ]
    df = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "i int, text string")
    found = personal_data.find_personal_data(df).withColumn("spans", personal_data.spans_text(F.col("spans")))
    assert {r.i: r.spans.split(",") if r.spans else [] for r in found.collect()} == {i: want for i, (_, want) in enumerate(cases)}


def test_nearby_words_change_the_score(spark):
    texts = ["visa 4111111111111111", "4111111111111111", "invoice 4111111111111111"]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "i int, text string"))
    scores = [r.spans[0].score for r in found.orderBy("i").collect()]
    assert scores == sorted(scores, reverse=True) and len(set(scores)) == 3


def test_other_columns_stay(spark, texts):
    names = ["email_found", "others", "a.b", "start"]
    extra = texts.select("doc_id", "text", *(F.lit(name).alias(name) for name in names), F.lit(1).alias("spans"))
    found = personal_data.find_personal_data(extra)
    assert found.columns == ["doc_id", *names, "spans"]
    assert all(list(row)[1:5] == names for row in found.collect())
