"""Document operators against brute force over small rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import xxhash
from pyspark import SparkContext
from pyspark.sql import functions as F

from larder.llm import language, ngram_scores, quality, sharding, simhash
from tests.llm.conftest import TEXTS

SPACE = "[\x20\x09-\x0d]+"


def words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [w for w in re.split(SPACE, lower) if w]


def brute_fingerprint(text: str | None) -> int:
    w = words(text)
    shingles = [" ".join(w[i : i + 4]) for i in range(max(1, len(w) - 3))] if w else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_components(texts, no_texts):
    rows = {r.doc_id: r for r in simhash.near_duplicates(texts).collect()}
    assert {i: r.fingerprint for i, r in rows.items()} == {i: f"{brute_fingerprint(t):016x}" for i, t in enumerate(TEXTS)}
    assert [rows[i].component_id for i in range(5)] == [0, 0, 0, 3, 3]
    assert simhash.near_duplicates(no_texts).count() == 0


def test_grid_join_finds_every_link(spark):
    draw = random.Random(3)
    prints = {0, (1 << 64) - 1}
    for _ in range(150):
        one = draw.getrandbits(64)
        for _ in range(draw.randrange(1, 6)):
            prints.add(one)
            for bit in draw.sample(range(64), draw.randrange(1, 7)):
                one ^= 1 << bit
    prints = np.array(sorted(prints), np.uint64)
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= 4):
            a, b = group[i], group[int(j)]
            group = [min(a, b) if g in (a, b) else g for g in group]
    df = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fp bigint")
    found = {r.fp: r.group for r in simhash.similar_fingerprints(df).collect()}
    own = [found[int(p)] for p in prints.view(np.int64)]
    assert len(set(zip(own, group, strict=True))) == len(set(own)) == len(set(group)) < len(prints)


def brute_statistics(text: str | None) -> tuple[int, ...]:
    text = text or ""
    w = [x for x in re.split(SPACE, text) if x]
    lines = Counter(line for line in text.split("\n") if re.sub(SPACE, "", line))
    runs: dict[tuple, list[int]] = {}
    for i in range(len(w) - 7):
        runs.setdefault(tuple(w[i : i + 8]), []).append(i)
    repeated = {i + k for at in runs.values() if len(at) > 1 for i in at for k in range(8)}
    return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), sum(lines.values()) - len(lines), len(repeated)


def test_quality_statistics_and_outliers(spark, texts, no_texts):
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    for row in quality.judge(texts).collect():
        assert tuple(row[n] for n in names) == brute_statistics(TEXTS[row.doc_id])
        assert row.kept == (not row.base_failed) or row.distance > quality.LIMIT
    assert quality.judge(no_texts).count() == 0
    draw = random.Random(5)
    clean = [" ".join("".join(draw.choices("abcdefgh", k=draw.randrange(2, 9))) for _ in range(60)) for _ in range(200)]
    # Made up for the test: texts buried in symbols.
    spoiled = [re.sub(" ", "*** ", t) for t in clean[:30]]
    rows = [(i, t, None, "s") for i, t in enumerate(clean + spoiled)]
    judged = quality.judge(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string"))
    assert {r.doc_id for r in judged.where("not kept").collect()} == set(range(200, 230))


def test_quality_leaves_other_columns_alone(texts):
    names = ["start", "scale", "log_det", "group", "word_length", "m_0"]
    extra = texts.withColumns({name: F.concat(F.lit(name), "doc_id") for name in names}).withColumn("kept", F.lit("old"))
    judged = quality.judge(extra)
    assert judged.columns.count("kept") == 1
    rows = judged.collect()
    assert len(rows) == len(TEXTS) and all(row[name] == f"{name}{row.doc_id}" for row in rows for name in names)


def sentences(seed: int) -> list[tuple[str, str]]:
    draw = random.Random(seed)
    stock = {
        "en": "the house stands where they walk and would with this have been thinking which some other",
        "de": "das haus steht wo sie gehen und würden mit diesem gedacht haben welches einige andere nicht",
        "fr": "la maison se trouve où ils marchent et auraient avec ceci pensé que quelques autres était",
        "pl": "dom stoi gdzie oni chodzą i myśleliby z tym że niektóre inne były wszystkie przez",
        "it": "la casa si trova dove camminano e avrebbero con questo pensato che alcuni altri della",
    }
    return [(lang, " ".join(draw.choices(text.split(), k=25))) for lang, text in stock.items() for _ in range(12)]


def test_languages_are_told_apart(spark, texts, no_texts):
    rows = spark.createDataFrame(sentences(1), "lang string, text string")
    model = language.train(rows)
    unseen = spark.createDataFrame(sentences(2), "lang string, text string")
    found = language.predict(unseen, model).collect()
    assert all(r.lang == r.lang_pred and 0 < r.score <= 1 and not r.ambiguous for r in found)
    codes = {tuple(c) for c in model.code.tolist()}
    assert len(codes) == 5 and min(sum(a != b for a, b in zip(x, y, strict=True)) for x in codes for y in codes - {x}) >= 3
    odd = {r.doc_id: r for r in language.predict(texts, model).collect()}
    assert all((odd[i].lang_pred, odd[i].score) == ("und", 0.0) for i in range(3))
    assert {r.lang_pred for r in language.predict(texts, language.train(no_texts)).collect()} == {"und"}


def test_numbers_and_signs_are_no_letters(spark):
    model = language.train(spark.createDataFrame(sentences(1), "lang string, text string"))
    signs = spark.createDataFrame([("½",), ("² ³",), ("①",), ("12 _ !",), ("ⓐ9 ñ",)], "text string")
    found = {r.text: r.lang_pred for r in language.predict(signs, model).collect()}
    assert [text for text, lang in found.items() if lang != "und"] == ["ⓐ9 ñ"]


def test_scores_add_up_over_segments(spark, texts, no_texts, monkeypatch):
    whole = {r.doc_id: r for r in ngram_scores.score(texts, ngram_scores.train(texts)).collect()}
    monkeypatch.setattr(ngram_scores, "SLICE_BYTES", 10_000)
    monkeypatch.setattr(ngram_scores, "SEGMENT_BYTES", 20_000)
    counts = Counter(w for t in TEXTS for w in [*words(t), " "])
    total = sum(counts.values())
    for row in ngram_scores.score(texts, ngram_scores.train(texts)).collect():
        tokens = [*words(TEXTS[row.doc_id]), " "]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), len(tokens), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
        assert row.score < 0 and math.isclose(row.score, whole[row.doc_id].score, rel_tol=0.05, abs_tol=0.5)
    unknown = ngram_scores.score(texts, ngram_scores.train(no_texts)).collect()
    assert len(unknown) == len(TEXTS) and not any(r.n_known or r.train_tokens for r in unknown)


def test_model_stays_out_of_the_driver(texts, monkeypatch):
    def refuse(*_):
        raise AssertionError("the model grows with the corpus")

    model = ngram_scores.train(texts)
    monkeypatch.setattr(SparkContext, "broadcast", refuse)
    monkeypatch.setattr(type(model), "toLocalIterator", refuse)
    assert ngram_scores.score(texts, model).count() == len(TEXTS)


def test_filter_never_loses_a_pair():
    pairs = np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64)
    counts = np.arange(1, 5001)
    bits = ngram_scores.build_filter(pairs, counts)
    one = np.zeros(1, np.int64)
    model = ngram_scores.Segment(0, 0, 0, range(1), range(1), pairs[:0], counts[:0], bits, one, np.array([8 * len(bits)], np.uint64))
    assert (model.levels_of(pairs) >= np.floor(np.log2(counts)) + 1).all()
    assert (model.levels_of(pairs + np.uint64(1)) > 0).mean() < 0.1


def test_shards(spark, no_texts):
    rows = spark.range(4000).select((F.col("id") % 3500).alias("k"))
    weights = [1.0, 2.0, 1.0]
    found = sharding.assign_shards(rows, "k", weights).withColumn("grown", sharding.rendezvous_shard(F.col("k"), [*weights, 1.0])).collect()
    assert all(r.grown in (r.shard, 3) for r in found)
    for shard, weight in enumerate(weights):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots))) and abs(len(slots) - 1000 * weight) < 150
    assert sharding.assign_shards(no_texts, "doc_id", weights).count() == 0
