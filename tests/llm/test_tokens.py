"""Token ids against the tokenizer libraries, and round trips through files and sequences."""

from __future__ import annotations

import os
import random
import struct
from collections import defaultdict
from functools import cache
from types import SimpleNamespace

import pyarrow as pa
import pytest
import tiktoken
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larder.llm import byte_bpe, packing, token_files
from larder.llm.storage import fresh_path
from larder.llm.tokenizing import library_cache, read_definition, tokenizer_file
from tests.llm.conftest import TEXTS

ALPHABET = " \n\t\x1c 　abcxSst019.,!?'-éÜß漢𝒳́٣"


def unpack(packed) -> list[int]:
    return list(struct.unpack(f"<{len(packed) // 4}I", packed))


@pytest.fixture(scope="module")
def reference():
    with open(tokenizer_file(byte_bpe.RANK_FILE), "rb") as file:
        ranks = byte_bpe.parse_ranks(file.read())
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), byte_bpe.ByteBpe(ranks)


@cache
def library(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


@settings(max_examples=300, deadline=None)
@given(text=st.text(alphabet=ALPHABET, max_size=30))
def test_rank_queue_merges_like_the_library(reference, text):
    encoding, own = reference
    assert unpack(byte_bpe.PieceCache(own.encode_many).encode([text])[0]) == encoding.encode_ordinary(text)


def test_one_long_word_merges_like_the_library(reference):
    encoding, own = reference
    word = "ab" * 20_000 + "xyz" * 9_000
    assert own.merge(word.encode()) == encoding.encode_ordinary(word)


@pytest.mark.parametrize("name", [token_files.TOKENIZER, packing.TOKENIZER])
@settings(max_examples=300, deadline=None)
@given(text=st.text(alphabet=ALPHABET, max_size=30))
def test_cached_pieces_equal_whole_texts(name, text):
    with open(tokenizer_file(name), encoding="utf-8") as file:
        cache = library_cache(file.read())
    assert unpack(cache.encode([text])[0]) == library(name).encode(text, add_special_tokens=False).ids


def test_encode_and_decode(texts, no_texts, reference):
    ranks = byte_bpe.read_ranks(tokenizer_file(byte_bpe.RANK_FILE))
    rows = byte_bpe.decode(byte_bpe.encode(texts, ranks), ranks).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert unpack(row.ids) == reference[0].encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    assert byte_bpe.encode(no_texts, ranks).count() == 0


def test_one_python_step_encodes_and_decodes(texts, no_texts, reference):
    ranks = byte_bpe.read_ranks(tokenizer_file(byte_bpe.RANK_FILE))
    both = byte_bpe.encode_and_decode(texts.withColumn("ids", F.lit("old")), ranks).select("text", F.sha2("ids", 256), "ids", "decoded")
    assert both._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    rows = both.collect()
    assert sorted(row.text or "" for row in rows) == sorted(text or "" for text in TEXTS)
    for row in rows:
        assert unpack(row.ids) == reference[0].encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    assert byte_bpe.encode_and_decode(no_texts, ranks).count() == 0


def test_documents_are_encoded_in_one_python_step(spark, texts, tmp_path):
    texts.write.parquet(str(tmp_path / "documents.parquet"))
    plan = byte_bpe.run_byte_bpe(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_token_files_give_back_every_document(spark, texts, no_texts, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT_IDS", 50)
    definition = read_definition(tokenizer_file(token_files.TOKENIZER))
    path = fresh_path(spark, "test")
    token_files.write_token_files(texts, path, definition)
    tokenizer, start = library(token_files.TOKENIZER), 0
    for row, text in zip(token_files.read_token_files(spark, path).orderBy("key").collect(), TEXTS, strict=True):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row.start, unpack(row.ids)) == (start, want)
        start += len(want)
    empty = fresh_path(spark, "test")
    token_files.write_token_files(no_texts, empty, definition)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_token_files_keep_documents_without_a_key(spark, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT_IDS", 8)
    rows = [(None, "one two"), (-1, "three"), (None, ""), (0, "four"), (None, "five six seven"), (8, None)]
    path = fresh_path(spark, "test")
    definition = read_definition(tokenizer_file(token_files.TOKENIZER))
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1), path, definition)
    tokenizer = library(token_files.TOKENIZER)
    want = [(key, tokenizer.encode(text or "", add_special_tokens=False).ids + [0]) for key, text in rows]
    found = token_files.read_token_files(spark, path).orderBy("start").collect()
    assert [row.key for row in found] == [None, None, None, -1, 0, 8]
    assert sorted((str(row.key), unpack(row.ids)) for row in found) == sorted((str(key), ids) for key, ids in want)
    held = spark.read.parquet(path).where("first_key <= -1 and last_key >= -1")
    assert -1 in [key for row in held.collect() for key, _, _ in token_files.unpack_segment(bytes(row.segment))]


def test_sequences_hold_every_token_once(texts, no_texts):
    definition = read_definition(tokenizer_file(packing.TOKENIZER))
    pieces = packing.cut_documents(texts, definition, capacity=512)
    packed = packing.pack(pieces, 512)
    tokenizer, ids = library(packing.TOKENIZER), defaultdict(list)
    sequences = {row.sequence_id: unpack(row.ids) for row in packing.sequences(packed).collect()}
    for row in sorted(packed.collect(), key=lambda r: (r.doc_id, r.piece)):
        assert row.start == len(ids[row.doc_id])
        assert sequences[row.sequence_id][row.offset : row.offset + row.length] == unpack(row.ids)
        ids[row.doc_id] += unpack(row.ids)
    for i, text in enumerate(TEXTS):
        assert ids[i] == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    assert max(map(len, sequences.values())) <= 512
    assert sum(map(len, sequences.values())) == sum(map(len, ids.values()))
    assert packing.pack(packing.cut_documents(no_texts, definition)).count() == 0


@settings(max_examples=60, deadline=None)
@given(lengths=st.lists(st.integers(1, 99), min_size=1, max_size=60))
def test_an_epoch_never_does_worse_than_best_fit(lengths):
    groups = packing.evolve(lengths, [], 100, seed=1)
    assert sorted(i for group in groups for i in group) == list(range(len(lengths)))
    assert all(sum(lengths[i] for i in group) <= 100 for group in groups)
    order = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    assert -(-sum(lengths) // 100) <= len(groups) <= len(packing.best_fit([], order, lengths, 100))


def test_crossings_find_the_packing(texts, monkeypatch):
    crossed = []
    cross = packing.cross
    monkeypatch.setattr(packing, "cross", lambda *args: crossed.append(args) or cross(*args))
    draw = random.Random(3)
    lengths = [min(4095, int(draw.lognormvariate(5.6, 1.1)) + 2) for _ in range(1000)]
    start = packing.in_order(list(range(len(lengths))), lengths, 4096)
    groups = packing.evolve(lengths, [], 4096, seed=5)
    assert len(crossed) > 0 and len(groups) == -(-sum(lengths) // 4096) < len(start)
    # Best fit by length needs 5 groups here: crossings find the 4 full ones.
    hard = [40, 5, 55, 30, 15, 55, 20, 60, 20, 20, 40, 40]
    by_length = sorted(range(len(hard)), key=lambda i: -hard[i])
    assert len(packing.best_fit([], by_length, hard, 100)) == 5
    assert len(packing.evolve(hard, [], 100, seed=1)) == 4


def test_pieces_keep_columns_with_any_name(texts):
    pieces = texts.select(F.lit(7).cast("bigint").alias("length"), F.col("doc_id").alias("row"), F.lit("x").alias("bin"))
    packed = packing.pack(pieces, 20)
    assert sorted(r.row for r in packed.collect()) == list(range(len(TEXTS))) and packed.select("sequence_id").distinct().count() == len(TEXTS) // 2


def test_cache_keeps_to_its_bytes():
    cache = byte_bpe.PieceCache(lambda texts: [text.encode() for text in texts], limit=200_000)
    for i in range(200):
        text = " ".join(f"word{i}x{k}" for k in range(300))
        assert cache.encode([text]) == [text.encode()]
        held = sum(len(k) + len(v) + 180 for part in (cache.words, cache.words.older) for k, v in part.items())
        assert held < 2 * 200_000 + 600 * 250


@pytest.mark.parametrize("name", [token_files.TOKENIZER, packing.TOKENIZER])
def test_new_words_are_encoded_in_lines(name):
    with open(tokenizer_file(name), encoding="utf-8") as file:
        cache = library_cache.__wrapped__(file.read())
    alone = []
    encode_many = cache.encode_many
    cache.encode_many = lambda texts: alone.extend(texts) or encode_many(texts)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)] + ["ключ", "鍵", "ǅ", "鍵1", "x\ny", "it's", ""]
    texts = [" ".join(words), "", "one", " " + " ".join(reversed(words)), "a \n b"]
    assert [unpack(ids) for ids in cache.encode(texts)] == [library(name).encode(t, add_special_tokens=False).ids for t in texts]
    assert " waa" not in alone and " 鍵1" in alone
    # The lower case of the first letter is two characters, and one of them is no letter.
    assert unpack(cache.encode(["x İzmir yol"])[0]) == library(name).encode("x İzmir yol", add_special_tokens=False).ids


def test_words_in_capitals_are_encoded_once():
    with open(tokenizer_file(packing.TOKENIZER), encoding="utf-8") as file:
        cache = library_cache.__wrapped__(file.read())
    learned = []
    encode_words = cache.encode_words
    cache.encode_words = lambda words: learned.extend(words) or encode_words(words)
    # Small h, t, w and j join with the marks that follow; their capitals don't.
    texts = ["a Zebra zebra ZEBRA, zEBRA", "a H\u0331 T\u0308a W\u030a J\u030c H\u0325\u0331 h\u0331", "a IT'S it's É é İ"]
    assert [unpack(ids) for ids in cache.encode(texts)] == [
        library(packing.TOKENIZER).encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [word for word in learned if word.lower() == "zebra"] == ["zebra"]


def test_encoding_takes_little_memory_besides_the_cache(monkeypatch):
    sizes, released = [], []

    class Watched:
        """A tokenizer that notes how many characters it is given at once."""

        def __init__(self, definition):
            self.inner = Tokenizer.from_str(definition)
            self.get_vocab = self.inner.get_vocab

        def encode_batch_fast(self, given, **options):
            sizes.append(sum(map(len, given)))
            return self.inner.encode_batch_fast(given, **options)

    monkeypatch.setattr(tokenizers, "Tokenizer", SimpleNamespace(from_str=Watched))
    monkeypatch.setattr(pa, "default_memory_pool", lambda: SimpleNamespace(release_unused=lambda: released.append(True)))
    with open(tokenizer_file(packing.TOKENIZER), encoding="utf-8") as file:
        encoder = library_cache.__wrapped__(file.read())
    letters = [f"x{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}" for i in range(3000)]
    texts = [f"a{gap}b {'word' * 20} n{i} {word}" for gap in ("  ", " ") for i, word in enumerate(letters)]
    expected = [library(packing.TOKENIZER).encode(text, add_special_tokens=False).ids for text in texts]
    assert [unpack(ids) for ids in encoder.encode_array(pa.array(texts))] == expected
    assert max(sizes) < 10_000 and released


def test_vocabulary_folder_is_a_parameter(tmp_path):
    assert tokenizer_file("a.json", str(tmp_path)) == os.path.join(tmp_path, "a.json")
