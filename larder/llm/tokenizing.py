"""Whole texts to token ids, at the speed of a dictionary.

Most words of a text have been seen before, and tokenizers that split text
at spaces give a word the same ids wherever it stands.  ``PieceCache`` cuts
a text at its spaces, looks the pieces up and hands only new ones to the
tokenizer.  Ids are packed as little-endian unsigned 32-bit integers, so a
text's ids are its pieces' bytes, joined.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Collection, Iterable, Iterator
from functools import lru_cache
from itertools import chain, filterfalse, pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

ENCODE_MANY = Callable[[list[str]], list[bytes]]

# Bytes of new entries after which the older half of a cache is dropped, what an entry takes besides its text and ids,
# and characters of text handled at once.
CACHE_BYTES = 128_000_000
ENTRY_BYTES = 180
BLOCK_CHARS = 2_000_000
# Words handed to a tokenizer as one text, and texts encoded at once: what the library returns takes much more room than ids.
LINE_WORDS = 256
TEXTS_AT_ONCE = 64

# A space between white space belongs to a run that a tokenizer reads as a whole.
_INSIDE_RUN = re.compile(r" (?<=\s )\s")
# Latin letters and an ASCII character that is none: tokenizers always split between them.
_WORD_AND_TAIL = re.compile(r"([A-Za-zÀ-ÖØ-öø-ɏ]+)([\x00-@\[-`{-\x7f].*)", re.DOTALL)
# Marks that join with some small letters but not with their capitals: texts with them keep their capitals.
_JOINING_MARKS = "[\u0300-\u036f]"


class Cache(dict):
    """A dictionary that keeps what was used lately: entries live on when they are asked for again.

    It holds ``limit`` bytes twice, and what one block of text adds.
    """

    def __init__(self, limit: int):
        super().__init__()
        self.limit, self.size = limit, 0
        self.older: dict[str, bytes] = {}

    def learn(self, keys: Collection[str], values: Collection[bytes]) -> None:
        """Add entries and count their bytes."""
        self.update(zip(keys, values, strict=True))
        self.size += ENTRY_BYTES * len(keys) + sum(map(len, keys)) + sum(map(len, values))

    def make_room(self) -> None:
        """Let a full cache grow old; what is not asked for until the next time is dropped."""
        if self.size > self.limit:
            self.older = dict(self)
            self.clear()
            self.size = 0

    def lacks(self, keys: Iterable[str]) -> set[str]:
        """Bring back older entries among ``keys`` and return those that are unknown.

        Unlike a set's ``difference``, this never walks through all entries.
        """
        absent = set(filterfalse(self.__contains__, keys))
        back = absent.intersection(self.older) if self.older else set()
        self.learn(back, [self.older[key] for key in back])
        return absent - back


class PieceCache:
    """Encodes texts piece by piece; pieces start with the space before a word.

    A new piece is cut once more where its first letters end, as its word
    may be known from places with other punctuation.  ``encode_words`` may
    give a faster way for words of letters alone, each after a space.  With
    ``lower``, for tokenizers that ignore case, A-Z and a-z share entries.
    """

    def __init__(
        self, encode_many: ENCODE_MANY, limit: int = CACHE_BYTES, encode_words: ENCODE_MANY | None = None, lower: bool = False
    ):
        self.encode_many = encode_many
        self.encode_words = encode_words or (lambda words: encode_many([" " + word for word in words]))
        self.lower = lower
        self.words = Cache(limit)
        self.tails = Cache(limit // 4)

    def _learn(self, pieces: Iterable[str]) -> None:
        new = self.words.lacks(pieces)
        cut = {m[0]: m.groups() for m in map(_WORD_AND_TAIL.fullmatch, filterfalse(str.isalpha, new)) if m}
        words = new.difference(cut) | self.words.lacks(word for word, _ in cut.values())
        self.tails.make_room()
        tails = list(self.tails.lacks(tail for _, tail in cut.values()))
        letters = list(filter(str.isalpha, words))
        others = [" " + word for word in filterfalse(str.isalpha, words)]
        self.words.learn(letters, self.encode_words(letters))
        self.words.learn([other[1:] for other in others], self.encode_many(others))
        self.tails.learn(tails, self.encode_many(tails))
        self.words.learn(list(cut), [self.words[word] + self.tails[tail] for word, tail in cut.values()])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text, equal to encoding it whole."""
        whole = [_INSIDE_RUN.search(text) is not None for text in texts]
        firsts = self.encode_many([t if run else t.partition(" ")[0] for t, run in zip(texts, whole, strict=True)])
        rest = pa.array(["" if run else t for t, run in zip(texts, whole, strict=True)], pa.large_string())
        if self.lower:
            rest = pc.if_else(pc.match_substring_regex(rest, _JOINING_MARKS), rest, pc.ascii_lower(rest))
        split = pc.split_pattern(rest, " ")
        # Equal pieces of a block are looked up once; ids of first pieces, which follow no space, stand behind the others.
        pieces = split.values.dictionary_encode()
        starts = split.offsets.to_numpy()
        places = pieces.indices.to_numpy().copy()
        places[starts[:-1]] = len(pieces.dictionary) + np.arange(len(texts))
        used = np.zeros(len(pieces.dictionary) + len(texts), bool)
        used[places] = True
        used = used.tolist()
        names = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.words.make_room()
        found = list(map(self.words.get, names))
        new = [k for k, ids in enumerate(found) if ids is None and used[k]]
        self._learn([names[k] for k in new])
        for k in new:
            found[k] = self.words[names[k]]
        ids = pa.array(found + firsts, pa.large_binary())
        return pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids.take(pa.array(places))), pa.scalar(b"", ids.type)).to_pylist()

    def encode_blocks(self, texts: pa.Array) -> Iterator[list[bytes]]:
        """The packed ids of an Arrow array of texts, a bounded block at a time; null counts as empty."""
        block: list[str] = []
        size = 0
        for text in texts:
            block.append(text.as_py() or "")
            size += len(block[-1])
            if size >= BLOCK_CHARS:
                yield self.encode(block)
                block, size = [], 0
        yield self.encode(block)
        # Arrow would keep the room of the largest block for as long as the worker lives.
        pa.default_memory_pool().release_unused()

    def encode_array(self, texts: pa.Array) -> Iterator[bytes]:
        """The packed ids of each text of an Arrow array."""
        return chain.from_iterable(self.encode_blocks(texts))


@lru_cache(maxsize=2)
def library_cache(definition: str) -> PieceCache:
    """A cache before the tokenizers library; kept by the worker process from task to task.

    Strings of special tokens in a text are ordinary text.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True

    def encode_many(texts: list[str]) -> list[bytes]:
        found: list[bytes] = []
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            encoded = tokenizer.encode_batch_fast(texts[at : at + TEXTS_AT_ONCE], add_special_tokens=False)
            found += [struct.pack(f"<{len(ids)}I", *ids) for ids in (e.ids for e in encoded)]
        return found

    # Tokens that start or end a word tell the words of a line apart.
    vocabulary = tokenizer.get_vocab()
    ends_marked = any(token.endswith("</w>") for token in vocabulary)
    edge = np.zeros(max(vocabulary.values()) + 1, bool)
    edge[[i for token, i in vocabulary.items() if (token.endswith("</w>") if ends_marked else token.startswith("Ġ"))]] = True

    def encode_words(words: list[str]) -> list[bytes]:
        found: list[bytes] = []
        for at in range(0, len(words), LINE_WORDS):
            line = words[at : at + LINE_WORDS]
            (encoding,) = tokenizer.encode_batch_fast([" " + " ".join(line)], add_special_tokens=False)
            ids = np.array(encoding.ids, "<u4")
            edges = np.flatnonzero(edge[ids])
            if len(edges) != len(line):
                # A word has several parts for this tokenizer, or the vocabulary marks none.
                found += encode_many([" " + word for word in line])
                continue
            cuts = (4 * (edges + 1 if ends_marked else edges)).tolist()
            cuts = [0, *cuts] if ends_marked else [*cuts, 4 * len(ids)]
            packed = ids.tobytes()
            found += [packed[a:b] for a, b in pairwise(cuts)]
        return found

    ignores_case = encode_many(list(ascii_uppercase)) == encode_many(list(ascii_lowercase))
    return PieceCache(encode_many, encode_words=encode_words, lower=ignores_case)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_definition(path: str):
    """A tokenizer's JSON definition, broadcast: its size is that of the vocabulary file."""
    with open(path, encoding="utf-8") as file:
        return SparkContext.getOrCreate().broadcast(file.read())


def token_ids(text: Column, definition) -> Column:
    """Packed ids of ``text`` by a broadcast tokenizer definition; null text gives no ids."""

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = library_cache(definition.value)
        for texts in batches:
            for ids in cache.encode_blocks(texts):
                yield pa.array(ids, pa.binary())

    return encode(text)
