"""Language identification with error-correcting output codes.

Every language gets a codeword, a row of a Hadamard matrix: any two differ
in half of their bits.  For each bit one binary classifier tells, from a
text's byte n-grams, whether the text's language has the bit set.  It sums
log-odds learned from the n-grams of all labelled texts (naive Bayes on
hashed n-grams).  Decoding weighs each classifier's loss by its confidence
and takes the nearest codeword; one classifier may err without harm.  If
two codewords are about equally near, the text is flagged as ambiguous.

Counting covers all labelled texts.  Each task sums counts for its own
texts, so the shuffle holds one row of counts per task and language and the
model one number per n-gram bucket and bit, whatever the size of the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.folds import held_out
from larder.sources.tables import read_table

NGRAMS = (2, 3, 4)
BUCKET_BITS = 16
SMOOTHING = 0.5
#: Bytes of text that are turned into n-grams at once.
BLOCK_BYTES = 1 << 20
#: Score below which a text counts as ambiguous: its two nearest codewords are almost equally near.
AMBIGUOUS = 0.1

UNDETERMINED = "und"
_SPREAD = np.uint32(2_654_435_761)


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Hash buckets of all n-grams of a text's lower-cased UTF-8 bytes, block by block."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8)
    overlap = max(NGRAMS) - 1
    for at in range(0, len(data), BLOCK_BYTES):
        block = data[at : at + BLOCK_BYTES + overlap].astype(np.uint32)
        gram = block
        for n in range(2, max(NGRAMS) + 1):
            gram = (gram[:-1] << np.uint32(8)) | block[n - 1 :]
            if n in NGRAMS:
                yield ((gram[:BLOCK_BYTES] + np.uint32(n)) * _SPREAD) >> np.uint32(32 - BUCKET_BITS)


def codewords(languages: int) -> np.ndarray:
    """A codeword of -1 and 1 per language, by Sylvester's construction, without bits that are alike for all."""
    code = np.ones((1, 1), np.int8)
    while len(code) < max(8, languages):
        code = np.block([[code, code], [code, -code]])
    code = code[:languages]
    return code[:, np.abs(code.sum(axis=0)) < languages] if languages > 1 else code[:, :1]


@dataclass
class Model:
    """Languages, their codewords, and per n-gram bucket the log-odds of each bit.

    Log-odds are scaled so that the n-grams of the training texts average
    1 or -1 for each bit.
    """

    languages: list[str]
    code: np.ndarray
    log_odds: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and score of one text; ``und`` and 0 without letters or without learned languages."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        votes, grams = np.zeros(self.code.shape[1]), 0
        for buckets in ngram_buckets(text):
            votes += self.log_odds[buckets].sum(axis=0, dtype=np.float64)
            grams += len(buckets)
        # A hinge loss per bit, weighted by how sure its classifier is of this text.
        margin = votes / grams
        weight = np.abs(margin) / max(np.abs(margin).sum(), 1e-9)
        loss = np.append(np.maximum(0, 1 - self.code * margin) @ weight, 2.0)
        best, second = np.argsort(loss, kind="stable")[:2]
        return self.languages[best], float((loss[second] - loss[best]) / (loss[second] + loss[best]))


def train(df: DataFrame, text: str = "text", language: str = "lang") -> Model:
    """Learn from every row with a text and a language; without such rows, all predictions are ``und``."""
    labelled = df.where(F.col(text).isNotNull() & F.col(language).isNotNull())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for value, lang in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                row = sums.setdefault(lang, np.zeros(1 << BUCKET_BITS, np.int64))
                for buckets in ngram_buckets(value.as_py()):
                    row += np.bincount(buckets, minlength=1 << BUCKET_BITS)
        for lang, row in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang], "counts": [row.tobytes()]})

    def add(key: tuple, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for part in parts:
            for counts in part["counts"]:
                total += np.frombuffer(counts, np.int64)
        yield pd.DataFrame({"lang": [key[0]], "counts": [total.tobytes()]})

    schema = "lang string, counts binary"
    partial = labelled.select(text, language).mapInArrow(count, schema)
    rows = sorted(partial.groupBy("lang").applyInPandas(add, schema).collect())
    if not rows:
        return Model([], np.ones((0, 1), np.int8), np.zeros((1 << BUCKET_BITS, 1), np.float32))
    counts = np.stack([np.frombuffer(row.counts, np.int64) for row in rows]).astype(np.float64)
    share = (counts + SMOOTHING) / (counts + SMOOTHING).sum(axis=1, keepdims=True)
    code = codewords(len(rows))
    if len(rows) == 1:
        return Model([rows[0].lang], code, np.ones((1 << BUCKET_BITS, 1), np.float32))
    side = lambda bit: np.log((bit / bit.sum(axis=0)).T @ share)
    log_odds = (side(code > 0) - side(code < 0)).T
    usual = np.abs(share @ log_odds).mean(axis=0)
    return Model([row.lang for row in rows], code, (log_odds / np.maximum(usual, 1e-9)).astype(np.float32))


def predict(df: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` to every row, from its whole text alone.

    A text that is null, empty or without letters is ``und`` with score 0
    and counts as ambiguous.  Columns with the new names are replaced.
    """
    # Buckets times bits: bounded by the number of languages.
    shared = SparkContext.getOrCreate().broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [shared.value.predict(value.as_py()) for value in texts]
            names, scores = zip(*found, strict=True) if found else ((), ())
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    kept = df.drop("lang_pred", "score", "ambiguous")
    return kept.withColumn("_found", identify(F.col(text))).select(
        *kept.columns, "_found.*", (F.col("_found.score") < AMBIGUOUS).alias("ambiguous")
    )


def identify_documents(documents: DataFrame) -> DataFrame:
    """Predict every document's language, learning from two thirds of the labelled ones."""
    split = documents.withColumn("held_out", held_out("doc_id", 3, 1))
    return predict(split, train(split.where(~F.col("held_out"))))


def run_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return identify_documents(documents).select("doc_id", "held_out", "lang_pred", "score", "ambiguous")
