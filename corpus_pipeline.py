"""Turn the documents table into packed training sequences.

``run`` applies the stages of ``STAGES`` in order.  Each gets the documents
that its predecessor kept, read from Parquet, so that a lost executor never
costs more than the current stage.  All but the last return documents with
unchanged columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import language, packing, quality, simhash
from larder.llm.storage import freeze_as_table
from larder.sources.tables import read_table


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` frozen in column ``document``, beside a ``row`` that is unique, whatever ids they have."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document"))
    return freeze_as_table(rows, "numbered")


def _without(numbered: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents of ``numbered`` less the rows in ``rejected``."""
    return numbered.join(freeze_as_table(rejected.select("row"), "rejected"), "row", "left_anti").select("document.*")


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents within the fixed limits and not outliers of their language and source."""
    numbered = _numbered(docs)
    verdicts = quality.judge(numbered.select("row", "document.text", "document.lang", "document.source"))
    return _without(numbered, verdicts.where(~F.col("kept")))


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told from their text; those without letters go, ambiguous ones stay."""
    told = language.identify_documents(docs.select("doc_id", "text", "lang", F.struct("*").alias("document")))
    return told.where(F.col("lang_pred") != language.UNDETERMINED).select("document.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; null ids come last."""
    numbered = _numbered(docs)
    key = F.struct(F.col("document.doc_id").isNull().alias("no_id"), "document.doc_id", "row").alias("key")
    groups = simhash.near_duplicates(numbered.select("row", key, "document.text"), "key")
    return _without(numbered, groups.where(F.col("row") != F.col("component_id.row")))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", good_quality),
    ("language ID", known_language),
    ("SimHash near-dedup", one_of_each_group),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table under ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = freeze_as_table(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
