"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written and read back before the next stage.  All but the last return the
columns of ``documents``.  ``folder`` holds the labels to learn from.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialspark.llm import exact_dedup, jaccard_join, language_id, packing, toxicity
from socialspark.session import cut_lineage
from socialspark.sources.tables import read_table

TOXIC_FROM = 0.7
ROW = "document"


def _as_one_column(docs: DataFrame) -> DataFrame:
    """The text, and beside it the whole row, so that no new column can take the place of an old one."""
    return docs.select("text", F.struct(*docs.columns).alias(ROW))


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose language can be told."""
    found = language_id.identify_languages(_as_one_column(docs), language_id.fit_dictionaries(docs), keep=[ROW])
    return found.where("NOT rejected").select(f"{ROW}.*")


def harmless(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that do not look toxic."""
    model = toxicity.fit(docs, read_table(spark, folder, "labels"))
    return toxicity.score_toxicity(_as_one_column(docs), model, keep=[ROW]).where(F.col("score") < TOXIC_FROM).select(f"{ROW}.*")


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of documents that are equal but for white space, and one of each repeated row."""
    kept = _without(docs, exact_dedup.exact_copies(docs).where("NOT kept"))
    again = cut_lineage(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    return (kept.join(again, "doc_id", "left_anti").select(docs.columns)
            .unionByName(kept.join(again, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first of each group of near duplicates."""
    return _without(docs, jaccard_join.near_duplicates(docs).where("doc_id <> component_id"))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(cut_lineage(dropped.select("doc_id")), "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Assign the remaining documents to training sequences."""
    return packing.pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("toxicity", harmless),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder))
    return docs
