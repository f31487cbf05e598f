"""The text operators applied to the tables of a folder.

Every function takes ``(spark, folder)`` and reads its whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialspark.llm import (exact_dedup, jaccard_join, language_id, language_model, packing, page_text, repeated_lines,
                             sentencepiece_codec, text_search, token_records, toxicity, vector_search)
from socialspark.llm.common import crc_fold
from socialspark.session import cut_lineage, scratch_path
from socialspark.sources.tables import read_table


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, root, "documents")
    held_out = crc_fold("doc_id", 4) == 2
    dictionaries = language_id.fit_dictionaries(docs.where(~held_out))
    return (language_id.identify_languages(docs, dictionaries)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The training sequence and place of every document, in sequences of 2048 words."""
    return packing.pack_documents(read_table(spark, root, "documents"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy of it that stays."""
    return exact_dedup.exact_copies(read_table(spark, root, "documents"))


def document_token_records(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write every document's token ids to record files and read them back.

    Files and index go to a new folder under the checkpoint folder.  The
    tokenizer defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = scratch_path(spark, "tokens")
    index = cut_lineage(token_records.write_records(read_table(spark, root, "documents"), folder, tokenizer_file))
    records = token_records.read_records(token_records.with_starts(index), folder)
    return records.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    return vector_search.nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability under a model learned from six sevenths of them."""
    docs = read_table(spark, root, "documents")
    held_out = crc_fold("doc_id", 7) == 2
    return (language_model.score_texts(docs, ~held_out)
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                    "base_score", "score"))


def shingle_links(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the smallest id among its near duplicates."""
    return jaccard_join.near_duplicates(read_table(spark, root, "documents"))


def document_pieces(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Every document as subword pieces, and the text that these pieces give back.

    The model defaults to ``piece_bpe_32k.model`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = sentencepiece_codec.encode_documents(read_table(spark, root, "documents"), model_file)
    return (sentencepiece_codec.decode_documents(encoded, model_file)
            .select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", "text"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, learned from two thirds of the labels."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = crc_fold("doc_id", 3) == 1
    model = toxicity.fit(docs, labels.where(~held_out))
    return (toxicity.score_toxicity(docs, model)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    texts = page_text.main_texts(read_table(spark, root, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that suit each benchmark item best."""
    return text_search.rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text, as a digest, after dropping lines that five or more documents share."""
    kept = repeated_lines.drop_repeated_lines(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
