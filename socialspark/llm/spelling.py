"""Groups spelling variants: words one edit apart, led by the more frequent one.

Two words that differ by one inserted, deleted or replaced character share a
chunk: cut the shorter one in two, and the edit leaves one half alone.  The
other word holds that half at the same place, or one place on if it is longer.
So the shorter word sends its two chunks, the longer one its pieces at those
places, and equal ones meet in a join.  What is left of both words beside the
chunk again differs by one edit, so it is cut the same way once more.  Without
this, every pair of words with a common beginning or ending would be compared.
An edit distance then decides about each pair that met.

A table of words takes many times the memory of its file, all the more once its
chunks are listed.  Joins of words therefore always meet by shuffle: judged by
the file, Spark would gather them in its driver to send them to every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialspark.llm.common import ascii_lower
from socialspark.session import cut_lineage

CUTS = 2


def words_in(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of Latin letters in the texts, A-Z lower-cased."""
    runs = F.regexp_extract_all("text", F.lit("([A-Za-z\\u00C0-\\u00FF]+)"))
    return docs.select("doc_id", F.explode(runs).alias("run")).select("doc_id", ascii_lower(F.col("run")).alias("word"))


def _chunks(word: Column, chars: Column, size: Column) -> list[Column]:
    """Hashes of the chunks that a word of ``size`` characters would send, taken from ``word``.

    ``word`` has ``chars`` characters: ``size``, or one more.  A chunk at its
    end then begins one place later.
    """
    found = []

    def cut(start: Column, left: Column, places: str, taken: list[Column]) -> None:
        if len(places) == CUTS:
            found.append(F.xxhash64(size, F.lit(places), *taken))
            return
        half = F.floor(left / 2).cast("int")
        head, tail = F.substring(word, start, half), F.substring(word, start + left - half + chars - size, half)
        cut(start + half, left - half, places + "h", [*taken, head])
        cut(start, left - half, places + "t", [*taken, tail])

    cut(F.lit(1), size, "", [])
    return found


def near_words(words: DataFrame) -> DataFrame:
    """Both directions of every pair of distinct words one edit apart: ``word``, ``near``, ``near_n``.

    ``words`` has distinct ``word`` and its count ``n``.
    """
    sized = words.select("word", "n", F.length("word").alias("chars"))
    chars = F.col("chars")
    shorter = sized.select("word", "n", "chars", F.explode(F.array(*_chunks(F.col("word"), chars, chars))).alias("chunk"))
    pieces = _chunks(F.col("word"), chars, chars) + _chunks(F.col("word"), chars, chars - 1)
    longer = sized.select(F.col("word").alias("word2"), F.col("n").alias("n2"), F.col("chars").alias("chars2"),
                          F.explode(F.array(*pieces)).alias("chunk"))
    met = shorter.hint("merge").join(longer, "chunk").where("chars < chars2 OR (chars = chars2 AND word < word2)")
    pairs = met.where(F.levenshtein("word", "word2", 1) == 1).select("word", "n", "word2", "n2").distinct()
    return pairs.select(F.inline(F.array(
        F.struct("word", F.col("word2").alias("near"), F.col("n2").alias("near_n")),
        F.struct(F.col("word2").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))))


def group_variants(occurrences: DataFrame, min_chars: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """The form that each word is a variant of, and the root of its group.

    ``occurrences`` has one row per occurrence of a ``word``; null words and
    other columns are ignored.  Words with at least ``min_chars`` characters and
    ``min_count`` occurrences are returned as ``word, form, root, n, n_near,
    form_n``.  ``form`` is the most frequent word one edit away (ties: first in
    code-point order) if it is at least ``ratio`` times as frequent, else null.
    ``root`` is the end of the chain of forms, or the word itself.  ``ratio``
    must be 2 or more, so that chains end.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more")
    words = cut_lineage(occurrences.where(F.length("word") >= min_chars).groupBy("word")
                        .agg(F.count("*").alias("n")).where(F.col("n") >= min_count))
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    is_form = -F.col("best.rank") >= ratio * F.col("n")
    grouped = cut_lineage(words.hint("merge").join(best, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.rank")).alias("form_n")))
    return grouped.hint("merge").join(_roots(grouped), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(grouped: DataFrame) -> DataFrame:
    """The last form that each word with a form leads to.

    Counts grow by ``ratio`` with every step, so chains are short and end.  Each
    round doubles the way that is known.
    """
    chains = grouped.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = chains.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = cut_lineage(chains.hint("merge").join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        chains = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return chains
