"""Drops lines that many documents share, such as notices and navigation.

Lines are compared by a normalised key: white space stripped at both ends and
A-Z lower-cased.  Each document sends the hash of every distinct long key once,
and hashes are counted with a map-side combine, so a line that a third of all
documents hold adds one row per task.  Places of the dropped lines then go back
to their documents, which are put together again by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialspark.llm.common import WHITE_SPACE, ascii_lower
from socialspark.session import cut_lineage


def _key(line: Column) -> Column:
    """128 bits that stand for a line's key."""
    return F.struct(F.xxhash64(F.lit(1), line).alias("a"), F.xxhash64(F.lit(2), line).alias("b"))


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` less those at the ``dropped`` places (ascending), in one pass over both."""
    def kept(both: Column) -> Column:
        last = F.size(both["lines"])
        return F.flatten(F.zip_with(
            F.concat(F.array(F.lit(-1)), both["dropped"]), F.concat(both["dropped"], F.array(last)),
            lambda after, before: F.slice(both["lines"], after + 2, before - after - 1)))
    # Bound by the outer lambda, the lines are split once and not once per gap.
    return F.transform(F.array(F.struct(lines.alias("lines"), dropped.alias("dropped"))), kept)[0]


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """``doc_id``, ``text`` without repeated lines, ``n_lines`` before and ``n_dropped``.

    A key of at least ``min_chars`` code points that at least ``min_documents``
    documents hold keeps its lines only in the document with the largest
    ``doc_id``.  A null or empty text is one empty line.  Every row counts as a
    document, also one that repeats a ``doc_id``.  A document without a
    ``doc_id`` counts too, and keeps a line only if no other has one.  Other
    columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    version = F.xxhash64("text").alias("version")  # tells rows of one doc_id apart
    lines = F.transform(F.split("text", "\n", -1), lambda line: F.btrim(line, F.lit(WHITE_SPACE)))
    keys = F.transform(lines, lambda line: F.when(F.length(line) >= min_chars, _key(ascii_lower(line))))
    keyed = texts.select("doc_id", version, keys.alias("keys"))
    held = keyed.select("doc_id", F.explode(F.array_distinct(F.array_compact("keys"))).alias("key"))
    # As a table of its own, the join can send it to all tasks if it is small, or else split the places of one hot line.
    repeated = cut_lineage(held.groupBy("key").agg(F.count("*").alias("documents"), F.max("doc_id").alias("last_id"))
                           .where(F.col("documents") >= min_documents).select("key", "last_id"))
    places = keyed.select("doc_id", "version", F.posexplode("keys").alias("place", "key")).where("key IS NOT NULL")
    dropped = (places.join(repeated, "key").where("NOT doc_id <=> last_id")
               .groupBy(F.col("doc_id").alias("id"), F.col("version").alias("v"))
               .agg(F.array_sort(F.collect_set("place")).alias("dropped")))
    both = (texts.select("doc_id", "text", version).join(dropped, F.expr("doc_id <=> id AND version = v"), "left")
            .withColumn("dropped", F.coalesce("dropped", F.array().cast("array<int>"))))
    split = F.split("text", "\n", -1)
    return both.select("doc_id", F.when(F.size("dropped") == 0, F.col("text"))
                       .otherwise(F.array_join(_without(split, F.col("dropped")), "\n")).alias("text"),
                       F.size(split).cast("long").alias("n_lines"), F.size("dropped").cast("long").alias("n_dropped"))
