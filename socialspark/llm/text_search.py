"""Exact ranked word search: the documents that suit each query text best.

A document becomes a vector with one impact for every query word it holds: the
word's weight times its damped frequency.  Vectors are ordered by length and
searched in buckets of similar length.  Three bounds keep most of them from
being scored, given the k-th best score a query has already:

1. the Cauchy-Schwarz inequality rules out buckets whose vectors are too short;
2. in a bucket, a word's greatest impact bounds what it can add.  The words
   that cannot lift any document to the k-th score together are left out, and
   only documents with one of the other words are looked at;
3. the inequality is applied again to each of these documents.

What is left is scored in whole numbers, so results are exact.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

from socialspark.llm.common import bound_batches
from socialspark.session import cut_lineage

BLOCK_BYTES = 2 << 20
PIECE_BYTES = 1 << 20
BUCKET_ROWS = 4096
SLACK = 1 + 1e-9  # lengths are rounded, the scores they bound are not

# Letters and digits; every byte of a character beyond ASCII belongs to a word.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_GAP = re.compile(rb"[^0-9a-z\x80-\xff]")

_HITS = "query int, doc_id long, score long"


def words(text: bytes | None) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text, A-Z lower-cased, in pieces of bounded size."""
    text, lo = (text or b"").lower(), 0
    while lo < len(text):
        gap = _GAP.search(text, lo + PIECE_BYTES)
        hi = gap.start() if gap else len(text)
        yield _WORD.findall(text, lo, hi)
        lo = hi


def _count_words(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """Per document that has words: their number, and how often it holds each known one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            totals, found, times = [], [], []
            for text in b["text"].cast(pa.binary()).to_pylist():
                total, held = 0, Counter()
                for piece in words(text):
                    total += len(piece)
                    held.update(filter(known.__contains__, piece))
                totals.append(total)
                found.append([known[w] for w in held])
                times.append(list(held.values()))
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], pa.array(totals, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))],
                ["doc_id", "n", "words", "times"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id long, n long, words array<int>, times array<long>").where("n > 0"))


class Queries:
    """Query texts as sparse word counts, with the best scores known so far."""

    def __init__(self, texts: list[str], k: int):
        counts = [Counter(w for piece in words(t.encode()) for w in piece) for t in texts]
        self.known = {w: i for i, w in enumerate(sorted(set().union(*counts)))}
        self.words = [np.array([self.known[w] for w in c], np.int64) for c in counts]
        self.times = [np.array(list(c.values()), np.int64) for c in counts]
        self.lengths = [float(np.sqrt((t.astype(float) ** 2).sum())) for t in self.times]
        self.k = k
        self.floors = np.ones(len(texts), np.int64)  # scores below are of no use

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The ``k`` best documents of each query in one task's buckets."""
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in self.words]
        floors = self.floors.copy()
        for b in batches:
            for lo in range(0, b.num_rows, BUCKET_ROWS):
                bucket = Bucket(b.slice(lo, BUCKET_ROWS), len(self.known))
                for q in range(len(best)):
                    rows, scores = bucket.search(self.words[q], self.times[q], self.lengths[q], floors[q])
                    if len(rows):
                        scores, ids = np.append(best[q][0], scores), np.append(best[q][1], bucket.ids[rows])
                        top = np.lexsort((ids, -scores))[:self.k]
                        best[q] = scores[top], ids[top]
                        if len(top) == self.k:
                            floors[q] = max(floors[q], scores[top[-1]])
        for q, (scores, ids) in enumerate(best):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), q, np.int32)), pa.array(ids), pa.array(scores)],
                                             ["query", "doc_id", "score"])


class Bucket:
    """Vectors of similar length, by document and by word."""

    def __init__(self, rows: pa.RecordBatch, n_words: int):
        self.ids = rows["doc_id"].to_numpy()
        self.lengths = rows["length"].to_numpy()
        self.longest = float(self.lengths.max())
        sizes = rows["words"].value_lengths().to_numpy()
        self.starts = np.cumsum(sizes) - sizes
        self.sizes = sizes
        self.word = rows["words"].flatten().to_numpy().astype(np.int64)
        self.impact = rows["impacts"].flatten().to_numpy()
        order = np.argsort(self.word, kind="stable")
        self.holders = np.repeat(np.arange(len(sizes)), sizes)[order]
        self.edges = np.searchsorted(self.word[order], np.arange(n_words + 1))
        self.greatest = np.zeros(n_words, np.int64)
        present = np.flatnonzero(np.diff(self.edges))
        self.greatest[present] = np.maximum.reduceat(self.impact[order], self.edges[present])
        self.times = np.zeros(n_words, np.int64)

    def search(self, words: np.ndarray, times: np.ndarray, length: float, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows that score at least ``floor``, with their scores."""
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if length * self.longest * SLACK < floor:
            return none
        reach = times * self.greatest[words]
        order = np.argsort(reach)
        needed = words[order[np.cumsum(reach[order]) >= floor]]
        if not len(needed):
            return none
        open_ = np.zeros(len(self.ids), bool)
        for w in needed:
            open_[self.holders[self.edges[w]:self.edges[w + 1]]] = True
        rows = np.flatnonzero(open_ & (length * self.lengths * SLACK >= floor))
        if not len(rows):
            return none
        sizes = self.sizes[rows]
        firsts = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(self.starts[rows] - firsts, sizes)
        self.times[words] = times
        scores = np.add.reduceat(self.times[self.word[at]] * self.impact[at], firsts)
        self.times[words] = 0
        good = scores >= floor
        return rows[good], scores[good]


def _vectors(counted: DataFrame, queries: Queries) -> DataFrame:
    """``doc_id``, ``words``, their ``impacts`` and the vector's ``length``."""
    n_docs, n_words = counted.agg(F.count("*"), F.sum("n")).first()
    weights = np.zeros(len(queries.known), np.int64)
    for word, holders in counted.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        weights[word] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))
    size = F.expr(f"25 + ((75 * CAST(n AS DECIMAL(38, 0)) * {n_docs}) DIV {n_words or 1})")
    damped = F.expr("transform(times, c -> (1000000000 * c) DIV (1000 * c + 8 * size))")
    rows = (counted.where("size(words) > 0 AND doc_id IS NOT NULL").withColumn("size", size)
            .select("doc_id", "words", damped.alias("damped")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            offsets = np.append(0, np.cumsum(b["words"].value_lengths().to_numpy()))
            impacts = weights[b["words"].flatten().to_numpy()] * b["damped"].flatten().to_numpy()
            lengths = np.sqrt(np.add.reduceat(impacts.astype(float) ** 2, offsets[:-1])) if b.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], b["words"], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(impacts)), pa.array(lengths)],
                ["doc_id", "words", "impacts", "length"])

    return rows.mapInArrow(run, "doc_id long, words array<int>, impacts array<long>, length double")


def _search_block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    spark = docs.sparkSession
    asked = items.collect()  # a block, see BLOCK_BYTES
    queries = Queries([r.text for r in asked], k)
    counted = cut_lineage(_count_words(docs, queries.known))
    vectors = cut_lineage(_vectors(counted, queries))
    longest_first = F.desc("length"), F.col("doc_id")
    # The longest vectors are searched first, for scores that prune all other buckets.
    first = vectors.orderBy(*longest_first).limit(BUCKET_ROWS).mapInArrow(queries.search, _HITS)
    known_scores = first.groupBy("query").agg(F.sort_array(F.collect_list("score"), asc=False).alias("scores"))
    for query, scores in known_scores.collect():
        if len(scores) >= k:
            queries.floors[query] = scores[k - 1]
    hits = vectors.repartitionByRange(*longest_first).sortWithinPartitions(*longest_first).mapInArrow(queries.search, _HITS)
    order = W.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(asked)],
                                  T.StructType([T.StructField("query", T.IntegerType()), items.schema["item_id"]]))
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for the text of each item: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    Rare words weigh more, repeats count less and less, and long documents are
    marked down.  Equal scores go to the smaller ``doc_id``; documents that
    score 0 are left out, so an item can have fewer than ``k`` rows, and one
    without words (or null) has none.  Repeated items count once; items that
    share an id but not a text are ranked apart.  Documents without a
    ``doc_id`` count for the weights but are not returned.  Other columns are
    ignored.

    Items are taken in blocks of about ``BLOCK_BYTES`` of text, with one pass
    over the documents for each.
    """
    bound_batches(docs.sparkSession)
    items = items.select("item_id", "text").where("text IS NOT NULL").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    out = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        found = _search_block(docs, part, k)
        out = found if out is None else out.unionByName(found)
    return out
