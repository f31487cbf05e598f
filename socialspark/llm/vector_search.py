"""Exact search for the largest inner products, with one k-d tree per shard.

Vectors are dealt into shards.  A task builds a k-d tree over its shard and
visits leaves best-first: the box around a leaf bounds the inner product any
of its vectors can reach.  Each query first searches its own shard; the k-th
score it finds there goes along to all other shards and prunes them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from socialspark.llm.common import bound_batches
from socialspark.session import cut_lineage

SCALE = 256
SHARD_ROWS = 8192
BLOCK_QUERIES = 4096
LEAF_ROWS = 128

_HITS = "query_id long, vec_id long, score long"


def quantise(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and integer components ``floor(256 * x)``.

    Leaves out vectors that are null, empty, or hold null or non-finite components.
    """
    finite = "size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return (vectors.select("vec_id", "embedding").where(finite)
            .select("vec_id", F.expr(f"transform(embedding, x -> floor({SCALE}D * double(x)))").alias("v")))


class Tree:
    """A k-d tree kept as its leaves, each a range of rows with a tight box."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        order, self.edges = np.arange(len(ids)), [0]
        stack = [(0, len(ids))]
        while stack:
            lo, hi = stack.pop()
            if hi - lo <= LEAF_ROWS:
                self.edges.append(hi)
                continue
            rows = points[order[lo:hi]]
            axis = np.argmax(rows.max(0) - rows.min(0))
            middle = (hi - lo) // 2
            order[lo:hi] = order[lo:hi][np.argpartition(rows[:, axis], middle)]
            stack += [(lo + middle, hi), (lo, lo + middle)]
        self.ids, self.points = ids[order], points[order]
        starts = self.edges[:-1]
        self.low, self.high = np.minimum.reduceat(self.points, starts), np.maximum.reduceat(self.points, starts)

    def search(self, ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int):
        """The best ``k`` rows of each query that score at least ``floor``.

        Returns scores and ids, best first, ties by smaller id; empty places have id -1.
        """
        lowest = np.iinfo(np.int64).min
        scores = np.full((len(ids), k), lowest, np.int64)
        found = np.full((len(ids), k), -1, np.int64)
        reach = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        visits = np.argsort(-reach, axis=1, kind="stable")
        for step in range(visits.shape[1]):
            leaf = visits[:, step]
            bound = np.maximum(scores[:, -1], floor)
            open_ = np.flatnonzero(np.take_along_axis(reach, leaf[:, None], 1)[:, 0] >= bound)
            if not len(open_):
                break
            for at in np.unique(leaf[open_]):
                q = open_[leaf[open_] == at]
                rows = slice(self.edges[at], self.edges[at + 1])
                new = (queries[q] @ self.points[rows].T).astype(np.int64)
                own = self.ids[rows][None, :] == ids[q][:, None]
                names = np.where(own, -1, self.ids[rows][None, :])
                new = np.where(own, lowest, new)
                new, names = np.hstack([scores[q], new]), np.hstack([found[q], names])
                best = np.lexsort((names, -new.astype(np.float64), names < 0), axis=1)[:, :k] \
                    if abs(new[new > lowest]).max(initial=0) < 1 << 53 \
                    else np.array([sorted(range(new.shape[1]), key=lambda i: (n[i] < 0, -int(s[i]), n[i]))[:k]
                                   for s, n in zip(new, names)])
                scores[q], found[q] = np.take_along_axis(new, best, 1), np.take_along_axis(names, best, 1)
        return scores, found


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Integer vectors, as doubles while their products stay exact."""
    m = np.stack(vectors.to_list()).astype(np.int64)
    return m.astype(np.float64) if m.shape[1] * max(1, int(abs(m).max())) ** 2 < 1 << 52 else m


def _search(k: int):
    def run(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or queries.empty:
            return pd.DataFrame({c: pd.Series(dtype="int64") for c in ("query_id", "vec_id", "score")})
        both = _matrix(pd.concat([rows["v"], queries["v"]], ignore_index=True))
        tree = Tree(rows["vec_id"].to_numpy(), both[:len(rows)])
        ids = queries["vec_id"].to_numpy()
        scores, found = tree.search(ids, both[len(rows):], queries["floor"].to_numpy(), k)
        hit = found >= 0
        return pd.DataFrame({"query_id": np.repeat(ids, hit.sum(1)), "vec_id": found[hit], "score": scores[hit]})
    return run


def _best(hits: DataFrame, k: int) -> DataFrame:
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(vectors: DataFrame, is_query, k: int = 5) -> DataFrame:
    """The ``k`` largest inner products of each query with all other vectors.

    ``vectors`` has ``vec_id`` (distinct, from 0) and ``embedding``; ``is_query``
    is a condition on ``vec_id``.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, ties to the smaller id.  A query with fewer than
    ``k`` partners gets them all.  Only vectors of one length are compared;
    see ``quantise`` for the ones left out.  Other columns are ignored.
    """
    bound_batches(vectors.sparkSession)
    rows = cut_lineage(quantise(vectors))
    total, asked = rows.agg(F.count("*"), F.count_if(is_query)).first()
    shards, blocks = max(1, -(-total // SHARD_ROWS)), max(1, -(-asked // BLOCK_QUERIES))
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards))
    rows = rows.withColumn("length", F.size("v"))
    queries = rows.where(is_query)
    key = ["length", "shard", "block"]

    def searched(left: DataFrame, right: DataFrame) -> DataFrame:
        right = right.select(*(F.col(c).alias(c) for c in right.columns))  # both sides read one table
        return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(_search(k), _HITS)

    home = rows.withColumn("shard", shard).withColumn("block", F.lit(0))
    lowest = F.lit(-(1 << 63)).cast("long")
    first = cut_lineage(searched(home, queries.withColumn("shard", shard).withColumn("block", F.lit(0))
                                 .withColumn("floor", lowest)))
    floors = (first.groupBy(F.col("query_id").alias("vec_id"))
              .agg(F.when(F.count("*") >= k, F.min("score")).alias("floor")))
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))
    others = (queries.join(floors, "vec_id", "left").withColumn("floor", F.coalesce("floor", lowest))
              .withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int"))
              .withColumn("home", shard).withColumn("shard", everywhere)
              .where("shard <> home").drop("home"))
    spread = (rows.withColumn("shard", shard)
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    return _best(first.unionByName(searched(spread, others)), k).select("query_id", "rank", "vec_id", "score")
