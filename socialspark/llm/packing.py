"""Best-fit packing of documents into training sequences under conflicts.

A sequence has room for a fixed number of tokens.  It takes no two copies of
one text and only a few documents of one source.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialspark.llm.common import text_rows
from socialspark.session import cut_lineage

CAPACITY = 2048
LANES = 8
SHARD_ROWS = 20_000


def word_count(text: str = "text") -> Column:
    """Words of a text, separated by ASCII white space."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))


class Bins:
    """Open bins in order of room left, each with bitmaps of what it may not take again."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.order: list[tuple[int, int]] = []  # (room left, bin)
        self.sources: list[int] = []
        self.clusters: list[int] = []
        self.filled: list[int] = []

    def place(self, size: int, source: int, cluster: int) -> tuple[int, int]:
        """Put an item into the tightest bin that takes it; return the bin and the item's offset."""
        at = bisect_left(self.order, (size, -1))
        while at < len(self.order):
            room, found = self.order[at]
            if not (self.sources[found] & source or self.clusters[found] & cluster):
                del self.order[at]
                break
            at += 1  # the next-larger room
        else:
            room, found = self.capacity, len(self.filled)
            self.sources.append(0)
            self.clusters.append(0)
            self.filled.append(0)
        offset = self.filled[found]
        self.filled[found] += size
        self.sources[found] |= source
        self.clusters[found] |= cluster
        if room > size:
            insort(self.order, (room - size, found))
        return found, offset


def _bits(values: pd.Series, repeated_only: bool = False) -> list[int]:
    """One bit for each distinct value; none for a value that occurs once, if so asked."""
    codes, _ = pd.factorize(values)
    if repeated_only:
        counts = np.bincount(codes)
        names = np.cumsum(counts > 1) - 1
        return [1 << int(names[c]) if counts[c] > 1 else 0 for c in codes]
    return [1 << int(c) for c in codes]


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, lanes: int = LANES,
                   size: Column | None = None, cluster: Column | None = None) -> DataFrame:
    """Assign every token of ``docs`` (``doc_id``, ``text``, ``source``) to a sequence.

    ``size`` is a document's number of tokens (default: words), ``cluster``
    the same for documents that are copies (default: a hash of the text).
    Returns ``doc_id``, ``part`` (from 0), ``n_tokens``, ``sequence_id`` and
    ``token_offset`` within the sequence.  A document longer than ``capacity``
    fills sequences of its own; only its last part is packed with others.

    A sequence never holds two documents of one cluster, and at most ``lanes``
    of one source: a source's documents are dealt into that many lanes, and a
    lane enters a sequence once.  Null sources count as one source.  Null and
    empty texts have one row of 0 tokens and no sequence.  Repeated ids are
    packed row by row.

    Documents are dealt at random into shards of some ``SHARD_ROWS`` rows that
    are packed side by side, so a shard fits a task at any scale; each shard
    may leave its last few sequences part empty.
    """
    rows = text_rows(docs, "source")
    measured = cut_lineage(rows.select(
        "doc_id", F.coalesce(F.xxhash64("source"), F.lit(0)).alias("source"),
        (word_count() if size is None else size).cast("long").alias("size"),
        (F.xxhash64("text") if cluster is None else cluster).alias("cluster")))
    shards = max(1, -(-measured.count() // SHARD_ROWS))

    def pack(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["size", "doc_id"], ascending=[False, True], ignore_index=True)
        lane = shard["doc_id"].to_numpy() % lanes
        sources = _bits(pd.Series(list(zip(shard["source"], lane))))
        clusters = _bits(shard["cluster"], repeated_only=True)
        bins, out = Bins(capacity), []
        number = int(shard["shard"].iloc[0]) << 32 if len(shard) else 0
        for doc, n, s, c in zip(shard["doc_id"].tolist(), shard["size"].tolist(), sources, clusters):
            whole, rest = divmod(n, capacity)
            for part in range(whole):
                out.append((doc, part, capacity, number + bins.place(capacity, s, c)[0], 0))
            if rest:
                found, offset = bins.place(rest, s, c)
                out.append((doc, whole, rest, number + found, offset))
            elif not n:
                out.append((doc, 0, 0, None, None))
        made = pd.DataFrame(out, columns=["doc_id", "part", "n_tokens", "sequence_id", "token_offset"])
        return made.astype({"sequence_id": "Int64", "token_offset": "Int64"})

    return (measured.withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(shards)))
            .groupBy("shard").applyInPandas(
                pack, "doc_id long, part long, n_tokens long, sequence_id long, token_offset long"))
