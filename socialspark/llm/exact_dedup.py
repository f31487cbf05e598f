"""Exact deduplication by an exchange of compressed fingerprints.

Every input partition sends its sorted 64-bit fingerprints, Golomb-coded, to
the owners of their value ranges.  Owners answer with one bit per fingerprint:
does another partition hold it too?  Only texts whose bit is set (or that
repeat within their partition) are shuffled, and their bytes decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialspark.llm.common import SPACE, batch, filter_slots, in_filter, key_filter, text_rows
from socialspark.session import cut_lineage

OWNER_BITS = 8

_PRINTS = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("sha", pa.binary()),
                     ("print", pa.int64()), ("block", pa.int32()), ("owner", pa.int32()),
                     ("codes", pa.binary())])
_PRINTS_SQL = ("doc_id long, n_chars long, sha binary, print long, block int, owner int, codes binary")
_SUSPECTS = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("sha", pa.binary()),
                       ("content", pa.binary())])


def golomb_encode(values: np.ndarray) -> bytes:
    """Sorted distinct unsigned values as Golomb-Rice coded gaps.

    Layout: count (8 bytes), remainder width (1 byte), length of the unary
    part (8 bytes), the quotients in unary, the remainders in binary.
    """
    n = len(values)
    gaps = np.diff(values.astype(np.uint64), prepend=np.uint64(0))
    width = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
    quotients = (gaps >> np.uint64(width)).astype(np.int64)
    marks = np.cumsum(quotients + 1) - 1
    unary = np.zeros(marks[-1] + 1 if n else 0, np.uint8)
    unary[marks] = 1
    unary = np.packbits(unary).tobytes()
    bits = ((gaps[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8)
    return (n.to_bytes(8, "little") + bytes([width]) + len(unary).to_bytes(8, "little")
            + unary + np.packbits(bits.ravel()).tobytes())


def golomb_decode(codes: bytes) -> np.ndarray:
    n, width = int.from_bytes(codes[:8], "little"), codes[8]
    middle = 17 + int.from_bytes(codes[9:17], "little")
    marks = np.flatnonzero(np.unpackbits(np.frombuffer(codes[17:middle], np.uint8)))[:n]
    quotients = np.diff(marks, prepend=-1) - 1
    bits = np.unpackbits(np.frombuffer(codes[middle:], np.uint8))[:n * width].reshape(n, width)
    rest = bits.astype(np.uint64) @ (np.uint64(1) << np.arange(width, dtype=np.uint64)) if width else 0
    return np.cumsum((quotients.astype(np.uint64) << np.uint64(width)) + np.asarray(rest, np.uint64))


def normalise(text: str) -> bytes:
    """The bytes that are compared: UTF-8 without ASCII white space."""
    return text.encode("utf-8", "replace").translate(None, SPACE)


def _fingerprint(sha: bytes) -> int:
    return int.from_bytes(sha[:8], "little")


def _send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of fingerprints, and at the end one coded message for each owner."""
    own, block = [np.zeros(0, np.uint64)], TaskContext.get().partitionId()
    for b in batches:
        texts = b["text"].to_pylist()
        shas = [hashlib.sha256(normalise(t)).digest() for t in texts]
        prints = np.fromiter(map(_fingerprint, shas), np.uint64, len(shas))
        own.append(prints)
        none = pa.nulls(len(texts))
        yield batch(_PRINTS, b["doc_id"], [len(t) for t in texts], shas, prints.view(np.int64),
                    [block] * len(texts), none.cast(pa.int32()), none.cast(pa.binary()))
    own = np.unique(np.concatenate(own))
    owners = own >> np.uint64(64 - OWNER_BITS)
    edges = np.searchsorted(owners, np.arange((1 << OWNER_BITS) + 1, dtype=np.uint64))
    inner = np.uint64((1 << (64 - OWNER_BITS)) - 1)
    sent = [(o, golomb_encode(own[lo:hi] & inner))
            for o, (lo, hi) in enumerate(zip(edges, edges[1:])) if hi > lo]
    if sent:
        none = pa.nulls(len(sent))
        yield batch(_PRINTS, none.cast(pa.int64()), none.cast(pa.int64()), none.cast(pa.binary()),
                    none.cast(pa.int64()), [block] * len(sent), [o for o, _ in sent], [c for _, c in sent])


def _answer(messages: pd.DataFrame) -> pd.DataFrame:
    """For one owner: which fingerprints of each block does another block hold too?"""
    held = [golomb_decode(c) for c in messages["codes"]]
    values, counts = np.unique(np.concatenate(held), return_counts=True)
    shared = values[counts > 1]
    bitmaps = [np.packbits(np.isin(h, shared, assume_unique=True)).tobytes() for h in held]
    return pd.DataFrame({"block": messages["block"], "owner": messages["owner"], "bitmap": bitmaps})


def _suspects(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
    """Of one block: the fingerprints that repeat here or elsewhere."""
    prints = rows["print"].to_numpy().view(np.uint64)
    values, counts = np.unique(prints, return_counts=True)
    shared = counts > 1
    owners = (values >> np.uint64(64 - OWNER_BITS)).astype(np.int64)
    for owner, bitmap in zip(answers["owner"], answers["bitmap"]):
        lo, hi = np.searchsorted(owners, [owner, owner + 1])
        shared[lo:hi] |= np.unpackbits(np.frombuffer(bitmap, np.uint8))[:hi - lo].astype(bool)
    return pd.DataFrame({"slot": filter_slots(values[shared])})


def exact_copies(docs: DataFrame) -> DataFrame:
    """Group the rows of ``docs`` whose texts are equal without ASCII white space.

    Returns for every row: ``doc_id``, ``keep_id`` (the row of its group with
    the most characters in the original text, then the smallest id),
    ``group_size``, ``kept`` and ``text_sha256`` of the compared bytes.  A null
    text counts as empty, and all empty texts are copies of each other.  Where
    ``doc_id`` itself repeats, its rows count one by one.  Other columns are
    ignored.
    """
    texts = text_rows(docs)
    sent = cut_lineage(texts.mapInArrow(_send, _PRINTS_SQL))
    prints = sent.where("codes IS NULL")
    answers = (sent.where("codes IS NOT NULL").select("block", "owner", "codes")
               .groupBy("owner").applyInPandas(_answer, "block int, owner int, bitmap binary"))
    slots = (prints.select("block", "print").groupBy("block").cogroup(answers.groupBy("block"))
             .applyInPandas(_suspects, "slot long"))
    suspected = key_filter(slots)

    def ship(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, texts = b["doc_id"].to_pylist(), b["text"].to_pylist()
            contents = [normalise(t) for t in texts]
            shas = [hashlib.sha256(c).digest() for c in contents]
            prints = np.fromiter(map(_fingerprint, shas), np.uint64, len(shas))
            hit = np.flatnonzero(in_filter(suspected.value, prints))
            if len(hit):
                yield batch(_SUSPECTS, *([x[i] for i in hit] for x in (ids, list(map(len, texts)), shas, contents)))

    suspects = texts.mapInArrow(ship, "doc_id long, n_chars long, sha binary, content binary")
    # Grouping by the bytes themselves compares them; copies within a task merge before the shuffle.
    groups = (suspects.groupBy("sha", "content")
              .agg(F.max(F.struct("n_chars", -F.col("doc_id"))).alias("best"), F.count("*").alias("size"))
              .where("size > 1")
              .select("sha", (-F.col("best.col2")).alias("keep"), "size"))
    return (prints.select("doc_id", "sha").join(groups, "sha", "left")
            .select("doc_id", F.coalesce("keep", "doc_id").alias("keep_id"),
                    F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
                    F.coalesce(F.col("keep") == F.col("doc_id"), F.lit(True)).alias("kept"),
                    F.lower(F.hex("sha")).alias("text_sha256")))
