"""Helpers the text operators share: bounded Arrow batches and word hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W
from pyspark.sql import types as T

BATCH_BYTES = 16 << 20
FILTER_BITS = 27
SAMPLE_PARTS = 256
SPACE = b" \t\n\x0b\x0c\r"
WHITE_SPACE = SPACE.decode()
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_SLICE_BITS = 16
_PIECE = 1 << 19
_RNG = np.random.default_rng(20240229)
_BYTE_CODE = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_CODE[65:91] = _BYTE_CODE[97:123]  # A-Z count as a-z
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACE)] = True
_BASE = 0x9E3779B97F4A7C15 | 5
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def bound_batches(spark: SparkSession) -> None:
    """Cut Arrow batches by bytes, so long texts do not add up in a Python worker.

    A local session's workers also learn where this package lies; on a cluster
    it is deployed with the application.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    context = spark.sparkContext
    if context.master.startswith("local"):
        context.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))


def text_rows(docs: DataFrame, *others: str) -> DataFrame:
    """``doc_id``, ``text`` (null: empty) and the named columns, nothing else."""
    bound_batches(docs.sparkSession)
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *others)


def add_columns(docs: DataFrame, keep: list[str] | None, compute: Callable[[list[str]], dict[str, list]],
                added: str) -> DataFrame:
    """Compute columns from each batch of texts, next to ``doc_id`` or to the columns in ``keep``.

    ``added`` lists the new columns with their SQL types.  They replace kept
    columns of the same name.
    """
    bound_batches(docs.sparkSession)
    new = [part.split()[0] for part in added.split(",")]
    names = [c for c in keep or ["doc_id"] if c not in new]
    rows = docs.select(*names, F.coalesce("text", F.lit("")).alias("_text"))
    schema = T.StructType([*rows.drop("_text").schema.fields, *T.StructType.fromDDL(added).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = compute(b["_text"].to_pylist())
            yield pa.RecordBatch.from_arrays([*(b[c] for c in names), *(pa.array(found[c]) for c in new)], [*names, *new])

    return rows.mapInArrow(run, schema)


def ascii_lower(text: Column) -> Column:
    """``text`` with only A-Z lower-cased; ``lower`` does the same, and faster, where there is only ASCII."""
    return (F.when(F.octet_length(text) == F.length(text), F.lower(text))
            .otherwise(F.translate(text, _UPPER, _LOWER)))


def crc_fold(column: str, folds: int) -> Column:
    """The remainder of the CRC-32 of a column's text form; it splits rows for learning and testing."""
    return F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(folds))


def sample_rows(rows: DataFrame, group: str, size: int) -> DataFrame:
    """At most ``size`` rows of each group, those whose ``doc_id`` hashes lowest.

    A large group is first cut down in many parts, so no task sorts all of it.
    """
    order = F.xxhash64("doc_id"), F.col("doc_id")
    part = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(SAMPLE_PARTS))
    for keys in ([F.col(group), part], [F.col(group)]):
        rows = (rows.withColumn("place", F.row_number().over(W.partitionBy(*keys).orderBy(*order)))
                .where(F.col("place") <= size))
    return rows


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a one-to-one mapping)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: int) -> np.ndarray:
    p = np.full(_PIECE + 1, base, np.uint64)
    p[0] = 1
    return np.cumprod(p)


_POWER, _INVERSE_POWER = _powers(_BASE), _powers(_BASE_INVERSE)


def _piece_hashes(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word starts and hashes in a piece that ends between words."""
    word = ~_IS_SPACE[data]
    before = np.empty_like(word)
    before[0], before[1:] = False, word[:-1]
    before[breaks] = False
    starts = np.flatnonzero(word & ~before)
    after = np.empty_like(word)
    after[-1], after[:-1] = False, word[1:]
    after[breaks[breaks > 0] - 1] = False
    ends = np.flatnonzero(word & ~after) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    if len(data) <= _PIECE:
        np.cumsum(_BYTE_CODE[data] * _POWER[:len(data)], out=total[1:])
        return starts, mix((total[ends] - total[starts]) * _INVERSE_POWER[starts])
    hashes = np.zeros(len(starts), np.uint64)  # a word longer than a piece: hash it in steps
    for i, (lo, hi) in enumerate(zip(starts.tolist(), ends.tolist())):
        value, scale = 0, 1
        for at in range(lo, hi, _PIECE):
            part = data[at:min(at + _PIECE, hi)]
            value += int((_BYTE_CODE[part] * _POWER[:len(part)]).sum(dtype=np.uint64)) * scale
            scale = scale * int(_POWER[_PIECE]) % (1 << 64)
        hashes[i] = value % (1 << 64)
    return starts, mix(hashes)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of each text, A-Z taken as a-z.

    Words are runs of bytes other than ASCII white space.  Returns all hashes
    in order and offsets: text ``i`` has hashes ``offsets[i]:offsets[i + 1]``.
    Equal words have equal hashes in every task and run.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    starts, hashes, lo = [], [], 0
    while lo < len(data):
        hi = min(lo + _PIECE, len(data))
        if hi < len(data):
            spaces = np.flatnonzero(_IS_SPACE[data[lo + 1:hi + 1]])
            edge = bounds[np.searchsorted(bounds, hi, "right") - 1]
            hi = max(edge, lo + 1 + spaces[-1] if len(spaces) else 0)
            if hi <= lo:  # one word fills the piece: go on to its end
                hi = int(bounds[np.searchsorted(bounds, lo, "right")])
                for at in range(lo + _PIECE, hi, _PIECE):
                    found = np.flatnonzero(_IS_SPACE[data[at:min(at + _PIECE, hi)]])
                    if len(found):
                        hi = at + int(found[0])
                        break
        edges = bounds[np.searchsorted(bounds, lo):np.searchsorted(bounds, hi)] - lo
        s, h = _piece_hashes(data[lo:hi], edges)
        starts.append(s + lo)
        hashes.append(h)
        lo = int(hi)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds)


def batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, type=f.type) for c, f in zip(columns, schema)],
        schema=schema)


def _filter_slice(slots: pd.DataFrame) -> pd.DataFrame:
    bits = np.zeros(1 << _SLICE_BITS, np.uint8)
    bits[slots["slot"].to_numpy() & ((1 << _SLICE_BITS) - 1)] = 1
    return pd.DataFrame({"slice": [int(slots["slot"].iloc[0]) >> _SLICE_BITS], "bits": [np.packbits(bits).tobytes()]})


def filter_slots(keys: np.ndarray) -> np.ndarray:
    """The place of 64-bit keys in a key filter."""
    return (mix(keys.view(np.uint64)) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def key_filter(slots: DataFrame) -> Broadcast:
    """A bit for each ``slot``, broadcast in 16 MiB whatever the number of keys.

    It lets tasks hold back most rows that have no partner before a shuffle.
    Rows that pass without one are sorted out by the join that follows.
    """
    slices = (slots.distinct().groupBy(F.shiftright("slot", _SLICE_BITS))
              .applyInPandas(_filter_slice, "slice long, bits binary").collect())
    size = 1 << (_SLICE_BITS - 3)
    marked = bytearray(size << (FILTER_BITS - _SLICE_BITS))
    for row in slices:
        marked[row.slice * size:(row.slice + 1) * size] = row.bits
    return slots.sparkSession.sparkContext.broadcast(bytes(marked))


def in_filter(key_filter: bytes, keys: np.ndarray) -> np.ndarray:
    slots = filter_slots(keys)
    bits = np.frombuffer(key_filter, np.uint8)[slots >> 3]
    return (bits >> (7 - (slots & 7)).astype(np.uint8) & 1).astype(bool)
