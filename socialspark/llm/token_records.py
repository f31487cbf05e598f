"""Token ids in binary record files with a separate offset index.

A file starts with 8 bytes: ``TOKREC`` and, as two digits, the bytes per id.
Then come records, one per document:

    8 bytes  length of the payload, little-endian
    4 bytes  masked CRC-32 of these 8 bytes
    payload  the ids, little-endian
    4 bytes  masked CRC-32 of the payload

The index says where each record lies, so readers can take them in any order.
"""

from __future__ import annotations

import functools
import os
import struct
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W
from tokenizers import Tokenizer

from socialspark.llm.common import batch, text_rows

CACHED_WORDS = 1_500_000
READ_BYTES = 8 << 20
FRAME = 16  # bytes of a record besides its payload

_INDEX = pa.schema([("doc_id", pa.int64()), ("file_no", pa.int32()), ("file", pa.string()),
                    ("record_offset", pa.int64()), ("record_bytes", pa.int64()),
                    ("file_start", pa.int64()), ("n_tokens", pa.int64())])
_INDEX_SQL = ("doc_id long, file_no int, file string, record_offset long, record_bytes long, "
              "file_start long, n_tokens long")


def masked_crc(data: bytes) -> int:
    """CRC-32, rotated and shifted so that a stored checksum is not its own checksum."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc(length)), payload,
                     struct.pack("<I", masked_crc(payload))))


def unframe(record: bytes | memoryview) -> bytes:
    """The payload of one record; raises ``ValueError`` if it is damaged."""
    length, payload = bytes(record[:8]), bytes(record[12:-4])
    if (struct.unpack("<I", record[8:12])[0] != masked_crc(length)
            or struct.unpack("<Q", length)[0] != len(payload)
            or struct.unpack("<I", record[-4:])[0] != masked_crc(payload)):
        raise ValueError("a token record does not match its checksums")
    return payload


class WordEncoder:
    """Encodes texts word by word and remembers words.

    Right for tokenizers that lower-case, drop white space, split letters from
    punctuation and never join pieces across either.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.known: dict[bytes, bytes] = {}

    def pack(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{'H' if self.width == 2 else 'I'}", *ids)

    def _learn(self, words: set[bytes]) -> None:
        """Look up new words; the tokenizer sets a final stop or comma apart."""
        cuts = {w: w[:-1] for w in words if w[-1:] in (b".", b",") and w[-2:-1].isalnum()}
        new = [w for w in {*(words - cuts.keys()), *cuts.values(), b".", b","} if w not in self.known]
        found = self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
        self.known.update((w, self.pack(e.ids)) for w, e in zip(new, found))
        self.known.update((w, self.known[base] + self.known[w[-1:]]) for w, base in cuts.items())

    def encode(self, text: str) -> bytes:
        words = text.encode("utf-8", "replace").lower().split()
        if missing := set(words).difference(self.known):
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
                missing = set(words)
            self._learn(missing)
        return b"".join(map(self.known.__getitem__, words))


@functools.cache
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder per worker process; its tasks share the remembered words."""
    return WordEncoder(tokenizer_file)


def write_records(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 1) -> DataFrame:
    """Encode ``docs`` into record files in ``folder``, in order of ``doc_id``.

    Every document's ids end with ``end_id``, so a null or empty text has just
    that one.  Repeated ids follow each other in order of their texts.  The
    result, to be written once, is the index; it names only files of tasks
    that succeeded.  ``folder`` is a URI that all executors can write.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = word_encoder(tokenizer_file), TaskContext.get()
        store, path = fs.FileSystem.from_uri(folder)
        name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}.tokens"
        out, at, start = None, 8, 0
        end = encoder.pack([end_id])
        for b in batches:
            if out is None:
                store.create_dir(path, recursive=True)
                out = store.open_output_stream(f"{path}/{name}")
                out.write(b"TOKREC%02d" % encoder.width)
            index = []
            for doc, text in zip(b["doc_id"].to_pylist(), b["text"]):
                record = frame(encoder.encode(text.as_py()) + end)
                out.write(record)
                n = (len(record) - FRAME) // encoder.width
                index.append((doc, task.partitionId(), name, at, len(record), start, n))
                at, start = at + len(record), start + n
            yield batch(_INDEX, *zip(*index))
        if out is not None:
            out.close()

    ordered = text_rows(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(run, _INDEX_SQL)


def with_starts(index: DataFrame) -> DataFrame:
    """The index with ``start``: how many ids all files hold before each record."""
    files = index.groupBy("file_no").agg(F.sum("n_tokens").alias("held"))
    before = F.sum("held").over(W.orderBy("file_no").rowsBetween(W.unboundedPreceding, -1))
    files = files.select("file_no", F.coalesce(before, F.lit(0)).alias("before"))
    return index.join(F.broadcast(files), "file_no").withColumn("start", F.col("before") + F.col("file_start"))


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids`` (4 bytes each) of the indexed records.

    Rows may come in any order; neighbours in a file are read together.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(folder)
        for rows in frames:
            for name, group in rows.sort_values(["file", "record_offset"]).groupby("file"):
                with store.open_input_file(f"{path}/{name}") as source:
                    width = int(source.read(8)[6:])
                    ends = group["record_offset"] + group["record_bytes"]
                    span = ((ends - ends.iloc[0]) // READ_BYTES).rename("span")
                    for _, near in group.groupby(span):
                        first = int(near["record_offset"].iloc[0])
                        last = int(near["record_offset"].iloc[-1] + near["record_bytes"].iloc[-1])
                        source.seek(first)
                        data = memoryview(source.read(last - first))
                        ids = [_widen(unframe(data[o - first:o - first + n]), width)
                               for o, n in zip(near["record_offset"], near["record_bytes"])]
                        yield pd.DataFrame({"doc_id": near["doc_id"], "start": near["start"],
                                            "n_tokens": [len(i) // 4 for i in ids], "ids": ids})

    return index.mapInPandas(run, "doc_id long, start long, n_tokens long, ids binary")


def _widen(payload: bytes, width: int) -> bytes:
    return payload if width == 4 else memoryview(
        pa.array(memoryview(payload).cast("H"), pa.uint16()).cast(pa.uint32()).buffers()[1])[:2 * len(payload)].tobytes()
