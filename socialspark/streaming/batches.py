"""Tables that a streaming job extends by one folder per micro-batch.

A batch is written aside and then renamed, so others see it whole or not at
all, and it is written once: a micro-batch that runs again after a failure finds
its folder and leaves it.  What a batch knows about event time is noted beside
the tables, so a reader can leave out all batches before a given time.  The
folder must lie on a file system that renames atomically, as the checkpoints of
Structured Streaming do.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from socialspark.session import claim_output, file_system, no_rows, output_schema, path_exists


class BatchTable:
    """Rows kept per batch under ``path``, with a fixed schema."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path = spark, path
        self.schema = StructType.fromDDL(schema)
        self._made: list[int] = []

    def _folder(self, batch: int | str) -> str:
        return f"{self.path}/batch-{batch}"

    def add(self, rows: DataFrame, batch: int | str) -> None:
        """Write the rows of ``batch``, unless an earlier attempt did.

        Batches with a name instead of a number reach only those who follow the table.
        """
        fs, folder = file_system(self.spark, self._folder(batch))
        if fs.exists(folder):
            return
        aside = f"{self.path}/_aside-{uuid.uuid4().hex}"
        rows.select(*(rows[f.name].cast(f.dataType).alias(f.name) for f in self.schema)).write.parquet(aside)
        if not fs.rename(file_system(self.spark, aside)[1], folder):
            raise RuntimeError(f"could not rename {aside} to {self._folder(batch)}")
        if isinstance(batch, int):
            self._made.append(batch)

    def read(self, first: int = 0, last: int | None = None) -> DataFrame:
        """The rows of the batches from ``first`` to ``last``; other batches are not touched."""
        fs, folder = file_system(self.spark, self.path)
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        batches = [int(n[6:]) for n in names if n.startswith("batch-") and n[6:].isdigit()]
        wanted = [self._folder(b) for b in sorted(batches) if first <= b and (last is None or b <= last)]
        if not wanted:
            return no_rows(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*wanted)

    def follow(self) -> DataFrame:
        """The table as a stream.  Every batch arrives once, and whole."""
        # Without the option, batches are passed over if their reader rests for a week.
        return (self.spark.readStream.schema(self.schema).option("maxFileAge", "3650d")
                .parquet(f"{self.path}/batch-*"))

    def forget(self, before: int) -> None:
        """Remove batches earlier than ``before`` that this run wrote."""
        for batch in [b for b in self._made if b < before]:
            fs, folder = file_system(self.spark, self._folder(batch))
            fs.delete(folder, True)
            self._made.remove(batch)


class WindowTable:
    """Rows kept per ``window_end``.  Writing a window again replaces it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def replace(self, rows: DataFrame, windows: int) -> None:
        """Write the rows of about so many ``windows``.

        The windows of a long catch-up are dealt over all tasks.  A few are split
        instead, as each may hold many rows.
        """
        claim_output(self.spark, self.path, rows.schema)
        tasks = self.spark.sparkContext.defaultParallelism
        rows = rows.repartition(tasks, "window_end") if windows > tasks else rows.hint("rebalance", "window_end")
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("window_end").parquet(self.path))

    def read(self) -> DataFrame:
        schema = output_schema(self.spark, self.path)
        if schema is None:
            raise RuntimeError(f"nothing written yet under {self.path}")
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path)


class BatchNotes:
    """A few numbers that each batch leaves for the next, one small file per batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def get(self, batch: int) -> dict | None:
        fs, file = file_system(self.spark, f"{self.path}/{batch}.json")
        if not fs.exists(file):
            return None
        source = fs.open(file)
        text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
        source.close()
        return json.loads(text)

    def last(self) -> dict | None:
        """The note of the latest batch."""
        fs, folder = file_system(self.spark, self.path)
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        batches = [int(n[:-5]) for n in names if n[:-5].isdigit()]
        return self.get(max(batches)) if batches else None

    def put(self, batch: int, note: dict) -> None:
        fs, file = file_system(self.spark, f"{self.path}/{batch}.json")
        if fs.exists(file):
            return
        aside = file_system(self.spark, f"{self.path}/_{uuid.uuid4().hex}")[1]
        out = fs.create(aside, False)
        out.write(bytearray(json.dumps(note), "utf-8"))
        out.close()
        fs.rename(aside, file)

    def first_reaching(self, ms: int, before: int) -> int:
        """The first batch by whose end an event time of ``ms`` or later was seen.

        Earlier batches hold only earlier events.  ``max_ms`` never falls from
        batch to batch, so a binary search reads few notes.  Returns ``before``
        if no batch earlier than it got there.
        """
        lo, hi = 0, before
        while lo < hi:
            middle = (lo + hi) // 2
            reached = self.get(middle)["max_ms"]
            if reached is not None and reached >= ms:
                hi = middle
            else:
                lo = middle + 1
        return lo
