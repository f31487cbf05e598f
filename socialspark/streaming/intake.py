"""First stage of the live service: from raw messages to on-time events.

Bad messages go to the rejects with their reason.  An event is late when its
time is more than ``delay`` behind the latest event time that arrived before it;
late events are counted and dropped.  Spark's own watermark only moves between
micro-batches, so it can't state this rule for single events.

To notice that a message comes again, the stage keeps hashes of the messages it
took.  A copy carries the same event time, so only batches that reach back to the
times at hand are read, and none older than ``redelivery_hours``.  A copy that
comes later than that is late anyway, and counted as such.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialspark.functions.time import HOUR_MS
from socialspark.plans.feed import with_watermark_before
from socialspark.session import cut_lineage, temporary_tables
from socialspark.sources import messages
from socialspark.streaming.batches import BatchNotes, BatchTable

EVENT = ("kind string, id long, person_id long, post_id long, parent_comment_id long, ts timestamp, "
         "published_at timestamp, offset long")
END = "end"  # the kind of the event that says that a feed has ended


class Intake:
    def __init__(self, spark: SparkSession, work: str, delay_ms: int, redelivery_hours: float):
        self.spark, self.delay_ms, self.redelivery_ms = spark, delay_ms, int(redelivery_hours * HOUR_MS)
        self.events = BatchTable(spark, f"{work}/events", EVENT)
        self.rejects = BatchTable(spark, f"{work}/rejects",
                                  "topic string, partition int, offset long, value string, reason string")
        self.taken = BatchTable(spark, f"{work}/taken", "topic string, a long, b long")
        self.notes = BatchNotes(spark, f"{work}/intake_notes")

    def process(self, batch: DataFrame, n: int) -> None:
        if self.notes.get(n):
            return
        before = self.notes.get(n - 1) or {"max_ms": None, "late": 0, "events": 0}
        with temporary_tables(self.spark):
            new = self._without_copies(batch, n, before["max_ms"])
            behind = F.unix_millis("seen_max") - F.unix_millis("ts")
            seen = cut_lineage(with_watermark_before(new, carried_max=before["max_ms"])
                               .withColumn("late", F.coalesce(behind > self.delay_ms, F.lit(False))))
            self.events.add(seen.where("NOT late"), n)
            latest, late, count = seen.agg(F.max(F.unix_millis("ts")), F.count_if("late"), F.count("*")).first()
        known = [ms for ms in (before["max_ms"], latest) if ms is not None]
        self.notes.put(n, {"max_ms": max(known, default=None), "late": before["late"] + late,
                           "events": before["events"] + count})
        if known:
            self.taken.forget(self.notes.first_reaching(max(known) - self.redelivery_ms, n))

    def _without_copies(self, batch: DataFrame, n: int, max_ms: int | None) -> DataFrame:
        """The batch's valid events, each once; everything else goes to the rejects."""
        hashes = F.xxhash64(F.lit(1), "value").alias("a"), F.xxhash64(F.lit(2), "value").alias("b")
        classified = cut_lineage(messages.classify(batch).drop("v").select("*", *hashes))
        valid = classified.where("reason IS NULL")
        oldest = valid.agg(F.min(F.unix_millis("ts"))).first()[0]
        if max_ms is None or oldest is None:
            earlier = self.taken.read(n, n - 1)
        else:
            earlier = self.taken.read(self.notes.first_reaching(max(oldest, max_ms - self.redelivery_ms), n), n - 1)
        marked = cut_lineage(valid.join(earlier.withColumn("again", F.lit(True)), ["topic", "a", "b"], "left"))
        copies = marked.where("again").withColumn("reason", F.lit("duplicate"))
        columns = self.rejects.schema.names
        self.rejects.add(messages.rejects(classified).select(columns).unionByName(copies.select(columns)), n)
        new = marked.where("again IS NULL")
        self.taken.add(new, n)
        return messages.decoded_events(new, "published_at")

    def count(self, what: str) -> int:
        """How many ``events`` or ``late`` events there were so far."""
        last = self.notes.last()
        return last[what] if last else 0

    def end(self) -> None:
        """Tell the next stage that no more events will come."""
        row = self.spark.createDataFrame([(END,)], "kind string")
        empty = [F.lit(None).alias(f.name) for f in self.events.schema if f.name != "kind"]
        self.events.add(row.select("kind", *empty), "end")
