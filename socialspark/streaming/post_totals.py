"""Third stage of the live service: lifetime statistics of the active posts.

The state store keeps each post's totals over all closed half hours.  A batch
brings the half hours that have just closed and gets the new totals of their
posts.  Going back from these, it finds the totals at the end of each half hour.
Posts stay active for twelve hours, so only the totals noted in that time are
read again for the reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from socialspark.functions import reports
from socialspark.functions.time import HOUR_MS
from socialspark.operators import post_stats as ps
from socialspark.session import cut_lineage, temporary_tables
from socialspark.streaming.batches import BatchNotes, BatchTable

ACTIVE_MS = 12 * HOUR_MS
TOTALS = {"comments": "comment_count", "replies": "reply_count", "likes": "like_count", "new_users": "unique_users"}


class PostTotals:
    def __init__(self, spark: SparkSession, work: str, send):
        self.spark, self.send = spark, send
        self.totals = BatchTable(spark, f"{work}/totals",
                                 "post_id long, window_end timestamp, comment_count long, reply_count long, "
                                 "like_count long, unique_users long, last_activity timestamp")
        self.post_stats = BatchTable(spark, f"{work}/post_stats",
                                     "window_start timestamp, window_end timestamp, post_id long, comment_count long, "
                                     "reply_count long, like_count long, unique_users long, unique_users_hourly long, "
                                     "last_activity timestamp")
        self.notes = BatchNotes(spark, f"{work}/total_notes")

    def plan(self, buckets: DataFrame) -> DataFrame:
        """The closed half hours, and for each post in them a row without ``window_end`` with its totals."""
        state = buckets.groupBy("post_id").agg(*(F.sum(c).alias(c) for c in TOTALS))
        return buckets.drop("users").unionByName(state, allowMissingColumns=True)

    def process(self, batch: DataFrame, n: int) -> None:
        with temporary_tables(self.spark):
            rows = cut_lineage(batch)
            if self.notes.get(n):
                return
            closed = rows.where("window_end IS NOT NULL")
            first, last = closed.agg(F.min(F.unix_millis("window_end")), F.max(F.unix_millis("window_end"))).first()
            before = (self.notes.get(n - 1) or {"max_ms": None})["max_ms"]
            if first is not None:
                self._report(closed, rows.where("window_end IS NULL"), n, first - ACTIVE_MS)
            self.notes.put(n, {"max_ms": before if last is None else max(last, before or last)})
        if last is not None:
            self.totals.forget(self.notes.first_reaching(first - ACTIVE_MS, n))

    def _report(self, closed: DataFrame, state: DataFrame, n: int, since: int) -> None:
        later = Window.partitionBy("post_id").orderBy(F.desc("window_end")).rowsBetween(Window.unboundedPreceding, -1)
        now = state.select("post_id", *(F.col(c).alias(f"{c}_now") for c in TOTALS))
        self.totals.add(closed.join(now, "post_id").select(
            "post_id", "window_end", "last_activity",
            *((F.col(f"{c}_now") - F.coalesce(F.sum(c).over(later), F.lit(0))).alias(name) for c, name in TOTALS.items())), n)
        recent = self.totals.read(self.notes.first_reaching(since, n), n).where(F.unix_millis("window_end") >= since)
        windows = closed.select("window_end").distinct()
        self.post_stats.add(ps.active_snapshots(recent).join(windows, "window_end", "left_semi"), n)
        self.send("post_stats", reports.post_stats_report(self.post_stats.read(n, n)), n)
