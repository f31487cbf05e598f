"""Second stage of the live service: who responded to whom, and closed half hours.

Spark's state store keeps what must be known for ever, by key: the author of each
post and comment, and the half hour in which a person first responded to a post.
Every batch looks up only the keys that it touches, so a batch costs the same
however long the service has run.  The stream hands over the batch's events
together with the state of these keys.

Responses whose parent is still unknown wait in a table of their own until it
arrives.  Interactions are counted per hour once, and four-hour windows add up
these counts.  A parent that arrives after the window of its response has closed
changes that window, which is then written and reported again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from socialspark.functions import reports
from socialspark.functions.time import DAY_MS, HALF_HOUR_MS, HOUR_MS, window_end
from socialspark.operators import interactions as ia
from socialspark.operators import recommend as rc
from socialspark.plans.feed import feed_activity, responses
from socialspark.session import cut_lineage, temporary_tables
from socialspark.streaming.batches import BatchNotes, BatchTable, WindowTable
from socialspark.streaming.intake import END

SPAN_HOURS = 4
NEVER = 253_402_300_799_999  # the year 9999: every window has closed
BUCKETS = ("post_id long, window_end timestamp, comments long, replies long, likes long, users long, "
           "new_users long, last_activity timestamp")
RESPONSE = "parent_kind string, parent_id long, actor_id long, ts timestamp, kind string"


class Responses:
    """``profiles`` is ``(targets, candidates, static features)``, or ``None`` for no recommendations."""

    def __init__(self, spark: SparkSession, work: str, delay_ms: int, keep_days: float, k: int, profiles, send):
        self.spark, self.delay_ms, self.keep_ms, self.k = spark, delay_ms, int(keep_days * DAY_MS), k
        self.profiles, self.send = profiles, send
        self.activity = BatchTable(spark, f"{work}/activity",
                                   "post_id long, person_id long, window_end timestamp, first_end long, comments long, "
                                   "replies long, likes long, last_activity timestamp")
        self.waiting = BatchTable(spark, f"{work}/waiting", RESPONSE)
        self.hours = BatchTable(spark, f"{work}/hours", "hour_end timestamp, owner_id long, actor_id long, n long")
        self.buckets = BatchTable(spark, f"{work}/buckets", BUCKETS)
        self.edges = BatchTable(spark, f"{work}/edges", "owner_id long, actor_id long, ts timestamp, kind string")
        self.pair_counts = WindowTable(spark, f"{work}/pair_counts")
        self.recommendations = WindowTable(spark, f"{work}/recommendations")
        self.notes = BatchNotes(spark, f"{work}/response_notes")

    def plan(self, events: DataFrame) -> DataFrame:
        """The events (``row = 'event'``) and the state of the keys they touch (``row = 'key'``)."""
        kind, absent = F.col("kind"), F.lit(None)
        is_response = kind.isin("c", "l")
        to_comment = (kind == "c") & F.col("parent_comment_id").isNotNull()

        def entry(kind, id, person, first_end, author):
            return F.struct(kind.alias("kind"), id.alias("id"), person.cast("long").alias("person_id"),
                            first_end.cast("long").alias("first_end"), author.alias("author"))

        author = F.struct("published_at", "offset", "person_id")
        nobody = F.when(F.lit(False), author)
        entries = F.array(
            F.when(is_response, entry(F.lit("user"), F.col("post_id"), F.col("person_id"),
                                      F.unix_millis(window_end("ts", HALF_HOUR_MS)), nobody)),
            F.when(is_response, entry(F.when(to_comment, "c").otherwise("p"),
                                      F.when(to_comment, F.col("parent_comment_id")).otherwise(F.col("post_id")),
                                      absent, absent, nobody)),
            F.when(kind.isin("p", "c"), entry(kind, F.col("id"), absent, absent, author)))
        state = (events.select(F.inline(F.array_compact(entries))).groupBy("kind", "id", "person_id")
                 .agg(F.min("first_end").alias("first_end"), F.min("author").alias("author")))
        return events.select(
            F.lit("event").alias("row"), "kind", "id", "person_id", "post_id", "parent_comment_id", "ts",
            absent.cast("long").alias("first_end"), absent.cast("long").alias("owner_id")).unionByName(state.select(
                F.lit("key").alias("row"), "kind", "id", "person_id", "first_end",
                F.col("author.person_id").alias("owner_id")), allowMissingColumns=True)

    def process(self, batch: DataFrame, n: int) -> None:
        with temporary_tables(self.spark):
            rows = cut_lineage(batch)
            if self.notes.get(n):
                return
            before = self.notes.get(n - 1) or {"max_ms": None, "closed_ms": None}
            events, keys = rows.where("row = 'event'"), rows.where("row = 'key'")
            latest, ended = events.agg(F.max(F.unix_millis("ts")), F.count_if(F.col("kind") == END)).first()
            max_ms = max((ms for ms in (before["max_ms"], latest) if ms is not None), default=None)
            if max_ms is None:
                self.notes.put(n, before)
                return
            lo = before["closed_ms"]
            hi = NEVER if ended else max_ms - self.delay_ms if lo is None else max(max_ms - self.delay_ms, lo)
            self._activity(events, keys, n)
            self._match(events, keys, n, max_ms)
            # Windows whose end lies after ``lo``, up to ``hi``, close now.
            if lo is None or lo // HALF_HOUR_MS < hi // HALF_HOUR_MS:
                self._close_half_hours(n, lo, hi)
            self._close_hours(n, lo, hi)
            self.notes.put(n, {"max_ms": max_ms, "closed_ms": hi})
        self.waiting.forget(n)
        self.activity.forget(self._first_batch(lo, 2 * HALF_HOUR_MS + self.delay_ms, n))
        self.hours.forget(self._first_batch(max_ms, self.keep_ms + SPAN_HOURS * HOUR_MS, n))

    def _first_batch(self, ms: int | None, back: int, n: int) -> int:
        """The first batch that can hold events from ``back`` before ``ms`` on."""
        return 0 if ms is None else self.notes.first_reaching(ms - back, n)

    def _activity(self, events: DataFrame, keys: DataFrame, n: int) -> None:
        counts = feed_activity(events).groupBy("post_id", "person_id", window_end("ts", HALF_HOUR_MS).alias("window_end")).agg(
            F.sum("is_comment").alias("comments"), F.sum("is_reply").alias("replies"), F.sum("is_like").alias("likes"),
            F.max("ts").alias("last_activity"))
        first = keys.where("kind = 'user'").select(F.col("id").alias("post_id"), "person_id", "first_end")
        self.activity.add(counts.join(first, ["post_id", "person_id"]), n)

    def _close_half_hours(self, n: int, lo: int | None, hi: int) -> None:
        """Hand the closed half hours of each post on, with the people new to it."""
        end = F.unix_millis("window_end")
        rows = self.activity.read(self._first_batch(lo, 2 * HALF_HOUR_MS + self.delay_ms, n), n).where(end <= hi)
        if lo is not None:
            rows = rows.where(end > lo - HALF_HOUR_MS - self.delay_ms)
        # An event can turn out to be a person's first after a later one was
        # stored.  Both lie within the delay, so the rows read here tell.
        pair = Window.partitionBy("post_id", "person_id")
        rows = rows.withColumn("first_end", F.min("first_end").over(pair))
        if lo is not None:
            rows = rows.where(end > lo)
        per_person = rows.groupBy("post_id", "window_end", "person_id").agg(
            *(F.sum(c).alias(c) for c in ("comments", "replies", "likes")), F.max("last_activity").alias("last_activity"),
            F.max((F.col("first_end") == end).cast("long")).alias("is_new"))
        self.buckets.add(per_person.groupBy("post_id", "window_end").agg(
            *(F.sum(c).alias(c) for c in ("comments", "replies", "likes")), F.count("*").alias("users"),
            F.sum("is_new").alias("new_users"), F.max("last_activity").alias("last_activity")), n)

    def _match(self, events: DataFrame, keys: DataFrame, n: int, max_ms: int) -> None:
        """Find the parents' authors of new and waiting responses."""
        known = keys.where("kind IN ('p', 'c') AND owner_id IS NOT NULL").select(
            F.col("kind").alias("parent_kind"), F.col("id").alias("parent_id"), "owner_id")
        waiting = self.waiting.read(n - 1, n - 1)
        matched = cut_lineage(responses(events).unionByName(waiting).join(known, ["parent_kind", "parent_id"], "left"))
        self.waiting.add(matched.where(F.col("owner_id").isNull() & (F.unix_millis("ts") >= max_ms - self.keep_ms)), n)
        self.edges.add(matched.where("owner_id IS NOT NULL"), n)
        self.hours.add(ia.hour_counts(self.edges.read(n, n)), n)

    def _close_hours(self, n: int, lo: int | None, hi: int) -> None:
        """Write the four-hour windows that closed, and closed ones that a late parent changed."""
        def ends(hours: DataFrame) -> DataFrame:
            last = F.unix_millis("hour_end")
            return hours.select(F.explode(F.sequence(last, last + (SPAN_HOURS - 1) * HOUR_MS, F.lit(HOUR_MS))).alias("e"))

        changed = ends(self.hours.read(n, n)).where(F.col("e") <= hi)
        if lo is None:
            due = changed
        elif lo // HOUR_MS == hi // HOUR_MS:
            due = changed.where(F.col("e") <= lo)
        else:
            recent = self.hours.read(self._first_batch(lo, (SPAN_HOURS + 1) * HOUR_MS, n), n)
            due = changed.unionByName(ends(recent).where((F.col("e") > lo) & (F.col("e") <= hi)))
        due = cut_lineage(due.distinct())
        first, count = due.agg(F.min("e"), F.count("*")).first()
        if first is None:
            return
        hour = F.explode(F.sequence(F.col("e") - (SPAN_HOURS - 1) * HOUR_MS, F.col("e"), F.lit(HOUR_MS)))
        needed = due.select(hour.alias("hour")).distinct().select(F.timestamp_millis("hour").alias("hour_end"))
        hours = cut_lineage(self.hours.read(self._first_batch(first, (SPAN_HOURS + 1) * HOUR_MS, n), n)
                            .join(needed, "hour_end", "left_semi")
                            .groupBy("hour_end", "owner_id", "actor_id").agg(F.sum("n").alias("n")))
        windows = due.select(F.timestamp_millis("e").alias("window_end"))
        pairs = cut_lineage(ia.pair_counts_of_hours(hours, SPAN_HOURS).join(windows, "window_end", "left_semi"))
        self.pair_counts.replace(pairs, count)
        if self.profiles is None:
            return
        targets, candidates, static = self.profiles
        online = cut_lineage(ia.online_persons_of_hours(hours, SPAN_HOURS).join(windows, "window_end", "left_semi"))
        busy = (hours.select(F.col("hour_end").alias("window_end")).distinct().join(windows, "window_end", "left_semi")
                .select((F.col("window_end") - F.expr("INTERVAL 1 MILLISECOND")).alias("ts")))
        found = cut_lineage(rc.whom_to_follow(busy, targets, candidates, static, pairs, online, k=self.k))
        self.recommendations.replace(found, count)
        self.send("follow", reports.follow_report(found), n)

    def window_activity(self) -> DataFrame:
        """New comments, replies, likes and people of each post in each closed half hour."""
        return self.buckets.read().select(
            "post_id", (F.col("window_end") - F.expr("INTERVAL 30 MINUTES")).alias("window_start"), "window_end",
            "comments", "replies", "likes", "users", "last_activity")
