"""Keeps the clean tables current as each day's export comes in.

Every day adds a folder ``day=...`` to the stored ``posts``, ``comments`` and
``likes``: new rows, and new versions of the stored rows whose fate it changes.
Earlier folders are never written again.  A row counts until a later day
replaces it.  Stored rows are only scanned for the few that a day touches:
copies, parents, waiting replies, threads with a newly blacklisted comment and
rejected likes of new posts.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from socialspark.operators import cleaning, threads
from socialspark.operators.threads import PURGED, ROOT
from socialspark.session import cut_lineage, no_rows, path_exists, temporary_tables, use_utc, write_owned

KEYS = {"posts": ["post_id"], "comments": ["comment_id"], "likes": ["person_id", "post_id", "ts"]}
SCHEMAS = {
    "posts": "post_id long, person_id long, creation_date timestamp, replaces boolean, day date",
    "comments": ("comment_id long, person_id long, ts timestamp, reply_to_post_id long, reply_to_comment_id long, "
                 "status string, post_id long, thread_id long, replaces boolean, day date"),
    "likes": "person_id long, post_id long, ts timestamp, reason string, replaces boolean, day date",
    "blacklist": "comment_id long, day date",
    "counts": "table_name string, added long, removed long, day date",
}


class DailyCleaning:
    """The clean tables stored under ``folder``, brought forward one day at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        use_utc(spark)
        self.spark = spark
        self.folder = folder.rstrip("/")

    # stored tables --------------------------------------------------------
    def _stored(self, name: str, before: date | None) -> DataFrame:
        path = f"{self.folder}/{name}"
        if not path_exists(self.spark, path):
            return no_rows(self.spark, SCHEMAS[name])
        rows = self.spark.read.schema(SCHEMAS[name]).parquet(path)
        return rows if before is None else rows.where(F.col("day") < F.lit(before))

    def _current(self, name: str, before: date | None = None,
                 only: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
        """The newest version of every stored row, as of the days before ``before``.

        ``only`` picks the rows that matter.  It comes first, so that just these
        are moved to look for newer versions.
        """
        stored = self._stored(name, before)
        rows = only(stored)
        newer = stored.where("replaces").select(*(F.col(k).alias(f"new_{k}") for k in KEYS[name]),
                                              F.col("day").alias("new_day"))
        same = F.col("new_day") > F.col("day")
        for k in KEYS[name]:
            same &= F.col(k) == F.col(f"new_{k}")
        return rows.join(newer, same, "left_anti")

    def posts(self) -> DataFrame:
        """One row per post, as of its earliest export."""
        return self._current("posts").select("post_id", "person_id", "creation_date")

    def comments(self) -> DataFrame:
        """Surviving comments whose root post is known."""
        return self._current("comments").where(F.col("status") == ROOT).select(
            "comment_id", "person_id", "ts", "post_id", F.col("reply_to_comment_id").alias("parent_comment_id"))

    def likes(self) -> DataFrame:
        """Likes strictly after their post."""
        return self._current("likes").where(F.col("reason").isNull()).select("person_id", "post_id", "ts")

    def rejects(self) -> DataFrame:
        """Rows that are held back for now, with the reason."""
        comments = self._current("comments").where(~F.col("status").isin(ROOT, PURGED)).select(
            "comment_id", "person_id", "reply_to_comment_id", F.col("status").alias("reason"))
        return cleaning.rejects_table(comments, self._current("likes").where(F.col("reason").isNotNull()))

    def counts(self) -> DataFrame:
        """Per day and table, the clean rows it gained and lost, and its size after that day."""
        so_far = Window.partitionBy("table_name").orderBy("day")
        return self._stored("counts", None).select(
            "day", "table_name", "added", "removed", F.sum(F.col("added") - F.col("removed")).over(so_far).alias("total"))

    # one day --------------------------------------------------------------
    def update(self, day: date, posts: DataFrame, comments: DataFrame, likes: DataFrame,
               blacklist: DataFrame) -> None:
        """Take in the export of ``day`` and the comment ids blacklisted that day.

        Only what earlier days stored is read, so a day that stopped halfway or
        has to be corrected can be run again; the days after it must follow.
        Any of the tables may be empty.  Rows may repeat, also across days.
        Null ids in ``blacklist`` are ignored.
        """
        def update_posts_and_likes() -> list[tuple]:
            with temporary_tables(self.spark):
                return [("posts", *self._update_posts(day, posts)), ("likes", *self._update_likes(day, likes))]

        def update_comments() -> list[tuple]:
            with temporary_tables(self.spark):
                return [("comments", *self._update_comments(day, comments, blacklist))]

        # Comments depend on neither posts nor likes, so both run side by side.
        with ThreadPoolExecutor(2) as pool:
            parts = [pool.submit(inheritable_thread_target(self.spark)(f))
                     for f in (update_posts_and_likes, update_comments)]
            counts = [row for part in parts for row in part.result()]
        made = self.spark.createDataFrame(counts, "table_name string, added long, removed long")
        write_owned(made.coalesce(1), f"{self.folder}/counts/day={day}")

    def _write(self, name: str, day: date, rows: DataFrame, added, removed) -> tuple[int, int]:
        """Write a day's versions and count the clean rows gained and lost on the way."""
        seen = Observation()
        columns = [c for c in self.spark.createDataFrame([], SCHEMAS[name]).columns if c != "day"]
        write_owned(rows.observe(seen, F.count_if(added).alias("added"), F.count_if(removed).alias("removed"))
                    .select(*columns), f"{self.folder}/{name}/day={day}")
        return seen.get.get("added", 0), seen.get.get("removed", 0)

    def _update_posts(self, day: date, posts: DataFrame) -> tuple[int, int]:
        arrived = cleaning.clean_posts(posts)
        held = (self._current("posts", day, lambda rows: rows.join(arrived.select("post_id"), "post_id", "left_semi"))
                .select("post_id", F.col("creation_date").alias("held_date")))
        replaces = F.col("held_date").isNotNull()
        changed = (arrived.join(held, "post_id", "left").where(~replaces | (F.col("creation_date") < F.col("held_date")))
                   .withColumn("replaces", replaces))
        return self._write("posts", day, changed, F.lit(True), F.col("replaces"))

    def _update_comments(self, day: date, comments: DataFrame, blacklist: DataFrame) -> tuple[int, int]:
        path = f"{self.folder}/blacklist/day={day}"
        write_owned(blacklist.select("comment_id").where("comment_id IS NOT NULL").distinct(), path)
        banned = self.spark.read.schema("comment_id long").parquet(path)
        arrived = cut_lineage(cleaning.distinct_comments(comments).select(
            "comment_id", "person_id", F.col("creation_date").alias("ts"), "reply_to_post_id", "reply_to_comment_id"))

        # Stored rows that the day names: copies, parents and blacklisted comments.
        named = (arrived.select("comment_id").unionByName(banned)
                 .unionByName(arrived.select(F.col("reply_to_comment_id").alias("comment_id"))).distinct())
        found = cut_lineage(self._current("comments", day, lambda rows: rows.join(named, "comment_id", "left_semi")))
        new = arrived.join(found, "comment_id", "left_anti")

        # Threads to resolve again: those with a newly blacklisted comment, and those that
        # wait for an id which is now there or blacklisted.  Cycles have no thread id.
        # A resolved thread bears the id of a stored comment, so only the few hit ones are
        # looked for among resolved comments; as a table of known size they need no shuffle.
        hit = cut_lineage(found.join(banned, "comment_id", "left_semi").select(F.col("thread_id").alias("open_id")).distinct())
        awaited = hit.unionByName(new.select(F.col("comment_id").alias("open_id"))).unionByName(
            banned.select(F.col("comment_id").alias("open_id"))).distinct()
        is_open = F.col("thread_id").eqNullSafe(F.col("open_id"))
        reopened = cut_lineage(self._current("comments", day, lambda rows: (
            rows.where(F.col("status") == ROOT).join(hit, is_open, "left_semi").unionByName(
                rows.where(~F.col("status").isin(ROOT, PURGED)).join(awaited, is_open, "left_semi")))))

        # A new reply below a stored comment that stays as it is shares that comment's fate.
        parents = found.join(reopened, "comment_id", "left_anti").select(
            F.col("comment_id").alias("reply_to_comment_id"), F.col("status").alias("parent_status"),
            F.col("post_id").alias("parent_post"), F.col("thread_id").alias("parent_thread"))
        top_level = F.col("reply_to_post_id").isNotNull()
        new = new.where(~top_level).join(parents, "reply_to_comment_id", "left").unionByName(
            new.where(top_level), allowMissingColumns=True)
        pending = cut_lineage(new.unionByName(reopened.select(
            "comment_id", "person_id", "ts", "reply_to_post_id", "reply_to_comment_id",
            F.col("status").alias("old_status"), F.col("post_id").alias("old_post"),
            F.col("thread_id").alias("old_thread")), allowMissingColumns=True))

        inherits = F.col("parent_status").isNotNull()
        nodes = pending.select("comment_id", F.when(inherits, F.lit(0)).otherwise(F.col("reply_to_post_id"))
                               .alias("reply_to_post_id"), "reply_to_comment_id")
        near = nodes.select("comment_id").unionByName(
            nodes.select(F.col("reply_to_comment_id").alias("comment_id"))).distinct()
        all_banned = self._stored("blacklist", day).select("comment_id").unionByName(banned)
        chains = threads.resolve_reply_chains(nodes, all_banned.join(near, "comment_id", "left_semi"))
        ends = pending.where(inherits).select(F.col("comment_id").alias("end_id"), "parent_status", "parent_post",
                                              "parent_thread")
        chains = chains.join(ends, (F.col("status") == ROOT) & (F.col("anchor_id") == F.col("end_id")), "left").select(
            "comment_id", F.coalesce("parent_status", "status").alias("status"),
            F.when(inherits, F.col("parent_post")).otherwise(F.col("post_id")).alias("post_id"),
            F.when(inherits, F.col("parent_thread")).otherwise(F.col("anchor_id")).alias("thread_id"))

        replaces = F.col("old_status").isNotNull()
        same = (F.col("status").eqNullSafe(F.col("old_status")) & F.col("post_id").eqNullSafe(F.col("old_post"))
                & F.col("thread_id").eqNullSafe(F.col("old_thread")))
        changed = (pending.drop("parent_status", "parent_post", "parent_thread").join(chains, "comment_id")
                   .where(~same).withColumn("replaces", replaces))
        is_clean, was_clean = F.col("status") == ROOT, F.coalesce(F.col("old_status") == ROOT, F.lit(False))
        return self._write("comments", day, changed, is_clean & ~was_clean, was_clean & ~is_clean)

    def _update_likes(self, day: date, likes: DataFrame) -> tuple[int, int]:
        arrived = cut_lineage(cleaning.distinct_likes(likes).withColumnRenamed("creation_date", "ts"))
        # Copies bear the same time, so likes of other times stay where they are.
        first, last = (F.timestamp_micros(F.lit(t).cast("long"))
                       for t in arrived.agg(F.min(F.unix_micros("ts")), F.max(F.unix_micros("ts"))).first())
        copies = self._current("likes", day, lambda rows: rows.where(F.col("ts").between(first, last))
                               .join(arrived, KEYS["likes"], "left_semi"))
        new = arrived.join(copies, KEYS["likes"], "left_anti")
        new_posts = self._stored("posts", None).where(F.col("day") == F.lit(day)).select("post_id")
        again = self._current("likes", day, lambda rows: rows.where(F.col("reason").isNotNull())
                              .join(new_posts, "post_id", "left_semi"))
        again = cut_lineage(again.select(*KEYS["likes"], F.col("reason").alias("old_reason")))

        liked = arrived.select("post_id").unionByName(again.select("post_id")).distinct()
        posts = self._stored("posts", None).where(F.col("day") <= F.lit(day)).join(liked, "post_id", "left_semi")
        posts = cleaning.clean_posts(posts)
        judged_new = cleaning.judge_likes(new.withColumnRenamed("ts", "creation_date"), posts)
        judged_again = (cleaning.judge_likes(again.withColumnRenamed("ts", "creation_date"), posts)
                        .join(again, KEYS["likes"]).where(~F.col("reason").eqNullSafe(F.col("old_reason"))))
        changed = judged_new.withColumn("replaces", F.lit(False)).unionByName(
            judged_again.drop("old_reason").withColumn("replaces", F.lit(True)))
        return self._write("likes", day, changed, F.col("reason").isNull(), F.lit(False))


def apply_exports(spark: SparkSession, exports: dict[str, DataFrame], folder: str) -> DailyCleaning:
    """Take in several days in order.

    ``exports`` holds ``posts``, ``comments``, ``likes`` and ``blacklist``, each
    with the ``day`` its rows arrive on; rows without a day are left out.
    """
    state = DailyCleaning(spark, folder)
    days = [e.select("day") for e in exports.values()]
    arrived = days[0]
    for more in days[1:]:
        arrived = arrived.union(more)
    for (day,) in arrived.where("day IS NOT NULL").distinct().orderBy("day").collect():
        state.update(day, **{name: e.where(F.col("day") == F.lit(day)).drop("day") for name, e in exports.items()})
    return state
