"""Cleaning of the raw export: deduplicate posts, purge blacklisted threads,
resolve every reply's root post, and keep only likes that follow their post.

All functions take and return DataFrames; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialspark.operators import threads
from socialspark.operators.threads import PURGED, ROOT
from socialspark.session import cut_lineage

COMMENT_COLUMNS = ["comment_id", "person_id", "creation_date", "location_ip", "browser_used",
                   "content", "length", "reply_to_post_id", "reply_to_comment_id", "place_id"]


def clean_posts(posts: DataFrame) -> DataFrame:
    """One row per ``post_id``: the earliest export of the post.

    Re-exports carry a later ``creation_date``; rows tied on the earliest
    date are exact copies.  A partial hash aggregate keeps this one shuffle.
    """
    earliest = F.min(F.struct("creation_date", "person_id"))
    return (posts.groupBy("post_id").agg(earliest.alias("e"))
            .select("post_id", F.col("e.person_id").alias("person_id"),
                    F.col("e.creation_date").alias("creation_date")))


def distinct_comments(comments: DataFrame) -> DataFrame:
    """Rows equal in ``comment_id`` are copies, so one row per id suffices."""
    return comments.dropDuplicates(["comment_id"])


def distinct_likes(likes: DataFrame) -> DataFrame:
    return likes.select("person_id", "post_id", "creation_date").distinct()


def purged_ids(chains: DataFrame) -> DataFrame:
    """``comment_id, depth`` of comments removed with a blacklisted thread."""
    return chains.where(F.col("status") == PURGED).select("comment_id", "depth")


def purge_blacklisted(comments_distinct: DataFrame, chains: DataFrame) -> DataFrame:
    """Distinct raw comment rows, all ten columns, minus the purged ids."""
    kept = chains.where(F.col("status") != PURGED).select("comment_id")
    return comments_distinct.join(kept, "comment_id", "left_semi").select(*COMMENT_COLUMNS)


def resolved_comments(comments_distinct: DataFrame, chains: DataFrame) -> DataFrame:
    """Surviving comments whose root post is found, with the root and direct parent."""
    roots = chains.where(F.col("status") == ROOT).select("comment_id", "post_id")
    return comments_distinct.join(roots, "comment_id").select(
        "comment_id", "person_id", F.col("creation_date").alias("ts"), "post_id",
        F.col("reply_to_comment_id").alias("parent_comment_id"))


def unresolved_comments(comments_distinct: DataFrame, chains: DataFrame) -> DataFrame:
    """Surviving comments whose chain ends without a root post, with the reason."""
    lost = chains.where(~F.col("status").isin(ROOT, PURGED)).select(
        "comment_id", F.col("status").alias("reason"))
    return comments_distinct.join(lost, "comment_id").select(
        "comment_id", "person_id", "reply_to_comment_id", "reason")


def reply_depths(chains: DataFrame) -> DataFrame:
    """Depth below the top-level comment and that comment's id, for resolved comments."""
    return chains.where(F.col("status") == ROOT).select(
        "comment_id", "post_id", "depth", F.col("anchor_id").alias("top_comment_id"))


def judge_likes(likes_distinct: DataFrame, posts_clean: DataFrame) -> DataFrame:
    """Distinct likes with ``reason`` null when valid, else why they are dropped.

    One left join decides both outputs.  The join key is skewed (one post can
    hold a tenth of the likes); adaptive execution splits that partition.
    """
    post_times = posts_clean.select("post_id", F.col("creation_date").alias("post_ts"))
    joined = likes_distinct.join(post_times, "post_id", "left")
    after = F.coalesce(F.col("creation_date") > F.col("post_ts"), F.lit(False))
    reason = (F.when(F.col("post_ts").isNull(), F.lit("unknown_post"))
              .when(~after, F.lit("not_after_post")))
    return joined.select("person_id", "post_id", F.col("creation_date").alias("ts"),
                         reason.alias("reason"))


def valid_likes(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("reason").isNull()).select("person_id", "post_id", "ts")


def rejected_likes(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("reason").isNotNull())


def audit(posts: DataFrame, comments: DataFrame, likes: DataFrame, chains: DataFrame,
          judged_likes: DataFrame) -> DataFrame:
    """Row accounting per output table: read = duplicates + purged + rejected + kept."""
    post_counts = posts.agg(F.count(F.lit(1)).alias("rows_read"),
                            F.count_distinct("post_id").alias("kept"))
    post_audit = post_counts.select(
        F.lit("posts").alias("table_name"), "rows_read",
        (F.col("rows_read") - F.col("kept")).alias("duplicates"),
        F.lit(0).cast("long").alias("purged"), F.lit(0).cast("long").alias("rejected"), "kept")

    comment_read = comments.agg(F.count(F.lit(1)).alias("rows_read"))
    comment_fate = chains.agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("status") == PURGED).alias("purged"),
        F.count_if(~F.col("status").isin(PURGED, ROOT)).alias("rejected"),
        F.count_if(F.col("status") == ROOT).alias("kept"))
    comment_audit = comment_read.crossJoin(comment_fate).select(
        F.lit("comments").alias("table_name"), "rows_read",
        (F.col("rows_read") - F.col("distinct_rows")).alias("duplicates"),
        "purged", "rejected", "kept")

    like_read = likes.agg(F.count(F.lit(1)).alias("rows_read"))
    like_fate = judged_likes.agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        F.count_if(F.col("reason").isNull()).alias("kept"))
    like_audit = like_read.crossJoin(like_fate).select(
        F.lit("likes").alias("table_name"), "rows_read",
        (F.col("rows_read") - F.col("distinct_rows")).alias("duplicates"),
        F.lit(0).cast("long").alias("purged"), "rejected", "kept")
    return post_audit.unionByName(comment_audit).unionByName(like_audit)


def rejects_table(unresolved: DataFrame, rejected: DataFrame) -> DataFrame:
    """One rejects table for both kinds, with the source table and reason per row."""
    comment_rows = unresolved.select(
        F.lit("comments").alias("table_name"), "comment_id", "person_id",
        F.lit(None).cast("long").alias("post_id"), "reply_to_comment_id",
        F.lit(None).cast("timestamp").alias("ts"), "reason")
    like_rows = rejected.select(
        F.lit("likes").alias("table_name"), F.lit(None).cast("long").alias("comment_id"),
        "person_id", "post_id", F.lit(None).cast("long").alias("reply_to_comment_id"),
        "ts", "reason")
    return comment_rows.unionByName(like_rows)


def blacklist_thread_sizes(comments_distinct: DataFrame, blacklist: DataFrame,
                           chains: DataFrame) -> DataFrame:
    """Per distinct blacklisted id: presence, comments its purge removes, deepest step.

    A comment below two blacklisted ids counts for both.  Only purged comments
    can lie below a blacklisted id, so the totals are taken over them alone.
    """
    banned = blacklist.select("comment_id").distinct()
    purged = chains.where(F.col("status") == PURGED).select("comment_id")
    purged_edges = cut_lineage(comments_distinct.join(purged, "comment_id", "left_semi")
                               .where(F.col("reply_to_comment_id").isNotNull())
                               .select(F.col("comment_id").alias("id"),
                                       F.col("reply_to_comment_id").alias("parent")))
    totals = threads.thread_totals(purged_edges).withColumnRenamed("id", "comment_id")
    present = banned.join(comments_distinct.select("comment_id"), "comment_id", "left_semi")
    itself = F.coalesce("present", F.lit(False))
    return (banned
            .join(present.withColumn("present", F.lit(True)), "comment_id", "left")
            .join(totals, "comment_id", "left")
            .select("comment_id", itself.alias("present"),
                    (F.coalesce("below", F.lit(0)) + itself.cast("long")).alias("removed"),
                    F.coalesce("height", F.when(itself, F.lit(0))).cast("int").alias("max_depth")))


def subtree_sizes(clean: DataFrame) -> DataFrame:
    """Direct replies, all descendants and subtree height of every clean comment."""
    edges = (clean.where(F.col("parent_comment_id").isNotNull())
             .select(F.col("comment_id").alias("id"), F.col("parent_comment_id").alias("parent")))
    direct = edges.groupBy(F.col("parent").alias("comment_id")).agg(F.count(F.lit(1)).alias("direct_replies"))
    totals = threads.subtree_totals(edges).withColumnRenamed("id", "comment_id")
    return (clean.select("comment_id").join(direct, "comment_id", "left").join(totals, "comment_id", "left")
            .select("comment_id",
                    F.coalesce("direct_replies", F.lit(0)).cast("long").alias("direct_replies"),
                    F.coalesce("below", F.lit(0)).cast("long").alias("descendants"),
                    F.coalesce("height", F.lit(0)).cast("int").alias("height")))


def reply_cycles(comments_distinct: DataFrame) -> DataFrame:
    """Comments on a reply cycle, with the cycle's smallest id and length."""
    chains = threads.resolve_reply_chains(comments_distinct)
    looping = chains.where(F.col("status") == threads.CYCLE).select("comment_id")
    edges = comments_distinct.join(looping, "comment_id", "left_semi").select(
        F.col("comment_id").alias("id"), F.col("reply_to_comment_id").alias("parent"))
    return threads.cycle_members(edges)
