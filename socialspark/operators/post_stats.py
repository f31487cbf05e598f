"""Engagement statistics of posts in event-time windows.

Activity rows are ``post_id, is_comment, is_reply, is_like, person_id, ts``.
Everything is aggregated to (post, window) buckets before any window
function runs, so a viral post adds one row per half hour, not one per like,
and every shuffle is keyed by post and bucket (or post and person), never by
post alone on raw events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from socialspark.functions.time import HALF_HOUR_MS, HOUR_MS, utc_day, window_end

STATS_COLUMNS = ["window_start", "window_end", "post_id", "comment_count", "reply_count",
                 "like_count", "unique_users", "unique_users_hourly", "last_activity"]


def activity(comments: DataFrame, likes: DataFrame) -> DataFrame:
    """One row per comment, reply or like, flagged by kind, on its root post."""
    is_reply = F.col("parent_comment_id").isNotNull()
    from_comments = comments.select(
        "post_id", (~is_reply).cast("int").alias("is_comment"), is_reply.cast("int").alias("is_reply"),
        F.lit(0).alias("is_like"), "person_id", "ts")
    from_likes = likes.select("post_id", F.lit(0).alias("is_comment"), F.lit(0).alias("is_reply"),
                              F.lit(1).alias("is_like"), "person_id", "ts")
    return from_comments.unionByName(from_likes)


def window_counts(act: DataFrame, size_ms: int = HALF_HOUR_MS) -> DataFrame:
    """Per post and tumbling window: new comments, replies, likes, users, latest time."""
    return (act.withColumn("window_end", window_end("ts", size_ms))
            .groupBy("post_id", "window_end").agg(
                F.sum("is_comment").cast("long").alias("comments"),
                F.sum("is_reply").cast("long").alias("replies"),
                F.sum("is_like").cast("long").alias("likes"),
                F.count_distinct("person_id").alias("users"),
                F.max("ts").alias("last_activity"))
            .select("post_id",
                    (F.col("window_end") - F.expr(f"INTERVAL {size_ms // 60000} MINUTES")).alias("window_start"),
                    "window_end", "comments", "replies", "likes", "users", "last_activity"))


def running_totals(act: DataFrame, size_ms: int = HALF_HOUR_MS) -> DataFrame:
    """Lifetime totals of each post at the end of every window in which it had activity.

    Distinct users are exact: each (post, person) counts once, in the window
    of its first activity, and a running sum of those first appearances
    gives the lifetime distinct count.  The activity itself is shuffled once, by
    (post, person), and its counts by (post, bucket), so a hot post spreads over
    many tasks; the running sum then sees at most one row per post and window.
    """
    by_person = Window.partitionBy("post_id", "person_id").orderBy(F.asc_nulls_last("ts"))
    firsts = act.withColumn("is_new", (F.row_number().over(by_person) == 1).cast("long"))
    merged = firsts.groupBy("post_id", window_end("ts", size_ms).alias("window_end")).agg(
        F.count(F.lit(1)).alias("new_activity"),
        F.sum("is_comment").cast("long").alias("comments"),
        F.sum("is_reply").cast("long").alias("replies"),
        F.sum("is_like").cast("long").alias("likes"),
        F.max("ts").alias("last_activity"),
        F.sum("is_new").alias("new_users"))
    upto = Window.partitionBy("post_id").orderBy("window_end").rowsBetween(Window.unboundedPreceding, 0)
    return merged.select(
        "post_id", "window_end", "new_activity",
        F.sum("comments").over(upto).alias("comment_count"),
        F.sum("replies").over(upto).alias("reply_count"),
        F.sum("likes").over(upto).alias("like_count"),
        F.sum("new_users").over(upto).alias("unique_users"),
        "last_activity")


def _minutes(ms: int) -> Column:
    return F.expr(f"INTERVAL {ms // 60000} MINUTES")


def active_snapshots(totals: DataFrame, size_ms: int = HALF_HOUR_MS,
                     active_ms: int = 12 * HOUR_MS, refresh_ms: int = HOUR_MS) -> DataFrame:
    """Carry each post's running totals forward to every window end at which it is active.

    A post is active at ``E`` if it has activity in ``[E - active, E)``.  With
    ``b`` the end of a bucket holding activity, that is every ``E`` in
    ``[b, b + active - size]``; the snapshot shown at ``E`` is the latest
    bucket at or before ``E``, so each snapshot is repeated until the next one
    or the end of the horizon (an as-of fill).

    ``unique_users_hourly`` refreshes the distinct-user count only at ends on a
    multiple of ``refresh_ms``.  Elsewhere it shows the count as of ``E - size``
    if the post had activity in ``[E - active, E - size)``, else 0.  Only a
    snapshot's own window can differ from the exact count: a carried row's
    previous window holds the same snapshot.
    """
    by_post = Window.partitionBy("post_id").orderBy("window_end")
    horizon = active_ms - size_ms
    with_neighbours = totals.select(
        "*",
        F.lead("window_end").over(by_post).alias("next_end"),
        F.lag("window_end").over(by_post).alias("prev_end"),
        F.lag("unique_users").over(by_post).alias("prev_users"))
    last_end = F.least(
        F.coalesce(F.col("next_end") - _minutes(size_ms), F.col("window_end") + _minutes(horizon)),
        F.col("window_end") + _minutes(horizon))
    exploded = with_neighbours.select(
        "*", F.explode(F.sequence("window_end", last_end, _minutes(size_ms))).alias("report_end"))
    on_refresh = F.pmod(F.unix_millis("report_end"), F.lit(refresh_ms)) == 0
    own_window = F.col("report_end") == F.col("window_end")
    prev_active = F.col("prev_end").isNotNull() & (F.col("prev_end") >= F.col("window_end") - _minutes(horizon))
    hourly = (F.when(on_refresh | ~own_window, F.col("unique_users"))
              .when(prev_active, F.col("prev_users"))
              .otherwise(F.lit(0).cast("long")))
    return exploded.select(
        (F.col("report_end") - _minutes(size_ms)).alias("window_start"),
        F.col("report_end").alias("window_end"), "post_id", "comment_count", "reply_count",
        "like_count", "unique_users", hourly.alias("unique_users_hourly"), "last_activity")


def active_post_stats(act: DataFrame, emit_empty_windows: bool = False,
                      size_ms: int = HALF_HOUR_MS, active_ms: int = 12 * HOUR_MS,
                      refresh_ms: int = HOUR_MS) -> DataFrame:
    """Active-post report: at every window end, lifetime counts of each post
    active in the trailing ``active_ms``.

    By default only windows that themselves hold activity report; with
    ``emit_empty_windows`` every end at which some post is active reports.
    The semi join is against the distinct window ends: one row per half hour
    of the period, whatever the row count, so they are broadcast and the far
    more numerous report rows stay where they are.
    """
    totals = running_totals(act, size_ms)
    snaps = active_snapshots(totals, size_ms, active_ms, refresh_ms)
    if emit_empty_windows:
        return snaps
    busy = act.select(window_end("ts", size_ms).alias("window_end")).distinct()
    return snaps.join(F.broadcast(busy), "window_end", "left_semi").select(*STATS_COLUMNS)


def lifetime_totals(act: DataFrame) -> DataFrame:
    return act.groupBy("post_id").agg(
        F.sum("is_comment").cast("long").alias("comment_count"),
        F.sum("is_reply").cast("long").alias("reply_count"),
        F.sum("is_like").cast("long").alias("like_count"),
        F.count_distinct("person_id").alias("unique_users"),
        F.min("ts").alias("first_activity"), F.max("ts").alias("last_activity"))


def daily_engagement(act: DataFrame) -> DataFrame:
    """Per post and UTC day: new activity by kind, that day's users and the
    cumulative distinct users up to the end of the day."""
    dated = act.withColumn("day", utc_day("ts"))
    per_day = dated.groupBy("post_id", "day").agg(
        F.sum("is_comment").cast("long").alias("comments"),
        F.sum("is_reply").cast("long").alias("replies"),
        F.sum("is_like").cast("long").alias("likes"),
        F.count_distinct("person_id").alias("users"))
    first_day = (dated.groupBy("post_id", "person_id").agg(F.min("day").alias("day"))
                 .groupBy("post_id", "day").agg(F.count(F.lit(1)).alias("new_users")))
    upto = Window.partitionBy("post_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (per_day.join(first_day, ["post_id", "day"], "left")
            .select("post_id", "day", "comments", "replies", "likes", "users",
                    F.sum(F.coalesce("new_users", F.lit(0))).over(upto).cast("long").alias("cumulative_users")))


def active_spans(act: DataFrame, size_ms: int = HALF_HOUR_MS, active_ms: int = 12 * HOUR_MS) -> DataFrame:
    """Maximal runs of consecutive window ends at which each post is active.

    Buckets whose active ranges ``[b, b + active - size]`` touch or overlap
    merge into one run (a gaps-and-islands pass over at most one row per
    post and bucket).
    """
    per_bucket = (act.withColumn("b", window_end("ts", size_ms))
                  .groupBy("post_id", "b").agg(F.count(F.lit(1)).alias("n")))
    by_post = Window.partitionBy("post_id").orderBy("b")
    reach = F.col("b") + _minutes(active_ms - size_ms)
    flagged = per_bucket.select(
        "post_id", "b", "n", reach.alias("reach"),
        F.max(reach).over(by_post.rowsBetween(Window.unboundedPreceding, -1)).alias("prev_reach"))
    starts = F.when(F.col("prev_reach").isNull()
                    | (F.col("b") > F.col("prev_reach") + _minutes(size_ms)), 1).otherwise(0)
    runs = flagged.withColumn("run", F.sum(starts).over(by_post.rowsBetween(Window.unboundedPreceding, 0)))
    spans = runs.groupBy("post_id", "run").agg(
        F.min("b").alias("first_end"), F.max("reach").alias("last_end"),
        F.sum("n").alias("activity"))
    return spans.select(
        "post_id", "first_end", "last_end",
        ((F.unix_millis("last_end") - F.unix_millis("first_end")) / F.lit(size_ms) + 1).cast("long").alias("windows"),
        F.col("activity").cast("long").alias("activity"))


def active_set_churn(spans: DataFrame, size_ms: int = HALF_HOUR_MS) -> DataFrame:
    """Per window end: posts active, posts that became active and posts that
    stopped being active since the previous end, from ``active_spans``.

    Each span adds one entry at its first end and one expiry one window
    after its last end; the change counts are aggregated per end (partial
    aggregates), so the running sum that gives the active count runs over
    one row per distinct end of the period, not over posts.  Ends between
    two changes are filled from the last change (bounded by the period).
    """
    step = _minutes(size_ms)
    changes = spans.select(F.col("first_end").alias("window_end"), F.lit(1).alias("entered"),
                           F.lit(0).alias("expired")).unionByName(
        spans.select((F.col("last_end") + step).alias("window_end"), F.lit(0).alias("entered"),
                     F.lit(1).alias("expired")))
    per_end = changes.groupBy("window_end").agg(
        F.sum("entered").cast("long").alias("entered"), F.sum("expired").cast("long").alias("expired"))
    timeline = Window.orderBy("window_end")
    running = per_end.select(
        "window_end", "entered", "expired",
        F.sum(F.col("entered") - F.col("expired")).over(
            timeline.rowsBetween(Window.unboundedPreceding, 0)).alias("active_posts"),
        F.lead("window_end").over(timeline).alias("next_change"))
    # Ends after a change and before the next one keep its active count and
    # see no entries or expiries; a gap with no active post yields no rows.
    filled = running.where(F.col("active_posts") > 0).select(
        F.explode(F.sequence("window_end", F.coalesce(F.col("next_change") - step, F.col("window_end")),
                             step)).alias("end"),
        "window_end", "entered", "expired", "active_posts")
    changed = F.col("end") == F.col("window_end")
    quiet_rows = filled.select(
        F.col("end").alias("window_end"), F.col("active_posts").cast("long").alias("active_posts"),
        F.when(changed, F.col("entered")).otherwise(F.lit(0)).cast("long").alias("entered"),
        F.when(changed, F.col("expired")).otherwise(F.lit(0)).cast("long").alias("expired"))
    emptied = running.where(F.col("active_posts") == 0).select(
        "window_end", F.lit(0).cast("long").alias("active_posts"), "entered", "expired")
    return quiet_rows.unionByName(emptied)
