"""Interaction graph: who responded to whom, and when.

An interaction is (author of the direct parent, actor, the child's time).
Sliding four-hour counts are built from one-hour buckets: each bucket row
is replicated to the four window ends that cover it, which is what
``F.window(ts, '4 hours', '1 hour')`` does, but after the hourly
pre-aggregation instead of per raw event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialspark.functions.time import HOUR_MS, utc_day, window_end, window_start


def interactions(posts: DataFrame, comments: DataFrame, likes: DataFrame) -> DataFrame:
    """``owner_id, actor_id, ts, kind`` from clean posts, comments and likes.

    Parents are keyed by (kind, id) because post and comment ids share one
    space: a reply's parent is looked up among comments only.  One equi-join
    resolves all three kinds; a child whose parent is absent emits nothing.
    """
    parents = posts.select(F.lit("p").alias("parent_kind"), F.col("post_id").alias("parent_id"),
                           F.col("person_id").alias("owner_id")).unionByName(
        comments.select(F.lit("c").alias("parent_kind"), F.col("comment_id").alias("parent_id"),
                        F.col("person_id").alias("owner_id")))
    is_reply = F.col("parent_comment_id").isNotNull()
    children = comments.select(
        F.when(is_reply, F.lit("c")).otherwise(F.lit("p")).alias("parent_kind"),
        F.coalesce("parent_comment_id", "post_id").alias("parent_id"),
        F.col("person_id").alias("actor_id"), "ts",
        F.when(is_reply, F.lit("reply")).otherwise(F.lit("comment")).alias("kind")).unionByName(
        likes.select(F.lit("p").alias("parent_kind"), F.col("post_id").alias("parent_id"),
                     F.col("person_id").alias("actor_id"), "ts", F.lit("like").alias("kind")))
    return children.join(parents, ["parent_kind", "parent_id"]).select("owner_id", "actor_id", "ts", "kind")


def hourly_pairs(edges: DataFrame) -> DataFrame:
    """Directed (owner, actor) interaction counts per tumbling UTC hour."""
    return edges.groupBy(window_start("ts", HOUR_MS).alias("window_start"), "owner_id", "actor_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("ts").alias("last_ts"))


def _spread(df: DataFrame, hour_end: str, span_hours: int) -> DataFrame:
    """Replicate hourly rows to every window end of a ``span_hours`` sliding window."""
    offsets = F.array(*[F.lit(h * HOUR_MS) for h in range(span_hours)])
    return df.withColumn("k", F.explode(offsets)).withColumn(
        "window_end", F.timestamp_millis(F.unix_millis(hour_end) + F.col("k"))).drop("k", hour_end)


def hour_counts(edges: DataFrame) -> DataFrame:
    """Interactions per hour, owner and actor: the partial counts that four-hour windows are made of."""
    return edges.groupBy(window_end("ts", HOUR_MS).alias("hour_end"), "owner_id", "actor_id").agg(
        F.count(F.lit(1)).alias("n"))


def pair_counts(edges: DataFrame, span_hours: int = 4) -> DataFrame:
    """Symmetric pair counts over the trailing ``span_hours`` at every hourly end.

    Each interaction counts for (owner, actor) and (actor, owner); a
    self-interaction counts twice for (p, p).
    """
    return pair_counts_of_hours(hour_counts(edges), span_hours)


def pair_counts_of_hours(hourly: DataFrame, span_hours: int = 4) -> DataFrame:
    """``pair_counts`` from the rows of ``hour_counts``."""
    both = hourly.select("hour_end", F.col("owner_id").alias("person_id"),
                         F.col("actor_id").alias("other_id"), "n").unionByName(
        hourly.select("hour_end", F.col("actor_id").alias("person_id"),
                      F.col("owner_id").alias("other_id"), "n"))
    per_hour = both.groupBy("hour_end", "person_id", "other_id").agg(F.sum("n").alias("n"))
    # Each window is made by the pair's latest hour in it, which looks back for the
    # earlier ones.  So every window comes out once, and none has to be aggregated.
    by_pair = Window.partitionBy("person_id", "other_id").orderBy("hour_end")
    earlier = [F.lag(F.struct("hour_end", "n"), k).over(by_pair).alias(f"before_{k}") for k in range(1, span_hours)]
    rows = per_hour.select("*", F.lead("hour_end").over(by_pair).alias("next_hour"), *earlier)
    hour = F.lit(HOUR_MS)
    last = F.unix_millis("hour_end") + (span_hours - 1) * hour
    ends = F.sequence(F.unix_millis("hour_end"), F.least(last, F.unix_millis("next_hour") - hour), hour)
    total = F.col("n")
    for k in range(1, span_hours):
        inside = F.unix_millis(f"before_{k}.hour_end") > F.col("e") - span_hours * hour
        total += F.when(inside, F.col(f"before_{k}.n")).otherwise(F.lit(0))
    return rows.select("*", F.explode(ends).alias("e")).select(
        F.timestamp_millis("e").alias("window_end"), "person_id", "other_id", total.alias("n"))


def approx_pairs(edges: DataFrame, span_hours: int = 4) -> DataFrame:
    """Estimated unordered pairs of different people over the trailing ``span_hours``
    at every hourly end: one sketch per hour, merged over the span."""
    pair = F.when(F.col("owner_id") != F.col("actor_id"),
                  F.xxhash64(F.least("owner_id", "actor_id"), F.greatest("owner_id", "actor_id")))
    hourly = edges.groupBy(window_end("ts", HOUR_MS).alias("hour_end")).agg(F.hll_sketch_agg(pair, 14).alias("pairs"))
    return _spread(hourly, "hour_end", span_hours).groupBy("window_end").agg(
        F.hll_sketch_estimate(F.hll_union_agg("pairs")).alias("approx_pairs"))


def online_persons(edges: DataFrame, span_hours: int = 4) -> DataFrame:
    """People on either side of an interaction in the trailing ``span_hours``,
    with the number of interactions they took part in."""
    return online_persons_of_hours(hour_counts(edges), span_hours)


def online_persons_of_hours(hourly: DataFrame, span_hours: int = 4) -> DataFrame:
    """``online_persons`` from the rows of ``hour_counts``."""
    owners = hourly.select("hour_end", F.col("owner_id").alias("person_id"), "n")
    actors = (hourly.where(F.col("actor_id") != F.col("owner_id"))
              .select("hour_end", F.col("actor_id").alias("person_id"), "n"))
    per_hour = owners.unionByName(actors).groupBy("hour_end", "person_id").agg(F.sum("n").alias("interactions"))
    return (_spread(per_hour, "hour_end", span_hours)
            .groupBy("window_end", "person_id").agg(F.sum("interactions").alias("interactions")))


def mutual_pairs(edges: DataFrame) -> DataFrame:
    """Unordered pairs of different people who each responded to the other."""
    oriented = edges.where(F.col("owner_id") != F.col("actor_id")).select(
        F.least("owner_id", "actor_id").alias("person_a"),
        F.greatest("owner_id", "actor_id").alias("person_b"),
        (F.col("actor_id") < F.col("owner_id")).alias("a_acts"), "ts")
    agg = oriented.groupBy("person_a", "person_b").agg(
        F.count_if("a_acts").alias("a_to_b"), F.count_if(~F.col("a_acts")).alias("b_to_a"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return agg.where((F.col("a_to_b") > 0) & (F.col("b_to_a") > 0))


def daily_degrees(edges: DataFrame) -> DataFrame:
    """Per person and UTC day: distinct people responded to, and who responded."""
    dated = edges.where(F.col("owner_id") != F.col("actor_id")).withColumn("day", utc_day("ts"))
    as_actor = dated.select(F.col("actor_id").alias("person_id"), "day", F.col("owner_id").alias("peer"), F.lit(True).alias("out"))
    as_owner = dated.select(F.col("owner_id").alias("person_id"), "day", F.col("actor_id").alias("peer"), F.lit(False).alias("out"))
    # One row per peer and direction; two distinct counts at once would copy every interaction for each.
    peers = as_actor.unionByName(as_owner).groupBy("person_id", "day", "out", "peer").agg(F.count(F.lit(1)).alias("n"))
    return peers.groupBy("person_id", "day").agg(
        F.count_if(F.col("out") & F.col("peer").isNotNull()).alias("out_degree"),
        F.count_if(~F.col("out") & F.col("peer").isNotNull()).alias("in_degree"),
        F.sum("n").alias("interactions"))
