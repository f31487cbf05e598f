"""Whom to follow: profile features, static pair scores and hourly top-k.

Score of candidate ``c`` for target ``t`` at hourly window end ``E``::

    score = online(E, c) + w_interaction * n(E, t, c) + static(t, c)
    static = w_location * same_location + w_organisation * same_organisation
             + w_tag * common_tags + friend_penalty * is_friend

Being online and interacting can only add to a score, so three short lists hold
each (window, target) block's top ``k``, and only these people are scored:

* everyone who interacted with the target in the window;
* the first ``k`` of all candidates by static score, found once per target;
* the first ``k`` by static score of the people online in the window.

The result equals the ranking over all candidates as long as the dynamic weights
are not negative.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from socialspark.functions.time import HOUR_MS, window_end
from socialspark.session import cut_lineage


@dataclass(frozen=True)
class Weights:
    """Feature weights of the similarity score."""

    online: int = 30
    interaction: int = 30
    location: int = 20
    organisation: int = 10
    tag: int = 20
    friend: int = -10000


DEFAULT_WEIGHTS = Weights()


def latest_value(dim: DataFrame, value: str, order: str | None = None) -> DataFrame:
    """One value per person from a dimension that may list several.

    The value of the row with the highest ``order`` wins, ties going to the higher
    value.  Without ``order`` the highest value does.
    """
    last = F.max(F.struct(order or value, F.col(value).alias("_value")))["_value"]
    return dim.groupBy("person_id").agg(last.alias(value), F.count(F.lit(1)).alias("rows"))


def profile(persons: DataFrame, places: DataFrame, orgs: DataFrame, interests: DataFrame,
            knows: DataFrame) -> DataFrame:
    """``person_id, place_id, org_id, tags, friends`` for every person."""
    place = latest_value(places, "place_id").drop("rows")
    org = latest_value(orgs, "org_id").drop("rows")
    tags = interests.groupBy("person_id").agg(F.array_sort(F.collect_set("tag_id")).alias("tags"))
    friends = knows.groupBy("person_id").agg(F.array_sort(F.collect_set("friend_id")).alias("friends"))
    empty = F.array().cast("array<bigint>")
    return (persons.select("person_id").join(place, "person_id", "left").join(org, "person_id", "left")
            .join(tags, "person_id", "left").join(friends, "person_id", "left")
            .select("person_id", "place_id", "org_id", F.coalesce("tags", empty).alias("tags"),
                    F.coalesce("friends", empty).alias("friends")))


def distinct_targets(targets: DataFrame, persons: DataFrame) -> DataFrame:
    """Distinct target ids that are persons."""
    return targets.select("person_id").distinct().join(persons.select("person_id"), "person_id", "left_semi")


def candidate_pool(persons: DataFrame, targets: DataFrame) -> DataFrame:
    """Every person except the targets."""
    return persons.select("person_id").join(targets.select("person_id"), "person_id", "left_anti")


def sparse_static_features(tgts: DataFrame, candidates: DataFrame, places: DataFrame,
                           orgs: DataFrame, interests: DataFrame, knows: DataFrame,
                           w: Weights = DEFAULT_WEIGHTS) -> DataFrame:
    """Static features of the (target, candidate) pairs with at least one
    non-zero feature, from equi-joins on place, organisation, tag and the
    knows table.  Pairs absent here have all-zero static features."""
    place = latest_value(places, "place_id").drop("rows")
    org = latest_value(orgs, "org_id").drop("rows")
    cand = candidates.select(F.col("person_id").alias("candidate_id"))
    t_ids = tgts.select("person_id")

    def shared(dim: DataFrame, key: str) -> DataFrame:
        t_side = dim.join(t_ids, "person_id", "left_semi")
        c_side = dim.withColumnRenamed("person_id", "candidate_id").join(cand, "candidate_id", "left_semi")
        return t_side.join(c_side, key).select("person_id", "candidate_id")

    zero = F.lit(0)
    loc = shared(place.where(F.col("place_id").isNotNull()), "place_id").select(
        "person_id", "candidate_id", F.lit(1).alias("loc"), zero.alias("org"), zero.alias("tag"), zero.alias("fr"))
    org_rows = shared(org.where(F.col("org_id").isNotNull()), "org_id").select(
        "person_id", "candidate_id", zero.alias("loc"), F.lit(1).alias("org"), zero.alias("tag"), zero.alias("fr"))
    tag_rows = (shared(interests.select("person_id", "tag_id").distinct(), "tag_id")
                .groupBy("person_id", "candidate_id").agg(F.count(F.lit(1)).cast("int").alias("tag"))
                .select("person_id", "candidate_id", zero.alias("loc"), zero.alias("org"), "tag", zero.alias("fr")))
    friend_rows = (knows.select("person_id", F.col("friend_id").alias("candidate_id")).distinct()
                   .join(t_ids, "person_id", "left_semi").join(cand, "candidate_id", "left_semi")
                   .select("person_id", "candidate_id", zero.alias("loc"), zero.alias("org"),
                           zero.alias("tag"), F.lit(1).alias("fr")))
    merged = loc.unionByName(org_rows).unionByName(tag_rows).unionByName(friend_rows).groupBy(
        "person_id", "candidate_id").agg(
        F.max("loc").alias("same_location"), F.max("org").alias("same_organisation"),
        F.max("tag").alias("common_tags"), F.max("fr").alias("friend"))
    return merged.select(
        "person_id", "candidate_id", F.col("same_location").cast("int"),
        F.col("same_organisation").cast("int"), F.col("common_tags").cast("int"),
        (F.col("friend") * F.lit(w.friend)).cast("int").alias("is_friend"),
        (F.col("same_location") * w.location + F.col("same_organisation") * w.organisation
         + F.col("common_tags") * w.tag + F.col("friend") * w.friend).cast("long").alias("static_score"))


def static_pair_features(tgts: DataFrame, candidates: DataFrame, sparse: DataFrame) -> DataFrame:
    """Every (target, candidate) pair with its static features (zeros filled).

    The output is by definition targets x candidates.
    """
    grid = candidates.select(F.col("person_id").alias("candidate_id")).crossJoin(tgts.select("person_id"))
    zero = F.lit(0)
    return grid.join(sparse, ["person_id", "candidate_id"], "left").select(
        "person_id", "candidate_id",
        F.coalesce("same_location", zero).cast("int").alias("same_location"),
        F.coalesce("same_organisation", zero).cast("int").alias("same_organisation"),
        F.coalesce("common_tags", zero).cast("int").alias("common_tags"),
        F.coalesce("is_friend", zero).cast("int").alias("is_friend"),
        F.coalesce("static_score", zero).cast("long").alias("static_score"))


def common_interests(tgts: DataFrame, candidates: DataFrame, interests: DataFrame) -> DataFrame:
    """(target, candidate) pairs sharing interest tags, with the shared tags."""
    dist = interests.select("person_id", "tag_id").distinct()
    t_side = dist.join(tgts.select("person_id"), "person_id", "left_semi")
    c_side = (dist.withColumnRenamed("person_id", "candidate_id")
              .join(candidates.select(F.col("person_id").alias("candidate_id")), "candidate_id", "left_semi"))
    return t_side.join(c_side, "tag_id").groupBy("person_id", "candidate_id").agg(
        F.count(F.lit(1)).cast("int").alias("common_tags"),
        F.array_sort(F.collect_list("tag_id")).alias("tags"))


def static_leaders(tgts: DataFrame, cand_ids: DataFrame, sparse: DataFrame, k: int) -> DataFrame:
    """Each target's first ``k`` candidates by static score, ties to the lower id.

    People without any feature in common score 0.  The lowest ids of these are
    looked up only for targets with fewer than ``k`` better candidates.
    """
    order = Window.partitionBy("person_id").orderBy(F.desc("static_score"), "candidate_id")

    def first(rows: DataFrame) -> DataFrame:
        return rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place")

    known = sparse.select("person_id", "candidate_id", "static_score")
    counts = known.groupBy("person_id").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("static_score") > 0).alias("better"))
    need = cut_lineage(tgts.select("person_id").join(counts, "person_id", "left")
                       .where(F.coalesce("better", F.lit(0)) < k)
                       .select("person_id", (F.coalesce("n", F.lit(0)) + k).alias("ids")))
    most = need.agg(F.max("ids")).first()[0]
    if most is None:
        return first(known)
    lowest = (cand_ids.orderBy("candidate_id").limit(int(most))
              .withColumn("place", F.row_number().over(Window.orderBy("candidate_id"))))
    others = (need.join(lowest, F.col("place") <= F.col("ids")).select("person_id", "candidate_id")
              .join(known, ["person_id", "candidate_id"], "left_anti").withColumn("static_score", F.lit(0).cast("long")))
    return first(first(known).unionByName(others))


def whom_to_follow(edges: DataFrame, tgts: DataFrame, candidates: DataFrame, sparse: DataFrame,
                   pairs: DataFrame, online: DataFrame, k: int = 5,
                   w: Weights = DEFAULT_WEIGHTS) -> DataFrame:
    """Top ``k`` candidates per target at every hourly end whose last hour holds
    an interaction.

    ``pairs`` is the symmetric four-hour pair count (``window_end, person_id,
    other_id, n``) and ``online`` the four-hour online set (``window_end,
    person_id``); ``sparse`` holds the non-zero static features.

    Being online and interacting can only add to a score.  So besides the people
    a target interacted with, only two short lists can hold its top ``k``: the
    first ``k`` by static score of all candidates, and of those online.  However
    many people are online, few are scored.
    """
    if w.online < 0 or w.interaction < 0:
        raise ValueError("candidate pruning needs non-negative dynamic weights")
    cand_ids = candidates.select(F.col("person_id").alias("candidate_id"))
    windows = cut_lineage(edges.select(window_end("ts", HOUR_MS).alias("window_end")).distinct())
    block = ["window_end", "person_id"]
    # Only the targets' rows of the pair counts can score.
    target_pairs = (pairs.join(tgts.select("person_id"), "person_id", "left_semi").join(windows, "window_end", "left_semi")
                    .select(*block, F.col("other_id").alias("candidate_id"), F.col("n").alias("interactions")))
    online_c = (online.select("window_end", F.col("person_id").alias("candidate_id"))
                .join(windows, "window_end", "left_semi").join(cand_ids, "candidate_id", "left_semi"))
    zero = F.lit(0)

    def scored(rows: DataFrame) -> DataFrame:
        joined = (rows
                  .join(online.select("window_end", F.col("person_id").alias("candidate_id"),
                                      F.lit(w.online).alias("is_online")),
                        ["window_end", "candidate_id"], "left")
                  .join(target_pairs, [*block, "candidate_id"], "left")
                  .join(sparse, ["person_id", "candidate_id"], "left"))
        return joined.select(
            (F.col("window_end") - F.expr("INTERVAL 1 HOUR")).alias("window_start"), "window_end",
            "person_id", "candidate_id",
            F.coalesce("is_online", zero).cast("int").alias("is_online"),
            F.coalesce("interactions", zero).cast("long").alias("interactions"),
            F.coalesce("same_location", zero).cast("int").alias("same_location"),
            F.coalesce("same_organisation", zero).cast("int").alias("same_organisation"),
            F.coalesce("common_tags", zero).cast("int").alias("common_tags"),
            F.coalesce("is_friend", zero).cast("int").alias("is_friend"),
            F.coalesce("static_score", zero).cast("long").alias("static_score")).withColumn(
            "score", F.col("is_online") + F.col("interactions") * w.interaction + F.col("static_score"))

    def best(rows: DataFrame, *order: Column) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*block).orderBy(*order, "candidate_id"))
        return rows.withColumn("rank", place).where(F.col("rank") <= k)

    # The literal k lets each task drop all but its first k rows before the shuffle.
    similar = online_c.join(sparse.select("person_id", "candidate_id", "static_score"), "candidate_id")
    everyone = windows.crossJoin(static_leaders(tgts, cand_ids, sparse, k).select("person_id", "candidate_id"))
    considered = (target_pairs.join(cand_ids, "candidate_id", "left_semi").select(*block, "candidate_id")
                  .unionByName(best(similar, F.desc("static_score")).select(*block, "candidate_id"))
                  .unionByName(everyone).distinct())
    ranked = cut_lineage(best(scored(considered), F.desc("score")))

    # People who are online but have no feature in common score ``w.online``.  They
    # matter where the k-th score is no higher: then few similar people are online,
    # and the lowest online ids, as many more as there are of these, hold k others.
    full = ranked.where((F.col("rank") == k) & (F.col("score") > w.online)).select(*block)
    grid = windows.crossJoin(tgts.select("person_id"))
    need = cut_lineage(grid.join(full, block, "left_anti")
                       .join(similar.groupBy(*block).agg(F.count(F.lit(1)).alias("n")), block, "left")
                       .select(*block, (F.coalesce("n", zero) + k).alias("ids")))
    most = need.agg(F.max("ids")).first()[0]
    if most is not None:
        by_id = Window.partitionBy("window_end").orderBy("candidate_id")
        lowest = online_c.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= int(most))
        others = (need.join(lowest, "window_end").where("place <= ids").select(*block, "candidate_id")
                  .join(ranked, [*block, "candidate_id"], "left_anti"))
        ranked = best(ranked.drop("rank").unionByName(scored(others)), F.desc("score"))
    return ranked.select("window_start", "window_end", "person_id", F.col("rank").cast("int"), "candidate_id",
                         "is_online", "interactions", "same_location", "same_organisation", "common_tags",
                         "is_friend", F.col("score").cast("long"))


def follow_up(recs: DataFrame, edges: DataFrame, tgts: DataFrame, horizon_hours: int = 24) -> DataFrame:
    """Whether each recommended pair interacted, in either direction, within
    ``horizon_hours`` after the recommendation's window end.

    ``recs`` has ``window_end, person_id, rank, candidate_id``; window ends are
    on the hour.  Only edges touching a target can match, so the edges are cut
    to those by a semi-join on the targets, counted per
    pair and hour, and each hourly row is replicated to the ``horizon_hours``
    window ends whose horizon holds it, which makes the match an equi-join.
    """
    both = edges.select(F.col("owner_id").alias("person_id"), F.col("actor_id").alias("candidate_id"), "ts") \
        .unionByName(edges.where(F.col("owner_id") != F.col("actor_id")).select(
            F.col("actor_id").alias("person_id"), F.col("owner_id").alias("candidate_id"), "ts"))
    touching = both.join(tgts.select("person_id"), "person_id", "left_semi")
    hour_ms = F.unix_millis("ts") - F.pmod(F.unix_millis("ts"), F.lit(HOUR_MS))
    hourly = touching.groupBy(hour_ms.alias("hour_ms"), "person_id", "candidate_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"))
    back = F.array(*[F.lit(h * HOUR_MS) for h in range(horizon_hours)])
    spread = (hourly.withColumn("back", F.explode(back))
              .select(F.timestamp_millis(F.col("hour_ms") - F.col("back")).alias("window_end"),
                      "person_id", "candidate_id", "n", "first_ts")
              .groupBy("window_end", "person_id", "candidate_id")
              .agg(F.sum("n").alias("n"), F.min("first_ts").alias("first_ts")))
    return recs.select("window_end", "person_id", "rank", "candidate_id").join(
        spread, ["window_end", "person_id", "candidate_id"], "left").select(
        "window_end", "person_id", "rank", "candidate_id",
        F.col("n").isNotNull().alias("followed_up"),
        F.coalesce("n", F.lit(0)).cast("long").alias("interactions_after"),
        F.col("first_ts").alias("first_interaction_ts"))
