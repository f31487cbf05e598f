"""Interaction and whom-to-follow jobs over a raw export folder (cleaned first)
and the profile tables beside it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from socialspark.functions import reports
from socialspark.functions.time import utc_day
from socialspark.operators import interactions as ia
from socialspark.operators import recommend as rc
from socialspark.plans.cleaned import cleaned_export
from socialspark.plans.cleaning import CLEANED_TABLES_SQL
from socialspark.session import cut_lineage, output_path, use_utc, write_by_window
from socialspark.sources import tables


class Profiles:
    """The profile tables under ``root`` and the derived target and candidate sets."""

    def __init__(self, spark: SparkSession, root: str):
        use_utc(spark)
        self.persons = tables.read_table(spark, root, "persons")
        self.places = tables.read_table(spark, root, "person_places")
        self.orgs = tables.read_table(spark, root, "person_orgs")
        self.interests = tables.read_table(spark, root, "person_interests")
        self.knows = tables.read_table(spark, root, "knows")
        self.targets_raw = tables.read_table(spark, root, "targets")

    @property
    def targets(self) -> DataFrame:
        return rc.distinct_targets(self.targets_raw, self.persons)

    @property
    def candidates(self) -> DataFrame:
        return rc.candidate_pool(self.persons, self.targets_raw)

    def sparse_static(self, tgts: DataFrame | None = None) -> DataFrame:
        tgts = self.targets if tgts is None else tgts
        return rc.sparse_static_features(tgts, self.candidates, self.places, self.orgs,
                                         self.interests, self.knows)


def recommend_from_edges(edges: DataFrame, prof: Profiles, k: int = 5) -> DataFrame:
    """Hourly top-``k`` recommendations from interaction edges and profiles.

    The edges, their four-hour pair counts and online sets and the static
    features each feed several branches of the plan, so each is written once
    to the checkpoint folder instead of being recomputed per branch.  Only
    the targets' rows of the pair counts are ever read, so only those are
    kept (a semi-join on the targets).
    """
    tgts = cut_lineage(prof.targets)
    cand = cut_lineage(prof.candidates)
    sparse = cut_lineage(rc.sparse_static_features(tgts, cand, prof.places, prof.orgs,
                                                   prof.interests, prof.knows))
    edges = cut_lineage(edges)
    target_pairs = ia.pair_counts(edges).join(tgts.select("person_id"), "person_id", "left_semi")
    return rc.whom_to_follow(edges, tgts, cand, sparse,
                             cut_lineage(target_pairs), cut_lineage(ia.online_persons(edges)), k=k)


def _edges(spark: SparkSession, root: str) -> DataFrame:
    export = cleaned_export(spark, root)
    return ia.interactions(export.posts, export.comments, export.likes)


def interactions(spark: SparkSession, root: str) -> DataFrame:
    """Interaction edges: parent's author, actor, the child's time and kind."""
    return _edges(spark, root)


def hourly_pair_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Directed interaction counts per (owner, actor) and tumbling UTC hour."""
    return ia.hourly_pairs(_edges(spark, root))


def interaction_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Symmetric four-hour interaction counts per ordered pair at every hourly end."""
    return ia.pair_counts(_edges(spark, root))


def online_persons(spark: SparkSession, root: str) -> DataFrame:
    """People on either side of an interaction in the trailing four hours."""
    return ia.online_persons(_edges(spark, root))


def candidate_pool(spark: SparkSession, root: str) -> DataFrame:
    """Every person who may be recommended: all persons except the targets."""
    return Profiles(spark, root).candidates


def person_profile(spark: SparkSession, root: str) -> DataFrame:
    """Place, organisation, sorted interest tags and sorted friends per person."""
    p = Profiles(spark, root)
    return rc.profile(p.persons, p.places, p.orgs, p.interests, p.knows)


def person_profile_latest_value(spark: SparkSession, root: str) -> DataFrame:
    """One place and organisation per person when a dimension lists several."""
    p = Profiles(spark, root)
    place = rc.latest_value(p.places, "place_id").withColumnRenamed("rows", "place_rows")
    org = rc.latest_value(p.orgs, "org_id").drop("rows")
    return place.join(org, "person_id", "full").select(
        "person_id", "place_id", F.coalesce("place_rows", F.lit(0)).cast("long").alias("place_rows"), "org_id")


def static_pair_features(spark: SparkSession, root: str) -> DataFrame:
    """Time-independent features and weighted sum for every target and candidate."""
    p = Profiles(spark, root)
    tgts = p.targets
    return rc.static_pair_features(tgts, p.candidates, p.sparse_static(tgts))


def common_interests(spark: SparkSession, root: str) -> DataFrame:
    """Shared interest tags of every target and candidate that share any."""
    p = Profiles(spark, root)
    return rc.common_interests(p.targets, p.candidates, p.interests)


def _recommendations(spark: SparkSession, root: str) -> DataFrame:
    return recommend_from_edges(_edges(spark, root), Profiles(spark, root))


def whom_to_follow(spark: SparkSession, root: str) -> DataFrame:
    """Hourly top-five recommendations for every target.

    Also written to the job's output folder, partitioned by ``window_end``.
    """
    return write_whom_to_follow(spark, root, output_path(spark, root, "whom_to_follow"))


def write_whom_to_follow(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the recommendations partitioned by ``window_end`` (rerun overwrites)."""
    return write_by_window(_recommendations(spark, root), out)


def follow_report(spark: SparkSession, root: str) -> DataFrame:
    """Text message per hourly window with a block of recommendations per target."""
    return reports.follow_report(_recommendations(spark, root))


def follow_acceptance(spark: SparkSession, root: str) -> DataFrame:
    """For each recommendation, whether target and candidate interacted (either
    direction) within a day after the window, how often, and when first, to
    measure how well the recommendations anticipate real contact."""
    edges = cut_lineage(_edges(spark, root))
    prof = Profiles(spark, root)
    recs = recommend_from_edges(edges, prof)
    return rc.follow_up(recs, edges, prof.targets)


def recommendation_changes(spark: SparkSession, root: str) -> DataFrame:
    """Windows where a target's recommended set differs from its previous window."""
    recs = _recommendations(spark, root)
    return changes_of(recs)


def recommendation_stability(spark: SparkSession, root: str) -> DataFrame:
    """Per target and UTC day: hours reported, distinct people recommended, and
    hours whose first-ranked person differs from the hour reported before."""
    return stability_of(_recommendations(spark, root))


def stability_of(recs: DataFrame) -> DataFrame:
    """``recommendation_stability`` of given recommendations.

    A window belongs to the day on which it starts.  The first window of a target
    is no change.
    """
    recs = cut_lineage(recs.select("person_id", "window_start", "rank", "candidate_id", utc_day("window_start").alias("day")))
    before = F.lag("candidate_id").over(Window.partitionBy("person_id").orderBy("window_start"))
    leaders = (recs.where("rank = 1").withColumn("changed", F.coalesce(F.col("candidate_id") != before, F.lit(False)))
               .groupBy("person_id", "day").agg(F.count(F.lit(1)).alias("hours"), F.count_if("changed").alias("first_changes")))
    people = recs.groupBy("person_id", "day").agg(F.count_distinct("candidate_id").alias("recommended"))
    return leaders.join(people, ["person_id", "day"]).select("person_id", "day", "hours", "recommended", "first_changes")


def changes_of(recs: DataFrame) -> DataFrame:
    sets = recs.groupBy("person_id", "window_end").agg(F.array_sort(F.collect_set("candidate_id")).alias("cur"))
    prev = F.lag("cur").over(Window.partitionBy("person_id").orderBy("window_end"))
    with_prev = sets.withColumn("prev", prev)
    empty = F.array().cast("array<bigint>")
    return with_prev.where(F.col("prev").isNull() | (F.col("prev") != F.col("cur"))).select(
        "person_id", "window_end",
        F.array_sort(F.array_except("cur", F.coalesce("prev", empty))).alias("added"),
        F.array_sort(F.array_except(F.coalesce("prev", empty), "cur")).alias("removed"))


def mutual_interaction_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of different people who each responded to the other at least once."""
    return ia.mutual_pairs(_edges(spark, root))


def daily_interaction_degrees(spark: SparkSession, root: str) -> DataFrame:
    """Per person and UTC day: distinct people responded to and responding."""
    return ia.daily_degrees(_edges(spark, root))


def friendship_reciprocity(spark: SparkSession, root: str) -> DataFrame:
    """Friends listed, friends listing back, followers and self-links per person."""
    p = Profiles(spark, root)
    pairs = p.knows.select("person_id", "friend_id").distinct()
    proper = pairs.where(F.col("person_id") != F.col("friend_id"))
    back = proper.select(F.col("friend_id").alias("person_id"), F.col("person_id").alias("friend_id"),
                         F.lit(1).alias("back"))
    out_side = proper.join(back, ["person_id", "friend_id"], "left").groupBy("person_id").agg(
        F.count(F.lit(1)).alias("friends"), F.count("back").alias("mutual"))
    followers = proper.groupBy(F.col("friend_id").alias("person_id")).agg(F.count(F.lit(1)).alias("followers"))
    selfs = pairs.where(F.col("person_id") == F.col("friend_id")).select("person_id", F.lit(True).alias("self_link"))
    zero = F.lit(0).cast("long")
    return (p.persons.select("person_id").join(out_side, "person_id", "left")
            .join(followers, "person_id", "left").join(selfs, "person_id", "left")
            .select("person_id", F.coalesce("friends", zero).alias("friends"),
                    F.coalesce("mutual", zero).alias("mutual"), F.coalesce("followers", zero).alias("followers"),
                    F.coalesce("self_link", F.lit(False)).alias("self_link")))


def approx_distinct_pairs_per_window(spark: SparkSession, root: str) -> DataFrame:
    """Sketched number of distinct unordered pairs of different people per four-hour span."""
    return ia.approx_pairs(_edges(spark, root))


def top_interacting_pairs(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` pairs of different people with the most interactions either way."""
    edges = _edges(spark, root).where(F.col("owner_id") != F.col("actor_id"))
    pairs = edges.groupBy(F.least("owner_id", "actor_id").alias("person_a"),
                          F.greatest("owner_id", "actor_id").alias("person_b")).agg(
        F.count(F.lit(1)).alias("n"))
    # A distributed top-k (partial per task, then merged); the ranked rows are at most k.
    top = pairs.orderBy(F.desc("n"), "person_a", "person_b").limit(k)
    order = Window.orderBy(F.desc("n"), "person_a", "person_b")
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "person_a", "person_b", "n")


def friend_interaction_share(spark: SparkSession, root: str) -> DataFrame:
    """Per actor: distinct people responded to, and how many are already friends."""
    edges = _edges(spark, root).where(F.col("owner_id") != F.col("actor_id"))
    owners = edges.select(F.col("actor_id").alias("person_id"), F.col("owner_id").alias("friend_id")).distinct()
    knows = Profiles(spark, root).knows.select("person_id", "friend_id").distinct().withColumn("known", F.lit(1))
    agg = owners.join(knows, ["person_id", "friend_id"], "left").groupBy("person_id").agg(
        F.count(F.lit(1)).alias("owners"), F.count("known").alias("friend_owners"))
    return agg.select("person_id", "owners", "friend_owners",
                      (F.col("friend_owners") / F.col("owners")).cast("double").alias("share"))


# Reference SQL (DuckDB).  Interactions, four-hour counts and the online set
# are direct range joins over the edges; whom_to_follow scores the full
# product of windows, targets and candidates and ranks it, so it checks the
# candidate pruning of the Spark plan.
CLEAN_EDGES_SQL = """,
edges AS (
    SELECT p.person_id AS owner_id, c.person_id AS actor_id, c.ts, 'comment' AS kind
    FROM clean_comments c JOIN clean_posts p ON c.post_id = p.post_id WHERE c.parent_comment_id IS NULL
    UNION ALL
    SELECT pc.person_id, c.person_id, c.ts, 'reply'
    FROM clean_comments c JOIN clean_comments pc ON c.parent_comment_id = pc.comment_id
    UNION ALL
    SELECT p.person_id, l.person_id, l.ts, 'like' FROM valid_likes l JOIN clean_posts p USING (post_id)
)
"""

WINDOWED_EDGES_SQL = """,
numbered AS (SELECT *, epoch_ms(ts) AS t, row_number() OVER () AS rid FROM edges),
ends AS (SELECT DISTINCT (t // 3600000 + k) * 3600000 AS e FROM numbered, range(1, 5) r(k)),
sym AS (SELECT owner_id AS a, actor_id AS b, t FROM numbered
        UNION ALL SELECT actor_id, owner_id, t FROM numbered),
pairs AS (
    SELECT ends.e, sym.a AS person_id, sym.b AS other_id, count(*) AS n
    FROM ends JOIN sym ON sym.t >= ends.e - 14400000 AND sym.t < ends.e GROUP BY ALL
),
takes_part AS (SELECT rid, t, owner_id AS person_id FROM numbered
               UNION SELECT rid, t, actor_id FROM numbered),
online AS (
    SELECT ends.e, p.person_id, count(*) AS interactions
    FROM ends JOIN takes_part p ON p.t >= ends.e - 14400000 AND p.t < ends.e GROUP BY ALL
)
"""

INTERACTIONS_SQL_BODY = CLEAN_EDGES_SQL + WINDOWED_EDGES_SQL
INTERACTIONS_SQL = (CLEANED_TABLES_SQL + INTERACTIONS_SQL_BODY
                    + "SELECT owner_id, actor_id, ts, kind FROM edges")
INTERACTION_PAIR_COUNTS_SQL = (CLEANED_TABLES_SQL + INTERACTIONS_SQL_BODY
                               + "SELECT make_timestamp(e * 1000) AS window_end, person_id, other_id, n FROM pairs")
ONLINE_PERSONS_SQL = (CLEANED_TABLES_SQL + INTERACTIONS_SQL_BODY
                      + "SELECT make_timestamp(e * 1000) AS window_end, person_id, interactions FROM online")

RANKING_SQL = """,
tgt AS (SELECT DISTINCT person_id FROM targets WHERE person_id IN (SELECT person_id FROM persons)),
cand AS (SELECT person_id FROM persons WHERE person_id NOT IN (SELECT person_id FROM targets)),
place AS (SELECT person_id, max(place_id) AS place_id FROM person_places GROUP BY person_id),
org AS (SELECT person_id, max(org_id) AS org_id FROM person_orgs GROUP BY person_id),
tags AS (SELECT DISTINCT person_id, tag_id FROM person_interests),
windows AS (SELECT DISTINCT (t // 3600000 + 1) * 3600000 AS e FROM numbered),
grid AS (SELECT w.e, t.person_id, c.person_id AS candidate_id FROM windows w, tgt t, cand c),
scored AS (
    SELECT g.e, g.person_id, g.candidate_id,
        CASE WHEN o.person_id IS NULL THEN 0 ELSE 30 END AS is_online,
        coalesce(pr.n, 0) AS interactions,
        CASE WHEN pt.place_id = pc.place_id THEN 1 ELSE 0 END AS same_location,
        CASE WHEN ot.org_id = oc.org_id THEN 1 ELSE 0 END AS same_organisation,
        (SELECT count(*) FROM tags a JOIN tags b ON a.tag_id = b.tag_id
         WHERE a.person_id = g.person_id AND b.person_id = g.candidate_id) AS common_tags,
        CASE WHEN EXISTS (SELECT 1 FROM knows k WHERE k.person_id = g.person_id
                          AND k.friend_id = g.candidate_id) THEN -10000 ELSE 0 END AS is_friend
    FROM grid g
    LEFT JOIN online o ON o.e = g.e AND o.person_id = g.candidate_id
    LEFT JOIN pairs pr ON pr.e = g.e AND pr.person_id = g.person_id AND pr.other_id = g.candidate_id
    LEFT JOIN place pt ON pt.person_id = g.person_id LEFT JOIN place pc ON pc.person_id = g.candidate_id
    LEFT JOIN org ot ON ot.person_id = g.person_id LEFT JOIN org oc ON oc.person_id = g.candidate_id
),
ranked AS (
    SELECT *, is_online + 30 * interactions + 20 * same_location + 10 * same_organisation
              + 20 * common_tags + is_friend AS score
    FROM scored
)
SELECT make_timestamp((e - 3600000) * 1000) AS window_start, make_timestamp(e * 1000) AS window_end,
       person_id, CAST(rank AS INTEGER) AS rank, candidate_id, CAST(is_online AS INTEGER) AS is_online,
       CAST(interactions AS BIGINT) AS interactions, CAST(same_location AS INTEGER) AS same_location,
       CAST(same_organisation AS INTEGER) AS same_organisation, CAST(common_tags AS INTEGER) AS common_tags,
       CAST(is_friend AS INTEGER) AS is_friend, CAST(score AS BIGINT) AS score
FROM (SELECT *, row_number() OVER (PARTITION BY e, person_id ORDER BY score DESC, candidate_id) AS rank
      FROM ranked)
WHERE rank <= 5
"""

WHOM_TO_FOLLOW_SQL = CLEANED_TABLES_SQL + INTERACTIONS_SQL_BODY + RANKING_SQL

HOURLY_PAIR_INTERACTIONS_SQL = CLEANED_TABLES_SQL + INTERACTIONS_SQL_BODY + """
SELECT make_timestamp((t // 3600000) * 3600000 * 1000) AS window_start, owner_id, actor_id,
       count(*) AS n, max(ts) AS last_ts
FROM numbered GROUP BY ALL
"""

CANDIDATE_POOL_SQL = "SELECT person_id FROM persons WHERE person_id NOT IN (SELECT person_id FROM targets)"

PERSON_PROFILE_SQL = """
SELECT p.person_id,
       (SELECT max(place_id) FROM person_places x WHERE x.person_id = p.person_id) AS place_id,
       (SELECT max(org_id) FROM person_orgs x WHERE x.person_id = p.person_id) AS org_id,
       coalesce((SELECT list_sort(list(DISTINCT tag_id)) FROM person_interests x
                 WHERE x.person_id = p.person_id), []) AS tags,
       coalesce((SELECT list_sort(list(DISTINCT friend_id)) FROM knows x
                 WHERE x.person_id = p.person_id), []) AS friends
FROM persons p
"""

PERSON_PROFILE_LATEST_VALUE_SQL = """
WITH ids AS (SELECT person_id FROM person_places UNION SELECT person_id FROM person_orgs)
SELECT i.person_id,
       (SELECT max(place_id) FROM person_places x WHERE x.person_id = i.person_id) AS place_id,
       (SELECT count(*) FROM person_places x WHERE x.person_id = i.person_id) AS place_rows,
       (SELECT max(org_id) FROM person_orgs x WHERE x.person_id = i.person_id) AS org_id
FROM ids i
"""

STATIC_FEATURES_SQL_BODY = """
tgt AS (SELECT DISTINCT person_id FROM targets WHERE person_id IN (SELECT person_id FROM persons)),
cand AS (SELECT person_id FROM persons WHERE person_id NOT IN (SELECT person_id FROM targets)),
place AS (SELECT person_id, max(place_id) AS place_id FROM person_places GROUP BY person_id),
org AS (SELECT person_id, max(org_id) AS org_id FROM person_orgs GROUP BY person_id),
tags AS (SELECT DISTINCT person_id, tag_id FROM person_interests),
static AS (
    SELECT t.person_id, c.person_id AS candidate_id,
        CAST(CASE WHEN pt.place_id = pc.place_id THEN 1 ELSE 0 END AS INTEGER) AS same_location,
        CAST(CASE WHEN ot.org_id = oc.org_id THEN 1 ELSE 0 END AS INTEGER) AS same_organisation,
        CAST((SELECT count(*) FROM tags a JOIN tags b ON a.tag_id = b.tag_id
              WHERE a.person_id = t.person_id AND b.person_id = c.person_id) AS INTEGER) AS common_tags,
        CAST(CASE WHEN EXISTS (SELECT 1 FROM knows k WHERE k.person_id = t.person_id
                               AND k.friend_id = c.person_id) THEN -10000 ELSE 0 END AS INTEGER) AS is_friend
    FROM tgt t CROSS JOIN cand c
    LEFT JOIN place pt ON pt.person_id = t.person_id LEFT JOIN place pc ON pc.person_id = c.person_id
    LEFT JOIN org ot ON ot.person_id = t.person_id LEFT JOIN org oc ON oc.person_id = c.person_id
)
"""

STATIC_PAIR_FEATURES_SQL = "WITH " + STATIC_FEATURES_SQL_BODY + """
SELECT *, CAST(20 * same_location + 10 * same_organisation + 20 * common_tags + is_friend AS BIGINT)
          AS static_score
FROM static
"""

COMMON_INTERESTS_SQL = """
WITH tgt AS (SELECT DISTINCT person_id FROM targets WHERE person_id IN (SELECT person_id FROM persons)),
cand AS (SELECT person_id FROM persons WHERE person_id NOT IN (SELECT person_id FROM targets)),
tags AS (SELECT DISTINCT person_id, tag_id FROM person_interests)
SELECT a.person_id, b.person_id AS candidate_id, CAST(count(*) AS INTEGER) AS common_tags,
       list_sort(list(a.tag_id)) AS tags
FROM tags a JOIN tags b ON a.tag_id = b.tag_id
WHERE a.person_id IN (SELECT person_id FROM tgt) AND b.person_id IN (SELECT person_id FROM cand)
GROUP BY a.person_id, b.person_id
"""

MUTUAL_INTERACTION_PAIRS_SQL = CLEANED_TABLES_SQL + INTERACTIONS_SQL_BODY + """
SELECT least(owner_id, actor_id) AS person_a, greatest(owner_id, actor_id) AS person_b,
       count(*) FILTER (WHERE actor_id < owner_id) AS a_to_b,
       count(*) FILTER (WHERE actor_id > owner_id) AS b_to_a,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM edges WHERE owner_id <> actor_id
GROUP BY ALL
HAVING count(*) FILTER (WHERE actor_id < owner_id) > 0 AND count(*) FILTER (WHERE actor_id > owner_id) > 0
"""

DAILY_INTERACTION_DEGREES_SQL = CLEANED_TABLES_SQL + INTERACTIONS_SQL_BODY + """,
dated AS (SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM edges WHERE owner_id <> actor_id),
people AS (SELECT actor_id AS person_id, day FROM dated UNION SELECT owner_id, day FROM dated)
SELECT p.person_id, p.day,
       (SELECT count(DISTINCT owner_id) FROM dated d WHERE d.actor_id = p.person_id AND d.day = p.day)
           AS out_degree,
       (SELECT count(DISTINCT actor_id) FROM dated d WHERE d.owner_id = p.person_id AND d.day = p.day)
           AS in_degree,
       (SELECT count(*) FROM dated d WHERE (d.owner_id = p.person_id OR d.actor_id = p.person_id)
                                       AND d.day = p.day) AS interactions
FROM people p
"""

FRIENDSHIP_RECIPROCITY_SQL = """
WITH k AS (SELECT DISTINCT person_id, friend_id FROM knows)
SELECT p.person_id,
       (SELECT count(*) FROM k WHERE k.person_id = p.person_id AND k.friend_id <> p.person_id) AS friends,
       (SELECT count(*) FROM k WHERE k.person_id = p.person_id AND k.friend_id <> p.person_id
            AND EXISTS (SELECT 1 FROM k b WHERE b.person_id = k.friend_id AND b.friend_id = p.person_id))
           AS mutual,
       (SELECT count(*) FROM k WHERE k.friend_id = p.person_id AND k.person_id <> p.person_id) AS followers,
       EXISTS (SELECT 1 FROM k WHERE k.person_id = p.person_id AND k.friend_id = p.person_id) AS self_link
FROM persons p
"""

TOP_INTERACTING_PAIRS_SQL = CLEANED_TABLES_SQL + INTERACTIONS_SQL_BODY + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, person_a, person_b) AS INTEGER) AS rank, person_a, person_b, n
FROM (SELECT least(owner_id, actor_id) AS person_a, greatest(owner_id, actor_id) AS person_b, count(*) AS n
      FROM edges WHERE owner_id <> actor_id GROUP BY ALL)
QUALIFY rank <= 100
"""

FRIEND_INTERACTION_SHARE_SQL = CLEANED_TABLES_SQL + INTERACTIONS_SQL_BODY + """,
responded AS (SELECT DISTINCT actor_id AS person_id, owner_id FROM edges WHERE owner_id <> actor_id)
SELECT r.person_id, count(*) AS owners,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM knows k WHERE k.person_id = r.person_id
                                      AND k.friend_id = r.owner_id)) AS friend_owners,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM knows k WHERE k.person_id = r.person_id
                                           AND k.friend_id = r.owner_id)) AS DOUBLE) / count(*) AS share
FROM responded r GROUP BY r.person_id
"""

RECOMMENDATION_CHANGES_SQL = WHOM_TO_FOLLOW_SQL.replace(
    "SELECT make_timestamp((e - 3600000) * 1000) AS window_start", ", recs AS (\nSELECT make_timestamp((e - 3600000) * 1000) AS window_start", 1) + """
), sets AS (
    SELECT person_id, window_end, list_sort(list(candidate_id)) AS cur FROM recs GROUP BY ALL
), paired AS (
    SELECT *, lag(cur) OVER (PARTITION BY person_id ORDER BY window_end) AS prev FROM sets
)
SELECT person_id, window_end,
       list_sort(list_filter(cur, lambda x: NOT list_contains(coalesce(prev, []), x))) AS added,
       list_sort(list_filter(coalesce(prev, []), lambda x: NOT list_contains(cur, x))) AS removed
FROM paired WHERE prev IS NULL OR prev <> cur
"""

RECOMMENDATION_STABILITY_SQL = """
SELECT person_id, CAST(window_start AS DATE) AS day, count(DISTINCT window_end) AS hours,
       count(DISTINCT candidate_id) AS recommended,
       count(*) FILTER (WHERE rank = 1 AND candidate_id <> earlier) AS first_changes
FROM (SELECT *, lag(candidate_id) OVER (PARTITION BY person_id, rank ORDER BY window_end) AS earlier
      FROM (""" + WHOM_TO_FOLLOW_SQL + """))
GROUP BY ALL
"""

# The report text, assembled with string_agg from the ranking SQL above.
FOLLOW_REPORT_SQL = """
WITH blocks AS (
    SELECT window_start, window_end, person_id,
           string_agg(person_id || ' <---> ' || candidate_id || ' ( ' || is_online || ' , ' || interactions
                      || ' , ' || same_location || ' , ' || same_organisation || ' , ' || common_tags
                      || ' , ' || is_friend || ' | Total: ' || score || ' ) ' || chr(10), '' ORDER BY rank)
               || chr(10) AS block
    FROM (""" + WHOM_TO_FOLLOW_SQL + """) GROUP BY window_start, window_end, person_id
)
SELECT window_end, chr(10) || 'WindowStart: ' || strftime(window_start, '%Y-%m-%dT%H:%M:%SZ') || ' WindowEnd: '
       || strftime(window_end, '%Y-%m-%dT%H:%M:%SZ') || chr(10) || string_agg(block, '' ORDER BY person_id) AS message
FROM blocks GROUP BY window_start, window_end
"""

FOLLOW_ACCEPTANCE_SQL = WHOM_TO_FOLLOW_SQL.replace(
    "SELECT make_timestamp((e - 3600000) * 1000) AS window_start",
    ", recs AS (\nSELECT make_timestamp((e - 3600000) * 1000) AS window_start", 1) + """
)
SELECT r.window_end, r.person_id, r.rank, r.candidate_id, count(x.ts) > 0 AS followed_up,
       count(x.ts) AS interactions_after, min(x.ts) AS first_interaction_ts
FROM recs r LEFT JOIN edges x
  ON ((x.owner_id = r.person_id AND x.actor_id = r.candidate_id)
      OR (x.actor_id = r.person_id AND x.owner_id = r.candidate_id))
 AND x.ts >= r.window_end AND x.ts < r.window_end + INTERVAL 24 HOUR
GROUP BY r.window_end, r.person_id, r.rank, r.candidate_id
"""
