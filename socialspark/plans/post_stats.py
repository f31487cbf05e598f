"""Post engagement jobs over a raw export folder (cleaned first)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from socialspark.functions import reports
from socialspark.functions.time import HALF_HOUR_MS, HOUR_MS, utc_day, window_end, window_start
from socialspark.operators import post_stats as ps
from socialspark.plans.cleaned import cleaned_export
from socialspark.plans.cleaning import CLEANED_TABLES_SQL
from socialspark.session import output_path, write_by_window


def _activity(spark: SparkSession, root: str) -> DataFrame:
    export = cleaned_export(spark, root)
    return ps.activity(export.comments, export.likes)


def post_activity(spark: SparkSession, root: str) -> DataFrame:
    """One activity row per clean comment, reply or valid like."""
    return _activity(spark, root)


def active_post_stats(spark: SparkSession, root: str) -> DataFrame:
    """Every half hour with activity: lifetime counts of each post active in the last 12 h.

    Also written to the job's output folder, partitioned by ``window_end``.
    """
    return write_active_post_stats(spark, root, output_path(spark, root, "active_post_stats"))


def active_post_stats_all_windows(spark: SparkSession, root: str) -> DataFrame:
    """As ``active_post_stats`` but also at half hours without new activity."""
    return ps.active_post_stats(_activity(spark, root), emit_empty_windows=True)


def write_active_post_stats(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the active-post report partitioned by ``window_end`` (rerun overwrites)."""
    return write_by_window(ps.active_post_stats(_activity(spark, root)), out)


def active_posts_per_window(spark: SparkSession, root: str) -> DataFrame:
    """Active posts reported and new activities in each reported half hour."""
    act = _activity(spark, root)
    reported = ps.active_post_stats(act).groupBy("window_end").agg(F.count(F.lit(1)).alias("active_posts"))
    fresh = (act.select(window_end("ts", HALF_HOUR_MS).alias("window_end"))
             .groupBy("window_end").agg(F.count(F.lit(1)).alias("new_activity")))
    return reported.join(fresh, "window_end")


def post_lifetime_totals(spark: SparkSession, root: str) -> DataFrame:
    """Whole-period activity per post, with exact distinct users."""
    return ps.lifetime_totals(_activity(spark, root))


def post_running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime totals at the end of each half hour in which the post had activity."""
    return ps.running_totals(_activity(spark, root)).select(
        "post_id", "window_end", "new_activity", "comment_count", "reply_count", "like_count",
        "unique_users", "last_activity")


def post_window_activity(spark: SparkSession, root: str) -> DataFrame:
    """New activity per post in each tumbling half hour."""
    return ps.window_counts(_activity(spark, root))


def top_active_posts(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per reported half hour, the ``k`` active posts with the most distinct users."""
    stats = ps.active_post_stats(_activity(spark, root))
    order = Window.partitionBy("window_end").orderBy(
        F.desc("unique_users"), F.desc("like_count"), F.asc("post_id"))
    return (stats.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("window_end", F.col("rank").cast("int"), "post_id", "unique_users",
                    "like_count", "last_activity"))


def post_engagement_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per post and UTC day: new activity, users, and cumulative distinct users."""
    return ps.daily_engagement(_activity(spark, root))


def author_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Engagement each author received from other people on their clean posts."""
    export = cleaned_export(spark, root)
    authors = export.posts.select("post_id", F.col("person_id").alias("author_id"))
    others = (ps.activity(export.comments, export.likes).join(authors, "post_id")
              .where(F.col("person_id") != F.col("author_id")))
    return others.groupBy(F.col("author_id").alias("person_id")).agg(
        F.sum("is_comment").cast("long").alias("comments"),
        F.sum("is_reply").cast("long").alias("replies"),
        F.sum("is_like").cast("long").alias("likes"),
        F.count_distinct("person_id").alias("engaged_users"),
        F.count_distinct("post_id").alias("posts_engaged"))


def stale_unique_counts(spark: SparkSession, root: str) -> DataFrame:
    """Report rows whose hourly-refreshed distinct-user count lags the exact count."""
    stats = ps.active_post_stats(_activity(spark, root))
    return stats.where(F.col("unique_users_hourly") != F.col("unique_users")).select(
        "window_end", "post_id", "unique_users", "unique_users_hourly",
        (F.col("unique_users") - F.col("unique_users_hourly")).alias("gap"))


def post_active_spans(spark: SparkSession, root: str) -> DataFrame:
    """Maximal stretches during which each post counts as active."""
    return ps.active_spans(_activity(spark, root))


def active_post_churn(spark: SparkSession, root: str) -> DataFrame:
    """Per half-hour end while any post is active (or the last ones expire):
    how many posts are active, how many became active and how many expired,
    to watch the size and turnover of the active set the reports list."""
    return ps.active_set_churn(ps.active_spans(_activity(spark, root)))


def post_stats_report(spark: SparkSession, root: str) -> DataFrame:
    """Text message per reported half hour listing its active posts."""
    return reports.post_stats_report(ps.active_post_stats(_activity(spark, root)))


def approx_unique_users_per_post(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime distinct users per post from a HyperLogLog sketch (below 1 % relative
    standard deviation), with the exact activity count beside it.  The sketch of
    a post with few users stays as small as the list of them."""
    return _activity(spark, root).groupBy("post_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("person_id", 14)).alias("approx_users"),
        F.count(F.lit(1)).alias("exact_activity"))


def approx_active_persons_per_window(spark: SparkSession, root: str) -> DataFrame:
    """Sketched distinct people active in each half hour, with the exact activity count."""
    act = _activity(spark, root)
    return act.groupBy(window_end("ts", HALF_HOUR_MS).alias("window_end")).agg(
        F.approx_count_distinct("person_id", rsd=0.01).alias("approx_persons"),
        F.count(F.lit(1)).alias("activity"))


def heavy_hitter_posts(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Per UTC day, posts holding more than ``share`` of that day's valid likes.

    Counts per (day, post) come from a partial hash aggregate, which combines
    map-side, so the hot post costs one row per task; the reported counts
    are exact, which is within any approximation bound.
    """
    likes = cleaned_export(spark, root).likes.withColumn("day", utc_day("ts"))
    per_post = likes.groupBy("day", "post_id").agg(F.count(F.lit(1)).alias("approx_likes"))
    per_day = likes.groupBy("day").agg(F.count(F.lit(1)).alias("day_likes"))
    return (per_post.join(per_day, "day")
            .where(F.col("approx_likes") > F.col("day_likes") * F.lit(share))
            .select("day", "post_id", "approx_likes", "day_likes"))


def post_like_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Valid likes per clean post within the first hour, first day and overall."""
    export = cleaned_export(spark, root)
    posts = export.posts.select("post_id", F.col("creation_date").alias("c"))
    rows = export.likes.join(posts, "post_id")
    return rows.groupBy("post_id").agg(
        F.count_if(F.col("ts") <= F.col("c") + F.expr("INTERVAL 1 HOUR")).alias("likes_1h"),
        F.count_if(F.col("ts") <= F.col("c") + F.expr("INTERVAL 24 HOURS")).alias("likes_24h"),
        F.count(F.lit(1)).alias("likes_total"),
        F.min("ts").alias("first_like_ts"))


def post_first_response(spark: SparkSession, root: str) -> DataFrame:
    """Per clean post: first top-level comment, first like, first responder and responses."""
    export = cleaned_export(spark, root)
    act = ps.activity(export.comments, export.likes)
    firsts = act.groupBy("post_id").agg(
        F.min(F.when(F.col("is_comment") == 1, F.col("ts"))).alias("first_comment_ts"),
        F.min(F.when(F.col("is_like") == 1, F.col("ts"))).alias("first_like_ts"),
        F.min(F.struct("ts", "person_id")).alias("first"),
        F.count(F.lit(1)).alias("responses"))
    return export.posts.select("post_id").join(firsts, "post_id", "left").select(
        "post_id", "first_comment_ts", "first_like_ts",
        F.col("first.person_id").alias("first_responder_id"),
        F.coalesce("responses", F.lit(0)).cast("long").alias("responses"))


def person_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per person and UTC day: posts written, comments, replies and likes given."""
    export = cleaned_export(spark, root)
    posts = export.posts.select("person_id", F.col("creation_date").alias("ts"),
                                F.lit(1).alias("is_post"), F.lit(None).cast("long").alias("post_id"),
                                F.lit(0).alias("is_comment"), F.lit(0).alias("is_reply"),
                                F.lit(0).alias("is_like"))
    act = ps.activity(export.comments, export.likes).withColumn("is_post", F.lit(0))
    events = posts.unionByName(act).withColumn("day", utc_day("ts"))
    return events.groupBy("person_id", "day").agg(
        F.sum("is_post").cast("long").alias("posts"),
        F.sum("is_comment").cast("long").alias("comments"),
        F.sum("is_reply").cast("long").alias("replies"),
        F.sum("is_like").cast("long").alias("likes"),
        F.count_distinct("post_id").alias("posts_touched"))


def hourly_event_volume(spark: SparkSession, root: str) -> DataFrame:
    """Clean posts, comments, replies and likes per UTC hour, and people active."""
    export = cleaned_export(spark, root)
    posts = export.posts.select("person_id", F.col("creation_date").alias("ts"),
                                F.lit(1).alias("is_post"), F.lit(0).alias("is_comment"),
                                F.lit(0).alias("is_reply"), F.lit(0).alias("is_like"))
    act = ps.activity(export.comments, export.likes).drop("post_id").withColumn("is_post", F.lit(0))
    events = posts.unionByName(act)
    return events.groupBy(window_start("ts", HOUR_MS).alias("hour_start")).agg(
        F.sum("is_post").cast("long").alias("posts"),
        F.sum("is_comment").cast("long").alias("comments"),
        F.sum("is_reply").cast("long").alias("replies"),
        F.sum("is_like").cast("long").alias("likes"),
        F.count_distinct("person_id").alias("active_persons"))


def reply_latency(spark: SparkSession, root: str) -> DataFrame:
    """Milliseconds between each clean comment and its parent post or comment."""
    export = cleaned_export(spark, root)
    parents = export.posts.select(F.lit("post").alias("parent_kind"), F.col("post_id").alias("parent_id"),
                                  F.col("creation_date").alias("parent_ts")).unionByName(
        export.comments.select(F.lit("comment").alias("parent_kind"), F.col("comment_id").alias("parent_id"),
                               F.col("ts").alias("parent_ts")))
    is_reply = F.col("parent_comment_id").isNotNull()
    children = export.comments.select(
        "comment_id", "ts",
        F.when(is_reply, F.lit("comment")).otherwise(F.lit("post")).alias("parent_kind"),
        F.coalesce("parent_comment_id", "post_id").alias("parent_id"))
    return children.join(parents, ["parent_kind", "parent_id"]).select(
        "comment_id", "parent_kind", "parent_id",
        (F.unix_millis("ts") - F.unix_millis("parent_ts")).alias("latency_ms"))


def conversation_response_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per thread and pair of people who answered each other in it, the
    milliseconds that each answer took after the comment it answers."""
    comments = cleaned_export(spark, root).comments
    asked = comments.select(F.col("comment_id").alias("parent_comment_id"), F.col("person_id").alias("other_id"),
                            F.unix_millis("ts").alias("asked_ms"))
    answers = comments.join(asked, "parent_comment_id").where("person_id <> other_id").select(
        "post_id", F.least("person_id", "other_id").alias("person_a"), F.greatest("person_id", "other_id").alias("person_b"),
        (F.col("person_id") < F.col("other_id")).alias("by_a"), (F.unix_millis("ts") - F.col("asked_ms")).alias("lag"))
    lags = answers.groupBy("post_id", "person_a", "person_b").agg(
        F.sort_array(F.collect_list(F.when(F.col("by_a"), F.col("lag")))).alias("a_lags_ms"),
        F.sort_array(F.collect_list(F.when(~F.col("by_a"), F.col("lag")))).alias("b_lags_ms"))
    both = F.sort_array(F.concat("a_lags_ms", "b_lags_ms"))
    return lags.where("size(a_lags_ms) > 0 AND size(b_lags_ms) > 0").withColumn(
        "median_lag_ms", F.element_at(both, F.ceil(F.size(both) / 2).cast("int")))


def reply_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of reply latency per parent kind
    (mergeable quantile sketches, rank error at most 0.01 %)."""
    q = F.percentile_approx("latency_ms", [0.25, 0.5, 0.75, 0.99], 10_000)
    agg = reply_latency(spark, root).groupBy("parent_kind").agg(
        F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return agg.select("parent_kind", "rows", *[F.col("q")[i].cast("long").alias(name) for i, name in
                                               enumerate(["p25_ms", "p50_ms", "p75_ms", "p99_ms"])])


# Reference SQL (DuckDB).  The active-post report is a direct range join of
# every reported window end against the raw activity, without buckets,
# running sums or carried snapshots.  The bodies below follow any prefix
# that defines an ``activity`` table.
ACTIVE_ENDS_WITH_ACTIVITY = """,
act AS (SELECT *, epoch_ms(ts) AS t FROM activity),
ends AS (SELECT DISTINCT (t // 1800000 + 1) * 1800000 AS e FROM act)"""

ACTIVE_ENDS_ALL = """,
act AS (SELECT *, epoch_ms(ts) AS t FROM activity),
ends AS (SELECT DISTINCT (t // 1800000 + 1 + k) * 1800000 AS e FROM act, range(0, 24) r(k))"""

ACTIVE_STATS_BODY = """,
active AS (
    SELECT DISTINCT ends.e, act.post_id FROM ends JOIN act
    ON act.t >= ends.e - 43200000 AND act.t < ends.e
),
stats AS (
    SELECT a.e, a.post_id,
           sum(x.is_comment) AS comment_count, sum(x.is_reply) AS reply_count,
           sum(x.is_like) AS like_count, count(DISTINCT x.person_id) AS unique_users,
           max(x.ts) AS last_activity,
           count(DISTINCT x.person_id) FILTER (WHERE x.t < a.e - 1800000) AS users_before,
           count(*) FILTER (WHERE x.t >= a.e - 43200000 AND x.t < a.e - 1800000) AS recent_before
    FROM active a JOIN act x ON x.post_id = a.post_id AND x.t < a.e
    GROUP BY a.e, a.post_id
),
report AS (
    SELECT make_timestamp((e - 1800000) * 1000) AS window_start, make_timestamp(e * 1000) AS window_end,
           post_id, CAST(comment_count AS BIGINT) AS comment_count, CAST(reply_count AS BIGINT) AS reply_count,
           CAST(like_count AS BIGINT) AS like_count, unique_users,
           CASE WHEN e % 3600000 = 0 THEN unique_users WHEN recent_before > 0 THEN users_before ELSE 0 END
               AS unique_users_hourly,
           last_activity
    FROM stats
)
"""

ACTIVE_POST_STATS_SQL = CLEANED_TABLES_SQL + ACTIVE_ENDS_WITH_ACTIVITY + ACTIVE_STATS_BODY + "SELECT * FROM report"
ACTIVE_POST_STATS_ALL_WINDOWS_SQL = CLEANED_TABLES_SQL + ACTIVE_ENDS_ALL + ACTIVE_STATS_BODY + "SELECT * FROM report"

ACTIVE_POSTS_PER_WINDOW_SQL = CLEANED_TABLES_SQL + ACTIVE_ENDS_WITH_ACTIVITY + ACTIVE_STATS_BODY + """
SELECT r.window_end, count(*) AS active_posts,
       (SELECT count(*) FROM act WHERE act.t >= epoch_ms(r.window_end) - 1800000
                                   AND act.t < epoch_ms(r.window_end)) AS new_activity
FROM report r GROUP BY r.window_end
"""

TOP_ACTIVE_POSTS_SQL = CLEANED_TABLES_SQL + ACTIVE_ENDS_WITH_ACTIVITY + ACTIVE_STATS_BODY + """
SELECT window_end, CAST(rank AS INTEGER) AS rank, post_id, unique_users, like_count, last_activity
FROM (SELECT *, row_number() OVER (PARTITION BY window_end
                                   ORDER BY unique_users DESC, like_count DESC, post_id) AS rank
      FROM report)
WHERE rank <= 10
"""

STALE_UNIQUE_COUNTS_SQL = CLEANED_TABLES_SQL + ACTIVE_ENDS_WITH_ACTIVITY + ACTIVE_STATS_BODY + """
SELECT window_end, post_id, unique_users, unique_users_hourly, unique_users - unique_users_hourly AS gap
FROM report WHERE unique_users <> unique_users_hourly
"""

POST_ACTIVITY_SQL = CLEANED_TABLES_SQL + "SELECT * FROM activity"

WINDOW_ACTIVITY_SELECT = """
SELECT post_id, make_timestamp((epoch_ms(ts) // 1800000) * 1800000 * 1000) AS window_start,
       make_timestamp((epoch_ms(ts) // 1800000 + 1) * 1800000 * 1000) AS window_end,
       CAST(sum(is_comment) AS BIGINT) AS comments, CAST(sum(is_reply) AS BIGINT) AS replies,
       CAST(sum(is_like) AS BIGINT) AS likes, count(DISTINCT person_id) AS users, max(ts) AS last_activity
FROM activity GROUP BY ALL
"""
POST_WINDOW_ACTIVITY_SQL = CLEANED_TABLES_SQL + WINDOW_ACTIVITY_SELECT

POST_LIFETIME_TOTALS_SQL = CLEANED_TABLES_SQL + """
SELECT post_id, CAST(sum(is_comment) AS BIGINT) AS comment_count, CAST(sum(is_reply) AS BIGINT) AS reply_count,
       CAST(sum(is_like) AS BIGINT) AS like_count, count(DISTINCT person_id) AS unique_users,
       min(ts) AS first_activity, max(ts) AS last_activity
FROM activity GROUP BY post_id
"""

POST_RUNNING_TOTALS_SQL = CLEANED_TABLES_SQL + """,
act AS (SELECT *, epoch_ms(ts) AS t FROM activity),
slots AS (SELECT post_id, (t // 1800000 + 1) * 1800000 AS e, count(*) AS new_activity FROM act GROUP BY ALL)
SELECT s.post_id, make_timestamp(s.e * 1000) AS window_end, s.new_activity,
       CAST(sum(a.is_comment) AS BIGINT) AS comment_count, CAST(sum(a.is_reply) AS BIGINT) AS reply_count,
       CAST(sum(a.is_like) AS BIGINT) AS like_count, count(DISTINCT a.person_id) AS unique_users,
       max(a.ts) AS last_activity
FROM slots s JOIN act a ON a.post_id = s.post_id AND a.t < s.e
GROUP BY s.post_id, s.e, s.new_activity
"""

POST_ENGAGEMENT_DAILY_SQL = CLEANED_TABLES_SQL + """,
act AS (SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM activity),
days AS (
    SELECT post_id, day, CAST(sum(is_comment) AS BIGINT) AS comments, CAST(sum(is_reply) AS BIGINT) AS replies,
           CAST(sum(is_like) AS BIGINT) AS likes, count(DISTINCT person_id) AS users
    FROM act GROUP BY post_id, day
)
SELECT d.*, (SELECT count(DISTINCT a.person_id) FROM act a WHERE a.post_id = d.post_id AND a.day <= d.day)
            AS cumulative_users
FROM days d
"""

AUTHOR_ENGAGEMENT_SQL = CLEANED_TABLES_SQL + """
SELECT p.person_id, CAST(sum(a.is_comment) AS BIGINT) AS comments, CAST(sum(a.is_reply) AS BIGINT) AS replies,
       CAST(sum(a.is_like) AS BIGINT) AS likes, count(DISTINCT a.person_id) AS engaged_users,
       count(DISTINCT a.post_id) AS posts_engaged
FROM activity a JOIN clean_posts p ON a.post_id = p.post_id
WHERE a.person_id <> p.person_id
GROUP BY p.person_id
"""

POST_ACTIVE_SPANS_SQL = CLEANED_TABLES_SQL + """,
act AS (SELECT *, epoch_ms(ts) AS t FROM activity),
active AS (SELECT DISTINCT post_id, (t // 1800000 + 1 + k) * 1800000 AS e FROM act, range(0, 24) r(k)),
runs AS (SELECT post_id, e, e - 1800000 * row_number() OVER (PARTITION BY post_id ORDER BY e) AS grp FROM active),
spans AS (SELECT post_id, min(e) AS first_e, max(e) AS last_e, count(*) AS windows FROM runs GROUP BY post_id, grp)
SELECT s.post_id, make_timestamp(s.first_e * 1000) AS first_end, make_timestamp(s.last_e * 1000) AS last_end,
       s.windows,
       (SELECT count(*) FROM act a WHERE a.post_id = s.post_id AND a.t >= s.first_e - 1800000
                                     AND a.t < s.last_e) AS activity
FROM spans s
"""

POST_LIKE_VELOCITY_SQL = CLEANED_TABLES_SQL + """
SELECT p.post_id,
       count(*) FILTER (WHERE l.ts <= p.creation_date + INTERVAL 1 HOUR) AS likes_1h,
       count(*) FILTER (WHERE l.ts <= p.creation_date + INTERVAL 24 HOUR) AS likes_24h,
       count(*) AS likes_total, min(l.ts) AS first_like_ts
FROM clean_posts p JOIN valid_likes l ON l.post_id = p.post_id
GROUP BY p.post_id
"""

POST_FIRST_RESPONSE_SQL = CLEANED_TABLES_SQL + """
SELECT p.post_id,
       (SELECT min(ts) FROM activity a WHERE a.post_id = p.post_id AND a.is_comment = 1) AS first_comment_ts,
       (SELECT min(ts) FROM activity a WHERE a.post_id = p.post_id AND a.is_like = 1) AS first_like_ts,
       (SELECT person_id FROM activity a WHERE a.post_id = p.post_id ORDER BY ts, person_id LIMIT 1)
           AS first_responder_id,
       (SELECT count(*) FROM activity a WHERE a.post_id = p.post_id) AS responses
FROM clean_posts p
"""

PERSON_DAILY_ACTIVITY_SQL = CLEANED_TABLES_SQL + """,
events AS (
    SELECT person_id, creation_date AS ts, 1 AS is_post, 0 AS is_comment, 0 AS is_reply, 0 AS is_like,
           CAST(NULL AS BIGINT) AS post_id
    FROM clean_posts
    UNION ALL
    SELECT person_id, ts, 0, is_comment, is_reply, is_like, post_id FROM activity
)
SELECT person_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, CAST(sum(is_post) AS BIGINT) AS posts,
       CAST(sum(is_comment) AS BIGINT) AS comments, CAST(sum(is_reply) AS BIGINT) AS replies,
       CAST(sum(is_like) AS BIGINT) AS likes, count(DISTINCT post_id) AS posts_touched
FROM events GROUP BY ALL
"""

HOURLY_EVENT_VOLUME_SQL = CLEANED_TABLES_SQL + """,
events AS (
    SELECT person_id, creation_date AS ts, 1 AS is_post, 0 AS is_comment, 0 AS is_reply, 0 AS is_like
    FROM clean_posts
    UNION ALL
    SELECT person_id, ts, 0, is_comment, is_reply, is_like FROM activity
)
SELECT make_timestamp((epoch_ms(ts) // 3600000) * 3600000 * 1000) AS hour_start,
       CAST(sum(is_post) AS BIGINT) AS posts, CAST(sum(is_comment) AS BIGINT) AS comments,
       CAST(sum(is_reply) AS BIGINT) AS replies, CAST(sum(is_like) AS BIGINT) AS likes,
       count(DISTINCT person_id) AS active_persons
FROM events GROUP BY ALL
"""

REPLY_LATENCY_SQL = CLEANED_TABLES_SQL + """
SELECT c.comment_id, 'post' AS parent_kind, c.post_id AS parent_id,
       epoch_ms(c.ts) - epoch_ms(p.creation_date) AS latency_ms
FROM clean_comments c JOIN clean_posts p ON p.post_id = c.post_id WHERE c.parent_comment_id IS NULL
UNION ALL
SELECT c.comment_id, 'comment', c.parent_comment_id, epoch_ms(c.ts) - epoch_ms(pc.ts)
FROM clean_comments c JOIN clean_comments pc ON pc.comment_id = c.parent_comment_id
"""

CONVERSATION_RESPONSE_LAG_SQL = CLEANED_TABLES_SQL + """,
answers AS (
    SELECT c.post_id, c.person_id AS who, p.person_id AS whom, epoch_ms(c.ts) - epoch_ms(p.ts) AS lag
    FROM clean_comments c JOIN clean_comments p ON p.comment_id = c.parent_comment_id WHERE c.person_id <> p.person_id
)
SELECT post_id, least(who, whom) AS person_a, greatest(who, whom) AS person_b,
       list(lag ORDER BY lag) FILTER (WHERE who < whom) AS a_lags_ms,
       list(lag ORDER BY lag) FILTER (WHERE who > whom) AS b_lags_ms,
       quantile_disc(lag, 0.5) AS median_lag_ms
FROM answers GROUP BY ALL HAVING count(DISTINCT who) = 2
"""

# The report text, assembled with string_agg from the statistics SQL above.
POST_STATS_REPORT_SQL = "SELECT window_end, 'WindowStart: ' || strftime(window_start, '%Y-%m-%dT%H:%M:%SZ') || " + """
       ' WindowEnd: ' || strftime(window_end, '%Y-%m-%dT%H:%M:%SZ') || ' #results: ' || count(*) || chr(10) ||
       string_agg('PostID: ' || post_id || ' | (' || comment_count || ',' || reply_count || ',' ||
                  unique_users_hourly || ',' || epoch_ms(last_activity) || ',' ||
                  strftime(last_activity, '%Y-%m-%dT%H:%M:%SZ') || ')' || chr(10), '' ORDER BY post_id) AS message
FROM (""" + ACTIVE_POST_STATS_SQL + """) GROUP BY window_start, window_end
"""

ACTIVE_POST_CHURN_SQL = CLEANED_TABLES_SQL + """,
act AS (SELECT *, epoch_ms(ts) AS t FROM activity),
active AS (SELECT DISTINCT post_id, (t // 1800000 + 1 + k) * 1800000 AS e FROM act, range(0, 24) r(k)),
ends AS (SELECT e FROM active UNION SELECT e + 1800000 FROM active)
SELECT make_timestamp(ends.e * 1000) AS window_end,
       (SELECT count(*) FROM active a WHERE a.e = ends.e) AS active_posts,
       (SELECT count(*) FROM active a WHERE a.e = ends.e
          AND NOT EXISTS (SELECT 1 FROM active b WHERE b.post_id = a.post_id AND b.e = ends.e - 1800000)) AS entered,
       (SELECT count(*) FROM active a WHERE a.e = ends.e - 1800000
          AND NOT EXISTS (SELECT 1 FROM active b WHERE b.post_id = a.post_id AND b.e = ends.e)) AS expired
FROM ends
"""
