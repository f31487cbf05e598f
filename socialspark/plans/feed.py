"""Jobs over the JSON event feed: decoding, rejects, lateness, lag and the
batch backfills that the streaming jobs reconcile against."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from socialspark.functions.time import HOUR_MS, window_start
from socialspark.operators import interactions as ia
from socialspark.operators import post_stats as ps
from socialspark.operators.quantiles import exact_quantiles
from socialspark.plans import post_stats, recommendations
from socialspark.plans.cleaned import cleaned_export
from socialspark.plans.recommendations import Profiles, recommend_from_edges
from socialspark.session import cut_lineage, output_path, scratch_path, use_utc, write_owned
from socialspark.sources import messages, tables


_CLASSIFIED: dict[tuple[str, str], tuple[str, DataFrame]] = {}


def _classified(spark: SparkSession, root: str) -> DataFrame:
    """Every feed row with its decoded fields and reason, parsed once per Spark
    application and state of the feed's files and written to the checkpoint folder: decoding,
    rejects, lateness, lag and the backfills all read this one table, as a
    deployment keeps one decoded feed table for its consumers."""
    use_utc(spark)
    key = (spark.sparkContext.applicationId, root.rstrip("/"))
    version = tables.input_version(spark, root, (tables.FEED_TABLE,))
    known, found = _CLASSIFIED.get(key, (None, None))
    if known != version or found.sparkSession is not spark:
        found = cut_lineage(messages.classify(tables.read_feed(spark, root)).drop("v"))
        _CLASSIFIED[key] = version, found
    return found


def _events(spark: SparkSession, root: str) -> DataFrame:
    return messages.decoded_events(_classified(spark, root))


def decode_event_messages(spark: SparkSession, root: str) -> DataFrame:
    """Typed post, comment and like events from the feed, without bad or
    redelivered messages.  Also writes them to the job's output folder, with
    the quarantined messages and their reasons beside them."""
    write_decoded_feed(spark, root, output_path(spark, root, "decode_event_messages"))
    return _events(spark, root)


def message_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Feed messages that were not decoded, with the reason."""
    return messages.rejects(_classified(spark, root))


def feed_rejects_by_reason(spark: SparkSession, root: str) -> DataFrame:
    """Per topic, arrival hour and reason, how many feed messages were
    quarantined, to watch producer health.  One partial aggregate; a burst
    of bad messages in one hour combines map-side."""
    rejected = _classified(spark, root).where(F.col("reason").isNotNull())
    return rejected.groupBy("topic", window_start("published_at", HOUR_MS).alias("hour_start"), "reason").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("partition").alias("partitions"))


def write_decoded_feed(spark: SparkSession, root: str, out: str) -> None:
    """Write decoded events and the quarantined rejects under ``out``."""
    classified = _classified(spark, root)
    write_owned(messages.decoded_events(classified), f"{out}/events", partition_by=["topic"])
    write_owned(messages.rejects(classified), f"{out}/rejects", partition_by=["reason"])


def with_watermark_before(events: DataFrame, arrival: str = "published_at",
                          carried_max: int | None = None, slices: int | None = None) -> DataFrame:
    """Add ``seen_max``: the greatest event time among events that arrived
    strictly earlier (by arrival time, then topic, then offset).

    A running maximum over one global order would run in a single task, and
    grouping by arrival minute would put a burst of arrivals in one task.
    Instead the events are range-partitioned on the full arrival order into
    ``slices`` balanced slices (boundaries from a sample), the slice numbers
    are fixed by a checkpoint, a small table of per-slice maxima gives the
    maximum of all earlier slices, and a window within each slice adds the
    earlier events of the same slice.  ``carried_max`` (epoch milliseconds)
    is the greatest event time of events that arrived before all of
    ``events`` (a streaming job's state).  Events that tie in the arrival order
    see the same maximum, each other left out.
    """
    spark = events.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [arrival, "topic", "offset"]
    sliced = cut_lineage(events.repartitionByRange(n, *order).withColumn("slice", F.spark_partition_id()))
    per_slice = sliced.groupBy("slice").agg(F.max("ts").alias("slice_max"))
    before = per_slice.select(
        "slice", F.max("slice_max").over(
            Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)).alias("earlier_max"))
    inside = Window.partitionBy("slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # Of tied events, the first one in the window sees none of the others.
    tied = Window.partitionBy("slice", *order).orderBy(F.asc_nulls_first("inside_max"))
    # ``before`` has one row per slice, so broadcasting it is bounded.
    return (sliced.withColumn("inside_max", F.max("ts").over(inside))
            .withColumn("inside_max", F.first("inside_max").over(tied))
            .join(F.broadcast(before), "slice")
            .withColumn("seen_max", F.greatest(
                "earlier_max", "inside_max",
                F.timestamp_millis(F.lit(carried_max).cast("long"))))
            .drop("slice", "inside_max", "earlier_max"))


def _decoded_with_arrival(spark: SparkSession, root: str) -> DataFrame:
    classified = _classified(spark, root).where(F.col("reason").isNull())
    return messages.decoded_events(classified).join(
        classified.select("topic", "partition", "offset", "published_at"), ["topic", "partition", "offset"])


def late_messages(spark: SparkSession, root: str, delay_seconds: int = 60) -> DataFrame:
    """Decoded events arriving more than ``delay_seconds`` behind the latest
    event time already seen, which the streaming jobs drop."""
    seen = with_watermark_before(_decoded_with_arrival(spark, root))
    watermark = F.col("seen_max") - F.make_interval(secs=F.lit(delay_seconds))
    return (seen.withColumn("watermark", watermark)
            .where(F.col("ts") < F.col("watermark"))
            .select("topic", "partition", "offset", "kind", "ts", "watermark",
                    (F.unix_millis("watermark") - F.unix_millis("ts")).alias("behind_ms")))


def on_time_events(spark: SparkSession, root: str, delay_seconds: int = 60) -> DataFrame:
    """Decoded events minus the late ones: what the streaming jobs consume."""
    late = late_messages(spark, root, delay_seconds).select("topic", "partition", "offset")
    return _events(spark, root).join(late, ["topic", "partition", "offset"], "left_anti")


def feed_arrival_lag(spark: SparkSession, root: str, bucket_ms: int = 1 << 20) -> DataFrame:
    """Per topic: messages, median, 99th percentile and maximum arrival lag, and
    how many arrive over a minute late.

    Quantiles are exact, found from a histogram of lag values in two steps
    (coarse buckets of ``bucket_ms``, then the values inside one bucket), so
    no task sorts a whole topic.
    """
    lag = _decoded_with_arrival(spark, root).select(
        "topic", (F.unix_millis("published_at") - F.unix_millis("ts")).alias("lag_ms"))
    hist = cut_lineage(lag.groupBy("topic", "lag_ms").agg(F.count(F.lit(1)).alias("n")))
    totals = hist.groupBy("topic").agg(
        F.sum("n").alias("messages"), F.max("lag_ms").alias("max_ms"),
        F.sum(F.when(F.col("lag_ms") > 60_000, F.col("n")).otherwise(0)).cast("long").alias("over_60s"))
    quantiles = exact_quantiles(hist, ["topic"], "lag_ms", "n", {"p50_ms": 0.5, "p99_ms": 0.99},
                                width=bucket_ms)
    return totals.join(quantiles, "topic").select(
        "topic", F.col("messages").cast("long"), "p50_ms", "p99_ms", "max_ms", "over_60s")


def feed_activity(events: DataFrame) -> DataFrame:
    """Post activity of feed events: comments, replies and likes on their post."""
    kind = F.col("kind")
    is_reply = F.col("parent_comment_id").isNotNull()
    return events.where(kind.isin("c", "l")).select(
        "post_id", ((kind == "c") & ~is_reply).cast("int").alias("is_comment"),
        ((kind == "c") & is_reply).cast("int").alias("is_reply"), (kind == "l").cast("int").alias("is_like"),
        "person_id", "ts")


def responses(events: DataFrame) -> DataFrame:
    """Comments, replies and likes with the post or comment they respond to."""
    kind = F.col("kind")
    is_reply = F.col("parent_comment_id").isNotNull()
    return events.where(kind.isin("c", "l")).select(
        F.when((kind == "c") & is_reply, F.lit("c")).otherwise(F.lit("p")).alias("parent_kind"),
        F.when((kind == "c") & is_reply, F.col("parent_comment_id")).otherwise(F.col("post_id")).alias("parent_id"),
        F.col("person_id").alias("actor_id"), "ts",
        F.when(kind == "l", F.lit("like")).when(is_reply, F.lit("reply")).otherwise(F.lit("comment")).alias("kind"))


def feed_edges(events: DataFrame) -> DataFrame:
    """Interaction edges of feed events, parents keyed by (kind, id)."""
    parents = events.where(F.col("kind").isin("p", "c")).select(
        F.col("kind").alias("parent_kind"), F.col("id").alias("parent_id"),
        F.col("person_id").alias("owner_id")).dropDuplicates(["parent_kind", "parent_id"])
    return responses(events).join(parents, ["parent_kind", "parent_id"]).select("owner_id", "actor_id", "ts", "kind")


def feed_post_stats_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Active-post statistics over every decoded feed event, late ones included."""
    return ps.active_post_stats(feed_activity(_events(spark, root)))


def feed_whom_to_follow_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Hourly recommendations from every decoded feed event, late ones included."""
    edges = feed_edges(_events(spark, root))
    return recommend_from_edges(edges, Profiles(spark, root))


def event_messages_of(spark: SparkSession, root: str) -> DataFrame:
    """JSON messages of the clean posts, comments and likes on their three topics."""
    export = cleaned_export(spark, root)
    return messages.encode_events(export.posts, export.comments, export.likes)


def publish_event_messages(spark: SparkSession, root: str) -> DataFrame:
    """Publish the clean tables as JSON messages, one folder per topic, to a new
    folder under the checkpoint folder, and return the messages as written."""
    out = scratch_path(spark, "event_messages")
    write_event_messages(spark, root, out)
    return spark.read.parquet(out).select("topic", "ts", "value")


def write_event_messages(spark: SparkSession, root: str, out: str) -> None:
    """Write the encoded messages with one folder per topic (``topic=...``)."""
    write_owned(event_messages_of(spark, root), out, partition_by=["topic"])


def feed_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Interaction edges of the on-time feed events."""
    return feed_edges(on_time_events(spark, root))


def feed_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    return ia.pair_counts(feed_interactions(spark, root))


# Reference SQL (DuckDB) for the feed jobs: JSON fields read as text and
# checked with patterns, redeliveries found by a window over (topic, value),
# lateness by a running maximum over the whole arrival order.
DECODED_FEED_SQL = """
WITH RECURSIVE
parsed AS (
    SELECT *, CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS v FROM event_messages
),
fields AS (
    SELECT *, coalesce(json_type(v) = 'OBJECT', false) AS is_object,
           json_extract_string(v, '$.eventType') AS event_type,
           json_extract_string(v, '$.personId') AS person_text,
           json_extract_string(v, '$.postId') AS post_text,
           json_extract_string(v, '$.commentId') AS comment_text,
           json_extract_string(v, '$.replyToCommentId') AS reply_text,
           json_extract_string(v, '$.timestamp') AS ts_text,
           json_extract_string(v, '$.creationDate') AS date_text
    FROM parsed
),
typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(trim(person_text), '-?[0-9]+(\\.0*)?')
             THEN TRY_CAST(split_part(trim(person_text), '.', 1) AS BIGINT) END AS person_id,
        CASE WHEN regexp_full_match(trim(post_text), '-?[0-9]+(\\.0*)?')
             THEN TRY_CAST(split_part(trim(post_text), '.', 1) AS BIGINT) END AS post_id,
        CASE WHEN regexp_full_match(trim(comment_text), '-?[0-9]+(\\.0*)?')
             THEN TRY_CAST(split_part(trim(comment_text), '.', 1) AS BIGINT) END AS comment_id,
        CASE WHEN regexp_full_match(trim(reply_text), '-?[0-9]+(\\.0*)?')
             THEN TRY_CAST(split_part(trim(reply_text), '.', 1) AS BIGINT) END AS reply_to,
        CASE WHEN ts_text IS NOT NULL THEN
                  CASE WHEN regexp_full_match(trim(ts_text), '-?[0-9]+(\\.0*)?')
                       THEN make_timestamp(TRY_CAST(split_part(trim(ts_text), '.', 1) AS BIGINT) * 1000) END
             ELSE TRY_CAST(TRY_STRPTIME(date_text, ['%Y-%m-%dT%H:%M:%S.%gZ', '%Y-%m-%dT%H:%M:%SZ']) AS TIMESTAMP)
        END AS ts
    FROM fields
),
checked AS (
    SELECT *,
        CASE WHEN NOT coalesce(is_object, false) THEN 'malformed'
             WHEN event_type IS NULL OR event_type NOT IN ('p', 'c', 'l')
                  OR event_type <> CASE topic WHEN 'post_events' THEN 'p' WHEN 'comment_events' THEN 'c'
                                              WHEN 'like_events' THEN 'l' END THEN 'unknown_type'
             WHEN person_id IS NULL OR post_id IS NULL OR ts IS NULL
                  OR (event_type = 'c' AND (comment_id IS NULL OR reply_to IS NULL)) THEN 'bad_field'
        END AS first_reason
    FROM typed
),
classified AS (
    SELECT *, CASE WHEN first_reason IS NULL
                    AND row_number() OVER (PARTITION BY topic, value, first_reason IS NULL
                                           ORDER BY "offset", partition) > 1
                   THEN 'duplicate' ELSE first_reason END AS reason
    FROM checked
),
decoded AS (
    SELECT topic, partition, "offset", event_type AS kind,
           CASE event_type WHEN 'p' THEN post_id WHEN 'c' THEN comment_id END AS id,
           person_id, post_id,
           CASE WHEN event_type = 'c' AND reply_to <> -1 THEN reply_to END AS parent_comment_id,
           ts, published_at
    FROM classified WHERE reason IS NULL
),
late AS (
    SELECT * FROM (
        SELECT *, max(ts) OVER (ORDER BY published_at, topic, "offset" RANGE BETWEEN UNBOUNDED PRECEDING
                                AND CURRENT ROW EXCLUDE GROUP) - INTERVAL 60 SECOND AS watermark
        FROM decoded)
    WHERE ts < watermark
)
"""

DECODE_EVENT_MESSAGES_SQL = DECODED_FEED_SQL + (
    "SELECT topic, partition, \"offset\", kind, id, person_id, post_id, parent_comment_id, ts FROM decoded")
MESSAGE_REJECTS_SQL = DECODED_FEED_SQL + (
    "SELECT topic, partition, \"offset\", value, reason FROM classified WHERE reason IS NOT NULL")
LATE_MESSAGES_SQL = DECODED_FEED_SQL + """
SELECT topic, partition, "offset", kind, ts, watermark, epoch_ms(watermark) - epoch_ms(ts) AS behind_ms FROM late
"""
FEED_ARRIVAL_LAG_SQL = DECODED_FEED_SQL + """,
lags AS (SELECT topic, CAST(floor((epoch_us(published_at) - epoch_us(ts)) / 1000) AS BIGINT) AS lag_ms
         FROM decoded),
ranked AS (SELECT topic, lag_ms, row_number() OVER (PARTITION BY topic ORDER BY lag_ms) AS i,
                  count(*) OVER (PARTITION BY topic) AS n FROM lags)
SELECT topic, max(n) AS messages,
       min(lag_ms) FILTER (WHERE i >= 0.5 * n) AS p50_ms, min(lag_ms) FILTER (WHERE i >= 0.99 * n) AS p99_ms,
       max(lag_ms) AS max_ms, count(*) FILTER (WHERE lag_ms > 60000) AS over_60s
FROM ranked GROUP BY topic
"""

FEED_ACTIVITY_SQL = """,
activity AS (
    SELECT post_id, CASE WHEN kind = 'c' AND parent_comment_id IS NULL THEN 1 ELSE 0 END AS is_comment,
           CASE WHEN kind = 'c' AND parent_comment_id IS NOT NULL THEN 1 ELSE 0 END AS is_reply,
           CASE WHEN kind = 'l' THEN 1 ELSE 0 END AS is_like, person_id, ts
    FROM decoded WHERE kind IN ('c', 'l')
)"""

FEED_POST_STATS_BACKFILL_SQL = (DECODED_FEED_SQL + FEED_ACTIVITY_SQL + post_stats.ACTIVE_ENDS_WITH_ACTIVITY
                                + post_stats.ACTIVE_STATS_BODY + "SELECT * FROM report")

# Feed edges: parents are the first post or comment event of each (kind, id).
FEED_EDGES_SQL = """,
feed_parents AS (
    SELECT kind AS parent_kind, id AS parent_id, arg_min(person_id, "offset") AS owner_id
    FROM decoded WHERE kind IN ('p', 'c') GROUP BY kind, id
),
edges AS (
    SELECT p.owner_id, d.person_id AS actor_id, d.ts,
           CASE WHEN d.kind = 'l' THEN 'like' WHEN d.parent_comment_id IS NOT NULL THEN 'reply'
                ELSE 'comment' END AS kind
    FROM decoded d JOIN feed_parents p
      ON p.parent_kind = CASE WHEN d.kind = 'c' AND d.parent_comment_id IS NOT NULL THEN 'c' ELSE 'p' END
     AND p.parent_id = CASE WHEN d.kind = 'c' AND d.parent_comment_id IS NOT NULL THEN d.parent_comment_id
                            ELSE d.post_id END
    WHERE d.kind IN ('c', 'l')
)"""

FEED_WHOM_TO_FOLLOW_BACKFILL_SQL = (DECODED_FEED_SQL + FEED_EDGES_SQL + recommendations.WINDOWED_EDGES_SQL
                                    + recommendations.RANKING_SQL)

FEED_REJECTS_BY_REASON_SQL = DECODED_FEED_SQL + """
SELECT topic, make_timestamp((epoch_ms(published_at) // 3600000) * 3600000 * 1000) AS hour_start, reason,
       count(*) AS messages, count(DISTINCT partition) AS partitions
FROM classified WHERE reason IS NOT NULL GROUP BY ALL
"""
