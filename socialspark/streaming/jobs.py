"""Streaming jobs over the feed of one folder, run to completion.

Each function runs (once per Spark application and state of the input files) the live service
over ``<root>/event_messages.parquet`` with its state, checkpoint and
outputs in a new folder under the checkpoint folder, closes the last
windows once the whole feed is read, and returns one of its outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialspark.plans import feed, post_stats, recommendations
from socialspark.session import scratch_path, use_utc
from socialspark.sources import tables
from socialspark.streaming.feed_stream import FeedStreamJob, feed_files, feed_source_path

_RUNS: dict[tuple[str, str], tuple[str, FeedStreamJob]] = {}

RECOMMENDATION_COLUMNS = ["window_start", "window_end", "person_id", "rank", "candidate_id", "is_online",
                          "interactions", "same_location", "same_organisation", "common_tags", "is_friend",
                          "score"]


def completed_feed_stream(spark: SparkSession, root: str) -> FeedStreamJob:
    use_utc(spark)
    key = (spark.sparkContext.applicationId, root.rstrip("/"))
    version = tables.input_version(spark, root, (tables.FEED_TABLE, *tables.PROFILE_TABLES))
    known, job = _RUNS.get(key, (None, None))
    if known != version:
        work = scratch_path(spark, "feed_stream")
        job = FeedStreamJob(spark, f"{work}/out", profiles_root=root)
        job.finish(feed_files(spark, feed_source_path(root)), f"{work}/checkpoint")
        _RUNS[key] = version, job
    return job


def active_post_stats_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streaming active-post statistics of the on-time feed, every window closed."""
    return completed_feed_stream(spark, root).post_totals.post_stats.read()


def post_window_activity_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streaming tumbling half-hour activity per post over the on-time feed."""
    return completed_feed_stream(spark, root).responses.window_activity()


def interactions_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streaming interaction edges, children held until their parent arrives."""
    return completed_feed_stream(spark, root).responses.edges.read()


def interaction_pair_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streaming hourly four-hour pair counts over the streamed edges."""
    return completed_feed_stream(spark, root).responses.pair_counts.read().select(
        "window_end", "person_id", "other_id", "n")


def whom_to_follow_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streaming hourly recommendations from the streamed edges and static profiles."""
    return completed_feed_stream(spark, root).responses.recommendations.read().select(*RECOMMENDATION_COLUMNS)


def result_topic_sink(spark: SparkSession, root: str) -> DataFrame:
    """Text reports as result-topic messages, in the order windows closed."""
    return completed_feed_stream(spark, root).sent().select(
        "topic", F.col("batch").alias("emitted_batch"), "window_end", "value").orderBy("emitted_batch", "topic", "window_end")


def live_report_service(spark: SparkSession, root: str) -> DataFrame:
    """What the result topics hold after the whole feed: one report per topic and window."""
    return completed_feed_stream(spark, root).results()


# Reference SQL (DuckDB): the final output of each streaming job is its batch
# definition over the decoded feed minus the late events.
ON_TIME_SQL = """,
on_time AS (
    SELECT d.* FROM decoded d
    WHERE NOT EXISTS (SELECT 1 FROM late l WHERE l.topic = d.topic AND l.partition = d.partition
                                             AND l."offset" = d."offset")
)"""
_ON_TIME_ACTIVITY = ON_TIME_SQL + feed.FEED_ACTIVITY_SQL.replace("FROM decoded", "FROM on_time")
_ON_TIME_EDGES = ON_TIME_SQL + feed.FEED_EDGES_SQL.replace("FROM decoded", "FROM on_time")

ACTIVE_POST_STATS_STREAM_SQL = (feed.DECODED_FEED_SQL + _ON_TIME_ACTIVITY + post_stats.ACTIVE_ENDS_WITH_ACTIVITY
                                + post_stats.ACTIVE_STATS_BODY + "SELECT * FROM report")
POST_WINDOW_ACTIVITY_STREAM_SQL = feed.DECODED_FEED_SQL + _ON_TIME_ACTIVITY + post_stats.WINDOW_ACTIVITY_SELECT
INTERACTIONS_STREAM_SQL = feed.DECODED_FEED_SQL + _ON_TIME_EDGES + " SELECT owner_id, actor_id, ts, kind FROM edges"
INTERACTION_PAIR_COUNTS_STREAM_SQL = (
    feed.DECODED_FEED_SQL + _ON_TIME_EDGES + recommendations.WINDOWED_EDGES_SQL
    + "SELECT make_timestamp(e * 1000) AS window_end, person_id, other_id, n FROM pairs")
WHOM_TO_FOLLOW_STREAM_SQL = (feed.DECODED_FEED_SQL + _ON_TIME_EDGES + recommendations.WINDOWED_EDGES_SQL
                             + recommendations.RANKING_SQL)
# The reports of both topics, put together as the batch reports are.
LIVE_REPORT_SERVICE_SQL = (
    "SELECT 'resultStream1' AS topic, * FROM ("
    + post_stats.POST_STATS_REPORT_SQL.replace(post_stats.ACTIVE_POST_STATS_SQL, ACTIVE_POST_STATS_STREAM_SQL)
    + ") UNION ALL SELECT 'resultStream2', * FROM ("
    + recommendations.FOLLOW_REPORT_SQL.replace(recommendations.WHOM_TO_FOLLOW_SQL, WHOM_TO_FOLLOW_STREAM_SQL) + ")")
