"""The live service, stopped and restarted over arrival-ordered files, ends with
the batch definitions over the on-time events, on a small sample and on the
odd tables (bad and redelivered messages, repeated keys)."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from socialspark.operators import interactions as ia
from socialspark.operators import post_stats as ps
from socialspark.plans import feed
from socialspark.plans.recommendations import Profiles, recommend_from_edges
from socialspark.streaming.feed_stream import FeedStreamJob, feed_files
from tests.conftest import assert_frames_match


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sample(request, data_dir):
    return os.path.join(data_dir, request.param)


class Broken(Exception):
    pass


@pytest.fixture(scope="module")
def streamed(spark, sample):
    """Stage the feed as three files by arrival time.  Stream the first two, with
    a sink that fails once, then add the third, restart and finish."""
    work = tempfile.mkdtemp(prefix="socialspark-stream-")
    source = f"{work}/source"
    messages = spark.read.parquet(f"{sample}/event_messages.parquet")
    ordered = messages.withColumn("m", F.unix_millis("published_at"))
    lo, hi = ordered.approxQuantile("m", [0.4, 0.7], 0.0)
    parts = [ordered.where(F.col("m") <= lo), ordered.where((F.col("m") > lo) & (F.col("m") <= hi)),
             ordered.where(F.col("m") > hi)]
    for i, part in enumerate(parts):
        part.drop("m").coalesce(1).write.parquet(f"{work}/staged/{i}")

    def publish(i):
        staged = f"{work}/staged/{i}"
        name = next(n for n in os.listdir(staged) if n.endswith(".parquet"))
        os.makedirs(source, exist_ok=True)
        os.link(f"{staged}/{name}", f"{source}/part-{i}.parquet")

    topics, failures = {}, [Broken()]

    def sink(messages):
        sent = messages.collect()
        for row in sent[:len(sent) // 2 if failures else None]:
            topics[row.topic, row.key] = row.value
        if failures:
            raise failures.pop()

    def service():
        return FeedStreamJob(spark, f"{work}/out", profiles_root=sample, sink=sink)

    publish(0)
    with pytest.raises(Exception, match="Broken"):
        service().run(feed_files(spark, source), f"{work}/checkpoint")
    publish(1)
    service().run(feed_files(spark, source), f"{work}/checkpoint")
    publish(2)
    restarted = service()
    restarted.finish(feed_files(spark, source), f"{work}/checkpoint")
    restarted.topics = topics
    return restarted


@pytest.fixture(scope="module")
def on_time(spark, sample):
    return feed.on_time_events(spark, sample)


def test_late_events_are_dropped_and_counted(spark, sample, streamed):
    assert streamed.late_event_count() == feed.late_messages(spark, sample).count()


def test_rejects_equal_batch_definition(spark, sample, streamed):
    expected = feed.message_rejects(spark, sample)
    assert_frames_match(streamed.intake.rejects.read().select(*expected.columns).toPandas(), expected.toPandas())


def test_post_stats_equal_batch_definition(on_time, streamed):
    expected = ps.active_post_stats(feed.feed_activity(on_time))
    actual = streamed.post_totals.post_stats.read().select(*expected.columns)
    assert_frames_match(actual.toPandas(), expected.toPandas())


def test_window_activity_equals_batch_definition(on_time, streamed):
    expected = ps.window_counts(feed.feed_activity(on_time))
    assert_frames_match(streamed.responses.window_activity().select(*expected.columns).toPandas(), expected.toPandas())


def test_edges_pairs_and_recommendations_equal_batch_definition(spark, sample, on_time, streamed):
    edges = feed.feed_edges(on_time)
    assert_frames_match(streamed.responses.edges.read().select(*edges.columns).toPandas(), edges.toPandas())
    pairs = ia.pair_counts(edges)
    assert_frames_match(streamed.responses.pair_counts.read().select(*pairs.columns).toPandas(), pairs.toPandas())
    recs = recommend_from_edges(edges, Profiles(spark, sample))
    assert_frames_match(streamed.responses.recommendations.read().select(*recs.columns).toPandas(), recs.toPandas())


def test_a_post_report_is_sent_once(streamed):
    assert streamed.sent().where("topic = 'resultStream1'").groupBy("window_end").count().where("count > 1").isEmpty()
