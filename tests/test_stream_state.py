"""A feed of steady volume, in many small batches: work and stored state per
batch stay the same, and a parent that comes much later still counts.  All
messages are made up for the test."""

import json
import os
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from socialspark.operators import interactions as ia
from socialspark.operators import post_stats as ps
from socialspark.plans import feed
from socialspark.session import scratch_path
from socialspark.sources import messages
from socialspark.streaming.batches import BatchTable
from socialspark.streaming.feed_stream import FEED_SCHEMA, FeedStreamJob, feed_files

START = datetime(2025, 3, 3, tzinfo=timezone.utc)
BATCHES = 8
BATCH_SECONDS = 4 * 3600
LATE_PARENT = 6


def message(kind, second, offset, **fields):
    at = START + timedelta(seconds=second)
    topic = {"p": "post_events", "c": "comment_events", "l": "like_events"}[kind]
    value = {"timestamp": int(at.timestamp() * 1000), "eventType": kind, **fields}
    return topic, 0, offset, at, json.dumps(value)


def part_of_feed(n):
    """Four hours: a post, and likes and comments on it and on older posts.  The
    second part also has a like on the post of part ``LATE_PARENT``."""
    start, first = BATCH_SECONDS * n, 1000 * n
    rows = [message("p", start, first, personId=n, postId=n)]
    for i in range(1, 60):
        if i % 3:
            rows.append(message("l", start + 220 * i, first + i, personId=i % 17, postId=max(0, n - i % 4)))
        else:
            rows.append(message("c", start + 220 * i, first + i, personId=i % 13, postId=n, commentId=first + i,
                                replyToCommentId=-1 if i == 3 else first + 3))
    if n == 1:
        rows.append(message("l", start + 14000, first + 99, personId=5, postId=LATE_PARENT))
    return rows


@pytest.fixture(scope="module")
def steady(spark):
    work = tempfile.mkdtemp(prefix="socialspark-steady-")
    read, rows_read, stored = BatchTable.read, [], []

    def counted(self, first=0, last=None):
        found = read(self, first, last)
        rows_read[-1] += found.count()
        return found

    job = FeedStreamJob(spark, f"{work}/out", redelivery_hours=4, keep_days=1)
    os.makedirs(f"{work}/source")
    source = feed_files(spark, f"{work}/source")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 2)
    state = [job.intake.taken, job.responses.activity, job.responses.waiting, job.post_totals.totals]
    BatchTable.read = counted
    try:
        for n in range(BATCHES):
            spark.createDataFrame(part_of_feed(n), FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/source")
            rows_read.append(0)
            job.run(source, f"{work}/checkpoint")
            stored.append(sum(read(table).count() for table in state[:3]))
    finally:
        BatchTable.read = read
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    job.finish(source, f"{work}/checkpoint")
    job.rows_read, job.stored = rows_read, stored
    events = messages.decoded_events(messages.classify(spark.read.parquet(f"{work}/source")))
    return job, events


def as_set(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


def test_rows_read_per_batch_stay_flat(steady):
    read = [n for batch, n in enumerate(steady[0].rows_read) if batch != LATE_PARENT]
    assert max(read[4:]) <= 1.1 * read[4]


def test_stored_state_stays_flat(steady):
    assert max(steady[0].stored[4:]) <= 1.1 * steady[0].stored[4]


def test_a_late_parent_changes_the_windows_of_its_response(steady):
    job, events = steady
    edges = feed.feed_edges(events)
    assert edges.where(f"owner_id = {LATE_PARENT} AND actor_id = 5 AND ts < '2025-03-03 08:00:00'").count() == 1
    pairs = ia.pair_counts(edges)
    assert as_set(job.responses.pair_counts.read().select(pairs.columns)) == as_set(pairs)


def test_totals_equal_the_batch_definition(steady):
    job, events = steady
    expected = ps.active_post_stats(feed.feed_activity(events))
    assert as_set(job.post_totals.post_stats.read().select(expected.columns)) == as_set(expected)
    assert job.post_totals.post_stats.read().agg(F.max("unique_users")).first()[0] > 10


def test_a_first_batch_is_not_shuffled_to_look_for_earlier_ones(spark):
    earlier = BatchTable(spark, scratch_path(spark, "earlier"), "id long").read()
    found = spark.range(5).join(earlier, "id", "left")
    assert found.count() == 5
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
