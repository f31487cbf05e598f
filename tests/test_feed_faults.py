"""The feed jobs survive bad input and interrupted writes (all messages are made up)."""

import os
import tempfile
from datetime import datetime, timezone

import pytest

from socialspark.plans.feed import with_watermark_before
from socialspark.session import claim_output, write_owned
from socialspark.sources import messages
from socialspark.streaming.feed_stream import FEED_SCHEMA, FeedStreamJob, feed_files

ARRIVED = datetime(2025, 3, 3, 8, 11, tzinfo=timezone.utc)
POST = '{"creationDate":"2025-03-03T08:10:00Z","timestamp":1740989400000,"personId":3,"eventType":"p","postId":1}'
LIKE = '{"creationDate":"2025-03-03T08:10:30Z","timestamp":1740989430000,"personId":4,"eventType":"l","postId":1}'


def feed(spark, rows):
    return spark.createDataFrame([(topic, 0, i, ARRIVED, value) for i, (topic, value) in enumerate(rows)], FEED_SCHEMA)


def decode(spark, time_fields):
    value = '{%s,"personId":3,"eventType":"p","postId":1}' % time_fields
    return messages.classify(feed(spark, [("post_events", value)])).select("reason", "ts").first()


@pytest.mark.parametrize("number", ["1740989400000000000", "9223372036854775807", "-9223372036854775808"])
def test_out_of_range_time_is_a_bad_field(spark, number):
    assert decode(spark, f'"timestamp":{number}').reason == "bad_field"


@pytest.mark.parametrize("text", ["2025-03-03T08:10:00+00:00", "2025-03-03T08:10:00.000000Z", "2025-03-03T09:10:00+01:00",
                                  "2025-03-03T08:10:00Z"])
def test_iso_times_are_read(spark, text):
    row = decode(spark, f'"creationDate":"{text}"')
    expected = decode(spark, '"timestamp":1740989400000')
    assert row.reason is None and row.ts == expected.ts


@pytest.mark.parametrize("text", ["2025-03-03", "2025-13-03T08:10:00Z", "soon"])
def test_other_texts_are_no_time(spark, text):
    assert decode(spark, f'"creationDate":"{text}"').reason == "bad_field"


@pytest.mark.parametrize("first", [[("post_events", "{broken")], [("post_events", POST)]], ids=["malformed", "posts"])
def test_stream_goes_on_after_a_first_batch_without_edges(spark, data_dir, first):
    work = tempfile.mkdtemp(prefix="socialspark-stream-")
    job = FeedStreamJob(spark, f"{work}/out", profiles_root=os.path.join(data_dir, "sf0.001"))
    os.makedirs(f"{work}/source")
    source = feed_files(spark, f"{work}/source")
    feed(spark, first).write.mode("append").parquet(f"{work}/source")
    job.run(source, f"{work}/checkpoint")
    feed(spark, [("post_events", POST + " "), ("like_events", LIKE)]).write.mode("append").parquet(f"{work}/source")
    job.finish(source, f"{work}/checkpoint")
    assert job.responses.edges.read().count() == 1
    assert job.responses.window_activity().count() == 1


@pytest.mark.parametrize("slices", [1, 3])
def test_events_that_arrive_together_do_not_make_each_other_late(spark, slices):
    def at(second):
        return datetime(2025, 3, 3, 8, 0, second, tzinfo=timezone.utc)

    # (offset, partition) in arrival order; offset 1 arrives at once on three partitions
    rows = [(0, 0, at(5)), (1, 0, at(50)), (1, 1, at(1)), (1, 2, at(30)), (2, 0, at(2))]
    for order in (rows, rows[::-1]):
        events = spark.createDataFrame([(o, p, t, ARRIVED, "post_events") for o, p, t in order],
                                       "offset long, partition int, ts timestamp, published_at timestamp, topic string")
        seen = {(r.offset, r.partition): r.s for r in with_watermark_before(events, slices=slices)
                .selectExpr("offset", "partition", "second(seen_max) AS s").collect()}
        assert seen == {(0, 0): None, (1, 0): 5, (1, 1): 5, (1, 2): 5, (2, 0): 50}


def test_write_after_an_interrupted_one_succeeds(spark):
    out = tempfile.mkdtemp(prefix="socialspark-out-") + "/table"
    claim_output(spark, out)
    os.makedirs(f"{out}/_temporary")  # what a write leaves when it is stopped
    for n in (3, 2):
        write_owned(spark.range(n), out)
        assert spark.read.parquet(out).count() == n


def test_foreign_folders_are_refused(spark):
    out = tempfile.mkdtemp(prefix="socialspark-foreign-")
    with pytest.raises(RuntimeError):
        write_owned(spark.range(1), out)
