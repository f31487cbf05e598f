"""Decoding the JSON feed: every row is decoded or rejected with its reason,
and published messages decode back to their source rows."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from socialspark.plans import feed
from socialspark.session import output_path
from socialspark.sources import messages
from tests.fixtures import t, write_tables

# Messages made up for the test: valid ones, damaged ones and a redelivery.
FEED = [
    ("post_events", 0, 0, t("08:00:05"), '{"creationDate":"2012-02-02T08:00:00Z","timestamp":1328169600000,'
                                         '"personId":1,"eventType":"p","postId":100}', None),
    ("comment_events", 0, 0, t("08:05:02"), '{"creationDate":"2012-02-02T08:05:00Z","timestamp":1328169900000,'
                                            '"personId":2,"eventType":"c","postId":100,"commentId":11,'
                                            '"replyToCommentId":-1}', None),
    ("comment_events", 0, 1, t("08:10:03"), '{"creationDate":"2012-02-02T08:10:00Z","timestamp":"1328170200000",'
                                            '"personId":"3.0","eventType":"c","postId":100,"commentId":12,'
                                            '"replyToCommentId":11}', None),
    ("like_events", 0, 0, t("08:20:01"), '{"creationDate":"2012-02-02T08:20:00Z","personId":2,'
                                         '"eventType":"l","postId":100}', None),
    ("like_events", 0, 1, t("08:20:09"), '{"creationDate":"2012-02-02T08:20:00Z","personId":2,'
                                         '"eventType":"l","postId":100}', "duplicate"),
    ("like_events", 0, 2, t("08:21:00"), '{"creationDate":"2012-02-02T08:2', "malformed"),
    ("like_events", 0, 3, t("08:21:00"), '[1, 2]', "malformed"),
    ("like_events", 0, 4, t("08:21:00"), '{"timestamp":1328170800000,"personId":2,"eventType":"x",'
                                         '"postId":100}', "unknown_type"),
    ("post_events", 0, 1, t("08:21:00"), '{"timestamp":1328170800000,"personId":2,"eventType":"l",'
                                         '"postId":100}', "unknown_type"),
    ("like_events", 0, 5, t("08:21:00"), '{"timestamp":1328170800000,"personId":"two","eventType":"l",'
                                         '"postId":100}', "bad_field"),
    ("like_events", 0, 6, t("08:21:00"), '{"personId":4,"eventType":"l","postId":100}', "bad_field"),
    ("comment_events", 0, 2, t("08:21:00"), '{"timestamp":1328170800000,"personId":4,"eventType":"c",'
                                            '"postId":100,"commentId":13}', "bad_field"),
    ("like_events", 0, 7, t("08:21:00"), '{"timestamp":1328170800000,"personId":4,"eventType":"l",'
                                         '"postId":"100.5"}', "bad_field"),
]


@pytest.fixture(scope="module")
def feed_root(spark):
    frame = pd.DataFrame([r[:5] for r in FEED], columns=["topic", "partition", "offset", "published_at", "value"])
    return write_tables(spark, {"event_messages": frame})


def test_every_row_decoded_or_rejected(spark, feed_root):
    decoded = {(r.topic, r.offset) for r in feed.decode_event_messages(spark, feed_root).collect()}
    out = output_path(spark, feed_root, "decode_event_messages")
    assert {(r.topic, r.offset) for r in spark.read.parquet(f"{out}/events").collect()} == decoded
    assert spark.read.parquet(f"{out}/rejects").count() == feed.message_rejects(spark, feed_root).count()
    rejected = {(r.topic, r.offset): r.reason for r in feed.message_rejects(spark, feed_root).collect()}
    assert not decoded & set(rejected)
    for topic, _, offset, _, _, reason in FEED:
        if reason is None:
            assert (topic, offset) in decoded
        else:
            assert rejected[(topic, offset)] == reason


def test_decoded_fields(spark, feed_root):
    rows = {(r.topic, r.offset): r for r in feed.decode_event_messages(spark, feed_root).collect()}
    reply = rows[("comment_events", 1)]
    assert (reply.kind, reply.id, reply.person_id, reply.post_id, reply.parent_comment_id) == ("c", 12, 3, 100, 11)
    top = rows[("comment_events", 0)]
    assert top.parent_comment_id is None
    like = rows[("like_events", 0)]
    assert like.id is None and like.ts.strftime("%H:%M:%S") == "08:20:00"


def test_published_messages_decode_to_their_rows(spark, sf001):
    published = feed.publish_event_messages(spark, sf001)
    as_feed = published.select(
        "topic", F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.col("ts").alias("published_at"), "value")
    decoded = messages.decoded_events(messages.classify(as_feed))
    assert decoded.count() == published.count()
    # Millisecond event times survive the round trip exactly.
    assert decoded.join(published.select("topic", "ts").distinct(), ["topic", "ts"], "left_anti").count() == 0
    keys = set(published.select(F.explode(F.map_keys(F.from_json("value", "map<string,string>")))).distinct()
               .toPandas().iloc[:, 0])
    assert keys == {"creationDate", "timestamp", "personId", "eventType", "postId", "commentId",
                    "replyToCommentId"}


def test_late_messages_match_a_sequential_scan(spark, sf001):
    events = feed._decoded_with_arrival(spark, sf001).toPandas().sort_values(["published_at", "topic", "offset"])
    expected, seen = set(), None
    for r in events.itertuples():
        if seen is not None and r.ts < seen - pd.Timedelta(seconds=60):
            expected.add((r.topic, r.partition, r.offset))
        seen = r.ts if seen is None else max(seen, r.ts)
    got = {(r.topic, r.partition, r.offset) for r in feed.late_messages(spark, sf001).collect()}
    assert got == expected


def test_arrival_lag_quantiles_are_exact(spark, sf001):
    events = feed._decoded_with_arrival(spark, sf001).toPandas()
    # Whole milliseconds: arrival time truncated to the millisecond minus event time.
    events["lag"] = (events.published_at.dt.floor("ms") - events.ts) // pd.Timedelta(milliseconds=1)
    got = {r.topic: r for r in feed.feed_arrival_lag(spark, sf001).collect()}
    for topic, group in events.groupby("topic"):
        lags = sorted(group.lag)
        n = len(lags)
        p50 = next(v for i, v in enumerate(lags) if i + 1 >= 0.5 * n)
        p99 = next(v for i, v in enumerate(lags) if i + 1 >= 0.99 * n)
        assert (got[topic].messages, got[topic].p50_ms, got[topic].p99_ms, got[topic].max_ms) == (n, p50, p99, lags[-1])
