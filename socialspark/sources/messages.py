"""JSON event messages: decoding the feed and encoding clean events.

A message value looks like::

    {"creationDate":"2025-03-03T08:10:00Z","timestamp":1740989400000,"personId":3,
     "eventType":"c","postId":100,"commentId":12,"replyToCommentId":11}

Posts and likes omit the last two keys; ``replyToCommentId`` is ``-1`` for a
top-level comment.  Values are parsed once into Spark's binary VARIANT
(``try_parse_json``), so bad JSON gives null instead of failing the job, and
every field is read from the variant without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialspark.functions.time import iso_seconds
from socialspark.sources.export_csv import parse_id, parse_time

# Topic of each event kind on the broker.
TOPICS = {"p": "post_events", "c": "comment_events", "l": "like_events"}
TOP_LEVEL = -1
# Event times from year 1 to 9999; other numbers (nanoseconds, say) are no usable time.
MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def _topic_kind(topic: F.Column) -> F.Column:
    return (F.when(topic == TOPICS["p"], "p").when(topic == TOPICS["c"], "c")
            .when(topic == TOPICS["l"], "l"))


def _field(v: F.Column, name: str) -> F.Column:
    return F.try_variant_get(v, f"$.{name}", "string")


def classify(messages: DataFrame) -> DataFrame:
    """Every feed row with its decoded fields and a ``reason`` (null when valid).

    Reasons, first that applies: ``malformed`` (not a JSON object),
    ``unknown_type`` (event type missing, unknown or not the topic's),
    ``bad_field`` (a required id is not an integer, or no usable event
    time) and ``duplicate`` (same topic and value as a valid message with a
    lower offset).
    """
    v = F.try_parse_json("value")
    parsed = messages.withColumn("v", v).select(
        "*",
        F.coalesce(F.startswith(F.schema_of_variant("v"), F.lit("OBJECT")), F.lit(False)).alias("is_object"),
        _field(F.col("v"), "eventType").alias("event_type"),
        parse_id(_field(F.col("v"), "personId")).alias("person_id"),
        parse_id(_field(F.col("v"), "postId")).alias("post_id"),
        parse_id(_field(F.col("v"), "commentId")).alias("comment_id"),
        parse_id(_field(F.col("v"), "replyToCommentId")).alias("reply_to"),
        _field(F.col("v"), "timestamp").alias("ts_text"),
        _field(F.col("v"), "creationDate").alias("date_text"))
    millis = parse_id("ts_text")
    usable = F.when(millis.between(*MILLIS_RANGE), F.timestamp_millis(millis))
    ts = F.when(F.col("ts_text").isNotNull(), usable).otherwise(
        parse_time("date_text"))
    kind_ok = F.col("event_type").isin("p", "c", "l") & (F.col("event_type") == _topic_kind(F.col("topic")))
    ids_ok = (F.col("person_id").isNotNull() & F.col("post_id").isNotNull()
              & ((F.col("event_type") != "c")
                 | (F.col("comment_id").isNotNull() & F.col("reply_to").isNotNull())))
    first_reason = (F.when(~F.col("is_object"), F.lit("malformed"))
                    .when(~F.coalesce(kind_ok, F.lit(False)), F.lit("unknown_type"))
                    .when(~ids_ok | F.col("ts").isNull(), F.lit("bad_field")))
    checked = parsed.withColumn("ts", ts).withColumn("reason", first_reason)
    # Redelivered copies: among valid messages with the same topic and value,
    # only the lowest offset is kept.  Validity depends on topic and value
    # alone, so the first copy per value is found on the raw rows, before any
    # parsing, by a partial aggregate: a message redelivered very often never
    # gathers its copies in one task.
    first = (messages.groupBy("topic", "value")
             .agg(F.min(F.struct("offset", "partition")).alias("first")))
    joined = checked.join(first, ["topic", "value"], "left")
    is_copy = F.col("reason").isNull() & ((F.col("offset") != F.col("first.offset"))
                                          | (F.col("partition") != F.col("first.partition")))
    return joined.withColumn(
        "reason", F.when(is_copy, F.lit("duplicate")).otherwise(F.col("reason"))).drop("first")


def decoded_events(classified: DataFrame, *others: str) -> DataFrame:
    """Valid messages as typed events, with the columns named in ``others``."""
    kind = F.col("event_type")
    return classified.where(F.col("reason").isNull()).select(
        "topic", "partition", "offset", kind.alias("kind"),
        F.when(kind == "p", F.col("post_id")).when(kind == "c", F.col("comment_id")).alias("id"),
        "person_id", "post_id",
        F.when((kind == "c") & (F.col("reply_to") != TOP_LEVEL), F.col("reply_to")).alias("parent_comment_id"),
        "ts", *others)


def rejects(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "value", "reason")


def encode_events(posts: DataFrame, comments: DataFrame, likes: DataFrame) -> DataFrame:
    """``topic, ts, value``: one JSON message per clean post, comment and like."""
    def common(ts: str, kind: str) -> list:
        return [F.lit(TOPICS[kind]).alias("topic"), F.col(ts).alias("ts"),
                iso_seconds(ts).alias("creationDate"), F.unix_millis(ts).alias("timestamp"),
                F.col("person_id").alias("personId"), F.lit(kind).alias("eventType")]

    post_msgs = posts.select(*common("creation_date", "p"), F.col("post_id").alias("postId"))
    comment_msgs = comments.select(
        *common("ts", "c"), F.col("post_id").alias("postId"),
        F.col("comment_id").alias("commentId"),
        F.coalesce("parent_comment_id", F.lit(TOP_LEVEL).cast("long")).alias("replyToCommentId"))
    like_msgs = likes.select(*common("ts", "l"), F.col("post_id").alias("postId"))
    base = ["creationDate", "timestamp", "personId", "eventType", "postId"]
    return (post_msgs.select("topic", "ts", F.to_json(F.struct(*base)).alias("value"))
            .unionByName(like_msgs.select("topic", "ts", F.to_json(F.struct(*base)).alias("value")))
            .unionByName(comment_msgs.select(
                "topic", "ts", F.to_json(F.struct(*base, "commentId", "replyToCommentId")).alias("value"))))


def kafka_source_options(bootstrap: str, topics: list[str]) -> dict[str, str]:
    """Options for ``spark.readStream.format('kafka')`` reading the feed from the start."""
    return {"kafka.bootstrap.servers": bootstrap, "subscribe": ",".join(topics),
            "startingOffsets": "earliest"}


def read_kafka_feed(spark, bootstrap: str, topics: list[str] | None = None):
    """The live feed from Kafka as a streaming DataFrame in the feed's shape
    (``topic, partition, offset, published_at, value``), ready for the feed
    stream job.  Needs the Spark Kafka connector on the classpath."""
    opts = kafka_source_options(bootstrap, topics or list(TOPICS.values()))
    return (spark.readStream.format("kafka").options(**opts).load()
            .select("topic", "partition", "offset", F.col("timestamp").alias("published_at"),
                    F.col("value").cast("string").alias("value")))


def broker_sink(bootstrap: str, form: str = "kafka"):
    """A function that publishes rows of ``topic``, ``value`` and perhaps ``key`` to the broker.

    Takes encoded events as well as the live service's result messages.  Topics
    that keep only the newest message per key suit the latter.  ``form`` names the
    data source that writes to the broker.
    """
    def send(messages_df: DataFrame) -> None:
        columns = [c for c in ("topic", "key", "value") if c in messages_df.columns]
        (messages_df.select(*columns).write.format(form)
         .option("kafka.bootstrap.servers", bootstrap).mode("append").save())
    return send
