"""The live service: post statistics and recommendations from the event feed.

Three streaming queries follow each other, connected by tables that grow batch
by batch (see ``batches``):

1. ``intake`` turns raw messages into on-time events;
2. ``responses`` matches responses with their parents, counts interactions per
   hour, ranks people to follow, and closes half hours of post activity;
3. ``post_totals`` adds closed half hours to each post's lifetime totals.

The source is any streaming DataFrame in the feed's shape: files, or a message
broker's topics.  The queries run on without end, or stop once the feed is read.
Each goes on from its checkpoint and from stored state, so past events are not
read again, and a batch that is repeated after a failure leaves the same output.

Each closed window's text report becomes a message on its result topic.  Messages
are kept in an outbox and can be passed to a ``sink`` as well.  A message with
the topic and window of an earlier one replaces it, so sending one twice does no
harm.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from socialspark.operators import recommend as rc
from socialspark.plans.recommendations import Profiles
from socialspark.session import cut_lineage, use_utc
from socialspark.streaming.batches import BatchTable
from socialspark.streaming.intake import Intake
from socialspark.streaming.post_totals import PostTotals
from socialspark.streaming.responses import Responses

FEED_SCHEMA = "topic string, partition int, offset long, published_at timestamp, value string"
RESULT_TOPICS = {"post_stats": "resultStream1", "follow": "resultStream2"}
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def feed_source_path(root: str) -> str:
    """The feed table of ``root`` as a file-stream source path.

    A file source lists a folder; a one-character glob makes it read the
    single table file (or folder) of that name.
    """
    path = f"{root.rstrip('/')}/event_messages.parquet"
    return f"{path[:-1]}[{path[-1]}]"


def feed_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed messages from Parquet files, as a stream in the order the files appear."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


class FeedStreamJob:
    """The live service with its state and outputs under the shared folder ``work``.

    ``delay_seconds`` is how far an event may trail the latest one.  Copies of a
    message are known for ``redelivery_hours``.  A response waits ``keep_days`` for
    its parent; hourly counts are kept as long, as its arrival changes them.
    ``sink`` gets each batch's result messages as ``topic, key, value``.
    """

    def __init__(self, spark: SparkSession, work: str, profiles_root: str | None = None,
                 delay_seconds: int = 60, k: int = 5, redelivery_hours: float = 24, keep_days: float = 35,
                 sink: Callable[[DataFrame], None] | None = None):
        use_utc(spark)
        self.spark, self.sink = spark, sink
        work, delay_ms = work.rstrip("/"), delay_seconds * 1000
        profiles = None
        if profiles_root:
            p = Profiles(spark, profiles_root)
            targets, candidates = cut_lineage(p.targets), cut_lineage(p.candidates)
            profiles = targets, candidates, cut_lineage(
                rc.sparse_static_features(targets, candidates, p.places, p.orgs, p.interests, p.knows))
        self.outbox = {kind: BatchTable(spark, f"{work}/results_{kind}", "topic string, window_end timestamp, value string, batch long")
                       for kind in RESULT_TOPICS}
        self.intake = Intake(spark, work, delay_ms, redelivery_hours)
        self.responses = Responses(spark, work, delay_ms, keep_days, k, profiles, self._send)
        self.post_totals = PostTotals(spark, work, self._send)

    def _stages(self, source: DataFrame):
        """Name, plan and batch function of the three queries."""
        yield "intake", lambda: source, self.intake.process
        yield "responses", lambda: self.responses.plan(self.intake.events.follow()), self.responses.process
        yield "post_totals", lambda: self.post_totals.plan(self.responses.buckets.follow()), self.post_totals.process

    def _start(self, name: str, plan, process, checkpoint: str, **trigger) -> StreamingQuery:
        earlier = self.spark.conf.get(STATE_STORE)
        self.spark.conf.set(STATE_STORE, ROCKSDB)  # state outgrows the memory; a query keeps the settings it starts with
        try:
            return (plan().writeStream.outputMode("update").foreachBatch(process)
                    .option("checkpointLocation", f"{checkpoint.rstrip('/')}/{name}").trigger(**trigger).start())
        finally:
            self.spark.conf.set(STATE_STORE, earlier)

    def start(self, source: DataFrame, checkpoint: str, every: str = "30 seconds") -> list[StreamingQuery]:
        """Follow ``source`` without end, with a batch ``every`` so often."""
        return [self._start(*stage, checkpoint, processingTime=every) for stage in self._stages(source)]

    def run(self, source: DataFrame, checkpoint: str) -> None:
        """Process what ``source`` holds now, and stop."""
        for stage in self._stages(source):
            self._start(*stage, checkpoint, availableNow=True).awaitTermination()

    def finish(self, source: DataFrame, checkpoint: str) -> None:
        """Process the rest of a feed that has ended, and close every window."""
        intake, *others = self._stages(source)
        self._start(*intake, checkpoint, availableNow=True).awaitTermination()
        self.intake.end()
        for stage in others:
            self._start(*stage, checkpoint, availableNow=True).awaitTermination()

    def _send(self, kind: str, report: DataFrame, batch: int) -> None:
        outbox = self.outbox[kind]
        outbox.add(report.select(F.lit(RESULT_TOPICS[kind]).alias("topic"), "window_end",
                                 F.col("message").alias("value"), F.lit(batch).alias("batch")), batch)
        if self.sink:
            self.sink(outbox.read(batch, batch).select("topic", F.col("window_end").cast("string").alias("key"), "value"))

    # results ---------------------------------------------------------------
    def results(self) -> DataFrame:
        """What the result topics hold: the newest message of each topic and window."""
        newest = Window.partitionBy("topic", "window_end").orderBy(F.desc("batch"))
        return (self.sent().withColumn("place", F.row_number().over(newest)).where("place = 1")
                .select("topic", "window_end", F.col("value").alias("message")))

    def sent(self) -> DataFrame:
        """Every message sent, with the batch that sent it."""
        return self.outbox["post_stats"].read().unionByName(self.outbox["follow"].read())

    def late_event_count(self) -> int:
        """Events dropped so far because they were late."""
        return self.intake.count("late")
