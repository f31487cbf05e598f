"""Messages reach the broker's data source.  A stand-in source, made for the test,
writes them to a folder that is named as its server."""

import json
import tempfile
import uuid
from pathlib import Path

from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from socialspark.operators.recommend import latest_value
from socialspark.plans import feed
from socialspark.sources.messages import broker_sink
from tests.fixtures import golden_tables, write_tables


class StandInBroker(DataSource):
    @classmethod
    def name(cls):
        return "stand_in_broker"

    def writer(self, schema, overwrite):
        folder, columns = self.options["kafka.bootstrap.servers"], schema.fieldNames()

        class Writer(DataSourceWriter):
            def write(self, rows):
                with open(f"{folder}/{uuid.uuid4().hex}", "w") as f:
                    for row in rows:
                        f.write(json.dumps(dict(zip(columns, row))) + "\n")
                return WriterCommitMessage()

        return Writer()


def test_events_are_published_on_their_topics(spark):
    spark.dataSource.register(StandInBroker)
    folder = tempfile.mkdtemp(prefix="socialspark-broker-")
    events = feed.event_messages_of(spark, write_tables(spark, golden_tables()))
    broker_sink(folder, form="stand_in_broker")(events)
    sent = [json.loads(line) for file in Path(folder).iterdir() for line in file.read_text().splitlines()]
    assert sorted((m["topic"], m["value"]) for m in sent) == sorted((r.topic, r.value) for r in events.collect())
    assert {m["topic"] for m in sent} == {"post_events", "comment_events", "like_events"}


def test_the_caller_names_which_value_is_the_latest(spark):
    rows = spark.createDataFrame([(1, 9, 2020), (1, 4, 2024), (1, 7, 2024), (2, 3, None)], "person_id long, org_id long, year int")
    assert sorted(map(tuple, latest_value(rows, "org_id").collect())) == [(1, 9, 3), (2, 3, 1)]
    assert sorted(map(tuple, latest_value(rows, "org_id", order="year").collect())) == [(1, 7, 3), (2, 3, 1)]
