"""Text tables with quoted line breaks come back exactly, however a file is cut.
All texts are made up for the test."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from socialspark.plans import text_export
from socialspark.plans.cleaned import cleaned_export
from socialspark.sources.text_tables import read_text_table, write_text_table
from tests.conftest import assert_frames_match
from tests.fixtures import golden_tables, write_tables

TEXTS = [None, "", "plain", " lead", "trail ", "a|b", 'q"q', '"', '""', '"x"', "l1\nl2", "\n", "\n\n\n", "\r", "a\rb", "a\r\nb", "\\", "a\\", '\\"',
         "é日𝒳", "\t x", "#hash", "x" * 50_000 + '"\n"' * 3000, '|"\n"|', " ", "null"]


@pytest.fixture(params=[128 << 20, 1000], ids=["one block", "many blocks"])
def blocks(spark, request):
    names = "spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"
    before = [spark.conf.get(n) for n in names]
    for name in names:
        spark.conf.set(name, min(request.param, int(before[1].rstrip("b")) if "Cost" in name else request.param))
    yield request.param
    for name, value in zip(names, before):
        spark.conf.set(name, value)


def folder():
    return tempfile.mkdtemp(prefix="socialspark-text-") + "/table"


def test_every_text_comes_back(spark, blocks):
    rows = spark.createDataFrame([(i, t, None if i % 3 else i) for i, t in enumerate(TEXTS)], "id long, content string, place long")
    path = folder()
    write_text_table(rows.coalesce(1), path)
    if blocks == 1000:
        assert spark.read.text(path).select(F.spark_partition_id()).distinct().count() > 10
    good, bad = read_text_table(spark, path, ["place", "content", "id"])
    assert sorted((int(r.id), r.content, r.place) for r in good.collect()) == [
        (i, t, None if i % 3 else str(i)) for i, t in enumerate(TEXTS)]
    assert bad.count() == 0


def test_records_of_one_line_are_read_without_a_shuffle(spark):
    path = folder()
    write_text_table(spark.createDataFrame([(1, "a"), (2, "b\nc")], "id long, content string"), path)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the table were large
    try:
        good, _ = read_text_table(spark, path, ["id", "content"])
        assert "hashpartitioning" not in good._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, good.collect())) == [("1", "a"), ("2", "b\nc")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_fields_are_found_by_name_and_bad_records_set_apart(spark, blocks):
    path = folder()
    os.makedirs(path)
    with open(f"{path}/a.csv", "w") as f:
        f.write('id|content\n1|"two\nlines"\n\n2|x|too many\n3\n4|end')
    with open(f"{path}/b.csv", "w") as f:
        f.write("content|other|id\ny||5\n")
    good, bad = read_text_table(spark, path, ["id", "content", "missing"])
    assert sorted(map(tuple, good.collect())) == [("1", "two\nlines", None), ("4", "end", None), ("5", "y", None)]
    assert sorted((r.no, r.record, r.reason) for r in bad.collect()) == [(4, "2|x|too many", "unreadable"), (5, "3", "unreadable")]


def test_cleaning_from_text_equals_cleaning_the_tables(spark):
    root = write_tables(spark, golden_tables())
    source, out = os.path.dirname(folder()), folder()
    for table, names in (text_export.RAW | text_export.PROFILES).items():
        rows = spark.read.parquet(f"{root}/{table}.parquet")
        columns = [c.rstrip("!") for c in names.split()]
        write_text_table(rows.select(*(c if c in rows.columns else F.lit(None).alias(c) for c in columns)), f"{source}/{table}")
    with open(f"{source}/likes/more.csv", "w") as f:
        f.write("post_id|person_id|creation_date\n100|x|2025-03-03T08:10:00Z\n")
    found = text_export.clean_text_export(spark, source, out)
    expected = cleaned_export(spark, root)
    assert_frames_match(found.select("comment_id", "person_id", F.col("creation_date").alias("ts"), "post_id",
                                     F.nullif("reply_to_comment_id", F.lit(-1)).alias("parent_comment_id")).toPandas(),
                        expected.comments.toPandas())
    likes, _ = read_text_table(spark, f"{out}/likes", ["person_id", "post_id"])
    assert likes.count() == expected.likes.count()
    assert [(r.table_name, r.reason) for r in spark.read.parquet(f"{out}/unread").collect()] == [("likes", "bad_field")]
    assert spark.read.parquet(f"{out}/audit").where("rows_read <> duplicates + purged + rejected + kept").isEmpty()
