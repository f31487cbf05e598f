"""Pipe-separated exports: the streaming readers give the batch readers' rows."""

import os
import tempfile

import pytest

from socialspark.plans import cleaning, post_stats, recommendations
from socialspark.plans.cleaned import cleaned_export
from socialspark.session import output_path
from socialspark.sources import export_csv
from socialspark.sources.export_csv import assert_same_rows
from tests.conftest import assert_frames_match
from tests.fixtures import golden_tables, write_tables


def _stream_to_table(spark, df, work):
    query = (df.writeStream.format("parquet").option("path", f"{work}/table")
             .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{work}/table")


@pytest.mark.parametrize("table", ["posts", "comments", "likes"])
def test_streamed_export_equals_batch_read(spark, sf001, table):
    export = cleaned_export(spark, sf001)
    work = tempfile.mkdtemp(prefix="socialspark-export-")
    path = f"{work}/{table}"
    if table == "posts":
        export_csv.write_post_export(export.posts, path)
        batch = export_csv.read_post_export(spark, path)
    elif table == "comments":
        cleaning.write_comment_export(spark, sf001, path)
        batch = export_csv.read_comment_export(spark, path)
    else:
        export_csv.write_like_export(export.likes, path)
        batch = export_csv.read_like_export(spark, path)
    streamed = _stream_to_table(spark, export_csv.stream_export(spark, path, table, max_files_per_trigger=1),
                                f"{work}/stream")
    assert streamed.count() > 0
    assert_frames_match(streamed.toPandas(), batch.toPandas())


def test_streamed_comments_parse_odd_rows(spark):
    work = tempfile.mkdtemp(prefix="socialspark-export-")
    os.makedirs(f"{work}/in")
    # Rows made up for the test: a float-style id, a top-level -1 parent,
    # a time that does not parse and a non-numeric id.
    with open(f"{work}/in/part-0.csv", "w") as f:
        f.write("comment_id|person_id|creation_date|post_id|reply_to_comment_id\n")
        f.write("12.0|3|2025-03-03T08:10:00.000Z|7|-1\n")
        f.write("13|3|2025-03-03T08:11:00Z|7|12\n")
        f.write("14|4|not a time|7|12\n")
        f.write("x15|4|2025-03-03T08:12:00.000Z|7|12\n")
    rows = sorted(_stream_to_table(spark, export_csv.stream_export(spark, f"{work}/in", "comments"),
                                   f"{work}/stream").collect(), key=lambda r: str(r.comment_id))
    got = [(r.comment_id, r.parent_comment_id, r.ts is None) for r in rows]
    assert got == [(12, None, False), (13, 12, False), (14, 12, True), (None, 12, False)]


def test_jobs_replace_their_own_outputs(spark):
    root = write_tables(spark, golden_tables())
    for _ in range(2):
        kept = cleaning.purge_blacklisted_comments(spark, root)
        likes = cleaning.valid_likes(spark, root)
        audit = cleaning.clean_social_export(spark, root)
    out = output_path(spark, root, "purge_blacklisted_comments")
    assert_same_rows(spark.read.parquet(f"{out}/comments"), kept)
    assert [tuple(r) for r in spark.read.parquet(f"{out}/counts").collect()] == [(8, 5)]
    assert_same_rows(export_csv.read_like_export(spark, output_path(spark, root, "valid_likes")), likes)
    assert audit.count() == 3
    clean = output_path(spark, root, "clean_social_export")
    assert_same_rows(spark.read.parquet(f"{clean}/posts"), cleaning.clean_posts(spark, root))
    assert_same_rows(spark.read.parquet(f"{clean}/likes"), likes)


@pytest.mark.parametrize("job", [post_stats.active_post_stats, recommendations.whom_to_follow])
def test_reports_are_written_by_window_and_replaced(spark, job):
    root = write_tables(spark, golden_tables())
    first = job(spark, root).toPandas()
    again = job(spark, root)
    assert len(first) > 0
    assert_frames_match(again.toPandas(), first)
    out = output_path(spark, root, job.__name__)
    windows = [n for n in os.listdir(out.removeprefix("file:")) if n.startswith("window_end=")]
    assert len(windows) == first["window_end"].nunique()
    assert_frames_match(spark.read.parquet(out).select(*first.columns).toPandas(), first)
