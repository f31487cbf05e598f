"""Post statistics move each activity once, and report rows not at all for the choice of windows."""

import datetime as dt

import pytest

from socialspark.operators import post_stats as ps


@pytest.fixture
def act(spark):
    def at(hour, minute):
        return dt.datetime(2025, 3, 3, hour, minute, tzinfo=dt.timezone.utc)

    rows = [(1, 1, 0, 0, 7, at(8, 5)), (1, 0, 0, 1, 7, at(8, 40)), (1, 0, 0, 1, 8, at(8, 40)), (1, 0, 1, 0, 8, at(8, 45)),
            (1, 0, 0, 1, 7, at(9, 10)), (2, 0, 0, 1, 7, at(9, 10))]
    return spark.createDataFrame(rows, "post_id long, is_comment int, is_reply int, is_like int, person_id long, ts timestamp")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_activity_is_shuffled_once(act):
    totals = ps.running_totals(act)
    assert plan(totals).count("Exchange hashpartitioning") == 3  # by person, by half hour and by post
    found = [(r.post_id, r.new_activity, r.like_count, r.unique_users)
             for r in totals.orderBy("post_id", "window_end").collect()]
    assert found == [(1, 1, 0, 1), (1, 3, 2, 2), (1, 1, 3, 2), (2, 1, 1, 1)]


def test_report_rows_are_not_shuffled_to_choose_windows(spark, act):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        report = ps.active_post_stats(act)
        assert "SortMergeJoin" not in plan(report)
        assert report.count() == 4
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
