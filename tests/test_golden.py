"""The hand-worked example, end to end."""

from datetime import datetime

import pandas as pd
import pytest

from socialspark.plans import cleaning, post_stats, recommendations
from tests.fixtures import golden_tables, write_tables


@pytest.fixture(scope="module")
def golden(spark):
    return write_tables(spark, golden_tables())


def at(hhmm: str, day: str = "2012-02-02") -> pd.Timestamp:
    return pd.Timestamp(datetime.fromisoformat(f"{day}T{hhmm}"))


def test_cleaning(spark, golden):
    purged = {r.comment_id: r.depth for r in cleaning.purged_comment_ids(spark, golden).collect()}
    assert purged == {14: 0, 15: 1, 16: 2}
    roots = {r.comment_id: (r.post_id, r.parent_comment_id) for r in cleaning.clean_comments(spark, golden).collect()}
    assert roots == {11: (100, None), 12: (100, 11), 13: (100, 12), 17: (200, None), 18: (100, None)}
    valid = sorted((r.person_id, r.post_id) for r in cleaning.valid_likes(spark, golden).collect())
    assert valid == [(1, 200), (2, 100), (6, 100)]
    rejected = {(r.person_id, r.post_id): r.reason for r in cleaning.rejected_likes(spark, golden).collect()}
    assert rejected == {(4, 200): "not_after_post", (5, 300): "not_after_post", (4, 999): "unknown_post"}


def test_active_post_stats(spark, golden):
    rows = post_stats.active_post_stats(spark, golden).toPandas()
    got = sorted((r.window_end, r.post_id, r.comment_count, r.reply_count, r.like_count, r.unique_users,
                  r.unique_users_hourly, r.last_activity) for r in rows.itertuples())
    expected = [
        (at("08:30"), 100, 1, 1, 1, 2, 0, at("08:20")),
        (at("09:00"), 100, 1, 2, 1, 3, 3, at("08:35")),
        (at("09:00"), 200, 0, 0, 1, 1, 1, at("08:50")),
        (at("09:30"), 100, 1, 2, 2, 4, 3, at("09:00")),
        (at("09:30"), 200, 1, 0, 1, 2, 1, at("09:10")),
        (at("21:30"), 100, 2, 2, 2, 5, 0, at("21:10")),
    ]
    assert got == expected


def test_post_stats_report_text(spark, golden):
    msgs = {r.window_end: r.message for r in post_stats.post_stats_report(spark, golden).collect()}
    assert msgs[datetime(2012, 2, 2, 8, 30)] == (
        "WindowStart: 2012-02-02T08:00:00Z WindowEnd: 2012-02-02T08:30:00Z #results: 1\n"
        "PostID: 100 | (1,1,0,1328170800000,2012-02-02T08:20:00Z)\n")


def test_interactions(spark, golden):
    got = sorted((r.owner_id, r.actor_id, r.ts.strftime("%H:%M"))
                 for r in recommendations.interactions(spark, golden).collect())
    assert got == sorted([(1, 2, "08:05"), (2, 3, "08:10"), (1, 2, "08:20"), (3, 4, "08:35"),
                          (2, 1, "08:50"), (1, 6, "09:00"), (2, 2, "09:10"), (1, 5, "21:10")])


def test_whom_to_follow(spark, golden):
    recs = recommendations.whom_to_follow(spark, golden).toPandas()
    got = {}
    for r in recs.sort_values(["window_end", "rank"]).itertuples():
        got.setdefault(r.window_end.strftime("%H:%M"), []).append((r.candidate_id, r.score))
    assert got == {
        "09:00": [(4, 80), (3, 50), (5, 20), (7, 20), (6, 0)],
        "10:00": [(4, 80), (6, 60), (3, 50), (5, 20), (7, 20)],
        "22:00": [(5, 80), (4, 50), (3, 20), (7, 20), (6, 0)],
    }


def test_follow_report_text(spark, golden):
    msgs = {r.window_end: r.message for r in recommendations.follow_report(spark, golden).collect()}
    first = msgs[datetime(2012, 2, 2, 9, 0)]
    assert first.startswith("\nWindowStart: 2012-02-02T08:00:00Z WindowEnd: 2012-02-02T09:00:00Z\n")
    assert "1 <---> 4 ( 30 , 0 , 0 , 1 , 2 , 0 | Total: 80 ) \n" in first
    assert first.endswith(" ) \n\n")


def test_clean_export_audit_balances(spark, golden):
    audit = {r.table_name: r for r in cleaning.clean_social_export(spark, golden).collect()}
    for r in audit.values():
        assert r.rows_read == r.duplicates + r.purged + r.rejected + r.kept
    assert (audit["comments"].purged, audit["comments"].kept) == (3, 5)
    assert (audit["likes"].rejected, audit["likes"].kept) == (3, 3)
