"""Each job against its DuckDB reference SQL over the sf0.01 tables and over
the small odd tables (nulls, repeated rows, repeated keys)."""

import os

import duckdb
import pytest

from socialspark.plans import cleaning, feed, post_stats, recommendations
from tests.conftest import assert_frames_match

CASES = [
    (cleaning.clean_posts, cleaning.CLEAN_POSTS_SQL),
    (cleaning.purged_comment_ids, cleaning.PURGED_COMMENT_IDS_SQL),
    (cleaning.purge_blacklisted_comments, cleaning.PURGE_BLACKLISTED_COMMENTS_SQL),
    (cleaning.clean_comments, cleaning.CLEAN_COMMENTS_SQL),
    (cleaning.valid_likes, cleaning.VALID_LIKES_SQL),
    (cleaning.rejected_likes, cleaning.REJECTED_LIKES_SQL),
    (cleaning.reply_depths, cleaning.REPLY_DEPTHS_SQL),
    (cleaning.unified_events, cleaning.UNIFIED_EVENTS_SQL),
    (cleaning.purged_by_author, cleaning.PURGED_BY_AUTHOR_SQL),
    (cleaning.thread_summary, cleaning.THREAD_SUMMARY_SQL),
    (cleaning.duplicate_likes, cleaning.DUPLICATE_LIKES_SQL),
    (cleaning.id_collisions, cleaning.ID_COLLISIONS_SQL),
    (cleaning.subtree_sizes, cleaning.SUBTREE_SIZES_SQL),
    (cleaning.unresolved_comments, cleaning.UNRESOLVED_COMMENTS_SQL),
    (cleaning.blacklist_thread_sizes, cleaning.BLACKLIST_THREAD_SIZES_SQL),
    (cleaning.reply_cycles, cleaning.REPLY_CYCLES_SQL),
    (cleaning.comment_export_layout, cleaning.COMMENT_EXPORT_LAYOUT_SQL),
    (post_stats.post_stats_report, post_stats.POST_STATS_REPORT_SQL),
    (recommendations.follow_report, recommendations.FOLLOW_REPORT_SQL),
    (recommendations.follow_acceptance, recommendations.FOLLOW_ACCEPTANCE_SQL),
    (recommendations.recommendation_stability, recommendations.RECOMMENDATION_STABILITY_SQL),
    (post_stats.conversation_response_lag, post_stats.CONVERSATION_RESPONSE_LAG_SQL),
    (cleaning.thread_participation, cleaning.THREAD_PARTICIPATION_SQL),
    (feed.feed_rejects_by_reason, feed.FEED_REJECTS_BY_REASON_SQL),
    (post_stats.post_activity, post_stats.POST_ACTIVITY_SQL),
    (post_stats.active_post_stats, post_stats.ACTIVE_POST_STATS_SQL),
    (post_stats.active_post_stats_all_windows, post_stats.ACTIVE_POST_STATS_ALL_WINDOWS_SQL),
    (post_stats.active_posts_per_window, post_stats.ACTIVE_POSTS_PER_WINDOW_SQL),
    (post_stats.top_active_posts, post_stats.TOP_ACTIVE_POSTS_SQL),
    (post_stats.stale_unique_counts, post_stats.STALE_UNIQUE_COUNTS_SQL),
    (post_stats.post_window_activity, post_stats.POST_WINDOW_ACTIVITY_SQL),
    (post_stats.post_lifetime_totals, post_stats.POST_LIFETIME_TOTALS_SQL),
    (post_stats.post_running_totals, post_stats.POST_RUNNING_TOTALS_SQL),
    (post_stats.post_engagement_daily, post_stats.POST_ENGAGEMENT_DAILY_SQL),
    (post_stats.author_engagement, post_stats.AUTHOR_ENGAGEMENT_SQL),
    (post_stats.post_active_spans, post_stats.POST_ACTIVE_SPANS_SQL),
    (post_stats.active_post_churn, post_stats.ACTIVE_POST_CHURN_SQL),
    (post_stats.post_like_velocity, post_stats.POST_LIKE_VELOCITY_SQL),
    (post_stats.post_first_response, post_stats.POST_FIRST_RESPONSE_SQL),
    (post_stats.person_daily_activity, post_stats.PERSON_DAILY_ACTIVITY_SQL),
    (post_stats.hourly_event_volume, post_stats.HOURLY_EVENT_VOLUME_SQL),
    (post_stats.reply_latency, post_stats.REPLY_LATENCY_SQL),
    (recommendations.interactions, recommendations.INTERACTIONS_SQL),
    (recommendations.hourly_pair_interactions, recommendations.HOURLY_PAIR_INTERACTIONS_SQL),
    (recommendations.interaction_pair_counts, recommendations.INTERACTION_PAIR_COUNTS_SQL),
    (recommendations.online_persons, recommendations.ONLINE_PERSONS_SQL),
    (recommendations.candidate_pool, recommendations.CANDIDATE_POOL_SQL),
    (recommendations.person_profile, recommendations.PERSON_PROFILE_SQL),
    (recommendations.person_profile_latest_value, recommendations.PERSON_PROFILE_LATEST_VALUE_SQL),
    (recommendations.static_pair_features, recommendations.STATIC_PAIR_FEATURES_SQL),
    (recommendations.common_interests, recommendations.COMMON_INTERESTS_SQL),
    (recommendations.whom_to_follow, recommendations.WHOM_TO_FOLLOW_SQL),
    (recommendations.recommendation_changes, recommendations.RECOMMENDATION_CHANGES_SQL),
    (recommendations.mutual_interaction_pairs, recommendations.MUTUAL_INTERACTION_PAIRS_SQL),
    (recommendations.daily_interaction_degrees, recommendations.DAILY_INTERACTION_DEGREES_SQL),
    (recommendations.friendship_reciprocity, recommendations.FRIENDSHIP_RECIPROCITY_SQL),
    (recommendations.top_interacting_pairs, recommendations.TOP_INTERACTING_PAIRS_SQL),
    (recommendations.friend_interaction_share, recommendations.FRIEND_INTERACTION_SHARE_SQL),
    (feed.decode_event_messages, feed.DECODE_EVENT_MESSAGES_SQL),
    (feed.message_rejects, feed.MESSAGE_REJECTS_SQL),
    (feed.late_messages, feed.LATE_MESSAGES_SQL),
    (feed.feed_arrival_lag, feed.FEED_ARRIVAL_LAG_SQL),
    (feed.feed_post_stats_backfill, feed.FEED_POST_STATS_BACKFILL_SQL),
    (feed.feed_whom_to_follow_backfill, feed.FEED_WHOM_TO_FOLLOW_BACKFILL_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{folder}/{name}'")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, folder, duck, job, sql):
    actual = job(spark, folder).toPandas()
    expected = duck.execute(sql).df()
    assert sorted(actual.columns) == sorted(expected.columns)
    assert_frames_match(actual, expected)
