"""Properties that hold for any input, checked on the sample tables and on
randomly generated reply forests."""

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from socialspark.operators import interactions as ia
from socialspark.operators import threads
from socialspark.plans import cleaning, post_stats, recommendations
from tests.conftest import assert_frames_match
from tests.test_threads import walk


def test_running_totals_never_fall(spark, sf001):
    totals = post_stats.post_running_totals(spark, sf001)
    w = Window.partitionBy("post_id").orderBy("window_end")
    drops = totals.select(*[(F.col(c) < F.lag(c).over(w)).alias(c) for c in
                            ["comment_count", "reply_count", "like_count", "unique_users"]])
    assert drops.where(" OR ".join(drops.columns)).count() == 0


def test_pair_counts_are_symmetric(spark, sf001):
    pairs = recommendations.interaction_pair_counts(spark, sf001)
    mirrored = pairs.select("window_end", F.col("other_id").alias("person_id"),
                            F.col("person_id").alias("other_id"), "n")
    assert pairs.join(mirrored, ["window_end", "person_id", "other_id", "n"], "left_anti").count() == 0


def test_shuffle_partitioning_does_not_change_results(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = post_stats.active_post_stats(spark, sf001).toPandas()
        recs_few = recommendations.whom_to_follow(spark, sf001).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = post_stats.active_post_stats(spark, sf001).toPandas()
        recs_many = recommendations.whom_to_follow(spark, sf001).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_frames_match(few, many)
    assert_frames_match(recs_few, recs_many)


def within(approx, exact, share=0.05):
    return abs(approx - exact) <= max(1, share * exact)


def test_sketched_distinct_counts_are_within_bounds(spark, sf001):
    exact = post_stats.post_lifetime_totals(spark, sf001).select("post_id", "unique_users")
    approx = post_stats.approx_unique_users_per_post(spark, sf001).join(exact, "post_id").toPandas()
    assert all(within(a, e) for a, e in zip(approx.approx_users, approx.unique_users))
    act = post_stats.post_activity(spark, sf001).toPandas()
    act["end"] = act.ts.dt.floor("30min") + pd.Timedelta(minutes=30)
    persons = act.groupby("end").person_id.nunique()
    per_window = post_stats.approx_active_persons_per_window(spark, sf001).toPandas()
    for r in per_window.itertuples():
        assert within(r.approx_persons, persons[pd.Timestamp(r.window_end)])
    pairs = recommendations.interaction_pair_counts(spark, sf001).where("person_id < other_id") \
        .groupBy("window_end").count().toPandas().set_index("window_end")["count"]
    for r in recommendations.approx_distinct_pairs_per_window(spark, sf001).toPandas().itertuples():
        assert within(r.approx_pairs, pairs.get(pd.Timestamp(r.window_end), 0))


def test_heavy_hitters_respect_thresholds(spark, sf001):
    likes = cleaning.valid_likes(spark, sf001).toPandas()
    likes["day"] = likes.ts.dt.date
    counts = likes.groupby(["day", "post_id"]).size()
    day_total = likes.groupby("day").size()
    got = {(r.day, r.post_id): r for r in post_stats.heavy_hitter_posts(spark, sf001).collect()}
    for (day, post), n in counts.items():
        if n > 0.01 * day_total[day]:
            assert (day, post) in got
        if n <= 0.005 * day_total[day]:
            assert (day, post) not in got
    for (day, post), r in got.items():
        assert abs(r.approx_likes - counts[(day, post)]) <= 0.005 * day_total[day]
        assert r.day_likes == day_total[day]


def test_latency_quantiles_are_within_one_percent_of_rank(spark, sf001):
    lat = post_stats.reply_latency(spark, sf001).toPandas()
    for r in post_stats.reply_latency_quantiles(spark, sf001).collect():
        values = sorted(lat[lat.parent_kind == r.parent_kind].latency_ms)
        n = len(values)
        assert r.rows == n
        for q, v in [(0.25, r.p25_ms), (0.5, r.p50_ms), (0.75, r.p75_ms), (0.99, r.p99_ms)]:
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_every_like_is_valid_or_rejected_once(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/likes.parquet").select(
        "person_id", "post_id", F.col("creation_date").alias("ts")).distinct()
    valid = cleaning.valid_likes(spark, sf001)
    rejected = cleaning.rejected_likes(spark, sf001).select("person_id", "post_id", "ts")
    assert valid.count() + rejected.count() == raw.count()
    assert valid.join(rejected, ["person_id", "post_id", "ts"]).count() == 0


forests = st.lists(
    st.tuples(st.integers(1, 40), st.one_of(st.none(), st.integers(1, 45)), st.booleans()),
    min_size=1, max_size=40, unique_by=lambda r: r[0])


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=forests, banned=st.sets(st.integers(1, 45), max_size=4))
def test_random_forests_resolve_like_a_walk(spark, rows, banned):
    # Random parent pointers, made up for the test: roots, chains, cycles,
    # dangling parents and blacklisted ids present or absent.
    table = [(cid, 1, None, 900 if top else None, None if top else parent) for cid, parent, top in rows]
    comments = spark.createDataFrame(
        [(c, p, q) for c, _, _, p, q in table],
        "comment_id long, reply_to_post_id long, reply_to_comment_id long")
    blacklist = spark.createDataFrame([(b,) for b in banned] or [(10**9,)], "comment_id long")
    got = {r.comment_id: (r.status, r.depth) for r in threads.resolve_reply_chains(
        comments, blacklist).collect()}
    expected = walk(table, set(banned))
    for cid, (status, steps) in expected.items():
        assert got[cid][0] == status
        if status in ("purged", "root"):
            assert got[cid][1] == steps


def optimised(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_four_hour_pair_counts_are_not_aggregated_once_spread_over_windows(spark):
    edges = spark.sql("SELECT 1L AS owner_id, id % 3 AS actor_id, timestamp_seconds(id * 3000) AS ts FROM range(40)")
    plan = optimised(ia.pair_counts(edges))  # the last step comes first
    assert plan.index("Generate") < plan.index("Aggregate")


def test_daily_degrees_do_not_copy_interactions_for_each_count(spark):
    edges = spark.sql("SELECT 1L AS owner_id, id % 3 AS actor_id, timestamp_seconds(id * 30000) AS ts FROM range(4)")
    assert "Expand" not in optimised(ia.daily_degrees(edges))
    assert {tuple(r)[2:] for r in ia.daily_degrees(edges).where("person_id = 1").collect()} == {(0, 2, 2), (0, 1, 1)}
