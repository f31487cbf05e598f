"""After every day, the stored clean tables equal cleaning everything that has arrived so far."""

import random
from datetime import date, datetime, timedelta, timezone

import pytest
from socialspark.operators import cleaning, threads
from socialspark.plans.daily_cleaning import DailyCleaning
from socialspark.session import scratch_path

from tests.fixtures import SCHEMAS

START = date(2024, 5, 1)


def made_up_days(n_days=4, seed=3):
    """Rows made up for the test: copies, late parents, cycles, early likes and bans of absent ids."""
    rng, days = random.Random(seed), []
    for d in range(n_days):
        at = lambda: datetime(2024, 5, 1 + d, rng.randrange(24), tzinfo=timezone.utc)
        posts = [(rng.randrange(1, 12), 1, at(), None) for _ in range(5)]
        comments = []
        for c in range(d * 25 + 1, d * 25 + 26):
            top = rng.random() < 0.3
            parent = None if top or rng.random() < 0.05 else rng.randrange(1, n_days * 25 + 5)
            comments.append((c, rng.randrange(5), at(), "", "", "", 0, rng.randrange(1, 14) if top else None, parent, None))
        likes = [(rng.randrange(4), rng.choice([None, *range(1, 14)]), at()) for _ in range(30)]
        banned = [(rng.randrange(1, n_days * 25 + 5),) for _ in range(2)] + [(None,)]
        days.append({"posts": posts + posts[:1], "comments": comments + comments[:2], "likes": likes + likes[:3],
                     "blacklist": banned})
    days[2]["comments"] += days[0]["comments"][:3]  # sent again
    days.append({"posts": [(5, 1, datetime(2024, 4, 1, tzinfo=timezone.utc), None)], "comments": [], "likes": [],
                 "blacklist": []})  # an older export of a post comes last
    return days


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def full_run(spark, arrived):
    t = {n: spark.createDataFrame(r, SCHEMAS[n]) for n, r in arrived.items()}
    comments, posts = cleaning.distinct_comments(t["comments"]), cleaning.clean_posts(t["posts"])
    chains = threads.resolve_reply_chains(comments, t["blacklist"].dropna())
    judged = cleaning.judge_likes(cleaning.distinct_likes(t["likes"]), posts)
    return {"posts": rows(posts), "comments": rows(cleaning.resolved_comments(comments, chains)),
            "likes": rows(cleaning.valid_likes(judged)),
            "rejects": rows(cleaning.rejects_table(cleaning.unresolved_comments(comments, chains),
                                                   cleaning.rejected_likes(judged)))}


@pytest.fixture(scope="module")
def days():
    return made_up_days()


def test_a_day_moves_only_stored_likes_of_its_own_time(spark, monkeypatch):
    state = DailyCleaning(spark, scratch_path(spark, "daily"))
    none = {n: spark.createDataFrame([], SCHEMAS[n]) for n in ("posts", "comments", "blacklist")}
    picked, current = [], DailyCleaning._current

    def watched(self, name, before=None, only=lambda rows: rows):
        if name == "likes":
            picked.append(only(self._stored(name, before)).count())
        return current(self, name, before, only)

    monkeypatch.setattr(DailyCleaning, "_current", watched)
    for d in range(3):
        at = datetime(2024, 5, 1 + d, 12, tzinfo=timezone.utc)
        state.update(at.date(), likes=spark.createDataFrame([(i, 1, at) for i in range(9)], SCHEMAS["likes"]), **none)
    assert picked == [0] * 6
    assert state._stored("likes", None).count() == 27


def test_joins_with_an_empty_table_need_no_shuffle(spark):
    rows = spark.range(5).withColumnRenamed("id", "comment_id").repartition(2)
    stored = DailyCleaning(spark, scratch_path(spark, "daily"))._stored("blacklist", None)
    found = rows.join(stored, "comment_id", "left")
    assert found.count() == 5
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_every_day_equals_a_full_run(spark, days):
    state = DailyCleaning(spark, scratch_path(spark, "daily"))
    arrived = {n: [] for n in days[0]}
    before = {n: set() for n in ("posts", "comments", "likes")}
    expected = []
    for d, export in enumerate(days):
        day = START + timedelta(days=d)
        tables = {n: spark.createDataFrame(r, SCHEMAS[n]) for n, r in export.items()}
        if d == 1:  # a first attempt with half the rows is replaced
            state.update(day, **tables | {"comments": tables["comments"].limit(5), "likes": tables["likes"].limit(0)})
        state.update(day, **tables)
        for n, r in export.items():
            arrived[n] += r
        full = full_run(spark, arrived)
        for n in full:
            assert rows(getattr(state, n)()) == full[n], (d, n)
        for n, old in before.items():
            now = set(full[n])
            expected.append((day, n, len(now - old), len(old - now), len(now)))
            before[n] = now
    assert rows(state.counts()) == sorted(expected, key=str)
    assert sum(e[3] for e in expected if e[1] == "comments") > 0
