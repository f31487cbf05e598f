"""Two-step exact quantiles against sorting each group."""

import random

import pytest

from socialspark.operators.quantiles import exact_quantiles
from socialspark.plans import feed


def brute(values, q):
    ordered = sorted(values)
    return next(v for i, v in enumerate(ordered) if i + 1 >= q * len(ordered))


@pytest.mark.parametrize("width", [1, 3, 50, 1 << 20])
def test_quantiles_match_sorting(spark, width):
    rng = random.Random(width)
    rows = []
    for g in ("a", "b", "c"):
        # Negative values, heavy repeats and one group of a single row.
        size = 1 if g == "c" else rng.randint(50, 400)
        rows += [(g, rng.choice([rng.randint(-500, 500), 7, 7, 7])) for _ in range(size)]
    hist = spark.createDataFrame(rows, "g string, v long").groupBy("g", "v").count()
    fractions = {"p25": 0.25, "p50": 0.5, "p99": 0.99, "p100": 1.0}
    got = {r.g: r for r in exact_quantiles(hist, ["g"], "v", "count", fractions, width=width).collect()}
    for g in ("a", "b", "c"):
        values = [v for k, v in rows if k == g]
        for name, q in fractions.items():
            assert got[g][name] == brute(values, q), (g, name)


def test_arrival_lag_does_not_depend_on_bucket_width(spark, sf001):
    wide = {r.topic: r.asDict() for r in feed.feed_arrival_lag(spark, sf001).collect()}
    narrow = {r.topic: r.asDict() for r in feed.feed_arrival_lag(spark, sf001, bucket_ms=997).collect()}
    assert wide == narrow
