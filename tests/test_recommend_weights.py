"""Pruned recommendations equal scoring every candidate, for several weights."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from socialspark.operators import interactions as ia
from socialspark.operators import recommend as rc

START = datetime(2025, 3, 3, 10, tzinfo=timezone.utc)


@pytest.mark.parametrize("weights", [
    rc.Weights(), rc.Weights(online=0), rc.Weights(location=-50), rc.Weights(online=0, interaction=0, tag=0),
], ids=["default", "online_0", "location_negative", "static_only"])
def test_equals_full_product(spark, weights):
    pick = random.Random(4)
    people = range(1, 31)
    targets = [7, 20]
    places = [(p, p % 4) for p in people if p % 3]
    tags = [(p, pick.randrange(5)) for p in people if p > 12]
    friends = [(7, f) for f in (1, 2, 3, 15)] + [(20, 1)]
    events = [(pick.choice(people), pick.choice(range(15, 31)), START + timedelta(minutes=pick.randrange(400)), "like")
              for _ in range(12)]

    def frame(rows, names):
        return spark.createDataFrame(rows, ", ".join(f"{n} long" for n in names.split()))

    persons, tgts = frame([(p,) for p in people], "person_id"), frame([(t,) for t in targets], "person_id")
    cand = rc.candidate_pool(persons, tgts)
    sparse = rc.sparse_static_features(
        tgts, cand, frame(places, "person_id place_id"), frame([], "person_id org_id"),
        frame(tags, "person_id tag_id"), frame(friends, "person_id friend_id"), weights)
    edges = spark.createDataFrame(events, "owner_id long, actor_id long, ts timestamp, kind string")
    pairs, online = ia.pair_counts(edges), ia.online_persons(edges)
    found = rc.whom_to_follow(edges, tgts, cand, sparse, pairs, online, w=weights).collect()

    static = {(r.person_id, r.candidate_id): r.static_score for r in sparse.collect()}
    count = {(r.window_end, r.person_id, r.other_id): r.n for r in pairs.collect()}
    present = {(r.window_end, r.person_id) for r in online.collect()}
    ends = {r.window_end for r in found}
    assert ends
    for end in ends:
        for target in targets:
            scores = {c: static.get((target, c), 0) + weights.online * ((end, c) in present)
                      + weights.interaction * count.get((end, target, c), 0) for c in people if c not in targets}
            best = sorted(scores, key=lambda c: (-scores[c], c))[:5]
            block = sorted((r for r in found if (r.window_end, r.person_id) == (end, target)), key=lambda r: r.rank)
            assert [(r.candidate_id, r.score) for r in block] == [(c, scores[c]) for c in best]
