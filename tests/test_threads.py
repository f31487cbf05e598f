"""Reply-forest edge cases: deep chains, cycles, missing parents, absent
blacklisted ids and repeated rows, each checked against a plain Python walk."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from socialspark.operators import threads
from socialspark.plans import cleaning
from tests.fixtures import comments_frame, posts_frame, t, write_tables

DEEP = 200


def thread_rows():
    rows = [(1, 1, t("08:00:00"), 1000, None)]
    # A 200-deep chain under comment 1.
    for i in range(2, DEEP + 1):
        rows.append((i, i % 7, t("08:01:00"), None, i - 1))
    rows += [
        (300, 1, t("09:00:00"), None, 301),        # cycle 300 <-> 301
        (301, 2, t("09:00:00"), None, 300),
        (302, 3, t("09:00:00"), None, 300),        # leads into the cycle
        (400, 1, t("09:00:00"), None, 9999),       # parent never exported
        (401, 2, t("09:00:00"), None, 400),
        (500, 3, t("09:00:00"), None, None),       # no parent at all
        (600, 4, t("09:00:00"), None, 777),        # parent is blacklisted but absent
        (601, 5, t("09:00:00"), None, 600),
        (700, 1, t("09:00:00"), None, 701),        # blacklisted cycle
        (701, 2, t("09:00:00"), None, 700),
        (702, 3, t("09:00:00"), None, 701),
        (800, 6, t("09:00:00"), 1000, None),       # repeated row
        (800, 6, t("09:00:00"), 1000, None),
        (801, 6, t("09:00:00"), None, 800),
        (802, 6, t("09:00:00"), None, 801),
        (803, 6, t("09:00:00"), None, 801),
    ]
    return rows


def walk(rows, banned):
    """Follow parents one step at a time, as the definitions read."""
    parent = {cid: (post, par) for cid, _, _, post, par in rows}
    out = {}
    for cid in parent:
        seen, node, steps = [], cid, 0
        while True:
            if node in banned:
                out[cid] = ("purged", steps)
                break
            if node not in parent:
                out[cid] = ("missing_parent", None)
                break
            post, par = parent[node]
            if post is not None:
                out[cid] = ("root", steps)
                break
            if par is None:
                out[cid] = ("no_parent", None)
                break
            if node in seen:
                out[cid] = ("cycle", None)
                break
            seen.append(node)
            node, steps = par, steps + 1
    return out


@pytest.fixture(scope="module")
def forest(spark):
    rows = thread_rows()
    tables = {
        "posts": posts_frame([(1000, 1, t("07:00:00"))]),
        "comments": comments_frame(rows),
        "likes": pd.DataFrame(columns=["person_id", "post_id", "creation_date"]),
        "blacklist": pd.DataFrame({"comment_id": [777, 700, 700, 801]}),
    }
    return write_tables(spark, tables), rows


def test_every_comment_lands_in_exactly_one_outcome(spark, forest):
    root, rows = forest
    expected = walk(rows, {777, 700, 801})
    purged = {r.comment_id: r.depth for r in cleaning.purged_comment_ids(spark, root).collect()}
    clean = {r.comment_id for r in cleaning.clean_comments(spark, root).collect()}
    lost = {r.comment_id: r.reason for r in cleaning.unresolved_comments(spark, root).collect()}
    assert not (set(purged) & clean) and not (set(purged) & set(lost)) and not (clean & set(lost))
    assert set(purged) | clean | set(lost) == set(expected)
    for cid, (status, steps) in expected.items():
        if status == "purged":
            assert purged[cid] == steps
        elif status == "root":
            assert cid in clean
        else:
            assert lost[cid] == status


def test_deep_chain_depths(spark, forest):
    root, _ = forest
    depths = {r.comment_id: (r.depth, r.top_comment_id, r.post_id)
              for r in cleaning.reply_depths(spark, root).collect()}
    assert depths[DEEP] == (DEEP - 1, 1, 1000)
    assert depths[1] == (0, 1, 1000)


def test_subtree_sizes_match_brute_force(spark, forest):
    root, _ = forest
    clean = cleaning.clean_comments(spark, root).toPandas()
    parent = dict(zip(clean.comment_id, clean.parent_comment_id))
    expected = {cid: [0, 0, 0] for cid in parent}
    for cid in parent:
        node, dist = parent[cid], 1
        while node is not None and not pd.isna(node):
            node = int(node)
            expected[node][1] += 1
            expected[node][0] += 1 if dist == 1 else 0
            expected[node][2] = max(expected[node][2], dist)
            node, dist = parent[node], dist + 1
    got = {r.comment_id: [r.direct_replies, r.descendants, r.height]
           for r in cleaning.subtree_sizes(spark, root).collect()}
    assert got == expected


def test_reply_cycles(spark, forest):
    root, _ = forest
    got = {r.comment_id: (r.cycle_id, r.cycle_length) for r in cleaning.reply_cycles(spark, root).collect()}
    assert got == {300: (300, 2), 301: (300, 2), 700: (700, 2), 701: (700, 2)}


def test_blacklist_thread_sizes(spark, forest):
    root, _ = forest
    got = {r.comment_id: (r.present, r.removed, r.max_depth)
           for r in cleaning.blacklist_thread_sizes(spark, root).collect()}
    assert got == {777: (False, 2, 2), 700: (True, 3, 2), 801: (True, 3, 1)}


def test_one_long_chain_has_linear_totals(spark):
    length = 5000
    edges = spark.range(1, length + 1).selectExpr("id", "id - 1 AS parent")
    rows = threads.subtree_totals(edges).collect()
    assert {(r.id, r.below, r.height) for r in rows} == {(i, length - i, length - i) for i in range(length)}


def test_thread_totals_with_cycles_match_walks(spark):
    """Random parents make cycles of all lengths with trees hanging off them."""
    rnd = random.Random(5)
    parent = {i: rnd.randrange(70) for i in range(60)} | {100: 101, 101: 102, 102: 103, 103: 100, 104: 101}
    expected: dict[int, list[int]] = {}
    for start in parent:
        seen, node, steps = {start}, parent[start], 1
        while node is not None and node not in seen:
            seen.add(node)
            expected.setdefault(node, []).append(steps)
            node, steps = parent.get(node), steps + 1
    edges = spark.createDataFrame(list(parent.items()), "id long, parent long")
    got = {r.id: (r.below, r.height) for r in threads.thread_totals(edges).collect() if r.below}
    assert got == {node: (len(steps), max(steps)) for node, steps in expected.items()}


def test_totals_without_edges(spark):
    assert threads.thread_totals(spark.createDataFrame([], "id long, parent long")).isEmpty()


def test_changed_input_gives_the_new_answer(spark):
    tables = {"posts": posts_frame([(1, 1, t("07:00:00"))]), "comments": comments_frame([(5, 1, t("08:00:00"), 1, None)]),
              "likes": pd.DataFrame(columns=["person_id", "post_id", "creation_date"]),
              "blacklist": pd.DataFrame({"comment_id": [9]})}
    root = write_tables(spark, tables)
    assert cleaning.clean_posts(spark, root).count() == 1
    posts = f"{root}/posts.parquet"
    more = spark.read.parquet(posts).withColumn("post_id", F.lit(2).cast("long"))
    more.write.mode("append").parquet(posts)
    assert cleaning.clean_posts(spark, root).count() == 2


def test_comment_export_round_trip(spark, forest, tmp_path):
    root, _ = forest
    back = cleaning.write_comment_export(spark, root, str(tmp_path / "comments_export"))
    assert back.count() == cleaning.clean_comments(spark, root).count()
    text = "".join(p.read_text() for p in (tmp_path / "comments_export").glob("part-*"))
    assert text.splitlines()[0] == "comment_id|person_id|creation_date|post_id|reply_to_comment_id"
    assert "|-1" in text and ".0|" not in text


def test_raw_export_reader_binds_by_name_and_parses_ids(spark, tmp_path):
    from socialspark.sources import export_csv
    # A made-up raw comment export: header names, an id written "11.0", a
    # quoted pipe and a line break inside the content.
    text = ('id|personId|creationDate|locationIP|content|reply_to_postId|reply_to_commentId|placeId\n'
            '11|2|2012-02-02T08:05:00Z|1.2.3.4|"a | b\nc"|100||7\n'
            '12.0|3|2012-02-02T08:10:00.250Z|1.2.3.4|plain||11.0|\n')
    (tmp_path / "comments.csv").write_text(text)
    rows = {r.comment_id: r for r in
            export_csv.read_raw_export(spark, str(tmp_path / "comments.csv"), "comments").collect()}
    assert rows[11].content == "a | b\nc" and rows[11].reply_to_post_id == 100
    assert rows[12].reply_to_comment_id == 11 and rows[12].reply_to_post_id is None
    assert rows[12].creation_date.microsecond == 250000
