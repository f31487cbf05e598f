"""Spelling variants against comparing all pairs of words, on made-up words."""

import random
from collections import Counter

import pytest
from socialspark.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words, min_chars, min_count, ratio):
    count = {w: n for w, n in Counter(words).items() if w and len(w) >= min_chars and n >= min_count}
    near = {w: sorted((v for v in count if one_edit(w, v)), key=lambda v: (-count[v], v)) for w in count}
    form = {w: v[0] if v and count[v[0]] >= ratio * count[w] else None for w, v in near.items()}
    out = []
    for w in count:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, count[w], len(near[w]), count.get(form[w])))
    return sorted(out, key=str)


def test_equal_to_all_pairs(spark):
    pick = random.Random(4)
    words = [None, "", "a", "ab"] * 4 + ["aaaaa"] * 90 + ["aaaaaa"] * 40 + ["aaaaaaa"] * 9 + ["aaaa"] * 300 + ["日本語日本語"] * 9 + ["日本語日x語"] * 3
    for _ in range(80):
        word = "".join(pick.choices("abé𝒳", k=pick.randrange(3, 11)))
        for _ in range(12):
            at = pick.randrange(len(word))
            edited = pick.choice([word, word[:at] + word[at + 1:], word[:at] + "b" + word[at:], word[:at] + "a" + word[at + 1:]])
            words += [edited] * pick.choice([1, 2, 3, 8, 20])
    rows = spark.createDataFrame([(w, 1, "n") for w in words], "word string, n int, form string")
    for limits in ((5, 3, 2), (1, 1, 2), (2, 2, 5)):
        found = [tuple(r) for r in spelling.group_variants(rows, *limits).collect()]
        assert sorted(found, key=str) == expected(words, *limits)


def test_words_are_never_gathered_in_one_place(spark, tmp_path):
    spark.createDataFrame([("aaaaa", 9), ("aaaab", 3)], "word string, n long").write.parquet(f"{tmp_path}/words")
    near = spelling.near_words(spark.read.parquet(f"{tmp_path}/words"))
    assert near.count() == 2
    grouped = spelling.group_variants(spark.createDataFrame([("aaaaa",)] * 9 + [("aaaab",)] * 3, "word string"))
    for found in (near, grouped):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([(1, "Über-ÉTÉ x2Y\nIt's ﬁne", "s"), (2, None, None), (3, "", "")], "doc_id long, text string, word string")
    found = [tuple(r) for r in spelling.words_in(docs).collect()]
    assert sorted(found) == sorted((1, w) for w in ["Über", "ÉtÉ", "x", "y", "it", "s", "ne"])


def test_empty_table(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string")).count() == 0


def test_chains_must_end(spark):
    with pytest.raises(ValueError):
        spelling.group_variants(spark.createDataFrame([], "word string"), ratio=1)
