"""Exact and near duplicates against brute force, on small made-up texts."""

import hashlib
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from socialspark.llm import exact_dedup, jaccard_join, packing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, list string, sha string"
SPACE = " \t\n\x0b\x0c\r"


def rows(texts):
    return [(i, t, "en", None if i % 5 == 0 else f"s{i % 2}", None, "x", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(pick.choices(words, k=pick.choice([1, 3, 4, 5, 7, 12, 40, 300]))) for _ in range(60)]
    out = [None, "", "  \n", "one", "ONE", "a b c d", "a b\nc  d", "é ü", "x" * 5000]
    for text in base:
        out.append(text)
        for _ in range(pick.choice([0, 0, 1, 6])):
            copy = text.split(" ")
            for _ in range(pick.choice([0, 0, 1, 2, 5])):
                copy[pick.randrange(len(copy))] = pick.choice(words)
            out.append(pick.choice([" ", "  ", "\n"]).join(copy))
    shared = " ".join(f"line{i}" for i in range(20))
    return out + [f"{shared} tail{i} end" for i in range(30)] + [f"{shared} {i} {i} {i} {i} {i} {i} {i} {i}" for i in range(9)]


def test_shingles_take_no_more_memory_for_more_texts():
    texts = pa.array([" ".join(f"w{i * j}" for j in range(300)) for i in range(4000)])
    tracemalloc.start()
    shingles = sum(map(len, jaccard_join.shingle_sets(texts)))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert shingles == 296 * 3999 + 1
    assert most < 2 * texts.nbytes


def test_exact_copies_equal_grouping_by_content(spark, texts):
    found = {r.doc_id: r for r in exact_dedup.exact_copies(spark.createDataFrame(rows(texts), SCHEMA)).collect()}
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault("".join(c for c in text or "" if c not in SPACE), []).append(i)
    assert len(found) == len(texts)
    for content, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i] or ""), i))
        for i in ids:
            assert (found[i].keep_id, found[i].group_size, found[i].kept) == (keep, len(ids), i == keep)
            assert found[i].text_sha256 == hashlib.sha256(content.encode()).hexdigest()


@pytest.mark.parametrize("percent, block, star", [(75, 2048, 512), (75, 4, 2), (60, 4, 2), (50, 2048, 2)])
def test_near_duplicates_equal_all_pairs(spark, texts, monkeypatch, percent, block, star):
    monkeypatch.setattr(jaccard_join, "BLOCK_MEMBERS", block)
    monkeypatch.setattr(jaccard_join, "STAR_MEMBERS", star)
    texts = texts + ["a b c d e", "a b c d e f", "a b c d e f g", "a b c d e f g h"]  # one to four shingles
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    found = {r.doc_id: r for r in jaccard_join.near_duplicates(docs, percent).collect()}
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [found[i].component_id for i in range(len(texts))] == root


def test_lists_with_like_members_name_a_pair_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "DEALT_MEMBERS", 512)
    pick, docs = random.Random(3), []
    for group in range(30):
        words = [f"w{group}x{i}" for i in range(200)]
        for copy in range(8):  # too different to be linked, by a little
            changed = {at: f"c{copy}" for at in pick.sample(range(200), 3)}
            docs.append(" ".join(changed.get(i, w) for i, w in enumerate(words)))
    named, across = spark.sparkContext.accumulator(0), jaccard_join._across

    def counted(percent):
        run = across(percent)

        def count(rows):
            found = run(rows)
            named.add(len(found))
            return found
        return count

    monkeypatch.setattr(jaccard_join, "_across", counted)
    jaccard_join.near_duplicates(spark.createDataFrame(rows(docs), SCHEMA)).collect()
    assert 0 < named.value < 3 * 30 * 28  # 28 pairs in a group


def test_short_sets_share_no_less():
    pick = np.random.default_rng(4)
    for n in (1, 50, 5000):
        a, b = (np.unique(pick.integers(0, 1 << 63, n, dtype=np.uint64)) for _ in range(2))
        b[:n // 2] = a[:n // 2]
        sets = pa.RecordBatch.from_pydict({"a": [1, 1], "sig": [1, 2], "shingles": [jaccard_join._short(a), jaccard_join._short(b)]})
        assert len(sets["shingles"][0].as_py()) == 2 * len(a)
        links = list(jaccard_join._linked(100 * (n // 2) // (n + n - n // 2), np.uint16)([sets]))
        assert [b.num_rows for b in links] == [1]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.exact_copies(empty).count() == 0
    assert jaccard_join.near_duplicates(empty).count() == 0
    assert packing.pack_documents(empty).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 999])
def test_golomb_round_trip(n):
    values = np.unique(np.random.default_rng(n).integers(0, 1 << 56, n, dtype=np.uint64))
    assert (exact_dedup.golomb_decode(exact_dedup.golomb_encode(values)) == values).all()


def test_packing_keeps_every_token_and_every_rule(spark, texts):
    capacity, lanes = 50, 3
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    placed = packing.pack_documents(docs, capacity=capacity, lanes=lanes).collect()
    size, bins = {}, {}
    for r in placed:
        size[r.doc_id] = size.get(r.doc_id, 0) + r.n_tokens
        if r.sequence_id is not None:
            bins.setdefault(r.sequence_id, []).append(r)
    assert size == {i: len((t or "").split()) for i, t in enumerate(texts)}
    for held in bins.values():
        held.sort(key=lambda r: r.token_offset)
        ends = np.cumsum([r.n_tokens for r in held])
        assert [r.token_offset for r in held] == [0, *ends[:-1]] and ends[-1] <= capacity
        contents = [texts[r.doc_id] for r in held]
        assert len(set(contents)) == len(contents)
        sources = [None if r.doc_id % 5 == 0 else r.doc_id % 2 for r in held]
        assert max(map(sources.count, sources)) <= lanes


def test_best_fit_takes_the_tightest_bin_that_may_take_it():
    bins = packing.Bins(10)
    assert [bins.place(7, 1, 0), bins.place(6, 2, 0), bins.place(5, 4, 0)] == [(0, 0), (1, 0), (2, 0)]
    assert bins.place(3, 1, 0) == (1, 6)  # bin 0 is tighter but holds this source
    assert bins.place(3, 8, 0) == (0, 7)
