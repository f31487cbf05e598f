"""Ranked word search against scoring every document, on small made-up texts."""

import math
import random
import re
from collections import Counter

import pytest
from socialspark.llm import text_search

SCHEMA = "doc_id long, text string, n long, length string, words int"
TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def expected(docs, items, k):
    held = [(i, Counter(terms(t))) for i, t in docs]
    held = [(i, c, sum(c.values())) for i, c in held if c]
    total, n_words = len(held), sum(n for _, _, n in held)
    df = Counter(t for _, c, _ in held for t in c)
    out = []
    for item, text in items:
        scored = []
        for doc, c, n in held:
            m = 25 + 75 * n * total // n_words
            score = sum(times * math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, times in Counter(terms(text)).items() if t in c)
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        out += [(item, r, doc, -s) for r, (s, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(8)
    vocabulary = [f"w{i}" for i in range(300)] + ["über", "Ça", "日本", "THE", "a\x00b"]
    chances = [1 / (i + 1) for i in range(len(vocabulary))]
    docs = [(i, " ".join(pick.choices(vocabulary, chances, k=pick.choice([1, 5, 30, 200])))) for i in range(400)]
    docs += [(i, docs[3][1]) for i in range(1000, 1040)]
    docs += [(2000, None), (2001, ""), (2002, "?!"), (None, "w5 w6"), (2003, "w7," * 5000)]
    items = [(i, " ".join(pick.choices(vocabulary, k=pick.choice([1, 8, 40])))) for i in range(25)]
    return docs, items + [(100, docs[3][1]), (101, ""), (102, "unheard"), (103, "w1 w1 w1 über")]


@pytest.mark.parametrize("bucket_rows, block_bytes, piece_bytes", [(4096, 2 << 20, 1 << 20), (16, 2000, 7)])
def test_equal_to_scoring_every_document(spark, texts, monkeypatch, bucket_rows, block_bytes, piece_bytes):
    monkeypatch.setattr(text_search, "BUCKET_ROWS", bucket_rows)
    monkeypatch.setattr(text_search, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(text_search, "PIECE_BYTES", piece_bytes)
    docs, items = texts
    frame = spark.createDataFrame([(i, t, 0, "x", 1) for i, t in docs], SCHEMA)
    asked = spark.createDataFrame([*items, items[0], (104, None)], "item_id long, text string")
    found = text_search.rank_documents(frame, asked, k=7)
    assert sorted(map(tuple, found.collect())) == expected(docs, items, 7)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "item_id string, text string")
    assert text_search.rank_documents(docs, items).count() == 0
    assert text_search.rank_documents(docs, spark.createDataFrame([("a", "b")], items.schema)).count() == 0
    assert text_search.rank_documents(spark.createDataFrame([(1, "b", 0, "", 0)], SCHEMA), items).count() == 0
