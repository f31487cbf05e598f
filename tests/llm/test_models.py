"""Language identification, toxicity and language-model scores on small made-up texts."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from socialspark.llm import language_id, language_model, toxicity

WORDS = {"en": "the and that with from have this will your about".split(),
         "fr": "être dans pour avec cette mais nous elle très déjà".split()}


def sentences(lang, n, seed):
    pick = random.Random(seed)
    return [" ".join(pick.choices(WORDS[lang], k=pick.randint(3, 30))) for _ in range(n)]


def test_languages_of_unseen_texts(spark):
    learn = [(i, t, lang) for k, lang in enumerate(WORDS) for i, t in enumerate(sentences(lang, 60, k), 1000 * k)]
    learn += [(5000, None, "en"), (5001, "nobody said", None)]
    made = language_id.fit_dictionaries(spark.createDataFrame(learn, "doc_id long, text string, lang string"))
    assert set(made) == set(WORDS)
    ask = [(i, t, lang) for k, lang in enumerate(WORDS) for i, t in enumerate(sentences(lang, 40, 50 + k), 1000 * k)]
    odd = [(9000, None, "?"), (9001, "", "?"), (9002, "12 34 !?", "?")]
    docs = spark.createDataFrame(ask + odd, "doc_id long, text string, score string")
    found = {r.doc_id: r for r in language_id.identify_languages(docs, made).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang in ask) >= 79
    assert all((found[i].lang_pred, found[i].score, found[i].rejected) == ("und", 0.0, True) for i, _, _ in odd)
    assert {r.lang_pred for r in language_id.identify_languages(docs, {}).collect()} == {"und"}


def made_up_words(pick, n):
    return ["".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=pick.randint(3, 9))) for _ in range(n)]


@pytest.fixture(scope="module")
def two_vocabularies():
    pick = random.Random(5)
    words = {lang: made_up_words(pick, 3000) for lang in ("xa", "xb")}
    made = {lang: " ".join(pick.choices(own, k=9000)).encode()[:60_000] for lang, own in words.items()}
    return pick, words, language_id.Classifier(made)


def test_a_long_text_is_judged_by_all_of_it(two_vocabularies):
    pick, words, classifier = two_vocabularies
    text = " ".join(pick.choices(words["xa"], k=9_000) + pick.choices(words["xb"], k=280_000))
    assert classifier.classify(text)[0] == "xb"


def test_texts_in_no_known_language_are_rejected_and_short_clean_ones_stay(two_vocabularies):
    pick, words, classifier = two_vocabularies
    strange = [" ".join(made_up_words(pick, 1500)) for _ in range(20)]
    assert sum(classifier.classify(text)[2] for text in strange) >= 18
    for lang, own in words.items():
        found = [classifier.classify(" ".join(pick.choices(own, k=12))) for _ in range(20)]
        assert all((name, rejected) == (lang, False) for name, _, rejected in found)


@pytest.fixture(scope="module")
def toxic_model(spark):
    # Made-up texts: ordinary words, with insults added to the toxic ones.
    pick, rows = random.Random(3), []
    for i, text in enumerate(sentences("en", 400, 9)):
        toxic = i % 4 == 0
        rows.append((i, text + (" " + " ".join(pick.sample(["idiot", "moron", "stupid", "trash"], pick.randint(1, 2))) if toxic else ""),
                     int(toxic)))
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return toxicity.fit(data.drop("toxic"), data.drop("text"))


@pytest.mark.parametrize("text", ["this idiot", "1d10t and m0r0n", "s t u p i d", "stuuuupid idiiiiot", "$tup1d tr@sh!!!"])
def test_plain_and_disguised_insults_are_found(toxic_model, text):
    assert toxic_model.score(text) >= 0.7


def test_clean_and_odd_texts_stay_clean(spark, toxic_model):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "the and that 2024 a@b.example"), (3, "x" * 300)],
                                 "doc_id long, text string")
    assert all(r.score < 0.3 for r in toxicity.score_toxicity(docs, toxic_model).collect())


def test_toxicity_is_learned_from_every_labelled_text(spark):
    # Made-up texts: among 12,000 clean ones, a handful of toxic ones holds each of two insults.
    plain = "SELECT id AS doc_id, concat('the and that ', id % 97) AS text, 0 AS toxic FROM range(12000)"
    insults = "SELECT id + 20000, concat('the and ', if(id % 2 = 0, 'moron', 'idiot')), 1 FROM range(40)"
    data = spark.sql(f"{plain} UNION ALL {insults}")
    model = toxicity.fit(data.drop("toxic"), data.drop("text"))
    assert model.weights["moron$"] == pytest.approx(math.log((20.5 / 41) / (0.5 / 12001)))
    assert model.score("you moron") > 0.7 > 0.1 > model.score("the and that")


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "idiot")], "doc_id long, text string")
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert model.score("idiot") < 0.1


@pytest.mark.parametrize("part_bytes", [1 << 24, 40])
@pytest.mark.parametrize("choose", [lambda docs, chosen: docs.where(chosen), lambda docs, chosen: chosen])
def test_language_model_counts_exactly_and_prefers_seen_texts(spark, monkeypatch, part_bytes, choose):
    monkeypatch.setattr(language_model, "PART_BYTES", part_bytes)
    texts = [None, "", " The  the\tcat ", "é", *sentences("fr", 30, 1), *sentences("en", 30, 2)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(2, texts[2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = language_model.score_texts(docs, choose(docs, F.expr("doc_id % 3 <> 0"))).collect()
    tokens = {i: [*(t or "").lower().split(), None] for i, t in rows}
    counts = Counter(w for i, t in rows if i % 3 for w in tokens[i])
    total, scale = sum(counts.values()), sum(counts.values()) + len(counts) + 1
    assert len(found) == len(rows)
    for r in found:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / scale) for w in own))
        assert r.score <= 0
    known = [r.score - r.base_score for r in found if r.doc_id % 3]
    assert sum(known) / len(known) > 0


def test_filter_levels_read_back():
    for count in (1, 2, 3, 10, 1000, 10**6):
        level = language_model.levels(language_model.np.array([count]))[0]
        assert language_model.LEVEL_COUNT[level] == pytest.approx(count, rel=0.25)


@pytest.mark.parametrize("n", [1_000, 6_000_000])
def test_filter_answers_stay_right_however_many_pairs_it_holds(n):
    keys = language_model.mix(np.arange(1, 2 * n + 1, dtype=np.uint64))
    bits = language_model.make_filter(keys[:n], np.full(n, 2))
    level = language_model.read_levels(bits, keys)
    assert (level[:n] >= language_model.levels(np.array([2]))[0]).all()
    assert (level[n:] > 0).mean() < 0.03
