"""Toxicity scores of texts whose words may be disguised.

Words written in leetspeak, with stretched letters or with gaps are read as
the output of a noisy channel.  A Viterbi search over the letters that each
character may stand for finds the likeliest word under a character model of
the corpus, and the restored word is scored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import nlargest

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialspark.llm.common import add_columns, batch, filter_slots, in_filter, key_filter, text_rows
from socialspark.session import cut_lineage

CACHED_WORDS = 500_000
MOST_TRIGRAMS = 1_000_000  # a trigram that is rarer than one in so many tells nothing

# Letters that a character is used for.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l", "¡": "i"}
_EDGE = ".,;:!?#*%$&'\"()[]{}<>«»¿¡-_~=+/|"
_SPACED = re.compile(r"(?<!\S)(?:[^\W_][ .\-_*]){3,}[^\W_](?![^\W_])")
_STRETCHED = re.compile(r"(.)\1\1")
_LETTERS = re.compile(r"[^\W\d_]+")
_COUNTS = pa.schema([("letters", pa.bool_()), ("key", pa.string()), ("n", pa.int64())])
_SWAP, _DROP, _GAP = -1.5, -0.5, "^"


def features(word: str) -> Iterator[str]:
    """The word and its beginnings, by which inflected and compound forms are known."""
    yield word + "$"
    for n in range(4, min(7, len(word)) + 1):
        yield word[:n]


@dataclass
class Model:
    """What was learned: weights of features, letter trigrams, and the curve from weight to score."""

    weights: dict[str, float] = field(default_factory=dict)
    trigrams: dict[str, float] = field(default_factory=dict)
    slope: float = 0.0
    offset: float = -5.0
    seen: set[str] = field(default_factory=set)
    toxic: dict[str, float] = field(default_factory=dict)

    def __post_init__(self):
        self.starts = {f[:4] for f in self.weights}

    def decode(self, seen: str) -> str:
        """The likeliest words behind a disguised string."""
        rare = min(self.trigrams.values(), default=0.0) - 2
        paths = {_GAP + _GAP: (0.0, "")}
        for at, char in enumerate(seen):
            steps: dict[str, tuple[float, str]] = {}
            letters = [(char, 0.0)] if char.isalpha() else [(c, _SWAP) for c in STANDS_FOR.get(char, "")]
            if not char.isalnum():
                letters += [("", _DROP), (_GAP, _DROP)]
            elif not letters:
                letters = [("", 4 * _DROP)]
            for state, (score, text) in paths.items():
                again = [("", _DROP)] if at and char == seen[at - 1] and char.isalnum() else []
                for letter, cost in letters + again:
                    if letter == _GAP and state[1] == _GAP:
                        letter = ""
                    total = score + cost + (self.trigrams.get(state + letter, rare) if letter else 0.0)
                    after = (state + letter)[-2:]
                    if after not in steps or total > steps[after][0]:
                        steps[after] = total, text + letter
            paths = steps
        ends = ((s + self.trigrams.get(state + _GAP, rare), text) for state, (s, text) in paths.items())
        return max(ends)[1].replace(_GAP, " ").strip()

    def _weigh(self, words: list[str]) -> float:
        return max((self.weights.get(f, 0.0) for w in words if (w + "$")[:4] in self.starts for f in features(w)),
                   default=0.0)

    def word_weight(self, token: str) -> float:
        """The strongest evidence in a token, as written and as restored."""
        word = token.strip(_EDGE)
        if word.isalpha():
            words = [word] if not _STRETCHED.search(word) else [word, *self.decode(word).split()]
            return self._weigh(words)
        words = _LETTERS.findall(token)
        if words:
            words += self.decode(token.rstrip(_EDGE)).split()
        return self._weigh(words)

    def evidence(self, text: str) -> float:
        """The sum of the three strongest distinct words of a text."""
        text = text.lower()
        tokens = set(text.split())
        if len(self.seen) > CACHED_WORDS:
            self.seen.clear()
        for token in tokens - self.seen:
            if weight := self.word_weight(token):
                self.toxic[token] = weight
        self.seen |= tokens
        found = {t: self.toxic[t] for t in tokens & self.toxic.keys()}
        for span in set(_SPACED.findall(text)):
            for word in self.decode(span).split():
                if weight := self.word_weight(word):
                    found[word] = weight
        return sum(nlargest(3, found.values()))

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.evidence(text) + self.offset, -50, 50))))


def _count(wanted: Broadcast | None):
    """In how many texts each feature occurs, only the ``wanted`` ones if given, and letter trigrams."""

    def counts(held: Counter, seen: Counter) -> Iterator[pa.RecordBatch]:
        letters: Counter = Counter()
        for word, n in seen.items():
            word = _GAP * 2 + word + _GAP
            for i in range(len(word) - 2):
                letters[word[i:i + 3]] += n
        for is_letters, found in ((False, held), (True, letters)):
            if found:
                yield batch(_COUNTS, [is_letters] * len(found), list(found), list(found.values()))
            found.clear()
        seen.clear()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, seen = Counter(), Counter()
        known: dict[str, list[str]] = {}  # the features of each word in ``seen``
        for b in batches:
            for text in b["text"].to_pylist():
                words = set(_LETTERS.findall(text.lower()))
                for word in words:
                    if word not in known:
                        known[word] = [f for f in features(word) if wanted is None or f in wanted.value]
                seen.update(words)
                held.update(set().union(*map(known.__getitem__, words)))
                if len(seen) > CACHED_WORDS:
                    yield from counts(held, seen)
                    known.clear()
        yield from counts(held, seen)

    return run


def _rows_with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts whose ``doc_id`` is in ``ids``, and a few others that the join with ``ids`` sorts out.

    So texts without a label are never shuffled.
    """
    key = F.xxhash64("doc_id").alias("key")
    wanted = key_filter(ids.select(key).mapInPandas(
        lambda frames: (pd.DataFrame({"slot": filter_slots(f["key"].to_numpy())}) for f in frames), "slot long"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.filter(pa.array(in_filter(wanted.value, b["key"].to_numpy()))).select(names)

    rows = text_rows(docs)
    names = rows.columns
    return rows.select("*", key).mapInArrow(run, rows.schema)


def _fit_curve(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one variable by Newton steps, with a weak pull to zero.

    ``n`` says how many texts have the values ``x`` and ``y``.
    """
    rows, beta = np.stack([x, np.ones(len(x))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        curvature = rows.T @ (rows * (n * p * (1 - p))[:, None]) + np.diag([0.1, 0.01])
        beta += np.linalg.solve(curvature, rows.T @ (n * (y - p)) - np.array([0.1, 0.01]) * beta)
    return float(beta[0]), float(beta[1])


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Every labelled text counts.  The model holds features that one in 500 toxic
    texts has, so its size does not grow with the texts.  Without texts of both
    labels the model scores everything near 0.
    """
    ids = [cut_lineage(labels.where(F.col("toxic") == toxic).select("doc_id")) for toxic in (0, 1)]
    clean, toxic = (docs.select("doc_id").join(i, "doc_id").count() for i in ids)
    if not clean or not toxic:
        return Model()
    texts = [_rows_with_ids(docs, i) for i in ids]

    def count(label: int, wanted: Broadcast | None = None) -> DataFrame:
        found = texts[label].join(ids[label], "doc_id").select("text").mapInArrow(_count(wanted), "letters boolean, key string, n long")
        return cut_lineage(found.groupBy("letters", "key").agg(F.sum("n").alias("n")))

    in_toxic = count(1)
    frequent = in_toxic.where(~F.col("letters") & (F.col("n") >= max(4, toxic // 500))).select("key", F.col("n").alias("toxic"))
    in_clean = count(0, docs.sparkSession.sparkContext.broadcast({r.key for r in frequent.collect()}))
    ratio = ((F.col("toxic") + 0.5) / (toxic + 1)) / ((F.coalesce("n", F.lit(0)) + 0.5) / (clean + 1))
    weights = (frequent.join(in_clean.where(~F.col("letters")), "key", "left").select("key", F.log(ratio).alias("w"))
               .where("w > 4").collect())
    trigrams = in_toxic.unionByName(in_clean).where("letters").groupBy("key").agg(F.sum("n").alias("n"))
    total = trigrams.agg(F.sum("n")).first()[0] or 0
    letters = {r.key: r.n for r in trigrams.where(F.col("n") >= max(2, total // MOST_TRIGRAMS)).collect()}
    before: Counter = Counter()
    for key, n in letters.items():
        before[key[:2]] += n
    model = Model({r.key: r.w for r in weights}, {k: float(np.log(n / before[k[:2]])) for k, n in letters.items()})

    shared = docs.sparkSession.sparkContext.broadcast(model)
    # Rounded, the evidence takes a bounded number of values, however many texts there are.
    points = [add_columns(texts[y], None, lambda found: {"x": [float(round(shared.value.evidence(t), 4)) for t in found]}, "x double")
              .join(ids[y], "doc_id").groupBy("x").count().withColumn("y", F.lit(float(y))) for y in (0, 1)]
    curve = points[0].unionByName(points[1]).toPandas()
    model.slope, model.offset = _fit_curve(*(curve[c].to_numpy(float) for c in ("x", "y", "count")))
    return model


def score_toxicity(docs: DataFrame, model: Model, keep: list[str] | None = None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely toxic) of every whole text.

    Null and empty texts get the score of a text without evidence.  Repeated
    rows are each scored.  ``keep`` names columns to return in place of ``doc_id``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_columns(docs, keep, lambda texts: {"score": [shared.value.score(t) for t in texts]}, "score double")
