"""Language-model scores from a log-frequency Bloom filter.

The filter holds the counts of words and word pairs on a logarithmic scale: an
n-gram of level ``q`` is entered with every level from 1 to ``q``, and a count
is read by probing level after level until one is missing.

The filter grows with the corpus, so that a false answer stays as rare as in a
small one.  It is cut by hash range, and no task holds more than one range:
texts are scored in blocks, each block asks every range for the counts of its
words and pairs, and its tokens are scored once all answers are there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialspark.llm.common import mix, text_rows, word_hashes

PART_BYTES = 16 << 20  # of text in a block, and behind a hash range
PAIR_WEIGHT = 0.1

BASE = 1.5
_BITS_PER_ENTRY = 12
_PROBES = 5
_LEAST_BITS = 6  # at least 64 blocks and ranges, to keep a cluster busy
END = np.uint64(0x5851F42D4C957F2D)  # the hash that stands for the end of a text, and its start as context
_PAIR = np.uint64(0xD6E8FEB86659FD93)
_LEVEL = np.uint64(0xA0761D6478BD642F)

_ASKED = pa.schema([("block", pa.int64()), ("range", pa.int64()), ("words", pa.binary()), ("word_counts", pa.binary()),
                    ("pairs", pa.binary()), ("pair_counts", pa.binary())])
_ANSWERS = pa.schema([("block", pa.int64()), ("range", pa.int64()), ("total", pa.int64()), ("distinct", pa.int64()),
                      ("exact", pa.binary()), ("words", pa.binary()), ("pairs", pa.binary())])
_SCORES = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                     ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])


def levels(counts: np.ndarray) -> np.ndarray:
    """1 for a count of 1, then one more for each factor of 1.5."""
    return (np.log(counts) / np.log(BASE) + 1e-9).astype(np.int64) + 1


# What a level stands for: the middle of the counts that have it.
_EDGES = np.ceil(BASE ** np.arange(0, 110) - 1e-9)
LEVEL_COUNT = np.concatenate([[0.0], (_EDGES[:-1] + np.maximum(_EDGES[:-1], _EDGES[1:] - 1)) / 2])


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and its end, and offsets."""
    words, offsets = word_hashes(texts)
    return np.insert(words, offsets[1:], END), offsets + np.arange(len(offsets))


def pair_keys(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The key of each token together with the one before it."""
    before = np.empty_like(hashes)
    before[1:] = hashes[:-1]
    before[offsets[:-1]] = END
    return mix(before * _PAIR + hashes)


def _slots(keys: np.ndarray, level: int, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit word and the bits in it that an entry sets in a filter of so many words."""
    h = mix(keys + np.array([level], np.uint64) * _LEVEL)
    mask = np.zeros(len(h), np.uint64)
    for i in range(_PROBES):
        mask |= np.uint64(1) << (h >> np.uint64(6 * i) & np.uint64(63))
    return ((h >> np.uint64(32)) * np.uint64(words) >> np.uint64(32)).astype(np.int64), mask


def make_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The filter of some distinct keys, with as many bits as they need."""
    level = levels(counts)
    bits = np.zeros(-(-int(level.sum()) * _BITS_PER_ENTRY // 64), np.uint64)
    for q in range(1, int(level.max(initial=0)) + 1):
        slot, mask = _slots(keys[level >= q], q, len(bits))
        np.bitwise_or.at(bits, slot, mask)
    return bits


def read_levels(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The level each key seems to have: probe levels until one is missing."""
    level = np.zeros(len(keys), np.uint8)
    left = np.arange(len(keys) if len(bits) else 0)
    for q in range(1, len(LEVEL_COUNT)):
        slot, mask = _slots(keys[left], q, len(bits))
        left = left[bits[slot] & mask == mask]
        if not len(left):
            break
        level[left] = q
    return level


def _ask(bits: int):
    """For a block of texts: its distinct words and pairs, and how often its learned texts have them, by hash range."""
    edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)

    def run(rows: pa.Table) -> pa.Table:
        hashes, offsets = tokens(rows["text"])
        learned = np.repeat(rows["learned"].to_numpy(), np.diff(offsets))
        columns = []
        for keys in (hashes, pair_keys(hashes, offsets)):
            unique, place = np.unique(keys, return_inverse=True)
            counts = np.bincount(place[learned], minlength=len(unique)).astype(np.uint32)
            cuts = np.searchsorted(unique, edges)
            columns += [[part.tobytes() for part in np.split(x, cuts)] for x in (unique, counts)]
        return pa.table([[rows["block"][0].as_py()] * (1 << bits), range(1 << bits), *columns], schema=_ASKED)
    return run


def _answer(rows: pa.Table) -> pa.Table:
    """For a hash range: add up the counts of all blocks, fill its filter and answer each block from it."""
    answers = []
    for kind in ("word", "pair"):
        held = [np.frombuffer(k, np.uint64) for k in rows[f"{kind}s"].to_pylist()]
        counts = np.concatenate([np.frombuffer(c, np.uint32) for c in rows[f"{kind}_counts"].to_pylist()])
        keys, place = np.unique(np.concatenate(held), return_inverse=True)
        exact = np.bincount(place, counts, len(keys)).astype(np.int64)
        seen = exact > 0
        level = read_levels(make_filter(keys[seen], exact[seen]), keys)
        cuts = np.cumsum([len(k) for k in held])[:-1]
        if kind == "word":
            total, distinct = int(exact.sum()), int(seen.sum())
            answers.append([part.tobytes() for part in np.split(exact[place], cuts)])
        answers.append([part.tobytes() for part in np.split(level[place], cuts)])
    n = len(rows)
    return pa.table([rows["block"], rows["range"], [total] * n, [distinct] * n, *answers], schema=_ANSWERS)


def _score(rows: pa.Table, answers: pa.Table) -> pa.Table:
    """The scores of a block of texts, given the answers of all hash ranges."""
    answers = answers.sort_by("range")  # now in the order of the block's sorted keys
    exact, words, pairs = (np.frombuffer(b"".join(answers[c].to_pylist()), kind)
                           for c, kind in (("exact", np.int64), ("words", np.uint8), ("pairs", np.uint8)))
    total = sum(answers["total"].to_pylist())
    scale = total + sum(answers["distinct"].to_pylist()) + 1
    hashes, offsets = tokens(rows["text"])
    place = np.unique(hashes, return_inverse=True)[1]
    together = LEVEL_COUNT[pairs][np.unique(pair_keys(hashes, offsets), return_inverse=True)[1]]
    seen = LEVEL_COUNT[words][place]
    before = np.empty(len(hashes))
    before[1:] = seen[:-1]
    before[offsets[:-1]] = seen[offsets[1] - 1]  # a text starts after an end
    follows = np.minimum(1, together / np.maximum(before, 1))
    score = np.log10((1 - PAIR_WEIGHT) * (seen + 1) / scale + PAIR_WEIGHT * follows)
    sums = (np.add.reduceat(x, offsets[:-1])
            for x in ((exact > 0).astype(np.int64)[place], np.log10((exact + 1) / scale)[place], score))
    known, base, score = sums
    found = pa.table([rows["doc_id"], np.diff(offsets), known, np.full(len(rows), total), base, score], schema=_SCORES)
    return found.filter(rows["scored"])


def score_texts(docs: DataFrame, training: DataFrame | Column) -> DataFrame:
    """Log10 probabilities of the texts of ``docs`` under a model of the texts of ``training``.

    ``training`` is a table or, to read the texts only once, a condition that
    chooses rows of ``docs``.

    Tokens are words (A-Z taken as a-z, split at ASCII white space) and one
    end.  Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (independent words, exact
    counts, one added to each) and ``score``: each word's probability is nine
    tenths its own and one tenth its share of what followed the word before
    it, both with counts read from the filter.

    Null and empty texts consist of their end.  With nothing to learn from,
    every token has probability 1.  A repeated row is scored each time.
    """
    if isinstance(training, Column):
        rows = text_rows(docs.withColumn("learned", F.coalesce(training, F.lit(False))), "learned")
        rows = rows.withColumn("scored", F.lit(True))
    else:
        rows = (text_rows(docs).select("*", F.lit(False).alias("learned"), F.lit(True).alias("scored"))
                .unionAll(text_rows(training).select("*", F.lit(True).alias("learned"), F.lit(False).alias("scored"))))
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    bits = max(_LEAST_BITS, (size // PART_BYTES).bit_length())
    # The block follows from the row alone, so a row that is read again comes to the same block.
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << bits)))
    asked = rows.groupBy("block").applyInArrow(
        _ask(bits), "block long, range long, words binary, word_counts binary, pairs binary, pair_counts binary")
    answers = asked.groupBy("range").applyInArrow(
        _answer, "block long, range long, total long, distinct long, exact binary, words binary, pairs binary")
    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
