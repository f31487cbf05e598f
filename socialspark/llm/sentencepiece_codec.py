"""SentencePiece encoding and decoding with batched Viterbi steps in numpy.

Words of equal length advance together, one character at a time.  At each
position every piece that ends there is looked up by the hash of its
characters.  A piece may follow another only where the model, which merges the
best-ranked neighbours first, would leave the border between them alone.  That
makes the path unique, and equal to the ids of the SentencePiece library.
"""

from __future__ import annotations

import functools
import itertools
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from socialspark.llm.common import mix, text_rows

SPACE_MARK = "▁"
CACHED_WORDS = 200_000
TEXTS_AT_ONCE = 2000  # words and ids take several times the room of their texts
SEGMENTED_CHARACTERS = 400_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_FIRST_BITS = 20
_WORD = re.compile(f"{SPACE_MARK}+[^{SPACE_MARK}]*|[^{SPACE_MARK}]+")
_WORD_IN_LINE = re.compile(f"\n|{SPACE_MARK}+[^{SPACE_MARK}\n]*|[^{SPACE_MARK}\n]+")
_NONE = np.int32(-1)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)


class Pieces:
    """A model's vocabulary, ready for batched encoding."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.text = [model.id_to_piece(i) for i in range(size)]
        self.bytes = np.full(256, model.unk_id(), np.int32)
        usual = []
        for i in range(size):
            if model.is_byte(i):
                self.bytes[int(self.text[i][3:5], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                usual.append(i)
        rank = {self.text[i]: r for r, i in enumerate(sorted(usual, key=lambda i: (-model.get_score(i), i)))}
        number = {self.text[i]: i for i in usual}

        self.made = np.full(size + 1, -1, np.int64)  # when merging makes a piece; -1: a single character
        self.left, self.right = np.zeros((2, size + 1), np.int32)
        self.length = np.ones(size + 1, np.int64)
        reached = []
        for i in usual:
            piece = self.text[i]
            halves = self._last_merge(piece, rank)
            if halves:
                self.made[i] = rank[piece]
                self.left[i], self.right[i] = (number.get(h, size) for h in halves)
            if halves or len(piece) == 1:
                reached.append(i)
            self.length[i] = len(piece)
        self.longest = int(self.length.max())
        self.power = np.cumprod(np.concatenate([[np.uint64(1)], np.full(self.longest, _BASE)]))
        self.hash = np.zeros(size + 1, np.uint64)
        for i in usual:
            h = np.uint64(0)
            for code in mix(_codes(self.text[i]).astype(np.uint64) + np.uint64(1)):
                h = np.multiply(h, _BASE) + code
            self.hash[i] = h
        order = np.array(sorted(reached, key=lambda i: int(self.hash[i])), np.int32)
        self.keys, self.ids = self.hash[order], order
        self.first = np.zeros(1 << _FIRST_BITS, bool)
        self.first[(self.keys >> np.uint64(64 - _FIRST_BITS)).astype(np.int64)] = True

    @staticmethod
    def _last_merge(piece: str, rank: dict[str, int]) -> tuple[str, str] | None:
        """The two parts that merging joins last to make a piece, if it gets there."""
        parts, last = list(piece), None
        while len(parts) > 1:
            found = min(((rank[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in rank),
                        default=None)
            if found is None:
                return None
            i = found[1]
            last = parts[i], parts[i + 1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return last

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Ids of the pieces with these hashes, or -1."""
        found = np.full(len(hashes), _NONE)
        likely = np.flatnonzero(self.first[(hashes >> np.uint64(64 - _FIRST_BITS)).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.keys, hashes[likely]), len(self.keys) - 1)
        hit = self.keys[at] == hashes[likely]
        found[likely[hit]] = self.ids[at[hit]]
        return found

    def may_follow(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Whether merging leaves the border between two pieces alone.

        Takes the pieces apart in reverse order of their making.  The border
        falls if the two symbols beside it could merge before either went
        into something larger.
        """
        ok = np.ones(len(before), bool)
        open_ = np.arange(len(before))
        r, l = before.copy(), after.copy()
        until = np.full(len(before), np.iinfo(np.int64).max)
        while len(open_):
            joined = self.find(self.hash[r] * self.power[np.minimum(self.length[l], self.longest)] + self.hash[l])
            falls = (joined >= 0) & (self.made[joined] < until)
            ok[open_[falls]] = False
            left_later = self.made[r] > self.made[l]
            at = np.maximum(self.made[r], self.made[l])
            go = ~falls & (at >= 0)
            # Of two equal merges the left one comes first.
            until = np.where(left_later, at, at + 1)[go]
            r, l = np.where(left_later, self.right[r], r)[go], np.where(left_later, l, self.left[l])[go]
            open_ = open_[go]
        return ok

    def segment(self, words: list[str]) -> list[bytes]:
        """Ids (4 bytes each) of words of one length; characters without a piece become bytes."""
        n, length, unknown = len(words), len(words[0]), len(self.text)
        codes = _codes("".join(words)).reshape(n, length)
        mixed = mix(codes.astype(np.uint64) + np.uint64(1))
        prefix = np.zeros((length + 1, n), np.uint64)
        last = np.full((length + 1, n), _NONE)
        back = np.zeros((length + 1, n), np.int32)
        for i in range(1, length + 1):
            prefix[i] = prefix[i - 1] * _BASE + mixed[:, i - 1]
            for size in range(1, min(i, self.longest) + 1):
                piece = self.find(prefix[i] - prefix[i - size] * self.power[size])
                if size == 1:
                    piece[piece < 0] = unknown
                rows = np.flatnonzero((piece >= 0) & ((last[i - size] >= 0) | (i == size)))
                if i > size:
                    known = (piece[rows] != unknown) & (last[i - size][rows] != unknown)
                    ok = np.ones(len(rows), bool)
                    ok[known] = self.may_follow(last[i - size][rows[known]], piece[rows[known]])
                    rows = rows[ok]
                back[i, rows] = np.maximum(back[i, rows], size)
                last[i, rows] = piece[rows]
        place, at, columns = np.full(n, length), [], np.arange(n)
        while (place > 0).any():
            at.append(np.where(place > 0, last[place, columns], _NONE))
            place = place - back[place, columns]
        ids = np.stack(at[::-1], 1)
        ends = 4 * np.cumsum((ids >= 0).sum(1))
        flat = ids[ids >= 0].astype(np.int32).tobytes()
        found = [flat[lo:hi] for lo, hi in zip([0, *ends.tolist()], ends.tolist())]
        for row in np.flatnonzero((ids == unknown).any(1)):
            own = np.frombuffer(found[row], np.int32)
            found[row] = b"".join(
                self.bytes[list(words[row][end - 1].encode("utf-8", "replace"))].tobytes()
                if i == unknown else i.tobytes() for i, end in zip(own, np.cumsum(self.length[own])))
        return found


class Codec:
    """Encodes texts word by word and remembers the words met most."""

    def __init__(self, model_file: str):
        self.pieces = Pieces(model_file)
        # A line break that no piece holds cannot merge, so words end there too.
        self.word = _WORD if any("\n" in p for p in self.pieces.text) else _WORD_IN_LINE
        self._remember([], pa.array([], pa.large_binary()), np.zeros(0, np.int64))

    def _remember(self, words: list[str], ids: pa.Array, uses: np.ndarray) -> None:
        self.number = defaultdict(None, zip(words, range(len(words))))
        self.number.default_factory = self.number.__len__  # a new word gets the next number
        self.ids, self.uses = ids, uses

    def _words(self, text: str) -> list[str]:
        return self.word.findall(SPACE_MARK + text.replace(" ", SPACE_MARK)) if text else []

    def _segment(self, words: list[str]) -> pa.Array:
        by_length: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            by_length.setdefault(len(word), []).append(i)
        found = [b""] * len(words)
        for length, places in by_length.items():
            step = max(1, SEGMENTED_CHARACTERS // length)
            for lo in range(0, len(places), step):
                part = places[lo:lo + step]
                for i, ids in zip(part, self.pieces.segment([words[i] for i in part])):
                    found[i] = ids
        return pa.array(found, pa.large_binary())

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        # As objects, words take many times the room of their text.  So they
        # become numbers, one text at a time.
        said = [np.fromiter(map(self.number.__getitem__, self._words(text)), np.int32) for text in texts]
        ends = np.cumsum([0, *map(len, said)])
        said = np.concatenate([np.zeros(0, np.int32), *said])
        new = list(itertools.islice(self.number, len(self.ids), None))
        self.ids = pa.concat_arrays([self.ids, self._segment(new)])
        self.uses = np.concatenate([self.uses, np.zeros(len(new), np.int64)]) + np.bincount(said, minlength=len(self.ids))
        found = self.ids.take(pa.array(said))
        ends = np.frombuffer(found.buffers()[1], np.int64)[ends] // 4
        ids = np.frombuffer(found.buffers()[2] or b"", np.int32)
        if len(self.ids) > CACHED_WORDS:
            kept = np.sort(np.argsort(-self.uses, kind="stable")[:CACHED_WORDS // 2])
            words = list(self.number)
            self.number.default_factory = None  # it refers to its table, which would stay in memory
            self._remember([words[i] for i in kept], self.ids.take(pa.array(kept)), self.uses[kept] // 2)
        return [ids[lo:hi] for lo, hi in zip(ends, ends[1:])]


@functools.cache
def codec(model_file: str) -> Codec:
    """One codec per worker process; its tasks share the remembered words."""
    return Codec(model_file)


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (b.slice(lo, TEXTS_AT_ONCE) for b in batches for lo in range(0, b.num_rows, TEXTS_AT_ONCE))


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``n_pieces`` and ``pieces`` (the ids) of every whole text.

    Null and empty texts have no pieces.  Repeated rows are each encoded;
    other columns are ignored.  ``model_file`` lies on every executor.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _portions(batches):
            found = codec(model_file).encode(b["text"].to_pylist())
            ids = pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)]).astype(np.int32),
                                           np.concatenate([np.zeros(0, np.int32), *found]))
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], pa.array(list(map(len, found)), pa.int64()), ids], ["doc_id", "n_pieces", "pieces"])

    return text_rows(docs).mapInArrow(run, "doc_id long, n_pieces long, pieces array<int>")


@functools.cache
def piece_bytes(model_file: str) -> pa.Array:
    """What every piece adds to a text; all that decoding needs of a model."""
    model = SentencePieceProcessor(model_file=model_file)
    return pa.array([b"" if model.is_control(i) else bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i)
                     else model.id_to_piece(i).encode() for i in range(model.get_piece_size())], pa.large_binary())


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``pieces`` and ``text`` of encoded documents; null ``pieces`` give an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _portions(batches):
            ends = np.cumsum(pc.fill_null(pc.list_value_length(b["pieces"]), 0).to_numpy(zero_copy_only=False))
            said = piece_bytes(model_file).take(b["pieces"].flatten())  # side by side, these are the texts
            at = np.frombuffer(said.buffers()[1], np.int64)[np.concatenate([[0], ends])].tolist()
            data = memoryview(said.buffers()[2] or b"")
            # Encoding puts a space in front of a text.
            texts = [str(data[start:end], "utf-8", "replace").replace(SPACE_MARK, " ").removeprefix(" ")
                     for start, end in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays([b["doc_id"], b["pieces"], pa.array(texts, pa.string())],
                                             ["doc_id", "pieces", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(run, "doc_id long, pieces array<int>, text string")
