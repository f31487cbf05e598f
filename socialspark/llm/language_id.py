"""Language identification by compression.

A text is compressed once for each language, each time with a dictionary made
of that language's texts.  A long text is compressed in pieces, so that the
dictionary counts to its end.  The dictionary that leaves the fewest bytes names
the language; when the runner-up is about as good, the text is rejected.
"""

from __future__ import annotations

import functools

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialspark.llm.common import add_columns, sample_rows, text_rows

SAMPLE_TEXTS = 400
DICTIONARY_BYTES = 60_000
PIECE_BYTES = 32 << 10  # a compressor forgets its dictionary further into a text
LEVEL = 6
UNDETERMINED = "und"
MIN_MARGIN = 0.005

_NOT_LETTERS = bytes(c for c in range(33, 128) if not chr(c).isalpha())
# Zero bytes compress to nothing but make even a two-letter text worth compressing.
_PADDING = bytes(256)


def letters_only(text: str) -> bytes:
    """Lower-case text without ASCII digits and punctuation."""
    return text.lower().encode("utf-8", "replace").translate(None, _NOT_LETTERS)


def fit_dictionaries(labelled: DataFrame, texts: int = SAMPLE_TEXTS,
                     size: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """One dictionary per ``lang`` from ``doc_id``, ``text``, ``lang``.

    Reads at most ``texts`` whole texts per language, the ones whose ids hash
    lowest, and keeps at most ``size`` bytes of them.  That is all a compressor
    can use, whatever the corpus holds.  Rows without language or text are
    left out; without any labelled row there is no dictionary.
    """
    labelled = text_rows(labelled.where("lang IS NOT NULL AND text IS NOT NULL"), "lang")
    chosen = sample_rows(labelled.select("doc_id", "lang"), "lang", texts).select("doc_id", "place")
    rows = labelled.join(F.broadcast(chosen), "doc_id").select("lang", "place", "text")
    # A language's texts share its bytes evenly, so one long text cannot fill the dictionary.
    share = F.expr(f"substring(text, 1, {size})")
    held: dict[str, list[tuple[int, bytes]]] = {}
    for row in rows.select("lang", "place", share.alias("text")).toLocalIterator():
        held.setdefault(row.lang, []).append((row.place, letters_only(row.text)))
    made = {}
    for lang, found in held.items():
        each = max(size // len(found), size // 20)
        content = b"\n".join(text[:each] for _, text in sorted(found))[:size]
        if content.strip():
            made[lang] = content
    return made


class Classifier:
    """One compressor per language, built where the classifier is first used."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.dictionaries = dictionaries

    @functools.cached_property
    def compressors(self) -> list[tuple[str, zstandard.ZstdCompressor]]:
        made = []
        for lang, content in sorted(self.dictionaries.items()):
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            settings = zstandard.ZstdCompressionParameters.from_level(
                LEVEL, dict_size=len(content), write_content_size=False,
                write_checksum=False, write_dict_id=False)
            dictionary.precompute_compress(compression_params=settings)
            made.append((lang, zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)))
        return made

    def classify(self, text: str, min_margin: float = MIN_MARGIN) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether the margin was too narrow."""
        if not self.compressors or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        content = letters_only(text)
        pieces = [content[i:i + PIECE_BYTES] + _PADDING for i in range(0, len(content), PIECE_BYTES)]
        sizes = sorted((sum(len(c.compress(piece)) for piece in pieces), lang) for lang, c in self.compressors)
        best = sizes[0][0]
        score = 1 / sum(2.0 ** max(-60, best - size) for size, _ in sizes)
        narrow = len(sizes) > 1 and sizes[1][0] - best < max(1, min_margin * best)
        return sizes[0][1], score, narrow


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN,
                       keep: list[str] | None = None) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``rejected`` for every row of ``docs``.

    The whole text counts.  A text that is null or has no letter is ``und``
    with score 0.  Rejected are these, and texts for which the two best
    dictionaries tie (``lang_pred`` is then the first of the tied names) or
    differ by less than ``min_margin`` of the compressed size.  Texts in none of
    the languages do so, the more surely the longer they are.  Repeated rows are
    each classified.  ``keep`` names columns to return in place of ``doc_id``.
    """
    classifier = Classifier(dictionaries)

    def compute(texts: list[str]) -> dict[str, list]:
        found = [classifier.classify(t, min_margin) for t in texts]
        return {name: [f[i] for f in found] for i, name in enumerate(("lang_pred", "score", "rejected"))}

    return add_columns(docs, keep, compute, "lang_pred string, score double, rejected boolean")
