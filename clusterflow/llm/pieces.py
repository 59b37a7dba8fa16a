"""Encoding texts into the pieces of a SentencePiece vocabulary, and back.

One Aho-Corasick automaton holds all pieces. A single pass over a text reports, at each
position, every piece that ends there (by following output links), and relaxes the best
score of a segmentation up to that position. Characters that no piece covers become byte
pieces, so decoding gives back exactly the text that was encoded.

The result is the segmentation with the highest total score. For a vocabulary whose scores
rank merges, that isn't always the one that merging finds; it decodes to the same text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame

from clusterflow.llm.words import map_rows

# A segmentation never crosses the place before a space, so it is made unit by unit.
UNIT = re.compile(r" +[^ ]*|[^ ]+")
CACHED_UNITS = 300_000
CACHED_LENGTH = 40


@dataclass
class PieceVocabulary:
    """Pieces with a space for the marker that SentencePiece writes, their scores and ids."""

    pieces: list[tuple[str, float, int]]
    byte_ids: dict[int, int]

    @classmethod
    def load(cls, model_file: str) -> PieceVocabulary:
        """Read a ``.model`` file; control, unused and unknown pieces are left out."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces, byte_ids = [], {}
        for i in range(len(model)):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(piece[1:-1], 16)] = i
            elif not (model.is_control(i) or model.is_unused(i) or model.is_unknown(i)):
                pieces.append((piece.replace("▁", " "), model.get_score(i), i))
        if len(byte_ids) != 256:
            raise ValueError("the vocabulary needs a piece for every byte")
        if crossing := [p for p, _, _ in pieces if " " in p.lstrip(" ")]:
            raise ValueError(f"pieces with a space after another character: {crossing[:3]}")
        return cls(pieces, byte_ids)

    def __getstate__(self) -> dict:
        return {"pieces": self.pieces, "byte_ids": self.byte_ids}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        made = ahocorasick.Automaton()
        for piece, score, i in self.pieces:
            made.add_word(piece, (len(piece), score, i))
        made.make_automaton()
        return made

    @cached_property
    def single(self) -> frozenset[str]:
        return frozenset(piece for piece, _, _ in self.pieces if len(piece) == 1)

    @cached_property
    def unknown_score(self) -> float:
        return min(score for _, score, _ in self.pieces) - 10

    @cached_property
    def as_bytes(self) -> dict[int, bytes]:
        return {i: piece.encode() for piece, _, i in self.pieces} | {i: bytes([b]) for b, i in self.byte_ids.items()}

    @cached_property
    def _cache(self) -> dict[str, tuple[int, ...]]:
        return {}

    def segment(self, unit: str) -> tuple[int, ...]:
        """Ids of the best-scoring segmentation; ties go to the longer last piece."""
        if not self.single.issuperset(unit):
            return self._segment_with_bytes(unit)
        n = len(unit)
        best = [0.0] + [-math.inf] * n
        link: list[tuple[int, int]] = [(0, 0)] * (n + 1)
        for last, (length, gain, i) in self.automaton.iter(unit):
            end = last + 1
            start = end - length
            score = best[start] + gain
            if score > best[end]:
                best[end] = score
                link[end] = (start, i)
        parts = []
        while n:
            n, i = link[n]
            parts.append(i)
        parts.reverse()
        return tuple(parts)

    def _segment_with_bytes(self, unit: str) -> tuple[int, ...]:
        """As ``segment``, where a character without a piece of its own may become its bytes."""
        n = len(unit)
        ending: list[list[tuple[int, float, int]]] = [[] for _ in range(n + 1)]
        for last, found in self.automaton.iter(unit):
            ending[last + 1].append(found)
        best = [0.0] + [-math.inf] * n
        link: list[tuple[int, tuple[int, ...]]] = [(0, ())] * (n + 1)
        for end in range(1, n + 1):
            ways = [(length, gain, (i,)) for length, gain, i in ending[end]]
            if (char := unit[end - 1]) not in self.single:
                ways.append((1, self.unknown_score, tuple(self.byte_ids[b] for b in char.encode())))
            for length, gain, ids in ways:
                score = best[end - length] + gain
                if score > best[end]:
                    best[end] = score
                    link[end] = (end - length, ids)
        parts = []
        while n:
            n, ids = link[n]
            parts.append(ids)
        return tuple(i for ids in reversed(parts) for i in ids)

    def encode(self, text: str | None) -> list[int] | None:
        """Ids of a whole text; none for an empty one, null for a null one."""
        if not text:
            return None if text is None else []
        cache, out = self._cache, []
        for unit in UNIT.findall(f" {text}"):
            ids = cache.get(unit)
            if ids is None:
                ids = self.segment(unit)
                if len(unit) <= CACHED_LENGTH:
                    if len(cache) >= CACHED_UNITS:
                        cache.clear()
                    cache[unit] = ids
            out += ids
        return out

    def decode(self, ids: list[int] | None) -> str | None:
        """The text of some ids, without the space that encoding puts in front."""
        if ids is None:
            return None
        return b"".join(map(self.as_bytes.__getitem__, ids)).decode(errors="replace")[1:]


def encode_texts(docs: DataFrame, vocabulary: PieceVocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, tokens, n_tokens, exact`` of every text.

    ``exact`` tells whether decoding the tokens gives the text again. A null text has null
    tokens, an empty one has none. Repeated rows are each encoded.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def rows(source: Iterator[tuple]) -> Iterator[tuple]:
        pieces = shared.value
        for key, text in source:
            ids = pieces.encode(text)
            yield key, ids, len(ids or ()), pieces.decode(ids) == text

    kind = dict(docs.dtypes)[id_col]
    return map_rows(docs, [id_col, text_col], rows, f"`{id_col}` {kind}, tokens array<int>, n_tokens long, exact boolean")


def decode_tokens(encoded: DataFrame, vocabulary: PieceVocabulary, id_col: str = "doc_id") -> DataFrame:
    """``id, text`` from rows of ``tokens``; null tokens give a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def rows(source: Iterator[tuple]) -> Iterator[tuple]:
        for key, ids in source:
            yield key, shared.value.decode(ids)

    kind = dict(encoded.dtypes)[id_col]
    return map_rows(encoded, [id_col, "tokens"], rows, f"`{id_col}` {kind}, text string")
