"""Packing tokenized documents into training sequences of several context sizes.

A document goes to the smallest context size that holds it, so short texts aren't trained in long
windows for nothing. The longest documents start the sequences. What they leave free is filled with
the longest shorter documents that still fit, and the last gap by cutting a document, whose rest is
packed on. Every sequence is thus filled to its context size; only the very last ones are padded.

Each task packs the documents that it reads as they come, holding a bounded number of tokens, and
hands on the few that don't fill a sequence any more. These are then packed together.

Sequences of one context size are dealt to step groups, so that all steps of a size train about as many
tokens and, as attention within documents grows with the square of their lengths, take about as long.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right, insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from struct import pack

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clusterflow.llm.words import map_rows
from clusterflow.runtime import materialize

CONTEXT_SIZES = (512, 1024, 2048, 4096)
# Tokens that a task holds while packing them.
HELD_TOKENS = 2_000_000
# Tokens of the sequences that one training step takes.
STEP_TOKENS = 131_072
# Tokens of unfilled sequences that one task packs again.
LEFT_TOKENS = 10_000_000
TOKEN_BYTES = 4

PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long, context int, step_id long"


class WordTokens(dict[str, bytes]):
    """Token ids of parts of texts without white space, little-endian with 32 bits each.

    The vocabulary never joins text across white space, so a text is encoded part by part, and
    each part only once. Words of common letters go straight to the model, letter by letter as the
    tokenizer would hand them over; that takes a quarter of the time of its general way.
    """

    # Parts held before the older ones make way; those that come again stay.
    LIMIT = 600_000
    # Letters up to U+00FF, then punctuation.
    WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.older: dict[str, bytes] = {}
        prepared = (tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str)
        self.letters = {i: prepared[1](prepared[0](chr(i)))[0][0] for i in range(256) if self.WORD.fullmatch(chr(i))}

    def __missing__(self, part: str) -> bytes:
        if len(self) >= self.LIMIT:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(part)
        if ids is None:
            ids = self.encode(part)
        self[part] = ids
        return ids

    def encode(self, part: str) -> bytes:
        word = self.WORD.fullmatch(part)
        if word is None:
            return little_endian(self.tokenizer.encode(part, add_special_tokens=False).ids)
        if word[2]:
            return self[word[1]] + self[word[2]]
        return little_endian([token.id for token in self.tokenizer.model.tokenize(part.translate(self.letters))])


def little_endian(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


@dataclass
class TextEncoder:
    """Encodes whole texts with a tokenizer that drops white space, ending each with ``end``."""

    definition: str
    end: int

    def __getstate__(self) -> dict:
        return {"definition": self.definition, "end": self.end}

    @cached_property
    def parts(self) -> WordTokens:
        return WordTokens(Tokenizer.from_str(self.definition))

    def encode(self, text: str | None) -> bytes:
        found = (text or "").replace("\n", " ").split(" ")
        return b"".join(map(self.parts.__getitem__, found)) + little_endian([self.end])


@dataclass
class Piece:
    """Some consecutive tokens of a document, ``start`` of which come before."""

    doc_id: int
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // TOKEN_BYTES

    def cut(self, length: int) -> tuple[Piece, Piece]:
        at = length * TOKEN_BYTES
        return (
            Piece(self.doc_id, self.start, self.ids[:at], self.doc_tokens),
            Piece(self.doc_id, self.start + length, self.ids[at:], self.doc_tokens),
        )


def fill(pieces: list[Piece], sizes: tuple[int, ...]) -> tuple[dict[int, list[list[Piece]]], list[Piece]]:
    """Full sequences for each context size, and the pieces of the last one if it isn't full."""
    full: dict[int, list[list[Piece]]] = {size: [] for size in sizes}
    pool = []
    for piece in pieces:
        while piece.length > sizes[-1]:
            head, piece = piece.cut(sizes[-1])
            full[sizes[-1]].append([head])
        pool.append(piece)
    pool.sort(key=lambda p: p.length)
    while pool:
        sequence = [pool.pop()]
        size = next(s for s in sizes if s >= sequence[0].length)
        gap = size - sequence[0].length
        while gap and pool:
            at = bisect_right(pool, gap, key=lambda p: p.length)
            if at:
                piece = pool.pop(at - 1)
            else:
                piece, rest = pool.pop().cut(gap)
                insort(pool, rest, key=lambda p: p.length)
            sequence.append(piece)
            gap -= piece.length
        if gap:
            return full, sequence
        full[size].append(sequence)
    return full, []


def deal(sequences: list[list[Piece]], size: int, step_tokens: int) -> list[list[list[Piece]]]:
    """Step groups of sequences of one size, equal in number to one and alike in attention cost.

    From the costliest down, they are dealt to the groups forwards and backwards in turn.
    """
    groups: list[list[list[Piece]]] = [[] for _ in range(math.ceil(len(sequences) * size / step_tokens))]
    ranked = sorted(sequences, key=lambda s: -sum(p.length**2 for p in s))
    for i, sequence in enumerate(ranked):
        lap, at = divmod(i, len(groups))
        groups[at if lap % 2 == 0 else -1 - at].append(sequence)
    return groups


def pack_pieces(source: Iterator[Piece], sizes: tuple[int, ...], step_tokens: int, first_id: int, last: bool) -> Iterator[tuple]:
    """Rows of ``PIECES``. Pieces that fill no sequence have no ``sequence_id``, unless this is the ``last`` pass."""
    sequence_id = step_id = first_id
    held: list[Piece] = []
    tokens = 0

    def placed(sequence: list[Piece], size: int) -> Iterator[tuple]:
        offset = 0
        for p in sequence:
            yield p.doc_id, p.start, p.ids, p.doc_tokens, sequence_id, offset, size, step_id
            offset += p.length

    more = True
    while more:
        piece = next(source, None)
        more = piece is not None
        if piece:
            held.append(piece)
            tokens += piece.length
        if tokens >= HELD_TOKENS or not more:
            full, held = fill(held, sizes)
            tokens = sum(p.length for p in held)
            for size, sequences in full.items():
                for group in deal(sequences, size, step_tokens):
                    for sequence in group:
                        yield from placed(sequence, size)
                        sequence_id += 1
                    step_id += 1
    if last:
        yield from placed(held, sizes[-1])
    else:
        for p in held:
            yield p.doc_id, p.start, p.ids, p.doc_tokens, None, None, None, None


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end: int,
    sizes: tuple[int, ...] = CONTEXT_SIZES,
    step_tokens: int = STEP_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Where every piece of every document lies in the training sequences, one row per piece.

    ``start`` counts the document's tokens before the piece and ``offset`` those before it in its sequence;
    ``ids`` are its tokens as little-endian 32-bit numbers, the last of a document being ``end``. ``context`` is the
    context size of the sequence, from ``sizes`` in ascending order, and ``step_id`` its step group. A sequence is
    full unless it is the last one of its task, which is to be padded to the largest size.

    A null text is packed as an empty one, which has only its ``end``. Repeated rows are packed one by one.
    The tokenizer must drop white space, and take letters in a row as one word.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        encoder = docs.sparkSession.sparkContext.broadcast(TextEncoder(f.read(), end))

    def first_id(again: bool) -> int:
        return (2 * TaskContext.get().partitionId() + again) << 32

    def encode(source: Iterator[tuple]) -> Iterator[Piece]:
        for doc_id, text in source:
            ids = encoder.value.encode(text)
            yield Piece(doc_id, 0, ids, len(ids) // TOKEN_BYTES)

    def packed(source: Iterator[tuple]) -> Iterator[tuple]:
        return pack_pieces(encode(source), sizes, step_tokens, first_id(False), False)

    def packed_again(source: Iterator[tuple]) -> Iterator[tuple]:
        return pack_pieces((Piece(*row) for row in source), sizes, step_tokens, first_id(True), True)

    once = materialize(map_rows(docs, [id_col, text_col], packed, PIECES))
    unfilled = once.filter("sequence_id is null")
    tokens = unfilled.agg(F.coalesce(F.sum(F.length("ids")), F.lit(0))).first()[0] // TOKEN_BYTES
    gathered = unfilled.repartition(tokens // LEFT_TOKENS + 1)
    rest = map_rows(gathered, ["doc_id", "start", "ids", "doc_tokens"], packed_again, PIECES)
    return once.filter("sequence_id is not null").unionByName(rest).withColumnRenamed("doc_id", id_col)


def training_sequences(pieces: DataFrame) -> DataFrame:
    """``sequence_id, step_id, context, ids, lengths`` from the rows of ``pack_documents``.

    ``lengths`` are those of the documents' pieces in order, which attention must not cross.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id", "step_id", "context").agg(parts.alias("_parts")).select(
        "sequence_id",
        "step_id",
        "context",
        F.aggregate("_parts", F.lit(b""), lambda all_ids, p: F.concat(all_ids, p["ids"])).alias("ids"),
        F.transform("_parts", lambda p: (F.length(p["ids"]) / TOKEN_BYTES).cast("int")).alias("lengths"),
    )
