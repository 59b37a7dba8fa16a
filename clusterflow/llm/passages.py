"""Removal of passages that an earlier document already holds.

A passage counts from ``WINDOW`` words on. Looking up every window of the corpus would move
more data than the texts themselves, so short phrases lead to the places worth looking at:

1. Every document offers a few of its ``PHRASE``-word phrases, chosen by content: the one
   with the smallest hash in each window. Equal windows therefore offer the same phrase.
2. Phrases that two documents offer are recurring.
3. Each batch of documents is a shard: the recurring phrases that its documents offer are
   compiled into one Aho-Corasick automaton, and the whole texts of the shard are streamed
   through it, which finds every occurrence, also of phrases that only another document offers.
4. The windows around the occurrences are confirmed against all other documents, and the
   words of those that start in an earlier document are removed.

A phrase is written with one of ``LETTERS`` per word, so that it is a number in the tables and a
string for the automaton. Different phrases that are written alike only lead to more windows.

Exact copies of a whole text are settled by their digest and don't take part in the rest.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterflow.llm.words import WORD, map_rows, mix, sequence_hashes, word_hashes, words
from clusterflow.runtime import materialize, new_work_dir, save

WINDOW = 50
PHRASE = 10
# A shard ends at this many documents or characters.
SHARD_DOCUMENTS = 500
SHARD_CHARACTERS = 10_000_000
LETTERS = 64
# List values up to which a table is sent to every task: 16 MB. A row counts as ten of them.
BROADCAST_VALUES = 2_000_000

_WORD = re.compile(WORD)


def light(df: DataFrame, lists: str) -> DataFrame:
    """Broadcast ``df`` if its rows and the values in its column ``lists`` are few, else leave the join to Spark."""
    values = df.agg(F.sum(F.coalesce(F.greatest(F.size(lists), F.lit(0)), F.lit(0)).cast("long") + 10)).first()[0] or 0
    return F.broadcast(df) if values <= BROADCAST_VALUES else df


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value in every run of ``width`` neighbours, by doubling."""
    size, low = 1, values
    while 2 * size <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    return np.minimum(low[: len(values) - width + 1], low[width - size :])


def letters(hashes: np.ndarray) -> np.ndarray:
    """The letter of each word, as a number below ``LETTERS``."""
    return hashes % np.uint64(LETTERS)


def written(codes: np.ndarray) -> str:
    """Letters as a string, from the character ``0`` on."""
    return (codes + np.uint64(ord("0"))).astype(np.uint8).tobytes().decode("ascii")


def offered_phrases(hashes: np.ndarray, window: int = WINDOW, phrase: int = PHRASE) -> np.ndarray:
    """The phrases that a document offers, as numbers; none if it is shorter than a window."""
    if len(hashes) < window:
        return np.empty(0, np.int64)
    codes, n = letters(hashes), len(hashes) - phrase + 1
    numbers = np.zeros(n, np.uint64)
    for at in range(phrase):
        numbers = numbers * np.uint64(LETTERS) + codes[at : at + n]
    ranks, first = np.unique(mix(numbers), return_index=True)
    least = np.unique(window_minima(mix(numbers), window - phrase + 1))
    return numbers[first[np.searchsorted(ranks, least)]].view(np.int64)


def spelled(numbers: np.ndarray, phrase: int = PHRASE) -> list[str]:
    """Phrases as strings, from their numbers."""
    powers = np.uint64(LETTERS) ** np.arange(phrase - 1, -1, -1, dtype=np.uint64)
    together = written((numbers.astype(np.uint64)[:, None] // powers % np.uint64(LETTERS)).ravel())
    return [together[at : at + phrase] for at in range(0, len(together), phrase)]


def candidate_windows(shard: list[tuple], window: int = WINDOW, phrase: int = PHRASE) -> Iterator[tuple]:
    """``(window hash, doc_id, first word, further first words)`` around recurring phrases.

    ``shard`` has ``(doc_id, text, recurring phrases)``. A window that a document holds several
    times is one row; the last field is null for all others.
    """
    recurring = np.unique(np.concatenate([np.array(phrases, np.int64) for _, _, phrases in shard] or [np.empty(0, np.int64)]))
    if not len(recurring):
        return
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for spelling in spelled(recurring, phrase):
        automaton.add_word(spelling)
    automaton.make_automaton()
    for doc_id, text, _ in shard:
        hashes = word_hashes(words(text))
        n = len(hashes) - window + 1
        if n <= 0:
            continue
        ends = np.fromiter((end for end, _ in automaton.iter(written(letters(hashes)))), np.int64)
        # A window that begins at i holds the phrase if i <= end - phrase + 1 and i + window > end.
        steps = np.zeros(n + 1, np.int64)
        np.add.at(steps, np.clip(ends - window + 1, 0, n), 1)
        np.add.at(steps, np.clip(ends - phrase + 2, 0, n), -1)
        starts = np.flatnonzero(np.cumsum(steps[:n]) > 0)
        found, first, times = np.unique(sequence_hashes(hashes, window)[starts], return_inverse=True, return_counts=True)
        places = np.split(starts[np.argsort(first, kind="stable")], np.cumsum(times)[:-1]) if len(found) < len(starts) else None
        if places is None:
            firsts = np.empty(len(found), np.int64)
            firsts[first] = starts
            yield from ((key, doc_id, at, None) for key, at in zip(found.view(np.int64).tolist(), firsts.tolist(), strict=True))
        else:
            for key, at in zip(found.view(np.int64).tolist(), places, strict=True):
                yield key, doc_id, int(at[0]), at[1:].tolist() or None


def ranges(starts: list[int], window: int) -> list[int]:
    """First and end word of the stretches that windows at ``starts`` cover, one after the other."""
    at = np.unique(np.array(starts, np.int64))
    breaks = np.flatnonzero(np.diff(at) > window)
    return np.column_stack([at[np.r_[0, breaks + 1]], at[np.r_[breaks, len(at) - 1]] + window]).ravel().tolist()


def repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """What of each document (``doc_id, text``) an earlier one already holds.

    Returns ``doc_id, n_words, n_removed, whole, removed, digest``: ``removed`` lists first
    and end word of each stretch to remove, ``whole`` is true for a copy of an earlier text
    (``removed`` is then null), and ``digest`` is the SHA-256 of all words joined by single
    spaces. A word goes if a window of ``window`` words around it also starts in a document
    with a smaller id. Null, empty and shorter texts lose nothing. Repeated rows of one id count
    as one document.
    """
    phrase = min(PHRASE, window)

    def offer(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            found = words(text)
            offered = offered_phrases(word_hashes(found), window, phrase) if len(found) >= window else np.empty(0, np.int64)
            yield doc_id, len(found), hashlib.sha256(b" ".join(found)).hexdigest(), offered

    kind = dict(docs.dtypes)["doc_id"]
    offers = materialize(map_rows(docs, ["doc_id", "text"], offer, f"doc_id {kind}, n_words long, digest string, phrases array<long>"))
    firsts = offers.filter(F.col("n_words") >= window).groupBy("digest").agg(F.min("doc_id").alias("doc_id"))

    phrases = offers.join(firsts.select("doc_id"), "doc_id", "left_semi").select("doc_id", F.explode("phrases").alias("phrase"))
    recurring = phrases.groupBy("phrase").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).filter("a < b").select("phrase")
    lists = materialize(phrases.join(recurring, "phrase").groupBy("doc_id").agg(F.collect_list("phrase").alias("phrases")))

    def locate(rows: Iterator[tuple]) -> Iterator[tuple]:
        shard: list[tuple] = []
        characters = 0
        for row in rows:
            shard.append(row)
            characters += len(row[1])
            if len(shard) == SHARD_DOCUMENTS or characters >= SHARD_CHARACTERS:
                yield from candidate_windows(shard, window, phrase)
                shard, characters = [], 0
        yield from candidate_windows(shard, window, phrase)

    with_phrases = docs.select("doc_id", "text").join(light(lists, "phrases"), "doc_id")
    windows = map_rows(with_phrases, ["doc_id", "text", "phrases"], locate, f"hash long, doc_id {kind}, first int, further array<int>")
    windows = save(windows, new_work_dir(docs.sparkSession, "windows"))
    # Minima are combined before the shuffle and the join back can be split, so a window that a
    # large part of the documents holds doesn't meet in one task.
    owners = windows.groupBy("hash").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")).filter("owner < last")
    repeated = windows.join(owners.select("hash", "owner"), "hash").filter("owner < doc_id")

    def join_up(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, starts in rows:
            yield doc_id, ranges(starts, window)

    places = F.concat(F.collect_list("first"), F.flatten(F.collect_list("further")))
    starts = repeated.groupBy("doc_id").agg(places.alias("starts"))
    removed = map_rows(starts, ["doc_id", "starts"], join_up, f"doc_id {kind}, removed array<long>")
    cut = F.coalesce(F.aggregate("removed", F.lit(0).cast("long"), lambda a, x: x - a), F.lit(0))
    first_of = firsts.withColumnRenamed("doc_id", "first_id")
    return materialize(
        offers.drop("phrases")
        .join(removed, "doc_id", "left")
        .join(first_of, "digest", "left")
        .withColumn("whole", F.coalesce(F.col("first_id") < F.col("doc_id"), F.lit(False)))
        .withColumn("n_removed", F.when(F.col("whole"), F.col("n_words")).otherwise(cut))
        .select("doc_id", "n_words", "n_removed", "whole", "removed", "digest")
    )


def kept_words(found: list[bytes], removed: list[int]) -> list[bytes]:
    """The words outside the given stretches."""
    edges = [0, *(min(x, len(found)) for x in removed), len(found)]
    return [w for a, b in zip(edges[::2], edges[1::2], strict=True) for w in found[a:b]]


def kept_text(text: str, removed: list[int]) -> str:
    """The text without the given stretches of words; what is between the others stays as it is."""
    spans = [m.span() for m in _WORD.finditer(text)]
    out, at = [], 0
    for first, end in zip(removed[::2], removed[1::2], strict=True):
        if first >= len(spans):
            break
        out.append(text[at : spans[first][0]])
        at = spans[end][0] if end < len(spans) else len(text)
    return "".join([*out, text[at:]])


def kept_digests(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` from the result of ``repeated_passages``.

    Only documents that lose a part of their text are read again.
    """

    def digest(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, removed in rows:
            yield doc_id, hashlib.sha256(b" ".join(kept_words(words(text), removed))).hexdigest()

    parts = light(found.filter("removed is not null").select("doc_id", "removed").dropDuplicates(["doc_id"]), "removed")
    kind = dict(docs.dtypes)["doc_id"]
    cut = map_rows(docs.select("doc_id", "text").join(parts, "doc_id"), ["doc_id", "text", "removed"], digest, f"doc_id {kind}, kept string")
    cut = cut.dropDuplicates(["doc_id"])
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    sha = F.when(F.col("whole"), nothing).otherwise(F.coalesce("kept", "digest"))
    return found.join(cut, "doc_id", "left").select("doc_id", "n_words", "n_removed", sha.alias("kept_sha256"))


def remove_repeats(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; texts without a word left are dropped.

    Other columns stay as they are. Texts that lose nothing are unchanged, also null ones.
    """
    names = docs.columns
    # Longer than every column of the table, so none has these names.
    longest = max(names, key=len)
    key, whole, removed = (f"{longest}_{name}" for name in ("id", "whole", "removed"))
    changed = found.filter("n_removed > 0").dropDuplicates(["doc_id"])
    changed = changed.select(F.col("doc_id").alias(key), F.col("whole").alias(whole), F.col("removed").alias(removed))

    def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
        at = names.index("text")
        for *row, copied, stretches in rows:
            if copied:
                continue
            if stretches:
                row[at] = kept_text(row[at], stretches)
                if not words(row[at]):
                    continue
            yield tuple(row)

    schema = ", ".join(f"`{c}` {t}" for c, t in docs.dtypes)
    joined = docs.join(light(changed, removed), docs["doc_id"] == changed[key], "left")
    return map_rows(joined, [*names, whole, removed], cut, schema)
