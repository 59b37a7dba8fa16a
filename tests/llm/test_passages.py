"""Repeated passages on built texts: what the automaton finds, and odd tables."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from clusterflow.llm.passages import WINDOW, candidate_windows, kept_digests, offered_phrases, remove_repeats, repeated_passages, spelled
from clusterflow.llm.words import word_hashes, words


def text(seed: int, n: int) -> str:
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n))


def test_windows_are_found_by_the_phrases_alone():
    passage = text(1, 60)
    holder, plain = f"{text(2, 40)} {passage}", f"{passage} {text(3, 40)}"
    phrases = offered_phrases(word_hashes(words(passage)))
    assert all(len(x) == 10 for x in spelled(phrases))
    # The second document names no phrase; the automaton of the shard finds those of the first in it.
    rows = list(candidate_windows([(1, holder, phrases.tolist()), (2, plain, [])]))
    keys = {doc: {r[0] for r in rows if r[1] == doc} for doc in (1, 2)}
    assert len(keys[1] & keys[2]) == 60 - WINDOW + 1
    assert list(candidate_windows([(1, holder, []), (2, plain, [])])) == []


def test_a_window_that_a_document_repeats_is_one_row():
    passage = text(4, 50)
    twice = f"{passage} {text(5, 30)} {passage} {passage}"
    phrases = offered_phrases(word_hashes(words(passage))).tolist()
    rows = list(candidate_windows([(7, twice, phrases)]))
    assert len({r[0] for r in rows}) == len(rows)
    assert [(r[2], r[3]) for r in rows if r[3]][0] == (0, [80, 130])


def brute_force(docs: dict[int, str]) -> dict[int, tuple]:
    seen: set[tuple] = set()
    out = {}
    for doc_id, value in sorted(docs.items()):
        found = value.split()
        runs = [tuple(found[i : i + WINDOW]) for i in range(len(found) - WINDOW + 1)]
        gone = {j for i, run in enumerate(runs) if run in seen for j in range(i, i + WINDOW)}
        kept = " ".join(w for i, w in enumerate(found) if i not in gone)
        out[doc_id] = (len(found), len(gone), hashlib.sha256(kept.encode()).hexdigest())
        seen.update(runs)
    return out


def test_passages_repeated_within_and_across_documents(spark):
    passage = text(6, 55)
    docs = {1: f"{passage} {text(7, 20)} {passage}", 2: f"{text(8, 9)} {passage} x {passage} {passage}", 3: "a " * 400, 4: "a " * 300 + text(9, 60), 5: text(10, 49)}
    rows = [*docs.items(), (2, docs[2])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: tuple(r)[1:] for r in kept_digests(table, repeated_passages(table)).distinct().collect()}
    assert got == brute_force(docs)


def test_empty_tables_and_clashing_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert kept_digests(empty, repeated_passages(empty)).count() == 0
    assert remove_repeats(empty, repeated_passages(empty)).count() == 0
    passage = text(11, 60)
    rows = [(1, passage), (2, f"{passage} end"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").select(
        "doc_id", "text", *(F.lit(i).alias(c) for i, c in enumerate(("_id", "_whole", "removed", "whole", "hash")))
    )
    left = remove_repeats(docs, repeated_passages(docs))
    assert left.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in left.collect()} == {1: passage, 2: "end", 3: None}
