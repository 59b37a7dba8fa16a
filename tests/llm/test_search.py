"""Ranked search on built documents, against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from clusterflow.llm import search
from clusterflow.llm.search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
QUERIES = "item_id long, text string"


def brute_force(docs: list[tuple], items: list[tuple]) -> set[tuple]:
    held = [(doc, found) for doc, text in docs if (found := TERM.findall((text or "").translate(LOWER)))]
    every = sum(len(found) for _, found in held)
    holding = Counter(term for _, found in held for term in set(found))
    out = set()
    for item, text in items:
        scores = []
        for doc, found in held:
            m = 10 + 90 * len(found) * len(held) // every
            score = 0
            for term in set(TERM.findall((text or "").translate(LOWER))):
                weight = math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holding[term] + 1)))
                tf = found.count(term)
                score += weight * (1_000_000_000 * tf // (1000 * tf + 8 * m))
            scores.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:10], 1) if score}
    return out


def test_ranking_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_ROWS", 64)
    rng = random.Random(8)
    # Made-up words, some frequent and some rare.
    words = ["the", "The", "of", "été", "x1", "naïve", *[f"w{i}" for i in range(150)]]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, ", ".join(rng.choices(words, weights, k=rng.randrange(1, 60)))) for i in range(400)]
    docs += [(1000 + i, "w100 w101") for i in range(15)] + [(2000, None), (2001, ""), (2002, "-!"), (2003, "w7 " * 30_000), (2003, "w7 " * 30_000)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 5, 30])))) for i in range(25)]
    items += [(50, " ".join(words)), (51, None), (52, ""), (53, "absent"), (54, "w100 w101"), (55, "the of THE")]
    got = search_documents(
        spark.createDataFrame([(*d, 1, "s") for d in docs], "doc_id long, text string, item_id int, score string"), spark.createDataFrame(items, QUERIES)
    )
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    rows = [tuple(r) for r in got.collect()]
    want = brute_force(docs, items)
    assert len(rows) == len(want)
    assert set(rows) == want


def test_more_queries_than_one_pass_takes(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERIES_AT_ONCE", 2)
    docs = [(1, "a b"), (2, "b c"), (3, "c d d")]
    items = [(i, text) for i, text in enumerate(["a", "b", "c", "d", "a d"])]
    got = search_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, QUERIES))
    assert {tuple(r) for r in got.collect()} == brute_force(docs, items)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], QUERIES)
    assert search_documents(docs.limit(0), items).count() == 0
    assert search_documents(docs, items.limit(0)).count() == 0
