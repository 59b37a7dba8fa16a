"""Ranked search of short texts in all documents of a corpus.

The documents are read once. What they hold of the searched terms is kept as a small index, from
which the frequency of every term is counted. Then each task ranks its own documents, a block at a
time: for every searched text the documents of a block are grouped by the set of its terms that they
hold, a mask of one bit per term. No document of a group can score more than its mask allows, so the
groups are scored from the highest possible score down, until none of the rest can still reach the
best documents found so far.

A task hands on only its best documents per searched text, so the last step sees few rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clusterflow.llm.words import map_rows
from clusterflow.runtime import materialize

# Everything in ASCII but letters and digits separates terms; A-Z are lower-cased.
_FOLD = bytes(ord(chr(b).lower()) if chr(b).isalnum() else ord(" ") for b in range(128)) + bytes(range(128, 256))
# Documents whose masks are compared at once.
BLOCK_ROWS = 8192
# Searched texts that one pass over the index serves; more of them take more passes.
QUERIES_AT_ONCE = 10_000


def terms(text: str | None) -> list[bytes]:
    """The terms of a text as UTF-8: longest runs of ASCII letters, digits and other characters."""
    return (text or "").encode().translate(_FOLD).split()


def term_part(tf: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term that occurs ``tf`` times adds for each unit of its weight, in whole numbers.

    It grows with ``tf`` towards a million, more slowly in documents of greater relative ``length``.
    """
    return (1_000_000_000 * tf) // (1000 * tf + 8 * length)


@dataclass
class Search:
    """A searched text: the numbers and weights of its terms, and the best documents found so far."""

    terms: np.ndarray
    weights: np.ndarray
    top: int
    scores: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    docs: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        scores, docs = np.concatenate([self.scores, scores]), np.concatenate([self.docs, docs])
        best = np.lexsort((docs, -scores))[: self.top]
        self.scores, self.docs = scores[best], docs[best]

    def rank(self, block: Block) -> None:
        """Take the best documents of a block, scoring no group that can't have any."""
        counts = np.zeros((len(self.terms), len(block.docs)), np.int64)
        most = np.zeros(len(self.terms), np.int64)
        for bit, term in enumerate(self.terms):
            at, tf = block.postings(term)
            counts[bit, at] = tf
            most[bit] = tf.max(initial=0)
        masks = np.packbits(counts > 0, axis=0).T
        whole = np.ascontiguousarray(np.pad(masks, ((0, 0), (0, -masks.shape[1] % 8))))
        key = whole.view(np.uint64)[:, 0] if whole.shape[1] == 8 else whole.view(f"V{whole.shape[1]}")[:, 0]
        _, first, group = np.unique(key, return_index=True, return_inverse=True)
        possible = (counts[:, first] > 0).T @ (self.weights * term_part(most, block.lengths.min()))
        order = np.argsort(group, kind="stable")
        ends = np.cumsum(np.bincount(group))
        for g in np.argsort(-possible, kind="stable"):
            # An equal score can still win by a smaller id.
            if possible[g] == 0 or (len(self.scores) == self.top and possible[g] < self.scores[-1]):
                break
            members = order[ends[g - 1] if g else 0 : ends[g]]
            scores = self.weights @ term_part(counts[:, members], block.lengths[members])
            found = scores > 0
            self.add(scores[found], block.docs[members][found])


class Block:
    """Some documents: ids, relative lengths and, for each term, where it occurs how often."""

    def __init__(self, rows: list[tuple], documents: int, all_terms: int) -> None:
        self.docs = np.array([doc for doc, *_ in rows], np.int64)
        self.lengths = np.array([10 + 90 * n * documents // all_terms for _, n, *_ in rows], np.int64)
        held = np.concatenate([np.asarray(found, np.int64) for *_, found, _ in rows])
        times = np.concatenate([np.asarray(tfs, np.int64) for *_, tfs in rows])
        places = np.repeat(np.arange(len(rows)), [len(found) for *_, found, _ in rows])
        order = np.argsort(held, kind="stable")
        self.held, self.places, self.times = held[order], places[order], times[order]

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        at = slice(*np.searchsorted(self.held, [term, term + 1]))
        return self.places[at], self.times[at]


def term_index(docs: DataFrame, numbers: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """``doc, n, terms, times`` of every document with a term: how often it holds each numbered one."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def rows(source: Iterator[tuple]) -> Iterator[tuple]:
        number = shared.value.get
        for doc, text in source:
            found = terms(text)
            if found:
                counts = Counter(map(number, found))
                counts.pop(None, None)
                yield doc, len(found), list(counts), list(counts.values())

    return map_rows(docs, [id_col, text_col], rows, "doc long, n long, terms array<int>, times array<int>")


def best_per_task(docs: DataFrame, searched: dict[object, set[bytes]], item_type: str, top: int, id_col: str, text_col: str) -> DataFrame:
    """``item, doc, score``: the best documents of each task for the sets of terms in ``searched``."""
    spark = docs.sparkSession
    numbers = {term: i for i, term in enumerate(sorted(set().union(*searched.values())))}
    index = materialize(term_index(docs, numbers, id_col, text_col))
    documents, all_terms = index.agg(F.count("*"), F.sum("n")).first()
    holding = dict(index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*")).collect())
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(numbers))]
    wanted = {item: np.array([numbers[term] for term in found], np.int64) for item, found in searched.items() if found}
    shared = spark.sparkContext.broadcast((wanted, np.array(weights, np.int64)))

    def rows(source: Iterator[tuple]) -> Iterator[tuple]:
        wanted, weights = shared.value
        searches = {item: Search(found, weights[found], top) for item, found in wanted.items()}
        while held := list(islice(source, BLOCK_ROWS)):
            block = Block(held, documents, all_terms)
            for search in searches.values():
                search.rank(block)
        for item, search in searches.items():
            for doc, score in zip(search.docs.tolist(), search.scores.tolist(), strict=True):
                yield item, doc, score

    return map_rows(index, ["doc", "n", "terms", "times"], rows, f"item {item_type}, doc long, score long")


def search_documents(docs: DataFrame, queries: DataFrame, top: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """``item, rank, doc, score``: the ``top`` documents of each searched text with a score above 0.

    ``docs`` has whole-numbered ids; ``queries`` has the same text column and ``item_col``. With N documents
    that hold a term, L terms in them and df documents holding a given one, its weight is
    floor(1000 ln((2N + 2) / (2 df + 1))). A document's score sums weight times ``term_part`` over the terms
    of the searched text, each once; equal scores go by ascending id. Null and empty texts hold no terms and
    find nothing, repeated documents are ranked one by one, and an item with several rows has the terms of all.
    """
    passes = math.ceil(queries.select(item_col).distinct().count() / QUERIES_AT_ONCE) or 1
    found = []
    for number in range(passes):
        searched: dict[object, set[bytes]] = {}
        for item, text in queries.filter(F.pmod(F.xxhash64(item_col), F.lit(passes)) == number).select(item_col, text_col).collect():
            searched.setdefault(item, set()).update(terms(text))
        found.append(best_per_task(docs, searched, dict(queries.dtypes)[item_col], top, id_col, text_col))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select(F.col("item").alias(item_col), "rank", F.col("doc").alias(id_col), "score")
