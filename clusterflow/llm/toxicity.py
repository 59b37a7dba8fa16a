"""Toxic passages by maximum-scoring segments.

Every token has a log-odds score between toxic and clean training texts, smoothed by a
Dirichlet prior that follows the overall token frequencies. A linear scan finds all maximal
scoring segments of a text: stretches whose summed score no extension or cut improves. How
high a segment of a clean text scores by chance follows an extreme-value distribution; its
constant is fitted on clean training texts and turns the segments of a text into one measure
of evidence, which a one-dimensional logistic curve maps to a score from 0 to 1. Both are
fitted on texts that the token scores in use were not learned from.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterflow.llm.words import map_rows, sequence_hashes, word_hashes
from clusterflow.runtime import materialize

# Labelled documents that a model is fitted on at most; a hash of the id chooses them.
MAX_TRAINING_ROWS = 50_000
# A token has a score of its own if it leans clearly to one side: by a number of standard
# deviations (signed root of the likelihood ratio), and by MIN_ODDS in log-odds. How many
# deviations are best depends on how much text is labelled, so cross-validation chooses.
LEANINGS = (6.0, 5.0, 4.5, 4.0, 3.5, 3.0)
FOLDS = 5
MIN_ODDS = 1.0
PRIOR_TOKENS = 1000.0

TOKEN = re.compile(r"\w+")


def tokens(text: str | None) -> list[str]:
    """Lower-case runs of letters, digits and underscores."""
    return TOKEN.findall((text or "").lower())


@dataclass(frozen=True)
class ToxicityModel:
    """Token scores, the drift of all other tokens, and the two calibrations."""

    scores: dict[str, float]
    drift: float
    chance: float
    intercept: float
    slope: float

    def segments(self, found: list[str]) -> list[tuple[int, int, float]]:
        """All maximal scoring segments as ``(first token, end, score)``, in text order."""
        get = self.scores.get
        return maximal_segments([(i, s) for i, w in enumerate(found) if (s := get(w)) is not None], self.drift)

    def evidence(self, n_tokens: int, segments: list[tuple[int, int, float]]) -> float:
        """Summed score of the segments above what a clean text of this length reaches by chance."""
        if not segments:
            return 0.0
        base = math.log(max(self.chance * n_tokens, 1e-300))
        return sum(max(score - base, 0.0) for _, _, score in segments)

    def score(self, evidence: float) -> float:
        """Probability that a text with this evidence is toxic."""
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.intercept + self.slope * math.log1p(evidence)))))


def maximal_segments(marks: list[tuple[int, float]], drift: float) -> list[tuple[int, int, float]]:
    """Maximal scoring segments of a text in time linear in the number of ``marks``.

    ``marks`` are the tokens with a score of their own, by position; every token between them
    scores ``drift``, which is below 0. Each candidate keeps the total before it and after
    it; a new one joins the candidates back to the last that begins at a lower total, as
    long as its own end is higher (the algorithm of Ruzzo and Tompa).
    """
    held: list[tuple[int, int, float, float, int]] = []
    total, at = 0.0, 0
    for position, score in marks:
        total += drift * (position - at)
        at = position + 1
        first, before = position, total
        total += score
        if score <= 0:
            continue
        # ``link`` leads from a candidate to the last one before it that begins at a lower total.
        link = len(held) - 1
        while True:
            while link >= 0 and held[link][2] >= before:
                link = held[link][4]
            if link < 0 or held[link][3] >= total:
                break
            first, _, before, _, earlier = held[link]
            del held[link:]
            link = earlier
        held.append((first, at, before, total, link))
    return [(first, end, after - before) for first, end, before, after, _ in held]


@dataclass(frozen=True)
class Leanings:
    """Tokens that lean to one side, as ``token: (log-odds, deviations, share of toxic, share of clean)``."""

    tokens: dict[str, tuple[float, float, float, float]]

    def drift(self, least: float) -> float:
        """Score of every token that leans by less than ``least`` deviations."""
        found = [x for x in self.tokens.values() if x[1] > least]
        toxic, clean = 1 - sum(x[2] for x in found), 1 - sum(x[3] for x in found)
        return min(math.log(max(toxic, 1e-6) / max(clean, 1e-6)), -0.001)


def leanings(counts: DataFrame, prior: float = PRIOR_TOKENS) -> Leanings:
    """Tokens of ``counts`` that the lowest of ``LEANINGS`` lets through.

    ``counts`` has ``token, toxic, clean``: the documents of either kind that hold it. The
    result stems from the bounded training sample.
    """
    totals = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    n1, n0 = (float(x or 0) for x in totals)
    if not n1 or not n0:
        return Leanings({})
    a = F.lit(prior) * (F.col("toxic") + F.col("clean")) / (n1 + n0)
    y1, y0 = F.col("toxic") + a, F.col("clean") + a
    odds = F.log(y1 / (n1 + prior - y1)) - F.log(y0 / (n0 + prior - y0))
    both = F.col("toxic") + F.col("clean")
    ratio = sum(
        F.when(F.col(c) > 0, F.col(c) * F.log(F.col(c) * (n1 + n0) / (both * n))).otherwise(0.0) for c, n in (("toxic", n1), ("clean", n0))
    )
    lean = counts.select("token", "toxic", "clean", odds.alias("odds"), (2 * ratio).alias("ratio"))
    rows = lean.filter((F.col("ratio") > min(LEANINGS) ** 2) & (F.abs("odds") > MIN_ODDS)).collect()
    return Leanings({r["token"]: (r["odds"], math.sqrt(r["ratio"]), r["toxic"] / n1, r["clean"] / n0) for r in rows})


def fit_logistic(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Intercept and slope of a logistic curve by Newton steps with a slight ridge."""
    design, w = np.column_stack([np.ones_like(x), x]), np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        slope = design.T @ (y - p) - 0.01 * w
        step = np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + 0.01 * np.eye(2), slope)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0]), float(w[1])


def calibrate(label: np.ndarray, n: np.ndarray, owner: np.ndarray, scores: np.ndarray) -> tuple[float, float, float, float]:
    """``(log loss, chance, intercept, slope)`` for texts of ``n`` tokens; ``owner`` is the text of each segment score."""
    best = np.zeros(len(n))
    np.maximum.at(best, owner, scores)
    # For a clean text, chance * n * exp(-best score) is exponential with mean 1.
    clean = (n * np.exp(-best))[(label != 1) & (n > 0)]
    chance = 1 / max(float(clean.mean()) if len(clean) else 1.0, 1e-9)
    base = np.log(np.maximum(chance * n, 1e-300))
    x = np.log1p(np.bincount(owner, np.maximum(scores - base[owner], 0.0), minlength=len(n)))
    y = (label == 1).astype(float)
    intercept, slope = fit_logistic(x, y)
    slope = max(slope, 0.0)
    z = np.where(y == 1, 1, -1) * (intercept + slope * x)
    return float(np.logaddexp(0, -z).mean()), chance, intercept, slope


def distinct_texts(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """One document of ``chosen`` from each group of copies, so that copies don't teach their topic.

    Copies, also those with small edits, mostly share the smallest hash of their three-token runs.
    """

    def keys(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, label, text in rows:
            runs = sequence_hashes(word_hashes([w.encode() for w in tokens(text)]), 3)
            yield doc_id, label, int(runs.min() >> np.uint64(1)) if len(runs) else 0

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    keyed = map_rows(texts, ["doc_id", "label", "text"], keys, f"doc_id {dict(docs.dtypes)['doc_id']}, label int, key long")
    return materialize(keyed.groupBy("key", "label").agg(F.min("doc_id").alias("doc_id")).select("doc_id", "label"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Fit on the documents of ``labels`` (``doc_id, label``; label 1 is toxic, null ignored).

    At most about ``max_training_rows`` documents are used. If one of the labels is missing,
    the model finds nothing and scores every text near 0.
    """
    known = labels.filter(F.col("label").isNotNull()).select("doc_id", F.col("label").cast("int").alias("label"))
    share = min(1.0, max_training_rows / max(known.count(), 1))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    chosen = distinct_texts(docs, chosen)
    # The sample is bounded, so its ids can be sent to every task that reads texts.
    fold = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(FOLDS)).cast("int").alias("fold")
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label", fold)

    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        each: Counter = Counter()
        for text, label, fold in rows:
            each.update((w, fold, label == 1) for w in set(tokens(text)))
            if len(each) > 500_000:
                yield from ((w, fold, n * toxic, n * (not toxic)) for (w, fold, toxic), n in each.items())
                each = Counter()
        yield from ((w, fold, n * toxic, n * (not toxic)) for (w, fold, toxic), n in each.items())

    counts = map_rows(texts, ["text", "label", "fold"], count, "token string, fold int, toxic long, clean long")
    # With all folds of a token in one row, leaving one out takes no further shuffle.
    sums = [F.sum(F.when(F.col("fold") == k, F.col(c)).otherwise(0)).alias(f"{c}_{k}") for k in range(FOLDS) for c in ("toxic", "clean")]
    counts = materialize(counts.groupBy("token").agg(*sums))

    def without(left_out: int | None = None) -> DataFrame:
        toxic, clean = (sum(F.col(f"{c}_{k}") for k in range(FOLDS) if k != left_out) for c in ("toxic", "clean"))
        return counts.select("token", toxic.alias("toxic"), clean.alias("clean")).filter("toxic + clean > 0")

    every = leanings(without())
    if not any(x[0] > 0 for x in every.tokens.values()):
        return ToxicityModel({}, -0.01, 1.0, -4.0, 0.0)
    others = [leanings(without(k)) for k in range(FOLDS)]
    shared = docs.sparkSession.sparkContext.broadcast([(x.tokens, [x.drift(least) for least in LEANINGS]) for x in others])

    def scan(rows: Iterator[tuple]) -> Iterator[tuple]:
        for text, label, fold in rows:
            known, drifts = shared.value[fold]
            found = tokens(text)
            marks = [(i, x[0], x[1]) for i, w in enumerate(found) if (x := known.get(w)) is not None]
            yield label, len(found), *(
                [s for _, _, s in maximal_segments([(i, odds) for i, odds, lean in marks if lean > least], drift)]
                for least, drift in zip(LEANINGS, drifts, strict=True)
            )

    names = [f"scores_{i}" for i in range(len(LEANINGS))]
    scanned = map_rows(texts, ["text", "label", "fold"], scan, "label int, n long, " + ", ".join(f"{c} array<double>" for c in names)).toArrow()
    label, n = (scanned[c].to_numpy() for c in ("label", "n"))
    fits = []
    for name, least in zip(names, LEANINGS, strict=True):
        scores = scanned[name].combine_chunks()
        owner = np.repeat(np.arange(len(n)), pc.list_value_length(scores).to_numpy(zero_copy_only=False))
        fits.append((*calibrate(label, n, owner, pc.list_flatten(scores).to_numpy(zero_copy_only=False)), least))
    _, chance, intercept, slope, least = min(fits, key=lambda x: x[0])
    scores = {w: x[0] for w, x in every.tokens.items() if x[1] > least}
    return ToxicityModel(scores, every.drift(least), chance, intercept, slope)


def score_toxicity(docs: DataFrame, model: ToxicityModel, flag_at: float = 0.7) -> DataFrame:
    """``doc_id, score, predicted, passages`` of every document of ``docs`` (``doc_id, text``).

    ``passages`` are the maximal scoring segments as token ranges with their scores, and
    ``predicted`` is 1 from a score of ``flag_at`` on. Null and empty texts have no passage
    and the lowest score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(source: Iterator[tuple]) -> Iterator[tuple]:
        model = shared.value
        for doc_id, text in source:
            found = tokens(text)
            passages = model.segments(found)
            score = model.score(model.evidence(len(found), passages))
            yield doc_id, score, int(score >= flag_at), [{"first": a, "end": b, "score": s} for a, b, s in passages]

    kind = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {kind}, score double, predicted int, passages array<struct<first: long, end: long, score: double>>"
    return map_rows(docs, ["doc_id", "text"], rows, schema)


def without_toxic(docs: DataFrame, model: ToxicityModel, flag_at: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose ``text`` scores below ``flag_at``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def rows(source: Iterator[tuple]) -> Iterator[tuple]:
        model = shared.value
        for row in source:
            found = tokens(row[at])
            if model.score(model.evidence(len(found), model.segments(found))) < flag_at:
                yield row

    return map_rows(docs, docs.columns, rows, ", ".join(f"`{c}` {t}" for c, t in docs.dtypes))
