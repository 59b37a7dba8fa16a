"""Quality classifier: a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled documents, and every path from a root becomes a rule: a
conjunction of thresholds. A logistic regression with a lasso penalty then gives most rules
a weight of 0. What is left is compiled into one Spark column expression, so scoring runs
without a model object.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterflow.llm.text_statistics import CLASSES, document_statistics
from clusterflow.runtime import materialize

# Labelled documents that a model is fitted on at most; a hash of the id chooses them.
MAX_TRAINING_ROWS = 50_000


def features() -> dict[str, Column]:
    """The statistics that rules may use, each a number for every text."""
    n_words, n_chars = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("word_chars"), F.lit(1))
    common = F.aggregate("common", F.lit(0).cast("long"), lambda a, x: a + x)
    return {
        "n_words": F.col("n_words").cast("double"),
        "word_length": F.col("word_chars") / n_words,
        "symbols": F.col("n_symbols") / n_words,
        "repeated_lines": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeated_words": F.col("n_repeat_words") / n_words,
        "distinct_words": F.col("n_distinct_words") / n_words,
        "line_words": F.col("n_words") / F.greatest(F.col("n_lines"), F.lit(1)),
        "common_words": common / n_words,
    } | {f"{name}_chars": F.col("classes")[i] / n_chars for i, name in enumerate([*CLASSES, "other"])}


@dataclass(frozen=True)
class RuleModel:
    """Rules as SQL conditions with their logistic weights."""

    intercept: float
    rules: tuple[tuple[str, float], ...]

    def score(self) -> Column:
        """Probability of label 1, from the feature columns."""
        total = F.lit(self.intercept)
        for condition, weight in self.rules:
            total = total + F.when(F.expr(condition), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def tree_rules(description: str, names: list[str]) -> set[str]:
    """Every path of the trees in a model's ``toDebugString`` as a SQL condition."""
    rules, path = set(), []
    for line in description.splitlines():
        step = re.match(r"( *)(If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if step:
            depth = len(step[1])
            path = [x for x in path if x[0] < depth] + [(depth, f"{names[int(step[3])]} {step[4]} {float(step[5])!r}D")]
            rules.add(" AND ".join(sorted({x[1] for x in path})))
    return rules


def fit_rules(training: DataFrame, n_trees: int = 8, depth: int = 3, penalty: float = 0.001, seed: int = 7) -> RuleModel:
    """Fit on rows of feature columns and ``label`` (0 or 1).

    With one label only, or no rows, the model has no rules and scores every text alike.
    """
    names = list(features())
    counts = {r["label"]: r["count"] for r in training.groupBy("label").count().collect()}
    if len(counts) < 2:
        return RuleModel(4.0 if counts.get(1) else -4.0 if counts else 0.0, ())
    rows = VectorAssembler(inputCols=names, outputCol="x").transform(training).select("x", "label", *names)
    forest = RandomForestClassifier(featuresCol="x", labelCol="label", numTrees=n_trees, maxDepth=depth, seed=seed, featureSubsetStrategy="0.5")
    rules = sorted(tree_rules(forest.fit(rows).toDebugString, names))
    holds = array_to_vector(F.array(*(F.expr(r).cast("double") for r in rules)))
    binary = materialize(rows.select(holds.alias("x"), "label"))
    lasso = LogisticRegression(featuresCol="x", labelCol="label", elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(binary)
    weights = zip(rules, lasso.coefficients.toArray().tolist(), strict=True)
    return RuleModel(float(lasso.intercept), tuple((r, w) for r, w in weights if w))


def quality_scores(docs: DataFrame, labels: DataFrame, keep_at: float = 0.3, max_training_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """``doc_id, score, predicted`` of every document of ``docs`` (``doc_id, text``).

    ``labels`` has ``doc_id`` and ``label`` of the documents to learn from; those with a null
    label are ignored. ``score`` is the probability of label 1 and ``predicted`` is 1 from
    ``keep_at`` on. Null and empty texts are scored from statistics of 0.
    """
    stats = materialize(document_statistics(docs, ["doc_id"]).select("doc_id", *(c.alias(n) for n, c in features().items())))
    known = labels.filter(F.col("label").isNotNull()).select("doc_id", F.col("label").cast("int").alias("label"))
    order = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    share = min(1.0, max_training_rows / max(known.count(), 1))
    chosen = known.filter(order < int(share * 1_000_000))
    training = materialize(stats.join(chosen, "doc_id").drop("doc_id").coalesce(8))
    model = fit_rules(training)
    return stats.select("doc_id", model.score().alias("score")).withColumn("predicted", (F.col("score") >= keep_at).cast("int"))
