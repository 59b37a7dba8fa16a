"""Token counts of the training texts with each fold left out."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from clusterflow.llm import toxicity


def test_counts_without_a_fold_need_no_shuffle(spark, monkeypatch):
    # Made-up words; each run of three has one of its own text, so that none counts as a copy.
    rows = [(i, f"word{i % 7} own{i} " + ("bad worse" if i % 3 == 0 else "fine good"), int(i % 3 == 0)) for i in range(600)]
    odd = [(600, None, 1), (601, "", 0), (602, "unlabelled", None), rows[0], rows[1]]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, label int")
    labels = docs.select("doc_id", "label").distinct()
    plans, counts, fit = [], [], toxicity.leanings

    def seen(table, *args):
        plans.append(table._jdf.queryExecution().executedPlan().toString())
        counts.append({r["token"]: (r["toxic"], r["clean"]) for r in table.collect()})
        return fit(table, *args)

    monkeypatch.setattr(toxicity, "leanings", seen)
    toxicity.fit_toxicity(docs, labels)

    folds = docs.select("text", "label", F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(toxicity.FOLDS)).alias("fold")).collect()
    for left_out, got in zip([None, *range(toxicity.FOLDS)], counts, strict=True):
        kept = [(w, label) for text, label, fold in folds if label is not None and fold != left_out for w in set(toxicity.tokens(text))]
        expected = Counter(kept)
        assert got == {w: (expected[w, 1], expected[w, 0]) for w, _ in kept}
    assert not any("Exchange" in plan for plan in plans)
