"""Toxic passages whose words are each too rare for a fixed cut."""

from __future__ import annotations

import random

from clusterflow.llm.toxicity import fit_toxicity, score_toxicity


def test_rarer_toxic_words_are_learned(spark):
    # Made-up words: each "bad" word is in few of the labelled texts.
    rng = random.Random(7)

    def text(toxic: bool) -> str:
        found = [f"w{rng.randrange(300)}" for _ in range(60)]
        return " ".join(found[:30] + [f"bad{rng.randrange(60)}" for _ in range(8 * toxic)] + found[30:])

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = fit_toxicity(docs, docs.filter("doc_id < 240").select("doc_id", "label"))
    got = {r["doc_id"]: r["predicted"] for r in score_toxicity(docs, model).collect()}
    held_out = [(got[i], label) for i, _, label in rows if i >= 240]
    assert sum(p for p, label in held_out if label) >= 36
    assert sum(p for p, label in held_out if not label) <= 2
