"""Packing documents into training sequences: nothing is lost, and next to nothing is padded."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clusterflow.llm import packing
from clusterflow.llm.packing import Piece, deal, pack_documents, training_sequences

SIZES = (8, 16, 32, 64)


@pytest.fixture(scope="module")
def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    rng = random.Random(2)
    made = ["Hello", "it's", "naïve CAFÉ", "été", "12345", "\t\r\n", "<|endoftext|>x", "日本語", "ΣΑΣ", "", "--\x1c--", " "]
    rows = [(i, rng.choice([" ", "\n", "  "]).join(rng.choices(made, k=rng.choice([1, 3, 10, 60])))) for i in range(300)]
    return [*rows, (300, None), (301, ""), (302, " "), (303, "long " * 40_000), (304, "again"), (304, "again")]


def test_sequences_hold_all_tokens_and_are_full(spark, monkeypatch, model, texts):
    monkeypatch.setattr(packing, "HELD_TOKENS", 500)
    docs = spark.createDataFrame([(*t, 1, 2, "s") for t in texts], "doc_id long, text string, start int, ids long, offset string").repartition(4)
    pieces = pack_documents(docs, model, 2, SIZES, 256).cache()
    tokenizer = Tokenizer.from_file(model)
    want = sorted((i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in texts)

    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces.collect():
        by_doc[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist(), p.doc_tokens))
        by_sequence[p.sequence_id].append((p.offset, len(p.ids) // 4, p.context, p.step_id))
    for doc_id, ids in want:
        copies = 2 if doc_id == 304 else 1
        held = sorted(by_doc[doc_id])
        assert sum(len(found) for _, found, _ in held) == copies * len(ids)
        assert {n for *_, n in held} == {len(ids)}
        if copies == 1:
            assert [start for start, *_ in held] == np.cumsum([0, *(len(found) for _, found, _ in held[:-1])]).tolist()
            assert [i for _, found, _ in held for i in found] == ids
    unfilled = 0
    for held in by_sequence.values():
        held.sort()
        assert [offset for offset, *_ in held] == np.cumsum([0, *(n for _, n, *_ in held[:-1])]).tolist()
        assert len({(context, step) for *_, context, step in held}) == 1
        unfilled += sum(n for _, n, *_ in held) != held[0][2]
    assert unfilled <= 1
    assert {held[0][2] for held in by_sequence.values()} == set(SIZES)

    sequences = training_sequences(pieces)
    assert sequences.count() == len(by_sequence)
    assert sequences.filter(F.aggregate("lengths", F.lit(0), lambda a, n: a + n) * 4 != F.length("ids")).count() == 0


def test_step_groups_are_even():
    rng = random.Random(6)
    sequences = []
    for i in range(101):
        cuts = sorted(rng.sample(range(1, 64), rng.randrange(5)))
        sequences.append([Piece(i, a, bytes(4 * (b - a)), 64) for a, b in zip([0, *cuts], [*cuts, 64])])
    groups = deal(sequences, 64, 640)
    assert sorted(map(len, groups)) == [9] * 9 + [10] * 2
    costs = [sum(p.length**2 for s in group for p in s) / len(group) for group in groups]
    assert max(costs) < 1.15 * min(costs)


def test_no_documents(spark, model):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), model, 2).count() == 0
