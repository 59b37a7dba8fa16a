"""Text jobs on small built documents, against brute-force versions where there is one."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from clusterflow.llm.html_text import visible_text
from clusterflow.llm.licences import canonical, scan_licences
from clusterflow.llm.mixing import mix_sources
from clusterflow.llm.near_copies import near_copies
from clusterflow.llm.near_vectors import near_vectors
from clusterflow.llm.passages import kept_digests, kept_text, remove_repeats, repeated_passages
from clusterflow.llm.pieces import PieceVocabulary, decode_tokens, encode_texts
from clusterflow.llm.quality_model import quality_scores
from clusterflow.llm.quality_rules import quality_rules
from clusterflow.llm.text_statistics import repeated_words
from clusterflow.llm.toxicity import fit_toxicity, maximal_segments, score_toxicity
from clusterflow.llm.words import words

# Made-up words and texts for the tests.
VOCABULARY = [f"w{i}" for i in range(400)] + ["the", "of", "and", "to", "in", "a"] * 20


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


def documents(spark, rows):
    schema = "doc_id long, text string, lang string, source string, n_chars long, label string, hash long, id long"
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "x", 1, 2) for i, t in rows], schema)


@pytest.fixture(scope="module")
def corpus():
    """Documents with shared passages, copies, small edits, nulls and empty texts."""
    rng = random.Random(5)
    rows = [(i, prose(rng, rng.choice([5, 49, 50, 51, 120, 300]))) for i in range(60)]
    passage, long_text = prose(rng, 70), prose(rng, 400)
    rows += [(100 + i, f"{prose(rng, 30)} {passage}\n{prose(rng, i)}") for i in range(12)]
    rows += [(200 + i, long_text) for i in range(5)]
    for i in range(30):
        edited = long_text.split()
        for _ in range(rng.choice([2, 8, 20])):
            edited[rng.randrange(400)] = f"edit{rng.random()}"
        rows.append((300 + i, " ".join(edited)))
    return [*rows, (400, None), (401, ""), (402, " \t\n"), (403, "One"), (404, "one"), (405, "x " * 3000), (406, "x " * 2000)]


def test_passages_equal_brute_force(spark, corpus):
    docs = documents(spark, corpus)
    got = {r["doc_id"]: tuple(r)[1:] for r in kept_digests(docs, repeated_passages(docs)).collect()}
    seen: set[tuple] = set()
    for doc_id, text in sorted(corpus):
        found = words(text)
        runs = [tuple(found[i : i + 50]) for i in range(len(found) - 49)]
        gone = {j for i, run in enumerate(runs) if run in seen for j in range(i, i + 50)}
        seen.update(runs)
        kept = b" ".join(w for j, w in enumerate(found) if j not in gone)
        assert got[doc_id] == (len(found), len(gone), hashlib.sha256(kept).hexdigest()), doc_id
    left = remove_repeats(docs, repeated_passages(docs))
    assert left.columns == docs.columns
    assert {400, 401, 402} <= {r["doc_id"] for r in left.collect()}
    assert kept_text("a  b\nc d", [1, 2]) == "a  c d"


@pytest.mark.parametrize("length", [2, 5])
def test_near_copies_equal_brute_force(spark, corpus, length):
    sets = {}
    for doc_id, text in corpus:
        found = words(text, lower=True)
        n = min(length, len(found))
        sets[doc_id] = {tuple(found[i : i + n]) for i in range(len(found) - n + 1)} if found else set()
    low = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    got = {r["doc_id"]: tuple(r)[1:] for r in near_copies(documents(spark, corpus), length).collect()}
    assert got == {i: (len(s), low[i], low[i] == i) for i, s in sets.items()}


def test_near_copies_connect_large_groups_near_the_threshold(spark):
    rng = np.random.default_rng(3)
    rows, want = [], {}
    for first, fewest, most in ((0, 25, 25), (10_000, 10, 40)):
        edited = np.zeros((2000, 400), np.int32)
        for i, places in enumerate(edited):
            places[rng.permutation(400)[: rng.integers(fewest, most + 1)]] = 1
            rows.append((first + i, " ".join(f"new{first + i}x{j}" if new else f"old{first}x{j}" for j, new in enumerate(places))))
        n = edited.sum(axis=1)
        both = 400 - (n[:, None] + n - edited @ edited.T)
        linked = 100 * both >= 80 * (800 - both)
        left = np.ones(2000, bool)
        for i in range(2000):
            todo = [i] if left[i] else []
            left[i] = False
            while todo:
                at = todo.pop()
                want[first + at] = first + i
                new = np.flatnonzero(linked[at] & left)
                left[new] = False
                todo += new.tolist()
    got = {r["doc_id"]: r["component_id"] for r in near_copies(documents(spark, rows), length=1).collect()}
    assert got == want


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 12))
    made = [centres[i % 6] + rng.normal(size=12) * 0.22 for i in range(150)]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(made)] + [(200 + i, made[0].tolist(), 0) for i in range(4)]
    rows += [(300, None, 0), (301, [0.0] * 12, 0), (302, [float("nan")] * 12, 0), (303, [None] * 12, 0), (304, made[0].tolist(), None), (305, [], 0)]
    got = {r["id"]: tuple(r)[1:] for r in near_vectors(spark.createDataFrame(rows, "id long, vector array<double>, label int")).collect()}
    good = [(i, np.array(v), k) for i, v, k in rows if i < 300]
    near = {i: {j for j, w, l in good if i != j and k == l and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93} for i, v, k in good}
    for i, _, _ in rows:
        reached, todo = {i}, [i]
        while todo:
            new = near.get(todo.pop(), set()) - reached
            reached |= new
            todo += new
        assert got[i] == (len(near.get(i, ())), min(reached), min(reached) == i)


def test_pieces_agree_with_a_unigram_model_and_decode_exactly(spark):
    from sentencepiece import sentencepiece_model_pb2 as protos

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    proto = protos.ModelProto()
    with open(path, "rb") as f:
        proto.ParseFromString(f.read())
    proto.trainer_spec.model_type = 1  # the same pieces and scores, segmented by best total score
    unigram = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    vocabulary = PieceVocabulary.load(path)
    texts = ["Hello world", "the theatre of unbelievable things", "Größe und Straße", "naïve café", "a"]
    assert [vocabulary.encode(t) for t in texts] == [unigram.nbest_encode_as_ids(t, 2)[0] for t in texts]
    odd = [None, "", " ", "x" * 300, "  two  spaces ", "▁ marker", "tab\tand\r\nline", "emoji 👩‍🚀 \x00  ", "long " * 5000]
    docs = documents(spark, enumerate([*texts, *odd]))
    encoded = encode_texts(docs, vocabulary)
    assert encoded.filter("not exact").isEmpty()
    assert {r["doc_id"]: r["text"] for r in decode_tokens(encoded, vocabulary).collect()} == dict(enumerate([*texts, *odd]))


def test_mix_reaches_targets_and_repeats_itself(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "b", "c", "C", None]), rng.randrange(0, 60), rng.random()) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, weight double")
    got = mix_sources(docs).collect()
    assert {r["doc_id"]: r["taken"] for r in got} == {r["doc_id"]: r["taken"] for r in mix_sources(docs.repartition(7)).collect()}
    source, size = {r[0]: r[1] for r in rows}, {}
    for _, s, n, _ in rows:
        size[s] = size.get(s, 0) + n
    weights = dict(zip(["C", "a", "b", "c", None], [3, 1, 2, 3, 1], strict=True))
    targets, left, open_ = {}, 1.5 * sum(size.values()), set(size)
    while full := {s for s in open_ if left * weights[s] / sum(weights[x] for x in open_) >= 2 * size[s]}:
        targets |= {s: 2.0 * size[s] for s in full}
        left -= sum(2 * size[s] for s in full)
        open_ -= full
    targets |= {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
    for s, target in targets.items():
        mine = [r for r in got if source[r["doc_id"]] == s]
        assert abs(sum(r["taken"] for r in mine) - target) <= 60
        assert all(r["target"] == pytest.approx(target) and r["taken"] <= 2 * r["size"] for r in mine)
    assert mix_sources(docs.limit(0)).isEmpty()


def test_visible_text():
    page = (
        "<html><head><title>t</title><style>p{}</style></head><body><h1>A &amp; B</h1><p>one <b>two</b>\nthree<p>four<br>five"
        "<ul><li>x<li>y<ol><li>z</ol></ul><div style='display:none'>no</div><script>var a='</p>'</script>"
        "<table><tr><th>name<th>n<tr><td>long name<td>1</table><pre>a  b\n c</pre><p hidden>gone</p>end"
    )
    assert visible_text(page) == "A & B\n\none two three\n\nfour\nfive\n\n- x\n- y\n  1. z\n\nname       n\nlong name  1\n\na  b\n c\n\nend"
    assert visible_text(None) is None
    assert visible_text("") == visible_text("<script>x") == ""
    assert "b < c" in visible_text("<td>a</table></li>b < c <" + "<b>" * 5000)
    assert "deep" in visible_text("<table><tr><td>" * 3000 + "deep")


def test_equivalent_spellings_are_whole_words(spark):
    rows = spark.createDataFrame([("Licence, licence! Sub-license (c) V2",), ("v3 licencee",), ("!!",)], "text string")
    got = [r[0] for r in rows.select(canonical(F.col("text"))).collect()]
    assert got == ["license license sublicense c version 2", "version 3 licencee", ""]


def test_licences_by_text_and_by_line(spark):
    known = [("L-1", "You may use this.\nLicense v2"), ("N-1", "Licensed under N.")]
    rows = [(1, "Copyright 2020 A\nyou MAY use, this -- licence version 2!"), (2, "text\nLicensed under N\nmore"), (3, None), (4, ""), (5, "you may not")]
    got = {r["doc_id"]: tuple(r)[1:] for r in scan_licences(documents(spark, rows), known).collect()}
    assert got == {1: ("L-1", ["L-1"]), 2: (None, ["N-1"]), 3: (None, []), 4: (None, []), 5: (None, [])}


def test_repeated_words_and_quality_rules(spark):
    rng = random.Random(8)
    for _ in range(50):
        found = [rng.choice(b"abc") for _ in range(rng.randrange(40))]
        runs = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
        assert repeated_words(found) == len({j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(i, i + 3)})
    rows = [(i, prose(rng, 300)) for i in range(40)] + [(50, "### $$$ " * 2 + " ".join(f"#{x}$%|" for x in range(300))), (51, None), (52, "same words here " * 60)]
    got = {r["doc_id"]: r for r in quality_rules(documents(spark, rows)).collect()}
    assert all(got[i]["kept"] for i in range(40))
    assert not any(got[i]["kept"] for i in (50, 51, 52))
    assert (got[50]["base_failed"], got[51]["base_failed"], got[52]["base_failed"]) == (False, True, True)
    assert quality_rules(documents(spark, rows[:1]).limit(0)).isEmpty()


def test_maximal_segments_have_the_best_sum():
    rng = random.Random(4)
    for _ in range(200):
        scores = [rng.choice([-1.0, -1.0, -1.0, 2.0, 3.0, -4.0]) for _ in range(30)]
        found = maximal_segments([(i, s) for i, s in enumerate(scores) if s != -1.0], -1.0)
        best = max((sum(scores[i:j]) for i in range(30) for j in range(i + 1, 31)), default=0)
        assert max((s for _, _, s in found), default=0) == pytest.approx(max(best, 0))
        assert all(s == pytest.approx(sum(scores[a:b])) for a, b, s in found)
        assert all(a[1] <= b[0] for a, b in zip(found, found[1:], strict=False))


def test_held_out_accuracy_of_the_classifiers(spark, sf01):
    docs, labels = (spark.read.parquet(os.path.join(sf01, f"{t}.parquet")) for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    toxic, good = (labels.select("doc_id", F.col(c).alias("label")) for c in ("toxic", "quality"))
    scored = {
        "toxic": (score_toxicity(docs, fit_toxicity(docs, toxic.filter(~held))), toxic),
        "good": (quality_scores(docs, good.filter(~held)), good),
    }
    for scores, truth in scored.values():
        right = scores.join(truth.filter(held), "doc_id").agg(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0]
        assert right > 0.9
    model = fit_toxicity(docs, toxic.limit(0))
    assert score_toxicity(documents(spark, [(1, None), (2, "")]), model).filter("predicted = 1").isEmpty()
