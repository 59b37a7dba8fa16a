"""Spelling variants on built words, against comparing every two words."""

from __future__ import annotations

import random

from clusterflow.llm.spelling import near_words, sorted_by, spelling_variants, word_counts


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_force(counts: dict[str, int]) -> set[tuple]:
    form, rows = {}, []
    for word, n in counts.items():
        others = sorted((-counts[o], o) for o in counts if near(word, o))
        best = others[0][1] if others and -others[0][0] >= 2 * n else None
        form[word] = best
        rows.append((word, n, len(others)))

    def root(word: str) -> str:
        return word if form[word] is None else root(form[word])

    return {(w, form[w], root(w), n, near, counts.get(form[w])) for w, n, near in rows}


def test_variants_equal_brute_force(spark):
    rng = random.Random(4)
    counts = {"".join(rng.choice("abé") for _ in range(rng.randrange(1, 8))): rng.randrange(3, 90) for _ in range(700)}
    counts |= {"aaaa": 500, "aaaaa": 250, "aaaaaa": 100, "aaaaaaa": 50, "zoölogy": 4, "x" * 5000: 3, "x" * 4999: 9}
    got = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(counts)
    assert set(rows) == brute_force(counts)


def test_words_are_counted_over_whole_texts(spark):
    texts = [("Hello, HELLO hello_Éclair éclair",), (None,), ("",), ("hello " * 50_000,), ("hell0 éclair Éclair-Éclair abcd abcd abcd",)]
    docs = spark.createDataFrame([(t, 1, "x") for (t,) in texts], "text string, n long, word string")
    assert {tuple(r) for r in word_counts(docs).collect()} == {("hello", 50_003), ("Éclair", 3)}


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_single_letters_and_an_empty_word(spark):
    counts = [("", 50), ("a", 9), ("é", 4), ("aa", 30)]
    got = {tuple(r) for r in spelling_variants(spark.createDataFrame(counts, "word string, n long")).collect()}
    assert got == {("", None, "", 50, 0, None), ("a", "aa", "aa", 9, 2, 30), ("é", "a", "aa", 4, 1, 9), ("aa", None, "aa", 30, 1, None)}


def test_only_words_that_meet_are_gathered(spark):
    ordered = sorted_by(spark.createDataFrame([("hello", 9), ("hallo", 3)], "word string, n long"), "word")
    plan = near_words(ordered)._jdf.queryExecution().executedPlan().toString()
    before_gathering = plan[plan.index("partial_collect_list") :].split("Exchange")[0]
    assert "Window" in before_gathering and "Filter" in before_gathering
