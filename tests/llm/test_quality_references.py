"""Quality rules for languages without a word list."""

from __future__ import annotations

import random

from clusterflow.llm.quality_rules import quality_rules


def test_clean_texts_of_other_alphabets_are_kept(spark):
    # Made-up words in Latin and Cyrillic letters.
    rng = random.Random(1)

    def text(letters: str) -> str:
        return " ".join("".join(rng.choices(letters, k=rng.randrange(2, 9))) for _ in range(200))

    rows = [(i, text("abcdefghilmnoprstu"), "en") for i in range(40)] + [(40 + i, text("абвгдежзиклмнопрст"), "ru") for i in range(40)]
    rows.append((80, text("#$%|*"), "ru"))
    got = {r["doc_id"]: r["kept"] for r in quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(got[i] for i in range(80)) and not got[80]


def test_a_few_documents_are_no_reference(spark):
    rng = random.Random(3)
    junk = [" ".join("".join(rng.choices("#$%|*", k=6)) for _ in range(200)) for _ in range(6)]
    prose = [" ".join("".join(rng.choices("abcdefghilmnoprstu", k=6)) for _ in range(200)) for _ in range(60)]
    greek = " ".join("".join(rng.choices("αβγδεζηθικλμνοπρστυφχψω", k=6)) for _ in range(200))
    rows = [(i, text, "en") for i, text in enumerate(prose)]
    rows += [(100 + i, text, "ru" if i < 3 else None) for i, text in enumerate(junk)] + [(200, greek, "el"), (201, prose[0], None)]
    got = {r["doc_id"]: r for r in quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert not any(got[100 + i]["kept"] for i in range(6))
    assert got[200]["kept"] and got[201]["kept"]
