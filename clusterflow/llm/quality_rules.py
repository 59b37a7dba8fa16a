"""Quality rules by distribution divergence.

A reference of a language is the mean histogram of its documents that pass the base rules:
one over character classes and one over very common words. A document is refused if its own
histogram is further from that of its language than a threshold, measured as the Jensen-Shannon
distance (base 2, from 0 to 1). A short text has no stable histogram, so each comparison is
only made from a minimum length on.

A few documents are no reference: they could all be junk. A text in such a rare language is
compared with the mean of all other languages, in which letters of all alphabets count as one class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterflow.llm.text_statistics import CLASSES, COMMON, COMMON_WORDS, document_statistics
from clusterflow.runtime import materialize

MAX_CLASS_DISTANCE = 0.12
MAX_WORD_DISTANCE = 0.2
# Squared distance that chance adds, times the number of words.
CHANCE = 5.0
MIN_CHARS = 200
MIN_WORDS = 50
# Documents that a language needs for references of its own.
MIN_DOCUMENTS = 30


def base_failed() -> Column:
    """Too short, or more than half of the words in repeated three-word runs."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _shares(counts: str, total: Column) -> Column:
    return F.transform(counts, lambda x: x / F.greatest(total, F.lit(1)))


def histograms(stats: DataFrame) -> DataFrame:
    """Add ``class_shares`` and ``word_shares``; the last word share is that of all other words."""
    common = F.aggregate("common", F.lit(0).cast("long"), lambda a, x: a + x)
    chars = F.aggregate("classes", F.lit(0).cast("long"), lambda a, x: a + x)
    every_word = F.concat("common", F.array(F.col("n_words") - common))
    return stats.withColumn("class_shares", _shares("classes", chars)).withColumn("_words", every_word).withColumn(
        "word_shares", _shares("_words", F.col("n_words"))
    ).drop("_words")


def language_references(shares: DataFrame, min_documents: int = MIN_DOCUMENTS) -> tuple[dict[str, tuple[list[float], list[float]]], list[float] | None]:
    """Mean histograms of the documents that pass the base rules: by language, and of classes over all of these.

    Languages with fewer than ``min_documents`` are left out, so the result is small whatever the size of the corpus.
    """
    sizes = {"class_shares": len(CLASSES) + 1, "word_shares": len(COMMON) + 1}
    means = [F.array(*(F.avg(F.col(c)[i]) for i in range(n))).alias(c) for c, n in sizes.items()]
    good = shares.filter(~base_failed() & F.col("lang").isNotNull())
    found = good.groupBy("lang").agg(F.count("*").alias("n"), *means).filter(F.col("n") >= min_documents).collect()
    total = sum(r["n"] for r in found)
    overall = [sum(r["n"] * r["class_shares"][i] for r in found) / total for i in range(sizes["class_shares"])] if found else None
    return {r["lang"]: (r["class_shares"], r["word_shares"]) for r in found}, overall


def one_alphabet(classes: Column) -> Column:
    """Class shares with all letters as one class: lower and upper case, and characters outside ASCII."""
    letters = [i for i, name in enumerate([*CLASSES, "other"]) if name in ("lower", "upper", "other")]
    return F.array(sum(classes[i] for i in letters), *(classes[i] for i in range(len(CLASSES) + 1) if i not in letters))


def from_own(shares: str, references: dict[str, list[float]], otherwise: Column) -> Column:
    """Distance of a histogram column from the reference of the stated language, or ``otherwise`` without one.

    A text without a stated language is compared with the nearest reference.
    """
    if not references:
        return otherwise
    known = F.create_map(*(x for lang, q in references.items() for x in (F.lit(lang), F.array(*map(F.lit, q)))))
    own = F.try_element_at(known, F.col("lang"))
    return (
        F.when(F.col("lang").isNull(), nearest(shares, list(references.values())))
        .when(own.isNotNull(), jensen_shannon(F.col(shares), own))
        .otherwise(otherwise)
    )


def nearest(p: str, references: list[list[float]]) -> Column:
    """Distance of a histogram column from the nearest reference."""
    return F.array_min(F.transform(F.array(*(F.array(*map(F.lit, q)) for q in references)), lambda q: jensen_shannon(F.col(p), q)))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Distance between two histograms."""

    def part(x: Column, y: Column) -> Column:
        m = (x + y) / 2
        return F.when(x > 0, x * F.log2(x / m)).otherwise(0.0) + F.when(y > 0, y * F.log2(y / m)).otherwise(0.0)

    total = F.aggregate(F.zip_with(p, q, part), F.lit(0.0), lambda a, x: a + x)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def _too_far(distance: str, most: float) -> Column:
    return F.col(distance) * F.col(distance) > F.lit(most**2) + F.lit(CHANCE) / F.greatest(F.col("n_words"), F.lit(1))


def quality_rules(
    docs: DataFrame,
    max_class_distance: float = MAX_CLASS_DISTANCE,
    max_word_distance: float = MAX_WORD_DISTANCE,
    min_chars: int = MIN_CHARS,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """One row per document of ``docs`` (``doc_id, text, lang``) with its counts and verdict.

    Columns: ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, class_distance, word_distance``. Common words are only compared for languages
    with a word list and references. In a corpus too small for any reference only the base rules count.
    Null and empty texts have counts of 0 and are refused as too short; repeated rows are judged one by one.
    """
    stats = materialize(document_statistics(docs, ["doc_id", "lang"]))
    shares = histograms(stats)
    references, overall = language_references(shares)
    unknown = F.lit(None).cast("double")
    rare = unknown if overall is None else jensen_shannon(one_alphabet(F.col("class_shares")), one_alphabet(F.array(*map(F.lit, overall))))
    class_distance = from_own("class_shares", {lang: c for lang, (c, _) in references.items()}, rare)
    word_distance = from_own("word_shares", {lang: w for lang, (_, w) in references.items() if lang in COMMON_WORDS}, unknown)
    class_failed = (F.col("word_chars") >= min_chars) & _too_far("class_distance", max_class_distance)
    word_failed = (F.col("n_words") >= min_words) & _too_far("word_distance", max_word_distance)
    return (
        shares.withColumn("base_failed", base_failed())
        .withColumn("class_distance", class_distance)
        .withColumn("word_distance", word_distance)
        .withColumn("kept", ~(F.col("base_failed") | F.coalesce(class_failed, F.lit(False)) | F.coalesce(word_failed, F.lit(False))))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "base_failed", "kept", "class_distance", "word_distance",
        )
    )
