"""Licence scan by canonical digests, in Spark expressions only.

A text and every known licence are brought to one canonical form: lower case, equivalent
spellings made equal, everything but letters and digits turned into single spaces, so that it
doesn't matter where lines break. Titles and copyright notices before the licence differ from copy
to copy and are left out. Equal forms have equal SHA-256 digests, so finding a licence is a hash
join of a digest with the small table of known ones. A whole text is looked up as it is,
and so is each of its lines, which finds one-line licence notices inside other texts.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterflow.runtime import small

# What follows this line in a licence explains how to apply it; copies often leave that out.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def full_texts() -> list[tuple[str, str]]:
    """``(SPDX identifier, text)`` of the files in ``licence_texts``; what follows ``_`` in a name tells variants apart."""
    found = sorted(files("clusterflow.llm").joinpath("licence_texts").iterdir(), key=lambda x: x.name)
    texts = [(x.name.removesuffix(".txt").split("_")[0], x.read_text("utf-8")) for x in found if x.name.endswith(".txt")]
    ended = [(name, text.partition(END_OF_TERMS)) for name, text in texts]
    return texts + [(name, f"{terms}{last}") for name, (terms, *ends) in ended for last in (ends[0], "") if ends[0]]


# Known texts by SPDX identifier: licences in full and the usual one-line notices.
KNOWN_LICENCES = [
    *full_texts(),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
]

# Spellings that licence texts use for the same word.
EQUIVALENT_SPELLINGS = {"licence": "license", "licenced": "licensed", "sub license": "sublicense", "non infringement": "noninfringement", "v2": "version 2", "v3": "version 3"}

# Copyright notices at the start of a text: as single lines, or up to the end of their paragraphs.
_NOTICE = r"\s*+[^\p{L}\p{N}\n]*+(?:copyright\b|\(c\)|©|all rights reserved)"
COPYRIGHT_LINES = rf"(?i)\A(?:{_NOTICE}[^\n]*+(?:\n|\z))++"
COPYRIGHT_PARAGRAPHS = rf"(?i)\A(?:{_NOTICE}[^\n]*+(?:\n(?![^\p{{L}}\p{{N}}\n]*+(?:\n|\z))[^\n]++)*+)++"
# A first line that only names the licence, with its version there or on the next line. More
# text has to follow, or else it is a notice.
TITLE = r"(?i)\A[^\p{L}\p{N}]*+(?![^\n]*\bunder\b)(?:[\p{L}\p{N}.\"'-]+[ \t]+){1,6}licen[cs]e\b[^\n]{0,40}\n(?:\s*version [^\n]{0,40}\n)?(?=[^\p{L}\p{N}]*+[\p{L}\p{N}])"


def canonical(text: Column) -> Column:
    """The canonical form; an empty string if there is nothing but punctuation."""
    # Two spaces between words, so that each word has one of its own on either side.
    form = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", "  "), F.lit(" "))
    for spelling, usual in EQUIVALENT_SPELLINGS.items():
        form = F.replace(form, *(F.lit(f" {words} ".replace(" ", "  ")[1:-1]) for words in (spelling, usual)))
    return F.trim(F.replace(form, F.lit("  "), F.lit(" ")))


def without_heads(text: Column) -> Column:
    """A text as it is, without its title, and also without the copyright notices at its start, each form once.

    A notice may end with its line or with its paragraph, so there are up to four forms.
    """
    named = F.regexp_replace(text, TITLE, "")
    return F.array_distinct(F.array(text, named, F.regexp_replace(named, COPYRIGHT_LINES, ""), F.regexp_replace(named, COPYRIGHT_PARAGRAPHS, "")))


def known_digests(spark: SparkSession, licences: list[tuple[str, str]]) -> DataFrame:
    """``(digest, licence)`` of the given texts; equal canonical texts keep the smallest name."""
    table = spark.createDataFrame(licences, "licence string, known string")
    bodies = table.select("licence", F.explode(without_heads(F.col("known"))).alias("body"))
    forms = bodies.select("licence", canonical(F.col("body")).alias("form")).filter("form != ''")
    return forms.groupBy(F.sha2("form", 256).alias("digest")).agg(F.min("licence").alias("licence"))


def scan_licences(docs: DataFrame, licences: list[tuple[str, str]] = KNOWN_LICENCES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the licence that its whole text is, and those its lines name.

    ``licence`` is null unless the whole text equals a known one in canonical form.
    ``notices`` lists, sorted and each once, the licences that single lines equal. Null and
    empty texts have neither. Other columns of ``docs`` are ignored. Ids are taken as unique.
    """
    known = small(known_digests(docs.sparkSession, licences))
    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    lines = F.filter(F.split("_text", "\n"), lambda x: F.length(x) > 1)
    parts = F.transform(lines, lambda x: F.struct(F.lit(False).alias("whole"), x.alias("part")))
    whole = F.transform(without_heads(F.col("_text")), lambda x: F.struct(F.lit(True).alias("whole"), x.alias("part")))
    found = (
        texts.select("_id", F.explode(F.concat(whole, parts)).alias("p"))
        .select("_id", "p.whole", F.sha2(canonical(F.col("p.part")), 256).alias("digest"))
        .join(known, "digest")
        .groupBy("_id")
        .agg(
            F.min(F.when(F.col("whole"), F.col("licence"))).alias("licence"),
            F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("licence")))).alias("notices"),
        )
    )
    return docs.select(F.col(id_col).alias("_id")).join(found, "_id", "left").select(
        F.col("_id").alias(id_col), "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")
    )
