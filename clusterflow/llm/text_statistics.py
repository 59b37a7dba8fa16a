"""Statistics of whole texts that quality rules and quality models share."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from clusterflow.llm.words import map_rows, words

# Very common words of each language that a reference can be built for.
COMMON_WORDS = {
    "de": ["der", "die", "das", "und", "in", "zu", "den", "von", "mit", "ist", "des", "im", "dem", "nicht", "ein", "eine", "als", "auch", "es", "an"],
    "en": ["the", "of", "and", "to", "a", "in", "is", "it", "for", "that", "on", "as", "with", "was", "be", "by", "at", "are", "this", "from"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "del", "se", "las", "por", "un", "para", "con", "no", "una", "su", "al", "es"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans", "a", "par", "plus", "au", "sur"],
}
COMMON = sorted({w for some in COMMON_WORDS.values() for w in some})

# Character classes by the bytes of UTF-8; "other" is everything outside ASCII.
CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".,;:'\"-()",
    "call": b"!?",
    "symbol": b"#*$%&|<>@[\\]^_`{}~+=/",
}
SYMBOLS = b"#*$%&|<>"

SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long, "
    "n_distinct_words long, classes array<long>, common array<long>"
)

_IN_CLASS = np.array([[b in some for b in range(256)] for some in CLASSES.values()] + [[b >= 0xC0 for b in range(256)]], dtype=np.int64)
_COMMON = [w.encode() for w in COMMON]


def repeated_words(found: list[bytes], length: int = 3) -> int:
    """Words inside runs of ``length`` words that occur twice or more in the text."""
    runs = list(zip(*(found[i:] for i in range(length)), strict=False))
    seen = Counter(runs)
    if len(seen) == len(runs):
        return 0
    covered = end = 0
    for at, run in enumerate(runs):
        if seen[run] > 1:
            covered += at + length - max(at, end)
            end = at + length
    return covered


def statistics(text: str | None) -> tuple:
    """The values of ``SCHEMA`` for one text; all 0 for a null or empty one."""
    data = (text or "").encode()
    found = data.split()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    spaces = int(counts[9:14].sum() + counts[32])
    continued = int(counts[0x80:0xC0].sum())
    lines = [x for x in data.split(b"\n") if x and not x.isspace()]
    each = Counter(found)
    return (
        len(found),
        len(data) - continued - spaces,
        int(counts[list(SYMBOLS)].sum()),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(found),
        len(each),
        (_IN_CLASS @ counts).tolist(),
        [each[w] for w in _COMMON],
    )


def document_statistics(docs: DataFrame, columns: list[str], text_col: str = "text") -> DataFrame:
    """``columns`` of every document with the statistics of its whole text."""

    def rows(source: Iterator[tuple]) -> Iterator[tuple]:
        for *kept, text in source:
            yield (*kept, *statistics(text))

    kinds = dict(docs.dtypes)
    schema = ", ".join(f"`{c}` {kinds[c]}" for c in columns)
    return map_rows(docs, [*columns, text_col], rows, f"{schema}, {SCHEMA}")
