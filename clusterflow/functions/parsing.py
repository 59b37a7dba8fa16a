"""Strict text-to-number parsing as Spark column expressions."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent. No nan, inf, hex or blanks.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _unicode_digit_table() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII equivalent, built from the rule."""
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if cp >= 0x80 and unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _unicode_digit_table()


def finite_number(text: Column) -> Column:
    """Parse a trimmed cell as a finite double, or null if it is not a finite decimal number."""
    t = F.trim(text)
    value = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def typed_number(text: Column) -> Column:
    """Parse a number as typed by a person: surrounding white space and any Unicode decimal
    digits are accepted. Null if it is not a finite number."""
    t = F.translate(F.regexp_replace(text, r"^\s+|\s+$", ""), _DIGITS_FROM, _DIGITS_TO)
    return finite_number(t)


def whole_number(value: Column) -> Column:
    """True when a parsed number has no fractional part."""
    return value == F.floor(value)
