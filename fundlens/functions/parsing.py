"""Parsing of the raw text columns with Spark built-ins only.

Raw fund files deliver dates and numbers as text. Parsing stays inside the
JVM (``try_to_date``, regular expressions, ``try_cast``) so it is codegen'd
and needs no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date layouts of the raw files. Single-letter day/month fields accept one or
# two digits, so zero padding is optional.
DAY_FIRST = "d/M/yyyy"
MONTH_FIRST = "M/d/yyyy"
ISO = "yyyy-M-d"

# A plain signed decimal: digits with an optional fraction, or a bare fraction.
_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c, fmt: str) -> Column:
    """Trimmed text -> DateType with ``fmt``; null or invalid text gives null.

    Invalid calendar dates such as 31/2/2020 are rejected (strict resolver).
    The format is checked against the whole string, so trailing junk fails.
    """
    text = F.trim(_col(c))
    return F.try_to_date(text, fmt)


def parse_day_first(c) -> Column:
    return parse_date(c, DAY_FIRST)


def parse_month_first(c) -> Column:
    return parse_date(c, MONTH_FIRST)


def parse_iso(c) -> Column:
    return parse_date(c, ISO)


def _decimal_or_null(text: Column) -> Column:
    """``text`` as a double when it is a plain signed decimal, else null.

    A character check (digits, one sign, a point) rules out exponents,
    ``NaN`` and ``Infinity``, which a cast alone would accept; ``try_cast``
    then rejects misplaced signs or points. No regular expression runs per row.
    """
    others = F.translate(text, "0123456789+-.", "")
    value = text.try_cast("double")
    return F.when((F.length(text) > 0) & (F.length(others) == 0), value)


def strict_number(c) -> Column:
    """Whole trimmed text must be a decimal number (no commas), else null."""
    return _decimal_or_null(F.trim(_col(c)))


def clean_number(c) -> Column:
    """Trim, drop grouping commas, then require a whole decimal number.

    This is how monthly returns, assets and reported assets are read: text
    such as ``NA``, ``n/a``, ``R`` or an empty string becomes null, while
    sentinel numbers such as ``-99`` or ``0`` stay numbers.
    """
    return _decimal_or_null(F.translate(F.trim(_col(c)), ",", ""))


def lenient_number(c) -> Column:
    """Trim, drop grouping commas and take the leading signed decimal, else null."""
    text = F.regexp_replace(F.trim(_col(c)), ",", "")
    lead = F.regexp_extract(text, "^(" + _DECIMAL + ")", 1)
    return F.when(lead != "", lead.try_cast("double"))


def finite_or_null(c) -> Column:
    """NaN and +/-Infinity become null; other values pass through."""
    x = _col(c)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)
