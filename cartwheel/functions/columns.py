"""Column expressions reused across operators.

All helpers return built-in Spark expressions, so the plans they appear in
stay inside whole-stage code generation; none of them calls into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 code points Python's str.isspace() accepts, i.e. what counts as outer
# white space when cleaning text: U+0009..U+000D, U+001C..U+001F, U+0020,
# U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def as_timestamp(value: str | dt.datetime | Column) -> Column:
    """A TIMESTAMP_NTZ literal (or pass a column through)."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    # As text, since a Python datetime literal would pass through the machine's time zone.
    return F.lit(value.isoformat(" ")).cast("timestamp_ntz")


def micros(ts: str) -> Column:
    """Microseconds from 1970 to a TIMESTAMP_NTZ, whatever the session's zone."""
    since = F.col(ts) - F.lit("1970-01-01").cast("timestamp_ntz")
    part = lambda unit: F.extract(F.lit(unit), since)
    minutes = (part("DAY").cast("long") * 24 + part("HOUR")) * 60 + part("MINUTE")
    return minutes * 60_000_000 + (part("SECOND") * 1_000_000).cast("long")


def in_trailing_window(ts: Column | str, as_of, length: str) -> Column:
    """ts > as_of - length, with no upper bound: later rows still count.

    `length` is an interval literal such as '24 hours'. With a literal as_of
    the bound folds to a constant, so the comparison reaches the Parquet scan
    as a pushed filter.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ts > (as_of_column(as_of) - F.expr(f"INTERVAL {length}"))


def as_of_column(as_of) -> Column:
    return as_timestamp(as_of)


def is_exactly(col: Column | str, value: str) -> Column:
    """Exact, case- and space-sensitive equality that is false (not null) on null."""
    col = F.col(col) if isinstance(col, str) else col
    return F.coalesce(col == F.lit(value), F.lit(False))


def round_half_even(col: Column | str, digits: int = 2) -> Column:
    """Round a double to `digits` decimals, ties to even (3.125 -> 3.12)."""
    col = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** digits)
    return F.rint(col.cast("double") * F.lit(scale)) / F.lit(scale)


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator as a double; null when the denominator is 0."""
    return exact_ratio(numerator, denominator) * F.lit(100.0)


def sanitize_text(col: Column | str, max_length: int = 255) -> Column:
    """Clean text for storage, in this order: null to '', drop NUL characters,
    keep the first `max_length` characters, strip outer white space."""
    col = F.col(col) if isinstance(col, str) else col
    no_nul = F.replace(F.coalesce(col, F.lit("")), F.lit("\x00"), F.lit(""))
    cut = F.substring(no_nul, 1, max_length)
    return F.btrim(cut, F.lit(WHITESPACE_CHARS))
