"""Column expressions for the text rules of the project.

All functions return Spark Columns, so they run inside whole-stage codegen on
the executors; nothing here calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One character of Unicode white space: Java's whitespace set, every Unicode
# space separator (U+00A0, U+2007, U+202F, U+3000 ...) and NEL (U+0085).
WHITESPACE_CLASS = r"[\p{javaWhitespace}\p{Z}\x{0085}]"

# Leading or trailing white space of a field.
_TRIM_PATTERN = rf"\A{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z"

# An optional sign followed by ASCII digits only.
SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"

# Token separators: runs of commas and ASCII white space
# (space, tab, LF, VT, FF, CR).
TOKEN_SEPARATORS = r"[,\t\n\x0B\f\r ]+"

# Word separators: anything that is not an ASCII letter, digit or underscore.
WORD_SEPARATORS = r"[^A-Za-z0-9_]+"

# Event times accepted by the readings parser: years 1 to 9999.
MIN_EVENT_SECONDS = -62135596800
MAX_EVENT_SECONDS = 253402300799


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space (tab, CR, U+3000 ...).

    Spark's ``trim`` only removes ASCII spaces, so a regex is used instead.
    """
    return F.regexp_replace(col_of(c), _TRIM_PATTERN, "")


def is_blank(c: Column | str) -> Column:
    """True when the text is empty or only Unicode white space."""
    return col_of(c).rlike(rf"\A{WHITESPACE_CLASS}*\z")


def strict_long(c: Column | str) -> Column:
    """Parse sign-plus-ASCII-digits text as a 64-bit integer, else null.

    ``try_cast`` alone would accept forms such as surrounding spaces; the
    regex guard keeps exactly ``[+-]?[0-9]+`` and the cast nulls overflows.
    """
    c = col_of(c)
    return F.when(c.rlike(SIGNED_DIGITS), c.try_cast("bigint"))


def strict_int(c: Column | str) -> Column:
    """Parse sign-plus-ASCII-digits text as a 32-bit integer, else null."""
    c = col_of(c)
    return F.when(c.rlike(SIGNED_DIGITS), c.try_cast("int"))


def event_seconds(c: Column | str) -> Column:
    """Parse an event time in whole epoch seconds within years 1 to 9999."""
    v = strict_long(c)
    return F.when(v.between(MIN_EVENT_SECONDS, MAX_EVENT_SECONDS), v)


def token_array(line: Column | str) -> Column:
    """Tokens of a line: split at runs of commas and ASCII white space, then
    drop pieces that are empty or only Unicode white space. Case is kept."""
    pieces = F.split(col_of(line), TOKEN_SEPARATORS, -1)
    return F.filter(pieces, lambda p: ~is_blank(p))


def word_array(line: Column | str) -> Column:
    """Words of a line: full Unicode lower-casing, then split at every
    character that is not an ASCII letter, digit or underscore."""
    pieces = F.split(F.lower(col_of(line)), WORD_SEPARATORS, -1)
    return F.filter(pieces, lambda p: p != F.lit(""))


def floor_to(t: Column | str, size: int) -> Column:
    """Largest multiple of ``size`` not above ``t`` (true floor for negatives)."""
    t = col_of(t)
    return t - F.pmod(t, F.lit(int(size)))


def hour_of(ts: Column | str) -> Column:
    """Timestamp truncated to the hour in UTC, independent of the session zone."""
    secs = F.unix_seconds(col_of(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))
