"""Parsers that turn raw text lines into typed rows.

Each parser keeps every input row and adds a ``reason`` column that is null
for a row that parses and names the first rule it breaks otherwise, so one
scan serves both the typed table and the quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import (
    MAX_EVENT_SECONDS,
    MIN_EVENT_SECONDS,
    is_blank,
    strict_int,
    strict_long,
    token_array,
    trim_ws,
    word_array,
)

READING_COLUMNS = ["seq", "key", "t", "value"]
PAIR_COLUMNS = ["seq", "key", "value"]
REJECT_COLUMNS = ["seq", "line", "reason"]


def _fence(df: DataFrame) -> DataFrame:
    """Pass every column through a generator so filters stay above it.

    Catalyst pushes a filter below the projections that compute its columns
    and inlines their expressions, so a filter on ``reason`` would run every
    parse expression twice (filter, then projection). A filter cannot move
    below a generator on the columns it produces, so each expression is
    computed once per row (about three times faster on the line tables).
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def classify_readings(lines: DataFrame, line: str = "line") -> DataFrame:
    """Parse ``key,seconds,value`` lines.

    A line needs exactly three comma-separated fields, each trimmed of Unicode
    white space; the key may be empty, the time is a sign plus ASCII digits
    within years 1 to 9999 and the value a sign plus ASCII digits within the
    32-bit range. Adds ``key``, ``t``, ``value`` and ``reason`` (null, or the
    first failing rule: null, blank, fields, time, value).

    Each step is its own projection and refers to the previous one's columns,
    so the split, the trims and the casts run once per line.
    """
    keep = [F.col(c) for c in lines.columns]
    d = lines.select(*keep, F.split(F.col(line), ",", -1).alias("_parts"))
    d = d.select(
        *keep,
        F.size("_parts").alias("_n"),
        trim_ws(F.get("_parts", 0)).alias("key"),
        trim_ws(F.get("_parts", 1)).alias("_ts"),
        trim_ws(F.get("_parts", 2)).alias("_vs"),
    )
    d = d.select(*keep, "_n", "key", strict_long("_ts").alias("_t"), strict_int("_vs").alias("value"))
    d = d.select(
        *keep, "_n", "key",
        F.when(F.col("_t").between(MIN_EVENT_SECONDS, MAX_EVENT_SECONDS), F.col("_t")).alias("t"),
        "value",
    )
    reason = (
        F.when(F.col(line).isNull(), "null")
        .when(is_blank(line), "blank")
        .when(F.col("_n") != 3, "fields")
        .when(F.col("t").isNull(), "time")
        .when(F.col("value").isNull(), "value")
    )
    return _fence(d.select(*keep, "key", "t", "value", reason.alias("reason")))


def readings(lines: DataFrame) -> DataFrame:
    """Typed readings ``seq, key, t, value`` of the lines that parse."""
    return classify_readings(lines).where(F.col("reason").isNull()).select(*READING_COLUMNS)


def reading_rejects(lines: DataFrame) -> DataFrame:
    """Quarantine rows ``seq, line, reason`` of the lines that do not parse."""
    return classify_readings(lines).where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def classify_pairs(lines: DataFrame, line: str = "line") -> DataFrame:
    """Parse ``key,value`` lines.

    At least two comma-separated fields; the trimmed key must be non-empty and
    the trimmed value a sign plus ASCII digits within the 32-bit range; later
    fields are ignored. Adds ``key``, ``value`` and ``reason`` (null, or the
    first failing rule: null, blank, fields, key, value).
    """
    keep = [F.col(c) for c in lines.columns]
    d = lines.select(*keep, F.split(F.col(line), ",", -1).alias("_parts"))
    d = d.select(
        *keep,
        F.size("_parts").alias("_n"),
        trim_ws(F.get("_parts", 0)).alias("key"),
        trim_ws(F.get("_parts", 1)).alias("_vs"),
    )
    d = d.select(*keep, "_n", "key", strict_int("_vs").alias("value"))
    reason = (
        F.when(F.col(line).isNull(), "null")
        .when(is_blank(line), "blank")
        .when(F.col("_n") < 2, "fields")
        .when(F.col("key") == F.lit(""), "key")
        .when(F.col("value").isNull(), "value")
    )
    return _fence(d.select(*keep, "key", "value", reason.alias("reason")))


def pairs(lines: DataFrame) -> DataFrame:
    """Typed pairs ``seq, key, value`` of the lines that parse."""
    return classify_pairs(lines).where(F.col("reason").isNull()).select(*PAIR_COLUMNS)


def pair_rejects(lines: DataFrame) -> DataFrame:
    """Quarantine rows ``seq, line, reason`` of the key,value lines that fail."""
    return classify_pairs(lines).where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def tokens(lines: DataFrame, keep: tuple[str, ...] = ("seq",), line: str = "line") -> DataFrame:
    """One row per token: ``*keep, pos, token``; ``pos`` is 0-based among the
    line's tokens. A null line has no tokens."""
    return lines.select(*keep, F.posexplode(token_array(line)).alias("pos", "token"))


def words(
    lines: DataFrame, keep: tuple[str, ...] = ("doc_id", "line_no"), line: str = "line"
) -> DataFrame:
    """One row per word: ``*keep, pos, word`` with the project's word rules
    (full lower-casing, split at non ``[A-Za-z0-9_]``)."""
    return lines.select(*keep, F.posexplode(word_array(line)).alias("pos", "word"))
