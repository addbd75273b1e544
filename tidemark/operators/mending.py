"""Repairs for rejected reading lines with known, harmless faults.

Three faults are mended together: further fields after the value, decimal
digits of other scripts in the time and the value, and times in milliseconds.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import MAX_EVENT_SECONDS, MIN_EVENT_SECONDS, strict_int, strict_long, trim_ws

#: Every decimal digit beyond ASCII, and the ASCII digits of equal worth.
OTHER_DIGITS = "".join(c for c in map(chr, range(128, sys.maxunicode + 1)) if unicodedata.category(c) == "Nd")
ASCII_DIGITS = "".join(str(unicodedata.decimal(c)) for c in OTHER_DIGITS)


def mended_readings(rejects: DataFrame) -> DataFrame:
    """``rejects`` (seq, line, reason) with ``key``, ``t`` and ``value``; the last
    two are both set exactly if the line can be mended."""
    c = F.col
    parts = F.split("line", ",", -1)
    number = lambda i: F.translate(trim_ws(F.get(parts, F.lit(i))), OTHER_DIGITS, ASCII_DIGITS)
    d = rejects.select("seq", "line", "reason", trim_ws(F.get(parts, F.lit(0))).alias("key"), strict_long(number(1)).alias("time"), strict_int(number(2)).alias("value"))
    in_millis = c("time").between(MIN_EVENT_SECONDS * 1000, MAX_EVENT_SECONDS * 1000 + 999)
    t = F.when(c("time").between(MIN_EVENT_SECONDS, MAX_EVENT_SECONDS), c("time")).when(in_millis, F.floor(c("time") / 1000))
    return d.select("seq", "line", "reason", "key", t.alias("t"), "value")
