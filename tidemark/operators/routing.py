"""Three-way split of tokens into valid numbers, negative numbers and
non-numbers, computed in one pass as a ``route`` column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import strict_long

ROUTES = ("valid", "negative", "invalid")


def route_tokens(tokens: DataFrame, token: str = "token") -> DataFrame:
    """Add ``route`` and ``number``.

    A number is an optional sign and ASCII digits fitting in 64 bits (``007``,
    ``+5``, ``-0`` are numbers; ``1.5``, ``1e3``, other digit scripts and
    overflows are not). Non-numbers are 'invalid', numbers below zero
    'negative', the rest (zero included) 'valid'.
    """
    n = strict_long(token)
    route = F.when(n.isNull(), "invalid").when(n < 0, "negative").otherwise("valid")
    return tokens.select("*", route.alias("route"), n.alias("number"))


def write_routes(routed: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write each route to its own output folder (``route=valid`` ...) in a
    single pass over the input."""
    routed.write.mode(mode).partitionBy("route").parquet(path)
