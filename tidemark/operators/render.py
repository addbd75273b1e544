"""Text renderings of results in the project's display formats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _s(c: str) -> Column:
    return F.col(c).cast("string")


def word_count_lines(df: DataFrame) -> DataFrame:
    """``{word} -> {count}``"""
    return df.select(F.concat(F.col("word"), F.lit(" -> "), _s("count")).alias("line"))


def placement_lines(df: DataFrame) -> DataFrame:
    """``{token}: rebalance -> subtask {i}, keyBy -> subtask {j}``"""
    return df.select(
        F.concat(
            F.col("token"), F.lit(": rebalance -> subtask "), _s("rebalance_partition"),
            F.lit(", keyBy -> subtask "), _s("key_partition"),
        ).alias("line")
    )


def window_line(prefix: str = "") -> Column:
    """``WINDOW [{start}s, {end}s) key={key} count={n} sum={sum} max={max} events=[t1, t2]``"""
    return F.concat(
        F.lit("WINDOW ["), _s("window_start"), F.lit("s, "), _s("window_end"), F.lit("s) key="),
        F.col("key"), F.lit(" count="), _s("count"), F.lit(" sum="), _s("sum"),
        F.lit(" max="), _s("max"), F.lit(" events=["),
        F.array_join(F.transform("events", lambda x: x.cast("string")), ", "), F.lit("]"),
    )


def window_lines(df: DataFrame) -> DataFrame:
    return df.select(window_line().alias("line"))


def late_line() -> Column:
    """``LATE event key={key} time={t}s value={value} (side output)``"""
    return F.concat(
        F.lit("LATE event key="), F.col("key"), F.lit(" time="), _s("t"), F.lit("s value="),
        _s("value"), F.lit(" (side output)"),
    )


def late_data_lines(df: DataFrame) -> DataFrame:
    """Window rows and late rows of the late-data job as one text result."""
    return df.select(
        F.when(F.col("kind") == "late", late_line()).otherwise(window_line()).alias("line")
    )


def two_decimals(total: str, count: str) -> Column:
    """``total / count`` rounded half away from zero to two decimals, in exact
    integer arithmetic, printed with '.' whatever the locale."""
    a = F.abs(F.col(total)).cast("decimal(38,0)")
    c = F.col(count).cast("decimal(38,0)")
    twice, over = a * 200 + c, c * 2
    hundredths = ((twice - F.pmod(twice, over)) / over).cast("bigint")  # exact: the remainder is gone
    whole = ((hundredths - F.pmod(hundredths, F.lit(100))) / 100).cast("bigint").cast("string")
    frac = F.lpad(F.pmod(hundredths, F.lit(100)).cast("string"), 2, "0")
    sign = F.when(F.col(total) < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, whole, F.lit("."), frac)


def running_average_lines(df: DataFrame) -> DataFrame:
    """``{key}: value={value} -> count={n} sum={sum} avg={avg}``, avg rounded
    half up to two decimals with '.' whatever the locale."""
    return df.select(
        F.concat(
            F.col("key"), F.lit(": value="), _s("value"), F.lit(" -> count="), _s("count"),
            F.lit(" sum="), _s("sum"), F.lit(" avg="), two_decimals("sum", "count"),
        ).alias("line")
    )


def route_lines(df: DataFrame) -> DataFrame:
    """One line per routed token naming its route."""
    return df.select(
        F.when(F.col("route") == "valid", F.concat(F.lit("VALID (main output): "), _s("number")))
        .when(F.col("route") == "negative", F.concat(F.lit("NEGATIVE (side output): "), _s("number")))
        .otherwise(F.concat(F.lit("INVALID (side output): '"), F.col("token"), F.lit("' is not a number")))
        .alias("line")
    )
