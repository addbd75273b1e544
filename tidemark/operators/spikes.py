"""Readings far outside what their key has reported before.

The mean and the deviation of a key's earlier readings come from running
counts, sums and sums of squares, kept as whole numbers. So a reading exactly
on the limit is judged right, however close the values of a key lie together.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.plans.prefix import Bucketing, plan_buckets, running_aggregates

SPIKE_COLUMNS = ["seq", "key", "t", "value", "earlier", "mean", "sd"]
WIDE = "decimal(38,0)"


def value_spikes(readings: DataFrame, least_earlier: int = 30, limit: float | str = 3, bucketing: Bucketing | None = None) -> DataFrame:
    """The rows of ``readings`` (seq, key, t, value) more than ``limit`` population
    standard deviations from the mean of their key's earlier values.

    With n earlier values, sum s and sum of squares q, the test
    ``|value - mean| > limit * sd`` is ``(n * value - s)^2 > limit^2 * (n * q - s^2)``.
    Where these products pass 38 digits, floating-point numbers decide.
    """
    if least_earlier < 1 or Fraction(str(limit)) < 0:
        raise ValueError("least_earlier must be >= 1 and limit >= 0")
    c = F.col
    value = c("value").cast("decimal(10,0)")
    d = running_aggregates(
        readings.select("seq", "key", "t", "value"),
        {"earlier": ("count", F.lit(1)), "s": ("sum", value), "q": ("sum", (value * value).cast("decimal(20,0)"))},
        ["seq"], bucketing or plan_buckets(readings, "seq"), partition_by=("key",), exclusive=True)
    d = d.where(c("earlier") >= least_earlier)
    n, v, s, q = (x.cast(WIDE) for x in (c("earlier"), c("value"), c("s"), c("q")))
    far, spread = F.try_multiply(n, v) - s, F.try_subtract(F.try_multiply(n, q), F.try_multiply(s, s))
    ratio = Fraction(str(limit)) ** 2
    exact = F.try_multiply(F.try_multiply(far, far), F.lit(ratio.denominator).cast(WIDE)) > F.try_multiply(spread, F.lit(ratio.numerator).cast(WIDE))
    mean = c("s").cast("double") / c("earlier")
    rounded = F.greatest(c("q").cast("double") / c("earlier") - mean * mean, F.lit(0.0))
    sd = F.coalesce(F.sqrt(spread.cast("double")) / c("earlier"), F.sqrt(rounded))
    d = d.select("seq", "key", "t", "value", "earlier", mean.alias("mean"), sd.alias("sd"), exact.alias("exact"))
    return d.where(F.coalesce("exact", F.abs(c("value") - c("mean")) > float(limit) * c("sd"))).select(*SPIKE_COLUMNS)
