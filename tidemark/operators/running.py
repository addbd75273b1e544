"""Keyed running aggregates in arrival order.

Running counts and sums per key are two-level prefix scans (see
:mod:`tidemark.plans.prefix`), so a key holding a large share of the rows is
spread over as many tasks as it has order buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.plans.prefix import Bucketing, plan_buckets, running_aggregates


def running_average(
    pairs: DataFrame,
    key: str = "key",
    value: str = "value",
    order: str = "seq",
    bucketing: Bucketing | None = None,
) -> DataFrame:
    """One row per pair with the key's running ``count``, ``sum`` and ``avg``
    up to and including it, in ``order`` order."""
    if bucketing is None:
        bucketing = plan_buckets(pairs, order)
    d = running_aggregates(
        pairs,
        {"count": ("count", F.lit(1)), "sum": ("sum", F.col(value).cast("long"))},
        [order],
        bucketing,
        partition_by=(key,),
    )
    return d.withColumn("avg", F.col("sum") / F.col("count"))


def final_average(pairs: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Final keyed state: count, sum and average of all values per key."""
    return pairs.groupBy(key).agg(
        F.count(F.lit(1)).alias("count"), F.sum(F.col(value).cast("long")).alias("sum")
    ).withColumn("avg", F.col("sum") / F.col("count"))


def rolling_count(
    items: DataFrame,
    key: str,
    order: list[str],
    bucketing: Bucketing | None = None,
) -> DataFrame:
    """Add ``count``: occurrences of the row's ``key`` up to and including it
    in ``order``. Rows equal in ``order`` get distinct consecutive counts."""
    if bucketing is None:
        bucketing = plan_buckets(items, order[0])
    return running_aggregates(
        items, {"count": ("count", F.lit(1))}, order, bucketing, partition_by=(key,)
    )


def final_count(items: DataFrame, key: str) -> DataFrame:
    """Final occurrences per ``key`` (map-side combined before the shuffle)."""
    return items.groupBy(key).agg(F.count(F.lit(1)).alias("count"))
