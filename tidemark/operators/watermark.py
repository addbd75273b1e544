"""The shared, per-record watermark.

For every reading, ``m`` is the largest event time among readings that arrived
before it (smaller ``seq``), over all keys, and null for the first reading.
The watermark it meets is ``m - delay``. A window ``[start, end)`` is closed
to an arriving reading exactly when ``end <= m - delay``.

``m`` is a global exclusive running maximum in ``seq`` order. It is computed
with the two-level plan of :mod:`tidemark.plans.prefix`: buckets of ``seq``
are scanned in parallel and a broadcast carry of per-bucket maxima joins
them, so no task ever holds the whole table. Rows that fail to parse are
removed before this step and never move ``m``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.plans.prefix import Bucketing, plan_buckets, running_aggregates


def with_shared_max(
    df: DataFrame,
    order: str = "seq",
    time: str = "t",
    out: str = "m",
    bucketing: Bucketing | None = None,
) -> DataFrame:
    """Add ``out`` = largest ``time`` among rows with a smaller ``order``."""
    if bucketing is None:
        bucketing = plan_buckets(df, order)
    return running_aggregates(df, {out: ("max", time)}, [order], bucketing, exclusive=True)


def with_own_max(
    df: DataFrame,
    key: str = "key",
    order: str = "seq",
    time: str = "t",
    out: str = "m_own",
    bucketing: Bucketing | None = None,
) -> DataFrame:
    """Add ``out`` = largest ``time`` among earlier rows of the same key."""
    if bucketing is None:
        bucketing = plan_buckets(df, order)
    return running_aggregates(
        df, {out: ("max", time)}, [order], bucketing, partition_by=(key,), exclusive=True
    )


def closed_before(window_end: Column, m: Column, delay: int) -> Column:
    """True when the watermark ``m - delay`` has passed ``window_end``.

    False when ``m`` is null (nothing arrived before)."""
    return F.coalesce(m.isNotNull() & (window_end <= m - F.lit(int(delay))), F.lit(False))


def lag_behind(t: Column, m: Column) -> Column:
    """How far an event time lies behind the largest earlier time (0 if not)."""
    return F.when(m.isNotNull() & (m > t), m - t).otherwise(F.lit(0)).cast("long")
