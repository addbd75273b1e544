"""Running (prefix) aggregates that never put a whole group in one task.

A running total per key in arrival order is naturally
``agg.over(Window.partitionBy(key).orderBy(seq))``, but that sends every row
of a key to one task, and without a key (a global running maximum such as the
shared watermark) every row of the table. Here the order column is cut into
buckets of about ``rows_per_bucket`` rows:

1. inside each (key, bucket) a window computes the local running value;
2. a small table of per-(key, bucket) totals gets an exclusive running
   combine over buckets: the carry from all earlier buckets;
3. the carry is joined back and combined with the local value.

Step 1 shuffles the rows once on (key, bucket). Step 2 is a plain grouped
aggregate of the same input, combined map-side, so only one row per (key,
bucket) and input partition is shuffled for it. Without a key the carry table
has one row per bucket, at most ``max_buckets`` rows, and is broadcast. A hot
key is split into as many tasks as it has buckets.

Bucket widths come from the order column's range and row count: buckets hold
about ``rows / (4 * parallelism)`` rows, at least ``MIN_ROWS_PER_BUCKET`` and
at most ``DEFAULT_ROWS_PER_BUCKET``, and there are never more than
``max_buckets`` of them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BUCKET = 2_000_000
MIN_ROWS_PER_BUCKET = 20_000
DEFAULT_MAX_BUCKETS = 100_000


@dataclass(frozen=True)
class Bucketing:
    """Equal-width buckets of an integer order column.

    Values outside the planned range go to one bucket below and one above it,
    so a few far values do not stretch the others' buckets.
    """

    origin: int
    width: int
    last: int | None = None

    def column(self, order: str | Column) -> Column:
        c = F.col(order) if isinstance(order, str) else order
        b = F.floor((c - F.lit(self.origin)) / F.lit(self.width)).cast("long")
        if self.last is None:
            return b
        return F.greatest(F.lit(-1).cast("long"), F.least(F.lit(self.last + 1).cast("long"), b))


def plan_buckets(
    df: DataFrame,
    order: str,
    rows_per_bucket: int | None = None,
    max_buckets: int = DEFAULT_MAX_BUCKETS,
) -> Bucketing:
    """Choose a bucket width for ``order`` from the range that holds all but the
    outermost thousandths of its values, and its row count.

    One small aggregate over the single column (partial aggregation, no
    shuffle of rows). The width keeps both the bucket count and the expected
    rows per bucket bounded. Without ``rows_per_bucket`` the size follows the
    session's parallelism (see the module notes).
    """
    row = df.agg(F.percentile_approx(order, [0.001, 0.999], 10_000).alias("q"), F.count(order).alias("n")).first()
    lo, hi = row["q"] or (None, None)
    if rows_per_bucket is None:
        rows_per_bucket = bucket_rows_for(row["n"] or 0, df.sparkSession.sparkContext.defaultParallelism)
    plan = buckets_from_stats(lo, hi, row["n"], rows_per_bucket, max_buckets)
    return plan if lo is None else Bucketing(plan.origin, plan.width, (int(hi) - int(lo)) // plan.width)


def bucket_rows_for(rows: int, parallelism: int) -> int:
    """Rows per bucket for ``rows`` rows on ``parallelism`` task slots."""
    target = math.ceil(rows / max(4 * int(parallelism), 1))
    return min(DEFAULT_ROWS_PER_BUCKET, max(MIN_ROWS_PER_BUCKET, target))


def buckets_from_stats(
    lo: int | None,
    hi: int | None,
    n: int,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    max_buckets: int = DEFAULT_MAX_BUCKETS,
) -> Bucketing:
    """Bucket width from the order column's min, max and row count."""
    if lo is None or not n:
        return Bucketing(0, 1)
    span = int(hi) - int(lo) + 1
    by_rows = math.ceil(span * rows_per_bucket / max(int(n), 1))
    by_count = math.ceil(span / max_buckets)
    return Bucketing(int(lo), max(1, by_rows, by_count))


_LOCAL = {
    "sum": lambda c: F.sum(c),
    "count": lambda c: F.count(c),
    "max": lambda c: F.max(c),
    "min": lambda c: F.min(c),
}
# How bucket totals combine into a carry, and how carry meets the local value.
_CARRY = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}


def _combine(op: str, local: Column, carry: Column) -> Column:
    if op in ("sum", "count"):
        return F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0))
    if op == "max":
        return F.greatest(local, carry)
    return F.least(local, carry)


def running_aggregates(
    df: DataFrame,
    aggs: dict[str, tuple[str, Column | str]],
    order: list[str],
    bucketing: Bucketing,
    partition_by: tuple[str, ...] = (),
    exclusive: bool = False,
) -> DataFrame:
    """Add running aggregates over ``order`` within ``partition_by``.

    ``aggs`` maps an output column to ``(op, column)`` with op one of sum,
    count, max, min. ``exclusive`` excludes the current row (rows before it
    only); ties in ``order`` follow an arbitrary but fixed row order, as
    ``rowsBetween`` does. ``bucketing`` applies to ``order[0]``, which must be
    an integer column that never decreases along ``order``.
    """
    b = "_bucket"
    d = df.withColumn(b, bucketing.column(order[0]))
    keys = [*partition_by, b]
    w = Window.partitionBy(*keys).orderBy(*order)
    incl = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    frame = w.rowsBetween(Window.unboundedPreceding, -1) if exclusive else incl
    cols = {name: (F.col(c) if isinstance(c, str) else c) for name, (_, c) in aggs.items()}
    local = d.select(
        "*",
        *[_LOCAL[op](cols[name]).over(frame).alias(f"_local_{name}") for name, (op, _) in aggs.items()],
    )
    # Bucket totals: a grouped aggregate of the input, combined map-side, so
    # only partial totals are shuffled for them.
    totals = d.groupBy(*keys).agg(
        *[_LOCAL[op](cols[name]).alias(f"_total_{name}") for name, (op, _) in aggs.items()]
    )
    wb = Window.partitionBy(*partition_by).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *keys,
        *[_CARRY[op](f"_total_{name}").over(wb).alias(f"_carry_{name}") for name, (op, _) in aggs.items()],
    )
    if not partition_by:
        # One row per bucket, at most max_buckets rows: a bounded broadcast.
        carry = F.broadcast(carry)
    joined = local.join(carry, on=keys, how="left")
    out = joined.select(
        *df.columns,
        *[
            _combine(op, F.col(f"_local_{name}"), F.col(f"_carry_{name}")).alias(name)
            for name, (op, _) in aggs.items()
        ],
    )
    return out
