"""Where records land: round-robin spreading and partitioning by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _check(n: int) -> int:
    if n is None or int(n) < 1:
        raise ValueError(f"partitions must be >= 1, got {n!r}")
    return int(n)


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Spread rows round-robin over ``n`` partitions."""
    return df.repartition(_check(n))


def partition_by_key(df: DataFrame, n: int, key: str) -> DataFrame:
    """Send equal keys to the same one of ``n`` partitions."""
    return df.repartition(_check(n), key)


def hash_partition_of(key: str | Column, n: int) -> Column:
    """The partition Spark's hash partitioner gives ``key`` among ``n``:
    ``pmod(murmur3(key), n)``. Lets a report name a row's key partition
    without moving the row."""
    return F.pmod(F.hash(key), F.lit(_check(n)))


_ROW_BITS = 33  # monotonically_increasing_id: partition id above, row number below


def round_robin_partition_of(n: int) -> Column:
    """The partition a round-robin spread over ``n`` partitions gives a row.

    Each input partition deals its rows in turn to ``n`` outputs, starting at
    an offset of its own, as Spark's round-robin partitioner does (it picks
    the start at random). Every output gets ``rows / n`` rows give or take
    one per input partition. Computed as a column, so no row moves; needs a
    batch DataFrame (row numbers are not available on streams).
    """
    n = _check(n)
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    start = F.pmod(F.hash(F.spark_partition_id()), F.lit(n))
    return F.pmod(row + start, F.lit(n)).cast("int")


def tag_placement(df: DataFrame, n: int, key: str, move_rows: bool = False) -> DataFrame:
    """Add ``rebalance_partition`` (partition under round-robin spreading) and
    ``key_partition`` (the hash partition of ``key``).

    By default both are computed as columns and the rows stay where they
    are, so the report costs no shuffle however large the input and however
    small ``n``. ``move_rows`` performs a real ``repartition(n)`` and reads
    the partition id instead; streams use it, one micro-batch at a time.
    """
    if move_rows:
        spread = rebalance(df, n).withColumn("rebalance_partition", F.spark_partition_id())
    else:
        spread = df.withColumn("rebalance_partition", round_robin_partition_of(n))
    return spread.withColumn("key_partition", hash_partition_of(key, n).cast("int"))
