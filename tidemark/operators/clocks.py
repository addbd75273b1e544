"""Keys whose clocks run ahead and make other keys' readings late.

All keys share one watermark, so one fast clock closes everybody's windows. A
late reading is put down to another key if it would be on time without that
key, that is, if only this key had sent times large enough to close the window.

Two running values decide it: the largest earlier time with the key that leads
with it, and the largest earlier time of all other keys. The second one needs
no pass for each key. Whenever a reading does not extend the leader's own
lead, the smaller of its time and the leading time stands for a key that comes second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.watermark import closed_before
from tidemark.operators.windows import tumbling
from tidemark.plans.prefix import Bucketing, plan_buckets, running_aggregates
from tidemark.sources.sink import work_dir


def fast_clock_keys(readings: DataFrame, size: int = 10, delay: int = 3, bucketing: Bucketing | None = None) -> DataFrame:
    """(key, late_readings, late_keys) for every key of ``readings`` (seq, key, t)
    that alone makes readings of other keys late in tumbling windows."""
    work_dir(readings.sparkSession)
    bucketing = bucketing or plan_buckets(readings, "seq")
    c = F.col
    d = running_aggregates(readings.select("seq", "key", "t"), {"first": ("max", F.struct("t", "key"))}, ["seq"], bucketing, exclusive=True)
    d = d.select("seq", "key", "t", c("first.t").alias("m"), c("first.key").alias("leader")).checkpoint()
    others = F.when(c("key") != c("leader"), F.least("t", "m"))
    d = tumbling(running_aggregates(d, {"m_others": ("max", others)}, ["seq"], bucketing, exclusive=True), size)
    late = lambda m: closed_before(c("window_end"), c(m), delay)
    harmed = d.where((c("key") != c("leader")) & late("m") & ~late("m_others"))
    # Counted by harmed key first, so a leader that harms many readings is no hot group.
    by_key = harmed.groupBy("leader", "key").agg(F.count(F.lit(1)).alias("n"))
    return by_key.groupBy(c("leader").alias("key")).agg(F.sum("n").alias("late_readings"), F.count(F.lit(1)).alias("late_keys"))
