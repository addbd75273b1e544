"""Keys that fall silent while others go on reporting.

Time is event time: ``now`` is the largest time of all readings so far, and a
key is silent while its own largest time is more than a timeout behind ``now``.

No timer runs for each key. Both times only rise, so a key turns silent
between two of its readings exactly if ``now`` has passed its limit before the
second one, and only then the reading that took ``now`` past the limit is looked up,
among the readings that raised ``now`` at all. All running values
are two-level scans (:mod:`tidemark.plans.prefix`), so no key sits in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.watermark import with_own_max, with_shared_max
from tidemark.plans.prefix import Bucketing, plan_buckets, running_aggregates
from tidemark.sources.sink import work_dir

ALERT_COLUMNS = ["key", "last_t", "raised_seq", "cleared_seq"]


def silence_alerts(readings: DataFrame, timeout: int = 3600, bucketing: Bucketing | None = None) -> DataFrame:
    """One row per alert of ``readings`` (seq, key, t): the key's last time when
    it begins, and the readings that begin and end it (null if none ends it)."""
    if timeout < 0:
        raise ValueError("timeout must be >= 0")
    work_dir(readings.sparkSession)
    bucketing = bucketing or plan_buckets(readings, "seq")
    c = F.col
    d = with_own_max(with_shared_max(readings.select("seq", "key", "t"), bucketing=bucketing), bucketing=bucketing)
    was_silent = F.coalesce(c("m") - c("m_own") > timeout, F.lit(False))
    d = d.select("seq", "key", "m", F.greatest("m", "t").alias("now"), F.greatest("m_own", "t").alias("last_t"), was_silent.alias("was_silent"))
    d = d.withColumn("is_silent", c("now") - c("last_t") > timeout).checkpoint()

    # What the key's later readings bring: ``now`` before the next one, and the next one that ends an alert.
    back = d.withColumn("back", -c("seq"))
    back = running_aggregates(
        back, {"next_m": ("min", "m"), "cleared_seq": ("min", F.when(c("was_silent") & ~c("is_silent"), c("seq")))},
        ["back"], plan_buckets(back, "back"), partition_by=("key",), exclusive=True)
    back = back.withColumn("until", F.coalesce("next_m", F.lit(d.agg(F.max("now")).first()[0])))
    at_once = back.where("is_silent AND NOT was_silent").select("key", "last_t", c("seq").alias("raised_seq"), "cleared_seq")
    later = back.where(~c("is_silent") & (c("until") - c("last_t") > timeout)).select("key", "last_t", "cleared_seq")

    # From the latest time down, the smallest seq so far is the first reading past the limit.
    steps = d.where("m IS NULL OR now > m").select((-c("now")).alias("back"), F.lit(1).alias("step"), c("seq").alias("past"))
    limits = later.select((-(c("last_t") + timeout)).alias("back"), F.lit(0).alias("step"), F.lit(None).cast("bigint").alias("past"), *later.columns).checkpoint()
    both = limits.unionByName(steps, allowMissingColumns=True)
    found = running_aggregates(both, {"raised_seq": ("min", "past")}, ["back", "step"], plan_buckets(both, "back"), exclusive=True)
    return at_once.unionByName(found.where("step = 0").select(*ALERT_COLUMNS))
