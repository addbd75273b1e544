"""Averages weighted by how long each value held.

A sensor that reports in bursts fills a plain mean with the values of its
bursts. Here a value counts for the seconds until the key's next reading, at
most for a longest hold, after which the value is taken as unknown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import floor_to
from tidemark.plans.prefix import plan_buckets, running_aggregates
from tidemark.sources.sink import work_dir

HOUR = 3600


def hourly_average(readings: DataFrame, longest_hold: int = HOUR) -> DataFrame:
    """(key, hour_start, covered, average) of ``readings`` (seq, key, t, value):
    ``covered`` is the number of seconds of the hour in which a value held.

    Of readings with equal key and time the one that arrived last counts.
    """
    if longest_hold <= 0:
        raise ValueError("longest_hold must be a positive number of seconds")
    work_dir(readings.sparkSession)
    c = F.col
    values = readings.groupBy("key", "t").agg(F.max_by("value", "seq").alias("value"))
    values = values.withColumn("back", -c("t")).checkpoint()
    # From the latest time down, the smallest time so far is the key's next one.
    held = running_aggregates(values, {"next_t": ("min", "t")}, ["back"], plan_buckets(values, "back"), partition_by=("key",), exclusive=True)
    held = held.withColumn("until", F.least("next_t", c("t") + longest_hold))
    hours = held.withColumn("hour_start", F.explode(F.sequence(floor_to("t", HOUR), floor_to(c("until") - 1, HOUR), F.lit(HOUR))))
    seconds = F.least("until", c("hour_start") + HOUR) - F.greatest("t", "hour_start")
    return hours.groupBy("key", "hour_start").agg(
        F.sum(seconds).alias("covered"), (F.sum(c("value") * seconds) / F.sum(seconds)).alias("average"))
