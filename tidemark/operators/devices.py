"""Readings of one device side by side.

A key ``device.measure`` names a device and one of its measures (split at the
last dot). Each reading is joined with the value that every other measure of its device had at that
time: the latest one not after it, however old.

This is an as-of join for all measures at once. Each time at which a device
reports gets a row for each of its measures, and the latest value is carried
along these rows by a two-level scan (:mod:`tidemark.plans.prefix`), so a busy device is
spread over time slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.plans.prefix import plan_buckets, running_aggregates
from tidemark.sources.sink import work_dir

JOINED_COLUMNS = ["seq", "device", "measure", "t", "value", "other_measure", "other_seq", "other_t", "other_value"]


def join_measures(readings: DataFrame) -> DataFrame:
    """One row per reading of (seq, key, t, value) and other measure with a value by then.

    Of values with the same time, the one that arrived last counts, also if
    that was after the reading. Keys without a dot are left out.
    """
    work_dir(readings.sparkSession)
    c = F.col
    measure = F.substring_index("key", ".", -1)
    rows = readings.where(F.contains("key", F.lit("."))).select(
        "seq", F.left("key", F.length("key") - F.length(measure) - 1).alias("device"), measure.alias("measure"), "t", "value").checkpoint()
    point = F.struct(c("t").alias("other_t"), c("seq").alias("other_seq"), c("value").alias("other_value"))
    points = rows.groupBy("device", c("measure").alias("other_measure"), "t").agg(F.max(point).alias("point"))
    times = rows.select("device", "t").distinct()
    measures = rows.select("device", c("measure").alias("other_measure")).distinct()
    grid = times.join(measures, "device").select("device", "other_measure", "t", F.lit(None).cast(points.schema["point"].dataType).alias("point"))
    slots = points.union(grid).groupBy("device", "other_measure", "t").agg(F.max("point").alias("point"))
    carried = running_aggregates(slots, {"latest": ("max", "point")}, ["t"], plan_buckets(rows, "t"), partition_by=("device", "other_measure"))
    carried = carried.where("latest IS NOT NULL").select("device", "other_measure", "t", "latest.*")
    return rows.join(carried, ["device", "t"]).where("measure <> other_measure").select(*JOINED_COLUMNS)
