"""Window results that are corrected while late readings are still accepted.

A tumbling window is emitted once the watermark closes it. Each late reading
that arrives within the allowed lateness then gives a corrected result, and
later ones are refused. The watermark never falls, so all on-time readings of
a window arrive before its late ones: a correction is the first result plus
running totals over the late readings alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.watermark import closed_before
from tidemark.operators.windows import summarize, tumbling
from tidemark.plans.prefix import Bucketing, plan_buckets, running_aggregates
from tidemark.sources.sink import work_dir

REVISION_COLUMNS = ["key", "window_start", "window_end", "revision", "late_seq", "count", "sum", "max"]
WINDOW = REVISION_COLUMNS[:3]


def window_revisions(marked: DataFrame, size: int = 10, delay: int = 3, allowed_lateness: int = 60,
                     bucketing: Bucketing | None = None) -> tuple[DataFrame, DataFrame]:
    """All results of the windows of ``marked`` (seq, key, t, value, m), and the refused readings.

    ``late_seq`` names the late reading that caused a correction; it is null in
    a window's first result, unless all its readings were late.
    """
    if allowed_lateness < 0:
        raise ValueError("allowed_lateness must be >= 0")
    work_dir(marked.sparkSession)
    c = F.col
    d = tumbling(marked.select("seq", "key", "t", "value", "m"), size)
    is_late = closed_before(c("window_end"), c("m"), delay)
    first = summarize(d.where(~is_late), WINDOW, with_events=False)
    late = d.where(is_late).withColumn("refused", closed_before(c("window_end") + allowed_lateness, c("m"), delay)).checkpoint()
    accepted = late.where("NOT refused").select("seq", *WINDOW, "value")
    added = running_aggregates(
        accepted, {"late_count": ("count", F.lit(1)), "late_sum": ("sum", c("value").cast("bigint")), "late_max": ("max", "value")},
        ["seq"], bucketing or plan_buckets(accepted, "seq"), partition_by=("key", "window_start"))
    corrected = added.join(first, WINDOW, "left").select(
        *WINDOW, (c("late_count") + F.when(c("count").isNull(), 0).otherwise(1)).alias("revision"), c("seq").alias("late_seq"),
        (F.coalesce("count", F.lit(0)) + c("late_count")).alias("count"), (F.coalesce("sum", F.lit(0)) + c("late_sum")).alias("sum"),
        F.greatest("max", "late_max").alias("max"))
    emitted = first.select(*WINDOW, F.lit(1).cast("bigint").alias("revision"), F.lit(None).cast("bigint").alias("late_seq"), "count", "sum", "max")
    return emitted.unionByName(corrected), late.where("refused").select("seq", "key", "t", "value")
