"""Stored window results that late readings are added to.

Each repair takes a set of late readings and adds those that it has not
applied before, so repairing again with the same ones changes nothing. The
arrival numbers applied by a repair are stored first, and count only once the
repaired windows are complete; a crash in between leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import windows
from tidemark.streaming.state import VersionedTable

KEYS = ["key", "window_start", "window_end"]
REPAIRED_COLUMNS = [*windows.WINDOW_COLUMNS, "late_count"]


class RepairedWindows:
    """Tumbling windows under ``root``; ``late_count`` tells how many late
    readings a window has taken in, 0 for an unchanged one."""

    def __init__(self, spark: SparkSession, root: str, size: int = 10):
        self.spark, self.size = spark, size
        self.windows = VersionedTable(spark, f"{root.rstrip('/')}/windows", f"{windows.WINDOW_SCHEMA}, late_count BIGINT")
        self.applied = VersionedTable(spark, f"{root.rstrip('/')}/applied", "seq BIGINT")

    def store(self, results: DataFrame) -> None:
        """Begin with the windows as they were emitted."""
        if self.windows.latest() is not None:
            raise ValueError("the windows are stored already")
        rows = results.select(*windows.WINDOW_COLUMNS, F.lit(0).cast("bigint").alias("late_count"))
        self.windows.write(rows, 0)

    def table(self) -> DataFrame:
        return self.windows.read(self.windows.latest())

    def repair(self, late: DataFrame) -> int:
        """Add late readings (seq, key, t, value); returns how many were new."""
        last = self.windows.latest()
        version = 0 if last is None else last + 1
        late = late.select("seq", "key", "t", "value").dropDuplicates(["seq"])
        done = [self.applied.path(v) for v in self.applied.versions() if v < version]
        if done:
            late = late.join(self.spark.read.schema(self.applied.schema).parquet(*done), "seq", "left_anti")
        self.applied.write(late.select("seq"), version)
        new = self.applied.read(version)
        n = new.count()
        if n:
            added = windows.summarize(windows.tumbling(late.join(new, "seq", "left_semi"), self.size))
            added = added.select(*KEYS, *(F.col(c).alias(f"late_{c}") for c in windows.WINDOW_COLUMNS if c not in KEYS))
            both = self.windows.read(last).withColumnRenamed("late_count", "before").join(added, KEYS, "full_outer")
            none = lambda c: F.coalesce(c, F.lit(0))
            events = lambda c: F.coalesce(c, F.array().cast("array<bigint>"))
            self.windows.write(both.select(
                *KEYS, (none("count") + none("late_count")).alias("count"), (none("sum") + none("late_sum")).alias("sum"),
                F.greatest("max", "late_max").alias("max"), F.sort_array(F.concat(events("events"), events("late_events"))).alias("events"),
                (none("before") + none("late_count")).alias("late_count")), version)
        return n
