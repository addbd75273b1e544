"""A quarantine of reading lines that can be replayed.

A replay mends what it can, adds it to the typed readings and leaves the rest in
quarantine. What it recovers is written first and counts only once the
smaller quarantine is complete, so a replay that breaks off changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.mending import mended_readings
from tidemark.operators.parse import READING_COLUMNS, REJECT_COLUMNS
from tidemark.streaming.state import VersionedTable


class Quarantine:
    """Rejected lines under ``root``, beside the typed ``readings`` they belong to."""

    def __init__(self, spark: SparkSession, root: str, readings: DataFrame):
        self.spark, self.accepted = spark, readings.select(*READING_COLUMNS)
        self.lines = VersionedTable(spark, f"{root.rstrip('/')}/lines", "seq BIGINT, line STRING, reason STRING")
        self.mended = VersionedTable(spark, f"{root.rstrip('/')}/mended", "seq BIGINT, key STRING, t BIGINT, value INT, reason STRING")

    def store(self, rejects: DataFrame) -> None:
        """Begin with the lines that an ingest has rejected."""
        if self.lines.latest() is not None:
            raise ValueError("the quarantine is stored already")
        self.lines.write(rejects.select(*REJECT_COLUMNS), 0)

    def rejects(self) -> DataFrame:
        """The lines still in quarantine."""
        return self.lines.read(self.lines.latest())

    def recovered(self) -> DataFrame:
        """Readings of all replays, with the reason for which their lines were rejected."""
        last = self.lines.latest() or 0
        done = [self.mended.path(v) for v in self.mended.versions() if v <= last]
        return self.spark.read.schema(self.mended.schema).parquet(*done) if done else self.mended.read(None)

    def readings(self) -> DataFrame:
        """The typed readings, recovered ones included."""
        return self.accepted.unionByName(self.recovered().select(*READING_COLUMNS))

    def replay(self) -> int:
        """Mend the lines in quarantine; returns how many readings were recovered."""
        last = self.lines.latest()
        if last is None:
            return 0
        rows, whole = mended_readings(self.lines.read(last)), F.col("t").isNotNull() & F.col("value").isNotNull()
        self.mended.write(rows.where(whole).select(*READING_COLUMNS, "reason"), last + 1)
        n = self.mended.read(last + 1).count()
        if n:
            self.lines.write(rows.where(~whole).select(*REJECT_COLUMNS), last + 1)
        return n
