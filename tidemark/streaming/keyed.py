"""Running totals per key on streams, without a key in one task.

Each micro-batch is scanned like a table (:mod:`tidemark.plans.prefix`). The
totals that its keys had before take part as one row for each key, ahead of all
others, so the scan carries them on and a key with most of the rows is still
spread over many tasks.

A micro-batch stores only the amounts by which it changed its keys' totals.
Every ``MERGE_EVERY`` micro-batches these changes are merged, so a micro-batch
reads a bounded number of them. Outputs and state are written under the
micro-batch id: one that runs again overwrites what it wrote before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import parse
from tidemark.plans.prefix import bucket_rows_for, buckets_from_stats, running_aggregates
from tidemark.streaming.state import VersionedTable

MERGE_EVERY = 50


class RunningTotals:
    """Every row with its key's ``count`` and ``sum`` so far, under ``root``.

    ``rows_of`` turns arriving lines into rows; ``order`` names the columns they
    are counted in, the first one an integer, and ``value`` the column to
    add up (none: only counts matter).
    """

    def __init__(self, spark: SparkSession, root: str, rows_of: Callable[[DataFrame], DataFrame], key: str, order: list[str], value: str | None = None):
        self.spark, self.root = spark, root.rstrip("/")
        self.rows_of, self.key, self.order, self.value = rows_of, key, order, value
        schema = f"{key} STRING, count BIGINT, sum BIGINT"
        self.changes = VersionedTable(spark, f"{self.root}/state/changes", schema)
        self.merged = VersionedTable(spark, f"{self.root}/state/merged", schema)

    def _sum(self, start: int, end: int) -> DataFrame:
        """Totals after all micro-batches before ``end``, from those merged at ``start``."""
        paths = [self.merged.path(start)] * (start > 0) + [self.changes.path(b) for b in range(start, end)]
        parts = self.spark.read.schema(self.changes.schema).parquet(*paths) if paths else self.changes.read(None)
        return parts.groupBy(self.key).agg(F.sum("count").alias("count"), F.sum("sum").alias("sum"))

    def process(self, lines: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch of lines (foreachBatch)."""
        start = batch_id - batch_id % MERGE_EVERY
        if batch_id == start > 0:
            self.merged.write(self._sum(start - MERGE_EVERY, start), start)
        amount = F.col(self.value).cast("bigint") if self.value else F.lit(0).cast("bigint")
        rows = self.rows_of(lines).select("*", F.lit(False).alias("earlier"), F.lit(1).cast("bigint").alias("n"), amount.alias("amount")).persist()
        try:
            first = self.order[0]
            lo, hi, n = rows.agg(F.min(first), F.max(first), F.count(F.lit(1))).first()
            per_bucket = bucket_rows_for(n, self.spark.sparkContext.defaultParallelism)
            before = self._sum(start, batch_id).join(rows.select(self.key).distinct(), self.key, "left_semi")
            before = before.select(self.key, F.lit((lo or 0) - 1).cast("bigint").alias(first), F.lit(True).alias("earlier"),
                                   F.col("count").alias("n"), F.col("sum").alias("amount"))
            totals = running_aggregates(
                rows.unionByName(before, allowMissingColumns=True), {"count": ("sum", "n"), "sum": ("sum", "amount")},
                self.order, buckets_from_stats(lo, hi, n, per_bucket), partition_by=(self.key,))
            totals.where("NOT earlier").drop("earlier", "n", "amount").write.mode("overwrite").parquet(f"{self.root}/output/batch={batch_id:012d}")
            self.changes.write(rows.groupBy(self.key).agg(F.sum("n").alias("count"), F.sum("amount").alias("sum")), batch_id)
        finally:
            rows.unpersist()

    def start(self, lines_stream: DataFrame, **trigger) -> StreamingQuery:
        trigger = trigger or {"availableNow": True}
        return lines_stream.writeStream.foreachBatch(self.process).option("checkpointLocation", f"{self.root}/checkpoint").trigger(**trigger).start()

    def table(self) -> DataFrame:
        """All rows so far."""
        return self.spark.read.parquet(f"{self.root}/output").drop("batch")


class RunningAverages(RunningTotals):
    """Running count, sum and average of each key of ``key,value`` lines."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, parse.pairs, "key", ["seq"], "value")

    def table(self) -> DataFrame:
        return super().table().select("seq", "key", "value", "count", "sum", (F.col("sum") / F.col("count")).alias("avg"))


class RollingWordCounts(RunningTotals):
    """Each occurrence of a word with the word's count so far."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, parse.words, "word", ["doc_id", "line_no", "pos"])

    def table(self) -> DataFrame:
        return super().table().select("doc_id", "line_no", "pos", "word", "count")


def to_table(stream: DataFrame, path: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Append a stream to a Parquet table; the file sink is exactly once."""
    trigger = trigger or {"availableNow": True}
    return (
        stream.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )
