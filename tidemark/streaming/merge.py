"""Tables kept current by merging deliveries into them by key.

Each delivery carries a batch id. A merge writes a new snapshot of the target
(``v=<n>``) from the previous one and the delivery. Before that it notes which
snapshot the batch id goes to; the batch counts as applied once that snapshot
is complete. So a crash at any point leaves either no trace in the table or an
applied batch, and delivering a batch again changes nothing. Plain Parquet has no in-place MERGE, so a snapshot is rewritten per
delivery; a table format with MERGE would update only the changed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import parse
from tidemark.streaming.exact import EventTimeStream
from tidemark.streaming.state import VersionedTable, _fs, list_children


class MergeTarget:
    """A keyed target table with idempotent merges by batch id.

    ``how`` is 'replace' (a delivered row replaces the row with equal keys) or
    'add' (numeric ``value_columns`` are added to the stored ones).
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: list[str],
        schema: str,
        how: str = "replace",
        value_columns: tuple[str, ...] = (),
    ):
        if how not in ("replace", "add"):
            raise ValueError(f"unknown merge {how!r}")
        self.spark, self.root = spark, root.rstrip("/")
        self.keys, self.schema, self.how, self.values = keys, schema, how, value_columns
        self.snapshots = VersionedTable(spark, f"{self.root}/snapshots", schema)

    def _noted(self) -> list[tuple[int, str]]:
        """(snapshot, batch id) of every merge begun."""
        names = (name.partition("-") for name in list_children(self.spark, f"{self.root}/batches"))
        return [(int(version), batch) for version, _, batch in names]

    def applied(self, batch_id) -> bool:
        done = set(self.snapshots.versions())
        return any(batch == str(batch_id) and version in done for version, batch in self._noted())

    def table(self) -> DataFrame:
        return self.snapshots.read(self.snapshots.latest())

    def merge(self, delivery: DataFrame, batch_id) -> bool:
        """Merge ``delivery`` unless ``batch_id`` was applied. True if merged."""
        if self.applied(batch_id):
            return False
        last = self.snapshots.latest()
        current = self.snapshots.read(last)
        cols = current.columns
        if self.how == "replace":
            kept = current.join(delivery.select(*self.keys), on=self.keys, how="left_anti")
            merged = kept.unionByName(delivery.select(*cols))
        else:
            d = delivery.groupBy(*self.keys).agg(*[F.sum(c).alias(f"_d_{c}") for c in self.values])
            j = current.join(d, on=self.keys, how="full_outer")
            merged = j.select(
                *self.keys,
                *[(F.coalesce(F.col(c), F.lit(0)) + F.coalesce(F.col(f"_d_{c}"), F.lit(0))).alias(c)
                  for c in self.values],
            ).select(*cols)
        # A snapshot number is used for one attempt only.
        version = 1 + max([-1 if last is None else last, *(v for v, _ in self._noted())])
        fs, p = _fs(self.spark, f"{self.root}/batches/{version:012d}-{batch_id}")
        fs.create(p, True).close()
        self.snapshots.write(merged, version)
        return True


class WindowResultsUpsert:
    """Keep a table of tumbling window results current as line deliveries
    arrive: each delivery's newly closed windows are merged in by key and
    bounds; :meth:`flush` merges the windows still open at the end."""

    def __init__(self, spark: SparkSession, root: str, size: int = 10, delay: int = 3):
        self.spark, self.root = spark, root.rstrip("/")
        self.windows = EventTimeStream(spark, f"{self.root}/windows", "tumbling", size=size, delay=delay)
        from tidemark.operators.windows import WINDOW_SCHEMA

        self.target = MergeTarget(
            spark, f"{self.root}/target", ["key", "window_start", "window_end"], WINDOW_SCHEMA
        )

    def deliver(self, lines: DataFrame, batch_id: int) -> bool:
        """Process one delivery of ``seq, line`` rows; batch ids must rise
        with ``seq``. A repeated batch id leaves the target unchanged."""
        if self.target.applied(batch_id):
            return False
        self.windows.process(lines, int(batch_id))
        closed = self.spark.read.parquet(
            f"{self.windows.output}/batch={int(batch_id):012d}"
        ).where(F.col("kind") == "window")
        return self.target.merge(closed.select(*self.target.table().columns), batch_id)

    def flush(self) -> None:
        self.windows.flush()
        path = f"{self.windows.output}/batch=flush"
        if "batch=flush" in list_children(self.spark, self.windows.output):
            rows = self.spark.read.parquet(path)
            self.target.merge(rows.select(*self.target.table().columns), "flush")

    def table(self) -> DataFrame:
        return self.target.table()


class WordTotalsMerge:
    """Merge word counts of delivered line groups into a table of totals."""

    SCHEMA = "word STRING, count BIGINT"

    def __init__(self, spark: SparkSession, root: str):
        self.target = MergeTarget(spark, root, ["word"], self.SCHEMA, how="add", value_columns=("count",))

    def deliver(self, text_lines: DataFrame, batch_id) -> bool:
        counts = parse.words(text_lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
        return self.target.merge(counts, batch_id)

    def table(self) -> DataFrame:
        return self.target.table()


__all__ = ["MergeTarget", "WindowResultsUpsert", "WordTotalsMerge", "list_children"]
