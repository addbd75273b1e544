"""Streams that fan one read out to several outputs, or keep tables current.

All use ``foreachBatch`` with the micro-batch id in every output path, so a
batch run again overwrites what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import parse, placement, routing, windows
from tidemark.streaming.merge import MergeTarget
from tidemark.streaming.state import list_children


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={int(batch_id):012d}"


def _read_batches(spark: SparkSession, root: str, schema: str, columns: list[str]) -> DataFrame:
    if not list_children(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema + ", batch STRING").parquet(root).select(*columns)


class IngestStream:
    """Parse arriving lines into a typed table and a quarantine table.

    ``kind`` is 'readings' (``key,seconds,value``) or 'pairs' (``key,value``).
    One read of each micro-batch serves both outputs.
    """

    TYPED = {
        "readings": ("seq BIGINT, key STRING, t BIGINT, value INT", ["seq", "key", "t", "value"]),
        "pairs": ("seq BIGINT, key STRING, value INT", ["seq", "key", "value"]),
    }
    REJECTS = ("seq BIGINT, line STRING, reason STRING", ["seq", "line", "reason"])

    def __init__(self, spark: SparkSession, root: str, kind: str = "readings"):
        if kind not in self.TYPED:
            raise ValueError(f"unknown line kind {kind!r}")
        self.spark, self.root, self.kind = spark, root.rstrip("/"), kind

    def process(self, lines: DataFrame, batch_id: int) -> None:
        classify = parse.classify_readings if self.kind == "readings" else parse.classify_pairs
        c = classify(lines).persist()
        try:
            c.where(F.col("reason").isNull()).select(*self.TYPED[self.kind][1]).write.mode(
                "overwrite"
            ).parquet(_batch_path(f"{self.root}/typed", batch_id))
            c.where(F.col("reason").isNotNull()).select(*self.REJECTS[1]).write.mode(
                "overwrite"
            ).parquet(_batch_path(f"{self.root}/quarantine", batch_id))
        finally:
            c.unpersist()

    def start(self, lines_stream: DataFrame, **trigger) -> StreamingQuery:
        trigger = trigger or {"availableNow": True}
        return (
            lines_stream.select("seq", "line").writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.root}/checkpoint").trigger(**trigger).start()
        )

    def typed(self) -> DataFrame:
        schema, cols = self.TYPED[self.kind]
        return _read_batches(self.spark, f"{self.root}/typed", schema, cols)

    def quarantine(self) -> DataFrame:
        return _read_batches(self.spark, f"{self.root}/quarantine", *self.REJECTS)


class RoutingStream:
    """Split arriving tokens into valid, negative and invalid outputs; each
    route is its own sink, all fed by one read of the micro-batch."""

    SCHEMA = "seq BIGINT, pos INT, token STRING, route STRING, number BIGINT"
    COLUMNS = ["seq", "pos", "token", "route", "number"]

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def process(self, lines: DataFrame, batch_id: int) -> None:
        routed = routing.route_tokens(parse.tokens(lines)).select(*self.COLUMNS).persist()
        try:
            for route in routing.ROUTES:
                routed.where(F.col("route") == route).write.mode("overwrite").parquet(
                    _batch_path(f"{self.root}/{route}", batch_id)
                )
        finally:
            routed.unpersist()

    def start(self, lines_stream: DataFrame, **trigger) -> StreamingQuery:
        trigger = trigger or {"availableNow": True}
        return (
            lines_stream.select("seq", "line").writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.root}/checkpoint").trigger(**trigger).start()
        )

    def route(self, name: str) -> DataFrame:
        return _read_batches(self.spark, f"{self.root}/{name}", self.SCHEMA, self.COLUMNS)

    def all_routes(self) -> DataFrame:
        out = None
        for r in routing.ROUTES:
            d = self.route(r)
            out = d if out is None else out.unionByName(d)
        return out


def placement_stream(token_lines: DataFrame, partitions: int = 4) -> DataFrame:
    """Each arriving token with its round-robin and key partitions."""
    d = placement.tag_placement(parse.tokens(token_lines), partitions, "token", move_rows=True)
    return d.select("seq", "pos", "token", "rebalance_partition", "key_partition")


class WordTotalsStream:
    """Keep a table of current totals per word as lines arrive.

    Spark's streaming aggregation keeps the totals in its checkpointed state
    store; in update mode each micro-batch yields the words whose totals
    changed, and they replace those words' rows in the table. A micro-batch
    delivered again changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self.target = MergeTarget(spark, f"{self.root}/totals", ["word"], "word STRING, count BIGINT")

    def process(self, changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        try:
            self.target.merge(changed, batch_id)
        finally:
            changed.unpersist()

    def start(self, text_lines: DataFrame, **trigger) -> StreamingQuery:
        trigger = trigger or {"availableNow": True}
        totals = parse.words(text_lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
        return (
            totals.writeStream.outputMode("update").foreachBatch(self.process)
            .option("checkpointLocation", f"{self.root}/checkpoint").trigger(**trigger).start()
        )

    def totals(self) -> DataFrame:
        """One row for each word seen so far."""
        return self.target.table()


def late_rows_dropped(query: StreamingQuery) -> int:
    """How many late rows a query has dropped behind Spark's own watermark, over
    the micro-batches that ``spark.sql.streaming.numRecentProgressUpdates`` keeps.

    Spark counts rows as they reach its state: readings of one task with equal
    key and window are one row by then."""
    return sum(state["numRowsDroppedByWatermark"] for progress in query.recentProgress for state in progress["stateOperators"])


def native_tumbling_stream(reading_lines: DataFrame, size: int = 10, delay: int = 3) -> DataFrame:
    """Tumbling windows with Spark's own watermark, which moves between
    micro-batches; readings behind it are dropped and only counted in the
    query progress (``numRowsDroppedByWatermark``). Windows open at the end of
    input are not emitted in append mode."""
    r = parse.readings(reading_lines).withColumn("ts", F.timestamp_seconds("t"))
    agg = (
        r.withWatermark("ts", f"{int(delay)} seconds")
        .groupBy("key", F.window("ts", f"{int(size)} seconds").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.sum(F.col("value").cast("long")).alias("sum"),
            F.max("value").alias("max"),
            F.sort_array(F.collect_list("t")).alias("events"),
        )
    )
    return agg.select(
        "key",
        F.unix_seconds(F.col("w.start")).alias("window_start"),
        F.unix_seconds(F.col("w.end")).alias("window_end"),
        "count", "sum", "max", "events",
    )


WINDOW_SCHEMA = windows.WINDOW_SCHEMA
