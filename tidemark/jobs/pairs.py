"""Jobs over ``pair_lines``: ingest and keyed running averages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs.common import publish, publish_split
from tidemark.operators import parse, render, running
from tidemark.plans.prefix import plan_buckets
from tidemark.sources.tables import pair_lines, read_table


def pairs_frame(spark: SparkSession, tables: str) -> DataFrame:
    return parse.pairs(pair_lines(spark, tables, ("seq", "line")))


def ingest_pairs(spark: SparkSession, tables: str, out: str | None = None):
    """Write typed pairs and the quarantine of rejected lines."""
    classified = parse.classify_pairs(pair_lines(spark, tables, ("seq", "line")))
    return publish_split(classified, "pairs", parse.PAIR_COLUMNS, parse.REJECT_COLUMNS, out)


def parse_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Typed pairs ``seq, key, value``; bad lines go to quarantine."""
    return ingest_pairs(spark, tables)[0].table


def pair_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine ``seq, line, reason`` of key,value lines that fail."""
    return ingest_pairs(spark, tables)[1].table


def keyed_running_average_frame(spark: SparkSession, tables: str) -> DataFrame:
    b = plan_buckets(read_table(spark, tables, "pair_lines").select("seq"), "seq")
    d = running.running_average(pairs_frame(spark, tables), bucketing=b)
    return d.select("seq", "key", "value", "count", "sum", "avg")


def keyed_running_average(spark: SparkSession, tables: str) -> DataFrame:
    """Per pair, the key's running count, sum and average in arrival order."""
    return publish(keyed_running_average_frame(spark, tables), "keyed_running_average")


def running_average_final(spark: SparkSession, tables: str) -> DataFrame:
    """Final per-key count, sum and average."""
    return publish(running.final_average(pairs_frame(spark, tables)), "running_average_final")


def render_running_average(spark: SparkSession, tables: str) -> DataFrame:
    """Running average rows as display text."""
    return publish(
        render.running_average_lines(keyed_running_average_frame(spark, tables)),
        "render_running_average",
    )
