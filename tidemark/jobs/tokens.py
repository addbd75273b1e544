"""Jobs over ``token_lines``: routing and partition placement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.common import publish
from tidemark.operators import parse, placement, render, routing
from tidemark.sources.sink import new_output_path
from tidemark.sources.tables import token_lines

ROUTED_COLUMNS = ["seq", "pos", "token", "route", "number"]
PLACEMENT_COLUMNS = ["seq", "pos", "token", "rebalance_partition", "key_partition"]


def tokens_frame(spark: SparkSession, tables: str) -> DataFrame:
    return parse.tokens(token_lines(spark, tables))


def routed_frame(spark: SparkSession, tables: str) -> DataFrame:
    return routing.route_tokens(tokens_frame(spark, tables)).select(*ROUTED_COLUMNS)


def side_output_routing(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Split tokens into valid, negative and invalid outputs in one pass.

    Each route is its own output folder under ``out``; returns all routes
    read back together."""
    out = out or new_output_path(spark, "side_output_routing")
    routed = routed_frame(spark, tables)
    routing.write_routes(routed, out)
    return spark.read.schema(routed.schema).parquet(out).select(*ROUTED_COLUMNS)


def route_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per route: token occurrences and distinct token texts."""
    r = routed_frame(spark, tables)
    per_token = r.groupBy("route", "token").agg(F.count(F.lit(1)).alias("n"))
    out = per_token.groupBy("route").agg(
        F.sum("n").alias("tokens"), F.count(F.lit(1)).alias("distinct_tokens")
    )
    return publish(out, "route_counts")


def render_routes(spark: SparkSession, tables: str) -> DataFrame:
    """Routed tokens as display text."""
    return publish(render.route_lines(routed_frame(spark, tables)), "render_routes")


def placement_frame(spark: SparkSession, tables: str, partitions: int = 4) -> DataFrame:
    d = placement.tag_placement(tokens_frame(spark, tables), partitions, "token")
    return d.select(*PLACEMENT_COLUMNS)


def partition_placement(spark: SparkSession, tables: str, partitions: int = 4) -> DataFrame:
    """Each token's round-robin partition and key partition."""
    return publish(placement_frame(spark, tables, partitions), "partition_placement")


def render_placement(spark: SparkSession, tables: str, partitions: int = 4) -> DataFrame:
    """Placement rows as display text."""
    return publish(
        render.placement_lines(placement_frame(spark, tables, partitions)), "render_placement"
    )
