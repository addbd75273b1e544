"""Helpers shared by the jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.sink import PREVIEW_ROWS, SinkResult, new_output_path, write_table

log = logging.getLogger("tidemark")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once, for the results that share it."""
    path = new_output_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish(df: DataFrame, name: str, out: str | None = None) -> DataFrame:
    """Write a job's result rows to a table, report the row count and return
    the table read back."""
    return publish_result(df, name, out).table


def publish_result(
    df: DataFrame, name: str, out: str | None = None, partition_by: list[str] | None = None
) -> SinkResult:
    res = write_table(df, out, name=name, partition_by=partition_by)
    log.info("%s: %d result rows written to %s", name, res.rows, res.path)
    return res


def publish_split(
    classified: DataFrame, name: str, good: list[str], bad: list[str], out: str | None = None
) -> tuple[SinkResult, SinkResult]:
    """Write rows without a ``reason`` and those with one as two outputs of one
    table, in one pass; each keeps its own columns only."""
    ok = F.col("reason").isNull()
    both = [c for c in good if c in bad]
    rows = classified.select(
        *both,
        *(F.when(ok, F.col(c)).alias(c) for c in good if c not in both),
        *(F.when(~ok, F.col(c)).alias(c) for c in bad if c not in both),
        ok.alias("accepted"),
    )
    res = publish_result(rows, name, out, partition_by=["accepted"])
    accepted = res.table.where("accepted").select(*good)
    rejected = res.table.where("NOT accepted").select(*bad)
    n = accepted.count()
    return (
        SinkResult(f"{res.path}/accepted=true", n, accepted.limit(PREVIEW_ROWS), accepted),
        SinkResult(f"{res.path}/accepted=false", res.rows - n, rejected.limit(PREVIEW_ROWS), rejected),
    )
