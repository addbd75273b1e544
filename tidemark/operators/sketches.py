"""Frequent items in bounded memory (Misra-Gries summaries).

Each partition streams its Arrow batches through a summary of at most ``k``
counters: a batch's exact counts are added, and whenever more than ``k`` items
are held, the (k+1)-th largest count is subtracted from all of them and items
at or below zero are dropped. Summaries of partitions are merged by adding
counters. Every estimate is at most the true count and at least the true
count minus ``N / (k + 1)`` (``N`` = all items), so with
``k = ceil(1 / error)`` each estimate is within ``error * N``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "item STRING, count BIGINT, is_total BOOLEAN"


def _reduce(counts: dict, k: int) -> dict:
    if len(counts) <= k:
        return counts
    cut = sorted(counts.values(), reverse=True)[k]
    return {w: c - cut for w, c in counts.items() if c > cut}


def partition_summaries(items: DataFrame, col: str, k: int) -> DataFrame:
    """One Misra-Gries summary (at most ``k`` rows) per partition, plus a row
    with ``is_total`` holding the partition's item count."""

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = {}
        total = 0
        for pdf in batches:
            vc = pdf[col].value_counts()
            total += int(vc.sum())
            for w, c in zip(vc.index.tolist(), vc.tolist()):
                counts[w] = counts.get(w, 0) + int(c)
            counts = _reduce(counts, k)
        yield pd.DataFrame(
            {
                "item": list(counts.keys()) + [None],
                "count": list(counts.values()) + [total],
                "is_total": [False] * len(counts) + [True],
            }
        )

    return items.select(col).mapInPandas(summarize, SUMMARY_SCHEMA)


def frequent_items(
    items: DataFrame, col: str, threshold: float, error: float | None = None
) -> DataFrame:
    """Items whose share of all rows may reach ``threshold``, with estimated
    counts: every item with a true count of at least ``threshold * N`` is
    returned, none below ``(threshold - error) * N``, and each estimate is
    within ``error * N`` below the true count (default error: a tenth of the
    threshold). Returns ``item, count``; memory per task is ``O(1 / error)``.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    error = threshold / 10 if error is None else error
    k = math.ceil(1 / error)
    summaries = partition_summaries(items, col, k).cache()
    total = summaries.where("is_total").agg(F.sum("count")).first()[0] or 0
    merged = summaries.where(~F.col("is_total")).groupBy("item").agg(F.sum("count").alias("count"))
    return merged.where(F.col("count") >= F.lit((threshold - error) * total)), summaries
