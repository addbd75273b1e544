"""Build small line tables for tests."""

from __future__ import annotations

import datetime as dt
import os

ARRIVAL = "seq BIGINT, received_at TIMESTAMP, line STRING"
BASE = dt.datetime(2026, 3, 2, 0, 0, 0)


def write_lines(spark, folder: str, name: str, lines: list) -> str:
    rows = [(i, BASE + dt.timedelta(seconds=i), line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, ARRIVAL).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, f"{name}.parquet")
    )
    return folder


def write_text(spark, folder: str, docs: list[tuple[int, int, str | None]]) -> str:
    spark.createDataFrame(docs, "doc_id BIGINT, line_no INT, line STRING").coalesce(1).write.mode(
        "overwrite"
    ).parquet(os.path.join(folder, "text_lines.parquet"))
    return folder


def readings_lines(arrivals: list[tuple[str, int, int]]) -> list[str]:
    return [f"{k},{t},{v}" for k, t, v in arrivals]


def rows(df, *cols):
    cols = cols or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
