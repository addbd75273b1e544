"""Display-text reports over the window jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs.common import publish
from tidemark.jobs.readings import late_data_windows_frame, tumbling_windows_frame
from tidemark.operators import render


def render_windows(spark: SparkSession, tables: str, size: int = 10, delay: int = 3) -> DataFrame:
    """Tumbling window results as display lines."""
    return publish(render.window_lines(tumbling_windows_frame(spark, tables, size, delay)), "render_windows")


def late_data_report(spark: SparkSession, tables: str, size: int = 10, delay: int = 0) -> DataFrame:
    """Window lines and LATE event lines of the late-data job in one result."""
    return publish(
        render.late_data_lines(late_data_windows_frame(spark, tables, size, delay)), "late_data_report"
    )
