"""Streaming line sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ARRIVAL_LINES_SCHEMA = "seq BIGINT, received_at TIMESTAMP, line STRING"
TEXT_LINES_SCHEMA = "doc_id BIGINT, line_no INT, line STRING"


def parquet_line_stream(
    spark: SparkSession,
    folder: str,
    schema: str = ARRIVAL_LINES_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files arriving in ``folder``, oldest first.

    Any other streaming source with the same columns (Kafka, a table) works
    with the stream jobs as well; the jobs order rows by ``seq`` themselves.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)
