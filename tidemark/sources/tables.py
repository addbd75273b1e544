"""Readers for the raw line tables.

The inputs are text lines as a stream source delivers them, before parsing:

* ``reading_lines`` (seq, received_at, line) with ``key,seconds,value`` text,
* ``pair_lines`` (seq, received_at, line) with ``key,value`` text,
* ``token_lines`` (seq, received_at, line) with token lists,
* ``text_lines`` (doc_id, line_no, line) with prose.

Only the columns a job needs are selected, so Parquet reads no others.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LINE_TABLES = ("reading_lines", "pair_lines", "token_lines", "text_lines")


def table_path(tables: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` files."""
    return os.path.join(tables, f"{name}.parquet")


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, name))


ARRIVAL_COLUMNS = ("seq", "received_at", "line")


def reading_lines(
    spark: SparkSession, tables: str, columns: tuple[str, ...] = ARRIVAL_COLUMNS
) -> DataFrame:
    """``reading_lines`` restricted to ``columns``. The parsers carry every
    input column through one struct, which Catalyst cannot prune, so jobs
    name the columns they use here and the scan reads no others."""
    return read_table(spark, tables, "reading_lines").select(*columns)


def pair_lines(
    spark: SparkSession, tables: str, columns: tuple[str, ...] = ARRIVAL_COLUMNS
) -> DataFrame:
    """``pair_lines`` restricted to ``columns`` (see :func:`reading_lines`)."""
    return read_table(spark, tables, "pair_lines").select(*columns)


def token_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "token_lines").select("seq", "received_at", "line")


def text_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "text_lines").select("doc_id", "line_no", "line")


def lines_from_text(spark: SparkSession, lines: list[str | None]) -> DataFrame:
    """A small line table from literal text, ``seq`` = position in the list.

    Meant for examples and unit tests; production jobs read tables.
    """
    return spark.createDataFrame(
        [(i, line) for i, line in enumerate(lines)], "seq BIGINT, line STRING"
    )
