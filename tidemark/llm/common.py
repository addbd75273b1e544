"""Reading tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from collections.abc import Callable
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.sink import new_output_path


def texts_of(column: pa.Array) -> list[str | None]:
    """Texts of an Arrow column; bytes that are no UTF-8 become replacement characters."""
    return [None if t is None else t.decode("utf-8", "replace") for t in column.cast(pa.binary()).to_pylist()]


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


#: Rows of a few numbers each that every executor may hold in memory (about 30 MB).
BROADCAST_ROWS = 500_000


#: Folders written by ``keep`` in this process, by the table read from them.
_kept: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Cuts the lineage: a lost executor costs its running tasks, not the work
    that led here.
    """
    path = new_output_path(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _kept[table] = path
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables that ``keep`` has returned, once nothing reads them any more."""
    for table in tables:
        if path := _kept.pop(table, None):
            target = table.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(target, True)


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Mark a stored table of a few numeric columns for broadcast if its row
    count allows it; else Spark joins it by shuffling both sides."""
    return F.broadcast(stored) if stored.count() <= BROADCAST_ROWS else stored


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """A stored copy of ``docs`` with a number for each row, and that column's name.

    Spark numbers rows by how it splits the input, which changes with the
    number of cores. Only stored numbers stay the same from one read to the next.
    """
    name = "_".join(["row", *docs.columns])
    return keep(docs.withColumn(name, F.monotonically_increasing_id()), "numbered"), name


def without_rows(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` less the rows that ``find`` names, all columns unchanged.

    ``find`` gets (doc_id, text) with a number for each row in place of its id,
    which may repeat or be null, and returns numbers as ``doc_id``.
    """
    rows, number = numbered(docs)
    found = keep(find(rows.select(F.col(number).alias("doc_id"), "text")).select(F.col("doc_id").alias(number)).distinct(), "rows")
    return rows.join(broadcast_if_small(found), number, "left_anti").select(docs.columns)
