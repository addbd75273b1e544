"""Result sink: write every result row to a table, count them all, keep a
preview of at most 1,000 rows.

The row count is gathered with ``DataFrame.observe`` while the write runs, so
the result is computed once. The preview is read back from the written table,
never collected from the running job.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

PREVIEW_ROWS = 1000


def work_dir(spark: SparkSession) -> str:
    """Shared folder for intermediate and result tables.

    Uses the session's ``spark.checkpoint.dir`` (the folder every executor
    can reach). A local-mode session without the setting gets a fresh folder
    of its own; on a cluster the setting is required.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    d = tempfile.mkdtemp(prefix="tidemark-")
    spark.conf.set("spark.checkpoint.dir", d)
    spark.sparkContext.setCheckpointDir(d)
    return spark.sparkContext.getCheckpointDir() or d


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique table path under the work folder."""
    return os.path.join(work_dir(spark), "tables", f"{name}-{uuid.uuid4().hex[:12]}")


@dataclass
class SinkResult:
    path: str
    rows: int
    preview: DataFrame
    table: DataFrame

    def keep_preview(self) -> DataFrame:
        """Write the preview beside the table and return it read back."""
        path = f"{self.path}-preview"
        self.preview.write.parquet(path)
        return self.table.sparkSession.read.schema(self.table.schema).parquet(path)


def record_count(spark: SparkSession, path: str, rows: int) -> None:
    """Write the number of rows as text to ``{path}.count``."""
    target = spark._jvm.org.apache.hadoop.fs.Path(f"{path}.count")
    out = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target, True)
    try:
        out.write(bytearray(str(rows).encode()))
    finally:
        out.close()


def write_table(
    df: DataFrame,
    path: str | None = None,
    *,
    name: str = "result",
    mode: str = "error",
    preview_rows: int = PREVIEW_ROWS,
    partition_by: list[str] | None = None,
) -> SinkResult:
    """Write ``df`` as Parquet, counting the rows in the same pass; the count is
    recorded beside the table."""
    spark = df.sparkSession
    if path is None:
        path = new_output_path(spark, name)
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    rows = int(obs.get["rows"])
    record_count(spark, path, rows)
    table = spark.read.schema(df.schema).parquet(path)
    if partition_by:
        table = table.select(*df.columns)
    return SinkResult(path=path, rows=rows, preview=table.limit(preview_rows), table=table)
