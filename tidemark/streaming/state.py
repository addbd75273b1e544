"""Batch-versioned snapshot tables on any Hadoop-compatible file system.

A snapshot for batch ``b`` lives at ``<root>/v=<b>``; Spark's ``_SUCCESS``
marker shows it was written completely. Batch ``b`` always starts from the
newest complete snapshot below ``b``, so running a batch again gives the same
result and overwrites the same files.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


class VersionedTable:
    """Snapshots of a small state table, one per micro-batch id."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def path(self, version: int) -> str:
        return f"{self.root}/{_PREFIX}{int(version):012d}"

    def versions(self) -> list[int]:
        out = []
        for name in list_children(self.spark, self.root):
            if name.startswith(_PREFIX) and path_exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                out.append(int(name[len(_PREFIX):]))
        return sorted(out)

    def latest_before(self, version: int) -> int | None:
        older = [v for v in self.versions() if v < version]
        return older[-1] if older else None

    def latest(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def read(self, version: int | None) -> DataFrame:
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path(version))

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self.path(version))


class VersionedValue:
    """A small JSON value per micro-batch id, written without a Spark job.

    Written last in a batch, so its presence marks the batch complete.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, version: int) -> str:
        return f"{self.root}/{_PREFIX}{int(version):012d}.json"

    def versions(self) -> list[int]:
        out = []
        for name in list_children(self.spark, self.root):
            if name.startswith(_PREFIX) and name.endswith(".json"):
                out.append(int(name[len(_PREFIX):-5]))
        return sorted(out)

    def latest_before(self, version: int) -> int | None:
        older = [v for v in self.versions() if v < version]
        return older[-1] if older else None

    def latest(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def read(self, version: int | None):
        if version is None:
            return None
        fs, p = _fs(self.spark, self.path(version))
        stream = fs.open(p)
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            return json.loads(reader.readLine())
        finally:
            stream.close()

    def write(self, value, version: int) -> None:
        fs, p = _fs(self.spark, self.path(version))
        out = fs.create(p, True)
        try:
            out.write(bytearray(json.dumps(value).encode("utf-8")))
        finally:
            out.close()
