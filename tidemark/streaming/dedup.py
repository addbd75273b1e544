"""A table of readings without those that were sent again.

The table itself is the memory of what has arrived, so a re-send is found
however late it comes, and no state is kept elsewhere. Readings are stored by
the day of their event time (days are dealt to a fixed number of folders, so broken clocks
add none), and a micro-batch looks only into the days it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import parse
from tidemark.sources.sink import work_dir
from tidemark.streaming.state import list_children

DAY_FOLDERS = 366
SCHEMA = "seq BIGINT, key STRING, t BIGINT, value INT"
SAME = ["key", "t", "value"]


class DeduplicatedReadings:
    """Appends the first arrival of every (key, t, value).

    Micro-batches must come in the order of ``seq``. Each one writes a folder
    of its own and compares with earlier ones only, so one that runs again after a crash
    gives the same rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        work_dir(spark)
        self.spark, self.root = spark, root.rstrip("/")

    def _stored(self) -> DataFrame | None:
        if not list_children(self.spark, f"{self.root}/readings"):
            return None
        return self.spark.read.schema(f"{SCHEMA}, batch BIGINT, day INT").parquet(f"{self.root}/readings")

    def process(self, lines: DataFrame, batch_id: int) -> None:
        day = F.pmod(F.floor(F.col("t") / 86400), F.lit(DAY_FOLDERS)).cast("int")
        first = parse.readings(lines).groupBy(*SAME).agg(F.min("seq").alias("seq")).withColumn("day", day).persist()
        try:
            new, stored = first, self._stored()
            if stored is not None:
                days = [r["day"] for r in first.select("day").distinct().collect()]  # DAY_FOLDERS at most
                before = stored.where((F.col("batch") < int(batch_id)) & F.col("day").isin(days))
                new = first.join(before.select("day", *SAME), ["day", *SAME], "left_anti")
            # One task for each day and hash of a key, so that days get few files and busy ones several.
            spread = new.repartition("day", F.pmod(F.hash("key", "t"), F.lit(8)))
            spread.select("seq", *SAME, "day").write.mode("overwrite").partitionBy("day").parquet(f"{self.root}/readings/batch={int(batch_id)}")
        finally:
            first.unpersist()

    def start(self, lines_stream: DataFrame, **trigger) -> StreamingQuery:
        trigger = trigger or {"availableNow": True}
        return (
            lines_stream.select("seq", "line").writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.root}/checkpoint").trigger(**trigger).start()
        )

    def table(self) -> DataFrame:
        stored = self._stored()
        return self.spark.createDataFrame([], SCHEMA) if stored is None else stored.select("seq", *SAME)
