"""Run one of the eight jobs by name, validating the request first.

Every job produces display text lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs import pairs as P
from tidemark.jobs import readings as R
from tidemark.jobs import tokens as T
from tidemark.jobs import words as W
from tidemark.jobs.common import publish, stored
from tidemark.operators import placement, render, routing, running
from tidemark.operators import windows as win
from tidemark.operators.watermark import closed_before, with_shared_max
from tidemark.plans.prefix import plan_buckets
from tidemark.sources.sink import new_output_path, write_table
from tidemark.sources.tables import read_table

# Job names with their default partitions and watermark delay (seconds). Only
# the placement report depends on a number of partitions; Spark chooses it for
# the other jobs, whose results do not depend on it.
SCENARIOS = {
    "wordcount": (None, None),
    "partitioning": (4, None),
    "tumbling": (None, 3),
    "sliding": (None, 3),
    "session": (None, 3),
    "late-data": (None, 0),
    "keyed-state": (None, None),
    "side-outputs": (None, None),
}
MODES = ("STREAMING", "BATCH")


@dataclass(frozen=True)
class ScenarioRequest:
    name: str
    mode: str = "STREAMING"
    partitions: int | None = None
    delay: int | None = None

    def validated(self) -> "ScenarioRequest":
        if self.name not in SCENARIOS:
            raise ValueError(f"unknown job {self.name!r}; choose one of {sorted(SCENARIOS)}")
        mode = str(self.mode).upper()
        if mode not in MODES:
            raise ValueError(f"mode must be one of {MODES}, got {self.mode!r}")
        parts, delay = SCENARIOS[self.name]
        if parts is None and self.partitions is not None:
            raise ValueError(f"{self.name} takes no number of partitions")
        parts = parts if self.partitions is None else int(self.partitions)
        delay = delay if self.delay is None else int(self.delay)
        if parts is not None and parts < 1:
            raise ValueError("partitions must be >= 1")
        if delay is not None and delay < 0:
            raise ValueError("delay must be >= 0")
        return ScenarioRequest(self.name, mode, parts, delay)


def scenario_lines(spark: SparkSession, tables: str, req: ScenarioRequest) -> DataFrame:
    r = req.validated()
    batch = r.mode == "BATCH"
    if r.name == "wordcount":
        if batch:
            return render.word_count_lines(W.word_count_final_frame(spark, tables))
        b = plan_buckets(read_table(spark, tables, "text_lines").select("doc_id"), "doc_id")
        rolled = running.rolling_count(W.words_frame(spark, tables), "word", ["doc_id", "line_no", "pos"], b)
        return render.word_count_lines(rolled)
    if r.name == "partitioning":
        return render.placement_lines(T.placement_frame(spark, tables, r.partitions))
    if r.name in ("tumbling", "sliding", "session"):
        if batch:
            base = R.readings_frame(spark, tables)
            if r.name == "tumbling":
                rows = win.summarize(win.tumbling(base, 10))
            elif r.name == "sliding":
                rows = win.summarize(win.sliding(base, 20, 10))
            else:
                rows = win.sessions_batch(base, 7)
        elif r.name == "tumbling":
            rows = R.tumbling_windows_frame(spark, tables, 10, r.delay)
        elif r.name == "sliding":
            d = win.sliding(R.watermarked_frame(spark, tables), 20, 10)
            rows = win.summarize(d.where(~closed_before(F.col("window_end"), F.col("m"), r.delay)))
        else:
            rows = R.session_windows_frame(spark, tables, 7, r.delay)
        return render.window_lines(rows)
    if r.name == "late-data":
        if batch:  # watermarks play no part: every reading is on time
            return render.window_lines(win.summarize(win.tumbling(R.readings_frame(spark, tables), 10)))
        return render.late_data_lines(R.late_data_windows_frame(spark, tables, 10, r.delay))
    if r.name == "keyed-state":
        return render.running_average_lines(P.keyed_running_average_frame(spark, tables))
    return render.route_lines(T.routed_frame(spark, tables))


def run_scenario(
    spark: SparkSession,
    tables: str,
    name: str = "late-data",
    mode: str = "STREAMING",
    partitions: int | None = None,
    delay: int | None = None,
) -> DataFrame:
    """Validate the request, run the job and write its display lines."""
    req = ScenarioRequest(name, mode, partitions, delay)
    return publish(scenario_lines(spark, tables, req), f"scenario_{req.validated().name}")


def shared_results(spark: SparkSession, tables: str) -> dict[str, tuple[DataFrame, DataFrame | None]]:
    """The result rows of every job in streaming and in batch mode, with the
    default parameters; None where both modes give the same.

    Lines are parsed once, and all windows share one watermark.
    """
    readings = stored(R.readings_frame(spark, tables), "readings")
    arrivals = stored(with_shared_max(readings, bucketing=R.seq_bucketing(spark, tables)), "arrivals")
    tokens = stored(T.tokens_frame(spark, tables), "tokens")
    words = stored(W.words_frame(spark, tables), "words")
    in_order = running.rolling_count(words, "word", ["doc_id", "line_no", "pos"], plan_buckets(words, "doc_id"))
    slices = win.plan_slice_seconds(arrivals)

    tumbling, sliding = win.tumbling(arrivals, 10), win.sliding(arrivals, 20, 10)
    closed = lambda job: closed_before(F.col("window_end"), F.col("m"), SCENARIOS[job][1])
    summary = lambda rows: win.summarize(rows).select(*win.WINDOW_COLUMNS)
    all_tumbling = summary(tumbling)
    late = tumbling.where(closed("late-data")).select(F.lit("late").alias("kind"), "key", "seq", "t", "value")
    on_time = summary(tumbling.where(~closed("late-data"))).select(F.lit("window").alias("kind"), "*")
    return {
        "wordcount": (in_order, running.final_count(words, "word")),
        "partitioning": (placement.tag_placement(tokens, SCENARIOS["partitioning"][0], "token").select(*T.PLACEMENT_COLUMNS), None),
        "tumbling": (summary(tumbling.where(~closed("tumbling"))), all_tumbling),
        "sliding": (summary(sliding.where(~closed("sliding"))), summary(sliding)),
        "session": (win.sessions_with_watermark(arrivals, 7, SCENARIOS["session"][1], slice_seconds=slices),
                    win.sessions_batch(arrivals, 7, slice_seconds=slices)),
        "late-data": (on_time.unionByName(late, allowMissingColumns=True), all_tumbling),
        "keyed-state": (P.keyed_running_average_frame(spark, tables), None),
        "side-outputs": (routing.route_tokens(tokens).select(*T.ROUTED_COLUMNS), None),
    }


def run_all_jobs(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Run all eight jobs in both modes over their whole tables.

    Each job and mode gets a table of its own, ``<out>/<job>-<mode>``, with its row count
    and a preview beside it. Returns one row per job and mode with that count.
    """
    out = out or new_output_path(spark, "all_jobs")
    counts = []
    for job, (streaming, batch) in shared_results(spark, tables).items():
        first = None
        for mode, rows in zip(MODES, (streaming, batch), strict=True):
            result = write_table(first.table if rows is None else rows, f"{out}/{job}-{mode.lower()}")
            result.keep_preview()
            counts.append((job, mode, result.rows))
            first = first or result
    return publish(spark.createDataFrame(counts, "job STRING, mode STRING, result_rows BIGINT"), "run_all_jobs")
