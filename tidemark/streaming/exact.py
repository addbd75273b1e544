"""Exact event-time windows over a stream of reading lines.

The watermark of a reading is the largest event time among readings that
arrived before it, over all keys, minus the delay. Spark's own watermark only
moves between micro-batches, so results would depend on the batching. Here
every micro-batch is handled by :meth:`EventTimeStream.process`:

1. parse the lines; compute each reading's ``m`` inside the batch with the
   two-level running maximum, seeded with the largest time of all earlier
   batches (carried state);
2. tumbling / sliding: late (row, window) pairs go to the late output, the
   rest are folded into the carried table of open windows; sessions: readings
   that may join a carried open session are replayed against it, key by key,
   and all others are resolved like a table's. Open sessions hold bounds,
   aggregates and ids only; the readings that joined them are appended to a
   members table per micro-batch;
3. windows (sessions) whose end is at or below ``max_t - delay`` can never
   change again and are emitted (a session with its event times gathered
   from the members table); the others become the next state.

Outputs and state are written under the micro-batch id, so a batch run again
after a failure or restart overwrites exactly what it wrote before. At the end
of input :meth:`flush` emits the windows still open. The result equals the
table job over the same lines, whatever the batching.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import parse, windows
from tidemark.operators.watermark import closed_before, with_shared_max
from tidemark.plans.prefix import bucket_rows_for, buckets_from_stats
from tidemark.streaming.state import VersionedTable, VersionedValue, list_children

OUTPUT_SCHEMA = (
    "kind STRING, key STRING, window_start BIGINT, window_end BIGINT, count BIGINT, sum BIGINT, "
    "max INT, events ARRAY<BIGINT>, seq BIGINT, t BIGINT, value INT"
)
OUTPUT_COLUMNS = [
    "kind", "key", "window_start", "window_end", "count", "sum", "max", "events", "seq", "t", "value",
]
LATE_SCHEMA = "seq BIGINT, key STRING, t BIGINT, value INT"
FLUSH_BATCH = "flush"

# Open sessions are carried without their event times: bounds, aggregates,
# their id, the ids of sessions merged into them and the first micro-batch
# holding one of their readings. Readings that joined a session are appended
# per micro-batch to a members table and gathered once, when it closes.
SESSION_STATE_SCHEMA = (
    "key STRING, window_start BIGINT, window_end BIGINT, count BIGINT, sum BIGINT, max INT, "
    "sid BIGINT, sids ARRAY<BIGINT>, since BIGINT"
)
SESSION_STATE_COLUMNS = [
    "key", "window_start", "window_end", "count", "sum", "max", "sid", "sids", "since",
]
MEMBERS_SCHEMA = "key STRING, sid BIGINT, t BIGINT, batch BIGINT"
_REPLAY_SCHEMA = SESSION_STATE_SCHEMA + ", is_open BOOLEAN, member BOOLEAN, t BIGINT"


def replay_session_ids(rows: list, gap: int, delay: int, initial: list, batch_id: int):
    """Replay one key's readings ``(seq, t, value, m)`` in arrival order
    against its open sessions, keeping ids instead of event times.

    ``initial`` holds dicts with ``start, end, count, sum, max, sid, sids,
    since``. Returns ``(sessions, members)``: every session after the batch
    (closed during it or still open) and ``(sid, t)`` for each reading that
    joined one, tagged with an id that ends up in its session's ``sids``.
    """
    opened = [dict(x, sids=list(x["sids"])) for x in initial]
    closed: list = []
    members: list = []
    for seq, t, v, m in rows:
        limit = None if m is None else m - delay
        if limit is not None and opened:
            still = []
            for x in opened:
                (still if x["end"] > limit else closed).append(x)
            opened = still
        touching = [x for x in opened if x["start"] <= t + gap and t <= x["end"]]
        if len(touching) == 1:
            x = touching[0]
            x["start"], x["end"] = min(x["start"], t), max(x["end"], t + gap)
            x["count"] += 1
            x["sum"] += v
            x["max"] = max(x["max"], v)
            members.append((x["sid"], t))
        elif touching:
            sids = sorted({i for x in touching for i in x["sids"]})
            merged = {
                "start": min([t] + [x["start"] for x in touching]),
                "end": max([t + gap] + [x["end"] for x in touching]),
                "count": 1 + sum(x["count"] for x in touching),
                "sum": v + sum(x["sum"] for x in touching),
                "max": max([v] + [x["max"] for x in touching]),
                "sid": sids[0],
                "sids": sids,
                "since": min(x["since"] for x in touching),
            }
            opened = [x for x in opened if all(x is not y for y in touching)] + [merged]
            members.append((merged["sid"], t))
        elif limit is not None and t + gap <= limit:
            continue
        else:
            opened.append({"start": t, "end": t + gap, "count": 1, "sum": v, "max": v,
                           "sid": seq, "sids": [seq], "since": batch_id})
            members.append((seq, t))
    return closed + opened, members


def _as_output(windows_df: DataFrame) -> DataFrame:
    return windows_df.select(
        F.lit("window").alias("kind"), *windows.WINDOW_COLUMNS,
        F.lit(None).cast("long").alias("seq"), F.lit(None).cast("long").alias("t"),
        F.lit(None).cast("int").alias("value"),
    )


def _late_output(rows: DataFrame) -> DataFrame:
    return rows.select(
        F.lit("late").alias("kind"), "key",
        F.lit(None).cast("long").alias("window_start"), F.lit(None).cast("long").alias("window_end"),
        F.lit(None).cast("long").alias("count"), F.lit(None).cast("long").alias("sum"),
        F.lit(None).cast("int").alias("max"), F.lit(None).cast("array<bigint>").alias("events"),
        "seq", "t", "value",
    )


class EventTimeStream:
    """Tumbling, sliding or session windows with the exact shared watermark.

    ``root`` is a folder of its own holding the output, the carried state and
    the streaming checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        kind: str = "tumbling",
        size: int = 10,
        slide: int | None = None,
        gap: int = 7,
        delay: int = 3,
        emit_late: bool = False,
    ):
        if kind not in ("tumbling", "sliding", "session"):
            raise ValueError(f"unknown window kind {kind!r}")
        if delay < 0:
            raise ValueError("delay must be >= 0")
        self.spark = spark
        self.root = root.rstrip("/")
        self.kind, self.size, self.slide, self.gap, self.delay = kind, size, slide or size, gap, delay
        self.emit_late = emit_late
        self.meta = VersionedValue(spark, f"{self.root}/state/meta")
        state_schema = SESSION_STATE_SCHEMA if kind == "session" else windows.WINDOW_SCHEMA
        self.open = VersionedTable(spark, f"{self.root}/state/open", state_schema)
        self.members = f"{self.root}/state/members"
        self.output = f"{self.root}/output"
        self.late = f"{self.root}/late"
        self.checkpoint = f"{self.root}/checkpoint"

    # ---------------------------------------------------------------- batches

    def _carried(self, batch_id: int):
        prev = self.meta.latest_before(batch_id)
        max_t = None if prev is None else self.meta.read(prev)["max_t"]
        return max_t, self.open.read(prev)

    def process(self, lines: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch of ``seq, line`` rows (foreachBatch)."""
        prev_max, open_state = self._carried(batch_id)
        readings = parse.readings(lines).persist()
        self._cached = [readings]
        try:
            st = readings.agg(
                F.max("t").alias("t"), F.min("seq").alias("lo"), F.max("seq").alias("hi"),
                F.count(F.lit(1)).alias("n"),
            ).first()
            maxes = [x for x in (prev_max, st["t"]) if x is not None]
            new_max = max(maxes) if maxes else None
            per_bucket = bucket_rows_for(st["n"] or 0, self.spark.sparkContext.defaultParallelism)
            bucketing = buckets_from_stats(st["lo"], st["hi"], st["n"], per_bucket)
            marked = with_shared_max(readings, bucketing=bucketing)
            if prev_max is not None:
                marked = marked.withColumn("m", F.greatest("m", F.lit(int(prev_max))))
            if self.kind == "session":
                slices = windows.plan_slice_seconds(readings)
                emitted, still_open = self._sessions(marked, open_state, new_max, batch_id, slices)
                late = None
            else:
                emitted, still_open, late = self._windows(marked, open_state, new_max)
            _as_output(emitted).write.mode("overwrite").parquet(f"{self.output}/batch={batch_id:012d}")
            if self.emit_late and late is not None:
                late.write.mode("overwrite").parquet(f"{self.late}/batch={batch_id:012d}")
            self.open.write(still_open, batch_id)
            # Written last: marks the batch's state complete.
            self.meta.write({"max_t": new_max}, batch_id)
        finally:
            for df in self._cached:
                df.unpersist()

    def _windows(self, marked: DataFrame, open_state: DataFrame, new_max):
        if self.kind == "tumbling":
            assigned = windows.tumbling(marked, self.size)
        else:
            assigned = windows.sliding(marked, self.size, self.slide)
        is_late = closed_before(F.col("window_end"), F.col("m"), self.delay)
        assigned = assigned.withColumn("_late", is_late)
        if self.emit_late:
            # Read by both outputs (windows and late rows): the watermark of
            # the micro-batch is computed once.
            assigned = assigned.persist()
            self._cached.append(assigned)
        fresh = windows.summarize(assigned.where(~F.col("_late"))).select(*windows.WINDOW_COLUMNS)
        merged = (
            open_state.unionByName(fresh)
            .groupBy("key", "window_start", "window_end")
            .agg(
                F.sum("count").alias("count"), F.sum("sum").alias("sum"), F.max("max").alias("max"),
                F.sort_array(F.flatten(F.collect_list("events"))).alias("events"),
            )
            .select(*windows.WINDOW_COLUMNS)
            .persist()
        )
        # Read twice below (emitted part and carried part): computed once.
        self._cached.append(merged)
        done = self._done(F.col("window_end"), new_max)
        late = assigned.where(F.col("_late")).select("seq", "key", "t", "value")
        return merged.where(done), merged.where(~done), late

    def _done(self, end, new_max):
        if new_max is None:
            return F.lit(False)
        return end <= F.lit(int(new_max) - int(self.delay))

    def _sessions(self, marked: DataFrame, open_state: DataFrame, new_max, batch_id: int, slices: int):
        gap, delay = int(self.gap), int(self.delay)
        limit = None if new_max is None else int(new_max) - delay

        def replay(rows: pd.DataFrame, state: pd.DataFrame) -> pd.DataFrame:
            key = rows["key"].iloc[0] if len(rows) else state["key"].iloc[0]
            initial = [
                {"start": int(r.window_start), "end": int(r.window_end), "count": int(r.count),
                 "sum": int(r.sum), "max": int(r.max), "sid": int(r.sid),
                 "sids": [int(x) for x in r.sids], "since": int(r.since)}
                for r in state.itertuples()
            ]
            rows = rows.sort_values("seq", kind="mergesort")
            ordered = [
                (int(q), int(t), int(v), None if pd.isna(m) else int(m))
                for q, t, v, m in zip(rows["seq"], rows["t"], rows["value"], rows["m"])
            ]
            sessions, members = replay_session_ids(ordered, gap, delay, initial, batch_id)
            out = [
                (key, x["start"], x["end"], x["count"], x["sum"], x["max"], x["sid"], x["sids"],
                 x["since"], limit is None or x["end"] > limit, False, None)
                for x in sessions
            ]
            out += [(key, None, None, None, None, None, sid, None, None, None, True, t) for sid, t in members]
            return pd.DataFrame(out, columns=[*SESSION_STATE_COLUMNS, "is_open", "member", "t"])

        rows = windows.session_starts(marked.select("seq", "key", "t", "value", "m"), gap, slice_seconds=slices).persist()
        self._cached.append(rows)
        # Only readings whose batch session touches a carried session can join it.
        spans = rows.groupBy("key", "session_start").agg((F.max("t") + F.lit(gap)).alias("session_end"))
        carried = open_state.select("key", "window_start", "window_end")
        near = spans.join(carried, "key").where("session_start <= window_end AND window_start <= session_end")
        near = near.select("key", "session_start").distinct().persist()
        self._cached.append(near)
        result = (
            rows.join(near, ["key", "session_start"], "left_semi").groupBy("key")
            .cogroup(open_state.groupBy("key"))
            .applyInPandas(replay, _REPLAY_SCHEMA)
            .persist()
        )
        self._cached.append(result)
        fresh = windows.resolve_sessions(
            rows.join(near, ["key", "session_start"], "left_anti"), gap, delay, slices
        ).withColumn("is_open", F.lit(True) if limit is None else F.col("window_end") > F.lit(limit)).persist()
        self._cached.append(fresh)
        opened = fresh.where("is_open")
        members = result.where("member").select("key", "sid", "t")
        members.unionByName(opened.select("key", "sid", F.explode("events").alias("t"))).write.mode("overwrite").parquet(
            f"{self.members}/batch={batch_id}"
        )
        sessions = result.where(~F.col("member"))
        still_open = sessions.where(F.col("is_open")).select(*SESSION_STATE_COLUMNS).unionByName(
            opened.withColumns({"sids": F.array("sid"), "since": F.lit(batch_id).cast("long")}).select(*SESSION_STATE_COLUMNS)
        )
        closed = self._with_events(sessions.where(~F.col("is_open")))
        return closed.unionByName(fresh.where("NOT is_open").select(*windows.WINDOW_COLUMNS)), still_open

    def _with_events(self, sessions: DataFrame) -> DataFrame:
        """Window rows of finished sessions, their event times gathered from
        the members table (only micro-batches since the oldest of them)."""
        since = sessions.agg(F.min("since")).first()[0]
        if since is None:
            return self.spark.createDataFrame([], windows.WINDOW_SCHEMA)
        ids = sessions.select("key", F.col("sid").alias("owner"), F.explode("sids").alias("sid"))
        members = self.spark.read.schema(MEMBERS_SCHEMA).parquet(self.members).where(
            F.col("batch") >= F.lit(int(since))
        )
        events = members.join(ids, ["key", "sid"]).groupBy("key", "owner").agg(
            F.sort_array(F.collect_list("t")).alias("events")
        )
        return sessions.join(
            events.withColumnRenamed("owner", "sid"), ["key", "sid"]
        ).select(*windows.WINDOW_COLUMNS)

    # ---------------------------------------------------------------- control

    def flush(self) -> None:
        """End of input: emit every window (session) still open."""
        last = self.meta.latest()
        if last is None:
            return
        still_open = self.open.read(last)
        if self.kind == "session":
            still_open = self._with_events(still_open)
        _as_output(still_open).write.mode("overwrite").parquet(f"{self.output}/batch={FLUSH_BATCH}")

    def start(self, lines_stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the stream over ``lines_stream`` (columns ``seq, line``)."""
        trigger = trigger or {"availableNow": True}
        return (
            lines_stream.select("seq", "line")
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def results(self) -> DataFrame:
        """All rows emitted so far (windows and, if kept, late readings)."""
        return self._emitted().unionByName(_late_output(self.late_readings()))

    def _emitted(self) -> DataFrame:
        if not list_children(self.spark, self.output):
            return self.spark.createDataFrame([], OUTPUT_SCHEMA)
        return self.spark.read.schema(OUTPUT_SCHEMA + ", batch STRING").parquet(self.output).select(
            *OUTPUT_COLUMNS
        )

    def window_results(self) -> DataFrame:
        return self._emitted().select(*windows.WINDOW_COLUMNS)

    def late_readings(self) -> DataFrame:
        """Late readings so far, from the output of their own (empty unless ``emit_late``)."""
        if not list_children(self.spark, self.late):
            return self.spark.createDataFrame([], LATE_SCHEMA)
        return self.spark.read.schema(LATE_SCHEMA + ", batch STRING").parquet(self.late).drop("batch")
