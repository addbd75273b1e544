"""Event-time windows and their per-key summaries.

Windows are half-open ``[start, end)`` in epoch seconds, aligned to epoch 0
(starts may be negative). A summary row holds ``count``, ``sum`` and ``max``
of the values and ``events``: the event times, ascending, duplicates kept.
Summaries are ordinary grouped aggregates, so Spark combines them map-side
before the shuffle.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import floor_to
from tidemark.sources.sink import work_dir

WINDOW_COLUMNS = ["key", "window_start", "window_end", "count", "sum", "max", "events"]
WINDOW_SCHEMA = (
    "key STRING, window_start BIGINT, window_end BIGINT, count BIGINT, sum BIGINT, "
    "max INT, events ARRAY<BIGINT>"
)


def _check_positive(**kw: int) -> None:
    for name, v in kw.items():
        if v is None or int(v) <= 0:
            raise ValueError(f"{name} must be a positive number of seconds, got {v!r}")


def tumbling(df: DataFrame, size: int = 10, time: str = "t") -> DataFrame:
    """Add ``window_start`` / ``window_end`` of the one tumbling window of each row."""
    _check_positive(size=size)
    start = floor_to(time, size)
    return df.withColumn("window_start", start).withColumn(
        "window_end", F.col("window_start") + F.lit(int(size))
    )


def sliding(df: DataFrame, size: int = 20, slide: int = 10, time: str = "t") -> DataFrame:
    """One row per (row, window) for every sliding window holding the row:
    starts are multiples of ``slide`` with ``start <= t < start + size``."""
    _check_positive(size=size, slide=slide)
    t = F.col(time)
    last = floor_to(time, slide)
    n = (int(size) - 1) // int(slide)  # earlier windows that can still hold t
    starts = F.sequence(last - F.lit(n * int(slide)), last, F.lit(int(slide)))
    starts = F.filter(starts, lambda s: s + F.lit(int(size)) > t)
    return (
        df.withColumn("window_start", F.explode(starts))
        .withColumn("window_end", F.col("window_start") + F.lit(int(size)))
    )


def summarize(
    df: DataFrame,
    group: list[str] | None = None,
    time: str = "t",
    value: str = "value",
    with_events: bool = True,
) -> DataFrame:
    """Per-group window summary: count, sum, max and sorted event times."""
    group = group or ["key", "window_start", "window_end"]
    aggs = [
        F.count(F.lit(1)).alias("count"),
        F.sum(F.col(value).cast("long")).alias("sum"),
        F.max(value).alias("max"),
    ]
    if with_events:
        aggs.append(F.sort_array(F.collect_list(F.col(time).cast("long"))).alias("events"))
    return df.groupBy(*group).agg(*aggs)


# --------------------------------------------------------------------------
# Session windows without lateness
# --------------------------------------------------------------------------

DEFAULT_SLICE_SECONDS = 3600
DEFAULT_SLICE_ROWS = 1_000_000


def plan_slice_seconds(
    df: DataFrame,
    key: str = "key",
    time: str = "t",
    target_rows: int = DEFAULT_SLICE_ROWS,
    base: int = DEFAULT_SLICE_SECONDS,
) -> int:
    """Slice width for :func:`session_starts` that splits hot keys.

    Counts rows per (key, ``base``-second slice), a grouped count combined
    map-side, and narrows the slices so that the busiest one is expected to
    hold at most ``target_rows`` rows. Any width gives the same sessions.
    """
    _check_positive(target_rows=target_rows, base=base)
    slot = F.floor(F.col(time) / F.lit(int(base)))
    busiest = (
        df.groupBy(key, slot.alias("_slot")).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0]
    )
    if not busiest or busiest <= target_rows:
        return int(base)
    return max(1, int(base) * int(target_rows) // int(busiest))


def session_starts(
    df: DataFrame,
    gap: int = 7,
    key: str = "key",
    time: str = "t",
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
) -> DataFrame:
    """Add ``session_start``: the first time of the row's batch session.

    Within a key, rows sorted by time belong to one session while consecutive
    times are at most ``gap`` apart (windows ``[t, t + gap)`` that overlap or
    touch merge). To keep a hot key from landing in one task, time is cut into
    slices of ``slice_seconds``. Rows are shuffled once, on (key, slice); each
    slice finds the session starts inside it, and one small table with a row
    per (key, slice) carries the previous slice's last time and the last
    session start across slice borders.
    """
    _check_positive(gap=gap, slice_seconds=slice_seconds)
    g = F.lit(int(gap))
    s = "_slice"
    t = F.col(time)
    d = df.withColumn(s, F.floor(t / F.lit(int(slice_seconds))).cast("long"))
    w = Window.partitionBy(key, s).orderBy(time)
    d = d.withColumn("_prev", F.lag(time).over(w))
    # Per slice: first and last time, and the last start after its first row.
    summary = d.groupBy(key, s).agg(
        F.min(time).alias("_first"),
        F.max(time).alias("_last"),
        F.max(F.when(F.col("_prev").isNotNull() & (t - F.col("_prev") > g), t)).alias("_inner"),
    )
    ws = Window.partitionBy(key).orderBy(s)
    prev_last = F.lag("_last").over(ws)
    summary = summary.select(
        key, s, "_inner", "_first",
        (prev_last.isNull() | (F.col("_first") - prev_last > g)).alias("_first_starts"),
    ).withColumn(
        "_slice_last_start",
        F.coalesce("_inner", F.when(F.col("_first_starts"), F.col("_first"))),
    ).select(
        key, s, "_first_starts",
        F.max("_slice_last_start").over(ws.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    d = d.join(summary, on=[key, s], how="left")
    start_t = F.when(
        F.col("_prev").isNull(), F.when(F.col("_first_starts"), t)
    ).otherwise(F.when(t - F.col("_prev") > g, t))
    # A range frame takes in every row with an equal time, so ties agree on
    # their session whatever order the sort gives them.
    local = F.max(start_t).over(w.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return d.select(*df.columns, F.coalesce(local, F.col("_carry")).alias("session_start"))


def sessions_batch(
    df: DataFrame,
    gap: int = 7,
    key: str = "key",
    time: str = "t",
    value: str = "value",
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
) -> DataFrame:
    """Batch-mode session summaries: one row per key and session, bounds
    ``[first t, last t + gap)``."""
    rows = session_starts(df, gap, key, time, slice_seconds)
    agg = summarize(rows, [key, "session_start"], time, value).withColumn(
        "window_end", F.element_at("events", -1) + F.lit(int(gap))
    )
    return agg.select(
        F.col(key).alias("key"),
        F.col("session_start").alias("window_start"),
        "window_end",
        "count",
        "sum",
        "max",
        "events",
    )


# --------------------------------------------------------------------------
# Session windows with a shared watermark
# --------------------------------------------------------------------------


def replay_session_rows(
    ts: list[int],
    vs: list[int],
    ms: list[int | None],
    gap: int,
    delay: int,
    initial: list[list] | None = None,
) -> list[list]:
    """Replay one key's readings, given in arrival order, against the watermark.

    ``ts``, ``vs`` and ``ms`` are the readings' times, values and ``m`` (None
    for the first reading of all). A reading proposes ``[t, t + gap)``; it
    merges with every open session it overlaps or touches; with none, it
    starts a new session unless ``t + gap <= m - delay``, in which case it is
    dropped. A session is open while its end is above ``m - delay``; closed
    sessions never merge again. ``initial`` holds sessions still open before
    the first reading, as ``[start, end, times, sum, max]``. Returns the
    sessions in that form, times ascending.
    """
    # Each session: [start, end, times, sum, max]; ``closed`` keeps the rest.
    opened: list[list] = [[s[0], s[1], list(s[2]), s[3], s[4]] for s in (initial or [])]
    closed: list[list] = []
    for t, v, m in zip(ts, vs, ms):
        limit = None if m is None else m - delay
        if limit is not None and opened:
            still = []
            for sess in opened:
                (still if sess[1] > limit else closed).append(sess)
            opened = still
        touching = [x for x in opened if x[0] <= t + gap and t <= x[1]]
        if touching:
            merged = [t, t + gap, [t], v, v]
            for x in touching:
                merged[0] = min(merged[0], x[0])
                merged[1] = max(merged[1], x[1])
                merged[2].extend(x[2])
                merged[3] += x[3]
                merged[4] = max(merged[4], x[4])
                opened.remove(x)
            opened.append(merged)
        elif limit is not None and t + gap <= limit:
            continue
        else:
            opened.append([t, t + gap, [t], v, v])
    return [[x[0], x[1], sorted(x[2]), x[3], x[4]] for x in closed + opened]


DEFAULT_ROWS_PER_CALL = 500_000


def sessions_with_watermark(
    df: DataFrame,
    gap: int = 7,
    delay: int = 3,
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
    rows_per_call: int = DEFAULT_ROWS_PER_CALL,
) -> DataFrame:
    """Session summaries under the shared per-record watermark.

    ``df`` holds readings with ``seq, key, t, value`` and ``m`` (see
    :mod:`tidemark.operators.watermark`). Every exact session lies inside one
    batch session of its key, so batch sessions are computed in parallel first.
    """
    _check_positive(gap=gap, rows_per_call=rows_per_call)
    if delay < 0:
        raise ValueError("delay must be >= 0")
    # Read more than once below: written to the session's checkpoint folder, so
    # the watermark and sessions are not computed twice.
    work_dir(df.sparkSession)
    rows = session_starts(df, gap, slice_seconds=slice_seconds).checkpoint(eager=True)
    return resolve_sessions(rows, gap, delay, slice_seconds, rows_per_call).drop("sid")


def resolve_sessions(
    rows: DataFrame,
    gap: int,
    delay: int,
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
    rows_per_call: int = DEFAULT_ROWS_PER_CALL,
) -> DataFrame:
    """Exact sessions of whole batch sessions, with ``sid``: the ``seq`` of one of their readings.

    ``rows`` has the columns of :func:`sessions_with_watermark` and ``session_start``.

    A batch session none of whose readings is behind the watermark (``t > m - delay``
    for all) comes out unchanged: all sessions it touches are open and none of
    its readings can be dropped. A reading that arrives when the watermark has
    passed the end of its whole batch session finds no open session and is
    dropped at once. What is left of batch sessions with a reading behind the
    watermark, of whatever size, is resolved by
    :func:`tidemark.operators.sessions.exact_sessions`, which splits them over
    event-time slices so no task holds a whole session. One Python call takes
    about ``rows_per_call`` of their rows.
    """
    from tidemark.operators.sessions import exact_sessions

    work_dir(rows.sparkSession)
    session, limit = ["key", "session_start"], F.col("m") - F.lit(int(delay))
    behind = F.coalesce(F.col("t") <= limit, F.lit(False))
    touched = rows.groupBy(*session).agg(
        (F.max("t") + F.lit(int(gap))).alias("_end"), F.max(behind).alias("_behind")
    ).where("_behind").drop("_behind")
    rows = rows.select("seq", "key", "t", "value", "m", "session_start").join(touched, session, "left")
    rows = rows.where(F.coalesce(F.col("_end") > limit, F.lit(True))).checkpoint(eager=True)
    clean = rows.where("_end IS NULL").groupBy(*session).agg(
        (F.max("t") + F.lit(int(gap))).alias("window_end"),
        F.count(F.lit(1)).alias("count"),
        F.sum(F.col("value").cast("long")).alias("sum"),
        F.max("value").alias("max"),
        F.sort_array(F.collect_list(F.col("t").cast("long"))).alias("events"),
        F.min("seq").alias("sid"),
    ).withColumnRenamed("session_start", "window_start")
    pending = rows.where("_end IS NOT NULL").drop("_end")
    n = pending.count()
    if not n:
        return clean
    base_groups = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    groups = max(base_groups, -(-n // int(rows_per_call)))
    return clean.unionByName(exact_sessions(pending, int(gap), int(delay), slice_seconds, groups))
