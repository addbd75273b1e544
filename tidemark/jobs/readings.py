"""Jobs over ``reading_lines``: ingest, the shared watermark, tumbling,
sliding and session windows, and reports on late data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import floor_to, hour_of
from tidemark.jobs.common import publish, publish_result, publish_split, stored
from tidemark.operators import parse, windows
from tidemark.operators.watermark import closed_before, lag_behind, with_own_max, with_shared_max
from tidemark.plans.prefix import Bucketing, plan_buckets, running_aggregates
from tidemark.sources.sink import work_dir
from tidemark.sources.tables import read_table, reading_lines

WATERMARK_DELAYS = (0, 1, 3, 10, 30, 60, 300, 900, 3600)
LAG_BUCKETS = (0, 1, 10, 60, 600, 3600, 86400)


# ------------------------------------------------------------------ inputs


def readings_frame(spark: SparkSession, tables: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed readings ``seq, key, t, value`` (plus raw columns in ``extra``)."""
    cols = ("seq", "line", *[c for c in extra if c not in ("seq", "line")])
    parsed = parse.classify_readings(reading_lines(spark, tables, cols))
    return parsed.where(F.col("reason").isNull()).select(*parse.READING_COLUMNS, *extra)


def seq_bucketing(spark: SparkSession, tables: str) -> Bucketing:
    """Bucket plan for ``seq``, from the raw table's ``seq`` column alone."""
    return plan_buckets(read_table(spark, tables, "reading_lines").select("seq"), "seq")


def watermarked_frame(
    spark: SparkSession, tables: str, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Readings with ``m``: the largest ``t`` among earlier readings."""
    return with_shared_max(readings_frame(spark, tables, extra), bucketing=seq_bucketing(spark, tables))


def _tumbling_late(df: DataFrame, size: int, delay: int) -> DataFrame:
    d = windows.tumbling(df, size)
    return d.withColumn("late", closed_before(F.col("window_end"), F.col("m"), delay))


# ------------------------------------------------------------------ ingest


def ingest_readings(spark: SparkSession, tables: str, out: str | None = None):
    """Write typed readings and the quarantine of rejected lines.

    Returns ``(readings_result, rejects_result)`` sink results."""
    classified = parse.classify_readings(reading_lines(spark, tables, ("seq", "line")))
    return publish_split(classified, "readings", parse.READING_COLUMNS, parse.REJECT_COLUMNS, out)


def parse_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Typed readings table ``seq, key, t, value``; bad lines go to quarantine."""
    return ingest_readings(spark, tables)[0].table


def reading_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine ``seq, line, reason`` with the first rule each line breaks."""
    return ingest_readings(spark, tables)[1].table


def parse_quality_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Per arrival hour (UTC) and outcome ('ok' or the reject reason): lines."""
    c = parse.classify_readings(reading_lines(spark, tables, ("received_at", "line")))
    out = c.groupBy(
        hour_of("received_at").alias("hour"), F.coalesce("reason", F.lit("ok")).alias("outcome")
    ).agg(F.count(F.lit(1)).alias("lines"))
    return publish(out, "parse_quality_by_hour")


# ------------------------------------------------------------------ watermark


def watermark_per_record(
    spark: SparkSession, tables: str, delay: int = 3, size: int = 10
) -> DataFrame:
    """Every reading with ``m``, the watermark ``m - delay`` and whether its
    tumbling window was already closed on arrival."""
    d = _tumbling_late(watermarked_frame(spark, tables), size, delay)
    out = d.select(
        "seq", "key", "t", "m", (F.col("m") - F.lit(int(delay))).alias("watermark"), "late"
    )
    return publish(out, "watermark_per_record")


# ------------------------------------------------------------------ tumbling


def tumbling_windows_frame(
    spark: SparkSession, tables: str, size: int = 10, delay: int = 3
) -> DataFrame:
    d = _tumbling_late(watermarked_frame(spark, tables), size, delay)
    return windows.summarize(d.where(~F.col("late"))).select(*windows.WINDOW_COLUMNS)


def tumbling_windows(spark: SparkSession, tables: str, size: int = 10, delay: int = 3) -> DataFrame:
    """Tumbling window summaries per key, late readings left out."""
    return publish(tumbling_windows_frame(spark, tables, size, delay), "tumbling_windows")


def tumbling_windows_batch(spark: SparkSession, tables: str, size: int = 10) -> DataFrame:
    """Tumbling window summaries per key over all readings (batch mode)."""
    d = windows.tumbling(readings_frame(spark, tables), size)
    out = windows.summarize(d).select(*windows.WINDOW_COLUMNS)
    return publish(out, "tumbling_windows_batch")


# ------------------------------------------------------------------ sliding


def sliding_windows(
    spark: SparkSession, tables: str, size: int = 20, slide: int = 10, delay: int = 3
) -> DataFrame:
    """Sliding window summaries; lateness is judged per window."""
    d = windows.sliding(watermarked_frame(spark, tables), size, slide)
    d = d.where(~closed_before(F.col("window_end"), F.col("m"), delay))
    out = windows.summarize(d).select(*windows.WINDOW_COLUMNS)
    return publish(out, "sliding_windows")


def sliding_windows_batch(
    spark: SparkSession, tables: str, size: int = 20, slide: int = 10
) -> DataFrame:
    """Sliding window summaries over all readings (batch mode)."""
    d = windows.sliding(readings_frame(spark, tables), size, slide)
    out = windows.summarize(d).select(*windows.WINDOW_COLUMNS)
    return publish(out, "sliding_windows_batch")


# ------------------------------------------------------------------ sessions


def session_slices(spark: SparkSession, tables: str) -> int:
    """Event-time slice width for session jobs, narrowed where a key is hot."""
    return windows.plan_slice_seconds(readings_frame(spark, tables))


def session_windows_frame(
    spark: SparkSession, tables: str, gap: int = 7, delay: int = 3, readings: DataFrame | None = None
) -> DataFrame:
    """Sessions of the table's readings; ``readings`` are these, if a caller has stored them already."""
    if readings is None:
        readings = stored(readings_frame(spark, tables), "readings")
    return windows.sessions_with_watermark(
        with_shared_max(readings, bucketing=seq_bucketing(spark, tables)), gap, delay,
        slice_seconds=windows.plan_slice_seconds(readings),
    )


def session_windows(spark: SparkSession, tables: str, gap: int = 7, delay: int = 3) -> DataFrame:
    """Session windows under the shared watermark: closed sessions never
    merge again and readings that would only form a closed session drop."""
    out = session_windows_frame(spark, tables, gap, delay)
    return publish(out, "session_windows")


def session_windows_hot_key(
    spark: SparkSession, tables: str, gap: int = 600, delay: int = 3
) -> DataFrame:
    """Session windows under the shared watermark with a ten-minute gap.

    Busy keys report more often than every ten minutes, so each forms a
    session spanning days that holds a large share of all readings. Such
    sessions are resolved over event-time slices, so none is held by one task
    (see :mod:`tidemark.operators.sessions`)."""
    out = session_windows_frame(spark, tables, gap, delay)
    return publish(out, "session_windows_hot_key")


def session_windows_batch(spark: SparkSession, tables: str, gap: int = 7) -> DataFrame:
    """Session windows over all readings (batch mode)."""
    out = windows.sessions_batch(readings_frame(spark, tables), gap, slice_seconds=session_slices(spark, tables))
    return publish(out, "session_windows_batch")


def session_stats_by_key(spark: SparkSession, tables: str, gap: int = 7) -> DataFrame:
    """Per key: sessions, readings in them, longest and mean session length."""
    rows = windows.session_starts(readings_frame(spark, tables), gap, slice_seconds=session_slices(spark, tables))
    per_session = rows.groupBy("key", "session_start").agg(
        F.count(F.lit(1)).alias("n"), (F.max("t") + F.lit(int(gap)) - F.col("session_start")).alias("len")
    )
    out = per_session.groupBy("key").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("n").alias("readings"),
        F.max("len").alias("longest"),
        F.avg("len").alias("mean_length"),
    )
    return publish(out, "session_stats_by_key")


def late_sessions_by_key(spark: SparkSession, tables: str, gap: int = 7, delay: int = 3) -> DataFrame:
    """Per key, what the shared watermark does to session windows.

    ``readings`` parsed, ``kept`` in some session, ``dropped`` (proposed a
    window that was already closed and touched no open session), ``sessions``
    emitted, and ``overlapping_sessions``: sessions that overlap or touch a
    session of the same key starting no later. Batch sessions never do; an
    overlap means a reading arrived after the session it belongs to had
    closed, and started a new one beside it.

    Overlaps are found with a running maximum of earlier sessions' ends per
    key, computed as a two-level prefix scan so a key with very many
    sessions is spread over several tasks.
    """
    work_dir(spark)
    readings = stored(readings_frame(spark, tables), "readings")
    sess = session_windows_frame(spark, tables, gap, delay, readings)
    sess = sess.select("key", "window_start", "window_end", "count").checkpoint(eager=True)
    # Buckets of session start time sized by density (the busiest key-hour),
    # not by the min-max span, which a few readings with broken clocks
    # stretch over decades.
    width = windows.plan_slice_seconds(sess, time="window_start", target_rows=200_000)
    flagged = running_aggregates(
        sess, {"prev_end": ("max", "window_end")}, ["window_start", "window_end"],
        Bucketing(0, width), partition_by=("key",), exclusive=True,
    )
    overlap = F.col("prev_end").isNotNull() & (F.col("window_start") <= F.col("prev_end"))
    per_key = flagged.groupBy("key").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("count").alias("kept"),
        F.count(F.when(overlap, 1)).alias("overlapping_sessions"),
    )
    totals = readings.groupBy("key").agg(F.count(F.lit(1)).alias("readings"))
    out = totals.join(per_key, "key", "left").select(
        "key",
        "readings",
        F.coalesce("kept", F.lit(0)).cast("long").alias("kept"),
        (F.col("readings") - F.coalesce("kept", F.lit(0))).cast("long").alias("dropped"),
        F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
        F.coalesce("overlapping_sessions", F.lit(0)).cast("long").alias("overlapping_sessions"),
    )
    return publish(out, "late_sessions_by_key")


# ------------------------------------------------------------------ late data


def late_data_windows_frame(
    spark: SparkSession, tables: str, size: int = 10, delay: int = 0
) -> DataFrame:
    d = _tumbling_late(watermarked_frame(spark, tables), size, delay)
    win = windows.summarize(d.where(~F.col("late"))).select(
        F.lit("window").alias("kind"),
        *windows.WINDOW_COLUMNS,
        F.lit(None).cast("long").alias("seq"),
        F.lit(None).cast("long").alias("t"),
        F.lit(None).cast("int").alias("value"),
    )
    late = d.where(F.col("late")).select(
        F.lit("late").alias("kind"),
        "key",
        F.lit(None).cast("long").alias("window_start"),
        F.lit(None).cast("long").alias("window_end"),
        F.lit(None).cast("long").alias("count"),
        F.lit(None).cast("long").alias("sum"),
        F.lit(None).cast("int").alias("max"),
        F.lit(None).cast("array<bigint>").alias("events"),
        "seq",
        "t",
        "value",
    )
    return win.unionByName(late)


def late_data_windows(spark: SparkSession, tables: str, size: int = 10, delay: int = 0) -> DataFrame:
    """Tumbling windows of on-time readings plus one row per late reading.

    Each kind is an output of its own: ``kind=window`` and ``kind=late``."""
    rows = late_data_windows_frame(spark, tables, size, delay)
    return publish_result(rows, "late_data_windows", partition_by=["kind"]).table


def late_readings(spark: SparkSession, tables: str, size: int = 10, delay: int = 3) -> DataFrame:
    """Every late reading, the window it missed and the watermark overshoot."""
    d = _tumbling_late(watermarked_frame(spark, tables), size, delay).where("late")
    out = d.select(
        "seq", "key", "t", "value", "window_start", "window_end", "m",
        (F.col("m") - F.lit(int(delay)) - F.col("window_end")).alias("overshoot"),
    )
    return publish(out, "late_readings")


def late_counts_by_key(spark: SparkSession, tables: str, size: int = 10, delay: int = 3) -> DataFrame:
    """Per key: readings, late readings and the late fraction."""
    d = _tumbling_late(watermarked_frame(spark, tables), size, delay)
    out = d.groupBy("key").agg(
        F.count(F.lit(1)).alias("readings"), F.sum(F.col("late").cast("long")).alias("late")
    ).withColumn("late_fraction", F.col("late") / F.col("readings"))
    return publish(out, "late_counts_by_key")


def late_events_by_window(
    spark: SparkSession, tables: str, size: int = 10, delay: int = 3
) -> DataFrame:
    """Per key and window: what its late readings would have added."""
    d = _tumbling_late(watermarked_frame(spark, tables), size, delay).where("late")
    return publish(windows.summarize(d).select(*windows.WINDOW_COLUMNS), "late_events_by_window")


def window_restatement(spark: SparkSession, tables: str, size: int = 10, delay: int = 3) -> DataFrame:
    """Per key and window: count emitted on time against the final count."""
    d = _tumbling_late(watermarked_frame(spark, tables), size, delay)
    out = (
        d.groupBy("key", "window_start", "window_end")
        .agg(
            F.sum((~F.col("late")).cast("long")).alias("emitted_count"),
            F.count(F.lit(1)).alias("final_count"),
        )
        .withColumn("missing", F.col("final_count") - F.col("emitted_count"))
    )
    return publish(out, "window_restatement")


def late_rate_by_hour(spark: SparkSession, tables: str, size: int = 10, delay: int = 3) -> DataFrame:
    """Per arrival hour (UTC): readings received and how many were late."""
    d = _tumbling_late(watermarked_frame(spark, tables, extra=("received_at",)), size, delay)
    out = d.groupBy(hour_of("received_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum(F.col("late").cast("long")).alias("late")
    )
    return publish(out, "late_rate_by_hour")


def shared_watermark_cost(
    spark: SparkSession, tables: str, size: int = 10, delay: int = 3
) -> DataFrame:
    """Per key: late readings under the shared watermark against a per-key one."""
    b = seq_bucketing(spark, tables)
    d = with_shared_max(readings_frame(spark, tables), bucketing=b)
    d = with_own_max(d, bucketing=b)
    d = windows.tumbling(d, size)
    out = d.groupBy("key").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(closed_before(F.col("window_end"), F.col("m"), delay).cast("long")).alias("late_shared"),
        F.sum(closed_before(F.col("window_end"), F.col("m_own"), delay).cast("long")).alias("late_own"),
    )
    return publish(out, "shared_watermark_cost")


def _lateness_slack(spark: SparkSession, tables: str, size: int) -> DataFrame:
    """Per reading: ``slack = m - window_end``; late at delay d iff slack >= d."""
    d = windows.tumbling(watermarked_frame(spark, tables), size)
    return d.select((F.col("m") - F.col("window_end")).alias("slack"))


def watermark_delay_sweep(
    spark: SparkSession, tables: str, delays: tuple[int, ...] = WATERMARK_DELAYS, size: int = 10
) -> DataFrame:
    """For each candidate delay: readings, late readings and late fraction.

    One pass: each delay is a conditional count over the same scan."""
    delays = tuple(sorted({int(x) for x in delays}))
    s = _lateness_slack(spark, tables, size)
    counts = s.agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.count(F.when(F.col("slack") >= F.lit(d), 1)).alias(f"late_{i}") for i, d in enumerate(delays)],
    )
    stack = F.explode(
        F.array(*[F.struct(F.lit(d).cast("long").alias("delay"), F.col(f"late_{i}").alias("late"))
                  for i, d in enumerate(delays)])
    ).alias("x")
    out = counts.select("readings", stack).select(
        "x.delay", "readings", "x.late", F.try_divide("x.late", "readings").alias("late_fraction")
    )
    return publish(out, "watermark_delay_sweep")


def sliding_delay_sweep(
    spark: SparkSession,
    tables: str,
    delays: tuple[int, ...] = WATERMARK_DELAYS,
    size: int = 20,
    slide: int = 10,
) -> DataFrame:
    """For each candidate delay, what sliding windows would leave out.

    Lateness is judged per window: a reading is left out of the window
    ending at ``e`` when ``e <= m - delay``, and may still count in a later
    window. Per delay: readings, (reading, window) rows, the rows left out,
    readings left out of at least one window and readings left out of all.

    A reading's windows end at ``e_min, e_min + slide, ..., e_max``, so the
    number it misses is ``floor((m - delay - e_min) / slide) + 1`` clamped to
    ``[0, windows]``: no (reading, window) rows are generated, and all delays
    are conditional sums over one scan, combined map-side.
    """
    windows._check_positive(size=size, slide=slide)
    delays = tuple(sorted({int(x) for x in delays}))
    if any(x < 0 for x in delays):
        raise ValueError("delays must be >= 0")
    d = watermarked_frame(spark, tables)
    t, m = F.col("t"), F.col("m")
    first_start = floor_to(t - F.lit(int(size)), slide) + F.lit(int(slide))
    last_start = floor_to("t", slide)
    d = d.select(
        m,
        (first_start + F.lit(int(size))).alias("e_min"),
        (last_start + F.lit(int(size))).alias("e_max"),
        ((last_start - first_start) / F.lit(int(slide)) + F.lit(1)).cast("long").alias("k"),
    )

    def missed(delay: int) -> Column:
        n = F.floor((m - F.lit(delay) - F.col("e_min")) / F.lit(int(slide))).cast("long") + F.lit(1)
        return F.coalesce(F.least(F.greatest(n, F.lit(0)), F.col("k")), F.lit(0))

    aggs = [F.count(F.lit(1)).alias("readings"), F.sum("k").alias("window_rows")]
    for i, x in enumerate(delays):
        aggs += [
            F.sum(missed(x)).alias(f"rows_{i}"),
            F.count(F.when(F.col("e_min") <= m - F.lit(x), 1)).alias(f"some_{i}"),
            F.count(F.when(F.col("e_max") <= m - F.lit(x), 1)).alias(f"all_{i}"),
        ]
    counts = d.agg(*aggs)
    stack = F.explode(
        F.array(*[
            F.struct(
                F.lit(x).cast("long").alias("delay"),
                F.col(f"rows_{i}").alias("late_window_rows"),
                F.col(f"some_{i}").alias("readings_late_somewhere"),
                F.col(f"all_{i}").alias("readings_late_everywhere"),
            )
            for i, x in enumerate(delays)
        ])
    ).alias("x")
    out = counts.select("readings", "window_rows", stack).select(
        "x.delay", "readings", "window_rows",
        F.coalesce("x.late_window_rows", F.lit(0)).cast("long").alias("late_window_rows"),
        "x.readings_late_somewhere", "x.readings_late_everywhere",
        (F.coalesce("x.late_window_rows", F.lit(0)) / F.col("window_rows")).alias("late_fraction"),
    )
    return publish(out, "sliding_delay_sweep")


def delay_recommendation(
    spark: SparkSession, tables: str, target: float = 0.01, size: int = 10
) -> DataFrame:
    """Smallest whole-second delay whose late share is at most ``target``.

    With K = floor(target * readings), the answer is one more than the
    (K+1)-th largest slack, or 0 when at most K readings are late at delay 0.
    The slack histogram is ranked with a two-level running sum, so no task
    sorts all readings.
    """
    s = _lateness_slack(spark, tables, size)
    # One row per distinct slack: small, and read several times below.
    hist = s.groupBy("slack").agg(F.count(F.lit(1)).alias("n")).cache()
    readings = int(hist.agg(F.sum("n")).first()[0] or 0)
    k = int(float(target) * readings)
    late_hist = hist.where(F.col("slack") >= 0).withColumn("neg", -F.col("slack"))
    ranked = running_aggregates(
        late_hist, {"above": ("sum", "n")}, ["neg"],
        plan_buckets(late_hist, "neg", rows_per_bucket=200_000),
    )
    # The (K+1)-th largest slack: the largest slack whose running count of
    # readings with slack >= it exceeds K. None when at most K are late.
    kth = ranked.where(F.col("above") > F.lit(k)).agg(F.max("slack")).first()[0]
    delay = 0 if kth is None else int(kth) + 1
    late = ranked.where(F.col("slack") >= F.lit(delay)).agg(F.max("above")).first()[0] or 0
    hist.unpersist()
    out = spark.createDataFrame(
        [(float(target), delay, readings, int(late))],
        "target DOUBLE, delay BIGINT, readings BIGINT, late BIGINT",
    )
    return publish(out, "delay_recommendation")


def lateness_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """How far readings lie behind the largest earlier time, in fixed buckets."""
    d = watermarked_frame(spark, tables)
    lag = lag_behind(F.col("t"), F.col("m"))
    low = F.lit(LAG_BUCKETS[0])
    for bound in LAG_BUCKETS[1:]:
        low = F.when(lag >= bound, F.lit(bound)).otherwise(low)
    counts = d.groupBy(low.cast("long").alias("bucket_low")).agg(F.count(F.lit(1)).alias("readings"))
    bounds = spark.createDataFrame(
        [(lo, hi) for lo, hi in zip(LAG_BUCKETS, list(LAG_BUCKETS[1:]) + [None])],
        "bucket_low BIGINT, bucket_high BIGINT",
    )
    out = F.broadcast(bounds).join(counts, "bucket_low", "left").select(
        "bucket_low", "bucket_high", F.coalesce("readings", F.lit(0)).alias("readings")
    )
    return publish(out, "lateness_histogram")


def lateness_quantiles_approx(spark: SparkSession, tables: str, accuracy: int = 10_000) -> DataFrame:
    """Per key: approximate p50, p90, p99 of the lag behind the largest
    earlier time (each an actual lag of the key, rank error below 1%)."""
    d = watermarked_frame(spark, tables).withColumn("lag", lag_behind(F.col("t"), F.col("m")))
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    out = d.groupBy("key").agg(F.count(F.lit(1)).alias("readings"), q.alias("q")).select(
        "key", "readings",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )
    return publish(out, "lateness_quantiles_approx")


# ------------------------------------------------------------------ totals


def reading_key_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Per key: count, sum and max of values, first and last event time."""
    out = readings_frame(spark, tables).groupBy("key").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum(F.col("value").cast("long")).alias("sum"),
        F.max("value").alias("max"),
        F.min("t").alias("min_t"),
        F.max("t").alias("max_t"),
    )
    return publish(out, "reading_key_totals")


def approx_distinct_keys_per_window(
    spark: SparkSession, tables: str, size: int = 3600, rsd: float = 0.01
) -> DataFrame:
    """Per event-time window: exact reading count and a HyperLogLog++
    estimate of distinct keys (fixed memory per window)."""
    d = readings_frame(spark, tables)
    start = floor_to("t", size)
    out = d.groupBy(start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct("key", rsd).alias("distinct_keys"),
    ).select(
        "window_start", (F.col("window_start") + F.lit(int(size))).alias("window_end"),
        "readings", "distinct_keys",
    )
    return publish(out, "approx_distinct_keys_per_window")


def key_partition_skew(spark: SparkSession, tables: str, partitions: int = 8) -> DataFrame:
    """Load of each partition when readings are hash-partitioned by key.

    ``pmod(hash(key), n)`` is the partition Spark's hash partitioner gives a
    row for ``repartition(n, key)``; computing it as a column counts the load
    with partial aggregates instead of moving every reading."""
    if partitions < 1:
        raise ValueError("partitions must be >= 1")
    d = readings_frame(spark, tables).select(F.pmod(F.hash("key"), F.lit(int(partitions))).alias("partition"), "key")
    per_key = d.groupBy("partition", "key").agg(F.count(F.lit(1)).alias("n"))
    per_part = per_key.groupBy("partition").agg(
        F.sum("n").alias("readings"), F.count(F.lit(1)).alias("keys")
    )
    ids = spark.range(int(partitions)).select(F.col("id").cast("int").alias("partition"))
    out = F.broadcast(ids).join(per_part, "partition", "left").select(
        "partition",
        F.coalesce("readings", F.lit(0)).cast("long").alias("readings"),
        F.coalesce("keys", F.lit(0)).cast("long").alias("keys"),
    )
    return publish(out, "key_partition_skew")


def result_sink_preview(spark: SparkSession, tables: str, size: int = 10, delay: int = 3) -> DataFrame:
    """Write tumbling window results, record the number of all rows and keep a
    preview of at most 1,000 beside them; return the written table."""
    res = publish_result(tumbling_windows_frame(spark, tables, size, delay), "result_sink_preview")
    res.keep_preview()
    return res.table
