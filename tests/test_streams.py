"""Exact session streams and running totals against direct models.

Input files are written by the test, one micro-batch each; the stream is
stopped halfway and restarted from its checkpoint, then flushed.
"""

import datetime as dt
import os
import random

from helpers import BASE, readings_lines, rows
from test_sessions_model import model_sessions

from tidemark.streaming import keyed, outputs
from tidemark.streaming.exact import EventTimeStream
from tidemark.streaming.sources import ARRIVAL_LINES_SCHEMA, TEXT_LINES_SCHEMA, parquet_line_stream


def _write_chunk(spark, folder, index, rows):
    spark.createDataFrame(
        [(seq, BASE + dt.timedelta(seconds=seq), line) for seq, line in rows], ARRIVAL_LINES_SCHEMA
    ).coalesce(1).write.parquet(os.path.join(folder, f"{index:04d}"))


def test_session_stream_matches_model_across_restart(spark, scratch_dir):
    rnd = random.Random(21)
    readings = []
    clock = 0
    for _ in range(240):
        clock += rnd.choice([0, 1, 1, 2, 3, 6])
        t = clock - rnd.choice([0, 0, 0, 1, 3, 9, 25, 60]) + rnd.choice([0] * 8 + [15])
        readings.append((rnd.choice(["busy", "busy", "busy", "x", "y"]), t, rnd.randint(-4, 9)))
    lines = list(enumerate(readings_lines(readings)))
    chunks = [lines[i:i + 30] for i in range(0, len(lines), 30)]
    src = os.path.join(scratch_dir, "in")
    s = EventTimeStream(spark, os.path.join(scratch_dir, "sessions"), "session", gap=7, delay=3)
    glob = os.path.join(src, "*", "*.parquet")
    for part in (chunks[:4], chunks[4:]):
        for rows in part:
            _write_chunk(spark, src, rows[0][0], rows)
        q = s.start(parquet_line_stream(spark, glob, max_files_per_trigger=1))
        q.awaitTermination()
    s.flush()
    got = sorted((r["key"], r["window_start"], r["window_end"], r["count"], r["sum"], r["max"],
                  tuple(r["events"])) for r in s.window_results().collect())
    assert got == model_sessions(readings, 7, 3)


def test_running_totals_spread_a_hot_key(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(keyed, "MERGE_EVERY", 2)
    monkeypatch.setattr(keyed, "bucket_rows_for", lambda rows, parallelism: 40)
    rng = random.Random(3)
    pairs = [(seq, "hot" if rng.random() < 0.9 else rng.choice("abé"), rng.randrange(-9, 10)) for seq in range(1, 1000)]
    averages, step = keyed.RunningAverages(spark, scratch_dir), 200
    for batch in (0, 1, 1, 2, 3, 4, 4):  # some are delivered again, as after a crash
        part = [(seq, f"{key},{value}") for seq, key, value in pairs[batch * step : (batch + 1) * step]]
        averages.process(spark.createDataFrame([*part, (10_000 + batch, None)], "seq BIGINT, line STRING"), batch)
    averages.process(spark.createDataFrame([], "seq BIGINT, line STRING"), 5)
    seen, want = {}, []
    for seq, key, value in pairs:
        n, total = seen.get(key, (0, 0))
        seen[key] = n, total = n + 1, total + value
        want.append((seq, key, value, n, total, total / n))
    assert rows(averages.table()) == want


def test_rows_dropped_behind_the_watermark_are_counted(spark, scratch_dir):
    # A micro-batch is held against the watermark that the one before it worked with.
    for i, lines in enumerate((["a,100,1"], ["a,101,1"], ["a,5,1", "b,6,1", "a,102,1"])):
        _write_chunk(spark, f"{scratch_dir}/in", i, list(enumerate(lines, 10 * i)))
    stream = parquet_line_stream(spark, f"{scratch_dir}/in/*/*.parquet", ARRIVAL_LINES_SCHEMA, max_files_per_trigger=1)
    query = keyed.to_table(outputs.native_tumbling_stream(stream), f"{scratch_dir}/out", f"{scratch_dir}/checkpoint")
    query.awaitTermination()
    assert outputs.late_rows_dropped(query) == 2


def test_word_totals_hold_one_row_for_each_word(spark, scratch_dir):
    totals = outputs.WordTotalsStream(spark, f"{scratch_dir}/totals")
    for i, line in enumerate(["b a", "a, A!", None]):  # a restart after each file
        spark.createDataFrame([(i, 1, line)], TEXT_LINES_SCHEMA).write.parquet(f"{scratch_dir}/in/{i}")
        totals.start(parquet_line_stream(spark, f"{scratch_dir}/in/*/*.parquet", TEXT_LINES_SCHEMA)).awaitTermination()
    assert rows(totals.totals()) == [("a", 3), ("b", 1)]


def test_session_stream_replays_only_readings_near_open_sessions(spark, scratch_dir, monkeypatch):
    from tidemark.operators import windows

    resolved, resolve = [], windows.resolve_sessions

    def counted(rows, *args):
        resolved.append(sorted(r["seq"] for r in rows.collect()))
        return resolve(rows, *args)

    monkeypatch.setattr(windows, "resolve_sessions", counted)
    readings = [("a", 10, 1), ("b", 11, 2), ("a", 15, 3), ("a", 40, 4), ("b", 90, 5)]
    lines = list(enumerate(readings_lines(readings)))
    s = EventTimeStream(spark, os.path.join(scratch_dir, "near"), "session", gap=7, delay=3)
    for batch_id, part in enumerate((lines[:2], lines[2:])):
        s.process(spark.createDataFrame(part, "seq BIGINT, line STRING"), batch_id)
    s.flush()
    got = sorted((r["key"], r["window_start"], r["window_end"], r["count"], r["sum"], r["max"], tuple(r["events"]))
                 for r in s.window_results().collect())
    assert resolved == [[0, 1], [3, 4]] and got == model_sessions(readings, 7, 3)
