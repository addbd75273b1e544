"""Session windows under the shared watermark against a direct model.

The model walks all readings in arrival order, keeps every session of every
key as a plain list, and applies the rules literally; it shares no code with
the library.
"""

import os
import random

import pytest

from helpers import readings_lines, write_lines

from tidemark.jobs import readings as R


def model_sessions(readings, gap, delay):
    sessions = {}  # key -> list of dicts
    m = None
    for key, t, v in readings:
        limit = None if m is None else m - delay
        mine = sessions.setdefault(key, [])
        opened = [s for s in mine if limit is None or s["end"] > limit]
        touch = [s for s in opened if s["start"] <= t + gap and t <= s["end"]]
        if touch:
            new = {"start": min([t] + [s["start"] for s in touch]),
                   "end": max([t + gap] + [s["end"] for s in touch]),
                   "ev": [t] + [x for s in touch for x in s["ev"]],
                   "vals": [v] + [x for s in touch for x in s["vals"]]}
            for s in touch:
                mine.remove(s)
            mine.append(new)
        elif limit is not None and t + gap <= limit:
            pass
        else:
            mine.append({"start": t, "end": t + gap, "ev": [t], "vals": [v]})
        m = t if m is None else max(m, t)
    out = []
    for key, ss in sessions.items():
        for s in ss:
            out.append((key, s["start"], s["end"], len(s["ev"]), sum(s["vals"]), max(s["vals"]),
                        tuple(sorted(s["ev"]))))
    return sorted(out)


def _job(spark, folder, gap, delay):
    df = R.session_windows(spark, folder, gap, delay)
    return sorted((r["key"], r["window_start"], r["window_end"], r["count"], r["sum"], r["max"],
                   tuple(r["events"])) for r in df.collect())


def test_random_arrivals_match_model(spark, scratch_dir):
    rnd = random.Random(7)
    readings = []
    clock = 0
    for _ in range(400):
        clock += rnd.choice([0, 1, 1, 2, 3, 5, 9])
        t = clock - rnd.choice([0, 0, 0, 1, 4, 8, 15, 30])
        readings.append((rnd.choice(["a", "a", "a", "b", "c"]), t, rnd.randint(-5, 9)))
    write_lines(spark, scratch_dir, "reading_lines", readings_lines(readings))
    for gap, delay in ((7, 3), (7, 0), (3, 10), (7, 1000)):
        assert _job(spark, scratch_dir, gap, delay) == model_sessions(readings, gap, delay), (gap, delay)


def test_sf_tables_match_model(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    # Parsing is checked against SQL elsewhere; the model takes the typed rows.
    typed = sorted((r["seq"], r["key"], r["t"], r["value"])
                   for r in R.parse_readings(spark, folder).collect())
    readings = [(k, t, v) for _, k, t, v in typed]
    assert _job(spark, folder, 7, 3) == model_sessions(readings, 7, 3)


def model_late_sessions(readings, gap, delay):
    """Per key: readings, kept, dropped, sessions, overlapping sessions."""
    sessions = model_sessions(readings, gap, delay)
    out = {}
    for key, _, _ in readings:
        out.setdefault(key, [0, 0, 0, 0, 0])[0] += 1
    by_key = {}
    for key, start, end, count, *_ in sessions:
        by_key.setdefault(key, []).append((start, end, count))
    for key, ss in by_key.items():
        row = out[key]
        row[1] = sum(c for _, _, c in ss)
        row[3] = len(ss)
        ss.sort()
        # A session overlaps or touches one that starts no later (earlier in
        # (start, end) order): brute force over all earlier sessions.
        row[4] = sum(1 for i, (s0, _, _) in enumerate(ss) if any(s0 <= e for _, e, _ in ss[:i]))
    for row in out.values():
        row[2] = row[0] - row[1]
    return sorted((k, *v) for k, v in out.items())


def test_late_sessions_by_key_match_model(spark, scratch_dir, data_dir):
    rnd = random.Random(11)
    readings = []
    clock = 0
    for _ in range(500):
        clock += rnd.choice([0, 1, 2, 3, 6, 10])
        t = clock - rnd.choice([0, 0, 0, 2, 9, 20, 60])
        readings.append((rnd.choice(["a", "a", "b", "B", ""]), t, rnd.randint(-3, 9)))
    write_lines(spark, scratch_dir, "reading_lines", readings_lines(readings))
    for gap, delay in ((7, 3), (7, 0), (3, 10)):
        got = sorted(tuple(r) for r in R.late_sessions_by_key(spark, scratch_dir, gap, delay).collect())
        want = model_late_sessions(readings, gap, delay)
        assert got == want, (gap, delay)
        assert any(r[2] > 0 for r in want) and any(r[5] > 0 for r in want)
    folder = os.path.join(data_dir, "sf0.001")
    typed = sorted((r["seq"], r["key"], r["t"], r["value"])
                   for r in R.parse_readings(spark, folder).collect())
    got = sorted(tuple(r) for r in R.late_sessions_by_key(spark, folder).collect())
    assert got == model_late_sessions([(k, t, v) for _, k, t, v in typed], 7, 3)


def test_many_small_replay_groups_match_model(spark, scratch_dir):
    from tidemark.operators import windows as W

    rnd = random.Random(3)
    readings = []
    clock = 0
    for _ in range(300):
        clock += rnd.choice([0, 1, 2, 4, 8])
        t = clock - rnd.choice([0, 0, 1, 5, 12, 40])
        readings.append((rnd.choice(["x", "x", "y", "z"]), t, rnd.randint(0, 9)))
    write_lines(spark, scratch_dir, "reading_lines", readings_lines(readings))
    df = W.sessions_with_watermark(R.watermarked_frame(spark, scratch_dir), 7, 3, rows_per_call=3)
    assert _sessions_of(df) == model_sessions(readings, 7, 3)


def test_narrow_slices_give_the_same_sessions(spark, scratch_dir):
    from tidemark.operators import windows as W

    rnd = random.Random(5)
    readings = []
    clock = 0
    for _ in range(300):
        clock += rnd.choice([0, 1, 2, 3])
        t = clock - rnd.choice([0, 0, 1, 6, 25])
        readings.append((rnd.choice(["hot", "hot", "hot", "cold"]), t, rnd.randint(0, 9)))
    write_lines(spark, scratch_dir, "reading_lines", readings_lines(readings))
    typed = R.readings_frame(spark, scratch_dir)
    width = W.plan_slice_seconds(typed, target_rows=20)
    assert 1 <= width < 3600
    batch = R.session_windows_batch(spark, scratch_dir).collect()
    for w in (width, 1, 7, 10):
        narrow = W.sessions_batch(typed, 7, slice_seconds=w).collect()
        assert sorted(map(tuple, narrow)) == sorted(map(tuple, batch)), w
        exact = W.sessions_with_watermark(R.watermarked_frame(spark, scratch_dir), 7, 3, slice_seconds=w)
        assert _sessions_of(exact) == model_sessions(readings, 7, 3), w


def _sessions_of(df):
    return sorted((r["key"], r["window_start"], r["window_end"], r["count"], r["sum"], r["max"],
                   tuple(r["events"])) for r in df.collect())


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_sliced_sessions_match_model(spark, scratch_dir, seed):
    """Sessions resolved over event-time slices (union-find per slice and a
    stitch pass), with narrow slices, a dominant key, equal times, readings
    ahead of the others and readings minutes late."""
    from tidemark.operators import windows as W

    rnd = random.Random(100 + seed)
    readings = []
    clock = 0
    for _ in range(250):
        clock += rnd.choice([0, 0, 1, 1, 2, 3, 5, 9, 15])
        t = clock - rnd.choice([0, 0, 0, 0, 1, 2, 4, 8, 15, 30, 80, 200]) + rnd.choice([0] * 6 + [20])
        readings.append((rnd.choice(["hot", "hot", "hot", "hot", "a", "b"]), t, rnd.randint(-5, 9)))
    write_lines(spark, scratch_dir, "reading_lines", readings_lines(readings))
    marked = R.watermarked_frame(spark, scratch_dir)
    for gap, delay in ((7, 3), (3, 0), (5, 10)):
        want = model_sessions(readings, gap, delay)
        for width in (1, 5, 3600):
            got = _sessions_of(W.sessions_with_watermark(marked, gap, delay, slice_seconds=width))
            assert got == want, (gap, delay, width)


def test_long_gap_sessions_on_sf_tables_match_model(spark, data_dir):
    """A ten-minute gap turns each busy key into a session spanning days."""
    from tidemark.operators import windows as W

    folder = os.path.join(data_dir, "sf0.001")
    typed = sorted((r["seq"], r["key"], r["t"], r["value"])
                   for r in R.parse_readings(spark, folder).collect())
    want = model_sessions([(k, t, v) for _, k, t, v in typed], 600, 3)
    assert _sessions_of(R.session_windows_hot_key(spark, folder)) == want
    marked = R.watermarked_frame(spark, folder)
    for width in (600, 3600):
        got = _sessions_of(W.sessions_with_watermark(marked, 600, 3, slice_seconds=width))
        assert got == want, width


def test_readings_after_the_end_of_their_sessions_are_not_resolved_one_by_one(spark, scratch_dir, monkeypatch):
    """One clock far ahead makes all later readings late; they are dropped without a pass in arrival order."""
    from tidemark.operators import sessions
    from tidemark.operators import windows as W

    readings = [("a", 50, 1), ("ahead", 9_000, 2)] + [(k, t, 3) for t in range(100, 160, 4) for k in "ab"]
    write_lines(spark, scratch_dir, "reading_lines", readings_lines(readings))
    monkeypatch.setattr(sessions, "exact_sessions", None)
    got = _sessions_of(W.sessions_with_watermark(R.watermarked_frame(spark, scratch_dir), 7, 3))
    assert got == model_sessions(readings, 7, 3) and len(got) == 2
