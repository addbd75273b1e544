from helpers import readings_lines, rows, write_lines

from tidemark.jobs import readings as R
from tidemark.jobs import reports as REP

DEFAULT = [("s1", 1, 10), ("s1", 4, 20), ("s2", 3, 5), ("s1", 12, 30), ("s2", 14, 15),
           ("s2", 16, 25), ("s1", 18, 40), ("s1", 35, 50), ("s2", 36, 60), ("s1", 50, 70)]

WCOLS = ("key", "window_start", "window_end", "count", "sum", "max", "events")


def _w(df):
    return rows(df.select(*WCOLS))


def test_three_readings_two_windows(spark, scratch_dir):
    write_lines(spark, scratch_dir, "reading_lines", ["k,1,10", "k,2,5", "k,11,7"])
    lines = sorted(r["line"] for r in REP.render_windows(spark, scratch_dir).collect())
    assert lines == [
        "WINDOW [0s, 10s) key=k count=2 sum=15 max=10 events=[1, 2]",
        "WINDOW [10s, 20s) key=k count=1 sum=7 max=7 events=[11]",
    ]


def test_default_tumbling_sliding_session(spark, scratch_dir):
    write_lines(spark, scratch_dir, "reading_lines", readings_lines(DEFAULT))
    assert _w(R.tumbling_windows(spark, scratch_dir)) == sorted([
        ("s1", 0, 10, 2, 30, 20, [1, 4]), ("s1", 10, 20, 2, 70, 40, [12, 18]),
        ("s1", 30, 40, 1, 50, 50, [35]), ("s1", 50, 60, 1, 70, 70, [50]),
        ("s2", 0, 10, 1, 5, 5, [3]), ("s2", 10, 20, 2, 40, 25, [14, 16]),
        ("s2", 30, 40, 1, 60, 60, [36]),
    ])
    sliding = _w(R.sliding_windows(spark, scratch_dir))
    assert ("s1", -10, 10, 2, 30, 20, [1, 4]) in sliding
    assert ("s1", 0, 20, 4, 100, 40, [1, 4, 12, 18]) in sliding
    assert ("s2", 0, 20, 3, 45, 25, [3, 14, 16]) in sliding
    assert len(sliding) == 12
    assert _w(R.session_windows(spark, scratch_dir)) == sorted([
        ("s1", 1, 11, 2, 30, 20, [1, 4]), ("s1", 12, 25, 2, 70, 40, [12, 18]),
        ("s1", 35, 42, 1, 50, 50, [35]), ("s1", 50, 57, 1, 70, 70, [50]),
        ("s2", 3, 10, 1, 5, 5, [3]), ("s2", 14, 23, 2, 40, 25, [14, 16]),
        ("s2", 36, 43, 1, 60, 60, [36]),
    ])
    assert _w(R.session_windows_batch(spark, scratch_dir)) == _w(R.session_windows(spark, scratch_dir))


def _late_times(spark, folder, delay):
    df = R.late_data_windows(spark, folder, 10, delay)
    late = sorted(r["t"] for r in df.where("kind = 'late'").collect())
    first = [r["events"] for r in df.where("kind = 'window' AND window_start = 0").collect()]
    return late, first


def test_late_data_by_delay(spark, scratch_dir):
    times = [1, 4, 12, 3, 15, 25, 8, 27]
    write_lines(spark, scratch_dir, "reading_lines", [f"a,{t},1" for t in times])
    assert _late_times(spark, scratch_dir, 0) == ([3, 8], [[1, 4]])
    assert _late_times(spark, scratch_dir, 2) == ([3, 8], [[1, 4]])
    assert _late_times(spark, scratch_dir, 3) == ([8], [[1, 3, 4]])
    assert _late_times(spark, scratch_dir, 15) == ([8], [[1, 3, 4]])
    assert _late_times(spark, scratch_dir, 16) == ([], [[1, 3, 4, 8]])
    assert _late_times(spark, scratch_dir, 30) == ([], [[1, 3, 4, 8]])
    report = [r["line"] for r in REP.late_data_report(spark, scratch_dir).collect()]
    assert "LATE event key=a time=3s value=1 (side output)" in report


def _arrivals(spec: str):
    out = []
    for item in spec.split():
        k, t = item.split("@")
        out.append((k, int(t), 1))
    return readings_lines(out)


def _events(df):
    return sorted((r["key"], r["window_start"], r["window_end"], tuple(r["events"])) for r in df.collect())


def test_event_time_edge_cases(spark, scratch_dir):
    cases = [
        ("tumbling", "a@9 a@1", [("a", 0, 10, (1, 9))]),
        ("tumbling", "a@1 b@10 a@9", [("a", 0, 10, (1,)), ("b", 10, 20, (10,))]),
        ("tumbling", "a@-10 a@-1", [("a", -10, 0, (-10, -1))]),
        ("sliding", "a@1 a@12 a@5", [("a", -10, 10, (1,)), ("a", 0, 20, (1, 5, 12)), ("a", 10, 30, (12,))]),
        ("session", "a@0 a@7 a@15", [("a", 0, 14, (0, 7)), ("a", 15, 22, (15,))]),
        ("session", "a@0 b@7 a@7", [("a", 0, 7, (0,)), ("a", 7, 14, (7,)), ("b", 7, 14, (7,))]),
        ("session", "a@0 b@8 a@5", [("a", 0, 7, (0,)), ("a", 5, 12, (5,)), ("b", 8, 15, (8,))]),
        ("session", "a@0 b@20 a@5", [("a", 0, 7, (0,)), ("b", 20, 27, (20,))]),
        ("session", "a@10 b@16 a@4", [("a", 4, 17, (4, 10)), ("b", 16, 23, (16,))]),
    ]
    for kind, spec, expected in cases:
        write_lines(spark, scratch_dir, "reading_lines", _arrivals(spec))
        if kind == "tumbling":
            df = R.tumbling_windows(spark, scratch_dir, 10, 0)
        elif kind == "sliding":
            df = R.sliding_windows(spark, scratch_dir, 20, 10, 0)
        else:
            df = R.session_windows(spark, scratch_dir, 7, 0)
        assert _events(df) == sorted(expected), (kind, spec)
