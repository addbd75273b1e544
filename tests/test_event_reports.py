"""Fast clocks, held values, revised windows, funnels and quarantine replays on small arrivals."""

import random

import pytest
from helpers import rows, write_lines
from test_monitoring import READINGS, arrivals

from tidemark.jobs.readings import ingest_readings
from tidemark.operators import clocks, funnel, holding, revisions
from tidemark.operators.watermark import with_shared_max
from tidemark.operators.windows import summarize, tumbling
from tidemark.plans.prefix import Bucketing
from tidemark.streaming.exact import EventTimeStream
from tidemark.streaming.quarantine import Quarantine

BUCKETS = Bucketing(0, 97)


@pytest.mark.parametrize("seed", range(3))
def test_blame_goes_to_the_key_without_which_a_reading_is_on_time(spark, seed):
    ahead = {"a": 15, "c": 30}
    readings = [(s, k, t + (ahead.get(k, 0) if s % 3 == 0 else 0), v) for s, k, t, v in arrivals(seed, keys=["a", "b", "c", "c", "", "é"])]
    late = lambda t, earlier: bool(earlier) and t // 10 * 10 + 10 <= max(earlier) - 3
    want = {}
    for i, (_, key, t, _) in enumerate(readings):
        earlier = readings[:i]
        if late(t, [r[2] for r in earlier]):
            for k in {r[1] for r in earlier} - {key}:
                if not late(t, [r[2] for r in earlier if r[1] != k]):
                    want.setdefault(k, []).append(key)
    got = clocks.fast_clock_keys(spark.createDataFrame(readings, READINGS), bucketing=BUCKETS)
    assert want and rows(got) == sorted((k, len(v), len(set(v))) for k, v in want.items())


def test_values_weigh_as_long_as_they_hold(spark):
    readings = [(1, "a", -10, 4), (2, "a", 20, 8), (3, "a", 20, 6), (4, "a", 9000, 1), (5, "", 3599, 2)]
    got = rows(holding.hourly_average(spark.createDataFrame(readings, READINGS)))
    assert got == [("", 0, 1, 2.0), ("", 3600, 3599, 2.0), ("a", -3600, 10, 4.0), ("a", 0, 3600, (20 * 4 + 3580 * 6) / 3600),
                   ("a", 3600, 20, 6.0), ("a", 7200, 1800, 1.0), ("a", 10800, 1800, 1.0)]
    assert holding.hourly_average(spark.createDataFrame([], READINGS)).count() == 0


def test_unlimited_lateness_ends_in_the_full_windows(spark):
    df = spark.createDataFrame(arrivals(3), READINGS)
    marked = with_shared_max(df, bucketing=BUCKETS)
    results, refused = revisions.window_revisions(marked, allowed_lateness=10**6, bucketing=BUCKETS)
    last = {}
    for r in sorted(results.collect(), key=lambda r: r["revision"]):
        assert r["revision"] == last.get(r[:3], (0,))[0] + 1
        last[r[:3]] = (r["revision"], r["count"], r["sum"], r["max"])
    full = summarize(tumbling(df), revisions.WINDOW, with_events=False)
    assert refused.count() == 0 and sorted((*k, *v[1:]) for k, v in last.items()) == rows(full)


def test_readings_past_the_allowed_lateness_are_refused(spark):
    arrived = [(1, "a", 5, 1), (2, "a", 100, 1), (3, "a", 6, 7), (4, "a", 31, 2), (5, "a", 32, 3)]
    marked = with_shared_max(spark.createDataFrame(arrived, READINGS), bucketing=BUCKETS)
    results, refused = revisions.window_revisions(marked, bucketing=BUCKETS)
    assert rows(refused) == [(3, "a", 6, 7)]
    assert [r for r in rows(results.fillna(0, ["late_seq"])) if r[1] == 30] == [("a", 30, 40, 1, 4, 1, 2, 2), ("a", 30, 40, 2, 5, 2, 5, 3)]


def test_funnels_equal_a_search_of_all_chains(spark):
    rng, kinds = random.Random(1), ["view", "click", "purchase", "error", None]
    events = [(rng.choice([1, 1, 2, 3, 4, None]), rng.choice([None, *range(40)]), rng.choice(kinds)) for _ in range(60)]
    df = spark.createDataFrame(events, "user_id BIGINT, s INT, event_type STRING")
    df = df.selectExpr("user_id", "timestamp_ntz'1969-12-31 23:59:50' + make_dt_interval(0, 0, 0, s) AS ts", "event_type")
    want = {}
    for user in (1, 2, 3, 4):
        of = lambda kind: [s for u, s, k in events if u == user and k == kind and s is not None]
        clicked = [(v, c) for v in of("view") for c in of("click") if v < c <= v + 5]
        bought = [p - v for v, c in clicked for p in of("purchase") if c < p <= v + 5]
        if of("view"):
            want[user] = (3 if bought else 2 if clicked else 1, min(bought) * 1_000_000 if bought else None)
    got = funnel.funnel(df.union(df), limit=5_000_000)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == want and got.count() == len(want)


def test_a_second_replay_adds_nothing(spark, scratch_dir):
    lines = ["a,5,1", "b,6,2,x", "c,٧,３", "d,1772409600250,4", "e,-1,1.5", "f,-1500000000001,1,", "k٣,8.0,1", "", None]
    typed, rejects = ingest_readings(spark, write_lines(spark, scratch_dir, "reading_lines", lines))
    quarantine = Quarantine(spark, f"{scratch_dir}/quarantine", typed.table)
    quarantine.store(rejects.table)
    assert quarantine.replay() == 4
    for _ in range(2):
        assert rows(quarantine.readings()) == [(0, "a", 5, 1), (1, "b", 6, 2), (2, "c", 7, 3), (3, "d", 1772409600, 4), (5, "f", -1500000001, 1)]
        assert rows(quarantine.rejects(), "seq", "reason") == [(4, "value"), (6, "time"), (7, "blank"), (8, "null")]
        assert quarantine.replay() == 0


def test_late_readings_of_a_stream_have_their_own_output(spark, scratch_dir):
    readings, stream = arrivals(2), EventTimeStream(spark, f"{scratch_dir}/stream", emit_late=True)
    for batch in range(3):
        part = [(s, f"{k},{t},{v}") for s, k, t, v in readings[batch::3]]
        stream.process(spark.createDataFrame([(s + 10_000 * batch, line) for s, line in part], "seq BIGINT, line STRING"), batch)
    stream.flush()
    late = spark.read.parquet(f"{stream.root}/late")
    assert 0 < late.count() == stream.late_readings().count()
    assert spark.read.parquet(f"{stream.root}/output").where("kind <> 'window'").count() == 0
    assert stream.window_results().selectExpr("sum(count)").first()[0] + late.count() == len(readings)
    assert stream.results().where("kind = 'late'").count() == late.count()
