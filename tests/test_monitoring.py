"""Alerts, spikes, joined devices, repairs and re-sends against direct replays."""

import random
import statistics
from fractions import Fraction

import pytest
from helpers import readings_lines, rows, write_lines

from tidemark.operators import devices, silence, spikes
from tidemark.operators.windows import WINDOW_COLUMNS, summarize, tumbling
from tidemark.plans.prefix import Bucketing
from tidemark.streaming.dedup import DeduplicatedReadings
from tidemark.streaming.repair import RepairedWindows
from tidemark.streaming.sources import parquet_line_stream

READINGS = "seq BIGINT, key STRING, t BIGINT, value INT"


def arrivals(seed, n=400, keys=("a", "b", "b", "b", "", "é"), step=3):
    rng, now, seq, out = random.Random(seed), 0, 0, []
    for _ in range(n):
        now += rng.choice([0, 0, 1, step, 10 * step if rng.random() < 0.05 else 0])
        seq += rng.choice([1, 1, 7])
        out.append((seq, rng.choice(keys), now - rng.choice([0, 0, 0, 2, 40]), rng.randrange(-5, 6)))
    return out


def replayed_alerts(readings, timeout):
    now, last, alerts, open_alerts = None, {}, [], {}
    for seq, key, t, _ in sorted(readings):
        now = t if now is None else max(now, t)
        last[key] = max(last.get(key, t), t)
        for k, own in last.items():
            if now - own > timeout and k not in open_alerts:
                open_alerts[k] = (k, own, seq)
            elif now - own <= timeout and k in open_alerts:
                alerts.append((*open_alerts.pop(k), seq))
    return {*alerts, *((*a, None) for a in open_alerts.values())}


@pytest.mark.parametrize("seed", range(4))
def test_silence_alerts_equal_a_replay(spark, seed):
    readings = arrivals(seed, keys=[*"ab" * 10, *(f"k{i}" for i in range(12)), ""])
    df = spark.createDataFrame(readings, READINGS).repartition(3)
    got = silence.silence_alerts(df, 30, Bucketing(0, 97))
    want = replayed_alerts(readings, 30)
    assert len(want) > 20 and {tuple(r) for r in got.collect()} == want and got.count() == len(want)


def test_no_readings_raise_no_alert(spark):
    assert silence.silence_alerts(spark.createDataFrame([], READINGS)).count() == 0


def test_spikes_equal_exact_statistics(spark):
    readings = arrivals(5, 600)
    # Earlier values 0 and 2: mean 1, deviation 1. 4 lies on the limit, 5 beyond it. Large values lose such digits when rounded.
    for base, key in ((0, "edge"), (2_000_000_000, "large")):
        values = [0, 2] * 20
        readings += [(10_000 + i + base, key, 0, v + base) for i, v in enumerate([*values, 4])]
        readings += [(20_000 + i + base, f"{key}-over", 0, v + base) for i, v in enumerate([*values, 5])]
    readings += [(30_000 + i, "flat", 0, 7 if i < 35 else 8) for i in range(36)]
    got = {r["seq"]: (r["earlier"], r["mean"], r["sd"]) for r in spikes.value_spikes(spark.createDataFrame(readings, READINGS), 30, 3, Bucketing(0, 500)).collect()}
    want, before = {}, {}
    for seq, key, _, v in sorted(readings):
        seen = before.setdefault(key, [])
        if len(seen) >= 30:
            mean = Fraction(sum(seen), len(seen))
            var = sum((x - mean) ** 2 for x in seen) / len(seen)
            if (v - mean) ** 2 > 9 * var:
                want[seq] = (len(seen), float(mean), statistics.pstdev(seen))
        seen.append(v)
    assert got.keys() == want.keys() and {20_040, 2_000_020_040, 30_035} <= want.keys()
    assert all(got[s] == pytest.approx(want[s]) for s in want)


def test_devices_are_joined_as_of_each_reading(spark):
    readings = arrivals(6, 300, keys=["hot.flow", "hot.flow", "hot.temp", "hot.", "a.b.flow", "a.b.temp", "alone.x", "nodot", ".flow", ".temp"])
    got = {tuple(r) for r in devices.join_measures(spark.createDataFrame(readings, READINGS)).collect()}
    want, split = set(), [(s, *k.rpartition(".")[::2], t, v) for s, k, t, v in readings if "." in k]
    for s, device, measure, t, v in split:
        latest = {}
        for s2, d2, m2, t2, v2 in split:
            if d2 == device and m2 != measure and t2 <= t:
                latest[m2] = max(latest.get(m2, (t2, s2, v2)), (t2, s2, v2))
        want |= {(s, device, measure, t, v, m2, s2, t2, v2) for m2, (t2, s2, v2) in latest.items()}
    assert got == want


def test_repairs_add_each_late_reading_once(spark, scratch_dir):
    readings = arrivals(7)
    late = [r for r in readings if r[0] % 3 == 0]
    df = spark.createDataFrame(readings, READINGS)
    of = lambda part: spark.createDataFrame(part, READINGS)
    repaired = RepairedWindows(spark, scratch_dir)
    repaired.store(summarize(tumbling(df.where("seq % 3 <> 0"))))
    assert repaired.repair(of(late[:40])) == 40
    assert repaired.repair(of(late[20:])) == len(late) - 40
    after = rows(repaired.table())
    assert repaired.repair(of(late)) == 0 and rows(repaired.table()) == after
    assert rows(repaired.table(), *WINDOW_COLUMNS) == rows(summarize(tumbling(df)), *WINDOW_COLUMNS)
    assert sum(r[-1] for r in after) == len(late)


@pytest.mark.parametrize("files", [1, 5])
def test_resends_are_left_out_at_any_batching(spark, scratch_dir, files):
    readings = [(k, t * 40_000, v % 2) for _, k, t, v in arrivals(8, 200)]
    lines = [*readings_lines(readings), "a, 0 ,+1", "a,0,1", "no reading", None]
    table = DeduplicatedReadings(spark, f"{scratch_dir}/table")
    size = -(-len(lines) // files)
    for i in range(files):  # one run for each file: a restart after every micro-batch
        part = [None] * (i * size) + lines[i * size : (i + 1) * size]
        folder = write_lines(spark, f"{scratch_dir}/in/{i}", "lines", part)
        spark.read.parquet(f"{folder}/lines.parquet").where(f"seq >= {i * size}").coalesce(1).write.parquet(f"{scratch_dir}/stream/{i}")
        table.start(parquet_line_stream(spark, f"{scratch_dir}/stream/*/*.parquet", max_files_per_trigger=1)).awaitTermination()
    first = {}
    for seq, reading in enumerate([*readings, ("a", 0, 1), ("a", 0, 1)]):
        first.setdefault(reading, seq)
    assert rows(table.table()) == sorted((s, *r) for r, s in first.items())
