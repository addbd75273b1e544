"""Properties that must hold on any input, checked on the sf and odd tables."""

import os

import pytest
from pyspark.sql import functions as F

from tidemark.jobs import pairs as P
from tidemark.jobs import readings as R
from tidemark.jobs import scenarios as SC
from tidemark.jobs import tokens as T
from tidemark.jobs import words as W


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir):
    f = os.path.join(data_dir, request.param)
    if not os.path.exists(f):
        pytest.skip(f"{f} missing")
    return f


def test_parsed_and_rejected_partition_every_line(spark, folder):
    raw = spark.read.parquet(os.path.join(folder, "reading_lines.parquet"))
    ok = R.parse_readings(spark, folder).select("seq")
    bad = R.reading_rejects(spark, folder).select("seq")
    both = ok.unionByName(bad)
    assert both.count() == raw.count() == both.distinct().count()
    praw = spark.read.parquet(os.path.join(folder, "pair_lines.parquet"))
    pboth = P.parse_pairs(spark, folder).select("seq").unionByName(P.pair_rejects(spark, folder).select("seq"))
    assert pboth.count() == praw.count() == pboth.distinct().count()


def test_window_counts_and_late_rows_add_up(spark, folder):
    n = R.parse_readings(spark, folder).count()
    lw = R.late_data_windows(spark, folder)
    on_time = lw.where("kind = 'window'").agg(F.sum("count")).first()[0] or 0
    assert on_time + lw.where("kind = 'late'").count() == n
    batch = R.tumbling_windows_batch(spark, folder).agg(F.sum("count")).first()[0]
    assert batch == n
    sliding = R.sliding_windows_batch(spark, folder).agg(F.sum("count")).first()[0]
    assert sliding == 2 * n
    wm = R.watermark_per_record(spark, folder)
    assert wm.count() == n
    sweep = [r["late"] for r in R.watermark_delay_sweep(spark, folder).orderBy("delay").collect()]
    assert sweep == sorted(sweep, reverse=True)


def test_unbounded_delay_equals_batch(spark, folder):
    big = 10**13
    cols = ["key", "window_start", "window_end", "count", "sum", "max", "events"]
    for late, batch in (
        (R.tumbling_windows(spark, folder, 10, big), R.tumbling_windows_batch(spark, folder, 10)),
        (R.sliding_windows(spark, folder, 20, 10, big), R.sliding_windows_batch(spark, folder, 20, 10)),
        (R.session_windows(spark, folder, 7, big), R.session_windows_batch(spark, folder, 7)),
    ):
        assert late.select(*cols).exceptAll(batch.select(*cols)).count() == 0
        assert batch.select(*cols).exceptAll(late.select(*cols)).count() == 0


def test_batch_sessions_never_touch(spark, folder):
    s = R.session_windows_batch(spark, folder).collect()
    by_key = {}
    for r in s:
        by_key.setdefault(r["key"], []).append((r["window_start"], r["window_end"]))
    for spans in by_key.values():
        spans.sort()
        for (a0, a1), (b0, _) in zip(spans, spans[1:]):
            assert a1 < b0


def test_last_running_value_equals_final(spark, folder):
    running = P.keyed_running_average(spark, folder)
    last = running.groupBy("key").agg(F.max_by(F.struct("count", "sum"), "seq").alias("x")).select(
        "key", "x.count", "x.sum")
    final = P.running_average_final(spark, folder).select("key", "count", "sum")
    assert last.exceptAll(final).count() == 0 and final.exceptAll(last).count() == 0
    rolled = W.word_count_rolling(spark, folder).groupBy("word").agg(F.max("count").alias("count"),
                                                                       F.count(F.lit(1)).alias("n"))
    assert rolled.where("count != n").count() == 0
    assert rolled.select("word", "count").exceptAll(W.word_count_final(spark, folder)).count() == 0


def test_routes_partition_tokens(spark, folder):
    routed = T.side_output_routing(spark, folder)
    counts = T.route_counts(spark, folder)
    assert counts.agg(F.sum("tokens")).first()[0] == routed.count()
    assert routed.select("seq", "pos").distinct().count() == routed.count()


def test_placement_laws(spark, folder):
    p = T.partition_placement(spark, folder, 4)
    assert p.where("rebalance_partition < 0 OR rebalance_partition > 3").count() == 0
    assert p.groupBy("token").agg(F.countDistinct("key_partition").alias("n")).where("n > 1").count() == 0
    # The key partition equals the partition a real hash repartition gives.
    real = (T.tokens_frame(spark, folder).repartition(4, "token")
            .select("seq", "pos", F.spark_partition_id().alias("pid")))
    joined = p.join(real, ["seq", "pos"])
    assert joined.where("pid != key_partition").count() == 0


def test_round_robin_column_deals_rows_evenly(spark):
    from tidemark.operators import placement

    parts, n = 7, 4
    df = spark.range(0, 100_003, numPartitions=parts)
    tagged = df.withColumn("p", placement.round_robin_partition_of(n))
    counts = {r["p"]: r["c"] for r in tagged.groupBy("p").agg(F.count("*").alias("c")).collect()}
    assert sorted(counts) == list(range(n))
    # Each input partition deals its rows in turn: per output, off by at most
    # one row per input partition from an even share.
    assert max(abs(c - 100_003 / n) for c in counts.values()) <= parts
    # Within one input partition, consecutive rows go to consecutive outputs.
    one = spark.range(0, 10, numPartitions=1).withColumn("p", placement.round_robin_partition_of(n))
    ps = [r["p"] for r in one.orderBy("id").collect()]
    assert all((b - a) % n == 1 for a, b in zip(ps, ps[1:]))


def test_key_partition_skew_laws(spark, folder):
    skew = R.key_partition_skew(spark, folder, 8).collect()
    assert sorted(r["partition"] for r in skew) == list(range(8))
    readings = R.parse_readings(spark, folder)
    assert sum(r["readings"] for r in skew) == readings.count()
    assert sum(r["keys"] for r in skew) == readings.select("key").distinct().count()
    top = readings.groupBy("key").count().agg(F.max("count")).first()[0]
    assert max(r["readings"] for r in skew) >= top


def test_approximations_within_bounds(spark, folder):
    readings = R.parse_readings(spark, folder)
    exact = readings.groupBy(F.expr("t - pmod(t, 3600)").alias("window_start")).agg(
        F.countDistinct("key").alias("exact"))
    approx = R.approx_distinct_keys_per_window(spark, folder)
    for r in approx.join(exact, "window_start").collect():
        tol = 2 if r["exact"] < 20 else 0.1 * r["exact"]
        assert abs(r["distinct_keys"] - r["exact"]) <= tol
    q = R.lateness_quantiles_approx(spark, folder)
    wm = R.watermark_per_record(spark, folder).withColumn(
        "lag", F.when(F.col("m") > F.col("t"), F.col("m") - F.col("t")).otherwise(0))
    lags = {}
    for r in wm.select("key", "lag").collect():
        lags.setdefault(r["key"], []).append(r["lag"])
    for r in q.collect():
        vals = sorted(lags[r["key"]])
        n = len(vals)
        for name, qq in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = r[name]
            assert v in vals
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            target = qq * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r["key"], name)


def test_frequent_words_within_bounds(spark, folder):
    final = {r["word"]: r["count"] for r in W.word_count_final(spark, folder).collect()}
    total = sum(final.values())
    got = {r["word"]: r["count"] for r in W.approx_word_frequencies(spark, folder, 0.001).collect()}
    for w, c in final.items():
        if c >= 0.001 * total:
            assert w in got
        if c < 0.0009 * total:
            assert w not in got
    for w, c in got.items():
        assert abs(c - final[w]) <= 0.0001 * total


def test_scenario_requests_are_validated(spark, folder):
    for bad in (dict(name="nope"), dict(name="tumbling", partitions=0), dict(name="tumbling", delay=-1),
                dict(name="tumbling", mode="sideways")):
        with pytest.raises(ValueError):
            SC.ScenarioRequest(**bad).validated()
    lines = SC.run_scenario(spark, folder, "wordcount", "BATCH")
    assert lines.count() == W.word_count_final(spark, folder).count()


def test_sliding_sweep_agrees_with_sliding_windows(spark, folder):
    sweep = {r["delay"]: r for r in R.sliding_delay_sweep(spark, folder).collect()}
    batch = R.sliding_windows_batch(spark, folder).agg(F.sum("count")).first()[0]
    on_time = R.sliding_windows(spark, folder).agg(F.sum("count")).first()[0]
    row = sweep[3]
    assert row["window_rows"] == batch
    assert row["late_window_rows"] == batch - on_time
    assert row["readings"] == R.parse_readings(spark, folder).count()
    ordered = [sweep[d] for d in sorted(sweep)]
    for a, b in zip(ordered, ordered[1:]):
        assert b["late_window_rows"] <= a["late_window_rows"]
    for r in ordered:
        assert r["readings_late_everywhere"] <= r["readings_late_somewhere"] <= r["readings"]


def test_late_sessions_add_up(spark, folder):
    report = R.late_sessions_by_key(spark, folder).collect()
    sessions = R.session_windows(spark, folder)
    assert sum(r["kept"] for r in report) == sessions.agg(F.sum("count")).first()[0]
    assert sum(r["sessions"] for r in report) == sessions.count()
    assert sum(r["readings"] for r in report) == R.parse_readings(spark, folder).count()
    assert all(r["dropped"] >= 0 and r["overlapping_sessions"] <= r["sessions"] for r in report)
