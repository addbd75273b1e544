"""Recorded results, redelivered batches, empty tables and skewed order columns."""

import pytest
from helpers import readings_lines, write_lines, write_text

from tidemark.jobs import pairs, readings, scenarios, tokens, words
from tidemark.operators import render
from tidemark.plans.prefix import plan_buckets
from tidemark.sources import sink
from tidemark.streaming.merge import WordTotalsMerge


@pytest.fixture
def lines(spark, scratch_dir):
    write_lines(spark, scratch_dir, "reading_lines", readings_lines([("a", 1, 5), ("a", 25, 1), ("b", 3, 2), ("a", 26, 4), ("a", 2, 9)]))
    write_lines(spark, scratch_dir, "pair_lines", ["k,1", "k,4", "bad"])
    write_lines(spark, scratch_dir, "token_lines", ["3,-4 x"])
    return write_text(spark, scratch_dir, [(1, 1, "rain and rain")])


def test_results_come_with_count_and_preview(spark, scratch_dir):
    res = sink.write_table(spark.range(1500), f"{scratch_dir}/t")
    assert res.rows == 1500 and open(f"{scratch_dir}/t.count").read() == "1500"
    assert res.keep_preview().count() == 1000 == spark.read.parquet(f"{scratch_dir}/t-preview").count()
    assert sink.write_table(spark.range(3), f"{scratch_dir}/u").keep_preview().count() == 3


def test_late_readings_have_their_own_output(spark, scratch_dir, lines):
    rows = readings.late_data_windows_frame(spark, lines)
    res = sink.write_table(rows, f"{scratch_dir}/late", partition_by=["kind"])
    late = spark.read.parquet(f"{scratch_dir}/late/kind=late")
    assert sorted((r["key"], r["t"], r["value"]) for r in late.collect()) == [("a", 2, 9), ("b", 3, 2)]
    assert res.table.where("kind = 'window'").count() == 2


@pytest.mark.parametrize("before_snapshot", [True, False])
def test_a_batch_delivered_again_after_a_crash_counts_once(spark, scratch_dir, monkeypatch, before_snapshot):
    text = spark.createDataFrame([(1, 1, "a b a")], "doc_id bigint, line_no int, line string")
    other = spark.createDataFrame([(2, 1, "b")], "doc_id bigint, line_no int, line string")
    totals = WordTotalsMerge(spark, f"{scratch_dir}/m")
    write = totals.target.snapshots.write

    def crash(df, version):
        if not before_snapshot:
            write(df, version)
        raise OSError("lost")

    monkeypatch.setattr(totals.target.snapshots, "write", crash)
    with pytest.raises(OSError):
        totals.deliver(text, "first")
    again = WordTotalsMerge(spark, f"{scratch_dir}/m")
    again.deliver(other, "second")
    assert again.deliver(text, "first") == before_snapshot
    assert not again.deliver(text, "first")
    assert sorted(map(tuple, again.table().collect())) == [("a", 2), ("b", 2)]


WINDOW = "WINDOW [0s, 10s) key=b count=1 sum=2 max=2 events=[3]"
EXPECTED = {
    ("wordcount", "BATCH"): (2, "rain -> 2"),
    ("wordcount", "STREAMING"): (3, "rain -> 1"),
    ("partitioning", "BATCH"): (3, None),
    ("partitioning", "STREAMING"): (3, None),
    ("tumbling", "BATCH"): (3, WINDOW),
    ("tumbling", "STREAMING"): (2, "WINDOW [0s, 10s) key=a count=1 sum=5 max=5 events=[1]"),
    ("sliding", "BATCH"): (6, "WINDOW [-10s, 10s) key=b count=1 sum=2 max=2 events=[3]"),
    ("sliding", "STREAMING"): (4, "WINDOW [20s, 40s) key=a count=2 sum=5 max=4 events=[25, 26]"),
    ("session", "BATCH"): (3, "WINDOW [1s, 9s) key=a count=2 sum=14 max=9 events=[1, 2]"),
    ("session", "STREAMING"): (2, "WINDOW [25s, 33s) key=a count=2 sum=5 max=4 events=[25, 26]"),
    ("late-data", "BATCH"): (3, WINDOW),
    ("late-data", "STREAMING"): (4, "LATE event key=b time=3s value=2 (side output)"),
    ("keyed-state", "BATCH"): (2, "k: value=4 -> count=2 sum=5 avg=2.50"),
    ("keyed-state", "STREAMING"): (2, "k: value=4 -> count=2 sum=5 avg=2.50"),
    ("side-outputs", "BATCH"): (3, "VALID (main output): 3"),
    ("side-outputs", "STREAMING"): (3, "NEGATIVE (side output): -4"),
}


def test_every_job_in_every_mode(spark, lines):
    for (name, mode), (count, line) in EXPECTED.items():
        got = [r["line"] for r in scenarios.run_scenario(spark, lines, name, mode).collect()]
        assert len(got) == count and (line is None or line in got), (name, mode, got)
    with pytest.raises(ValueError):
        scenarios.run_scenario(spark, lines, "tumbling", partitions=3)


def test_averages_are_rounded_once(spark):
    rows = [(335001, 1000003), (-335001, 1000003), (1, 200), (5, 1000), (-1, 3), (2**31 - 1, 1), (0, 7)]
    df = spark.createDataFrame(rows, "sum bigint, count bigint").select(render.two_decimals("sum", "count"))
    assert [r[0] for r in df.collect()] == ["0.33", "-0.33", "0.01", "0.01", "-0.33", "2147483647.00", "0.00"]


def test_one_far_value_leaves_many_buckets(spark):
    df = spark.range(100_000).union(spark.createDataFrame([(10**15,)], "id bigint"))
    plan = plan_buckets(df, "id", rows_per_bucket=1000)
    sizes = df.groupBy(plan.column("id").alias("b")).count().orderBy("b").collect()
    assert len(sizes) > 90 and max(r["count"] for r in sizes) < 3000


def test_jobs_on_empty_tables(spark, scratch_dir):
    empty = spark.createDataFrame([], "seq bigint, received_at timestamp, line string")
    for name in ("reading_lines", "pair_lines", "token_lines"):
        empty.write.parquet(f"{scratch_dir}/{name}.parquet")
    spark.createDataFrame([], "doc_id bigint, line_no int, line string").write.parquet(f"{scratch_dir}/text_lines.parquet")
    for job in (readings.parse_readings, readings.session_windows, readings.late_data_windows, readings.delay_recommendation,
                readings.watermark_delay_sweep, readings.late_sessions_by_key, pairs.parse_pairs, pairs.keyed_running_average,
                tokens.side_output_routing, tokens.partition_placement, words.word_count_rolling):
        assert job(spark, scratch_dir).count() in (0, 1, len(readings.WATERMARK_DELAYS)), job.__name__


def test_parsing_writes_both_outputs_at_once(spark, lines):
    good, bad = pairs.ingest_pairs(spark, lines)
    assert (good.rows, bad.rows) == (2, 1)
    assert bad.table.columns == ["seq", "line", "reason"] and bad.table.first()["line"] == "bad"
