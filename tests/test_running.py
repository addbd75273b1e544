from helpers import rows, write_lines, write_text

from tidemark.jobs import pairs as P
from tidemark.jobs import words as W


def test_word_count_final_and_rolling(spark, scratch_dir):
    write_text(spark, scratch_dir, [(1, 1, "a b a"), (1, 2, "b a")])
    assert rows(W.word_count_final(spark, scratch_dir)) == [("a", 3), ("b", 2)]
    rolled = rows(W.word_count_rolling(spark, scratch_dir), "word", "count", "doc_id", "line_no", "pos")
    assert rolled == [("a", 1, 1, 1, 0), ("a", 2, 1, 1, 2), ("a", 3, 1, 2, 1), ("b", 1, 1, 1, 1),
                      ("b", 2, 1, 2, 0)]
    lines = sorted(r["line"] for r in W.render_word_counts(spark, scratch_dir).collect())
    assert lines == ["a -> 3", "b -> 2"]


def test_word_rules(spark, scratch_dir):
    write_text(spark, scratch_dir, [
        (1, 1, "late rain on the roof, late trains"), (1, 2, "the rain is over"),
        (1, 3, "trains on time"), (2, 1, "Don't café_x 42 İstanbul snake_case k9"),
        (3, 1, None), (3, 2, ""),
    ])
    counts = dict(rows(W.word_count_final(spark, scratch_dir)))
    assert counts["the"] == 2 and counts["trains"] == 2 and counts["late"] == 2 and counts["roof"] == 1
    for w in ("don", "t", "caf", "_x", "42", "i", "stanbul", "snake_case", "k9"):
        assert counts[w] == 1, w


def test_running_average(spark, scratch_dir):
    lines = ["alice,10", "bob,4", "alice,20", "bob,8", "alice,30", "carol,7", "bob,12"]
    write_lines(spark, scratch_dir, "pair_lines", lines)
    got = rows(P.keyed_running_average(spark, scratch_dir), "seq", "count", "sum", "avg")
    assert got == [(0, 1, 10, 10.0), (1, 1, 4, 4.0), (2, 2, 30, 15.0), (3, 2, 12, 6.0),
                   (4, 3, 60, 20.0), (5, 1, 7, 7.0), (6, 3, 24, 8.0)]
    final = rows(P.running_average_final(spark, scratch_dir))
    assert final == [("alice", 3, 60, 20.0), ("bob", 3, 24, 8.0), ("carol", 1, 7, 7.0)]
    text = sorted(r["line"] for r in P.render_running_average(spark, scratch_dir).collect())
    assert "alice: value=20 -> count=2 sum=30 avg=15.00" in text


def test_average_rounds_half_up(spark, scratch_dir):
    write_lines(spark, scratch_dir, "pair_lines", ["k,1"] + ["k,0"] * 7 + ["n,-5", "n,0"])
    text = [r["line"] for r in P.render_running_average(spark, scratch_dir).collect()]
    assert "k: value=0 -> count=8 sum=1 avg=0.13" in text
    assert "n: value=0 -> count=2 sum=-5 avg=-2.50" in text


def test_bucket_sizes_follow_parallelism_within_bounds():
    from tidemark.plans.prefix import (
        DEFAULT_MAX_BUCKETS,
        DEFAULT_ROWS_PER_BUCKET,
        MIN_ROWS_PER_BUCKET,
        bucket_rows_for,
        buckets_from_stats,
    )

    assert bucket_rows_for(0, 8) == MIN_ROWS_PER_BUCKET
    assert bucket_rows_for(3_200_000, 8) == 100_000
    assert bucket_rows_for(10**12, 8000) == DEFAULT_ROWS_PER_BUCKET
    # Width keeps both the rows per bucket and the bucket count bounded.
    b = buckets_from_stats(0, 10**12 - 1, 10**12, 1000)
    assert (10**12) / b.width <= DEFAULT_MAX_BUCKETS
    b = buckets_from_stats(5, 1004, 1000, 100)
    assert b.origin == 5 and b.width == 100
    assert buckets_from_stats(None, None, 0).width == 1


def test_prefix_scan_matches_brute_force_with_many_buckets(spark):
    import random

    from pyspark.sql import functions as F

    from tidemark.plans.prefix import Bucketing, running_aggregates

    rnd = random.Random(4)
    rows = []
    seq = 0
    for _ in range(400):
        seq += rnd.choice([1, 1, 2, 7])
        rows.append((seq, rnd.choice(["hot", "hot", "hot", "a", "b"]), rnd.randint(-50, 50)))
    df = spark.createDataFrame(rows, "seq BIGINT, key STRING, v INT")
    aggs = {"s": ("sum", "v"), "c": ("count", "v"), "hi": ("max", "v"), "lo": ("min", "v")}
    for exclusive in (False, True):
        for keyed in (False, True):
            for width in (1, 3, 50, 10_000):
                out = running_aggregates(
                    df, aggs, ["seq"], Bucketing(0, width),
                    partition_by=("key",) if keyed else (), exclusive=exclusive,
                )
                got = {r["seq"]: (r["s"], r["c"], r["hi"], r["lo"]) for r in out.collect()}
                for i, (q, k, _) in enumerate(rows):
                    before = [v for (q2, k2, v) in rows[: i if exclusive else i + 1] if not keyed or k2 == k]
                    want = (sum(before), len(before), max(before, default=None), min(before, default=None))
                    assert got[q] == want, (exclusive, keyed, width, q)
    # A second order column breaks ties in the first.
    tied = spark.createDataFrame([(1, 0, 5), (1, 1, 7), (2, 0, 1)], "a BIGINT, b INT, v INT")
    out = running_aggregates(tied, {"s": ("sum", "v")}, ["a", "b"], Bucketing(0, 1), exclusive=True)
    assert sorted((r["a"], r["b"], r["s"]) for r in out.collect()) == [(1, 0, 0), (1, 1, 5), (2, 0, 12)]
    assert out.where(F.col("s").isNull()).count() == 0
