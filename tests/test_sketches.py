import random
from collections import Counter

from tidemark.operators.sketches import frequent_items


def test_frequent_items_bounds_against_exact_counts(spark):
    rnd = random.Random(3)
    # Skewed made-up items: a few very common, a long tail of rare ones.
    items = [f"w{min(int(rnd.paretovariate(1.1)), 5000)}" for _ in range(60000)]
    items += ["hot"] * 20000 + [None] * 10  # a hot item and null rows
    df = spark.createDataFrame([(x,) for x in items], "w STRING").repartition(6)
    exact = Counter(x for x in items if x is not None)
    n = sum(exact.values()) + 10
    threshold, error = 0.01, 0.002
    found, summaries = frequent_items(df, "w", threshold, error)
    got = {r["item"]: r["count"] for r in found.collect()}
    summaries.unpersist()
    for w, c in exact.items():
        if c >= threshold * n:
            assert w in got, w
        if c < (threshold - error) * n:
            assert w not in got, w
    for w, c in got.items():
        assert exact[w] - error * n <= c <= exact[w]
