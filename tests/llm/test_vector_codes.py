"""Vector codes against a direct restatement of product quantization."""

import hashlib
import math
import random

from tidemark.llm import vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string, numbers string"


def plain_codes(rows, parts=16, entries=64, rounds=2):
    """{vec_id: (code, error, label_error, digest)} by comparing every part with every entry."""
    kept = sorted((i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = lambda v: [v[p * width : (p + 1) * width] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    books = [[cut(v)[p] for _, v, _ in kept[:entries]] for p in range(parts)]
    nearest = lambda v, p: min(range(len(books[p])), key=lambda e: (far(v, books[p][e]), e))
    for _ in range(rounds):
        new = []
        for p in range(parts):
            members = [[] for _ in books[p]]
            for _, v, _ in kept:
                members[nearest(cut(v)[p], p)].append(cut(v)[p])
            new.append([[sum(x) // len(m) for x in zip(*m, strict=True)] if m else old for m, old in zip(members, books[p], strict=True)])
        books = new
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    out, errors = {}, {}
    for i, v, label in kept:
        codes = [nearest(cut(v)[p], p) for p in range(parts)]
        error = sum(far(cut(v)[p], books[p][e]) for p, e in enumerate(codes))
        errors[label] = errors.get(label, 0) + error
        out[i] = ("".join(f"{e:02x}" for e in codes), error, label)
    return {i: (code, error, errors[label], digest) for i, (code, error, label) in out.items()}


def coded(spark, rows):
    table = spark.createDataFrame([(i, v, label, "x", "y") for i, v, label in rows], SCHEMA)
    return vector_codes.compressed(table).collect()


def test_codes_equal_the_plain_method(spark):
    rng = random.Random(3)
    value = lambda: rng.choice([0.0, -0.001, 0.25, rng.gauss(0, 0.1)])
    rows = [(i, [value() for _ in range(32)], rng.choice([None, 1, 2])) for i in range(300)]
    rows += [(1000 + i, rows[7][1], 3) for i in range(50)]  # copies
    rows += [(2000, None, 1), (2001, [None] + [0.0] * 31, 1), (2002, [float("nan")] * 32, 1), (2003, [float("-inf")] * 32, None)]
    got = {r["vec_id"]: (r["code"], r["error"], r["label_error"], r["codebooks_sha256"]) for r in coded(spark, rows)}
    assert got == plain_codes(rows)


def test_few_odd_and_no_vectors(spark):
    assert coded(spark, []) == []
    assert coded(spark, [(1, None, 1)]) == []
    odd = [(1, [0.5] * 16, 1), (None, [0.5] * 16, 1), (1, [1e30] * 16, 1), (2, [0.5] * 3, 1)]
    assert sorted((r["code"], r["error"]) for r in coded(spark, odd)) == [("00" * 16, 0), ("00" * 16, 0), ("01" * 16, 0)]
    assert [r["error"] for r in coded(spark, [(1, [0.5, 0.25], 1), (2, [], 1), (3, [0.5, 0.75], 1)])] == [0, 0]
