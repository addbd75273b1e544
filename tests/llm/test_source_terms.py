"""Comparison of sources against a direct restatement with whole numbers."""

import random
import re
from collections import Counter

import pytest

from tidemark.llm import source_terms

SCHEMA = "text string, lang string, source string, term string, id int, n string"


def plain_divergence(rows, top=200):
    docs = [(t or "", lang or "", s or "") for t, lang, s in rows]
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    terms_of = lambda t: [w.translate(lower) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", t)]
    out = set()
    for lang in {d[1] for d in docs}:
        mine = [(terms_of(t), s) for t, of, s in docs if of == lang]
        df = Counter(w for words, _ in mine for w in set(words))
        kept = [w for w, n in df.items() if n >= 3]
        counts = {s: Counter(w for words, of in mine if of == s for w in words) for s in {s for _, s in mine}}
        whole = sum(counts.values(), Counter())

        def share(c, w, kept=kept):
            return 1 + 10**9 * (c[w] + 1) // (sum(c[k] for k in kept) + len(kept))

        for s, c in counts.items():
            far = lambda p, q: (p - q) * (p - q) // q
            pairs = sorted((-sum(far(share(c, w), share(d, w)) for w in kept), o.encode()) for o, d in counts.items() if o != s)
            out |= {(lang, s, "pair", o.decode(), -v, i) for i, (v, o) in enumerate(pairs, 1)}
            own = sorted((-far(share(c, w), share(whole, w)), w.encode()) for w in kept if c[w] and share(c, w) > share(whole, w))
            out |= {(lang, s, "term", w.decode(), -v, i) for i, (v, w) in enumerate(own[:top], 1)}
    return out


def compared(spark, rows, **options):
    table = spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA)
    got = [tuple(r) for r in source_terms.source_divergence(table, **options).collect()]
    assert len(got) == len(set(got))
    return set(got)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = [*"abcdefgh", "Wort", "wort", "É", "é", "l'eau", "x1y", "tab\tnul\x00", "漢字", "İ"] + [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200)]
    text = lambda: " ".join(rng.choice(words[: rng.choice([10, 50, len(words)])]) for _ in range(rng.randrange(60)))
    rows = [(text(), rng.choice(["en", "fr", None, ""]), rng.choice(["s1", "s2", "é", None])) for _ in range(150)]
    return rows + [rows[0]] * 3 + [(None, "en", "silent"), ("1 2 3", "xx", "numbers"), ("one", "yy", "a"), ("two", "yy", "b"), ("the " * 5000, "en", "s1")]


def test_equals_the_plain_method(spark, rows):
    assert compared(spark, rows) == plain_divergence(rows)


def test_ties_are_cut_by_text(spark, rows):
    assert compared(spark, rows, top=5) == plain_divergence(rows, top=5)


def test_collided_terms_are_told_apart(spark, rows):
    assert compared(spark, rows, digest_bits=4) == plain_divergence(rows)


def test_empty_table(spark):
    assert compared(spark, []) == set()
