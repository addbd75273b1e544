"""Duplicate detection, decontamination and packing on small tables."""

import random
import tracemalloc
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tidemark.llm import common, decontaminate, groups, near_dedup, packing


def lowest_of_each(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def test_components_of_random_graphs(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(1000 + i, 1001 + i) for i in range(70)] + [(7, 7)]
    got = {r["id"]: r["component"] for r in groups.components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    want = lowest_of_each({n for link in links for n in link}, links)
    assert got == {n: c for n, c in want.items() if n in got}
    assert {n for a, b in links if a != b for n in (a, b)} == set(got)
    assert groups.components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


@pytest.mark.parametrize("per_bucket", [3, 60])
def test_grouping_misses_no_link_of_a_bucket(spark, per_bucket):
    """Links at random within buckets, so pivots alone cannot find them all."""
    rng = random.Random(per_bucket)
    buckets = [(b, rng.randrange(200)) for b in range(240 // per_bucket * 2) for _ in range(per_bucket)]
    by = defaultdict(set)
    for b, i in buckets:
        by[b].add(i)
    linked = {(a, b) for a in range(200) for b in range(a) if rng.random() < 0.01}
    wanted = {(a, b) for a, b in linked if any({a, b} <= s for s in by.values())}
    table = spark.createDataFrame(sorted(linked), "a bigint, b bigint")
    sketch = lambda ids: ids.selectExpr("id", "1 AS n", "array(0L) AS bits")  # rules nothing out
    got = groups.linked_groups(spark.createDataFrame(buckets, "bucket bigint, id bigint"), sketch, lambda pairs: pairs.join(table, ["a", "b"]), 1, 80)
    found = {r["id"]: r["component"] for r in got.collect()}
    want = lowest_of_each(range(200), wanted)
    assert {n: found.get(n, n) for n in range(200)} == want


def test_bitmaps_rule_out_no_similar_pair(spark):
    rng = random.Random(5)
    sets = []
    for _ in range(60):
        base = [rng.randrange(-(2**63), 2**63) for _ in range(rng.choice([1, 5, 40, 400]))]
        sets.append(base)
        sets.append(base[rng.randrange(1 + len(base) // 3) :] + [rng.randrange(2**63) for _ in range(rng.randrange(1 + len(base) // 10))])
    elements = spark.createDataFrame([(i, h) for i, s in enumerate(sets) for h in set(s)], "id int, h bigint")
    rows = elements.groupBy("id").agg(F.struct(F.count("h").alias("n"), groups.bitmap("h", 4).alias("bits")).alias("x"))
    pairs = rows.crossJoin(rows.selectExpr("id AS other", "x AS y")).where(groups.may_be_similar("x", "y", 4, 80))
    possible = {(r["id"], r["other"]) for r in pairs.select("id", "other").collect()}
    similar = {(i, j) for i, s in enumerate(map(set, sets)) for j, t in enumerate(map(set, sets)) if 100 * len(s & t) >= 80 * len(s | t)}
    assert len(similar) > len(sets)
    assert similar <= possible
    assert len(possible) < len(sets) ** 2 / 4


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def word_runs(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(2)
    texts = []
    for _ in range(12):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([3, 30, 200, 800]))]
        texts += [edited(rng, base, rng.choice([0, 0, 1, 2, 3, 6])) for _ in range(9)]
    texts += [None, "", "  ", "A b", "a\tB", "ÀB c", "àb c", texts[20], texts[20]]
    sets = [word_runs(t) for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    want = lowest_of_each(range(len(texts)), links)
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, id int, bands string")
    got = {r["doc_id"]: r for r in near_dedup.near_groups(docs).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == want
    assert {i: r["n_shingles"] for i, r in got.items()} == {i: len(s) for i, s in enumerate(sets)}
    assert all(r["kept"] == (i == want[i]) for i, r in got.items())


def test_similarity_of_near_duplicates_can_be_chosen(spark):
    words = [f"w{i}" for i in range(104)]  # 100 runs of five; the copy shares 90 of 110
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:94] + [f"x{i}" for i in range(10)]))], "doc_id bigint, text string")
    assert near_dedup.near_groups(docs).where("kept").count() == 2
    assert near_dedup.near_groups(docs, 80).where("kept").count() == 1


def test_near_duplicates_with_odd_ids(spark, scratch_dir):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(None, text), (None, text), (3, text), (3, text), (3, "another text of some words here"), (None, None)]
    spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1).write.parquet(f"{scratch_dir}/d")
    docs = spark.read.parquet(f"{scratch_dir}/d")
    assert near_dedup.near_groups(docs).count() == len(rows)
    left = near_dedup.one_of_each_group(docs)
    assert left.columns == docs.columns
    assert sorted(str(r["text"])[:7] for r in left.collect()) == ["None", "another", "w0 w1 w"]
    assert near_dedup.near_groups(docs.limit(0)).count() == 0


def test_signature_estimates_similarity():
    import numpy as np

    rng = np.random.default_rng(3)
    for common, own in ((80, 20), (5, 5), (1000, 100)):
        errors = []
        for _ in range(30):
            x = rng.integers(0, 2**63, common + 2 * own).astype(np.uint64)
            one, other = near_dedup.signature(x[: common + own]), near_dedup.signature(np.append(x[:common], x[common + own :]))
            errors.append(np.mean(one == other) - common / (common + 2 * own))
        assert abs(np.mean(errors)) < 0.04


QUESTION = "Yesterday Anna bought 12 kg of apples and 7 pears at the old market, then Anna gave 12 apples to her brother before lunch."


def test_questions_with_other_values_are_found(spark):
    around = "Some words come first and go on for a while. {} More words follow until the text ends here."
    swapped = QUESTION.replace("Anna", "Maria").replace("12", "15").replace("7", "30")
    mixed = swapped.replace("gave 15", "gave 99")
    rows = [(1, around.format(QUESTION)), (2, around.format(swapped)), (3, around.format(mixed)), (4, around.format("")), (5, None), (6, ""),
            (None, QUESTION), (8, QUESTION.upper()[:60]), (9, "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16")]
    docs = spark.createDataFrame([(*r, "x", 3) for r in rows], "doc_id bigint, text string, places string, id int")
    asked = spark.createDataFrame([(1, QUESTION), (1, QUESTION), (2, None), (3, "too short"), (4, "1 2 3 4 5 6 7 8 9 10 11 12 13 14")], "item_id bigint, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontaminate.leaked_questions(docs, asked).collect()}
    assert got == {(1, 1), (2, 1), (None, 1)}
    assert decontaminate.leaked_questions(docs.limit(0), asked).count() == 0
    assert decontaminate.leaked_questions(docs, asked.limit(0)).count() == 0


DENSE = ["Find the next number: 2, 4, 8, 16, 32, 64, 128, 256, 512",
         "When did Marie Curie and Pierre Curie share the Nobel Prize in Physics with Henri Becquerel of Paris?"]


def found_in(spark, texts, questions):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    asked = spark.createDataFrame(list(enumerate(questions)), "item_id bigint, text string")
    return {(r["doc_id"], r["item_id"]) for r in decontaminate.leaked_questions(docs, asked).collect()}


def test_questions_full_of_numbers_or_names_are_found(spark):
    other = ["Find the next number: 3, 9, 27, 81, 243, 729, 2187, 6561, 19683", DENSE[1].replace("Curie", "Smith").replace("Henri", "Paul")]
    unlike = ["Scores of the day: 2, 4, 8, 16, 32, 64, 128, 256, 512", "We met Marie Curie and Pierre Curie at home"]
    texts = [f"some words before. {t} and some after" for t in DENSE + other + unlike]
    assert found_in(spark, texts, DENSE) == {(0, 0), (1, 1), (2, 0), (3, 1)}


def test_questions_in_other_capitals_and_blanks_are_found(spark):
    asked = [QUESTION, DENSE[1]]
    forms = [str.lower, str.upper, lambda t: t.replace(" ", "  "), lambda t: t.replace(" ", "\n"), lambda t: t.lower().replace("12", "15")]
    texts = [f"so it goes: {form(t)}" for form in forms for t in asked]
    assert found_in(spark, texts, asked) == {(i, i % 2) for i in range(len(texts))}


def test_questions_that_grew_or_shrank_are_found(spark):
    changed = [QUESTION.replace("Anna gave", "Mary Ann gave"), QUESTION.replace("at the old", "at the very old"), QUESTION.replace("of apples ", "apples ")]
    halves = ["bought 12 kg of apples and 7 pears at the old market", "So " + QUESTION[:40] + " and then nothing of the kind"]
    asked = [QUESTION.replace("to her brother", "to her little brother and his friends")]
    assert found_in(spark, [f"so it goes: {t}" for t in changed + halves], [QUESTION]) == {(0, 0), (1, 0), (2, 0)}
    assert (0, 0) in found_in(spark, [QUESTION], asked)


def test_the_right_rows_go_when_the_input_is_split_anew(spark, scratch_dir):
    path = f"{scratch_dir}/docs"
    spark.range(1000).selectExpr("id AS doc_id", "CAST(id AS string) AS text").repartition(40, "doc_id").write.parquet(path)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.openCostInBytes", "spark.sql.files.maxPartitionBytes")}

    def odd_texts(rows):
        found = rows.where("CAST(text AS int) % 2 = 1").select("doc_id")
        found.count()
        spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")  # as with other executors
        return found

    try:
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        got = common.without_rows(spark.read.parquet(path), odd_texts)
        assert sorted(r["doc_id"] for r in got.collect()) == list(range(0, 1000, 2))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_leaking_rows_go(spark, scratch_dir):
    rows = [(1, QUESTION), (1, "clean"), (None, QUESTION), (None, None)]
    spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1).write.parquet(f"{scratch_dir}/d")
    asked = spark.createDataFrame([(1, QUESTION)], "item_id bigint, text string")
    left = decontaminate.without_leaks(spark.read.parquet(f"{scratch_dir}/d"), asked).collect()
    assert sorted(str(r["text"]) for r in left) == ["None", "clean"]


def check_packing(items, placed, capacity, per_source):
    held = defaultdict(list)
    for (size, source, cluster), (s, at) in zip(items, placed, strict=True):
        held[s].append((at, size, source, cluster))
    for inside in held.values():
        end = 0
        for at, size, _, _ in sorted(inside):
            assert at == end
            end += size
        assert end <= capacity
        clusters = [c for *_, c in inside]
        assert len(set(clusters)) == len(clusters)
        sources = [s for *_, s, _ in inside if s is not None]
        assert all(sources.count(s) <= per_source for s in sources)
    return len(held)


def plain_best_fit(items, capacity, per_source):
    """Sequences used by a search through all of them."""
    bins = []
    for size, source, cluster in sorted(items, key=lambda i: (-i[0], str(i[2]), str(i[1]))):
        fits = [b for b in bins if b[0] >= size and cluster not in b[1] and (source is None or b[2].count(source) < per_source)]
        best = min(fits, key=lambda b: b[0], default=None)
        if best is None:
            bins.append(best := [capacity, set(), []])
        best[0] -= size
        best[1].add(cluster)
        best[2].append(source)
    return len(bins)


def test_sequences_respect_room_and_conflicts():
    rng = random.Random(9)
    for seed in range(40):
        items = [(rng.randint(1, 100), rng.choice(["a", "b", "c", None]), rng.randrange(30 if seed % 2 else 1000)) for _ in range(200)]
        used = check_packing(items, packing.best_fit(items, 100, 3), 100, 3)
        assert used <= 1.05 * plain_best_fit(items, 100, 3) + 1


def test_one_source_fills_its_sequences():
    items = [(10 + i % 50, "only", i) for i in range(20_000)]
    used = 1 + max(s for s, _ in packing.best_fit(items, 4096, 8))
    assert sum(size for size, _, _ in items) > 0.9 * 4096 * used


def test_packed_tables_hold_every_word(spark):
    rng = random.Random(10)
    rows = [(i, " ".join("w" * rng.randint(1, 60)), rng.choice(["a", "b", None]), 1) for i in range(300)]
    rows += [(500, " ".join("x" * 1000), "a", 1), (501, None, None, 1), (501, "", "a", 1), (None, "y", "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, length int")
    got = packing.pack(docs, capacity=128).collect()
    want = defaultdict(int)
    for doc, text, *_ in rows:
        want[doc] += len((text or "").split()) + 1
    words = defaultdict(int)
    for r in got:
        words[r["doc_id"]] += r["length"]
    assert words == want
    ends = defaultdict(list)
    for r in got:
        ends[r["sequence"]].append((r["position"], r["length"]))
    for pieces in ends.values():
        end = 0
        for at, size in sorted(pieces):
            assert at == end
            end += size
        assert end <= 128
    assert packing.pack(docs.limit(0)).count() == 0


def test_measuring_texts_holds_the_words_of_one_text_at_a_time():
    text = b"a few words and more " * 2_000  # made up for the test
    tracemalloc.start()
    try:
        lengths, clusters = packing.measure(text for _ in range(200))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert lengths == [10_001] * 200 and len(set(clusters)) == 1
    assert peak < 3_000_000  # the words of one text take 0.5 MB


def test_near_copies_are_packed_apart(spark, scratch_dir):
    words = [f"w{i}" for i in range(100)]
    rows = [(i % 7, " ".join([*words, f"x{i}"]), None) for i in range(20)] + [(None, "", None)] * 2
    spark.createDataFrame(rows, "doc_id bigint, text string, source string").write.parquet(f"{scratch_dir}/documents.parquet")
    got = packing.packed_documents(spark, scratch_dir)
    assert got.count() == len(rows)
    assert got.where("length > 1").select("sequence").distinct().count() == 20
    assert got.where("length = 1").select("sequence").distinct().count() == 2


def test_large_buckets_are_compared_in_blocks(spark):
    rng = random.Random(8)
    sets = {i: [rng.getrandbits(64) - 2**63 for _ in range(4)] for i in range(300)}
    for i in range(0, 300, 3):
        # -8 sets the sign bit and 60 others, 5 two bits.
        sets[i + 1] = [*sets[i][:3], sets[i][3] ^ rng.choice([5, -8])]
    rows = [(i // 200, 200 if i < 200 else 100, i, i % 7, 20, bits) for i, bits in sets.items()]
    members = spark.createDataFrame(rows, "bucket bigint, size bigint, id bigint, grp bigint, n bigint, bits array<bigint>")
    differ = lambda i, j: sum(((x ^ y) % 2**64).bit_count() for x, y in zip(sets[i], sets[j])) if i // 200 == j // 200 and i % 7 != j % 7 else 999
    got = groups.close_pairs(members, 4, 80).collect()
    want = {(i, j) for i in sets for j in range(i) if 180 * differ(i, j) <= 20 * 40}
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 30


def test_a_join_finds_all_close_pairs(spark):
    rng = random.Random(9)
    sets = {i: [rng.getrandbits(64) - 2**63 for _ in range(16)] for i in range(120)}
    for i in range(0, 120, 3):
        sets[i + 1] = [*sets[i][:15], sets[i][15] ^ rng.choice([5, -8])]
    members = spark.createDataFrame([(i // 60, 60, i, i % 7, 20, bits) for i, bits in sets.items()], "bucket bigint, size bigint, id bigint, grp bigint, n bigint, bits array<bigint>")
    close, joined = ({tuple(r) for r in find(members, 16, 80).collect()} for find in (groups.close_pairs, groups.joined_pairs))
    assert len(close) > 10 and close <= joined and len(joined) < 2 * len(close)


def test_large_groups_are_linked_by_pivots(spark):
    """Any two members are linked with a chance of 30%, so one pivot at a time leaves most of them apart."""
    compared = []

    def confirm(pairs):
        compared.append(pairs.count())
        return pairs.where("pmod(xxhash64(a, b), 10) < 3")

    sketch = lambda ids: ids.selectExpr("id", "1 AS n", "array(0L) AS bits")  # rules nothing out
    got = groups.linked_groups(spark.range(600).selectExpr("1L AS bucket", "id"), sketch, confirm, 1, 80)
    assert {r["component"] for r in got.collect()} == {0} and got.count() == 600
    assert sum(compared) < 20 * 600
