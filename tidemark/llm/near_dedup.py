"""Near-duplicate documents by SuperMinHash signatures.

A text's set is its distinct runs of five words. Two documents are linked when
their sets have a Jaccard similarity of at least 0.85, or as asked for; linked documents form a
group. Signatures are SuperMinHash (Ertl, 2017): each element visits the
signature's places in the order of a random permutation, with ranks that grow
from step to step, so an element never competes with itself for a place and
most texts are done after a step or two. Documents whose signatures agree in a
whole band share a bucket, and links are confirmed on the full sets.

With 20 bands of 5 places, a pair at a similarity of 0.85 is missed with a
probability of 1 in 100,000, one at 0.8 with 0.04%; nothing else is approximate.

Null or empty texts have an empty set and are linked with nothing. Texts under
five words have their whole word sequence as one element. Equal sets are
handled once, however many documents share them. Rows with a null ``doc_id``
are grouped by their text alone: with others of equal sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import broadcast_if_small, keep, read, without_rows
from tidemark.llm.groups import linked_groups

WORDS = 5
BANDS, ROWS = 20, 5
PLACES = BANDS * ROWS
#: Linked when 100 * common >= similarity * all elements.
SIMILARITY = 85
#: 64-bit numbers in the bitmap of a text's set.
BITMAP = 16


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().split()  # of bytes: ASCII letters and ASCII blanks only


def shingles(text: bytes | None) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of five words."""
    return runs_of(words_of(text))


def runs_of(words: list[bytes]) -> np.ndarray:
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(runs)]
    return np.unique(mix(runs))


def signature(elements: np.ndarray, places: int = PLACES) -> np.ndarray:
    """SuperMinHash signature of a non-empty set of hashes.

    The value an element brings to a place is (step, random number): step j
    takes the element's j-th place. Once every place holds a value of an
    earlier step, later steps cannot lower any and are left out.
    """
    best = np.full(places, np.iinfo(np.uint64).max, np.uint64)
    each, order = np.arange(len(elements)), None
    for step in range(places):
        draw = mix(elements + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % 2**64))
        pick = step + (((draw & np.uint64(0xFFFFFFFF)) * np.uint64(places - step)) >> np.uint64(32)).astype(np.int64)
        if step == 0:
            first, at = pick, pick
        else:
            if order is None:
                order = np.tile(np.arange(places, dtype=np.int16), (len(elements), 1))
                order[each, first] = 0
            at = order[each, pick]
            order[each, pick] = order[:, step]
        np.minimum.at(best, at, np.uint64(step << 32) | (draw >> np.uint64(32)))
        if int(best.max()) < (step + 1) << 32:
            break
    return best


def bands(places: np.ndarray) -> np.ndarray:
    """One number for each band of a signature."""
    rows = places.reshape(BANDS, ROWS)
    out = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(ROWS):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    return out


def set_key(elements: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(elements.tobytes()) - 2**63


def bitmap(elements: np.ndarray) -> np.ndarray:
    """BITMAP 64-bit numbers with a bit set for each hash."""
    bits = np.zeros(64 * BITMAP, np.uint8)
    bits[elements % np.uint64(64 * BITMAP)] = 1
    return np.packbits(bits, bitorder="little").view(np.int64)


def signed(documents: DataFrame, also: list[str]) -> DataFrame:
    """doc_id and the columns ``also`` of every row, with n_words, n_shingles,
    set_key (null for an empty set), bands and bitmap."""
    own = documents.select("doc_id", *also).dtypes
    names = [name for name, _ in own]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            words, sizes, keys, found, bits = [], [], [], [], []
            for t in b.column("text").cast(pa.binary()):
                w = words_of(t.as_py())
                s = runs_of(w)
                words.append(len(w))
                sizes.append(len(s))
                keys.append(set_key(s) if len(s) else None)
                found.append(bands(signature(s)).view(np.int64) if len(s) else None)
                bits.append(bitmap(s))
            yield pa.RecordBatch.from_arrays(
                [*(b.column(k) for k in names), pa.array(words, pa.int64()), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(found, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64()))],
                [*names, "n_words", "n_shingles", "set_key", "bands", "bits"])

    kinds = ", ".join(f"{name} {kind}" for name, kind in own)
    return documents.select(*names, "text").mapInArrow(
        run, f"{kinds}, n_words bigint, n_shingles bigint, set_key bigint, bands array<bigint>, bits array<bigint>")


def texts_of_sets(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """(id, text): one text for each wanted set key, found by the id of a document that has it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:  # an id may stand for several texts
            texts = b.column("text").cast(pa.binary()).to_pylist()
            yield b.filter(pa.array([set_key(shingles(t)) == k for t, k in zip(texts, b.column("id").to_pylist(), strict=True)], pa.bool_()))

    found = documents.select("doc_id", "text").join(broadcast_if_small(wanted), "doc_id").select("id", "text")
    return found.mapInArrow(run, "id bigint, text string").dropDuplicates(["id"])


def similar(pairs: DataFrame, texts: DataFrame, similarity: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keep_it = []
            for x, y in zip(b.column("text_a").cast(pa.binary()), b.column("text_b").cast(pa.binary()), strict=True):
                one, other = shingles(x.as_py()), shingles(y.as_py())
                common = len(np.intersect1d(one, other, assume_unique=True))
                keep_it.append(100 * common >= similarity * (len(one) + len(other) - common))
            yield b.select(["a", "b"]).filter(pa.array(keep_it, pa.bool_()))

    side = lambda name: texts.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(run, "a bigint, b bigint")


def near_groups(documents: DataFrame, similarity: int = SIMILARITY, also: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of (doc_id, text).

    The columns ``also`` are passed through; then come n_words and ``component``,
    a number for each group of equal or linked texts (null for empty ones).
    """
    c = F.col
    rows = keep(signed(documents, list(also)), "signatures")
    sets = rows.where("set_key IS NOT NULL").groupBy(c("set_key").alias("id")).agg(
        F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"), F.first("bits").alias("bits"), F.first("n_shingles").alias("n"))
    sets = keep(sets.where("doc_id IS NOT NULL"), "sets")
    buckets = sets.select("id", F.posexplode("bands").alias("band", "value")).select(F.xxhash64("band", "value").alias("bucket"), "id")
    texts: list[DataFrame] = []

    def sketch(ids: DataFrame) -> DataFrame:
        wanted = keep(sets.join(broadcast_if_small(ids), "id").select("id", "doc_id", "n", "bits"), "wanted")
        texts.append(keep(texts_of_sets(documents, wanted.select("id", "doc_id")), "texts"))
        return wanted.drop("doc_id")

    groups = linked_groups(buckets, sketch, lambda pairs: similar(pairs, texts[0], similarity), BITMAP, similarity)
    groups = broadcast_if_small(keep(groups.withColumnRenamed("id", "set_key"), "set-groups"))
    grouped = rows.drop("bands", "bits").join(groups, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    # Texts of their own need no lookup; what is left to join is small, and large groups stay spread over all tasks.
    lowest = grouped.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("lowest"), F.count(F.lit(1)).alias("n")).where("n > 1")
    out = grouped.join(broadcast_if_small(keep(lowest.drop("n"), "lowest")), "component", "left").withColumn("component_id", F.coalesce("lowest", "doc_id"))
    return out.select("doc_id", "n_shingles", "component_id", c("doc_id").eqNullSafe(c("component_id")).alias("kept"), *also, "n_words", "component")


def one_of_each_group(documents: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """The rows of ``documents`` less all but the first of each group."""
    return without_rows(documents, lambda rows: near_groups(rows, similarity).where("NOT kept"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document of the table."""
    return near_groups(read(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id", "kept")
