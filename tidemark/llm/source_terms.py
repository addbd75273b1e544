"""How sources of one language differ in their words.

For every language, the shares of its terms are compared between each pair of
sources, and between a source and the whole language: the first says how far
apart two sources are, the second which terms set a source apart.

Terms are counted under 64-bit digests; only these are shuffled. The texts of
terms stay in the stored counts of each task. For terms common enough to be
kept, the smallest and the largest text under a digest are looked up: if they
differ, terms have collided, and those under this digest are counted again under another one.
Texts are joined back only for the terms that are reported.

Shares are whole numbers (billionths, plus one), so results are exact.

Null texts, languages and sources count as empty ones; bytes that are no
UTF-8 count as replacement characters. A text without a term
still makes its source known. Repeated rows count one by one. An empty table gives
an empty result. The work on pairs grows with the square of the number
of sources in a language, as the result does.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import broadcast_if_small, keep, read

LEAST_DOCUMENTS = 3
TOP_TERMS = 200
BILLION = 10**9
#: Terms of sources that a task holds before it passes their counts on.
HELD_TERMS = 1_000_000
#: A source's number and a count share a 64-bit number; this is where the source begins.
SOURCE_BIT = 40
#: ASCII letters in lower case, every other ASCII character as a blank; UTF-8 bytes of other characters as they are.
TERM_BYTES = bytes(i + 32 if 65 <= i <= 90 else i if 97 <= i <= 122 or i > 127 else 32 for i in range(256))


def count_terms(docs: DataFrame, numbers: dict[tuple[str, str], int], digest_bits: int = 64) -> DataFrame:
    """(lang, term, id, docs, counts), summed up per task: documents with the
    term, and its occurrences by source, numbered by ``numbers``."""

    def counts(held: dict, docs: dict) -> Iterator[pa.RecordBatch]:
        for lang, with_term in docs.items():
            terms = list(with_term)
            place = dict(zip(terms, range(len(terms)), strict=True))
            at, packed = [], []
            for (of, source), n in held.items():
                if of == lang:
                    at.append(np.fromiter(map(place.__getitem__, n), np.int64, len(n)))
                    packed.append(np.fromiter(n.values(), np.int64, len(n)) + (numbers[lang, source] << SOURCE_BIT))
            at = np.concatenate(at)
            ends = np.append(0, np.cumsum(np.bincount(at, minlength=len(terms))))
            ids = np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64, len(terms)) >> np.uint64(64 - digest_bits)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms), pa.string()), pa.array(terms, pa.binary()).cast(pa.string()), pa.array(ids.view(np.int64)), pa.array(with_term.values(), pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(packed)[np.argsort(at, kind="stable")]))],
                ["lang", "term", "id", "docs", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, docs, size = {}, {}, 0
        for b in batches:
            for lang, source, text in zip(b.column("lang").to_pylist(), b.column("source").to_pylist(), b.column("text").cast(pa.binary()), strict=True):
                terms = text.as_py().translate(TERM_BYTES).split()
                n = held.setdefault((lang, source), Counter())
                size -= len(n)
                n.update(terms)
                size += len(n)
                docs.setdefault(lang, Counter()).update(set(terms))
                if size > HELD_TERMS:
                    yield from counts(held, docs)
                    held, docs, size = {}, {}, 0
        yield from counts(held, docs)

    return docs.mapInArrow(run, "lang string, term string, id bigint, docs bigint, counts array<bigint>")


def kept_terms(counted: DataFrame, least: int) -> DataFrame:
    """(lang, id, n, sources: list of (source, n)) of the terms in at least ``least`` documents of a language."""
    c = F.col
    each = counted.drop("term").repartition("lang", "id").select("lang", "id", "docs", F.posexplode("counts").alias("at", "packed"))
    by_source = each.groupBy("lang", "id", F.shiftright("packed", SOURCE_BIT).cast("int").alias("source")).agg(
        F.sum(c("packed").bitwiseAND((1 << SOURCE_BIT) - 1)).alias("n"), F.sum(F.when(c("at") == 0, c("docs"))).alias("docs"))
    terms = by_source.groupBy("lang", "id").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("sources"))
    return keep(terms.where(c("docs") >= least).drop("docs"), "terms")


def term_tables(docs: DataFrame, numbers: dict[tuple[str, str], int], least: int, digest_bits: int) -> tuple[DataFrame, DataFrame]:
    """The kept terms, and (id, text) for them."""
    counted = keep(count_terms(docs, numbers, digest_bits), "term-counts")
    for attempt in range(1, 65):
        terms = kept_terms(counted, least)
        texts = counted.groupBy("id").agg(F.min("term").alias("text"), F.max("term").alias("last"))
        texts = keep(texts.join(terms.select("id").hint("shuffle_hash"), "id", "left_semi"), "term-texts")
        collided = keep(texts.where("text <> last").select("id", F.lit(True).alias("again")), "collided")
        if collided.isEmpty():
            return terms, texts.drop("last")
        again = F.when(F.col("again"), F.xxhash64("term", F.lit(attempt))).otherwise(F.col("id")).alias("id")
        counted = counted.join(broadcast_if_small(collided), "id", "left").select("lang", "term", again, "docs", "counts")
    raise RuntimeError("terms still collide after 64 digests")


def share(count: np.ndarray | Column, total: np.ndarray | Column) -> np.ndarray | Column:
    """1 + floor(BILLION * count / total), three digits at a time to stay within 64 bits."""
    whole = (lambda a, b: a // b) if isinstance(count, np.ndarray) else (lambda a, b: F.call_function("div", a, b))
    out, rest = 0, count
    for _ in range(3):
        out, rest = out * 1000 + whole(rest * 1000, total), rest * 1000 % total
    return out + 1


def pair_values(terms: DataFrame, sizes: dict[str, dict[int, int]]) -> DataFrame:
    """(source, other, value): the distance from every source to each other one of its language.

    ``sizes`` holds the divisor of the shares of each source, by language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {lang: np.zeros((len(own), len(own)), np.int64) for lang, own in sizes.items()}
        for b in batches:
            for lang in pc.unique(b.column("lang")).to_pylist():
                rows = b.filter(pc.equal(b.column("lang"), lang)).column("sources")
                flat, counts = rows.flatten(), np.zeros((len(rows), len(sizes[lang])), np.int64)
                columns = np.searchsorted(list(sizes[lang]), flat.field("source").to_numpy())
                counts[np.repeat(np.arange(len(rows)), pc.list_value_length(rows).to_numpy()), columns] = flat.field("n").to_numpy()
                shares = share(counts + 1, np.array(list(sizes[lang].values()), np.int64))
                for i in range(shares.shape[1]):
                    sums[lang][i] += ((shares[:, i : i + 1] - shares) ** 2 // shares).sum(axis=0)
        for lang, own in sizes.items():
            source, other = np.meshgrid(list(own), list(own), indexing="ij")
            apart = source != other
            yield pa.RecordBatch.from_arrays([pa.array(source[apart], pa.int32()), pa.array(other[apart], pa.int32()), pa.array(sums[lang][apart])], ["source", "other", "value"])

    parts = terms.select("lang", "sources").mapInArrow(run, "source int, other int, value bigint")
    return parts.groupBy("source", "other").agg(F.sum("value").alias("value"))


def term_values(terms: DataFrame, texts: DataFrame, sizes: DataFrame, top: int) -> DataFrame:
    """(source, item, value, rank) of the ``top`` terms that each source uses more than its language.

    Texts decide between equal values, so all terms as good as the last one
    get theirs before the final ranks.
    """
    c = F.col
    each = terms.select("id", c("n").alias("in_lang"), F.inline("sources")).join(F.broadcast(sizes), "source")
    each = each.select("source", "id", share(c("n") + 1, c("size")).alias("p"), share(c("in_lang") + 1, c("lang_size")).alias("q")).where("p > q")
    each = each.withColumn("value", F.call_function("div", (c("p") - c("q")) * (c("p") - c("q")), c("q")))
    best = each.withColumn("rank", F.rank().over(Window.partitionBy("source").orderBy(F.desc("value")))).where(c("rank") <= top)
    best = keep(best.select("source", "id", "value"), "top-terms")
    best = best.join(texts, "id").withColumn("rank", F.row_number().over(Window.partitionBy("source").orderBy(F.desc("value"), "text")))
    return best.where(c("rank") <= top).select("source", c("text").alias("item"), "value", "rank")


def source_divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS, digest_bits: int = 64) -> DataFrame:
    """Compare the sources of (text, lang, source).

    Rows of part ``pair`` give the distance of a source from each other one
    (``item``), rows of part ``term`` the terms that set it apart; ``rank``
    counts from the largest value. ``digest_bits`` is for testing collisions.
    """
    c, spark = F.col, docs.sparkSession
    docs = docs.select(*(F.coalesce(F.make_valid_utf8(c(k).cast("string")), F.lit("")).alias(k) for k in ("lang", "source", "text")))
    names = sorted(tuple(r) for r in docs.select("lang", "source").distinct().collect())
    terms, texts = term_tables(docs, {name: i for i, name in enumerate(names)}, least, digest_bits)
    totals = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("n")).collect()
    kept, in_lang = {r["lang"]: r["terms"] for r in totals}, {r["lang"]: r["terms"] + r["n"] for r in totals}
    used = dict(map(tuple, terms.select(F.inline("sources")).groupBy("source").agg(F.sum("n")).collect()))
    rows = [(i, lang, source, used.get(i, 0) + kept.get(lang, 0), in_lang.get(lang, 0)) for i, (lang, source) in enumerate(names)]
    sizes: dict[str, dict[int, int]] = {}
    for i, lang, _, size, _ in rows:
        sizes.setdefault(lang, {})[i] = size
    sources = spark.createDataFrame(rows, "source int, lang string, name string, size bigint, lang_size bigint")
    named = F.broadcast(sources.select("source", "lang", "name"))

    pairs = pair_values(terms, sizes).join(named.select(c("source").alias("other"), c("name").alias("item")), "other")
    pairs = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("source").orderBy(F.desc("value"), "item")))
    part = lambda kind, found: found.join(named, "source").select("lang", c("name").alias("source"), F.lit(kind).alias("part"), "item", "value", "rank")
    return part("pair", pairs).union(part("term", term_values(terms, texts, sources.select("source", "size", "lang_size"), top)))


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the sources of all documents of the table."""
    return source_divergence(read(spark, folder, "documents"))
