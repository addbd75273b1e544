"""Groups of linked items, from buckets of candidates.

Items that share a bucket may be linked; a confirmation decides. Comparing all
pairs of a bucket would cost the square of its size, and is not needed: within
a group that is already connected, further links change nothing. So each item
is first compared with one other of its buckets, then buckets that still hold
several groups are compared with a few pivots, large ones with more, and only
what then remains is compared pair by pair. Every pair that shares a bucket is in the end
either compared or known to be in one group.

A comparison first looks at small bitmaps of the two sets, which rule out most
pairs and never a linked one. In the last step members are compared block by
block, so that only pairs that may be linked are ever written and a large
bucket is spread over many rows.

Ids are numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import broadcast_if_small, keep, release

PIVOT_ROUNDS = 2
#: Pivots of a bucket of more than BLOCK members in each round; smaller ones have one.
PIVOTS = 8
#: Members of a bucket that are compared with each other at once.
BLOCK = 64
#: 64-bit numbers of a bitmap that a join compares.
FOLDED = 8


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); component is the smallest id.

    Each pass points all neighbours of an id to the smallest of them, first
    the larger neighbours, then the smaller ones, until every id points to the
    smallest of its component (alternating large-star and small-star).
    """
    c = F.col
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before, last = None, None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(low, "a").where("b > a").select(c("b").alias("a"), c("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").where("b > m").select(c("b").alias("a"), c("m").alias("b"))
        edges = keep(small.union(low.select("a", c("m").alias("b"))).distinct(), "stars")
        if last is not None:
            release(last)
        last = edges
        state = tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == before:
            return edges.select(c("a").alias("id"), c("b").alias("component")).union(edges.select("b", "b").distinct())
        before = state


def bitmap(element: str, words: int) -> Column:
    """Aggregate: ``words`` 64-bit numbers with a bit set for each hash in ``element``."""
    h = F.col(element)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), h.bitwiseAND(63).cast("int"))
    own = lambda k: F.when(F.pmod(F.shiftrightunsigned(h, 6), F.lit(words)) == k, bit).otherwise(F.lit(0).cast("bigint"))
    return F.array(*(F.bit_or(own(k)) for k in range(words)))


def may_be_similar(x: str, y: str, words: int, similarity: int) -> Column:
    """False only for sets that cannot reach a Jaccard similarity of ``similarity`` percent.

    ``x`` and ``y`` are structs of a set's size ``n``, or more, and its bitmap ``bits``.
    Every bit in which two bitmaps differ stands for an element that one set
    lacks, and similar sets differ in few.
    """
    n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
    differ = sum((F.bit_count(F.get(f"{x}.bits", F.lit(k)).bitwiseXOR(F.get(f"{y}.bits", F.lit(k)))) for k in range(words)), F.lit(0))
    return (100 + similarity) * differ <= (100 - similarity) * (n + m)


def close_pairs(members: DataFrame, words: int, similarity: int) -> DataFrame:
    """Pairs (a, b) of different groups in one bucket that :func:`may_be_similar`.

    ``members``: rows (bucket, size, id, grp, n, bits) with the number of rows of their bucket.
    """
    c = F.col

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for name in ("one", "other"):
                rows = batch.column(name)
                fields = [rows.values.field(k) for k in ("id", "grp", "n", "bits")]
                sides.append((rows.offsets.to_numpy(), *(f.to_numpy() for f in fields[:3]), fields[3].values.to_numpy().view(np.uint64).reshape(-1, words)))
            (starts, ids, groups, sizes, bits), (starts_2, ids_2, groups_2, sizes_2, bits_2) = sides
            found = [np.empty((2, 0), np.int64)]
            for k in range(len(batch)):
                x, y = slice(starts[k], starts[k + 1]), slice(starts_2[k], starts_2[k + 1])
                differ = np.bitwise_count(bits[x, None] ^ bits_2[None, y]).sum(axis=2, dtype=np.int64)
                close = (100 + similarity) * differ <= (100 - similarity) * (sizes[x, None] + sizes_2[None, y])
                i, j = np.nonzero(close & (groups[x, None] != groups_2[None, y]))
                found.append(np.stack([ids[x][i], ids_2[y][j]]))
            a, b = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], ["a", "b"])

    block = F.pmod(F.xxhash64("id"), F.ceil(c("size") / BLOCK)).alias("block")
    blocks = members.groupBy("bucket", "size", block).agg(F.collect_list(F.struct("id", "grp", "n", "bits")).alias("one"))
    blocks = keep(blocks, "blocks")
    large = blocks.where(c("size") > BLOCK)
    others = large.select("bucket", c("block").alias("next"), c("one").alias("other"))
    both = blocks.select("one", c("one").alias("other")).union(large.join(others, "bucket").where("block < next").select("one", "other"))
    return both.mapInArrow(run, "a bigint, b bigint").distinct()


def joined_pairs(members: DataFrame, words: int, similarity: int) -> DataFrame:
    """The pairs of :func:`close_pairs` and a few more, found by a join.

    Bitmaps are folded to FOLDED numbers for it. Bits that cancel out only make
    two sets look closer, and a short condition is compiled, a long one is not.
    """
    c = F.col
    parts = range(min(FOLDED, words))
    fold = [reduce(Column.bitwiseXOR, (F.get("bits", F.lit(i)) for i in range(k, words, len(parts)))) for k in parts]
    side = lambda name: members.select("bucket", *(c(k).alias(f"{k}_{name}") for k in ("id", "grp", "n")), *(x.alias(f"part{k}_{name}") for k, x in enumerate(fold)))
    differ = sum((F.bit_count(c(f"part{k}_a").bitwiseXOR(c(f"part{k}_b"))) for k in parts), F.lit(0))
    both = side("a").join(side("b"), "bucket").where("id_a > id_b AND grp_a <> grp_b")
    return both.where((100 + similarity) * differ <= (100 - similarity) * (c("n_a") + c("n_b"))).select(c("id_a").alias("a"), c("id_b").alias("b")).distinct()


def linked_groups(buckets: DataFrame, sketch: Callable[[DataFrame], DataFrame], confirm: Callable[[DataFrame], DataFrame],
                  words: int, similarity: int, remaining: Callable[[DataFrame, int, int], DataFrame] = close_pairs) -> DataFrame:
    """(id, component) of all ids linked with another one.

    ``buckets``: rows (bucket, id). ``sketch`` takes the ids that occur in any
    pair and returns a stored table (id, n, bits) with the size (or
    more) and the bitmap of each one's set. ``confirm`` takes pairs (a, b) with a > b and
    returns the linked ones. ``remaining`` finds the pairs to compare after the
    pivots: :func:`close_pairs` or :func:`joined_pairs`.
    """
    c = F.col
    shared = keep(buckets.groupBy("bucket").count().where("count > 1").select("bucket"), "buckets")
    members = keep(buckets.join(broadcast_if_small(shared), "bucket").distinct(), "members")
    release(shared)
    candidates = keep(members.select("id").distinct(), "candidates")
    sketches = sketch(candidates)
    sketch_of = lambda name: sketches.select(c("id").alias(name), F.struct("n", "bits").alias(f"set_{name}"))
    ordered = lambda pairs, x, y: pairs.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct()
    possible = lambda one, other: may_be_similar(f"set_{one}", f"set_{other}", words, similarity)

    def compare(pairs: DataFrame) -> DataFrame:
        close = pairs.join(sketch_of("a"), "a").join(sketch_of("b"), "b").where(possible("a", "b"))
        pairs = keep(close.select("a", "b"), "pairs")
        links = keep(confirm(pairs), "links")
        release(pairs)
        return links

    lowest = members.groupBy("bucket").agg(F.min("id").alias("low"))
    groups = components(compare(members.join(lowest, "bucket").where("id > low").groupBy(c("id").alias("a")).agg(F.min("low").alias("b"))))
    used = [members, candidates, sketches]
    for step in range(PIVOT_ROUNDS + 1):
        now = keep(members.join(groups, "id", "left").select("bucket", "id", F.coalesce("component", "id").alias("grp")), "grouped")
        turns = [F.xxhash64(F.lit(step * PIVOTS + k), "id") for k in range(PIVOTS)]
        pivots = [F.struct(F.min_by("id", turn).alias("id"), F.min_by("grp", turn).alias("grp")) for turn in turns]
        mixed = now.groupBy("bucket").agg(F.min("grp").alias("low"), F.max("grp").alias("high"), F.count(F.lit(1)).alias("size"), F.array(*pivots).alias("pivots"))
        some = F.when(c("size") > BLOCK, c("pivots")).otherwise(F.slice("pivots", 1, 1))
        mixed = keep(mixed.where("low < high").select("bucket", "size", some.alias("pivots")), "mixed")
        used += [now, mixed]
        if mixed.isEmpty():
            break
        open_members = now.join(broadcast_if_small(mixed), "bucket")
        if step < PIVOT_ROUNDS:
            pairs = open_members.select("id", "grp", F.explode("pivots").alias("pivot")).where("grp <> pivot.grp")
            found = compare(ordered(pairs.select(c("id").alias("x"), c("pivot.id").alias("y")), "x", "y"))
        else:
            found = compare(remaining(open_members.drop("pivots").join(sketches, "id"), words, similarity))
        if not found.isEmpty():
            groups = components(groups.toDF("a", "b").union(found))
        members = open_members.select("bucket", "id")
    release(*used)
    return groups
