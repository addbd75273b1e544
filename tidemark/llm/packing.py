"""Packing documents into training sequences of fixed length.

Each document goes into the fullest sequence that still has room for it (best
fit, longest documents first), provided that the sequence holds no copy of the
same text or cluster of near copies, and not yet too many documents of the same source. Open sequences
are ordered by the room they have left and carry bitmaps of their sources and
duplicate clusters; the search goes on from the tightest fit to the next until
one is compatible, and opens a new sequence if none is.

Documents are dealt at random into groups of about ``GROUP_ROWS``, packed in
parallel. Lengths are words plus one end mark, so null and empty texts have
length 1. Documents longer than a sequence are cut into whole sequences and a
rest, which is packed like a document. A null source sets no limit. Repeated
rows are copies of each other. An empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import keep, read
from tidemark.llm.near_dedup import near_groups

CAPACITY = 4096
PER_SOURCE = 8
GROUP_ROWS = 20_000


def best_fit(items: list[tuple[int, object, object]], capacity: int, per_source: int) -> list[tuple[int, int]]:
    """(sequence, position in it) of each item (length, source, cluster).

    Copies of a text come one after the other, and none can go where an
    earlier one was refused; so each takes up the search where the last one
    ended, and a large cluster costs no more than its size.

    A sequence takes ``per_source`` documents of a source, or twice the
    source's share if that is more, so that large sources fill sequences too.
    """
    copies = Counter(c for _, _, c in items)
    cluster_bit = {c: 1 << i for i, c in enumerate(c for c, n in copies.items() if n > 1)}
    of_source = Counter(s for _, s, _ in items if s is not None)
    source_bit = {s: 1 << i for i, s in enumerate(of_source)}
    least = max(1, -(-sum(size for size, _, _ in items) // capacity))  # sequences
    most = {s: max(per_source, -(-2 * n // least)) for s, n in of_source.items()}
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]  # sequences by the room left in them
    used = 0  # bit r: some sequence has room r
    clusters: list[int] = []
    full: list[int] = []  # sources with all the documents that the sequence takes of them
    held: list[Counter] = []  # documents by source
    out, last, room, at = [(0, 0)] * len(items), None, 0, 0
    for i in sorted(range(len(items)), key=lambda i: (-items[i][0], str(items[i][2]), str(items[i][1]))):
        size, source, cluster = items[i]
        c, s = cluster_bit.get(cluster, 0), source_bit.get(source, 0)
        if last != (size, source, cluster) or not c:
            room, at = size, 0
        last, found = (size, source, cluster), None
        while found is None and (above := used >> room):
            step = (above & -above).bit_length() - 1
            room, at = room + step, 0 if step else at
            here = rooms[room]
            while at < len(here) and (clusters[here[at]] & c or full[here[at]] & s):
                at += 1
            if at < len(here):
                found = here[at]
                here[at] = here[-1]
                here.pop()
                if not here:
                    used &= ~(1 << room)
            else:
                room, at = room + 1, 0
        left = room - size if found is not None else capacity - size
        if found is None:
            found = len(clusters)
            clusters.append(0)
            full.append(0)
            held.append(Counter())
        clusters[found] |= c
        held[found][source] += 1
        if s and held[found][source] >= most[source]:
            full[found] |= s
        out[i] = (found, capacity - left - size)
        rooms[left].append(found)
        used |= 1 << left
    return out


def measure(texts: Iterable[bytes | None]) -> tuple[list[int], list[int]]:
    """Length and cluster, a hash of its words, of each text. Only one text's words are held at a time."""
    lengths, clusters = [], []
    for text in texts:
        words = (text or b"").split()
        lengths.append(len(words) + 1)
        clusters.append(xxhash.xxh3_64_intdigest(b" ".join(words)) - 2**63)
    return lengths, clusters


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, source, length and cluster of every row of (doc_id, source, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lengths, clusters = measure(t.as_py() for t in b.column("text").cast(pa.binary()))
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), b.column("source"), pa.array(lengths, pa.int64()), pa.array(clusters, pa.int64())],
                ["doc_id", "source", "length", "cluster"])

    return docs.select("doc_id", F.col("source").cast("string").alias("source"), "text").mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, source string, length bigint, cluster bigint")


def pack(docs: DataFrame, capacity: int = CAPACITY, per_source: int = PER_SOURCE) -> DataFrame:
    """Place every row of (doc_id, source, text); equal texts are copies of each other."""
    return pack_measured(measured(docs), capacity, per_source)


def pack_measured(rows: DataFrame, capacity: int = CAPACITY, per_source: int = PER_SOURCE) -> DataFrame:
    """Place every row of (doc_id, source, length, cluster).

    Rows with the same number as ``cluster`` are copies of each other.

    Returns for each piece of a document: its number and its first word, its
    length, and the sequence and the position where it goes.
    """
    c = F.col
    rows = keep(rows.select("doc_id", c("source").cast("string").alias("source"), "length", "cluster"), "lengths")
    groups = max(1, round(rows.count() / GROUP_ROWS))
    pieces = rows.withColumn("place", F.monotonically_increasing_id()).select(
        "*", F.explode(F.sequence(F.lit(0), F.floor((c("length") - 1) / capacity).cast("int"))).alias("piece"))
    pieces = pieces.select(
        F.pmod(F.xxhash64("place"), F.lit(groups)).alias("pack_group"), "doc_id", "source", "cluster", "piece",
        (c("piece").cast("bigint") * capacity).alias("first_word"),
        F.least(F.lit(capacity), c("length") - c("piece").cast("bigint") * capacity).alias("length"))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        sources = group["source"].astype(object).where(group["source"].notna(), None)
        # The pieces of one text are no copies of each other, but equal pieces of copies are.
        clusters = zip(group["cluster"].tolist(), group["piece"].tolist(), strict=True)
        placed = best_fit(list(zip(group["length"].tolist(), sources, clusters, strict=True)), capacity, per_source)
        out = group[["doc_id", "piece", "first_word", "length"]].copy()
        out["sequence"] = [(int(group["pack_group"].iloc[0]) << 32) + s for s, _ in placed]
        out["position"] = [p for _, p in placed]
        return out

    kind = dict(rows.dtypes)["doc_id"]
    return pieces.groupBy("pack_group").applyInPandas(
        run, f"doc_id {kind}, piece int, first_word bigint, length bigint, sequence bigint, position bigint")


def pack_near_copies_apart(docs: DataFrame) -> DataFrame:
    """Place every row of (doc_id, source, text); near duplicates are copies of each other."""
    rows = near_groups(docs, also=("source",))
    # Empty texts are copies of each other, as any equal ones.
    return pack_measured(rows.select("doc_id", "source", (F.col("n_words") + 1).alias("length"), F.coalesce("component", F.lit(0)).alias("cluster")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences made of all documents of the table."""
    return pack_near_copies_apart(read(spark, folder, "documents"))
