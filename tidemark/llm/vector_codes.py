"""Short codes for vectors (product quantization).

A vector is cut into equal parts, and each part is replaced by the number of
the nearest entry in a codebook for its position. Components are whole numbers
(256ths, rounded down), so that codes do not depend on the order of additions.

Parts are looked up through a trie: sorted, parts with equal first components
share what these components add to the distance from every entry. The trie is
walked depth first, a bounded run of its leaves at a time; leaves then take
the nearest entry, and count as often as the part occurs.

Tasks walk tries of their own rows. Only sums per entry are shuffled, so the
codebooks are the one thing that passes through the driver (their size is
fixed).

Vectors that are null or hold a null, NaN or infinite component are left out, as
are those without the commonest length (the greater one if two are as common).
Components beyond 2**20 count as 2**20. Lengths that are no multiple of the
number of parts are filled up with zeros. Repeated rows count and are coded one by one. An empty
table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import broadcast_if_small, keep, read

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
LARGEST = 2**20 * SCALE
#: Leaves of the trie that are walked at once.
LEAVES = 4096


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest of ``entries`` to each of ``parts``, and the squared distance; of equally near ones the first."""
    order = np.lexsort(parts.T[::-1])
    rows = parts[order]
    opens = np.ones(rows.shape, bool)  # whether a row begins a new node at each depth
    opens[1:] = np.logical_or.accumulate(rows[1:] != rows[:-1], axis=1)
    leaves = np.flatnonzero(opens[:, -1])
    index, distance = np.empty(len(leaves), np.int64), np.empty(len(leaves), np.int64)
    for first in range(0, len(leaves), LEAVES):
        here = leaves[first : first + LEAVES]
        new = opens[here]
        new[0] = True  # the path to the first leaf
        shared = np.zeros((1, len(entries)), np.int64)
        parent = np.zeros(len(here), np.int64)
        for depth in range(parts.shape[1]):
            nodes = np.flatnonzero(new[:, depth])
            shared = shared[parent[nodes]] + (rows[here[nodes], depth, None] - entries[:, depth]) ** 2
            parent = np.cumsum(new[:, depth]) - 1
        index[first : first + LEAVES] = shared.argmin(axis=1)
        distance[first : first + LEAVES] = shared.min(axis=1)
    leaf, back = np.cumsum(opens[:, -1]) - 1, np.empty(len(order), np.int64)
    back[order] = leaf
    return index[back], distance[back]


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """Stored rows of (vec_id, label, numbers) for the vectors that take part."""
    x = F.col("embedding")
    usable = x.isNotNull() & F.forall(x, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)))
    number = lambda v: F.floor(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), v.cast("double") * SCALE))).cast("int")
    rows = keep(vectors.where(usable).select("vec_id", "label", F.transform(x, number).alias("numbers")), "vectors")
    length = rows.groupBy(F.size("numbers").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("numbers") == length["length"]) if length else rows


def cut(numbers: pa.Array) -> np.ndarray:
    """(part, row, component) of vectors of one length."""
    rows = numbers.flatten().to_numpy(zero_copy_only=False).reshape(len(numbers), -1).astype(np.int64)
    width = max(1, -(-rows.shape[1] // PARTS))
    rows = np.pad(rows, ((0, 0), (0, PARTS * width - rows.shape[1])))
    return rows.reshape(len(rows), PARTS, width).transpose(1, 0, 2)


def fit_codebooks(rows: DataFrame, rounds: int = ROUNDS, entries: int = ENTRIES) -> np.ndarray | None:
    """Codebooks (part, entry, component); they start from the vectors with the smallest ids."""
    first = [r["numbers"] for r in rows.orderBy(F.asc_nulls_last("vec_id"), "numbers").select("numbers").limit(entries).collect()]
    if not first:
        return None
    books = cut(pa.array(first, pa.list_(pa.int32())))
    for _ in range(rounds):

        def run(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)  # the last one counts parts
            for b in batches:
                for part, rows in enumerate(cut(b.column("numbers"))):
                    index, _ = nearest_entries(rows, books[part])
                    np.add.at(sums[part], index, np.pad(rows, ((0, 0), (0, 1)), constant_values=1))
            cells = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sums.ravel()[cells])], ["cell", "total"])

        sums = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for cell, total in rows.select("numbers").mapInArrow(run, "cell bigint, total bigint").groupBy("cell").agg(F.sum("total")).collect():
            sums.ravel()[cell] = total
        used = sums[..., -1:]
        books = np.where(used > 0, sums[..., :-1] // np.maximum(used, 1), books)
    return books


def encode(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """(vec_id, label, code, error): two hexadecimal digits for each part, and the squared distance to the coded vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [nearest_entries(rows, books[part]) for part, rows in enumerate(cut(b.column("numbers")))]
            codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            error = np.sum([distance for _, distance in found], axis=0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [b.column("vec_id"), b.column("label"), pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(error, pa.int64())],
                ["vec_id", "label", "code", "error"])

    kinds = dict(rows.dtypes)
    return rows.mapInArrow(run, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error bigint")


def compressed(vectors: DataFrame) -> DataFrame:
    """Codes of every row of (vec_id, embedding, label), with the error of all vectors of the same label.

    ``codebooks_sha256`` identifies the codebooks that the codes belong to.
    """
    rows = whole_numbers(vectors)
    books = fit_codebooks(rows)
    if books is None:
        books = np.zeros((PARTS, 0, 1), np.int64)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = keep(encode(rows, books), "vector-codes")
    labels = keep(coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    out = coded.join(broadcast_if_small(labels), F.col("label").eqNullSafe(F.col("of_label")))
    return out.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code of every vector of the table."""
    return compressed(read(spark, folder, "embeddings"))
