"""Token tables: documents as token ids in Parquet.

A table holds the documents in ascending order of their id, one row each, with
the ids as a list column. Ids are dictionary-encoded, positions and document
ids delta-encoded; row groups and pages are kept small and indexed, so a reader
gets the metadata without the ids, or a range of documents without the rest.

Null texts count as empty: they hold the end id only. Rows that share a
document id, or have none (they come first), are ordered by a hash of their
text. An empty table gives an empty one.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read, texts_of
from tidemark.sources.sink import new_output_path

VOCABULARY = "byte_bpe_50k.json"
END_ID = 0
#: Words whose ids each worker remembers, about 0.15 KB each.
REMEMBERED = 400_000
#: New words encoded at once.
WORDS_IN_A_ROW = 200
#: How a byte-level vocabulary writes a blank.
BLANK = "\u0120"
#: A blank between two other characters always begins a new token.
PIECES = re.compile(r"(?<=\S) (?=\S)")
#: Other blanks may be joined with the next ones.
JOINED_BLANK = re.compile(r" (?=\s|\Z)")

LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": str(32 << 20),
    "parquet.page.row.count.limit": "1000",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#first": "false",
}


class Encoder:
    """Ids of texts under a byte-level vocabulary.

    Such a vocabulary never joins characters across a blank that starts a
    word, so each word is encoded once, with the blank before it, and remembered.
    The words of many texts are told apart at once, and only distinct ones looked up.
    """

    def __init__(self, vocabulary: bytes, remembered: int = REMEMBERED):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        tokens = self.tokenizer.get_vocab()
        self.after_blank = np.zeros(max(tokens.values()) + 1, bool)
        self.after_blank[[i for t, i in tokens.items() if t.startswith(BLANK)]] = True
        self.known: dict[str, bytes] = {}
        self.remembered = remembered

    def ids(self, texts: list[str]) -> Iterator[bytes]:
        return (array("i", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))

    def learn(self, words: list[str]) -> None:
        """Remember the ids of words. Those without white space are encoded many in a row and cut at their blanks."""
        plain, other = [], []
        for w in words:
            (plain if w and w.isprintable() and " " not in w else other).append(w)
        self.known.update(zip(other, self.ids([" " + w for w in other]), strict=True))
        for at in range(0, len(plain), WORDS_IN_A_ROW):
            row = plain[at : at + WORDS_IN_A_ROW]
            (ids,) = self.ids([" " + " ".join(row)])
            cuts = [*(4 * np.flatnonzero(self.after_blank[np.frombuffer(ids, np.int32)])).tolist(), len(ids)]
            self.known.update(zip(row, (ids[i:j] for i, j in zip(cuts, cuts[1:])), strict=True))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if any(map(JOINED_BLANK.search, texts)):
            split = pa.array([PIECES.split(t) if JOINED_BLANK.search(t) else t.split(" ") for t in texts], pa.list_(pa.string()))
        else:
            split = pc.split_pattern(pa.array(texts, pa.string()), " ")
        pieces, ends = split.values.dictionary_encode(), split.offsets.to_numpy()
        words, which = pieces.dictionary.to_pylist(), pieces.indices.to_numpy().astype(np.int64)
        firsts = list(self.ids([words[i] for i in which[ends[:-1]]]))  # no blank before these
        which[ends[:-1]] = len(words) + np.arange(len(texts))
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > self.remembered:
            self.known, new = {}, words
        self.learn(new)
        found = [*map(self.known.__getitem__, words), *firsts]
        size = np.fromiter(map(len, found), np.int64, len(found)) // 4
        held = pa.LargeListArray.from_arrays(np.append(0, np.cumsum(size)), np.frombuffer(b"".join(found), np.int32)).take(pa.array(which))
        return np.split(held.values.to_numpy(), held.offsets.to_numpy()[ends[1:-1]])


@lru_cache(maxsize=1)
def shared_encoder(vocabulary: bytes) -> Encoder:
    """One encoder for all tasks of a Python worker, with the words it has seen."""
    return Encoder(vocabulary)


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end_id: int = END_ID) -> None:
    """Write rows of (doc_id, text) as a token table.

    ``shard`` numbers the parts in document order and ``first`` is a document's
    position in its part, so that no part waits for another.
    """
    with open(vocabulary, "rb") as f:
        held = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, first = shared_encoder(held.value), TaskContext.get().partitionId(), 0
        for b in batches:
            for at in range(0, b.num_rows, 500):
                part = b.slice(at, 500)
                ids = [np.append(i, np.int32(end_id)) for i in encoder.encode([t or "" for t in texts_of(part.column("text"))])]
                sizes = np.array([len(i) for i in ids], np.int64)
                ends = np.cumsum(sizes)
                tokens = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(np.concatenate(ids), pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.full(len(ids), shard, np.int32)), pa.array(first + ends - sizes), pa.array(sizes), tokens],
                    ["doc_id", "shard", "first", "n_tokens", "tokens"])
                first += int(ends[-1])

    order = ["doc_id", "tie"]
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("tie")).repartitionByRange(*order).sortWithinPartitions(*order)
    kind = dict(docs.dtypes)["doc_id"]
    table = rows.drop("tie").mapInArrow(run, f"doc_id {kind}, shard int, first bigint, n_tokens bigint, tokens array<int>")
    table.write.options(**LAYOUT).parquet(path)


def token_positions(table: DataFrame) -> DataFrame:
    """``table`` with ``start``: the ids of all documents before each one.

    The sizes of the parts (one row for each part of the table) are summed up
    and joined back.
    """
    from pyspark.sql.window import Window

    sizes = table.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    before = sizes.select("shard", (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("before"))
    return table.join(F.broadcast(before), "shard").withColumn("start", F.col("before") + F.col("first")).drop("before")


def token_checksums(table: DataFrame) -> DataFrame:
    """doc_id, shard, first, and the number and CRC-32 of the ids as stored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lists = b.column("tokens")
            ids, ends = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False), lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[i:j].tobytes()) for i, j in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), b.column("shard"), b.column("first"), pa.array(np.diff(ends).astype(np.int64)), pa.array(sums, pa.int64())],
                ["doc_id", "shard", "first", "n_tokens", "ids_crc32"])

    return table.select("doc_id", "shard", "first", "tokens").mapInArrow(
        run, f"doc_id {dict(table.dtypes)['doc_id']}, shard int, first bigint, n_tokens bigint, ids_crc32 bigint")


def read_tokens(spark: SparkSession, path: str, first_id: int | None = None, last_id: int | None = None) -> DataFrame:
    """A token table, or its documents from ``first_id`` to ``last_id``."""
    table = spark.read.parquet(path)
    if first_id is not None:
        table = table.where(F.col("doc_id") >= first_id)
    return table if last_id is None else table.where(F.col("doc_id") <= last_id)


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Write every document as token ids and report what the table holds.

    ``vocabulary`` is a tokenizer file; by default the one in TOKENIZER_DIR.
    """
    path = new_output_path(spark, "tokens")
    write_tokens(read(spark, folder, "documents"), path, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    table = read_tokens(spark, path)
    placed = token_positions(token_checksums(table))
    return placed.select("doc_id", "start", "n_tokens", "ids_crc32")
