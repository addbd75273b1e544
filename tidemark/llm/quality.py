"""Quality rules per document, and verdicts per host.

Each document is measured against rules on its whole text. Failures are then
counted per host (the ``source`` column). A small host's failure rate says
little by itself, so rates are shrunk towards the rate of all hosts by a beta
prior fitted to the hosts, and a host whose shrunk rate is above a limit takes
all its documents with it.

Null or empty text: no words, so the document fails. Null source: the
document has no host and stands on its own rules. Repeated rows and ids are
measured one by one. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import broadcast_if_small, keep, read

BLANKS = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED = 0.30
MAX_SYMBOLS = 0.10

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside a window of ``window`` words that the text holds twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    one = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    sums = np.zeros(n, np.uint64)
    for k in range(window):  # polynomial hash of each window, modulo 2**64
        sums = sums * np.uint64(0x9E3779B97F4A7C15) + one[k : k + n]
    in_order = np.sort(sums)
    twice = in_order[1:][in_order[1:] == in_order[:-1]]
    if not len(twice):
        return 0
    starts = np.isin(sums, twice).astype(np.int64)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += starts
    edges[window : window + n] -= starts
    return int(np.count_nonzero(np.cumsum(edges)))


def measure(text: bytes) -> tuple[int, int, int, int, int]:
    """The values of COUNTS for one UTF-8 text."""
    words = text.split()  # of bytes: splits at exactly the characters in BLANKS
    solid = text.translate(None, BLANKS)
    seen: set[bytes] = set()
    repeats = 0
    for line in text.split(b"\n"):
        if line in seen:
            repeats += 1
        elif line and not line.isspace():
            seen.add(line)
    return (len(words), len(solid.decode("utf-8", "replace")), len(solid) - len(solid.translate(None, SYMBOLS)),
            repeats, repeated_words(words))


def measure_documents(docs: DataFrame) -> DataFrame:
    """doc_id, source and COUNTS for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = b.column("text").cast(pa.binary())
            rows = [measure(t.as_py() or b"") for t in texts]
            columns = list(zip(*rows, strict=True)) if rows else [()] * len(COUNTS)
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), b.column("source"), *(pa.array(c, pa.int64()) for c in columns)],
                ["doc_id", "source", *COUNTS])

    kinds = dict(docs.select("doc_id", "source").dtypes)
    schema = ", ".join([f"doc_id {kinds['doc_id']}", f"source {kinds['source']}", *(f"{c} bigint" for c in COUNTS)])
    return docs.select("doc_id", "source", "text").mapInArrow(run, schema)


def host_rates(measured: DataFrame) -> DataFrame:
    """Per host: documents, failures and the shrunk failure rate.

    The prior Beta(a, b) has the mean of the hosts' own rates, and their
    variance less what chance adds to the rates of small hosts (method of
    moments). If nothing is left, its weight is the upper limit of 1,000 documents.
    """
    hosts = measured.where("source IS NOT NULL").groupBy("source").agg(
        F.count(F.lit(1)).alias("host_docs"), F.sum(F.col("rule_failed").cast("bigint")).alias("host_failures"))
    rate = F.col("host_failures") / F.col("host_docs")
    mean, var, chance = hosts.agg(F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("host_docs"))).first()
    mean = mean or 0.0
    var = (var or 0.0) - mean * (1 - mean) * (chance or 0.0)
    weight = min(1000.0, max(1.0, mean * (1 - mean) / var - 1)) if var > 0 else 1000.0
    return hosts.withColumn("host_rate", (F.col("host_failures") + mean * weight) / (F.col("host_docs") + weight))


def judge_documents(docs: DataFrame, max_host_rate: float = 0.5) -> DataFrame:
    """Every document with its counts, its own verdict and its host's."""
    c = F.col
    measured = measure_documents(docs).withColumn(
        "base_failed", (c("n_words") < MIN_WORDS) | (100 * c("n_repeat_words") > round(100 * MAX_REPEATED) * c("n_words")))
    measured = keep(measured.withColumn(
        "rule_failed", c("base_failed") | (c("n_symbols") > MAX_SYMBOLS * c("word_chars"))), "measured")
    out = measured.join(broadcast_if_small(keep(host_rates(measured), "host-rates")), "source", "left")
    host_failed = F.coalesce(c("host_rate") > max_host_rate, F.lit(False))
    return out.select("doc_id", *COUNTS, "base_failed", (~c("base_failed") & ~host_failed).alias("kept"),
                      "source", "rule_failed", "host_docs", "host_rate")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict for every document of the table."""
    return judge_documents(read(spark, folder, "documents"))
