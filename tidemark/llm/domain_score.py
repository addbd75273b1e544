"""Cross-entropy difference between a target and a background language model.

Both models predict the next character of a text from the three before it.
They share one vocabulary (lower-case characters, all blanks as one), order and
smoothing, and the background's counts are scaled to the target's, so that
their losses differ only by what the texts are like. A document's score is the
mean over its characters of the target's loss less the background's: the lower,
the more the document resembles the target (Moore and Lewis, 2010).

The background is every document, the target those chosen by the caller. The
counts are exact: every run of characters that occurs has a row of its own, and
so has its loss. That table grows with the corpus, so no task holds it.
Documents are scored in blocks, and each block gets the losses of its own runs only.

Characters beyond 16 bits count as two. Null and empty texts have no tokens and
a null score. Without a target both models are uniform where they know
nothing, so scores only reflect the background. Repeated rows count, and are
scored, one by one. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import broadcast_if_small, keep, read, release, texts_of

#: Characters of a run, each 16 bits of a 64-bit number, the last character lowest.
ORDER = 4
#: Weight of the shorter context, in occurrences.
SMOOTHING = 4.0
CHARACTERS = 256
#: Characters that a block of documents has on average.
BLOCK = 8_000_000


def runs(text: str | None) -> np.ndarray:
    """The run of ORDER characters that ends at each character, blanks before the first one."""
    joined = " ".join((text or "").lower().split())
    codes = np.frombuffer((" " * (ORDER - 1) + joined).encode("utf-16-le", "surrogatepass"), np.uint16).astype(np.uint64)
    n = len(codes) - ORDER + 1 if joined else 0
    out = np.zeros(n, np.uint64)
    for k in range(ORDER):
        out = (out << np.uint64(16)) | codes[k : k + n]
    return out.view(np.int64)


def block_runs(docs: DataFrame) -> DataFrame:
    """(block, run, target, background): how often each run occurs in the target
    texts and in all texts of a block; ``docs`` has (block, text, is_target).

    A run may have several rows in a block."""

    def counted(block: int, found: dict[bool, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for target, parts in found.items():
            run, n = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(run), block)), pa.array(run), pa.array(n * target), pa.array(n)],
                                             ["block", "run", "target", "background"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, found, size = None, {}, 0
        for b in batches:
            for block, text, target in zip(b.column("block").to_pylist(), texts_of(b.column("text")), b.column("is_target").to_pylist(), strict=True):
                if block != now or size > BLOCK:
                    yield from counted(now, found)
                    now, found, size = block, {}, 0
                found.setdefault(target, []).append(runs(text))
                size += len(found[target][-1])
        yield from counted(now, found)

    return docs.select("block", "text", "is_target").mapInArrow(count, "block bigint, run bigint, target bigint, background bigint")


def last(k: int, run: str = "run") -> Column:
    """The last ``k`` characters of a run."""
    return F.col(run) if k == ORDER else F.col(run).bitwiseAND(F.lit((1 << 16 * k) - 1))


def run_losses(counts: DataFrame) -> DataFrame:
    """(run, target_loss, background_loss) in nats of the last character of every
    run in ``counts`` (run, target, background).

    Each length of context is smoothed by the one below, the shortest by an
    even distribution.
    """
    c, models = F.col, ("target", "background")
    totals = counts.agg(F.sum("target").alias("target"), F.sum("background").alias("background")).first()
    scale = {"target": 1.0, "background": totals["target"] / totals["background"] if totals["target"] else 1.0}
    shorter = None
    for k in range(1, ORDER + 1):
        level = counts.groupBy(last(k).alias("run")).agg(*((F.sum(m) * F.lit(scale[m])).alias(m) for m in models))
        level = level.withColumn("context", F.shiftrightunsigned("run", 16))
        contexts = level.groupBy("context").agg(*(F.sum(m).alias(f"{m}_context") for m in models))
        level = level.join(contexts, "context")
        if shorter is None:
            level = level.select("*", *(F.lit(1 / CHARACTERS).alias(f"{m}_p") for m in models))
        else:
            level = level.withColumn("shorter", last(k - 1)).join(shorter, "shorter")
        p = lambda m: (c(m) + SMOOTHING * c(f"{m}_p")) / (c(f"{m}_context") + SMOOTHING)
        shorter = level.select(c("run").alias("shorter"), *(p(m).alias(f"{m}_p") for m in models))
    return shorter.select(c("shorter").alias("run"), *((-F.log(f"{m}_p")).alias(f"{m}_loss") for m in models))


def score_block(texts: pa.Table, losses: pa.Table) -> pa.Table:
    """Scores of a block's documents from the losses of its runs."""
    known, first = np.unique(losses["run"].to_numpy(), return_index=True)
    loss = np.stack([losses[name].to_numpy()[first] for name in ("target_loss", "background_loss")])
    found = [runs(t) for t in texts_of(texts["text"])]
    means = [loss[:, np.searchsorted(known, r)].mean(axis=1).tolist() if len(r) else [None, None] for r in found]
    target, background = (pa.array([m[k] for m in means], pa.float64()) for k in (0, 1))
    return pa.table({"doc_id": texts["doc_id"], "n_tokens": pa.array(map(len, found), pa.int64()), "target_loss": target, "background_loss": background})


def score_documents(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Score every row of (doc_id, text); ``target`` holds the doc_id of target texts."""
    chosen = keep(target.select("doc_id").where("doc_id IS NOT NULL").distinct(), "target").withColumn("is_target", F.lit(True))
    rows = docs.select("doc_id", "text").join(broadcast_if_small(chosen), "doc_id", "left")
    rows = keep(rows.select("doc_id", "text", F.coalesce("is_target", F.lit(False)).alias("is_target"), F.monotonically_increasing_id().alias("row")), "rows")
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("text")).alias("chars")).first()
    per_block = max(1, size["n"] * BLOCK // max(size["chars"] or 0, BLOCK))
    rows = rows.withColumn("block", F.expr(f"row div {per_block}L"))
    found = keep(block_runs(rows), "block-runs")
    counts = keep(found.groupBy("run").agg(F.sum("target").alias("target"), F.sum("background").alias("background")), "runs")
    losses = keep(run_losses(counts), "run-losses")
    release(counts)
    needed = found.select("block", "run").join(losses, "run")
    scored = rows.select("block", "doc_id", "text").groupBy("block").cogroup(needed.groupBy("block")).applyInArrow(
        score_block, f"doc_id {dict(docs.dtypes)['doc_id']}, n_tokens bigint, target_loss double, background_loss double")
    return scored.withColumn("score", F.col("target_loss") - F.col("background_loss"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Resemblance of every document to those labelled as good."""
    good = read(spark, folder, "labels").where("quality = 1")
    return score_documents(read(spark, folder, "documents"), good)
