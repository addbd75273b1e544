"""Language identification by the nearest centroid.

A text becomes a vector of its letter pairs and triples, hashed into
``DIMENSIONS`` buckets, weighted by TF-IDF and scaled to length one. Labelled
texts of each language are clustered into a few centroids, so that a language
with several kinds of text keeps one centroid for each. A text gets the
language of the centroid with the largest cosine. It is rejected if even that
cosine is far below what training texts of its length reach.

Fitting uses about ``TRAIN_TEXTS`` distinct labelled texts of each language,
chosen by a hash of the text, each once; prediction reads every text whole.

Null texts and texts without a letter: language ``und``, score 0, rejected.
Without any labelled text every text is ``und``. Repeated rows are predicted
one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import keep, read, texts_of

DIMENSIONS = 4096
TRAIN_TEXTS = 1000
CENTROIDS = 3
UNKNOWN = "und"
#: A text is rejected below this share of the cosine that all but 1% of the training texts of its length reach.
REJECT_SHARE = 0.5
LENGTHS = 24  # length classes: powers of two of the number of letter pairs
BLOCK = 256

_letters: np.ndarray | None = None


def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    return _letters


def gram_counts(text: str | None) -> np.ndarray | None:
    """Hashed counts of letter pairs and triples; None without a letter.

    Runs of other characters count as one blank, as do the text's edges.
    """
    if not text:
        return None
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    is_letter = letters()[codes]
    if not is_letter.any():
        return None
    codes = np.where(is_letter, codes, 0)
    codes = codes[is_letter | np.append(True, is_letter[:-1])].astype(np.uint32)
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA77)
    triples = (pairs[:-1] ^ (pairs[:-1] >> np.uint32(15))) * np.uint32(0xC2B2AE3D) + codes[2:] * np.uint32(0x27D4EB2F)
    both = np.concatenate([pairs, triples])
    both = (both ^ (both >> np.uint32(16))) * np.uint32(0x2C1B3C6D)
    return np.bincount(both >> np.uint32(32 - 12), minlength=DIMENSIONS).astype(np.float32)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def length_class(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(counts.sum(axis=-1), 1)).astype(int), LENGTHS - 1)


def cluster(rows: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means; starts from the mean's nearest row, then the farthest ones."""
    centres = unit(rows.mean(axis=0, keepdims=True))
    start = [int(np.argmax(rows @ centres[0]))]
    while len(start) < min(k, len(rows)):
        start.append(int(np.argmin((rows @ rows[start].T).max(axis=1))))
    centres = rows[start]
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        centres = unit(np.stack([rows[nearest == i].mean(axis=0) if (nearest == i).any() else centres[i]
                                 for i in range(len(centres))]))
    return centres


def fill_gaps(least: np.ndarray) -> np.ndarray:
    """Values for length classes without training texts (infinite in ``least``).

    Longer texts are held to the value of the next shorter class; below the
    shortest class the cosine falls with the root of the length.
    """
    first = int(np.argmax(np.isfinite(least)))
    for k in range(first + 1, len(least)):
        if np.isinf(least[k]):
            least[k] = least[k - 1]
    least[:first] = least[first] * 2.0 ** (-np.arange(first, 0, -1) / 2)
    return least


@dataclass
class LanguageModel:
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    idf: np.ndarray
    floors: np.ndarray  # least cosine accepted, by length class

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Languages, cosines, and whether each text is accepted."""
        names, scores, accepted = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
        for first in range(0, len(texts) if self.languages else 0, BLOCK):
            found = [(i, g) for i, t in enumerate(texts[first : first + BLOCK], first) if (g := gram_counts(t)) is not None]
            if not found:
                continue
            at, counts = [i for i, _ in found], np.stack([g for _, g in found])
            cosines = unit(counts * self.idf) @ self.centroids.T
            best = cosines.argmax(axis=1)
            for i, b in zip(at, best, strict=True):
                names[i] = self.languages[b]
            scores[at] = np.clip(cosines[np.arange(len(at)), best], 0, 1)
            accepted[at] = scores[at] >= self.floors[length_class(counts)]
        return names, scores, accepted


def fit(labelled: DataFrame) -> LanguageModel:
    """Learn from rows of (text, lang); rows without either are left out."""
    rows = labelled.select(F.make_valid_utf8("text").alias("text"), "lang").where("lang IS NOT NULL AND text IS NOT NULL")
    distinct = rows.select("lang", F.xxhash64("text").alias("id")).distinct()
    sizes = {r["lang"]: r["n"] for r in distinct.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, DIMENSIONS), np.float32), np.ones(DIMENSIONS, np.float32), np.zeros(LENGTHS))
    share = F.lit(None).cast("double")
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, F.lit(TRAIN_TEXTS / n)).otherwise(share)
    drawn = F.pmod(F.xxhash64("text"), F.lit(2**62)) < share * 2.0**62
    sample = keep(rows.where(drawn).distinct().repartition(8, F.xxhash64("text")), "language-sample")

    def texts_with(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(DIMENSIONS, np.int64), 0
        for b in batches:
            for t in texts_of(b.column("text")):
                if (g := gram_counts(t)) is not None:
                    seen += g > 0
                    n += 1
        yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([seen.tolist()])], ["n", "seen"])

    parts = sample.select("text").mapInArrow(texts_with, "n bigint, seen array<bigint>").collect()
    total = sum(p["n"] for p in parts)
    idf = np.log((1 + total) / (1 + np.sum([p["seen"] for p in parts], axis=0))).astype(np.float32) + 1

    def centroids(group: pd.DataFrame) -> pd.DataFrame:
        counts = [g for t in sorted(group["text"]) if (g := gram_counts(t)) is not None]
        if not counts:
            return pd.DataFrame({"lang": [], "centroids": [], "floors": []})
        counts = np.stack(counts)
        rows = unit(counts * idf)
        centres = cluster(rows, CENTROIDS)
        best, classes = (rows @ centres.T).max(axis=1), length_class(counts)
        floors = [float(np.quantile(best[classes == k], 0.01)) if (classes == k).any() else -1.0 for k in range(LENGTHS)]
        return pd.DataFrame({"lang": [group["lang"].iloc[0]], "centroids": [centres.astype(np.float32).tobytes()], "floors": [floors]})

    learnt = sample.groupBy("lang").applyInPandas(centroids, "lang string, centroids binary, floors array<double>").collect()
    learnt.sort(key=lambda r: r["lang"])
    centres = [np.frombuffer(r["centroids"], np.float32).reshape(-1, DIMENSIONS) for r in learnt]
    if not centres:
        return LanguageModel([], np.zeros((0, DIMENSIONS), np.float32), idf, np.zeros(LENGTHS))
    floors = np.array([r["floors"] for r in learnt])
    least = fill_gaps(np.where(floors < 0, np.inf, floors).min(axis=0))
    return LanguageModel([r["lang"] for r, c in zip(learnt, centres, strict=True) for _ in c], np.concatenate(centres), idf,
                         REJECT_SHARE * least)


def held_out() -> F.Column:
    """Documents kept from training, a third of all by their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def predict_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, held_out, lang_pred, score and accepted for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            names, scores, accepted = model.predict(texts_of(b.column("text")))
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), b.column("held_out"), pa.array(names, pa.string()), pa.array(scores), pa.array(accepted)],
                ["doc_id", "held_out", "lang_pred", "score", "accepted"])

    rows = docs.select("doc_id", held_out().alias("held_out"), "text")
    return rows.mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, held_out boolean, lang_pred string, score double, accepted boolean")


def accepted_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text is near a known language."""
    model = fit(docs.where(~held_out()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.filter(pa.array(model.predict(texts_of(b.column("text")))[2]))

    return docs.mapInArrow(run, docs.schema) if model.languages else docs.limit(0)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from those not held out."""
    docs = read(spark, folder, "documents")
    return predict_documents(docs, fit(docs.where(~held_out())))
