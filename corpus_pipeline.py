"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``docs`` is a stored table with
the columns of ``documents``, and returns what it keeps; the last one returns
the places of the documents in the sequences. Stages are stored in between, so
a failed run costs one stage.

Rows with a null id take part like others. Null and empty texts have no known
language and go in the first stage. So do all documents if none has a label to
learn a language from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import decontaminate, language, line_dedup, near_dedup, packing
from tidemark.llm.common import keep, read

#: From how many copies on a line under 20 bytes counts as repeated. Fewer are
#: taken for chance, such as closing brackets or one-word answers, and stay.
SHORT_LINE_COPIES = 10
#: Percent of the word runs of two documents that are common in near duplicates.
DOCUMENT_SIMILARITY = 80


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return language.accepted_documents(docs)


def distinct_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return line_dedup.without_repeated_lines(docs, SHORT_LINE_COPIES)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_dedup.one_of_each_group(docs, DOCUMENT_SIMILARITY)


def clean_of_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontaminate.without_leaks(docs, read(spark, sf_dir, "benchmark"))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack(docs)


STAGES = [
    ("language", known_languages),
    ("lines", distinct_lines),
    ("near duplicates", distinct_documents),
    ("benchmark", clean_of_benchmark),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
