"""Jobs over ``text_lines``: final, rolling and approximate word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.common import publish
from tidemark.operators import parse, render, running, sketches
from tidemark.plans.prefix import plan_buckets
from tidemark.sources.tables import read_table, text_lines


def words_frame(spark: SparkSession, tables: str) -> DataFrame:
    return parse.words(text_lines(spark, tables))


def word_count_final_frame(spark: SparkSession, tables: str) -> DataFrame:
    return running.final_count(words_frame(spark, tables), "word")


def word_count_final(spark: SparkSession, tables: str) -> DataFrame:
    """Final occurrences of every word over all lines."""
    return publish(word_count_final_frame(spark, tables), "word_count_final")


def word_count_rolling(spark: SparkSession, tables: str) -> DataFrame:
    """Per word occurrence, the word's running total in input order
    (doc_id, line_no, pos)."""
    b = plan_buckets(read_table(spark, tables, "text_lines").select("doc_id"), "doc_id")
    d = running.rolling_count(words_frame(spark, tables), "word", ["doc_id", "line_no", "pos"], b)
    return publish(d.select("doc_id", "line_no", "pos", "word", "count"), "word_count_rolling")


def render_word_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Final word counts as display text."""
    return publish(render.word_count_lines(word_count_final_frame(spark, tables)), "render_word_counts")


def approx_word_frequencies(spark: SparkSession, tables: str, threshold: float = 0.001) -> DataFrame:
    """Frequent words with estimated counts, in bounded memory.

    Per-partition Misra-Gries summaries of ``ceil(10 / threshold)`` counters
    are merged by a grouped sum: every word with at least ``threshold`` of all
    words is kept, and each estimate is within a tenth of ``threshold * N``.
    """
    found, summaries = sketches.frequent_items(words_frame(spark, tables), "word", threshold)
    try:
        return publish(found.select(F.col("item").alias("word"), "count"), "approx_word_frequencies")
    finally:
        summaries.unpersist()
