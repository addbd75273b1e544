"""Benchmark questions in documents, also with other numbers, names or units.

Texts are made canonical: numbers, names and units fill typed slots, everything
else is a lower-case word. Every window of eight words of the documents is
looked up among those of the benchmark, in two forms: with open slots, and with
names as plain words, since a copy in other capitals shows no names. Open slots
say little, so a window with more than four of them is looked up with its
numbers and units as they are.

A window that is found places the question in the document, and the two are
then compared word by word. Words agree if they are equal or fill slots of one
type; runs of eight or more that agree are covered. A document holds a question
if 13 words of it (or all of a shorter one) are covered and the slots are
filled consistently: a value that the question repeats is replaced by one value
throughout. A longer name or an added word moves the rest of a question along; what is
covered at starts up to ``SHIFT`` words apart is added up.

Everything runs as DataFrame operations. Null and empty texts hold nothing.
Questions under eight words, or of numbers alone, cannot be told from chance
and are left out. Repeated ids give one result. Empty tables give an empty
result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import BROADCAST_ROWS, broadcast_if_small, keep, read, without_rows

WINDOW = 8
MOST_SLOTS = 4
LEAST_WORDS = 13
#: Words that a copy may have gained or lost.
SHIFT = 4
#: A 1 in a run of at least WINDOW.
COVERED = "|".join(f"(?<=1{{{k}}})1(?=1{{{WINDOW - 1 - k}}})" for k in range(WINDOW))

#: First characters of placeholders: number, name, unit.
NUMBER, NAME, UNIT = "\x01", "\x02", "\x03"
UNITS = ["mm", "cm", "m", "km", "mg", "g", "kg", "t", "ml", "l", "s", "min", "h", "days?", "weeks?", "months?", "years?",
         "miles?", "feet", "inch(?:es)?", "pounds?", "dollars?", "euros?", "cents?", "percent", "%", "€", "°C", "°F"]


def canonical_words(text: str) -> Column:
    """Words of a text; those that fill a slot begin with its type's character.

    A name is a capitalised word that does not begin a sentence.
    """
    c = F.regexp_replace(F.col(text), r"([\p{Ll}\p{N},;:]\s+)(?=\p{Lu})", f"$1{NAME}")
    c = F.regexp_replace(c, r"\d+(?:[.,:]\d+)*", f" {NUMBER}$0 ")
    c = F.regexp_replace(c, rf"(\d\s+)({'|'.join(UNITS)})(?![\p{{L}}\p{{N}}])", f"$1{UNIT}$2")
    words = F.split(F.lower(c), r"(?:[.,:](?!\d)|[^\p{L}\p{M}\p{N}\x01-\x03%€°.,:])+")
    return F.array_remove(words, "")


def slot(code: Column) -> Column:
    """Type of the slot that a word fills, 0 for a plain word."""
    return code.bitwiseAND(3)


def value(code: Column) -> Column:
    """The word itself; a name has the value of the same plain word."""
    return code.bitwiseAND(-4)


def coded(rows: DataFrame, *keys: str) -> DataFrame:
    """(keys, codes) of every text: a number for each word, its hash with the slot's type in the last two bits."""
    code = lambda w: F.when(F.ascii(w) > 3, value(F.xxhash64(w))).when(
        F.ascii(w) == ord(NAME), value(F.xxhash64(F.substring(w, 2, 2**31 - 1))).bitwiseOR(ord(NAME))).otherwise(value(F.xxhash64(w)).bitwiseOR(F.ascii(w)))
    # Exploding an array of one keeps the planner from computing the codes again for every filter on them.
    return rows.select(*keys, F.explode(F.array(F.transform(canonical_words("text"), code))).alias("codes"))


def windows(texts: DataFrame, key: str) -> DataFrame:
    """(key, n_words, at, template) of every window, once for each form in which it is looked up."""
    c = F.col
    each = texts.where(F.size("codes") >= WINDOW).select(key, "codes", F.size("codes").alias("n_words"), F.explode(F.sequence(F.lit(0), F.size("codes") - WINDOW)).alias("at"))
    words = [c(f"w{k}") for k in range(WINDOW)]
    each = each.select(key, "n_words", "at", *(F.get("codes", c("at") + k).alias(f"w{k}") for k in range(WINDOW)))
    count = lambda test: sum((test(slot(w)).cast("int") for w in words), F.lit(0))
    each = each.select("*", count(lambda s: s == ord(NAME)).alias("names"), count(lambda s: s.bitwiseAND(1) == 1).alias("others"))
    is_open = lambda w: slot(w).bitwiseAND(1) == 1
    plain_names = F.when(c("others") <= MOST_SLOTS, F.xxhash64(*(F.when(is_open(w), slot(w)).otherwise(value(w)) for w in words))).when(
        c("others") < WINDOW, F.xxhash64(*map(value, words)))
    open_names = F.when((c("names") > 0) & (c("names") + c("others") <= MOST_SLOTS), F.xxhash64(*(F.when(slot(w) > 0, slot(w)).otherwise(w) for w in words)))
    return each.select(key, "n_words", "at", F.explode(F.array(plain_names, open_names)).alias("template")).where("template IS NOT NULL")


def leaked_questions(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a question that it holds.

    ``docs``: (doc_id, text); ``benchmark``: (item_id, text). Returns doc_id,
    item_id, words (of the question that are covered) and slots (values in
    them).
    """
    c, docs = F.col, docs.select("doc_id", "text")
    questions = keep(coded(benchmark.where("item_id IS NOT NULL"), "item_id").distinct(), "questions")
    asked = windows(questions, "item_id").select("item_id", "template", c("n_words").alias("item_words"), c("at").alias("item_at")).distinct()
    asked = keep(asked, "question-windows")
    hits = windows(coded(docs, "doc_id"), "doc_id").join(broadcast_if_small(asked), "template")
    place = F.struct("item_id", "item_words", (c("at") - c("item_at")).alias("start"))
    places = keep(hits.select("doc_id", place.alias("place")).distinct().groupBy(c("doc_id").alias("id")).agg(F.collect_list("place").alias("places")), "question-places")

    texts = coded(docs.join(broadcast_if_small(places), c("doc_id").eqNullSafe(c("id"))), "doc_id", "places")
    copies = texts.select("doc_id", "codes", F.explode("places").alias("place")).select("doc_id", "place.item_id", "place.item_words", "place.start", F.transform(
        F.sequence(c("place.start"), c("place.start") + c("place.item_words") - 1), lambda i: F.get("codes", i)).alias("found"))
    of_item = questions.select("item_id", F.size("codes").alias("item_words"), c("codes").alias("asked"))
    copies = copies.join(F.broadcast(of_item) if asked.count() <= BROADCAST_ROWS else of_item, ["item_id", "item_words"])
    copies = copies.select("doc_id", "item_id", "item_words", "start", F.arrays_zip("asked", "found").alias("both"))
    same = lambda p: value(p["asked"]) == value(p["found"])
    typed = lambda p: (slot(p["asked"]) > 0) & (slot(p["asked"]) == slot(p["found"]))
    marks = F.array_join(F.transform("both", lambda p: F.when(same(p), "1").when(typed(p), "3").otherwise("0")), "")
    # Where a copy departs from the question, another value beside the gap belongs to the change.
    marks = F.translate(F.regexp_replace(marks, "3(?=0)|(?<=0)3", "0"), "3", "1")
    copies = copies.withColumn("marks", F.regexp_replace(marks, COVERED, "2"))
    filled = F.filter("both", lambda p, i: (F.substring("marks", i + 1, F.lit(1)) == "2") & (slot(p["asked"]) > 0))
    pairs = F.array_distinct(F.transform(filled, lambda p: F.struct(p["asked"].alias("asked"), value(p["found"]).alias("found"))))
    covered = F.filter(F.sequence(F.lit(1), c("item_words")), lambda i: F.substring("marks", i, F.lit(1)) == "2")
    copies = copies.select("doc_id", "item_id", "item_words", "start", covered.alias("covered"), pairs.alias("pairs"))
    consistent = F.size("pairs") == F.size(F.array_distinct(F.transform("pairs", lambda p: p["asked"])))
    # Starts up to SHIFT apart have a stretch in common; each stretch is twice as long, so every start lies in two.
    stretch = F.floor(c("start") / SHIFT)
    near = copies.where((F.size("covered") > 0) & consistent).withColumn("stretch", F.explode(F.array(stretch, stretch - 1)))
    whole = near.groupBy("doc_id", "item_id", "item_words", "stretch").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("covered")))).alias("words"), F.size(F.array_distinct(F.flatten(F.collect_set("pairs")))).alias("slots"))
    found = whole.where(c("words") >= F.least(F.lit(LEAST_WORDS), "item_words"))
    return found.groupBy("doc_id", "item_id").agg(F.max("words").alias("words"), F.max("slots").alias("slots"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, a stored table, that hold no benchmark question."""
    return without_rows(docs, lambda rows: leaked_questions(rows, benchmark))


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark questions in the documents of the table."""
    return leaked_questions(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
