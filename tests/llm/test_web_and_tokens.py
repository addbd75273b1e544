"""Web archives and token tables: round trips."""

import base64
import hashlib
import os
import random
import tracemalloc
import zlib

import numpy as np
import pytest

from tidemark.llm import tokens, warc

PAGES = "page_id bigint, url string, html string, digest string, place int"


def test_pages_survive_the_archive(spark, scratch_dir):
    long = "".join(f"<p>{i} é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n</p>" for i in range(3000))
    rows = [(5, "http://a/1", "<p>same</p>"), (2, "http://a/2\r\nX: y", "<p>same</p>"), (9, None, None), (3, "http://a/3", ""),
            (7, "http://b/1", long), (8, "http://b/2", "WARC/1.1\r\n"), (11, "http://b/3", "<p>same</p>"), (11, "http://b/3", "<p>same</p>"),
            (None, "http://b/4", "<p>same</p>")]
    spark.createDataFrame([(*r, "x", 1) for r in rows], PAGES).write.parquet(f"{scratch_dir}/pages.parquet")
    got = warc.page_archives(spark, scratch_dir).collect()
    assert len(got) == len(rows) and all(r["complete"] for r in got)
    first = {}
    for page, _, html in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        first.setdefault(html or "", page)
    want = []
    for page, _, html in rows:
        body = (html or "").encode()
        kind = "response" if first[html or ""] == page else "revisit"
        want.append((str(page), len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(), kind, None if kind == "response" else first[html or ""]))
    assert sorted((str(r["page_id"]), r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in got) == sorted(want)


def test_short_bodies_are_never_revisits(spark, scratch_dir):
    pages = spark.createDataFrame([(1, "u", "abc"), (2, "u", "abc"), (3, "u", "longer body"), (4, "u", "longer body")], "key bigint, uri string, body string")
    pages.write.parquet(f"{scratch_dir}/in")
    warc.write_archives(spark.read.parquet(f"{scratch_dir}/in"), f"{scratch_dir}/out", least_revisit=5)
    assert sorted(r["record_type"] for r in warc.read_pages(spark, f"{scratch_dir}/out").collect()) == ["response"] * 3 + ["revisit"]


@pytest.mark.parametrize("missing", [2, 3])
def test_missing_segments_are_noticed(spark, scratch_dir, missing):
    page = {"body": b"x" * 100_000, "uri": "u", "record_id": "urn:page:1:0", "response_id": "urn:page:1:0"}
    records = [r.decode() for r in warc.page_records(page, 1 << 15)]
    assert len(records) == 4
    lost = spark.createDataFrame([(r,) for i, r in enumerate(records) if i != missing], "record string").coalesce(1)
    lost.write.option("lineSep", warc.BETWEEN).option("compression", "gzip").text(f"{scratch_dir}/lost")
    assert [r["complete"] for r in warc.read_pages(spark, f"{scratch_dir}/lost").collect()] == [False]


def test_plain_records_without_their_end_are_noticed(spark, scratch_dir):
    head = lambda kind, n, *more: warc.header([("WARC-Type", kind), ("WARC-Record-ID", f"<urn:{n}>"), ("WARC-Segment-Number", n), *more, ("Content-Length", 3)])
    first = head("response", 1) + b"abc"
    last = head("continuation", 2, ("WARC-Segment-Origin-ID", "<urn:1>"), ("WARC-Segment-Total-Length", 6)) + b"def"
    for name, records in (("whole", [first, last]), ("cut", [first])):
        lines = spark.createDataFrame([(r.decode(),) for r in records], "record string").coalesce(1)
        lines.write.option("lineSep", warc.BETWEEN).option("compression", "gzip").text(f"{scratch_dir}/{name}")
        assert [r["complete"] for r in warc.read_pages(spark, f"{scratch_dir}/{name}").collect()] == [name == "whole"]


def test_chunked_coding_round_trip():
    for body in (b"", b"a", os.urandom(50_000)):
        assert warc.unchunked(warc.chunked(body, 999)) == body
    assert warc.unchunked(b"5\r\nabc") is None
    assert warc.unchunked(b"zz\r\nabc") is None
    assert warc.unchunked(b"-6\r\nabc\r\n0\r\n\r\n") is None


def test_no_pages(spark, scratch_dir):
    spark.createDataFrame([], PAGES).write.parquet(f"{scratch_dir}/pages.parquet")
    assert warc.page_archives(spark, scratch_dir).count() == 0


TEXTS = ["a <|endoftext|>b<|endoftext|> c", "Hello  world", " two\n\n lines \t of text ", "", None, "naïve café don't  1,234.5 x \x1c y", "a" * 3000, "<|endoftext|> x", "same", "same", "   ", "x \n y"]


@pytest.fixture
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, tokens.VOCABULARY)


def test_token_table_holds_every_text(spark, scratch_dir, vocabulary):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(vocabulary)
    rows = [(i * 7 % 13, t, "x") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id bigint, text string, tie string").repartition(3).write.parquet(f"{scratch_dir}/documents.parquet")
    got = {r["doc_id"]: r for r in tokens.document_tokens(spark, scratch_dir, vocabulary).collect()}
    start = 0
    for doc, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        row = got[doc]
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), text
        start += len(ids)


def test_selective_reads_of_a_token_table(spark, scratch_dir, vocabulary):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(50)] + [(None, "no id")], "doc_id bigint, text string")
    tokens.write_tokens(docs, f"{scratch_dir}/t", vocabulary)
    some = tokens.read_tokens(spark, f"{scratch_dir}/t", 10, 12).select("doc_id", "n_tokens")
    assert sorted(r["doc_id"] for r in some.collect()) == [10, 11, 12]
    assert tokens.read_tokens(spark, f"{scratch_dir}/t").count() == 51


def test_forgetful_encoder_gives_the_same_ids(vocabulary):
    data = open(vocabulary, "rb").read()
    texts = ["one two three", "four five six", "one two three"]
    few, many = tokens.Encoder(data, remembered=2), tokens.Encoder(data)
    for t in texts:
        assert few.encode([t])[0].tolist() == many.encode([t])[0].tolist()


def test_remembered_words_leave_room_in_a_worker(vocabulary):
    encoder = tokens.Encoder(open(vocabulary, "rb").read())
    encoder.encode(["load what is needed"])
    text = " ".join(f"w{i * 7919:x}" for i in range(50_000))
    tracemalloc.start()
    try:
        encoder.encode([text])
        held = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert held / 50_000 * tokens.REMEMBERED < 75_000_000


def test_words_encoded_in_a_row_keep_their_ids(vocabulary):
    rng = random.Random(4)
    parts = ["word", "Été", "漢字", "12", "don't", "a\nb", "end.\n", "\u00a0x", "y\u2003", "<|endoftext|>", "\u0120", "$", "\x1c", "\t"]
    texts = [" ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(rng.randint(1, 40))) for _ in range(300)]
    encoder = tokens.Encoder(open(vocabulary, "rb").read())
    for at in range(0, 300, 10):  # some lists have no text with two blanks in a row
        some = texts[at : at + 10]
        assert [i.tolist() for i in encoder.encode(some)] == [e.ids for e in encoder.tokenizer.encode_batch(some, add_special_tokens=False)]
