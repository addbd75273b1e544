"""Credentials in documents.

Three patterns are reported wherever they stand: assignments to a name such as
``password``, access identifiers, and long runs of hexadecimal digits. Other
parts of a credential are weak by themselves: a bare 40-character key or a
service address is common in harmless text. These are reported only when the
parts that complete them stand close by in the same block of text (blocks end
at blank lines): a bare key next to an access identifier, and an address next
to an access identifier and a secret, bare or assigned. The parts are joined by their positions, each candidate with its
nearest neighbours, so a text full of candidates costs no more than its length.

Null or empty text: no spans. Positions are code points, end exclusive.
Repeated rows and ids are scanned one by one.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.common import read, texts_of

#: Kinds of span, in the order in which equal starts are listed.
KINDS = ["assign", "access", "hex", "key", "endpoint"]
BASE = KINDS[:3]
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
#: A run of digits is taken whole or not at all, so its least length can stand in the pattern.
HEX = re.compile(r"[0-9a-f]{16,}")
KEY = re.compile(r"(?<![A-Za-z0-9/+])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])")
ENDPOINT = re.compile(r"https?://[A-Za-z0-9.-]+(?::[0-9]+)?")
BLOCK_END = re.compile(r"\n[ \t\r]*\n")
REACH = 400

Span = tuple[int, int]


def base_spans(text: str) -> dict[str, list[Span]]:
    assigned = ASSIGN.finditer(text) if ":" in text or "=" in text else ()
    return {
        "assign": [m.span() for m in assigned if m.end(2) - m.start(2) >= 12],
        "access": [m.span() for m in ACCESS.finditer(text) if m.end() - m.start() >= 18],
        "hex": [m.span() for m in HEX.finditer(text)],
    }


def near(span: Span, others: list[Span], reach: int, ends: list[int]) -> bool:
    """Whether one of ``others`` (sorted, disjoint) is within ``reach`` and in the same block."""
    i = bisect_left(others, span)
    return any(max(span[0], o[0]) - min(span[1], o[1]) <= reach and bisect_left(ends, span[0]) == bisect_left(ends, o[0])
               for o in others[max(0, i - 1) : i + 1])


def linked_spans(text: str, access: list[Span], assigned: list[Span], reach: int = REACH) -> dict[str, list[Span]]:
    """Weak parts that are completed by the parts around them."""
    if not access:
        return {"key": [], "endpoint": []}
    ends = [m.start() for m in BLOCK_END.finditer(text)]
    keys = [m.span() for m in KEY.finditer(text) if len({c.isdigit() + 2 * c.isupper() for c in m[0]}) == 3]
    keys = [k for k in keys if near(k, access, reach, ends)]
    # What is assigned may be the access identifier itself, which is no secret.
    secrets = [a for a in assigned if near(a, access, reach, ends) and not near(a, access, -1, ends)]
    hosts = [m.span() for m in ENDPOINT.finditer(text)] if keys or secrets else []
    return {"key": keys, "endpoint": [h for h in hosts if near(h, access, reach, ends) and (near(h, keys, reach, ends) or near(h, secrets, reach, ends))]}


def listed(spans: dict[str, list[Span]], kinds: list[str]) -> str:
    found = sorted((start, kinds.index(k), end) for k in kinds for start, end in spans[k])
    return ",".join(f"{kinds[k]}:{start}:{end}" for start, k, end in found)


def scan(text: str) -> tuple[int, int, int, str, str]:
    spans = base_spans(text)
    base = listed(spans, BASE)
    spans |= linked_spans(text, spans["access"], spans["assign"])
    return (*(len(spans[k]) for k in BASE), hashlib.sha256(base.encode()).hexdigest(), listed(spans, KINDS))


def scan_documents(docs: DataFrame) -> DataFrame:
    """Per row: counts of the base kinds, a digest of the base spans, and all spans."""
    names = ["n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    kinds = [pa.int64()] * 3 + [pa.string()] * 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [scan(t or "") for t in texts_of(b.column("text"))]
            columns = list(zip(*rows, strict=True)) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], ["doc_id", *names])

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document of the table."""
    return scan_documents(read(spark, folder, "documents"))
