"""Find credentials in texts: known forms, and strings that a tokenizer finds random.

A byte-pair vocabulary is learned from ordinary writing, so words and names cost few
tokens, while keys and passwords fall apart into many. A long run of letters and digits
with few characters per token is therefore taken for a secret, unless it is a known kind
of digest or identifier. Its parts between separators are tested too, so that the words of a
path or name do not hide a key among them.
"""

from __future__ import annotations

import os
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.batches import add_columns, strings
from gridcast.llm.encoding import encode_text, load_encoding

KINDS = ("assign", "access", "hex", "random")
SPANS_DDL = "array<struct<kind:string,start:bigint,end:bigint>>"
SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()),
                                  ("end", pa.int64())]))
MAX_CHARS_PER_TOKEN = 2.0
LETTERS_SHARE = 0.875  # of that ratio, for letters that are cased like words

_ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?"
                     r"([A-Za-z0-9+/_.=-]+)", re.I | re.A)
_ASSIGN_WORDS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}+")
_RUN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+")
# Parts of a run, from the longest; keys can hold some of the separators themselves.
_PARTS = [re.compile(rf"[^{s}]{{16,}}+") for s in ("/", "/_", "/-", "/+_-")]

# Public by nature: UUIDs, digests of 32, 40, 64 or 128 hex digits, and plain numbers.
_KNOWN = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"
                    r"|[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}|[0-9a-f]{128}|[0-9_/+-]+", re.I)
_ORDINARY = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[^A-Za-z0-9]+")


def find_known_forms(text: str) -> list[tuple[str, int, int]]:
    """Assigned credentials, cloud access keys and long hexadecimal strings."""
    found = []
    lower = text.lower()
    if any(word in lower for word in _ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    return found + [("hex", *m.span()) for m in _HEX.finditer(text)]


def looks_random(encoding, run: str, max_ratio: float) -> bool:
    """Few characters per token; known forms never count.

    Letters that are cased like words must have fewer. Capitals are not held against them.
    """
    if _KNOWN.fullmatch(run):
        return False
    if not re.search("[0-9]", run) and len(_ORDINARY.findall(run)) < 5:
        run, max_ratio = run.lower(), LETTERS_SHARE * max_ratio
    return len(run) < max_ratio * len(encode_text(encoding, run))


def random_parts(encoding, text: str, start: int, end: int,
                 max_ratio: float) -> list[tuple[int, int]]:
    """The run itself if it looks random, else those of its parts that do, without overlaps."""
    if looks_random(encoding, text[start:end], max_ratio):
        return [(start, end)]
    found, seen = [], {(start, end)}
    for pattern in _PARTS:
        for m in pattern.finditer(text, start, end):
            if m.span() not in seen and all(m.end() <= a or b <= m.start() for a, b in found):
                seen.add(m.span())
                if looks_random(encoding, m[0], max_ratio):
                    found.append(m.span())
    return found


def find_secrets(text: str, encoding, max_ratio: float = MAX_CHARS_PER_TOKEN,
                 ) -> list[tuple[str, int, int]]:
    """Spans ``(kind, start, end)`` by start, then kind.

    Random strings are added where no known form overlaps them.
    """
    known = sorted(find_known_forms(text), key=lambda x: (x[1], KINDS.index(x[0])))
    found, at, reach = list(known), 0, 0
    for m in _RUN.finditer(text):
        low, free = max(m.start(), reach), []  # what known forms leave of the run
        while at < len(known) and known[at][1] < m.end():
            free.append((low, known[at][1]))
            reach = max(reach, known[at][2])
            low = max(low, reach)
            at += 1
        for start, end in [*free, (low, m.end())]:
            if end - start >= 16:
                found += [("random", *span)
                          for span in random_parts(encoding, text, start, end, max_ratio)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def tag_secrets(docs: DataFrame, rank_file: str, max_ratio: float = MAX_CHARS_PER_TOKEN,
                text: str = "text", spans: str = "spans") -> DataFrame:
    """Add ``spans``: kind, start and end (code points, end exclusive) of every secret.

    Null and empty texts have none. ``rank_file`` must be readable on every executor.
    """
    def compute(texts: pa.Array) -> list[pa.Array]:
        encoding = load_encoding(rank_file)
        return [pa.array([[dict(zip(("kind", "start", "end"), x, strict=True))
                           for x in find_secrets(t, encoding, max_ratio)]
                          for t in strings(texts)], SPANS_ARROW)]

    return add_columns(docs, f"`{spans}` {SPANS_DDL}", compute, text)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of known forms, a digest of their spans, all spans."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    written = lambda x: F.concat_ws(":", x.kind, x.start, x.end)
    count = lambda k: F.size(F.filter("spans", lambda x: x.kind == k)).cast("long")
    return tag_secrets(docs, rank_file).select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(F.array_join(F.transform(F.filter("spans", lambda x: x.kind != "random"), written),
                            ","), 256).alias("base_sha256"),
        F.array_join(F.transform("spans", written), ",").alias("spans"))
