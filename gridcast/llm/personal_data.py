"""Find personal data in texts, also where it is disguised, and mask it.

A text is searched twice: as written, and after a chain of rewriting steps that undo
disguises. Each step maps a text with the source span of every character to another
such text, so whatever is found after the last step is known in the source text.

Steps: look-alike letters, other scripts' digits and invisible characters; spelled
digits ("five five five"); "at" and "dot" in addresses ("jo [at] site dot com"); "dot"
between digits ("10[.]0 dot 0[dot]1").
"""

from __future__ import annotations

import re
import string
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.batches import add_columns, strings

KINDS = ("email", "ip", "card", "phone")
SPANS_DDL = "array<struct<kind:string,start:bigint,end:bigint,plain:boolean>>"
SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()),
                                  ("end", pa.int64()), ("plain", pa.bool_())]))

_LOCAL = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match of these can only start at the first digit of a run, so nothing is read twice.
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[Span]:
    """Matches of ``[A-Za-z0-9._%+-]+@`` and a domain, found from each @ outwards."""
    low, at = 0, text.find("@")
    while at >= 0:
        start = low + len(text[low:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        low = domain.end() if domain else at + 1
        if domain:
            yield "email", start, low
        at = text.find("@", low)


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _digits(found: str) -> str:
    return "".join(filter(str.isdigit, found))


def _octet(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 3 or len(part) == 3 and part <= "255"


def find_plain(text: str) -> list[Span]:
    """Emails, IPv4 addresses, payment cards and phone numbers as written."""
    found = list(_emails(text))
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(map(_octet, m.groups()))]
    found += [("card", *m.span()) for m in _CARD.finditer(text)
              if m.end() - m.start() >= 13 and 13 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text)
                  if 9 <= len(_digits(m[0])) <= 15]
    return found


# Letters of other alphabets that look like a Latin letter.
_LOOK_ALIKES = dict(zip(
    "аеорсухіјѕһԁԛԝмтвнкАЕОРСУХІЈЅМТВНК"
    "οαερυνικτΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
    "aeopcyxijshdqwmtbhkAEOPCYXIJSMTBHK"
    "oaepuviktABEZHIKMNOPTYX", strict=True))
_INVISIBLE = "­​‌‍⁠﻿"
_FOREIGN = re.compile("[Ͱ-ԯ٠-٩۰-۹०-९‐-―−"
                      "！-～\U0001d400-\U0001d7ff  " + _INVISIBLE + "]")


@lru_cache(maxsize=4096)
def _latin(char: str) -> str:
    """What a character looks like in ASCII; itself if like nothing there."""
    if char in _INVISIBLE:
        return ""
    if unicodedata.category(char) == "Pd" or char == "−":
        return "-"
    if (digit := unicodedata.decimal(char, None)) is not None:
        return str(digit)
    if char in _LOOK_ALIKES:
        return _LOOK_ALIKES[char]
    plain = unicodedata.normalize("NFKC", char)
    return plain if plain.isascii() else char


DIGIT_WORDS = {
    "zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4",
    "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
}
_WORD = "(?:" + "|".join(DIGIT_WORDS) + ")"
_SPELLED = re.compile(rf"(?<![a-z0-9])(?:plus[ -]+(?=[0-9])|(?:plus[ -]+)?{_WORD}"
                      rf"(?:[ ,.-]{{1,2}}(?:{_WORD}|[0-9]))*(?![a-z0-9]))", re.I | re.A)
# Spelled and written digits in a row.
_PART = rf"(?:{_WORD}(?![a-z0-9])|[0-9]++)"
_NUMBER = re.compile(rf"(?<![a-z])(?:plus[ -]+)?{_PART}(?:[ (),.-]{{1,3}}{_PART})*+", re.I | re.A)
_SPELLED_PART = re.compile(rf"plus|{_WORD}|[0-9]", re.I | re.A)

_AT = r"(?: *[\[({<] *(?:at|@) *[\])}>] *| +at +|@)"
_DOT = r"(?: *[\[({<] *(?:dot|\.) *[\])}>] *| +dot +|\.)"
_NAME = r"[A-Za-z0-9_%+-]++"
# Names in a row, and the rest of an address if one follows them. Names without one are passed over
# as a whole, so nothing is read twice.
_ADDRESS = re.compile(rf"(?<![A-Za-z0-9_%+-]){_NAME}(?:{_DOT}{_NAME})*+"
                      rf"({_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++)?+", re.I | re.A)
_DISGUISED_MARK = re.compile(rf"{_AT}|{_DOT}", re.I | re.A)
_DIGIT_DOT = re.compile(r"[0-9]( *+(?:[\[({<] *+(?:dot|\.) *+[\])}>]|dot) *+)(?=[0-9])", re.I | re.A)
_ADDRESS_HINT = re.compile(r"[\[({<] *(?:at|dot|@|\.) *[\])}>]| dot ", re.I | re.A)


class Traced:
    """A text whose characters know the span of the source text they stand for."""

    def __init__(self, text: str, starts: np.ndarray | None = None,
                 ends: np.ndarray | None = None):
        self.text = text
        self.starts = np.arange(len(text)) if starts is None else starts
        self.ends = np.arange(1, len(text) + 1) if ends is None else ends

    def rewrite(self, edits: list[tuple[int, int, str]]) -> Traced:
        """Apply ordered, non-overlapping edits ``(start, end, replacement)``."""
        texts, starts, ends, low = [], [], [], 0
        for start, end, new in edits:
            texts += [self.text[low:start], new]
            starts += [self.starts[low:start], np.full(len(new), self.starts[start])]
            ends += [self.ends[low:start], np.full(len(new), self.ends[end - 1])]
            low = end
        return Traced("".join([*texts, self.text[low:]]),
                      np.concatenate([*starts, self.starts[low:]]),
                      np.concatenate([*ends, self.ends[low:]]))


def look_alikes(text: str) -> list[tuple[int, int, str]]:
    return [(m.start(), m.end(), new) for m in _FOREIGN.finditer(text)
            if (new := _latin(m[0])) != m[0]]


def spelled_digits(text: str) -> list[tuple[int, int, str]]:
    """Spelled digits in numbers of at least seven digits, written as digits.

    Written digits of the number count too. A few spelled ones beside a number that is
    complete without them are ordinary words ("+1 555 010 9999 one of us").
    """
    edits = []
    for number in _NUMBER.finditer(text):
        low, high = number.span()
        if high - low < 7 or number[0].isdigit() or len(_SPELLED_PART.findall(number[0])) < 7:
            continue
        runs = [(m.span(), [p.lower() for p in _SPELLED_PART.findall(m[0])])
                for m in _SPELLED.finditer(text, low, high)]
        if all(parts == ["plus"] for _, parts in runs):
            continue
        complete = find_plain(text[max(low - 1, 0):high])
        edits += [(*span, "".join("+" if p == "plus" else DIGIT_WORDS.get(p, p) for p in parts))
                  for span, parts in runs if len(parts) >= 7 or not complete]
    return edits


def spelled_marks(text: str) -> list[tuple[int, int, str]]:
    """The "at" and "dot" of disguised addresses; a bare "at" needs a disguised dot."""
    if not _ADDRESS_HINT.search(text):
        return []
    edits = []
    for m in _ADDRESS.finditer(text):
        if m[1] and _ADDRESS_HINT.search(m[0]):
            for mark in _DISGUISED_MARK.finditer(text, *m.span()):
                if len(mark[0]) > 1:
                    edits.append((*mark.span(), "@" if re.search("at|@", mark[0], re.I) else "."))
    return edits


def digit_dots(text: str) -> list[tuple[int, int, str]]:
    """Disguised dots between digits, as in IP addresses."""
    return [(*m.span(1), ".") for m in _DIGIT_DOT.finditer(text)]


STEPS = (look_alikes, spelled_digits, spelled_marks, digit_dots)


def find_personal_data(text: str) -> list[tuple[str, int, int, bool]]:
    """All spans ``(kind, start, end, plain)`` by kind, then start.

    ``plain`` tells those found in the text as written. Disguised ones are added where
    no plain span of the same kind overlaps them.
    """
    found = [(*span, True) for span in find_plain(text)]
    traced = Traced(text) if any(step(text) for step in STEPS) else None
    if traced:
        for step in STEPS:
            if edits := step(traced.text):
                traced = traced.rewrite(edits)
        plain = {k: [(s, e) for kind, s, e, _ in found if kind == k] for k in KINDS}
        at = dict.fromkeys(KINDS, 0)
        for kind, s, e in find_plain(traced.text):
            start, end = int(traced.starts[s]), int(traced.ends[e - 1])
            own = plain[kind]
            while at[kind] < len(own) and own[at[kind]][1] <= start:
                at[kind] += 1
            if at[kind] == len(own) or own[at[kind]][0] >= end:
                found.append((kind, start, end, False))
    return sorted(found, key=lambda x: (KINDS.index(x[0]), x[1]))


def tag_personal_data(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Add ``spans``: kind, start, end (code points, end exclusive) and ``plain``.

    Null and empty texts have no spans.
    """
    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([[dict(zip(("kind", "start", "end", "plain"), x, strict=True))
                           for x in find_personal_data(t)] for t in strings(texts)], SPANS_ARROW)]

    return add_columns(docs, f"`{spans}` {SPANS_DDL}", compute, text)


def mask(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    """``text`` with every span replaced by its kind in brackets; overlaps are joined."""
    out, low = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda x: (x[1], -x[2])):
        if start >= low:
            out += [text[low:start], f"[{kind}]"]
        low = max(low, end)
    return "".join([*out, text[low:]])


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind; null stays null."""
    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([t and mask(t, find_personal_data(t)) for t in texts.to_pylist()],
                         pa.string())]

    return add_columns(docs, f"`{text}` string", compute, text).select(*docs.columns)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the plain spans, all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    written = lambda x: F.concat_ws(":", x.kind, x.start, x.end)
    plain = F.filter("spans", lambda x: x.plain)
    count = lambda k: F.size(F.filter(plain, lambda x: x.kind == k)).cast("long")
    return tag_personal_data(docs).select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k in KINDS],
        F.sha2(F.array_join(F.transform(plain, written), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("spans", written), ",").alias("spans"))
