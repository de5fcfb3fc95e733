"""Remove lines, paragraphs and passages that stand in several places of a corpus.

Texts are divided into parts, and parts with the same normalised words are grouped by digest
over all documents. A part is kept where it comes first, by document id and position.

Whole lines and paragraphs are removed wherever they come again, however short they are.

They would miss a passage pasted into the middle of a paragraph, so texts are also divided into
short units that end where their own words say so: at the smallest hash of two successive words
within any window. The same passage then falls into the same units wherever it stands, but for
about a window of words at either end. Later units are removed if they follow each other for
``min_words`` words or more, which is certain for passages of ``min_words`` and two windows.
Shorter repeats inside a line, such as greetings, are ordinary text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.batches import ROWS, add_columns, stored, strings
from gridcast.session import run_dir, ship_package

WINDOW = 12
MIN_WORDS = 24
_PRIME = 0x9E3779B97F4A7C15
_POWERS = np.array([pow(_PRIME, k, 1 << 64) for k in range(2 * WINDOW + 2)], np.uint64)
_WORD = re.compile(r"\S+")


def _over_window(values: np.ndarray, combine: np.ufunc) -> np.ndarray:
    """``combine`` over every run of WINDOW values, by doubling."""
    width = 1
    while width < WINDOW:
        step = min(width, WINDOW - width)
        values = combine(values[:-step], values[step:])
        width += step
    return values


def units(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The word at which each unit starts, and the digest of its lower-cased words."""
    words = text.lower().split()
    digest = xxhash.xxh3_64_intdigest
    hashes = np.array([digest(w) for w in words], np.uint64)
    ends = np.zeros(len(words), bool)
    if len(words) > WINDOW:
        pairs = hashes.copy()
        pairs[:-1] += hashes[1:] * np.uint64(_PRIME)
        least = _over_window(pairs, np.minimum)
        pad = np.zeros(WINDOW - 1, np.uint64)
        ends = pairs == _over_window(np.concatenate([pad, least, pad]), np.maximum)
    ends[:1] = True
    starts = np.flatnonzero(ends)
    if not len(starts):
        return starts, hashes
    place = np.arange(len(words)) - np.repeat(starts, np.diff([*starts, len(words)]))
    found = np.add.reduceat(hashes * _POWERS[place], starts)
    return starts, found ^ (found >> np.uint64(32))


def blocks(text: str) -> list[tuple[int, int, int]]:
    """First word, end and digest of every line, and of every paragraph of several lines.

    Only words count, so a paragraph equals another one that is wrapped differently.
    """
    found, lines, first, at = [], [], 0, 0
    for line in [*text.lower().splitlines(), ""]:
        if words := line.split():
            lines.append(" ".join(words))
            found.append((at, at + len(words), _signed(lines[-1])))
            at += len(words)
        else:
            if len(lines) > 1:
                found.append((first, at, _signed(" ".join(lines))))
            lines, first = [], at
    return found


def _signed(words: str) -> int:
    digest = xxhash.xxh3_64_intdigest(words)
    return digest - (1 << 64) if digest >> 63 else digest


def _parts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """First word and digest of every unit, line and paragraph."""
    starts, digests = units(text)
    whole = np.array(blocks(text), np.int64).reshape(-1, 3)
    return (np.concatenate([starts, whole[:, 0]]),
            np.concatenate([digests.view(np.int64), whole[:, 2]]))


def _part_rows(docs: DataFrame) -> DataFrame:
    """``doc_id, key, at, digest`` of every unit, line and paragraph."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, ROWS):
                ids, keys, texts = batch.slice(low, ROWS).columns
                found = [_parts(t) for t in strings(texts)]
                sizes = [len(starts) for starts, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(np.repeat(c.to_numpy(zero_copy_only=False), sizes), pa.int64())
                       for c in (ids, keys)),
                     pa.array(np.concatenate([s for s, _ in found]).astype(np.int32)),
                     pa.array(np.concatenate([d for _, d in found]))],
                    names=["doc_id", "key", "at", "digest"])

    return (docs.where(F.col("doc_id").isNotNull()).select("doc_id", "key", "text")
            .mapInArrow(run, "doc_id bigint, key bigint, at int, digest bigint"))


def repeated_spans(text: str, later: set[tuple[int, int]],
                   min_words: int) -> list[tuple[int, int]]:
    """Character spans of the parts that ``later`` (first word, digest) marks.

    Units count in runs of at least ``min_words`` words, lines and paragraphs always.
    """
    starts, digests = units(text)
    marked = [part in later for part in
              zip(starts.tolist(), digests.view(np.int64).tolist(), strict=True)]
    bounds = [*starts.tolist(), len(text.split())]
    runs, low = [(a, b) for a, b, digest in blocks(text) if (a, digest) in later], None
    for k, hit in enumerate([*marked, False]):
        if hit and low is None:
            low = k
        elif not hit and low is not None:
            if bounds[k] - bounds[low] >= min_words:
                runs.append((bounds[low], bounds[k]))
            low = None
    if not runs:
        return []
    joined = []
    for a, b in sorted(runs):
        if joined and a <= joined[-1][1]:
            joined[-1][1] = max(b, joined[-1][1])
        else:
            joined.append([a, b])
    places = [m.start() for m in _WORD.finditer(text)] + [len(text)]
    return [(places[a], places[b]) for a, b in joined]


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, doc_id: str = "doc_id",
                             text: str = "text", removed: str = "removed") -> DataFrame:
    """``docs`` without later copies of lines, paragraphs and passages, and the spans taken out.

    ``removed`` holds ``start`` and ``end`` of each span in the original text (code points, end
    exclusive). Every row stays, if only with an empty text. Null and empty texts have no
    spans. Rows with the same ``doc_id`` and text count as one document, and rows without
    ``doc_id`` are left as they are. An existing column ``removed`` is replaced.
    """
    key = F.xxhash64(F.col(text))  # tells rows with the same id apart
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), key.alias("key"),
                         F.col(text).alias("text"))
    found = _part_rows(source)
    place = F.struct("doc_id", "key", "at")
    first = (found.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"))
             .where("first != last").select("digest", "first"))
    first = stored(first, f"{run_dir(docs.sparkSession, 'passages')}/first")
    later = (found.join(first, "digest").where(place > F.col("first"))
             .groupBy(F.col("doc_id").alias("__doc_id"), F.col("key").alias("__key"))
             .agg(F.collect_set(F.struct("at", "digest")).alias("__later")))

    def compute(texts: pa.Array, marks: pa.Array) -> list[pa.Array]:
        kept, spans = [], []
        for whole, marked in zip(texts.to_pylist(), marks.to_pylist(), strict=True):
            cut = marked and whole and repeated_spans(
                whole, {(m["at"], m["digest"]) for m in marked}, min_words) or []
            if cut:
                lows, highs = [0, *(b for _, b in cut)], [*(a for a, _ in cut), len(whole)]
                whole = "".join(whole[a:b] for a, b in zip(lows, highs, strict=True))
            kept.append(whole)
            spans.append([{"start": a, "end": b} for a, b in cut])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return [pa.array(kept, pa.string()), pa.array(spans, kind)]

    joined = docs.drop(removed).join(
        later, (F.col(doc_id).cast("long") == F.col("__doc_id")) & (key == F.col("__key")),
        "left").drop("__doc_id", "__key")
    made = add_columns(joined, f"`{text}` string, `{removed}` array<struct<start:bigint,end:bigint>>",
                       compute, text, "__later", drop=["__later"])
    return made.select(*[F.col(f"`{c}`") for c in docs.drop(removed).columns], removed)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages that an earlier one holds, and the spans taken out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).withColumn("n_removed", F.size("removed"))
