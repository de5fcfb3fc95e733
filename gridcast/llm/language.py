"""Tell the language of texts with a bidirectional gated recurrent network over bytes.

The network reads windows of bytes forwards and backwards, and gives every position a
probability for each language. A document's probabilities are the mean over its positions.
It is trained here by backpropagation through time on a bounded sample of labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.batches import add_columns, utf8

UNKNOWN = "und"
WINDOW = 96  # bytes read in one go
HIDDEN = 8  # units in each direction
SAMPLE_DOCS = 400  # labelled documents for each language
SAMPLE_WINDOWS = 6  # windows of each
STEPS = 200
_LETTER = regex.compile(r"\p{L}")


@dataclass
class Network:
    """Weights. Input and recurrent ones are for gate and candidate, in both directions."""

    labels: list[str]
    bytes_in: np.ndarray  # 2, 2, 256, hidden
    recurrent: np.ndarray  # 2, 2, hidden, hidden
    out: np.ndarray  # 2 directions, hidden, labels
    bias: np.ndarray  # labels


def _states(net: Network, windows: np.ndarray, keep: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """States (time, direction, window, unit), and gates and candidates if to be kept.

    ``windows`` has a row for each byte position. Time runs as each direction reads.
    """
    length, n = windows.shape
    hidden = net.recurrent.shape[-1]
    states = np.zeros((length + 1, 2, n, hidden), net.bytes_in.dtype)
    inner = np.empty((length if keep else 1, 2, 2, n, hidden), net.bytes_in.dtype)
    for t in range(length):
        a = inner[t if keep else 0]
        np.matmul(states[t], net.recurrent, out=a)
        for kind in (0, 1):
            a[kind, 0] += net.bytes_in[kind, 0].take(windows[t], axis=0)
            a[kind, 1] += net.bytes_in[kind, 1].take(windows[length - 1 - t], axis=0)
        np.tanh(a, out=a)
        gate, new = a[0], states[t + 1]
        gate += 1
        gate *= 0.5
        np.subtract(a[1], states[t], out=new)
        new *= gate
        new += states[t]
    return states, inner


def _probabilities(net: Network, states: np.ndarray) -> np.ndarray:
    """Language probabilities (label, time, window) of every position."""
    p = states[1:, 0] @ net.out[0]
    p += states[:0:-1, 1] @ net.out[1]
    p = np.ascontiguousarray(np.moveaxis(p, -1, 0))
    p += net.bias[:, None, None]
    p -= p.max(0)
    np.exp(p, out=p)
    p /= p.sum(0)
    return p


def _gradients(net: Network, windows: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
    """Of the mean cross-entropy over all positions, by backpropagation through time."""
    length, n = windows.shape
    hidden = net.recurrent.shape[-1]
    states, inner = _states(net, windows, keep=True)
    error = np.moveaxis(_probabilities(net, states), 0, -1).copy()
    error[:, np.arange(n), target] -= 1
    error /= length * n
    out = np.stack([np.tensordot(states[1:, 0], error, ([0, 1], [0, 1])),
                    np.tensordot(states[:0:-1, 1], error, ([0, 1], [0, 1]))])
    from_out = np.stack([error @ net.out[0].T, error[::-1] @ net.out[1].T], 1)
    recurrent, slopes = np.zeros_like(net.recurrent), np.empty_like(inner)
    turned, back = net.recurrent.swapaxes(-1, -2), np.zeros((2, n, hidden), states.dtype)
    for t in range(length - 1, -1, -1):
        back += from_out[t]
        gate, candidate = inner[t]
        slope = slopes[t]
        # The gate is (1 + tanh) / 2, so its slope is 2 * gate * (1 - gate).
        slope[0] = back * (candidate - states[t]) * (2 * gate * (1 - gate))
        slope[1] = back * gate * (1 - candidate * candidate)
        recurrent += states[t].swapaxes(-1, -2) @ slope
        back = back * (1 - gate) + (slope @ turned).sum(0)
    bytes_in = np.empty_like(net.bytes_in)
    for kind, way, unit in np.ndindex(2, 2, hidden):
        read = windows[::-1] if way else windows
        bytes_in[kind, way, :, unit] = np.bincount(
            read.ravel(), slopes[:, kind, way, :, unit].ravel(), 256)
    return [bytes_in, recurrent, out, error.sum((0, 1))]


def train(windows: np.ndarray, target: np.ndarray, labels: list[str], steps: int = STEPS,
          batch: int = 192, rate: float = 0.02) -> Network:
    """Fit a network to ``windows`` (one a row) and their label numbers with Adam."""
    rng = np.random.default_rng(7)
    draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
    net = Network(labels, draw(2, 2, 256, HIDDEN, scale=0.3),
                  draw(2, 2, HIDDEN, HIDDEN, scale=0.2),
                  draw(2, HIDDEN, len(labels), scale=0.3), np.zeros(len(labels), np.float32))
    weights = [net.bytes_in, net.recurrent, net.out, net.bias]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    by_label = [np.flatnonzero(target == k) for k in range(len(labels))]
    for step in range(1, steps + 1):
        slower = min(1, 2 * (1 - step / (steps + 1)))
        scale = rate * slower * np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step)
        rows = np.concatenate([rng.choice(own, -(-batch // len(labels))) for own in by_label])
        found = _gradients(net, windows[rows].T, target[rows])
        for w, g, m, s in zip(weights, found, mean, square, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= (scale * m / (np.sqrt(s) + 1e-8)).astype(np.float32)
    return net


def cut(text: bytes) -> tuple[np.ndarray, int]:
    """Windows over the whole text, one a row. The last one ends with the text.

    Also the number of its first bytes that the window before it has read. Shorter texts
    are filled up with spaces.
    """
    text = text.ljust(WINDOW)
    data = np.frombuffer(text, np.uint8)
    whole = len(data) // WINDOW
    rows = data[:whole * WINDOW].reshape(whole, WINDOW)
    if rest := len(data) % WINDOW:
        return np.concatenate([rows, data[None, -WINDOW:]]), WINDOW - rest
    return rows, 0


BATCH_WINDOWS = 2048


def classify(net: Network, texts: list[bytes]) -> np.ndarray:
    """Mean probabilities (text, label) over all positions of each text."""
    parts = [cut(t) for t in texts]
    first = np.cumsum([0, *(len(rows) for rows, _ in parts)])
    windows = np.concatenate([rows for rows, _ in parts])
    again = np.zeros(len(windows), int)
    again[first[1:] - 1] = [seen for _, seen in parts]
    sums = np.empty((len(windows), len(net.labels)))
    for low in range(0, len(windows), BATCH_WINDOWS):
        part = windows[low:low + BATCH_WINDOWS]
        p = _probabilities(net, _states(net, np.ascontiguousarray(part.T))[0])
        seen = again[low:low + BATCH_WINDOWS]
        sums[low:low + len(part)] = p.sum(1).T
        for k in np.flatnonzero(seen):
            sums[low + k] -= p[:, :seen[k], k].sum(1)
    total = np.add.reduceat(sums, first[:-1], axis=0)
    return total / total.sum(1, keepdims=True)


def learn_languages(docs: DataFrame, lang: str = "lang", doc_id: str = "doc_id",
                    text: str = "text") -> Network | None:
    """Train on about SAMPLE_DOCS documents of each language; None if none is labelled.

    Documents are chosen by a hash of ``doc_id``, windows evenly over each whole text.
    """
    known = docs.where(F.col(lang).isNotNull() & (F.length(text) > 0))
    sizes = {r[lang]: r["n"] for r in known.groupBy(lang).agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return None
    labels = sorted(sizes)
    share = F.create_map(*[F.lit(x) for k in labels for x in (k, SAMPLE_DOCS / sizes[k])])
    chosen = F.pmod(F.xxhash64(doc_id, F.lit(1)), F.lit(1_000_003)) < share[F.col(lang)] * 1_000_003
    if max(sizes.values()) <= SAMPLE_DOCS:
        chosen = F.lit(True)

    def compute(texts: pa.Array) -> list[pa.Array]:
        found = []
        for t in utf8(texts):
            rows, _ = cut(t)
            at = np.linspace(0, len(rows) - 1, min(len(rows), SAMPLE_WINDOWS)).astype(int)
            found.append(rows[at].tobytes())
        return [pa.array(found, pa.binary())]

    sample = add_columns(known.where(chosen).select(lang, text), "windows binary", compute, text,
                         drop=[text]).limit(2 * SAMPLE_DOCS * len(labels)).collect()
    labels = sorted({r[lang] for r in sample})
    rows = [np.frombuffer(r["windows"], np.uint8).reshape(-1, WINDOW) for r in sample]
    target = np.repeat([labels.index(r[lang]) for r in sample], [len(x) for x in rows])
    return train(np.concatenate(rows), target, labels) if sample else None


def predict_languages(docs: DataFrame, net: Network | None, text: str = "text",
                      lang: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` with the likeliest language of each whole text and its probability.

    Null texts and those without a letter are "und" with score 0, as is every text if ``net``
    is None. Columns ``lang`` and ``score`` are replaced where they exist.
    """
    def compute(texts: pa.Array) -> list[pa.Array]:
        values = texts.to_pylist()
        found, scores = [UNKNOWN] * len(values), [0.0] * len(values)
        known = [i for i, t in enumerate(values) if net and t and _LETTER.search(t)]
        if known:
            p = classify(net, [values[i].encode() for i in known])
            for i, k, s in zip(known, p.argmax(1), p.max(1).tolist(), strict=True):
                found[i], scores[i] = net.labels[k], min(s, 1.0)
        return [pa.array(found, pa.string()), pa.array(scores, pa.float64())]

    return add_columns(docs, f"`{lang}` string, `{score}` double", compute, text)


def held_out(doc_id: str | Column, parts: int, part: int) -> Column:
    """True for a fixed share of the documents, which models must not learn from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % parts == part


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang", "text")
    docs = docs.withColumn("held_out", held_out("doc_id", 4, 2))
    net = learn_languages(docs.where("not held_out"))
    return predict_languages(docs.drop("lang"), net).drop("text")
