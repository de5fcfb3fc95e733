"""Score the quality of texts with a kernel method over simple statistics of each text.

Random Fourier features turn the Gaussian kernel between statistics into a plain product, so
a ridge regression on them is solved from sums that each partition adds up. Isotonic
regression then turns its values into probabilities, learned from values that each row got
from a model fitted without it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.batches import add_columns, stored, strings
from gridcast.llm.language import held_out
from gridcast.session import run_dir

FEATURES = 160  # random Fourier features
RIDGE = 1e-3  # penalty for each row
FOLDS = 4
STEPS = 400  # ridge values are rounded to this part of one before calibration
_CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n",
            ".,", "!?", "#$%&*@~^", "|<>{}[]\\/=+_", "\"'():;-")


def _class_of_bytes() -> np.ndarray:
    table = np.full(256, len(_CLASSES))
    for k, chars in enumerate(_CLASSES):
        table[list(chars.encode())] = k
    return table


_CLASS = _class_of_bytes()


def text_statistics(text: str) -> list[float]:
    """Length, shares of character classes, and how much words and lines repeat."""
    data = np.frombuffer(text.encode(), np.uint8)
    count = np.bincount(data, minlength=256)
    shares = np.bincount(_CLASS, count, len(_CLASSES) + 1) / max(len(data), 1)
    p = count[count > 0] / max(len(data), 1)
    words, lines = text.split(), text.split("\n")
    n = max(len(words), 1)
    ends = sum(w[-1] in ".!?" for w in words)
    return [np.log1p(len(data)), *np.sqrt(shares), float(-(p * np.log(p)).sum()),
            len(data) / n / 10, len(set(words)) / n * np.log1p(n) / 5,
            sum(map(eq, words, words[1:])) / n, len(set(lines)) / len(lines),
            np.log1p(n / len(lines)), ends / n, np.log1p(n) / 5]


@dataclass
class QualityModel:
    """Scaling of statistics, random projection, ridge weights and calibration points."""

    mean: np.ndarray
    scale: np.ndarray
    project: np.ndarray
    phase: np.ndarray
    weights: np.ndarray
    points: np.ndarray
    values: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features of each row, and a one for the constant."""
        z = (statistics - self.mean) / self.scale
        waves = np.sqrt(2 / len(self.phase)) * np.cos(z @ self.project + self.phase)
        return np.hstack([waves, np.ones((len(z), 1))])

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.features(statistics) @ self.weights, self.points, self.values)


def isotonic(points: np.ndarray, hits: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Rising shares of hits that fit best, by pooling neighbours that fall."""
    order, blocks = np.argsort(points), []
    for hit, size in zip(hits[order], sizes[order], strict=True):
        blocks.append([hit, size, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    out = np.empty(len(points))
    out[order] = np.repeat([h / s for h, s, _ in blocks], [k for *_, k in blocks])
    return out


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def learn_quality(labelled: DataFrame) -> QualityModel | None:
    """Fit to rows with ``statistics``, ``label`` (0 or 1) and ``fold``; None without rows.

    Only sums over all rows reach the driver, and their size does not depend on the rows.
    """
    k = len(text_statistics(""))
    part = lambda i: F.col("statistics")[i]
    sums = labelled.agg(F.count("*"), *[f(part(i)) for i in range(k)
                                        for f in (F.avg, F.stddev_pop)]).first()
    if not sums[0]:
        return None
    rng = np.random.default_rng(11)
    model = QualityModel(np.array(sums[1::2]), np.maximum(np.array(sums[2::2]), 1e-6),
                         rng.normal(0, 1 / np.sqrt(k), (k, FEATURES)),
                         rng.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1),
                         np.zeros(1), np.zeros(1))
    width = FEATURES + 1

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOLDS, width, width + 1))
        for batch in batches:
            fold, label = batch["fold"].to_numpy(), batch["label"].to_numpy()
            x = model.features(_matrix(batch["statistics"]))
            for f in range(FOLDS):
                own = x[fold == f]
                total[f] += own.T @ np.hstack([own, label[fold == f, None]])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(FOLDS * width)),
             pa.array(list(total.reshape(-1, width + 1)), pa.list_(pa.float64()))],
            names=["row", "sums"])

    equations = (labelled.mapInArrow(add_up, "row bigint, sums array<double>").groupBy("row")
                 .agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(width + 1)]).alias("sums")))
    total = np.array([r["sums"] for r in equations.orderBy("row").collect()])
    total = total.reshape(FOLDS, width, width + 1)

    def solve(m: np.ndarray) -> np.ndarray:
        penalty = RIDGE * m[-1, -2] * np.diag([*np.ones(FEATURES), 0.0]) + 1e-9 * np.eye(width)
        return np.linalg.solve(m[:, :-1] + penalty, m[:, -1])

    others = np.array([solve(total.sum(0) - own if (total.sum(0) - own)[-1, -2] else own)
                       for own in total])

    def values(statistics: pa.Array, fold: pa.Array) -> list[pa.Array]:
        x = model.features(_matrix(statistics))
        found = np.einsum("ij,ij->i", x, others[fold.to_numpy()]).clip(-1, 2)
        return [pa.array(np.round(found * STEPS).astype(np.int64))]

    steps = (add_columns(labelled, "step bigint", values, "statistics", "fold").groupBy("step")
             .agg(F.sum("label").alias("hits"), F.count("*").alias("size")).orderBy("step")
             .toPandas())
    model.weights = solve(total.sum(0))
    model.points = steps["step"].to_numpy() / STEPS
    model.values = isotonic(model.points, steps["hits"].to_numpy(float), steps["size"].to_numpy())
    return model


def add_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``statistics`` in place of the text; null counts as empty."""
    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([text_statistics(t) for t in strings(texts)], pa.list_(pa.float64()))]

    return add_columns(docs, "statistics array<double>", compute, text, drop=[text])


def score_quality(described: DataFrame, model: QualityModel | None) -> DataFrame:
    """``score`` in place of ``statistics``; 0.5 for all if there was nothing to learn from."""
    def compute(statistics: pa.Array) -> list[pa.Array]:
        if model is None:
            return [pa.array(np.full(len(statistics), 0.5))]
        return [pa.array(model.score(_matrix(statistics)))]

    return add_columns(described, "score double", compute, "statistics", drop=["statistics"])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of two thirds of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    path = f"{run_dir(spark, 'quality')}/statistics"
    described = stored(add_statistics(docs), path).withColumn("held_out", held_out("doc_id", 3, 1))
    labels = (spark.read.parquet(f"{data_dir}/labels.parquet")
              .select("doc_id", F.col("quality").cast("double").alias("label")).dropna())
    labelled = (described.where("not held_out").join(labels, "doc_id")
                .select("statistics", "label",
                        F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).alias("fold")))
    return score_quality(described, learn_quality(labelled)).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
