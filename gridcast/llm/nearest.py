"""Approximate nearest neighbours by largest inner product, with an inverted multi-index.

Both halves of the vectors are quantised apart, so few centroids give many cells, one for each
pair. A query visits cells by the summed nearness of its halves to the pair's centroids, best
first, until a set share of all rows lies in them, and compares itself exactly with those rows.

The share is measured: on a bounded sample of rows, it is what it takes to visit the cells of
RECALL of the true neighbours. Vectors without structure need a large share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm.batches import add_columns
from gridcast.llm.groups import by_unit
from gridcast.llm.vectors import matrix, usable
from gridcast.session import run_dir

SAMPLE = 8_000  # rows that centroids, share and lower bounds are learned from
RECALL = 0.97
BLOCK = 2_048  # rows of a cell, and queries, that meet in one unit


def visit(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """All pairs of centroids by falling sum of their nearness."""
    a, b = np.argsort(-first, kind="stable"), np.argsort(-second, kind="stable")
    heap, seen = [(-first[a[0]] - second[b[0]], 0, 0)], {(0, 0)}
    while heap:
        _, i, j = heappop(heap)
        yield int(a[i]), int(b[j])
        for n in ((i + 1, j), (i, j + 1)):
            if n[0] < len(a) and n[1] < len(b) and n not in seen:
                seen.add(n)
                heappush(heap, (-first[a[n[0]]] - second[b[n[1]]], *n))


def centroids(x: np.ndarray, k: int, steps: int = 12) -> np.ndarray:
    """k-means centroids of the rows of ``x``."""
    found = x[np.random.default_rng(3).permutation(len(x))[:k]].copy()
    for _ in range(steps):
        own = (x @ found.T - (found ** 2).sum(1) / 2).argmax(1)
        size = np.bincount(own, minlength=len(found))
        sums = np.zeros_like(found)
        np.add.at(sums, own, x)
        found[size > 0] = sums[size > 0] / size[size > 0, None]
    return found


@dataclass
class MultiIndex:
    """Centroids of both halves, the sample, and the share of rows that a query visits."""

    halves: tuple[np.ndarray, np.ndarray]
    sample_ids: np.ndarray
    sample: np.ndarray
    share: float = 1.0

    @property
    def width(self) -> int:
        return len(self.halves[1])

    def split(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = self.halves[0].shape[1]
        return x[:, :cut], x[:, cut:]

    def cells(self, x: np.ndarray) -> np.ndarray:
        """The cell of each row: the nearest centroid in both halves."""
        a, b = ((part @ c.T - (c ** 2).sum(1) / 2).argmax(1)
                for part, c in zip(self.split(x), self.halves, strict=True))
        return a * self.width + b

    def route(self, x: np.ndarray, sizes: np.ndarray, share: float) -> list[list[int]]:
        """Filled cells to visit for each row, until ``share`` of all rows lies in them."""
        near = [part @ c.T for part, c in zip(self.split(x), self.halves, strict=True)]
        enough, out = share * sizes.sum(), []
        for first, second in zip(*near, strict=True):
            cells, rows = [], 0
            for a, b in visit(first, second):
                cell = a * self.width + b
                if sizes[cell]:
                    cells.append(cell)
                    rows += sizes[cell]
                if rows >= enough:
                    break
            out.append(cells)
        return out


def learn_index(ids: np.ndarray, sample: np.ndarray, rows: int, k: int) -> MultiIndex:
    """Centroids for ``rows`` rows, and the share to visit for the ``k`` nearest."""
    n = int(np.clip(round(rows ** 0.25), 1, 256))
    half = (sample.shape[1] + 1) // 2
    index = MultiIndex((centroids(sample[:, :half], n), centroids(sample[:, half:], n)), ids, sample)
    own = index.cells(sample)
    sizes = np.bincount(own, minlength=len(index.halves[0]) * index.width)
    tested = np.arange(0, len(sample), max(1, len(sample) // 200))
    score = sample[tested] @ sample.T
    score[np.arange(len(tested)), tested] = -np.inf
    nearest = np.argsort(-score, 1)[:, :k]
    needed = []
    for cells, true in zip(index.route(sample[tested], sizes, 1.0), nearest, strict=True):
        share = np.ones(len(sizes))
        share[cells] = np.cumsum(sizes[cells]) / sizes.sum()
        needed.append(share[own[true]])
    index.share = float(np.quantile(needed, RECALL))
    return index


def _best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Rows of the ``k`` best of each query: score down, then id up."""
    order = np.lexsort((ids, -score, query))
    query = query[order]
    starts = np.flatnonzero(np.diff(query, prepend=query[:1] - 1))
    place = np.arange(len(query)) - np.repeat(starts, np.diff([*starts, len(query)]))
    return order[place < k]


def nearest_vectors(table: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id",
                    embedding: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found for each query row.

    Nearness is the inner product in double precision; ties go to the smaller id. Candidates are
    all other rows, or all there are if fewer than ``k``. Null and zero vectors, those with null
    or non-finite components and rows without id take no part. Vectors must have one length.
    """
    spark = table.sparkSession
    folder = run_dir(spark, "nearest")
    (table.select(F.col(vec_id).cast("long").alias("vec_id"), usable(embedding).alias("vector"),
                  is_query.alias("is_query"))
     .dropna(subset=["vec_id", "vector"]).write.parquet(f"{folder}/vectors"))
    vectors = spark.read.parquet(f"{folder}/vectors")
    rows = vectors.count()
    chosen = F.pmod(F.xxhash64("vec_id", F.lit(2)), F.lit(1_000_003)) < 1_000_003 * SAMPLE / max(rows, 1)
    sample = vectors.where(chosen).limit(2 * SAMPLE).select("vec_id", "vector").toArrow()
    if not len(sample):
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    index = learn_index(sample["vec_id"].to_numpy(), matrix(sample["vector"]), rows, k)

    add_columns(vectors, "cell bigint", lambda v: [pa.array(index.cells(matrix(v)))],
                "vector").write.parquet(f"{folder}/cells")
    celled = spark.read.parquet(f"{folder}/cells")
    sizes = np.zeros(len(index.halves[0]) * index.width, int)
    asked = np.zeros(len(sizes), int)
    counts = celled.groupBy("cell").agg(F.count("*").alias("n"), F.count_if("is_query").alias("q"))
    for r in counts.collect():  # at most 256 x 256 rows
        sizes[r["cell"]], asked[r["cell"]] = r["n"], r["q"]
    blocks = -(-sizes // BLOCK)
    first_unit, first_query = np.cumsum(blocks) - blocks, np.cumsum(asked) - asked
    rounds = asked.sum() // BLOCK + 1
    sampled_cell = index.cells(index.sample)

    def search_plan(column: pa.Array, cell: pa.Array, draw: pa.Array) -> list[pa.Array]:
        """Units to visit, the score that ``k`` others in them have at least, and the round."""
        x, c = matrix(column), cell.to_numpy()
        routes = index.route(x, sizes, max(index.share, 2 * k / sizes.sum()))
        units = [np.concatenate([first_unit[r] + np.arange(blocks[r]) for r in cells])
                 for cells in routes]
        score = x @ index.sample.T
        for own, cells in zip(score, routes, strict=True):
            visited = np.zeros(len(sizes), bool)
            visited[cells] = True
            own[~visited[sampled_cell]] = -np.inf
        floor = (np.partition(score, -k - 1, axis=1)[:, -k - 1] if score.shape[1] > k
                 else np.full(len(x), -np.inf))
        # A product can come out smaller by rounding when it is taken again.
        floor = floor - 1e-12 * np.linalg.norm(x, axis=1) * np.linalg.norm(index.sample, axis=1).max()
        place = first_query[c] + draw.to_numpy() % np.maximum(asked[c], 1)
        return [pa.array(units, pa.list_(pa.int64())), pa.array(floor, pa.float64()),
                pa.array(place // BLOCK)]

    drawn = celled.withColumn("draw", F.pmod(F.xxhash64("vec_id"), F.lit(1 << 40)))
    add_columns(drawn.where("is_query"), "units array<bigint>, floor double, round bigint",
                search_plan, "vector", "cell", "draw").write.parquet(f"{folder}/queries")
    planned = (spark.read.parquet(f"{folder}/queries")
               .select("vec_id", "vector", "floor", "round", F.explode("units").alias("place")))

    def unit_of(cell: pa.Array, draw: pa.Array) -> list[pa.Array]:
        c = cell.to_numpy()
        return [pa.array(first_unit[c] + draw.to_numpy() % blocks[c])]

    placed = add_columns(drawn, "place bigint", unit_of, "cell", "draw", drop=["draw"])
    # Queries are dealt into rounds by cell, so those of a round visit much the same blocks. A block
    # of rows meets each round that visits it in a unit of its own.
    visits = planned.select("place", "round").distinct()
    sides = (placed.join(visits, "place")
             .select("vec_id", "vector", F.lit(None).cast("double").alias("floor"), "place", "round")
             .unionByName(planned))

    def work(part: pa.Table, starts: np.ndarray) -> pa.Table:
        ids, asks = part["vec_id"].to_numpy(), part["floor"].is_valid().to_numpy()
        floor = part["floor"].fill_null(0).to_numpy()
        x = matrix(part["vector"])
        queries_, rows_, scores = [np.empty(0, int)], [np.empty(0, int)], [np.empty(0)]
        for low, high in zip(starts, [*starts[1:], len(ids)], strict=True):
            q = low + np.flatnonzero(asks[low:high])
            v = low + np.flatnonzero(~asks[low:high])
            score = x[q] @ x[v].T
            a, b = np.nonzero(score >= floor[q, None])
            best = _best(ids[q[a]], ids[v[b]], score[a, b], k + 1)
            queries_.append(ids[q[a[best]]])
            rows_.append(ids[v[b[best]]])
            scores.append(score[a[best], b[best]])
        query, row, score = map(np.concatenate, (queries_, rows_, scores))
        best = _best(query, row, score, k + 1)
        return pa.table({"query_id": query[best], "vec_id": row[best], "score": score[best]})

    near = by_unit(sides.withColumn("unit", F.col("place") * int(rounds) + F.col("round"))
                   .select("unit", "vec_id", "vector", "floor"), work,
                   "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.where("vec_id != query_id")
            .groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_vectors(table, F.col("vec_id") % 20 == 0)
