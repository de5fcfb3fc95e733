"""Near duplicates among embeddings, by sign hashing and exact cosines.

Each table hashes a vector to the sides of random hyperplanes it lies on. Vectors with the
same signs in any table are compared exactly. Every pair counts once: in the first table in
which it meets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.batches import add_columns, stored
from gridcast.llm.groups import by_unit, compare_units, stars
from gridcast.operators.components import connected_components
from gridcast.session import run_dir

LEAST_COSINE = 0.9
MISSED = 0.01  # share of pairs just at the threshold that no table may bring together
BUCKET = 64  # vectors that share a table's signs by chance, about


def usable(embedding: str) -> Column:
    """The vector as doubles; null if zero or if a component is null or not finite."""
    vector = F.col(embedding).cast("array<double>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.when(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), vector)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def hash_tables(rows: int, least: float = LEAST_COSINE) -> tuple[int, int]:
    """Signs for each table and number of tables, for the count of vectors."""
    signs = int(np.clip(np.round(np.log2(max(rows, 2) / BUCKET)), 4, 40))
    meet = (1 - np.arccos(least) / np.pi) ** signs
    return signs, int(np.ceil(np.log(MISSED) / np.log(1 - meet)))


def link_vectors(vectors: DataFrame, rows: int, least: float = LEAST_COSINE) -> DataFrame:
    """Links and their counts between ``vec_id, vector, copies`` with a cosine of ``least``.

    Returns ``a, b, n``. Rows without ``a`` count the copies that ``b`` was found to link
    with; the others link ``b`` to ``a``. Not every pair is returned, but enough to connect all.
    """
    signs, tables = hash_tables(rows, least)
    weights = 1 << np.arange(signs)

    def hashes(column: pa.Array) -> list[pa.Array]:
        x = matrix(column)
        planes = np.random.default_rng(5).normal(size=(x.shape[1], tables * signs))
        keys = (x @ planes > 0).reshape(len(x), tables, signs) @ weights
        return [pa.array(list(keys), pa.list_(pa.int64()))]

    hashed = add_columns(vectors, "keys array<bigint>", hashes, "vector")
    spread = (hashed.select("*", F.posexplode("keys").alias("at", "bucket"))
              .withColumn("key", F.xxhash64("at", "bucket")).drop("bucket"))
    units = compare_units(spread, "key", "vec_id")

    def work(table: pa.Table, starts: np.ndarray) -> pa.Table:
        ids, at = table["vec_id"].to_numpy(), table["at"].to_numpy()
        copies = table["copies"].to_numpy()
        side = table["side"].fill_null(-1).to_numpy()
        x, keys, found = matrix(table["vector"]), matrix(table["keys"]), []
        # Scaled by the largest component first, so that squares neither vanish nor overflow.
        x = x / np.abs(x).max(1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        for low, high in zip(starts, [*starts[1:], len(ids)], strict=True):
            own = slice(low, high)
            a, b = np.nonzero(np.triu(x[own] @ x[own].T >= least, 1))
            first = (keys[own][a] == keys[own][b]).argmax(1) == at[low]
            meant = (side[own][a] != side[own][b]) | (side[low] < 0)
            a, b = a[first & meant], b[first & meant]
            if len(a):
                n = (np.bincount(a, copies[own][b], high - low)
                     + np.bincount(b, copies[own][a], high - low)).astype(np.int64)
                linked = np.flatnonzero(n)
                root, leaf = stars(ids[own], a, b)
                found.append(pa.table({"a": pa.nulls(len(linked), pa.int64()),
                                       "b": ids[own][linked], "n": n[linked]}))
                found.append(pa.table({"a": root, "b": leaf, "n": np.zeros(len(leaf), int)}))
        empty = pa.table({name: pa.array([], pa.int64()) for name in "abn"})
        return pa.concat_tables([empty, *found])

    return by_unit(
        units.select("unit", "side", "vec_id", "copies", "at", "keys", "vector"), work,
        "a bigint, b bigint, n bigint")


def near_duplicate_vectors(table: DataFrame, least: float = LEAST_COSINE, vec_id: str = "vec_id",
                           embedding: str = "embedding") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row.

    Null and zero vectors and those with null or non-finite components link with nothing.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest id
    that links reach, and ``kept`` marks the vector that stays for it. Rows without id have no
    links and stay. Vectors must have one length.

    Equal vectors form one class, which is compared once however many copies it has.
    """
    folder = run_dir(table.sparkSession, "vectors")
    rows = table.select(F.col(vec_id).cast("long").alias("vec_id"),
                        F.when(F.col(vec_id).isNotNull(), usable(embedding)).alias("vector"))
    # Two hashes tell vectors apart that one might confuse.
    hashed = lambda k: F.when(F.col("vector").isNotNull(), F.xxhash64(F.lit(k), "vector"))
    rows = rows.withColumns({"h": hashed(0), "g": hashed(1)})
    classes = stored(rows.where("vector is not null").groupBy("h", "g").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"),
        F.any_value("vector").alias("vector")), f"{folder}/classes")
    links = stored(link_vectors(classes.select("vec_id", "copies", "vector"), classes.count(),
                                least), f"{folder}/links")
    components = connected_components(links.where("a is not null").select("a", "b"))
    counts = links.where("a is null").groupBy(F.col("b").alias("vec_id")).agg(F.sum("n").alias("n"))
    reached = (classes.drop("vector").join(counts, "vec_id", "left")
               .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
               .select("h", "g", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "vec_id").alias("component_id")))
    reached = stored(reached, f"{folder}/reached")
    found = rows.drop("vector").join(reached, ["h", "g"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, group and survivor of all embeddings."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
