"""Deal rows into shards in a shuffled order that can be computed for any row.

Every row gets a global number, and a keyed permutation of all numbers gives its place in the
shuffle. Row ``r`` of a table of known size therefore has a shard and a slot without a look at
the data, and a shard and slot have a row number.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.batches import add_columns, stored
from gridcast.session import run_dir

SHARDS, SEED = 8, 20
ROUNDS = 6


def _mixed(x: np.ndarray, key: int) -> np.ndarray:
    """A 64-bit hash of each number (the finaliser of the SplitMix64 generator)."""
    x = x.astype(np.uint64) + np.uint64(key * 0x9E3779B97F4A7C15 % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass(frozen=True)
class Shuffle:
    """A fixed random permutation of 0 to ``rows - 1``.

    A Feistel network permutes the cells of the smallest square with at least that many cells.
    A number that lands outside the range is sent through again until it is inside.
    """

    rows: int
    seed: int = SEED

    @property
    def side(self) -> int:
        return isqrt(max(self.rows, 1) - 1) + 1

    def _round(self, half: np.ndarray, k: int) -> np.ndarray:
        return (_mixed(half, self.seed * ROUNDS + k + 1) % np.uint64(self.side)).astype(np.int64)

    def _forward(self, x: np.ndarray) -> np.ndarray:
        left, right = np.divmod(x, self.side)
        for k in range(ROUNDS):
            left, right = right, (left + self._round(right, k)) % self.side
        return left * self.side + right

    def _backward(self, x: np.ndarray) -> np.ndarray:
        left, right = np.divmod(x, self.side)
        for k in reversed(range(ROUNDS)):
            left, right = (right - self._round(left, k)) % self.side, left
        return left * self.side + right

    def _walked(self, numbers: np.ndarray, step) -> np.ndarray:
        x = step(np.asarray(numbers, np.int64))
        while (outside := x >= self.rows).any():
            x[outside] = step(x[outside])
        return x

    def places(self, numbers: np.ndarray) -> np.ndarray:
        """The place of each row number in the shuffled order."""
        return self._walked(numbers, self._forward)

    def numbers(self, places: np.ndarray) -> np.ndarray:
        """The row number at each place; undoes :meth:`places`."""
        return self._walked(places, self._backward)


def shuffled(rows: DataFrame, order: Sequence[str], shards: int = SHARDS,
             seed: int = SEED) -> DataFrame:
    """``rows`` with ``row_number``, ``shard`` and ``slot``, all counted from 0.

    Rows are numbered by ``order`` (nulls first), so the same rows get the same places however
    they are stored. Rows that are equal in all of ``order`` take the places of their numbers in
    any order. Shards differ by at most one row, and their slots have no gap. An empty table gives
    an empty one. Columns of these three names are replaced.

    The sorted rows are written once, and their position in the source is the last key, so copies
    of one row are spread over tasks like any others. Only one count for each task is collected.
    """
    kept = [c for c in rows.columns if c.lower() not in ("row_number", "shard", "slot")]
    keys = [*[F.col(f"`{c}`") for c in order], F.col("__tie")]
    ranged = (rows.select(*[F.col(f"`{c}`") for c in kept],
                          F.monotonically_increasing_id().alias("__tie"))
              .repartitionByRange(*keys).sortWithinPartitions(*keys).drop("__tie")
              .withColumns({"__part": F.spark_partition_id(),
                            "__at": F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)}))
    ranged = stored(ranged, f"{run_dir(rows.sparkSession, 'shuffled')}/ranged")
    counts = ranged.groupBy("__part").count().toPandas().sort_values("__part")
    starts = np.zeros(int(counts["__part"].max()) + 2 if len(counts) else 1, np.int64)
    starts[counts["__part"].to_numpy(int) + 1] = counts["count"]
    starts = starts.cumsum()
    shuffle = Shuffle(int(starts[-1]), seed)

    def place(part: pa.Array, at: pa.Array) -> list[pa.Array]:
        numbers = starts[part.to_numpy()] + at.to_numpy()
        slot, shard = np.divmod(shuffle.places(numbers), shards)
        return [pa.array(numbers), pa.array(shard.astype(np.int32)), pa.array(slot)]

    return add_columns(ranged, "row_number bigint, shard int, slot bigint", place,
                       "__part", "__at", drop=["__part", "__at"])


def write_shards(placed: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write the result of :func:`shuffled` as one folder for each shard.

    File ``part=k`` of a shard holds slots ``k * rows_per_file`` onwards, in order, so a reader
    finds a slot by division, and a large shard is written by many tasks.
    """
    part = F.floor(F.col("slot") / rows_per_file).cast("int")
    (placed.withColumn("part", part).repartition("shard", "part")
     .sortWithinPartitions("shard", "part", "slot").write.partitionBy("shard", "part").parquet(path))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with its size and checksum.

    Only these digests are shuffled, not the texts. A null text has size 1 and checksum 0.
    """
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffled(docs, docs.columns).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
