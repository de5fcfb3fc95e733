"""Linking rows into groups: comparison work in bounded units."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.batches import stored
from gridcast.session import run_dir

UNIT_ROWS = 384


def compare_units(rows: DataFrame, key: str, row_id: str, most: int = UNIT_ROWS) -> DataFrame:
    """Deal rows that share ``key`` into units in which every two of them meet once.

    A key with at most ``most`` rows is one unit. The rows of a larger one are dealt into
    blocks of about that size, and every two blocks form a unit, so no task gets more than
    two blocks of a key. Adds ``unit`` and ``side``: rows of a unit are to be compared if
    their sides differ or are both null.
    """
    large = (rows.groupBy(key).agg(F.count("*").alias("_n")).where(F.col("_n") > most)
             .select(key, F.ceil(F.col("_n") / most).cast("int").alias("_blocks")))
    large = stored(large, f"{run_dir(rows.sparkSession, 'units')}/large")
    own = F.pmod(F.xxhash64(row_id), F.col("_blocks")).cast("int")
    dealt = (rows.join(large, key, "left").withColumn("_own", F.coalesce(own, F.lit(0)))
             .withColumn("_other", F.explode(
                 F.sequence(F.lit(0), F.coalesce(F.col("_blocks"), F.lit(1)) - 1))))
    return (dealt
            .withColumn("unit", F.xxhash64(key, F.least("_own", "_other"),
                                           F.greatest("_own", "_other")))
            .withColumn("side", F.when(F.col("_own") != F.col("_other"), F.col("_own")))
            .drop("_own", "_other", "_blocks"))


def by_unit(units: DataFrame, work: Callable[[pa.Table, np.ndarray], pa.Table], ddl: str,
            *order: Column) -> DataFrame:
    """Run ``work`` on tables that hold whole units, one after another.

    It also gets the row at which each unit starts. Rows of a unit come in ``order``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest else table
            starts = _starts(table)
            if len(starts) > 1:
                yield from work(table.slice(0, starts[-1]), starts[:-1]).to_batches()
            rest = table.slice(starts[-1])
        if rest:
            yield from work(rest, np.zeros(1, int)).to_batches()

    parts = int(units.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (units.repartition(parts, "unit").sortWithinPartitions("unit", *order)
            .mapInArrow(run, ddl))


def _starts(table: pa.Table) -> np.ndarray:
    unit = table["unit"].to_numpy()
    return np.concatenate([[0], np.flatnonzero(unit[1:] != unit[:-1]) + 1])


def stars(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same rows as all links ``ids[a] - ids[b]``: each to its smallest."""
    least = ids.copy()
    while True:
        low = np.minimum(least[a], least[b])
        if (low == least[a]).all() and (low == least[b]).all():
            break
        np.minimum.at(least, a, low)
        np.minimum.at(least, b, low)
    linked = np.flatnonzero(least != ids)
    return least[linked], ids[linked]
