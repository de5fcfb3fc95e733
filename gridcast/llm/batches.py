"""Run Python on Arrow batches of a DataFrame while keeping its other columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridcast.session import ship_package

ROWS = 128  # rows handed to Python at once; bounds the memory of long texts


def add_columns(df: DataFrame, ddl: str, compute: Callable[..., Sequence[pa.Array]],
                *inputs: str, drop: Sequence[str] = ()) -> DataFrame:
    """``df`` with the columns of ``ddl``, computed from ``inputs`` in small slices.

    ``compute`` gets one Arrow array per input column and returns one array per new
    column. A new column replaces an old one of the same name; ``drop`` names
    further columns to leave out.
    """
    ship_package(df.sparkSession)
    new = StructType.fromDDL(ddl)
    gone = {n.lower() for n in [*new.names, *drop]}
    kept = [f for f in df.schema.fields if f.name.lower() not in gone]
    source = df.select(*[F.col(f"`{f.name}`") for f in kept],
                       *[F.col(f"`{c}`").alias(f"__in_{i}") for i, c in enumerate(inputs)])
    schema = StructType(kept + new.fields)
    n_kept, names = len(kept), schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                made = compute(*part.columns[n_kept:])
                yield pa.RecordBatch.from_arrays([*part.columns[:n_kept], *made], names=names)

    return source.mapInArrow(run, schema)


def strings(column: pa.Array) -> list[str]:
    """The values as Python strings, null as the empty string."""
    return [t or "" for t in column.to_pylist()]


def utf8(column: pa.Array) -> list[bytes]:
    """The values as UTF-8 bytes, null as empty bytes."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it again.

    Its work is then done once, and a join can split a key that has very many rows: Spark
    does that only where nothing but a shuffle lies between a table and the join.
    """
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
