"""Partitioned tables that change while others read them.

A table is a folder with ``data``, which holds pieces of it, and ``log``. Each change first writes
new pieces, then one small log file that lists all pieces of the new version. Readers take the
newest complete version, so they see every row once, whenever they read and wherever a writer
stops. A table has one writer at a time.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from gridcast.sources.history import ROWS_PER_FILE, sized_parts

LOG_DDL = "value string, folder string, n_rows bigint, stamp string"


class Piece(NamedTuple):
    """The rows of one value that one change wrote: their folder under ``data``, and their number."""

    value: str | None
    folder: str
    n_rows: int
    stamp: str | None


class VersionedTable:
    """A Parquet table in folder ``path``, stored by the values of column ``by``.

    ``sort`` orders the rows of a file. ``kept`` is the number of replaced versions that stay for
    readers that have begun. Older files are removed if this object wrote them; those of earlier
    runs stay. ``note`` is what the writer of the newest version noted, such as its last batch.
    """

    def __init__(self, spark: SparkSession, path: str, by: str, sort: list[str], kept: int = 3,
                 rows_per_file: int = ROWS_PER_FILE):
        self.spark, self.path, self.by, self.sort = spark, path.rstrip("/"), by, sort
        self.kept, self.rows_per_file = kept, rows_per_file
        self.version, self.pieces, self.note = -1, [], None
        self._own: set[str] = set()
        self._replaced: list[set[str]] = []
        self._load()

    def _load(self) -> None:
        try:
            log = self.spark.read.schema(f"{LOG_DDL}, version bigint").parquet(f"{self.path}/log")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return
        newest = log.agg(F.max("version")).first()[0]
        if newest is not None:
            rows = log.where(F.col("version") == newest).drop("version").collect()
            self.version = newest
            self.pieces = [Piece(*r) for r in rows if r["folder"]]
            self.note = next(r["stamp"] for r in rows if not r["folder"])

    @property
    def exists(self) -> bool:
        return self.version >= 0

    @property
    def stamps(self) -> dict[str | None, str]:
        """What the writer noted about each value; notes of several pieces are joined by commas."""
        found: dict[str | None, set[str]] = {}
        for p in self.pieces:
            found.setdefault(p.value, set()).update((p.stamp or "").split(","))
        return {v: ",".join(sorted(notes)) for v, notes in found.items()}

    def read(self, values: Iterable | None = None) -> DataFrame | None:
        """All rows, or those with these ``values`` of ``by``; None if there are none."""
        wanted = None if values is None else _texts(values)
        folders = [p.folder for p in self.pieces if wanted is None or p.value in wanted]
        if not folders:
            return None
        return self.spark.read.parquet(*[f"{self.path}/data/{f}" for f in folders])

    def append(self, rows: DataFrame, note: str | None = None,
               stamps: dict[str | None, str] | None = None) -> None:
        """Add ``rows`` as further pieces."""
        self._commit(self.pieces + self._write(rows, stamps or {}), note)

    def replace(self, rows: DataFrame | None, values: Iterable, note: str | None = None,
                stamps: dict[str | None, str] | None = None) -> None:
        """Put ``rows`` in place of all that have these ``values``; those without new rows go."""
        gone = _texts(values)
        new = self._write(rows, stamps or {}) if rows is not None else []
        self._commit([p for p in self.pieces if p.value not in gone] + new, note)

    def compact(self, most: int = 1) -> int:
        """Merge the pieces of each value that has more than ``most``; returns how many did."""
        values = [v for v, n in Counter(p.value for p in self.pieces).items() if n > most]
        if values:
            self.replace(self.read(values), values, self.note, self.stamps)
        return len(values)

    def _write(self, rows: DataFrame, stamps: dict[str | None, str]) -> list[Piece]:
        rows = rows.persist()
        counts = {r[0]: r[1] for r in rows.groupBy(self.by).count().collect()}
        name = uuid.uuid4().hex
        if counts:
            (sized_parts(rows, self.by, counts, self.sort, self.rows_per_file)
             .write.partitionBy("_slot").parquet(f"{self.path}/data/{name}"))
        rows.unpersist()
        order = sorted(counts, key=lambda v: (v is not None, v))
        made = [Piece(_text(v), f"{name}/_slot={k}", counts[v], stamps.get(_text(v)))
                for k, v in enumerate(order)]
        self._own |= {f"data/{p.folder}" for p in made}
        return made

    def _commit(self, pieces: list[Piece], note: str | None) -> None:
        version, old = self.version + 1, {p.folder for p in self.pieces}
        log = self.spark.createDataFrame([*pieces, (None, None, None, note)], LOG_DDL)
        log.coalesce(1).write.parquet(f"{self.path}/log/version={version}")
        self._own.add(f"log/version={version}")
        self._replaced.append({f"data/{f}" for f in old - {p.folder for p in pieces}}
                              | {f"log/version={self.version}"})
        self.version, self.pieces, self.note = version, pieces, note
        while len(self._replaced) > self.kept:
            for folder in self._replaced.pop(0) & self._own:
                self._remove(folder)

    def _remove(self, folder: str) -> None:
        """Delete a folder that this object wrote."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{folder}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        self._own.discard(folder)


def _text(value: object) -> str | None:
    return None if value is None else str(value)


def _texts(values: Iterable) -> set[str | None]:
    return {_text(v) for v in values}
