"""The saved hourly table: written once, refreshed by day, and read by all hourly jobs.

Each history has its own hourly table. It notes a digest of the rows that each day was made from,
and of the history's files. While the files are the same, hourly jobs read the table instead of
the history. After a change, a refresh makes only those days anew whose digest has changed.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.columns import clean_value
from gridcast.operators import series
from gridcast.operators.series import KEY, TS, VALUE
from gridcast.session import work_dir
from gridcast.sources.versions import VersionedTable

COLUMNS = [KEY, TS, VALUE, "n_values"]


def saved_hourly(spark: SparkSession, history_path: str) -> VersionedTable:
    """The hourly table of the history at ``history_path``, in its place in the work folder."""
    place = sha256(history_path.rstrip("/").encode()).hexdigest()[:16]
    return VersionedTable(spark, f"{work_dir(spark)}/gridcast/hourly/{place}", "day", [KEY, TS])


def files_digest(spark: SparkSession, path: str) -> str:
    """Digest of names, sizes and times of all files at ``path``; reads none of them."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
             .select(F.xxhash64("path", "length", F.col("modificationTime").cast("double")).alias("h")))
    found = files.agg(F.count("*"), F.sum(F.col("h").cast("decimal(38,0)"))).first()
    return f"{found[0]}:{found[1]}"


def day_digests(facts: DataFrame) -> dict[str, str]:
    """Digest of the rows of each calendar day, whatever their order; NaN counts as null."""
    row = F.xxhash64(KEY, TS, clean_value(VALUE))
    days = facts.groupBy(F.to_date(TS).alias("day")).agg(
        F.count("*").alias("n"), F.sum(row.cast("decimal(38,0)")).alias("h"))
    return {str(r["day"]): f"{r['n']}:{r['h']}" for r in days.collect()}


def refresh_hourly(spark: SparkSession, history_path: str) -> list[str]:
    """Bring the saved hourly table up to date; returns the days that were made anew.

    Days whose rows are the same stay as saved. Without an earlier table, all days are made.
    """
    table, source = saved_hourly(spark, history_path), files_digest(spark, history_path)
    if table.note == source:
        return []
    facts = series.read_history(spark, history_path)
    new, old = day_digests(facts), table.stamps
    # A day without any value has no rows in the table, and so no digest there.
    changed = sorted(d for d in new.keys() | old.keys() if new.get(d) != old.get(d))
    day = F.to_date(TS)
    some = facts.where(day.isin([F.lit(d).cast("date") for d in changed]))
    rows = series.hourly_series(some).select(*COLUMNS, day.alias("day"))
    table.replace(rows if changed else None, changed, source, new)
    return changed


def read_hourly(spark: SparkSession, history_path: str) -> DataFrame | None:
    """The saved hourly table if it is up to date with the history, else None."""
    table = saved_hourly(spark, history_path)
    if not table.exists or table.note != files_digest(spark, history_path):
        return None
    rows = table.read()
    return None if rows is None else rows.select(*COLUMNS)
