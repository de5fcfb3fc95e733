"""Sinks and table layouts for the curated history and for reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators.series import KEY, TS

ROWS_PER_FILE = 5_000_000


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def sized_parts(df: DataFrame, by: str, rows: dict, sort: list[str],
                rows_per_file: int = ROWS_PER_FILE, slot: str = "_slot") -> DataFrame:
    """Bring the rows of each value of ``by`` together, ready for a write partitioned by it.

    ``rows`` has the number of rows of each value, so tasks are sized by volume without help of
    adaptive execution, which streams run without. Small values share a task and get one file each.
    A value with more than ``rows_per_file`` rows gets as many tasks and files as it needs. Files
    are sorted for row-group skipping. Column ``slot`` gets the number of the value, counted from 0
    with null first.
    """
    spark = df.sparkSession
    task_rows = min(rows_per_file, -(-sum(rows.values()) // spark.sparkContext.defaultParallelism))
    plan, task, filled = [], 0, 0
    for value, n in sorted(rows.items(), key=lambda x: (x[0] is not None, x[0])):
        parts = -(-n // rows_per_file)
        if filled and filled + n > task_rows:
            task, filled = task + 1, 0
        plan.append((value, task, parts, len(plan)))
        task, filled = task + parts - 1, filled + n // parts
    places = spark.createDataFrame(plan, f"_by {df.schema[by].dataType.simpleString()}, _task int, "
                                         f"_parts int, `{slot}` int")
    place = F.col("_task") + F.pmod(F.xxhash64(*sort), F.col("_parts")).cast("int")
    return (df.join(F.broadcast(places), F.col(by).eqNullSafe(F.col("_by")))
            .repartitionById(task + 1, place).drop("_by", "_task", "_parts")
            .sortWithinPartitions(by, *sort))


def write_days(df: DataFrame, path: str, ts: str = TS, key: str = KEY,
               mode: str = "errorifexists") -> None:
    """Write ``df``, which has a column ``day``, partitioned by it; overwrites only its own days.

    The days are counted first, so ``df`` should be a stored table, or cheap to compute.
    """
    rows = {r["day"]: r["count"] for r in df.groupBy("day").count().collect()}
    (sized_parts(df, "day", rows, [key, ts]).drop("_slot").write.mode(mode).option("compression", "snappy")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def write_series_by_day(facts: DataFrame, path: str, ts: str = TS, key: str = KEY,
                        mode: str = "errorifexists") -> DataFrame:
    """Snappy Parquet partitioned by calendar day; returns the table read back.

    Scans filtering on day prune folders, and scans filtering on the key can
    skip row groups by their min/max statistics.
    """
    facts = facts.withColumn("day", F.to_date(ts)).persist()
    write_days(facts, path, ts, key, mode)
    facts.unpersist()
    return facts.sparkSession.read.parquet(path).select(*facts.columns)


def write_report(df: DataFrame, path: str, order_by: list | None = None) -> None:
    """CSV with a header. With ``order_by`` the part files are globally ordered."""
    if order_by:
        df = df.orderBy(*order_by)
    df.write.mode("errorifexists").option("header", True).csv(path)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return the table read back (cuts lineage)."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
