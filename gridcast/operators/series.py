"""Core series operators: loading, resampling, totals and top-k.

The fact table is long: one row per (key, ts) with a float measure that may
be NaN or NULL. Every operator takes the column names as parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.columns import clean_value, floor_time
from gridcast.operators.ordering import global_row_number

KEY, TS, VALUE = "square_id", "ts", "internet"


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The curated 10-minute fact table ``(square_id, ts, internet)``."""
    return spark.read.parquet(path).select(KEY, TS, VALUE)


def resample_mean(facts: DataFrame, every: str = "1 hour", key: str = KEY, ts: str = TS,
                  value: str = VALUE) -> DataFrame:
    """Mean of the non-missing values per key and left-closed bucket.

    Buckets with no non-missing value are dropped, so later windows count
    rows, not clock hours. Partial aggregation runs before the shuffle, so a
    key holding a large share of rows does not overload one task.
    """
    v = clean_value(value)
    return (facts
            .groupBy(key, floor_time(ts, every).alias(ts))
            .agg(F.avg(v).alias(value), F.count(v).alias("n_values"))
            .where(F.col("n_values") > 0))


def hourly_series(facts: DataFrame, key: str = KEY, ts: str = TS, value: str = VALUE) -> DataFrame:
    """Hourly means ``(key, ts, value double, n_values)``, empty hours absent."""
    return resample_mean(facts, "1 hour", key, ts, value)


def series_values(facts: DataFrame, key: str = KEY, ts: str = TS, value: str = VALUE) -> DataFrame:
    """``(key, ts, value)`` of the hourly series, the input of statistics and models."""
    return hourly_series(facts, key, ts, value).select(key, ts, value)


def resample_mean_filled(facts: DataFrame, every: str = "1 hour", key: str = KEY, ts: str = TS,
                         value: str = VALUE) -> DataFrame:
    """Like :func:`resample_mean`, but every bucket of a key's span is present.

    The span runs from the bucket of the key's first row to that of its last
    row (NaN rows count). Buckets without values get NULL and ``filled``.
    """
    v = clean_value(value)
    buckets = (facts.groupBy(key, floor_time(ts, every).alias(ts))
               .agg(F.avg(v).alias(value)))
    span = (buckets.groupBy(key).agg(F.min(ts).alias("_lo"), F.max(ts).alias("_hi"))
            .select(key, F.explode(F.sequence("_lo", "_hi", F.expr(f"interval {every}"))).alias(ts)))
    return (span.join(buckets, [key, ts], "left")
            .select(key, ts, F.col(value), F.col(value).isNull().alias("filled")))


def series_totals(facts: DataFrame, key: str = KEY, value: str = VALUE) -> DataFrame:
    """Sum of non-missing values per key; a key with none has total 0."""
    return (facts.groupBy(key)
            .agg(F.coalesce(F.sum(clean_value(value)), F.lit(0.0)).alias("total")))


def ranked_totals(facts: DataFrame, key: str = KEY, value: str = VALUE) -> DataFrame:
    """Totals with ``rank``: busiest first, ties to the smaller key, no gaps."""
    totals = series_totals(facts, key, value)
    return global_row_number(totals, [F.desc("total"), F.asc(key)], "rank")


def top_series(facts: DataFrame, n: int = 10, key: str = KEY, value: str = VALUE) -> DataFrame:
    """The ``n`` busiest keys ``(rank, key, total)``, ties to the smaller key.

    ``orderBy(..).limit(n)`` plans as a distributed top-k (each task keeps n
    rows), so only ``n`` rows per task ever reach the final ordering.
    """
    top = series_totals(facts, key, value).orderBy(F.desc("total"), F.asc(key)).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("total"), F.asc(key))).alias("rank"),
        key, "total")


def resample_sum_filled(facts: DataFrame, key: str = KEY, ts: str = TS,
                        value: str = VALUE) -> DataFrame:
    """Daily sums per key over its whole span; days without values are 0."""
    daily = (facts.groupBy(key, F.to_date(ts).alias("day"))
             .agg(F.sum(clean_value(value)).alias("total")))
    span = (daily.groupBy(key).agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
            .select(key, F.explode(F.sequence("_lo", "_hi")).alias("day")))
    return (span.join(daily, [key, "day"], "left")
            .select(key, "day", F.coalesce("total", F.lit(0.0)).alias("total")))


def top_series_daily(facts: DataFrame, n: int = 5, key: str = KEY, ts: str = TS,
                     value: str = VALUE) -> DataFrame:
    """Daily totals (as :func:`resample_sum_filled`) of the ``n`` busiest keys.

    The top-k table has ``n`` rows, so broadcasting it is bounded by ``n``;
    the semi join filters the facts before the daily aggregation.
    """
    top = top_series(facts, n, key, value)
    picked = facts.join(F.broadcast(top.select(key)), key, "left_semi")
    daily = resample_sum_filled(picked, key, ts, value)
    return (daily.join(F.broadcast(top.select("rank", key)), key)
            .select("rank", key, "day", "total"))


def select_series(facts: DataFrame, ids: DataFrame, key: str = KEY) -> DataFrame:
    """Rows of the keys listed in ``ids`` (a DataFrame with column ``key``)."""
    return facts.join(ids.select(key).distinct(), key, "left_semi")
