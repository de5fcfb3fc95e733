"""Exponential smoothing with given weights, as a fold over each key's sorted values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.operators.series import KEY, TS, VALUE


def smoothed_forecast(series: DataFrame, period: int = 24, horizon: int = 24, level: float = 0.3,
                      trend: float = 0.05, season: float = 0.1, every: str = "1 hour",
                      key: str = KEY, ts: str = TS, value: str = VALUE) -> DataFrame:
    """Forecast ``horizon`` steps after each key's last row by additive Holt-Winters smoothing.

    ``level``, ``trend`` and ``season`` are the weights of news in each part. The first period gives
    the first level and season, the second the first trend. Keys with fewer than two periods of rows
    are left out. Returns ``key, ts, step, yhat``. Forecasts need no fitting and no Python, so they
    suit frequent runs over all keys; a key's values are held in one array, a few bytes a row.
    """
    rows = F.sort_array(F.collect_list(F.struct(F.col(ts).alias("t"), F.col(value).alias("x"))))
    whole = series.groupBy(key).agg(rows.alias("_rows")).where(F.size("_rows") >= 2 * period).select(
        key, F.element_at("_rows", -1)["t"].alias("_last"), F.transform(
            "_rows", lambda r: r["x"].cast("double")).alias("_x"))

    def mean(at: int) -> Column:
        part = F.slice("_x", at + 1, period)
        return F.aggregate(part, F.lit(0.0), lambda total, x: total + x) / period

    def step(state: Column, x: Column) -> Column:
        """The state's first seasonal value is that of the row; it goes to the end."""
        own = state["season"][0]
        now = level * (x - own) + (1 - level) * (state["level"] + state["trend"])
        return F.struct(
            now.alias("level"),
            (trend * (now - state["level"]) + (1 - trend) * state["trend"]).alias("trend"),
            F.concat(F.slice(state["season"], 2, period - 1),
                     F.array(season * (x - now) + (1 - season) * own)).alias("season"))

    begun = whole.withColumn("_first", mean(0)).withColumn("_start", F.struct(
        F.col("_first").alias("level"), ((mean(period) - F.col("_first")) / period).alias("trend"),
        F.transform(F.slice("_x", 1, period), lambda x: x - F.col("_first")).alias("season")))
    ended = begun.select(key, "_last", F.aggregate(
        F.slice("_x", F.lit(period + 1), F.size("_x") - period), F.col("_start"), step).alias("_end"))
    ahead = ended.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    return ahead.select(
        key, (F.col("_last") + F.expr(f"interval {every}") * F.col("step")).alias(ts), "step",
        (F.col("_end.level") + F.col("step") * F.col("_end.trend")
         + F.col("_end.season")[(F.col("step") - 1) % period]).alias("yhat"))
