"""The whole study in one run: landed files to scored forecasts, through saved tables."""

from __future__ import annotations

import uuid
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.models import runner
from gridcast.operators import anomalies, evaluate, series
from gridcast.operators.features import _ts
from gridcast.plans.exploration import history
from gridcast.plans.hourly import read_hourly, refresh_hourly
from gridcast.plans.forecasting import arima_model, benchmark_squares, mlp_model
from gridcast.plans.ingest import merge_into_history
from gridcast.session import work_dir
from gridcast.sources.history import (read_table, table_path, write_parquet, write_report,
                                      write_series_by_day)

FIRST_HOUR, END_HOUR = "2031-11-16 00:00:00", "2031-11-23 00:00:00"
MODELS = {
    "arima_5_1_3": ("fixed_origin", arima_model((5, 1, 3))),
    "mlp_shallow": ("recursive", mlp_model((64,))),
    "mlp_deep": ("recursive", mlp_model((64, 32, 16))),
}


def _place(spark: SparkSession, data_dir: str) -> str:
    name = sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{work_dir(spark)}/gridcast/study/{name}"


def latest_study(spark: SparkSession, data_dir: str, folder: str | None = None) -> str:
    """The folder with the tables of the newest whole study of ``data_dir``, or in ``folder``.

    Its history and watch list have the names that all other jobs read, so they can take it as
    their data. They then also read its saved hourly table.
    """
    runs = spark.read.parquet(f"{folder or _place(spark, data_dir)}/runs")
    return runs.agg(F.max_by("folder", "ended")).first()[0]


def run_whole_study(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Ingest, resample, total, find anomalies, forecast a week and score; lists what was saved.

    Each run saves its tables in a new subfolder of ``folder`` (by default, one that belongs to
    ``data_dir``), and totals and performance also as CSV. :func:`latest_study` finds the newest.
    """
    base = folder or _place(spark, data_dir)
    folder = f"{base}/run-{uuid.uuid4().hex}"
    write_series_by_day(merge_into_history(spark, data_dir), table_path(folder, "square_traffic"))
    write_parquet(read_table(spark, data_dir, "watch_squares"), table_path(folder, "watch_squares"))
    facts = history(spark, folder)

    def save(name: str, df: DataFrame) -> DataFrame:
        return write_parquet(df, table_path(folder, name))

    path = table_path(folder, "square_traffic")
    refresh_hourly(spark, path)
    hourly = read_hourly(spark, path)
    values = hourly.select("square_id", "ts", "internet")
    totals = save("totals", series.ranked_totals(facts))
    write_report(totals, f"{folder}/totals_csv", ["rank"])
    found = save("anomalies", anomalies.iqr_anomalies(values))
    chosen = save("studied", series.select_series(values, benchmark_squares(spark, folder)))
    forecasts = save("forecasts", runner.run_forecasts(chosen, MODELS, FIRST_HOUR, END_HOUR))
    actual = chosen.where((F.col("ts") >= _ts(FIRST_HOUR)) & (F.col("ts") < _ts(END_HOUR)))
    scores = save("performance", evaluate.performance_table(actual, forecasts))
    write_report(scores, f"{folder}/performance_csv", ["square_id", "protocol", "rank", "model"])

    saved = {"history": facts, "hourly": hourly, "totals": totals, "anomalies": found,
             "forecasts": forecasts, "performance": scores}
    none = F.lit(None).cast("timestamp_ntz")
    parts = [df.agg(F.lit(name).alias("table_name"), F.count("*").alias("n_rows"),
                    F.count_distinct("square_id").alias("n_squares"),
                    (F.min("ts") if "ts" in df.columns else none).alias("first_ts"),
                    (F.max("ts") if "ts" in df.columns else none).alias("last_ts"))
             for name, df in saved.items()]
    listing = parts[0]
    for part in parts[1:]:
        listing = listing.unionByName(part)
    listing = save("saved_tables", listing)
    # Last, so that only whole runs are found.
    (spark.createDataFrame([(folder,)], "folder string").withColumn("ended", F.current_timestamp())
     .coalesce(1).write.mode("append").parquet(f"{base}/runs"))
    return listing
