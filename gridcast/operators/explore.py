"""Exploration operators: calendar profiles, grid, distributions, quality and previews.

Each returns the table behind one of the exploration figures or reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.columns import bin_index, clean_value, hash_fraction, weekday_monday0
from gridcast.operators.series import KEY, TS, VALUE, series_totals


def hourly_profile(facts: DataFrame, ts: str = TS, value: str = VALUE) -> DataFrame:
    """Mean raw value by hour of day over all keys; hours without values absent."""
    v = clean_value(value)
    return (facts.groupBy(F.hour(ts).alias("hour"))
            .agg(F.avg(v).alias("mean_internet"), F.count(v).alias("n"))
            .where(F.col("n") > 0))


def weekend_profile(facts: DataFrame, ts: str = TS, value: str = VALUE) -> DataFrame:
    """:func:`hourly_profile` split into weekdays and Saturday/Sunday."""
    v = clean_value(value)
    return (facts.groupBy((weekday_monday0(ts) >= 5).alias("is_weekend"), F.hour(ts).alias("hour"))
            .agg(F.avg(v).alias("mean_internet"), F.count(v).alias("n"))
            .where(F.col("n") > 0))


def spatial_grid(totals: DataFrame, size: int = 100, base: int = 0, key: str = KEY) -> DataFrame:
    """Totals laid out on a ``size`` x ``size`` grid, one row per cell.

    Cell of an id is ``((id - base) div size, (id - base) mod size)``; ids
    outside the grid are dropped and cells without a total get 0. The cell
    table is generated by ``spark.range`` and has exactly ``size^2`` rows.
    """
    spark = totals.sparkSession
    cells = spark.range(size * size).select((F.col("id") + base).alias(key))
    inside = totals.where((F.col(key) >= base) & (F.col(key) < base + size * size))
    return (cells.join(inside, key, "left")
            .select(((F.col(key) - base) / size).cast("int").alias("grid_row"),
                    ((F.col(key) - base) % size).cast("int").alias("grid_col"),
                    F.col(key).cast("bigint").alias(key),
                    F.coalesce("total", F.lit(0.0)).alias("total")))


def density_histogram(df: DataFrame, col: str = "total", bins: int = 50,
                      log: bool = False) -> DataFrame:
    """Equal-width density histogram of ``col``, empty bins included.

    ``log`` bins ``ln(1 + x)``. The range comes from one aggregate (minimum,
    maximum and count, combined map-side) whose three numbers become literals
    of the binning plan; a constant column spans +/- 0.5, the last bin is
    closed, and density = count / (N * width).
    """
    spark = df.sparkSession
    x = F.log1p(F.col(col)) if log else F.col(col)
    xs = df.select(x.alias("x"))
    lo0, hi0, n_all = xs.agg(F.min("x"), F.max("x"), F.count("x")).first()
    if n_all == 0:
        return spark.createDataFrame([], "bin int, bin_lo double, bin_hi double, n bigint, "
                                         "density double")
    if lo0 == hi0:
        lo0, hi0 = lo0 - 0.5, hi0 + 0.5
    lo, width = F.lit(float(lo0)), F.lit((float(hi0) - float(lo0)) / bins)
    counts = (xs.where(F.col("x").isNotNull())
              .groupBy(bin_index(F.col("x"), lo, width, bins).alias("bin"))
              .agg(F.count(F.lit(1)).alias("n")))
    return (spark.range(bins).select(F.col("id").cast("int").alias("bin"))
            .join(counts, "bin", "left")
            .select("bin",
                    (lo + F.col("bin") * width).alias("bin_lo"),
                    (lo + F.col("bin") * width + width).alias("bin_hi"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
            .withColumn("density", F.col("n") / (n_all * width)))


def distribution_summary(df: DataFrame, col: str = "total") -> DataFrame:
    """Count, mean, sample standard deviation and population skewness of ``col``."""
    return df.agg(F.count(col).alias("n"), F.avg(col).alias("mean"),
                  F.stddev_samp(col).alias("stddev"), F.skewness(col).alias("skewness"))


def quality_report(facts: DataFrame, key: str = KEY, ts: str = TS, value: str = VALUE) -> DataFrame:
    """One-row summary: rows, keys, time range, days spanned and missing counts.

    days = floor((last - first) / 24 h) + 1.
    """
    v = F.col(value)
    out = facts.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(key).alias("n_squares"),
        F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"),
        F.count_if(F.col(key).isNull()).alias("null_square"),
        F.count_if(v.isNull() | F.isnan(v)).alias("null_internet"))
    days = (F.floor(F.timestamp_diff("SECOND", F.col("first_ts"), F.col("last_ts")) / 86400) + 1)
    return out.select("n_rows", "n_squares", "first_ts", "last_ts", days.cast("int").alias("days"),
                      F.col("null_square").cast("bigint").alias("null_square"),
                      F.col("null_internet").cast("bigint").alias("null_internet"))


def series_completeness(facts: DataFrame, step_seconds: int = 600, key: str = KEY, ts: str = TS,
                        value: str = VALUE) -> DataFrame:
    """Per key: expected slots on a fixed step, rows, missing values and longest gap.

    The gap between consecutive rows comes from ``lag`` over a window
    partitioned by key, so each key's rows are sorted inside its own task.
    """
    w = Window.partitionBy(key).orderBy(ts)
    gaps = facts.select(
        key, ts, F.col(value),
        (F.timestamp_diff("SECOND", F.lag(ts).over(w), F.col(ts)) / step_seconds - 1).alias("_gap"))
    v = F.col(value)
    agg = gaps.groupBy(key).agg(
        F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(v.isNull() | F.isnan(v)).cast("bigint").alias("missing_values"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("bigint").alias("longest_gap"))
    expected = (F.timestamp_diff("SECOND", F.col("first_ts"), F.col("last_ts")) / step_seconds + 1)
    return agg.select(key, "first_ts", "last_ts", expected.cast("bigint").alias("expected"),
                      "n_rows", "missing_values",
                      (expected.cast("bigint") - F.col("n_rows")).alias("missing_slots"),
                      "longest_gap")


def series_head(facts: DataFrame, n: int = 10, key: str = KEY, ts: str = TS) -> DataFrame:
    """The ``n`` earliest rows of every key with ``row_num`` from 1.

    ``row_number`` with a ``<= n`` filter plans a per-key group limit, so each
    task keeps at most ``n`` rows per key before the shuffle.
    """
    w = Window.partitionBy(key).orderBy(ts)
    return (facts.withColumn("row_num", F.row_number().over(w))
            .where(F.col("row_num") <= n))


def first_n_days(facts: DataFrame, n: int = 14, key: str = KEY, ts: str = TS,
                 value: str = VALUE) -> DataFrame:
    """Per key, its first ``n`` dates with data: row count and peak value.

    Rows are first reduced to one per (key, day), then ranked within the key.
    """
    daily = (facts.groupBy(key, F.to_date(ts).alias("day"))
             .agg(F.count(F.lit(1)).alias("n_rows"), F.max(clean_value(value)).alias("max_internet")))
    w = Window.partitionBy(key).orderBy("day")
    return (daily.withColumn("day_num", F.row_number().over(w))
            .where(F.col("day_num") <= n)
            .select(key, "day_num", "day", "n_rows", "max_internet"))


def approx_distinct_daily(facts: DataFrame, rsd: float = 0.01, key: str = KEY,
                          ts: str = TS) -> DataFrame:
    """HyperLogLog++ estimate of distinct keys per calendar day."""
    return (facts.groupBy(F.to_date(ts).alias("day"))
            .agg(F.approx_count_distinct(key, rsd).cast("bigint").alias("n_squares")))


def approx_quantiles(facts: DataFrame, probs=(0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99),
                     accuracy: int = 10000, value: str = VALUE) -> DataFrame:
    """Approximate quantiles of all non-missing values, rank error <= n / accuracy."""
    probs = [float(p) for p in probs]
    q = facts.agg(F.percentile_approx(clean_value(value), probs, accuracy).alias("_q"))
    return q.select(F.posexplode("_q").alias("_i", "value")).select(
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1).alias("p"), "value")


def sample_rows(facts: DataFrame, frac: float = 0.01, seed: int = 42, key: str = KEY,
                ts: str = TS) -> DataFrame:
    """Repeatable sample: a row is kept when a seeded hash of its key is below ``frac``.

    The decision depends only on ``(key, ts)`` and the seed, so any partitioning
    or file order gives the same rows; the size is binomial around ``frac * n``.
    """
    return facts.where(hash_fraction(seed, key, ts) < frac)


def check_required(facts: DataFrame, ids: DataFrame, key: str = KEY,
                   value: str = VALUE) -> DataFrame:
    """For each distinct required key: present in the facts or not, and its total."""
    wanted = ids.select(key).where(F.col(key).isNotNull()).distinct()
    found = series_totals(facts.join(wanted, key, "left_semi"), key, value)
    return (wanted.join(found, key, "left")
            .select(key, F.col("total").isNotNull().alias("present"), "total"))


def neighbourhood_totals(grid: DataFrame, radius: int = 1, size: int = 100) -> DataFrame:
    """Each grid cell's total summed over the (2r+1) x (2r+1) cells around it.

    Every cell is sent to each neighbour position by exploding a fixed list of
    offsets (so the work is (2r+1)^2 rows per cell, never a join of the grid
    with itself), then summed per target cell; cells at the edge have fewer
    neighbours. Input columns: grid_row, grid_col, square_id, total, on a
    ``size`` x ``size`` grid.
    """
    offsets = F.array(*[F.struct(F.lit(dr).alias("dr"), F.lit(dc).alias("dc"))
                        for dr in range(-radius, radius + 1) for dc in range(-radius, radius + 1)])
    size_r = size_c = size
    spread = grid.select("total", "grid_row", "grid_col", F.explode(offsets).alias("o")).select(
        (F.col("grid_row") + F.col("o.dr")).alias("grid_row"),
        (F.col("grid_col") + F.col("o.dc")).alias("grid_col"), "total")
    inside = spread.where((F.col("grid_row") >= 0) & (F.col("grid_row") < size_r)
                          & (F.col("grid_col") >= 0) & (F.col("grid_col") < size_c))
    agg = inside.groupBy("grid_row", "grid_col").agg(
        F.sum("total").alias("neighbourhood_total"), F.count(F.lit(1)).alias("n_cells"))
    return (grid.join(agg, ["grid_row", "grid_col"])
            .select("grid_row", "grid_col", "square_id", "total", "neighbourhood_total",
                    "n_cells", (F.col("neighbourhood_total") / F.col("n_cells"))
                    .alias("neighbourhood_mean")))
