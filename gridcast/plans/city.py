"""Jobs that see the city as a whole: events over neighbouring squares, and kinds of area."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.columns import clean_value, weekday_monday0
from gridcast.operators.anomalies import iqr_anomalies
from gridcast.operators.components import connected_components
from gridcast.operators.ordering import global_row_number
from gridcast.plans.exploration import history, hourly
from gridcast.session import run_dir
from gridcast.sources.history import write_parquet

GRID = 100  # squares along each side of the city


# --- events -----------------------------------------------------------------------------
def join_events(busy: DataFrame) -> DataFrame:
    """Busy hours ``square_id, ts, internet, upper_fence`` joined into events.

    A busy hour is linked to those of the same and the eight squares around it, up to an hour
    apart. Its number orders busy hours by time, then square, so the smallest number of an
    event tells where it began. Each looks only at half of its neighbours; the others find it.
    """
    spark = busy.sparkSession
    cells = GRID * GRID
    hour = F.timestamp_diff("HOUR", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("ts"))
    busy = write_parquet(
        busy.where((F.col("square_id") >= 0) & (F.col("square_id") < cells))
        .withColumn("node", hour * cells + F.col("square_id")),
        f"{run_dir(spark, 'events')}/busy")
    steps = [s for s in product((-1, 0, 1), repeat=3) if s > (0, 0, 0)]
    near = F.explode(F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in
                                          zip(("h", "row", "col"), s, strict=True)])
                               for s in steps]))
    row = F.floor(F.col("square_id") / GRID) + F.col("near.row")
    col = F.col("square_id") % GRID + F.col("near.col")
    links = (busy.select("node", "square_id", near.alias("near"))
             .where(row.between(0, GRID - 1) & col.between(0, GRID - 1))
             .select(F.col("node").alias("a"),
                     (F.col("node") + F.col("near.h") * cells + F.col("near.row") * GRID
                      + F.col("near.col")).alias("b"))
             .join(busy.select(F.col("node").alias("b")), "b", "left_semi").select("a", "b"))
    event = F.coalesce("component", "node")
    peak = F.min(F.struct((-F.col("internet")).alias("low"), "ts", "square_id"))
    first = F.min(F.struct("ts", "square_id"))
    return (busy.join(connected_components(links), "node", "left").groupBy(event.alias("event"))
            .agg(first.alias("first"), F.max("ts").alias("end_ts"),
                 F.count_distinct("square_id").alias("n_squares"), F.count("*").alias("n_rows"),
                 peak.alias("peak"), F.sum(F.col("internet") - F.col("upper_fence")).alias("excess"))
            .select(F.col("first.ts").alias("start_ts"),
                    F.col("first.square_id").alias("first_square"), "end_ts", "n_squares", "n_rows",
                    F.col("peak.ts").alias("peak_ts"), F.col("peak.square_id").alias("peak_square"),
                    (-F.col("peak.low")).alias("peak"), "excess"))


def city_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells of unusually high traffic in neighbouring squares: where, when and how much."""
    return join_events(iqr_anomalies(hourly(spark, data_dir)).where("internet > upper_fence"))


# --- kinds of area ----------------------------------------------------------------------
def day_profiles(facts: DataFrame) -> DataFrame:
    """``square_id, profile``: mean traffic by hour, weekdays then weekend, as shares of its mean.

    ``profile`` is null where one of the 48 hours has no value or all traffic is 0.
    """
    v = clean_value("internet")
    slot = F.hour("ts") + F.when(weekday_monday0("ts") >= 5, 24).otherwise(0)
    by_hour = facts.groupBy("square_id", slot.alias("slot")).agg(F.avg(v).alias("mean"))
    means = by_hour.groupBy("square_id").agg(
        F.count("mean").alias("n"), F.avg("mean").alias("level"),
        F.transform(F.sort_array(F.collect_list(F.struct("slot", "mean"))),
                    lambda x: x["mean"]).alias("means"))
    # Rounded, so that profiles differing only by the traffic level are the same.
    shares = F.transform("means", lambda x: F.round(x / F.col("level"), 9))
    return means.select("square_id", F.when((F.col("n") == 48) & (F.col("level") != 0), shares)
                        .alias("profile"))


def _distance(a: Column, b: Column) -> Column:
    squares = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))


def group_profiles(profiles: DataFrame, k: int = 5, slack: float = 0.01) -> DataFrame:
    """``square_id, label, distance``: ``k`` groups of alike profiles, by Lloyd's iteration.

    Starts from profiles far from each other, and ends when none is more than ``slack`` farther
    from its own group's centre than from another's. Only the ``k`` centres leave the executors.
    """
    def far(centres: list) -> tuple:
        """The profile farthest from its nearest centre, and how far it is."""
        near = F.array_min(F.array(*[_distance(F.col("profile"), F.lit(c)) for c in centres]))
        return tuple(profiles.select(near.alias("d"), "profile")
                     .orderBy(F.desc("d"), "profile").first())[::-1]

    start = profiles.select(F.min("profile")).first()[0]
    if start is None:
        return profiles.select("square_id", F.lit(0).alias("label"), F.lit(0.0).alias("distance"))
    centres = [start]
    while len(centres) < k and (found := far(centres))[1] > 0:
        centres.append(found[0])
    while True:
        apart = F.array(*[_distance(F.col("profile"), F.lit(c)) for c in centres])
        dealt = profiles.select("square_id", "profile", apart.alias("apart")).withColumn(
            "label", (F.array_position("apart", F.array_min("apart")) - 1).cast("int"))
        means = {r["label"]: list(r["centre"]) for r in dealt.groupBy("label").agg(
            F.array(*[F.avg(F.get("profile", F.lit(i))) for i in range(len(start))])
            .alias("centre")).collect()}
        if len(means) < len(centres):  # a group ran empty: begin it anew
            kept = list(means.values())
            while len(kept) < len(centres):
                kept.append(far(kept)[0])
            centres = kept
            continue
        centres = [means[i] for i in range(len(centres))]
        now = F.array(*[_distance(F.col("profile"), F.lit(c)) for c in centres])
        placed = dealt.select("square_id", "label", now.alias("now")).select(
            "square_id", "label", F.get("now", F.col("label")).alias("distance"),
            F.array_min("now").alias("least"))
        if placed.where(F.col("distance") > (1 + slack) * F.col("least") + 1e-9).isEmpty():
            return placed.select("square_id", "label", "distance")


def group_squares_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squares grouped by the shape of their day, which tells offices from homes and nightlife."""
    profiles = write_parquet(day_profiles(history(spark, data_dir)),
                             f"{run_dir(spark, 'group_squares_by_profile')}/profiles")
    placed = group_profiles(profiles.where("profile IS NOT NULL"))
    sizes = global_row_number(placed.groupBy("label").agg(F.count("*").alias("n_members")),
                              [F.desc("n_members"), F.asc("label")], "group_no")
    return (profiles.select("square_id").join(placed.join(sizes, "label"), "square_id", "left")
            .select("square_id", F.col("group_no").cast("int").alias("group_no"), "n_members",
                    "distance"))
