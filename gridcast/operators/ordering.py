"""Global ordering helpers that never pull a whole table into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank",
                      partitions: int | None = None) -> DataFrame:
    """Dense 1-based position of every row in a total ``order``.

    A plain ``row_number().over(Window.orderBy(..))`` moves every row into a
    single task. Instead the rows are range-partitioned and sorted, each row
    gets its position inside its partition, and a table of per-partition counts
    (one row per partition, so bounded by the partition count) supplies the
    offsets through a broadcast join. ``order`` must be a total order.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = ranged.withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    out = (ranged.join(F.broadcast(offsets), "_pid")
           .withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_pos") + 1).cast("int")))
    return out.drop("_pid", "_mid", "_pos", "_off")
