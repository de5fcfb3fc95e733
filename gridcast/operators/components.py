"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.session import run_dir
from gridcast.sources.history import write_parquet


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a`` and ``b``, bigint).

    ``component`` is the smallest node that links reach. In each step every node joins its
    first neighbour and the links are drawn between what they have joined, until none is
    left. "First" is the smallest id and a new random order in turn: the one ends stars at
    once, the other keeps long chains short. Each step is written to the shared work folder,
    so the plan stays small and a lost executor costs one step at most.
    """
    spark = links.sparkSession
    folder, steps = run_dir(spark, "components"), 0
    now = write_parquet(links.where("a != b").distinct(), f"{folder}/links0")
    while not now.isEmpty():
        rank = ((lambda c: F.xxhash64(c, F.lit(steps))) if steps % 2 else F.col)
        both = now.select("a", "b").union(now.select("b", "a"))
        first = F.least(F.min(F.struct(rank("b").alias("r"), F.col("b").alias("v"))),
                        F.struct(rank("a").alias("r"), F.col("a").alias("v")))
        joined = write_parquet(both.groupBy("a").agg(first["v"].alias("to")), f"{folder}/joined{steps}")
        left = (now.join(joined.toDF("a", "to_a"), "a").join(joined.toDF("b", "to_b"), "b")
                .where("to_a != to_b").select(F.least("to_a", "to_b").alias("a"),
                                              F.greatest("to_a", "to_b").alias("b")))
        steps += 1
        now = write_parquet(left.distinct(), f"{folder}/links{steps}")
    if not steps:
        return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    ends = spark.read.parquet(f"{folder}/joined{steps - 1}").toDF("node", "end")
    for step in range(steps - 2, -1, -1):
        joined = spark.read.parquet(f"{folder}/joined{step}").toDF("node", "to")
        ends = (joined.join(ends.toDF("to", "end"), "to", "left")
                .select("node", F.coalesce("end", "to").alias("end")))
    least = ends.groupBy("end").agg(F.min("node").alias("component"))
    return ends.join(write_parquet(least, f"{folder}/least"), "end").select("node", "component")
