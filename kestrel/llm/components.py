"""Connected components of a graph given as links, each named by its smallest member."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import new_work_dir


def smallest_reachable(links: DataFrame) -> DataFrame:
    """`id` and `component` of every node of `links` (`a`, `b`).

    Each round takes the smallest name among a node's neighbours and then that
    node's own name, so names travel exponentially far. Rounds are written to the
    shared folder, which cuts their lineage; the links never leave the cluster.
    """
    spark, path = links.sparkSession, new_work_dir(links.sparkSession, "components")
    both = links.select("a", "b").unionAll(links.select("b", "a")).distinct()
    both.write.parquet(f"{path}/links")
    both = spark.read.schema("a bigint, b bigint").parquet(f"{path}/links")
    names = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
    turn = 0
    while True:
        names.write.parquet(f"{path}/{turn}")
        old = spark.read.schema("id bigint, component bigint").parquet(f"{path}/{turn}")
        near = both.join(old.withColumnRenamed("id", "b"), "b").select(F.col("a").alias("id"), "component")
        near = near.unionAll(old).groupBy("id").agg(F.min("component").alias("component"))
        named = old.select(F.col("id").alias("component"), F.col("component").alias("next"))
        names = near.join(named, "component").select("id", F.least("component", "next").alias("component"))
        turn += 1
        names.write.parquet(f"{path}/{turn}")
        names = spark.read.schema("id bigint, component bigint").parquet(f"{path}/{turn}")
        changed = names.join(old.withColumnRenamed("component", "before"), "id").where("component <> before")
        if changed.isEmpty():
            return names
        turn += 1
