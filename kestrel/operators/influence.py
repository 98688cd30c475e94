"""How influential accounts are: PageRank over the follower graph.

Each round every account shares its influence among those it follows. An account
that follows very many is cut into slices, so that no task holds all its edges;
what a heavily followed account receives is summed up in each task first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import new_work_dir

MOST_CUT_ACCOUNTS = 10_000
FOLLOWS_PER_SLICE = 100_000


def _accounts(edges: DataFrame, per_slice: int) -> DataFrame:
    """(account, followers, follows, slices) of every account with an edge."""
    ends = F.array(
        F.struct(F.col("followee").alias("account"), F.lit(1).alias("followers"), F.lit(0).alias("follows")),
        F.struct(F.col("follower").alias("account"), F.lit(0).alias("followers"), F.lit(1).alias("follows")),
    )
    counted = edges.select(F.explode(ends).alias("e")).groupBy("e.account").agg(
        F.sum("e.followers").alias("followers"), F.sum("e.follows").alias("follows")
    )
    return counted.withColumn("slices", F.greatest(F.ceil(F.col("follows") / per_slice), F.lit(1)).cast("int"))


def influence_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001, follows_per_slice: int = FOLLOWS_PER_SLICE
) -> DataFrame:
    """Followers and influence of every account with an edge to or from another; influence sums to 1.

    ``edges`` (follower, followee) are distinct; edges from an account to itself
    are ignored. Accounts that follow nobody share their influence among all.

    Every value is within ``tolerance`` of the exact one, relatively. One round
    shrinks the summed error by ``damping`` at least, so the error that is left is
    at most damping / (1 - damping) times the last round's change; no account has
    less than (1 - damping) / n. Rounds go on until the first is below
    ``tolerance`` of the second. Each round is written to the shared work folder,
    which keeps plans short and lets lost executors' work be read again.
    """
    spark = edges.sparkSession
    work = new_work_dir(spark, "influence")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{work}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{work}/{name}")

    edges = stored(edges.where("follower <> followee").select("follower", "followee"), "edges")
    # Slices grow with the graph, which bounds the number of cut accounts and so the broadcast table of them.
    accounts = stored(_accounts(edges, max(follows_per_slice, edges.count() // MOST_CUT_ACCOUNTS)), "accounts")
    n = accounts.count()
    if n == 0:
        return accounts.select("account", "followers", F.lit(0.0).alias("influence"))

    cut = F.broadcast(accounts.where("slices > 1").select(F.col("account").alias("follower"), "slices"))
    slice_of = F.pmod(F.xxhash64("followee"), F.coalesce("slices", F.lit(1))).cast("int")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = edges.join(cut, "follower", "left").select("follower", slice_of.alias("slice"), "followee")
    # Kept where the rounds need them, so that only influence is shuffled from then on.
    placed = placed.repartition(tasks, "follower", "slice").sortWithinPartitions("follower", "slice").persist()

    idle = F.when(F.col("follows") == 0, F.col("influence")).otherwise(0.0)
    ranks = accounts.withColumn("influence", F.lit(1.0 / n))
    shared, change, number = ranks.agg(F.sum(idle)).first()[0], float("inf"), 0
    while change * damping / (1 - damping) > tolerance * (1 - damping) / n:
        givers = ranks.where("follows > 0").select(
            F.col("account").alias("follower"),
            (F.col("influence") / F.col("follows")).alias("share"),
            F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"),
        )
        received = placed.join(givers, ["follower", "slice"]).groupBy(F.col("followee").alias("account")).agg(F.sum("share").alias("received"))
        influence = F.lit((1 - damping + damping * shared) / n) + damping * F.coalesce("received", F.lit(0.0))
        following = ranks.join(received, "account", "left").select(
            *accounts.columns, influence.alias("influence"), F.abs(influence - F.col("influence")).alias("change")
        )
        ranks = stored(following, f"round={number}")
        shared, change = ranks.agg(F.sum(idle), F.sum("change")).first()
        number += 1
    placed.unpersist()
    return ranks.select("account", "followers", "influence")
