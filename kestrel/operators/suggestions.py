"""Whom to follow next: accounts that the accounts a reader follows follow themselves.

A suggestion is a two-step path reader -> friend -> candidate. An account with
many followers lies on as many paths as it has followers times the accounts it
follows, so its followers are cut into slices, each joined by a task of its own.
Every path counts; none is sampled or capped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MOST_CUT_ACCOUNTS = 10_000
FOLLOWERS_PER_SLICE = 100_000


def two_step_paths(edges: DataFrame, followers_per_slice: int = FOLLOWERS_PER_SLICE) -> DataFrame:
    """Every (reader, candidate) with a friend between them, once per friend.

    ``edges`` (follower, followee) are distinct and cheap to read again. Accounts
    with more followers than a slice holds are cut; slices grow with the graph so
    that at most 10,000 accounts are, which bounds the broadcast table of them.
    """
    followers = edges.groupBy("followee").agg(F.count(F.lit(1)).alias("n"))
    per_slice = max(followers_per_slice, edges.count() // MOST_CUT_ACCOUNTS)
    slices = followers.where(F.col("n") > per_slice).select(
        F.col("followee").alias("friend"), F.ceil(F.col("n") / per_slice).cast("int").alias("slices")
    )
    count = F.coalesce("slices", F.lit(1))
    first = edges.select(F.col("follower").alias("reader"), F.col("followee").alias("friend")).join(F.broadcast(slices), "friend", "left")
    first = first.select("reader", "friend", F.pmod(F.xxhash64("reader"), count).cast("int").alias("slice"))
    second = edges.select(F.col("follower").alias("friend"), F.col("followee").alias("candidate")).join(F.broadcast(slices), "friend", "left")
    second = second.select("friend", "candidate", F.explode(F.sequence(F.lit(0), count - 1)).alias("slice"))
    return first.join(second, ["friend", "slice"]).where(F.col("reader") != F.col("candidate")).select("reader", "candidate")


def follow_suggestions(edges: DataFrame, k: int = 10, followers_per_slice: int = FOLLOWERS_PER_SLICE) -> DataFrame:
    """Each reader's ``k`` candidates with the most friends in common, ties to the smaller id.

    Candidates are neither the reader nor accounts the reader follows already.
    """
    common = two_step_paths(edges, followers_per_slice).groupBy("reader", "candidate").agg(F.count(F.lit(1)).alias("common"))
    followed = edges.select(F.col("follower").alias("reader"), F.col("followee").alias("candidate"))
    w = Window.partitionBy("reader").orderBy(F.desc("common"), "candidate")
    new = common.join(followed, ["reader", "candidate"], "left_anti")
    return new.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


# Reference SQL (DuckDB) over a view named follow_events.
FOLLOW_SUGGESTIONS_SQL = """
WITH last AS (SELECT follower, followee, arg_max(action, (ts, action = 'unfollow')) AS action FROM follow_events GROUP BY ALL),
e AS (SELECT follower, followee FROM last WHERE action = 'follow'),
c AS (SELECT a.follower AS reader, b.followee AS candidate, count(*) AS common
      FROM e a JOIN e b ON a.followee = b.follower WHERE a.follower <> b.followee GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY reader ORDER BY common DESC, candidate) AS INTEGER) AS rank
      FROM c WHERE NOT EXISTS (FROM e WHERE e.follower = c.reader AND e.followee = c.candidate))
SELECT reader, candidate, common, rank FROM r WHERE rank <= 10
"""
