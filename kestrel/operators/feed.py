"""Follower feed: current follow edges, inboxes, timelines and incremental upkeep.

An inbox holds, for every current edge (reader follows author), the author's
``keep`` newest posts. Posts are cut to the newest ``keep`` per author before
they fan out to followers, so a heavily followed author costs edges x keep
rows, never edges x posts. The fan-out join on author is the one place a hot
author concentrates work; adaptive execution splits skewed join partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.sources.changes import ChangeLog


def distinct_posts(posts: DataFrame) -> DataFrame:
    """One row per post id (repeated rows of a post are copies)."""
    return posts.dropDuplicates(["post_id"])


def event_order(action: str = "action", ts: str = "ts"):
    """Events as one sortable long: microseconds * 2, plus 1 for an unfollow.

    The largest code per edge is its last event (an unfollow after a follow
    at the same time), and an even code means that event is a follow. A
    long keeps the per-edge maximum a hash aggregate with map-side combining.
    """
    return F.unix_micros(F.col(ts)) * 2 + (F.col(action) == "unfollow").cast("long")


def current_edges(follow_events: DataFrame) -> DataFrame:
    """Edges whose last event is a follow; at equal times an unfollow comes after a follow."""
    last = follow_events.groupBy("follower", "followee").agg(F.max(event_order()).alias("last"))
    return last.where(F.col("last") % 2 == 0).select("follower", "followee")


def newest_posts(posts: DataFrame, keep: int = 2) -> DataFrame:
    """Each author's ``keep`` newest posts by ts, then post id, descending."""
    w = Window.partitionBy("author").orderBy(F.desc("ts"), F.desc("post_id"))
    return (
        distinct_posts(posts)
        .select("post_id", "author", "ts")
        .withColumn("_n", F.row_number().over(w))
        .where(F.col("_n") <= keep)
        .drop("_n")
    )


def inbox(edges: DataFrame, posts: DataFrame, keep: int = 2) -> DataFrame:
    """Inbox entries (reader, author, post_id, ts) for the given edges."""
    top = newest_posts(posts, keep)
    return edges.join(top, edges["followee"] == top["author"]).select(
        F.col("follower").alias("reader"), "author", "post_id", "ts"
    )


def timeline(inbox_rows: DataFrame, posts: DataFrame, readers: list | None = None) -> DataFrame:
    """Inbox entries resolved to post content, for some readers or all.

    Presented per reader, by author, newest first.
    """
    rows = inbox_rows if readers is None else inbox_rows.where(F.col("reader").isin(list(readers)))
    content = distinct_posts(posts).select("post_id", "content")
    return (
        rows.join(content, "post_id")
        .select("reader", "author", "post_id", "ts", "content")
        .sortWithinPartitions("reader", "author", F.desc("ts"))
    )


def user_posts(posts: DataFrame, authors: list) -> DataFrame:
    """All posts of the given authors, matched exactly, once per post id."""
    return distinct_posts(posts.where(F.col("author").isin(list(authors)))).select("post_id", "author", "ts", "content")


def _newest_per_author(posts: DataFrame, keep: int) -> DataFrame:
    """(author, posts): an array of each author's ``keep`` newest posts."""
    return newest_posts(posts, keep).groupBy("author").agg(F.collect_list(F.struct("post_id", "ts")).alias("posts"))


def maintain_inbox(
    spark: SparkSession, follow_events: DataFrame, posts: DataFrame, out_dir: str, batches: int = 4, keep: int = 2, snapshot_every: int = 16
) -> DataFrame:
    """Apply events and posts in time order, ``batches`` time slices at a time.

    Edges, each author's newest posts, and inboxes are kept as change logs under
    ``out_dir``. A batch reads its own events and posts and writes what they
    change: edges that were followed or left, authors who posted, and the inbox
    entries of those edges and of those authors' followers. The final inbox equals
    ``inbox`` over everything, whatever the boundaries.
    """
    posts = posts.select("post_id", "author", "ts")
    lo, hi = follow_events.select("ts").unionByName(posts.select("ts")).agg(F.min("ts"), F.max("ts")).first()
    post_list = "posts array<struct<post_id: bigint, ts: timestamp>>"
    edges = ChangeLog(spark, f"{out_dir}/edges", "follower bigint, followee bigint", "", snapshot_every)
    newest = ChangeLog(spark, f"{out_dir}/newest", "author bigint", post_list, snapshot_every)
    entries = ChangeLog(spark, f"{out_dir}/inbox", "reader bigint, author bigint", post_list, snapshot_every)
    for batch in range(batches if lo is not None else 0):
        in_batch = F.lit(True) if batch == batches - 1 else F.col("ts") <= F.lit(lo + (hi - lo) / batches * (batch + 1))
        if batch:
            in_batch = in_batch & (F.col("ts") > F.lit(lo + (hi - lo) / batches * batch))

        last = follow_events.where(in_batch).groupBy("follower", "followee").agg(F.max(event_order()).alias("last"))
        turned = edges.write(batch, last.withColumn("gone", F.col("last") % 2 == 1))

        new = posts.where(in_batch)
        before = newest.read(before_any=batch == 0).join(new.select("author").distinct(), "author", "left_semi")
        known = before.select("author", F.explode("posts").alias("p")).select("p.post_id", "author", "p.ts")
        wrote = newest.write(batch, _newest_per_author(known.unionByName(new), keep).withColumn("gone", F.lit(False)))

        fanned = edges.read().withColumnRenamed("followee", "author").join(wrote, "author").select("follower", "author", "posts")
        begun = turned.where("NOT gone").withColumnRenamed("followee", "author").drop("gone")
        filled = begun.join(wrote.select("author"), "author", "left_anti").join(newest.read(), "author").select("follower", "author", "posts")
        left = turned.where("gone").select("follower", F.col("followee").alias("author"), F.lit(None).alias("posts"), "gone")
        changes = fanned.unionByName(filled).withColumn("gone", F.lit(False)).unionByName(left)
        entries.write(batch, changes.withColumnRenamed("follower", "reader"))
    inboxes = entries.read(before_any=lo is None)
    return inboxes.select("reader", "author", F.explode("posts").alias("p")).select("reader", "author", "p.post_id", "p.ts")
