"""Set, ordering and layout jobs over posts, follows and actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import layout as lo
from kestrel.session import new_work_dir, read_table


def _authors(spark, d):
    return read_table(spark, d, "posts").select(F.col("author").alias("user_id"))


def _followers(spark, d):
    return read_table(spark, d, "follow_events").select(F.col("follower").alias("user_id"))


def set_intersect_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who both posted and followed, once each."""
    return lo.set_intersect_distinct(_authors(spark, tables_dir), _followers(spark, tables_dir))


def set_union_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author ids then follower ids, every occurrence kept."""
    return lo.set_union_all(_authors(spark, tables_dir), _followers(spark, tables_dir))


def set_subtract_keep_dups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author occurrences whose id never follows anyone."""
    return lo.set_subtract_keep_dups(_authors(spark, tables_dir), _followers(spark, tables_dir), "user_id")


def zip_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts by time paired place by place with posts by author."""
    posts = read_table(spark, tables_dir, "posts").select("post_id", "author", "ts")
    return lo.zip_by_position(
        posts, [F.col("ts"), F.col("post_id")], posts, [F.col("author"), F.col("post_id")], "post_id"
    )


def sorted_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts by author, newest first, with their place; written in that order."""
    posts = read_table(spark, tables_dir, "posts").select("post_id", "author", "ts")
    out = new_work_dir(spark, "sorted-posts")
    placed = lo.sorted_with_place(posts, [F.asc("author"), F.desc("ts"), F.asc("post_id")], out)
    return placed.select("pos", "post_id", "author", "ts")


def select_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The third of three contiguous slices of posts ordered by time."""
    posts = read_table(spark, tables_dir, "posts").select("post_id", "ts")
    return lo.select_slice(posts, [F.col("ts"), F.col("post_id")], 3, 2).select("pos", "post_id")


def resize_partitions(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Actions held in exactly n partitions."""
    return lo.resize_partitions(read_table(spark, tables_dir, "visit_actions"), n)


def partition_by_key(spark: SparkSession, tables_dir: str, n: int = 8) -> DataFrame:
    """Actions partitioned by session; one row per session with its partition count."""
    parted = lo.partition_by_key(read_table(spark, tables_dir, "visit_actions"), n, "session_id")
    return lo.key_partition_report(parted, "session_id")


def heaviest_user(actions: DataFrame):
    """The user id with the most action rows (ties: smallest id)."""
    top = actions.groupBy("user_id").count().orderBy(F.desc("count"), F.asc("user_id")).limit(1).collect()
    return top[0]["user_id"] if top else None


def partition_by_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the heaviest user to bucket 0, all others to bucket 1, one folder per bucket."""
    actions = read_table(spark, tables_dir, "visit_actions")
    keys = [k for k in [heaviest_user(actions)] if k is not None]
    out = new_work_dir(spark, "buckets")
    lo.write_buckets(lo.bucket_by_rule(actions, "user_id", keys), out)
    return spark.read.parquet(out).groupBy(F.col("bucket").cast("int").alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))


def group_collect_post_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post id of each author, ascending, repeats kept."""
    return lo.group_collect_sorted(read_table(spark, tables_dir, "posts"), "author", "post_id", "post_ids")
