"""Versioned cell store and follower feed jobs."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import cells, feed, influence, suggestions
from kestrel.operators.textlogs import lines_under
from kestrel.session import new_work_dir, read_table


def _store(spark, tables_dir, max_versions):
    return cells.apply_writes(read_table(spark, tables_dir, "cell_writes"), max_versions)


def cells_apply_writes(spark: SparkSession, tables_dir: str, max_versions: int = 1) -> DataFrame:
    """Replay the mutation log into a new store version and read it back."""
    out = new_work_dir(spark, "cells-store")
    cells.write_store(_store(spark, tables_dir, max_versions), out)
    return spark.read.parquet(out)


def heavy_row_keys(writes: DataFrame, n: int = 2) -> list[str]:
    """The ``n`` row keys with the most writes (ties: smaller key)."""
    rows = writes.groupBy("row_key").count().orderBy(F.desc("count"), "row_key").limit(n).collect()
    return [r["row_key"] for r in rows]


def cells_get(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All kept versions (up to three) of the cells of the two busiest rows; only their writes are replayed."""
    writes = read_table(spark, tables_dir, "cell_writes")
    keys = heavy_row_keys(writes)
    return cells.get_cells(cells.apply_writes(writes.where(F.col("row_key").isin(keys)), 3), keys, versions=0)


def cells_scan_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest value of every cell in the whole table."""
    return cells.scan_latest(_store(spark, tables_dir, 1))


def cells_copy_columns(spark: SparkSession, tables_dir: str, qualifiers=("name",)) -> DataFrame:
    """Copy the listed columns of any family to a new table, timestamps kept."""
    out = new_work_dir(spark, "cells-copy")
    cells.write_store(cells.copy_columns(_store(spark, tables_dir, 1), list(qualifiers)), out)
    return spark.read.parquet(out)


def cells_value_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which value each cell showed, from which write to which."""
    return cells.value_history(read_table(spark, tables_dir, "cell_writes"), 3)


def cells_load_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load tab-delimited fruit rows into a new versioned table, one cell per field."""
    lines = lines_under(read_table(spark, tables_dir, "text_lines"), "landing/fruit/")
    out = new_work_dir(spark, "cells-load")
    cells.write_store(cells.load_rows(lines, int(time.time() * 1000)), out)
    return spark.read.parquet(out)


def follow_edges_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The follower graph after all follow and unfollow actions."""
    return feed.current_edges(read_table(spark, tables_dir, "follow_events"))


def follow_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten accounts for every user to follow next; the current edges are worked out once and written."""
    path = new_work_dir(spark, "edges")
    follow_edges_current(spark, tables_dir).write.parquet(path)
    return suggestions.follow_suggestions(spark.read.schema("follower bigint, followee bigint").parquet(path), 10)


def user_influence_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account's followers and its PageRank in the current follower graph."""
    return influence.influence_rank(follow_edges_current(spark, tables_dir))


def _inbox(spark, tables_dir):
    edges = feed.current_edges(read_table(spark, tables_dir, "follow_events"))
    return feed.inbox(edges, read_table(spark, tables_dir, "posts"), 2)


def feed_inbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reader's inbox: two newest posts of every followed author."""
    return _inbox(spark, tables_dir)


def feed_inbox_maintain(spark: SparkSession, tables_dir: str, batches: int = 4) -> DataFrame:
    """Inboxes kept up to date batch by batch in time order; the final inbox."""
    return feed.maintain_inbox(
        spark, read_table(spark, tables_dir, "follow_events"), read_table(spark, tables_dir, "posts"),
        new_work_dir(spark, "feed-inbox"), batches, 2,
    )


def feed_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timelines of all readers: inbox entries with post content."""
    return feed.timeline(_inbox(spark, tables_dir), read_table(spark, tables_dir, "posts"))


def top_authors(posts: DataFrame, n: int = 3) -> list:
    """The ``n`` authors with the most posts (ties: smaller id)."""
    rows = posts.groupBy("author").count().orderBy(F.desc("count"), "author").limit(n).collect()
    return [r["author"] for r in rows]


def feed_user_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All posts of the three most prolific authors."""
    posts = read_table(spark, tables_dir, "posts")
    return feed.user_posts(posts, top_authors(posts))
