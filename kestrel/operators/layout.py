"""Set operations, distributed row positions and partition layout.

Row positions over a global order are computed without a single-task window:
rows are range-partitioned on the order key and sorted within partitions,
each row takes its index inside its partition, and a tiny table of partition
sizes (one row per partition) gives each partition's starting offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import new_work_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition index in the low 33 bits.


def set_intersect_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct values present on both sides."""
    return a.intersect(b)


def set_union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Every value of ``a`` then every value of ``b``, repeats kept."""
    return a.unionByName(b)


def set_subtract_keep_dups(a: DataFrame, b: DataFrame, on: str) -> DataFrame:
    """Rows of ``a`` whose key equals no key of ``b``; repeats of ``a`` are kept.

    An anti join keeps left multiplicity, which neither ``subtract`` (distinct)
    nor ``exceptAll`` (multiset difference) does. Keys compare null-safely.
    """
    right = b.select(F.col(on).alias("_k")).distinct()
    return a.join(right, a[on].eqNullSafe(right["_k"]), "left_anti")


def with_position(
    df: DataFrame, order: list[Column], partitions: int | None = None, name: str = "pos", total: str | None = None
) -> DataFrame:
    """Add the 0-based place of each row in the global ``order``.

    The order must be total up to identical rows. The sort is spread over
    ``partitions`` range partitions (default: the shuffle partition count).
    With ``total``, the overall row count is added as a column of that name,
    taken from the same per-partition size table.

    The sorted rows are written once with their partition and index: places and
    partition sizes then come from one and the same choice of range boundaries.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [c for c in order]
    sorted_rows = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    mid = F.monotonically_increasing_id()
    tagged = sorted_rows.withColumn("_mid", mid).select(
        "*", F.shiftright("_mid", _LOCAL_BITS).alias("_part"), F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1).alias("_local")
    )
    path = new_work_dir(spark, "positions")
    tagged.write.parquet(path)
    tagged = spark.read.schema(tagged.schema).parquet(path)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_start"),
        F.sum("_size").over(Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_total"),
    )
    # One row per partition: the offset table is bounded by the partition count.
    placed = tagged.join(F.broadcast(offsets), "_part").withColumn(name, F.col("_start") + F.col("_local"))
    if total:
        placed = placed.withColumnRenamed("_total", total)
    return placed.drop("_mid", "_part", "_local", "_start", "_total")


def zip_by_position(left: DataFrame, left_order: list[Column], right: DataFrame, right_order: list[Column], value: str) -> DataFrame:
    """Pair the i-th ``value`` of one ordering with the i-th of another (pos 1-based)."""
    lpos = with_position(left.select(value, *[c for c in left.columns if c != value]), left_order).select(
        F.col("pos"), F.col(value).alias(f"left_{value}")
    )
    rpos = with_position(right.select(value, *[c for c in right.columns if c != value]), right_order).select(
        F.col("pos"), F.col(value).alias(f"right_{value}")
    )
    return lpos.join(rpos, "pos").select((F.col("pos") + 1).alias("pos"), f"left_{value}", f"right_{value}")


def sorted_with_place(df: DataFrame, order: list[Column], out_dir: str | None = None) -> DataFrame:
    """Globally sorted rows with their 1-based place; optionally written in that order.

    The output is dealt by ranges of places: each file holds a run of them, in
    order, and files in name order follow each other.
    """
    placed = with_position(df, order).withColumn("pos", F.col("pos") + 1)
    if out_dir is None:
        return placed
    placed.repartitionByRange("pos").sortWithinPartitions("pos").write.mode("errorifexists").parquet(out_dir)
    return df.sparkSession.read.parquet(out_dir)


def select_slice(df: DataFrame, order: list[Column], n: int = 3, index: int = 2) -> DataFrame:
    """Rows of slice ``index`` of ``n`` contiguous, nearly equal slices of the order.

    A row at 0-based place ``pos`` of ``total`` belongs to slice
    ``((pos + 1) * n - 1) div total``.
    """
    placed = with_position(df, order, total="total")
    slice_no = F.expr(f"((pos + 1) * {int(n)} - 1) div total")
    return placed.where(slice_no == index).drop("total")


def resize_partitions(df: DataFrame, n: int) -> DataFrame:
    """Hold the rows in exactly ``n`` partitions: merge without a shuffle to shrink, shuffle to grow."""
    current = df.rdd.getNumPartitions()
    if n < current:
        return df.coalesce(n)
    if n == current:
        return df
    return df.repartition(n)


def partition_by_key(df: DataFrame, n: int, key: str) -> DataFrame:
    """Rows hash-partitioned into ``n`` partitions on ``key`` (all rows of a key together)."""
    return df.repartition(n, key)


def key_partition_report(partitioned: DataFrame, key: str) -> DataFrame:
    """Per key: its row count and the number of partitions holding it (1 when co-located).

    The grouping reuses the existing hash partitioning on ``key``, so it adds
    no shuffle.
    """
    return (
        partitioned.withColumn("_p", F.spark_partition_id())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("_p").cast("int").alias("partitions"))
    )


def bucket_by_rule(df: DataFrame, column: str, keys: list, named_bucket: int = 0, default_bucket: int = 1) -> DataFrame:
    """Add ``bucket``: ``named_bucket`` for rows whose column is in ``keys``, else ``default_bucket``."""
    hit = F.col(column).isin(list(keys)) if keys else F.lit(False)
    return df.withColumn("bucket", F.when(hit, F.lit(named_bucket)).otherwise(F.lit(default_bucket)))


def write_buckets(df: DataFrame, out_dir: str) -> None:
    """Write one folder per bucket value (``bucket=0``, ``bucket=1``)."""
    df.write.mode("errorifexists").partitionBy("bucket").parquet(out_dir)


# Reference SQL (DuckDB) over views posts and follow_events.
SET_INTERSECT_DISTINCT_SQL = "SELECT author AS user_id FROM posts INTERSECT SELECT follower FROM follow_events"
SET_UNION_ALL_SQL = "SELECT author AS user_id FROM posts UNION ALL SELECT follower FROM follow_events"
SET_SUBTRACT_KEEP_DUPS_SQL = """
SELECT author AS user_id FROM posts WHERE author NOT IN (SELECT follower FROM follow_events WHERE follower IS NOT NULL)
"""
ZIP_BY_POSITION_SQL = """
SELECT l.pos, l.post_id AS left_post_id, r.post_id AS right_post_id
FROM (SELECT row_number() OVER (ORDER BY ts, post_id) AS pos, post_id FROM posts) l
JOIN (SELECT row_number() OVER (ORDER BY author, post_id) AS pos, post_id FROM posts) r USING (pos)
"""
SORTED_POSTS_SQL = """
SELECT row_number() OVER (ORDER BY author, ts DESC, post_id) AS pos, post_id, author, ts FROM posts
"""
SELECT_SLICE_SQL = """
SELECT pos, post_id FROM (
  SELECT row_number() OVER (ORDER BY ts, post_id) - 1 AS pos, post_id, count(*) OVER () AS total FROM posts
) WHERE ((pos + 1) * 3 - 1) // total = 2
"""


def group_collect_sorted(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """One row per ``key`` with every ``value`` of the group in ascending order, repeats kept.

    Repeated values are first counted per (key, value) with a partial
    aggregate, so duplicates never travel as separate rows; the list is
    rebuilt from the counts. A whole group still ends in one row, as asked,
    so a very heavy key gives a long list.
    """
    counted = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    grouped = counted.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(value, "_n"))).alias("_vals"))
    return grouped.select(key, F.flatten(F.transform("_vals", lambda s: F.array_repeat(s[value], s["_n"].cast("int")))).alias(out))


GROUP_COLLECT_POST_IDS_SQL = "SELECT author, list(post_id ORDER BY post_id) AS post_ids FROM posts GROUP BY author"
