"""Set operations, row positions and partition layout."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kestrel.operators import layout as lo
from kestrel.plans import layout_jobs as jobs
from oracle import assert_matches

CASES = [
    ("set_intersect_distinct", lo.SET_INTERSECT_DISTINCT_SQL),
    ("set_union_all", lo.SET_UNION_ALL_SQL),
    ("set_subtract_keep_dups", lo.SET_SUBTRACT_KEEP_DUPS_SQL),
    ("zip_by_position", lo.ZIP_BY_POSITION_SQL),
    ("sorted_posts", lo.SORTED_POSTS_SQL),
    ("select_slice", lo.SELECT_SLICE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, sql):
    d = request.getfixturevalue(which)
    assert_matches(getattr(jobs, name)(spark, d), sql, d)


def test_subtract_keeps_left_repeats(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (2,)], "user_id bigint")
    b = spark.createDataFrame([(2,)], "user_id bigint")
    assert sorted(r.user_id for r in lo.set_subtract_keep_dups(a, b, "user_id").collect()) == [1, 1]


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_positions_do_not_depend_on_partitioning(spark, parts):
    df = spark.range(0, 101).select((F.col("id") * 7 % 101).alias("v"))
    got = sorted((r.pos, r.v) for r in lo.with_position(df, [F.col("v")], partitions=parts).collect())
    assert got == [(i, i) for i in range(101)]


def test_slice_example(spark):
    df = spark.range(0, 11).select(F.col("id").alias("v"))
    got = sorted(r.pos for r in lo.select_slice(df, [F.col("v")], 3, 2).collect())
    assert got == [7, 8, 9, 10]


def test_resize_exact_partition_count(spark, sf_small):
    actions = spark.read.parquet(f"{sf_small}/visit_actions.parquet").repartition(6)
    small = lo.resize_partitions(actions, 2)
    big = lo.resize_partitions(actions, 9)
    assert small.rdd.getNumPartitions() == 2 and big.rdd.getNumPartitions() == 9
    assert "Exchange" not in small._jdf.queryExecution().executedPlan().toString().split("Exchange RoundRobinPartitioning(6")[0]
    assert small.count() == big.count() == actions.count()


def test_partition_by_key_colocates(spark, sf_small):
    assert jobs.partition_by_key(spark, sf_small).agg(F.max("partitions")).first()[0] == 1


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_group_collect_post_ids(spark, request, which):
    d = request.getfixturevalue(which)
    assert_matches(jobs.group_collect_post_ids(spark, d), lo.GROUP_COLLECT_POST_IDS_SQL, d)


def test_sorted_posts_are_written_in_order(spark, sf_mid, tmp_path):
    posts = spark.read.parquet(f"{sf_mid}/posts.parquet").select("post_id", "author", "ts")
    lo.sorted_with_place(posts, [F.asc("author"), F.desc("ts"), F.asc("post_id")], str(tmp_path / "out"))
    places = [p for file in sorted((tmp_path / "out").glob("part-*")) for p in pq.read_table(file).column("pos").to_pylist()]
    assert places == list(range(1, posts.count() + 1))
