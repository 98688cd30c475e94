"""Array and map helpers, the broadcast lookup with a default, and SQL over views."""

from __future__ import annotations

from pyspark.sql import functions as F

from kestrel.functions import collections as col
from kestrel.operators.joins import lookup_default
from kestrel.plans.enrichment_jobs import area_top_products
from kestrel.plans.sql_reports import area_top_products_sql
from oracle import rows_of, same_multiset


def test_array_helpers(spark):
    df = spark.createDataFrame([([1, 2, 3], [10, 20]), ([5], [])], "a array<bigint>, b array<bigint>")
    r = df.select(
        col.adjacent_pairs(F.col("a")).alias("pairs"),
        col.zip_shortest(F.col("a"), F.col("b")).alias("z"),
        col.running_fold(F.col("a"), F.lit(0).cast("bigint"), lambda acc, x: acc + x).alias("scan"),
    ).collect()
    assert [tuple(p) for p in r[0].pairs] == [(1, 2), (2, 3)] and r[1].pairs == []
    assert [tuple(p) for p in r[0].z] == [(1, 10), (2, 20)] and r[1].z == []
    assert r[0].scan == [0, 1, 3, 6] and r[1].scan == [0, 5]


def test_map_helpers(spark):
    df = spark.createDataFrame([({"a": 1, "b": 2}, {"b": 5, "c": 1})], "m map<string,int>, n map<string,int>")
    r = df.select(
        col.get_or_default(F.col("m"), "z", 0).alias("g"),
        col.put(F.col("m"), "a", 9).alias("p"),
        col.remove(F.col("m"), "a").alias("r"),
        col.merge_adding(F.col("m"), F.col("n")).alias("s"),
    ).first()
    assert r.g == 0 and r.p == {"a": 9, "b": 2} and r.r == {"b": 2} and r.s == {"a": 1, "b": 7, "c": 1}


def test_lookup_default_last_wins(spark):
    df = spark.createDataFrame([("x",), ("y",)], "k string")
    lookup = spark.createDataFrame([("x", 1, 1), ("x", 2, 2)], "k string, v int, pos int")
    assert sorted(rows_of(lookup_default(df, lookup, "k", "v", "pos"))) == [("x", 2), ("y", 0)]


def test_sql_report_equals_dataframe_report(spark, sf_mid):
    assert same_multiset(rows_of(area_top_products_sql(spark, sf_mid)), rows_of(area_top_products(spark, sf_mid)))
