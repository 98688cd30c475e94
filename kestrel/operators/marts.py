"""The daily product mart: clicks, orders and payments per day, area and product.

The mart is a table partitioned by date. Loading it again replaces the dates that
the new input covers and leaves all others; nothing that was written is changed
or deleted. Each load writes its own ``load=<n>`` folder and the list of dates it
covers, and readers take each date from its latest load.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.numeric import parse_id_list

MART_SCHEMA = "area string, product_id bigint, product_name string, clicks bigint, orders bigint, pays bigint, load bigint, date string"
KINDS = ("clicks", "orders", "pays")


def stage_actions(actions: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw log once, into typed good rows and bad rows as they were.

    A row is bad when its list of ordered or paid products holds a token that is no
    64-bit integer. Returns the good rows as (date, city_id, and an array of product
    ids per kind) and the bad rows with all their columns, both read from ``out_dir``.
    """
    spark, none = actions.sparkSession, F.array().cast("array<bigint>")
    lists = {"orders": parse_id_list("order_product_ids"), "pays": parse_id_list("pay_product_ids")}
    clicks = F.when(F.col("click_product_id") > -1, F.array("click_product_id"))
    parsed = actions.select(F.struct("*").alias("row"), clicks.alias("clicks"), *(ids.alias(kind) for kind, ids in lists.items()))
    bad = F.lit(False)
    for kind in lists:
        bad = bad | F.coalesce(F.exists(kind, lambda i: i.isNull()), F.lit(False))
    staged = parsed.withColumn("bad", bad).select(
        F.when(~F.col("bad"), F.col("row.date")).alias("date"),
        F.when(~F.col("bad"), F.col("row.city_id")).alias("city_id"),
        *(F.when(~F.col("bad"), F.coalesce(kind, none)).alias(kind) for kind in KINDS),
        F.when(F.col("bad"), F.col("row")).alias("row"),
        "bad",
    )
    staged.write.partitionBy("bad").parquet(out_dir)
    staged = spark.read.schema(staged.schema).parquet(out_dir)
    return staged.where("NOT bad").select("date", "city_id", *KINDS), staged.where("bad").select("row.*")


def product_counts(good: DataFrame, cities: DataFrame, products: DataFrame, unknown: str = "unknown") -> DataFrame:
    """Clicks, orders and payments per date, area and product; ids without a city or product row are ``unknown``.

    Rows are counted by id before names are joined, so the joins see one row per
    date, city and product at most.
    """

    def tagged(kind: str) -> Column:
        return F.transform(kind, lambda i: F.struct(i.alias("product_id"), F.lit(kind).alias("kind")))

    named = good.select("date", "city_id", F.explode(F.concat(*map(tagged, KINDS))).alias("e"))
    counts = [F.count_if(F.col("e.kind") == kind).alias(kind) for kind in KINDS]
    counted = named.groupBy("date", "city_id", F.col("e.product_id").alias("product_id")).agg(*counts)
    areas = counted.join(cities.select("city_id", "area"), "city_id", "left").withColumn("area", F.coalesce("area", F.lit(unknown)))
    summed = areas.groupBy("date", "area", "product_id").agg(*(F.sum(kind).alias(kind) for kind in KINDS))
    names = products.select("product_id", "product_name")
    return summed.join(names, "product_id", "left").select(
        "date", "area", "product_id", F.coalesce("product_name", F.lit(unknown)).alias("product_name"), *KINDS
    )


def load_mart(rows: DataFrame, dates: DataFrame, mart_dir: str) -> None:
    """Write ``rows`` as the mart's new content for all ``dates``, also for those without a row.

    The list of dates is written last: until then readers see the earlier load.
    """
    load = time.time_ns()
    rows.repartition("date").write.partitionBy("date").parquet(f"{mart_dir}/rows/load={load}")
    dates.select("date").distinct().write.parquet(f"{mart_dir}/dates/load={load}")


def read_mart(spark: SparkSession, mart_dir: str) -> DataFrame:
    """The mart: each date as its latest load wrote it."""
    latest = spark.read.schema("date string, load bigint").parquet(f"{mart_dir}/dates").groupBy("date").agg(F.max("load").alias("load"))
    rows = spark.read.schema(MART_SCHEMA).parquet(f"{mart_dir}/rows")
    return rows.join(latest, ["date", "load"], "left_semi").select("date", "area", "product_id", "product_name", *KINDS)


# Reference SQL (DuckDB) over views named visit_actions, cities and products.
PRODUCT_MART_SQL = """
WITH a AS (SELECT date, city_id, click_product_id AS c, nullif(order_product_ids, 'null') AS o, nullif(pay_product_ids, 'null') AS p
           FROM visit_actions),
g AS (SELECT date, city_id, c, TRY_CAST(string_split(o, ',') AS BIGINT[]) AS o, TRY_CAST(string_split(p, ',') AS BIGINT[]) AS p FROM a
      WHERE (o IS NULL OR regexp_full_match(o, '[+-]?[0-9]{1,18}(,[+-]?[0-9]{1,18})*'))
        AND (p IS NULL OR regexp_full_match(p, '[+-]?[0-9]{1,18}(,[+-]?[0-9]{1,18})*'))),
e AS (SELECT date, city_id, c AS product_id, 1 AS kind FROM g WHERE c > -1
      UNION ALL SELECT date, city_id, unnest(o), 2 FROM g UNION ALL SELECT date, city_id, unnest(p), 3 FROM g)
SELECT date, coalesce(area, 'unknown') AS area, e.product_id, coalesce(any_value(product_name), 'unknown') AS product_name,
       count_if(kind = 1) AS clicks, count_if(kind = 2) AS orders, count_if(kind = 3) AS pays
FROM e LEFT JOIN cities USING (city_id) LEFT JOIN products USING (product_id) GROUP BY 1, 2, 3
"""
