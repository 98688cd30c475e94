"""Click enrichment with the city and product dimensions, and per-area rankings.

``cities`` and ``products`` are small dimension tables. The joins are written
as plain equi-joins: the planner broadcasts a side only when its measured size
is under ``spark.sql.autoBroadcastJoinThreshold`` (and adaptive execution
re-checks the real size at run time), and falls back to a sort-merge join
otherwise, so nothing is broadcast without a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Label of the remainder share in the city remark ("other").
OTHER_LABEL = "其他"


def clicks_star_join(actions: DataFrame, cities: DataFrame, products: DataFrame) -> DataFrame:
    """Click rows (``click_product_id > -1``, so id 0 counts) with city, area and product name."""
    clicks = actions.where(F.col("click_product_id") > -1).select(
        "session_id", "action_time", "city_id", F.col("click_product_id").alias("product_id")
    )
    return (
        clicks.join(cities.select("city_id", "city_name", "area"), "city_id")
        .join(products.select("product_id", "product_name"), "product_id")
        .select("session_id", "action_time", "city_id", "city_name", "area", "product_id", "product_name")
    )


def clicks_per_city(actions: DataFrame, cities: DataFrame, products: DataFrame) -> DataFrame:
    """Clicks of each product name in each city of each area.

    The log is counted by its two ids before any join, so names are joined to
    at most one row per (city, product) and only those rows are shuffled again.
    """
    pairs = (
        actions.where(F.col("click_product_id") > -1)
        .groupBy("city_id", F.col("click_product_id").alias("product_id"))
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    return (
        pairs.join(cities.select("city_id", "city_name", "area"), "city_id")
        .join(products.select("product_id", "product_name"), "product_id")
        .groupBy("area", "product_name", "city_name")
        .agg(F.sum("clicks").alias("clicks"))
    )


def _rank_in_area(counts: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("area").orderBy(F.desc("click_count"))
    return counts.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)


def area_top_products(actions: DataFrame, cities: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """Top-k clicked product names per area by competition rank; ties may add rows."""
    per_city = clicks_per_city(actions, cities, products)
    totals = per_city.groupBy("area", "product_name").agg(F.sum("clicks").alias("click_count"))
    return _rank_in_area(totals, k).select("area", "product_name", "click_count", "rank")


def city_remark(per_city: DataFrame, top: int = 2) -> DataFrame:
    """Per (area, product_name): ``click_count`` and the share of its ``top`` leading cities.

    ``per_city`` is what `clicks_per_city` returns. Each leading city gives
    ``NAME:P%`` and a space, P = count * 100 div total; with more cities than
    ``top``, ``其他:R%`` follows, R = 100 - sum of the P. Places and totals come
    from one shuffle, and a product holds at most one row per city.
    """
    by_clicks = Window.partitionBy("area", "product_name").orderBy(F.desc("clicks"), F.asc("city_name"))
    leader = F.when(F.col("place") <= top, F.struct("place", "city_name", "clicks"))
    products = (
        per_city.withColumn("place", F.row_number().over(by_clicks))
        .groupBy("area", "product_name")
        .agg(
            F.sum("clicks").alias("click_count"),
            F.count(F.lit(1)).alias("cities"),
            F.sort_array(F.collect_list(leader)).alias("leaders"),
        )
    )
    shares = F.expr("transform(leaders, x -> named_struct('name', x.city_name, 'p', (x.clicks * 100) div click_count))")
    listed = F.array_join(F.transform(shares, lambda s: F.concat(s["name"], F.lit(":"), s["p"].cast("string"), F.lit("% "))), "")
    rest = 100 - F.aggregate(shares, F.lit(0).cast("bigint"), lambda acc, s: acc + s["p"])
    others = F.when(F.col("cities") > top, F.concat(F.lit(f"{OTHER_LABEL}:"), rest.cast("string"), F.lit("%"))).otherwise("")
    return products.select("area", "product_name", "click_count", F.concat(listed, others).alias("city_remark"))


def area_top_products_city_remark(
    actions: DataFrame, cities: DataFrame, products: DataFrame, k: int = 3, top: int = 2
) -> DataFrame:
    """``area_top_products`` with each kept product's leading-city remark."""
    remarked = city_remark(clicks_per_city(actions, cities, products), top)
    return _rank_in_area(remarked, k).select("area", "product_name", "click_count", "rank", "city_remark")


def join_actions_cities(actions: DataFrame, cities: DataFrame, how: str) -> DataFrame:
    """Equi-join of actions and cities on ``city_id``: ``inner``, ``left`` or ``right``."""
    a = actions.select("session_id", "action_time", "page_id", F.col("city_id").alias("a_city"))
    c = cities.select(F.col("city_id").alias("c_city"), "city_name", "area")
    return a.join(c, F.col("a_city") == F.col("c_city"), how).select(
        "session_id", "action_time", "page_id",
        F.coalesce("a_city", "c_city").alias("city_id"), "city_name", "area",
    )


# Reference SQL (DuckDB) over views visit_actions, cities and products.
CLICKS_STAR_JOIN_SQL = """
SELECT session_id, action_time, city_id, city_name, area, product_id, product_name
FROM (SELECT *, click_product_id AS product_id FROM visit_actions WHERE click_product_id >= 0)
JOIN cities USING (city_id) JOIN products USING (product_id)
"""

_CLICKS_PER_CITY_SQL = """
pairs AS (
  SELECT city_id, click_product_id AS product_id, count(*) AS n
  FROM visit_actions WHERE click_product_id >= 0 GROUP BY ALL
), per_city AS (
  SELECT area, product_name, city_name, sum(n) AS n
  FROM pairs JOIN cities USING (city_id) JOIN products USING (product_id) GROUP BY ALL
)"""

AREA_TOP_PRODUCTS_SQL = f"""
WITH {_CLICKS_PER_CITY_SQL}
SELECT area, product_name, sum(n)::BIGINT AS click_count,
       (rank() OVER (PARTITION BY area ORDER BY sum(n) DESC))::INTEGER AS rank
FROM per_city GROUP BY area, product_name QUALIFY rank <= 3
"""

AREA_TOP_PRODUCTS_CITY_REMARK_SQL = f"""
WITH {_CLICKS_PER_CITY_SQL}, products_with_cities AS (
  SELECT area, product_name, sum(n)::BIGINT AS click_count,
         list(city_name ORDER BY n DESC, city_name) AS names, list(n ORDER BY n DESC, city_name) AS counts
  FROM per_city GROUP BY area, product_name
), shares AS (
  SELECT *, counts[1] * 100 // click_count AS p1, counts[2] * 100 // click_count AS p2 FROM products_with_cities
)
SELECT area, product_name, click_count,
       (rank() OVER (PARTITION BY area ORDER BY click_count DESC))::INTEGER AS rank,
       concat(names[1], ':', p1::BIGINT, '% ',
              CASE WHEN len(names) > 1 THEN concat(names[2], ':', p2::BIGINT, '% ') END,
              CASE WHEN len(names) > 2 THEN concat('其他:', (100 - p1 - p2)::BIGINT, '%') END) AS city_remark
FROM shares QUALIFY rank <= 3
"""


def _city_join_sql(how: str) -> str:
    return f"""
SELECT a.session_id, a.action_time, a.page_id, coalesce(a.city_id, c.city_id) AS city_id, c.city_name, c.area
FROM visit_actions a {how} JOIN cities c ON a.city_id = c.city_id
"""


JOIN_INNER_CITY_SQL = _city_join_sql("INNER")
JOIN_LEFT_CITY_SQL = _city_join_sql("LEFT")
JOIN_RIGHT_CITY_SQL = _city_join_sql("RIGHT")
