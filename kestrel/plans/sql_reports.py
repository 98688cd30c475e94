"""Reports written as SQL text over named, chained temporary views.

Users who keep their reports in SQL get the same plans as the DataFrame
jobs: Catalyst inlines the views and optimises the whole statement.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from kestrel.session import read_table


def sql_over_views(spark: SparkSession, views: dict[str, DataFrame], query: str) -> DataFrame:
    """Register ``views`` under unique names and run ``query``, where ``{name}`` stands for each view."""
    suffix = uuid.uuid4().hex[:8]
    names = {}
    for name, df in views.items():
        unique = f"{name}_{suffix}"
        df.createOrReplaceTempView(unique)
        names[name] = unique
    return spark.sql(query.format(**names))


# Top three product names per area: the log is counted by id first, then named, then ranked.
AREA_TOP_PRODUCTS_SPARK_SQL = """
WITH pairs AS (
  SELECT city_id, click_product_id AS product_id, count(*) AS n
  FROM {visit_actions} WHERE click_product_id >= 0 GROUP BY ALL
), totals AS (
  SELECT area, product_name, sum(n) AS click_count
  FROM pairs JOIN {cities} USING (city_id) JOIN {products} USING (product_id) GROUP BY ALL
)
SELECT * FROM (
  SELECT *, rank() OVER (PARTITION BY area ORDER BY click_count DESC) AS rank FROM totals
) WHERE rank <= 3
"""


def area_top_products_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three clicked product names per area, written in SQL."""
    views = {t: read_table(spark, tables_dir, t) for t in ("visit_actions", "cities", "products")}
    return sql_over_views(spark, views, AREA_TOP_PRODUCTS_SPARK_SQL)
