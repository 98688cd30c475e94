"""Jobs joining the action log with the city and product dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import enrichment as en
from kestrel.session import read_table


def _tables(spark, d):
    return read_table(spark, d, "visit_actions"), read_table(spark, d, "cities"), read_table(spark, d, "products")


def clicks_star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click rows with city, area and product name."""
    return en.clicks_star_join(*_tables(spark, tables_dir))


def area_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three clicked product names per area."""
    return en.area_top_products(*_tables(spark, tables_dir), k=3)


def area_top_products_city_remark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three products per area with the share of their leading cities."""
    return en.area_top_products_city_remark(*_tables(spark, tables_dir), k=3, top=2)


def join_inner_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actions inner-joined with cities."""
    return en.join_actions_cities(read_table(spark, tables_dir, "visit_actions"), read_table(spark, tables_dir, "cities"), "inner")


def join_left_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actions left-joined with cities."""
    return en.join_actions_cities(read_table(spark, tables_dir, "visit_actions"), read_table(spark, tables_dir, "cities"), "left")


def join_right_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actions right-joined with cities."""
    return en.join_actions_cities(read_table(spark, tables_dir, "visit_actions"), read_table(spark, tables_dir, "cities"), "right")
