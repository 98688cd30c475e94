"""Clickstream jobs over the ``visit_actions`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import baskets, city_reports, keywords, retention, visits
from kestrel.operators import clickstream as cs
from kestrel.session import read_table


def actions_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed action log: sentinels to NULL, id lists to arrays, times to timestamps."""
    return cs.normalize_actions(read_table(spark, tables_dir, "visit_actions"))


def category_counts_exclusive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks, orders and pays per category, each row counted as one kind."""
    return cs.category_counts_exclusive(read_table(spark, tables_dir, "visit_actions"))


def category_counts_independent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks, orders and pays per category, each kind counted on its own."""
    return cs.category_counts_independent(read_table(spark, tables_dir, "visit_actions"))


def hot_categories_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten hottest categories by clicks, then orders, then pays."""
    return cs.hot_categories(read_table(spark, tables_dir, "visit_actions"), 10)


def hot_category_top_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten sessions clicking each of the ten hot categories most."""
    return cs.hot_category_top_sessions(read_table(spark, tables_dir, "visit_actions"), 10, 10)


def page_flow_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-hop page conversion rates over all sessions."""
    return cs.page_flow_conversion(read_table(spark, tables_dir, "visit_actions"))


def page_path_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion rates along the page path 1, 2, 3, 4, 5."""
    return cs.page_path_conversion(read_table(spark, tables_dir, "visit_actions"), (1, 2, 3, 4, 5))


def page_visit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits, entries, exits, bounces and time spent per page."""
    return visits.page_visit_report(read_table(spark, tables_dir, "visit_actions"))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that share orders, with their lift."""
    return baskets.products_bought_together(read_table(spark, tables_dir, "visit_actions"))


def daily_top_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten keywords of each day that most users searched for."""
    return keywords.daily_top_keywords(read_table(spark, tables_dir, "visit_actions"), 10)


def city_activity_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's actions day by day, with running totals and changes."""
    return city_reports.city_activity_series(read_table(spark, tables_dir, "visit_actions"))


def city_category_interest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's interest in category 1 and in all others."""
    return city_reports.city_category_interest(read_table(spark, tables_dir, "visit_actions"), 1)


def search_keyword_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which search keywords lead to orders in the same session."""
    return keywords.search_keyword_conversion(read_table(spark, tables_dir, "visit_actions"))


def user_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the users first seen on a day come back on later days."""
    return retention.retention_cohorts(read_table(spark, tables_dir, "visit_actions"))
