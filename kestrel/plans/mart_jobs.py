"""Jobs that build marts, profiles and the session table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import marts, profiles, sessions
from kestrel.session import new_work_dir, read_table


def product_mart_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily clicks, orders and payments per area and product, as a table partitioned by date; bad rows are set aside."""
    out = new_work_dir(spark, "product-mart")
    good, _ = marts.stage_actions(read_table(spark, tables_dir, "visit_actions"), f"{out}/staged")
    counts = marts.product_counts(good, read_table(spark, tables_dir, "cities"), read_table(spark, tables_dir, "products"))
    marts.load_mart(counts, good, f"{out}/mart")
    return marts.read_mart(spark, f"{out}/mart")


def user_profile_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user: actions, sessions, posts, followers, followed accounts and category interests."""
    return profiles.user_profiles(*(read_table(spark, tables_dir, name) for name in ("visit_actions", "posts", "follow_events")))


def session_table_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The session table, written once and read back: pages, clicks and unpaid products per session."""
    table = new_work_dir(spark, "sessions")
    sessions.session_table(read_table(spark, tables_dir, "visit_actions")).write.parquet(table)
    return spark.read.parquet(table)
