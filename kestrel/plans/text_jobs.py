"""Jobs over the landing folder of text lines (``text_lines``)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.sql_functions import register_regex_split, sql_literal

from kestrel.operators import joins as jn
from kestrel.operators import textlogs as tx
from kestrel.operators import video_links
from kestrel.session import new_work_dir, read_table


def _lines(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    return tx.lines_under(read_table(spark, tables_dir, "text_lines"), f"landing/{kind}/")


def video_records_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean ragged video records and write the cleaned lines as text files."""
    cleaned = tx.video_records_clean(_lines(spark, tables_dir, "video"))
    out = new_work_dir(spark, "video-clean")
    cleaned.select("line").write.option("lineSep", "\n").text(out)
    return cleaned


def video_table_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed video table, written as Parquet and read back."""
    out = new_work_dir(spark, "video-table")
    tx.video_table(_lines(spark, tables_dir, "video")).write.parquet(out)
    return spark.read.parquet(out)


def traffic_totals_by_phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up, down and total bytes per phone; unparseable lines go to a quarantine folder."""
    parsed = tx.traffic_parse(_lines(spark, tables_dir, "traffic"))
    tx.traffic_quarantine(parsed).write.parquet(new_work_dir(spark, "traffic-quarantine"))
    return tx.traffic_totals(parsed)


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word occurrences in the free-text files."""
    return tx.word_count(_lines(spark, tables_dir, "words"))


def udtf_regex_split(spark: SparkSession, tables_dir: str, regex: str = " ") -> DataFrame:
    """One row per token of each free-text line, through the registered ``regex_split`` table function."""
    register_regex_split(spark, "regex_split")
    view = f"words_lines_{uuid.uuid4().hex[:8]}"
    _lines(spark, tables_dir, "words").createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT l.path, l.line_no, t.pos, t.token FROM {view} l, LATERAL regex_split(l.line, {sql_literal(regex)}) t"
    )


def access_log_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested URL of every access log line."""
    return tx.access_log_urls(_lines(spark, tables_dir, "access"))


def access_log_on_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access log lines of 17/05/2015 with time and URL."""
    return tx.access_log_on_day(_lines(spark, tables_dir, "access"), "17/05/2015")


def access_log_daily_url_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per URL per day."""
    return tx.access_log_daily_url_hits(_lines(spark, tables_dir, "access"))


def top_ads_per_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most clicked ads per province."""
    return tx.top_ads_per_province(_lines(spark, tables_dir, "adclick"), 3)


def routed_log_split(spark: SparkSession, tables_dir: str, needle: str = "GET") -> DataFrame:
    """Route access log lines into a 'match' and an 'other' folder by a marker string."""
    out = new_work_dir(spark, "routed")
    tx.write_routed(tx.route_lines(_lines(spark, tables_dir, "access"), needle), out)
    return tx.read_routed(spark, out)


def _orders_products(spark, tables_dir):
    return jn.order_lines(_lines(spark, tables_dir, "join_orders")), jn.product_lines(_lines(spark, tables_dir, "join_products"))


def order_product_reduce_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with product names by a shuffle join; orders without a product dropped."""
    return jn.order_product_reduce_join(*_orders_products(spark, tables_dir))


def order_product_map_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line with its product name from a broadcast lookup."""
    return jn.order_product_map_join(*_orders_products(spark, tables_dir))


def order_product_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line with the last name listed for its product, or "unknown"."""
    orders, products = _orders_products(spark, tables_dir)
    names = products.select("product_id", "product_name", F.struct("path", "line_no").alias("place"))
    return jn.lookup_default(orders, names, "product_id", "product_name", "place", "unknown").select("order_id", "product_name", "amount")


def cogroup_order_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order amounts and product names side by side per product id."""
    return jn.cogroup_order_product(*_orders_products(spark, tables_dir))


def secondary_sort_order_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product and order records grouped by product id, sorted within each group."""
    return jn.secondary_sort_order_product(*_orders_products(spark, tables_dir))


def video_category_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links from the categories of videos to the categories of their related videos."""
    return video_links.video_category_links(_lines(spark, tables_dir, "video"))
