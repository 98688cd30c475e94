"""Order and product line joins: shuffle join, broadcast lookup, cogroup, grouped layout.

Orders are tab-separated lines ``order_id, product_id, amount`` and products
``product_id, product_name``; blank lines and lines with too few fields are
skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.text import split_fields


def order_lines(lines: DataFrame) -> DataFrame:
    """(path, line_no, order_id, product_id, amount int) of well-formed order lines."""
    f = split_fields("line", "\t")
    return (
        lines.where(F.trim("line") != "")
        .select("path", "line_no", f.alias("f"))
        .where(F.size("f") >= 3)
        .select(
            "path", "line_no",
            F.col("f")[0].alias("order_id"), F.col("f")[1].alias("product_id"),
            F.col("f")[2].try_cast("int").alias("amount"),
        )
    )


def product_lines(lines: DataFrame) -> DataFrame:
    """(path, line_no, product_id, product_name) of well-formed product lines."""
    f = split_fields("line", "\t")
    return (
        lines.where(F.trim("line") != "")
        .select("path", "line_no", f.alias("f"))
        .where(F.size("f") >= 2)
        .select("path", "line_no", F.col("f")[0].alias("product_id"), F.col("f")[1].alias("product_name"))
    )


def order_product_reduce_join(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Inner shuffle join on product id; a product listed twice contributes its greatest name."""
    names = products.groupBy("product_id").agg(F.max("product_name").alias("product_name"))
    return orders.join(names.hint("merge"), "product_id").select("order_id", "product_name", "amount")


def order_product_map_join(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every order line with its product name; misses give NULL.

    Of several lines for one product the last by (path, line_no) wins. The
    planner broadcasts the names where their size in bytes allows it.
    """
    names = products.groupBy("product_id").agg(
        F.max_by("product_name", F.struct("path", "line_no")).alias("product_name")
    )
    return orders.join(names, "product_id", "left").select("order_id", "product_name", "amount")


def cogroup_order_product(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per product id on either side: sorted order amounts and sorted product names.

    Both sides are tagged, unioned and grouped once (one shuffle). A whole
    group sits in one row, as a cogroup does, so a very hot product id gives
    a long list.
    """
    tagged = orders.select("product_id", F.struct("amount").alias("o"), F.lit(None).cast("string").alias("name")).unionByName(
        products.select("product_id", F.lit(None).cast("struct<amount:int>").alias("o"), F.col("product_name").alias("name"))
    )
    return tagged.groupBy("product_id").agg(
        F.transform(F.sort_array(F.collect_list("o")), lambda s: s["amount"]).alias("amounts"),
        F.sort_array(F.collect_list("name")).alias("names"),
    )


def secondary_sort_order_product(orders: DataFrame, products: DataFrame, partitions: int | None = None) -> DataFrame:
    """Product and order records laid out by product id, sorted inside each group.

    Records are hash-partitioned on product id, so every group sits in one
    partition, and sorted within partitions by product id, then name
    descending, then order id; ``pos`` numbers records inside each group. The
    numbering window reuses that partitioning and order, adding no shuffle.
    """
    records = products.select(
        "product_id", "product_name", F.lit(None).cast("string").alias("order_id"), F.lit(None).cast("int").alias("amount")
    ).unionByName(orders.select("product_id", F.lit("").alias("product_name"), "order_id", "amount"))
    n = partitions or int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.asc("product_id"), F.desc("product_name"), F.asc("order_id")]
    laid = records.repartition(n, "product_id").sortWithinPartitions(*order)
    w = Window.partitionBy("product_id").orderBy(F.desc("product_name"), F.asc("order_id"))
    return laid.withColumn("pos", F.row_number().over(w))


_ORDERS_SQL = """
  SELECT f[1] AS order_id, f[2] AS product_id, TRY_CAST(f[3] AS INTEGER) AS amount, path, line_no FROM (
    SELECT path, line_no, string_split(rtrim(line, chr(9)), chr(9)) AS f FROM text_lines
    WHERE starts_with(path, 'landing/join_orders/') AND trim(line) <> ''
  ) WHERE len(f) >= 3
"""
_PRODUCTS_SQL = """
  SELECT f[1] AS product_id, f[2] AS product_name, path, line_no FROM (
    SELECT path, line_no, string_split(rtrim(line, chr(9)), chr(9)) AS f FROM text_lines
    WHERE starts_with(path, 'landing/join_products/') AND trim(line) <> ''
  ) WHERE len(f) >= 2
"""

# Reference SQL (DuckDB) over a view named text_lines.
ORDER_PRODUCT_REDUCE_JOIN_SQL = f"""
SELECT o.order_id, p.product_name, o.amount FROM ({_ORDERS_SQL}) o
JOIN (SELECT product_id, max(product_name) AS product_name FROM ({_PRODUCTS_SQL}) GROUP BY 1) p
  ON o.product_id = p.product_id
"""

ORDER_PRODUCT_MAP_JOIN_SQL = f"""
SELECT o.order_id, p.product_name, o.amount FROM ({_ORDERS_SQL}) o
LEFT JOIN (SELECT product_id, arg_max(product_name, (path, line_no)) AS product_name FROM ({_PRODUCTS_SQL}) GROUP BY 1) p
  ON o.product_id = p.product_id
"""

ORDER_PRODUCT_LOOKUP_SQL = f"SELECT order_id, coalesce(product_name, 'unknown') AS product_name, amount FROM ({ORDER_PRODUCT_MAP_JOIN_SQL})"


def lookup_default(df: DataFrame, lookup: DataFrame, key: str, value: str, order: str, default=0) -> DataFrame:
    """Attach ``value`` from ``lookup`` by ``key``; of several entries the last by ``order`` wins, a miss gives ``default``.

    The lookup is reduced to one row per key; the planner broadcasts it where its size allows.
    """
    last = lookup.groupBy(key).agg(F.max_by(value, order).alias("_looked_up"))
    joined = df.join(last, key, "left")
    return joined.withColumn(value, F.coalesce(F.col("_looked_up"), F.lit(default))).drop("_looked_up")
