"""Market baskets: which products are ordered together, and how much more often than by chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.numeric import id_list

BLOCK = 64


def order_products(actions: DataFrame) -> DataFrame:
    """One row per order: its distinct product ids, ascending. A token that is no integer fails the job."""
    orders = actions.where("order_product_ids IS NOT NULL AND order_product_ids <> 'null'")
    return orders.select(F.array_sort(F.array_distinct(id_list("order_product_ids", "order_product_ids"))).alias("products"))


def _pairs(left: Column, right: Column) -> Column:
    """All pairs of an element of ``left`` and a greater one of ``right``."""
    return F.flatten(
        F.transform(left, lambda a: F.transform(F.filter(right, lambda b: b > a), lambda b: F.struct(a.alias("product_a"), b.alias("product_b"))))
    )


def product_pairs(orders: DataFrame, block: int = BLOCK) -> DataFrame:
    """Every pair of products (product_a < product_b) of every order.

    The pairs of an order grow with the square of its length. A long order is
    therefore cut into blocks of products; every two blocks become a row, and
    those rows are dealt over all tasks before they are turned into pairs.
    """
    short = orders.where(F.size("products") <= block).select(F.explode(_pairs(F.col("products"), F.col("products"))).alias("p"))
    starts = F.sequence(F.lit(1), F.size("products"), F.lit(block))
    blocks = F.transform(starts, lambda s: F.slice("products", s, F.lit(block)))
    long = orders.where(F.size("products") > block).select(F.explode(blocks).alias("left"), "products")
    # The right block starts at or behind the left one, as products ascend.
    rest = F.filter("products", lambda p: p >= F.col("left")[0])
    rest_starts = F.sequence(F.lit(1), F.size("rest"), F.lit(block))
    long = long.select("left", rest.alias("rest")).select(
        "left", F.explode(F.transform(rest_starts, lambda s: F.slice("rest", s, F.lit(block)))).alias("right")
    )
    long = long.repartition("left", "right").select(F.explode(_pairs(F.col("left"), F.col("right"))).alias("p"))
    return short.unionByName(long).select("p.product_a", "p.product_b")


def products_bought_together(actions: DataFrame, block: int = BLOCK) -> DataFrame:
    """Pairs of products that share an order, with the orders that hold both and each, and the lift.

    Lift is the share of orders with both products over the product of their own
    shares: 1 means no more often than by chance. Counts are combined inside each
    task before they are shuffled, so a bestseller costs no more than other products.
    """
    orders = order_products(actions)
    together = product_pairs(orders, block).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("together"))
    single = orders.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    total = float(orders.count())
    rows = together.join(single.select(F.col("product").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
    rows = rows.join(single.select(F.col("product").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
    lift = F.col("together") * F.lit(total) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return rows.select("product_a", "product_b", "together", "orders_a", "orders_b", lift.alias("lift"))


# Reference SQL (DuckDB) over a view named visit_actions.
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH o AS (SELECT row_number() OVER () AS o, list_distinct(CAST(string_split(order_product_ids, ',') AS BIGINT[])) AS ids
           FROM visit_actions WHERE order_product_ids <> 'null'),
p AS (SELECT o, unnest(ids) AS id FROM o),
s AS (SELECT id, count(*) AS n FROM p GROUP BY 1),
t AS (SELECT a.id AS a, b.id AS b, count(*) AS n FROM p a JOIN p b ON a.o = b.o AND a.id < b.id GROUP BY 1, 2)
SELECT t.a AS product_a, t.b AS product_b, t.n AS together, x.n AS orders_a, y.n AS orders_b,
       CAST(t.n * (SELECT count(*) FROM o) AS DOUBLE) / (x.n * y.n) AS lift
FROM t JOIN s x ON x.id = t.a JOIN s y ON y.id = t.b
"""
