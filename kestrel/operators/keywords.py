"""What users search for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def plain_keyword(keyword: Column) -> Column:
    """The keyword in lower case, with single spaces between words and none around them.

    White space is what Unicode defines as such, the ideographic space included.
    Accents stay.
    """
    return F.trim(F.regexp_replace(F.lower(keyword), r"(?U)\s+", " "))


def searches(actions: DataFrame, *columns: str) -> DataFrame:
    """Rows that search for something, as ``columns`` and the plain ``keyword``."""
    used = actions.where("search_keyword IS NOT NULL AND search_keyword <> 'null'")
    return used.select(*columns, plain_keyword(F.col("search_keyword")).alias("keyword")).where("keyword <> ''")


def daily_top_keywords(actions: DataFrame, k: int = 10) -> DataFrame:
    """Each day's ``k`` keywords with the most users, then the most searches, then the first by code point.

    Searches are counted per user first and users after that, so the searches for
    a keyword that everybody uses are spread by user instead of meeting in one task.
    """
    per_user = searches(actions, "date", "user_id").groupBy("date", "keyword", "user_id").agg(F.count(F.lit(1)).alias("n"))
    counted = per_user.groupBy("date", "keyword").agg(F.count(F.lit(1)).alias("users"), F.sum("n").alias("searches"))
    w = Window.partitionBy("date").orderBy(F.desc("users"), F.desc("searches"), "keyword")
    return counted.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def search_keyword_conversion(actions: DataFrame) -> DataFrame:
    """Searches, orders, sessions and converted sessions per keyword, and the share of sessions converted.

    An order is credited to the last search of its session up to its time; of
    several searches at that time, to the first keyword by code point. Times are
    compared as text. Searches and orders are summed up per session and time
    first, so the window over a session sees one row per second at most, however
    many rows a crawler's session has.
    """
    word = plain_keyword(F.col("search_keyword"))
    is_search = F.col("search_keyword").isNotNull() & (F.col("search_keyword") != "null") & (word != "")
    is_order = F.col("order_product_ids").isNotNull() & (F.col("order_product_ids") != "null")
    moments = actions.where("search_keyword IS NOT NULL OR order_product_ids IS NOT NULL").groupBy("session_id", "action_time").agg(
        F.min(F.when(is_search, word)).alias("keyword"), F.count_if(is_order).alias("orders")
    )
    so_far = Window.partitionBy("session_id").orderBy("action_time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    credited = moments.withColumn("keyword", F.last("keyword", ignorenulls=True).over(so_far)).where("keyword IS NOT NULL AND orders > 0")

    none = F.lit(0).cast("bigint")
    searched = searches(actions, "session_id").groupBy("session_id", "keyword").agg(F.count(F.lit(1)).alias("searches"))
    both = searched.withColumn("orders", none).unionByName(credited.select("session_id", "keyword", none.alias("searches"), "orders"))
    per_session = both.groupBy("session_id", "keyword").agg(F.sum("searches").alias("searches"), F.sum("orders").alias("orders"))
    report = per_session.groupBy("keyword").agg(
        F.sum("searches").alias("searches"),
        F.sum("orders").alias("orders"),
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("orders") > 0).alias("converted"),
    )
    return report.withColumn("rate", F.col("converted") / F.col("sessions"))


# Reference SQL (DuckDB) over a view named visit_actions; the class lists Unicode's white space.
DAILY_TOP_KEYWORDS_SQL = r"""
WITH s AS (SELECT date, user_id, trim(regexp_replace(lower(search_keyword), '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) AS keyword
           FROM visit_actions WHERE search_keyword <> 'null'),
c AS (SELECT date, keyword, count(DISTINCT user_id) AS users, count(*) AS searches FROM s WHERE keyword <> '' GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY date ORDER BY users DESC, searches DESC, keyword) AS INTEGER) AS rank FROM c)
SELECT date, keyword, users, searches, rank FROM r WHERE rank <= 10
"""

# Reference SQL (DuckDB) over a view named visit_actions; the class lists Unicode's white space.
SEARCH_KEYWORD_CONVERSION_SQL = r"""
WITH s AS (SELECT session_id, action_time, trim(regexp_replace(lower(search_keyword), '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) AS keyword
           FROM visit_actions WHERE search_keyword <> 'null'),
w AS (FROM s WHERE keyword <> ''),
o AS (SELECT session_id, action_time, row_number() OVER () AS n FROM visit_actions WHERE order_product_ids <> 'null'),
r AS (SELECT o.session_id, o.n, keyword, row_number() OVER (PARTITION BY o.n ORDER BY w.action_time DESC, keyword) AS place
      FROM o JOIN w ON o.session_id = w.session_id AND w.action_time <= o.action_time),
c AS (SELECT keyword, count(*) AS orders, count(DISTINCT session_id) AS converted FROM r WHERE place = 1 GROUP BY 1),
k AS (SELECT keyword, count(*) AS searches, count(DISTINCT session_id) AS sessions FROM w GROUP BY 1)
SELECT keyword, searches, coalesce(orders, 0) AS orders, sessions, coalesce(converted, 0) AS converted, coalesce(converted, 0) / sessions AS rate
FROM k LEFT JOIN c USING (keyword)
"""
