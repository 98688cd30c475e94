"""City reports that keep a whole series or map in one row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.collections import adjacent_pairs, get_or_default, merge_adding, remove, running_fold, zip_shortest
from kestrel.functions.numeric import id_list


def city_activity_series(actions: DataFrame) -> DataFrame:
    """Per city, its days in order with the actions of each, running totals, and the change from one day to the next.

    ``changes`` pairs each day but the first with its change. A city has one
    counted row per day, so its series is short whatever its traffic.
    """
    daily = actions.groupBy("city_id", "date").agg(F.count(F.lit(1)).alias("n"))
    series = daily.groupBy("city_id").agg(F.array_sort(F.collect_list(F.struct("date", "n"))).alias("s"))
    counts = F.col("s.n")
    totals = running_fold(counts, F.lit(0).cast("bigint"), lambda total, n: total + n)
    steps = F.transform(adjacent_pairs(counts), lambda p: p["right"] - p["left"])
    changes = zip_shortest(F.slice("s.date", 2, F.size("s")), steps)
    named = F.transform(changes, lambda c: F.struct(c["0"].alias("date"), c["1"].alias("change")))
    return series.select(
        "city_id", F.col("s.date").alias("dates"), counts.alias("actions"), F.slice(totals, 2, F.size("s")).alias("totals"), named.alias("changes")
    )


def city_category_interest(actions: DataFrame, category: int = 1) -> DataFrame:
    """Per city, how often each category was clicked or ordered, with one category taken out into a column of its own.

    Clicks and orders are counted into a map each, and the maps are added up. What
    a city lacks counts 0.
    """

    def counted(ids: DataFrame, name: str) -> DataFrame:
        per_category = ids.groupBy("city_id", "category_id").agg(F.count(F.lit(1)).alias("n"))
        return per_category.groupBy("city_id").agg(F.map_from_entries(F.collect_list(F.struct("category_id", "n"))).alias(name))

    clicks = actions.where("click_category_id <> -1").select("city_id", F.col("click_category_id").alias("category_id"))
    orders = actions.select("city_id", F.explode(id_list("order_category_ids", "order_category_ids")).alias("category_id"))
    none = F.create_map().cast("map<bigint,bigint>")
    clicked, ordered = counted(clicks, "clicks"), counted(orders, "orders").withColumnRenamed("city_id", "other_id")
    both = clicked.join(ordered, F.col("city_id").eqNullSafe(F.col("other_id")), "full")
    interest = merge_adding(F.coalesce("clicks", none), F.coalesce("orders", none))
    rows = both.select(F.coalesce("city_id", "other_id").alias("city_id"), interest.alias("interest"))
    return rows.select("city_id", get_or_default(F.col("interest"), category, 0).alias("chosen"), remove(F.col("interest"), category).alias("others"))


# Reference SQL (DuckDB) over a view named visit_actions.
CITY_ACTIVITY_SERIES_SQL = """
WITH d AS (SELECT city_id, date, count(*) AS n FROM visit_actions GROUP BY 1, 2),
w AS (SELECT *, CAST(sum(n) OVER o AS BIGINT) AS total, n - lag(n) OVER o AS change FROM d WINDOW o AS (PARTITION BY city_id ORDER BY date))
SELECT city_id, list(date ORDER BY date) AS dates, list(n ORDER BY date) AS actions, list(total ORDER BY date) AS totals,
       coalesce(list((date, change) ORDER BY date) FILTER (change IS NOT NULL), []) AS changes
FROM w GROUP BY 1
"""

CITY_CATEGORY_INTEREST_SQL = """
WITH c AS (SELECT city_id, click_category_id AS c FROM visit_actions WHERE click_category_id <> -1 UNION ALL
           SELECT city_id, unnest(CAST(string_split(order_category_ids, ',') AS BIGINT[])) FROM visit_actions WHERE order_category_ids <> 'null'),
n AS (SELECT city_id, c, count(*) AS n FROM c GROUP BY 1, 2)
SELECT city_id, CAST(coalesce(sum(n) FILTER (c = 1), 0) AS BIGINT) AS chosen,
       coalesce(map_from_entries(list((c, n)) FILTER (c <> 1)), MAP {}) AS others
FROM n GROUP BY 1
"""
