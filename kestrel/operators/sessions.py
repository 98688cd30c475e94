"""The session table: what each session looked at, clicked, and ordered without paying."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.numeric import id_list

SESSION = ["user_id", "session_id"]
MINUTE_CHARS = 16
FACT = "struct<kind: string, id: bigint, minute: string, n: int, visit: struct<time: string, page_id: bigint>>"


def _fact(kind: str, id: Column, n: int) -> Column:
    nothing = F.lit(None)
    return F.struct(F.lit(kind).alias("kind"), id.alias("id"), nothing.alias("minute"), F.lit(n).alias("n"), nothing.alias("visit")).cast(FACT)


def session_facts(actions: DataFrame) -> DataFrame:
    """One row per page view, clicked category, ordered product (n = 1) and paid product (n = -1)."""
    none = F.array().cast(f"array<{FACT}>")
    visit = F.struct(F.col("action_time").alias("time"), "page_id")
    minute = F.substring("action_time", 1, MINUTE_CHARS)
    view = F.struct(
        F.lit("page").alias("kind"), F.lit(None).alias("id"), minute.alias("minute"), F.lit(0).alias("n"), visit.alias("visit")
    ).cast(FACT)
    click = F.when(F.col("click_category_id") != -1, F.array(_fact("click", F.col("click_category_id"), 1)))
    ordered = F.transform(id_list("order_product_ids", "order_product_ids"), lambda i: _fact("product", i, 1))
    paid = F.transform(id_list("pay_product_ids", "pay_product_ids"), lambda i: _fact("product", i, -1))
    facts = F.concat(F.array(view), *(F.coalesce(more, none) for more in (click, ordered, paid)))
    return actions.select(*SESSION, F.explode(facts).alias("f")).select(*SESSION, "f.*")


def _without_repeats(pages: str) -> Column:
    """The array column ``pages`` without elements that equal the one before them."""
    return F.filter(pages, lambda page, i: (i == 0) | ~page.eqNullSafe(F.get(pages, i - 1)))


def session_table(actions: DataFrame) -> DataFrame:
    """Start, end, path of pages, clicks per category and unpaid products per user and session.

    Pages are ordered by time as text, then page id; reloads of a page count once.
    A product is unpaid as often as it was ordered more than paid for. A session's
    facts are first summed up per category, per product and per minute of page
    views, each on its own, so a crawler's session is spread over tasks; only
    these sums, and a path without reloads, meet in the session's row.
    """
    facts = session_facts(actions)
    sums = facts.groupBy(*SESSION, "kind", "id", "minute").agg(
        F.sum("n").alias("n"),
        F.min("visit.time").alias("started"),
        F.max("visit.time").alias("ended"),
        F.array_sort(F.collect_list("visit")).alias("visits"),
    )
    paths = sums.withColumn("pages", F.col("visits.page_id")).withColumn("pages", _without_repeats("pages"))
    kind, entry = F.col("kind"), F.struct("id", "n")
    rows = paths.groupBy(*SESSION).agg(
        F.min("started").alias("started"),
        F.max("ended").alias("ended"),
        F.array_sort(F.collect_list(F.when(kind == "page", F.struct("minute", "pages")))).alias("minutes"),
        F.map_from_entries(F.collect_list(F.when(kind == "click", entry))).alias("clicks"),
        F.map_from_entries(F.collect_list(F.when((kind == "product") & (F.col("n") > 0), entry))).alias("unpaid"),
    )
    rows = rows.withColumn("pages", F.flatten("minutes.pages"))
    return rows.select(*SESSION, "started", "ended", _without_repeats("pages").alias("pages"), "clicks", "unpaid")


# Reference SQL (DuckDB) over a view named visit_actions.
SESSION_TABLE_SQL = """
WITH v AS (SELECT user_id, session_id, action_time, page_id,
                  lag(page_id) OVER (PARTITION BY user_id, session_id ORDER BY action_time, page_id) AS before FROM visit_actions),
s AS (SELECT user_id, session_id, min(action_time) AS started, max(action_time) AS ended,
             list(page_id ORDER BY action_time, page_id) FILTER (page_id IS DISTINCT FROM before) AS pages FROM v GROUP BY 1, 2),
c AS (SELECT user_id, session_id, click_category_id AS id, count(*) AS n FROM visit_actions WHERE click_category_id <> -1 GROUP BY 1, 2, 3),
p AS (SELECT user_id, session_id, unnest(CAST(string_split(order_product_ids, ',') AS BIGINT[])) AS id, 1 AS n
      FROM visit_actions WHERE order_product_ids <> 'null'
      UNION ALL SELECT user_id, session_id, unnest(CAST(string_split(pay_product_ids, ',') AS BIGINT[])), -1
      FROM visit_actions WHERE pay_product_ids <> 'null'),
u AS (SELECT user_id, session_id, id, CAST(sum(n) AS BIGINT) AS n FROM p GROUP BY 1, 2, 3 HAVING sum(n) > 0),
cm AS (SELECT user_id, session_id, map_from_entries(list((id, n))) AS clicks FROM c GROUP BY 1, 2),
um AS (SELECT user_id, session_id, map_from_entries(list((id, n))) AS unpaid FROM u GROUP BY 1, 2)
SELECT user_id, session_id, started, ended, pages, coalesce(clicks, MAP {}) AS clicks, coalesce(unpaid, MAP {}) AS unpaid
FROM s LEFT JOIN cm USING (user_id, session_id) LEFT JOIN um USING (user_id, session_id)
"""
