"""Clickstream reports over the user action log.

Input is the raw action log: one row per search, click, order or payment, with
``-1`` and the text ``null`` standing for "unused". The reports count category
popularity, rank sessions inside the hottest categories and measure page-to-page
conversion. All of them are single lazy plans: no ``collect`` between stages,
partial aggregation before every shuffle, and per-group limits that Spark turns
into a ``WindowGroupLimit`` before the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.numeric import checked_id_list, id_list, parse_id_list

LIST_COLUMNS = ("order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids")


def _is_click(df_col: Column) -> Column:
    return df_col.isNotNull() & (df_col != F.lit(-1))


def _list_present(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit("null"))


def normalize_actions(actions: DataFrame, on_bad: str = "fail") -> DataFrame:
    """Typed actions: sentinels to NULL, id lists to arrays, times to timestamps.

    ``action_time`` is read as UTC wall time whatever the session time zone.
    With ``on_bad='fail'`` (default) a bad time or list token fails the job
    rather than passing silently; with ``on_bad='drop'`` rows holding one are
    left out. Parsing and checking are two projections, so each value is
    parsed once.
    """
    if on_bad not in ("fail", "drop"):
        raise ValueError("on_bad must be 'fail' or 'drop'")
    parsed = actions.select(
        "*",
        F.try_to_timestamp(F.col("date"), F.lit("yyyy-MM-dd")).alias("_day"),
        F.try_to_timestamp(F.concat(F.col("action_time"), F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z")).alias("_time"),
        *[parse_id_list(c).alias(f"_{c}") for c in LIST_COLUMNS],
    )
    if on_bad == "drop":
        good = (F.col("date").isNull() | F.col("_day").isNotNull()) & (F.col("action_time").isNull() | F.col("_time").isNotNull())
        for c in LIST_COLUMNS:
            good = good & ~F.coalesce(F.exists(f"_{c}", lambda x: x.isNull()), F.lit(False))
        parsed = parsed.where(good)

    def checked(value: str, raw: str, what: str) -> Column:
        return F.when(F.col(raw).isNotNull() & F.col(value).isNull(), F.raise_error(F.concat(F.lit(f"invalid {what}: "), F.col(raw)))).otherwise(F.col(value))

    return parsed.select(
        checked("_day", "date", "date").cast("date").alias("date"),
        "user_id",
        "session_id",
        "page_id",
        checked("_time", "action_time", "action_time").alias("action_time"),
        F.when(F.col("search_keyword") != F.lit("null"), F.col("search_keyword")).alias("search_keyword"),
        F.when(F.col("click_category_id") != -1, F.col("click_category_id")).alias("click_category_id"),
        F.when(F.col("click_product_id") != -1, F.col("click_product_id")).alias("click_product_id"),
        *[checked_id_list(F.col(f"_{c}"), F.col(c), c).alias(c) for c in LIST_COLUMNS],
        "city_id",
    )


def category_counts_exclusive(actions: DataFrame) -> DataFrame:
    """Clicks, orders and pays per category; a row is a click, else an order, else a pay.

    One pass: each row yields one id array and one kind, the array is exploded
    and three conditional counts are taken with a map-side partial aggregate.
    """
    click = _is_click(F.col("click_category_id"))
    order = _list_present(F.col("order_category_ids"))
    pay = _list_present(F.col("pay_category_ids"))
    kind = F.when(click, F.lit(0)).when(order, F.lit(1)).when(pay, F.lit(2))
    ids = (
        F.when(click, F.array(F.col("click_category_id")))
        .when(order, id_list("order_category_ids", "order_category_ids"))
        .when(pay, id_list("pay_category_ids", "pay_category_ids"))
    )
    return (
        actions.select(kind.alias("kind"), ids.alias("ids"))
        .where(F.col("kind").isNotNull())
        .select("kind", F.explode("ids").alias("category_id"))
        .groupBy("category_id")
        .agg(
            F.count_if(F.col("kind") == 0).alias("clicks"),
            F.count_if(F.col("kind") == 1).alias("orders"),
            F.count_if(F.col("kind") == 2).alias("pays"),
        )
    )


def category_counts_independent(actions: DataFrame) -> DataFrame:
    """As ``category_counts_exclusive`` but every kind a row fills counts."""
    def tagged(ids: Column, kind: int) -> Column:
        return F.transform(ids, lambda i: F.struct(i.alias("category_id"), F.lit(kind).alias("kind")))

    empty = F.array().cast("array<struct<category_id:bigint,kind:int>>")
    click_ids = F.when(_is_click(F.col("click_category_id")), tagged(F.array(F.col("click_category_id")), 0)).otherwise(empty)
    order_ids = F.coalesce(tagged(id_list("order_category_ids", "order_category_ids"), 1), empty)
    pay_ids = F.coalesce(tagged(id_list("pay_category_ids", "pay_category_ids"), 2), empty)
    return (
        actions.select(F.explode(F.concat(click_ids, order_ids, pay_ids)).alias("e"))
        .groupBy(F.col("e.category_id").alias("category_id"))
        .agg(
            F.count_if(F.col("e.kind") == 0).alias("clicks"),
            F.count_if(F.col("e.kind") == 1).alias("orders"),
            F.count_if(F.col("e.kind") == 2).alias("pays"),
        )
    )


def hot_categories(actions: DataFrame, k: int = 10) -> DataFrame:
    """The k most popular categories by clicks, then orders, then pays.

    Ties fall to the smaller category id. The global top-k runs as
    ``TakeOrderedAndProject``: each task keeps k rows, so only k rows per task
    cross the network, and the rank is numbered over those k rows only.
    """
    order = [F.desc("clicks"), F.desc("orders"), F.desc("pays"), F.asc("category_id")]
    top = category_counts_exclusive(actions).orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def hot_category_top_sessions(actions: DataFrame, k: int = 10, m: int = 10) -> DataFrame:
    """For each of the k hot categories, the m sessions that clicked it most.

    The hot set has at most k rows, so broadcasting it is bounded by the
    parameter, not by the data. Click counts per (category, session) are
    partially aggregated before the shuffle, and the per-category limit is a
    ``WindowGroupLimit`` applied before the window's exchange as well.
    """
    hot = F.broadcast(hot_categories(actions, k).select(F.col("category_id").alias("click_category_id")))
    clicks = actions.where(_is_click(F.col("click_category_id"))).select("click_category_id", "session_id")
    counted = (
        clicks.join(hot, "click_category_id", "left_semi")
        .groupBy(F.col("click_category_id").alias("category_id"), "session_id")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    w = Window.partitionBy("category_id").orderBy(F.desc("clicks"), F.asc("session_id"))
    return counted.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= m)


def page_hops(actions: DataFrame, bucket_chars: int = 16) -> DataFrame:
    """Consecutive page pairs (from_page, to_page) inside each session.

    Actions are ordered by ``action_time`` as text, then ``page_id``. A window
    over whole sessions would put a crawler's giant session into one task, so
    the order is cut into time buckets (the first ``bucket_chars`` characters
    of the time text; 16 means per minute, and prefix order agrees with text
    order). One window over (session, bucket) yields the pairs inside each
    bucket and marks each bucket's first and last row; a second window over
    just those boundary rows (at most two per session and bucket) pairs the
    last page of a bucket with the first page of the next one.
    """
    rows = actions.select(
        "session_id",
        F.col("action_time").alias("t"),
        F.col("page_id").alias("page"),
        F.substring("action_time", 1, bucket_chars).alias("bucket"),
    )
    inner_w = Window.partitionBy("session_id", "bucket").orderBy("t", "page")
    marked = rows.select(
        "session_id", "bucket", "page",
        F.lead("page").over(inner_w).alias("next_page"),
        F.row_number().over(inner_w).alias("place"),
    )
    inner = marked.where(F.col("next_page").isNotNull()).select(
        F.col("page").alias("from_page"), F.col("next_page").alias("to_page")
    )
    # Boundary rows: kind 0 = first row of its bucket, kind 1 = last row.
    kinds = F.filter(
        F.array(F.when(F.col("place") == 1, F.lit(0)), F.when(F.col("next_page").isNull(), F.lit(1))),
        lambda k: k.isNotNull(),
    )
    bounds = marked.where((F.col("place") == 1) | F.col("next_page").isNull()).select(
        "session_id", "bucket", "page", F.explode(kinds).alias("kind")
    )
    cross_w = Window.partitionBy("session_id").orderBy("bucket", "kind")
    cross = (
        bounds.select("kind", F.col("page").alias("from_page"), F.lead("page").over(cross_w).alias("to_page"))
        .where((F.col("kind") == 1) & F.col("to_page").isNotNull())
        .select("from_page", "to_page")
    )
    return inner.unionByName(cross)


def _conversion(actions: DataFrame, hops: DataFrame) -> DataFrame:
    counted = hops.groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("hops"))
    visits = actions.groupBy(F.col("page_id").alias("from_page")).agg(F.count(F.lit(1)).alias("visits"))
    return counted.join(visits, "from_page").select(
        "from_page", "to_page", "hops", "visits", (F.col("hops") / F.col("visits")).cast("double").alias("rate")
    )


def page_flow_conversion(actions: DataFrame) -> DataFrame:
    """Single-hop conversion: hops from one page to the next over all visits of the first.

    Visits count every row of the page, including the last action of a session.
    """
    return _conversion(actions, page_hops(actions))


def page_path_conversion(actions: DataFrame, path: list[int] | tuple[int, ...] = (1, 2, 3, 4, 5)) -> DataFrame:
    """Conversion along a fixed page path, step by step.

    Hops are paired on the full session sequence first and filtered after, so
    a detour (1, 9, 2) is not a 1-to-2 hop. Steps without hops are absent.
    """
    steps = list(zip(path[:-1], path[1:]))
    if not steps:
        return _conversion(actions, page_hops(actions)).limit(0)
    keep = None
    for a, b in steps:
        cond = (F.col("from_page") == a) & (F.col("to_page") == b)
        keep = cond if keep is None else keep | cond
    return _conversion(actions, page_hops(actions).where(keep))


# Reference SQL (DuckDB) for the counts above, over a view named visit_actions.
CATEGORY_COUNTS_EXCLUSIVE_SQL = """
WITH a AS (
  SELECT *,
         click_category_id IS NOT NULL AND click_category_id <> -1 AS is_click,
         order_category_ids IS NOT NULL AND order_category_ids <> 'null' AS has_order,
         pay_category_ids IS NOT NULL AND pay_category_ids <> 'null' AS has_pay
  FROM visit_actions
), k AS (
  SELECT click_category_id AS category_id, 1 AS c, 0 AS o, 0 AS p FROM a WHERE is_click
  UNION ALL
  SELECT CAST(unnest(string_split(order_category_ids, ',')) AS BIGINT), 0, 1, 0 FROM a
  WHERE NOT is_click AND has_order
  UNION ALL
  SELECT CAST(unnest(string_split(pay_category_ids, ',')) AS BIGINT), 0, 0, 1 FROM a
  WHERE NOT is_click AND NOT has_order AND has_pay
)
SELECT category_id, CAST(sum(c) AS BIGINT) AS clicks, CAST(sum(o) AS BIGINT) AS orders,
       CAST(sum(p) AS BIGINT) AS pays
FROM k GROUP BY category_id
"""

CATEGORY_COUNTS_INDEPENDENT_SQL = """
WITH k AS (
  SELECT click_category_id AS category_id, 1 AS c, 0 AS o, 0 AS p FROM visit_actions
  WHERE click_category_id IS NOT NULL AND click_category_id <> -1
  UNION ALL
  SELECT CAST(unnest(string_split(order_category_ids, ',')) AS BIGINT), 0, 1, 0 FROM visit_actions
  WHERE order_category_ids IS NOT NULL AND order_category_ids <> 'null'
  UNION ALL
  SELECT CAST(unnest(string_split(pay_category_ids, ',')) AS BIGINT), 0, 0, 1 FROM visit_actions
  WHERE pay_category_ids IS NOT NULL AND pay_category_ids <> 'null'
)
SELECT category_id, CAST(sum(c) AS BIGINT) AS clicks, CAST(sum(o) AS BIGINT) AS orders,
       CAST(sum(p) AS BIGINT) AS pays
FROM k GROUP BY category_id
"""

HOT_CATEGORIES_TOP10_SQL = f"""
WITH counts AS ({CATEGORY_COUNTS_EXCLUSIVE_SQL})
SELECT category_id, clicks, orders, pays,
       CAST(row_number() OVER (ORDER BY clicks DESC, orders DESC, pays DESC, category_id) AS INTEGER) AS rank
FROM counts
ORDER BY clicks DESC, orders DESC, pays DESC, category_id
LIMIT 10
"""

HOT_CATEGORY_TOP_SESSIONS_SQL = f"""
WITH hot AS ({HOT_CATEGORIES_TOP10_SQL}),
c AS (
  SELECT click_category_id AS category_id, session_id, CAST(count(*) AS BIGINT) AS clicks
  FROM visit_actions WHERE click_category_id IN (SELECT category_id FROM hot)
  GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY category_id ORDER BY clicks DESC, session_id) AS INTEGER) AS rank
  FROM c
)
SELECT category_id, session_id, clicks, rank FROM r WHERE rank <= 10
"""

PAGE_FLOW_CONVERSION_SQL = """
WITH s AS (
  SELECT page_id AS from_page,
         lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS to_page
  FROM visit_actions
), h AS (
  SELECT from_page, to_page, CAST(count(*) AS BIGINT) AS hops FROM s WHERE to_page IS NOT NULL GROUP BY 1, 2
), v AS (
  SELECT page_id AS from_page, CAST(count(*) AS BIGINT) AS visits FROM visit_actions GROUP BY 1
)
SELECT h.from_page, h.to_page, h.hops, v.visits, CAST(h.hops AS DOUBLE) / v.visits AS rate
FROM h JOIN v USING (from_page)
"""

PAGE_PATH_CONVERSION_SQL = f"""
SELECT * FROM ({PAGE_FLOW_CONVERSION_SQL}) f
WHERE (from_page = 1 AND to_page = 2) OR (from_page = 2 AND to_page = 3)
   OR (from_page = 3 AND to_page = 4) OR (from_page = 4 AND to_page = 5)
"""
