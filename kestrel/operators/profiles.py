"""One profile row per user, from everything that the user did and others did to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.numeric import id_list
from kestrel.operators.feed import event_order

FACT = "struct<kind: string, id: bigint, text: string, last: bigint>"


def _fact(kind: str, id: Column | None = None, text: Column | None = None, last: Column | None = None) -> Column:
    nothing = F.lit(None)
    values = [F.lit(kind), nothing if id is None else id, nothing if text is None else text, nothing if last is None else last]
    return F.struct(*(v.alias(n) for v, n in zip(values, ("kind", "id", "text", "last")))).cast(FACT)


def user_facts(actions: DataFrame, posts: DataFrame, follow_events: DataFrame) -> DataFrame:
    """One row per thing known of a user: a session, a category, a post, or a follow in either direction."""
    none = F.array().cast("array<bigint>")
    click = F.when(F.col("click_category_id") != -1, F.array("click_category_id"))
    lists = [click, *(id_list(c, c) for c in ("order_category_ids", "pay_category_ids"))]
    categories = F.concat(*(F.coalesce(ids, none) for ids in lists))
    done = F.concat(F.array(_fact("session", text=F.col("session_id"))), F.transform(categories, lambda c: _fact("category", c)))
    follow = F.array(
        F.struct(F.col("followee").alias("user_id"), _fact("follower", F.col("follower"), last=event_order()).alias("f")),
        F.struct(F.col("follower").alias("user_id"), _fact("followee", F.col("followee"), last=event_order()).alias("f")),
    )
    facts = actions.select("user_id", F.explode(done).alias("f"))
    facts = facts.unionByName(posts.select(F.col("author").alias("user_id"), _fact("post", F.col("post_id")).alias("f")))
    facts = facts.unionByName(follow_events.select(F.explode(follow).alias("e")).select("e.user_id", "e.f"))
    return facts.select("user_id", "f.*")


def user_profiles(actions: DataFrame, posts: DataFrame, follow_events: DataFrame) -> DataFrame:
    """Actions, sessions, posts, followers, followed accounts and a map of category interests per user.

    Whatever a user lacks is 0 or an empty map. Facts are counted per user and
    thing first, which combines repeats inside each task and spreads a crawler's
    rows; a user's few remaining rows are then folded into one. A follow counts
    if the last event between the two accounts is one.
    """
    things = user_facts(actions, posts, follow_events).groupBy("user_id", "kind", "id", "text").agg(
        F.count(F.lit(1)).alias("n"), F.max("last").alias("last")
    )
    kind = F.col("kind")
    follows = F.col("last") % 2 == 0
    interest = F.when(kind == "category", F.struct("id", "n"))
    return things.groupBy("user_id").agg(
        F.sum(F.when(kind == "session", F.col("n")).otherwise(0)).alias("actions"),
        F.count_if(kind == "session").alias("sessions"),
        F.count_if(kind == "post").alias("posts"),
        F.count_if((kind == "follower") & follows).alias("followers"),
        F.count_if((kind == "followee") & follows).alias("following"),
        F.map_from_entries(F.collect_list(interest)).alias("interests"),
    )


# Reference SQL (DuckDB) over views named visit_actions, posts and follow_events.
USER_PROFILES_SQL = """
WITH e AS (SELECT follower, followee, arg_max(action, (ts, action = 'unfollow')) = 'follow' AS now FROM follow_events GROUP BY 1, 2),
c AS (SELECT user_id, click_category_id AS c FROM visit_actions WHERE click_category_id <> -1
      UNION ALL SELECT user_id, unnest(CAST(string_split(order_category_ids, ',') AS BIGINT[])) FROM visit_actions WHERE order_category_ids <> 'null'
      UNION ALL SELECT user_id, unnest(CAST(string_split(pay_category_ids, ',') AS BIGINT[])) FROM visit_actions WHERE pay_category_ids <> 'null'),
i AS (SELECT user_id, map_from_entries(list((c, n))) AS interests FROM (SELECT user_id, c, count(*) AS n FROM c GROUP BY 1, 2) GROUP BY 1),
a AS (SELECT user_id, count(*) AS actions, count(DISTINCT session_id) AS sessions FROM visit_actions GROUP BY 1),
p AS (SELECT author AS user_id, count(DISTINCT post_id) AS posts FROM posts GROUP BY 1),
r AS (SELECT followee AS user_id, count_if(now) AS followers FROM e GROUP BY 1),
g AS (SELECT follower AS user_id, count_if(now) AS following FROM e GROUP BY 1),
u AS (SELECT user_id FROM a UNION SELECT user_id FROM p UNION SELECT user_id FROM r UNION SELECT user_id FROM g)
SELECT user_id, coalesce(actions, 0) AS actions, coalesce(sessions, 0) AS sessions, coalesce(posts, 0) AS posts,
       CAST(coalesce(followers, 0) AS BIGINT) AS followers, CAST(coalesce(following, 0) AS BIGINT) AS following,
       coalesce(interests, MAP {}) AS interests
FROM u LEFT JOIN a USING (user_id) LEFT JOIN p USING (user_id) LEFT JOIN r USING (user_id) LEFT JOIN g USING (user_id) LEFT JOIN i USING (user_id)
"""
