"""Web analytics over sessions: where visits start and end, and how long pages are looked at."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.times import checked_utc_seconds

MINUTE_CHARS = 16


def page_visit_report(actions: DataFrame) -> DataFrame:
    """Visits, entries, exits, bounces and seconds per page, and the share of its visits that end the session.

    A session's rows are ordered by time, then page. A window over whole sessions
    would put a crawler's session into one task, so each minute of a session is
    ordered by itself and summed up as its first and last row. Only those two meet
    in a second window, which finds the session's first and last row and the time
    from one minute to the next. A time of any other form fails the job.
    """
    rows = actions.select(
        "session_id",
        "page_id",
        F.substring("action_time", 1, MINUTE_CHARS).alias("minute"),
        checked_utc_seconds(F.col("action_time"), "action_time").alias("t"),
    )
    inside = Window.partitionBy("session_id", "minute").orderBy("t", "page_id")
    marked = rows.select("*", F.lead("t").over(inside).alias("next_t"), F.row_number().over(inside).alias("place"))
    seconds = F.coalesce(F.col("next_t") - F.col("t"), F.lit(0))
    none = F.lit(0)
    within = marked.select(
        "page_id", F.lit(1).alias("visits"), none.alias("entries"), none.alias("exits"), none.alias("bounces"), seconds.alias("seconds")
    )

    ends = F.array_compact(F.array(F.when(F.col("place") == 1, F.lit("first")), F.when(F.col("next_t").isNull(), F.lit("last"))))
    edges = marked.where("place = 1 OR next_t IS NULL").select("session_id", "minute", "page_id", "t", "place", F.explode(ends).alias("end"))
    across = Window.partitionBy("session_id").orderBy("minute", "end")
    edges = edges.select(
        "page_id", "end", "t", "place", F.lead("t").over(across).alias("next_t"), F.row_number().over(across).alias("nth")
    )
    is_last = F.col("end") == "last"
    is_exit = is_last & F.col("next_t").isNull()
    between = edges.select(
        "page_id",
        none.alias("visits"),
        ((F.col("end") == "first") & (F.col("nth") == 1)).cast("int").alias("entries"),
        is_exit.cast("int").alias("exits"),
        (is_exit & (F.col("nth") == 2) & (F.col("place") == 1)).cast("int").alias("bounces"),
        F.when(is_last, seconds).otherwise(0).alias("seconds"),
    )
    totals = [F.sum(c).alias(c) for c in ("visits", "entries", "exits", "bounces", "seconds")]
    report = within.unionByName(between).groupBy("page_id").agg(*totals)
    return report.withColumn("exit_rate", F.col("exits") / F.col("visits"))


# Reference SQL (DuckDB) over a view named visit_actions.
PAGE_VISIT_REPORT_SQL = """
WITH r AS (SELECT page_id, epoch(CAST(action_time AS TIMESTAMP)) AS t,
                  epoch(lead(CAST(action_time AS TIMESTAMP)) OVER w) AS next_t, lag(page_id) OVER w IS NULL AS entry
           FROM visit_actions WINDOW w AS (PARTITION BY session_id ORDER BY action_time, page_id))
SELECT page_id, count(*) AS visits, count_if(entry) AS entries, count_if(next_t IS NULL) AS exits,
       count_if(entry AND next_t IS NULL) AS bounces, CAST(sum(coalesce(next_t - t, 0)) AS BIGINT) AS seconds,
       count_if(next_t IS NULL) / count(*) AS exit_rate
FROM r GROUP BY 1
"""
