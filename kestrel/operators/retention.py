"""Which users come back, and how many days later."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.times import checked_date


def retention_cohorts(actions: DataFrame) -> DataFrame:
    """Of the users first seen on a day, how many are active on that day and on each later one.

    Rows are reduced to one per user and day before a user's days meet, so a
    crawler brings at most one row per calendar day to the second step. Everyone
    in a cohort is active on its first day, which gives the size of the cohort.
    A date that is not ``yyyy-MM-dd`` fails the job.
    """
    days = actions.select("user_id", checked_date(F.col("date"), "date").alias("day")).distinct()
    users = days.groupBy("user_id").agg(F.min("day").alias("cohort"), F.collect_list("day").alias("days"))
    seen = users.select("cohort", F.explode("days").alias("day")).select("cohort", F.datediff("day", "cohort").alias("days_later"))
    counted = seen.groupBy("cohort", "days_later").agg(F.count(F.lit(1)).alias("active"))
    first_day = F.max(F.when(F.col("days_later") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return counted.withColumn("cohort_users", first_day).withColumn("retention", F.col("active") / F.col("cohort_users"))


# Reference SQL (DuckDB) over a view named visit_actions.
RETENTION_COHORTS_SQL = """
WITH f AS (SELECT user_id, min(CAST(date AS DATE)) AS cohort FROM visit_actions GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_users FROM f GROUP BY 1),
a AS (SELECT cohort, CAST(CAST(date AS DATE) - cohort AS INTEGER) AS days_later, count(DISTINCT user_id) AS active
      FROM visit_actions JOIN f USING (user_id) GROUP BY 1, 2)
SELECT cohort, days_later, active, cohort_users, active / cohort_users AS retention FROM a JOIN s USING (cohort)
"""
