"""Visits of users over a stream of actions: runs of actions without a long pause, exact with late rows too.

Actions of one user that lie in the same slot of time, as long as the longest
pause, always belong to the same visit. So the state holds one row per user, slot
and page, which any batch can add to in any order. Visits are put together from
slots when they are read: a late action may lengthen a visit or join two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.times import utc_seconds
from kestrel.streaming.sinks import run_batches
from kestrel.streaming.tallies import BatchTallies

PAUSE_SECONDS = 30 * 60
ACTION_SCHEMA = "user_id bigint, page_id bigint, action_time string"
STATE = "user_id bigint, slot bigint, page_id bigint, first bigint, last bigint, actions bigint"


def read_actions(spark: SparkSession, path: str, fmt: str = "parquet", files_per_batch: int = 1) -> DataFrame:
    """A stream of actions from a folder of files."""
    return spark.readStream.format(fmt).schema(ACTION_SCHEMA).option("maxFilesPerTrigger", files_per_batch).load(path)


def _summed(slots: DataFrame) -> DataFrame:
    return slots.groupBy("user_id", "slot", "page_id").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("actions").alias("actions")
    )


def _slots(spark: SparkSession, out_dir: str, merge_every: int = 10) -> BatchTallies:
    return BatchTallies(spark, f"{out_dir}/slots", STATE, _summed, merge_every)


def run_user_visits(
    actions: DataFrame, out_dir: str, checkpoint: str, pause: int = PAUSE_SECONDS, merge_every: int = 10, until_done: bool = True
):
    """Add each micro-batch's actions to the state; rows without a valid time go to the quarantine.

    A time is ``yyyy-MM-dd HH:mm:ss`` in UTC. ``out_dir`` belongs to this query and
    its checkpoint and is read with the same ``pause``.
    """
    spark = actions.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        timed = batch.withColumn("t", utc_seconds(F.col("action_time"))).persist()
        # Times in a slot of pause + 1 seconds are at most one pause apart.
        slot = F.floor(F.col("t") / (pause + 1)).alias("slot")
        rows = timed.where("t IS NOT NULL").select(
            "user_id", slot, "page_id", F.col("t").alias("first"), F.col("t").alias("last"), F.lit(1).cast("bigint").alias("actions")
        )
        _slots(spark, out_dir, merge_every).write(batch_id, _summed(rows))
        bad = timed.where("t IS NULL").select("user_id", "page_id", "action_time")
        bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
        timed.unpersist()

    return run_batches(actions, write, checkpoint, until_done=until_done)


def read_user_visits(spark: SparkSession, out_dir: str, pause: int = PAUSE_SECONDS) -> DataFrame:
    """(user_id, started, ended, actions, pages) per visit, as of the last finished batch.

    The window over a user sees one row per slot of time, however many actions it had.
    """
    slots = _slots(spark, out_dir).read().groupBy("user_id", "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("actions").alias("actions"), F.collect_set("page_id").alias("pages")
    )
    in_time = Window.partitionBy("user_id").orderBy("slot")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_time) > pause, F.lit(True))
    marked = slots.withColumn("start", F.when(starts, F.col("first")))
    visits = marked.withColumn("start", F.last("start", ignorenulls=True).over(in_time)).groupBy("user_id", "start").agg(
        F.max("last").alias("ended"),
        F.sum("actions").alias("actions"),
        F.size(F.array_distinct(F.flatten(F.collect_list("pages")))).cast("bigint").alias("pages"),
    )
    times = [F.timestamp_seconds("start").alias("started"), F.timestamp_seconds("ended").alias("ended")]
    return visits.select("user_id", *times, "actions", "pages")


def read_untimed_actions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Actions that were set aside because their time is none."""
    return spark.read.schema(f"{ACTION_SCHEMA}, batch_id bigint").parquet(f"{out_dir}/quarantine").drop("batch_id")


# Reference SQL (DuckDB) over a view named visit_actions.
USER_VISITS_SQL = """
WITH a AS (SELECT user_id, page_id, TRY_CAST(action_time AS TIMESTAMP) AS t FROM visit_actions
           WHERE regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')),
g AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY user_id ORDER BY t) > INTERVAL 30 MINUTE, true) AS new FROM a WHERE t IS NOT NULL),
v AS (SELECT *, count_if(new) OVER (PARTITION BY user_id ORDER BY t) AS visit FROM g)
SELECT user_id, min(t) AS started, max(t) AS ended, count(*) AS actions, count(DISTINCT page_id) AS pages FROM v GROUP BY user_id, visit
"""
