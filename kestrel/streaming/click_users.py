"""Clicks from a topic with the city and age of their user, looked up in the versioned cell store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.numeric import SIGNED_DIGITS
from kestrel.operators.cells import scan_latest
from kestrel.operators.messages import typed_clicks
from kestrel.streaming.sinks import run_batches
from kestrel.streaming.topics import distinct_records

CLICKS = "partition int, offset bigint, user_id bigint, page_id bigint, action string, city string, age int, batch_id bigint"
QUARANTINE = "partition int, offset bigint, value string, batch_id bigint"


def user_details(store: DataFrame, family: str = "info") -> DataFrame:
    """(row_key, city, age) from the newest cells of each user in a cell store; an age that is no 32-bit integer is NULL."""
    newest = scan_latest(store.where((F.col("family") == family) & F.col("qualifier").isin("city", "age")))

    def cell(name: str):
        return F.max(F.when(F.col("qualifier") == name, F.col("value")))

    age = cell("age")
    return newest.groupBy("row_key").agg(cell("city").alias("city"), F.when(age.rlike(SIGNED_DIGITS), age.try_cast("int")).alias("age"))


def with_user_details(clicks: DataFrame, users: DataFrame, no_city: str = "unknown", no_age: int = 0) -> DataFrame:
    """Clicks with their user's city and age, or the defaults where the store has none."""
    keyed = clicks.withColumn("row_key", F.concat(F.lit("u"), F.col("user_id").cast("string")))
    return keyed.join(users, "row_key", "left").select(
        "partition", "offset", "user_id", "page_id", "action",
        F.coalesce("city", F.lit(no_city)).alias("city"), F.coalesce("age", F.lit(no_age)).alias("age"),
    )


def run_click_enrichment(
    records: DataFrame, users: DataFrame, out_dir: str, checkpoint: str, topic: str = "clicks", no_city: str = "unknown", no_age: int = 0,
    until_done: bool = True,
):
    """Write each micro-batch's clicks with their users' details, and set aside records that name no user.

    Records that the broker delivers again count once, also after a restart.
    ``users`` is looked up anew in each batch, so it should be a written table.
    ``out_dir`` belongs to this query and its checkpoint: a batch that runs again
    replaces what it wrote itself.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        typed = typed_clicks(batch).persist()
        found = with_user_details(typed.where("user_id IS NOT NULL"), users, no_city, no_age)
        found.write.mode("overwrite").parquet(f"{out_dir}/clicks/batch_id={batch_id}")
        other = typed.where("user_id IS NULL").select("partition", "offset", "value")
        other.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
        typed.unpersist()

    return run_batches(distinct_records(records.where(F.col("topic") == topic)), write, checkpoint, until_done=until_done)


def read_enriched_clicks(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clicks of all finished batches."""
    return spark.read.schema(CLICKS).parquet(f"{out_dir}/clicks").drop("batch_id")


def read_other_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """Records of the topic that name no user."""
    return spark.read.schema(QUARANTINE).parquet(f"{out_dir}/quarantine").drop("batch_id")
