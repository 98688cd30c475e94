"""A running ad report over a stream of click log lines: clicks and distinct users per day, province, city and ad.

Exact distinct users need every user of every ad, so that is what the state holds:
clicks per (day, province, city, ad, user). It is a table, not operator memory, and
each micro-batch adds the counts of its own lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.streaming.sinks import run_batches
from kestrel.streaming.tallies import BatchTallies

GOOD_LINE = r"^[0-9]{13}( [^ ]+){4} *\z"
KEYS = ["day", "province", "city", "ad"]
STATE = "day date, province string, city string, ad string, user string, clicks bigint"
QUARANTINE = "path string, line_no bigint, line string, batch_id bigint"


def parse_ad_clicks(lines: DataFrame) -> DataFrame:
    """(path, line_no, line, good, day, province, city, ad, user) of ``epoch_ms province city user ad`` lines.

    A good line has exactly these five fields with one space between them, and 13
    digits of time; spaces after the last are ignored. The day is the UTC date.
    """
    f = F.split("line", " ")
    good = F.coalesce(F.col("line").rlike(GOOD_LINE), F.lit(False))
    day = F.when(good, F.date_from_unix_date(F.floor(F.get(f, 0).cast("bigint") / 86_400_000).cast("int")))
    texts = [F.get(f, place).alias(name) for name, place in (("province", 1), ("city", 2), ("ad", 4), ("user", 3))]
    return lines.select("path", "line_no", "line", good.alias("good"), day.alias("day"), *texts)


def _summed(clicks: DataFrame) -> DataFrame:
    return clicks.groupBy(*KEYS, "user").agg(F.sum("clicks").alias("clicks"))


def user_clicks(spark: SparkSession, out_dir: str, merge_every: int = 10) -> BatchTallies:
    """Clicks per day, province, city, ad and user."""
    return BatchTallies(spark, f"{out_dir}/clicks", STATE, _summed, merge_every)


def run_ad_report(lines: DataFrame, out_dir: str, checkpoint: str, merge_every: int = 10, until_done: bool = True):
    """Feed the report and the quarantine of bad lines from one pass over each micro-batch.

    ``out_dir`` belongs to this query and its checkpoint: a batch that runs again
    replaces what it wrote itself, and nothing else.
    """
    spark = lines.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_ad_clicks(batch).persist()
        counts = parsed.where("good").groupBy(*KEYS, "user").agg(F.count(F.lit(1)).alias("clicks"))
        user_clicks(spark, out_dir, merge_every).write(batch_id, counts)
        parsed.where("NOT good").select("path", "line_no", "line").write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
        parsed.unpersist()

    return run_batches(lines, write, checkpoint, until_done=until_done)


def read_ad_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """The report as of the last finished batch."""
    return user_clicks(spark, out_dir).read().groupBy(*KEYS).agg(F.sum("clicks").alias("clicks"), F.count(F.lit(1)).alias("users"))


def read_bad_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Lines that are no click, with where they came from."""
    return spark.read.schema(QUARANTINE).parquet(f"{out_dir}/quarantine").select("path", "line_no", "line")


# Reference SQL (DuckDB) over a view named text_lines.
AD_CLICK_REPORT_SQL = """
WITH f AS (SELECT string_split(rtrim(line, ' '), ' ') AS f FROM text_lines
           WHERE starts_with(path, 'landing/adclick/') AND regexp_full_match(line, '[0-9]{13}( [^ ]+){4} *', 's'))
SELECT CAST(epoch_ms(CAST(f[1] AS BIGINT)) AS DATE) AS day, f[2] AS province, f[3] AS city, f[5] AS ad,
       count(*) AS clicks, count(DISTINCT f[4]) AS users
FROM f GROUP BY 1, 2, 3, 4
"""
