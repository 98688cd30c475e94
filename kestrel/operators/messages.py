"""Aggregates over a broker message log: histograms, per-bucket maxima, totals.

The log has broker columns (topic, partition, offset, key, value, timestamp).
A re-delivered record repeats its (topic, partition, offset) exactly, so
duplicate-sensitive measures (sums, counts, means, orderings) first keep one
row per record; maxima are duplicate-insensitive and skip that shuffle.
Numeric values count only when written as an optional minus sign and digits.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.numeric import strict_bigint

RECORD_KEY = ["topic", "partition", "offset"]


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per record (topic, partition, offset)."""
    return messages.dropDuplicates(RECORD_KEY)


def numeric_values(messages: DataFrame, topic: str = "numbers", dedupe: bool = True) -> DataFrame:
    """Counted values of ``topic`` as (partition, offset, key, value bigint)."""
    recs = messages.where(F.col("topic") == topic)
    values = recs.select("topic", "partition", "offset", "key", strict_bigint("value").alias("value")).where(
        F.col("value").isNotNull()
    )
    if dedupe:
        values = values.dropDuplicates(RECORD_KEY)
    return values.drop("topic")


def count_histogram_map(messages: DataFrame) -> DataFrame:
    """One row holding a map topic -> number of distinct records.

    The counting is distributed; only the final (topic, count) pairs meet in
    one row, so this suits small key sets such as topic names.
    """
    per_topic = distinct_records(messages.select(*RECORD_KEY)).groupBy("topic").agg(F.count(F.lit(1)).alias("n"))
    return per_topic.agg(
        F.coalesce(
            F.map_from_entries(F.collect_list(F.struct("topic", "n"))),
            F.create_map().cast("map<string,bigint>"),
        ).alias("counts")
    )


def bucket_max(values: DataFrame, bucket: str = "partition") -> DataFrame:
    """Largest value per bucket."""
    return values.groupBy(bucket).agg(F.max("value").alias("max_value"))


def sum_of_bucket_max(values: DataFrame, bucket: str = "partition") -> DataFrame:
    """Sum over buckets of each bucket's largest value; NULL when nothing counts."""
    return bucket_max(values, bucket).agg(F.sum("max_value").alias("total"))


def max_then_sum_by_key(values: DataFrame, bucket: str = "partition", zero: int = 0) -> DataFrame:
    """Per key: the maximum of each bucket, floored at ``zero``, summed over buckets.

    Both levels are partial aggregates, so a hot key is combined map-side
    before any shuffle.
    """
    per_bucket = values.groupBy("key", bucket).agg(F.greatest(F.max("value"), F.lit(zero).cast("bigint")).alias("m"))
    return per_bucket.groupBy("key").agg(F.sum("m").alias("total"))


def truncated_mean_expr(col: str = "value"):
    """Mean truncated toward zero as a built-in aggregate expression; NULL for no rows."""
    return F.expr(f"CAST(sum(CAST({col} AS DECIMAL(38, 0))) div count({col}) AS BIGINT)")


def register_int_avg(spark: SparkSession, name: str = "int_avg"):
    """Register a grouped-aggregate function ``name`` for SQL: truncated integer mean.

    It exists so that SQL users can call the same average as a named function;
    the built-in ``truncated_mean_expr`` gives the same result and, unlike a
    Python aggregate, combines partially before the shuffle.
    """

    @F.pandas_udf("bigint")
    def int_avg(v: pd.Series) -> int | None:
        vals = [int(x) for x in v.dropna()]
        if not vals:
            return None
        s = sum(vals)
        q = abs(s) // len(vals)
        return q if s >= 0 else -q

    spark.udf.register(name, int_avg)
    return int_avg


def truncated_mean_by_partition(values: DataFrame, use_registered: bool = False) -> DataFrame:
    """Per partition: n values and their mean truncated toward zero."""
    if use_registered:
        spark = values.sparkSession
        register_int_avg(spark)
        # A Python grouped aggregate cannot share an ``agg`` with built-ins.
        means = values.groupBy("partition").agg(F.expr("int_avg(value)").alias("mean"))
        counts = values.groupBy("partition").agg(F.count("value").alias("n"))
        return counts.join(means, "partition").select("partition", "n", "mean")
    return values.groupBy("partition").agg(F.count("value").alias("n"), truncated_mean_expr().alias("mean"))


def global_totals(values: DataFrame) -> DataFrame:
    """One row: the sum of values (NULL if none) and their number."""
    return values.agg(F.sum("value").alias("total"), F.count("value").alias("n"))


def observed_totals(values: DataFrame, out_dir: str) -> DataFrame:
    """Write (partition, offset, value) to ``out_dir`` and observe sum and count in that pass.

    The metrics are collected by ``DataFrame.observe`` in the writing stage
    itself (no second scan). Spark merges a task's metrics only when the task
    succeeds, and the observation sits in the final stage, so a retried or
    speculative task is not counted twice.
    """
    obs = Observation("totals")
    (
        values.select("partition", "offset", "value")
        .observe(obs, F.sum("value").alias("total"), F.count("value").alias("n"))
        .write.mode("errorifexists")
        .parquet(out_dir)
    )
    m = obs.get
    spark = values.sparkSession
    return spark.createDataFrame([(m.get("total"), m.get("n", 0))], "total bigint, n bigint")


def take_smallest_k(values: DataFrame, k: int = 3) -> DataFrame:
    """The k smallest values ascending, repeats kept, numbered from 1.

    ``orderBy().limit()`` runs as a per-task top-k, so only k rows per task move.
    """
    top = values.select("value").orderBy("value").limit(k)
    return top.select(F.row_number().over(Window.orderBy("value")).alias("pos"), "value")


CLICK_SCHEMA = "user_id bigint, page_id bigint, action string"
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _typed_field(v, name: str, types: tuple[str, ...], cast: str):
    """Field ``name`` of the parsed JSON object, NULL unless its JSON type is one of ``types``."""
    kind = F.expr(f"schema_of_variant(variant_get({v}, '$.{name}'))")
    return F.when(kind.isin(list(types)), F.expr(f"variant_get({v}, '$.{name}', '{cast}')"))


def typed_clicks(records: DataFrame) -> DataFrame:
    """(partition, offset, value, user_id, page_id, action) of records whose value is a JSON click.

    Values are parsed to VARIANT so each field's JSON type can be checked: a
    missing or ill-typed field (a quoted number, a numeric action) is NULL,
    and a value that is not a JSON object gives all three NULL. Objects the
    strict parser refuses (repeated keys) are read by the lenient JSON reader
    instead.
    """
    parsed = records.select("partition", "offset", "value", F.expr("try_parse_json(value)").alias("_v"))
    is_object = F.expr("schema_of_variant(_v)").startswith("OBJECT")
    lenient = F.from_json("value", CLICK_SCHEMA, {"mode": "PERMISSIVE"})
    # As the only element of an array, a value cannot have text behind its object.
    one = F.size(F.from_json(F.concat(F.lit("["), "value", F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})) == 1
    strict = {
        "user_id": _typed_field("_v", "user_id", INTEGER_TYPES, "bigint"),
        "page_id": _typed_field("_v", "page_id", INTEGER_TYPES, "bigint"),
        "action": _typed_field("_v", "action", ("STRING",), "string"),
    }
    fields = [
        F.when(one & F.col("_v").isNull(), lenient[name]).when(one & is_object, expr).alias(name)
        for name, expr in strict.items()
    ]
    return parsed.select("partition", "offset", "value", *fields)


def click_json_fields(messages: DataFrame, topic: str = "clicks") -> DataFrame:
    """Parse JSON click values into typed columns and render canonical JSON back, without NULL fields and white space."""
    typed = typed_clicks(distinct_records(messages.where(F.col("topic") == topic)))
    return typed.select(
        "partition", "offset", "user_id", "page_id", "action",
        F.to_json(F.struct("user_id", "page_id", "action")).alias("json"),
    )


_NUMBERS_SQL = """
  SELECT DISTINCT topic, "partition", "offset", key, CAST(value AS BIGINT) AS value
  FROM topic_messages WHERE topic = 'numbers' AND regexp_full_match(value, '-?[0-9]+')
"""

# Reference SQL (DuckDB) over a view named topic_messages.
BUCKET_MAX_SQL = f"""SELECT "partition", max(value) AS max_value FROM ({_NUMBERS_SQL}) GROUP BY 1"""

SUM_OF_BUCKET_MAX_SQL = f"""SELECT CAST(sum(max_value) AS BIGINT) AS total FROM ({BUCKET_MAX_SQL})"""

MAX_THEN_SUM_BY_KEY_SQL = f"""
SELECT key, CAST(sum(m) AS BIGINT) AS total FROM (
  SELECT key, "partition", greatest(max(value), 0) AS m FROM ({_NUMBERS_SQL}) GROUP BY 1, 2
) GROUP BY 1
"""

TRUNCATED_MEAN_BY_PARTITION_SQL = f"""
SELECT "partition", count(*) AS n, CAST(trunc(sum(value) / count(*)) AS BIGINT) AS mean
FROM ({_NUMBERS_SQL}) GROUP BY 1
"""

GLOBAL_TOTALS_SQL = f"""SELECT CAST(sum(value) AS BIGINT) AS total, count(value) AS n FROM ({_NUMBERS_SQL})"""

TAKE_SMALLEST_K_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY value) AS INTEGER) AS pos, value
FROM ({_NUMBERS_SQL}) ORDER BY value LIMIT 3
"""

CLICK_JSON_FIELDS_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", value FROM topic_messages WHERE topic = 'clicks'),
p AS (
  SELECT "partition", "offset",
         CASE WHEN json_type(value, '$.user_id') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(value, '$.user_id') AS BIGINT) END AS user_id,
         CASE WHEN json_type(value, '$.page_id') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(value, '$.page_id') AS BIGINT) END AS page_id,
         CASE WHEN json_type(value, '$.action') = 'VARCHAR' THEN json_extract_string(value, '$.action') END AS action
  FROM r
)
SELECT "partition", "offset", user_id, page_id, action,
       '{' || concat_ws(',',
          CASE WHEN user_id IS NOT NULL THEN '"user_id":' || user_id END,
          CASE WHEN page_id IS NOT NULL THEN '"page_id":' || page_id END,
          CASE WHEN action IS NOT NULL THEN '"action":' || to_json(action) END) || '}' AS json
FROM p
"""
