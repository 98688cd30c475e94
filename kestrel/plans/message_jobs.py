"""Jobs over the broker message log ``topic_messages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import messages as mq
from kestrel.session import new_work_dir, read_table


def _msgs(spark, d):
    return read_table(spark, d, "topic_messages")


def count_histogram_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map of topic -> distinct record count."""
    return mq.count_histogram_map(_msgs(spark, tables_dir))


def bucket_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest numeric value per partition."""
    return mq.bucket_max(mq.numeric_values(_msgs(spark, tables_dir), dedupe=False))


def sum_of_bucket_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of the per-partition maxima."""
    return mq.sum_of_bucket_max(mq.numeric_values(_msgs(spark, tables_dir), dedupe=False))


def max_then_sum_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, the zero-floored per-partition maxima summed."""
    return mq.max_then_sum_by_key(mq.numeric_values(_msgs(spark, tables_dir), dedupe=False))


def truncated_mean_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncated integer mean of the numeric values per partition."""
    mq.register_int_avg(spark)
    return mq.truncated_mean_by_partition(mq.numeric_values(_msgs(spark, tables_dir)))


def global_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum and count of all numeric values."""
    return mq.global_totals(mq.numeric_values(_msgs(spark, tables_dir)))


def observed_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the numeric values out and observe their sum and count in that pass."""
    return mq.observed_totals(mq.numeric_values(_msgs(spark, tables_dir)), new_work_dir(spark, "observed-values"))


def take_smallest_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three smallest numeric values."""
    return mq.take_smallest_k(mq.numeric_values(_msgs(spark, tables_dir)), 3)


def click_json_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed click fields and their canonical JSON."""
    return mq.click_json_fields(_msgs(spark, tables_dir))
