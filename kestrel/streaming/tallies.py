"""Exact running aggregates kept as a table that every micro-batch adds to."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class BatchTallies:
    """Partial aggregates per micro-batch under ``path``, which ``merge`` can sum up in any order.

    A batch that runs again after a failure replaces its own rows, and late input
    simply adds to its keys. Every ``merge_every`` batches one writes all rows so
    far, merged, so a read needs that one and the few batches after it. The folder
    belongs to one streaming query and its checkpoint.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, merge: Callable[[DataFrame], DataFrame], merge_every: int = 10):
        self.spark, self.path, self.schema, self.merge, self.merge_every = spark, path, schema, merge, merge_every

    def write(self, batch_id: int, rows: DataFrame) -> None:
        """Add the partial aggregates of a batch."""
        merges = batch_id > 0 and batch_id % self.merge_every == 0
        if merges:
            rows = self.merge(rows.unionByName(self.read(before=batch_id)))
        rows.write.mode("overwrite").parquet(f"{self.path}/upto={batch_id}/since={0 if merges else batch_id}")

    def read(self, before: int | None = None) -> DataFrame:
        """The merged aggregates of all batches, or of those before a batch id."""
        rows = self.spark.read.schema(f"{self.schema}, upto bigint, since bigint").parquet(self.path)
        if before is not None:
            rows = rows.where(F.col("upto") < before)
        merged = rows.where("since = 0").agg(F.max("upto")).first()[0]
        if merged is not None:
            rows = rows.where((F.col("upto") > merged) | ((F.col("upto") == merged) & (F.col("since") == 0)))
        return self.merge(rows.drop("upto", "since"))
