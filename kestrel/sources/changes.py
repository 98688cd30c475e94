"""A keyed table kept as a log of changes: each batch writes only the rows it changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class ChangeLog:
    """Rows by key under ``path/batch=<n>``; the latest batch that names a key decides its row.

    ``values`` is the schema of the columns beside the ``keys``. Changes carry a
    boolean ``gone`` for removed keys. Every ``snapshot_every`` batches the log
    holds the whole table once more, so a read never goes further back than that.
    """

    def __init__(self, spark: SparkSession, path: str, keys: str, values: str = "", snapshot_every: int = 16):
        self.spark, self.path, self.snapshot_every = spark, path, snapshot_every
        self.keys = [column.split()[0] for column in keys.split(", ")]
        self.schema = ", ".join(filter(None, [keys, values, "gone boolean"]))
        self.first = 0

    def write(self, batch: int, changes: DataFrame) -> DataFrame:
        """Add the changes of a batch, one row per key, and return them as written."""
        changes = changes.select(*self._empty().columns)
        if batch and batch % self.snapshot_every == 0:
            changes.write.parquet(f"{self.path}-staged/batch={batch}")
            changes = self.spark.read.schema(self.schema).parquet(f"{self.path}-staged/batch={batch}")
            untouched = self.read().withColumn("gone", F.lit(False)).join(changes.select(*self.keys), self.keys, "left_anti")
            untouched.unionByName(changes).write.parquet(f"{self.path}/batch={batch}")
            self.first = batch
            return changes
        changes.write.parquet(f"{self.path}/batch={batch}")
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/batch={batch}")

    def _empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema)

    def read(self, before_any: bool = False) -> DataFrame:
        """The table as of the last batch; empty when ``before_any`` batch was written."""
        if before_any:
            return self._empty().drop("gone")
        rows = self.spark.read.schema(self.schema + ", batch int").parquet(self.path).where(F.col("batch") >= self.first)
        rest = [c for c in rows.columns if c not in (*self.keys, "batch")]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*rest), "batch").alias("row"))
        return latest.select(*self.keys, "row.*").where("NOT gone").drop("gone")
