"""Sinks that survive restarts, and helpers to run a stream to the end of its input.

* Append streams go to the file sink: its commit log under the output folder
  records which files belong to which batch, so a batch that is re-run after a
  failure never shows its rows twice.
* Aggregates run in update mode through ``foreachBatch``; each batch writes
  ``<out>/batch_id=<n>`` with overwrite, so re-running a batch replaces its own
  output. The current table is each key's row from its latest batch.

Progress and operator state live in the checkpoint folder; a restarted query
resumes from the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _finish(writer, checkpoint: str, until_done: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    if until_done:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_done:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def append_to_files(stream: DataFrame, out_dir: str, checkpoint: str, fmt: str = "parquet", until_done: bool = True, options: dict | None = None):
    """Write an append-mode stream with the transactional file sink."""
    writer = stream.writeStream.format(fmt).outputMode("append").option("path", out_dir).options(**(options or {}))
    return _finish(writer, checkpoint, until_done)


def to_broker(stream: DataFrame, checkpoint: str, fmt: str = "kafka", options: dict | None = None, until_done: bool = True):
    """Publish (topic, key, value) rows with a broker sink (``kafka``) or, for tests, a file format."""
    writer = stream.writeStream.format(fmt).outputMode("append").options(**(options or {}))
    return _finish(writer, checkpoint, until_done)


def run_batches(
    stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str = "append", until_done: bool = True
):
    """Hand each micro-batch and its id to ``write``; after a failure the same id comes again with the same rows."""
    return _finish(stream.writeStream.outputMode(output_mode).foreachBatch(write), checkpoint, until_done)


def per_batch(stream: DataFrame, out_dir: str, checkpoint: str, fn: Callable[[DataFrame], DataFrame] | None = None,
              output_mode: str = "append", until_done: bool = True):
    """Apply ``fn`` to each micro-batch and write the result to ``<out>/batch_id=<n>``.

    Writing with overwrite under the batch id makes a re-run batch replace,
    not repeat, its rows. ``out_dir`` belongs to this query and its
    checkpoint: only batch folders the query itself wrote are ever replaced.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        result = fn(batch) if fn is not None else batch
        result.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return run_batches(stream, write_batch, checkpoint, output_mode, until_done)


def batches_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """All rows written by ``per_batch`` (with their ``batch_id``)."""
    return spark.read.parquet(out_dir)


def latest_per_key(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """Current aggregate table from update-mode batches: each key's row from its latest batch."""
    rows = spark.read.parquet(out_dir)
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
