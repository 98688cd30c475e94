"""Visits over a stream: late rows, restarts and repeated batches change nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from kestrel.streaming import user_visits as uv
from oracle import assert_matches, rows_of


def test_rows_in_any_order_and_restarts_equal_reference_sql(spark, tmp_path, odd_dir):
    source, out, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    actions = spark.read.parquet(f"{odd_dir}/visit_actions.parquet").select("user_id", "page_id", "action_time")
    for part in range(4):
        # Rows are dealt by hash, so every later batch brings late rows for most visits.
        actions.where(F.pmod(F.hash("action_time", "page_id"), F.lit(4)) == part).coalesce(1).write.mode("append").parquet(source)
        uv.run_user_visits(uv.read_actions(spark, source), out, checkpoint, merge_every=2)
    assert_matches(uv.read_user_visits(spark, out), uv.USER_VISITS_SQL, odd_dir)


def test_late_row_joins_visits_and_a_batch_that_runs_again_counts_once(spark, tmp_path):
    """The commit of the last batch is taken away, as if the job had died before it: the batch runs again."""
    source, out, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))

    def feed(*rows):
        spark.createDataFrame(rows, uv.ACTION_SCHEMA).coalesce(1).write.mode("append").parquet(source)

    def visits():
        uv.run_user_visits(uv.read_actions(spark, source), out, checkpoint, merge_every=2)
        times = [F.date_format(c, "dd HH:mm:ss") for c in ("started", "ended")]
        return sorted(rows_of(uv.read_user_visits(spark, out).select("user_id", *times, "actions", "pages")))

    feed((1, 5, "2024-03-01 23:50:00"), (1, 6, "2024-03-02 00:20:01"), (2, 5, "2024-03-01 10:00:00"), (2, 5, "2024-03-01 10:30:00"))
    other = (2, "01 10:00:00", "01 10:30:00", 2, 1)
    assert visits() == [(1, "01 23:50:00", "01 23:50:00", 1, 1), (1, "02 00:20:01", "02 00:20:01", 1, 1), other]
    bad = [(1, 1, "2024-03-01 24:00:00"), (1, 1, "2024-02-30 10:00:00"), (1, 1, None), (1, 1, "2024-03-01 10:00:00 ")]
    feed(*bad)
    assert len(visits()) == 3
    feed((1, 5, "2024-03-02 00:00:00"))
    joined = [(1, "01 23:50:00", "02 00:20:01", 3, 2), other]
    assert visits() == joined
    (tmp_path / "checkpoint" / "commits" / "2").unlink()
    (tmp_path / "checkpoint" / "commits" / ".2.crc").unlink(missing_ok=True)
    assert visits() == joined
    assert sorted(rows_of(uv.read_untimed_actions(spark, out)), key=str) == sorted(bad, key=str)
