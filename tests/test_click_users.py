"""Clicks joined to the user store in a stream: defaults, quarantine, repeats and restarts."""

from __future__ import annotations

import datetime
import json

import pyarrow.parquet as pq

from kestrel.operators import cells
from kestrel.streaming import click_users as cu
from kestrel.streaming.topics import RECORD_SCHEMA, read_records
from oracle import rows_of


def test_defaults_quarantine_and_repeats(spark, tmp_path):
    written = [("u1", "info", "city", 1, "Oslo"), ("u1", "info", "age", 1, "41"), ("u1", "info", "age", 0, "40"), ("u1", "stats", "city", 9, "x")]
    written += [("u2", "info", "city", 1, None), ("u2", "info", "age", 1, "4.5"), ("u3", "info", "age", 1, "99999999999")]
    store = spark.createDataFrame(written, "row_key string, family string, qualifier string, ts bigint, value string")
    users, source, out, checkpoint = (str(tmp_path / name) for name in ("users", "in", "out", "checkpoint"))
    cu.user_details(store).write.parquet(users)

    good = ['{"user_id":1,"page_id":7,"action":"view"}', '{"user_id":2,"page_id":"7","action":3}', '{"user_id":3}', '{"user_id":4}']
    bad = ['{"user_id":"1"}', '{"user_id":1.5}', '{"user_id":99999999999999999999}', "[1]", "", '{"page_id":7}', None]
    time = datetime.datetime(2024, 3, 1)
    records = [("clicks", 0, i, None, value, time) for i, value in enumerate([*good, *bad])] + [("other", 0, 0, None, good[0], time)]
    for rows in (records[:5], records[3:], records):
        # Each file repeats records of the one before it, and each run goes on from the checkpoint.
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        cu.run_click_enrichment(read_records(spark, "parquet", source), spark.read.parquet(users), out, checkpoint)
    assert sorted(rows_of(cu.read_enriched_clicks(spark, out))) == [
        (0, 0, 1, 7, "view", "Oslo", 41),
        (0, 1, 2, None, None, "unknown", 0),
        (0, 2, 3, None, None, "unknown", 0),
        (0, 3, 4, None, None, "unknown", 0),
    ]
    assert sorted(rows_of(cu.read_other_records(spark, out))) == [(0, 4 + i, value) for i, value in enumerate(bad)]


def test_whole_topic_matches_a_dictionary_lookup(spark, tmp_path, odd_dir):
    writes = spark.read.parquet(f"{odd_dir}/cell_writes.parquet")
    users, out, checkpoint = (str(tmp_path / name) for name in ("users", "out", "checkpoint"))
    store = cells.apply_writes(writes, 3)
    cu.user_details(store).write.parquet(users)
    source = str(tmp_path / "in")
    spark.read.parquet(f"{odd_dir}/topic_messages.parquet").repartition(3).write.parquet(source)
    cu.run_click_enrichment(read_records(spark, "parquet", source), spark.read.parquet(users), out, checkpoint)

    newest = {(r["row_key"], r["qualifier"]): r["value"] for r in store.where("family = 'info'").orderBy("ts").collect()}
    expected = {}
    for r in pq.read_table(f"{odd_dir}/topic_messages.parquet").to_pylist():
        try:
            click = json.loads(r["value"]) if r["topic"] == "clicks" else None
        except ValueError:
            continue
        if not isinstance(click, dict) or type(click.get("user_id")) is not int:
            continue
        page, action, key = click.get("page_id"), click.get("action"), f"u{click['user_id']}"
        age = newest.get((key, "age")) or ""
        expected[r["partition"], r["offset"]] = (
            click["user_id"], page if type(page) is int else None, action if isinstance(action, str) else None,
            newest.get((key, "city")) or "unknown", int(age) if age.isdigit() and int(age) < 2**31 else 0,
        )
    found = rows_of(cu.read_enriched_clicks(spark, out))
    assert len(found) == len(expected)
    assert set(found) - {(*place, *row) for place, row in expected.items()} == set()
