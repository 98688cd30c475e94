"""Streams really stream: file drops, several micro-batches, restarts from checkpoints."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from kestrel.streaming import sinks
from kestrel.streaming import topics as st
from oracle import rows_of, same_multiset

T0 = datetime.datetime(2024, 3, 1, 0, 0, 0)


def drop(spark, rows, folder, name, when):
    df = spark.createDataFrame(rows, st.RECORD_SCHEMA)
    staged = folder + "-staging-" + name
    df.coalesce(1).write.parquet(staged)
    part = [f for f in os.listdir(staged) if f.startswith("part-")][0]
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, name + ".parquet")
    os.link(os.path.join(staged, part), target)
    os.utime(target, (when, when))


def rec(p, o, v, sec, key=None, topic="words"):
    return (topic, p, o, key, v, T0 + datetime.timedelta(seconds=sec))


def test_running_count_survives_restart_without_double_counting(spark, tmp_path):
    watched, out, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    drop(spark, [rec(0, 0, "a b", 0), rec(0, 1, "b", 1)], watched, "f0", 1)
    sinks.per_batch(st.running_word_count(st.read_records(spark, "parquet", watched)), out, cp, output_mode="update")
    # Second file re-delivers offset 1 (made-up duplicate) and adds a late record.
    drop(spark, [rec(0, 1, "b", 1), rec(0, 2, " a", -3600)], watched, "f1", 2)
    sinks.per_batch(st.running_word_count(st.read_records(spark, "parquet", watched)), out, cp, output_mode="update")
    got = rows_of(sinks.latest_per_key(spark, out, ["word"]))
    assert same_multiset(got, [("a", 2), ("b", 2), ("", 1)])


def test_sliding_sum_example(spark, tmp_path):
    watched, out, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    drop(spark, [rec(0, 0, "1", 0, topic="numbers")], watched, "f0", 1)
    drop(spark, [rec(0, 1, "2", 3, topic="numbers"), rec(0, 2, "x", 3, topic="numbers")], watched, "f1", 2)
    sinks.per_batch(st.sliding_sum(st.read_records(spark, "parquet", watched)), out, cp, output_mode="update")
    got = sorted((int((r.window_end - T0).total_seconds()), r.total) for r in sinks.latest_per_key(spark, out, ["window_start", "window_end"]).collect())
    assert got == [(3, 1), (6, 3), (9, 3), (12, 2)]


def test_ingest_lands_each_record_once_across_restarts(spark, tmp_path):
    watched, out, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    first = [rec(0, 0, "x", 0, "k"), rec(0, 1, "y", 1)]
    drop(spark, first, watched, "f0", 1)
    sinks.append_to_files(st.ingest(st.read_records(spark, "parquet", watched), ["words"]), out, cp)
    drop(spark, [rec(0, 1, "y", 1), rec(1, 0, "z", 2), rec(1, 1, "q", 2, topic="other")], watched, "f1", 2)
    sinks.append_to_files(st.ingest(st.read_records(spark, "parquet", watched), ["words"]), out, cp)
    got = sorted((r.partition, r.offset, r.key, r.value) for r in spark.read.parquet(out).collect())
    assert got == [(0, 0, "k", "x"), (0, 1, None, "y"), (1, 0, None, "z")]


def java_hash(s: str) -> int:
    h = 0
    units = s.encode("utf-16-be")
    for i in range(0, len(units), 2):
        h = (h * 31 + int.from_bytes(units[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def test_java_string_hash_and_route(spark):
    keys = ["", "a", "user-10000001", "中文", "\U0001F600x", "polygenelubricants" * 3]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r.h for r in df.select(st.java_string_hash(F.col("k")).alias("h")).collect()]
    assert got == [java_hash(k) for k in keys]
    recs = spark.createDataFrame([rec(0, 0, "v", 0, None, "first"), rec(0, 1, "v", 0, "polygenelubricants")], st.RECORD_SCHEMA)
    routes = [r.route for r in st.route_by_key(recs, 3).orderBy("offset").collect()]
    assert routes == [java_hash("first") % 3, java_hash("polygenelubricants") % 3]


def test_stamp_tag_and_format(spark):
    recs = spark.createDataFrame([rec(0, 0, "v", 0.0015, None), rec(0, 1, "v", 0, "k")], st.RECORD_SCHEMA)
    keys = [r.key for r in st.stamp_keys(recs).orderBy("offset").collect()]
    assert keys == ["1709251200001", "1709251200000k"]
    ev = spark.createDataFrame(
        [(T0, {"type": "old", "host": "h"}, b"say othello"), (T0, {"host": "h"}, b"Hello \xff")], st.EVENT_SCHEMA
    )
    tagged = st.tag_events(ev, "hello", "hit", "miss").collect()
    assert [r.headers for r in tagged] == [{"host": "h", "type": "hit"}, {"host": "h", "type": "miss"}]
    assert [r.line for r in st.formatted_lines(ev, "<", ">").collect()] == ["<say othello>", "<Hello �>"]


def test_repeated_and_late_records_count_once(spark, tmp_path):
    watched, out, cp = (str(tmp_path / name) for name in ("in", "out", "cp"))
    # Made-up deliveries: repeats in one file, in a later one and out of order; offset 2 comes a day of event time late.
    drop(spark, [rec(0, 0, "a", 0), rec(0, 1, "b c", 1), rec(0, 1, "b c", 1), rec(1, 0, "a", 2)], watched, "f0", 1)
    drop(spark, [rec(0, 5, "e", 86_400), rec(0, 3, "d", 4)], watched, "f1", 2)
    drop(spark, [rec(0, 3, "d", 4), rec(0, 2, "c", 3), rec(0, 4, "a", 5), rec(1, 1, "", 6)], watched, "f2", 3)
    drop(spark, [rec(0, 4, "a", 5), rec(0, 0, "a", 0), rec(0, 6, "e", 7), rec(0, 2, "c", 3)], watched, "f3", 4)
    sinks.per_batch(st.running_word_count(st.read_records(spark, "parquet", watched)), out, cp, output_mode="update")
    got = sorted(rows_of(sinks.latest_per_key(spark, out, ["word"])))
    assert got == sorted([("a", 3), ("b", 1), ("c", 2), ("d", 1), ("e", 2), ("", 1)])


def test_sends_without_an_offset_failed(spark, tmp_path):
    watched, out, cp = (str(tmp_path / name) for name in ("in", "out", "cp"))
    # Made-up sends: 1 is stored after an error, 2 and 3 fail, and each is reported again, in the same file or a later one.
    sends = [(n, "p", "words", 0, offset, error, T0) for n, offset, error in ((1, 0, "late"), (2, None, "late"), (3, None, None))]
    for rows in (sends + sends[:2], sends[1:]):
        spark.createDataFrame(rows, st.SEND_SCHEMA).coalesce(1).write.mode("append").parquet(watched)
    sinks.per_batch(st.delivery_outcomes(st.read_sends(spark, "parquet", watched)), out, cp, output_mode="update")
    assert [r[1:] for r in rows_of(sinks.latest_per_key(spark, out, ["topic"]))] == [(1, 2)]
