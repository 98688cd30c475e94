"""Structured Streaming jobs over a broker record stream and a log-event stream.

Record streams carry broker columns (topic, partition, offset, key, value,
timestamp). ``read_records`` opens one from Kafka, or from a folder of files
with the same columns. A broker may deliver a record twice after a restart;
``distinct_records`` keeps one row per (topic, partition, offset).

All windows are event-time windows on the record timestamp, aligned to the
epoch. Aggregates run in update mode without a watermark, so a record that
arrives late still corrects its window.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from kestrel.functions.numeric import strict_bigint
from kestrel.functions.text import split_fields

RECORD_SCHEMA = "topic string, partition int, offset bigint, key string, value string, timestamp timestamp"
SEND_SCHEMA = "send_id bigint, producer string, topic string, partition int, offset bigint, error string, acked_at timestamp"
EVENT_SCHEMA = "received_at timestamp, headers map<string,string>, body binary"


def read_records(
    spark: SparkSession, fmt: str = "kafka", path: str | None = None, options: dict | None = None, files_per_batch: int = 1
) -> DataFrame:
    """A record stream with text key and value.

    ``fmt='kafka'`` reads a broker (``options`` carry the servers and the
    subscription); any file format reads a folder of files with the broker
    columns, ``files_per_batch`` files per micro-batch.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        raw = spark.readStream.format("kafka").options(**opts).load()
    else:
        raw = (
            spark.readStream.format(fmt).schema(RECORD_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .options(**opts).load(path)
        )
    return decode_records(raw)


def decode_records(raw: DataFrame) -> DataFrame:
    """Broker columns with key and value decoded as UTF-8 text (NULL key stays NULL)."""
    return raw.select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        "timestamp",
    )


def read_events(spark: SparkSession, fmt: str, path: str, files_per_batch: int = 1) -> DataFrame:
    """A log-event stream (received_at, headers, body) from a folder of files."""
    return spark.readStream.format(fmt).schema(EVENT_SCHEMA).option("maxFilesPerTrigger", files_per_batch).load(path)


def read_sends(spark: SparkSession, fmt: str, path: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of what producers heard back about each send, from a folder of files."""
    return spark.readStream.format(fmt).schema(SEND_SCHEMA).option("maxFilesPerTrigger", files_per_batch).load(path)


def _unseen(key, batches, state):
    """Rows of one topic-partition whose offset lies in no range of offsets seen so far."""
    before_all = [np.iinfo(np.int64).min]
    starts, ends = (np.array(v, np.int64) for v in (state.get if state.exists else (before_all, before_all)))
    for rows in batches:
        has_offset = rows["offset"].notna().to_numpy()
        offsets = rows["offset"].fillna(-1).to_numpy(np.int64)
        seen = offsets <= ends[np.searchsorted(starts, offsets, "right") - 1]
        fresh = ~has_offset | ~(seen | rows["offset"].duplicated().to_numpy())
        if fresh.any():
            new = offsets[fresh & has_offset]
            order = np.argsort(np.concatenate([starts, new]))
            starts, ends = np.concatenate([starts, new])[order], np.concatenate([ends, new])[order]
            gap = starts[1:] > ends[:-1] + 1
            starts, ends = starts[np.append(True, gap)], ends[np.append(gap, True)]
            yield rows[fresh]
    state.update((starts.tolist(), ends.tolist()))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record (topic, partition, offset), however often and in whatever order it is delivered.

    The state holds ranges of offsets per topic-partition, merged when they
    touch: a partition read without gaps needs one range however long it runs.
    Records without an offset all stay.
    """
    return records.groupBy("topic", "partition").applyInPandasWithState(
        _unseen, RECORD_SCHEMA, "starts array<bigint>, ends array<bigint>", "append", GroupStateTimeout.NoTimeout
    )


def ingest(records: DataFrame, topics: list[str]) -> DataFrame:
    """Distinct records of the subscribed topics, ready to land in a table."""
    return distinct_records(records.where(F.col("topic").isin(list(topics))))


def publish_rows(records: DataFrame, target_topic: str) -> DataFrame:
    """Rows for a broker sink: target topic, the key (absent when NULL) and the value."""
    return records.select(F.lit(target_topic).alias("topic"), "key", "value")


def stamp_keys(records: DataFrame) -> DataFrame:
    """New key: epoch milliseconds of the timestamp, then the old key; NULL key gives the stamp alone."""
    stamp = F.unix_millis("timestamp").cast("string")
    return records.select("topic", "partition", "offset", F.concat(stamp, F.coalesce("key", F.lit(""))).alias("key"), "value")


def java_string_hash(col: Column) -> Column:
    """32-bit hash s[0]*31^(L-1) + ... + s[L-1] over UTF-16 code units, wrapping on overflow.

    Built from built-in expressions: the text is encoded as UTF-16BE, each
    four-hex-digit code unit is folded in modulo 2^32, and the result is read
    as a signed 32-bit integer.
    """
    hexed = F.hex(F.encode(col, "UTF-16BE"))
    units = F.length(hexed) / 4
    idx = F.sequence(F.lit(0), (units - 1).cast("int"))
    folded = F.aggregate(
        idx,
        F.lit(0).cast("bigint"),
        lambda acc, i: F.pmod(acc * 31 + F.conv(F.substring(hexed, i * 4 + 1, 4), 16, 10).cast("bigint"), F.lit(1 << 32)),
    )
    folded = F.when(F.length(col) == 0, F.lit(0).cast("bigint")).otherwise(folded)
    return F.when(folded >= (1 << 31), folded - (1 << 32)).otherwise(folded).cast("int")


def route_by_key(records: DataFrame, n: int) -> DataFrame:
    """Target partition: hash of the key, or of the topic when the key is NULL, modulo n (never negative)."""
    h = java_string_hash(F.coalesce(F.col("key"), F.col("topic")))
    return records.select("topic", "partition", "offset", "key", F.pmod(h, F.lit(n)).cast("int").alias("route"))


def words(records: DataFrame, topic: str = "words") -> DataFrame:
    """(timestamp, word) for every space-separated word of the topic's values."""
    return records.where(F.col("topic") == topic).select("timestamp", F.explode(split_fields("value", " ")).alias("word"))


def windowed_word_count(records: DataFrame, size: str = "3 seconds") -> DataFrame:
    """Word counts per tumbling event-time window (update mode)."""
    return words(distinct_records(records)).groupBy(F.window("timestamp", size).alias("w"), "word").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "n"
    )


def running_word_count(records: DataFrame) -> DataFrame:
    """Running word totals over the whole stream, kept in checkpointed state without expiry."""
    return words(distinct_records(records)).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def sliding_word_rows(records: DataFrame, size: str = "9 seconds", slide: str = "3 seconds") -> DataFrame:
    """Every word occurrence placed in each sliding window that covers it, not aggregated."""
    w = words(distinct_records(records))
    return w.select(F.window("timestamp", size, slide).alias("w"), "word").select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word"
    )


def sliding_sum(records: DataFrame, size: str = "9 seconds", slide: str = "3 seconds", topic: str = "numbers") -> DataFrame:
    """Sum of numeric values per sliding event-time window, all under one key."""
    vals = distinct_records(records.where(F.col("topic") == topic)).select(
        "timestamp", strict_bigint("value").alias("v")
    ).where(F.col("v").isNotNull())
    return vals.groupBy(F.window("timestamp", size, slide).alias("w")).agg(F.sum("v").alias("total")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total"
    )


def doubled_values(batch: DataFrame) -> DataFrame:
    """Batch function: each value repeated twice as text ('12' gives '1212')."""
    return batch.select("partition", "offset", F.repeat("value", 2).alias("doubled"))


def delivery_outcomes(sends: DataFrame) -> DataFrame:
    """Per topic, the sends that the broker gave an offset (``ok``) and those it did not (``failed``).

    A send reported several times counts once, however late; for that the state
    keeps every ``send_id``.
    """
    return sends.dropDuplicates(["send_id"]).groupBy("topic").agg(
        F.count("offset").alias("ok"), F.count_if(F.col("offset").isNull()).alias("failed")
    )


def tag_events(events: DataFrame, needle: str = "hello", hit: str = "hit", miss: str = "miss") -> DataFrame:
    """Set header ``type`` to ``hit`` when the body bytes contain ``needle``, else ``miss``.

    The match is a case-sensitive byte substring; an existing ``type`` is
    overwritten, other headers and the body are unchanged.
    """
    found = F.contains(F.col("body"), F.encode(F.lit(needle), "UTF-8"))
    label = F.when(found, F.lit(hit)).otherwise(F.lit(miss))
    kept = F.map_filter(F.coalesce("headers", F.create_map().cast("map<string,string>")), lambda k, v: k != F.lit("type"))
    return events.select("received_at", F.map_concat(kept, F.create_map(F.lit("type"), label)).alias("headers"), "body")


def formatted_lines(events: DataFrame, prefix: str, suffix: str = "over") -> DataFrame:
    """prefix + body decoded as UTF-8 (invalid bytes become U+FFFD) + suffix."""
    body = F.expr("make_valid_utf8(cast(body as string))")
    return events.select(F.concat(F.lit(prefix), body, F.lit(suffix)).alias("line"))
