"""Draw the documents most like a target corpus, by importance weights over hashed words."""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.arrow_text import text_slices
from kestrel.llm.columns import whole_text
from kestrel.operators.layout import with_position
from kestrel.session import new_work_dir

# Bytes of words stand for themselves, A-Z lower-cased; all other ASCII becomes a space.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
SKETCH_ACCURACY = 10_000


def text_features(text: bytes, longest: int, buckets: int) -> tuple[int, list[int]]:
    """The number of words, and the bucket of every run of 1 to `longest` consecutive words."""
    words = text.translate(WORD_BYTES).split()
    found = [crc32(word) % buckets for word in words]
    for size in range(2, longest + 1):
        found += [crc32(b" ".join(run)) % buckets for run in zip(*(words[i:] for i in range(size)))]
    return len(words), found


def _bucket_counts(table: DataFrame, text_col: str, longest: int, buckets: int) -> list[int]:
    """How many features of all texts fall into each bucket; tasks count their own texts first."""

    def count(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in text_slices(batch):
                for text in part.column("body").cast(pa.binary()).to_pylist():
                    totals += np.bincount(np.array(text_features(text, longest, buckets)[1], np.int64), minlength=buckets)
        bucket = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(totals[bucket])], ["bucket", "n"])

    found = table.select(whole_text(text_col).alias("body")).mapInArrow(count, "bucket bigint, n bigint")
    totals = [0] * buckets
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():
        totals[bucket] = n
    return totals


def bucket_gains(corpus: list[int], target: list[int]) -> list[int]:
    """Thousandths of the log ratio between a bucket's share of the target and of the corpus, smoothed by one a bucket."""
    all_corpus, all_target = float(sum(corpus) + len(corpus)), float(sum(target) + len(target))
    return [math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target))) for s, t in zip(corpus, target)]


def _noise(identity: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variable that depends on the id and the seed alone."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(identity.cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.ln(-F.ln(uniform)))


def cutoff_row(rows: DataFrame, count: int, total: int):
    """The last of the `count` first of `total` rows by score, highest first, then id and row number.

    A quantile sketch gives two scores that should enclose it. Exact counts of
    the rows above and below say whether they do; if not, they move apart. Only
    the rows between them are sorted.
    """
    share, width = 1 - count / total, 2 / SKETCH_ACCURACY
    while True:
        around = [max(0.0, share - width), min(1.0, share + width)]
        low, high = rows.agg(F.percentile_approx("score", around, SKETCH_ACCURACY)).first()[0]
        above, reached = rows.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score") >= low)).first()
        if above < count <= reached:
            break
        if around == [0.0, 1.0]:
            low, high, above = None, None, 0
            break
        width *= 8
    between = rows if low is None else rows.where(F.col("score").between(low, high))
    placed = with_position(between.select("score", "id", "row"), [F.desc("score"), F.col("id"), F.col("row")])
    return placed.where(F.col("pos") == count - above - 1).first()


def sample_like_target(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    longest: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Weigh every document by how target-like its words are, and draw `percent` of those with `min_words` words.

    Returns one row per document: the id, `n_features` (runs of 1 to `longest`
    words), `weight` (floored mean gain of its features, 0 without any), `score`
    (weight plus Gumbel noise: the highest scores are a weighted draw without
    replacement), and `rank` from 1 for the drawn ones, else null. Ties go to the
    smaller id. Null and empty texts have no features. Rows without an id come
    first among equal scores; rows that share an id share their noise.
    """
    spark = docs.sparkSession
    gains = bucket_gains(_bucket_counts(docs, text_col, longest, buckets), _bucket_counts(target, text_col, longest, buckets))

    def weigh(batches: Iterator) -> Iterator:
        import pyarrow as pa

        names = ["id", "n_words", "n_features", "weight"]
        for batch in batches:
            for part in text_slices(batch):
                rows = []
                for text in part.column("body").cast(pa.binary()).to_pylist():
                    words, found = text_features(text, longest, buckets)
                    rows.append((words, len(found), sum([gains[b] for b in found]) // max(1, len(found))))
                columns = [part.column("id"), *(pa.array(c, pa.int64()) for c in zip(*rows))]
                yield pa.RecordBatch.from_arrays(columns, names)

    texts = docs.select(F.col(id_col).cast("long").alias("id"), whole_text(text_col).alias("body"))
    weighed = texts.mapInArrow(weigh, "id bigint, n_words bigint, n_features bigint, weight bigint")
    scored = weighed.withColumn("score", F.col("weight") + _noise(F.col("id"), seed)).withColumn("row", F.monotonically_increasing_id())
    path = new_work_dir(spark, "scores")
    scored.write.parquet(path)
    scored = spark.read.schema(scored.schema).parquet(path)

    columns = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    long_enough = F.col("n_words") >= min_words
    total = scored.where(long_enough).count()
    count = percent * total // 100
    if not count:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    last = cutoff_row(scored.where(long_enough), count, total)
    order = F.struct((-F.col("score")).alias("score"), F.col("id").alias("id"), F.col("row").alias("row"))
    limit = F.struct(F.lit(-last.score).alias("score"), F.lit(last.id).cast("long").alias("id"), F.lit(last.row).alias("row"))
    drawn = long_enough & (order <= limit)
    ranked = with_position(scored.where(drawn), [F.desc("score"), F.col("id"), F.col("row")])
    ranked = ranked.select(*columns, (F.col("pos") + 1).cast("long").alias("rank"))
    return ranked.unionByName(scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))
