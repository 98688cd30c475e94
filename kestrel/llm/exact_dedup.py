"""Exact duplicates: grouped by a 128-bit content hash, then compared byte by byte."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.columns import lower_ascii, whole_text

EXACT_COPIES_SQL = """
WITH d AS (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t
           FROM documents)
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = max(doc_id) OVER g AS kept, sha256(t) AS text_sha256
FROM d WINDOW g AS (PARTITION BY t)
"""


def exact_copies(docs: DataFrame, keep: str = "first", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Say for each row which row of its group of equal texts stays.

    Texts are equal when they are identical after lower-casing A-Z; null counts
    as empty. `keep` is "first" (smallest id) or "last" (largest id). Returns
    one row per input row: the id, `keep_id`, `group_size`, `kept` and
    `text_sha256` (of the lower-cased text). Rows that share an id stand or fall
    together; rows without an id are kept only where their whole group has none.

    Texts are grouped by hash and bytes together, so two texts that share a hash
    never merge. Each task first combines its own copies, so a huge group sends
    one text per task; rows then find their group by two hashes, without texts.
    """
    text = lower_ascii(whole_text(text_col))
    hashed = docs.select(F.col(id_col).alias("id"), text.alias("body")).withColumn("content_hash", F.md5("body"))
    stays = (F.max if keep == "last" else F.min)("id")
    groups = (
        hashed.groupBy("content_hash", "body")
        .agg(stays.alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("content_hash", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    rows = hashed.select("id", "content_hash", F.sha2("body", 256).alias("text_sha256"))
    return rows.join(groups, ["content_hash", "text_sha256"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )
