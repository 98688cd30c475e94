"""Repeated lines: boilerplate that several documents share stays in the first of them only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.columns import lower_ascii, whole_text

WHITE_SPACE = " \t\n\x0b\x0c\r"

LINE_DEDUP_SQL = r"""
WITH l AS (
  SELECT doc_id, generate_subscripts(s, 1) AS pos, unnest(s) AS line
  FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS s FROM documents)),
k AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM l),
d AS (SELECT *, length(key) >= 10 AND min(doc_id) OVER (PARTITION BY key) < doc_id AS dropped FROM k)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (NOT dropped), '')) AS kept_sha256
FROM d GROUP BY doc_id
"""


def _line_key(line: Column) -> Column:
    return lower_ascii(F.trim(line, F.lit(WHITE_SPACE)))


def _without(lines: Column, dropped: Column) -> Column:
    """The lines between the dropped positions (ascending, from 0), in order."""
    ends = F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(lines)))
    return F.flatten(
        F.transform(F.slice(ends, 2, F.size(ends) - 1), lambda end, i: F.slice(lines, ends[i] + 2, end - ends[i] - 1))
    )


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 2, min_length: int = 10, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Drop each line that at least `min_documents` documents hold, except in the one with the smallest id.

    Lines are compared without white space at their ends and with A-Z
    lower-cased; shorter ones than `min_length` characters always stay. Returns
    every input row with the remaining text and two more columns, `n_lines` and
    `n_dropped`, in place of any of these names. Null and empty texts are one
    empty line.
    Rows without an id lose nothing and count for nothing.

    Lines travel as 128-bit hashes and positions, counted in each task before
    they are shuffled; the texts themselves move once, to meet their positions.
    """
    texts = docs.select(
        F.struct("*").alias("row"), F.col(id_col).alias("id"), whole_text(text_col).alias("body")
    ).withColumn("body_hash", F.xxhash64("body"))
    lines = (
        texts.where(F.col("id").isNotNull())
        .select("id", "body_hash", F.posexplode(F.split("body", "\n")).alias("pos", "line"))
        .select("id", "body_hash", "pos", _line_key(F.col("line")).alias("key"))
        .where(F.length("key") >= min_length)
        .select("id", "body_hash", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )
    if min_documents > 2:
        holders = lines.groupBy("h1", "h2", "id").agg(F.count(F.lit(1)).alias("lines"))
        repeated = holders.groupBy("h1", "h2").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("documents"))
        repeated = repeated.where(F.col("documents") >= min_documents)
    else:
        repeated = lines.groupBy("h1", "h2").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        repeated = repeated.where(F.col("first_id") < F.col("last_id"))
    dropped = (
        lines.join(repeated.select("h1", "h2", "first_id"), ["h1", "h2"])
        .where(F.col("id") > F.col("first_id"))
        .groupBy("id", "body_hash")
        .agg(F.array_sort(F.collect_set("pos")).alias("dropped"))
    )
    split = F.split("body", "\n")
    kept = F.when(F.col("dropped").isNull(), F.col("body")).otherwise(F.array_join(_without(split, F.col("dropped")), "\n"))
    counts = {"n_lines": F.size(split), "n_dropped": F.coalesce(F.size("dropped"), F.lit(0))}
    return texts.join(dropped, ["id", "body_hash"], "left").select(
        *(kept.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns if c not in counts),
        *(number.cast("long").alias(name) for name, number in counts.items()),
    )
