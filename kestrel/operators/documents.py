"""Document index: listing extraction, bulk upserts, lookups, term search, highlighting.

The index is a table of documents ``(doc_id, title, img, price, ...)``. Bulk
batches are applied by (batch_id, item_no): a row with an id creates or
replaces that document, a row without one adds a new document under a
generated id. Search tokenises titles into maximal runs of Unicode letters
or digits, lower-cased, and scores with BM25 (k1 = 1.2, b = 0.75).
"""

from __future__ import annotations

import math
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.html_items import extract_items

ITEM_SCHEMA = "page_id bigint, item_no int, title string, img string, price string"
TOKEN = r"[\p{L}\p{Nd}]+"
BM25_K1 = 1.2
BM25_B = 0.75


def listing_items(pages: DataFrame) -> DataFrame:
    """One row per product item of each stored page, items numbered from 1.

    Pages are parsed inside the tasks that hold them (``mapInPandas``), so the
    work spreads with the pages; each page is parsed whole.
    """

    def parse_batches(batches):
        for pdf in batches:
            rows = []
            for page_id, html in zip(pdf["page_id"], pdf["html"]):
                for i, (title, img, price) in enumerate(extract_items(html or ""), start=1):
                    rows.append((page_id, i, title, img, price))
            yield pd.DataFrame(rows, columns=["page_id", "item_no", "title", "img", "price"]).astype(
                {"page_id": "int64", "item_no": "int32"}
            )

    return pages.select("page_id", "html").mapInPandas(parse_batches, ITEM_SCHEMA)


def ingest_new(items: DataFrame) -> DataFrame:
    """Items as new documents, each under a fresh id built from its source page and place."""
    return items.select(
        F.concat(F.lit("page-"), F.col("page_id").cast("string"), F.lit("-"), F.col("item_no").cast("string")).alias("doc_id"),
        "title", "img", "price", "page_id", "item_no",
    )


def id_prefix_unused(batches: DataFrame, prefix: str = "gen-") -> str:
    """A prefix that no given document id starts with (longer prefixes are tried in turn).

    Each try is one filtered scan of the id column that stops at the first hit.
    """
    while batches.where(F.col("doc_id").startswith(prefix)).limit(1).count() > 0:
        prefix = "g" + prefix
    return prefix


def generated_id(batch_id, item_no, prefix: str = "gen-"):
    """Id given to a document ingested without one: ``prefix`` then batch and item number."""
    return F.concat(F.lit(prefix), batch_id.cast("string"), F.lit("-"), item_no.cast("string"))


def apply_batches(batches: DataFrame) -> DataFrame:
    """The index after applying bulk batches in (batch_id, item_no) order.

    For each given id the last writing row wins (a partial aggregate, so a
    frequently rewritten id costs one combined row per task); rows without an
    id each become a document under a generated id whose prefix no given id
    uses, so generated ids never collide with given ones.
    """
    fields = ["title", "img", "price", "batch_id", "item_no"]
    prefix = id_prefix_unused(batches)
    with_id = (
        batches.where(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max_by(F.struct(*fields), F.struct("batch_id", "item_no")).alias("d"))
        .select("doc_id", *[F.col(f"d.{f}").alias(f) for f in fields])
    )
    without_id = batches.where(F.col("doc_id").isNull()).select(
        generated_id(F.col("batch_id"), F.col("item_no"), prefix).alias("doc_id"), *fields
    )
    return with_id.unionByName(without_id)


def get_by_ids(index: DataFrame, ids: list[str]) -> DataFrame:
    """Documents whose id is listed (exact match); absent ids give no row."""
    return index.where(F.col("doc_id").isin(list(dict.fromkeys(ids)))).select("doc_id", "title", "img", "price")


def title_tokens(col: str = "title"):
    """Lower-cased maximal runs of Unicode letters or digits."""
    return F.transform(F.regexp_extract_all(F.coalesce(F.col(col), F.lit("")), F.lit(TOKEN), 0), lambda t: F.lower(t))


def write_search_index(index: DataFrame, out_dir: str) -> None:
    """Write the titles of an index by token, and the totals that scores need.

    ``tokens`` has a row per document and distinct token, with the title itself,
    sorted by token: a search reads only the parts of files that hold its term.
    A token that most titles have is cut at document boundaries like any range.
    """
    docs = index.select("batch_id", "item_no", "title", title_tokens().alias("tokens"))
    counted = F.transform(F.array_distinct("tokens"), lambda t: F.struct(t.alias("token"), F.size(F.filter("tokens", lambda o: o == t)).alias("tf")))
    rows = docs.select("batch_id", "item_no", "title", F.size("tokens").alias("dl"), F.explode(counted).alias("t"))
    order = ["token", "batch_id", "item_no"]
    rows.select("t.token", "batch_id", "item_no", "title", "t.tf", "dl").repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(
        f"{out_dir}/tokens"
    )
    docs.agg(F.count(F.lit(1)).alias("n"), F.avg(F.size("tokens")).alias("avgdl")).write.parquet(f"{out_dir}/totals")


def term_search(spark: SparkSession, index_dir: str, term: str, offset: int = 0, size: int = 10) -> DataFrame:
    """One page of BM25 matches of ``term`` in the titles of a written index, best first.

    Only ``offset + size`` rows per task take part in the final ordering.
    """
    found = spark.read.parquet(f"{index_dir}/tokens").where(F.col("token") == term.lower())
    n, avgdl = spark.read.parquet(f"{index_dir}/totals").first()
    df = found.count()
    idf = math.log(1 + (n - df + 0.5) / (df + 0.5))
    tf = F.col("tf").cast("double")
    length = F.lit(1 - BM25_B) + F.lit(BM25_B) * F.col("dl") / F.lit(avgdl or 1.0)
    score = F.lit(idf) * tf * F.lit(BM25_K1 + 1) / (tf + F.lit(BM25_K1) * length)
    order = [F.desc("_rounded"), F.asc("batch_id"), F.asc("item_no")]
    hits = (
        found.select("batch_id", "item_no", "title", score.alias("score"))
        .withColumn("_rounded", F.round("score", 9))
        .orderBy(*order)
        .limit(offset + size)
    )
    ranked = hits.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.where(F.col("rank") > offset).select("batch_id", "item_no", "title", "score", "rank")


def highlight(hits: DataFrame, term: str, pre: str = "<h2>", post: str = "</h2>") -> DataFrame:
    """Titles with every token equal to ``term`` (ignoring case) wrapped in ``pre``/``post``."""
    term = term.lower()
    if not re.fullmatch(r"\w+", term) or "_" in term:
        wrapped = F.col("title")
    else:
        pattern = r"(?<![\p{L}\p{Nd}])(?iu:\Q" + term + r"\E)(?![\p{L}\p{Nd}])"
        esc = lambda s: s.replace("\\", "\\\\").replace("$", "\\$")
        wrapped = F.regexp_replace("title", pattern, esc(pre) + "$0" + esc(post))
    return hits.select("batch_id", "item_no", "rank", wrapped.alias("highlighted"))
