"""Listing extraction and document index jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import documents as dx
from kestrel.session import new_work_dir, read_table


def listing_extract_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product items (title, image, price) of every fetched listing page."""
    return dx.listing_items(read_table(spark, tables_dir, "listing_pages"))


def listing_index_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract listing items and bulk-write them to a new index as new documents."""
    out = new_work_dir(spark, "listing-index")
    dx.ingest_new(dx.listing_items(read_table(spark, tables_dir, "listing_pages"))).write.parquet(out)
    return spark.read.parquet(out)


def _index(spark, tables_dir):
    return dx.apply_batches(read_table(spark, tables_dir, "doc_batches"))


def docs_bulk_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all bulk batches and write the new index version."""
    out = new_work_dir(spark, "doc-index")
    _index(spark, tables_dir).write.parquet(out)
    return spark.read.parquet(out)


def most_rewritten_ids(batches: DataFrame, n: int = 3) -> list[str]:
    """The ``n`` document ids written most often (ties: smaller id)."""
    rows = (
        batches.where(F.col("doc_id").isNotNull()).groupBy("doc_id").count()
        .orderBy(F.desc("count"), "doc_id").limit(n).collect()
    )
    return [r["doc_id"] for r in rows]


def docs_get_by_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch the three most rewritten documents and one absent id."""
    batches = read_table(spark, tables_dir, "doc_batches")
    ids = most_rewritten_ids(batches) + ["no-such-document"]
    return dx.get_by_ids(dx.apply_batches(batches), ids)


def _search_index(spark: SparkSession, tables_dir: str) -> str:
    out = new_work_dir(spark, "search-index")
    dx.write_search_index(_index(spark, tables_dir), out)
    return out


def most_common_title_term(spark: SparkSession, index_dir: str) -> str:
    """The most frequent title token of a written index (ties: smaller token)."""
    row = (
        spark.read.parquet(f"{index_dir}/tokens").groupBy("token").agg(F.sum("tf").alias("n"))
        .orderBy(F.desc("n"), "token").limit(1).collect()
    )
    return row[0]["token"] if row else ""


def term_search_paged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First page (ten hits) of a search for the most common title term."""
    index = _search_index(spark, tables_dir)
    return dx.term_search(spark, index, most_common_title_term(spark, index), 0, 10)


def search_highlight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same hits with the matched term wrapped in highlight tags."""
    index = _search_index(spark, tables_dir)
    term = most_common_title_term(spark, index)
    return dx.highlight(dx.term_search(spark, index, term, 0, 10), term)
