"""Corpus jobs over whole tables: each takes `(spark, tables_dir)` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.byte_dedup import drop_repeated_bytes
from kestrel.llm.decontamination import find_leaks
from kestrel.llm.exact_dedup import exact_copies
from kestrel.llm.filter_audit import audit_quality_filters
from kestrel.llm.line_dedup import drop_repeated_lines
from kestrel.llm.near_dedup import near_duplicates
from kestrel.llm.packing import pack_documents
from kestrel.llm.passage_dedup import drop_repeated_passages
from kestrel.llm.target_sampling import sample_like_target
from kestrel.llm.token_files import read_token_files, write_token_files
from kestrel.llm.tokens import tokenizer_path
from kestrel.llm.toxicity import score_toxicity
from kestrel.llm.url_rules import judge_urls, judged_by_rules
from kestrel.llm.window_packing import pack_windows
from kestrel.session import new_work_dir, read_table

STATED_URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal texts; the one with the largest id stays."""
    return exact_copies(read_table(spark, tables_dir, "documents"), keep="last")


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document holds, as counts and a digest."""
    kept = drop_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict for every page; the pages that stated rules decide teach the rules for all others."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, judged_by_rules(pages, STATED_URL_RULES), STATED_URL_RULES)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document placed in training sequences of 4096 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as token-id files, then the index of what the files hold."""
    path = new_work_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_path("byte_bpe_50k.json"))
    return read_token_files(spark, path).withColumnRenamed("id", "doc_id")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids, chosen by hash, never teaches and serves to measure."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    scored = score_toxicity(read_table(spark, tables_dir, "documents"), labels)
    predicted = F.when(F.col("score") >= 0.5, 1).otherwise(0)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"), "evidence")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item or an edited copy of one, with the score of the match."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without runs of 13 words that an earlier document holds, as counts and a digest."""
    kept = drop_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their five-word shingles; the smallest id stays."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), percent=85)


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without strings of 100 bytes that stand earlier in the corpus, as counts and a digest."""
    kept = drop_repeated_bytes(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def packed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document placed in windows of 1024 tokens, without padding."""
    return pack_windows(read_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def benchmark_like_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the longer documents, drawn by how much their words resemble the benchmark's."""
    return sample_like_target(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five quality filters removes from each source, in every order."""
    return audit_quality_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
