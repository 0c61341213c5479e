"""The operators applied to whole tables of a folder, each returning its full result."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseframe.llm import byte_tokens, exact_dedup, licenses, line_dedup, mixing, near_dedup, packing, quality, resampling
from caseframe.llm import source_audit, toxicity, warc
from caseframe.session import work_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer's description, read where the job starts and sent along with it."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which piece of which document lies where in the training sequences."""
    pieces = packing.pack_documents(read(spark, tables_dir, "documents"), tokenizer_json())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all web pages, read the archives back, and report each record."""
    path = work_path(spark, f"web-archive-{uuid.uuid4()}")
    chunks = warc.archive_pages(read(spark, tables_dir, "pages"), path)
    page = F.regexp_extract("record_id", "[0-9-]+$", 0).try_cast("long")  # null for a page without id
    return chunks.where("last").select(
        page.alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.regexp_extract("refers_to", "[0-9-]+$", 0).try_cast("long").alias("refers_to"), (F.col("chunk_no") + 1).alias("chunks"))


def site_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page texts without the lines that much of their site repeats."""
    return line_dedup.drop_site_lines(read(spark, tables_dir, "pages"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_dedup.near_duplicates(read(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, next to its source's target."""
    return mixing.mix_sources(read(spark, tables_dir, "documents")).documents


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quality_rules(read(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return toxicity.toxic_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exact_dedup.exact_duplicates(read(spark, tables_dir, "documents"))


def license_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return licenses.scan_licenses(read(spark, tables_dir, "documents"))


def token_digests(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text they decode to."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    encoded = byte_tokens.encode_texts(read(spark, tables_dir, "documents"), ranks)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(byte_tokens.decode_ids(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by their likeness to the benchmark's texts."""
    return resampling.importance_sample(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return source_audit.audit_sources(read(spark, tables_dir, "documents"))
