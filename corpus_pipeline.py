"""From raw documents to packed training sequences, stage by stage.

Each stage gets what the one before has kept.  All but the last return the columns of documents.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseframe.llm.exact_dedup import exact_duplicates
from caseframe.llm.mixing import mixed_documents
from caseframe.llm.near_dedup import near_duplicates
from caseframe.llm.packing import pack_documents
from caseframe.llm.quality import quality_rules, without_lines
from caseframe.llm.queries import tokenizer_json
from caseframe.llm.tables import numbered, sent_if_few, stored
from caseframe.session import work_path


#: Rows sent to Python at a time: documents can be long, and all columns of a batch are held at once.
BATCH_ROWS = 1000


def _in_small_batches(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """The stage, with the session set to smaller batches: a stage's result is computed after it has returned."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
        return stage(spark, docs, sf_dir)

    return run_stage


@_in_small_batches
def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the rules reject, and their host's frequent lines from the others."""
    rows = numbered(docs)
    changed = sent_if_few(quality_rules(_by_row(rows)).where("NOT kept OR size(dropped_lines) > 0").select(
        F.col("doc_id").alias("_row"), "kept", "dropped_lines"))
    left = rows.join(changed, "_row", "left").where("kept IS NOT FALSE")
    text = F.when(F.col("kept"), without_lines(F.col("text"), F.col("dropped_lines"))).otherwise(F.col("text"))
    return left.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


@_in_small_batches
def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of those with the same text: the one with the largest id."""
    rows = numbered(docs)
    groups = exact_duplicates(_by_row(rows)).where("group_size > 1").select(
        F.col("doc_id").alias("_row"), F.col("keep_id").alias("group"))
    return _one_of_each(rows, groups, F.max(F.struct("doc_id", "_row")))


@_in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id."""
    rows = numbered(docs)
    groups = near_duplicates(_by_row(rows), shingle_words=4, max_bits=4).select(
        F.col("doc_id").alias("_row"), F.col("component_id").alias("group"))
    return _one_of_each(rows, groups, F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")))


def _by_row(rows: DataFrame) -> DataFrame:
    """The rows with their numbers as ids: ids of documents can be null or repeated."""
    return rows.withColumn("doc_id", F.col("_row"))


def _one_of_each(rows: DataFrame, groups: DataFrame, choice: Column) -> DataFrame:
    """All rows but those that share a group with the one that ``choice`` names there."""
    members = stored(groups.join(rows.select("_row", "doc_id"), "_row"))
    chosen = members.groupBy("group").agg(choice["_row"].alias("chosen"), F.count("*").alias("n")).where("n > 1")
    dropped = sent_if_few(members.join(chosen, "group").where("_row <> chosen").select("_row"))
    return rows.join(dropped, "_row", "left_anti").drop("_row")


@_in_small_batches
def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut or repeat documents so that each source has its weight."""
    return mixed_documents(docs).select(docs.columns)


@_in_small_batches
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into token sequences."""
    return pack_documents(docs, tokenizer_json(), remembered=300_000)  # earlier stages hold memory too


STAGES = [
    ("quality rules", apply_quality_rules),
    ("exact dedup", drop_exact_duplicates),
    ("near dedup", drop_near_duplicates),
    ("source mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is stored as Parquet and read again."""
    out = work_path(spark, f"corpus-{uuid.uuid4()}")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
