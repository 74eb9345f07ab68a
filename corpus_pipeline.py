"""From raw documents to packed training sequences, in five stages.

Low-quality documents go, boilerplate lines are dropped, one document of each
near-duplicate group stays, passages that still repeat are kept only where they
stand first, and the remaining texts are packed into token sequences.

Every stage takes ``(spark, docs, sf_dir)`` and gets all that the stage before it
kept.  All but the last return the columns of the documents table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicator_mart.llm.line_templates import drop_boilerplate
from indicator_mart.llm.packing import pack_sequences
from indicator_mart.llm.quality_rules import keep_passing
from indicator_mart.llm.queries import vocabulary_path
from indicator_mart.llm.repeated_passages import keep_first_passages
from indicator_mart.llm.simhash_groups import one_per_group
from indicator_mart.session import scratch_root


def _recounted(docs: DataFrame) -> DataFrame:
    """The length column again in step with the text."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the current quality policy."""
    return keep_passing(docs, "web-1")


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines whose template recurs across documents."""
    return _recounted(drop_boilerplate(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every SimHash group."""
    return one_per_group(docs, shingle=3, distance=3)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep passages of 50 words or more only in the first document that has them."""
    return _recounted(keep_first_passages(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all texts into sequences of 4096 tokens; one row per piece, with its token ids."""
    return pack_sequences(docs, vocabulary_path())


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written as Parquet and read again."""
    folder = f"{scratch_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex[:12]}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
