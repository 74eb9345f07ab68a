"""Each corpus operator applied to its table, with production parameters.

Every function takes the session and the folder that holds the input tables as
``<table>.parquet``, and returns one result for every row it concerns.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indicator_mart.llm import (
    byte_pairs,
    language_id,
    line_templates,
    packing,
    piece_sampling,
    quality_model,
    quality_rules,
    repeated_passages,
    simhash_groups,
    source_divergence,
    url_filter,
    vector_search,
)
from indicator_mart.session import materialise


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and the verdict of the current policy for every document."""
    ledger = quality_rules.rule_ledger(_table(spark, folder, "documents"))
    return (ledger.withColumn("base_failed", ~quality_rules.passes(F.col("failed"), "base-1"))
            .withColumn("kept", quality_rules.passes(F.col("failed"), "web-1")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens packed into training sequences, with a checksum per piece."""
    pieces = packing.pack_sequences(_table(spark, folder, "documents"), vocabulary_path())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and the smallest document id of its near-duplicate group."""
    groups = simhash_groups.near_duplicate_groups(_table(spark, folder, "documents"), shingle=3, distance=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of 50 words or more that stands in several documents, with each place it stands."""
    return repeated_passages.repeated_passages(_table(spark, folder, "documents"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without lines that recur across documents, and how many were dropped."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return line_templates.drop_boilerplate(docs, count_col="n_dropped")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The allow or block verdict of every page, aliases following the pages they lead to."""
    return url_filter.judge_pages(_table(spark, folder, "pages"))


def _fold(folds: int) -> Column:
    """A document's fold, from the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from the labels of three folds of four."""
    docs = _table(spark, folder, "documents")
    model = language_id.fit(docs.where(_fold(4) != 2))
    found = language_id.predict(docs, model)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), F.col("language").alias("lang_pred"), "score", "rejected")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learned from the labels of four folds of five."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    stats = materialise(docs.select("doc_id", quality_model.text_statistics("text").alias("stats")))
    known = stats.join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id").where(_fold(5) != 0)
    scored = quality_model.score(stats, quality_model.fit(known, calibrates=_fold(5) == 1))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all others."""
    return vector_search.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's sampled pieces: their number and checksum, and that of the text they decode to."""
    pieces = vocabulary_path("piece_bpe_32k.model")
    encoded = piece_sampling.encode_sampled(_table(spark, folder, "documents"), pieces)
    digest = encoded.select("doc_id", "pieces", (F.length("pieces") / 4).cast("long").alias("n_pieces"), F.crc32("pieces").alias("pieces_crc32"))
    decoded = piece_sampling.decode(digest, pieces)
    return decoded.withColumn("text_crc32", F.crc32(F.col("text").cast("binary"))).drop("text")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's byte-pair ids: their number and digest, and that of the text they decode to."""
    vocabulary = vocabulary_path("byte_bpe_50k.json")
    encoded = byte_pairs.encode(_table(spark, folder, "documents"), vocabulary)
    decoded = byte_pairs.decode(encoded, vocabulary)
    return decoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms each source overuses."""
    return source_divergence.divergence(_table(spark, folder, "documents"))
