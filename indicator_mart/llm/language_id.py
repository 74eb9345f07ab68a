"""Language identification by the nearest of several centroids per language.

Texts become TF-IDF vectors of hashed byte trigrams.  Document frequencies come
from every labelled text; the centroids are clustered from a bounded sample of
labelled texts per language.  A text takes the language of the centroid with the
largest cosine, and is marked as rejected when it lies farther from it than
nearly all sample texts do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from indicator_mart.llm.textblocks import LOWER, TextBlock, text_blocks

BUCKETS = 4096
SAMPLE = 500                     # labelled texts per language that shape its centroids
CENTROIDS = 4
UNKNOWN = "und"


def gram_counts(block: TextBlock) -> np.ndarray:
    """Counts of hashed byte trigrams per text, ASCII letters lower-cased."""
    data = LOWER[block.data].astype(np.uint32)
    code = (data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA77) + data[2:] * np.uint32(0xC2B2AE3D)) if len(data) > 2 else data[:0]
    code = (code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(20)
    out = np.zeros((block.n, BUCKETS), np.float32)
    for i, (a, b) in enumerate(zip(block.offsets[:-1], block.offsets[1:])):
        if b - a > 2:
            out[i] = np.bincount(code[a:b - 2], minlength=BUCKETS)
    return out


def _small_blocks(texts: pa.Array) -> Iterator[TextBlock]:
    return text_blocks(texts, block_rows=512)


@dataclass(frozen=True)
class LanguageModel:
    """Inverse document frequencies, unit centroids, and each centroid's language and least cosine."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts) * self.idf)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _cluster(vectors: np.ndarray, count: int) -> np.ndarray:
    """Spherical k-means, started from texts far from each other."""
    centres = vectors[:1]
    while len(centres) < min(count, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(axis=1).argmin()]])
    for _ in range(10):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = _unit(np.vstack([vectors[nearest == c].mean(axis=0) if (nearest == c).any() else centres[c] for c in range(len(centres))]))
    return centres


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang") -> LanguageModel:
    """Learn from all rows with a text and a label; without any, every text is unknown."""
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull())

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for block in _small_blocks(batch.column(0)):
                total += (gram_counts(block) > 0).sum(axis=0)
                texts += block.n
        if texts:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS + 1)), pa.array(np.append(total, texts))], names=["gram", "texts"])

    found = (rows.select(text_col).mapInArrow(frequencies, "gram long, texts long").groupBy("gram").agg(F.sum("texts").alias("texts")).toPandas())
    if found.empty:
        return LanguageModel(np.ones(BUCKETS, np.float32), np.zeros((0, BUCKETS), np.float32), [], np.zeros(0))
    counts = found.set_index("gram").texts.reindex(range(BUCKETS + 1), fill_value=0).to_numpy(float)
    idf = np.log((1 + counts[-1]) / (1 + counts[:-1])).astype(np.float32) + 0.1

    sizes = rows.groupBy(F.col(label_col).alias("label")).count()
    share = F.least(F.lit(1.0), F.lit(float(SAMPLE)) / F.col("count"))
    picked = (rows.select(F.col(label_col).alias("label"), F.col(text_col).alias("text"), F.pmod(F.xxhash64(id_col), F.lit(1_000_003)).alias("at"))
              .join(F.broadcast(sizes), "label").where(F.col("at") < share * 1_000_003).select("label", "text"))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _small_blocks(batch.column(1)):
                logs = np.log1p(gram_counts(block)).astype(np.float16)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first_row, block.n), pa.array([r.tobytes() for r in logs], pa.binary())],
                                                 names=["label", "logs"])

    table = picked.mapInArrow(sample, "label string, logs binary").toArrow().sort_by([("label", "ascending"), ("logs", "ascending")])
    labels = np.array(table["label"].to_pylist())
    logs = np.frombuffer(b"".join(table["logs"].to_pylist()), np.float16).reshape(-1, BUCKETS).astype(np.float32)
    vectors, centroids, languages, least = _unit(logs * idf), [], [], []
    for label in np.unique(labels):
        own = vectors[labels == label]
        centres = _cluster(own, CENTROIDS)
        near = own @ centres.T
        centroids.append(centres)
        languages += [str(label)] * len(centres)
        least += [float(np.quantile(near.max(axis=1), 0.01))] * len(centres)
    return LanguageModel(idf, np.vstack(centroids), languages, np.array(least))


def predict(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``language``, ``score`` (cosine, 0 to 1) and ``rejected``.

    Null texts and texts without a letter are ``und`` with score 0.  ``rejected``
    marks texts that lie far from every language learned.  Ties go to the
    language that sorts first.  Repeated rows stay; other columns are not read.
    """
    schema = StructType([docs.schema[id_col], StructField("language", StringType()), StructField("score", DoubleType()),
                         StructField("rejected", BooleanType())])
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in batches:
            for block in _small_blocks(batch.column(1)):
                ids, texts = (c.slice(block.first_row, block.n) for c in batch.columns)
                lettered = block.count((LOWER[block.data] >= 97) & (LOWER[block.data] <= 122)) > 0
                for i in np.flatnonzero(~lettered):
                    lettered[i] = any(map(str.isalpha, texts[int(i)].as_py() or ""))
                if not model.languages:
                    lettered[:] = False
                near = model.vectors(gram_counts(block)) @ model.centroids.T if model.languages else np.zeros((block.n, 1))
                best = near.argmax(axis=1)
                score = np.where(lettered, np.clip(near[np.arange(block.n), best], 0, 1), 0.0)
                names = [model.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)]
                far = ~lettered | (score < (model.least[best] if model.languages else 0))
                yield pa.RecordBatch.from_arrays([ids, pa.array(names, pa.string()), pa.array(score.astype(float)), pa.array(far)], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(judge, schema)
