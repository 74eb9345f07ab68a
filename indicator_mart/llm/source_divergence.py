"""How far each source's use of words lies from that of its language.

Texts are counted as white-space chunks; every distinct chunk is split into terms
once, and its terms are joined back to the counts.  Documents that have a term are
counted exactly, yet only the few terms near the threshold need a look at which
documents they are.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indicator_mart.llm.bitmap import Bitmap
from indicator_mart.session import materialise

TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"       # letters, and every sign beyond ASCII
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SCALE, SMOOTHING = 1_000_000_000, 5
TERMS_A_BLOCK = 1000
PART_CHARS = 1_000_000
_SPACE = re.compile(r"[\t-\r ]")
_TERM_BYTES = re.compile(rb"[a-z\x80-\xFF]+")   # the same terms in lower-cased UTF-8
MAX_CHUNKS = 500_000             # counted in a task before they are passed on


def _chunks(docs: DataFrame) -> DataFrame:
    """White-space chunks of ``lang, source, text`` rows: occurrences ``n`` and ``documents``, in part counts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: tuple = ()
        occurrences: Counter = Counter()
        documents: Counter = Counter()

        def rows() -> pa.RecordBatch:
            chunks = sorted(documents)
            batch = pa.RecordBatch.from_arrays(
                [*(pa.repeat(pa.scalar(g, pa.string()), len(chunks)) for g in group), pa.array([c.decode() for c in chunks], pa.string()),
                 *(pa.array(list(map(counts.__getitem__, chunks)), pa.int64()) for counts in (occurrences, documents))],
                names=["lang", "source", "chunk", "n", "documents"])
            occurrences.clear()
            documents.clear()
            return batch

        for batch in batches:
            langs, sources, texts = batch.columns
            for lang, source, text in zip(langs.to_pylist(), sources.to_pylist(), texts):
                if documents and ((lang, source) != group or len(documents) > MAX_CHUNKS):
                    yield rows()
                group, held = (lang, source), set()
                for part in _parts(text.as_py()):
                    chunks = part.encode().split()
                    occurrences.update(chunks)
                    held.update(chunks)
                documents.update(held)
        if documents:
            yield rows()

    # Sorted within its partition, a source is counted as a whole.
    return docs.sortWithinPartitions("lang", "source").mapInArrow(count, "lang string, source string, chunk string, n long, documents long")


class _Sought(dict):
    """Maps a chunk to those of its terms that may be among the given ones."""

    def __init__(self, terms: Bitmap):
        super().__init__()
        self.bits, self.mask = terms.words.astype("<u8").tobytes(), terms.bits - 1

    def __missing__(self, chunk: bytes) -> list[bytes]:
        self[chunk] = found = []
        for term in _TERM_BYTES.findall(chunk.lower()):
            place = xxhash.xxh64_intdigest(term, 42) & self.mask        # as Spark's xxhash64
            if self.bits[place >> 3] >> (place & 7) & 1:
                found.append(term)
        return found


def _holders(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``row, lang, term``: which rows of ``docs`` have some of the terms (and, rarely, other ones)."""
    sent = docs.sparkSession.sparkContext.broadcast(Bitmap(terms.select(F.xxhash64("term").alias("hash")).distinct(), "hash"))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, sought = TaskContext.get().partitionId() << 33, _Sought(sent.value)
        for batch in batches:
            rows: list[int] = []
            langs: list[str] = []
            held: list[str] = []
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                row += 1
                chunks = set(chain.from_iterable(part.encode().split() for part in _parts(text.as_py())))
                found = set(chain.from_iterable(map(sought.__getitem__, chunks)))
                rows += [row] * len(found)
                langs += [lang] * len(found)
                held += [term.decode() for term in found]
                if len(sought) > MAX_CHUNKS:
                    sought.clear()
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(langs, pa.string()), pa.array(held, pa.string())], names=["row", "lang", "term"])

    return docs.select("lang", "text").mapInArrow(look, "row long, lang string, term string")


def _parts(text: str) -> Iterator[str]:
    """A long text in pieces cut at white space."""
    at = 0
    while cut := _SPACE.search(text, at + PART_CHARS):
        yield text[at:cut.start()]
        at = cut.end()
    yield text[at:]


def common_terms(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """The ``lang, term, in_lang`` that at least ``least`` documents have, and their ``occurrences`` by source.

    A document may have a term in several chunks.  The largest count of one chunk and
    the sum over chunks bound a term's documents; only where ``least`` lies between
    the two are the documents themselves looked up.
    """
    # Dealt by chunk once.  A chunk is one row, with one entry per source that has it.
    summed = _chunks(docs).repartition("chunk").groupBy("lang", "source", "chunk").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    once = summed.groupBy("chunk").agg(F.collect_list(F.struct("lang", "source", "n", "documents")).alias("places"))
    terms = F.regexp_extract_all(F.translate("chunk", UPPER, LOWER), F.lit(f"({TERM})"))
    termed = once.select("places", F.explode(terms).alias("term")).select("term", F.inline("places"))
    counts = materialise(termed.repartition("lang", "term").groupBy("lang", "source", "term")
                         .agg(F.sum("n").alias("occurrences"), F.max("documents").alias("low"), F.sum("documents").alias("high"))
                         .withColumn("in_lang", F.sum("high").over(Window.partitionBy("lang", "term")))
                         .where(F.col("in_lang") >= least).drop("in_lang"))
    known = materialise(counts.groupBy("lang", "term").agg(F.sum("low").alias("low"), F.sum("occurrences").alias("in_lang")))

    unsure = known.where(F.col("low") < least).select("lang", "term")
    held = _holders(docs, unsure).join(unsure, ["lang", "term"]).groupBy("lang", "term").agg(F.count_distinct("row").alias("documents"))
    kept = materialise(known.join(held.where(F.col("documents") < least), ["lang", "term"], "left_anti").select("lang", "term", "in_lang"))
    return kept, counts.join(kept.select("lang", "term"), ["lang", "term"], "left_semi").select("lang", "source", "term", "occurrences")


def _share(count: str, total: str, kept: str) -> Column:
    """The smoothed share of a count in billionths, rounded down, plus one; exact for counts of any size."""
    wide = "cast({} as decimal(38,0))".format
    return F.expr(f"1 + {wide(f'{SCALE}L')} * ({count} + {SMOOTHING}) div ({wide(total)} + {SMOOTHING} * {kept})")


def divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
               least: int = 30, top: int = 50) -> DataFrame:
    """Per language and source: its distance from every other source, and the terms it overuses.

    Terms in at least ``least`` documents of a language count.  Rows of part
    ``pair`` name another source of the language and the summed difference of term
    shares; rows of part ``term`` name the ``top`` terms whose share exceeds that of
    the language most.  ``rank`` counts from 1, ties go to the smaller item.  Nulls
    count as empty texts and names; repeated rows count each; sources without terms
    are compared too; an empty table gives no rows.  Other columns are not read.
    """
    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    kept, counts = common_terms(named, least)
    langs = kept.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("in_lang").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("occurrences").alias("total"))
    sources = materialise(named.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
                          .fillna(0, ["total", "kept", "lang_total"]))

    dense = (kept.join(sources, "lang").join(counts, ["lang", "source", "term"], "left")
             .fillna(0, ["occurrences"]).withColumn("p", _share("occurrences", "total", "kept")))
    return _pairs(sources, dense).unionByName(_overused(dense, top))


def _pairs(sources: DataFrame, dense: DataFrame) -> DataFrame:
    """Every source beside every other of its language; shares are compared in blocks of terms."""
    block = F.pmod(F.xxhash64("term"), F.ceil(F.col("kept") / TERMS_A_BLOCK)).alias("block")
    shares = materialise(dense.groupBy("lang", "source", block).agg(F.array_sort(F.collect_list(F.struct("term", "p"))).alias("shares"))
                         .select("lang", "source", "block", F.col("shares.p").alias("shares")))
    others = shares.select("lang", "block", F.col("source").alias("item"), F.col("shares").alias("theirs"))
    apart = F.expr("aggregate(zip_with(shares, theirs, (a, b) -> abs(a - b)), 0L, (sum, x) -> sum + x)")
    compared = (shares.join(others, ["lang", "block"]).where("source != item")
                .groupBy("lang", "source", "item").agg(F.sum(apart).alias("value")))
    pairs = (sources.select("lang", "source").join(sources.select("lang", F.col("source").alias("item")), "lang").where("source != item")
             .join(compared, ["lang", "source", "item"], "left").fillna(0, ["value"]))
    return _ranked(pairs, "pair")


def _overused(dense: DataFrame, top: int) -> DataFrame:
    more = F.col("p") - _share("in_lang", "lang_total", "kept")
    terms = dense.where("occurrences > 0").select("lang", "source", F.col("term").alias("item"), more.alias("value")).where("value > 0")
    return _ranked(terms, "term").where(F.col("rank") <= top)


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
