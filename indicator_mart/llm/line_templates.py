"""Boilerplate lines, found as recurring templates in a fixed-depth parse tree.

A line goes down the tree by its number of tokens and its leading tokens; a
token with a digit is a variable field.  Lines of one leaf that agree in all
other tokens share a template.  What is left in a leaf is generalised once more:
a token that recurs in its place stays, any other becomes a variable field.

A template is boilerplate when it recurs across documents that otherwise differ:
the nearest lines around it that do not recur are many different ones.  A document
of which nearly all words recur may be a copy with a few lines changed, or a short
text in a long frame.  A changed line stands where the other copies repeat one; the
text in a frame stands beside a line that nearly always has a neighbour of its own.
Only the second shows that the lines around it are boilerplate.  Lines of copies are
left for the document and passage operators.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indicator_mart.llm.bitmap import Bitmap
from indicator_mart.llm.columns import spare_name
from indicator_mart.llm.textblocks import TextBlock, mix, run_hashes, text_blocks
from indicator_mart.session import materialise

MIN_DOCUMENTS = 10
LEADING = 2
FIXED_SHARE = 0.6                # of a template's tokens that are not variable fields
COPIED_SHARE = 0.75              # of a document's words in recurring lines, above which it may be a copy
FRAME_SHARE = 0.5                # of the documents with a frame's border line, those that put a line of their own beside it
_FIELD = np.uint64(0x5BD1E995)
_EDGE = np.uint64(1)


def _parse(block: TextBlock) -> dict[str, np.ndarray]:
    """The lines with a word: text, line number, leaf, template, neighbours' templates, token range.

    ``size`` and ``words`` count the tokens of the line and of its text; ``copy``
    is the same for texts of the same templates.
    """
    starts, ends = block.words
    tokens = block.span_hashes(starts, ends)
    digits = np.flatnonzero((block.data >= 48) & (block.data <= 57))
    tokens[np.searchsorted(digits, ends) > np.searchsorted(digits, starts)] = _FIELD
    begin, end, text = block.lines
    number = np.arange(len(begin)) - np.searchsorted(text, text)
    begin, end = np.searchsorted(starts, begin), np.searchsorted(starts, end)
    filled = end > begin
    begin, end, text, number = begin[filled], end[filled], text[filled], number[filled]
    template = run_hashes(tokens, begin, end)
    leaf = mix(run_hashes(tokens, begin, np.minimum(end, begin + LEADING)) + (end - begin).astype(np.uint64))
    before, after = np.full(len(text), _EDGE), np.full(len(text), _EDGE)
    same = text[1:] == text[:-1]
    before[1:][same] = template[:-1][same]
    after[:-1][same] = template[1:][same]
    bounds = np.searchsorted(text, np.arange(block.n + 1))
    tokens_before = np.concatenate([[0], np.cumsum(end - begin)])
    return {"text": text, "line": number, "leaf": leaf, "template": template, "before": before, "after": after,
            "copy": run_hashes(template, bounds[:-1], bounds[1:])[text], "size": end - begin,
            "words": np.diff(tokens_before[bounds])[text], "begin": begin, "end": end, "tokens": tokens}


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.xxhash64(id_col, text_col).alias("key"), F.col(text_col).alias("text"))


def _lines(texts: DataFrame) -> DataFrame:
    hashes, counts = ["leaf", "template", "before", "after", "copy"], ["size", "words"]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for block in text_blocks(batch.column(1)):
                found = _parse(block)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[block.first_row + found["text"]]), pa.array(found["line"].astype(np.int32)),
                     *[pa.array(found[n].view(np.int64)) for n in hashes], *[pa.array(found[n].astype(np.int32)) for n in counts]],
                    names=["key", "line", *hashes, *counts])

    return texts.mapInArrow(parse, "key long, line int, leaf long, template long, before long, after long, copy long, size int, words int")


def _tokens(texts: DataFrame, leaves: Bitmap) -> DataFrame:
    """The token hashes of lines whose leaf may be among the given ones."""
    sent = texts.sparkSession.sparkContext.broadcast(leaves)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for block in text_blocks(batch.column(1)):
                found = _parse(block)
                hit = np.flatnonzero(sent.value.has(found["leaf"]))
                spans = [found["tokens"][a:b] for a, b in zip(found["begin"][hit], found["end"][hit])]
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in spans], dtype=np.int64)]).astype(np.int32)
                values = np.concatenate([np.zeros(0, np.uint64), *spans]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[block.first_row + found["text"][hit]]), pa.array(found["line"][hit].astype(np.int32)),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))], names=["key", "line", "tokens"])

    return texts.mapInArrow(parse, "key long, line int, tokens array<long>")


def _frequent(lines: DataFrame, column: str, least: int) -> DataFrame:
    """Values of a column that occur in at least ``least`` documents."""
    return (lines.groupBy(column, "key").agg(F.lit(1).alias("one")).groupBy(column).agg(F.count("*").alias("documents"))
            .where(F.col("documents") >= least))


def _surrounded(placed: DataFrame) -> DataFrame:
    """Recurring lines with ``above`` and ``below``: the nearest lines that do not recur.

    Each holds that line's template as ``value``.  In a possible copy, ``border`` names
    the recurring template beside it; elsewhere it is null.
    """
    document = Window.partitionBy("key")
    repeated = F.count("*").over(Window.partitionBy("key", "line"))      # the same row may be there several times
    found = placed.withColumn("weight", F.col("size") / repeated)
    differs = F.sum("weight").over(document) <= COPIED_SHARE * F.col("words")
    found = found.withColumn("border", F.when(~differs, F.col("template")))
    for name, beside, order in (("above", "before", F.col("line").asc()), ("below", "after", F.col("line").desc())):
        lines = document.orderBy(order)
        nearest = F.last("own").over(lines.rangeBetween(Window.unboundedPreceding, -1))
        outer = F.struct("border", F.col(beside).alias("value"))
        found = found.withColumn("outer", F.when(~F.col(beside).eqNullSafe(nearest), outer))
        found = found.withColumn(name, F.last("outer", ignorenulls=True).over(lines))
    return found.select("template", "before", "after", "copy", "above", "below")


def _boilerplate(placed: DataFrame, least: int) -> DataFrame:
    """Templates that recur in varied surroundings; documents of the same lines count once."""
    alone = [F.struct(F.lit(None).cast("long").alias("border"), F.col(c).alias("value")) for c in ("before", "after", "copy")]
    seen = (_surrounded(placed).select("template", F.posexplode(F.array(*alone, "above", "below")).alias("side", "found"))
            .select("template", "side", "found.*").where("value is not null"))
    counts = materialise(seen.groupBy("template", "side", "border", "value").agg(F.lit(1).alias("one"))
                         .groupBy("template", "side", "border").agg(F.count("*").alias("n")))
    before, after, copy = (F.coalesce(F.max(F.when(F.col("side") == i, F.col("n"))), F.lit(0)) for i in range(3))
    direct = counts.where("side < 3").groupBy("template").agg(before.alias("before"), after.alias("after"), copy.alias("copy"))
    varied = F.greatest("before", "after")
    alone = direct.where((varied >= least) & (3 * varied >= F.col("copy"))).select("template")

    beside = F.when(F.col("side") == 3, F.col("before")).otherwise(F.col("after"))
    around = counts.where((F.col("side") >= 3) & (F.col("n") >= least))
    framed = around.join(direct.withColumnRenamed("template", "border"), "border").where(beside >= FRAME_SHARE * F.col("copy"))
    return alone.union(around.where("border is null").select("template")).union(framed.select("template")).distinct()


def boilerplate_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      least: int = MIN_DOCUMENTS) -> DataFrame:
    """Per row with boilerplate: ``key`` (hash of id and text) and ``lines``, the line numbers from 0."""
    texts = _keyed(docs, id_col, text_col)
    lines = materialise(_lines(texts)).withColumn("own", F.col("template"))
    frequent = materialise(_frequent(lines, "template", least))

    rare = lines.join(frequent, "template", "left_anti")
    leaves = materialise(_frequent(rare, "leaf", least))
    loose = rare.join(leaves, "leaf", "left_semi")
    tokens = loose.select("key", "line", "leaf").distinct().join(_tokens(texts, Bitmap(leaves, "leaf")).dropDuplicates(["key", "line"]), ["key", "line"])
    split = tokens.select("key", "line", "leaf", F.size("tokens").alias("n"), F.posexplode("tokens").alias("at", "token"))
    fixed = split.groupBy("leaf", "at", "token").agg(F.count("*").alias("c")).where(F.col("c") >= least).drop("c")
    general = (split.join(fixed, ["leaf", "at", "token"]).groupBy("key", "line", "leaf", "n")
               .agg(F.count("*").alias("fixed"), F.bit_xor(F.xxhash64("leaf", "at", "token")).alias("template"))
               .where(F.col("fixed") >= FIXED_SHARE * F.col("n")))
    general = materialise(general.select("key", "line", "template"))
    general = general.join(_frequent(general, "template", least), "template", "left_semi")

    columns = ["key", "line", "template", "own", "before", "after", "copy", "size", "words"]
    placed = materialise(lines.join(frequent, "template", "left_semi").select(columns)
                         .union(loose.drop("template").join(general, ["key", "line"]).select(columns)))
    dropped = placed.join(_boilerplate(placed, least), "template", "left_semi")
    return dropped.groupBy("key").agg(F.collect_set("line").alias("lines"))


def drop_boilerplate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = MIN_DOCUMENTS,
                     count_col: str | None = None) -> DataFrame:
    """The documents, all rows and columns, without their boilerplate lines.

    ``count_col`` names an added column with the number of lines dropped.  Null
    texts stay null, a text of nothing but boilerplate becomes empty, and blank
    lines stay.  Repeated rows are each cut, and count as one document.  The
    documents may have further columns of any name.
    """
    key, keep, dropped = (spare_name(docs, name) for name in ("row_key", "keep", "dropped"))
    numbers = F.array_sort("lines")
    gaps = F.zip_with(numbers, F.concat(F.array(F.lit(-1)), numbers),
                      lambda at, last: F.when(at.isNotNull(), F.concat(F.array_repeat(F.lit(True), at - last - 1), F.array(F.lit(False)))))
    found = boilerplate_lines(docs, id_col, text_col, least).select(
        F.col("key").alias(key), F.flatten(F.filter(gaps, lambda x: x.isNotNull())).alias(keep), F.size("lines").alias(dropped))
    joined = docs.withColumn(key, F.xxhash64(id_col, text_col)).join(found, key, "left")
    kept = F.filter(F.split(text_col, "\n", -1), lambda _, i: F.coalesce(F.get(keep, i), F.lit(True)))
    cut = F.when(F.col(keep).isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    counted = [F.coalesce(dropped, F.lit(0)).cast("long").alias(count_col)] if count_col else []
    return joined.select(*[cut.alias(c) if c == text_col else F.col(c) for c in docs.columns if c != count_col], *counted)
