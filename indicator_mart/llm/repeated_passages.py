"""Passages that several documents share, found with a sparse suffix array.

Of all suffixes of a text (one per word), only those are kept that start at a
minimiser: a position whose eight-word hash is the smallest among neighbours.
Equal passages select the same positions, so a shared passage of ``MIN_WORDS``
words always has a kept suffix that runs on for ``HEAD`` words inside it.  The
suffixes are sorted, and how far neighbours in this order agree shows which of them
continue alike to the right; the same comparison in the order of the words before
the head extends the match to the left.  Both together give every run of
``MIN_WORDS`` words around the head that several documents share, also where the
nearest neighbour agrees on one side only.

Suffixes whose head occurs in one document only are dropped before the sort.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from indicator_mart.llm.bitmap import Bitmap
from indicator_mart.llm.columns import spare_name
from indicator_mart.llm.textblocks import TextBlock, text_blocks, window_hashes
from indicator_mart.session import materialise

MIN_WORDS = 50
SEED_WORDS = 8
REACH = 19                       # words looked at on either side of a head
HEAD = MIN_WORDS - REACH
CROWD = 20_000                   # suffixes with one head, up to which a task sorts them


def _sliding(pick, values: np.ndarray, width: int) -> np.ndarray:
    """Smallest or largest of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return pick(values[:-rest], values[rest:]) if rest else values


def suffix_starts(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, the kept suffixes (word positions in the block) and their head hashes."""
    words = block.span_hashes(*block.words)
    width = REACH + 1
    seeds = window_hashes(words, SEED_WORDS)
    heads = window_hashes(words, HEAD)
    if not len(heads):
        return words, np.zeros(0, np.int64), heads
    edge = np.zeros(width - 1, np.uint64)
    least = np.concatenate([edge, _sliding(np.minimum, np.concatenate([seeds, ~edge]), width), edge])
    at = np.flatnonzero(_sliding(np.maximum, least, width)[:len(seeds)] == seeds)
    at = at[at < len(heads)]
    at = at[block.word_text[at] == block.word_text[at + HEAD - 1]]
    return words, at, heads[at]


def _heads(docs: DataFrame) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for block in text_blocks(batch.column(1)):
                _, at, heads = suffix_starts(block)
                owner = ids[block.first_row + block.word_text[at]]
                yield pa.RecordBatch.from_arrays([pa.array(heads.view(np.int64)), pa.array(owner)], names=["head", "id"])

    return docs.mapInArrow(find, "head long, id long")


def _contexts(docs: DataFrame, heads: Bitmap, without: Bitmap | None = None) -> DataFrame:
    """The kept suffixes whose head is in ``heads`` and not in ``without``, with hashes of the words around the head."""
    sent = docs.sparkSession.sparkContext.broadcast((heads, without))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, unwanted = sent.value
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for block in text_blocks(batch.column(1)):
                words, at, heads = suffix_starts(block)
                hit = wanted.has(heads)
                if unwanted is not None:
                    hit &= ~unwanted.has(heads)
                at, heads = at[hit], heads[hit]
                if not len(at):
                    continue
                text = block.word_text[at]
                codes = np.concatenate([np.zeros(REACH, ">u4"), (words >> np.uint64(32)).astype(">u4") | 1, np.zeros(REACH, ">u4")])
                step = np.arange(REACH)
                left, right = at[:, None] - 1 - step, at[:, None] + HEAD + step
                first, last = block.first_word[text][:, None], block.first_word[text + 1][:, None]
                sides = [np.where((side >= first) & (side < last), codes[side + REACH], 0).astype(">u4") for side in (left, right)]
                packed = [pa.array([row.tobytes() for row in side], pa.binary()) for side in sides]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(heads.view(np.int64)), pa.array(ids[block.first_row + text]),
                     pa.array(at - block.first_word[text]), pa.array(block.first_word[text + 1] - at - HEAD), *packed],
                    names=["head", "id", "word", "after", "left", "right"])

    return docs.mapInArrow(find, "head long, id long, word long, after long, left binary, right binary")


def _alike(agree: np.ndarray) -> np.ndarray:
    """Which sorted rows begin alike: column k numbers the stretches of rows that share the head and k words.

    ``agree`` compares each row's head and words with those of the row before.
    """
    common = np.where(agree.all(axis=1), agree.shape[1], agree.argmin(axis=1))        # 0: not even the head
    return np.concatenate([np.zeros((1, agree.shape[1]), np.int64), np.cumsum(common[:, None] <= np.arange(agree.shape[1]), axis=0)])


def _shared_runs(head: np.ndarray, ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which runs of MIN_WORDS words around each head other documents share, and where the document is the first.

    Column k stands for the run that starts REACH - k words before the head.  The
    rows come sorted by head and the words to its right.
    """
    n, width = len(head), REACH + 1
    near = left[:, ::-1]
    group = np.cumsum(np.concatenate([[0], head[1:] != head[:-1]]))
    onward = _alike(np.concatenate([(group[1:] == group[:-1])[:, None], right[1:] == right[:-1]], axis=1))
    before = np.concatenate([group.astype(">u4")[:, None], left], axis=1, dtype=">u4")
    order = np.argsort(before.view(f"S{4 * before.shape[1]}").ravel())
    back = np.empty_like(onward)
    back[order] = _alike(before[order[1:]] == before[order[:-1]])
    runs = (onward * n + back[:, ::-1]) * width + np.arange(width)
    inside = np.ones((n, 1), bool)
    at = np.flatnonzero(np.concatenate([near != 0, inside], axis=1) & np.concatenate([inside, right != 0], axis=1))
    shared, first = np.zeros(n * width, bool), np.zeros(n * width, bool)
    if len(at):
        at = at[np.argsort(runs.ravel()[at])]
        run, owner = runs.ravel()[at], ids[at // width]
        begin = np.flatnonzero(np.concatenate([[True], run[1:] != run[:-1]]))
        sizes = np.diff(np.append(begin, len(run)))
        least = np.minimum.reduceat(owner, begin)
        shared[at] = np.repeat(least < np.maximum.reduceat(owner, begin), sizes)
        first[at] = owner == np.repeat(least, sizes)
    return shared.reshape(n, width), first.reshape(n, width)


def _matches(rows: DataFrame) -> DataFrame:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def done(table: pa.Table) -> pa.RecordBatch:
            head, ids, word = (table[c].to_numpy() for c in ("head", "id", "word"))
            sides = [np.frombuffer(b"".join(table[c].to_pylist()), ">u4").reshape(len(head), REACH) for c in ("left", "right")]
            shared, first = _shared_runs(head, ids, *sides)
            spans = []
            for role, runs in ((True, shared & first), (False, shared & ~first)):
                hit = runs.any(axis=1)
                start, end = word - REACH + runs.argmax(axis=1), word + MIN_WORDS - runs[:, ::-1].argmax(axis=1)
                spans.append([ids[hit], start[hit], end[hit], np.full(hit.sum(), role)])
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*spans)], names=["id", "start", "end", "first"])

        for batch in batches:
            held.append(batch)
            heads = batch["head"].to_numpy()
            inside = np.flatnonzero(heads != heads[-1]) if len(heads) else heads
            if len(inside) and sum(b.num_rows for b in held) >= 20_000:
                cut = int(inside[-1]) + 1
                yield done(pa.Table.from_batches([*held[:-1], batch.slice(0, cut)]))
                held = [batch.slice(cut)]
        if held:
            yield done(pa.Table.from_batches(held))

    return rows.repartition("head").sortWithinPartitions("head", "right").mapInArrow(
        compare, "id long, start long, end long, first boolean")


def _crowd_matches(rows: DataFrame) -> DataFrame:
    """The same for heads with very many suffixes, without sorting them in one task.

    Most of them stand between the same words, so every run of MIN_WORDS words
    around the head is looked for once per distinct surrounding.  All runs of one
    suffix overlap, so those of one role make a single span.
    """
    around = F.xxhash64("head", "left", "right").alias("around")
    surroundings = rows.groupBy("head", "left", "right").agg(
        F.min("id").alias("least"), F.max("id").alias("most"), F.max("word").alias("word"), F.max("after").alias("after"))
    runs = (surroundings.select("*", around, F.explode(F.sequence(F.lit(0), F.lit(REACH))).alias("before"))
            .where(f"word >= before and after >= {REACH} - before")
            .select("around", "least", "most", "before", F.xxhash64(
                "head", F.expr("substring(left, 1, 4 * before)"), F.expr(f"substring(right, 1, 4 * ({REACH} - before))")).alias("run")))
    shared = runs.groupBy("before", "run").agg(F.min("least").alias("least"), F.max("most").alias("most")).where("least < most")
    found = (runs.select("around", "before", "run").join(shared, ["before", "run"])
             .groupBy("around").agg(F.collect_list(F.struct("before", "least")).alias("runs")))
    placed = (rows.select("id", "word", around).join(found, "around")
              .select("id", "word", "runs", F.explode(F.array(F.lit(True), F.lit(False))).alias("first"))
              .withColumn("before", F.expr("transform(filter(runs, r -> (r.least = id) = first), r -> r.before)"))
              .where(F.size("before") > 0))
    return placed.select("id", (F.col("word") - F.array_max("before")).alias("start"),
                         (F.col("word") - F.array_min("before") + MIN_WORDS).alias("end"), "first")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", crowd: int = CROWD) -> DataFrame:
    """Every passage of at least 50 words that also stands in another document.

    One row per document, passage and role: id, ``start`` and ``end`` (word
    positions, the end excluded) and ``first``, true where no document with a
    smaller id shares the passage.  Overlapping matches of one role are merged;
    passages of different roles may overlap, and every word of a passage stands
    outside the ones that are not first in at least one document.  Words are
    what stands between ASCII white space, compared exactly.  Null and short
    texts have no passages; rows with a null id take no part, and rows with the
    same id count as one document.  Ids must be whole numbers.
    """
    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    heads = materialise(_heads(texts).groupBy("head").agg(F.min("id").alias("a"), F.max("id").alias("b"), F.count("*").alias("n"))
                        .where("a < b").select("head", "n"))
    shared, crowds = Bitmap(heads, "head"), heads.where(F.col("n") > crowd)
    if crowds.isEmpty():
        found = _matches(_contexts(texts, shared))
    else:
        crowded = Bitmap(crowds, "head")
        found = _matches(_contexts(texts, shared, crowded)).union(_crowd_matches(materialise(_contexts(texts, crowded))))
    merged = _merge(F.sort_array(F.collect_set(F.struct("start", "end"))))
    return (found.groupBy("id", "first").agg(merged.alias("spans"))
            .select(F.col("id").alias(id_col), F.explode("spans").alias("s"), "first").select(id_col, "s.start", "s.end", "first"))


def _merge(spans: Column) -> Column:
    """Merge sorted spans that touch or overlap."""
    empty = F.expr("cast(array() as array<struct<start: bigint, end: bigint>>)")

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        grown = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return (F.when(F.size(done) == 0, F.array(span)).when(span["start"] > last["end"], F.concat(done, F.array(span)))
                .otherwise(F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(grown))))

    return F.aggregate(spans, empty, add)


@F.arrow_udf(StringType())
def _cut(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """The texts without the given word spans; null where no spans are given."""
    out = []
    for block in text_blocks(texts):
        begins = block.words[0]
        for i in range(block.n):
            row = block.first_row + i
            if not starts[row].is_valid:
                out.append(None)
                continue
            first, size = block.first_word[i], block.first_word[i + 1] - block.first_word[i]
            places = np.append(begins[first:first + size], block.offsets[i + 1])
            parts, at = [], block.offsets[i]
            for a, b in zip(starts[row].as_py(), ends[row].as_py()):
                parts.append(block.data[at:places[min(a, size)]].tobytes())
                at = places[min(b, size)]
            out.append(b"".join([*parts, block.data[at:block.offsets[i + 1]].tobytes()]).decode())
    return pa.array(out, pa.string())


def keep_first_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, each shared passage left only where it stands first.

    A document of which nothing but white space is left goes; texts without
    repeats, null and empty ones included, stay as they are.  The documents may
    have further columns of any name.
    """
    key, places, cut = (spare_name(docs, name) for name in ("cut_id", "spans", "cut"))
    spans = (repeated_passages(docs, id_col, text_col).where(~F.col("first")).groupBy(F.col(id_col).alias(key))
             .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias(places)))
    joined = docs.join(spans, F.col(id_col) == F.col(key), "left")
    given = F.when(F.col(places).isNotNull(), F.col(text_col))
    joined = joined.withColumn(cut, _cut(given, F.col(places)["start"], F.col(places)["end"]))
    left = joined.where(F.col(cut).isNull() | F.col(cut).rlike(r"[^\x20\x09-\x0D]"))
    return left.select(*[F.coalesce(cut, text_col).alias(c) if c == text_col else F.col(c) for c in docs.columns])
