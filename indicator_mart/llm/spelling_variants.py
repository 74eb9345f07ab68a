"""Words that differ by one letter, grouped under their most frequent spelling.

The vocabulary is a table of trie edges.  The frontier holds states: a word, the
node reached, the letters still to come and whether an edit was made.  A first join
lets every state leave its own path by one edit; each further join follows the next
letter, so a state lives only while some word begins like it.  States that reach
the end of a word after one edit are neighbours.

An edit in the first half of a word is one in the second half of the reversed word.
So both directions are searched and edits are only made from the middle on, where a
node has few branches: no state fans out over the crowded top of the trie.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicator_mart.session import materialise, scratch_root

# ASCII letters and U+00C0 to U+00FF, which UTF-8 writes as C3 and a second byte.
LETTERS = re.compile(rb"(?:[A-Za-z]+|\xC3[\x80-\xBF])+")
MAX_TALLY = 500_000              # words a task counts before it passes them on
LEVELS = 4                       # joined letter by letter after an edit; what is left then is compared at once


def _stored(rows: DataFrame) -> DataFrame:
    """The rows as a table in the shared folder: smaller than a checkpoint, as safe against lost executors."""
    path = f"{scratch_root(rows.sparkSession).rstrip('/')}/spelling-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and ``n``: runs of letters in all texts, with A-Z lower-cased."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally: Counter = Counter()

        def rows() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array([w.decode() for w in tally], pa.string()), pa.array(tally.values(), pa.int64())], names=["word", "n"])
            tally.clear()
            return batch

        for batch in batches:
            for text in batch.column(0):
                tally.update(LETTERS.findall(text.as_py().encode().lower()))
                if len(tally) > MAX_TALLY:
                    yield rows()
        yield rows()

    return docs.where(F.col(text_col).isNotNull()).select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _letter(text: Column) -> Column:
    """The first letter; empty at the end of a word, which counts as a letter of its own."""
    return F.substring(text, 1, 1)


def _bit(letter: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(letter), F.lit(64)).cast("int"))


def _split(words: DataFrame, first: str) -> DataFrame:
    """Every word in both directions, cut into ``node`` and ``rest`` at every place from ``first`` on."""
    both = words.select("word", F.explode(F.array(F.lit(False), F.lit(True))).alias("backward"))
    both = both.withColumn("letters", F.when(F.col("backward"), F.reverse("word")).otherwise(F.col("word")))
    cut = both.select("*", F.explode(F.expr(f"sequence({first}, length(letters))")).alias("at"))
    return cut.select("word", "backward", F.expr("substring(letters, 1, at)").alias("node"), F.expr("substring(letters, at + 1)").alias("rest"))


def neighbours(words: DataFrame, levels: int = LEVELS) -> DataFrame:
    """``word, near``: all pairs, in both orders, that differ by one inserted, deleted or replaced letter.

    ``words`` holds distinct words.  ``levels`` changes the cost, not the result.
    """
    words = words.select("word")
    # A neighbour is at most one letter shorter than the word it is searched for.
    paths = _split(words, "(length(letters) - 1) div 2")
    edges = _stored(paths.groupBy("backward", "node", _letter(F.col("rest")).alias("letter"))
                        .agg(F.bit_or(_bit(F.expr("substring(rest, 2, 1)"))).alias("below")))

    start = _split(words, "length(letters) div 2")
    left = start.join(edges, ["backward", "node"]).where((F.col("letter") != "") & (F.col("letter") != _letter(F.col("rest"))))
    kinds = F.array(F.col("rest"), F.when(F.col("rest") != "", F.expr("substring(rest, 2)")))      # inserted, replaced
    states = left.select("word", "backward", F.concat("node", "letter").alias("node"), "below", F.explode(kinds).alias("rest"))
    alive = F.col("below").bitwiseAND(_bit(_letter(F.col("rest")))) != 0
    states = _stored(states.where(F.col("rest").isNotNull() & alive).drop("below"))
    for _ in range(levels):
        followed = states.withColumn("letter", _letter(F.col("rest"))).join(edges, ["backward", "node", "letter"])
        states = (followed.select("word", "backward", F.concat("node", "letter").alias("node"), F.expr("substring(rest, 2)").alias("rest"), "below")
                  .where(alive).drop("below"))
    reached = F.concat("node", "rest")
    found = states.select("word", F.when(F.col("backward"), F.reverse(reached)).otherwise(reached).alias("near"))
    found = found.distinct().join(words.select(F.col("word").alias("near")), "near", "left_semi").select("word", "near")
    return found.union(found.select("near", "word")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one, twice as far every time."""
    reached = materialise(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = materialise(reached.join(ahead, "root", "left"))
        if not step.where("further is not null").head(1):
            return reached
        reached = step.select("word", F.coalesce("further", "root").alias("root"))


def spelling_groups(docs: DataFrame, text_col: str = "text", min_letters: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """One row per word: ``n``, its neighbours' number ``n_near``, its usual ``form`` and the ``root`` of its group.

    A word's form is its most frequent neighbour (ties: the smallest), if that is at
    least ``ratio`` times as frequent; else it has none and is its own root.  Null
    texts hold no words, repeated rows count each, and an empty table gives no rows.
    Other columns are not read.  Work grows with the square of a word's length, so
    runs of many thousands of letters that recur should be removed first.
    """
    words = _stored(word_counts(docs, text_col).where((F.length("word") >= min_letters) & (F.col("n") >= min_count)))
    near = neighbours(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = (near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), F.col("near").alias("form"))).alias("best"))
            .select("word", "n_near", "best.form", (-F.col("best.col1")).alias("form_n")))
    usual = F.col("form_n") >= ratio * F.col("n")
    judged = _stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), *[F.when(usual, F.col(c)).alias(c) for c in ("form", "form_n")]))
    return (judged.join(_roots(judged.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
