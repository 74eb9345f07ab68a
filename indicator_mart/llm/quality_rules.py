"""Document quality rules kept as a ledger of measurements and failure bits.

Every rule is evaluated once per document.  The ledger stores what was measured
and one bit per failed rule; a policy is a named, versioned set of rules, so a
new policy, or the effect of leaving one rule out, is a bit operation on the
ledger and never reads a text again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from indicator_mart.llm.textblocks import TextBlock, mix, text_blocks, window_hashes

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_upper", "n_letters", "n_marks")


@dataclass(frozen=True)
class Rule:
    """A rule fails where ``failed``, given the struct column of measurements, is true."""

    name: str
    failed: Callable[[Column], Column]


# The position of a rule is its bit: append new rules, never reorder.
RULES = (
    Rule("too_few_words", lambda m: m["n_words"] < 50),
    Rule("repeated_phrases", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
    Rule("symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    Rule("shouting", lambda m: 2 * m["n_upper"] > m["n_letters"]),
    Rule("marks", lambda m: 2 * m["n_marks"] > m["n_words"]),
    Rule("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    Rule("word_length", lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 20 * m["n_words"])),
)

POLICIES = {
    "base-1": ("too_few_words", "repeated_phrases"),
    "web-1": tuple(rule.name for rule in RULES),
}


def _flags(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_SYMBOLS = _flags("#*$%&|<>")
_MARKS = _flags("!?")
_UPPER = _flags("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTERS = _UPPER | _flags("abcdefghijklmnopqrstuvwxyz")


def measure(block: TextBlock) -> dict[str, np.ndarray]:
    """The measurements of every text of a block."""
    starts, ends = block.words
    owner = block.word_text
    out = {"n_words": np.diff(block.first_word)}
    spaces = block.count(block._space)
    out["word_chars"] = block.count((block.data & 0xC0) != 0x80) - spaces
    for name, table in (("n_symbols", _SYMBOLS), ("n_upper", _UPPER), ("n_letters", _LETTERS), ("n_marks", _MARKS)):
        out[name] = block.count(table[block.data])

    begin, end, text = block.lines
    filled = np.searchsorted(starts, end) > np.searchsorted(starts, begin)
    begin, end, text = begin[filled], end[filled], text[filled]
    keys = mix(block.span_hashes(begin, end) + text.astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    again = order[1:][keys[order][1:] == keys[order][:-1]]
    out["n_lines"] = np.bincount(text, minlength=block.n)
    out["n_dup_lines"] = np.bincount(text[again], minlength=block.n)

    windows = window_hashes(block.span_hashes(starts, ends), 3)
    whole = owner[:len(windows)] == owner[2:]
    at = np.flatnonzero(whole)
    keys = mix(windows[at] + owner[at].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(owner), bool)
    for shift in range(3):
        covered[at[twice] + shift] = True
    out["n_repeat_words"] = np.bincount(owner[covered], minlength=block.n)
    return out


def measured(columns: pa.Array) -> dict[str, np.ndarray]:
    parts = [measure(block) for block in text_blocks(columns)]
    return {name: np.concatenate([p[name] for p in parts]) if parts else np.zeros(0, np.int64) for name in MEASURES}


@F.arrow_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def text_measures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Measurements of a text column; a null text measures as an empty one."""
    for texts in batches:
        found = measured(texts)
        yield pa.StructArray.from_arrays([pa.array(found[name], pa.int64()) for name in MEASURES], list(MEASURES))


def failure_bits(measures: Column, rules: Sequence[Rule] = RULES) -> Column:
    """One bit per failed rule, from a struct column of measurements."""
    bits = [F.when(rule.failed(measures), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long")
            for bit, rule in enumerate(rules)]
    return reduce(Column.bitwiseOR, bits)


def policy_mask(policy: str, rules: Sequence[Rule] = RULES) -> int:
    wanted = POLICIES[policy]
    return sum(1 << bit for bit, rule in enumerate(rules) if rule.name in wanted)


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ledger: id, the measurements and ``failed``, the bits of the failed rules.

    One row per input row, repeated ids included; other columns are left behind,
    so none can clash.  A null or empty text measures zero everywhere and fails
    ``too_few_words``.  An empty table gives an empty ledger.
    """
    rows = docs.select(F.col(id_col), text_measures(F.col(text_col)).alias("_m"))
    return rows.select(id_col, "_m.*", failure_bits(F.col("_m")).alias("failed"))


def passes(failed: Column, policy: str) -> Column:
    """Whether a ledger row passes a policy."""
    return failed.bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents it fails, and those that only it keeps out.

    ``only_rule`` is how many more documents would pass if the rule were left out.
    """
    mask = policy_mask(policy)
    failed = F.col("failed").bitwiseAND(F.lit(mask))
    named = [(rule.name, 1 << bit) for bit, rule in enumerate(RULES) if mask >> bit & 1]
    counts = ledger.groupBy(failed.alias("bits")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(b).cast("long").alias("bit")) for n, b in named]))
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (counts.select("bits", "count", rules.alias("r")).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.coalesce(F.sum(F.when(hit, F.col("count"))), F.lit(0)).alias("failed"),
                 F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count"))), F.lit(0)).alias("only_rule")))


def keep_passing(docs: DataFrame, policy: str = "web-1", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text passes the policy."""
    return docs.where(passes(failure_bits(text_measures(F.col(text_col))), policy))
