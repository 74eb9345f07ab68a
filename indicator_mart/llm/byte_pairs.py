"""Byte-level BPE for many texts at once.

Texts are split into words as the vocabulary prescribes.  Words not seen before
are encoded together: their symbols lie end to end in one flat array, and every
merge round joins the lowest-ranked pair of each word.  Pairs find their rank by
binary search over the sorted pair keys.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType
from tokenizers import pre_tokenizers

from indicator_mart.llm.tokenizer_cache import _byte_symbols

BLOCK_WORDS = 100_000            # encoded together
BLOCK_ROWS = 500
BLOCK_CHARS = 500_000            # longer texts are cut into parts
MAX_WORDS = 160_000              # words whose ids a worker keeps
LONG_WORD = 200                  # characters; longer ones are encoded alone and not kept
_BREAK = regex.compile(r"(?<=\S)\s")
_NO_RANK = np.int32(2**31 - 1)


def _newer() -> str:
    """Ranges of letters and digits too new for the vocabulary library, which takes them for other signs."""
    splitter, found = pre_tokenizers.ByteLevel(add_prefix_space=False), []
    # Some signs at a time: all of them together would take more memory than the vocabulary.
    for first in chain(range(0, 0xD800, 0x800), range(0xE000, 0x110000, 0x800)):
        signs = "".join(map(chr, range(first, first + 0x800)))
        for kind, beside in ((r"\p{L}", "a"), (r"\p{N}", "1")):
            known = regex.findall(kind, signs)
            begins = {start for _, (start, _) in splitter.pre_tokenize_str("".join(beside + c for c in known))}
            found += [ord(c) for i, c in enumerate(known) if 2 * i + 1 in begins]
    found = np.sort(np.array(found, np.int64))
    breaks = np.flatnonzero(np.diff(found) > 1)
    lows, highs = found[np.append(0, breaks + 1)] if len(found) else [], found[np.append(breaks, -1)] if len(found) else []
    return "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(lows, highs))


def _words(letter: str, digit: str) -> regex.Pattern:
    """Contractions, letters, digits, other signs (each with a space before it) and white space."""
    return regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{digit}+| ?[^\s{letter}{digit}]+|\s+(?!\S)|\s+", regex.V1)


def _apart(at: np.ndarray, after: np.ndarray | None = None) -> np.ndarray:
    """Sorted places of one pair without those that overlap: of a run of equal symbols every other one."""
    chained = np.append(False, (at[:-1] + 1 if after is None else after[at[:-1]]) == at[1:])
    if not chained.any():
        return at
    place = np.arange(len(at))
    return at[(place - np.maximum.accumulate(np.where(chained, 0, place))) % 2 == 0]


class BytePairs:
    """A byte-level BPE vocabulary file and the ids of the words it has encoded."""

    _shared: dict[str, BytePairs] = {}

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        symbols = _byte_symbols()
        byte_of = {symbol: byte for byte, symbol in symbols.items()}
        self.size = 1 + max(chain(vocabulary.values(), added.values()))
        self.pieces = [b""] * self.size
        for text, i in vocabulary.items():
            self.pieces[i] = bytes(map(byte_of.__getitem__, text))
        for text, i in added.items():
            self.pieces[i] = text.encode()
        self.first = np.array([vocabulary[symbols[byte]] for byte in range(256)], np.int32)
        pairs = np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges], np.int64).reshape(-1, 3)
        keys = pairs[:, 0] * (self.size + 1) + pairs[:, 1]
        self.rank_at = np.argsort(keys).astype(np.int32)
        self.keys, self.merged = keys[self.rank_at], pairs[:, 2].astype(np.int32)
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.added = {text: i.to_bytes(4, "little") for text, i in added.items()}
        self.ids, self.earlier = dict(self.added), {}

    @classmethod
    def shared(cls, path: str) -> BytePairs:
        """One vocabulary per worker process and file."""
        if path not in cls._shared:
            cls._shared[path] = cls(path)
        return cls._shared[path]

    @cached_property
    def _splitters(self) -> tuple:
        """A fast splitter, a test for signs from the first that it may misread, and the splitter for texts with those."""
        letter, digit, newer = r"\p{L}", r"\p{N}", _newer()
        if not newer:
            return _words(letter, digit), re.compile(r"(?!)"), None
        return _words(letter, digit), re.compile(f"[{newer[0]}-\U0010ffff]"), _words(f"[{letter}--[{newer}]]", f"[{digit}--[{newer}]]")

    def _split(self, part: str) -> list[str]:
        usual, newer, exact = self._splitters
        return (exact if newer.search(part) else usual).findall(part)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) * (self.size + 1) + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank_at[at], _NO_RANK)

    def merge(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, end to end, and how many each word has.

        ``data`` holds the bytes of the words; none of them is empty.  Every round
        joins the lowest-ranked pair of each word, wherever the word has it; words
        without a known pair are done.
        """
        symbol, word = self.first[data], np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(data))))
        rank = np.append(self._ranks(symbol[:-1], symbol[1:]), _NO_RANK)
        rank[starts[1:] - 1] = _NO_RANK
        done = []
        while len(symbol):
            begins = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(begins, len(word)))
            lowest = np.repeat(np.minimum.reduceat(rank, begins), sizes)
            going = lowest != _NO_RANK
            done.append((word[~going], symbol[~going]))
            symbol, word, rank = symbol[going], word[going], rank[going]
            at = _apart(np.flatnonzero(rank == lowest[going]))
            symbol[at] = self.merged[rank[at]]
            rank[at] = rank[at + 1]                 # whether the word ends there
            kept = np.ones(len(symbol), bool)
            kept[at + 1] = False
            symbol, word, rank = symbol[kept], word[kept], rank[kept]
            at -= np.arange(len(at))
            at = np.concatenate([at, at[at > 0] - 1])
            at = at[at + 1 < len(word)]
            at = at[word[at] == word[at + 1]]
            rank[at] = self._ranks(symbol[at], symbol[at + 1])
        word, symbol = (np.concatenate(x) for x in zip(*done)) if done else (word, symbol)
        return symbol[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(starts))

    def merge_long(self, data: np.ndarray) -> np.ndarray:
        """Ids of one long word.

        A merge only makes pairs of a higher rank, so this goes through the ranks
        once and each round touches only the places that it changes.
        """
        n = len(data)
        symbol = np.append(self.first[data], np.int32(self.size))       # the last entry stands for "no neighbour"
        after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
        before[0] = n
        alive = np.ones(n, bool)
        rank = np.append(self._ranks(symbol[:-1], symbol[1:]), _NO_RANK)
        waiting: dict[int, list[np.ndarray]] = {}
        rounds: list[int] = []

        def wait(places: np.ndarray) -> None:
            ranks = rank[places]
            order = np.argsort(ranks, kind="stable")[:np.count_nonzero(ranks != _NO_RANK)]
            places, ranks = places[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            for r, part in zip(ranks[np.append(0, cuts)].tolist() if len(ranks) else [], np.split(places, cuts)):
                if r not in waiting:
                    waiting[r] = []
                    heapq.heappush(rounds, r)
                waiting[r].append(part)

        wait(np.arange(n, dtype=np.int32))
        while rounds:
            r = heapq.heappop(rounds)
            at = np.unique(np.concatenate(waiting.pop(r)))
            at = _apart(at[rank[at] == r], after)
            right = after[at]
            symbol[at], alive[right], rank[right] = self.merged[r], False, _NO_RANK
            after[at] = after[right]
            before[after[at]] = at
            at = np.concatenate([at, before[at]])
            at = at[at < n]
            rank[at] = self._ranks(symbol[at], symbol[after[at]])
            wait(at)
        return symbol[:-1][alive]

    def _learn(self, words: set[str]) -> None:
        """Encode all words not seen lately, together."""
        if len(self.ids) > MAX_WORDS // 2:
            # Words that come up again move back from here; the others go at the next turn.
            self.ids, self.earlier = dict(self.added), self.ids
        new = []
        for word in words - self.added.keys():
            if len(word) > LONG_WORD:
                self.ids[word] = self.merge_long(np.frombuffer(word.encode(), np.uint8)).astype("<u4").tobytes()
            elif word in self.earlier:
                self.ids[word] = self.earlier[word]
            elif word not in self.ids:
                new.append(word)
        if new:
            encoded = [word.encode() for word in new]
            starts = np.cumsum([0, *map(len, encoded[:-1])])
            ids, counts = self.merge(np.frombuffer(b"".join(encoded), np.uint8), starts)
            packed, cuts = ids.astype("<u4").tobytes(), [0, *np.cumsum(4 * counts).tolist()]
            self.ids.update(zip(new, (packed[a:b] for a, b in zip(cuts, cuts[1:]))))

    def _parts(self, text: str) -> Iterator[list[str]]:
        """The words of a text, part by part: an added token, or text up to white space, where a word must begin."""
        for i, part in enumerate(self.special.split(text) if self.special else [text]):
            if i % 2:
                yield [part]
                continue
            at = 0
            while cut := _BREAK.search(part, at + BLOCK_CHARS):
                yield self._split(part[at:cut.start()])
                at = cut.start()
            yield self._split(part[at:])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed little-endian 32-bit ids of every text."""
        out: list[list[bytes]] = [[] for _ in texts]
        found: list[tuple[int, list[str]]] = []
        held = 0

        def flush() -> None:
            distinct = set(chain.from_iterable(words for _, words in found))
            self._learn(distinct)
            for row, words in found:
                out[row].append(b"".join(map(self.ids.__getitem__, words)))
            for word in distinct - self.added.keys():
                if len(word) > LONG_WORD:
                    del self.ids[word]
            found.clear()

        for row, text in enumerate(texts):
            for words in self._parts(text):
                found.append((row, words))
                held += len(words)
                if held > BLOCK_WORDS:
                    flush()
                    held = 0
        flush()
        return [b"".join(parts) for parts in out]

    def decode(self, ids: bytes) -> str:
        """The text that packed ids stand for; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def encode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``ids``, the text's ids as packed little-endian 32-bit numbers.

    Strings of the vocabulary's added tokens stand for those tokens.  A null text
    counts as empty and has no ids.  Repeated rows are encoded each; other columns
    are not read.  A worker holds one batch of texts and the ids of a bounded number
    of words; a stretch without any white space needs about 40 bytes a character.
    """
    schema = StructType([docs.schema[id_col], StructField("ids", BinaryType())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = BytePairs.shared(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                keys, texts = (column.slice(at, BLOCK_ROWS) for column in batch.columns)
                ids = known.encode([text or "" for text in texts.to_pylist()])
                yield pa.RecordBatch.from_arrays([keys, pa.array(ids, pa.binary())], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(rows, schema)


def decode(encoded: DataFrame, vocabulary: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """Add the text that packed ids stand for; null stays null."""
    @F.arrow_udf(StringType())
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = BytePairs.shared(vocabulary)
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                ids = batch.slice(at, BLOCK_ROWS)
                yield pa.array([known.decode(i.as_py()) if i.is_valid else None for i in ids], pa.string())

    return encoded.withColumn(text_col, text(ids_col))
