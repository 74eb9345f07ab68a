"""Vector bin packing of token streams into training sequences.

Each example asks for three things at once: tokens, one segment, and tokens that
bear loss.  A sequence has room for a limited amount of each.  The next piece
put into a sequence is the waiting example whose demand has the largest dot
product with the room left, so an example that needs much of what is plentiful
goes first.  When no waiting example fits whole, the best one is cut to fill the
rest.  Every Spark task packs the rows it reads: nothing is shuffled, and a task
holds a bounded number of waiting examples.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from indicator_mart.llm.tokenizer_cache import WordEncoder


@dataclass(frozen=True)
class Limits:
    """Room in one sequence, and how many examples (or tokens) may wait in a task."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096
    waiting: int = 256
    waiting_tokens: int = 4_000_000


class _Packer:
    """Packs examples in the order of one task; yields finished sequences."""

    def __init__(self, limits: Limits):
        self.limits = limits
        self.room = np.array([limits.tokens, 1, limits.loss_tokens], float)
        size = limits.waiting + 1
        self.length, self.loss, self.start = (np.zeros(size, np.int64) for _ in range(3))
        self.items: list = [None] * size
        self.free = list(range(size))
        self.held = 0

    def add(self, item, length: int, loss: int) -> None:
        """Let an example wait; its last ``loss`` tokens bear loss."""
        slot = self.free.pop()
        self.items[slot], self.length[slot], self.loss[slot], self.start[slot] = item, length, min(loss, length), 0
        self.held += length

    def full(self) -> bool:
        return len(self.free) <= 1 or self.held > self.limits.waiting_tokens

    def sequence(self) -> list[tuple]:
        """Fill one sequence from what waits: (item, start, length) in order."""
        limits, placed = self.limits, []
        tokens, loss = limits.tokens, limits.loss_tokens
        while tokens and len(placed) < limits.segments:
            fits = (self.length <= tokens) & (self.loss <= loss)
            room = (tokens / limits.tokens, loss / limits.loss_tokens)
            score = self.length * (room[0] / limits.tokens) + self.loss * (room[1] / limits.loss_tokens)
            score[self.length == 0] = -1.0
            whole = np.where(fits, score, -1.0)
            slot = int(whole.argmax())
            if whole[slot] < 0:
                slot = int(score.argmax())
                if score[slot] < 0:
                    break
            before = int(self.length[slot] - self.loss[slot])
            take = int(min(self.length[slot], tokens, before + loss))
            if not take:
                break
            spent = max(0, take - before)
            placed.append((self.items[slot], int(self.start[slot]), take))
            tokens, loss = tokens - take, loss - spent
            self.held -= take
            self.start[slot] += take
            self.length[slot] -= take
            self.loss[slot] -= spent
            if not self.length[slot]:
                self.items[slot] = None
                self.free.append(slot)
        return placed


def _unpadded(pieces: list[tuple], capacity: int) -> Iterator[list[tuple]]:
    """Cut a part-filled sequence into sequences of power-of-two length, which need no padding."""
    total = sum(length for _, _, length in pieces)
    if total == capacity:
        yield pieces
        return
    pieces = pieces[::-1]
    for bit in reversed(range(total.bit_length())):
        room, out = total & (1 << bit), []
        while room:
            item, start, length = pieces.pop()
            take = min(room, length)
            out.append((item, start, take))
            if take < length:
                pieces.append((item, start + take, length - take))
            room -= take
        if out:
            yield out


def pack_sequences(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                   prompt_col: str | None = None, end_id: int = 2, limits: Limits = Limits()) -> DataFrame:
    """Pack every text, followed by ``end_id``, into sequences of at most ``limits.tokens``.

    One row per piece: the id, ``start`` (tokens of the example before it),
    ``length``, ``ids`` (packed little-endian 32-bit ids), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.  With ``prompt_col``, that
    text comes first and bears no loss.  A null text counts as empty and still
    gives its end token; repeated rows are packed once each; an empty table gives
    no pieces.  What does not fill a sequence, as at the end of a task or among very
    short texts, makes sequences of power-of-two lengths, which are used without
    padding.  Columns other than the named ones are not read.
    """
    texts = [c for c in (prompt_col, text_col) if c]
    end = end_id.to_bytes(4, "little")
    id_field = docs.schema[id_col]
    schema = StructType([StructField(id_col, id_field.dataType)] + [StructField(n, t) for n, t in (
        ("start", LongType()), ("length", LongType()), ("ids", BinaryType()), ("doc_tokens", LongType()),
        ("sequence_id", LongType()), ("offset", LongType()))])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = WordEncoder.shared(vocabulary), _Packer(limits)
        number = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []
        types = None

        def put(pieces: list[tuple]) -> None:
            nonlocal number
            at = 0
            for (key, ids), start, length in pieces:
                rows.append((key, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4, number, at))
                at += length
            number += 1

        def batch() -> pa.RecordBatch:
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, names=schema.names)

        for given in batches:
            types = [given.schema.types[0], pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3]
            for at in range(0, given.num_rows, 256):
                part = given.slice(at, 256)
                for key, *parts in zip(*(column.to_pylist() for column in part.columns)):
                    encoded = [encoder.encode(text) for text in parts]
                    ids = b"".join([*encoded, end])
                    packer.add((key, ids), len(ids) // 4, len(encoded[-1]) // 4 + 1)
                    while packer.full():
                        for cut in _unpadded(packer.sequence(), limits.tokens):
                            put(cut)
                if len(rows) >= 1000:
                    yield batch()
        while packer.held:
            for cut in _unpadded(packer.sequence(), limits.tokens):
                put(cut)
            if len(rows) >= 1000:
                yield batch()
        if rows:
            yield batch()
        encoder.clear()

    return docs.select(id_col, *[F.col(c).cast("string").alias(f"_{i}") for i, c in enumerate(texts)]).mapInArrow(pack, schema)
