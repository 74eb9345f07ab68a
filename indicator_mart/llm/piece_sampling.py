"""Sampled segmentations of texts into the pieces of a SentencePiece vocabulary.

A text's pieces form a lattice over its bytes.  Going forward, every position
gets the total weight of all ways to reach it; going backward from the end, each
piece is drawn by its share of that weight.  So each segmentation comes up in
proportion to the product of its pieces' weights.  All draws follow from the
row's key, its position in the text and a seed: a rerun gives the same pieces.

No piece reaches over the start of a run of spaces or over a line break, so the
lattice falls into short stretches.  Equal stretches of a block share the forward
pass, and all stretches go backward together.

Characters outside the vocabulary are written byte by byte.  Decoding joins the
bytes of the pieces and always gives back the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from indicator_mart.llm.textblocks import TextBlock, mix, text_blocks

BLOCK_BYTES = 1 << 19
SEED = 1
FLATNESS = 10.0                  # piece number r weighs 1 / (r + FLATNESS): Zipf's law over the vocabulary's order
_STEP = np.uint64(0x9E3779B97F4A7C15)


class PieceVocabulary:
    """The pieces as bytes, in a table that is walked byte by byte."""

    _shared: dict[str, PieceVocabulary] = {}

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        self.bytes: list[bytes] = [b""] * model.vocab_size()
        self.byte_ids = np.zeros(256, np.int64)
        tree: list[dict[int, int]] = [{}]
        ends, first = {}, None
        for i, piece in enumerate(map(model.id_to_piece, range(model.vocab_size()))):
            if model.is_control(i) or model.is_unknown(i):
                continue
            if model.is_byte(i):
                value = int(piece[1:-1], 16)
                self.bytes[i], self.byte_ids[value] = bytes([value]), i
                continue
            first = i if first is None else first
            self.bytes[i], node = piece.replace("▁", " ").encode(), 0
            for byte in self.bytes[i]:
                if byte not in tree[node]:
                    tree[node][byte] = len(tree)
                    tree.append({})
                node = tree[node][byte]
            ends[node] = i
        self.next = np.zeros((len(tree), 256), np.int32)
        for node, children in enumerate(tree):
            for byte, child in children.items():
                self.next[node, byte] = child
        self.piece = np.full(len(tree), -1, np.int64)
        self.piece[list(ends)] = list(ends.values())
        self.log_weight = -np.log(np.maximum(np.arange(len(self.bytes)) - (first or 0), 0) + FLATNESS)
        self.log_weight[self.byte_ids] = -np.log(len(self.bytes))

    @classmethod
    def shared(cls, path: str) -> PieceVocabulary:
        """One vocabulary per worker process and file."""
        if path not in cls._shared:
            cls._shared[path] = cls(path)
        return cls._shared[path]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode()


def _stretches(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the parts that no piece reaches across."""
    data = block.data
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = ((data[1:] == 32) & (data[:-1] != 32)) | (data[1:] == 10) | (data[:-1] == 10)
    cut[block.offsets] = True
    places = np.flatnonzero(cut)
    return places[:-1], places[1:]


def _edges(data: np.ndarray, left: np.ndarray, vocabulary: PieceVocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every piece at every byte: its end, length and id.  ``left`` bytes remain in the stretch."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    node, length = np.zeros(len(at), np.int64), 0
    wide = np.select([data < 0x80, data < 0xE0, data < 0xF0], [1, 2, 3], 4)
    alone = np.zeros(len(data) + 4, bool)          # characters that are no piece
    alone[at] = True
    found = []
    while len(at):
        node = vocabulary.next[node, data[at + length]]
        length += 1
        going = node > 0
        at, node = at[going], node[going]
        piece = vocabulary.piece[node]
        hit = piece >= 0
        found.append((at[hit] + length, np.full(int(hit.sum()), length), piece[hit]))
        alone[at[hit & (wide[at] == length)]] = False
        going = left[at] > length
        at, node = at[going], node[going]
    lost = np.flatnonzero(alone)
    lost = np.concatenate([lost[wide[lost] > k] + k for k in range(4)]) if len(lost) else lost
    found.append((lost + 1, np.ones(len(lost), np.int64), vocabulary.byte_ids[data[lost]]))
    return tuple(np.concatenate(x) for x in zip(*found))


def sample_pieces(block: TextBlock, seeds: np.ndarray, vocabulary: PieceVocabulary) -> list[np.ndarray]:
    """Piece ids of every text of a block; ``seeds`` has one number per text."""
    if not len(block.data):
        return [np.zeros(0, np.uint32)] * block.n
    starts, ends = _stretches(block)
    _, where, same = np.unique(block.span_hashes(starts, ends), return_index=True, return_inverse=True)

    # Distinct stretches end to end; position p is reached by pieces that end there.
    size = (ends - starts)[where]
    base = np.concatenate([[0], np.cumsum(size)])
    inside = np.arange(base[-1]) - np.repeat(base[:-1], size)
    data = block.data[np.repeat(starts[where], size) + inside]
    end, length, piece = _edges(data, np.repeat(size, size) - inside, vocabulary)
    depth = inside[end - 1] + 1
    order = np.argsort((depth << 32) + end)
    end, length, piece, depth = end[order], length[order], piece[order], depth[order]

    # Forward: all stretches advance by one byte at a time, in logarithms.
    reach = np.zeros(len(data) + 1)                # at a position p > 0 of a stretch: index base + p
    weight = vocabulary.log_weight[piece]
    groups = np.flatnonzero(np.concatenate([[True], end[1:] != end[:-1]]))
    until = np.append(groups[1:], len(end))
    levels = np.searchsorted(depth[groups], np.arange(1, depth[-1] + 2))
    for a, b in zip(levels[:-1], levels[1:]):
        low, high = groups[a], until[b - 1]
        before = np.where(length[low:high] == depth[low], 0.0, reach[end[low:high] - length[low:high]])
        weight[low:high] += before
        cuts, sizes = groups[a:b] - low, until[a:b] - groups[a:b]
        top = np.maximum.reduceat(weight[low:high], cuts)
        share = np.exp(weight[low:high] - np.repeat(top, sizes))
        total = np.add.reduceat(share, cuts)
        reach[end[groups[a:b]]] = top + np.log(total)
        # Multiples of 2**-30 add up exactly, whatever else the block holds.
        weight[low:high] = np.round(share / np.repeat(total, sizes) * 2.0 ** 30) * 2.0 ** -30
    passed = np.cumsum(weight)
    group = np.zeros(len(data) + 1, np.int64)
    group[end[groups]] = np.arange(len(groups))

    # Backward: every stretch of the text draws its last piece, then the one before it.
    text = np.searchsorted(block.offsets, starts, "right") - 1
    key = mix(seeds[text] + (starts - block.offsets[text]).astype(np.uint64) * _STEP)
    active, place, drawn = np.arange(len(starts)), base[same + 1], []
    floor = base[same]
    while len(active):
        key += _STEP
        chance = (mix(key[active]) >> np.uint64(11)) * 2.0 ** -53
        g = group[place]
        low, high = groups[g], until[g] - 1
        target = passed[low] - weight[low] + chance
        while (open_ := low < high).any():
            middle = (low + high) >> 1
            more = open_ & (passed[middle] <= target)
            high = np.where(open_ & ~more, middle, high)
            low = np.where(more, middle + 1, low)
        drawn.append((active, piece[low]))
        place = place - length[low]
        going = place > floor[active]
        active, place = active[going], place[going]
    count = np.zeros(len(starts), np.int64)
    for rows, _ in drawn:
        count[rows] += 1
    last = np.cumsum(count) - 1
    out = np.zeros(int(count.sum()), np.uint32)
    for step, (rows, ids) in enumerate(drawn):
        out[last[rows] - step] = ids
    per_text = np.concatenate([[0], np.cumsum(np.bincount(text, weights=count, minlength=block.n).astype(np.int64))])
    return [out[a:b] for a, b in zip(per_text[:-1], per_text[1:])]


def encode_sampled(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", seed: int = SEED) -> DataFrame:
    """One row per document: id and ``pieces``, packed little-endian 32-bit ids.

    The draw depends on the id and the seed, so repeated rows get equal pieces.
    A null text gives null, an empty one no pieces.  Other columns are not read.
    """
    schema = StructType([docs.schema[id_col], StructField("pieces", BinaryType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = PieceVocabulary.shared(vocabulary)
        for batch in batches:
            keys = batch.column(2).to_numpy().view(np.uint64)
            for block in text_blocks(batch.column(1), BLOCK_BYTES):
                ids, texts, _ = (c.slice(block.first_row, block.n) for c in batch.columns)
                found = sample_pieces(block, keys[block.first_row:block.first_row + block.n], known)
                packed = [x.astype("<u4").tobytes() for x in found]
                yield pa.RecordBatch.from_arrays([ids, pa.array(packed, pa.binary(), mask=texts.is_null().to_numpy(zero_copy_only=False))], names=schema.names)

    return docs.select(id_col, text_col, F.xxhash64(F.lit(seed), F.col(id_col).cast("string"))).mapInArrow(encode, schema)


def decode(encoded: DataFrame, vocabulary: str, pieces_col: str = "pieces", text_col: str = "text") -> DataFrame:
    """Replace packed piece ids by the text they stand for; null stays null."""
    @F.arrow_udf(StringType())
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = PieceVocabulary.shared(vocabulary)
        for pieces in batches:
            yield pa.array([known.decode(np.frombuffer(p.as_py(), "<u4")) if p.is_valid else None for p in pieces], pa.string())

    return encoded.withColumn(text_col, text(pieces_col)).drop(*[pieces_col] if pieces_col != text_col else [])
