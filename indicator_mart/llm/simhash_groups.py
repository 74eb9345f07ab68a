"""Near-duplicate groups by SimHash, found with a generalised pigeonhole search.

Texts are fingerprinted with 64 bits; two fingerprints link when they differ in
at most ``distance`` bits, and linked documents form groups.  To find the links,
correlated bits are put into the same partition of the 64 bits, and a dynamic
programme gives each partition its own threshold, from estimated numbers of
candidates.  If the thresholds plus one add up to the distance plus one, any
linked pair agrees within the threshold on at least one partition.  A partition
of threshold t is probed with every variation of up to t of its bits.

Equal fingerprints are searched once.  What shares a probed value is verified in
bounded pieces, and only a spanning forest of its links leaves the task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from indicator_mart.llm.components import connected_components
from indicator_mart.session import materialise

HASH_SEED = 42
SAMPLE = 4096
ROW_COST = 30.0          # shuffling one probe row costs about as much as comparing so many pairs
CROWD = 30_000           # fingerprints that share a probed value, up to which a task compares them
_LANES = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles, ASCII letters lower-cased; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxh64_intdigest(joined, HASH_SEED)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(sizes)
    starts = (ends - sizes).tolist()
    digest = xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, (ends[shingle - 1:] - 1).tolist())], np.uint64)
    # Bit k of every byte is counted at once, in eight lanes that hold up to 255.
    cuts = np.arange(0, len(hashes), 255)
    ones = np.empty((8, 8), np.int64)
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, cuts)
        ones[:, bit] = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0)
    return int(np.packbits(2 * ones.ravel() > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """``id_col`` and ``fingerprint``, the 64 bits as a signed long."""
    @F.arrow_udf(LongType())
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select(F.col(id_col), simhash(F.col(text_col)).alias("fingerprint"))


@dataclass(frozen=True)
class Partition:
    """Some of the 64 bits, and the number of them in which a probe may differ."""

    bits: tuple[int, ...]
    threshold: int

    @property
    def mask(self) -> int:
        return sum(1 << b for b in self.bits)

    def variations(self) -> list[int]:
        return [sum(1 << b for b in flips) for d in range(self.threshold + 1) for flips in combinations(self.bits, d)]


def _grouped_bits(sample: np.ndarray, groups: int) -> list[tuple[int, ...]]:
    """Split the 64 bits into groups of like size, each grown around a bit by correlation."""
    bits = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    bits -= bits.mean(axis=0)
    spread = np.sqrt((bits ** 2).sum(axis=0)) + 1e-9
    related = np.abs(bits.T @ bits / np.outer(spread, spread))
    left, out = set(range(64)), []
    for size in (len(part) for part in np.array_split(np.arange(64), groups)):
        part = [min(left)]
        left.discard(part[0])
        while len(part) < size:
            best = max(sorted(left), key=lambda b: related[b, part].sum())
            part.append(best)
            left.discard(best)
        out.append(tuple(sorted(part)))
    return out


def _candidates(sample: np.ndarray, bits: tuple[int, ...], most: int, total: int) -> list[float]:
    """Estimated pairs within 0..most bits of each other on these bits, among ``total`` fingerprints."""
    own = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")[:, list(bits)]
    share = own.mean(axis=0)
    equal = share ** 2 + (1 - share) ** 2
    chances = np.zeros(most + 1)
    chances[0] = 1.0
    for p in equal:                       # independent bits: a floor where the sample shows no pair
        chances[1:] = chances[1:] * p + chances[:-1] * (1 - p)
        chances[0] *= p
    mask = np.uint64(sum(1 << b for b in bits))
    some = sample[:1024]
    apart = np.bitwise_count((some[:, None] ^ some[None, :]) & mask)
    pairs = max(1, len(some) * (len(some) - 1))
    seen = [(np.count_nonzero(apart <= t) - len(some)) / pairs for t in range(most + 1)]
    return [max(a, b) * total * total / 2 for a, b in zip(np.cumsum(chances), seen)]


def plan_partitions(sample: np.ndarray, total: int, distance: int) -> list[Partition]:
    """The partitions and thresholds that cost least for this many fingerprints."""
    best, plan = np.inf, []
    for groups in range(1, distance + 2):
        parts = _grouped_bits(sample, groups)
        costs = []
        for bits in parts:
            estimate = _candidates(sample, bits, distance, total)
            rows = np.cumsum([len(list(combinations(range(len(bits)), d))) if d < 3 else np.inf for d in range(distance + 1)])
            costs.append([0.0] + [c * max(1, t) + ROW_COST * total * r for t, (c, r) in enumerate(zip(estimate, rows))])
        table = {0: (0.0, ())}            # units given out so far: threshold plus one of each partition
        for cost in costs:
            table = {u: min((table[u - k][0] + cost[k], (*table[u - k][1], k)) for k in range(u + 1) if u - k in table)
                     for u in range(distance + 2)}
        cost, units = table[distance + 1]
        if cost < best:
            best, plan = cost, [Partition(bits, u - 1) for bits, u in zip(parts, units) if u]
    return plan


def _forest(values: np.ndarray, nodes: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links of a spanning forest among fingerprints at most ``distance`` bits apart."""
    left = np.arange(len(values))
    while len(left) > 1:
        front, left = left[:1], left[1:]
        while len(front) and len(left):
            near = np.full(len(left), -1)
            for at in range(0, len(front), 256):
                some = front[at:at + 256]
                close = np.bitwise_count(values[some, None] ^ values[None, left]) <= distance
                hit = close.any(axis=0)
                near[hit] = some[close.argmax(axis=0)[hit]]
            found = near >= 0
            if found.any():
                yield nodes[near[found]], nodes[left[found]]
            front, left = left[found], left[~found]


def _signed(bits: int) -> int:
    """64 bits as Spark's signed long."""
    return bits - (bits >> 63 << 64)


def _bucket_links(key: np.ndarray, value: np.ndarray, node: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within runs of equal keys."""
    cuts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]]))
    sizes = np.diff(cuts)
    out = []
    small = np.repeat(sizes <= 16, sizes)
    for step in range(1, 16):
        same = small[step:] & (key[step:] == key[:-step])
        if not same.any():
            break
        at = np.flatnonzero(same)
        at = at[np.bitwise_count(value[at] ^ value[at + step]) <= distance]
        out.append((node[at], node[at + step]))
    for run in np.flatnonzero(sizes > 16):
        a, b = cuts[run], cuts[run + 1]
        out.extend(_forest(value[a:b], node[a:b], distance))
    if not out:
        return node[:0], node[:0]
    return np.concatenate([a for a, _ in out]), np.concatenate([b for _, b in out])


def _crowd_links(crowded: DataFrame, keys: DataFrame, distance: int) -> DataFrame:
    """Links among very many fingerprints that share a probed value, without comparing pairs.

    Two fingerprints link exactly if some value lies within half the distance of
    one and within the rest of the other.  All that come so near to a value that
    has a fingerprint in its inner ring link up, so each hangs on one of those.
    Only bits that vary among the crowd are varied.
    """
    near, far = distance // 2, distance - distance // 2

    @F.udf("array<struct<point: bigint, inner: boolean>>")
    def ring(value: int, varying: int) -> list[tuple[int, bool]]:
        bits = [_signed(1 << b) for b in range(64) if varying >> b & 1]
        return [(reduce(xor, flips, value), d <= near) for d in range(far + 1) for flips in combinations(bits, d)]

    members = crowded.join(keys, ["part", "key"])
    points = members.select("part", "key", "node", F.explode(ring("value", F.col("varying"))).alias("p")).select(
        "part", "key", "node", "p.point", "p.inner")
    hubs = points.where("inner").groupBy("part", "key", "point").agg(F.min("node").alias("hub"))
    return points.join(hubs, ["part", "key", "point"]).where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))


def similar_fingerprints(values: DataFrame, distance: int, crowd: int = CROWD) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``distance`` bits.

    ``values`` has distinct ``value`` (the bits, as a long) and ``node``.  The
    search plan rests on a bounded sample; the links do not depend on it.
    """
    total = values.count()
    share = min(1.0, 2 * SAMPLE / max(1, total))
    picked = values.where(F.pmod(F.xxhash64("value"), F.lit(1_000_000)) < F.lit(round(share * 1_000_000)))
    sample = np.array([r[0] for r in picked.select("value").limit(SAMPLE).collect()], np.int64).view(np.uint64)
    if total < 2:
        return values.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    if len(sample) < 2:
        sample = np.array([0, 2**64 - 1], np.uint64)
    plan = plan_partitions(sample, total, distance)

    probes = [F.struct(F.lit(i).alias("part"), F.col("value").bitwiseXOR(F.lit(_signed(flip))).bitwiseAND(F.lit(_signed(p.mask))).alias("key"))
              for i, p in enumerate(plan) for flip in p.variations()]
    rows = values.select("value", "node", F.explode(F.array(*probes)).alias("p")).select("p.part", "p.key", "value", "node")
    sizes = (rows.groupBy("part", "key").agg(F.count("*").alias("n"), F.bit_or("value").alias("some"), F.bit_and("value").alias("all"))
             .where(F.col("n") > crowd).select("part", "key", F.col("some").bitwiseXOR(F.col("all")).alias("varying")))
    crowds = materialise(sizes)
    links = None
    if not crowds.isEmpty():
        links = _crowd_links(rows, crowds, distance)
        rows = rows.join(crowds, ["part", "key"], "left_anti")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.uint64)] * 3
        for given in _with_end(batches):
            if given is not None:
                part, key, value, node = (c.to_numpy(zero_copy_only=False) for c in given.columns)
                # The partition number is folded into the key; a clash only adds candidates.
                key = key.view(np.uint64) + part.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                held = [np.concatenate(x) for x in zip(held, (key, value.view(np.uint64), node.view(np.uint64)))]
                earlier = np.flatnonzero(held[0] != held[0][-1]) if len(held[0]) else held[0]
                ready = int(earlier[-1]) + 1 if len(earlier) else 0
            else:
                ready = len(held[0])
            if ready:
                a, b = _bucket_links(*(x[:ready] for x in held), distance)
                held = [x[ready:] for x in held]
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    # Not by the columns themselves: Spark leaves out a repartition that repeats the keys of
    # the join above, and that join may then read its rows without keeping equal keys together.
    close = (rows.repartition(F.xxhash64("part", "key")).sortWithinPartitions("part", "key").mapInArrow(compare, "a long, b long"))
    return close if links is None else close.union(links)


def _with_end(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                          distance: int = 3) -> DataFrame:
    """One row per document: id, ``fingerprint`` (a long) and ``component_id``.

    ``component_id`` is the smallest id reachable over links of at most
    ``distance`` differing bits, the document's own included.  Texts that are
    null or have no word have fingerprint 0 and link like any other.  Repeated
    rows stay; a row with a null id gets its group's id, or null if none has one.
    Ids must be whole numbers.  Other columns are not read.
    """
    marked = materialise(fingerprints(docs, id_col, text_col, shingle))
    values = materialise(marked.groupBy(F.col("fingerprint").alias("value")).agg(F.min(id_col).cast("long").alias("node"))
                         .where("node is not null"))
    groups = connected_components(similar_fingerprints(values, distance), "a", "b")
    named = (values.join(groups, "node", "left")
             .select(F.col("value").alias("fingerprint"), F.coalesce("component", "node").alias("component_id")))
    return marked.join(named, "fingerprint", "left").select(id_col, "fingerprint", "component_id")


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                  distance: int = 3) -> DataFrame:
    """The documents, with all their columns, that have the smallest id of their group.

    With unique ids that is one row per group.  Rows that repeat the smallest id
    all stay, and so do rows with a null id, which cannot be told apart by it.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle, distance)
    others = groups.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return docs.join(others, id_col, "left_anti")
