"""Approximate nearest neighbours with a forest of random-projection trees.

The trees are grown on a bounded sample; every vector is then dropped into one
leaf of each tree.  A query walks all trees through one shared priority queue:
whichever branch, of whatever tree, lies nearest to the query is opened next.
The vectors of the leaves it reaches are ranked by exact cosine in double
precision.  How many leaves a query opens is measured on the sample, where the
exact neighbours are known, so that the wanted share of them is found.

Leaves are searched where they lie: a task multiplies the queries of a leaf with
its vectors, piece by piece, and hands on only the best of each query.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indicator_mart.session import materialise

SAMPLE = 100_000
TREES = 4
LEAF = 512
RECALL = 0.96                    # aimed at on the sample, where exact neighbours are known
TRIALS = 200
PIECE = 8192                     # vectors multiplied at once


@dataclass(frozen=True)
class Tree:
    """Node i sends a unit vector right where ``x @ normals[i] > offsets[i]``; a negative child is a leaf."""

    normals: np.ndarray
    offsets: np.ndarray
    children: np.ndarray

    def leaves(self, unit: np.ndarray) -> np.ndarray:
        node = np.zeros(len(unit), np.int64)
        while (active := np.flatnonzero(node >= 0)).size:
            at = node[active]
            right = np.einsum("ij,ij->i", unit[active], self.normals[at]) > self.offsets[at]
            node[active] = self.children[at, right.astype(int)]
        return -1 - node


def _grow(unit: np.ndarray, random: np.random.Generator) -> Tree:
    """Split at the median of random projections until leaves are small."""
    normals, offsets, children, leaves = [], [], [], 0
    waiting = [(np.arange(len(unit)), -1, 0)]
    while waiting:
        rows, parent, side = waiting.pop()
        split = None
        if len(rows) > LEAF or parent < 0:
            a, b = unit[random.choice(rows, 2)] if len(rows) else np.zeros((2, unit.shape[1]))
            normal = a - b if np.abs(a - b).sum() > 1e-9 else random.normal(size=unit.shape[1])
            along = unit[rows] @ normal
            offset = float(np.median(along)) if len(rows) else 0.0
            right = along > offset
            if parent < 0 or 0 < right.sum() < len(rows):
                split = normal / max(np.linalg.norm(normal), 1e-12), offset / max(np.linalg.norm(normal), 1e-12)
        if split is None:
            leaves += 1
            node = -leaves
        else:
            node = len(normals)
            normals.append(split[0])
            offsets.append(split[1])
            children.append([0, 0])
            waiting += [(rows[~right], node, 0), (rows[right], node, 1)]
        if parent >= 0:
            children[parent][side] = node
    return Tree(np.array(normals), np.array(offsets), np.array(children))


def _visited(trees: list[Tree], unit: np.ndarray, visits: int) -> list[tuple[int, int]]:
    """The (tree, leaf) pairs nearest to a query, by one queue over all trees."""
    queue = [(0.0, t, 0) for t in range(len(trees))]
    sides = [tree.normals @ unit - tree.offsets for tree in trees]
    out = []
    while queue and len(out) < visits:
        far, t, node = heapq.heappop(queue)
        while node >= 0:
            margin = sides[t][node]
            near = int(margin > 0)
            heapq.heappush(queue, (max(far, abs(margin)), t, int(trees[t].children[node, 1 - near])))
            node = int(trees[t].children[node, near])
        out.append((t, -1 - node))
    return out


def _needed_visits(trees: list[Tree], sample: np.ndarray, count: int, recall: float) -> int:
    """How many leaves a query must open to find this share of its neighbours in the sample."""
    every = sum(len(tree.offsets) + 1 for tree in trees)
    homes = np.array([tree.leaves(sample) for tree in trees])
    met = []
    for row in np.linspace(0, len(sample) - 1, min(TRIALS, len(sample))).astype(int):
        near = np.argsort(-(sample @ sample[row]), kind="stable")[1:count + 1]
        turn = {place: i + 1 for i, place in enumerate(_visited(trees, sample[row], every))}
        met += [min(turn.get((t, int(homes[t, other])), every) for t in range(len(trees))) for other in near]
    return int(np.quantile(met, recall, method="higher")) if met else every


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                       count: int = 5, recall: float = RECALL) -> DataFrame:
    """For every query row, the ``count`` other rows of largest cosine found, nearest first.

    Columns ``query_id``, ``rank`` from 1, ``id_col`` and ``score``; ties go to the
    smaller id.  Queries are the rows where ``is_query`` holds.  Vectors that are
    null, empty or zero, or hold a null or non-finite component, take no part, nor
    do rows with a null id; nor do those of another length than most of the sample.
    Equal vectors are searched once and all of their rows can be found.
    """
    parts = F.transform(vector_col, lambda x: x.cast("double"))
    sound = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(parts, lambda x: x != 0)
    rows = vectors.where(F.col(id_col).isNotNull() & sound).select(F.col(id_col).alias("id"), parts.alias("v"), is_query.alias("asks"))
    rows = materialise(rows.withColumn("asks", F.coalesce("asks", F.lit(False))))
    total = rows.count()
    picked = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < round(1_000_003 * min(1.0, SAMPLE / max(1, total)))).select("v").toArrow()["v"]
    if not len(picked):
        picked = rows.select("v").limit(1).toArrow()["v"]
    sizes = np.array([len(v) for v in picked]) if len(picked) else np.array([1])
    size = int(np.bincount(sizes).argmax())
    sample = np.unique(np.array([v.as_py() for v in picked if len(v) == size]).reshape(-1, size), axis=0)
    sample /= np.maximum(np.linalg.norm(sample, axis=1, keepdims=True), 1e-300)
    random = np.random.Generator(np.random.PCG64(5))
    trees = [_grow(sample, random) for _ in range(TREES)]
    visits = _needed_visits(trees, sample, count, recall)
    forest = vectors.sparkSession.sparkContext.broadcast(trees)

    # Of equal vectors, only the smallest ids can be among the first ``count`` besides the query itself.
    place = Window.partitionBy("v", "part").orderBy("id")
    few = (rows.where(F.size("v") == size).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(64)))
           .withColumn("n", F.row_number().over(place)).where(F.col("n") <= count + 1))
    same = materialise(few.groupBy("v").agg(F.slice(F.sort_array(F.collect_set("id")), 1, count + 1).alias("ids"))
                       .withColumn("node", F.col("ids")[0]))
    asked = rows.where(F.col("asks") & (F.size("v") == size)).select("v").distinct().join(same.select("v", "node"), "v")

    def place_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _rows(batch.column(1))
            unit = own / np.linalg.norm(own, axis=1, keepdims=True)
            for number, tree in enumerate(forest.value):
                leaf = tree.leaves(unit)
                yield pa.RecordBatch.from_arrays([pa.array(leaf * TREES + number), pa.array(np.ones(len(own), np.int32)), *batch.columns],
                                                 names=["leaf", "role", "node", "v"])

    def place_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _rows(batch.column(1))
            found = [_visited(forest.value, v / np.linalg.norm(v), visits) for v in own]
            which = np.repeat(np.arange(len(own)), [len(f) for f in found])
            leaf = np.array([leaf * TREES + tree for f in found for tree, leaf in f], np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(leaf), pa.array(np.zeros(len(leaf), np.int32)), *[c.take(pa.array(which)) for c in batch.columns]],
                                             names=["leaf", "role", "node", "v"])

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come leaf by leaf, queries first."""
        leaf, asking, queries, lengths = None, np.zeros(0, np.int64), [], []
        for batch in batches:
            leaves, roles, nodes = (c.to_numpy() for c in batch.columns[:3])
            own = _rows(batch.column(3))
            norms = np.linalg.norm(own, axis=1)
            cuts = np.flatnonzero(np.concatenate([[True], (leaves[1:] != leaves[:-1]) | (roles[1:] != roles[:-1]), [True]])) if len(leaves) else [0]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if leaves[a] != leaf:
                    leaf, asking, queries, lengths = leaves[a], np.zeros(0, np.int64), [], []
                if not roles[a]:
                    asking = np.concatenate([asking, nodes[a:b]])
                    queries.append(own[a:b])
                    lengths.append(norms[a:b])
                    continue
                for start in range(a, b if len(asking) else a, PIECE):
                    stop = min(b, start + PIECE)
                    for first in range(0, len(asking), 1024):
                        some = slice(first, first + 1024)
                        ask, length = np.vstack(queries)[some], np.concatenate(lengths)[some]
                        score = ask @ own[start:stop].T / (length[:, None] * norms[None, start:stop])
                        keep = min(count + 1, stop - start)
                        top = np.argpartition(-score, keep - 1, axis=1)[:, :keep]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.repeat(asking[some], keep)), pa.array(nodes[start:stop][top].ravel()),
                             pa.array(np.take_along_axis(score, top, axis=1).ravel())], names=["asking", "node", "score"])

    kind = "leaf long, role int, node long, v array<double>"
    placed = same.select("node", "v").mapInArrow(place_vectors, kind).union(asked.select("node", "v").mapInArrow(place_queries, kind))
    close = (placed.repartition("leaf").sortWithinPartitions("leaf", "role").mapInArrow(best, "asking long, node long, score double")
             .groupBy("asking", "node").agg(F.max("score").alias("score")))
    near = Window.partitionBy("asking").orderBy(F.desc("score"), "node")
    close = close.withColumn("n", F.row_number().over(near)).where(F.col("n") <= count + 1).drop("n")

    found = close.join(same.select("node", "ids"), "node").select("asking", "score", F.explode("ids").alias("found"))
    asks = rows.where("asks").join(same.select("v", F.col("node").alias("asking")), "v").select(F.col("id").alias("query_id"), "asking")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "found")
    return (asks.join(found, "asking").where("found <> query_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", F.col("found").alias(id_col), "score"))
