"""Approximate nearest neighbours by cosine, with a forest of random-projection trees.

Every tree halves a sample of the vectors again and again, each time along the
direction between two of them.  All vectors are then sent down every tree and
end in one leaf of each.  A query walks all trees at once: one priority queue
holds the branches not taken yet, nearest first, and the query visits leaves
until they hold enough vectors.  Its neighbours are the nearest of all vectors
in those leaves, measured exactly.

Equal vectors are one vector with several ids, so copies neither fill leaves nor
use up what a query may visit.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.workspace import ensure_checkpoint_dir

#: Vectors that the trees are fitted on, at most.
SAMPLE = 20_000
TREES = 8
#: Leaves of a tree, about.
LEAVES = 128
#: Parts of so many vectors are not split, so small tables are searched whole.
LEAF = 16
#: How many vectors a query's leaves hold, as a part of all (one counts once for each of its leaves).
#: Vectors without any structure need this much for nine neighbours out of ten; clustered ones far less.
VISITED = 1.0
#: Vectors of a leaf that are compared in one task.
BLOCK = 20_000


@dataclass
class Tree:
    """Inner nodes have a plane and two children; a child below zero is leaf ``-1 - child``."""

    planes: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    leaves: int

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        at = np.zeros(len(vectors), np.int64)
        if not len(self.planes):
            return at
        inner = np.arange(len(vectors))
        while len(inner):
            node = at[inner]
            side = np.einsum("ij,ij->i", vectors[inner], self.planes[node]) > self.offsets[node]
            at[inner] = self.children[node, side.astype(int)]
            inner = inner[at[inner] >= 0]
        return -1 - at


def fit_tree(sample: np.ndarray, rng: np.random.Generator, leaves: int = LEAVES) -> Tree:
    """Split the sample at the median along the direction between two of its vectors, until there are ``leaves`` parts.

    Parts of at most ``LEAF`` vectors, and those whose vectors all lie on one side, stay whole.
    """
    planes, offsets, children = [], [], []
    leaf, leaves = max(LEAF, -(-len(sample) // leaves)), 0
    waiting = [(np.arange(len(sample)), None)]
    while waiting:
        rows, parent = waiting.pop()
        number = None
        if len(rows) > leaf:
            a, b = sample[rng.choice(rows, 2, replace=False)]
            length = np.linalg.norm(a - b)
            plane = (a - b) / length if length > 0 else np.zeros_like(a)
            along = sample[rows] @ plane
            middle = float(np.median(along))
            right = along > middle
            if right.any() and not right.all():
                number = len(planes)
                planes.append(plane)
                offsets.append(middle)
                children.append([0, 0])
                waiting += [(rows[~right], (number, 0)), (rows[right], (number, 1))]
        if number is None:
            leaves += 1
            number = -leaves
        if parent:
            children[parent[0]][parent[1]] = number
    width = sample.shape[1]
    return Tree(np.array(planes).reshape(-1, width), np.array(offsets), np.array(children, int).reshape(-1, 2), leaves)


def leaves_to_visit(trees: list[Tree], counts: list[np.ndarray], query: np.ndarray, enough: float,
                    k: int) -> list[tuple[int, int]]:
    """The (tree, leaf) pairs that hold ``enough`` vectors besides the query, ``k`` different ones at least.

    The most promising come first.  The query itself is in the first leaf of each tree.
    """
    sides = [t.planes @ query - t.offsets if len(t.planes) else None for t in trees]
    queue = [(0.0, j, 0 if len(t.planes) else -1) for j, t in enumerate(trees)]
    heapq.heapify(queue)
    found, seen = [], [-1] * len(trees)
    while queue and (sum(seen) < enough or max(seen) < k):  # the leaves of one tree have no vector in common
        distance, j, node = heapq.heappop(queue)
        while node >= 0:
            side = sides[j][node]
            near, far = trees[j].children[node, ::-1] if side > 0 else trees[j].children[node]
            heapq.heappush(queue, (distance + side * side, j, far))
            node = near
        if counts[j][-1 - node]:
            found.append((j, -1 - int(node)))
            seen[j] += counts[j][-1 - node]
    return found


def usable_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows that have a direction; repeated rows count once.

    Null and zero vectors, vectors with null or non-finite components, and those
    with another length than most are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = rows.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)).distinct()
    usual = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("embedding") == (usual["n"] if usual else 0))


def different_vectors(rows: DataFrame, k: int) -> DataFrame:
    """Each different ``embedding`` once, with its ``k`` smallest ``ids``."""
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    few = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k)
    return few.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).select("ids", "embedding")


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)


def _directions(column: pa.Array) -> np.ndarray:
    vectors = _matrix(column)
    return vectors / np.linalg.norm(vectors / np.abs(vectors).max(1, keepdims=True), axis=1, keepdims=True) / np.abs(
        vectors).max(1, keepdims=True)


def nearest(rows: DataFrame, queries: DataFrame, k: int = 5, trees: int = TREES, visited: float = VISITED) -> DataFrame:
    """The ``k`` nearest vectors of ``rows`` found for each vector of ``queries``, by cosine.

    Both have ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank`` (from
    1), ``vec_id`` and ``score``; ties go to the smaller id.  A vector with the
    query's own id is no neighbour of it.  Rows without a usable vector take no
    part, and other columns are not read.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    # one id more than asked for, as the query's own may be among them
    rows, queries = different_vectors(usable_vectors(rows), k + 1).checkpoint(), usable_vectors(queries).checkpoint()
    sample = _directions(rows.orderBy(F.xxhash64("embedding"), "embedding").limit(SAMPLE).select("embedding").toArrow()
                         .column(0).combine_chunks())
    rng = np.random.default_rng(1)
    forest = spark.sparkContext.broadcast([fit_tree(sample, rng) for _ in range(trees if len(sample) else 0)])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _directions(batch.column("embedding"))
            for k, tree in enumerate(forest.value):
                leaf = k * 2 * LEAVES + tree.leaf_of(vectors)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(leaf.astype(np.int32)), *batch.columns], ["leaf", "ids", "embedding"])

    kind = rows.schema["embedding"].dataType.simpleString()
    placed = rows.mapInArrow(place, f"leaf int, ids array<bigint>, embedding {kind}")
    sizes = {r["leaf"]: r["count"] for r in placed.groupBy("leaf").count().collect()}  # at most all leaves of the forest
    counts = [np.array([sizes.get(k * 2 * LEAVES + j, 0) for j in range(t.leaves)]) for k, t in enumerate(forest.value)]
    enough = visited * sum(sizes.values()) / max(trees, 1)  # each vector has a leaf in every tree
    blocks = {leaf: -(-n // BLOCK) for leaf, n in sizes.items()}

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _directions(batch.column("embedding"))
            for start in range(0, len(vectors), 500):
                at, leaf, block = [], [], []
                for i in range(start, min(start + 500, len(vectors))):
                    for tree, number in leaves_to_visit(forest.value, counts, vectors[i], enough, k):
                        name = tree * 2 * LEAVES + number
                        for b in range(blocks[name]):
                            at.append(i)
                            leaf.append(name)
                            block.append(b)
                rows = batch.take(pa.array(at, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(leaf, pa.int32()), pa.array(block, pa.int32()), *rows.columns],
                    ["leaf", "block", "query_id", "asked"])

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        query_ids, found = asked.column("query_id").to_numpy(), []
        if len(held) and len(query_ids):
            least = pc.list_element(held.column("ids"), 0)
            held = held.take(pc.sort_indices(least))
            lists = held.column("ids").combine_chunks()
            ids, copies = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
            first = np.cumsum(copies) - copies
            single = copies == 1
            vectors = _directions(held.column("embedding").combine_chunks())
            questions = _directions(asked.column("asked").combine_chunks())
            for start in range(0, len(questions), 200):
                part = questions[start : start + 200]
                scores = np.round(part @ vectors.T, 12)  # equal vectors tie, wherever they stand
                scores[(query_ids[start : start + 200, None] == ids[first]) & single] = -np.inf
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                row = np.repeat(np.arange(len(part)), best.shape[1])
                best = best.ravel()
                real = np.isfinite(scores[row, best])
                row, best = row[real], best[real]
                exact = np.einsum("ij,ij->i", part[row], vectors[best])
                times = copies[best]
                each = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                query, other = np.repeat(query_ids[start + row], times), ids[np.repeat(first[best], times) + each]
                others = query != other
                found.append((query[others], other[others], np.repeat(exact, times)[others]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 2 + [np.empty(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    number = F.create_map(*[F.lit(x) for pair in sorted(blocks.items()) for x in pair] or [F.lit(0), F.lit(1)])
    stored = placed.withColumn("block", F.pmod(F.xxhash64("embedding"), number[F.col("leaf")]).cast("int"))
    asking = queries.mapInArrow(walk, f"leaf int, block int, query_id bigint, asked {kind}")
    pairs = asking.groupBy("leaf", "block").cogroup(stored.groupBy("leaf", "block")).applyInArrow(
        compare, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
