"""k-means over whole-number vectors, with exact distances and centroids.

Each round builds a vantage-point tree over the centroids and sends it to
every task.  A vector walks the tree best-first: it always opens the subtree
that can hold the nearest centroid, and leaves out those that lie farther away
than the best one found.  All vectors of a batch take their steps at the same
time.  Tasks return one sum per centroid, so a round moves no vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sellerlens.session import scratch_path

#: Vectors that walk the tree together.
ROWS = 4096
#: Share by which a lower bound may exceed the true distance through rounding.
SLACK = 1e-9


class Tree(NamedTuple):
    """Nodes of a vantage-point tree: each node's centroid, and for its two subtrees
    their root (-1 for none) and the least and greatest distance of their centroids from it."""

    centroid: np.ndarray
    child: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between rows."""
    return np.square(a - b).sum(axis=-1)


def build_tree(centroids: np.ndarray) -> Tree:
    """A tree with one node per centroid; a node's subtrees part its centroids at the median distance."""
    n = len(centroids)
    tree = Tree(np.zeros(n, np.int64), np.full((n, 2), -1), np.zeros((n, 2)), np.zeros((n, 2)))
    waiting, used = [(np.arange(n), None)] if n else [], 0
    while waiting:
        members, parent = waiting.pop()
        node, used = used, used + 1
        tree.centroid[node] = members[0]
        if parent:
            tree.child[parent] = node
        away = np.sqrt(squares(centroids[members[1:]], centroids[members[0]]).astype(float))
        order = np.argsort(away, kind="stable")
        for side, part in enumerate(np.array_split(order, 2)):
            if len(part):
                tree.nearest[node, side], tree.farthest[node, side] = away[part].min(), away[part].max()
                waiting.append((members[1:][part], (node, side)))
    return tree


def nearest(vectors: np.ndarray, centroids: np.ndarray, tree: Tree) -> tuple[np.ndarray, np.ndarray]:
    """For each vector its nearest centroid, the smaller number among equals, and the squared distance."""
    n = len(vectors)
    best, best_square = np.full(n, -1), np.full(n, np.iinfo(np.int64).max)
    bound = np.full((n, len(tree.centroid)), np.inf)  # least distance that an unopened subtree can offer
    bound[:, :1] = 0
    active = np.arange(n)
    while len(active):
        node = bound[active].argmin(axis=1)
        least = bound[active, node]
        open_ = np.isfinite(least) & (least * (1 - SLACK) <= np.sqrt(best_square[active].astype(float)))
        active, node, least = active[open_], node[open_], least[open_]
        bound[active, node] = np.inf
        found = tree.centroid[node]
        square = squares(vectors[active], centroids[found])
        better = (square < best_square[active]) | ((square == best_square[active]) & (found < best[active]))
        best[active[better]], best_square[active[better]] = found[better], square[better]
        away = np.sqrt(square.astype(float))
        for side in (0, 1):
            child = tree.child[node, side]
            has = child >= 0
            gap = np.maximum(away - tree.farthest[node, side], tree.nearest[node, side] - away)
            bound[active[has], child[has]] = np.maximum(gap, least)[has]
    return best, best_square


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, dims)


def whole_vectors(vectors: DataFrame, dims: int, scale: int) -> DataFrame:
    """``vec_id, x`` with x = floor(scale * component), for vectors of ``dims`` finite components."""
    usable = (F.size("embedding") == dims) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    largest = 2 ** (30 - dims.bit_length() // 2)  # the squares of so many differences add up within 64 bits
    too_large = F.raise_error(F.concat(F.lit("component too large for exact distances: "), F.col("vec_id").cast("string"))).cast("long")
    component = lambda x: F.when(F.abs(x.cast("double") * scale) < largest, F.floor(x.cast("double") * scale)).otherwise(too_large)
    return vectors.where(usable).select("vec_id", F.transform("embedding", component).cast("array<int>").alias("x"))


def next_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floor of its vectors' mean; one without vectors stays."""
    tree, (k, dims) = build_tree(centroids), centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, dims), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                rows = matrix(batch.column("x").slice(first, ROWS), dims)
                cluster, _ = nearest(rows, centroids, tree)
                np.add.at(sums, cluster, rows)
                counts += np.bincount(cluster, minlength=k)
        used = np.flatnonzero(counts)
        columns = [pa.array(used, pa.int32()), pa.array(counts[used]), pa.array(sums[used].tolist(), pa.list_(pa.int64()))]
        yield pa.record_batch(columns, names=["cluster", "n", "total"])

    parts = vectors.select("x").mapInArrow(add_up, "cluster int, n long, total array<long>")
    total = F.array(*[F.sum(F.col("total")[i]) for i in range(dims)])
    moved = centroids.copy()
    for row in parts.groupBy("cluster").agg(F.sum("n").alias("n"), total.alias("total")).collect():  # k rows
        moved[row.cluster] = np.array(row.total) // row.n
    return moved


def cluster(vectors: DataFrame, k: int = 8, rounds: int = 10, dims: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid`` for each usable vector.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    A vector takes part if it has ``dims`` components, none of them null or
    non-finite; a component counts as floor(scale * component).  One too large
    for exact 64-bit distances raises an error.  The first centroids are the
    vectors with the smallest SHA-256 of ``seed:vec_id``.  Distances are
    squared; equal ones go to the smaller centroid.  Repeated rows and rows
    without vec_id are vectors of their own, but the latter start no cluster
    while others can.  Fewer than k vectors give fewer clusters, none give no
    rows.
    """
    spark = vectors.sparkSession
    path = scratch_path(spark, "vectors")
    whole_vectors(vectors, dims, scale).write.parquet(path)
    kept = spark.read.parquet(path)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(draw.asc_nulls_last(), "x").limit(k).collect()
    centroids = np.array([r.x for r in first], np.int64).reshape(-1, dims)
    for _ in range(rounds if first else 0):
        moved = next_centroids(kept, centroids)
        if (moved == centroids).all():
            break  # further rounds change nothing
        centroids = moved
    tree = build_tree(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                rows = batch.slice(first, ROWS)
                chosen, square = nearest(matrix(rows.column("x"), dims), centroids, tree)
                yield pa.record_batch([rows.column("vec_id"), pa.array(chosen, pa.int32()), pa.array(square)], names=["vec_id", "cluster", "distance"])

    kind = kept.schema["vec_id"].dataType.simpleString()
    path = scratch_path(spark, "clusters")
    kept.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long").write.parquet(path)
    assigned = spark.read.parquet(path)
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}  # k rows
    rows = [(i, inertia.get(i, 0), sum(inertia.values()), x.tolist()) for i, x in enumerate(centroids)]
    table = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
