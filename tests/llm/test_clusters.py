"""Clustering against a plain loop over all centroids."""

import hashlib

import numpy as np
import pytest

from sellerlens.llm import clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(ids, x, k, rounds, seed=3):
    order = sorted(range(len(x)), key=lambda i: (ids[i] is None, hashlib.sha256(f"{seed}:{ids[i]}".encode()).hexdigest(), x[i].tolist()))
    centroids = x[order[:k]].copy()
    for step in range(rounds + 1):
        squares = ((x[:, None] - centroids[None]) ** 2).sum(axis=2)
        chosen = squares.argmin(axis=1)
        if step < rounds:
            for c in set(chosen.tolist()):
                centroids[c] = x[chosen == c].sum(axis=0) // (chosen == c).sum()
    return chosen, squares.min(axis=1), centroids


@pytest.mark.parametrize("k, n, dims", [(8, 400, 64), (60, 300, 3), (9, 4, 5)])
def test_cluster(spark, k, n, dims):
    draw = np.random.default_rng(k)
    vectors = np.round(draw.normal(size=(n, dims)), 1).astype(np.float32)  # coarse, so that distances tie
    vectors[n // 2 : n // 2 + 20] = vectors[0]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)] + [(0, vectors[0].tolist(), ""), (None, vectors[1].tolist(), "")]
    odd = [(n, None, ""), (n + 1, [1.0] * (dims - 1) + [None], ""), (n + 2, [float("nan")] * dims, ""), (n + 3, [float("-inf")] * dims, ""), (n + 4, [1.0], ""), (n + 5, [], "")]
    got = clusters.cluster(spark.createDataFrame(rows + odd, SCHEMA), k, rounds=4, dims=dims).collect()
    x = np.floor(1024 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(np.int64)
    chosen, squares, centroids = plain_clusters([r[0] for r in rows], x, k, 4)
    want = [(r[0], int(c), int(d), int(squares[chosen == c].sum()), int(squares.sum()), centroids[c].tolist()) for r, c, d in zip(rows, chosen, squares)]
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)


def test_none_and_too_large(spark):
    table = spark.createDataFrame([(1, [1e30, 0.0], "")], SCHEMA)
    assert clusters.cluster(table.limit(0), dims=2).count() == 0
    with pytest.raises(Exception, match="component too large"):
        clusters.cluster(table, dims=2)


def test_tree_prunes_nothing_nearest():
    draw = np.random.default_rng(1)
    centroids, vectors = draw.integers(-50, 50, (300, 2)), draw.integers(-60, 60, (2000, 2))
    squares = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    chosen, square = clusters.nearest(vectors, centroids, clusters.build_tree(centroids))
    assert (chosen == squares.argmin(axis=1)).all() and (square == squares.min(axis=1)).all()
