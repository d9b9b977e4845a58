"""Vector search against plain inner products."""

import numpy as np
import pytest

from sellerlens.llm import search

SCHEMA = "vec_id long, embedding array<float>, score string, rank int"


@pytest.mark.parametrize("k, n", [(5, 700), (40, 30)])
def test_top_matches(spark, k, n, monkeypatch):
    monkeypatch.setattr(search, "BLOCK", 150)
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(n, 9)).astype(np.float32)
    vectors[5:25] = vectors[3]
    rows = [(i, v.tolist(), "clash", 1) for i, v in enumerate(vectors)]
    odd = [(n, None, "", 0), (n + 1, [1.0, None], "", 0), (n + 2, [float("nan")] * 9, "", 0), (n + 3, [float("inf")] * 9, "", 0), (None, [1.0] * 9, "", 0), rows[3]]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    got = search.top_matches(table, table.where("vec_id % 10 = 3"), k).collect()
    whole = np.floor(256 * vectors.astype(np.float64)).astype(np.int64)
    want = []
    for q in range(3, n, 10):
        scores = whole @ whole[q]
        best = [int(i) for i in np.lexsort((np.arange(n), -scores)) if i != q][:k]
        want += [(q, r + 1, i, int(scores[i])) for r, i in enumerate(best)]
    assert sorted(map(tuple, got)) == want


def test_short_large_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 1.0]), (2, [2.0]), (3, []), (4, [500000.0, 0.0])], "vec_id long, embedding array<float>")
    got = search.top_matches(table, table.where("vec_id = 1"), k=9).collect()
    assert [(r.vec_id, r.score) for r in sorted(got, key=lambda r: r["rank"])] == [(4, 256 * 256 * 500000), (2, 2 * 256 * 256), (3, 0)]
    assert search.top_matches(table.limit(0), table).count() == search.top_matches(table, table.limit(0)).count() == 0
    larger = spark.createDataFrame([(5, [600000.0]), (6, [700000.0])], table.schema)
    with pytest.raises(Exception, match="component too large"):
        search.top_matches(larger, table).collect()
