"""Shares and repeats of mixed sources."""

from collections import Counter

from rows import SCHEMA, documents, texts

from sellerlens.llm.mixing import mix_sources, poisson_steps


def many(spark):
    return spark.range(6000).selectExpr("id as doc_id", "repeat('x', 10) as text", "case when id % 10 = 0 then 'small' when id % 10 = 1 then null else 'large' end as source")


def test_sources_reach_their_weights(spark):
    mixed = mix_sources(many(spark), {"small": 3, "large": 1}, size=2.0).collect()
    shares = Counter(r.source for r in mixed)
    assert abs(shares["small"] / 9000 - 1) < 0.05 and abs(shares["large"] / 3000 - 1) < 0.05 and None not in shares


def test_repeats_follow_a_poisson_distribution(spark):
    times = Counter(Counter(r.doc_id for r in mix_sources(many(spark), smoothing=1.0).collect()).values())
    for k, expected in ((1, 0.3679), (2, 0.1839), (3, 0.0613)):
        assert abs(times[k] / 6000 - expected) < 0.025


def test_large_means_are_whole(spark):
    mixed = mix_sources(many(spark), {"small": 1}, size=20.0).groupBy("doc_id").count().collect()
    assert len(mixed) == 600 and abs(sum(r["count"] for r in mixed) / 600 / 200 - 1) < 0.02


def test_same_seed_same_rows_and_another_order(spark):
    first, again, other = (mix_sources(many(spark), seed=s).select("doc_id").collect() for s in (1, 1, 2))
    assert sorted(first) == sorted(again) != sorted(other)
    ids = [r.doc_id for r in first]
    assert sum(a < b for a, b in zip(ids, ids[1:])) < 0.6 * len(ids)


def test_odd_rows(spark):
    mixed = mix_sources(documents(spark), size=3.0)
    assert mixed.columns == [c for c in documents(spark).columns if c != "copy"] + ["copy"]
    assert {r.doc_id for r in mixed.collect()} <= set(texts())
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    assert poisson_steps(0.0) == [1.0]
