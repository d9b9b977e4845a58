"""Mixing sources to target weights by random repetition."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Up to this many sources their rates are broadcast; beyond it they are joined by a shuffle.
BROADCAST_SOURCES = 10_000
#: Larger means are drawn as a sum of parts of at most this mean.
PART_MEAN = 64.0


def poisson_steps(mean: float) -> list[float]:
    """P(count <= k) for k = 0, 1, ... until nothing is left of a double's precision."""
    if mean <= 0:
        return [1.0]
    k = np.arange(int(mean + 12 * mean**0.5 + 30))
    steps = np.cumsum(np.exp(k * log(mean) - mean - np.array([lgamma(i + 1) for i in k])))
    return steps[: int(np.searchsorted(steps, 1 - 2.0**-53)) + 1].tolist()


def source_rates(documents: DataFrame, weights: dict[str, float] | None, smoothing: float, size: float) -> DataFrame:
    """``mix_source, parts, steps``: how often each source's documents repeat on average, as Poisson tables."""
    spark = documents.sparkSession
    counts = documents.groupBy(F.col("source").alias("mix_source")).agg(F.sum(F.coalesce(F.char_length("text"), F.lit(0)) + 1.0).alias("chars")).checkpoint()
    if weights is None:
        wanted = counts.withColumn("weight", F.pow("chars", F.lit(smoothing)))
    else:
        table = spark.createDataFrame([(k, float(v)) for k, v in weights.items()], "name string, weight double")
        wanted = counts.join(table, F.col("mix_source").eqNullSafe(F.col("name")), "left").fillna(0.0, "weight").drop("name")
    total = wanted.agg(F.sum("chars").alias("all_chars"), F.sum("weight").alias("all_weights")).first()
    mean = F.col("weight") / F.lit(total.all_weights or 1.0) * F.lit(size * (total.all_chars or 0.0)) / F.col("chars")

    def tabulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            means = batch.column(1).to_pylist()
            parts = [max(1, ceil(m / PART_MEAN)) for m in means]
            steps = [poisson_steps(m / p) for m, p in zip(means, parts)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(parts, pa.int32()), pa.array(steps, pa.list_(pa.float64()))], names=["mix_source", "rate", "parts", "steps"])

    return wanted.select("mix_source", mean.alias("rate")).mapInArrow(tabulate, "mix_source string, rate double, parts int, steps array<double>")


def mix_sources(documents: DataFrame, weights: dict[str, float] | None = None, smoothing: float = 0.5, size: float = 1.0, seed: int = 0) -> DataFrame:
    """Repeat documents so that sources reach their target shares of the text, in random order.

    ``weights`` gives each source's share (any scale; sources left out get
    none); without it a source's share follows its length to the power
    ``smoothing``.  The result is about ``size`` times as long as the input.
    Each document comes Poisson(rate) times, where the rate is its source's
    target length over its length; the draw depends only on seed, doc_id and
    text, so a rerun gives the same rows.  Rows are those of ``documents``
    plus ``copy`` (from 0).  A null source is a source of its own, a null text
    counts as empty, and rows that are equal get equal draws.
    """
    rates = source_rates(documents, weights, smoothing, size).checkpoint()
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    draw = lambda part: F.shiftrightunsigned(F.xxhash64(F.lit(seed), part, "doc_id", "text"), 11) / F.lit(2.0**53)
    count = lambda part: F.size(F.filter("mix_steps", lambda step: step <= draw(part)))
    copies = F.aggregate(F.sequence(F.lit(1), F.col("mix_parts")), F.lit(0), lambda n, part: n + count(part))
    rates = rates.select("mix_source", F.col("parts").alias("mix_parts"), F.col("steps").alias("mix_steps"))
    repeated = (
        documents.drop("copy")
        .join(rates, F.col("source").eqNullSafe(F.col("mix_source")))
        .withColumn("mix_copies", copies)
        .where("mix_copies > 0")
        .drop("mix_source", "mix_parts", "mix_steps")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("mix_copies") - 1)))
        .withColumn("mix_order", F.xxhash64(F.lit(seed), F.lit("order"), "doc_id", "copy"))
    )
    return repeated.repartition("mix_order").sortWithinPartitions("mix_order").drop("mix_copies", "mix_order")
