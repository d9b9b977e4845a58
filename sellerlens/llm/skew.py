"""A join whose frequent keys don't meet in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: A key with more than one row in so many is frequent; there can't be more frequent keys than this.
HOT = 1000


def attach(rows: DataFrame, values: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with the other columns of ``values``, null where their key has no values.

    ``values`` has one row a key and ``n``, the number of ``rows`` with it; it
    should be saved, since it is read twice.  Frequent keys are broadcast, and
    their rows spread over all tasks of the join that serves the others.
    """
    total = values.agg(F.sum("n")).first()[0] or 0
    names = [c for c in values.columns if c not in (*keys, "n")]
    is_hot = F.col("n") * HOT > total
    hot = values.where(is_hot).select(*keys, F.struct(*names).alias("hot_values"))
    others = values.where(~is_hot).select(*keys, F.lit(0).cast("long").alias("apart"), F.struct(*names).alias("other_values"))
    apart = F.when(F.col("hot_values").isNull(), F.lit(0)).otherwise(F.xxhash64(*rows.columns)).cast("long")
    joined = rows.join(F.broadcast(hot), keys, "left").withColumn("apart", apart).join(others, [*keys, "apart"], "left")
    return joined.select(*rows.columns, *(F.coalesce(F.col("hot_values")[c], F.col("other_values")[c]).alias(c) for c in names))
