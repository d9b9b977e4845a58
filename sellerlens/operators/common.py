"""Skew-safe building blocks used by many operators.

Grouping keys here are fine-grained (a report row, a product, a snapshot),
or the work is a partial (map-side) aggregate before the shuffle, so a
seller holding a third of a table never sends its whole history to one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, for tables whose rows with equal keys are copies.

    Because such rows are identical, removing whole-row repeats is enough.
    Callers select the columns they keep first, so this is a hash aggregate
    on those columns only, with a partial de-duplication before the shuffle
    (a sort-based ``first()`` per key is not needed).
    """
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"key columns {missing} are not selected")
    return df.distinct()


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    ties: Sequence[str] | None = None,
) -> DataFrame:
    """The row with the greatest ``order`` tuple per key (later upload wins).

    ``row_number() = 1`` over the key: Spark runs a partial per-key limit
    before the shuffle, so repeated uploads of a key are cut down on the
    map side, and it prunes every column the caller does not use.  The
    ``ties`` columns (default: every other scalar column) break remaining
    ties, so the chosen row never depends on input order; rows equal in all
    of them are copies.
    """
    keys = list(keys)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    if ties is None:
        named = {o for o in order if isinstance(o, str)}
        scalar = (T.StringType, T.NumericType, T.DateType, T.TimestampType, T.TimestampNTZType, T.BooleanType)
        ties = [
            f.name
            for f in df.schema.fields
            if f.name not in keys and f.name not in named and isinstance(f.dataType, scalar)
        ]
    ties = [t for t in ties if t in df.columns]
    w = Window.partitionBy(*keys).orderBy(*[c.desc_nulls_last() for c in order_cols + [F.col(t) for t in ties]])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_date_rows(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Rows on the latest ``date_col`` of each key (for example each asin's latest snapshot).

    The per-key maximum is a small aggregate joined back on key and date;
    AQE broadcasts it when its measured size is under the broadcast
    threshold and otherwise splits skewed partitions of the big side.
    """
    keys = list(keys)
    latest = df.groupBy(*keys).agg(F.max(date_col).alias(date_col))
    return df.join(latest, keys + [date_col], "left_semi")


def attach_totals(df: DataFrame, keys: Sequence[str], totals: dict[str, Column]) -> DataFrame:
    """Attach group totals to every row without a window over raw rows.

    The join back is null-safe, which also keeps both sides' plans
    identical below the aggregate so Spark reuses one shuffle for both.
    """
    keys = list(keys)
    agg = df.groupBy(*[F.col(k).alias(f"_k_{k}") for k in keys]).agg(
        *[expr.alias(name) for name, expr in totals.items()]
    )
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(agg[f"_k_{k}"])
        cond = c if cond is None else cond & c
    return df.join(agg, cond, "left").drop(*[f"_k_{k}" for k in keys])

