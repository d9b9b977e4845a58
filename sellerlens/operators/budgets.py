"""Spreads an ad budget over search terms so that expected sales are greatest.

A term that gets x instead of its spend is expected to sell
``sales * sqrt(x / spend)``, so its next dollar sells less the more it has.
At the best split every term's next dollar sells equally much, unless the term
is at its upper limit.  One number per seller therefore decides all terms: the
``multiplier`` m in ``x = min(limit, m * sales**2 / spend)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Terms reach their limit at a certain multiplier; these are summed in steps of 0.02 %.
STEP = 2e-4


def multipliers(terms: DataFrame, share: float) -> DataFrame:
    """``seller_id, multiplier`` whose spend comes to ``share`` of the seller's, from below.

    Whichever terms are taken to be at their limit, the multiplier that then
    meets the budget is at most the true one, and equal to it for the right
    terms.  So the greatest is taken, over all steps of terms in the order in
    which they reach their limit.  The ordered window sees steps, whose number
    is bounded, and never terms.
    """
    steps = terms.groupBy("seller_id", "step").agg(F.sum("spend").alias("spend"), F.sum("gain").alias("gain"), F.sum("most").alias("most"))
    seller = Window.partitionBy("seller_id")
    below = seller.orderBy(F.col("step").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    onward = seller.orderBy(F.col("step").asc_nulls_first()).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    budget, full = F.sum("spend").over(seller) * share, F.coalesce(F.sum("most").over(below), F.lit(0.0))
    enough = F.sum("most").over(seller) <= budget
    meets = F.when(enough, float("inf")).otherwise((budget - full) / F.sum("gain").over(onward))
    return steps.select("seller_id", "step", meets.alias("meets")).where("step is not null").groupBy("seller_id").agg(F.max("meets").alias("multiplier"))


def allocate_budget(terms: DataFrame, share: float = 0.8, limit: float = 2.0) -> DataFrame:
    """``terms`` with ``new_spend`` and ``expected_sales`` under ``share`` of each seller's summed spend.

    ``terms`` has ``seller_id``, ``spend`` and ``sales``.  A term gets at most
    ``limit`` times its spend, and nothing if it does not sell; terms without
    spend drop out.  The budget is met within 0.02 % and never exceeded.
    """
    sells = F.col("sales") > 0
    rows = terms.where("spend > 0").withColumns({
        "gain": F.when(sells, F.col("sales") * F.col("sales") / F.col("spend")).otherwise(0.0),
        "most": F.when(sells, F.col("spend") * limit).otherwise(0.0),
    })
    rows = rows.withColumn("step", F.when(sells, F.floor(F.log(F.col("most") / F.col("gain")) / STEP)))
    given = F.when(sells, F.least("most", F.col("multiplier") * F.col("gain"))).otherwise(0.0)
    spread = rows.join(multipliers(rows, share), "seller_id", "left").withColumn("new_spend", given)
    return spread.withColumn("expected_sales", F.col("sales") * F.sqrt(F.col("new_spend") / F.col("spend"))).drop("gain", "most", "step", "multiplier")
