"""Products that customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bought_together(baskets: DataFrame, min_orders: int = 3) -> DataFrame:
    """Sets of two or more products that at least ``min_orders`` of a seller's orders contain.

    ``baskets`` has ``seller_id, order_id, asin``.  Sets grow by one product a
    step: within an order, two frequent sets that differ in their last product
    form the next one.  A set can only be frequent if these parts are, so rare
    products and sets drop out of every order before it is combined further.
    ``share_pct`` is the set's share of the seller's orders, and ``lift`` that
    share over what independent products would have.
    """
    rows = baskets.where("asin is not null").select("seller_id", "order_id", "asin").distinct()
    orders = rows.select("seller_id", "order_id").distinct().groupBy("seller_id").agg(F.count("*").alias("n"))
    level = rows.select("seller_id", "order_id", F.lit("").alias("head"), F.col("asin").alias("last"))
    key, found, size, alone = ["seller_id", "head", "last"], [], 1, None
    while True:
        frequent = level.groupBy(*key).agg(F.count("*").alias("orders")).where(F.col("orders") >= min_orders)
        if size == 1:
            shares = frequent.join(orders, "seller_id").select("seller_id", F.col("last").alias("asin"), (F.col("orders") / F.col("n")).alias("share"))
            alone = shares.checkpoint()
        else:
            frequent = frequent.withColumn("size", F.lit(size).cast("bigint")).checkpoint()
            if frequent.isEmpty():
                break
            found.append(frequent)
        kept = level.join(frequent.select(*key), key, "left_semi").checkpoint()
        longer = kept.select("seller_id", "order_id", "head", F.col("last").alias("next"))
        pairs = kept.join(longer, ["seller_id", "order_id", "head"]).where(F.col("last") < F.col("next"))
        level = pairs.select("seller_id", "order_id", F.concat("head", "last", F.lit(",")).alias("head"), F.col("next").alias("last"))
        size += 1
    if not found:
        found = [frequent]
    sets = found[0]
    for more in found[1:]:
        sets = sets.unionByName(more)
    sets = sets.select("seller_id", F.concat("head", "last").alias("products"), "size", "orders")
    product = sets.select("seller_id", "products", F.explode(F.split("products", ",")).alias("asin")).join(alone, ["seller_id", "asin"])
    chance = product.groupBy("seller_id", "products").agg(F.product("share").alias("chance"))
    share = F.col("orders") / F.col("n")
    return sets.join(orders, "seller_id").join(chance, ["seller_id", "products"]).select(
        "seller_id", "products", "size", "orders", (F.col("orders") * 100 / F.col("n")).alias("share_pct"), (share / F.col("chance")).alias("lift")
    )
