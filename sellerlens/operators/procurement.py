"""Purchase orders: flattened lines and charges, line and supplier costs,
landed unit cost and bill-of-materials shortages.

A purchase order buys components from one or more suppliers to build a
number of finished products.  Each supplier row carries its own shipping,
assembly and inspection charges and a list of component lines; stock left
over and units carried from a previous order reduce what must be bought.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlens.functions.arith import ratio

ORDER_KEY = ["order_name", "supplier"]


def order_rows(purchase_orders: DataFrame) -> DataFrame:
    """One row per order and supplier (rows equal on that key are copies)."""
    return purchase_orders.dropDuplicates(ORDER_KEY)


def flatten_purchase_orders(orders: DataFrame) -> DataFrame:
    """One row per order, supplier and component line; absent stock and carry-over are 0."""
    lines = orders.select("order_name", "supplier", F.explode("units").alias("u"))
    return lines.select(
        "order_name",
        "supplier",
        F.col("u.component").alias("component"),
        F.col("u.number_units").alias("number_units"),
        F.col("u.exw_cost").alias("exw_cost"),
        F.coalesce("u.stock", F.lit(0)).alias("stock"),
        F.coalesce("u.previous_order_units", F.lit(0)).alias("previous_order_units"),
        F.coalesce("u.previous_order_exw_cost", F.lit(0.0)).alias("previous_order_exw_cost"),
    )


def supplier_charges(orders: DataFrame) -> DataFrame:
    """Per order and supplier: shipping, assembly and inspection charges, absent as 0."""
    return orders.select(
        "order_name",
        "seller_id",
        "asin",
        "supplier",
        F.coalesce("shipping_cost", F.lit(0.0)).alias("shipping_cost"),
        F.coalesce("assembly_cost", F.lit(0.0)).alias("assembly_cost"),
        F.coalesce("inspection_cost", F.lit(0.0)).alias("inspection_cost"),
    )


def po_line_costs(lines: DataFrame) -> DataFrame:
    """Units shipped (produced + carried over - left in stock) and production cost per line."""
    return lines.select(
        "order_name",
        "supplier",
        "component",
        (F.col("number_units") + F.col("previous_order_units") - F.col("stock")).alias("shipped"),
        (F.col("number_units") * F.col("exw_cost")).alias("production_cost"),
    )


def supplier_costs(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Production cost per order and supplier, 0 for a supplier without lines."""
    per = lines.groupBy(*ORDER_KEY).agg(F.sum(F.col("number_units") * F.col("exw_cost")).alias("production_cost"))
    return orders.select(*ORDER_KEY).join(per, ORDER_KEY, "left").select(
        *ORDER_KEY, F.coalesce("production_cost", F.lit(0.0)).alias("production_cost")
    )


def order_heads(orders: DataFrame) -> DataFrame:
    """One row per order: seller, product built and number of products."""
    return orders.groupBy("order_name").agg(
        F.min("seller_id").alias("seller_id"),
        F.min("asin").alias("asin"),
        F.min("number_products").alias("number_products"),
    )


def order_bom(orders: DataFrame, products: DataFrame) -> DataFrame:
    """BOM lines of each order's product (current version): component, need per order."""
    heads = order_heads(orders)
    bom = products.select("asin", F.explode("bom").alias("b")).select(
        "asin", F.col("b.component").alias("component"), F.col("b.quantity").alias("quantity")
    )
    return heads.join(bom, "asin").select(
        "order_name", "asin", "number_products", "component",
        (F.col("quantity") * F.col("number_products")).alias("needed"),
    )


def bom_shortages(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """BOM components whose shipped units fall short of quantity times products."""
    shipped = po_line_costs(lines).groupBy("order_name", "component").agg(F.sum("shipped").alias("shipped"))
    need = order_bom(orders, products)
    j = need.join(shipped, ["order_name", "component"], "left").select(
        "order_name", "component", "needed", F.coalesce("shipped", F.lit(0)).cast("bigint").alias("shipped")
    )
    return j.where(F.col("shipped") < F.col("needed"))


def landed_unit_cost(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Production cost per finished product, and landed cost including all order charges.

    Per BOM component: new units are bought at the weighted EXW cost of its
    lines and carried units at their previous cost.  Carry-over above need
    makes new units negative, which lowers the cost.  A component with no
    line leaves the order's figures NULL.
    """
    comp = lines.groupBy("order_name", "component").agg(
        F.sum("previous_order_units").alias("carried"),
        F.sum(F.col("number_units") * F.col("exw_cost")).alias("_spend"),
        F.sum("number_units").alias("_units"),
        F.sum(F.col("previous_order_units") * F.col("previous_order_exw_cost")).alias("_old_spend"),
        F.lit(True).alias("_has_lines"),
    )
    comp = comp.select(
        "order_name",
        "component",
        "carried",
        ratio("_spend", "_units").alias("exw"),
        F.when(F.col("carried") == 0, F.lit(0.0)).otherwise(ratio("_old_spend", "carried")).alias("old_exw"),
        "_has_lines",
    )
    need = order_bom(orders, products).join(comp, ["order_name", "component"], "left")
    part_cost = (F.col("needed") - F.col("carried")) * F.col("exw") + F.col("carried") * F.col("old_exw")
    per_order = need.groupBy("order_name").agg(
        F.sum(part_cost).alias("_cost"),
        F.bool_and(F.coalesce("_has_lines", F.lit(False)) & F.col("exw").isNotNull()).alias("_complete"),
    )
    charges = supplier_charges(orders).groupBy("order_name").agg(
        F.sum(F.col("shipping_cost") + F.col("assembly_cost") + F.col("inspection_cost")).alias("_charges")
    )
    heads = order_heads(orders)
    j = heads.join(per_order, "order_name", "left").join(charges, "order_name", "left")
    cost = F.when(F.col("_complete"), F.col("_cost"))
    return j.select(
        "order_name",
        "asin",
        "number_products",
        ratio(cost, "number_products").alias("exw_unit_cost"),
        ratio(cost + F.col("_charges"), "number_products").alias("landed_unit_cost"),
    )


def order_costs(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per order: production, shipping, assembly, inspection and total cost, unit costs, shortage."""
    production = lines.groupBy("order_name").agg(
        F.sum(F.col("number_units") * F.col("exw_cost")).alias("production")
    )
    charges = supplier_charges(orders).groupBy("order_name").agg(
        F.sum("shipping_cost").alias("shipping"),
        F.sum("assembly_cost").alias("assembly"),
        F.sum("inspection_cost").alias("inspection"),
    )
    short = bom_shortages(orders, lines, products).select("order_name").distinct().withColumn("shortage", F.lit(True))
    landed = landed_unit_cost(orders, lines, products).select("order_name", "exw_unit_cost", "landed_unit_cost")
    j = (
        order_heads(orders)
        .join(production, "order_name", "left")
        .join(charges, "order_name", "left")
        .join(landed, "order_name", "left")
        .join(short, "order_name", "left")
    )
    production_c = F.coalesce("production", F.lit(0.0))
    return j.select(
        "order_name",
        "seller_id",
        "asin",
        "number_products",
        production_c.alias("production"),
        "shipping",
        "assembly",
        "inspection",
        (production_c + F.col("shipping") + F.col("assembly") + F.col("inspection")).alias("total"),
        "exw_unit_cost",
        "landed_unit_cost",
        F.coalesce("shortage", F.lit(False)).alias("shortage"),
    )


def supplier_comparison(orders: DataFrame) -> DataFrame:
    """Each supplier's price of a component, and what its units would have cost at the seller's cheapest supplier."""
    lines = orders.select("seller_id", "supplier", "order_name", "ordered_on", F.inline("units")).where("number_units <> 0 and exw_cost is not null")
    bought = lines.groupBy("seller_id", "component", "supplier").agg(
        F.count_distinct("order_name").alias("orders"),
        F.sum("number_units").alias("units"),
        F.sum(F.col("number_units") * F.col("exw_cost")).alias("cost"),
        F.max("ordered_on").alias("last_ordered_on"),
    ).withColumn("unit_cost", F.col("cost") / F.col("units"))
    best = bought.groupBy("seller_id", "component").agg(F.count("*").alias("suppliers"), F.min("unit_cost").alias("cheapest_unit_cost"))
    return bought.join(best, ["seller_id", "component"]).select(
        "seller_id", "component", "supplier", "orders", "units", "cost", "unit_cost", "last_ordered_on", "suppliers", "cheapest_unit_cost",
        (F.col("units") * F.col("cheapest_unit_cost")).alias("cost_at_cheapest"),
    )


def next_purchases(orders: DataFrame, products: DataFrame, reorder: DataFrame, as_of: str, horizon_days: int = 30, cover_days: int = 90, safety_days: int = 5) -> DataFrame:
    """Components to buy for products due for reorder, at each component's cheapest supplier so far.

    ``products`` are current products and ``reorder`` their reorder dates.  An
    order covers the lead time, the safety days and ``cover_days``; what the
    product's latest order left of a component is taken off.
    """
    due = reorder.where(F.col("reorder_date") <= F.date_add(F.lit(as_of).cast("date"), horizon_days)).select("asin")
    wanted = F.col("daily_sales") * (F.col("lead_time_days") + safety_days + cover_days) - F.col("current_stock")
    parts = (
        products.join(due, "asin", "left_semi")
        .select("seller_id", "asin", wanted.cast("bigint").alias("products"), F.inline("bom"))
        .where("component is not null and quantity is not null")
        .groupBy("seller_id", "asin", "products", "component")
        .agg(F.sum("quantity").alias("quantity"))
        .withColumn("needed", F.col("quantity") * F.col("products"))
    )
    last = orders.groupBy("asin").agg(F.max(F.struct("ordered_on", "order_name")).alias("last")).select("asin", "last.order_name")
    left = orders.join(last, ["asin", "order_name"], "left_semi").select("asin", F.inline("units")).groupBy("asin", "component").agg(F.sum("stock").alias("stock"))
    cheapest = supplier_comparison(orders).groupBy("seller_id", "component").agg(F.min(F.struct("unit_cost", "supplier")).alias("best"))
    bought = parts.join(left, ["asin", "component"], "left").join(cheapest, ["seller_id", "component"], "left").withColumn("left_over", F.coalesce("stock", F.lit(0)))
    return bought.withColumn("units", F.greatest(F.col("needed") - F.col("left_over"), F.lit(0))).select(
        "seller_id", "asin", "component", "products", "needed", "left_over", "units", "best.supplier", "best.unit_cost", (F.col("units") * F.col("best.unit_cost")).alias("cost")
    )
