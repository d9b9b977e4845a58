"""Product catalog: current versions, unit economics, storage cost,
stock-aware profit, fee and carton audits, margin scenarios and reorder plans.

Each product version is one row with nested package, fee and carton
structs and a list of monthly stock flows; the newest ``updated_at`` is
the current version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlens.functions.arith import cents_half_up, ratio
from sellerlens.operators.common import latest_per_key

DEFAULT_REBATE = 0.6
REFERRAL_RATE = 0.15
CLOSING_FEE = 0.99
CM_TO_FEET = 0.032808399
PEAK_MONTHS = (10, 11, 12)
PEAK_RATE = 2.4
OFF_PEAK_RATE = 0.83
DAYS_PER_MONTH = 30.5
CARTON_SIDE_LIMIT_CM = 63
CARTON_WEIGHT_LIMIT_KG = 22.6


def current_products(catalog: DataFrame) -> DataFrame:
    """Newest version of each asin; a missing rebate becomes the default 0.6."""
    latest = latest_per_key(catalog, ["asin"], ["updated_at"])
    return latest.withColumn("rebate", F.coalesce("rebate", F.lit(DEFAULT_REBATE)))


def economics_columns() -> dict[str, Column]:
    """Net price, landed unit cost, fees, payout, profit, margin and ROI as expressions on a product row."""
    price = F.col("price_before_discount") * (1 - F.col("discount")) - F.col("rebate")
    cost = F.col("exw_cost") + F.coalesce(F.col("package.cost"), F.lit(0.0)) + F.col("shipment_cost")
    fees = F.col("fees.amazon_fee") + F.col("fees.fulfillment_fee")
    payout = price - fees
    profit = payout - cost
    return {
        "price": price,
        "cost": cost,
        "fees": fees,
        "payout": payout,
        "profit": profit,
        "margin": ratio(profit, price),
        "roi": ratio(profit, cost),
    }


def unit_economics(products: DataFrame) -> DataFrame:
    """Net price, landed unit cost, marketplace fees, payout, profit, margin and ROI."""
    return products.select("asin", "seller_id", *[c.alias(n) for n, c in economics_columns().items()])


def unit_figures(products: DataFrame) -> DataFrame:
    """A product's figures per unit and its stock, named for use beside weekly records."""
    c = economics_columns()
    return products.select(
        "asin", "current_stock", c["price"].alias("unit_price"), F.col("exw_cost").alias("unit_exw_cost"),
        F.coalesce("package.cost", F.lit(0.0)).alias("unit_package_cost"), F.col("shipment_cost").alias("unit_shipment_cost"),
        c["cost"].alias("unit_cost"), c["fees"].alias("unit_fees"), c["profit"].alias("theoretical_unit_profit"), c["margin"].alias("theoretical_margin"),
    )


def cubic_feet(width, length, height):
    return width * length * height * (CM_TO_FEET ** 3)


def storage_per_unit_sold(cubic, month, initial, daily):
    """Monthly storage fee per unit sold, from mean stock over a 30-day month.

    Mean stock is ``initial - 15 * daily``; a product that sells out within
    the month (``initial < 30 * daily``) or does not sell has no figure.
    """
    rate = F.when(month.isin(*PEAK_MONTHS), PEAK_RATE).otherwise(OFF_PEAK_RATE)
    mean_stock = initial - 15 * daily
    stockout = initial < 30 * daily
    value = F.when(~stockout & (daily != 0), mean_stock * rate * cubic / (DAYS_PER_MONTH * daily))
    return stockout, value


def storage_cost(products: DataFrame) -> DataFrame:
    """Per product and stock-flow month: package volume and storage cost per unit sold."""
    flows = products.select(
        "asin",
        cubic_feet(F.col("package.width"), F.col("package.length"), F.col("package.height")).alias("cubic_feet"),
        F.explode("stock_flows").alias("f"),
    )
    stockout, value = storage_per_unit_sold(
        F.col("cubic_feet"), F.col("f.month"), F.col("f.initial_units_stored"), F.col("f.average_daily_units_sold")
    )
    return flows.select(
        "asin",
        F.col("f.month").alias("month"),
        "cubic_feet",
        stockout.alias("stockout"),
        value.alias("storage_per_unit_sold"),
    )


def stock_aware_profit(products: DataFrame, tacos: float = 0.10) -> DataFrame:
    """Per product and stock-flow month: unit profit after storage cost and an advertising share.

    Storage and unit economics come from the same product row, so this is
    one pass over the current products with the month list exploded.
    """
    econ = economics_columns()
    flows = products.select(
        "asin",
        econ["price"].alias("price"),
        econ["cost"].alias("cost"),
        econ["fees"].alias("fees"),
        cubic_feet(F.col("package.width"), F.col("package.length"), F.col("package.height")).alias("cubic_feet"),
        F.explode("stock_flows").alias("f"),
    )
    _, s = storage_per_unit_sold(
        F.col("cubic_feet"), F.col("f.month"), F.col("f.initial_units_stored"), F.col("f.average_daily_units_sold")
    )
    profit = F.when(s.isNotNull(), F.col("price") - F.col("cost") - F.col("fees") - s - tacos * F.col("price"))
    return flows.select(
        "asin",
        F.col("f.month").alias("month"),
        profit.alias("profit"),
        ratio(profit, "price").alias("margin"),
        ratio(profit, "cost").alias("roi"),
    )


def expected_fee() -> Column:
    return cents_half_up(REFERRAL_RATE * F.col("price_before_discount") * (1 - F.col("discount")) + CLOSING_FEE)


def fee_ok() -> Column:
    return expected_fee() == cents_half_up(F.col("fees.amazon_fee"))


def fee_audit(products: DataFrame) -> DataFrame:
    """Flag products whose stored referral fee differs from the fee rule, both in cents half up."""
    return products.select(
        "asin",
        F.col("fees.amazon_fee").alias("amazon_fee"),
        expected_fee().alias("expected_fee"),
        fee_ok().alias("fee_ok"),
    )


def carton_reasons() -> Column:
    """Carton limit reasons: a side of 63 cm or more, 22.6 kg or more, packages outweighing it."""
    c = F.col("carton")
    return F.array_compact(
        F.array(
            F.when(
                F.greatest(c["width"], c["length"], c["height"]) >= CARTON_SIDE_LIMIT_CM, F.lit("side")
            ),
            F.when(c["weight"] >= CARTON_WEIGHT_LIMIT_KG, F.lit("weight")),
            F.when(c["number_packages"] * F.col("package.weight") >= c["weight"], F.lit("packages")),
        )
    )


def carton_ok() -> Column:
    return F.when(F.col("carton").isNotNull(), F.size(carton_reasons()) == 0)


def carton_audit(products: DataFrame) -> DataFrame:
    return products.select(
        "asin",
        carton_ok().alias("carton_ok"),
        F.when(F.col("carton").isNotNull(), carton_reasons()).alias("reasons"),
    )


def margin_scenarios(
    products: DataFrame,
    initial_units: int = 474,
    month: int = 8,
    daily_range: tuple[int, int] = (1, 9),
    tacos_steps: tuple[float, ...] = (0.0, 0.05, 0.10, 0.15, 0.20),
) -> DataFrame:
    """Margin and monthly profit per product for a grid of daily sales and advertising shares.

    The grid is a fixed 45-row literal generated inside each product row
    with ``sequence``/``explode``, so there is no join and no shuffle.
    """
    econ = economics_columns()
    grid = products.select(
        "asin",
        econ["price"].alias("price"),
        econ["cost"].alias("cost"),
        econ["fees"].alias("fees"),
        cubic_feet(F.col("package.width"), F.col("package.length"), F.col("package.height")).alias("cubic_feet"),
        F.explode(F.sequence(F.lit(daily_range[0]), F.lit(daily_range[1]))).alias("daily"),
    ).select("*", F.explode(F.array(*[F.lit(float(t)) for t in tacos_steps])).alias("tacos"))
    _, storage = storage_per_unit_sold(F.col("cubic_feet"), F.lit(month), F.lit(initial_units), F.col("daily"))
    profit = F.when(
        storage.isNotNull(),
        F.col("price") - F.col("cost") - F.col("fees") - storage - F.col("tacos") * F.col("price"),
    )
    margin = ratio(profit, "price")
    return grid.select(
        "asin",
        F.col("daily").cast("int").alias("daily"),
        "tacos",
        margin.alias("margin"),
        (margin * F.col("price") * F.col("daily") * DAYS_PER_MONTH).alias("monthly_profit"),
    )


def reorder_columns(as_of: str, safety_days: int = 5) -> dict[str, Column]:
    """Days of cover, reorder days (half to even) and reorder date as expressions on a product row."""
    cover = ratio("current_stock", "daily_sales")
    days = F.bround(cover - (F.col("lead_time_days") + safety_days), 0).cast("bigint")
    return {
        "days_of_cover": cover,
        "reorder_in_days": days,
        "reorder_date": F.date_add(F.lit(as_of).cast("date"), days.cast("int")),
    }


def reorder_plan(products: DataFrame, as_of: str, safety_days: int = 5) -> DataFrame:
    """Days of stock cover and the reorder date; reorder days rounded half to even."""
    return products.select("asin", *[c.alias(n) for n, c in reorder_columns(as_of, safety_days).items()])


def product_table(products: DataFrame, as_of: str) -> DataFrame:
    """One pass over current products: unit economics, fee and carton audits, reorder days."""
    econ = economics_columns()
    return products.select(
        "asin",
        "seller_id",
        *[econ[n].alias(n) for n in ("price", "cost", "fees", "payout", "profit", "margin", "roi")],
        fee_ok().alias("fee_ok"),
        carton_ok().alias("carton_ok"),
        reorder_columns(as_of)["reorder_in_days"].alias("reorder_in_days"),
    )
