"""Sales performance: business report, daily ad-plus-sales joins, profit,
weekly periods, seven-day chunks and running stock.

Daily rows are reduced per seller and day before any join; a seller's
whole history is at most a few hundred daily rows, so ordered windows run
on those small daily tables, never on raw report rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.functions.arith import pct, ratio, ratio_or_zero
from sellerlens.functions.parse import BUSINESS_DATE_FORMAT, MONEY, money, money_ok, parse_date, week_start
from sellerlens.operators.campaigns import daily_ad_kpis
from sellerlens.operators.common import one_per_key

BUSINESS_COLUMNS = [
    "seller_id", "asin", "date", "sales", "units_ordered", "total_order_items", "sessions",
    "average_sales_per_order_item", "average_selling_price", "conversion_pct",
]


def _business_parses() -> Column:
    return (
        parse_date("report_date", BUSINESS_DATE_FORMAT).isNotNull()
        & money_ok("ordered_product_sales")
        & money_ok("average_sales_per_order_item")
        & money_ok("average_selling_price")
    )


def parse_business_report(raw: DataFrame) -> DataFrame:
    return raw.select(
        "seller_id",
        "asin",
        parse_date("report_date", BUSINESS_DATE_FORMAT).alias("date"),
        money("ordered_product_sales").alias("sales"),
        "units_ordered",
        "total_order_items",
        F.col("sessions_total").alias("sessions"),
        money("average_sales_per_order_item").alias("average_sales_per_order_item"),
        money("average_selling_price").alias("average_selling_price"),
        pct("total_order_items", "sessions_total").alias("conversion_pct"),
        "received_at",
        _business_parses().alias("parse_ok"),
    )


def clean_business_report(raw: DataFrame) -> DataFrame:
    """One parsed row per asin and day (repeats are copies); rows that do not parse are left out."""
    parsed = parse_business_report(raw).where("parse_ok").select(*BUSINESS_COLUMNS)
    return one_per_key(parsed, ["asin", "date"])


def business_quarantine(raw: DataFrame) -> DataFrame:
    return raw.where(~_business_parses())


def daily_business_totals(business: DataFrame) -> DataFrame:
    return business.groupBy("seller_id", "date").agg(
        F.sum("sales").cast(MONEY).alias("sales"),
        F.sum("units_ordered").alias("units"),
        F.sum("total_order_items").alias("order_items"),
        F.sum("sessions").alias("sessions"),
    )


def daily_performance(business: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Business totals per seller and day, inner-matched with the day's ad totals."""
    ads = daily_ad_kpis(campaigns).select(
        "seller_id",
        "date",
        F.col("impressions").alias("ad_impressions"),
        F.col("clicks").alias("ad_clicks"),
        F.col("spend").alias("ad_spend"),
        F.col("orders").alias("ad_orders"),
        F.col("sales").alias("ad_sales"),
    )
    return daily_business_totals(business).join(ads, ["seller_id", "date"], "inner")


def daily_ad_efficiency(perf: DataFrame, tax: float = 0.23) -> DataFrame:
    """Ad share of sales and sessions, cost per session and conversion, TACOS; plain and taxed."""
    taxed = F.col("ad_spend").cast("double") * (1.0 + tax)
    conversion = pct("order_items", "sessions")
    per_conv = ratio(F.lit(100.0), conversion)
    return perf.select(
        "seller_id",
        "date",
        pct("ad_sales", "sales").alias("ad_sales_pct"),
        pct("ad_clicks", "sessions").alias("ad_clicks_pct"),
        ratio("ad_spend", "sessions").alias("cost_per_session"),
        per_conv.alias("sessions_per_conversion"),
        (ratio("ad_spend", "sessions") * per_conv).alias("cost_of_conversion"),
        pct("ad_spend", "sales").alias("tacos_pct"),
        ratio(taxed, "sessions").alias("cost_per_session_taxed"),
        (ratio(taxed, "sessions") * per_conv).alias("cost_of_conversion_taxed"),
        pct(taxed, "sales").alias("tacos_pct_taxed"),
    )


def daily_profit(
    perf: DataFrame,
    referral: float = 0.15,
    fba_fee: float = 7.33,
    coupon: float = 0.05,
    cost_of_goods: float = 13.62,
    tax: float = 0.23,
    closing_fee: float = 0.99,
    rebate: float = 0.6,
) -> DataFrame:
    """Fees, net sales, payout and profit per seller and day, before and after ad spend.

    The closing fee is charged once per daily row, as sellers see it in the
    daily statement.
    """
    sales = F.col("sales").cast("double")
    units = F.col("units")
    spend = F.col("ad_spend").cast("double")
    fees = sales * referral + closing_fee + units * fba_fee
    net = sales * (1.0 - coupon) - rebate * units
    before = net - units * cost_of_goods - fees
    return perf.select(
        "seller_id",
        "date",
        "ad_spend",
        "ad_sales",
        "sales",
        "units",
        "order_items",
        "sessions",
        pct("order_items", "sessions").alias("conversion_pct"),
        fees.alias("fees"),
        net.alias("net"),
        (net - fees - spend).alias("payout"),
        (net - fees - spend * (1.0 + tax)).alias("payout_taxed"),
        before.alias("profit_before_ads"),
        (before - spend).alias("profit"),
        (before - spend * (1.0 + tax)).alias("profit_taxed"),
        pct(before, net).alias("margin_before_ads_pct"),
        pct(before - spend, net).alias("margin_pct"),
        pct(before - spend * (1.0 + tax), net).alias("margin_taxed_pct"),
    )


def period_inputs(business: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Weekly (Monday-Sunday) ad and business totals per seller, marked by which side has rows."""
    ads = (
        campaigns.withColumn("week_start", week_start("date"))
        .groupBy("seller_id", "week_start")
        .agg(
            F.sum("impressions").alias("impressions"),
            F.sum("clicks").alias("clicks"),
            F.sum("orders_7d").alias("ad_orders"),
            F.sum("spend").cast(MONEY).alias("ad_spend"),
            F.sum("sales_7d").cast(MONEY).alias("ad_sales"),
            F.lit(True).alias("_ads"),
        )
    )
    biz = (
        business.withColumn("week_start", week_start("date"))
        .groupBy("seller_id", "week_start")
        .agg(
            F.sum("total_order_items").alias("orders"),
            F.sum("sales").cast(MONEY).alias("sales"),
            F.sum("sessions").alias("sessions"),
            F.lit(True).alias("_biz"),
        )
    )
    both = ads.join(biz, ["seller_id", "week_start"], "full")
    side = F.when(F.col("_ads") & F.col("_biz"), "both").when(F.col("_ads"), "ads_only").otherwise("business_only")
    return both.select(
        "seller_id", "week_start", side.alias("side"), "impressions", "clicks", "ad_orders",
        "ad_spend", "ad_sales", "orders", "sales", "sessions",
    )


def ad_kpi_columns() -> list[Column]:
    """Weekly ad CTR, conversion and ACOS as fractions; NULL on a zero divisor."""
    return [
        ratio("clicks", "impressions").alias("ctr"),
        ratio("ad_orders", "clicks").alias("cr"),
        ratio("ad_spend", "ad_sales").alias("acos"),
    ]


def period_ad_kpis(periods: DataFrame) -> DataFrame:
    return periods.select("seller_id", "week_start", *ad_kpi_columns())


def _sessions_per_conversion() -> Column:
    return F.when(F.col("orders") == 0, F.lit(0.0)).otherwise(ratio("sessions", "orders"))


def _cost_of_conversion() -> Column:
    return ratio("ad_spend", "sessions") * _sessions_per_conversion()


def period_traffic_kpis(periods: DataFrame) -> DataFrame:
    return periods.select(
        "seller_id",
        "week_start",
        ratio("ad_sales", "sales").alias("ad_sales_share"),
        ratio("clicks", "sessions").alias("clicks_per_session"),
        ratio("ad_spend", "sessions").alias("cost_per_session"),
        ratio("orders", "sessions").alias("orders_per_session"),
        _sessions_per_conversion().alias("sessions_per_conversion"),
        _cost_of_conversion().alias("cost_of_conversion"),
        ratio("ad_spend", "sales").alias("tacos"),
    )


def period_profit(periods: DataFrame, unit_cost: Column | float = 13.62, unit_fees: Column | float = 13.88) -> DataFrame:
    """Fees, payout, profit, unit profit and margins per week; a zero divisor gives 0.

    ``unit_cost`` and ``unit_fees`` may be literals or columns already on
    ``periods`` (for example joined per seller from the product catalog).
    """
    uc = unit_cost if isinstance(unit_cost, Column) else F.lit(unit_cost)
    uf = unit_fees if isinstance(unit_fees, Column) else F.lit(unit_fees)
    orders = F.col("orders").cast("double")
    sales = F.col("sales").cast("double")
    spend = F.col("ad_spend").cast("double")
    fees = orders * uf
    payout = sales - fees
    profit = payout - orders * uc
    unit_profit = ratio_or_zero(profit, orders)
    return periods.select(
        "*",
        fees.alias("fees"),
        payout.alias("payout"),
        profit.alias("profit"),
        (payout - spend).alias("payout_after_ads"),
        (profit - spend).alias("profit_after_ads"),
        unit_profit.alias("unit_profit"),
        (unit_profit - _cost_of_conversion()).alias("unit_profit_after_ads"),
        ratio_or_zero(profit, sales).alias("margin"),
        ratio_or_zero(profit - spend, sales).alias("margin_after_ads"),
    )


def product_weeks(ads: DataFrame, business: DataFrame, units: DataFrame) -> DataFrame:
    """Weekly records of products with rows in both reports.

    ``ads`` has a row per seller, product and ``week_start``; ``business`` is
    daily; ``units`` has a product's figures per unit and its stock.  Without
    a row in ``units`` everything that needs one is NULL.
    """
    key = ["seller_id", "asin", "week_start"]
    days = ads.select(*key, F.explode(F.sequence("week_start", F.date_add("week_start", 6))).alias("date"))
    traffic = days.join(business, ["seller_id", "asin", "date"]).groupBy(*key).agg(
        F.sum("total_order_items").alias("orders"),
        F.sum("sales").cast(MONEY).alias("sales"),
        F.sum(F.coalesce("sessions", F.lit(0))).alias("sessions"),
    )
    weeks = ads.join(traffic, key).join(units, "asin", "left")
    by_date = Window.partitionBy("seller_id", "asin").orderBy("week_start")
    known = lambda c: F.when(F.col("unit_cost").isNotNull(), F.col(c)).alias(c)
    profit = ["payout", "payout_after_ads", "profit", "profit_after_ads", "unit_profit", "unit_profit_after_ads", "margin", "margin_after_ads"]
    weeks = period_profit(weeks, F.col("unit_cost"), F.col("unit_fees"))
    return weeks.select(
        *(c for c in weeks.columns if c not in profit),
        *map(known, profit),
        F.date_add("week_start", 6).alias("week_end"),
        F.row_number().over(by_date).cast("bigint").alias("seq"),
        (F.col("current_stock") - F.sum("orders").over(by_date)).alias("current_units"),
        *ad_kpi_columns(),
        ratio("ad_spend", "clicks").alias("cpc"),
        ratio("ad_sales", "sales").alias("ad_sales_share"),
        _cost_of_conversion().alias("cost_of_conversion"),
        ratio("ad_spend", "sales").alias("tacos"),
    )


def weekly_chunks(perf: DataFrame, days: int = 7) -> DataFrame:
    """Consecutive blocks of ``days`` daily rows per seller (not calendar weeks), summarised.

    ``perf`` holds one row per seller and day, so the ordered window sees at
    most one row per calendar day of a seller.
    """
    w = Window.partitionBy("seller_id").orderBy("date")
    chunked = perf.withColumn("chunk", F.floor((F.row_number().over(w) - 1) / days).cast("bigint"))
    return chunked.groupBy("seller_id", "chunk").agg(
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("days"),
        F.sum("ad_spend").cast(MONEY).alias("ad_spend"),
        F.sum("ad_orders").alias("ad_orders"),
        F.sum("ad_sales").cast(MONEY).alias("ad_sales"),
        F.sum("sales").cast(MONEY).alias("sales"),
        F.sum("order_items").alias("order_items"),
        F.sum("sessions").alias("sessions"),
        F.avg(ratio("ad_clicks", "ad_impressions")).alias("mean_ctr"),
        F.avg(ratio("ad_spend", "ad_clicks")).alias("mean_cpc"),
        ratio(F.sum("ad_spend"), F.sum("sales")).alias("tacos"),
    )


def running_stock(business: DataFrame, opening: DataFrame) -> DataFrame:
    """Stock per asin and day: opening stock less units ordered through that day.

    ``business`` has one row per asin and day; ``opening`` has ``asin`` and
    ``opening_stock``.  The running sum is over one product's days only.
    """
    rows = business.join(opening, "asin").select("asin", "date", "units_ordered", "opening_stock")
    w = Window.partitionBy("asin").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return rows.select(
        "asin",
        "date",
        "units_ordered",
        (F.col("opening_stock") - F.coalesce(F.sum("units_ordered").over(w), F.lit(0))).alias("stock"),
    )


def numbered_after(history: DataFrame | None, records: DataFrame, keys: tuple[str, ...] = ("seller_id", "asin"), order: str = "week_start") -> DataFrame:
    """``records`` with ``seq`` numbers that continue each key's history."""
    fresh = records.withColumn("seq", F.row_number().over(Window.partitionBy(*keys).orderBy(order)).cast("bigint"))
    if history is None:
        return fresh
    last = history.groupBy(*keys).agg(F.max("seq").alias("_last"))
    return fresh.join(last, list(keys), "left").withColumn("seq", F.col("seq") + F.coalesce("_last", F.lit(0))).drop("_last").select(fresh.columns)


def daily_units_forecast(
    business: DataFrame,
    products: DataFrame,
    horizon_days: int = 28,
    level_days: int = 28,
    season_days: int = 56,
    shrink: float = 8.0,
) -> DataFrame:
    """Forecast units ordered per product and day for the ``horizon_days`` after its last report day.

    Level: mean daily units over the product's last ``level_days`` calendar
    days that have a report row (days without a row are missing, not zero).
    Weekday factor: mean units on that weekday over the last ``season_days``
    divided by the overall mean over the same days, shrunk toward 1 with
    weight ``shrink`` so a few noisy weeks do not swing it.  Forecast =
    level x factor.  Everything is a per-product aggregate; the horizon is a
    fixed-length ``sequence`` per product.
    """
    hist = business.join(products.select("asin"), "asin", "left_semi").select("asin", "date", "units_ordered")
    last = hist.groupBy("asin").agg(F.max("date").alias("last_date"))
    h = hist.join(last, "asin")
    age = F.datediff("last_date", "date")
    level = h.where(age < level_days).groupBy("asin", "last_date").agg(
        F.avg("units_ordered").alias("level"), F.count(F.lit(1)).alias("level_days")
    )
    season = h.where(age < season_days).withColumn("dow", F.dayofweek("date"))
    overall = season.groupBy("asin").agg(F.avg("units_ordered").alias("_all"))
    by_day = season.groupBy("asin", "dow").agg(F.avg("units_ordered").alias("_m"), F.count(F.lit(1)).alias("_n"))
    factors = by_day.join(overall, "asin").select(
        "asin",
        "dow",
        F.when(
            F.col("_all") > 0,
            (F.col("_n") * F.col("_m") / F.col("_all") + shrink) / (F.col("_n") + shrink),
        ).otherwise(F.lit(1.0)).alias("weekday_factor"),
    )
    days = level.select(
        "asin", "level", "level_days",
        F.explode(F.sequence(F.date_add("last_date", 1), F.date_add("last_date", horizon_days))).alias("forecast_date"),
    ).withColumn("dow", F.dayofweek("forecast_date"))
    out = days.join(factors, ["asin", "dow"], "left").withColumn(
        "weekday_factor", F.coalesce("weekday_factor", F.lit(1.0))
    )
    return out.select(
        "asin", "forecast_date", (F.col("level") * F.col("weekday_factor")).alias("units_forecast"),
        "level", "weekday_factor", "level_days",
    )


def forecast_daily_sales(forecast: DataFrame) -> DataFrame:
    """Mean forecast units per day per product, the daily-sales input of a reorder plan."""
    return forecast.groupBy("asin").agg(F.avg("units_forecast").alias("forecast_daily_sales"))


def forecast_accuracy(business: DataFrame, products: DataFrame, holdout_days: int = 28) -> DataFrame:
    """How far the daily forecast from a product's earlier days is off its last ``holdout_days`` days.

    Days without a report row are not scored.  The naive forecast repeats the
    last report day before the held-out ones.
    """
    days = business.join(products.select("asin"), "asin", "left_semi").select("asin", "date", "units_ordered")
    days = days.join(days.groupBy("asin").agg(F.max("date").alias("holdout_end")), "asin")
    held_out = F.datediff("holdout_end", "date") < holdout_days
    earlier = days.where(~held_out)
    # Seven days ahead hold each weekday's forecast once.
    forecast = daily_units_forecast(earlier, products, horizon_days=7).select("asin", F.dayofweek("forecast_date").alias("dow"), "units_forecast")
    naive = earlier.groupBy("asin").agg(F.max_by("units_ordered", "date").alias("naive"))
    scored = days.where(held_out).withColumn("dow", F.dayofweek("date")).join(forecast, ["asin", "dow"], "left").join(naive, "asin", "left")
    total = scored.groupBy("asin", "holdout_end").agg(
        F.count("*").alias("report_days"),
        F.sum("units_ordered").alias("actual_units"),
        F.sum("units_forecast").alias("forecast_units"),
        F.sum(F.abs(F.col("units_forecast") - F.col("units_ordered"))).alias("abs_error"),
        F.sum(F.abs(F.col("naive") - F.col("units_ordered"))).cast("double").alias("naive_abs_error"),
    )
    return total.select(
        "asin", "holdout_end", "report_days", "actual_units", "forecast_units", "abs_error", ratio("abs_error", "actual_units").alias("wape"),
        ratio(F.col("forecast_units") - F.col("actual_units"), "actual_units").alias("bias"), "naive_abs_error",
    )


def month_close_restatement(business: DataFrame, ads: DataFrame, close_day: int = 6) -> DataFrame:
    """Per seller and month, sales and ad spend as known when the month closed, and as known now.

    Both tables have ``seller_id, date, amount, received_at``.  A month closes
    as ``close_day`` of the next month begins; later rows are late.
    """
    rows = business.withColumn("kind", F.lit("sales")).unionByName(ads.withColumn("kind", F.lit("ad_spend"))).where("date is not null")
    month = F.trunc("date", "month")
    late = F.col("received_at") >= F.date_add(F.add_months(month, 1), close_day - 1).cast("timestamp_ntz")
    amount = lambda kind, which: F.coalesce(F.sum(F.when((F.col("kind") == kind) & which, F.col("amount"))), F.lit(0)).cast("decimal(18,2)")
    state = [amount(kind, which).alias(f"{kind}_{name}") for kind in ("sales", "ad_spend") for name, which in (("at_close", ~late), ("now", F.lit(True)))]
    total = rows.groupBy("seller_id", month.alias("month")).agg(*state, F.count_if(late).alias("late_rows"), F.max("received_at").alias("last_received_at"))
    return total.select(
        "seller_id", "month", "sales_at_close", "sales_now", "ad_spend_at_close", "ad_spend_now",
        pct("ad_spend_at_close", "sales_at_close").alias("tacos_at_close_pct"), pct("ad_spend_now", "sales_now").alias("tacos_now_pct"), "late_rows", "last_received_at",
    )
