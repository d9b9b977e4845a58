"""Ready-made reports over a folder of seller tables.

Every function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a lazy DataFrame with the report's columns; nothing
is collected or written.  Parameters default to the values sellers use most
and can be changed by calling the operators directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.functions.arith import ratio
from sellerlens.functions.parse import BUSINESS_DATE_FORMAT, CAMPAIGN_DATE_FORMAT, parse_date
from sellerlens.operators import (
    baskets as BK,
    budgets as B,
    campaigns as C,
    coverage as CV,
    geography as G,
    keywords as K,
    launches as LA,
    ledger as LG,
    market as MK,
    performance as P,
    procurement as PO,
    products as PR,
    research as R,
    search_terms as S,
    spelling as SP,
    stock as ST,
    trends as TR,
)
from sellerlens.sources.tables import Tables

AS_OF = "2026-06-30"
BID_RANGE = ("2025-07-01", "2026-06-30")
AUDIT_RANGE = ("2025-07-01", "2026-06-28")
TRACKED_EXAMPLES = ["magnetic soap dispenser", "Bamboo Spice Rack", "stainless knife holder"]
QUERY_EXAMPLE = "Magnetic Soap Dispenser"


# ---------------------------------------------------------------- campaigns

AD_TOTALS = ["budget", "impressions", "clicks", "spend", "orders_7d", "sales_7d"]


def _campaigns(spark, data_dir, columns=AD_TOTALS):
    return C.clean_campaign_report(Tables(spark, data_dir).campaign_report_days, columns)


def _business(spark, data_dir):
    return P.clean_business_report(Tables(spark, data_dir).business_report_days)


def campaign_report_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed, deduplicated daily campaign rows (the batch form of the streaming ingest)."""
    return _campaigns(spark, data_dir, None)


def daily_ad_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.daily_ad_kpis(_campaigns(spark, data_dir))


def traffic_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.traffic_validity(_campaigns(spark, data_dir, ["impressions", "clicks", "gross_impressions", "invalid_impressions", "gross_clicks", "invalid_clicks"]))


def campaign_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.campaign_daily_rollup(_campaigns(spark, data_dir, ["portfolio_name", "impressions", "clicks", "cpc"]))


def portfolio_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.portfolio_daily_rollup(_campaigns(spark, data_dir, ["portfolio_name", "cpc", *AD_TOTALS]))


def active_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.active_campaigns(_campaigns(spark, data_dir, ["campaign_status"]))


def campaign_kpi_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.campaign_kpi_series(_campaigns(spark, data_dir))


def report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller and report: first and last date, and headline totals."""
    biz = _business(spark, data_dir).groupBy("seller_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("sales").cast("decimal(18,2)").alias("sales"),
        F.sum("units_ordered").alias("units"),
        F.sum("sessions").alias("sessions"),
    ).withColumn("report", F.lit("business"))
    ads = _campaigns(spark, data_dir, ["sales_7d"]).groupBy("seller_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("sales_7d").cast("decimal(18,2)").alias("sales"),
        F.lit(None).cast("bigint").alias("units"),
        F.lit(None).cast("bigint").alias("sessions"),
    ).withColumn("report", F.lit("campaign"))
    cols = ["seller_id", "report", "first_date", "last_date", "sales", "units", "sessions"]
    return biz.select(*cols).unionByName(ads.select(*cols))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: distinct portfolios, report dates, report rows, keywords, snapshot dates, snapshots."""
    t = Tables(spark, data_dir)
    camp = _campaigns(spark, data_dir, ["portfolio_name"]).groupBy("seller_id").agg(
        F.count_distinct("portfolio_name").alias("portfolios"),
        F.count_distinct("date").alias("report_dates"),
        F.count(F.lit(1)).alias("report_rows"),
    )
    trk = t.keyword_tracker_rows.groupBy("seller_id").agg(
        F.count_distinct("keyword").alias("tracked_keywords"),
        F.count_distinct("snapshot_date").alias("snapshot_dates"),
        F.count_distinct("asin", "snapshot_date").alias("snapshots"),
    )
    j = camp.join(trk, "seller_id", "full")
    cols = ["portfolios", "report_dates", "report_rows", "tracked_keywords", "snapshot_dates", "snapshots"]
    return j.select("seller_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols])


# ---------------------------------------------------------------- business and periods

def daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.daily_performance(_business(spark, data_dir), _campaigns(spark, data_dir)).select(
        "seller_id", "date", "sales", "units", "order_items", "sessions", "ad_impressions",
        "ad_clicks", "ad_spend", "ad_orders", "ad_sales",
    )


def daily_ad_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.daily_ad_efficiency(P.daily_performance(_business(spark, data_dir), _campaigns(spark, data_dir)))


def daily_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller and day: conversion, fees, net, payout and profit before and after ads."""
    return P.daily_profit(P.daily_performance(_business(spark, data_dir), _campaigns(spark, data_dir)))


def business_report_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _business(spark, data_dir)


def period_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.period_inputs(_business(spark, data_dir), _campaigns(spark, data_dir))


def _both_periods(spark, data_dir):
    return period_inputs(spark, data_dir).where(F.col("side") == "both")


def period_ad_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.period_ad_kpis(_both_periods(spark, data_dir))


def period_traffic_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.period_traffic_kpis(_both_periods(spark, data_dir))


def period_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.period_profit(_both_periods(spark, data_dir)).select(
        "seller_id", "week_start", "fees", "payout", "profit", "payout_after_ads",
        "profit_after_ads", "unit_profit", "unit_profit_after_ads", "margin", "margin_after_ads",
    )


PERIOD_COLUMNS = [
    "seller_id", "asin", "week_start", "week_end", "seq", "impressions", "clicks", "ad_orders", "ad_spend", "ad_sales", "orders", "sales", "sessions",
    "ctr", "cpc", "cr", "acos", "ad_sales_share", "cost_of_conversion", "tacos", "current_units", "unit_price", "unit_exw_cost", "unit_package_cost",
    "unit_shipment_cost", "unit_cost", "unit_fees", "theoretical_unit_profit", "theoretical_margin", "payout", "payout_after_ads", "profit",
    "profit_after_ads", "unit_profit", "unit_profit_after_ads", "margin", "margin_after_ads",
]


def period_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly record of each product: ads, traffic, unit economics, profit and stock."""
    ads = S.weekly_product_ads(_current_terms(spark, data_dir))
    return P.product_weeks(ads, _business(spark, data_dir), PR.unit_figures(_products(spark, data_dir))).select(*PERIOD_COLUMNS)


def weekly_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.weekly_chunks(P.daily_performance(_business(spark, data_dir), _campaigns(spark, data_dir)))


def running_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    products = PR.current_products(Tables(spark, data_dir).product_catalog)
    opening = products.select("asin", F.col("current_stock").alias("opening_stock"))
    return P.running_stock(_business(spark, data_dir), opening)


# ---------------------------------------------------------------- search terms and bids

def _current_terms(spark, data_dir):
    return S.current_search_terms(Tables(spark, data_dir).search_term_report)


def search_term_report_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return _current_terms(spark, data_dir).select(*S.UPSERT_COLUMNS)


def search_term_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.search_term_shares(_current_terms(spark, data_dir)).drop("clicks")


def high_traffic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.high_traffic_terms(S.search_term_shares(_current_terms(spark, data_dir)))


def search_term_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.search_term_summary(_current_terms(spark, data_dir))


def report_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.report_range_audit(Tables(spark, data_dir).search_term_report, *AUDIT_RANGE)


def campaign_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.campaign_labels(Tables(spark, data_dir).search_term_report)


def approx_distinct_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approx_distinct_search_terms(Tables(spark, data_dir).search_term_report)


def search_term_cpc_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.search_term_cpc_quantiles(_current_terms(spark, data_dir))


def _latest_classes(spark, data_dir, on_or_before=None):
    clean = K.clean_tracker(Tables(spark, data_dir).keyword_tracker_rows)
    return K.keyword_classes(K.latest_snapshot(clean, on_or_before))


def _cvr(spark, data_dir):
    return K.query_cvr(Tables(spark, data_dir).query_performance_rows)


def _terms(spark, data_dir, days=()):
    return S.aggregate_terms(_current_terms(spark, data_dir), *days)


TERM_COLUMNS = ["seller_id", "asin", "campaign_name", "targeting", "customer_search_term"]


def optimize_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.optimize_bids(_terms(spark, data_dir)).select(
        *TERM_COLUMNS, "cpc", "acos", "click_share_pct", "new_bid", "bid_rule", "bid_flag"
    )


def relative_cvr_of(terms: DataFrame, cvr: DataFrame, on_or_before: str | None = None) -> DataFrame:
    """Ad conversion of each term against the market conversion of its targeting keyword."""
    market = K.latest_query_week(cvr, on_or_before).select(
        "asin", F.col("search_query").alias("targeting"), "market_cvr_pct"
    )
    j = terms.withColumn("ad_cvr_pct", F.try_divide(F.col("orders_7d") * 100.0, F.col("clicks").cast("double")))
    j = j.join(market, ["asin", "targeting"], "left")
    label = (
        F.when(F.col("ad_cvr_pct").isNull() | F.col("market_cvr_pct").isNull(), "No Data")
        .when(F.col("ad_cvr_pct") >= F.col("market_cvr_pct"), "Above Average")
        .otherwise("Below Average")
    )
    return j.withColumn("relative_cvr", label)


def relative_cvr(spark: SparkSession, data_dir: str) -> DataFrame:
    return relative_cvr_of(_terms(spark, data_dir), _cvr(spark, data_dir)).select(
        *TERM_COLUMNS, "ad_cvr_pct", "market_cvr_pct", "relative_cvr"
    )


def _bid_rows(spark, data_dir, days=BID_RANGE):
    """Aggregated, labelled terms in the bid range with their tracked keyword and conversion."""
    terms = S.with_campaign_labels(_terms(spark, data_dir, days))
    latest = _latest_classes(spark, data_dir, on_or_before=days[1])
    with_kw = K.search_terms_with_keywords(terms, latest)
    return relative_cvr_of(with_kw, _cvr(spark, data_dir), on_or_before=days[1])


def bid_optimization(spark: SparkSession, data_dir: str, range_start: str = BID_RANGE[0], range_end: str = BID_RANGE[1]) -> DataFrame:
    """Recommended new bid per search term for the date range."""
    rows = S.optimize_bids(_bid_rows(spark, data_dir, (range_start, range_end))).withColumn("segment", S.segment(F.col("campaign_objective")))
    return rows.select(
        *TERM_COLUMNS, "clicks", "spend", "units_7d", "sales_7d", "cpc", "acos", "click_share_pct",
        "campaign_structure", "campaign_objective", "campaign_target_acos", "rank_class",
        "relative_cvr", "segment", "new_bid", "bid_rule", "bid_flag",
    )


def campaign_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stay-on-top and boost status text per aggregated search term."""
    rows = _bid_rows(spark, data_dir)
    obj, rank, rel = F.col("campaign_objective"), F.col("rank_class"), F.col("relative_cvr")
    cvr_text = {"Above Average": "Above AVG CVR", "Below Average": "Below AVG CVR"}
    stay = F.when(
        obj == "Stay on Top",
        F.when(rank == "Premium", "Keep it up").otherwise(
            F.concat(
                F.lit("Lost rank: "),
                F.when(rel == "Above Average", cvr_text["Above Average"])
                .when(rel == "Below Average", cvr_text["Below Average"])
                .otherwise("No CVR data"),
            )
        ),
    ).otherwise(
        F.when(F.col("recommended_objective") == "Stay on Top: Low ACOS", "Upgrade").otherwise("-")
    )
    boost = F.when(
        obj == "Boost",
        F.when(rank == "Premium", "Reached premium rank Premium! Pass it to maintenance.").otherwise(
            F.concat(
                F.when(rel == "Above Average", cvr_text["Above Average"])
                .when(rel == "Below Average", cvr_text["Below Average"])
                .otherwise("No CVR Data"),
                F.lit(": current rank "),
                F.coalesce(rank, F.lit("-")),
            )
        ),
    ).otherwise("-")
    return rows.select(*TERM_COLUMNS, stay.alias("stay_on_top_status"), boost.alias("boost_status"))


def search_terms_with_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    terms = _terms(spark, data_dir, BID_RANGE)
    return K.search_terms_with_keywords(terms, _latest_classes(spark, data_dir)).select(
        *TERM_COLUMNS, "clicks", "is_tracked", "search_volume", "organic_rank", "rank_class"
    )


def stay_on_top_upgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    terms = S.with_campaign_labels(_terms(spark, data_dir, BID_RANGE))
    rows = K.search_terms_with_keywords(terms, _latest_classes(spark, data_dir))
    return rows.where((F.col("rank_class") == "Premium") & (F.col("campaign_objective") != "Stay on Top")).select(
        *TERM_COLUMNS, "campaign_objective", "organic_rank"
    )


# ---------------------------------------------------------------- keywords

def _clean_tracker(spark, data_dir):
    return K.clean_tracker(Tables(spark, data_dir).keyword_tracker_rows)


def clean_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_tracker(spark, data_dir)


def keyword_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.keyword_classes(_clean_tracker(spark, data_dir)).select(
        "asin", "snapshot_date", "keyword", "volume_class", "rank_class", "recommended_structure",
        "recommended_objective", "relative_rank_class",
    )


def query_cvr(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cvr(spark, data_dir).select(
        "asin", "reporting_date", "search_query", "search_query_volume", "market_cvr_pct", "asin_cvr_pct"
    )


def tracker_with_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.tracker_with_queries(_clean_tracker(spark, data_dir), _cvr(spark, data_dir))


def tracking_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.tracking_coverage(tracker_with_queries(spark, data_dir))


def untracked_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.untracked_queries(_cvr(spark, data_dir), K.latest_snapshot(_clean_tracker(spark, data_dir)))


def unadvertised_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = K.unadvertised_keywords(_latest_classes(spark, data_dir), Tables(spark, data_dir).search_term_report)
    return rows.select("seller_id", "asin", "keyword", "search_volume", "organic_rank", "rank_class")


def _opportunities(spark, data_dir, keys=("asin",)):
    rows = K.unadvertised_keywords(_latest_classes(spark, data_dir), Tables(spark, data_dir).search_term_report, keys)
    return K.opportunity_list(rows)


def premium_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    return _opportunities(spark, data_dir).where(F.col("list") == "premium").select(
        "seller_id", "asin", "keyword", "search_volume", "organic_rank"
    )


def strikezone_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    return _opportunities(spark, data_dir).where(F.col("list") == "strikezone").select(
        "seller_id", "asin", "keyword", "search_volume", "organic_rank"
    )


def high_volume_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    return _opportunities(spark, data_dir).where(F.col("list") == "high_volume").select(
        "seller_id", "asin", "keyword", "search_volume", "organic_rank"
    )


def keyword_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three opportunity lists in one table, matching targeting per seller and asin."""
    return _opportunities(spark, data_dir, keys=("seller_id", "asin")).select(
        "seller_id", "asin", "keyword", "list", "snapshot_date", "search_volume", "organic_rank"
    )


def stay_on_top_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _latest_classes(spark, data_dir).where(
        F.col("recommended_objective") == "Stay on Top: Low ACOS"
    ).select("seller_id", "asin", "keyword", "search_volume", "organic_rank", "recommended_structure")


def ad_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = _latest_classes(spark, data_dir)
    with_kw = K.search_terms_with_keywords(_terms(spark, data_dir, BID_RANGE), latest)
    una = K.unadvertised_keywords(latest, Tables(spark, data_dir).search_term_report)
    return K.ad_coverage(with_kw, una)


def structure_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.structure_segments(_latest_classes(spark, data_dir))


def rank_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.rank_segments(_latest_classes(spark, data_dir))


def snapshot_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.snapshot_totals(_clean_tracker(spark, data_dir))


def volume_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.volume_history(_clean_tracker(spark, data_dir))


def rank_mix_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.rank_mix_history(K.keyword_classes(_clean_tracker(spark, data_dir)))


def rank_volume_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.rank_volume_history(K.keyword_classes(_clean_tracker(spark, data_dir)))


def keyword_metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.keyword_metric_history(_clean_tracker(spark, data_dir), TRACKED_EXAMPLES)


def keyword_cvr_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.keyword_cvr_history(_cvr(spark, data_dir), QUERY_EXAMPLE)


def keyword_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated keyword snapshots with classes and the paired week's query conversion."""
    return K.keyword_snapshots(K.keyword_classes(_clean_tracker(spark, data_dir)), _cvr(spark, data_dir))


# ---------------------------------------------------------------- research

def clean_competitor_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.clean_competitor_keywords(Tables(spark, data_dir).keyword_research_rows).select(
        "seller_id", "asin", "export_date", "keyword_phrase", "search_volume", "position_rank", "cpr",
        "volume_class", "rank_class", "recommended_structure", "recommended_objective",
    )


def keyword_idea_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.keyword_idea_bands(R.keyword_ideas(Tables(spark, data_dir).keyword_research_rows))


def rank_keyword_ideas(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rank_keyword_ideas(R.keyword_ideas(Tables(spark, data_dir).keyword_research_rows))


def keyword_research(spark: SparkSession, data_dir: str) -> DataFrame:
    """Competitor phrases a product does not track, with its latest-week query conversion."""
    competitors = R.clean_competitor_keywords(Tables(spark, data_dir).keyword_research_rows)
    latest = K.latest_snapshot(_clean_tracker(spark, data_dir))
    return R.keyword_research(competitors, latest, K.latest_query_week(_cvr(spark, data_dir)))


# ---------------------------------------------------------------- products

def _products(spark, data_dir):
    return PR.current_products(Tables(spark, data_dir).product_catalog)


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _products(spark, data_dir).select(
        "asin", "seller_id", "name", "price_before_discount", "discount", "rebate", "exw_cost",
        "shipment_cost", "updated_at",
    )


def unit_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.unit_economics(_products(spark, data_dir)).drop("seller_id")


def storage_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.storage_cost(_products(spark, data_dir))


def stock_aware_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.stock_aware_profit(_products(spark, data_dir))


def fee_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.fee_audit(_products(spark, data_dir))


def carton_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.carton_audit(_products(spark, data_dir))


def margin_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.margin_scenarios(_products(spark, data_dir))


def reorder_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.reorder_plan(_products(spark, data_dir), AS_OF)


def product_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per current product: unit economics, fee and carton audits, reorder timing."""
    return PR.product_table(_products(spark, data_dir), AS_OF)


# ---------------------------------------------------------------- purchase orders

def _orders(spark, data_dir):
    return PO.order_rows(Tables(spark, data_dir).purchase_orders)


def flatten_purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return PO.flatten_purchase_orders(_orders(spark, data_dir))


def po_line_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return PO.po_line_costs(PO.flatten_purchase_orders(_orders(spark, data_dir)))


def supplier_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = _orders(spark, data_dir)
    return PO.supplier_costs(orders, PO.flatten_purchase_orders(orders))


def landed_unit_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = _orders(spark, data_dir)
    return PO.landed_unit_cost(orders, PO.flatten_purchase_orders(orders), _products(spark, data_dir))


def bom_shortages(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = _orders(spark, data_dir)
    return PO.bom_shortages(orders, PO.flatten_purchase_orders(orders), _products(spark, data_dir))


def purchase_order_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = _orders(spark, data_dir)
    return PO.order_costs(orders, PO.flatten_purchase_orders(orders), _products(spark, data_dir))


# ---------------------------------------------------------------- ledger

def _ledger(spark, data_dir):
    return LG.ledger_rows(Tables(spark, data_dir).ledger_entries)


def ledger_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return LG.ledger_ingest(Tables(spark, data_dir).ledger_entries, AS_OF).drop("receipts")


def ledger_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return LG.ledger_view(Tables(spark, data_dir).ledger_entries)


def account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return LG.account_balances(_ledger(spark, data_dir))


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return LG.running_balance(_ledger(spark, data_dir))


def payout_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return LG.payout_entries(Tables(spark, data_dir).ledger_entries.dropDuplicates(["entry_id"]))


def post_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return LG.post_payouts(Tables(spark, data_dir).payout_requests)


def payout_posting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balances per seller after posting every payout into the clean ledger."""
    t = Tables(spark, data_dir)
    clean = LG.ledger_ingest(t.ledger_entries, AS_OF).where(F.size("issues") == 0)
    posted = LG.post_payouts(t.payout_requests.dropDuplicates(["payout_id"]))
    cols = ["seller_id", "entry_type", "amount"]
    return LG.account_balances(clean.select(*cols).unionByName(posted.select(*cols)))


def add_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return LG.content_ids(_ledger(spark, data_dir))


def remove_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = Tables(spark, data_dir).ledger_entries
    remaining, _ = LG.remove_transactions(raw, LG.unknown_type_ids(raw))
    return remaining


def receipt_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = Tables(spark, data_dir).ledger_entries
    requested = raw.select("entry_id").unionByName(
        spark.createDataFrame([(LG.MISSING_ID,)], "entry_id string")
    )
    return LG.receipt_lookup(raw.dropDuplicates(["entry_id"]), requested)


# ---------------------------------------------------------------- orders and geography

def order_lines_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines, one per order and SKU, with UTC timestamps (the batch form of the stream)."""
    from sellerlens.functions.parse import parse_offset_ts

    rows = G.order_line_rows(Tables(spark, data_dir).order_report_lines)
    return rows.select(
        "amazon_order_id", "sku", "seller_id", "asin",
        parse_offset_ts("purchase_date").alias("purchase_ts"),
        parse_offset_ts("last_updated_date").alias("last_updated_ts"),
        "order_status", "quantity", "item_price", "ship_state", "ship_country",
    )


def resolve_ship_state(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return G.resolve_ship_state(G.order_line_rows(t.order_report_lines), t.state_counties)


def shipped_orders_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return G.shipped_orders_by_state(G.order_line_rows(t.order_report_lines), t.state_counties)


# ---------------------------------------------------------------- forecasts, lists, display

def daily_units_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units ordered per current product for the 28 days after its last report day."""
    return P.daily_units_forecast(_business(spark, data_dir), _products(spark, data_dir))


def forecast_reorder_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder plan using forecast daily sales instead of the catalog's static figure."""
    products = _products(spark, data_dir)
    fc = P.forecast_daily_sales(P.daily_units_forecast(_business(spark, data_dir), products))
    with_fc = products.join(fc, "asin", "left").withColumn(
        "daily_sales", F.coalesce(F.col("forecast_daily_sales"), F.col("daily_sales").cast("double"))
    )
    return PR.reorder_plan(with_fc, AS_OF)


def competitor_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of products on each competitor list; the longest list is also written as a CSV file of its own."""
    from sellerlens.session import scratch_path
    from sellerlens.sources.files import competitor_lists_from_lines, export_list, list_sizes

    lists = competitor_lists_from_lines(Tables(spark, data_dir).competitor_list_lines)
    sizes = list_sizes(lists)
    longest = sizes.orderBy(F.desc("products"), "list").first()
    if longest:
        export_list(lists, longest["list"], scratch_path(spark, "competitor-list"))
    return sizes


def scan_top_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The market's weekly top search terms as the report files state them, with each file's metadata."""
    from sellerlens.sources.files import parse_preamble_report

    lines = Tables(spark, data_dir).top_search_term_lines
    return parse_preamble_report(lines.select(F.col("file_name").alias("source_file"), F.col("line").alias("value")))


def ranked_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All report listings in their display order, as uniform rows (report, seller, asin, item, sort value)."""
    from sellerlens.operators import display as D

    t = Tables(spark, data_dir)
    terms = _current_terms(spark, data_dir)
    tracked = _clean_tracker(spark, data_dir)
    weeks = _cvr(spark, data_dir)
    matches = tracker_with_queries(spark, data_dir)
    research = R.clean_competitor_keywords(t.keyword_research_rows)
    ledger = t.ledger_entries.dropDuplicates(["entry_id"])
    enabled = C.active_campaigns(_campaigns(spark, data_dir, ["campaign_status"])).join(
        _campaigns(spark, data_dir, ["clicks"]).groupBy("seller_id", "campaign_name").agg(F.sum("clicks").alias("clicks")), ["seller_id", "campaign_name"]
    )
    parts = [
        D.display_rows(enabled, "campaigns", F.col("seller_id"), F.lit(None).cast("string"), F.col("campaign_name")),
        D.display_rows(terms, "search_terms", F.col("seller_id"), F.col("asin"),
                       F.concat_ws(" | ", "campaign_name", "targeting", "customer_search_term")),
        D.display_rows(tracked, "tracked_keywords", F.col("seller_id"), F.col("asin"),
                       F.concat_ws(" | ", "snapshot_date", "keyword")),
        D.display_rows(weeks, "query_weeks", F.col("seller_id"), F.col("asin"),
                       F.concat_ws(" | ", "reporting_date", "search_query")),
        D.display_rows(matches, "keyword_matches", F.lit(None).cast("string"), F.col("asin"), F.col("term")),
        D.display_rows(research, "research_phrases", F.col("seller_id"), F.col("asin"), F.col("keyword_phrase")),
        D.display_rows(ledger, "ledger", F.col("seller_id"), F.lit(None).cast("string"), F.col("entry_id")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("report", F.col("sort_key").asc_nulls_last(), "seller_id", "asin", "item")


# ---------------------------------------------------------------- budgets, words, suppliers, rank moves

def campaign_budget_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the day's ad budgets each seller spent, and which campaigns ran into theirs."""
    return C.budget_utilisation(_campaigns(spark, data_dir, ["budget", "spend"]))


def search_term_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad results per word that customers search with, to find words that cost money without selling."""
    return S.word_results(_current_terms(spark, data_dir))


def supplier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppliers' prices per component beside the cheapest one's."""
    return PO.supplier_comparison(PO.order_rows(Tables(spark, data_dir).purchase_orders))


def rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked keywords that moved to another organic rank class since the snapshot before."""
    return K.rank_changes(K.clean_tracker(Tables(spark, data_dir).keyword_tracker_rows, search_volume_min=-1))


# ---------------------------------------------------------------- planning and trends

def budget_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each seller's ad budget, cut by a fifth, spread over its search terms so that expected sales are greatest."""
    terms = _current_terms(spark, data_dir).groupBy(*S.TERM_KEY).agg(F.sum("spend").alias("spend"), F.sum("sales_7d").alias("sales"))
    return B.allocate_budget(terms, share=0.8).select(*S.TERM_KEY, "spend", "sales", "new_spend", "expected_sales")


def fifo_unit_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of each day's units sold, taken from the product's purchase orders, oldest first."""
    ordered_on = _orders(spark, data_dir).groupBy("order_name").agg(F.max("ordered_on").alias("ordered_on"))
    lots = landed_unit_cost(spark, data_dir).join(ordered_on, "order_name")
    lots = lots.select("asin", "order_name", "ordered_on", F.col("number_products").alias("units"), F.col("landed_unit_cost").alias("unit_cost"))
    return ST.fifo_unit_cost(lots, _business(spark, data_dir).select("asin", "date", F.col("units_ordered").alias("units")))


def misspelt_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers' search terms one typing error away from a keyword the seller tracks, with their results."""
    from sellerlens.session import scratch_path

    path = scratch_path(spark, "plain-terms")  # read twice below: the report itself is merged once
    _current_terms(spark, data_dir).groupBy("seller_id", SP.plain(F.col("customer_search_term")).alias("term")).agg(
        F.sum("clicks").alias("clicks"), F.sum("spend").alias("spend"), F.sum("orders_7d").alias("orders"), F.sum("sales_7d").alias("sales")
    ).write.parquet(path)
    terms = spark.read.parquet(path)
    keywords = _clean_tracker(spark, data_dir).select("seller_id", SP.plain(F.col("keyword")).alias("keyword")).distinct()
    return SP.misspelt_terms(terms, keywords).select("seller_id", "term", "keyword", "clicks", "spend", "orders", "sales")


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of products that a seller's customers buy in one order, and how much oftener than by chance."""
    lines = Tables(spark, data_dir).order_report_lines.where("order_status is null or order_status <> 'Cancelled'")
    return BK.bought_together(lines.select("seller_id", F.col("amazon_order_id").alias("order_id"), "asin"), min_orders=3)


def stockout_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """First day on which a product's stock reached its reorder level or ran out, as the alert stream finds it."""
    from sellerlens.session import scratch_path
    from sellerlens.streaming.alerts import alerts_of_table

    return alerts_of_table(spark, data_dir, _products(spark, data_dir), scratch_path(spark, "stock-alerts"))


def distinct_terms_any_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different search terms per seller over the last 4, 13 and 52 weeks, from stored weekly summaries."""
    from sellerlens.session import scratch_path

    path = scratch_path(spark, "term-sketches")
    S.weekly_term_sketches(Tables(spark, data_dir).search_term_report).write.parquet(path)
    return S.distinct_terms_any_range(spark.read.parquet(path), weeks=(4, 13, 52))


def report_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller and kind of report, the days within the audited range that no upload covers."""
    t = Tables(spark, data_dir)
    one_day = lambda rows, kind, fmt: rows.select("seller_id", F.lit(kind).alias("report"), parse_date("report_date", fmt).alias("start")).withColumn("end", F.col("start"))
    spans = t.search_term_report.select("seller_id", F.lit("search_terms").alias("report"), F.col("report_start").alias("start"), F.col("report_end").alias("end"))
    spans = spans.unionByName(one_day(t.campaign_report_days, "ads", CAMPAIGN_DATE_FORMAT)).unionByName(one_day(t.business_report_days, "business", BUSINESS_DATE_FORMAT))
    spans = spans.distinct()
    kinds = F.explode(F.array(*[F.lit(k) for k in ("search_terms", "ads", "business")])).alias("report")
    return CV.report_gaps(spans, spans.select("seller_id").distinct().select("seller_id", kinds), *AUDIT_RANGE)


def sales_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates at which a product's daily unit sales moved to another level and stayed there."""
    return TR.sales_level_shifts(_business(spark, data_dir).select("asin", "date", F.col("units_ordered").alias("units")))


def report_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad totals of each seller at the levels of seller, portfolio, campaign and day."""
    parsed = C.parse_campaign_report(Tables(spark, data_dir).campaign_report_days).where("date is not null")
    columns = [*C.CAMPAIGN_KEY, "portfolio_name", "impressions", "clicks", "spend", "orders_7d", "sales_7d"]
    return C.report_levels(parsed.select(*columns).distinct())


def ad_spend_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller, how strongly daily sales follow the ad spend of the same day or up to two weeks before."""
    return TR.ad_spend_effect(P.daily_performance(_business(spark, data_dir), _campaigns(spark, data_dir)))


# ---------------------------------------------------------------- next steps

def search_funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each search query of a product, the step to a purchase at which it falls behind the market most."""
    return LA.search_funnel(Tables(spark, data_dir).query_performance_rows)


def campaign_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search terms that several campaigns of a product pay for, and which of them sells cheapest."""
    return LA.campaign_overlap(_current_terms(spark, data_dir))


def search_term_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search terms of broad and phrase campaigns to negate or to promote to exact keywords."""
    return LA.search_term_harvest(S.with_campaign_labels(_terms(spark, data_dir)), _current_terms(spark, data_dir))


def campaign_launch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """New campaigns for tracked keywords that nothing advertises, with their first bids."""
    t = Tables(spark, data_dir)
    return LA.campaign_launches(K.unadvertised_keywords(_latest_classes(spark, data_dir), t.search_term_report), t.search_term_report, t.keyword_research_rows)


def next_purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components to buy for products due for reorder, with quantities, suppliers and costs."""
    products = _products(spark, data_dir)
    return PO.next_purchases(_orders(spark, data_dir), products, PR.reorder_plan(products, AS_OF), AS_OF)


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the daily units forecast over each product's last four weeks, held out."""
    return P.forecast_accuracy(_business(spark, data_dir), _products(spark, data_dir))


def month_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How reports that came after a month's close changed its sales and ad spend."""
    t = Tables(spark, data_dir)
    amount = lambda c: F.coalesce(c, F.lit(0)).alias("amount")
    business = P.parse_business_report(t.business_report_days).select("seller_id", "asin", "date", amount("sales"), "received_at").distinct().drop("asin")
    ads = C.parse_campaign_report(t.campaign_report_days).select("seller_id", "campaign_name", "date", amount("spend"), "received_at").distinct().drop("campaign_name")
    return P.month_close_restatement(business, ads)


def competitor_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each seller's ads earned on the pages of the products on its competitor lists."""
    return MK.competitor_pages(MK.listed_products(Tables(spark, data_dir).competitor_list_lines), _current_terms(spark, data_dir))


def top_term_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sellers' products among the most-clicked ones of the market's top search terms."""
    t = Tables(spark, data_dir)
    tracked = K.latest_snapshot(_clean_tracker(spark, data_dir))
    return MK.top_term_positions(MK.top_term_records(t.top_search_term_lines), _products(spark, data_dir), tracked, t.search_term_report)


# ---------------------------------------------------------------- stream ingest over the stored tables

def _streamed(spark: SparkSession, data_dir: str, table: str, columns: list[str]) -> DataFrame:
    """The table as produced by its ingest stream, run once below the shared checkpoint folder."""
    from sellerlens.session import scratch_path
    from sellerlens.streaming.ingest import ingest_table

    return ingest_table(spark, data_dir, table, scratch_path(spark, f"{table}-stream")).select(*columns)


def campaign_report_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean daily campaign table built by the campaign-report stream."""
    return _streamed(spark, data_dir, "campaign_report_days", C.CLEAN_CAMPAIGN_COLUMNS)


def business_report_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean per-product daily sales table built by the business-report stream."""
    return _streamed(spark, data_dir, "business_report_days", P.BUSINESS_COLUMNS)


def order_lines_stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicated order lines with UTC timestamps built by the order-export stream."""
    from sellerlens.streaming.ingest import ORDER_LINE_COLUMNS

    return _streamed(spark, data_dir, "order_report_lines", ORDER_LINE_COLUMNS)
