"""Weekly search-term report: current rows, shares, summaries, labels and bids.

Uploads repeat and restate rows; ``current_search_terms`` keeps the latest
version of every report key.  The bid rule turns each aggregated search
term's cost per click, ACOS and traffic into a recommended new bid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.functions.arith import pct, ratio
from sellerlens.functions.labels import (
    BOOST,
    STAY_ON_TOP,
    campaign_objective,
    campaign_structure,
    campaign_target_acos,
)
from sellerlens.operators.common import attach_totals, latest_per_key

REPORT_KEY = ["seller_id", "report_start", "campaign_name", "targeting", "customer_search_term"]
TERM_KEY = ["seller_id", "asin", "campaign_name", "targeting", "customer_search_term"]

UPSERT_COLUMNS = [
    "seller_id", "asin", "report_start", "report_end", "campaign_name", "targeting",
    "customer_search_term", "match_type", "impressions", "clicks", "spend", "orders_7d",
    "units_7d", "sales_7d", "received_at",
]

# Bid rule labels and the traffic warnings attached to them.
ZERO_SALES_CUT = "zero_sales_cut"
ZERO_SALES_RAISE = "zero_sales_raise"
LOW_ACOS_RAISE = "low_acos_raise"
HIGH_ACOS_CUT = "high_acos_cut"
ZERO_SALES_GAP = "zero_sales_gap"
HOLD = "hold"
FLAG_ZERO_SALES = "High Traffic Zero Sales"
FLAG_HIGH_ACOS = "High Traffic High ACOS"


def current_search_terms(raw: DataFrame) -> DataFrame:
    """Latest version of each report key: greatest received_at, then clicks, spend, sales.

    Remaining columns break any further tie, so the result does not depend
    on the order or number of times uploads are merged.
    """
    return latest_per_key(
        raw,
        REPORT_KEY,
        ["received_at", "clicks", "spend", "sales_7d"],
        ties=["impressions", "orders_7d", "units_7d", "asin", "report_end", "match_type", "ad_group_name", "cpc"],
    )


def search_term_shares(current: DataFrame) -> DataFrame:
    """Each row's percent of its seller-week report's clicks, spend and sales."""
    report = ["seller_id", "report_start"]
    with_totals = attach_totals(
        current,
        report,
        {
            "_clicks": F.sum("clicks"),
            "_spend": F.sum("spend"),
            "_sales": F.sum("sales_7d"),
        },
    )
    return with_totals.select(
        *REPORT_KEY,
        "clicks",
        pct("clicks", "_clicks").alias("click_share_pct"),
        pct("spend", "_spend").alias("spend_share_pct"),
        pct("sales_7d", "_sales").alias("sales_share_pct"),
    )


def high_traffic_terms(shares: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Rows holding more than ``threshold`` percent of their report's clicks."""
    return shares.where(F.col("click_share_pct") > threshold).select(
        *REPORT_KEY, "clicks", "click_share_pct"
    )


def search_term_summary(current: DataFrame) -> DataFrame:
    """Per seller and week: row count, totals, mean CPC, CTR, CR (units as orders) and ACOS."""
    weekly = current.groupBy("seller_id", "report_start").agg(
        F.count(F.lit(1)).alias("terms"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("spend").alias("spend"),
        F.sum("units_7d").alias("orders"),
        F.sum("sales_7d").alias("sales"),
        F.avg("cpc").alias("mean_cpc"),
    )
    return weekly.select(
        "*",
        ratio("clicks", "impressions").alias("ctr"),
        ratio("orders", "clicks").alias("cr"),
        ratio("spend", "sales").alias("acos"),
    )


def report_range_audit(raw: DataFrame, requested_start: str, requested_end: str) -> DataFrame:
    """Per seller, whether its report covers the range; a report starting late is accepted."""
    spans = raw.groupBy("seller_id").agg(
        F.min("report_start").alias("first_start"), F.max("report_end").alias("last_end")
    )
    return spans.withColumn(
        "rejected",
        (F.col("first_start") < F.lit(requested_start).cast("date"))
        | (F.col("last_end") < F.lit(requested_end).cast("date")),
    )


def with_campaign_labels(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "campaign_structure": campaign_structure("campaign_name", "targeting"),
            "campaign_objective": campaign_objective("campaign_name"),
            "campaign_target_acos": campaign_target_acos("campaign_name"),
        }
    )


def campaign_labels(raw: DataFrame) -> DataFrame:
    """Structure, objective and target ACOS read from each distinct campaign name."""
    distinct = raw.select("seller_id", "campaign_name", "targeting").distinct()
    return with_campaign_labels(distinct)


def aggregate_terms(current: DataFrame, range_start: str | None = None, range_end: str | None = None) -> DataFrame:
    """One row per seller, asin, campaign, targeting and customer term, optionally within a range.

    ``click_share_pct`` is the term's percent of its seller's clicks in the
    same rows, so it is computed after the range filter.
    """
    rows = current
    if range_start is not None:
        rows = rows.where(F.col("report_start") >= F.lit(range_start).cast("date"))
    if range_end is not None:
        rows = rows.where(F.col("report_end") <= F.lit(range_end).cast("date"))
    terms = rows.groupBy(*TERM_KEY).agg(
        F.sum("clicks").alias("clicks"),
        F.sum("spend").alias("spend"),
        F.sum("units_7d").alias("units_7d"),
        F.sum("sales_7d").alias("sales_7d"),
        F.sum("orders_7d").alias("orders_7d"),
    )
    terms = attach_totals(terms, ["seller_id"], {"_seller_clicks": F.sum("clicks")})
    return terms.select(
        *TERM_KEY,
        "clicks",
        "spend",
        "units_7d",
        "sales_7d",
        "orders_7d",
        ratio("spend", "clicks").alias("cpc"),
        ratio("spend", "sales_7d").alias("acos"),
        pct("clicks", "_seller_clicks").alias("click_share_pct"),
    )


def bid_rule(
    clicks: Column,
    sales: Column,
    cpc: Column,
    acos: Column,
    target_acos_pct: Column,
    click_share_pct: Column,
    acos_target: float = 0.3,
    price: float = 39.99,
    discount: float = 0.05,
    high_traffic_pct: float = 5.0,
) -> tuple[Column, Column, Column]:
    """The bid rule as three typed columns: new bid, rule label, traffic flag.

    ``T`` is the campaign's own target ACOS (percent in its name) or
    ``acos_target``; ``A`` is the reported ACOS or 400 when missing; ``P`` is
    the net price.  First match wins.  A zero-sales term between the two click
    thresholds falls to the high-ACOS cut with ``A = 400``; that case is
    labelled ``zero_sales_gap`` so callers can tell it apart.
    """
    t = F.when(target_acos_pct == 0, F.lit(acos_target)).otherwise(target_acos_pct / 100.0)
    a = F.coalesce(acos, F.lit(400.0))
    p = price * (1.0 - discount)
    no_cpc = cpc.isNull() | (cpc == 0)
    no_sales = sales == 0
    tp_over_cpc = F.try_divide(t * p, cpc)
    label = (
        F.when(no_cpc, HOLD)
        .when(no_sales & (clicks > 1.2 * tp_over_cpc - 1), ZERO_SALES_CUT)
        .when(no_sales & (clicks < 0.75 * tp_over_cpc - 1), ZERO_SALES_RAISE)
        .when(a < t, LOW_ACOS_RAISE)
        .when(a > t, F.when(no_sales & acos.isNull(), ZERO_SALES_GAP).otherwise(HIGH_ACOS_CUT))
        .otherwise(HOLD)
    )
    new_bid = (
        F.when(label == ZERO_SALES_CUT, t * p / (clicks + 1))
        .when(label.isin(ZERO_SALES_RAISE, LOW_ACOS_RAISE), cpc * 1.1)
        .when(label.isin(HIGH_ACOS_CUT, ZERO_SALES_GAP), F.try_divide(t, a) * cpc)
    )
    high = click_share_pct >= high_traffic_pct
    flag = F.when(high & (label == ZERO_SALES_CUT), FLAG_ZERO_SALES).when(
        high & label.isin(HIGH_ACOS_CUT, ZERO_SALES_GAP), FLAG_HIGH_ACOS
    )
    return new_bid, label, flag


def optimize_bids(terms: DataFrame, acos_target: float = 0.3, price: float = 39.99, discount: float = 0.05) -> DataFrame:
    """Apply the bid rule to aggregated search terms (``aggregate_terms`` output)."""
    labelled = terms if "campaign_target_acos" in terms.columns else with_campaign_labels(terms)
    new_bid, label, flag = bid_rule(
        F.col("clicks"),
        F.col("sales_7d"),
        F.col("cpc"),
        F.col("acos"),
        F.col("campaign_target_acos"),
        F.col("click_share_pct"),
        acos_target=acos_target,
        price=price,
        discount=discount,
    )
    return labelled.withColumns({"bid_rule": label}).withColumns(
        {"new_bid": new_bid, "bid_flag": flag}
    )


def segment(objective: Column) -> Column:
    return F.when(objective == STAY_ON_TOP, "stay_on_top").when(objective == BOOST, "boost").otherwise("other")


def approx_distinct_search_terms(raw: DataFrame, lg_size: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct customer terms per seller and week, plus exact row count.

    These sketches grow with their terms up to ``2 ** lg_size`` cells, so the
    many weeks with few terms take little memory.  They skip empty text, hence
    the character before each term.
    """
    term = F.concat(F.lit("="), "customer_search_term")
    return raw.groupBy("seller_id", "report_start").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(term, F.lit(lg_size))).cast("double").alias("distinct_terms"),
        F.count(F.lit(1)).alias("exact_rows"),
    )


def search_term_cpc_quantiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile CPC per normalised targeting keyword."""
    rows = current.where((F.col("clicks") > 0) & F.col("cpc").isNotNull())
    q = rows.groupBy(F.lower(F.trim("targeting")).alias("targeting_lc")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("cpc", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select("targeting_lc", "rows", F.col("_q")[0].alias("cpc_p50"), F.col("_q")[1].alias("cpc_p90"))


PRODUCT_CODE = r"^[bB]0[0-9A-Za-z]{8}$"


def weekly_product_ads(current: DataFrame) -> DataFrame:
    """Ad totals per seller, product and report week, from current search-term rows."""
    return current.groupBy("seller_id", "asin", F.col("report_start").alias("week_start")).agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("spend").alias("ad_spend"),
        F.sum("units_7d").alias("ad_orders"),
        F.sum("sales_7d").alias("ad_sales"),
    )


def word_results(current: DataFrame) -> DataFrame:
    """Ad results per seller and word of the customers' search terms; a row counts in full for each of its words."""
    words = F.array_distinct(F.filter(F.split(F.lower("customer_search_term"), " "), lambda w: w != ""))
    rows = current.select("seller_id", F.explode(words).alias("word"), "clicks", "spend", "orders_7d", "sales_7d")
    return rows.groupBy("seller_id", "word").agg(
        F.count("*").alias("rows"),
        F.sum("clicks").alias("clicks"),
        F.sum("spend").alias("spend"),
        F.sum("orders_7d").alias("orders"),
        F.sum("sales_7d").alias("sales"),
        F.sum(F.when(F.col("sales_7d") == 0, F.col("spend")).otherwise(0.0)).alias("zero_sales_spend"),
    ).withColumn("acos", F.try_divide("spend", "sales"))


def weekly_term_sketches(rows: DataFrame, lg_size: int = 16) -> DataFrame:
    """One sketch of the different search terms per seller and report week."""
    return rows.groupBy("seller_id", "report_start").agg(F.hll_sketch_agg("customer_search_term", F.lit(lg_size)).alias("terms"))


def distinct_terms_any_range(sketches: DataFrame, weeks: Sequence[int] = (4, 13, 52)) -> DataFrame:
    """Per seller, the different search terms of the last so many weeks up to each of its weeks.

    Works from the weekly sketches alone; a term of several weeks counts once.
    """
    day = F.datediff("report_start", F.lit("1970-01-01").cast("date"))
    rows = sketches.withColumn("day", day)
    span = lambda n: Window.partitionBy("seller_id").orderBy("day").rangeBetween(1 - 7 * n, 0)
    ranges = [
        F.struct(F.lit(n).alias("weeks"), F.hll_sketch_estimate(F.hll_union_agg("terms").over(span(n))).cast("double").alias("distinct_terms"), F.count("*").over(span(n)).alias("weeks_with_data"))
        for n in weeks
    ]
    return rows.select("seller_id", F.col("report_start").alias("range_end"), F.array(*ranges).alias("ranges")).select("seller_id", "range_end", F.inline("ranges"))
