"""Daily campaign report: parsing, deduplication and daily roll-ups.

The campaign report has one row per seller, campaign and day, with money
and percentages kept as report text and re-uploads repeated verbatim.
``parse_campaign_report`` types every field once; everything downstream
works on the parsed, deduplicated table from ``clean_campaign_report``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlens.functions.arith import pct, ratio
from sellerlens.functions.parse import (
    CAMPAIGN_DATE_FORMAT,
    MONEY,
    money,
    money_ok,
    parse_date,
    percent_number,
)
from sellerlens.operators.common import one_per_key

CAMPAIGN_KEY = ["seller_id", "campaign_name", "date"]

CLEAN_CAMPAIGN_COLUMNS = [
    "seller_id", "campaign_name", "date", "start_date", "end_date", "portfolio_name",
    "campaign_status", "targeting_type", "budget", "impressions", "clicks", "spend", "cpc",
    "orders_7d", "sales_7d", "ctr_pct", "acos_pct", "gross_impressions",
    "invalid_impressions", "gross_clicks", "invalid_clicks",
]


def _parses():
    return (
        parse_date("report_date", CAMPAIGN_DATE_FORMAT).isNotNull()
        & money_ok("budget")
        & money_ok("spend")
        & money_ok("cpc")
        & money_ok("sales_7d")
    )


def parse_campaign_report(raw: DataFrame) -> DataFrame:
    """Typed campaign rows plus ``parse_ok``: false when the date or any money text fails."""
    return raw.select(
        "seller_id",
        "campaign_name",
        parse_date("report_date", CAMPAIGN_DATE_FORMAT).alias("date"),
        parse_date("campaign_start_date", CAMPAIGN_DATE_FORMAT).alias("start_date"),
        parse_date("campaign_end_date", CAMPAIGN_DATE_FORMAT).alias("end_date"),
        "portfolio_name",
        "campaign_status",
        "targeting_type",
        money("budget").alias("budget"),
        "impressions",
        "clicks",
        money("spend").alias("spend"),
        money("cpc").alias("cpc"),
        "orders_7d",
        money("sales_7d").alias("sales_7d"),
        percent_number("ctr").alias("ctr_pct"),
        percent_number("acos").alias("acos_pct"),
        "gross_impressions",
        "invalid_impressions",
        "gross_clicks",
        "invalid_clicks",
        "received_at",
        _parses().alias("parse_ok"),
    )


def clean_campaign_report(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Parsed rows that parse, one per seller, campaign and day (re-uploads are copies).

    With ``columns`` only these and the key are kept, and only they are shuffled.
    """
    kept = CLEAN_CAMPAIGN_COLUMNS if columns is None else list(dict.fromkeys([*CAMPAIGN_KEY, *columns]))
    parsed = parse_campaign_report(raw).where("parse_ok").select(*kept)
    return one_per_key(parsed, CAMPAIGN_KEY)


def campaign_quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows whose date or money text does not parse, kept as they arrived."""
    return raw.where(~_parses())


def daily_ad_kpis(clean: DataFrame, tax: float = 0.23) -> DataFrame:
    """Per seller and day: summed campaign measures, CTR %, CPC, CR %, ACOS %, also on taxed spend."""
    daily = clean.groupBy("seller_id", "date").agg(
        F.sum("budget").cast(MONEY).alias("budget"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("spend").cast(MONEY).alias("spend"),
        F.sum("orders_7d").alias("orders"),
        F.sum("sales_7d").cast(MONEY).alias("sales"),
    )
    spend_taxed = F.col("spend").cast("double") * (1.0 + tax)
    return daily.select(
        "seller_id", "date", "budget", "impressions", "clicks", "spend", "orders", "sales",
        pct("clicks", "impressions").alias("ctr_pct"),
        ratio("spend", "clicks").alias("cpc"),
        pct("orders", "clicks").alias("cr_pct"),
        pct("spend", "sales").alias("acos_pct"),
        spend_taxed.alias("spend_taxed"),
        ratio(spend_taxed, "clicks").alias("cpc_taxed"),
        pct(spend_taxed, "sales").alias("acos_pct_taxed"),
    )


def traffic_validity(clean: DataFrame) -> DataFrame:
    """Per seller and day: gross, valid and invalid traffic with validity fractions."""
    daily = clean.groupBy("seller_id", "date").agg(
        F.sum("gross_impressions").alias("gross_impressions"),
        F.sum("impressions").alias("valid_impressions"),
        F.sum("invalid_impressions").alias("invalid_impressions"),
        F.sum("gross_clicks").alias("gross_clicks"),
        F.sum("clicks").alias("valid_clicks"),
        F.sum("invalid_clicks").alias("invalid_clicks"),
    )
    return daily.select(
        "*",
        ratio("valid_impressions", "gross_impressions").alias("valid_impression_rate"),
        ratio("valid_clicks", "gross_clicks").alias("valid_click_rate"),
        ratio("valid_clicks", "valid_impressions").alias("valid_ctr"),
    )


def campaign_daily_rollup(clean: DataFrame) -> DataFrame:
    """Per seller, day, portfolio (NULL is its own group) and campaign: impressions, clicks, mean CPC."""
    return clean.groupBy("seller_id", "date", "portfolio_name", "campaign_name").agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.avg(F.col("cpc").cast("double")).alias("mean_cpc"),
    )


def portfolio_daily_rollup(clean: DataFrame, portfolio: str | None = None) -> DataFrame:
    """Per seller, portfolio and day: traffic, spend and sales, mean CPC and CTR %.

    With ``portfolio`` only that portfolio is reported; the filter is on a
    raw column, so Catalyst pushes it into the Parquet scan.
    """
    rows = clean.where(F.col("portfolio_name").isNotNull())
    if portfolio is not None:
        rows = rows.where(F.col("portfolio_name") == portfolio)
    daily = (
        rows
        .groupBy("seller_id", "portfolio_name", "date")
        .agg(
            F.sum("impressions").alias("impressions"),
            F.sum("clicks").alias("clicks"),
            F.sum("spend").cast(MONEY).alias("spend"),
            F.sum("sales_7d").cast(MONEY).alias("sales"),
            F.avg(F.col("cpc").cast("double")).alias("mean_cpc"),
        )
    )
    return daily.withColumn("ctr_pct", pct("clicks", "impressions"))


def active_campaigns(clean: DataFrame) -> DataFrame:
    """Campaigns ENABLED on each seller's latest report day, with the seller's count."""
    latest = clean.groupBy("seller_id").agg(F.max("date").alias("latest_date"))
    enabled = (
        clean.join(latest, "seller_id")
        .where((F.col("date") == F.col("latest_date")) & (F.col("campaign_status") == "ENABLED"))
        .select("seller_id", "campaign_name", "latest_date")
    )
    counts = enabled.groupBy("seller_id").agg(F.count(F.lit(1)).alias("enabled_count"))
    return enabled.join(counts, "seller_id").select(
        "seller_id", "campaign_name", "latest_date", "enabled_count"
    )


def campaign_kpi_series(clean: DataFrame) -> DataFrame:
    """Each campaign's daily CTR, CR and ACOS as fractions, in seller, campaign, date order."""
    return clean.select(
        "seller_id",
        "campaign_name",
        "date",
        "impressions",
        "clicks",
        "spend",
        F.col("orders_7d").alias("orders"),
        F.col("sales_7d").alias("sales"),
        ratio("clicks", "impressions").alias("ctr"),
        ratio("orders_7d", "clicks").alias("cr"),
        ratio("spend", "sales_7d").alias("acos"),
    ).orderBy("seller_id", "campaign_name", "date")


def budget_utilisation(daily: DataFrame) -> DataFrame:
    """Per seller and day, spend as a percent of all budgets, and the campaigns that spent theirs."""
    budget, spend = F.coalesce("budget", F.lit(0)), F.coalesce("spend", F.lit(0))
    capped = (budget > 0) & (spend >= budget)
    totals = daily.groupBy("seller_id", "date").agg(
        F.count("*").alias("campaigns"),
        F.sum(budget).cast("decimal(18,2)").alias("budget"),
        F.sum(spend).cast("decimal(18,2)").alias("spend"),
        F.sort_array(F.collect_list(F.when(capped, F.col("campaign_name")))).alias("capped_names"),
    )
    share = F.try_divide(F.col("spend").cast("double") * 100.0, F.col("budget").cast("double"))
    return totals.select("seller_id", "date", "campaigns", "budget", "spend", share.alias("utilisation_pct"), F.size("capped_names").cast("bigint").alias("capped_campaigns"), "capped_names")


def report_levels(rows: DataFrame) -> DataFrame:
    """Ad totals per seller, portfolio, campaign and day, all from one pass over the rows.

    Columns by which a level does not group are null; a missing portfolio is a
    group of its own at the levels that group by it.
    """
    sets = [["seller_id"], ["seller_id", "portfolio_name"], ["seller_id", "portfolio_name", "campaign_name"], ["seller_id", "date"]]
    total = lambda c, kind: F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c.removesuffix("_7d"))
    sums = rows.groupingSets(sets, "seller_id", "portfolio_name", "campaign_name", "date").agg(
        F.grouping_id().alias("missing"), total("impressions", "bigint"), total("clicks", "bigint"), total("spend", MONEY), total("orders_7d", "bigint"), total("sales_7d", MONEY)
    )
    level = F.when(F.col("missing") == 0b0111, "seller").when(F.col("missing") == 0b0011, "portfolio").when(F.col("missing") == 0b0001, "campaign").otherwise("day")
    return sums.select(
        level.alias("level"), "seller_id", "portfolio_name", "campaign_name", "date", "impressions", "clicks", "spend", "orders", "sales",
        ratio("spend", "clicks").alias("cpc"), pct("spend", "sales").alias("acos_pct"),
    )
