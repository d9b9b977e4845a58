"""Readers for report files as sellers download them, and JSON record files.

Marketplace and keyword-tool exports are CSV or TSV with their own
quirks: a byte-order mark before the header, headers with trailing spaces
or dots, one extra trailing field on every data row, a metadata line above
the header, Latin-1 encoding.  Each reader returns a DataFrame whose
columns carry the same snake_case names as the stored tables, so every
operator in ``sellerlens.operators`` works on either.  All readers are
plain ``spark.read`` calls; values stay text until the operators parse
them, exactly as in the stored tables.
"""

from __future__ import annotations

import csv
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Daily campaign report: report header -> column.
CAMPAIGN_REPORT_HEADERS = {
    "Date": "report_date",
    "Start Date": "campaign_start_date",
    "End Date": "campaign_end_date",
    "Portfolio name": "portfolio_name",
    "Campaign Type": "campaign_type",
    "Campaign Name": "campaign_name",
    "Status": "campaign_status",
    "Currency": "currency",
    "Budget": "budget",
    "Targeting Type": "targeting_type",
    "Bidding strategy": "bidding_strategy",
    "Impressions": "impressions",
    "Clicks": "clicks",
    "Click-Thru Rate (CTR)": "ctr",
    "Spend": "spend",
    "Cost Per Click (CPC)": "cpc",
    "7 Day Total Orders (#)": "orders_7d",
    "Total Advertising Cost of Sales (ACOS)": "acos",
    "Total Return on Advertising Spend (ROAS)": "roas",
    "7 Day Total Sales": "sales_7d",
    "Gross Impressions": "gross_impressions",
    "Invalid Impressions": "invalid_impressions",
    "Gross Clicks": "gross_clicks",
    "Invalid Clicks": "invalid_clicks",
}

# Weekly search-term report: header -> column.
SEARCH_TERM_HEADERS = {
    "Start Date": "report_start",
    "End Date": "report_end",
    "Portfolio name": "portfolio_name",
    "Campaign Name": "campaign_name",
    "Ad Group Name": "ad_group_name",
    "Match Type": "match_type",
    "Targeting": "targeting",
    "Customer Search Term": "customer_search_term",
    "Impressions": "impressions",
    "Clicks": "clicks",
    "Click-Thru Rate (CTR)": "ctr",
    "Cost Per Click (CPC)": "cpc",
    "Spend": "spend",
    "7 Day Total Sales": "sales_7d",
    "Total Advertising Cost of Sales (ACOS)": "acos",
    "7 Day Total Orders (#)": "orders_7d",
    "7 Day Total Units (#)": "units_7d",
    "7 Day Conversion Rate": "conversion_rate_7d",
}

# Keyword-tracker export: header -> column.
TRACKER_HEADERS = {
    "ASIN": "asin",
    "Keyword": "keyword",
    "Search Volume": "search_volume",
    "CPR": "cpr",
    "Competing Products": "competing_products",
    "Organic Rank": "organic_rank",
    "Relative Rank": "relative_rank",
    "Average Rank": "average_rank",
    "Ranking Asins": "ranking_asins",
    "Sponsored Position": "sponsored_position",
    "Marketplace": "marketplace",
    "Date Last Updated": "date_last_updated",
}

# Search-query performance report: header -> column (the columns the reports use).
QUERY_PERFORMANCE_HEADERS = {
    "Search Query": "search_query",
    "Search Query Score": "search_query_score",
    "Search Query Volume": "search_query_volume",
    "Impressions: Total Count": "impressions_total",
    "Impressions: ASIN Count": "impressions_asin",
    "Impressions: ASIN Share %": "impressions_asin_share_pct",
    "Clicks: Total Count": "clicks_total",
    "Clicks: ASIN Count": "clicks_asin",
    "Clicks: ASIN Share %": "clicks_asin_share_pct",
    "Clicks: Price (Median)": "clicks_price_median",
    "Cart Adds: Total Count": "cart_adds_total",
    "Cart Adds: ASIN Count": "cart_adds_asin",
    "Purchases: Total Count": "purchases_total",
    "Purchases: ASIN Count": "purchases_asin",
    "Purchases: ASIN Share %": "purchases_asin_share_pct",
    "Purchases: Price (Median)": "purchases_price_median",
    "Purchases: Same Day Shipping Speed": "purchases_same_day_shipping",
    "Reporting Date": "reporting_date",
}

# Keyword-research exports (competitor keywords and keyword ideas): header -> column.
RESEARCH_HEADERS = {
    "Keyword Phrase": "keyword_phrase",
    "Search Volume": "search_volume",
    "Search Volume Trend": "search_volume_trend",
    "CPR": "cpr",
    "Position (Rank)": "position_rank",
    "Magnet IQ Score": "iq_score",
    "Competing Products": "competing_products",
    "Sponsored ASINs": "sponsored_asins",
    "H10 PPC Sugg. Bid": "sugg_bid",
    "H10 PPC Sugg. Min Bid": "sugg_min_bid",
    "H10 PPC Sugg. Max Bid": "sugg_max_bid",
}

# Daily business report: header -> column.
BUSINESS_HEADERS = {
    "Date": "report_date",
    "ASIN": "asin",
    "(Child) ASIN": "asin",
    "Ordered Product Sales": "ordered_product_sales",
    "Units Ordered": "units_ordered",
    "Total Order Items": "total_order_items",
    "Sessions - Total": "sessions_total",
    "Average Sales per Order Item": "average_sales_per_order_item",
    "Average Selling Price": "average_selling_price",
}

# Campaign-manager list: header -> column.
CAMPAIGN_LIST_HEADERS = {
    "State": "state",
    "Campaigns": "campaign_name",
    "Status": "status",
    "Type": "campaign_type",
    "Targeting": "targeting",
    "Campaign bidding strategy": "bidding_strategy",
    "Start date": "start_date",
    "End date": "end_date",
    "Portfolio": "portfolio_name",
    "Budget(USD)": "budget",
    "Impressions": "impressions",
    "Clicks": "clicks",
    "CTR": "ctr",
    "Spend(USD)": "spend",
    "CPC(USD)": "cpc",
    "Orders": "orders",
    "Sales(USD)": "sales",
    "ACOS": "acos",
    "ROAS": "roas",
}

# County lookup TSV: header -> column.
STATE_HEADERS = {"StateName": "state_name", "StateAbbr": "state_abbr", "CountyFIPS": "county_fips", "CountyName": "county_name"}

BOM = "﻿"


def _rename(df: DataFrame, mapping: dict[str, str], keep_unknown: bool = False) -> DataFrame:
    """Rename report headers (trimmed, byte-order mark removed) to column names."""
    cols = []
    for c in df.columns:
        clean = c.replace(BOM, "").strip()
        if clean in mapping:
            cols.append(F.col(f"`{c}`").alias(mapping[clean]))
        elif keep_unknown:
            cols.append(F.col(f"`{c}`").alias(clean.lower().replace(" ", "_").replace("-", "_")))
    return df.select(*cols)


def _csv(spark: SparkSession, path: str | list[str], sep: str = ",", encoding: str = "UTF-8") -> DataFrame:
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("mode", "PERMISSIVE")
        .option("escape", '"')  # reports double a quote inside a field
        .option("inferSchema", False)
        .option("multiLine", False)
        .csv(path)
    )


def _with_file(df: DataFrame) -> DataFrame:
    return df.withColumn("source_file", F.col("_metadata.file_path"))


def _received_at() -> "F.Column":
    """Upload time of a report file: its modification time."""
    return F.col("_metadata.file_modification_time").cast("timestamp_ntz")


def read_campaign_report_csv(spark: SparkSession, path: str | list[str], seller_id: str | None = None) -> DataFrame:
    """Daily campaign report CSV; counts as numbers, money and percent text as in the stored table.

    Traffic-validity columns absent from a plain report are NULL; the
    upload time is the file's modification time.
    """
    base = _csv(spark, path)
    df = _rename(base.withColumn("_received_at", _received_at()), {**CAMPAIGN_REPORT_HEADERS, "_received_at": "received_at"})
    longs = ["impressions", "clicks", "orders_7d", "gross_impressions", "invalid_impressions", "gross_clicks", "invalid_clicks"]
    for c in longs:
        df = df.withColumn(c, F.translate(c, ",", "").try_cast("bigint") if c in df.columns else F.lit(None).cast("bigint"))
    df = df.withColumn("roas", F.col("roas").try_cast("double") if "roas" in df.columns else F.lit(None).cast("double"))
    return df.withColumn("seller_id", F.lit(seller_id).cast("string"))


def read_business_report_csv(spark: SparkSession, path: str | list[str], seller_id: str | None = None, asin: str | None = None) -> DataFrame:
    """Daily business report CSV with stored-table column names; upload time from the file.

    A report of the whole account has no product column; its rows get ``asin``.
    """
    base = _csv(spark, path)
    df = _rename(base.withColumn("_received_at", _received_at()), {**BUSINESS_HEADERS, "_received_at": "received_at"})
    for c in ("units_ordered", "total_order_items", "sessions_total"):
        if c in df.columns:
            df = df.withColumn(c, F.translate(c, ",", "").try_cast("bigint"))
    if "asin" not in df.columns:
        df = df.withColumn("asin", F.lit(asin).cast("string"))
    missing = {"sessions_total": "bigint", "average_sales_per_order_item": "string", "average_selling_price": "string"}
    df = df.withColumns({c: F.lit(None).cast(kind) for c, kind in missing.items() if c not in df.columns})
    return df.withColumn("seller_id", F.lit(seller_id).cast("string"))


def read_search_term_report_csv(
    spark: SparkSession,
    path: str | list[str],
    seller_id: str | None = None,
    asin: str | None = None,
    date_format: str = "MMM d, yyyy",
) -> DataFrame:
    """Weekly search-term report CSV in the stored table's shape.

    Money text becomes double and percent text (``0.22%``) a fraction, the
    form the bid rule expects; a blank ACOS (no sales) stays NULL.
    """
    from sellerlens.functions.parse import money, percent_number

    base = _csv(spark, path)
    df = _rename(base.withColumn("_received_at", _received_at()), {**SEARCH_TERM_HEADERS, "_received_at": "received_at"})
    out = df.withColumns(
        {
            "seller_id": F.lit(seller_id).cast("string"),
            "asin": F.lit(asin).cast("string"),
            "report_start": F.coalesce(F.try_to_date("report_start", date_format), F.try_to_date("report_start")),
            "report_end": F.coalesce(F.try_to_date("report_end", date_format), F.try_to_date("report_end")),
        }
    )
    for c in ("impressions", "clicks", "orders_7d", "units_7d"):
        if c in out.columns:
            out = out.withColumn(c, F.translate(c, ",", "").try_cast("bigint"))
    for c in ("spend", "cpc", "sales_7d"):
        if c in out.columns:
            out = out.withColumn(c, money(c).cast("double"))
    for c in ("ctr", "acos", "conversion_rate_7d"):
        if c in out.columns:
            out = out.withColumn(c, percent_number(c) / 100.0)
    return out


def read_campaign_list_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Campaign-manager CSV; start and end dates parsed from ``M/d/yy``."""
    df = _rename(_csv(spark, path), CAMPAIGN_LIST_HEADERS)
    return df.withColumns(
        {
            "start_date": F.try_to_date("start_date", "M/d/yy"),
            "end_date": F.try_to_date("end_date", "M/d/yy"),
            "impressions": F.col("impressions").try_cast("bigint"),
            "clicks": F.col("clicks").try_cast("bigint"),
            "orders": F.col("orders").try_cast("bigint"),
            "budget": F.col("budget").try_cast("double"),
            "spend": F.col("spend").try_cast("double"),
            "sales": F.col("sales").try_cast("double"),
        }
    )


def enabled_campaigns(campaign_list: DataFrame) -> DataFrame:
    """Campaigns whose state is ENABLED, most clicks first."""
    return campaign_list.where(F.col("state") == "ENABLED").orderBy(F.col("clicks").desc_nulls_last(), "campaign_name")


def read_keyword_tracker_csv(spark: SparkSession, path: str | list[str], seller_id: str | None = None) -> DataFrame:
    """Tracker export; every data row has one field more than the header.

    Read in PERMISSIVE mode, which drops the extra empty field (DROPMALFORMED
    would drop the whole row).  The product and the snapshot date come from
    the file name (``...-<ASIN>-<yyyy-MM-dd>.csv``) when present.
    """
    df = _with_file(_rename(_csv(spark, path), TRACKER_HEADERS))
    name_date = F.regexp_extract("source_file", r"(\d{4}-\d{2}-\d{2})\.csv$", 1)
    return df.withColumns(
        {
            "seller_id": F.lit(seller_id),
            "average_rank": F.col("average_rank").try_cast("bigint"),
            "date_last_updated": F.try_to_timestamp("date_last_updated"),
            "snapshot_date": F.coalesce(
                F.try_to_date(F.when(name_date != "", name_date)), F.to_date(F.try_to_timestamp("date_last_updated"))
            ),
        }
    ).drop("source_file")


def parse_preamble_report(lines: DataFrame, names: dict[str, str] | None = None, marker: str = "Reporting Date") -> DataFrame:
    """Rows of reports with a metadata line above the header, from ``lines(source_file, value)`` in any order.

    A file's header is the line that has the field ``marker``, so files may
    have their columns in different orders.  Fields pass through as text,
    renamed by ``names``; the metadata (``key=["value"]``) becomes a map.

    The few different headers are read first.  They give the number of fields,
    and each record is then parsed once.
    """
    lines = lines.withColumn("value", F.regexp_replace("value", "^" + BOM, ""))
    is_meta = F.col("value").rlike(r'^[^,"]+=\[')
    is_header = ~is_meta & F.col("value").rlike(rf'(^|,)\s*"?\s*{re.escape(marker)}\s*"?\s*(,|$)')
    headers = [(r.value, [c.strip() for c in next(csv.reader([r.value]))]) for r in lines.where(is_header).select("value").distinct().collect()]
    columns = sorted({c for _, header in headers for c in header if c})
    width = max((len(header) for _, header in headers), default=1)

    known = lines.sparkSession.createDataFrame(headers, "value string, header array<string>")
    files = lines.where(is_header).join(known, "value").select("source_file", "header").dropDuplicates(["source_file"])
    pair = r'([^,=\[\]"]+)=\["([^"]*)"\]'
    metadata = F.map_from_arrays(F.regexp_extract_all("value", F.lit(pair), F.lit(1)), F.regexp_extract_all("value", F.lit(pair), F.lit(2)))
    files = files.join(lines.where(is_meta).select("source_file", metadata.alias("metadata")), "source_file", "left")

    record = F.from_csv("value", ", ".join(f"c{i} string" for i in range(width)), {"escape": '"'})
    records = lines.where(~is_meta & ~is_header & (F.trim("value") != "")).select("source_file", record.alias("r"))
    cells = records.select("source_file", F.array(*(F.col(f"r.c{i}") for i in range(width))).alias("cells")).join(files, "source_file")
    field = lambda c: F.get("cells", F.array_position("header", F.lit(c)).cast("int") - 1)
    return cells.select("source_file", *(field(c).alias((names or {}).get(c, c)) for c in columns), "metadata")


def read_preamble_report(spark: SparkSession, path: str, names: dict[str, str] | None = None) -> DataFrame:
    """The rows of report files with a metadata line above the header; see ``parse_preamble_report``."""
    return parse_preamble_report(spark.read.text(path).select("value", F.col("_metadata.file_path").alias("source_file")), names)


def read_query_performance_csv(spark: SparkSession, path: str, seller_id: str | None = None) -> DataFrame:
    """Search-query performance CSV; the product comes from the file's metadata line."""
    df = read_preamble_report(spark, path, QUERY_PERFORMANCE_HEADERS)
    asin = F.col("metadata")["ASIN or Product"]
    longs = [
        "search_query_score", "search_query_volume", "impressions_total", "impressions_asin", "clicks_total",
        "clicks_asin", "cart_adds_total", "cart_adds_asin", "purchases_total", "purchases_asin",
        "purchases_same_day_shipping",
    ]
    doubles = [
        "impressions_asin_share_pct", "clicks_asin_share_pct", "purchases_asin_share_pct", "clicks_price_median",
        "purchases_price_median",
    ]
    cols = [F.lit(seller_id).cast("string").alias("seller_id"), asin.alias("asin"),
            F.try_to_date("reporting_date").alias("reporting_date"), F.col("search_query")]
    cols += [F.col(c).try_cast("bigint").alias(c) for c in longs if c in df.columns]
    cols += [F.col(c).try_cast("double").alias(c) for c in doubles if c in df.columns]
    return df.select(*cols)


def read_top_search_terms_csv(spark: SparkSession, path: str) -> DataFrame:
    """Top-search-terms report: same two-line head; rows pass through unchanged as text."""
    return read_preamble_report(spark, path)


def read_research_csv(spark: SparkSession, path: str | list[str], tool: str, seller_id: str | None = None,
                      asin: str | None = None) -> DataFrame:
    """Keyword-research export (``cerebro`` competitor keywords or ``magnet`` ideas) as stored-table columns.

    The export date comes from a ``yyyy-MM-dd`` in the file name.  Headers
    with dots are matched by their text, and unnamed trailing columns are
    dropped.
    """
    df = _with_file(_rename(_csv(spark, path), RESEARCH_HEADERS))
    d = F.regexp_extract("source_file", r"(\d{4}-\d{2}-\d{2})", 1)
    out = df.withColumns(
        {
            "seller_id": F.lit(seller_id).cast("string"),
            "asin": F.lit(asin).cast("string"),
            "tool": F.lit(tool),
            "export_date": F.try_to_date(F.when(d != "", d)),
        }
    )
    for c in ("cpr", "sponsored_asins"):
        if c in out.columns:
            out = out.withColumn(c, F.translate(c, ",", "").try_cast("bigint"))
    for c in ("sugg_bid", "sugg_min_bid", "sugg_max_bid"):
        if c in out.columns:
            out = out.withColumn(c, F.col(c).try_cast("double"))
    return out.drop("source_file")


def read_order_lines_tsv(spark: SparkSession, path: str | list[str], shipped_only: bool = False) -> DataFrame:
    """Order export TSV with dashed headers renamed to snake_case; optionally shipped lines only."""
    df = _csv(spark, path, sep="\t")
    df = df.select(*[F.col(f"`{c}`").alias(c.replace(BOM, "").strip().replace("-", "_")) for c in df.columns])
    for c in ("quantity",):
        if c in df.columns:
            df = df.withColumn(c, F.col(c).try_cast("bigint"))
    for c in ("item_price", "item_tax", "shipping_price", "item_promotion_discount"):
        if c in df.columns:
            df = df.withColumn(c, F.col(c).try_cast("double"))
    if shipped_only:
        df = df.where(F.col("order_status") == "Shipped")
    return df


def read_state_counties_tsv(spark: SparkSession, path: str) -> DataFrame:
    """County lookup TSV in Latin-1; every column stays text so FIPS codes keep leading zeros."""
    return _rename(_csv(spark, path, sep="\t", encoding="ISO-8859-1"), STATE_HEADERS)


def competitor_lists(spark: SparkSession, paths: list[str], asin_column: str = "ASIN") -> DataFrame:
    """Competitor product lists, one CSV per list: (list, asin) rows; the list is the file name."""
    df = _with_file(_csv(spark, paths))
    name = F.regexp_extract("source_file", r"([^/]+?)(\.csv)?$", 1)
    return df.select(name.alias("list"), F.col(f"`{asin_column}`").alias("asin"))


def competitor_lists_from_lines(lines: DataFrame) -> DataFrame:
    """``list, asin`` from stored list files (``seller_id, file_name, line_number, line``), each product once a list.

    A list is named ``seller/file``; codes are compared in upper case without spaces.
    """
    record = F.from_csv("line", "asin string, title string, price string, rating string", {"escape": '"'})
    name = F.concat_ws("/", "seller_id", F.regexp_replace("file_name", r"\.csv$", ""))
    codes = lines.where("line_number > 1").select(name.alias("list"), F.upper(F.trim(record["asin"])).alias("asin"))
    return codes.where("asin <> ''").distinct()


def list_sizes(lists: DataFrame) -> DataFrame:
    return lists.groupBy("list").agg(F.count(F.lit(1)).alias("products"))


def export_list(lists: DataFrame, name: str, path: str) -> None:
    lists.where(F.col("list") == name).select("asin").write.option("header", True).csv(path)
