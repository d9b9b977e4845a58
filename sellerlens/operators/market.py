"""A seller's place in the market: its products among the top search terms' most-clicked
ones, and its ads on the pages of competitors' products.  Both start from report files
kept as lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlens.functions.arith import ratio
from sellerlens.functions.parse import csv_fields, grouped_int_text, percent_number


def records_with_header(lines: DataFrame, file_key: list[str], header_line: int) -> DataFrame:
    """``file_key, line_number, fields, header`` of the lines below each file's header."""
    parsed = lines.where(F.col("line_number") >= header_line).select(*file_key, "line_number", csv_fields("line").alias("fields"))
    headers = parsed.where(F.col("line_number") == header_line).select(*file_key, F.transform("fields", F.trim).alias("header"))
    return parsed.where(F.col("line_number") > header_line).join(headers, file_key)


def field(name: str):
    """The record's field under this name; null if the header or the record lacks it."""
    return F.get("fields", F.nullif(F.array_position("header", F.lit(name)), F.lit(0)).cast("int") - 1)


def top_term_records(lines: DataFrame) -> DataFrame:
    """Records of top-search-terms files, whose header is the second line; ``complete`` if they have all its fields."""
    return records_with_header(lines, ["file_name"], 2).withColumn("complete", F.size("fields") == F.size("header"))


def top_term_positions(records: DataFrame, products: DataFrame, tracked: DataFrame, search_terms: DataFrame) -> DataFrame:
    """The products of ``products`` among the three most-clicked ones of each search term.

    ``tracked`` holds each product's tracked keywords.  Files that lack one of
    the columns give no rows.
    """
    column = lambda i, name: f"Top Clicked Product #{i}: {name}"
    needed = ["Reporting Date", "Search Term", "Search Frequency Rank", *(column(i, n) for i in (1, 2, 3) for n in ("ASIN", "Click Share", "Conversion Share"))]
    clicked = F.array(*(
        F.struct(F.lit(i).alias("position"), field(column(i, "ASIN")).alias("asin"), percent_number(field(column(i, "Click Share"))).alias("click_share_pct"),
                 percent_number(field(column(i, "Conversion Share"))).alias("conversion_share_pct"))
        for i in (1, 2, 3)
    ))
    found = records.where(F.col("complete") & (F.size(F.array_except(F.array(*map(F.lit, needed)), "header")) == 0)).select(
        "file_name", "line_number", F.try_to_date(field("Reporting Date")).alias("reporting_date"), field("Search Term").alias("search_term"),
        grouped_int_text(field("Search Frequency Rank")).alias("search_frequency_rank"), F.inline(clicked),
    )
    yes = F.lit(True)
    keywords = tracked.select("asin", F.col("keyword").alias("search_term"), yes.alias("tracked")).distinct()
    targets = search_terms.select("asin", F.col("targeting").alias("search_term"), yes.alias("advertised")).distinct()
    own = found.join(products.select("asin", "seller_id"), "asin").join(keywords, ["asin", "search_term"], "left").join(targets, ["asin", "search_term"], "left")
    return own.select(
        "file_name", "line_number", "position", "reporting_date", "search_term", "search_frequency_rank", "seller_id", "asin", "click_share_pct", "conversion_share_pct",
        F.coalesce("tracked", F.lit(False)).alias("is_tracked"), F.coalesce("advertised", F.lit(False)).alias("is_advertised"),
    )


def listed_products(lines: DataFrame) -> DataFrame:
    """``seller_id, file_name, product_code``: the products of each list, once each, in upper case."""
    code = F.upper(F.trim(field("ASIN"))).alias("product_code")
    return records_with_header(lines, ["seller_id", "file_name"], 1).select("seller_id", "file_name", code).where("product_code <> ''").distinct()


def competitor_pages(listed: DataFrame, current: DataFrame) -> DataFrame:
    """What a seller's ads earned on the page of each listed product; zeros where they never appeared.

    An ad was on a product's page when the customer's search term is its code.
    """
    ads = current.groupBy("seller_id", F.upper(F.trim("customer_search_term")).alias("product_code")).agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"), F.sum("spend").alias("spend"),
        F.sum("orders_7d").alias("orders"), F.sum("sales_7d").alias("sales"), F.lit(True).alias("reached"),
    )
    sums = ["impressions", "clicks", "spend", "orders", "sales"]
    return listed.join(ads, ["seller_id", "product_code"], "left").fillna(0, sums).fillna(False, ["reached"]).select(
        "seller_id", "file_name", "product_code", *sums, ratio("spend", "sales").alias("acos"), "reached"
    )
