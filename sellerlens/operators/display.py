"""Display orderings of the reports, each with a tie-break so the order is total.

Reports are shown most important first: campaigns and search terms by clicks, tracked
keywords by organic rank (unranked, rank 0, first), query weeks by query
score, keyword matches by market conversion, research phrases by search
volume and ledger entries newest first.  The order is applied once, at the
end, as a distributed range-partitioned sort; nothing is numbered per
seller, so a seller with a large share of the rows is never funnelled
into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Report -> (sort column, descending?).
ORDERINGS: dict[str, tuple[str, bool]] = {
    "campaigns": ("clicks", True),
    "search_terms": ("clicks", True),
    "tracked_keywords": ("organic_rank", False),
    "query_weeks": ("search_query_score", False),
    "keyword_matches": ("market_cvr_pct", True),
    "research_phrases": ("search_volume", True),
    "ledger": ("entry_date", True),
}


def display_rows(df: DataFrame, report: str, seller: Column, asin: Column, item: Column) -> DataFrame:
    """One report as uniform display rows: report, seller, asin, item, sort value and sort key."""
    col, desc = ORDERINGS[report]
    value = F.col(col)
    numeric = F.unix_date(value) if report == "ledger" else value.cast("double")
    return df.select(
        F.lit(report).alias("report"),
        seller.alias("seller_id"),
        asin.alias("asin"),
        item.alias("item"),
        value.cast("string").alias("sort_value"),
        (-numeric if desc else numeric).cast("double").alias("sort_key"),
    )
