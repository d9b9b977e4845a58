"""Keyword-research exports: competitor keywords and keyword ideas.

Two research tools export phrase lists: competitor keywords (with the
product's organic position for each phrase) and keyword ideas (with an IQ
score and the number of competing products).  Numbers arrive as text with
thousands separators, ``>`` caps and ``-`` for unknown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.functions import labels as L
from sellerlens.functions.parse import grouped_int_text, int_text
from sellerlens.operators.common import one_per_key

COMPETITOR_TOOL = "cerebro"
IDEAS_TOOL = "magnet"
EXPORT_KEY = ["seller_id", "export_date", "keyword_phrase"]


def clean_competitor_keywords(raw: DataFrame, search_volume_min: int = 1) -> DataFrame:
    """Competitor phrases with parsed volume and position, classified like tracked keywords."""
    rows = raw.where(F.col("tool") == COMPETITOR_TOOL)
    typed = rows.select(
        "seller_id",
        "asin",
        "export_date",
        "keyword_phrase",
        F.coalesce(grouped_int_text("search_volume"), F.lit(0)).alias("search_volume"),
        F.coalesce(int_text("position_rank"), F.lit(0)).alias("position_rank"),
        "cpr",
        "sugg_bid",
        "sugg_min_bid",
        "sugg_max_bid",
    )
    typed = one_per_key(typed, EXPORT_KEY).where(F.col("search_volume") > search_volume_min)
    return typed.withColumns(
        {
            "volume_class": L.volume_class("search_volume"),
            "rank_class": L.rank_class("position_rank"),
            "recommended_structure": L.recommended_structure("search_volume"),
        }
    ).withColumn(
        "recommended_objective", L.recommended_objective("recommended_structure", "rank_class")
    )


def keyword_ideas(raw: DataFrame) -> DataFrame:
    """Keyword-idea phrases with parsed volume, competing products and IQ score."""
    rows = raw.where(F.col("tool") == IDEAS_TOOL)
    ideas = rows.select(
        "seller_id",
        "asin",
        "export_date",
        "keyword_phrase",
        grouped_int_text("search_volume").alias("search_volume"),
        grouped_int_text("competing_products", ",>").alias("competing_products"),
        grouped_int_text("iq_score").alias("iq_score"),
    )
    return one_per_key(ideas, EXPORT_KEY)


def keyword_idea_bands(ideas: DataFrame, low_max: int = 250, high_min: int = 4000) -> DataFrame:
    """Count ideas per export in low (<= 250), middle and high (>= 4000) volume bands."""
    sv = F.col("search_volume")
    band = F.when(sv <= low_max, "low").when(sv >= high_min, "high").otherwise("middle")
    return (
        ideas.where(sv.isNotNull())
        .withColumn("band", band)
        .groupBy("seller_id", "export_date", "band")
        .agg(F.count(F.lit(1)).alias("keywords"))
    )


def rank_keyword_ideas(ideas: DataFrame, top: int = 5) -> DataFrame:
    """Top ideas per export: fewest competing products, then highest IQ score, then phrase.

    ``row_number() <= top`` lets Spark insert a partial per-partition
    group limit before the shuffle, so a huge export sends only ``top`` rows
    per partition to the ranking task.
    """
    w = Window.partitionBy("seller_id", "export_date").orderBy(
        F.col("competing_products").asc_nulls_last(),
        F.col("iq_score").desc_nulls_last(),
        F.col("keyword_phrase").asc_nulls_last(),
    )
    ranked = ideas.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select(
        "seller_id", "export_date", F.col("rank").cast("int"), "keyword_phrase", "competing_products", "iq_score"
    )


def keyword_research(competitors: DataFrame, latest_tracked: DataFrame, latest_week_cvr: DataFrame) -> DataFrame:
    """Competitor phrases the product does not track, with that product's latest-week conversion."""
    tracked = latest_tracked.select("asin", F.col("keyword").alias("keyword_phrase"))
    untracked = competitors.join(tracked, ["asin", "keyword_phrase"], "left_anti")
    cvr = latest_week_cvr.select(
        "asin", F.col("search_query").alias("keyword_phrase"), "market_cvr_pct", "asin_cvr_pct"
    )
    return untracked.join(cvr, ["asin", "keyword_phrase"], "left").select(
        "seller_id", "asin", "export_date", "keyword_phrase", "search_volume", "position_rank",
        "volume_class", "rank_class", "sugg_bid", "sugg_min_bid", "sugg_max_bid",
        "market_cvr_pct", "asin_cvr_pct",
    )
