"""Next steps for advertising: new campaigns for unadvertised keywords, terms to
promote or negate, terms that several campaigns pay for, and where a search loses buyers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.functions import labels as L
from sellerlens.functions.arith import ratio
from sellerlens.operators.common import one_per_key
from sellerlens.operators.spelling import plain

LAUNCH = r"^Launch ([0-9]{1,15}) "
NEGATE, UPSCALE, UPSCALE_AND_NEGATE = "Negate", "Upscale", "Upscale and Negate"
UPSCALE_HIGH_TRAFFIC = "Upscale (High Traffic High ACOS)"


def campaign_launches(keywords: DataFrame, search_terms: DataFrame, research: DataFrame) -> DataFrame:
    """New campaigns for ``keywords`` (classified tracker rows), the largest search volumes first.

    A campaign takes as many keywords as its recommended structure says.  Its
    bid is the mean of the bids that research tools suggest for them.  Names
    start with a launch number that the seller's campaigns don't have yet.
    """
    group = ["seller_id", "asin", "recommended_structure", "recommended_objective"]
    place = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("search_volume"), "keyword"))
    structure = F.col("recommended_structure")
    size = F.when(structure == L.ONE_KW, 1).when(structure == L.FIVE_KW, 5).when(structure == L.TEN_KW, 10)
    offers = one_per_key(research.select("seller_id", "asin", "tool", "export_date", "keyword_phrase", "sugg_bid"), ["seller_id", "tool", "export_date", "keyword_phrase"])
    offers = offers.groupBy("seller_id", "asin", F.col("keyword_phrase").alias("keyword")).agg(F.sum("sugg_bid").alias("bids"), F.count("sugg_bid").alias("offers"))
    launched = search_terms.groupBy("seller_id").agg(F.max(F.regexp_extract("campaign_name", LAUNCH, 1).try_cast("bigint")).alias("last_launch"))
    campaigns = (
        keywords.withColumn("place", place)
        .withColumn("campaign_number", F.coalesce(F.floor((F.col("place") - 1) / size) + 1, F.lit(1)).cast("bigint"))
        .join(offers, ["seller_id", "asin", "keyword"], "left")
        .groupBy(*group, "campaign_number")
        .agg(
            F.array_sort(F.collect_list(F.struct("place", "keyword"))).alias("placed"),
            F.count("*").alias("keyword_count"),
            F.sum("search_volume").alias("search_volume"),
            ratio(F.sum("bids"), F.sum("offers")).alias("bid"),
        )
        .join(launched, "seller_id", "left")
    )
    name = F.format_string("Launch %d %s-%d %s %s", F.coalesce("last_launch", F.lit(0)) + 1, "asin", "campaign_number", structure, "recommended_objective")
    return campaigns.select(
        "seller_id", "asin", structure.alias("structure"), F.col("recommended_objective").alias("objective"), "campaign_number", name.alias("campaign_name"),
        F.col("placed.keyword").alias("keywords"), "keyword_count", "search_volume", "bid",
    )


def search_term_harvest(terms: DataFrame, current: DataFrame, acos_target: float = 0.3, price: float = 39.99, discount: float = 0.05, high_traffic_pct: float = 5.0) -> DataFrame:
    """Terms found by broad and phrase campaigns that should be negated, or promoted to exact keywords.

    ``terms`` are aggregated, labelled search terms; ``current`` tells which
    terms the product already targets exactly.  A term without sales is negated
    once it had more clicks than a sale may take.
    """
    name = F.lower("campaign_name")
    own = F.col("campaign_target_acos")
    target = F.when(own == 0, F.lit(acos_target)).otherwise(own / 100.0)
    cpc, acos, sold = F.col("cpc"), F.col("acos"), F.col("sales_7d") > 0
    negate = (F.col("sales_7d") == 0) & (F.col("clicks") > 1.2 * (target * (price * (1.0 - discount)) / cpc) - 1)
    action = (
        F.when(negate, NEGATE)
        .when(sold & (acos > target), F.when(F.col("click_share_pct") > high_traffic_pct, UPSCALE_HIGH_TRAFFIC).otherwise(UPSCALE_AND_NEGATE))
        .when(sold & (acos < target), UPSCALE)
    )
    new_bid = F.when(F.col("action") == UPSCALE, 1.1 * cpc).when(F.col("action") != NEGATE, target / acos * cpc)
    exact = current.where("match_type = 'EXACT'").select("seller_id", "asin", F.lower(F.trim("targeting")).alias("term"), F.lit(True).alias("exact")).distinct()
    found = terms.where((name.contains("broad") | name.contains("phrase")) & (cpc > 0)).withColumn("action", action).where("action is not null")
    return found.withColumn("term", F.lower(F.trim("customer_search_term"))).join(exact, ["seller_id", "asin", "term"], "left").select(
        "seller_id", "asin", "campaign_name", "targeting", "customer_search_term", "clicks", "spend", "sales_7d", "action", new_bid.alias("new_bid"),
        F.coalesce("exact", F.lit(False)).alias("already_exact"),
    )


def campaign_overlap(current: DataFrame) -> DataFrame:
    """Search terms that two or more campaigns of a product pay for, and the campaign of the lowest ACOS."""
    key = ["seller_id", "asin", "search_term"]
    paid = current.where("spend > 0").withColumn("search_term", plain(F.col("customer_search_term")))
    # Sums of cents without the last digits' noise, so that equal ACOS tie in any order of rows.
    total = lambda c: F.round(F.sum(c), 6).alias(c)
    each = paid.groupBy(*key, "campaign_name").agg(total("spend"), total("sales_7d"))
    offer = F.struct(ratio("spend", "sales_7d").alias("acos"), (-F.col("sales_7d")).alias("order"), "campaign_name", "spend")
    found = each.groupBy(*key).agg(F.count("*").alias("campaigns"), total("spend"), total("sales_7d"), F.min(F.when(F.col("sales_7d") > 0, offer)).alias("best"))
    return found.where("campaigns > 1").select(
        *key, "campaigns", "spend", F.col("sales_7d").alias("sales"), F.col("best.campaign_name").alias("best_campaign"), F.col("best.acos").alias("best_acos"),
        (F.col("spend") - F.coalesce("best.spend", F.lit(0.0))).alias("other_spend"),
    )


FUNNEL = ["impressions", "clicks", "cart_adds", "purchases"]


def search_funnel(query_weeks: DataFrame) -> DataFrame:
    """Per product and search query, each step's rate against the market's, and the step that falls behind most."""
    counts = [f"{c}_{side}" for c in FUNNEL for side in ("asin", "total")]
    rows = one_per_key(query_weeks.select("seller_id", "asin", "reporting_date", "search_query", *counts), ["asin", "reporting_date", "search_query"])
    sums = rows.groupBy("seller_id", "asin", "search_query").agg(*(F.sum(c).alias(c) for c in counts))
    rate = lambda side, i: ratio(f"{FUNNEL[i]}_{side}", f"{FUNNEL[i - 1]}_{side}")
    steps = {"click": 1, "cart": 2, "purchase": 3}
    indexed = sums.select("*", *(ratio(rate("asin", i), rate("total", i)).alias(f"{step}_index") for step, i in steps.items()))
    behind: Column = F.array_min(F.array(*(F.when(F.col(f"{step}_index") < 1, F.struct(F.col(f"{step}_index").alias("index"), F.lit(i).alias("place"), F.lit(step).alias("step"))) for step, i in steps.items())))
    return indexed.select(
        "seller_id", "asin", "search_query", *(F.col(f"{c}_asin").alias(c) for c in FUNNEL), *(f"{step}_index" for step in steps), behind["step"].alias("weakest_step")
    )
