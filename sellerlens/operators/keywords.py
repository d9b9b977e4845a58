"""Keyword tracking: cleaned tracker snapshots, classes, query performance,
opportunities, coverage, segments and histories.

A snapshot is one product's tracked keywords on one date.  Most reports use
each product's latest snapshot; histories use all of them.  Matching of
keywords to search queries and targeting is case-sensitive unless stated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.functions import labels as L
from sellerlens.functions.arith import pct
from sellerlens.functions.parse import int_text, numerator
from sellerlens.operators.common import latest_date_rows, one_per_key

SNAPSHOT_KEY = ["asin", "snapshot_date", "keyword"]


def clean_tracker(raw: DataFrame, search_volume_min: int = 1) -> DataFrame:
    """Tracker export text as numbers; keywords above ``search_volume_min``.

    Volume ``-`` is 0; a rank that is not an integer (``>306``) is 0, meaning
    unranked; position and ranking competitors are the numerators of ``4/6``.
    """
    typed = raw.select(
        "seller_id",
        "asin",
        "snapshot_date",
        "keyword",
        F.coalesce(int_text("search_volume"), F.lit(0)).alias("search_volume"),
        int_text("cpr").alias("cpr"),
        F.coalesce(int_text("organic_rank"), F.lit(0)).alias("organic_rank"),
        F.coalesce(int_text("sponsored_position"), F.lit(0)).alias("sponsored_position"),
        numerator("relative_rank").alias("position"),
        numerator("ranking_asins").alias("ranking_competitors"),
    )
    return one_per_key(typed, SNAPSHOT_KEY).where(F.col("search_volume") > search_volume_min)


def keyword_classes(clean: DataFrame) -> DataFrame:
    """Volume, rank, recommended structure and objective, and relative-rank classes."""
    return clean.withColumns(
        {
            "volume_class": L.volume_class("search_volume"),
            "rank_class": L.rank_class("organic_rank"),
            "recommended_structure": L.recommended_structure("search_volume"),
        }
    ).withColumns(
        {
            "recommended_objective": L.recommended_objective("recommended_structure", "rank_class"),
            "relative_rank_class": L.relative_rank_class(
                "search_volume", "ranking_competitors", "position"
            ),
        }
    )


def latest_snapshot(clean: DataFrame, on_or_before: str | None = None) -> DataFrame:
    """Each asin's latest snapshot, optionally the latest on or before a date."""
    rows = clean
    if on_or_before is not None:
        rows = rows.where(F.col("snapshot_date") <= F.lit(on_or_before).cast("date"))
    return latest_date_rows(rows, ["asin"], "snapshot_date")


def query_cvr(raw_queries: DataFrame) -> DataFrame:
    """Market and own conversion rate per asin, week and search query."""
    rows = raw_queries.select(
        "seller_id",
        "asin",
        "reporting_date",
        "search_query",
        "search_query_volume",
        "search_query_score",
        "purchases_total",
        pct("purchases_total", "clicks_total").alias("market_cvr_pct"),
        pct("purchases_asin", "clicks_asin").alias("asin_cvr_pct"),
    )
    return one_per_key(rows, ["asin", "reporting_date", "search_query"])


def latest_query_week(cvr: DataFrame, on_or_before: str | None = None) -> DataFrame:
    rows = cvr
    if on_or_before is not None:
        rows = rows.where(F.col("reporting_date") <= F.lit(on_or_before).cast("date"))
    return latest_date_rows(rows, ["asin"], "reporting_date")


def pair_snapshots_with_weeks(snapshots: DataFrame, weeks: DataFrame) -> DataFrame:
    """As-of match: each (asin, snapshot_date) with the latest reporting_date on or before it.

    Both inputs are reduced to distinct dates per asin, unioned and scanned in
    date order with ``last(..., ignorenulls)``; no snapshot x week pairs are
    formed.  A week dated on the snapshot day sorts first, so it pairs.
    """
    s = snapshots.select("asin", F.col("snapshot_date").alias("d"), F.lit(1).alias("_kind")).distinct()
    w = weeks.select("asin", F.col("reporting_date").alias("d"), F.lit(0).alias("_kind")).distinct()
    both = s.unionByName(w)
    win = Window.partitionBy("asin").orderBy("d", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    scanned = both.withColumn(
        "reporting_date", F.last(F.when(F.col("_kind") == 0, F.col("d")), ignorenulls=True).over(win)
    )
    return scanned.where("_kind = 1").select(
        "asin", F.col("d").alias("snapshot_date"), "reporting_date"
    )


def tracker_with_queries(clean: DataFrame, cvr: DataFrame) -> DataFrame:
    """Full outer match of each snapshot's keywords with the queries of its paired week."""
    pairs = pair_snapshots_with_weeks(clean, cvr).where(F.col("reporting_date").isNotNull())
    queries = cvr.join(pairs, ["asin", "reporting_date"]).select(
        "asin", "snapshot_date", F.col("search_query").alias("term"), "market_cvr_pct",
        F.lit(True).alias("has_query"),
    )
    tracked = clean.select(
        "asin", "snapshot_date", F.col("keyword").alias("term"), "search_volume", "organic_rank",
        F.lit(True).alias("is_tracked"),
    )
    joined = tracked.join(queries, ["asin", "snapshot_date", "term"], "full")
    return joined.select(
        "asin",
        "snapshot_date",
        "term",
        F.coalesce("is_tracked", F.lit(False)).alias("is_tracked"),
        F.coalesce("has_query", F.lit(False)).alias("has_query"),
        "search_volume",
        "organic_rank",
        "market_cvr_pct",
    )


def tracking_coverage(matched: DataFrame) -> DataFrame:
    return matched.groupBy("asin", "snapshot_date").agg(
        F.count_if("is_tracked").alias("tracked"),
        F.count_if(F.col("is_tracked") & ~F.col("has_query")).alias("tracked_without_query"),
        F.count_if(F.col("has_query") & ~F.col("is_tracked")).alias("untracked_queries"),
    )


def untracked_queries(cvr: DataFrame, latest_tracked: DataFrame) -> DataFrame:
    """Queries of each asin's latest week that its latest snapshot does not track."""
    week = latest_query_week(cvr)
    tracked = latest_tracked.select("asin", F.col("keyword").alias("search_query"))
    return week.join(tracked, ["asin", "search_query"], "left_anti").select(
        "asin", "reporting_date", "search_query", "search_query_volume", "purchases_total",
        "market_cvr_pct",
    )


def targeted_keywords(search_terms: DataFrame, keys: Sequence[str] = ("asin",)) -> DataFrame:
    """Distinct (keys, targeting) of the search-term report, as (keys, keyword)."""
    return search_terms.select(*keys, F.col("targeting").alias("keyword")).distinct()


def unadvertised_keywords(latest_classes: DataFrame, search_terms: DataFrame, keys: Sequence[str] = ("asin",)) -> DataFrame:
    """Latest-snapshot keywords that no search-term row of the same product targets."""
    keys = list(keys)
    return latest_classes.join(
        targeted_keywords(search_terms, keys), keys + ["keyword"], "left_anti"
    )


def opportunity_list(unadvertised: DataFrame) -> DataFrame:
    """Label unadvertised keywords 'premium', 'strikezone' or 'high_volume' (at most one)."""
    rank, sv = F.col("organic_rank"), F.col("search_volume")
    label = (
        F.when((rank >= 1) & (rank <= 19) & (sv >= 1000), "premium")
        .when((rank >= 20) & (rank <= 50) & (sv >= 1000), "strikezone")
        .when((rank > 50) & (sv >= 2000), "high_volume")
    )
    return unadvertised.withColumn("list", label).where(F.col("list").isNotNull())


def search_terms_with_keywords(terms: DataFrame, latest_classes: DataFrame) -> DataFrame:
    """Left match of aggregated search terms on targeting = tracked keyword of the same asin."""
    tracked = latest_classes.select(
        "asin",
        F.col("keyword").alias("targeting"),
        "search_volume",
        "organic_rank",
        "rank_class",
        "recommended_objective",
        F.lit(True).alias("is_tracked"),
    )
    return terms.join(tracked, ["asin", "targeting"], "left").withColumn(
        "is_tracked", F.coalesce("is_tracked", F.lit(False))
    )


def ad_coverage(with_keywords: DataFrame, unadvertised: DataFrame) -> DataFrame:
    """Per asin, rows and search volume on the advertised and unadvertised sides (0 when empty)."""
    adv = with_keywords.groupBy("asin").agg(
        F.count(F.lit(1)).alias("a_rows"),
        F.coalesce(F.sum("search_volume"), F.lit(0)).alias("a_sv"),
    )
    una = unadvertised.groupBy("asin").agg(
        F.count(F.lit(1)).alias("u_rows"),
        F.coalesce(F.sum("search_volume"), F.lit(0)).alias("u_sv"),
    )
    both = adv.join(una, "asin", "full")
    sides = F.array(
        F.struct(F.lit("advertised").alias("side"), F.col("a_rows").alias("rows"), F.col("a_sv").alias("sv")),
        F.struct(F.lit("unadvertised").alias("side"), F.col("u_rows").alias("rows"), F.col("u_sv").alias("sv")),
    )
    return both.select("asin", F.inline(sides)).select(
        "asin",
        "side",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("sv", F.lit(0)).cast("bigint").alias("search_volume"),
    )


def structure_segments(latest_classes: DataFrame) -> DataFrame:
    """Per asin and recommended structure: members (sorted), count and search volume."""
    return latest_classes.groupBy("asin", "recommended_structure").agg(
        F.count(F.lit(1)).alias("keywords"),
        F.sum("search_volume").alias("search_volume"),
        F.array_sort(F.collect_list("keyword")).alias("members"),
    )


def rank_segments(latest_classes: DataFrame) -> DataFrame:
    """Four fixed segments per asin: unranked, top 18, ranks 19-50, bad relative rank."""
    r = F.col("organic_rank")
    sv = F.col("search_volume")
    segs = {
        "unranked": r == 0,
        "top_18": (r >= 1) & (r <= 18),
        "rank_19_50": (r >= 19) & (r <= 50),
        "bad_relative": F.col("relative_rank_class") == "Bad",
    }
    aggs = []
    for name, cond in segs.items():
        aggs.append(F.count_if(cond).alias(f"{name}__n"))
        aggs.append(F.coalesce(F.sum(F.when(cond, sv)), F.lit(0)).alias(f"{name}__sv"))
    per_asin = latest_classes.groupBy("asin").agg(*aggs)
    arr = F.array(
        *[
            F.struct(F.lit(n).alias("segment"), F.col(f"{n}__n").alias("keywords"), F.col(f"{n}__sv").alias("search_volume"))
            for n in segs
        ]
    )
    return per_asin.select("asin", F.inline(arr)).select(
        "asin", "segment", F.col("keywords").cast("bigint"), F.col("search_volume").cast("bigint")
    )


def snapshot_totals(clean: DataFrame) -> DataFrame:
    """Every tracked row with its snapshot's keyword count and total volume."""
    totals = clean.groupBy("asin", "snapshot_date").agg(
        F.count(F.lit(1)).alias("day_keywords"), F.sum("search_volume").alias("day_search_volume")
    )
    return clean.join(totals, ["asin", "snapshot_date"]).select(
        "asin", "snapshot_date", "keyword", "search_volume", "day_keywords", "day_search_volume"
    )


def volume_history(clean: DataFrame) -> DataFrame:
    return clean.groupBy("asin", "snapshot_date").agg(
        F.count(F.lit(1)).alias("keywords"), F.sum("search_volume").alias("search_volume")
    )


def rank_mix_history(classes: DataFrame) -> DataFrame:
    """Percent of each snapshot's keywords per rank class (sums to 100 per snapshot)."""
    counts = classes.groupBy("asin", "snapshot_date", "rank_class").agg(F.count(F.lit(1)).alias("keywords"))
    totals = counts.groupBy("asin", "snapshot_date").agg(F.sum("keywords").alias("_all"))
    return counts.join(totals, ["asin", "snapshot_date"]).select(
        "asin", "snapshot_date", "rank_class", "keywords", pct("keywords", "_all").alias("pct")
    )


def rank_volume_history(classes: DataFrame) -> DataFrame:
    return classes.groupBy("asin", "snapshot_date", "rank_class").agg(F.sum("search_volume").alias("search_volume"))


def keyword_metric_history(clean: DataFrame, keywords: Sequence[str] | DataFrame) -> DataFrame:
    """Metrics over time for chosen keywords, ignoring case; larger volume wins a collision.

    ``keywords`` is a short list (matched with ``isin``) or a DataFrame with a
    ``keyword`` column for long lists (matched with a left-semi join, so the
    list is never collected).
    """
    rows = clean.withColumn("keyword_lc", F.lower("keyword"))
    if isinstance(keywords, DataFrame):
        wanted = keywords.select(F.lower("keyword").alias("keyword_lc")).distinct()
        rows = rows.join(wanted, "keyword_lc", "left_semi")
    else:
        rows = rows.where(F.col("keyword_lc").isin([k.lower() for k in keywords]))
    best = rows.groupBy("asin", "snapshot_date", "keyword_lc").agg(
        F.max(F.struct("search_volume", "keyword", "cpr", "organic_rank", "sponsored_position")).alias("_b")
    )
    return best.select(
        "asin", "snapshot_date", "keyword_lc", "_b.search_volume", "_b.cpr", "_b.organic_rank",
        "_b.sponsored_position",
    )


def keyword_cvr_history(cvr: DataFrame, keyword: str) -> DataFrame:
    rows = cvr.where(F.lower("search_query") == keyword.lower())
    best = rows.groupBy("asin", "reporting_date").agg(
        F.max(F.struct("search_query", "market_cvr_pct", "asin_cvr_pct")).alias("_b")
    )
    return best.select("asin", "reporting_date", "_b.market_cvr_pct", "_b.asin_cvr_pct")


def keyword_snapshots(classes: DataFrame, cvr: DataFrame) -> DataFrame:
    """Dated snapshot rows: classes plus the paired query week's volume and conversion."""
    pairs = pair_snapshots_with_weeks(classes, cvr)
    q = cvr.select(
        "asin", "reporting_date", F.col("search_query").alias("keyword"), "search_query_volume",
        "market_cvr_pct", "asin_cvr_pct",
    )
    with_week = classes.join(pairs, ["asin", "snapshot_date"], "left")
    joined = with_week.join(q, ["asin", "reporting_date", "keyword"], "left")
    return joined.select(
        "seller_id", "asin", "snapshot_date", "keyword", "search_volume", "cpr", "organic_rank",
        "sponsored_position", "position", "ranking_competitors", "volume_class", "rank_class",
        "recommended_structure", "recommended_objective", "search_query_volume", "market_cvr_pct",
        "asin_cvr_pct",
    )


def rank_changes(clean: DataFrame) -> DataFrame:
    """Keywords whose rank class differs between a product's two latest snapshots, or that only one of them has."""
    dates = clean.groupBy("asin").agg(F.slice(F.sort_array(F.collect_set("snapshot_date"), asc=False), 1, 2).alias("dates")).where(F.size("dates") == 2)
    dates = dates.select("asin", F.col("dates")[1].alias("previous_date"), F.col("dates")[0].alias("latest_date"))
    rows = clean.withColumn("class", L.rank_class("organic_rank")).join(dates, "asin").where(F.col("snapshot_date").isin(F.col("previous_date"), F.col("latest_date")))
    of = lambda date, c: F.max(F.when(F.col("snapshot_date") == F.col(date), F.col(c)))
    both = rows.groupBy("asin", "keyword", "previous_date", "latest_date").agg(
        F.max("seller_id").alias("seller_id"),
        F.coalesce(of("latest_date", "search_volume"), of("previous_date", "search_volume")).alias("search_volume"),
        of("previous_date", "organic_rank").alias("previous_rank"),
        of("latest_date", "organic_rank").alias("organic_rank"),
        of("previous_date", "class").alias("previous_class"),
        of("latest_date", "class").alias("rank_class"),
    )
    order = F.array(*map(F.lit, (L.PREMIUM, L.STRIKEZONE, L.LOW, L.INEXISTENT)))
    better = F.array_position(order, F.col("rank_class")) < F.array_position(order, F.col("previous_class"))
    change = F.when(F.col("previous_class").isNull(), "new").when(F.col("rank_class").isNull(), "dropped").when(better, "up").otherwise("down")
    return both.where(~F.col("previous_class").eqNullSafe(F.col("rank_class"))).select(
        "seller_id", "asin", "keyword", "previous_date", F.col("latest_date").alias("snapshot_date"), "search_volume", "previous_rank", "organic_rank",
        "previous_class", "rank_class", change.alias("change"),
    )
