"""Reports over the whole test tables: odd rows, laws that must hold, and
approximate answers within their stated error."""

import math

import pytest
from pyspark.sql import functions as F

from sellerlens import queries as Q
from sellerlens.operators.search_terms import approx_distinct_search_terms, current_search_terms

# Report -> key that must be unique in its result.
KEYS = {
    "daily_ad_kpis": ["seller_id", "date"],
    "campaign_report_clean": ["seller_id", "campaign_name", "date"],
    "business_report_clean": ["asin", "date"],
    "search_term_report_upsert": ["seller_id", "report_start", "campaign_name", "targeting", "customer_search_term"],
    "bid_optimization": ["seller_id", "asin", "campaign_name", "targeting", "customer_search_term"],
    "search_terms_with_keywords": ["seller_id", "asin", "campaign_name", "targeting", "customer_search_term"],
    "clean_tracker": ["asin", "snapshot_date", "keyword"],
    "tracker_with_queries": ["asin", "snapshot_date", "term"],
    "keyword_snapshots": ["asin", "snapshot_date", "keyword"],
    "keyword_opportunities": ["seller_id", "asin", "keyword", "list"],
    "unadvertised_keywords": ["asin", "keyword"],
    "keyword_research": ["seller_id", "asin", "export_date", "keyword_phrase"],
    "ledger_ingest": ["entry_id"],
    "post_payouts": ["payout_id", "seq"],
    "receipt_lookup": ["entry_id", "position"],
    "resolve_ship_state": ["amazon_order_id", "sku"],
    "product_economics": ["asin"],
    "purchase_order_costs": ["order_name"],
    "landed_unit_cost": ["order_name"],
    "flatten_purchase_orders": ["order_name", "supplier", "component"],
    "period_inputs": ["seller_id", "week_start"],
    "period_performance": ["seller_id", "asin", "week_start"],
    "weekly_chunks": ["seller_id", "chunk"],
    "rank_keyword_ideas": ["seller_id", "export_date", "rank"],
    "margin_scenarios": ["asin", "daily", "tacos"],
    "running_balance": ["seller_id", "entry_type", "entry_date"],
    "running_stock": ["asin", "date"],
    "order_lines_clean": ["amazon_order_id", "sku"],
}


@pytest.mark.parametrize("name", sorted(KEYS))
def test_odd_rows_keep_keys_unique(spark, data_root, name):
    df = getattr(Q, name)(spark, str(data_root / "odd"))
    keys = KEYS[name]
    dup = df.groupBy(*keys).count()
    assert dup.where(F.col("count") > 1).count() == 0


def test_every_report_runs_on_odd_rows(spark, data_root):
    import inspect

    data = str(data_root / "odd")
    names = [n for n, f in inspect.getmembers(Q, inspect.isfunction)
             if not n.startswith("_") and list(inspect.signature(f).parameters) == ["spark", "data_dir"]]
    assert len(names) > 80
    for n in names:
        getattr(Q, n)(spark, data).write.format("noop").mode("overwrite").save()


def test_shares_sum_to_100(spark, sf001):
    shares = Q.search_term_shares(spark, sf001)
    sums = shares.groupBy("seller_id", "report_start").agg(F.sum("click_share_pct").alias("s")).where(
        F.col("s").isNotNull()
    )
    assert sums.where(F.abs(F.col("s") - 100) > 1e-6).count() == 0


def test_rank_mix_sums_to_100(spark, sf001):
    mix = Q.rank_mix_history(spark, sf001).groupBy("asin", "snapshot_date").agg(F.sum("pct").alias("s"))
    assert mix.where(F.abs(F.col("s") - 100) > 1e-6).count() == 0


def test_last_running_balance_equals_account_total(spark, sf001):
    run = Q.running_balance(spark, sf001)
    last = run.groupBy("seller_id", "entry_type").agg(F.max_by("balance", "entry_date").alias("last"))
    bal = Q.account_balances(spark, sf001)
    for kind in ("OPERATIONS", "INVENTORY", "PROFIT"):
        j = last.where(F.col("entry_type") == kind).join(bal, "seller_id")
        assert j.where(F.abs(F.col("last") - F.col(kind.lower())) > 1e-6).count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    a = Q.bid_optimization(spark, sf001)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = Q.bid_optimization(spark, sf001)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_approx_distinct_terms_within_five_percent(spark, sf001):
    got = Q.approx_distinct_search_terms(spark, sf001)
    exact = spark.read.parquet(f"{sf001}/search_term_report.parquet").groupBy("seller_id", "report_start").agg(
        F.count_distinct("customer_search_term").alias("exact"), F.count("*").alias("rows"))
    j = got.join(exact, ["seller_id", "report_start"])
    assert j.count() == got.count() == exact.count()
    assert j.where(F.abs(F.col("distinct_terms") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0
    assert j.where(F.col("exact_rows") != F.col("rows")).count() == 0


def test_approx_distinct_terms_take_memory_by_their_number(spark):
    rows = spark.sql("select * from values ('s', 1, ''), ('s', 1, 'a'), ('s', 1, 'a'), ('t', 1, null) as t(seller_id, report_start, customer_search_term)")
    got = approx_distinct_search_terms(rows)
    assert sorted((r.seller_id, round(r.distinct_terms), r.exact_rows) for r in got.collect()) == [("s", 2, 3), ("t", 0, 1)]
    assert "ObjectHashAggregate" in got._jdf.queryExecution().sparkPlan().toString()  # a plain one reserves full sketches for every week


def test_cpc_quantiles_within_one_percent_of_rank(spark, sf001):
    got = {r["targeting_lc"]: r for r in Q.search_term_cpc_quantiles(spark, sf001).collect()}
    raw = spark.read.parquet(f"{sf001}/search_term_report.parquet")
    cur = current_search_terms(raw).where((F.col("clicks") > 0) & F.col("cpc").isNotNull())
    groups = cur.groupBy(F.lower(F.trim("targeting")).alias("t")).agg(F.sort_array(F.collect_list("cpc")).alias("v"))
    checked = 0
    for r in groups.collect():
        vals, g = r["v"], got[r["t"]]
        n = len(vals)
        assert g["rows"] == n
        for q, key in ((0.5, "cpc_p50"), (0.9, "cpc_p90")):
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(vals) if v == g[key]]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
        checked += 1
    assert checked == len(got)
