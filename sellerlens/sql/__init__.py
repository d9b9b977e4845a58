"""DuckDB SQL that states what each report returns, independently of Spark.

Each ``<name>.sql`` file is one self-contained query over the raw tables,
registered as views under their table names.  The tests run it next to the
Spark report and compare the rows.
"""

from __future__ import annotations

from importlib import resources

# Report name -> SQL file, where the file is named for what it computes.
REPORTS = {
    "snapshot_totals": "snapshot_totals",
    "campaign_daily_rollup": "campaign_daily_rollup",
    "portfolio_daily_rollup": "portfolio_daily_rollup",
    "report_totals": "report_totals",
    "daily_performance": "daily_performance",
    "daily_ad_efficiency": "daily_ad_efficiency",
    "campaign_kpi_series": "campaign_kpi_series",
    "period_inputs": "period_inputs",
    "distinct_values": "distinct_values",
    "bid_optimization_run": "bid_optimization",
    "optimize_bids": "optimize_bids",
    "keyword_opportunity_run": "keyword_opportunities",
    "daily_profit_run": "daily_profit",
    "keyword_snapshot_ingest": "keyword_snapshots",
    "keyword_research_run": "keyword_research",
    "ledger_ingest": "ledger_ingest",
    "payout_posting_run": "payout_posting",
    "shipped_orders_by_state_run": "shipped_orders_by_state",
    "product_economics_run": "product_economics",
    "purchase_order_costing_run": "purchase_order_costs",
    "period_performance_run": "period_performance",
    "campaign_report_stream_ingest": "campaign_report_clean",
    "search_term_report_upsert": "search_term_report_upsert",
    "business_report_stream_ingest": "business_report_clean",
    "order_lines_stream_dedupe": "order_lines_clean",
    "upsert_products": "upsert_products",
    "reorder_plan": "reorder_plan",
    "daily_ad_kpis": "daily_ad_kpis",
    "traffic_validity": "traffic_validity",
    "clean_tracker": "clean_tracker",
    "keyword_classes": "keyword_classes",
    "campaign_labels": "campaign_labels",
    "active_campaigns": "active_campaigns",
    "search_term_shares": "search_term_shares",
    "high_traffic_terms": "high_traffic_terms",
    "query_cvr": "query_cvr",
    "tracker_with_queries": "tracker_with_queries",
    "relative_cvr": "relative_cvr",
    "campaign_statuses": "campaign_statuses",
    "unadvertised_keywords": "unadvertised_keywords",
    "search_terms_with_keywords": "search_terms_with_keywords",
    "premium_opportunities": "premium_opportunities",
    "strikezone_opportunities": "strikezone_opportunities",
    "high_volume_opportunities": "high_volume_opportunities",
    "stay_on_top_upgrades": "stay_on_top_upgrades",
    "stay_on_top_candidates": "stay_on_top_candidates",
    "untracked_queries": "untracked_queries",
    "clean_competitor_keywords": "clean_competitor_keywords",
    "keyword_idea_bands": "keyword_idea_bands",
    "rank_keyword_ideas": "rank_keyword_ideas",
    "search_term_summary": "search_term_summary",
    "report_range_audit": "report_range_audit",
    "ad_coverage": "ad_coverage",
    "tracking_coverage": "tracking_coverage",
    "structure_segments": "structure_segments",
    "rank_segments": "rank_segments",
    "volume_history": "volume_history",
    "rank_mix_history": "rank_mix_history",
    "rank_volume_history": "rank_volume_history",
    "keyword_metric_history": "keyword_metric_history",
    "keyword_cvr_history": "keyword_cvr_history",
    "post_payouts": "post_payouts",
    "account_balances": "account_balances",
    "running_balance": "running_balance",
    "add_transactions": "add_transactions",
    "remove_transactions": "remove_transactions",
    "receipt_lookup": "receipt_lookup",
    "resolve_ship_state": "resolve_ship_state",
    "period_ad_kpis": "period_ad_kpis",
    "period_traffic_kpis": "period_traffic_kpis",
    "period_profit": "period_profit",
    "weekly_chunks": "weekly_chunks",
    "running_stock": "running_stock",
    "unit_economics": "unit_economics",
    "storage_cost": "storage_cost",
    "stock_aware_profit": "stock_aware_profit",
    "fee_audit": "fee_audit",
    "carton_audit": "carton_audit",
    "margin_scenarios": "margin_scenarios",
    "flatten_purchase_orders": "flatten_purchase_orders",
    "po_line_costs": "po_line_costs",
    "supplier_costs": "supplier_costs",
    "landed_unit_cost": "landed_unit_cost",
    "bom_shortages": "bom_shortages",
    "ledger_view": "ledger_view",
    "payout_entries": "payout_entries",
    "campaign_budget_utilisation": "campaign_budget_utilisation",
    "search_term_words": "search_term_words",
    "supplier_comparison": "supplier_comparison",
    "rank_changes": "rank_changes",
    "search_funnel_report": "search_funnel_report",
    "campaign_overlap_report": "campaign_overlap_report",
    "forecast_accuracy": "forecast_accuracy",
    "search_term_harvest_run": "search_term_harvest",
    "campaign_launch_plan_run": "campaign_launch_plan",
    "next_purchase_orders_run": "next_purchase_orders",
    "month_close_restatement_run": "month_close_restatement",
    "competitor_page_run": "competitor_pages",
    "top_term_positions_run": "top_term_positions",
}


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """SQL file names present in the package."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def oracle_statements() -> dict[str, str]:
    out = {}
    for report, file in REPORTS.items():
        if resources.files(__package__).joinpath(f"{file}.sql").is_file():
            out[report] = load(file)
    return out
