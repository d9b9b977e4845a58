"""Physical plans of every report: no Python UDFs, no cartesian or nested-loop
joins, no single-partition exchange (a global window or sort funnelled into
one task), and column pruning in the scans."""

import inspect

import pytest

from sellerlens import queries as Q

REPORTS = sorted(
    n for n, f in inspect.getmembers(Q, inspect.isfunction)
    if not n.startswith("_") and list(inspect.signature(f).parameters)[:2] == ["spark", "data_dir"]
)
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "SinglePartition", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize("name", REPORTS)
def test_plan_shape(spark, data_root, name):
    df = getattr(Q, name)(spark, str(data_root / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    bad = [f for f in FORBIDDEN if f in plan]
    assert not bad, f"{name}: {bad}"


def test_search_term_scan_reads_only_needed_columns(spark, data_root):
    df = Q.search_term_summary(spark, str(data_root / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("portfolio_name" not in s and "conversion_rate_7d" not in s for s in scans)


def test_campaign_reports_shuffle_only_their_columns(spark, data_root):
    plan = Q.traffic_validity(spark, str(data_root / "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    keys = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line][-1]
    assert "gross_clicks" in keys and "portfolio_name" not in keys and "sales_7d" not in keys


def test_range_filter_reaches_the_scan(spark, data_root):
    df = Q.bid_optimization(spark, str(data_root / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(report_start,2025-07-01)" in plan
