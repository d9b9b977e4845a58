"""Jobs write their tables and can be rerun without duplicating output."""

import datetime

from pyspark.sql import functions as F

from sellerlens import queries as Q
from sellerlens.plans import jobs
from sellerlens.plans.tables import LISTING_TASKS, append_new, history, newest, newest_parts, runs, stored, write_run
from sellerlens.sources.tables import Tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_bid_run_rerun_replaces_output(spark, data_root, tmp_path):
    data = str(data_root / "sf0.001")
    out = str(tmp_path / "bids")
    first = jobs.bid_optimization_run(spark, data, out)
    n1 = spark.read.parquet(first["recommendations"]).count()
    second = jobs.bid_optimization_run(spark, data, out)
    n2 = spark.read.parquet(second["recommendations"]).count()
    assert newest(spark, f"{out}/recommendations").count() == n2
    assert n1 == n2 == Q.bid_optimization(spark, data).count()
    for name in ("premium", "strikezone", "high_volume"):
        stored = spark.read.parquet(first[name])
        assert stored.where(F.col("list") != name).count() == 0


def test_snapshot_ingest_first_write_wins(spark, data_root, tmp_path):
    data = str(data_root / "sf0.001")
    hist = str(tmp_path / "history")
    first = _rows(jobs.keyword_snapshot_ingest(spark, data, hist))
    assert _rows(jobs.keyword_snapshot_ingest(spark, data, hist)) == first == _rows(Q.keyword_snapshots(spark, data))


def test_snapshots_of_other_dates_extend_the_history(spark, data_root, tmp_path):
    snapshots = Q.keyword_snapshots(spark, str(data_root / "sf0.001"))
    dates = sorted(r[0] for r in snapshots.select("snapshot_date").distinct().collect())
    path = str(tmp_path / "history")
    for date in (dates[1], dates[0], dates[-1]):
        jobs.add_snapshots(spark, snapshots.where(F.col("snapshot_date") == date), path)
    # The first date again with other volumes, made up for the test: the stored rows stay.
    jobs.add_snapshots(spark, snapshots.where(F.col("snapshot_date") == dates[0]).withColumn("search_volume", F.lit(-1).cast("long")), path)
    rows = jobs.keyword_history(spark, path).select(snapshots.columns).collect()
    assert [r.snapshot_date for r in rows] == sorted(r.snapshot_date for r in rows)
    want = snapshots.where(F.col("snapshot_date").isin(dates[0], dates[1], dates[-1]))
    assert sorted(map(tuple, rows)) == _rows(want)
    asin = rows[0].asin
    assert jobs.keyword_history(spark, path, asin).count() == want.where(F.col("asin") == asin).count()


def test_payout_posting_restart_posts_nothing_twice(spark, data_root, tmp_path):
    data = str(data_root / "sf0.001")
    out = str(tmp_path / "ledger")
    b1 = _rows(jobs.payout_posting_run(spark, data, out))
    b2 = _rows(jobs.payout_posting_run(spark, data, out))
    assert b1 == b2
    expected = {r["seller_id"]: r for r in Q.payout_posting(spark, data).collect()}
    for row in b1:
        e = expected[row[0]]
        assert abs(row[1] - e["operations"]) < 1e-6 and abs(row[3] - e["profit"]) < 1e-6


def test_period_history_never_adds_a_week_twice(spark, data_root, tmp_path):
    data = str(data_root / "sf0.001")
    hist = str(tmp_path / "periods")
    jobs.period_performance_run(spark, data, hist)
    jobs.period_performance_run(spark, data, hist)
    periods = history(spark, hist)
    assert periods.count() == periods.select("seller_id", "asin", "week_start").distinct().count()
    seqs = periods.groupBy("seller_id", "asin").agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"), F.count("*").alias("n"))
    assert seqs.where((F.col("lo") != 1) | (F.col("hi") != F.col("n"))).count() == 0


def test_search_term_upsert_is_order_independent(spark, data_root, tmp_path):
    data = str(data_root / "sf0.001")
    raw = Tables(spark, data).search_term_report
    a, b = raw.randomSplit([0.5, 0.5], seed=7)
    t1, t2 = str(tmp_path / "t1"), str(tmp_path / "t2")
    jobs.search_term_report_upsert(spark, a, t1)
    r1 = jobs.search_term_report_upsert(spark, b, t1)
    jobs.search_term_report_upsert(spark, b, t2)
    jobs.search_term_report_upsert(spark, a, t2)
    r2 = jobs.search_term_report_upsert(spark, a, t2)
    assert _rows(r1) == _rows(r2) == _rows(Q.search_term_report_upsert(spark, data))


def test_ledger_ingest_rerun_adds_nothing(spark, data_root, tmp_path):
    data = str(data_root / "sf0.001")
    out = str(tmp_path / "ledger")
    first = jobs.ledger_ingest(spark, data, out)
    second = jobs.ledger_ingest(spark, data, out)
    assert second["added"] == 0
    assert stored(spark, first["ledger"]).count() == first["added"]


def test_daily_profit_month_rerun_replaces_only_that_month(spark, data_root, tmp_path):
    data = str(data_root / "sf0.001")
    info = jobs.daily_profit_run(spark, data, str(tmp_path))
    read = lambda: jobs.stored_daily_profit(spark, info["daily_profit"])
    before = read()
    want, month = _rows(before), before.agg(F.min("month")).first()[0]
    # A seller that has no rows in the month any more, made up for the test.
    more = before.where(F.col("month") == month).withColumn("seller_id", F.lit("gone")).unionByName(before.where(F.col("month") == month))
    write_run(more, info["daily_profit"], ["month", "seller_id"])
    assert read().count() == len(want) + more.count() // 2
    again = jobs.daily_profit_run(spark, data, str(tmp_path), month=month)
    assert _rows(read().select(before.columns)) == want
    assert {r[0] for r in spark.read.parquet(again["written"]).select("month").distinct().collect()} == {month}


def test_remove_transactions_writes_new_ledger(spark, data_root, tmp_path):
    from sellerlens.operators import ledger as LG

    data = str(data_root / "sf0.001")
    raw = Tables(spark, data).ledger_entries
    info = jobs.remove_transactions(spark, raw, LG.unknown_type_ids(raw), str(tmp_path / "new"))
    new = spark.read.parquet(info["ledger"])
    expected = Q.remove_transactions(spark, data).agg(F.sum("copies")).first()[0]
    assert new.count() == expected
    assert [r[0] for r in spark.read.parquet(info["unknown_ids"]).collect()] == [LG.MISSING_ID]


def test_add_transactions_rerun_appends_nothing(spark, data_root, tmp_path):
    data = str(data_root / "sf0.001")
    raw = Tables(spark, data).ledger_entries
    path = str(tmp_path / "ledger")
    first = jobs.add_transactions(spark, raw, path).count()
    assert jobs.add_transactions(spark, raw, path).count() == first


def test_other_jobs_write_their_tables(spark, data_root, tmp_path):
    data = str(data_root / "sf0.001")
    info = jobs.product_economics_run(spark, data, str(tmp_path / "p"))
    assert spark.read.parquet(info["products"]).count() == Q.product_economics(spark, data).count()
    info = jobs.purchase_order_costing_run(spark, data, str(tmp_path / "po"))
    assert spark.read.parquet(info["costs"]).count() == Q.purchase_order_costs(spark, data).count()
    info = jobs.shipped_orders_by_state_run(spark, data, str(tmp_path / "geo"))
    lines = Q.G.order_line_rows(Tables(spark, data).order_report_lines).where(F.col("order_status") == "Shipped").count()
    resolved = spark.read.parquet(info["shipped_by_state"]).agg(F.sum("shipped_lines")).first()[0]
    assert spark.read.parquet(info["unresolved_lines"]).first()[0] == lines - resolved
    assert spark.read.parquet(info["shipped_by_state"]).count() == Q.shipped_orders_by_state(spark, data).count()


def test_product_upsert_keeps_newest_version(spark, data_root, tmp_path):
    data = str(data_root / "sf0.001")
    catalog = Tables(spark, data).product_catalog
    cut = catalog.agg(F.expr("percentile_approx(updated_at, 0.5)")).first()[0]
    older, newer = catalog.where(F.col("updated_at") <= cut), catalog.where(F.col("updated_at") > cut)
    path = str(tmp_path / "products")
    jobs.upsert_products(spark, newer, path)
    current = jobs.upsert_products(spark, older, path)
    again = jobs.upsert_products(spark, older, path)
    cols = [c for c in Q.upsert_products(spark, data).columns]
    assert _rows(current.select(*cols)) == _rows(again.select(*cols)) == _rows(Q.upsert_products(spark, data))


def test_batch_campaign_table_and_flattened_orders(spark, data_root, tmp_path):
    data = str(data_root / "sf0.001")
    info = jobs.campaign_daily_table(spark, data, str(tmp_path / "c"))
    assert spark.read.parquet(info["campaign_daily"]).count() == Q.campaign_report_clean(spark, data).count()
    info = jobs.flatten_purchase_orders(spark, data, str(tmp_path / "po"))
    assert spark.read.parquet(info["lines"]).count() == Q.flatten_purchase_orders(spark, data).count()
    assert spark.read.parquet(info["charges"]).where("shipping_cost IS NULL").count() == 0


def test_command_line_lists_and_runs_reports(spark, data_root, tmp_path, capsys):
    from sellerlens.__main__ import main

    assert main(["reports"]) == 0
    assert "bid_optimization" in capsys.readouterr().out.split()
    out = str(tmp_path / "fees")
    assert main(["report", "fee_audit", "--data", str(data_root / "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == Q.fee_audit(spark, str(data_root / "sf0.001")).count()


RUNS = [
    ("bid_optimization_run", "bid_optimization"),
    ("keyword_opportunity_run", "keyword_opportunities"),
    ("daily_profit_run", "daily_profit"),
    ("keyword_snapshot_ingest", "keyword_snapshots"),
    ("ledger_ingest", "ledger_ingest"),
    ("payout_posting_run", "payout_posting"),
    ("shipped_orders_by_state_run", "shipped_orders_by_state"),
    ("product_economics_run", "product_economics"),
    ("purchase_order_costing_run", "purchase_order_costs"),
    ("period_performance_run", "period_performance"),
    ("search_term_report_upsert", "search_term_report_upsert"),
    ("upsert_products", "upsert_products"),
]


def test_job_runs_return_what_the_reports_compute(spark, data_root):
    from compare import assert_same_rows
    from sellerlens.plans import runs

    data = str(data_root / "sf0.001")
    for run_name, report_name in RUNS:
        written = getattr(runs, run_name)(spark, data)
        direct = getattr(Q, report_name)(spark, data)
        assert written.schema.simpleString() == direct.schema.simpleString(), run_name
        assert_same_rows(written, direct.columns, direct.collect())


def _stopped_run(spark, path, k):
    """What a run leaves that stops before it is complete."""
    folder = write_run(spark.createDataFrame([(k, "half")], "k long, v string"), str(path))
    (path / folder.rpartition("/")[2] / "_SUCCESS").unlink()


def test_runs_survive_a_stop(spark, tmp_path):
    rows = lambda *ks: spark.createDataFrame([(k, "v") for k in ks], "k long, v string")
    keys = lambda df: sorted(r.k for r in df.collect())
    path = str(tmp_path)
    _stopped_run(spark, tmp_path, -1)
    assert newest(spark, path) is history(spark, path) is None
    write_run(rows(1, 2), path)
    _stopped_run(spark, tmp_path, -2)
    write_run(rows(3), path, once="batch-7")
    _stopped_run(spark, tmp_path, -3)
    assert write_run(rows(3), path, once="batch-7") is None
    assert keys(newest(spark, path)) == [3] and keys(history(spark, path)) == [1, 2, 3] and len(runs(spark, path)) == 2


def test_newest_parts(spark, tmp_path):
    rows = lambda *r: spark.createDataFrame(r, "k long, week date, seller string")
    day, path = [datetime.date(2026, 1, d) for d in range(1, 4)], str(tmp_path)
    a = [(1, day[0], "007"), (2, day[1], "007"), (3, None, "x")]
    write_run(rows(*a), path, ["week", "seller"])
    write_run(rows((4, day[1], "y"), (5, None, "y"), (6, day[2], "y")), path, ["week", "seller"])
    got = newest_parts(spark, path, "week", rows(*a).schema)
    assert sorted(map(tuple, got.select("k", "week", "seller").collect())) == [(1, day[0], "007"), (4, day[1], "y"), (5, None, "y"), (6, day[2], "y")]


def test_append_new_goes_on_where_a_write_stopped(spark, tmp_path):
    rows = lambda *ks: spark.createDataFrame([(k, f"00{k % 2}") for k in ks], "k long, part string")
    path = str(tmp_path / "table")
    assert stored(spark, path) is None
    append_new(rows(1, 2), path, ["k"], ["part"])
    append_new(rows(1, 2, 3, 4), path, ["k"], ["part"])
    append_new(rows(4), path, ["k"], ["part"])
    assert sorted(map(tuple, stored(spark, path, rows(1).schema).collect())) == [(1, "001"), (2, "000"), (3, "001"), (4, "000")]


def test_a_narrower_range_gives_fewer_recommendations(spark, data_root, tmp_path):
    data = str(data_root / "sf0.001")
    info = jobs.bid_optimization_run(spark, data, str(tmp_path), "2026-01-01", "2026-01-31")
    n = spark.read.parquet(info["recommendations"]).count()
    assert 0 < n < Q.bid_optimization(spark, data).count()


def test_a_payout_posts_once_its_cost_is_known(spark, tmp_path):
    data, out = tmp_path / "data", str(tmp_path / "out")
    ledger = "entry_id string, seller_id string, entry_type string, entry_date date, amount double, description string, receipts array<string>, recorded_at timestamp_ntz"
    spark.createDataFrame([], ledger).write.parquet(str(data / "ledger_entries.parquet"))

    def run(cost):
        payouts = spark.createDataFrame([(1, "s", 100.0, 10, cost)], "payout_id long, seller_id string, amount double, number_units_sold long, cost_per_unit double")
        payouts.selectExpr("*", "date'2026-01-02' as payout_date", "cast(null as array<string>) as receipt").write.mode("overwrite").parquet(str(data / "payout_requests.parquet"))
        spark.catalog.clearCache()
        jobs.payout_posting_run(spark, str(data), out)
        return stored(spark, f"{out}/ledger").count()

    assert [run(None), run(4.0), run(4.0)] == [0, 4, 4]


def test_daily_profit_files_are_written_by_many_tasks(spark, data_root, tmp_path):
    written = jobs.daily_profit_run(spark, str(data_root / "sf0.001"), str(tmp_path))["written"]
    files = spark.read.parquet(written).inputFiles()
    assert len({f.rpartition("/")[2].split("-")[1] for f in files}) > 2


def test_many_small_partitions_are_listed_by_few_tasks(spark, tmp_path):
    rows = spark.range(100).selectExpr("id", "'2026-01' as month", "concat('seller', id) as seller_id")
    write_run(rows, str(tmp_path), ["month", "seller_id"], small_parts=True)
    setting = spark.conf.get(LISTING_TASKS)
    spark.sparkContext.setJobGroup("listing", "list the table")
    got = newest_parts(spark, str(tmp_path), "month", rows.schema)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    tasks = [status.getStageInfo(s).numTasks for j in status.getJobIdsForGroup("listing") for s in status.getJobInfo(j).stageIds]
    assert 0 < max(tasks) <= 2 * spark.sparkContext.defaultParallelism < 100
    assert spark.conf.get(LISTING_TASKS) == setting
    assert _rows(got.select(rows.columns)) == _rows(rows)
