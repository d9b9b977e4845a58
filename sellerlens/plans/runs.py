"""Job runs as reports: run a job into the shared folder and return what it wrote.

Each function runs the job of the same name from ``sellerlens.plans.jobs``
into a fresh folder below the cluster's shared folder (see
``sellerlens.session.shared_dir``, which raises an error where none is set)
and reads the written table back with the report's columns and types.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens import queries as Q
from sellerlens.operators import ledger as LG
from sellerlens.plans import jobs
from sellerlens.plans.tables import history, stored
from sellerlens.session import scratch_path
from sellerlens.sources.tables import Tables


def _like(df: DataFrame, template: DataFrame) -> DataFrame:
    """``df`` with ``template``'s columns, order and types (partition columns may come back as text)."""
    have = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return df.select(
        *[
            F.col(f.name) if have.get(f.name) == f.dataType.simpleString() else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in template.schema.fields
        ]
    )


def _run(spark: SparkSession, data_dir: str, name: str, report: Callable, write: Callable[[str], DataFrame]) -> DataFrame:
    return _like(write(scratch_path(spark, name)), report(spark, data_dir))


def bid_optimization_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations as written by the bid job (by seller), with range audit and opportunity lists."""
    return _run(
        spark, data_dir, "bid-optimization", Q.bid_optimization,
        lambda out: spark.read.schema(Q.bid_optimization(spark, data_dir).schema).parquet(jobs.bid_optimization_run(spark, data_dir, out)["recommendations"]),
    )


def keyword_opportunity_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three opportunity lists as written, one folder each, read back together."""
    def write(out: str) -> DataFrame:
        info = jobs.keyword_opportunity_run(spark, data_dir, out)
        lists = [spark.read.parquet(info[n]) for n in ("premium", "strikezone", "high_volume")]
        return lists[0].unionByName(lists[1]).unionByName(lists[2])

    return _run(spark, data_dir, "keyword-opportunities", Q.keyword_opportunities, write)


def daily_profit_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily profit as written by the job, partitioned by seller and month."""
    return _run(
        spark, data_dir, "daily-profit", Q.daily_profit,
        lambda out: jobs.stored_daily_profit(spark, jobs.daily_profit_run(spark, data_dir, out)["daily_profit"], Q.daily_profit(spark, data_dir).schema),
    )


def keyword_snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot history after ingesting every snapshot (first write wins)."""
    return _run(spark, data_dir, "keyword-history", Q.keyword_snapshots, lambda out: jobs.keyword_snapshot_ingest(spark, data_dir, out))


def ledger_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ledger table and quarantine as written, read back as one listing with issues."""
    def write(out: str) -> DataFrame:
        info = jobs.ledger_ingest(spark, data_dir, out)
        clean = stored(spark, info["ledger"]).withColumn("issues", F.array().cast("array<string>"))
        return clean.unionByName(spark.read.parquet(info["quarantine"]), allowMissingColumns=True)

    return _run(spark, data_dir, "ledger", Q.ledger_ingest, write)


def payout_posting_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balances over the ledger table after posting every payout once."""
    return _run(spark, data_dir, "payouts", Q.payout_posting, lambda out: jobs.payout_posting_run(spark, data_dir, out))


def shipped_orders_by_state_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(
        spark, data_dir, "shipped-by-state", Q.shipped_orders_by_state,
        lambda out: spark.read.parquet(jobs.shipped_orders_by_state_run(spark, data_dir, out)["shipped_by_state"]),
    )


def product_economics_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(
        spark, data_dir, "products", Q.product_economics,
        lambda out: spark.read.parquet(jobs.product_economics_run(spark, data_dir, out)["products"]),
    )


def purchase_order_costing_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(
        spark, data_dir, "purchase-orders", Q.purchase_order_costs,
        lambda out: spark.read.parquet(jobs.purchase_order_costing_run(spark, data_dir, out)["costs"]),
    )


def period_performance_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The period history after appending every week once."""
    def write(out: str) -> DataFrame:
        jobs.period_performance_run(spark, data_dir, out)
        return history(spark, out)

    return _run(spark, data_dir, "periods", Q.period_performance, write)


def search_term_report_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current search-term table after merging the stored uploads into an empty table."""
    raw = Tables(spark, data_dir).search_term_report
    return _run(
        spark, data_dir, "search-terms", Q.search_term_report_upsert,
        lambda out: jobs.search_term_report_upsert(spark, raw, out),
    )


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current product table after merging every product version."""
    catalog = Tables(spark, data_dir).product_catalog
    return _run(spark, data_dir, "products-current", Q.upsert_products, lambda out: jobs.upsert_products(spark, catalog, out))


def append_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """A saved history of all but the last four weeks, after the later weeks were appended to it."""
    weeks = Q.period_performance(spark, data_dir)
    last = weeks.agg(F.date_sub(F.max("week_start"), 28).alias("day")).first().day
    path = scratch_path(spark, "period-history")
    jobs.append_periods(spark, weeks.where(F.col("week_start") <= last), path)
    jobs.append_periods(spark, weeks.where(F.col("week_start") > last), path)
    return history(spark, path)


def add_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entry's content id, after the entries were added to a ledger that has half of them."""
    entries, ledger = Tables(spark, data_dir).ledger_entries, scratch_path(spark, "transactions")
    jobs.add_transactions(spark, entries.where(F.crc32("entry_id") % 2 == 0), ledger)
    added = jobs.add_transactions(spark, entries, ledger)
    ids = Q.add_transactions(spark, data_dir)
    return ids.join(added.select("content_id"), "content_id", "left_semi").select(ids.columns)


def remove_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies left per entry id in the new ledger that the removal wrote."""
    stored = Tables(spark, data_dir).ledger_entries
    info = jobs.remove_transactions(spark, stored, LG.unknown_type_ids(stored), scratch_path(spark, "removal"))
    return spark.read.parquet(info["ledger"]).groupBy("entry_id").agg(F.count("*").alias("copies"))


def flatten_purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines as written beside the suppliers' charges."""
    return _run(
        spark, data_dir, "order-lines", Q.flatten_purchase_orders,
        lambda out: spark.read.parquet(jobs.flatten_purchase_orders(spark, data_dir, out)["lines"]),
    )


def search_term_harvest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms to negate or promote as written, with both lists beside them."""
    return _run(
        spark, data_dir, "search-term-harvest", Q.search_term_harvest,
        lambda out: spark.read.parquet(jobs.search_term_harvest_run(spark, data_dir, out)["terms"]),
    )


def campaign_launch_plan_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written plan of new campaigns."""
    return _run(
        spark, data_dir, "campaign-launch-plan", Q.campaign_launch_plan,
        lambda out: spark.read.parquet(jobs.campaign_launch_plan_run(spark, data_dir, out)["campaigns"]),
    )


def next_purchase_orders_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written purchase plan."""
    return _run(
        spark, data_dir, "next-purchase-orders", Q.next_purchase_orders,
        lambda out: spark.read.parquet(jobs.next_purchase_orders_run(spark, data_dir, out)["purchases"]),
    )


def top_term_positions_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions as written; records that don't match their header are set aside."""
    return _run(
        spark, data_dir, "top-term-positions", Q.top_term_positions,
        lambda out: spark.read.parquet(jobs.top_term_positions_run(spark, data_dir, out)["positions"]),
    )


def month_close_restatement_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of restated months after a run over all reports."""
    return _run(spark, data_dir, "restatements", Q.month_close_restatement, lambda out: jobs.month_close_restatement_run(spark, data_dir, out))


def competitor_page_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results per listed product as written; the first seller's first list is exported too."""
    def write(out: str) -> DataFrame:
        chosen = Tables(spark, data_dir).competitor_list_lines.agg(F.min(F.struct("seller_id", "file_name")).alias("c")).first().c
        return spark.read.parquet(jobs.competitor_page_run(spark, data_dir, out, *(chosen or ()))["pages"])

    return _run(spark, data_dir, "competitor-pages", Q.competitor_pages, write)
