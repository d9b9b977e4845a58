"""End-to-end jobs: read the seller tables, compute, write result tables.

Each job takes the input folder and an output folder and returns a small
dict of what it wrote (folders, and counts where a job reports them).
Every job can be rerun after a stop: rows are appended by key, and other
results are runs that count once they are complete; nothing is deleted (see
``sellerlens.plans.tables``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sellerlens import queries as Q
from sellerlens.operators import (
    campaigns as C,
    geography as G,
    launches as LA,
    ledger as LG,
    market as MK,
    performance as P,
    procurement as PO,
    products as PR,
    search_terms as S,
)
from sellerlens.plans.tables import append_new, history, join_path, newest, newest_parts, stored, touched, write_run
from sellerlens.sources.files import export_list
from sellerlens.sources.tables import Tables


def bid_optimization_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    range_start: str = Q.BID_RANGE[0],
    range_end: str = Q.BID_RANGE[1],
) -> dict:
    """Bid recommendations per seller, the range audit and the three opportunity lists.

    Sellers whose report does not cover the range are listed in
    ``range_failures``; recommendations are written for every seller,
    partitioned by seller, replacing any earlier run.
    """
    raw = Tables(spark, data_dir).search_term_report
    audit = S.report_range_audit(raw, range_start, range_end)
    failures = write_run(audit.where("rejected"), join_path(out_dir, "range_failures"))
    recs = write_run(Q.bid_optimization(spark, data_dir, range_start, range_end), join_path(out_dir, "recommendations"), ["seller_id"])
    lists = keyword_opportunity_run(spark, data_dir, join_path(out_dir, "opportunities"))
    return {"range_failures": failures, "recommendations": recs, **lists}


def keyword_opportunity_run(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Premium, strikezone and high-volume lists, each in its own folder."""
    opp = Q.keyword_opportunities(spark, data_dir).checkpoint(eager=True)
    out = {}
    for name in ("premium", "strikezone", "high_volume"):
        out[name] = write_run(opp.where(F.col("list") == name), join_path(out_dir, name))
    return out


def daily_profit_run(spark: SparkSession, data_dir: str, out_dir: str, month: str | None = None) -> dict:
    """Daily profit per seller, partitioned by month and seller; rows that fail to parse go to quarantine.

    With ``month`` (``yyyy-MM``) only that month is computed and replaced,
    also for sellers that have no rows in it any more.  A month without any
    rows stays as stored.
    """
    t = Tables(spark, data_dir)
    write_run(C.campaign_quarantine(t.campaign_report_days), join_path(out_dir, "quarantine", "campaign_report_days"))
    write_run(P.business_quarantine(t.business_report_days), join_path(out_dir, "quarantine", "business_report_days"))
    daily = Q.daily_profit(spark, data_dir).withColumn("month", F.date_format("date", "yyyy-MM"))
    table = join_path(out_dir, "daily_profit")
    written = write_run(daily if month is None else daily.where(F.col("month") == month), table, ["month", "seller_id"], small_parts=True)
    return {"daily_profit": table, "written": written}


def stored_daily_profit(spark: SparkSession, table: str, schema: StructType | None = None) -> DataFrame | None:
    """Each month as its newest run has it."""
    return newest_parts(spark, table, "month", schema)


def keyword_snapshot_ingest(spark: SparkSession, data_dir: str, history_dir: str) -> DataFrame:
    """Append dated snapshots whose (asin, snapshot_date) is not in the history yet; returns the whole history."""
    return add_snapshots(spark, Q.keyword_snapshots(spark, data_dir), history_dir)


def add_snapshots(spark: SparkSession, snapshots: DataFrame, history_dir: str) -> DataFrame:
    """Append each product's snapshot as a whole, unless the history has one of its date; the first one stays."""
    key = ["asin", "snapshot_date"]
    known = history(spark, history_dir, snapshots.schema)
    new = snapshots if known is None else snapshots.join(known.select(*key).distinct(), key, "left_anti").select(snapshots.columns)
    write_run(new, history_dir, ["snapshot_date"])
    return history(spark, history_dir, snapshots.schema).select(snapshots.columns)


def keyword_history(spark: SparkSession, history_dir: str, asin: str | None = None) -> DataFrame:
    """Every stored keyword in the order of its snapshot's date, of one product or all."""
    rows = history(spark, history_dir)
    return (rows if asin is None else rows.where(F.col("asin") == asin)).orderBy("snapshot_date", "asin", "keyword")


def ledger_ingest(spark: SparkSession, data_dir: str, out_dir: str, as_of: str = Q.AS_OF) -> dict:
    """Clean entries appended to the ledger table once per id; entries with issues to quarantine."""
    rows = LG.ledger_ingest(Tables(spark, data_dir).ledger_entries, as_of).checkpoint(eager=True)
    ledger = join_path(out_dir, "ledger")
    before = stored(spark, ledger)
    append_new(rows.where(F.size("issues") == 0).drop("issues"), ledger, ["entry_id"])
    added = stored(spark, ledger).count() - (before.count() if before is not None else 0)
    quarantine = write_run(rows.where(F.size("issues") > 0), join_path(out_dir, "quarantine"))
    return {"ledger": ledger, "quarantine": quarantine, "added": added}


def payout_posting_run(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Post payouts not posted before into the ledger; return balances over the ledger.

    A payout counts as posted once its entries are in the ledger; one without
    a unit cost has no entries yet and is posted when the cost is known.
    """
    ledger = ledger_ingest(spark, data_dir, out_dir)["ledger"]
    payouts = Tables(spark, data_dir).payout_requests.dropDuplicates(["payout_id"])
    entries = LG.post_payouts(payouts).withColumn("entry_id", F.concat_ws("-", F.lit("payout"), F.col("payout_id").cast("string"), F.col("seq").cast("string")))
    entries = entries.select(
        "entry_id", "seller_id", "entry_type", "entry_date", "amount", "description",
        LG.has_receipt().alias("has_receipt"), "receipts",
    )
    append_new(entries, ledger, ["entry_id"])
    return LG.account_balances(stored(spark, ledger))


def product_economics_run(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the product table and the list of products failing the fee or carton audit."""
    table = Q.product_economics(spark, data_dir).checkpoint(eager=True)
    path = write_run(table, join_path(out_dir, "products"))
    failing = write_run(table.where(~F.col("fee_ok") | ~F.coalesce("carton_ok", F.lit(True))), join_path(out_dir, "audit_failures"))
    return {"products": path, "audit_failures": failing}


def purchase_order_costing_run(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write flattened order lines, supplier charges and the per-order cost table."""
    orders = PO.order_rows(Tables(spark, data_dir).purchase_orders)
    lines = PO.flatten_purchase_orders(orders)
    out = {
        "lines": write_run(lines, join_path(out_dir, "order_lines")),
        "charges": write_run(PO.supplier_charges(orders), join_path(out_dir, "supplier_charges")),
    }
    products = PR.current_products(Tables(spark, data_dir).product_catalog)
    stored_lines = spark.read.parquet(out["lines"])
    out["costs"] = write_run(PO.order_costs(orders, stored_lines, products), join_path(out_dir, "order_costs"))
    return out


def period_performance_run(spark: SparkSession, data_dir: str, history_dir: str) -> DataFrame:
    """Append weeks not yet in the period history, each with its product's next sequence number."""
    weeks = Q.period_performance(spark, data_dir)
    known = history(spark, history_dir)
    if known is not None:
        key = ["seller_id", "asin", "week_start"]
        weeks = weeks.join(known.select(*key), key, "left_anti")
    return append_periods(spark, weeks, history_dir)


def append_periods(spark: SparkSession, records: DataFrame, history_dir: str) -> DataFrame:
    """Append period records with ``seq`` continuing each product's history, whether or not it has their weeks."""
    numbered = P.numbered_after(history(spark, history_dir), records.drop("seq"))
    return spark.read.parquet(write_run(numbered.select(*Q.PERIOD_COLUMNS), history_dir))


def search_term_report_upsert(spark: SparkSession, uploads: DataFrame, table_dir: str) -> DataFrame:
    """Merge uploads into the current search-term table; returns the new current table.

    The latest version of every report key stays, so merging the same uploads
    again, or in another order, yields the same rows.  The key holds the
    report week, so only the weeks in the uploads are read and written.
    """
    rows = uploads.select(*S.UPSERT_COLUMNS)
    known = newest_parts(spark, table_dir, "report_start", rows.schema)
    if known is not None:
        rows = rows.unionByName(touched(known, rows, "report_start"))
    write_run(S.current_search_terms(rows).select(*S.UPSERT_COLUMNS), table_dir, ["report_start"])
    return newest_parts(spark, table_dir, "report_start", rows.schema).select(*S.UPSERT_COLUMNS)


def upsert_products(spark: SparkSession, versions: DataFrame, table_dir: str) -> DataFrame:
    """Merge product versions into the current product table (newest ``updated_at`` wins)."""
    current = newest(spark, table_dir)
    merged_input = versions
    if current is not None:
        merged_input = current.unionByName(versions, allowMissingColumns=True)
    merged = PR.current_products(merged_input)
    return spark.read.parquet(write_run(merged, table_dir))


def shipped_orders_by_state_run(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write shipped lines per state, and the number of shipped lines whose state is not known."""
    t = Tables(spark, data_dir)
    lines = G.order_line_rows(t.order_report_lines)
    path = write_run(G.shipped_orders_by_state(lines, t.state_counties), join_path(out_dir, "shipped_by_state"))
    shipped = lines.where(F.col("order_status") == G.SHIPPED)
    unresolved = G.unresolved_lines(shipped, t.state_counties).agg(F.count("*").alias("lines"))
    return {"shipped_by_state": path, "unresolved_lines": write_run(unresolved, join_path(out_dir, "unresolved_lines"))}


def add_transactions(spark: SparkSession, entries: DataFrame, ledger_dir: str) -> DataFrame:
    """Append entries whose content hash is not stored yet; a rerun appends nothing.  Returns the ledger."""
    ids = LG.content_ids(LG.ledger_rows(entries))
    rows = LG.ledger_rows(entries).join(ids, "entry_id").dropDuplicates(["content_id"])
    append_new(rows, ledger_dir, ["content_id"])
    return stored(spark, ledger_dir)


def remove_transactions(spark: SparkSession, stored: DataFrame, requested_ids: DataFrame, out_dir: str) -> dict:
    """Write the ledger without one copy per requested id to a new table; list unknown ids."""
    remaining, missing = LG.remove_transactions(stored, requested_ids)
    keep = stored.dropDuplicates(["entry_id"]).join(remaining, "entry_id")
    kept = keep.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop("_copy", "copies")
    path = write_run(kept, join_path(out_dir, "ledger"))
    missing_path = write_run(missing, join_path(out_dir, "unknown_ids"))
    return {"ledger": path, "unknown_ids": missing_path}


def flatten_purchase_orders(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write one row per order, supplier and component, and the suppliers' charges."""
    orders = PO.order_rows(Tables(spark, data_dir).purchase_orders)
    lines = write_run(PO.flatten_purchase_orders(orders), join_path(out_dir, "order_lines"))
    charges = write_run(PO.supplier_charges(orders), join_path(out_dir, "supplier_charges"))
    return {"lines": lines, "charges": charges}


def campaign_daily_table(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Batch form of the campaign ingest: clean daily table partitioned by date, plus quarantine."""
    raw = Tables(spark, data_dir).campaign_report_days
    path = write_run(C.clean_campaign_report(raw), join_path(out_dir, "campaign_daily"), ["date"])
    quarantine = write_run(C.campaign_quarantine(raw), join_path(out_dir, "quarantine"))
    return {"campaign_daily": path, "quarantine": quarantine}


def search_term_harvest_run(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write all harvested terms, the list to negate, and the list to promote that are not exact keywords yet."""
    path = write_run(Q.search_term_harvest(spark, data_dir), join_path(out_dir, "terms"))
    terms = spark.read.parquet(path)
    return {
        "terms": path,
        "negate": write_run(terms.where(F.col("action").isin(LA.NEGATE, LA.UPSCALE_AND_NEGATE)), join_path(out_dir, "negate")),
        "promote": write_run(terms.where((F.col("action") != LA.NEGATE) & ~F.col("already_exact")), join_path(out_dir, "promote")),
    }


def campaign_launch_plan_run(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the launch plan; the newest run counts."""
    return {"campaigns": write_run(Q.campaign_launch_plan(spark, data_dir), join_path(out_dir, "campaigns"))}


def next_purchase_orders_run(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the purchase plan; the newest run counts."""
    return {"purchases": write_run(Q.next_purchase_orders(spark, data_dir), join_path(out_dir, "purchases"))}


def month_close_restatement_run(spark: SparkSession, data_dir: str, table_dir: str) -> DataFrame:
    """Write the months that the reports hold; each month counts as its newest run has it."""
    rows = Q.month_close_restatement(spark, data_dir)
    write_run(rows, table_dir, ["month"])
    return newest_parts(spark, table_dir, "month", rows.schema).select(rows.columns)


def competitor_page_run(spark: SparkSession, data_dir: str, out_dir: str, seller_id: str | None = None, file_name: str | None = None) -> dict:
    """Write results per listed product and the lists' sizes; the list named by seller and file also as CSV."""
    out = {"pages": write_run(Q.competitor_pages(spark, data_dir), join_path(out_dir, "pages"))}
    pages = spark.read.parquet(out["pages"])
    out["list_sizes"] = write_run(pages.groupBy("seller_id", "file_name").agg(F.count("*").alias("products")), join_path(out_dir, "list_sizes"))
    if file_name is not None:
        lists = pages.select(F.concat_ws("/", "seller_id", "file_name").alias("list"), F.col("product_code").alias("asin"))
        out["exported"] = join_path(out_dir, "exported", out["pages"].rpartition("/")[2])
        export_list(lists, f"{seller_id}/{file_name}", out["exported"])
    return out


def top_term_positions_run(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the products' positions, and apart from them the records whose fields don't match their header."""
    records = MK.top_term_records(Tables(spark, data_dir).top_search_term_lines)
    return {
        "quarantine": write_run(records.where("not complete").select("file_name", "line_number", "fields"), join_path(out_dir, "quarantine")),
        "positions": write_run(Q.top_term_positions(spark, data_dir), join_path(out_dir, "positions")),
    }
