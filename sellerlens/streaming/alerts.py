"""Alerts on falling stock, from the stream of daily business reports.

Spark keeps each product's report days as keyed state, so rows may arrive in
any order and however late.  After every batch a product's stock is followed
through its days again; an alert leaves the stream when it is new or when late
rows have changed its day or stock.  A restarted stream goes on from its
checkpoint, and a repeated batch is stored once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sellerlens.operators.common import latest_per_key
from sellerlens.operators.performance import parse_business_report
from sellerlens.plans.tables import history, write_run
from sellerlens.sources.tables import stream_path

ALERTS = "asin string, alert string, date date, stock bigint, level bigint, days_known bigint"
STATE = "days array<date>, units array<bigint>, told array<string>"


def follow_stock(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """New and changed alerts of one product; a day counts once."""
    days, units, told = state.get if state.exists else ([], [], [])
    known = dict(zip(days, units))
    for rows in batches:
        opening, reorder_level = int(rows["opening"].iloc[0]), int(rows["reorder_level"].iloc[0])
        for day, sold in zip(rows["date"], rows["units"]):
            known.setdefault(day, int(sold))
    stock, found = opening, {}
    for day in sorted(known):
        stock -= known[day]
        for alert, level in (("reorder", reorder_level), ("stockout", 0)):
            if stock <= level and alert not in found:
                found[alert] = (day, stock, level)
    news = {alert: row for alert, row in found.items() if f"{alert} {row}" not in told}
    state.update((list(known), list(known.values()), [f"{alert} {row}" for alert, row in found.items()]))
    rows = [(key[0], alert, *row, len(known)) for alert, row in news.items()]
    yield pd.DataFrame(rows, columns=["asin", "alert", "date", "stock", "level", "days_known"])


def stock_levels(products: DataFrame, safety_days: int = 5) -> DataFrame:
    """Opening stock and reorder level of each current product."""
    level = F.col("daily_sales") * (F.col("lead_time_days") + safety_days)
    return products.select("asin", F.col("current_stock").alias("opening"), level.cast("bigint").alias("reorder_level"))


def stock_alert_stream(reports: DataFrame, products: DataFrame, table: str, checkpoint_dir: str):
    """Start the stream: business reports in, runs of alerts below ``table`` out."""
    rows = parse_business_report(reports).where("parse_ok").select("asin", "date", F.coalesce("units_ordered", F.lit(0)).alias("units"))
    rows = rows.join(stock_levels(products), "asin")
    alerts = rows.groupBy("asin").applyInPandasWithState(follow_stock, ALERTS, STATE, "update", GroupStateTimeout.NoTimeout)
    store = lambda batch, number: write_run(batch, table, once=f"batch-{number}") and None
    return alerts.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()


def current_alerts(spark: SparkSession, table: str) -> DataFrame:
    """One row per product and alert, as the stream knows it by now."""
    rows = history(spark, table)
    if rows is None:
        rows = spark.createDataFrame([], ALERTS)
    return latest_per_key(rows, ["asin", "alert"], ["days_known"]).drop("days_known")


def alerts_of_table(spark: SparkSession, data_dir: str, products: DataFrame, out_dir: str) -> DataFrame:
    """The alerts after the stream has read the stored business reports once."""
    path = stream_path(data_dir, "business_report_days")
    reports = spark.readStream.schema(spark.read.parquet(path).schema).parquet(path)
    stock_alert_stream(reports, products, f"{out_dir}/alerts", f"{out_dir}/checkpoint").awaitTermination()
    return current_alerts(spark, f"{out_dir}/alerts")
