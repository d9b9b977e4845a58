"""Access to the seller tables stored as Parquet, one folder or file per table.

Reads go through ``spark.read.parquet`` so Catalyst pushes filters and
column pruning into the scan; callers select only the columns they need.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SELLER_TABLES = (
    "campaign_report_days",
    "search_term_report",
    "keyword_tracker_rows",
    "query_performance_rows",
    "keyword_research_rows",
    "business_report_days",
    "order_report_lines",
    "state_counties",
    "product_catalog",
    "purchase_orders",
    "ledger_entries",
    "payout_requests",
    "top_search_term_lines",
    "competitor_list_lines",
)


def table_path(data_dir: str, name: str) -> str:
    """``<data_dir>/<name>.parquet`` when present, else ``<data_dir>/<name>``."""
    base = data_dir.rstrip("/")
    candidate = f"{base}/{name}.parquet"
    if "://" in base or os.path.exists(candidate):
        return candidate
    return f"{base}/{name}"


def stream_path(data_dir: str, name: str) -> str:
    """The table's path for a file stream, whether it is one file or a folder of them.

    Streams take a single file only as the match of a pattern, so the path is
    written as a pattern that nothing else matches.
    """
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, data_dir).search_term_report``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
