"""Structured Streaming ingest of uploaded reports into clean tables.

Uploads land as Parquet files in a folder; a file-source stream picks up
new files, and each micro-batch is merged into a partitioned table with
``foreachBatch``:

1. rows that do not parse go to a quarantine folder,
2. the batch is deduplicated on the table key,
3. keys already stored are removed by an anti-join, and
4. the remaining rows are appended.

Every batch is idempotent: if an executor or the driver is lost and Spark
replays a batch from the checkpoint, only rows that its first attempt did
not write are added.  Late re-uploads (rows whose
``received_at`` is weeks old) are handled the same way, so no watermark is
needed and no per-key state grows in the stream.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sellerlens.functions.parse import parse_offset_ts
from sellerlens.operators import campaigns as C
from sellerlens.operators import performance as P
from sellerlens.plans.tables import append_new, stored, write_run
from sellerlens.sources.tables import stream_path


#: Files in a micro-batch, so that a first load of a large folder runs in many of them.
MAX_FILES = 256


def _source_schema(spark: SparkSession, source_dir: str, file_glob: str | None):
    reader = spark.read
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source_dir).schema


def _stream(
    spark: SparkSession,
    source_dir: str,
    schema,
    table_path: str,
    checkpoint_dir: str,
    transform: Callable[[DataFrame], tuple[DataFrame, DataFrame | None]],
    keys: Sequence[str],
    partition_col: str,
    quarantine_path: str | None,
    available_now: bool,
    max_files_per_trigger: int,
    file_glob: str | None = None,
) -> StreamingQuery:
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    source = reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # read the new files once for both the clean rows and the quarantine
        try:
            good, bad = transform(batch)
            if quarantine_path is not None and bad is not None and not bad.isEmpty():
                stream = spark.read.text(f"{checkpoint_dir}/metadata").first()[0]  # the query's id, the same after a restart
                write_run(bad, quarantine_path, once=f"{json.loads(stream)['id']}-{batch_id}")
            append_new(good.dropDuplicates(list(keys)), table_path, keys, [partition_col])
        finally:
            batch.unpersist()

    writer = source.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def campaign_report_stream(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint_dir: str,
    quarantine_path: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int = MAX_FILES,
    file_glob: str | None = None,
) -> StreamingQuery:
    """Daily campaign uploads -> clean table partitioned by date, one row per seller, campaign, day."""
    schema = _source_schema(spark, source_dir, file_glob)

    def transform(batch: DataFrame):
        parsed = C.parse_campaign_report(batch)
        good = parsed.where("parse_ok").select(*C.CLEAN_CAMPAIGN_COLUMNS)
        return good, C.campaign_quarantine(batch)

    return _stream(
        spark, source_dir, schema, table_path, checkpoint_dir, transform, C.CAMPAIGN_KEY, "date",
        quarantine_path, available_now, max_files_per_trigger, file_glob,
    )


def business_report_stream(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint_dir: str,
    quarantine_path: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int = MAX_FILES,
    file_glob: str | None = None,
) -> StreamingQuery:
    """Daily business uploads -> clean per-product daily table partitioned by month."""
    schema = _source_schema(spark, source_dir, file_glob)

    def transform(batch: DataFrame):
        parsed = P.parse_business_report(batch).where("parse_ok")
        good = parsed.select(*P.BUSINESS_COLUMNS).withColumn("month", F.date_format("date", "yyyy-MM"))
        return good, P.business_quarantine(batch)

    return _stream(
        spark, source_dir, schema, table_path, checkpoint_dir, transform, ["asin", "date"], "month",
        quarantine_path, available_now, max_files_per_trigger, file_glob,
    )


ORDER_LINE_COLUMNS = [
    "amazon_order_id", "sku", "seller_id", "asin", "purchase_ts", "last_updated_ts", "order_status",
    "quantity", "item_price", "ship_state", "ship_country",
]


def order_lines_stream(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int = MAX_FILES,
    file_glob: str | None = None,
) -> StreamingQuery:
    """Order exports -> one row per order and SKU with UTC timestamps, partitioned by purchase day."""
    schema = _source_schema(spark, source_dir, file_glob)

    def transform(batch: DataFrame):
        rows = batch.select(
            "amazon_order_id", "sku", "seller_id", "asin",
            parse_offset_ts("purchase_date").alias("purchase_ts"),
            parse_offset_ts("last_updated_date").alias("last_updated_ts"),
            "order_status", "quantity", "item_price", "ship_state", "ship_country",
        ).withColumn("purchase_day", F.to_date("purchase_ts"))
        return rows, None

    return _stream(
        spark, source_dir, schema, table_path, checkpoint_dir, transform, ["amazon_order_id", "sku"],
        "purchase_day", None, available_now, max_files_per_trigger, file_glob,
    )


def ingest_table(spark: SparkSession, data_dir: str, table: str, out_dir: str) -> DataFrame:
    """Run a report's stream once over the stored table file and return the resulting clean table.

    The stored table, one file or a folder of them, is the stream source; the
    clean table, its quarantine and the stream checkpoint are written below
    ``out_dir``.
    """
    source, table_path, ckpt = stream_path(data_dir, table), f"{out_dir}/table", f"{out_dir}/checkpoint"
    if table == "campaign_report_days":
        q = campaign_report_stream(spark, source, table_path, ckpt, f"{out_dir}/quarantine")
    elif table == "business_report_days":
        q = business_report_stream(spark, source, table_path, ckpt, f"{out_dir}/quarantine")
    elif table == "order_report_lines":
        q = order_lines_stream(spark, source, table_path, ckpt)
    else:
        raise ValueError(f"no stream ingest for {table}")
    q.awaitTermination()
    return stored(spark, table_path)
