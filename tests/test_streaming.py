"""Streaming ingest equals the batch result, survives restarts and re-uploads."""

from pyspark.sql import functions as F

from sellerlens import queries as Q
from sellerlens.plans.tables import append_new, stored
from sellerlens.streaming import ingest
from sellerlens.sources.tables import Tables


def _upload(df, folder, parts):
    # Several upload files, some repeating rows of earlier uploads.
    for i in range(parts):
        df.where(F.abs(F.hash(*df.columns)) % parts == i).coalesce(1).write.mode("append").parquet(folder)


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_campaign_stream_matches_batch_and_restarts(spark, data_root, tmp_path):
    data = str(data_root / "sf0.001")
    raw = Tables(spark, data).campaign_report_days
    src, table, ckpt = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    _upload(raw, src, 3)
    ingest.campaign_report_stream(spark, src, table, ckpt, str(tmp_path / "q")).awaitTermination()
    # A re-upload of the whole table arrives later; the restarted stream adds nothing.
    raw.coalesce(1).write.mode("append").parquet(src)
    ingest.campaign_report_stream(spark, src, table, ckpt, str(tmp_path / "q")).awaitTermination()
    want = Q.campaign_report_clean(spark, data)
    got = stored(spark, table)
    assert _rows(got, want.columns) == _rows(want, want.columns)


def test_business_stream_matches_batch(spark, data_root, tmp_path):
    data = str(data_root / "sf0.001")
    raw = Tables(spark, data).business_report_days
    src, table, ckpt = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    _upload(raw, src, 2)
    raw.coalesce(1).write.mode("append").parquet(src)
    ingest.business_report_stream(spark, src, table, ckpt, max_files_per_trigger=1).awaitTermination()
    want = Q.business_report_clean(spark, data)
    assert _rows(stored(spark, table), want.columns) == _rows(want, want.columns)


def test_order_lines_stream_matches_batch(spark, data_root, tmp_path):
    data = str(data_root / "sf0.001")
    raw = Tables(spark, data).order_report_lines
    src, table, ckpt = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    _upload(raw, src, 2)
    ingest.order_lines_stream(spark, src, table, ckpt).awaitTermination()
    raw.coalesce(1).write.mode("append").parquet(src)
    ingest.order_lines_stream(spark, src, table, ckpt).awaitTermination()
    want = Q.order_lines_clean(spark, data)
    assert _rows(stored(spark, table), want.columns) == _rows(want, want.columns)


def test_replayed_batch_writes_nothing_twice(spark, data_root, tmp_path):
    # A batch replayed after a lost executor or driver is merged a second time.
    data = str(data_root / "sf0.001")
    batch = Q.campaign_report_clean(spark, data)
    table = str(tmp_path / "table")
    append_new(batch, table, ["seller_id", "campaign_name", "date"], ["date"])
    append_new(batch, table, ["seller_id", "campaign_name", "date"], ["date"])
    assert stored(spark, table).count() == batch.count()


def test_registered_stream_reports_equal_batch(spark, data_root):
    data = str(data_root / "sf0.001")
    pairs = [
        (Q.campaign_report_stream_ingest, Q.campaign_report_clean),
        (Q.business_report_stream_ingest, Q.business_report_clean),
        (Q.order_lines_stream_dedupe, Q.order_lines_clean),
    ]
    for streamed, batch in pairs:
        a, b = streamed(spark, data), batch(spark, data)
        assert a.columns == b.columns
        assert _rows(a, a.columns) == _rows(b, b.columns)


def _in_folders(spark, data, folder, *tables):
    # The same tables, each as a folder of several files.
    for table in tables:
        spark.read.parquet(f"{data}/{table}.parquet").repartition(3).write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


def test_business_stream_and_alerts_read_tables_of_many_files(spark, data_root, tmp_path):
    data = str(data_root / "sf0.001")
    parts = _in_folders(spark, data, tmp_path, "business_report_days", "product_catalog")
    for report in (Q.business_report_stream_ingest, Q.stockout_alerts):
        got, want = report(spark, parts), report(spark, data)
        assert _rows(got, want.columns) == _rows(want, want.columns) != []


def test_campaign_stream_reads_a_table_of_many_files(spark, data_root, tmp_path):
    data = str(data_root / "sf0.001")
    got, want = Q.campaign_report_stream_ingest(spark, _in_folders(spark, data, tmp_path, "campaign_report_days")), Q.campaign_report_clean(spark, data)
    assert _rows(got, want.columns) == _rows(want, want.columns) != []


def test_order_lines_stream_reads_a_table_of_many_files(spark, data_root, tmp_path):
    data = str(data_root / "sf0.001")
    got, want = Q.order_lines_stream_dedupe(spark, _in_folders(spark, data, tmp_path, "order_report_lines")), Q.order_lines_clean(spark, data)
    assert _rows(got, want.columns) == _rows(want, want.columns) != []
