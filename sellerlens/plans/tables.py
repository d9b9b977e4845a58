"""Two ways to write result tables so that a stopped job can simply run again.

``append_new`` adds rows to an ordinary Parquet table with Spark's own append,
leaving out keys that are stored: a rerun adds what a stopped write left out.

``write_run`` writes each run into a fresh folder ``run=000001`` of the table.
A run counts once Spark has marked it with ``_SUCCESS``.  Depending on the
table, a reader takes the newest run (``newest``), all of them (``history``),
or for each month or week the newest that has it (``newest_parts``).

Nothing is ever deleted or overwritten.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _list(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Folders below ``path`` whose names start with ``prefix``, in order."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return [join_path(path, n) for n in sorted(names) if n.startswith(prefix)]


def join_path(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts])


def _writer(df: DataFrame, partition_by: Sequence[str]):
    # Few files per output partition; adaptive execution splits a skewed partition.
    return df.hint("rebalance", *partition_by).write.partitionBy(*partition_by) if partition_by else df.write


@contextmanager
def _few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Each task lists many folders; by default there is a task for every folder, which takes longer to start than to run."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(before), 2 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def _read(spark: SparkSession, table: str, folders: Sequence[str], schema: StructType | None) -> DataFrame | None:
    if not folders:
        return None
    reader = spark.read.option("basePath", table)
    with _few_listing_tasks(spark):
        return (reader.schema(schema) if schema else reader).parquet(*folders).drop("run")


def runs(spark: SparkSession, table: str) -> list[str]:
    """Folders of the complete runs, oldest first."""
    return [f for f in _list(spark, table, "run=") if _list(spark, f, "_SUCCESS")]


def _small_parts_writer(df: DataFrame, partition_by: Sequence[str]):
    # Files cost more than rows here, so all tasks write.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *partition_by).write.partitionBy(*partition_by)


def write_run(df: DataFrame, table: str, partition_by: Sequence[str] = (), once: str | None = None, small_parts: bool = False) -> str | None:
    """Write ``df`` as a run and return its folder; a run named ``once`` is only written if none has that name yet.

    ``small_parts`` is for results with very many partitions of a few rows each.
    """
    spark, name = df.sparkSession, f"-{once}" if once else ""
    if once and any(f.endswith(name) for f in runs(spark, table)):
        return None
    last = _list(spark, table, "run=")[-1:]
    number = int(last[0].rpartition("run=")[2][:6]) + 1 if last else 1
    folder = join_path(table, f"run={number:06d}{name}")
    (_small_parts_writer if small_parts else _writer)(df, partition_by).mode("errorifexists").parquet(folder)
    return folder


def newest(spark: SparkSession, table: str, schema: StructType | None = None) -> DataFrame | None:
    """The rows of the newest complete run; None before the first."""
    return _read(spark, table, runs(spark, table)[-1:], schema)


def history(spark: SparkSession, table: str, schema: StructType | None = None) -> DataFrame | None:
    """The rows of all complete runs; None before the first."""
    return _read(spark, table, runs(spark, table), schema)


def newest_parts(spark: SparkSession, table: str, column: str, schema: StructType | None = None) -> DataFrame | None:
    """For each value of the first partition column, the rows of the newest complete run that has it."""
    parts = {f.rpartition("/")[2]: f for run in runs(spark, table) for f in _list(spark, run, f"{column}=")}
    return _read(spark, table, list(parts.values()), schema)


def stored(spark: SparkSession, table: str, schema: StructType | None = None) -> DataFrame | None:
    """The rows of a table that ``append_new`` writes; None before its first write."""
    return _read(spark, table, [table] if _list(spark, table, "_SUCCESS") else [], schema)


def touched(known: DataFrame, df: DataFrame, column: str) -> DataFrame:
    """The rows of ``known`` in those partitions by ``column`` (a day, week or month) that ``df`` has rows for."""
    values = [r[0] for r in df.select(column).distinct().collect()]
    null = F.col(column).isNull() & F.lit(None in values)
    return known.where(F.col(column).isin([v for v in values if v is not None]) | null)


def append_new(df: DataFrame, table: str, keys: Sequence[str], partition_by: Sequence[str] = ()) -> None:
    """Add the rows of ``df``, which holds each key once, whose ``keys`` are not in the table yet.

    Only the partitions that ``df`` touches are read.
    """
    new = df
    if _list(df.sparkSession, table, ""):
        known = _read(df.sparkSession, table, [table], df.schema)
        known = touched(known, df, partition_by[0]) if partition_by else known
        new = df.join(known.select(*keys), list(keys), "left_anti").select(df.columns)
    _writer(new, partition_by).mode("append").parquet(table)
