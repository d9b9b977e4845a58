"""Days that no uploaded report covers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def report_gaps(spans: DataFrame, wanted: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """``seller_id, report, gap_start, gap_end, days``: runs of uncovered days within a range.

    ``spans`` has ``seller_id, report, start, end`` (days included; a null or
    reversed span covers nothing) and ``wanted`` the ``seller_id, report`` to
    judge.  Spans may repeat, touch, overlap or lie within one another: a gap
    opens wherever a span starts later than the day after all before it end.
    """
    key = ["seller_id", "report"]
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    inside = spans.where((F.col("start") <= F.col("end")) & (F.col("end") >= first) & (F.col("start") <= last))
    longest = inside.groupBy(*key, "start").agg(F.max("end").alias("end"))
    after = wanted.select(*key, F.date_add(last, 1).alias("start"), F.date_add(last, 1).alias("end"))
    before = Window.partitionBy(*key).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.greatest(F.max("end").over(before), F.date_sub(first, 1)), F.date_sub(first, 1))
    gaps = longest.unionByName(after).select(*key, F.date_add(covered, 1).alias("gap_start"), F.date_sub("start", 1).alias("gap_end"))
    return gaps.where("gap_start <= gap_end").withColumn("days", (F.datediff("gap_end", "gap_start") + 1).cast("bigint"))
