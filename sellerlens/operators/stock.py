"""Which purchase orders the units sold came from, and what they cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fifo_unit_cost(lots: DataFrame, sales: DataFrame) -> DataFrame:
    """Per asin, date and lot used: units taken, oldest lot first, and their cost.

    ``lots`` has ``asin, order_name, ordered_on, units, unit_cost`` and
    ``sales`` has ``asin, date, units``, one row per product and day.  Units
    beyond all lots have no lot and no cost.

    Both sides become borders on one line of units, counted from a product's
    first.  Between two neighbouring borders the lot and the day stay the
    same, so a product gives as many rows as it has lots and days, never their
    product.
    """
    def borders(rows: DataFrame, order: list[str], name: str, fields: list[str]) -> DataFrame:
        """Where the units of each row start, as a struct ``name``, and a struct of nulls where the last ones end."""
        rows = rows.where("units > 0").withColumn("end", F.sum("units").over(Window.partitionBy("asin").orderBy(*order)))
        start = rows.select("asin", (F.col("end") - F.col("units")).alias("at"), F.struct(*fields).alias(name))
        nothing = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in start.schema[name].dataType])
        return start.unionByName(rows.groupBy("asin").agg(F.max("end").alias("at")).withColumn(name, nothing))

    line = borders(lots, ["ordered_on", "order_name"], "lot", ["order_name", "unit_cost"])
    line = line.unionByName(borders(sales, ["date"], "day", ["date"]), allowMissingColumns=True)
    order = Window.partitionBy("asin").orderBy("at")
    current = order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    spans = line.groupBy("asin", "at").agg(F.max("lot").alias("lot"), F.max("day").alias("day"))
    spans = spans.select(
        "asin", (F.lead("at").over(order) - F.col("at")).alias("units"),
        F.last("lot", ignorenulls=True).over(current).alias("lot"), F.last("day", ignorenulls=True).over(current).alias("day"),
    )
    return spans.where("day.date is not null and units > 0").select(
        "asin", "day.date", "lot.order_name", "units", "lot.unit_cost", (F.col("units") * F.col("lot.unit_cost")).alias("cost")
    )
