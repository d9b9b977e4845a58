"""How daily figures move: lasting shifts of a product's sales, and what ad spend does to them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def best_starts(sums: Column, squares: Column, penalty: Column, near: Column, shortest: int) -> Column:
    """First positions of the runs whose squared errors plus penalties are least.

    ``sums`` and ``squares`` run from 0 over the first days.  The fold keeps
    the best split of every beginning of the series and extends it by one day
    a step.  Of equal totals the one with fewer runs, then earlier cuts, wins.
    """
    kind = "struct<total: double, runs: int, starts: array<int>>"
    none = F.struct(F.lit(float("inf")).alias("total"), F.lit(0).alias("runs"), F.array().cast("array<int>").alias("starts")).cast(kind)
    empty = F.array(F.struct(F.lit(0.0).alias("total"), F.lit(0).alias("runs"), F.array().cast("array<int>").alias("starts")).cast(kind))

    def extend(splits: Column, end: Column) -> Column:
        def offer(start: Column) -> Column:
            part = F.get(sums, end) - F.get(sums, start)
            error = F.get(squares, end) - F.get(squares, start) - part * part / (end - start)
            before = F.get(splits, start)
            total = before["total"] + error + penalty
            return F.struct(F.rint(total / near).alias("size"), before["runs"].alias("runs"), before["starts"].alias("starts"), start.alias("start"), total.alias("total"))

        best = F.array_min(F.transform(F.sequence(F.lit(0), end - shortest), offer))
        longer = let(best, lambda b: F.struct(b["total"].alias("total"), (b["runs"] + 1).alias("runs"), F.array_append(b["starts"], b["start"]).alias("starts")).cast(kind))
        return F.array_append(splits, F.when(end < shortest, none).otherwise(longer)).cast(f"array<{kind}>")

    return F.aggregate(F.sequence(F.lit(1), F.size(sums) - 1), empty.cast(f"array<{kind}>"), extend, lambda splits: F.element_at(splits, -1)["starts"])


def sales_level_shifts(daily: DataFrame, shortest: int = 7) -> DataFrame:
    """``asin, run, start_date, end_date, days, mean_units, change`` for each level of a product's daily units.

    ``daily`` has ``asin, date, units``, one row per product and report day;
    days without a row are skipped.  Runs have at least ``shortest`` report
    days; a product with fewer than twice that many has one run.  Each run
    costs ``3 * ln(days) * v``, with v half the mean squared difference between
    neighbouring days, so only lasting shifts are worth one.
    """
    order = Window.partitionBy("asin").orderBy("date")
    units = F.col("units").cast("double")
    tasks = int(daily.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # few bytes but much work, so don't join small tasks
    rows = daily.where("units is not null").repartition(tasks, "asin").select("asin", "date", F.sum(units).over(order).alias("sum"), F.sum(units * units).over(order).alias("square"), (units - F.lag(units).over(order)).alias("step"))
    series = rows.groupBy("asin").agg(F.sort_array(F.collect_list(F.struct("date", "sum", "square"))).alias("days"), F.avg(F.col("step") * F.col("step")).alias("noise"))
    from_zero = lambda c: F.concat(F.array(F.lit(0.0)), F.transform("days", lambda d: d[c]))
    series = series.select("asin", "days", "noise", F.size("days").alias("n"), from_zero("sum").alias("sums"), from_zero("square").alias("squares"))
    starts = best_starts(F.col("sums"), F.col("squares"), 1.5 * F.log("n") * F.col("noise"), 1e-9 * (1 + F.element_at("squares", -1)), shortest)
    split = series.withColumn("starts", F.when(F.col("n") < 2 * shortest, F.array(F.lit(0))).otherwise(starts)).withColumn("ends", F.concat(F.slice("starts", 2, F.col("n")), F.array("n")))
    mean = lambda start, end: (F.get("sums", end) - F.get("sums", start)) / (end - start)
    run = lambda start, k: F.struct(
        (k + 1).cast("bigint").alias("run"), F.get("days", start)["date"].alias("start_date"), F.get("days", F.get("ends", k) - 1)["date"].alias("end_date"),
        (F.get("ends", k) - start).cast("bigint").alias("days"), mean(start, F.get("ends", k)).alias("mean_units"),
        F.when(k > 0, mean(start, F.get("ends", k)) - mean(F.get("starts", k - 1), start)).alias("change"),
    )
    return split.select("asin", F.inline(F.transform("starts", run)))


def ad_spend_effect(days: DataFrame, longest_lag: int = 14) -> DataFrame:
    """Per seller and lag, the line through daily sales over the ad spend of so many days before.

    ``days`` has ``seller_id, date, sales, ad_spend``, one row per seller and
    day.  A day is paired with the day exactly ``lag_days`` earlier; if that
    has no row there is no pair.  ``best`` marks the seller's lag with the
    greatest ``r_squared``, the smallest of equals.
    """
    lags = F.explode(F.sequence(F.lit(0), F.lit(longest_lag))).alias("lag_days")
    spend = days.select("seller_id", F.col("date").alias("spent_on"), F.col("ad_spend").cast("double").alias("x"), lags)
    spend = spend.select("seller_id", "lag_days", "x", F.date_add("spent_on", F.col("lag_days")).alias("date"))
    pairs = spend.join(days.select("seller_id", "date", F.col("sales").cast("double").alias("y")), ["seller_id", "date"]).where("x is not null and y is not null")
    lines = pairs.groupBy("seller_id", "lag_days").agg(
        F.count("*").alias("n"), F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("intercept"), F.regr_r2("y", "x").alias("r_squared"),
        (F.min("x") < F.max("x")).alias("x_varies"), (F.min("y") < F.max("y")).alias("y_varies"),
    )
    fits = (F.col("n") >= 3) & F.col("x_varies")
    every = days.select("seller_id").distinct().select("seller_id", lags).join(lines, ["seller_id", "lag_days"], "left")
    fitted = every.select(
        "seller_id", "lag_days", F.coalesce("n", F.lit(0)).cast("bigint").alias("pairs"),
        F.when(fits, F.col("slope")).alias("slope"), F.when(fits, F.col("intercept")).alias("intercept"), F.when(fits & F.col("y_varies"), F.col("r_squared")).alias("r_squared"),
    )
    rank = F.row_number().over(Window.partitionBy("seller_id").orderBy(F.desc_nulls_last("r_squared"), "lag_days"))
    return fitted.withColumn("best", (rank == 1) & F.col("r_squared").isNotNull())
