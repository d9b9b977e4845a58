"""Ship-state resolution against the county lookup, and shipped lines per state.

Order exports spell the ship state freely: abbreviations, full names in any
case, trailing spaces, foreign regions.  The county lookup has one row per
county and does not grow with the order data, so Spark can broadcast its
per-spelling index (at most two rows per state) to the order lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHIPPED = "Shipped"


def state_index(states: DataFrame) -> DataFrame:
    """Lower-cased spelling -> (state_abbr, smallest county FIPS); a full name beats an abbreviation."""
    by_name = states.groupBy(F.lower(F.trim("state_name")).alias("spelling")).agg(
        F.min(F.struct(F.lit(0).alias("prio"), "state_abbr", "county_fips")).alias("m")
    )
    by_abbr = states.groupBy(F.lower(F.trim("state_abbr")).alias("spelling")).agg(
        F.min(F.struct(F.lit(1).alias("prio"), "state_abbr", "county_fips")).alias("m")
    )
    best = by_name.unionByName(by_abbr).groupBy("spelling").agg(F.min("m").alias("m"))
    return best.select("spelling", F.col("m.state_abbr").alias("state_abbr"), F.col("m.county_fips").alias("county_fips"))


def order_line_rows(lines: DataFrame) -> DataFrame:
    """One row per order and SKU (rows equal on that key are copies)."""
    return lines.dropDuplicates(["amazon_order_id", "sku"])


def resolve_ship_state(lines: DataFrame, states: DataFrame) -> DataFrame:
    """Each line's state abbreviation and first county code; unmatched lines are dropped."""
    idx = state_index(states)
    keyed = lines.withColumn("spelling", F.lower(F.trim("ship_state")))
    return keyed.join(idx, "spelling", "inner").select(
        "amazon_order_id", "sku", "order_status", "ship_state", "state_abbr", "county_fips"
    )


def unresolved_lines(lines: DataFrame, states: DataFrame) -> DataFrame:
    idx = state_index(states).select("spelling")
    keyed = lines.withColumn("spelling", F.lower(F.trim("ship_state")))
    return keyed.join(idx, "spelling", "left_anti").drop("spelling")


def shipped_orders_by_state(lines: DataFrame, states: DataFrame) -> DataFrame:
    """Shipped order lines per state, with the state's smallest county code."""
    shipped = lines.where(F.col("order_status") == SHIPPED)
    resolved = resolve_ship_state(shipped, states)
    counts = resolved.groupBy("state_abbr").agg(F.count(F.lit(1)).alias("shipped_lines"))
    first_county = states.groupBy("state_abbr").agg(F.min("county_fips").alias("county_fips"))
    return counts.join(first_county, "state_abbr", "left").select(
        "state_abbr", "county_fips", "shipped_lines"
    )
