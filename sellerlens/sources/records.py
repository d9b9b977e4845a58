"""JSON record files kept by sellers: products, period history, keyword
snapshots and the cash ledger; read and written back whole.

A missing optional field is NULL instead of changing the table's shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

D = T.DoubleType()

PACKAGE = T.StructType(
    [
        T.StructField("width", D),
        T.StructField("length", D),
        T.StructField("lenght", D),  # older files spell it this way
        T.StructField("height", D),
        T.StructField("weight", D),
        T.StructField("cost", D),
    ]
)
FEES = T.StructType([T.StructField("amazon_fee", D), T.StructField("fulfillment_fee", D)])
PRODUCT_FILE = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("seller_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("price_before_discount", D),
        T.StructField("discount", D),
        T.StructField("rebate", D),
        T.StructField("exw_cost", D),
        T.StructField("package", PACKAGE),
        T.StructField("shipment_cost", D),
        T.StructField("fees", FEES),
        T.StructField("image", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)


def _read_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Records of JSON files that hold one array each, or one record a line."""
    first = spark.read.text(path).where("trim(value) <> ''").first()
    one_a_line = first is not None and first[0].strip().startswith("{") and first[0].strip().endswith("}")
    reader = spark.read.option("multiLine", not one_a_line)
    return (reader.schema(schema) if schema else reader).json(path)


def read_products_json(spark: SparkSession, path: str) -> DataFrame:
    """Product records (a JSON array or JSON lines); ``lenght`` is accepted for ``length``.

    A product without ASIN is known by its name.
    """
    raw = _read_json(spark, path, PRODUCT_FILE)
    pkg = F.col("package")
    fixed = F.struct(
        pkg["width"].alias("width"),
        F.coalesce(pkg["length"], pkg["lenght"]).alias("length"),
        pkg["height"].alias("height"),
        pkg["weight"].alias("weight"),
        pkg["cost"].alias("cost"),
    )
    return raw.withColumns({"asin": F.coalesce("asin", "name"), "package": fixed, "rebate": F.coalesce("rebate", F.lit(0.6))})


def write_products_json(products: DataFrame, path: str) -> None:
    """Write product records as JSON lines, rebate included."""
    cols = [c for c in PRODUCT_FILE.fieldNames() if c in products.columns]
    products.select(*cols).write.json(path)


LEDGER_FILE = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("amount", D),
        T.StructField("description", T.StringType()),
        T.StructField("file", T.ArrayType(T.StringType())),
        T.StructField("id", T.StringType()),
    ]
)


def read_ledger_json(spark: SparkSession, path: str, seller_id: str | None = None) -> DataFrame:
    """Ledger transactions with optional ``file`` and ``id``; ids are kept as text."""
    raw = _read_json(spark, path, LEDGER_FILE)
    return raw.select(
        F.col("id").alias("entry_id"),
        F.lit(seller_id).cast("string").alias("seller_id"),
        F.upper(F.trim("type")).alias("entry_type"),
        F.try_to_date("date").alias("entry_date"),
        "amount",
        "description",
        F.col("file").alias("receipts"),
    )


def write_ledger(entries: DataFrame, path: str) -> None:
    entries.write.parquet(path)


SNAPSHOT_FILE = T.StructType(
    [
        T.StructField("tracking_date", T.StringType()),
        T.StructField("keywords", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
    ]
)

# Field names of a stored keyword snapshot record -> column.
SNAPSHOT_FIELDS = {
    "ASIN": "asin",
    "Keyword": "keyword",
    "Search Volume": "search_volume",
    "CPR": "cpr",
    "Organic Rank": "organic_rank",
    "Sponsored Position": "sponsored_position",
    "Position": "position",
    "Ranking Competitors": "ranking_competitors",
    "Search Volume Classification": "volume_class",
    "Organic Rank Classification": "rank_class",
    "Campaign Structure": "recommended_structure",
    "Campaign Objective": "recommended_objective",
    "Competing Products": "competing_products",
    "Average Rank": "average_rank",
    "Search Query": "search_query",
    "Search Query Score": "search_query_score",
    "Search Query Volume": "search_query_volume",
    "Impressions: Total Count": "impressions_total",
    "Impressions: ASIN Count": "impressions_asin",
    "Clicks: Total Count": "clicks_total",
    "Clicks: ASIN Count": "clicks_asin",
    "Cart Adds: Total Count": "cart_adds_total",
    "Cart Adds: ASIN Count": "cart_adds_asin",
    "Purchases: Total Count": "purchases_total",
    "Purchases: ASIN Count": "purchases_asin",
    "Search Query CVR (%)": "market_cvr_pct",
    "ASIN CVR (%)": "asin_cvr_pct",
}
_LONGS = {
    "search_volume", "cpr", "organic_rank", "sponsored_position", "position", "ranking_competitors", "average_rank",
    "search_query_score", "search_query_volume", "impressions_total", "impressions_asin", "clicks_total", "clicks_asin",
    "cart_adds_total", "cart_adds_asin", "purchases_total", "purchases_asin",
}
_DOUBLES = {"market_cvr_pct", "asin_cvr_pct"}


def read_snapshots_json(spark: SparkSession, path: str) -> DataFrame:
    """Dated snapshot lists ``[{tracking_date, keywords: [...]}]`` as one row per keyword.

    Every field may hold ``-``; values are read as text and cast leniently.
    """
    raw = _read_json(spark, path, SNAPSHOT_FILE)
    rows = raw.select(F.try_to_date("tracking_date").alias("snapshot_date"), F.explode("keywords").alias("k"))
    cols = [F.col("snapshot_date")]
    for field, col in SNAPSHOT_FIELDS.items():
        v = F.nullif(F.col("k")[field], F.lit("-"))
        if col in _LONGS:
            v = v.try_cast("bigint")
        elif col in _DOUBLES:
            v = v.try_cast("double")
        cols.append(v.alias(col))
    return rows.select(*cols)


def write_snapshots(snapshots: DataFrame, path: str) -> None:
    """Snapshot rows partitioned by date, so history reads prune to the dates asked for."""
    snapshots.write.mode("append").partitionBy("snapshot_date").parquet(path)


def write_snapshots_json(snapshots: DataFrame, path: str) -> None:
    """The record form that ``read_snapshots_json`` reads: one record per product and date, ``-`` for no value."""
    fields = [(field, col) for field, col in SNAPSHOT_FIELDS.items() if col in snapshots.columns]
    keyword = F.struct(*(F.coalesce(F.col(col).cast("string"), F.lit("-")).alias(field) for field, col in fields))
    records = snapshots.groupBy("asin", "snapshot_date").agg(F.collect_list(keyword).alias("keywords"))
    records.select(F.date_format("snapshot_date", "yyyy-MM-dd").alias("tracking_date"), "keywords").write.json(path)


#: Fields that every period record has; others are kept as they come.
PERIOD_FIELDS = {
    "date": "string", "impressions": "bigint", "clicks": "bigint", "CPC": "double", "ppc_spend": "double", "ppc_orders": "bigint",
    "ppc_sales": "double", "total_orders": "bigint", "total_sales": "double", "sessions": "bigint", "current_units": "bigint",
}


def read_periods_json(spark: SparkSession, path: str) -> DataFrame:
    """Saved period records; ``date`` is ``yyyy-MM-dd__yyyy-MM-dd``, split into two dates."""
    raw = _read_json(spark, path)
    raw = raw.withColumns({c: F.col(c).cast(kind) if c in raw.columns else F.lit(None).cast(kind) for c, kind in PERIOD_FIELDS.items()})
    parts = F.split("date", "__")
    return raw.withColumns(
        {
            "start_date": F.try_to_date(parts[0]),
            "end_date": F.try_to_date(F.coalesce(F.get(parts, 1), parts[0])),
        }
    ).drop("date")


def write_periods_json(periods: DataFrame, path: str) -> None:
    """Write period records back with ``date`` as ``yyyy-MM-dd__yyyy-MM-dd``."""
    label = F.concat_ws("__", F.date_format("start_date", "yyyy-MM-dd"), F.date_format("end_date", "yyyy-MM-dd"))
    periods.withColumn("date", label).drop("start_date", "end_date").write.json(path)
