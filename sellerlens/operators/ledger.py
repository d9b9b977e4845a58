"""Cash ledger: clean entries, listings, balances, running balances,
payout posting, content-hash ids, removals and receipt lookup.

Entries carry a signed amount and one of four account types.  Identical
entries share one ``entry_id``, so every report first keeps one row per id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCOUNT_TYPES = ("OPERATIONS", "INVENTORY", "TAX", "PROFIT")
PAYMENT_DESCRIPTION = "Amazon payment"
INVENTORY_DESCRIPTION = "Deduct inventory costs"
PROFIT_OUT_DESCRIPTION = "Deduct deserved profit"
PROFIT_IN_DESCRIPTION = "Add deserved profit"
PROFIT_SHARE = 0.03
MISSING_ID = "ffffffffffffffff"


def normalised_type():
    return F.upper(F.trim("entry_type"))


def ledger_rows(raw: DataFrame) -> DataFrame:
    """One row per entry id, with the account type trimmed and upper-cased."""
    return raw.dropDuplicates(["entry_id"]).withColumn("entry_type", normalised_type())


def has_receipt():
    return F.coalesce(F.size("receipts") > 0, F.lit(False))


def ledger_ingest(raw: DataFrame, as_of: str) -> DataFrame:
    """Clean ledger with validation issues: future date, unknown type, hand-entered profit."""
    rows = ledger_rows(raw)
    issues = F.array_compact(
        F.array(
            F.when(F.col("entry_date") > F.lit(as_of).cast("date"), F.lit("future_date")),
            F.when(~F.col("entry_type").isin(*ACCOUNT_TYPES), F.lit("unknown_type")),
            F.when(
                (F.col("entry_type") == "PROFIT")
                & ~F.coalesce(F.col("description") == PROFIT_IN_DESCRIPTION, F.lit(False)),
                F.lit("manual_profit"),
            ),
        )
    )
    return rows.select(
        "entry_id", "seller_id", "entry_type", "entry_date", "amount", "description",
        has_receipt().alias("has_receipt"), issues.alias("issues"), "receipts",
    )


def ledger_view(raw: DataFrame) -> DataFrame:
    """Listing, newest first: type capitalised ('Operations'), has-receipt flag."""
    rows = raw.dropDuplicates(["entry_id"])
    t = F.col("entry_type")
    shown = F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))
    return rows.select(
        "entry_id", "seller_id", "entry_date", shown.alias("entry_type"), "description", "amount",
        has_receipt().alias("has_receipt"),
    ).orderBy(F.col("entry_date").desc(), F.col("entry_id").asc())


def account_balances(entries: DataFrame) -> DataFrame:
    """Per seller: operations, inventory and profit account totals (0 when none)."""
    def total(kind: str):
        return F.coalesce(F.sum(F.when(F.col("entry_type") == kind, F.col("amount"))), F.lit(0.0)).alias(kind.lower())

    return entries.groupBy("seller_id").agg(total("OPERATIONS"), total("INVENTORY"), total("PROFIT"))


def running_balance(entries: DataFrame) -> DataFrame:
    """Per seller, account type and day: net amount and the balance through that day.

    Entries are first reduced to one row per seller, type and day, so the
    ordered window holds at most one row per calendar day of an account.
    """
    daily = entries.groupBy("seller_id", "entry_type", "entry_date").agg(F.sum("amount").alias("day_amount"))
    w = Window.partitionBy("seller_id", "entry_type").orderBy("entry_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("balance", F.sum("day_amount").over(w))


def payout_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("seller_id").agg(
        F.count_if(F.col("description") == PAYMENT_DESCRIPTION).alias("payment_entries"),
        F.count(F.lit(1)).alias("all_entries"),
    )


def post_payouts(payouts: DataFrame, profit_share: float = PROFIT_SHARE) -> DataFrame:
    """Each payout's ledger entries, expanded in the row with ``inline`` (no shuffle).

    Payment in, inventory cost out, and, when the margin is positive, the
    deserved profit moved from operations to the profit account.  A payout's
    amounts sum to ``amount - units * cost_per_unit``.
    """
    inv = F.col("number_units_sold") * F.col("cost_per_unit")
    p = profit_share * (F.col("amount") - inv)
    none = F.lit(None).cast("array<string>")

    def entry(seq: int, kind: str, amount, description: str, receipts):
        return F.struct(
            F.lit(seq).alias("seq"),
            F.lit(kind).alias("entry_type"),
            amount.cast("double").alias("amount"),
            F.lit(description).alias("description"),
            receipts.alias("receipts"),
        )

    entries = F.array(
        entry(1, "OPERATIONS", F.col("amount"), PAYMENT_DESCRIPTION, F.col("receipt")),
        entry(2, "OPERATIONS", -inv, INVENTORY_DESCRIPTION, none),
        entry(3, "OPERATIONS", -p, PROFIT_OUT_DESCRIPTION, none),
        entry(4, "PROFIT", p, PROFIT_IN_DESCRIPTION, none),
    )
    kept = F.filter(entries, lambda e: (e["seq"] <= 2) | (p > 0))
    return (
        payouts.where(F.col("cost_per_unit").isNotNull())
        .select("payout_id", "seller_id", F.col("payout_date").alias("entry_date"), F.inline(kept))
        .select("payout_id", "seq", "seller_id", "entry_type", "entry_date", "amount", "description", "receipts")
    )


def content_ids(entries: DataFrame) -> DataFrame:
    """SHA-256 of ``seller|TYPE|date|amount|description`` per entry id; equal content, equal id."""
    text = F.concat_ws(
        "|",
        F.col("seller_id"),
        F.col("entry_type"),
        F.date_format("entry_date", "yyyy-MM-dd"),
        F.col("amount").cast("decimal(18,2)").cast("string"),
        F.coalesce(F.col("description"), F.lit("")),
    )
    return entries.select("entry_id", F.sha2(text, 256).alias("content_id"))


def remove_transactions(stored: DataFrame, requested_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove one stored copy per requested id; returns (remaining copies per id, ids not found).

    ``stored`` may hold several identical copies of an entry; the result
    keeps ``copies`` per id so the new ledger can be written elsewhere.
    """
    copies = stored.groupBy("entry_id").agg(F.count(F.lit(1)).alias("copies"))
    req = requested_ids.select("entry_id").distinct().withColumn("_remove", F.lit(1))
    remaining = (
        copies.join(req, "entry_id", "left")
        .select("entry_id", (F.col("copies") - F.coalesce("_remove", F.lit(0))).alias("copies"))
        .where(F.col("copies") > 0)
    )
    missing = req.join(copies, "entry_id", "left_anti").select("entry_id")
    return remaining, missing


def unknown_type_ids(raw: DataFrame, extra: Sequence[str] = (MISSING_ID,)) -> DataFrame:
    """Ids of entries whose type is not a known account, plus ``extra`` ids."""
    spark = raw.sparkSession
    bad = raw.where(~normalised_type().isin(*ACCOUNT_TYPES)).select("entry_id")
    more = spark.createDataFrame([(i,) for i in extra], "entry_id string")
    return bad.unionByName(more).distinct()


def receipt_lookup(entries: DataFrame, requested_ids: DataFrame) -> DataFrame:
    """Receipt files per requested id: 'found' per file, 'no documents', or 'not found'."""
    req = requested_ids.select("entry_id").distinct()
    j = req.join(entries.select("entry_id", "receipts", F.lit(True).alias("_known")), "entry_id", "left")
    exploded = j.select(
        "entry_id",
        "_known",
        F.posexplode_outer(F.when(F.size("receipts") > 0, F.col("receipts"))).alias("position", "receipt"),
    )
    status = (
        F.when(F.col("_known").isNull(), "not found")
        .when(F.col("position").isNull(), "no documents")
        .otherwise("found")
    )
    return exploded.select("entry_id", F.col("position").cast("int"), status.alias("status"), "receipt")
