"""Business rules on small hand-built rows, with values worked out by hand,
boundary cases on both sides of every threshold, and null or zero inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sellerlens.functions import labels as L
from sellerlens.operators import ledger as LG
from sellerlens.operators import performance as P
from sellerlens.operators import products as PR
from sellerlens.operators import search_terms as S


def approx(x, digits=6):
    return pytest.approx(x, abs=10 ** -digits)


def test_bid_rule_outcomes(spark):
    rows = [
        # clicks, sales, cpc, acos, target acos in name, click share
        (20, 0.0, 0.8, None, 0, 6.0),
        (5, 0.0, 0.8, None, 0, 6.0),
        (12, 0.0, 0.8, None, 0, 6.0),
        (20, 10.0, 0.8, 0.2, 0, 1.0),
        (20, 10.0, 0.8, 0.6, 0, 6.0),
        (20, 10.0, 0.8, 0.3, 0, 1.0),
        (20, 10.0, None, 0.6, 0, 1.0),
        (20, 10.0, 0.0, 0.6, 0, 1.0),
        (20, 10.0, 0.8, 0.45, 50, 1.0),
    ]
    df = spark.createDataFrame(rows, "clicks long, sales double, cpc double, acos double, tacos int, share double")
    bid, rule, flag = S.bid_rule(
        F.col("clicks"), F.col("sales"), F.col("cpc"), F.col("acos"), F.col("tacos"), F.col("share")
    )
    out = df.select(bid.alias("b"), rule.alias("r"), flag.alias("f")).collect()
    assert out[0]["b"] == approx(0.542721) and out[0]["r"] == "zero_sales_cut" and out[0]["f"] == "High Traffic Zero Sales"
    assert out[1]["b"] == approx(0.88) and out[1]["r"] == "zero_sales_raise" and out[1]["f"] is None
    assert out[2]["b"] == approx(0.0006) and out[2]["r"] == "zero_sales_gap" and out[2]["f"] == "High Traffic High ACOS"
    assert out[3]["b"] == approx(0.88) and out[3]["r"] == "low_acos_raise"
    assert out[4]["b"] == approx(0.40) and out[4]["r"] == "high_acos_cut" and out[4]["f"] == "High Traffic High ACOS"
    assert out[5]["b"] is None and out[5]["r"] == "hold"
    assert out[6]["r"] == "hold" and out[7]["r"] == "hold"
    # Own target of 50 % in the campaign name: ACOS 0.45 is below it.
    assert out[8]["r"] == "low_acos_raise"


def test_campaign_name_labels(spark):
    names = [
        ("X - 15 KW - Boost - ACOS 45", "soap", "5 KW", "Boost", 45),
        ("RHN - SP - 5KW - ACOS 100", "mat", "5 KW", "-", 10),
        ("HX - SP - Auto - Stay on Top - ACOS 25%", "close-match", "-", "Stay on Top", 25),
        ("USU - SP - Auto - Boost - acos5", "x", "-", "Boost", 5),
        ("NVI | SP | magnetic picture frame | StayOnTop | ACOS", "magnetic picture frame", "1 KW", "Stay on Top", 0),
        ("ZYG - SP - 10KW - Maintenance", "bath mat", "10 KW", "Maintenance", 0),
        ("A - acosx5", "q", "-", "-", 0),
    ]
    df = spark.createDataFrame([n[:2] for n in names], "campaign_name string, targeting string")
    out = S.with_campaign_labels(df).collect()
    for row, (_, _, structure, objective, acos) in zip(out, names):
        assert (row["campaign_structure"], row["campaign_objective"], row["campaign_target_acos"]) == (
            structure, objective, acos)


def test_keyword_class_boundaries(spark):
    df = spark.createDataFrame([(sv,) for sv in (249, 250, 999, 1000, 1999, 2000)], "sv long")
    got = df.select(L.volume_class("sv").alias("v"), L.recommended_structure("sv").alias("s")).collect()
    assert [r["v"] for r in got] == ["Poor", "Decent", "Decent", "Decent", "Decent", "High"]
    assert [r["s"] for r in got] == ["All KW", "10 KW", "10 KW", "5 KW", "5 KW", "1 KW"]
    ranks = spark.createDataFrame([(r,) for r in (0, 19, 20, 50, 51)], "r long")
    assert [x[0] for x in ranks.select(L.rank_class("r")).collect()] == [
        "Inexistent", "Premium", "Strikezone", "Strikezone", "Low"]
    obj = spark.createDataFrame(
        [("1 KW", "Premium"), ("5 KW", "Low"), ("10 KW", "Premium")], "s string, r string"
    ).select(L.recommended_objective("s", "r")).collect()
    assert [x[0] for x in obj] == ["Stay on Top: Low ACOS", "Boost: High ACOS / Maintenance: Low ACOS", "Minimize ACOS"]
    rel = spark.createDataFrame([(801, 4, 3), (800, 4, 3), (801, 3, 3), (801, 4, 2), (801, None, 3)],
                                "sv long, c long, p long")
    assert [x[0] for x in rel.select(L.relative_rank_class("sv", "c", "p")).collect()] == [
        "Bad", "Good", "Good", "Good", "Good"]


def test_daily_profit_example(spark):
    perf = spark.createDataFrame(
        [("S", dt.date(2025, 7, 1), 50.0, 100.0, 400.0, 10, 10, 200)],
        "seller_id string, date date, ad_spend double, ad_sales double, sales double, units long, "
        "order_items long, sessions long",
    )
    r = P.daily_profit(perf).first()
    assert r["fees"] == approx(134.29) and r["net"] == approx(374.0) and r["payout"] == approx(189.71)
    assert r["profit_before_ads"] == approx(103.51) and r["profit"] == approx(53.51) and r["profit_taxed"] == approx(42.01)
    zero = spark.createDataFrame(
        [("S", dt.date(2025, 7, 1), 0.0, 0.0, 0.0, 0, 0, 0)],
        "seller_id string, date date, ad_spend double, ad_sales double, sales double, units long, "
        "order_items long, sessions long",
    )
    z = P.daily_profit(zero).first()
    assert z["conversion_pct"] is None and z["margin_pct"] is None


def test_period_example(spark):
    periods = spark.createDataFrame(
        [("S", dt.date(2026, 1, 5), "both", 9400, 310, 16, 358.27, 640.83, 66, 2431.35, 1848)],
        "seller_id string, week_start date, side string, impressions long, clicks long, ad_orders long, "
        "ad_spend double, ad_sales double, orders long, sales double, sessions long",
    )
    ad = P.period_ad_kpis(periods).first()
    tr = P.period_traffic_kpis(periods).first()
    pp = P.period_profit(periods).first()
    assert ad["acos"] == approx(0.559072) and tr["tacos"] == approx(0.147354)
    assert tr["cost_of_conversion"] == approx(5.428333)
    assert pp["payout"] == approx(1515.27, 2) and pp["payout_after_ads"] == approx(1157.00, 2)
    assert pp["profit"] == approx(616.35, 2) and pp["profit_after_ads"] == approx(258.08, 2)
    none = periods.withColumn("orders", F.lit(0).cast("long")).withColumn("sales", F.lit(0.0))
    n = P.period_profit(none).first()
    assert n["unit_profit"] == 0.0 and n["margin"] == 0.0
    assert P.period_traffic_kpis(none).first()["sessions_per_conversion"] == 0.0


def _product(spark, data_root, **over):
    schema = spark.read.parquet(str(data_root / "sf0.001" / "product_catalog.parquet")).schema
    base = dict(
        asin="B0X", seller_id="S", name="Dispenser", price_before_discount=39.99, discount=0.05, rebate=None,
        exw_cost=7.46, package=dict(width=20.0, length=25.9, height=12.5, weight=1.22, cost=2.2), shipment_cost=3.96,
        fees=dict(amazon_fee=6.69, fulfillment_fee=7.33),
        carton=dict(width=52.0, length=29.0, height=45.0, weight=9.98, number_packages=6),
        stock_flows=[dict(month=8, initial_units_stored=474, average_daily_units_sold=5),
                     dict(month=10, initial_units_stored=474, average_daily_units_sold=5),
                     dict(month=3, initial_units_stored=100, average_daily_units_sold=5),
                     dict(month=4, initial_units_stored=100, average_daily_units_sold=0)],
        lead_time_days=90, current_stock=504, daily_sales=5, bom=[], updated_at=dt.datetime(2025, 7, 1),
    )
    base.update(over)
    return spark.createDataFrame([base], schema)


def test_product_economics_examples(spark, data_root):
    products = PR.current_products(_product(spark, data_root))
    econ = PR.unit_economics(products)
    e = econ.first()
    assert e["price"] == approx(37.3905) and e["cost"] == approx(13.62) and e["profit"] == approx(9.7505)
    assert e["margin"] == approx(0.260775) and e["roi"] == approx(0.715896)
    assert PR.fee_audit(products).first()["fee_ok"] is True
    storage = {r["month"]: r for r in PR.storage_cost(products).collect()}
    assert storage[8]["cubic_feet"] == approx(0.228662)
    assert storage[8]["storage_per_unit_sold"] == approx(0.496565)
    assert storage[10]["storage_per_unit_sold"] == approx(1.435850)
    assert storage[3]["stockout"] is True and storage[3]["storage_per_unit_sold"] is None
    assert storage[4]["storage_per_unit_sold"] is None
    sap = {r["month"]: r for r in PR.stock_aware_profit(products).collect()}
    assert sap[8]["profit"] == approx(5.514885) and sap[8]["margin"] == approx(0.147494)
    grid = PR.margin_scenarios(products)
    assert grid.count() == 45
    cell = grid.where((F.col("daily") == 5) & (F.abs(F.col("tacos") - 0.10) < 1e-9)).first()
    assert cell["margin"] == approx(0.147494) and cell["monthly_profit"] == approx(841.02, 2)
    assert PR.carton_audit(products).first()["carton_ok"] is True
    plan = PR.reorder_plan(products, "2026-06-30").first()
    assert plan["days_of_cover"] == approx(100.8) and plan["reorder_in_days"] == 6
    assert plan["reorder_date"] == dt.date(2026, 7, 6)


def test_carton_limits_and_fee_mismatch(spark, data_root):
    side = _product(spark, data_root, carton=dict(width=63.0, length=29.0, height=45.0, weight=9.98, number_packages=6))
    heavy = _product(spark, data_root, asin="B0Y",
                     carton=dict(width=52.0, length=29.0, height=45.0, weight=22.6, number_packages=6))
    packed = _product(spark, data_root, asin="B0Z",
                      carton=dict(width=52.0, length=29.0, height=45.0, weight=7.32, number_packages=6))
    none = _product(spark, data_root, asin="B0W", carton=None, fees=dict(amazon_fee=6.70, fulfillment_fee=7.33))
    got = {r["asin"]: r for r in PR.carton_audit(side.union(heavy).union(packed).union(none)).collect()}
    assert got["B0X"]["reasons"] == ["side"] and got["B0Y"]["reasons"] == ["weight"]
    assert got["B0Z"]["reasons"] == ["packages"] and got["B0W"]["carton_ok"] is None
    assert PR.fee_audit(none).first()["fee_ok"] is False


def test_current_version_wins_and_zero_sales(spark, data_root):
    old = _product(spark, data_root, price_before_discount=10.0, updated_at=dt.datetime(2025, 1, 1))
    new = _product(spark, data_root, daily_sales=0, updated_at=dt.datetime(2025, 8, 1))
    cur = PR.current_products(old.union(new))
    assert cur.count() == 1 and cur.first()["price_before_discount"] == 39.99 and cur.first()["rebate"] == 0.6
    plan = PR.reorder_plan(cur, "2026-06-30").first()
    assert plan["days_of_cover"] is None and plan["reorder_in_days"] is None and plan["reorder_date"] is None


def test_payout_posting_example(spark):
    payouts = spark.createDataFrame(
        [(1, "S", dt.date(2024, 1, 5), 6500.0, 150, 15.0, ["r.pdf"]),
         (2, "S", dt.date(2024, 1, 6), 2000.0, 150, 15.0, None),
         (3, "S", dt.date(2024, 1, 7), 100.0, 0, None, None)],
        "payout_id long, seller_id string, payout_date date, amount double, number_units_sold long, "
        "cost_per_unit double, receipt array<string>",
    )
    rows = LG.post_payouts(payouts).orderBy("payout_id", "seq").collect()
    first = [(r["entry_type"], r["amount"]) for r in rows if r["payout_id"] == 1]
    assert first == [("OPERATIONS", 6500.0), ("OPERATIONS", -2250.0), ("OPERATIONS", approx(-127.5)),
                     ("PROFIT", approx(127.5))]
    assert rows[0]["receipts"] == ["r.pdf"]
    assert len([r for r in rows if r["payout_id"] == 2]) == 2
    assert not [r for r in rows if r["payout_id"] == 3]
    # Law: a payout's amounts sum to amount - units * cost.
    sums = {r["payout_id"]: r["s"] for r in LG.post_payouts(payouts).groupBy("payout_id").agg(F.sum("amount").alias("s")).collect()}
    assert sums[1] == approx(6500 - 2250) and sums[2] == approx(2000 - 2250)
