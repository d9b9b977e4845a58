"""Operators on small tables built in the test, including odd rows
(nulls, repeated rows, mixed spellings)."""

import datetime as dt
import hashlib

import pytest

from sellerlens.operators import geography as G
from sellerlens.operators import keywords as K
from sellerlens.operators import ledger as LG
from sellerlens.operators import procurement as PO

D = dt.date


def test_snapshot_week_pairing_matches_brute_force(spark):
    snaps = spark.createDataFrame(
        [("A", D(2025, 7, 7)), ("A", D(2025, 7, 14)), ("A", D(2025, 7, 20)), ("B", D(2025, 7, 7)), ("C", D(2025, 7, 1))],
        "asin string, snapshot_date date",
    )
    weeks = spark.createDataFrame(
        [("A", D(2025, 7, 7)), ("A", D(2025, 7, 13)), ("B", D(2025, 7, 8)), ("C", D(2025, 6, 30)), ("C", D(2025, 6, 2))],
        "asin string, reporting_date date",
    )
    got = {(r["asin"], r["snapshot_date"]): r["reporting_date"] for r in K.pair_snapshots_with_weeks(snaps, weeks).collect()}
    w = [tuple(r) for r in weeks.collect()]
    for a, s in [tuple(r) for r in snaps.collect()]:
        cands = [d for x, d in w if x == a and d <= s]
        assert got[(a, s)] == (max(cands) if cands else None)


def test_tracker_with_queries_sides(spark):
    clean = spark.createDataFrame(
        [("S", "A", D(2025, 7, 14), "soap dish", 500, 3), ("S", "A", D(2025, 7, 14), "Soap Dish", 900, 0)],
        "seller_id string, asin string, snapshot_date date, keyword string, search_volume long, organic_rank long",
    )
    cvr = spark.createDataFrame(
        [("A", D(2025, 7, 13), "soap dish", 10.0), ("A", D(2025, 7, 13), "soap tray", 5.0),
         ("A", D(2025, 7, 6), "old query", 1.0)],
        "asin string, reporting_date date, search_query string, market_cvr_pct double",
    )
    rows = {r["term"]: r for r in K.tracker_with_queries(clean, cvr).collect()}
    assert set(rows) == {"soap dish", "Soap Dish", "soap tray"}
    assert rows["soap dish"]["is_tracked"] and rows["soap dish"]["has_query"]
    assert rows["Soap Dish"]["is_tracked"] and not rows["Soap Dish"]["has_query"]
    assert rows["soap tray"]["search_volume"] is None and rows["soap tray"]["market_cvr_pct"] == 5.0


def test_ship_state_resolution(spark):
    states = spark.createDataFrame(
        [("New Aldermoor", "NA", "01023"), ("New Aldermoor", "NA", "01001"), ("Hollins", "HS", "36763")],
        "state_name string, state_abbr string, county_fips string",
    )
    lines = spark.createDataFrame(
        [("1", "a", "Shipped", "NEW ALDERMOOR"), ("2", "a", "Shipped", "na "), ("3", "a", "Shipped", "Hollins"),
         ("4", "a", "Shipped", None), ("5", "a", "Shipped", "Région Sur"), ("5", "a", "Shipped", "Région Sur"),
         ("6", "a", "Pending", "HS")],
        "amazon_order_id string, sku string, order_status string, ship_state string",
    )
    got = {r["amazon_order_id"]: r for r in G.resolve_ship_state(G.order_line_rows(lines), states).collect()}
    assert set(got) == {"1", "2", "3", "6"}
    assert got["1"]["state_abbr"] == "NA" and got["1"]["county_fips"] == "01001"
    assert got["2"]["state_abbr"] == "NA" and got["3"]["county_fips"] == "36763"
    by_state = {r["state_abbr"]: r["shipped_lines"] for r in G.shipped_orders_by_state(G.order_line_rows(lines), states).collect()}
    assert by_state == {"NA": 2, "HS": 1}
    assert G.unresolved_lines(G.order_line_rows(lines).where("order_status = 'Shipped'"), states).count() == 2


def _orders(spark):
    unit = "struct<component:string,number_units:bigint,exw_cost:double,stock:bigint,previous_order_units:bigint,previous_order_exw_cost:double>"
    schema = (f"order_name string, seller_id string, asin string, number_products bigint, supplier string, "
              f"shipping_cost double, assembly_cost double, inspection_cost double, units array<{unit}>")
    rows = [
        ("PO1", "S", "P", 100, "Trays", 50.0, None, 20.0,
         [("tray", 90, 2.0, 0, 20, 1.5, ), ("bottle", 100, 1.0, None, None, None)]),
        ("PO1", "S", "P", 100, "Bottles", 30.0, 10.0, None, [("bottle", 100, 3.0, 5, 0, None)]),
        ("PO1", "S", "P", 100, "Inspect", None, None, 15.0, []),
    ]
    return spark.createDataFrame(rows, schema)


def _bom(spark):
    return spark.createDataFrame(
        [("P", [("tray", 1), ("bottle", 2)])], "asin string, bom array<struct<component:string,quantity:bigint>>"
    )


def test_purchase_order_costs_by_hand(spark):
    orders = PO.order_rows(_orders(spark))
    lines = PO.flatten_purchase_orders(orders)
    assert lines.count() == 3
    sup = {r["supplier"]: r["production_cost"] for r in PO.supplier_costs(orders, lines).collect()}
    assert sup == {"Trays": pytest.approx(280.0), "Bottles": pytest.approx(300.0), "Inspect": 0.0}
    costs = PO.order_costs(orders, lines, _bom(spark)).first()
    assert costs["production"] == pytest.approx(580.0)
    assert (costs["shipping"], costs["assembly"], costs["inspection"]) == (80.0, 10.0, 35.0)
    assert costs["total"] == pytest.approx(705.0)
    # tray: need 100, carried 20 at 1.5, new at 2.0 -> 80*2 + 20*1.5 = 190
    # bottle: need 200, carried 0, weighted EXW (100*1 + 100*3)/200 = 2.0 -> 400
    assert costs["exw_unit_cost"] == pytest.approx(5.9)
    assert costs["landed_unit_cost"] == pytest.approx((590 + 125) / 100)
    # shipped tray 90 + 20 - 0 = 110 >= 100; bottle 100 + 100 - 5 = 195 < 200
    short = [(r["component"], r["needed"], r["shipped"]) for r in PO.bom_shortages(orders, lines, _bom(spark)).collect()]
    assert short == [("bottle", 200, 195)] and costs["shortage"] is True


def test_missing_component_leaves_unit_cost_null(spark):
    orders = PO.order_rows(_orders(spark))
    lines = PO.flatten_purchase_orders(orders).where("component = 'tray'")
    landed = PO.landed_unit_cost(orders, lines, _bom(spark)).first()
    assert landed["exw_unit_cost"] is None and landed["landed_unit_cost"] is None


def test_ledger_ids_issues_and_receipts(spark):
    rows = [
        ("e1", "S", " operations ", D(2025, 7, 1), -5.0, None, ["a.pdf", "a.pdf"]),
        ("e1", "S", " operations ", D(2025, 7, 1), -5.0, None, ["a.pdf", "a.pdf"]),
        ("e2", "S", "PROFIT", D(2027, 1, 1), 3.5, "Add deserved profit", []),
        ("e3", "S", "REFUND", D(2025, 7, 2), 1234.5, "Refund reimbursement", None),
        ("e4", "S", "profit", D(2025, 7, 3), 2.0, "Owner draw", None),
    ]
    raw = spark.createDataFrame(rows, "entry_id string, seller_id string, entry_type string, entry_date date, "
                                      "amount double, description string, receipts array<string>")
    ing = {r["entry_id"]: r for r in LG.ledger_ingest(raw, "2026-06-30").collect()}
    assert len(ing) == 4 and ing["e1"]["entry_type"] == "OPERATIONS" and ing["e1"]["issues"] == []
    assert ing["e2"]["issues"] == ["future_date"] and ing["e3"]["issues"] == ["unknown_type"]
    assert ing["e4"]["issues"] == ["manual_profit"] and ing["e1"]["has_receipt"] and not ing["e2"]["has_receipt"]
    ids = {r["entry_id"]: r["content_id"] for r in LG.content_ids(LG.ledger_rows(raw)).collect()}
    assert ids["e1"] == hashlib.sha256("S|OPERATIONS|2025-07-01|-5.00|".encode()).hexdigest()
    assert ids["e3"] == hashlib.sha256("S|REFUND|2025-07-02|1234.50|Refund reimbursement".encode()).hexdigest()
    requested = spark.createDataFrame([("e1",), ("e2",), ("e3",), ("zz",)], "entry_id string")
    look = sorted(((r["entry_id"], r["position"], r["status"], r["receipt"]) for r in
                   LG.receipt_lookup(raw.dropDuplicates(["entry_id"]), requested).collect()), key=str)
    assert look == sorted([("e1", 0, "found", "a.pdf"), ("e1", 1, "found", "a.pdf"), ("e2", None, "no documents", None),
                           ("e3", None, "no documents", None), ("zz", None, "not found", None)], key=str)
    remaining, missing = LG.remove_transactions(raw, LG.unknown_type_ids(raw, extra=("zz", "e1")))
    left = {r["entry_id"]: r["copies"] for r in remaining.collect()}
    assert left == {"e1": 1, "e2": 1, "e4": 1} and [r[0] for r in missing.collect()] == ["zz"]
    bal = LG.account_balances(LG.ledger_rows(raw)).first()
    assert (bal["operations"], bal["inventory"], bal["profit"]) == (-5.0, 0.0, 5.5)


def test_keyword_history_with_a_long_list(spark):
    clean = spark.createDataFrame(
        [("A", D(2025, 7, 7), "Soap Dish", 10, 1, 2, 3), ("A", D(2025, 7, 7), "soap dish", 20, 4, 5, 6),
         ("A", D(2025, 7, 7), "other", 30, 1, 1, 1)],
        "asin string, snapshot_date date, keyword string, search_volume long, cpr long, organic_rank long, "
        "sponsored_position long",
    )
    wanted = spark.createDataFrame([("SOAP DISH",)], "keyword string")
    a = K.keyword_metric_history(clean, wanted).collect()
    b = K.keyword_metric_history(clean, ["soap DISH"]).collect()
    assert a == b and len(a) == 1 and a[0]["search_volume"] == 20 and a[0]["cpr"] == 4


def test_text_parsers_and_quarantine(spark):
    from sellerlens.functions import parse
    from sellerlens.operators import campaigns as C
    from sellerlens.operators import performance as P

    vals = spark.createDataFrame(
        [("$1,234.56", "0.22%", ">306", "4/6", "1,000"), ("-$5.00", "12%", "15", "x/6", ">2,000"),
         ("abc", None, " 7 ", None, "-")],
        "m string, p string, r string, frac string, g string",
    ).select(
        parse.money("m").alias("m"), parse.percent_number("p").alias("p"), parse.int_text("r").alias("r"),
        parse.numerator("frac").alias("n"), parse.grouped_int_text("g", ",>").alias("g"),
    ).collect()
    assert [str(v["m"]) if v["m"] is not None else None for v in vals] == ["1234.56", "-5.00", None]
    assert [v["p"] for v in vals] == [0.22, 12.0, None]
    assert [v["r"] for v in vals] == [None, 15, 7] and [v["n"] for v in vals] == [4, None, None]
    assert [v["g"] for v in vals] == [1000, 2000, None]

    camp = spark.createDataFrame(
        [("S", "Mar 5, 2026", "Mar 1, 2026", None, None, "SP", "C1", "ENABLED", "USD", "$5.00", "Manual", "Fixed",
          100, 2, "2.00%", "$1.00", "$0.50", 0, "$0.00", None, 0.0, 100, 0, 2, 0, dt.datetime(2026, 3, 6)),
         ("S", "2026-03-05", "Mar 1, 2026", None, None, "SP", "C2", "ENABLED", "USD", "$5.00", "Manual", "Fixed",
          100, 2, "2.00%", "$1.00", "$0.50", 0, "$0.00", None, 0.0, 100, 0, 2, 0, dt.datetime(2026, 3, 6)),
         ("S", "Mar 5, 2026", "Mar 1, 2026", None, None, "SP", "C3", "ENABLED", "USD", "$5.00", "Manual", "Fixed",
          100, 2, "2.00%", "one dollar", None, 0, "$0.00", None, 0.0, 100, 0, 2, 0, dt.datetime(2026, 3, 6))],
        "seller_id string, report_date string, campaign_start_date string, campaign_end_date string, "
        "portfolio_name string, campaign_type string, campaign_name string, campaign_status string, currency string, "
        "budget string, targeting_type string, bidding_strategy string, impressions long, clicks long, ctr string, "
        "spend string, cpc string, orders_7d long, sales_7d string, acos string, roas double, gross_impressions long, "
        "invalid_impressions long, gross_clicks long, invalid_clicks long, received_at timestamp_ntz",
    )
    clean = [r["campaign_name"] for r in C.clean_campaign_report(camp).collect()]
    bad = sorted(r["campaign_name"] for r in C.campaign_quarantine(camp).collect())
    assert clean == ["C1"] and bad == ["C2", "C3"]
    assert P.business_quarantine(spark.createDataFrame(
        [("S", "B", "13/45/2026", "$1.00", 1, 1, 1, "$1.00", "$1.00", dt.datetime(2026, 1, 1))],
        "seller_id string, asin string, report_date string, ordered_product_sales string, units_ordered long, "
        "total_order_items long, sessions_total long, average_sales_per_order_item string, "
        "average_selling_price string, received_at timestamp_ntz")).count() == 1
