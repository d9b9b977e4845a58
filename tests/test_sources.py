"""File readers handle the report quirks: byte-order mark, trailing field,
metadata line, dotted headers, Latin-1 text.  All files are made up for the
tests."""

import json


from sellerlens.operators import campaigns as C
from sellerlens.operators import keywords as K
from sellerlens.sources import files, records

BOM = "﻿"


def _write(path, text, encoding="utf-8"):
    path.write_text(text, encoding=encoding)
    return str(path)


CAMPAIGN_HEADER = (
    "Date,Start Date,End Date,Portfolio name,Campaign Type,Campaign Name,Status,Currency,Budget,"
    "Targeting Type,Bidding strategy,Impressions,Clicks,Click-Thru Rate (CTR),Spend,Cost Per Click (CPC),"
    '7 Day Total Orders (#),"Total Advertising Cost of Sales (ACOS) ",Total Return on Advertising Spend (ROAS),'
    '"7 Day Total Sales "\n'
)


def test_campaign_report_csv_feeds_the_operators(spark, tmp_path):
    row = '"Feb 3, 2026","Jan 9, 2026",,Kites,Sponsored Products,"{}",ENABLED,USD,$7.5,Manual targeting,Fixed bids,640,16,2.50%,"$1,200.40",$75.03,3,40.01%,2.5,"$3,000.25"\n'
    name = 'Kite 30"", red - 5kw - Boost - ACOS 30'
    raw = files.read_campaign_report_csv(spark, _write(tmp_path / "camp.csv", BOM + CAMPAIGN_HEADER + row.format(name)), seller_id="S1")
    clean = C.clean_campaign_report(raw).first()
    assert str(clean["spend"]) == "1200.40" and str(clean["sales_7d"]) == "3000.25"
    assert clean["date"].isoformat() == "2026-02-03" and clean["acos_pct"] == 40.01
    assert clean["campaign_name"] == 'Kite 30", red - 5kw - Boost - ACOS 30'


def test_campaign_list_shows_enabled_ones_by_clicks(spark, tmp_path):
    rows = "State,Campaigns,Start date,End date,Budget(USD),Impressions,Clicks,Spend(USD),Orders,Sales(USD)\n" + "".join(
        f"{state},{name},3/4/26,,8,{10 * clicks},{clicks},1.5,1,9\n" for state, name, clicks in [("ENABLED", "few", 2), ("PAUSED", "off", 50), ("ENABLED", "many", 31)]
    )
    listed = files.enabled_campaigns(files.read_campaign_list_csv(spark, _write(tmp_path / "list.csv", rows))).collect()
    assert [r["campaign_name"] for r in listed] == ["many", "few"] and listed[0]["start_date"].isoformat() == "2026-03-04"


def test_business_report_without_a_product_column(spark, tmp_path):
    from sellerlens.operators import performance as P

    text = 'Date,Ordered Product Sales,Units Ordered,Total Order Items,Sessions - Total\n01/05/2026,"$2,040.10",31,29,"1,507"\n'
    path = _write(tmp_path / "account.csv", text)
    row = P.clean_business_report(files.read_business_report_csv(spark, path, "S1", asin="all")).first()
    assert (row["asin"], row["date"].isoformat(), row["units_ordered"]) == ("all", "2026-01-05", 31)


def test_tracker_csv_keeps_rows_with_trailing_field(spark, tmp_path):
    p = _write(
        tmp_path / "kt-results-B0TEST0001-2026-03-14.csv",
        BOM + "ASIN,Keyword,Search Volume,CPR,Competing Products,Organic Rank,Relative Rank,Average Rank,"
        "Ranking Asins,Sponsored Position,Marketplace,Date Last Updated\n"
        '"B0TEST0001","kite line","3307","12",">900","41","3/8","22","7/8",">50","www.example.com","2026-03-14 06:05:04",\n'
        '"B0TEST0001","kite tail","-","N/A","88",">200","2/8","95","1/8","9","www.example.com","2026-03-14 06:07:08",\n',
    )
    raw = files.read_keyword_tracker_csv(spark, p, seller_id="S1")
    assert raw.count() == 2
    clean = K.clean_tracker(raw, search_volume_min=-1).orderBy("keyword").collect()
    assert clean[0]["snapshot_date"].isoformat() == "2026-03-14"
    assert (clean[0]["search_volume"], clean[0]["organic_rank"], clean[0]["position"]) == (3307, 41, 3)
    assert (clean[1]["search_volume"], clean[1]["organic_rank"], clean[1]["cpr"]) == (0, 0, None)


def test_campaign_report_counts_with_commas(spark, tmp_path):
    p = _write(tmp_path / "c.csv", 'Date,Campaign Name,Impressions,Clicks\n"Aug 1, 2025",Kites,"1,200",7\n')
    row = files.read_campaign_report_csv(spark, p, seller_id="S1").first()
    assert (row.impressions, row.clicks) == (1200, 7)


def test_query_performance_files_with_columns_in_any_order(spark, tmp_path):
    meta = BOM + 'ASIN or Product=["B0TEST000{}"],Reporting Range=["Weekly"],Select week=["Week 3"]\n'
    folder = tmp_path / "weeks"
    folder.mkdir()
    _write(folder / "a.csv", meta.format(1) + '"Search Query","Search Query Volume","Purchases: ASIN Count","Reporting Date"\n'
           '"kite 12"" wide, red","510","4","2026-01-17"\n"kite tail","64",,"2026-01-17"\n')
    _write(folder / "b.csv", meta.format(2) + '"Reporting Date","Search Query Volume","Search Query"\n"2026-01-24","75","kite reel"\n')
    rows = {r["search_query"]: r for r in files.read_query_performance_csv(spark, str(folder), seller_id="S1").collect()}
    assert set(rows) == {'kite 12" wide, red', "kite tail", "kite reel"}
    assert (rows["kite tail"]["asin"], rows["kite tail"]["search_query_volume"], rows["kite tail"]["purchases_asin"]) == ("B0TEST0001", 64, None)
    assert (rows["kite reel"]["asin"], rows["kite reel"]["search_query_volume"]) == ("B0TEST0002", 75)
    top = files.read_top_search_terms_csv(spark, str(folder))
    assert top.count() == 3 and top.where("`Search Query` = 'kite reel'").first()["Reporting Date"] == "2026-01-24"


def test_wide_reports_keep_every_column_and_parse_each_line_once(spark, tmp_path):
    names = [f"Field {i}" for i in range(70)] + ["Reporting Date"]
    p = _write(tmp_path / "wide.csv", 'Department=["Toys"]\n' + ",".join(names) + "\n" + ",".join(f"v{i}" for i in range(70)) + ",2026-01-03\n")
    report = files.read_top_search_terms_csv(spark, p)
    row = report.first()
    assert [row[f"Field {i}"] for i in range(70)] == [f"v{i}" for i in range(70)] and row.metadata == {"Department": "Toys"}
    assert report._jdf.queryExecution().optimizedPlan().toString().count("from_csv") == 1


def test_keyword_ideas_csv_with_dotted_headers(spark, tmp_path):
    p = _write(
        tmp_path / "magnet__2026-02-20.csv",
        '"Keyword Phrase","ABA Total Click Share","Magnet IQ Score","Search Volume","Search Volume Trend",'
        '"H10 PPC Sugg. Bid","Sponsored ASINs","Competing Products","CPR",,\n'
        '"kite reel",,"2,310","17,005",12,1.15,33,">600",5,,\n',
    )
    df = files.read_research_csv(spark, p, tool="magnet", seller_id="S1")
    r = df.first()
    assert r["export_date"].isoformat() == "2026-02-20" and r["sugg_bid"] == 1.15 and r["cpr"] == 5


def test_state_lookup_latin1_keeps_leading_zeros(spark, tmp_path):
    p = _write(
        tmp_path / "fips.tsv", "StateName\tStateAbbr\tCountyFIPS\tCountyName\nAldermoor\tAR\t01023\tMont Réach\n",
        encoding="latin-1",
    )
    r = files.read_state_counties_tsv(spark, p).first()
    assert r["county_fips"] == "01023" and r["county_name"] == "Mont Réach"


def test_order_tsv_shipped_only(spark, tmp_path):
    p = _write(
        tmp_path / "orders.txt",
        "amazon-order-id\tsku\torder-status\tquantity\titem-price\tship-state\n"
        "111-1\tA\tShipped\t1\t9.99\tVA\n111-2\tB\tPending\t1\t\tVIRGINIA\n",
    )
    df = files.read_order_lines_tsv(spark, p, shipped_only=True)
    assert [r["amazon_order_id"] for r in df.collect()] == ["111-1"]


def test_competitor_lists_count_and_export(spark, tmp_path):
    a = _write(tmp_path / "dear.csv", "ASIN\nB0A\nB0B\n")
    b = _write(tmp_path / "cheap.csv", "ASIN\nB0C\n")
    lists = files.competitor_lists(spark, [a, b])
    sizes = {r["list"]: r["products"] for r in files.list_sizes(lists).collect()}
    assert sizes == {"dear": 2, "cheap": 1}
    out = str(tmp_path / "export")
    files.export_list(lists, "dear", out)
    assert spark.read.option("header", True).csv(out).count() == 2


def test_competitor_lists_from_stored_lines(spark):
    lines = ['"ASIN","Title","Price","Rating"', '"b0a ","Kite 9"" wide, red","3.5",""', '"B0A","Kite","4",""', '"B0B","Reel","1","4.5"']
    rows = spark.createDataFrame([("S1", "x.csv", n + 1, line) for n, line in enumerate(lines)], "seller_id string, file_name string, line_number long, line string")
    assert sorted(map(tuple, files.competitor_lists_from_lines(rows).collect())) == [("S1/x", "B0A"), ("S1/x", "B0B")]


def test_product_and_ledger_records_round_trip(spark, tmp_path):
    package = {"width": 61, "lenght": 7.5, "height": 6, "weight": 0.3, "cost": 0.9}
    products = [{"name": n, "price_before_discount": 25.5, "discount": 0.1, "exw_cost": 4.2, "shipment_cost": 1.1, "package": package,
                 "fees": {"amazon_fee": 3.8, "fulfillment_fee": 5.2}} for n in ("Kite", "Reel")]
    df = records.read_products_json(spark, _write(tmp_path / "products.json", json.dumps(products)))
    out = str(tmp_path / "products_out")
    records.write_products_json(df, out)
    back = {r["asin"]: r for r in records.read_products_json(spark, out).collect()}
    assert set(back) == {"Kite", "Reel"} and back["Kite"]["package"]["length"] == 7.5 and back["Kite"]["rebate"] == 0.6

    ledger = [{"type": "operations", "date": "2026-01-05", "amount": 812.5, "description": "Payout",
               "file": ["r.pdf"], "id": "7"}, {"type": "PROFIT", "date": "2026-01-05", "amount": 1.0}]
    led = records.read_ledger_json(spark, _write(tmp_path / "ledger.json", json.dumps(ledger))).collect()
    assert {r["entry_type"] for r in led} == {"OPERATIONS", "PROFIT"}


def test_snapshot_records_round_trip(spark, tmp_path):
    keyword = {field: str(n + 2) for n, field in enumerate(records.SNAPSHOT_FIELDS)} | {"Organic Rank": "-"}
    p = _write(tmp_path / "snap.json", json.dumps([{"tracking_date": "2026-02-07", "keywords": [keyword]}]))
    first = records.read_snapshots_json(spark, p)
    records.write_snapshots_json(first, str(tmp_path / "out"))
    row = records.read_snapshots_json(spark, str(tmp_path / "out")).first()
    assert row == first.first() and row["organic_rank"] is None
    assert sum(v is not None for v in row) == len(records.SNAPSHOT_FIELDS)


def test_search_term_csv_to_fractions(spark, tmp_path):
    p = _write(
        tmp_path / "st.csv",
        BOM + "Start Date,End Date,Portfolio name,Campaign Name,Ad Group Name,Match Type,Targeting,"
        "Customer Search Term,Impressions,Clicks,Click-Thru Rate (CTR),Cost Per Click (CPC),Spend,"
        '"7 Day Total Sales ","Total Advertising Cost of Sales (ACOS) ",7 Day Total Orders (#),7 Day Total Units (#),'
        "7 Day Conversion Rate\n"
        '"Aug 1, 2023","Aug 7, 2023",P,C - Boost,AG,EXACT,soap dish,soap dish for sink,"1,200",12,1.00%,$0.80,$9.60,'
        '"$1,000.00",0.96%,2,3,16.67%\n'
        '"Aug 1, 2023","Aug 7, 2023",P,C - Boost,AG,EXACT,soap dish,soap tray,100,1,1.00%,$0.80,$0.80,$0.00,,0,0,0.00%\n',
    )
    rows = {r["customer_search_term"]: r for r in files.read_search_term_report_csv(spark, p, "S", "B0X").collect()}
    r = rows["soap dish for sink"]
    assert r["impressions"] == 1200 and r["spend"] == 9.6 and r["sales_7d"] == 1000.0
    assert abs(r["acos"] - 0.0096) < 1e-12 and r["report_start"].isoformat() == "2023-08-01"
    assert rows["soap tray"]["acos"] is None


def test_period_records_keep_every_field(spark, tmp_path):
    periods = [{"date": "2026-01-04__2026-01-10", "impressions": 9021, "clicks": 77, "total_orders": 12, "margin": 0.21, "note": "sale"}]
    df = records.read_periods_json(spark, _write(tmp_path / "p.json", json.dumps(periods)))
    out = str(tmp_path / "out")
    records.write_periods_json(df, out)
    back = records.read_periods_json(spark, out).first()
    assert back["start_date"].isoformat() == "2026-01-04" and back["end_date"].isoformat() == "2026-01-10"
    assert (back["clicks"], back["margin"], back["note"], back["sessions"]) == (77, 0.21, "sale", None)
