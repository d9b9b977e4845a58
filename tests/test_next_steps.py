"""Launches, harvests, purchases, restated months and market places, over small made-up rows."""

import datetime

import pytest
from pyspark.sql import functions as F

from sellerlens.functions.parse import csv_fields
from sellerlens.operators import launches, market, performance
from sellerlens.plans import jobs
from sellerlens.plans.tables import newest

DAY = datetime.date(2026, 3, 31)


def test_csv_fields_of_any_record(spark):
    lines = {
        '"a","b, c","","4"" wide, ""new"""': ["a", "b, c", "", '4" wide, "new"'],
        "a,,c": ["a", "", "c"],
        "": [""],
        '""': [""],
        '"one"': ["one"],
        ",": ["", ""],
        '"' + 'x""' * 500 + '","end"': ['x"' * 500, "end"],
        "é,\"日,本\"": ["é", "日,本"],
    }
    got = spark.createDataFrame([(x,) for x in lines], "line string").select("line", csv_fields("line").alias("f")).collect()
    assert {r.line: r.f for r in got} == lines


def test_weakest_step_and_overlap(spark):
    counts = "impressions_asin long, impressions_total long, clicks_asin long, clicks_total long, cart_adds_asin long, cart_adds_total long, purchases_asin long, purchases_total long"
    rows = [("s", "a", DAY, "q", 60, 600, 6, 30, 1, 15, 1, 10), ("s", "a", DAY + datetime.timedelta(7), "q", 40, 400, 4, 20, 1, 5, 0, 0), ("s", "a", DAY, "none", 0, 9, 0, 9, 0, 9, 0, 9)]
    table = spark.createDataFrame(rows + rows[:1], f"seller_id string, asin string, reporting_date date, search_query string, {counts}")
    got = {r.search_query: r for r in launches.search_funnel(table).collect()}
    assert got["q"][3:] == (100, 10, 2, 1, 2.0, 0.5, 1.0, "cart") and got["none"][7:] == (None, None, None, None)

    paid = [("s", "a", "one", " Red  Cup", 10.0, 50.0), ("s", "a", "two", "red cup ", 8.0, 20.0), ("s", "a", "free", "red cup", 0.0, 9.0), ("s", "a", "one", "blue", 1.0, 2.0)]
    paid += [("s", "a", c, "unsold", 1.5, 0.0) for c in "xy"]
    found = launches.campaign_overlap(spark.createDataFrame(paid, "seller_id string, asin string, campaign_name string, customer_search_term string, spend double, sales_7d double"))
    assert {tuple(r)[2:] for r in found.collect()} == {("red cup", 2, 18.0, 70.0, "one", 0.2, 8.0), ("unsold", 2, 3.0, 0.0, None, None, 3.0)}


def test_launch_names_differ_from_all_campaigns(spark):
    keywords = [("s", "a", f"k{i:02}", 300, "10 KW", "Minimize ACOS") for i in range(23)] + [("s", "a", "rare", 5, "All KW", "Minimize ACOS")]
    keywords = spark.createDataFrame(keywords, "seller_id string, asin string, keyword string, search_volume long, recommended_structure string, recommended_objective string")
    terms = spark.createDataFrame([("s", "Launch 7 a-1 10 KW Minimize ACOS"), ("s", "Launch x"), ("t", "Launch 9 b")], "seller_id string, campaign_name string")
    bids = [("s", "a", "cerebro", DAY, "k00", 1.0), ("s", "a", "magnet", DAY, "k00", 2.0), ("s", "a", "magnet", DAY, "k01", None), ("s", "a", "magnet", DAY, "k09", 6.0), ("s", "b", "cerebro", DAY, "k02", 99.0)]
    bids = spark.createDataFrame(bids + bids[:1], "seller_id string, asin string, tool string, export_date date, keyword_phrase string, sugg_bid double")
    got = sorted(launches.campaign_launches(keywords, terms, bids).collect(), key=lambda r: (r.structure, r.campaign_number))
    assert [(r.campaign_name, r.keyword_count, r.bid) for r in got] == [
        ("Launch 8 a-1 10 KW Minimize ACOS", 10, 3.0), ("Launch 8 a-2 10 KW Minimize ACOS", 10, None), ("Launch 8 a-3 10 KW Minimize ACOS", 3, None), ("Launch 8 a-1 All KW Minimize ACOS", 1, None)
    ]
    assert [k for r in got[:3] for k in r.keywords] == [f"k{i:02}" for i in range(23)]


@pytest.mark.parametrize("clicks, action", [(17, "Negate"), (16, None)])
def test_terms_without_sales_are_negated_after_enough_clicks(spark, clicks, action):
    term = [("s", "a", "my Broad one", "cup", "Red Cup ", clicks, clicks * 0.8, 0.0, 0.8, None, 1.0, 0)]
    terms = spark.createDataFrame(term, "seller_id string, asin string, campaign_name string, targeting string, customer_search_term string, clicks long, spend double, sales_7d double, cpc double, acos double, click_share_pct double, campaign_target_acos int")
    current = spark.createDataFrame([("s", "a", "EXACT", "red cup")], "seller_id string, asin string, match_type string, targeting string")
    assert [(r.action, r.new_bid, r.already_exact) for r in launches.search_term_harvest(terms, current).collect()] == ([(action, None, True)] if action else [])


def test_rows_received_as_the_month_closes_are_late(spark):
    at = lambda day, hour, minute: datetime.datetime(2026, 4, day, hour, minute)
    kind = "seller_id string, date date, amount decimal(18,2), received_at timestamp_ntz"
    sales = spark.createDataFrame([("s", DAY, 100, at(5, 23, 59)), ("s", DAY, 60, at(6, 0, 0)), ("s", None, 5, at(1, 0, 0))], kind.replace("decimal(18,2)", "long"))
    ads = spark.createDataFrame([("s", DAY, 20, at(7, 1, 0)), ("t", DAY, 3, at(1, 0, 0))], kind.replace("decimal(18,2)", "long"))
    got = {r.seller_id: tuple(r)[1:] for r in performance.month_close_restatement(sales, ads).collect()}
    assert got == {"s": (datetime.date(2026, 3, 1), 100, 160, 0, 20, 0.0, 12.5, 2, at(7, 1, 0)), "t": (datetime.date(2026, 3, 1), 0, 0, 3, 3, None, None, 0, at(1, 0, 0))}


def test_held_out_days_never_change_their_forecast(spark):
    days = [("a", DAY + datetime.timedelta(i), 7 if i % 7 else 14) for i in range(84) if i not in (3, 60)]
    products = spark.createDataFrame([("a",), ("new",)], "asin string")
    score = lambda rows: performance.forecast_accuracy(spark.createDataFrame(rows, "asin string, date date, units_ordered long"), products).first()
    first, other = score(days), score([(a, d, u if d < DAY + datetime.timedelta(56) else 0) for a, d, u in days])
    assert first.report_days == 27 and first.forecast_units == other.forecast_units and (other.wape, other.bias) == (None, None)
    assert first.abs_error < first.naive_abs_error == 28.0
    new = score([("new", DAY, 4)])
    assert new.actual_units == 4 and new.forecast_units is new.abs_error is new.naive_abs_error is None


def test_files_of_any_column_order(spark):
    names = [f"Top Clicked Product #{i}: {n}" for i in (1, 2, 3) for n in ("ASIN", "Click Share", "Conversion Share")]
    record = ["P1", "1.5%", "", "P2", "2%", "3%", "", "", ""]
    line = lambda cells: ",".join('"' + c.replace('"', '""') + '"' for c in cells)
    header, row = ["Search Term", "Search Frequency Rank", *names, "Reporting Date"], ['4" cup, red', "1,234", *record, "2026-03-28"]
    files = {"plain": [header, row, row[:-1]], "turned": [header[::-1], row[::-1]], "short": [header[1:], row[1:]]}
    lines = [(f, i + 2, line(cells)) for f, rows in files.items() for i, cells in enumerate(rows)] + [(f, 1, 'Department=["x"]') for f in files]
    records = market.top_term_records(spark.createDataFrame(lines[::-1], "file_name string, line_number long, line string"))
    assert [(r.file_name, r.line_number) for r in records.where("not complete").collect()] == [("plain", 4)]
    products = spark.createDataFrame([("P2", "s"), ("P1", "t")], "asin string, seller_id string")
    tracked = spark.createDataFrame([("P2", '4" cup, red'), ("P1", '4" Cup, red')], "asin string, keyword string")
    got = market.top_term_positions(records, products, tracked, tracked.withColumnRenamed("keyword", "targeting").where("asin = 'P1'")).collect()
    day, term = datetime.date(2026, 3, 28), '4" cup, red'
    want = {(1, day, term, 1234, "t", "P1", 1.5, None, False, False), (2, day, term, 1234, "s", "P2", 2.0, 3.0, True, False)}
    assert {(r.file_name, *tuple(r)[2:]) for r in got} == {(f, *w) for f in ("plain", "turned") for w in want}


def test_reruns_replace_what_they_wrote(spark, sf001, tmp_path):
    out = str(tmp_path)
    for _ in range(2):
        harvest = jobs.search_term_harvest_run(spark, sf001, f"{out}/harvest")
        months = jobs.month_close_restatement_run(spark, sf001, f"{out}/months")
    terms = newest(spark, f"{out}/harvest/terms")
    assert 0 < terms.count() == spark.read.parquet(harvest["terms"]).count()
    assert newest(spark, f"{out}/harvest/promote").where("already_exact or action = 'Negate'").isEmpty()
    assert months.count() == months.select("seller_id", "month").distinct().count() > 0 and months.where("late_rows > 0").count() > 0

    sizes = jobs.competitor_page_run(spark, sf001, f"{out}/pages")
    chosen = spark.read.parquet(sizes["list_sizes"]).orderBy(F.desc("products"), "seller_id").first()
    for _ in range(2):
        written = jobs.competitor_page_run(spark, sf001, f"{out}/pages", chosen.seller_id, chosen.file_name)
    assert spark.read.option("header", True).csv(written["exported"]).count() == chosen.products
    positions = jobs.top_term_positions_run(spark, sf001, f"{out}/positions")
    assert spark.read.parquet(positions["positions"]).count() > 0
