"""Forecast, period history, competitor lists and display order checked
against brute-force versions computed with pandas on the same rows."""

import csv
import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from sellerlens import queries as Q
from sellerlens.operators import display as D
from sellerlens.operators import performance as P


def test_forecast_matches_brute_force(spark, data_root):
    data = str(data_root / "sf0.01")
    got = Q.daily_units_forecast(spark, data).toPandas()
    hist = Q.business_report_clean(spark, data).select("asin", "date", "units_ordered").toPandas()
    current = set(r[0] for r in Q.upsert_products(spark, data).select("asin").collect())
    hist = hist[hist.asin.isin(current)]
    rows = []
    for asin, h in hist.groupby("asin"):
        last = h.date.max()
        age = h.date.map(lambda d: (last - d).days)
        level = h[age < 28].units_ordered.mean()
        season = h[age < 56].copy()
        season["dow"] = season.date.map(lambda d: (d.isoweekday() % 7) + 1)
        overall = season.units_ordered.mean()
        for k in range(1, 29):
            day = last + dt.timedelta(days=k)
            dow = (day.isoweekday() % 7) + 1
            s = season[season.dow == dow]
            if len(s) and overall > 0:
                f = (len(s) * s.units_ordered.mean() / overall + 8.0) / (len(s) + 8.0)
            else:
                f = 1.0
            rows.append((asin, day, level * f))
    want = pd.DataFrame(rows, columns=["asin", "forecast_date", "units_forecast"])
    m = got.merge(want, on=["asin", "forecast_date"], suffixes=("", "_bf"))
    assert len(m) == len(want) == len(got)
    assert (m.units_forecast - m.units_forecast_bf).abs().max() < 1e-9


def test_forecast_beats_zero_on_held_out_weeks(spark, data_root):
    data = str(data_root / "sf0.01")
    biz = Q.business_report_clean(spark, data)
    last = biz.groupBy("asin").agg(F.max("date").alias("last"))
    cut = biz.join(last, "asin")
    train = cut.where(F.datediff("last", "date") >= 28).drop("last")
    test = cut.where(F.datediff("last", "date") < 28).drop("last")
    fc = P.daily_units_forecast(train, Q.upsert_products(spark, data))
    j = test.join(fc, (test.asin == fc.asin) & (test.date == fc.forecast_date))
    err = j.agg(F.avg(F.abs(F.col("units_ordered") - F.col("units_forecast"))).alias("m"),
                F.avg(F.abs("units_ordered")).alias("z")).first()
    assert err["m"] < err["z"]


def test_period_records_are_numbered_after_their_history(spark):
    rows = [("S", "A", dt.date(2025, 7, 7)), ("S", "A", dt.date(2025, 7, 14)), ("S", "B", dt.date(2025, 7, 7))]
    records = spark.createDataFrame(rows, "seller_id string, asin string, week_start date")
    first = P.numbered_after(None, records)
    again = P.numbered_after(first, records)
    assert sorted((r.asin, r.seq) for r in first.collect()) == [("A", 1), ("A", 2), ("B", 1)]
    assert sorted((r.asin, r.seq) for r in again.collect()) == [("A", 3), ("A", 4), ("B", 2)]


def test_competitor_lists_count_their_products(spark, sf001):
    got = {r["list"]: r["products"] for r in Q.competitor_lists(spark, sf001).collect()}
    raw = spark.read.parquet(f"{sf001}/competitor_list_lines.parquet").toPandas()
    raw = raw[raw.line_number > 1].drop_duplicates()
    codes = raw.assign(code=raw.line.map(lambda line: next(csv.reader([line]))[0].strip().upper()))
    want = codes[codes.code != ""].groupby(["seller_id", "file_name"]).code.nunique()
    assert got == {f"{seller}/{name.removesuffix('.csv')}": n for (seller, name), n in want.items()}


def test_top_search_terms_keep_every_record(spark, sf001):
    got = Q.scan_top_search_terms(spark, sf001).collect()
    raw = spark.read.parquet(f"{sf001}/top_search_term_lines.parquet").toPandas().drop_duplicates()
    want = []
    for name, lines in raw.sort_values("line_number").groupby("file_name"):
        header, *rows = csv.reader(lines.line[1:])
        want += [(name, row[header.index("Search Term")], row[header.index("Search Frequency Rank")]) for row in rows]
    assert sorted((r.source_file, r["Search Term"] or "", r["Search Frequency Rank"]) for r in got) == sorted(want)
    assert all(r.metadata["Reporting Range"] == "Weekly" for r in got)
