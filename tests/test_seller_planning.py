"""Planning and trend reports against plain loops over small made-up rows, and their laws over the stored tables."""

import datetime
import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sellerlens import queries as Q
from sellerlens.operators import baskets, budgets, campaigns, coverage, search_terms, spelling, stock, trends
from sellerlens.sources.tables import Tables
from sellerlens.streaming import alerts

DAY = datetime.date(2026, 1, 1)
day = lambda n: DAY + datetime.timedelta(days=n)


def test_budget_goes_where_it_sells_most(spark):
    draw = random.Random(2)
    rows = [("two", "a", 10.0, 10.0), ("two", "b", 10.0, 30.0), ("rich", "a", 1.0, 5.0), ("rich", "b", 99.0, 0.0), ("none", "a", 3.0, 0.0), ("none", "b", 0.0, 4.0)]
    rows += [(seller, str(i), draw.choice([1.0, draw.uniform(0.1, 50)]), draw.choice([0.0, 20.0, draw.uniform(0, 900)])) for seller in "xyz" for i in range(300)]
    got = defaultdict(list)
    for r in budgets.allocate_budget(spark.createDataFrame(rows, "seller_id string, term string, spend double, sales double")).collect():
        got[r.seller_id].append(r)
    assert [(round(r.new_spend, 2), round(r.expected_sales, 2)) for r in sorted(got["two"], key=lambda r: r.term)] == [(1.6, 4.0), (14.4, 36.0)]
    assert {r.term: r.new_spend for r in got["rich"]} == {"a": 2.0, "b": 0.0} and [r.new_spend for r in got["none"]] == [0.0]
    for seller in "xyz":
        spend, sales = (np.array([getattr(r, c) for r in got[seller]]) for c in ("spend", "sales"))
        given = lambda m: np.minimum(2 * spend, m * sales**2 / spend)
        low, high = 0.0, 1e9
        for _ in range(200):
            middle = (low + high) / 2
            low, high = (middle, high) if given(middle).sum() <= 0.8 * spend.sum() else (low, middle)
        new = np.array([r.new_spend for r in got[seller]])
        assert new.sum() <= 0.8 * spend.sum() * (1 + 1e-12) and np.allclose(new, given(low), rtol=1e-3, atol=1e-9)
        assert np.allclose([r.expected_sales for r in got[seller]], sales * np.sqrt(given(low) / spend), rtol=1e-3)


def test_each_unit_sold_comes_from_one_lot(spark):
    draw = random.Random(4)
    lots = [("ex", "a", day(9), 5, 2.0), ("ex", "b", day(10), 10, 3.0)]
    sales = [("ex", day(0), 4), ("ex", day(1), 3), ("unbought", day(0), 2)]
    for asin in ("p", "q", "r"):
        lots += [(asin, f"{draw.randint(0, 99)}-{i}", day(draw.randint(0, 5)), draw.choice([0, 1, 7, 30]), draw.choice([None, 1.5, 2.0])) for i in range(8)]
        sales += [(asin, day(i), draw.choice([0, 1, 4, 15])) for i in range(0, 40, 2)]
    want = Counter()
    for asin in {s[0] for s in sales}:
        queue = [(name, cost) for _, name, _, n, cost in sorted((r for r in lots if r[0] == asin), key=lambda r: (r[2], r[1])) for _ in range(n)]
        for _, date, n in sorted(s for s in sales if s[0] == asin):
            for _ in range(n):
                want[(asin, date, *(queue.pop(0) if queue else (None, None)))] += 1
    got = stock.fifo_unit_cost(
        spark.createDataFrame(lots, "asin string, order_name string, ordered_on date, units long, unit_cost double"), spark.createDataFrame(sales, "asin string, date date, units long")
    ).collect()
    assert {(r.asin, r.date, r.order_name, r.unit_cost): r.units for r in got} == want and len(got) == len(want)
    assert all(r.cost == (None if r.unit_cost is None else r.units * r.unit_cost) for r in got)


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def test_one_typing_error(spark):
    draw = random.Random(6)
    texts = ["marblé hooks", "marble hook", "marbel hooks", "marble hooks", "", "x", "lamp" * 700, "lamp" * 700 + "s"]
    texts += ["".join(draw.choices("ab é", k=draw.randint(1, 5))) for _ in range(150)]
    plain = sorted({" ".join(t.split()) for t in texts})
    terms, keywords = set(draw.sample(plain, len(plain) * 2 // 3)) | {"marblé hooks", "marbel hooks"}, set(draw.sample(plain, len(plain) // 2)) - {"marblé hooks"} | {"marble hooks"}
    table = lambda name, values: spark.createDataFrame([(s, v, 1) for s in ("s", "t") for v in values if s == "s" or len(v) < 3], f"seller_id string, {name} string, clicks long")
    got = spelling.misspelt_terms(table("term", terms), table("keyword", keywords).drop("clicks")).collect()
    want = {(s, t, k) for s in ("s", "t") for t in terms for k in keywords if (s == "s" or max(len(t), len(k)) < 3) and one_edit(t, k)}
    want = {w for w in want if w[1] not in keywords}
    assert {(r.seller_id, r.term, r.keyword) for r in got} ^ want == set() and len(got) == len(want) and ("s", "marblé hooks", "marble hooks") in want
    text = spark.createDataFrame([("  Marble   HOOKS ",)], "t string").select(spelling.plain(F.col("t"))).first()[0]
    assert text == "marble hooks"


def test_variants_of_keywords_are_never_broadcast(spark):
    # Two short texts look small enough to broadcast, as long lists do before their variants are made.
    terms, keywords = (spark.sql(f"select * from values ('s', '{text}') as t(seller_id, {name})") for name, text in (("term", "hook"), ("keyword", "hooks")))
    found = spelling.misspelt_terms(terms, keywords)
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin [variant" in plan and not re.search(r"BroadcastHashJoin \[[^]]*variant", plan)
    assert [tuple(r) for r in found.collect()] == [("s", "hook", "hooks")]


def test_products_bought_together(spark):
    draw = random.Random(8)
    orders = {("s", f"o{i}"): set(draw.choices("ABCDEFG", k=draw.randint(1, 5))) for i in range(60)}
    orders |= {("t", f"o{i}"): set("ABCDE") for i in range(3)} | {("t", "big"): {f"p{i:03}" for i in range(300)}, ("u", "o"): {"A", "B"}}
    rows = [(s, o, a) for (s, o), asins in orders.items() for a in asins] * 2 + [("s", "o1", None)]
    got = baskets.bought_together(spark.createDataFrame(rows, "seller_id string, order_id string, asin string"), min_orders=3).collect()
    want = {}
    for seller in ("s", "t", "u"):
        mine = [asins for (s, _), asins in orders.items() if s == seller]
        items = sorted({a for asins in mine for a in asins if sum(a in x for x in mine) >= 3})
        share = lambda group: sum(set(group) <= x for x in mine) / len(mine)
        for size in range(2, len(items) + 1):
            for group in itertools.combinations(items, size):
                if share(group) * len(mine) >= 2.5:
                    want[seller, ",".join(group)] = (size, round(share(group) * len(mine)), share(group) * 100, share(group) / math.prod(share([a]) for a in group))
    assert {(r.seller_id, r.products) for r in got} == set(want) and len(got) == len(want)
    for r in got:
        assert (r["size"], r.orders, r.share_pct, r.lift) == pytest.approx(want[r.seller_id, r.products])
    assert baskets.bought_together(spark.createDataFrame(rows[:0], "seller_id string, order_id string, asin string")).count() == 0


def test_alert_stream_tells_each_alert_once(spark, data_root, tmp_path):
    data = str(data_root / "sf0.001")
    reports, products = Tables(spark, data).business_report_days, Q._products(spark, data)
    source, table, checkpoint = (str(tmp_path / n) for n in ("source", "table", "checkpoint"))

    def upload(part):  # parts in mixed order, then everything again
        rows = reports if part is None else reports.where(F.pmod(F.hash("report_date"), F.lit(3)) == part)
        rows.coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(reports.schema).parquet(source)
        alerts.stock_alert_stream(stream, products, table, checkpoint).awaitTermination()
        return alerts.history(spark, table).count()

    told = [upload(part) for part in (2, 0, 1, None)]
    assert told[2] == told[3]
    levels = {r.asin: {"reorder": r.reorder_level, "stockout": 0} for r in alerts.stock_levels(products).collect()}
    want = {}
    for r in sorted(Q.running_stock(spark, data).collect(), key=lambda r: r.date):
        for alert, level in levels[r.asin].items():
            if r.stock <= level:
                want.setdefault((r.asin, alert), (r.date, r.stock, level))
    got = alerts.current_alerts(spark, table).collect()
    assert {(r.asin, r.alert): (r.date, r.stock, r.level) for r in got} == want and len(got) == len(want) > 0


def test_distinct_terms_of_any_range(spark, sf001):
    rows = Tables(spark, sf001).search_term_report
    seen = defaultdict(lambda: defaultdict(set))
    for r in rows.select("seller_id", "report_start", "customer_search_term").distinct().collect():
        seen[r[0]][r[1]].add(r[2])
    got = Q.distinct_terms_any_range(spark, sf001).collect()
    assert len(got) == 3 * sum(len(weeks) for weeks in seen.values())
    for r in got:
        inside = [terms for start, terms in seen[r.seller_id].items() if 0 <= (r.range_end - start).days < 7 * r.weeks]
        assert r.weeks_with_data == len(inside)
        assert r.distinct_terms == pytest.approx(len(set().union(*inside)), rel=0.05)


def test_gaps_between_reports(spark):
    draw = random.Random(3)
    spans = [("a", "ads", day(0), day(6)), ("a", "ads", day(2), day(4)), ("a", "ads", day(9), day(15)), ("a", "ads", None, day(3)), ("a", "ads", day(8), day(7))]
    for seller in "bcd":
        spans += [(seller, "ads", day(s), day(s + draw.randint(0, 9))) for s in draw.choices(range(-12, 70), k=7)] * 2
    wanted = [(s, "ads") for s in "abcde"]
    got = coverage.report_gaps(
        spark.createDataFrame(spans, "seller_id string, report string, start date, end date"), spark.createDataFrame(wanted, "seller_id string, report string"), str(day(0)), str(day(59))
    ).collect()
    want = set()
    for seller, _ in wanted:
        covered = {n for s, _, a, b in spans if s == seller and a and b for n in range((a - DAY).days, (b - DAY).days + 1)}
        free = [n for n in range(60) if n not in covered]
        starts, ends = [n for n in free if n - 1 not in free], [n for n in free if n + 1 not in free]
        want |= {(seller, day(a), day(b), b - a + 1) for a, b in zip(starts, ends)}
    assert sorted((r.seller_id, r.gap_start, r.gap_end, r.days) for r in got) == sorted(want)


def best_runs(values, shortest):
    """The best split by trying all."""
    n, v = len(values), float(np.mean(np.diff(values) ** 2)) / 2
    splits = [c for k in range(n // shortest) for c in itertools.combinations(range(shortest, n - shortest + 1), k) if all(b - a >= shortest for a, b in itertools.pairwise(c))]
    total = lambda cuts: sum(float(((part - part.mean()) ** 2).sum()) + 3 * math.log(n) * v for part in np.split(values, cuts))
    return [0, *min(splits, key=lambda c: (round(total(c), 6), len(c), c))]


def test_sales_levels(spark):
    draw, series = np.random.default_rng(5), {}
    for k in range(60):
        n = int(draw.integers(14, 27))
        series[str(k)] = draw.integers(0, 3, n) + 4 * (np.arange(n) >= draw.integers(5, n)) * draw.integers(0, 3)
    rows = [(k, day(i), int(v)) for k, values in series.items() for i, v in enumerate(values)]
    starts = defaultdict(list)
    for r in sorted(trends.sales_level_shifts(spark.createDataFrame(rows, "asin string, date date, units long")).collect()):
        starts[r.asin].append((r.start_date - DAY).days)
    assert starts == {k: best_runs(values, 7) for k, values in series.items()}
    rows = [("up", day(2 * i), 10 + 20 * (i >= 20)) for i in range(40)] + [("flat", day(i), 5) for i in range(50)] + [("short", day(i), i) for i in range(13)]
    got = trends.sales_level_shifts(spark.createDataFrame(rows, "asin string, date date, units long")).collect()
    assert sorted(tuple(r) for r in got if r.asin != "up") == [("flat", 1, day(0), day(49), 50, 5.0, None), ("short", 1, day(0), day(12), 13, 6.0, None)]
    assert sorted(tuple(r)[1:] for r in got if r.asin == "up") == [(1, day(0), day(38), 20, 10.0, None), (2, day(40), day(78), 20, 30.0, 20.0)]


def test_levels_add_up_to_the_seller(spark, data_root):
    rows = Q.report_levels(spark, str(data_root / "odd")).collect()
    sums = defaultdict(lambda: [0] * 5)
    for r in rows:
        sums[r.level, r.seller_id] = [a + b for a, b in zip(sums[r.level, r.seller_id], (r.impressions, r.clicks, r.spend, r.orders, r.sales))]
    assert {level for level, _ in sums} == {"seller", "portfolio", "campaign", "day"}
    assert all(total == sums["seller", seller] for (_, seller), total in sums.items())
    table = spark.createDataFrame([("s", None, "c", DAY, 9, 2, 1.0, 1, 4.0), ("s", None, "d", DAY, 1, 0, None, 0, None)], "seller_id string, portfolio_name string, campaign_name string, date date, impressions long, clicks long, spend double, orders_7d long, sales_7d double")
    got = {(r.level, r.campaign_name): tuple(r)[5:] for r in campaigns.report_levels(table).collect()}
    assert got["seller", None] == got["portfolio", None] == got["day", None] == got["campaign", "c"][:0] + (10, 2, 1, 1, 4, 0.5, 25.0)
    assert got["campaign", "d"] == (1, 0, 0, 0, 0, None, None) and len(got) == 5


def test_ad_spend_effect_finds_the_lag(spark):
    draw = random.Random(9)
    spend = {n: float(draw.randint(1, 90)) for n in range(80) if n % 11}
    rows = [("lag3", day(n), 50 + 2 * spend.get(n - 3, 7.0), x) for n, x in spend.items() if n - 3 in spend or n < 3]
    rows += [("flat", day(n), 5.0, 3.0) for n in range(20)] + [("two", day(0), 1.0, 2.0), ("two", day(1), 3.0, 5.0)]
    got = {(r.seller_id, r.lag_days): r for r in trends.ad_spend_effect(spark.createDataFrame(rows, "seller_id string, date date, sales double, ad_spend double")).collect()}
    assert len(got) == 45 and [k for k, r in got.items() if r.best] == [("lag3", 3)]
    days = {r[1] for r in rows if r[0] == "lag3"}
    for lag in range(15):
        assert got["lag3", lag].pairs == sum(d - datetime.timedelta(days=lag) in days for d in days)
    best = got["lag3", 3]
    assert (best.slope, best.intercept, best.r_squared) == pytest.approx((2, 50, 1))
    assert got["flat", 0].pairs == 20 and got["flat", 0].slope is None and got["two", 5].pairs == 0 and got["two", 0].r_squared is None
