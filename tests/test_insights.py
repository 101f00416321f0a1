"""Newer analyses against hand-worked cases, brute force and planted truths."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kirana.plans import activity, baskets, breaks, catalogue, daily, intervals, reconcile
from kirana.plans.common import sales_from_source
from kirana.plans.sales import kpi_lines
from kirana.sources.tables import Tables
from kirana.sources.writers import read_current
from tests.conftest import data_dir

DAY = dt.date(2024, 1, 1)


def on(day: int) -> dt.date:
    return DAY + dt.timedelta(days=day)


def test_any_range_of_dates_has_its_exact_customers(spark):
    sales = sales_from_source(spark, data_dir("sf0.001")).select("customer_id", "order_date")
    gaps = activity.order_gaps(sales).persist()
    rows = sales.where("customer_id is not null").collect()
    days = sorted({r.order_date for r in rows})
    for start, end in [(days[0], days[-1]), (days[5], days[5]), (days[30], days[200]), (days[100], days[-3]), (days[-1] + dt.timedelta(9), days[-1] + dt.timedelta(20))]:
        assert activity.active_customers(gaps, start, end) == len({r.customer_id for r in rows if start <= r.order_date <= end})


def test_open_waits_count_as_long_as_they_last(spark):
    # Waits of 2 and 3 days that ended, and one of 2 days that hasn't.
    gaps = spark.createDataFrame([(on(0), on(2), 1), (on(2), on(5), 1), (on(3), None, 1), (on(5), None, 1)], "order_date date, next_date date, customers long")
    rows = activity.waits_until_next_order(gaps).orderBy("days").collect()
    assert [tuple(r)[:3] for r in rows] == [(2, 3, 1), (3, 1, 1)]
    assert [r.still_waiting for r in rows] == pytest.approx([2 / 3, 0])


def monthly(spark, values: dict[str, list[float]]):
    return spark.createDataFrame(
        [(c, dt.date(2015 + t // 12, t % 12 + 1, 1), t, float(v), False, True) for c, y in values.items() for t, v in enumerate(y)],
        "category string, period date, t long, y double, filled boolean, complete boolean")


def test_planted_breaks_are_found_and_straight_series_stay_whole(spark):
    noise, t = np.random.default_rng(5).normal(0, 12, 96), np.arange(96)
    season = np.tile([40, 10, -30, -60, -20, 0, 10, 20, -10, 0, 30, 10], 8)
    broken = 5000 + season + noise + np.where(t < 40, 20 * t, 20 * 40 - 35 * (t - 40)) + 900 * (t >= 70)
    series = monthly(spark, {"broken": broken, "straight": 900 + 12 * t + season + noise, "flat": [7] * 96, "short": [1, 2] * 11})
    rows = breaks.trend_stretches(series).orderBy("category", "stretch").collect()
    starts = {c: [(r.first_month.year - 2015) * 12 + r.first_month.month - 1 for r in rows if r.category == c] for c in ("broken", "straight", "flat", "short")}
    assert starts["straight"] == [0] and starts["flat"] == [0] and starts["short"] == []
    assert len(starts["broken"]) == 3 and np.abs(np.subtract(starts["broken"], [0, 40, 70])).max() <= 1
    assert [r.slope for r in rows if r.category == "broken"] == pytest.approx([20, -35, -35], abs=3)


def test_cuts_are_the_best_of_all(spark):
    """Every way to cut a short series, each stretch fitted by itself."""
    y = np.random.default_rng(2).normal(0, 1, 40).cumsum()
    fits = lambda a, b: np.square(y[a:b] - np.polyval(np.polyfit(np.arange(a, b), y[a:b], 1), np.arange(a, b))).sum()
    ways = [[0, *cuts, 40] for k in range(3) for cuts in combinations(range(12, 29), k) if min(np.diff([0, *cuts, 40])) >= 12]
    price = lambda way: 40 * math.log(sum(map(fits, way, way[1:])) / 40 + y.var() / 1e6) + 3 * math.log(40) * (len(way) - 2)
    assert breaks.best_cuts(y) == min(ways, key=price)[1:]


def test_levels_add_up_at_the_least_distance(spark):
    rows = [("total", None, None, 100.0), ("category", "a", None, 70.0), ("category", "b", None, 20.0),
            ("subcategory", "a", "x", 30.0), ("subcategory", "a", None, 50.0), ("subcategory", "b", "z", 5.0)]
    got = reconcile.add_up(spark.createDataFrame([(1, *r) for r in rows], "h int, level string, category string, subcategory string, base_yhat double"), ["h"])
    sums = np.array([[1, 1, 1], [1, 1, 0], [0, 0, 1], [1, 0, 0], [0, 1, 0], [0, 0, 1]])
    best = sums @ np.linalg.lstsq(sums, [r[3] for r in rows], rcond=None)[0]
    assert {(r.level, r.category, r.subcategory): r.yhat for r in got.collect()} == pytest.approx({r[:3]: v for r, v in zip(rows, best)})


def test_plan_adds_up_and_loses_no_accuracy(spark):
    source = data_dir("sf0.01")
    series = reconcile.materialize(reconcile.level_series(sales_from_source(spark, source), Tables(spark, source).products))
    plan, errors = reconcile.reconciled(series)
    total, parts = Counter(), Counter()
    rows = plan.collect()
    for r in rows:
        (total if r.level == "total" else parts)[r.h, r.level] += r.yhat
    for (h, _), value in total.items():
        assert parts[h, "category"] == pytest.approx(value) and parts[h, "subcategory"] == pytest.approx(value)
    assert len(total) == 12 and len({(r.level, r.category, r.subcategory, r.h) for r in rows}) == len(rows)
    scores = errors.collect()
    squares = lambda c: sum(r[c] ** 2 * r.months for r in scores)
    assert squares("rmse_after") <= squares("rmse_before") * (1 + 1e-9)


def test_basket_rules_equal_brute_force(spark):
    # Product 1 is in most baskets; 2, 3 and 4 go together.
    orders = {i: {1, *((2, 3, 4) if i % 5 == 0 else ()), 10 + i % 7, *((5,) if i % 3 else ())} for i in range(60)} | {99: {77}}
    sales = spark.createDataFrame([(o, p) for o, ps in orders.items() for p in ps for _ in range(1 + p % 2)], "order_id long, product_id long")
    got = {(tuple(r.antecedent), r.consequent): (r.together, r.confidence, r.lift) for r in baskets.basket_rules(sales).collect()}
    holding = Counter(s for ps in orders.values() for k in range(1, len(ps) + 1) for s in combinations(sorted(ps), k))
    want = {}
    for s, n in holding.items():
        for p in s if len(s) > 1 and n >= 3 else ():
            rest = tuple(x for x in s if x != p)
            want[rest, p] = (n, pytest.approx(n / holding[rest]), pytest.approx(n / holding[rest] / (holding[p,] / len(orders))))
    assert got == want


def test_no_sales_make_no_rules(spark):
    assert not baskets.basket_rules(spark.createDataFrame([], "order_id long, product_id long")).collect()


def test_intervals_match_drawing_with_replacement(spark):
    rng = np.random.default_rng(3)
    rows = [(i, 1000 * i + k, d, round(float(rng.gamma(2, 400)), 2), int(rng.integers(1, 4)), bool(rng.random() < 0.2))
            for i in range(150) for d in (on(300), on(300 - 366)) for k in range(int(rng.integers(0, 3)))]
    sales = spark.createDataFrame([(c if c % 10 else None, o, d, r, q, x, "A") for c, o, d, r, q, x in rows],
                                  "customer_id long, order_id long, order_date date, revenue double, quantity int, returned boolean, category string")
    lines = kpi_lines(sales.withColumn("revenue", F.col("revenue").cast("decimal(18,2)")), on(290), on(310), ["A"])
    got = {r.measure: r for r in intervals.change_intervals(lines).collect()}
    assert got == {r.measure: r for r in intervals.change_intervals(lines.repartition(5)).collect()}
    buyers = {}
    for c, o, d, r, q, x in rows:
        now = 0 if d == on(300) else 1
        sums = buyers.setdefault((c, None) if c % 10 else (None, o), np.zeros((2, 2)))
        sums[now] += [r, 1]
    values = np.array([*buyers.values()])
    drawn = values[rng.integers(0, len(values), (20_000, len(values)))].sum(1)
    true = np.percentile(drawn[:, 0, 0] / drawn[:, 1, 0] - 1, [2.5, 97.5])
    found = got["revenue"]
    assert found.change == pytest.approx(values[:, 0, 0].sum() / values[:, 1, 0].sum() - 1)
    assert np.abs(np.subtract([found.lower, found.upper], true)).max() < 0.1 * (true[1] - true[0])


def test_similar_names_are_found(spark):
    source = data_dir("sf0.01")
    products = Tables(spark, source).products.select("product_id", "product_name")
    odd = [(1, " Red  Lamp "), (2, "red lamp"), (3, "RED\tLAMP"), (4, ""), (5, None), (6, "ab"), (7, "AB"), (8, "red lamps")]
    products = products.unionByName(spark.createDataFrame(odd, "product_id long, product_name string"))

    def pieces(name):
        name = " ".join((name or "").lower().split())
        return frozenset(name[i:i + 3] for i in range(max(len(name) - 2, 1))) - {""}

    names = {r.product_id: pieces(r.product_name) for r in products.collect()}
    true = {(min(a, b), max(a, b)): len(names[a] & names[b]) / len(names[a] | names[b])
            for a, b in combinations(names, 2) if names[a] and names[b] and 2 * len(names[a] & names[b]) >= len(names[a] | names[b])}
    rows = catalogue.similar_names(products).collect()
    found = {(r.product_a, r.product_b): r.similarity for r in rows}
    assert len(found) == len(rows) and all(true[pair] == pytest.approx(s) for pair, s in found.items())
    assert len(found) >= 0.9 * len(true) and {(1, 2), (1, 3), (2, 3), (6, 7)} <= set(found)


def test_pairs_of_similar_names_are_not_shuffled(spark, capsys):
    # Made-up catalogue: one name with more products than are compared together, and one close to it.
    products = spark.range(250).select(F.col("id").alias("product_id"), F.when(F.col("id") < 240, "red lamp").otherwise("red lamps").alias("product_name"))
    found = catalogue.similar_names(products)
    found.explain()
    plan = capsys.readouterr().out
    assert plan.count("Join") == 1 and "Broadcast" not in plan and "Aggregate" not in plan
    assert sorted((r.product_a, r.product_b) for r in found.collect()) == list(combinations(range(250), 2))


def test_daily_forecast_beats_repeating_last_year_and_sees_no_later_sales(spark, scratch_dir):
    source = data_dir("sf0.01")
    forecast = daily.daily_festival_forecast(spark, source, scratch_dir)
    errors = read_current(spark, f"{scratch_dir}/errors").collect()
    assert len(errors) == 2 and all(r.error < r.error_of_repeating for r in errors)
    sales = sales_from_source(spark, source)
    changed = sales.withColumn("revenue", F.when(F.col("order_date") > F.lit(daily.CUTOFF), 99 * F.col("revenue")).otherwise(F.col("revenue")))
    series = daily.materialize(daily.daily_series(changed, Tables(spark, source).festival_calendar, daily.CUTOFF))
    values = lambda df: {(r.category, r.order_date): r.yhat for r in df.collect()}
    assert values(daily.forecast_days(series, daily.CUTOFF)) == pytest.approx(values(forecast), rel=1e-6)
    nothing = daily.daily_series(sales.limit(0), Tables(spark, source).festival_calendar, daily.CUTOFF)
    assert not daily.forecast_days(nothing, daily.CUTOFF).collect()
