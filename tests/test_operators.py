"""Operators against brute-force answers and small known cases."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from kirana.operators.quantiles import exact_quantiles
from kirana.operators.scalars import attach_row
from kirana.operators.series import growth, resample
from kirana.operators.totals import running_total
from kirana.plans.charts import box_stats, equal_width_histogram
from kirana.plans.sales import pareto_abc


@pytest.mark.parametrize("ascending", [True, False])
def test_running_total_matches_sorted_cumsum(spark, ascending):
    """Ties in the leading value, small groups, a NULL group, and one group with most of the rows."""
    rnd = random.Random(3)
    rows = [(i, rnd.choice(["hot"] * 8 + ["a", None]), rnd.choice([1, 2, 2, 3, 5, 8, 8, 8, 13]) * rnd.randint(1, 4)) for i in range(600)]
    df = spark.createDataFrame(rows, "k long, g string, v long")
    got = running_total(df, "v", "v", ascending, tie_cols=[F.col("k").asc()], out="cum", partitions=7, by=["g"]).collect()
    totals = Counter()
    want = {}
    for k, g, v in sorted(rows, key=lambda r: (r[2] if ascending else -r[2], r[0])):
        totals[g] += v
        want[k] = totals[g]
    assert {r.k: r.cum for r in got} == want


def test_exact_quantiles_match_linear_interpolation(spark):
    rnd = random.Random(5)
    rows = [(g, float(rnd.randint(0, 40))) for g in ("a", "b") for _ in range(101 if g == "a" else 8)]
    rows.append(("b", None))
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.2, 0.4, 0.6, 0.8]
    got = {r["g"]: r["quantiles"] for r in exact_quantiles(df, "v", probs, by=["g"]).collect()}
    for g in ("a", "b"):
        vals = [v for gg, v in rows if gg == g and v is not None]
        assert np.allclose(got[g], np.percentile(vals, [p * 100 for p in probs]))
    whole = exact_quantiles(df, "v", [0.5]).collect()[0]["quantiles"]
    assert np.isclose(whole[0], np.median([v for _, v in rows if v is not None]))


def test_resample_fills_gaps_and_growth(spark):
    df = spark.createDataFrame([("x", dt.date(2020, 1, 15), 100.0), ("x", dt.date(2020, 3, 31), 150.0)],
                               "k string, d date, v double")
    series = resample(df, "d", "v", ["k"], "month")
    out = growth(series, ["k"], "y", 1).orderBy("period").collect()
    assert [r["y"] for r in out] == [100.0, 0.0, 150.0]
    assert [r["filled"] for r in out] == [False, True, False]
    assert [r["growth"] for r in out] == [None, -1.0, None]
    assert [r["complete"] for r in out] == [False, True, True]
    assert [r["t"] for r in out] == [0, 1, 2]


def test_pareto_classes(spark):
    sales = spark.createDataFrame([(1, Decimal("70")), (2, Decimal("20")), (3, Decimal("6")), (4, Decimal("4"))],
                                  "product_id long, revenue decimal(18,2)")
    got = {r["product_id"]: r["abc"] for r in pareto_abc(sales).collect()}
    assert got == {1: "A", 2: "A", 3: "B", 4: "C"}


def test_box_stats_fences(spark):
    df = spark.createDataFrame([("c", float(v)) for v in (10, 12, 14, 16, 100)] + [(None, 5.0)],
                               "category string, revenue double")
    got = {r["category"]: r for r in box_stats(df, "revenue", ["category"]).collect()}
    c = got["c"]
    assert (c["q1"], c["median"], c["q3"]) == (12.0, 14.0, 16.0)
    assert (c["whisker_lo"], c["whisker_hi"], c["outliers"], c["lines"]) == (10.0, 16.0, 1, 5)
    assert got[None]["lines"] == 1 and (got[None]["q1"], got[None]["q3"], got[None]["outliers"]) == (5.0, 5.0, 0)


def test_histogram_includes_empty_bins_and_constant_input(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (10.0,)], "v double")
    rows = equal_width_histogram(df, "v", 5, "n").orderBy("bin").collect()
    assert [r["n"] for r in rows] == [2, 0, 0, 0, 1]
    const = equal_width_histogram(spark.createDataFrame([(3.0,), (3.0,)], "v double"), "v", 5, "n").collect()
    assert [(r["bin"], r["n"]) for r in const] == [(1, 2)]


def test_attach_row_adds_global_aggregate_without_a_join(spark):
    rows = [(1, 2.0), (2, None), (3, 7.0), (3, 7.0)]
    df = spark.createDataFrame(rows, "k long, v double")
    stats = df.agg(F.sum("v").alias("_sum"), F.max("k").alias("_max"), F.count("v").alias("_n"))
    got = attach_row(df, stats)
    assert got.columns == ["k", "v", "_sum", "_max", "_n"]
    assert sorted(tuple(r) for r in got.collect()) == sorted((k, v, 16.0, 3, 3) for k, v in rows)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "CartesianProduct" not in plan
    # no detail rows: no output rows; an aggregate over no rows attaches NULLs
    assert attach_row(df.where("k > 9"), stats).count() == 0
    empty_stats = df.where("k > 9").agg(F.max("v").alias("_m"))
    assert [r["_m"] for r in attach_row(df, empty_stats).collect()] == [None] * 4
