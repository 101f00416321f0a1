"""Forecasters on series whose answers are known exactly, plus metric and leakage checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kirana.plans import forecast
from kirana.plans.trend import classical_decompose

# Month-of-year effects summing to zero, for made-up test series only.
SEASON = [-60, -50, -30, -20, -10, 0, -10, 0, 20, 80, 60, 20]


def _month(t: int) -> dt.date:
    return dt.date(2015 + t // 12, t % 12 + 1, 1)


@pytest.fixture(scope="module")
def known_series(spark):
    """Three made-up monthly series: y = 1000 + 100s + (5 + s)t + SEASON[t mod 12], 2015-2025."""
    rows = [(f"s{s}", _month(t), t, float(1000 + 100 * s + (5 + s) * t + SEASON[t % 12]), False, True)
            for s in range(3) for t in range(132)]
    return spark.createDataFrame(
        rows, "category string, period date, t long, y double, filled boolean, complete boolean")


def _truth(cat: str, period: dt.date) -> float:
    s = int(cat[1:])
    t = (period.year - 2015) * 12 + period.month - 1
    return float(1000 + 100 * s + (5 + s) * t + SEASON[t % 12])


def test_trend_seasonal_is_exact(known_series):
    train = forecast.training_rows(known_series, forecast.CUTOFF)
    rows = forecast.trend_seasonal_for(train, ["category"]).collect()
    assert len(rows) == 36
    for r in rows:
        assert abs(r["yhat"] - _truth(r["category"], r["period"])) < 1e-6


def test_holt_winters_is_exact_on_trend_plus_season(known_series):
    train = forecast.training_rows(known_series, forecast.CUTOFF)
    for r in forecast.holt_winters_for(train, ["category"]).collect():
        assert abs(r["yhat"] - _truth(r["category"], r["period"])) < 1e-6


def test_seasonal_naive_error(known_series):
    train = forecast.training_rows(known_series, forecast.CUTOFF)
    fc = forecast.baseline_forecasts_for(train, ["category"]).where(F.col("model") == "seasonal_naive")
    mae = {}
    for r in fc.collect():
        mae.setdefault(r["category"], []).append(abs(r["yhat"] - _truth(r["category"], r["period"])))
    assert {k: sum(v) / len(v) for k, v in mae.items()} == pytest.approx({"s0": 60, "s1": 72, "s2": 84})


def test_decomposition_recovers_trend_and_season(known_series):
    one = known_series.where(F.col("category") == "s0").select("period", "t", "y")
    rows = classical_decompose(one, 12).collect()
    assert len(rows) == 132
    for r in rows:
        t = (r["period"].year - 2015) * 12 + r["period"].month - 1
        assert r["season"] == pytest.approx(SEASON[t % 12], abs=1e-6)
        if r["trend"] is not None:
            assert r["trend"] == pytest.approx(1000 + 5 * t, abs=1e-6)
            assert r["residual"] == pytest.approx(0, abs=1e-6)


def test_accuracy_metrics_example(spark):
    fc = spark.createDataFrame([("c", "m", _month(i), float(v)) for i, v in enumerate([110, 180, 10, 400])],
                               "category string, model string, period date, yhat double")
    actual = spark.createDataFrame([("c", _month(i), float(v)) for i, v in enumerate([100, 200, 0, 400])],
                                   "category string, period date, y double")
    r = forecast.accuracy(fc, actual, ["category"]).collect()[0]
    assert r["n"] == 4 and r["mae"] == pytest.approx(10) and r["rmse"] == pytest.approx(12.247449, abs=1e-6)
    assert r["bias"] == pytest.approx(0) and r["mape"] == pytest.approx(0.066667, abs=1e-6)
    assert r["wape"] == pytest.approx(0.057143, abs=1e-6) and r["r2"] == pytest.approx(0.993143, abs=1e-6)


def test_forecasts_ignore_data_after_cutoff(known_series):
    changed = known_series.withColumn(
        "y", F.when(F.col("period") > F.lit(forecast.CUTOFF), F.lit(-1e9)).otherwise(F.col("y")))
    def run(series):
        train = forecast.training_rows(series, forecast.CUTOFF)
        out = forecast.baseline_forecasts_for(train, ["category"]).unionByName(
            forecast.trend_seasonal_for(train, ["category"]))
        return sorted((r["category"], r["model"], r["h"], r["yhat"]) for r in out.collect())
    assert run(known_series) == run(changed)
