"""Generic cleaning and series operators on small hand-made frames."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kirana.operators.dedupe import deduplicate
from kirana.operators.impute import impute_missing, treat_outliers
from kirana.operators.series import resample
from kirana.plans.sales import rollup_sales
from kirana.plans.trend import classical_decompose


def test_deduplicate_with_and_without_keys(spark):
    df = spark.createDataFrame([(1, "a", 5), (1, "a", 5), (1, "b", 7), (2, "c", 1)], "k int, v string, n int")
    assert deduplicate(df).count() == 3
    kept = {r["k"]: r["v"] for r in deduplicate(df, ["k"], [F.col("n").desc()]).collect()}
    assert kept == {1: "b", 2: "c"}


def test_impute_strategies_with_global_fallback(spark):
    df = spark.createDataFrame([("x", 1.0), ("x", 3.0), ("x", None), ("y", None), ("z", 2.0), ("z", 2.0),
                                ("z", 5.0), ("z", None)], "g string, v double")
    mean = {(r["g"], r["v_imputed"]): r["v"] for r in impute_missing(df, "v", "mean", ["g"]).collect()}
    assert mean[("x", True)] == 2.0 and mean[("y", True)] == pytest.approx(13 / 5)
    mode = [r["v"] for r in impute_missing(df, "v", "mode", ["g"]).where("g = 'z'").collect()]
    assert sorted(mode) == [2.0, 2.0, 2.0, 5.0]
    median = [r["v"] for r in impute_missing(df, "v", "median", ["g"]).where("g = 'x'").collect()]
    assert sorted(median) == [1.0, 2.0, 3.0]
    const = impute_missing(df, "v", "constant", value=0.0).where("v_imputed").count()
    assert const == 3


def test_outlier_actions(spark):
    df = spark.createDataFrame([(float(v),) for v in (10, 12, 14, 16, 100)] + [(None,)], "v double")
    flagged = treat_outliers(df, "v")
    assert flagged.where("outlier").count() == 1
    assert sorted(r["v"] for r in treat_outliers(df, "v", action="cap").collect() if r["v"] is not None)[-1] == 22.0
    assert treat_outliers(df, "v", action="drop").count() == 5


def test_resample_fill_modes(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, 5), 100.0), (dt.date(2020, 3, 5), 150.0)], "d date, v double")
    ys = {fill: [r["y"] for r in resample(df, "d", "v", [], "month", fill=fill).orderBy("period").collect()]
          for fill in ("zero", "null", "forward")}
    assert ys == {"zero": [100.0, 0.0, 150.0], "null": [100.0, None, 150.0], "forward": [100.0, 100.0, 150.0]}


def test_cube_has_every_combination(spark):
    df = spark.createDataFrame([(2024, "A", "c1", 1, 9, 1.0), (2024, "B", "c2", 2, 8, 2.0)],
                               "order_year int, state string, category string, order_id long, customer_id long, revenue double")
    cube = rollup_sales(df.withColumn("revenue", F.col("revenue").cast("decimal(18,2)")), mode="cube")
    # groups: 2 full, 2+2+2 pairs, 1 year + 2 states + 2 categories, 1 grand total
    assert cube.count() == 14
    assert cube.where("rollup_level = 3").first()["orders"] == 2


def test_multiplicative_decomposition(spark):
    # made-up series: trend 100 + t times a seasonal factor averaging 1
    factors = [0.8, 0.9, 1.0, 1.1, 1.2, 1.0, 0.9, 1.0, 1.1, 1.0, 1.0, 1.0]
    rows = [(dt.date(2015 + t // 12, t % 12 + 1, 1), t, (100.0 + t) * factors[t % 12]) for t in range(60)]
    df = spark.createDataFrame(rows, "period date, t long, y double")
    out = classical_decompose(df, 12, "multiplicative").collect()
    seasons = {r["period"].month: r["season"] for r in out}
    assert sum(seasons.values()) / 12 == pytest.approx(1.0)
    assert seasons[5] > seasons[1]


def test_validate_rows_rules_and_foreign_keys(spark):
    from kirana.operators.validate import validate_rows
    rows = spark.createDataFrame([(1, 5, 10), (2, None, 11), (3, -1, None), (4, 2, 99)],
                                 "id int, qty int, parent_id int")
    parents = spark.createDataFrame([(10,), (11,)], "parent_id int")
    out = validate_rows(rows, {"bad_qty": F.col("qty") > 0}, {"parent_id": parents}, ["id"])
    got = {r["id"]: r["failed"] for r in out.collect()}
    assert got == {1: [], 2: ["bad_qty"], 3: ["bad_qty"], 4: ["unknown_parent_id"]}
