"""Forecasting monthly category revenue: features, splits, models, backtests, intervals.

All models train on complete months up to a cutoff and see nothing later.
Closed-form models (naive, seasonal naive, mean, drift, trend + season) are
aggregates and joins that stay in the JVM; Holt-Winters is a short recursion
per series, run in parallel across series with ``applyInPandas``. Every
forecaster takes its series keys as a list, so the same code fits one
cutoff per category or one per (fold, category) in a backtest.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.operators.materialize import materialize
from kirana.operators.scalars import attach_row
from kirana.plans.common import sales_from_source
from kirana.plans.trend import category_series
from kirana.session import work_dir
from kirana.sources.writers import read_current, replace_table

CUTOFF = dt.date(2024, 12, 1)
HORIZON = 12
SEASON = 12
BASELINE_MODELS = ["naive", "seasonal_naive", "mean", "drift"]


def monthly_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue series per category from the raw extracts, materialised once.

    Every model, fold and score reads this small table; checkpointing it keeps
    each job's plan small and runs the ingest pipeline a single time.
    """
    return materialize(category_series(sales_from_source(spark, source_dir), "month"))


def training_rows(series: DataFrame, cutoff: dt.date) -> DataFrame:
    """Complete months up to ``cutoff``, with the cutoff carried as a column."""
    return series.where(F.col("complete") & (F.col("period") <= F.lit(cutoff))) \
        .withColumn("cutoff", F.lit(cutoff))


def _horizon_grid(stats: DataFrame, horizon: int) -> DataFrame:
    return stats.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon)))) \
        .withColumn("period", F.add_months("cutoff", F.col("h")))


def baseline_forecasts_for(train: DataFrame, keys: list[str], horizon: int = HORIZON,
                           m: int = SEASON) -> DataFrame:
    """Naive, seasonal-naive, mean and drift forecasts for each series in ``train``.

    ``train`` holds ``keys``, ``period``, ``y`` and ``cutoff``; rows are the
    training months in order ``y_1 … y_T``.
    """
    stats = train.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_T"),
        F.max_by("y", "period").alias("_last"),
        F.min_by("y", "period").alias("_first"),
        F.avg("y").alias("_mean"),
        F.max("cutoff").alias("cutoff"))
    idx = F.row_number().over(Window.partitionBy(*keys).orderBy("period"))
    seasonal = (train.select(*keys, "y", idx.alias("_i"))
                .join(stats.select(*keys, "_T"), keys)
                .where((F.col("_T") >= m) & (F.col("_i") > F.col("_T") - m))
                .select(*keys, (F.col("_i") - (F.col("_T") - m)).alias("h"), F.col("y").alias("_season")))
    grid = _horizon_grid(stats, horizon).join(seasonal, [*keys, "h"], "left")
    drift = F.when(F.col("_T") > 1, F.col("_last") + F.col("h") * (F.col("_last") - F.col("_first"))
                   / (F.col("_T") - 1))
    models = F.array(
        F.struct(F.lit("naive").alias("model"), F.col("_last").alias("yhat")),
        F.struct(F.lit("seasonal_naive").alias("model"), F.col("_season").alias("yhat")),
        F.struct(F.lit("mean").alias("model"), F.col("_mean").alias("yhat")),
        F.struct(F.lit("drift").alias("model"), drift.alias("yhat")))
    return grid.select(*keys, "cutoff", "period", F.col("h").cast("int").alias("h"),
                       F.explode(models).alias("_m")) \
        .select(*keys, "_m.model", "cutoff", "period", "h", F.col("_m.yhat").cast("double").alias("yhat"))


def trend_seasonal_for(train: DataFrame, keys: list[str], horizon: int = HORIZON,
                       m: int = SEASON) -> DataFrame:
    """Least squares ``y = a[month] + b·t`` per series, in closed form, forecast ``horizon`` steps.

    ``b`` pools the within-month co-variation of all months; each month's
    level is its mean less ``b`` times its mean ``t``. NULL under ``2m``
    training rows or for a month with no training row.
    """
    season = F.month("period")
    per_month = train.groupBy(*keys, season.alias("_s")).agg(
        F.regr_sxy("y", "t").alias("_sxy"), F.regr_sxx("y", "t").alias("_sxx"),
        F.avg("y").alias("_ybar"), F.avg("t").alias("_tbar"))
    per_series = train.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.max("cutoff").alias("cutoff"),
        F.max_by("t", "period").alias("_t_last"), F.max("period").alias("_p_last"))
    slope = per_month.groupBy(*keys).agg(
        F.try_divide(F.sum("_sxy"), F.sum("_sxx")).alias("_b"))
    levels = per_month.join(slope, keys).select(
        *keys, "_s", (F.col("_ybar") - F.col("_b") * F.col("_tbar")).alias("_a"), "_b")
    grid = _horizon_grid(per_series, horizon).withColumn("_s", F.month("period")) \
        .withColumn("_t", F.col("_t_last") + F.months_between("period", "_p_last").cast("long"))
    out = grid.join(levels, [*keys, "_s"], "left")
    yhat = F.when(F.col("_n") >= 2 * m, F.col("_a") + F.col("_b") * F.col("_t"))
    return out.select(*keys, F.lit("trend_seasonal").alias("model"), "cutoff", "period",
                      F.col("h").cast("int").alias("h"), yhat.cast("double").alias("yhat"))


def holt_winters_path(y: np.ndarray, horizon: int, m: int, alpha: float, beta: float,
                      gamma: float) -> np.ndarray | None:
    """Additive Holt-Winters forecasts for one ordered series (None under ``2m`` points)."""
    n = len(y)
    if n < 2 * m:
        return None
    mu1 = y[:m].mean()
    mu2 = y[m:2 * m].mean()
    trend = (mu2 - mu1) / m
    level = mu1 + trend * (m - 1) / 2
    season = np.empty(n)
    season[:m] = y[:m] - mu1 - trend * (np.arange(m) - (m - 1) / 2)
    for t in range(m, n):
        prev_level, prev_trend = level, trend
        level = alpha * (y[t] - season[t - m]) + (1 - alpha) * (prev_level + prev_trend)
        trend = beta * (level - prev_level) + (1 - beta) * prev_trend
        season[t] = gamma * (y[t] - prev_level - prev_trend) + (1 - gamma) * season[t - m]
    h = np.arange(1, horizon + 1)
    return level + h * trend + season[n - 1 + h - m]


def holt_winters_for(train: DataFrame, keys: list[str], horizon: int = HORIZON, m: int = SEASON,
                     alpha: float = 0.3, beta: float = 0.1, gamma: float = 0.2) -> DataFrame:
    """Holt-Winters forecasts per series, fitted in parallel with one pandas call per series.

    A group is one series (one row per month), so its size is bounded by the
    calendar, not by the data volume. Only the needed columns cross to Python.
    """
    key_fields = [train.schema[k] for k in keys]
    schema = T.StructType([*key_fields,
                           T.StructField("cutoff", T.DateType()),
                           T.StructField("h", T.IntegerType()),
                           T.StructField("yhat", T.DoubleType())])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("period")
        path = holt_winters_path(pdf["y"].to_numpy(dtype=float), horizon, m, alpha, beta, gamma)
        out = pd.DataFrame({"h": np.arange(1, horizon + 1, dtype="int32")})
        for k in keys:
            out[k] = pdf[k].iloc[0]
        out["cutoff"] = pdf["cutoff"].iloc[0]
        out["yhat"] = path if path is not None else np.full(horizon, np.nan)
        return out[[*keys, "cutoff", "h", "yhat"]]

    fitted = train.select(*keys, "period", "y", "cutoff").groupBy(*keys).applyInPandas(fit, schema)
    return fitted.select(*keys, F.lit("holt_winters").alias("model"), "cutoff",
                         F.add_months("cutoff", F.col("h")).alias("period"), "h",
                         F.when(~F.isnan("yhat"), F.col("yhat")).alias("yhat"))


def baseline_forecasts(spark: SparkSession, source_dir: str) -> DataFrame:
    train = training_rows(monthly_series(spark, source_dir), CUTOFF)
    return baseline_forecasts_for(train, ["category"])


def trend_seasonal_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    train = training_rows(monthly_series(spark, source_dir), CUTOFF)
    return trend_seasonal_for(train, ["category"])


def holt_winters_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    train = training_rows(monthly_series(spark, source_dir), CUTOFF)
    return holt_winters_for(train, ["category"])


def accuracy(forecasts: DataFrame, actuals: DataFrame, keys: list[str]) -> DataFrame:
    """MAE, RMSE, bias, MAPE, WAPE and R² of forecasts against actuals, per ``keys`` and model."""
    joined = forecasts.join(actuals.select(*keys, "period", "y"), [*keys, "period"], "left")
    scored = F.col("yhat").isNotNull() & F.col("y").isNotNull()
    e = F.when(scored, F.col("yhat") - F.col("y"))
    ys = F.when(scored, F.col("y"))
    per = joined.groupBy(*keys, "model").agg(
        F.count(e).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(e).alias("bias"),
        F.avg(F.when(ys != 0, F.abs(e) / F.abs(ys))).alias("mape"),
        F.sum(F.abs(e)).alias("_sae"), F.sum(F.abs(ys)).alias("_say"),
        F.sum(e * e).alias("_sse"), F.var_pop(ys).alias("_vy"))
    sst = F.col("_vy") * F.col("n")
    return per.select(*keys, "model", "n", "mae", "rmse", "bias", "mape",
                      F.when(F.col("_say") != 0, F.col("_sae") / F.col("_say")).alias("wape"),
                      F.when(sst != 0, 1 - F.col("_sse") / sst).alias("r2"))


def cutoff_forecasts(series: DataFrame, cutoff: dt.date, with_holt_winters: bool = True) -> DataFrame:
    """All closed-form (and optionally Holt-Winters) forecasts from one cutoff."""
    train = training_rows(series, cutoff)
    parts = [baseline_forecasts_for(train, ["category"]), trend_seasonal_for(train, ["category"])]
    if with_holt_winters:
        parts.append(holt_winters_for(train, ["category"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def forecast_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    series = monthly_series(spark, source_dir)
    actual = series.where(F.col("complete"))
    return accuracy(cutoff_forecasts(series, CUTOFF), actual, ["category"])


def backtest_folds(series: DataFrame, folds: int = 3, step: int = 6, horizon: int = HORIZON) -> DataFrame:
    """Expanding-window folds: train up to each cutoff, test the next ``horizon`` months.

    The last fold's test window ends at the latest complete month; earlier
    folds step back ``step`` months each. Fold ``f`` keeps the months up to
    ``step·(folds − f)`` months before the latest complete month, so each row
    works out its own folds from its distance to that month and is repeated
    once per fold; no join is needed.
    """
    complete = series.where(F.col("complete"))
    last = complete.agg(F.max("period").alias("_L"))
    gap = F.months_between(F.col("_L"), F.col("period")).cast("int")
    first_fold = F.greatest(F.lit(1), F.lit(folds) - F.floor(gap / F.lit(step)).cast("int"))
    rows = attach_row(complete, last) \
        .withColumn("fold", F.explode(F.sequence(first_fold, F.lit(folds)))) \
        .withColumn("cutoff", F.add_months("_L", -(horizon + F.lit(step) * (folds - F.col("fold"))))) \
        .drop("_L")
    rows = rows.withColumn("role", F.when(F.col("period") <= F.col("cutoff"), "train").otherwise("test"))
    has_train = rows.where(F.col("role") == "train").select("fold", "category").distinct()
    return rows.join(has_train, ["fold", "category"]).select(
        "fold", "cutoff", "category", "period", "role", "y", "t")


def backtest_splits(spark: SparkSession, source_dir: str) -> DataFrame:
    return backtest_folds(monthly_series(spark, source_dir)).drop("t")


def backtest(series: DataFrame) -> DataFrame:
    """Backtest rows: each closed-form model's forecast beside the actual test value."""
    splits = backtest_folds(series)
    train = splits.where(F.col("role") == "train")
    keys = ["fold", "category"]
    forecasts = baseline_forecasts_for(train, keys).unionByName(trend_seasonal_for(train, keys))
    test = splits.where(F.col("role") == "test").select("fold", "category", "period", "y")
    return test.join(forecasts, [*keys, "period"])


def select_models(backtest_rows: DataFrame) -> DataFrame:
    """Per category and model: test rows, scored rows, MAE, and the best model flag."""
    per = backtest_rows.groupBy("category", "model").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count("yhat").alias("scored"),
        F.avg(F.abs(F.col("yhat") - F.col("y"))).alias("mae"))
    eligible = (F.col("scored") == F.col("test_rows")) & (F.col("test_rows") > 0) & F.col("mae").isNotNull()
    rank = F.row_number().over(Window.partitionBy("category").orderBy(
        F.when(eligible, 0).otherwise(1), F.col("mae").asc_nulls_last(), F.col("model")))
    return per.withColumn("best", eligible & (rank == 1))


def model_backtest_selection(spark: SparkSession, source_dir: str) -> DataFrame:
    return select_models(backtest(monthly_series(spark, source_dir)))


def with_intervals(forecasts: DataFrame, backtest_rows: DataFrame, level: float = 0.8,
                   min_residuals: int = 5) -> DataFrame:
    """Empirical prediction bounds from backtest residuals per category and model."""
    lo_p, hi_p = (1 - level) / 2, 1 - (1 - level) / 2
    resid = backtest_rows.where(F.col("yhat").isNotNull()).groupBy("category", "model").agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile(F.col("y") - F.col("yhat"), [lo_p, hi_p]).alias("_q"))
    out = forecasts.join(resid, ["category", "model"], "left")
    ok = F.col("yhat").isNotNull() & (F.coalesce(F.col("_n"), F.lit(0)) >= min_residuals)
    return out.select("category", "model", "period", "h", "yhat",
                      F.when(ok, F.col("yhat") + F.col("_q")[0]).alias("lower"),
                      F.when(ok, F.col("yhat") + F.col("_q")[1]).alias("upper"))


def forecast_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    series = monthly_series(spark, source_dir)
    forecasts = cutoff_forecasts(series, CUTOFF, with_holt_winters=False)
    return with_intervals(forecasts, backtest(series))


def publish_plan(series: DataFrame, cutoff: dt.date = CUTOFF) -> tuple[DataFrame, DataFrame]:
    """The published forecast (best model per category, with bounds) and its backtest scores."""
    bt = backtest(series)
    scores = select_models(bt)
    best = scores.where(F.col("best")).select("category", "model")
    bounded = with_intervals(cutoff_forecasts(series, cutoff, with_holt_winters=False), bt)
    return bounded.join(best, ["category", "model"]), scores


def monthly_forecast_run(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each category's forecast as published under ``out_dir`` (default: a new working folder)."""
    run_monthly_forecast(spark, source_dir, out_dir := out_dir or work_dir(spark, "monthly-forecast"))
    return read_current(spark, f"{out_dir}/forecast")


def run_monthly_forecast(spark: SparkSession, source_dir: str, out_dir: str) -> dict[str, str]:
    """Write the published forecast and the backtest scores beside it, each as a new version."""
    series = monthly_series(spark, source_dir)
    published, scores = publish_plan(series)
    return {"forecast": replace_table(published, f"{out_dir}/forecast"),
            "scores": replace_table(scores, f"{out_dir}/backtest_scores")}


FEATURE_COLUMNS = ["y0", "y1", "y2", "y_season", "mean3", "mean12"]


def make_features(series: DataFrame, horizon: int = 3, m: int = SEASON) -> DataFrame:
    """Supervised rows per category, origin month and step ``h`` from the complete series.

    Features are known at the origin (last three values, the value a season
    before the target, trailing means); the label is the target month's value
    when that month is complete.
    """
    complete = series.where(F.col("complete")).select("category", "period", "t", "y")
    w = Window.partitionBy("category").orderBy("period")
    idx = F.row_number().over(w)
    base = complete.select(
        "category", F.col("period").alias("origin"), "t", "y", idx.alias("_i"),
        F.lag("y", 1).over(w).alias("y1"), F.lag("y", 2).over(w).alias("y2"),
        F.avg("y").over(w.rowsBetween(-2, 0)).alias("mean3"),
        F.avg("y").over(w.rowsBetween(-(m - 1), 0)).alias("mean12"),
        *[F.lag("y", m - h).over(w).alias(f"_season_{h}") for h in range(1, horizon + 1)],
        *[F.lead("y", h).over(w).alias(f"_label_{h}") for h in range(1, horizon + 1)])
    base = base.where(F.col("_i") >= m)
    steps = F.explode(F.array(*[
        F.struct(F.lit(h).alias("h"), F.col(f"_season_{h}").alias("y_season"),
                 F.col(f"_label_{h}").alias("label")) for h in range(1, horizon + 1)]))
    rows = base.select("category", "origin", "t", F.col("y").alias("y0"), "y1", "y2", "mean3",
                       "mean12", steps.alias("s"))
    target = F.add_months("origin", F.col("s.h"))
    return rows.select(
        "category", "origin", F.col("s.h").cast("int").alias("h"), target.alias("target"),
        F.month(target).cast("int").alias("target_month"), (F.col("t") + F.col("s.h")).cast("bigint").alias("t"),
        "y0", "y1", "y2", F.col("s.y_season").alias("y_season"), "mean3", "mean12",
        F.col("s.label").alias("label"))


def forecast_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return make_features(monthly_series(spark, source_dir), 3)
