"""Trend analysis: gap-free series, growth, moving statistics, decomposition, lift.

Every job first reduces the sales lines to a small series (one row per
category and period, or per day) with grouped, map-side-combined aggregates;
windows then run per series over that small result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.functions.dates import fiscal_year
from kirana.operators.joins import join_on_keys
from kirana.operators.materialize import materialize
from kirana.operators.scalars import attach_row
from kirana.operators.series import dense_days, growth, resample, trailing_stats
from kirana.plans.common import sales_from_source
from kirana.sources.tables import Tables

MONEY = "decimal(18,2)"


def category_series(sales: DataFrame, grain: str = "month", value_type: str = "double") -> DataFrame:
    """Gap-free revenue series per category (lines without a category left out)."""
    return resample(sales.where(F.col("category").isNotNull()), "order_date", "revenue",
                    ["category"], grain, value_type)


def resample_monthly_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue per category with zero-filled months and partial-month flags."""
    return category_series(sales_from_source(spark, source_dir), "month")


def yearly_growth(sales: DataFrame) -> DataFrame:
    """Revenue per category and calendar year, growth on the year before, completeness."""
    yearly = category_series(sales, "year", MONEY)
    return growth(yearly, ["category"], "y", 1).select(
        "category", "period", F.col("y").alias("revenue"), "growth", "complete")


def yearly_category_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return yearly_growth(sales_from_source(spark, source_dir))


def monthly_changes(series: DataFrame) -> DataFrame:
    """Month-on-month and year-on-year change and growth of each monthly series."""
    out = growth(series, ["category"], "y", 1, change="mom_change", rate="mom_growth")
    out = growth(out, ["category"], "y", 12, change="yoy_change", rate="yoy_growth")
    return out.select("category", "period", "y", "mom_change", "mom_growth",
                      "yoy_change", "yoy_growth", "complete")


def monthly_yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_changes(category_series(sales_from_source(spark, source_dir), "month"))


def compound_growth(yearly: DataFrame) -> DataFrame:
    """CAGR between each category's first and last complete years."""
    complete = yearly.where(F.col("complete"))
    ends = complete.groupBy("category").agg(
        F.min(F.year("period")).cast("int").alias("first_year"),
        F.max(F.year("period")).cast("int").alias("last_year"),
        F.min_by(F.col("revenue").cast("double"), "period").alias("first_revenue"),
        F.max_by(F.col("revenue").cast("double"), "period").alias("last_revenue"))
    ok = (F.col("first_revenue") > 0) & (F.col("last_revenue") > 0) & \
         (F.col("last_year") != F.col("first_year"))
    cagr = F.pow(F.col("last_revenue") / F.col("first_revenue"),
                 F.lit(1.0) / (F.col("last_year") - F.col("first_year"))) - 1
    return ends.withColumn("cagr", F.when(ok, cagr))


def category_cagr(spark: SparkSession, source_dir: str) -> DataFrame:
    return compound_growth(materialize(yearly_growth(sales_from_source(spark, source_dir))))


def moving_revenue(sales: DataFrame, n: int = 28) -> DataFrame:
    """Total daily revenue with trailing ``n``-day sum, mean and sample deviation.

    The daily series has one row per calendar day (bounded by the span of
    dates, not by data volume), so its single ordered window is small.
    """
    daily = dense_days(sales, "order_date", "revenue")
    stats = trailing_stats(daily, [], "y", n, "day")
    return stats.select(F.col("day").alias("order_date"), F.col("y").alias("revenue"),
                        f"sum_{n}", f"mean_{n}", f"sd_{n}")


def moving_revenue_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return moving_revenue(sales_from_source(spark, source_dir), 28)


def fiscal_ytd(sales: DataFrame, start_month: int = 4) -> DataFrame:
    """Monthly revenue with a running total that restarts each fiscal year."""
    monthly = resample(sales, "order_date", "revenue", [], "month")
    fy = fiscal_year(F.col("period"), start_month)
    w = Window.partitionBy("fiscal_year").orderBy("period") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (monthly.select("period", fy.alias("fiscal_year"), F.col("y").alias("revenue"))
            .withColumn("ytd", F.sum("revenue").over(w)))


def fiscal_year_to_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return fiscal_ytd(sales_from_source(spark, source_dir))


def linear_fit(series: DataFrame, keys: list[str]) -> DataFrame:
    """Least-squares slope, intercept and R² of ``y`` on ``t`` per series (complete periods)."""
    complete = series.where(F.col("complete"))
    fit = complete.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("points"),
        F.regr_slope("y", "t").alias("_slope"),
        F.regr_intercept("y", "t").alias("_intercept"),
        F.regr_r2("y", "t").alias("_r2"),
        F.var_pop("y").alias("_vy"))
    enough = F.col("points") >= 2
    return fit.select(*keys, "points",
                      F.when(enough, F.col("_slope")).alias("slope"),
                      F.when(enough, F.col("_intercept")).alias("intercept"),
                      F.when(enough & (F.col("_vy") > 0), F.col("_r2")).alias("r2"))


def linear_revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return linear_fit(category_series(sales_from_source(spark, source_dir), "month"), ["category"])


def total_monthly_series(sales: DataFrame) -> DataFrame:
    """Total monthly revenue over complete months only (consecutive by construction)."""
    return resample(sales, "order_date", "revenue", [], "month").where(F.col("complete")) \
        .select("period", "t", "y")


def classical_decompose(series: DataFrame, m: int = 12, kind: str = "additive") -> DataFrame:
    """Classical decomposition of one consecutive series into trend, season and residual.

    The trend is the centred moving average (2×m for even m). Additive:
    seasonal indices are mean ``y − trend`` per position in the season,
    shifted to average 0, and ``residual = y − trend − season``.
    Multiplicative: indices are mean ``y ÷ trend``, scaled to average 1, and
    ``residual = y ÷ (trend·season)``. Needs 2m points, else no rows. The
    series is one row per period, so the unpartitioned windows here cover a
    bounded number of rows.
    """
    additive = kind == "additive"
    w = Window.orderBy("period")
    half = m // 2
    if m % 2 == 0:
        inner = Window.orderBy("period").rowsBetween(-(half - 1), half - 1)
        full = Window.orderBy("period").rowsBetween(-half, half)
        trend = ((F.lag("y", half).over(w) + F.lead("y", half).over(w)) / (2 * m)
                 + F.sum("y").over(inner) / m)
        enough = F.count("y").over(full) == 2 * half + 1
    else:
        full = Window.orderBy("period").rowsBetween(-half, half)
        trend = F.avg("y").over(full)
        enough = F.count("y").over(full) == m
    n = series.agg(F.count(F.lit(1)).alias("_n"))
    base = attach_row(series, n).where(F.col("_n") >= 2 * m).drop("_n")
    base = base.withColumn("trend", F.when(enough, trend)) \
        .withColumn("_pos", F.pmod(F.col("t"), F.lit(m)))
    detrended = (F.col("y") - F.col("trend")) if additive else F.try_divide(F.col("y"), F.col("trend"))
    raw = base.where(F.col("trend").isNotNull()).groupBy("_pos").agg(F.avg(detrended).alias("_raw"))
    centre = raw.agg(F.avg("_raw").alias("_centre"))
    index = (F.col("_raw") - F.col("_centre")) if additive else F.try_divide(F.col("_raw"), F.col("_centre"))
    # One row per position in the season (m rows): a bounded broadcast.
    season = attach_row(raw, centre).select("_pos", index.alias("season"))
    out = base.join(F.broadcast(season), "_pos", "left")
    residual = (F.col("y") - F.col("trend") - F.col("season")) if additive \
        else F.try_divide(F.col("y"), F.col("trend") * F.col("season"))
    return out.select("period", "y", "trend", "season", residual.alias("residual"))


def seasonal_decomposition(spark: SparkSession, source_dir: str) -> DataFrame:
    series = materialize(total_monthly_series(sales_from_source(spark, source_dir)))
    return classical_decompose(series, 12)


def robust_anomalies(decomposed: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Robust z-score of each residual, ``0.6745·(r − median) ÷ MAD``, and an anomaly flag."""
    r = decomposed.where(F.col("residual").isNotNull()).select("period", "residual")
    med = r.agg(F.median("residual").alias("_med"))
    with_med = attach_row(r, med)
    mad = with_med.agg(F.median(F.abs(F.col("residual") - F.col("_med"))).alias("_mad"))
    scored = attach_row(with_med, mad)
    score = F.when(F.col("_mad") >= 1e-9,
                   0.6745 * (F.col("residual") - F.col("_med")) / F.col("_mad"))
    return scored.select("period", "residual", score.alias("score")).withColumn(
        "anomaly", F.coalesce(F.abs(F.col("score")) > threshold, F.lit(False)))


def revenue_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return robust_anomalies(materialize(seasonal_decomposition(spark, source_dir)))


def autocorrelation(series: DataFrame, max_lag: int = 24) -> DataFrame:
    """Sample autocorrelation for lags 1..max_lag (lag < series length); NULL for a constant series."""
    idx = series.select(F.row_number().over(Window.orderBy("period")).alias("i"), "y")
    stats = idx.agg(F.avg("y").alias("_mean"), F.count(F.lit(1)).alias("_n"))
    centred = attach_row(idx, stats).select("i", "_n", (F.col("y") - F.col("_mean")).alias("d"))
    denom = centred.agg(F.sum(F.col("d") * F.col("d")).alias("_den"))
    shifted = centred.select(F.explode(F.sequence(F.lit(1), F.lit(max_lag))).alias("lag_months"),
                             (F.col("i")).alias("_src"), F.col("d").alias("_d0"), "_n")
    shifted = shifted.where(F.col("lag_months") < F.col("_n")) \
        .withColumn("_dst", F.col("_src") + F.col("lag_months"))
    pairs = shifted.join(centred.select(F.col("i").alias("_dst"), F.col("d").alias("_dk")), "_dst")
    num = pairs.groupBy("lag_months").agg(F.sum(F.col("_d0") * F.col("_dk")).alias("_num"))
    out = attach_row(num, denom)
    return out.select(F.col("lag_months").cast("int").alias("lag_months"),
                      F.when(F.col("_den") > 0, F.col("_num") / F.col("_den")).alias("acf"))


def revenue_autocorrelation(spark: SparkSession, source_dir: str) -> DataFrame:
    series = materialize(total_monthly_series(sales_from_source(spark, source_dir)))
    return autocorrelation(series, 24)


def window_days(calendar: DataFrame) -> DataFrame:
    """One row per (window, day) of a festival calendar; bounded by the calendar's size."""
    return calendar.select("festival_id", F.explode(F.sequence("start_date", "end_date")).alias("day"))


def event_lift(sales: DataFrame, calendar: DataFrame, baseline_days: int = 28) -> DataFrame:
    """Mean daily sales in each calendar window over the preceding non-window baseline, minus 1.

    The range join of days to windows is an equi-join on the day after the
    (short) windows are expanded to days.
    """
    daily = dense_days(sales, "order_date", "revenue")
    span = daily.agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
    cal = attach_row(calendar, span).where(
        (F.col("start_date") >= F.col("_lo")) & (F.col("end_date") <= F.col("_hi")))
    any_window = window_days(calendar).select("day").distinct()
    inside = window_days(cal).join(daily, "day").groupBy("festival_id") \
        .agg(F.avg("y").alias("window_mean"))
    base_days = cal.select(
        "festival_id",
        F.explode(F.sequence(F.date_sub("start_date", baseline_days),
                             F.date_sub("start_date", 1))).alias("day"))
    base = (base_days.join(daily, "day")
            .join(F.broadcast(any_window), "day", "left_anti")
            .groupBy("festival_id")
            .agg(F.count(F.lit(1)).alias("_days"), F.avg("y").alias("baseline_mean")))
    out = cal.select("festival_id", "festival", "year").join(inside, "festival_id", "left") \
        .join(base, "festival_id", "left")
    nb = F.coalesce(F.col("_days"), F.lit(0)).cast("int")
    lift = F.when((nb > 0) & (F.col("baseline_mean") != 0),
                  F.col("window_mean") / F.col("baseline_mean") - 1)
    return out.select("festival_id", "festival", "year", "window_mean",
                      nb.alias("baseline_days"), "baseline_mean", lift.alias("lift"))


def festival_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = Tables(spark, source_dir)
    return event_lift(sales_from_source(spark, source_dir), tables.festival_calendar, 28)


def mix_shift(sales: DataFrame) -> DataFrame:
    """Each payment method's share of yearly orders and its change in percentage points.

    An order's method is that of its first line. Every year with sales gets a
    row for every method seen in any year, with 0 orders where the method was
    not used. Methods may be free text, so they stay rows; years are few.
    """
    orders = sales.groupBy("order_id").agg(
        F.min_by("payment_method", "line_no").alias("payment_method"),
        F.min_by("order_year", "line_no").alias("order_year"))
    counts = materialize(orders.groupBy("order_year", "payment_method").agg(F.count(F.lit(1)).alias("_orders")))
    years = counts.agg(F.collect_set("order_year").alias("_years"))
    grid = attach_row(counts.select("payment_method").distinct(), years) \
        .select(F.explode("_years").alias("order_year"), "payment_method")
    filled = join_on_keys(grid, counts, ["order_year", "payment_method"], "left").withColumn(
        "orders", F.coalesce(F.col("_orders"), F.lit(0)).cast("bigint")).drop("_orders")
    totals = counts.groupBy("order_year").agg(F.sum("_orders").alias("_year_orders"))
    shared = filled.join(totals, "order_year").withColumn(
        "share", F.col("orders") / F.col("_year_orders"))
    w = Window.partitionBy("payment_method").orderBy("order_year")
    prev_share = F.lag("share").over(w)
    prev_year = F.lag("order_year").over(w)
    change = F.when(prev_year == F.col("order_year") - 1, (F.col("share") - prev_share) * 100)
    return shared.select("order_year", "payment_method", "orders", "share", change.alias("change_pp"))


def payment_mix_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    return mix_shift(sales_from_source(spark, source_dir))


def window_mix(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Category shares of revenue inside festival windows versus outside, per year."""
    days = window_days(calendar).select("day").distinct().withColumn("_in", F.lit(True))
    lines = sales.where(F.col("category").isNotNull()) \
        .join(F.broadcast(days), sales["order_date"] == days["day"], "left")
    inside = F.coalesce(F.col("_in"), F.lit(False))
    zero = F.lit(0).cast("decimal(18,2)")
    per = lines.groupBy("order_year", "category").agg(
        F.sum(F.when(inside, F.col("revenue")).otherwise(zero)).cast("double").alias("window_revenue"),
        F.sum(F.when(~inside, F.col("revenue")).otherwise(zero)).cast("double").alias("other_revenue"))
    totals = per.groupBy("order_year").agg(F.sum("window_revenue").alias("_wt"),
                                           F.sum("other_revenue").alias("_ot"))
    out = per.join(totals, "order_year")
    ws = F.when(F.col("_wt") != 0, F.col("window_revenue") / F.col("_wt"))
    os_ = F.when(F.col("_ot") != 0, F.col("other_revenue") / F.col("_ot"))
    return out.select("order_year", "category", "window_revenue", "other_revenue",
                      ws.alias("window_share"), os_.alias("other_share"),
                      ((ws - os_) * 100).alias("shift_pp"))


def festival_category_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = Tables(spark, source_dir)
    return window_mix(sales_from_source(spark, source_dir), tables.festival_calendar)
