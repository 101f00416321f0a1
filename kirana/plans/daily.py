"""Daily revenue for the coming year, with sale and festival windows on their new dates."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import RFormula
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.operators.materialize import materialize
from kirana.operators.scalars import attach_row
from kirana.plans.common import sales_from_source
from kirana.plans.dimensions import sale_window_days
from kirana.session import work_dir
from kirana.sources.tables import Tables
from kirana.sources.writers import replace_table

CUTOFF = dt.date(2024, 12, 31)
#: Only so much history is learned from: growth and habits change.
YEARS = 4


def daily_series(sales: DataFrame, calendar: DataFrame, cutoff: dt.date) -> DataFrame:
    """Revenue of every category and day until a year after ``cutoff``, with the day's sale window.

    ``actual`` is 0 on days without lines, and NULL outside the span of the data.
    """
    sums = materialize(sales.groupBy("category", "order_date").agg(F.sum("revenue").cast("double").alias("sold")))
    span = sums.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    known = sums.where((F.col("order_date") <= F.lit(cutoff)) & F.col("category").isNotNull()).groupBy("category").agg(F.min("order_date").alias("start"))
    days = attach_row(known, span).withColumn("order_date", F.explode(F.sequence("start", F.add_months(F.lit(cutoff), 12))))
    # One row for each day of a window: bounded by the calendar.
    windows = sale_window_days(calendar).withColumnRenamed("day", "order_date")
    return days.join(sums, ["category", "order_date"], "left").join(F.broadcast(windows), "order_date", "left").select(
        "category", "order_date", "sale_window",
        F.when(F.col("order_date").between(F.col("first"), F.col("last")), F.coalesce("sold", F.lit(0.0))).alias("actual"))


def forecast_days(series: DataFrame, cutoff: dt.date) -> DataFrame:
    """Add ``yhat`` to the days after ``cutoff``.

    One Poisson regression over all categories: each has its own level, season and
    growth, and weekdays and each festival multiply them. Only days up to
    ``cutoff`` are learned from.
    """
    days = series.select(
        "*", F.coalesce("sale_window", F.lit("none")).alias("window"), F.date_format("order_date", "MM").alias("month"),
        F.date_format("order_date", "E").alias("weekday"), (F.datediff("order_date", F.lit(cutoff)) / 365).alias("years"))
    train = materialize(days.where((F.col("years") <= 0) & (F.col("years") > -YEARS) & F.col("actual").isNotNull()))
    scale = train.agg(F.avg("actual")).first()[0]
    coming = days.where("years > 0").select("category", "order_date", "sale_window", "actual", "window", "month", "weekday", "years")
    if not scale:
        return coming.withColumn("yhat", F.lit(0.0)).drop("window", "month", "weekday", "years")
    shape = RFormula(formula="y ~ category + month + category:month + category:years + weekday + window", labelCol="y", handleInvalid="keep")
    model = GeneralizedLinearRegression(labelCol="y", family="poisson", link="log", regParam=1e-4, maxIter=15)
    fitted = Pipeline(stages=[shape, model]).fit(train.withColumn("y", F.col("actual") / scale))
    return fitted.transform(coming).select("category", "order_date", "sale_window", (F.col("prediction") * scale).alias("yhat"), "actual")


def forecast_errors(forecast: DataFrame, series: DataFrame) -> DataFrame:
    """Mean absolute errors inside and outside sale windows, beside those of repeating the same weekday a year earlier."""
    before = series.select("category", F.date_add("order_date", 364).alias("order_date"), F.col("actual").alias("repeated"))
    return forecast.join(before, ["category", "order_date"], "left").where("actual is not null") \
        .groupBy(F.col("sale_window").isNotNull().alias("in_window")).agg(
            F.count("*").alias("days"), F.avg(F.abs(F.col("yhat") - F.col("actual"))).alias("error"),
            F.avg(F.abs(F.coalesce("repeated", F.lit(0.0)) - F.col("actual"))).alias("error_of_repeating"))


def daily_festival_forecast(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each category's revenue for every day of the year after the cutoff.

    Its errors are written beside it, under ``out_dir`` (default: a new working folder).
    """
    series = materialize(daily_series(sales_from_source(spark, source_dir), Tables(spark, source_dir).festival_calendar, CUTOFF))
    forecast = materialize(forecast_days(series, CUTOFF).select("category", "order_date", "sale_window", "yhat", "actual"))
    replace_table(forecast_errors(forecast, series), f"{out_dir or work_dir(spark, 'daily-forecast')}/errors")
    return forecast
