"""Monthly unit forecasts for single products, most of which sell only in some months.

Two levels are smoothed per product: how much sells in a month with sales, and
how likely a month with sales is. The second also falls in months without any,
so products that stopped selling fade out. Written out, both levels are weighted
sums over the months with sales, so no month without sales is ever built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.operators.materialize import materialize
from kirana.operators.scalars import attach_row
from kirana.operators.series import period_start
from kirana.plans.common import sales_from_source

SMOOTHING = 0.1


def intermittent_demand(sales: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """One row per product: its history's extent, both levels and the forecast of every month to come.

    Only complete months count, from a product's first one with sales. ``sales``
    is read once.
    """
    monthly = materialize(
        sales.groupBy("product_id", period_start(F.col("order_date"), "month").alias("month"))
        .agg(F.sum("quantity").alias("units"), F.min("order_date").alias("_lo"), F.max("order_date").alias("_hi")))
    span = monthly.agg(F.min("_lo").alias("_start"), F.max("_hi").alias("_end"))
    complete = attach_row(monthly.drop("_lo", "_hi"), span) \
        .where((F.col("month") >= F.col("_start")) & (F.last_day("month") <= F.col("_end")))
    last_month = F.add_months(period_start(F.date_add("_end", 1), "month"), -1)
    back = Window.partitionBy("product_id").orderBy(F.col("month").desc())
    keep = F.lit(1 - smoothing)
    weighted = complete.select(
        "product_id", "month", "units",
        F.months_between(last_month, "month").cast("long").alias("_months_since"),
        (F.row_number().over(back) - 1).alias("_sales_since"),
        F.when(F.lead("month").over(back).isNull(), 1.0).otherwise(smoothing).alias("_weight"))
    levels = weighted.groupBy("product_id").agg(
        F.min("month").alias("first_month"),
        (F.max("_months_since") + 1).alias("months"),
        F.count("*").alias("sale_months"),
        F.sum(F.col("_weight") * F.pow(keep, "_sales_since") * F.col("units")).alias("size"),
        F.sum(F.col("_weight") * F.pow(keep, "_months_since")).alias("chance"))
    return levels.withColumn("monthly_units", F.col("size") * F.col("chance"))


def product_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected monthly units of every product, for stock planning."""
    return intermittent_demand(sales_from_source(spark, source_dir))
