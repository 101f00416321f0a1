"""One row per order: what was sold, shipped, delivered and paid back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.plans.common import clean_from_source
from kirana.plans.refunds import refund_states
from kirana.session import work_dir
from kirana.sources.tables import Tables
from kirana.sources.writers import publish
from kirana.streaming.shipments import order_status_stream

MONEY = "decimal(18,2)"


def order_lifecycle(clean: DataFrame, messages: DataFrame, refund_feed: DataFrame) -> DataFrame:
    """Each order's lines, courier status and refunds.

    All three are reduced to one row per order before they meet, so no order is
    doubled, and orders without messages or refunds stay.
    """
    sold = clean.groupBy("order_id").agg(
        F.min("order_date").alias("order_date"), F.count("*").alias("lines"),
        F.count_if("cancelled").alias("cancelled_lines"), F.count_if("returned").alias("returned_lines"),
        F.coalesce(F.sum(F.when(~F.col("cancelled"), F.col("revenue"))), F.lit(0)).cast(MONEY).alias("revenue"))
    shipped = order_status_stream(messages).select("order_id", F.col("status").alias("courier_status"), "shipped_at", "delivered_at")
    refunded = F.when(F.col("status") == "REFUNDED", F.col("refund_amount").try_cast("decimal(24,6)"))
    refunds = refund_states(refund_feed).groupBy("order_id").agg(
        F.count_if(F.col("status").isin("REQUESTED", "APPROVED")).alias("open_refunds"), F.round(F.sum(refunded), 2).alias("paid_back"))
    paid = F.coalesce("paid_back", F.lit(0)).cast(MONEY)
    return sold.join(shipped, "order_id", "left").join(refunds, "order_id", "left").select(
        "order_id", "order_date", "lines", "cancelled_lines", "returned_lines", "revenue", "courier_status", "shipped_at", "delivered_at",
        F.coalesce("open_refunds", F.lit(0)).alias("open_refunds"), paid.alias("paid_back"), (F.col("revenue") - paid).cast(MONEY).alias("net_revenue"))


def build_order_lifecycle(spark: SparkSession, source_dir: str, table_path: str | None = None) -> DataFrame:
    """The order table that support and analysis read, as published at ``table_path`` (default: a new working folder)."""
    tables = Tables(spark, source_dir)
    orders = order_lifecycle(clean_from_source(spark, source_dir), tables.shipment_updates, tables.refund_requests)
    return publish(orders, table_path or work_dir(spark, "order-lifecycle"))
