"""How active customers are, from one small table of the gaps between their order dates.

For every day the table counts the customers who ordered then, by the day they
ordered next. That is enough for two kinds of questions. The customers of any
range of dates are those whose last order in it has no next one inside the range,
so each counts once, exactly, and ranges of any length need no order lines. And
the gaps themselves are the waits between orders. The table's size is bounded by
the calendar, not by customers or sales.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.operators.scalars import attach_row
from kirana.plans.common import sales_from_source
from kirana.session import work_dir
from kirana.sources.writers import publish

RANGES = [1, 7, 30, 365]


def order_gaps(sales: DataFrame) -> DataFrame:
    """``order_date, next_date, customers``; ``next_date`` is NULL for those who haven't ordered since."""
    days = sales.where("customer_id is not null").select("customer_id", "order_date").distinct()
    following = F.lead("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    return days.withColumn("next_date", following).groupBy("order_date", "next_date").agg(F.count("*").alias("customers"))


def active_customers(gaps: DataFrame, start: dt.date, end: dt.date) -> int:
    """The exact number of customers who ordered from ``start`` to ``end``, both included."""
    last_inside = F.col("order_date").between(F.lit(start), F.lit(end)) & (F.col("next_date").isNull() | (F.col("next_date") > F.lit(end)))
    return gaps.where(last_inside).agg(F.sum("customers")).first()[0] or 0


def rolling_active(gaps: DataFrame, lengths: list[int] = RANGES) -> DataFrame:
    """Distinct customers of the last ``lengths`` days, for every date from the first to the last order.

    An order makes its customer active from its date until the range has moved
    on, or until the next order takes over. So it adds its customers on one date
    and takes them off on another, and a running sum over the dates does the rest.
    """
    changes = gaps.select(F.explode(F.array(*[F.lit(n) for n in lengths])).alias("length"), "*")
    until = F.least("next_date", F.date_add("order_date", F.col("length")))
    steps = changes.select("length", F.inline(F.array(
        F.struct(F.col("order_date"), F.col("customers").alias("change")),
        F.struct(until.alias("order_date"), (-F.col("customers")).alias("change")))))
    per_date = steps.groupBy("order_date").agg(*[F.sum(F.when(F.col("length") == n, F.col("change"))).alias(f"_{n}") for n in lengths])
    span = gaps.agg(F.min("order_date").alias("_first"), F.max("order_date").alias("_last")).where("_first is not null")
    dates = span.select("_first", F.explode(F.sequence("_first", "_last")).alias("order_date"))
    so_far = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    whole = lambda n: F.date_sub("order_date", n - 1) >= F.col("_first")
    return dates.join(per_date, "order_date", "left").select(
        "order_date", *[F.when(whole(n), F.coalesce(F.sum(f"_{n}").over(so_far), F.lit(0))).alias(f"active_{n}") for n in lengths])


def rolling_active_customers(spark: SparkSession, source_dir: str, table_path: str | None = None) -> DataFrame:
    """Active customers of every day; the table of gaps stays at ``table_path`` for other ranges.

    The default is a new working folder.
    """
    gaps = publish(order_gaps(sales_from_source(spark, source_dir)), table_path or work_dir(spark, "order-gaps"))
    return rolling_active(gaps)


def waits_until_next_order(gaps: DataFrame) -> DataFrame:
    """The estimated share of waits for the next order that last longer than each number of days.

    Waits that are still open count as long as they have lasted (the
    product-limit estimate), so recent customers don't bias it.
    """
    latest = gaps.agg(F.max("order_date").alias("_latest"))
    waits = attach_row(gaps, latest).groupBy(F.datediff(F.coalesce("next_date", "_latest"), "order_date").alias("days")).agg(
        F.sum("customers").alias("_lasted"), F.coalesce(F.sum(F.when(F.col("next_date").isNotNull(), F.col("customers"))), F.lit(0)).alias("returned"))
    # A row for each number of days: bounded by the span of the data.
    longer = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    so_far = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    ended = waits.withColumn("at_risk", F.sum("_lasted").over(longer)).where("returned > 0")
    # Nobody is left after a row where all return, so only the last one can be 0.
    stay = F.exp(F.sum(F.when(F.col("returned") < F.col("at_risk"), F.log1p(-F.col("returned") / F.col("at_risk")))).over(so_far))
    return ended.select("days", "at_risk", "returned", F.when(F.col("returned") == F.col("at_risk"), 0.0).otherwise(stay).alias("still_waiting"))


def time_to_next_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long customers take to order again, those who have not come back yet included."""
    return waits_until_next_order(order_gaps(sales_from_source(spark, source_dir)))
