"""How reported revenue changed after the fact, as late and corrected rows arrived.

A month's figure is what the loads known at some later month end gave for it.
Every load of a transaction adds its revenue from the month in which it arrived
until the next load of that transaction replaces it, so each load is at most two
entries in a ledger by month and age, and the figure at an age is a running sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.operators.materialize import materialize
from kirana.operators.scalars import attach_row
from kirana.operators.series import period_start
from kirana.plans.ingest import is_blocked, typed_lines
from kirana.sources.tables import Tables

MONEY = "decimal(18,2)"


def _month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date)


def restated_months(order_lines: DataFrame) -> DataFrame:
    """Revenue of every order month as known ``age + 1`` months after its start.

    ``order_lines`` is read once: the ledger, a few rows per month, is stored.
    """
    typed = typed_lines(order_lines)
    counts = ~is_blocked(typed) & F.coalesce(F.col("status_label") != "Cancelled", F.lit(True))
    loads = typed.select(
        "txn_id", "ingested_at", F.col("revenue_amount").alias("revenue"),
        F.when(counts, period_start(F.col("order_date_parsed"), "month")).alias("order_month")) \
        .dropDuplicates(["txn_id", "ingested_at"]) \
        .withColumn("replaced_at", F.lead("ingested_at").over(Window.partitionBy("txn_id").orderBy("ingested_at")))

    def entry(at: str, sign: int) -> Column:
        age = F.greatest(_month_number(F.col(at)) - _month_number(F.col("order_month")), F.lit(0))
        return F.when(F.col(at).isNotNull(), F.struct(
            age.alias("age"), F.lit(sign).alias("lines"), (F.col("revenue") * sign).alias("revenue")))

    entries = F.array_compact(F.array(entry("ingested_at", 1), entry("replaced_at", -1)))
    ledger = materialize(
        loads.select("order_month", "ingested_at", F.explode(entries).alias("e"))
        .groupBy("order_month", "e.age")
        .agg(F.sum("e.lines").alias("_lines"), F.sum("e.revenue").alias("_revenue"), F.max("ingested_at").alias("_loaded")))
    last_load = ledger.agg(F.max("_loaded").alias("_last_load"))
    ledger = ledger.where("order_month is not null").drop("_loaded")
    finals = ledger.groupBy("order_month").agg(F.sum("_lines").alias("_n"), F.sum("_revenue").alias("final_revenue"))
    grid = (attach_row(finals.where("_n > 0").drop("_n"), last_load)
            .withColumn("_ages", _month_number(F.col("_last_load")) - _month_number(F.col("order_month")))
            .where("_ages > 0")
            .select("order_month", "final_revenue", F.explode(F.sequence(F.lit(0), F.col("_ages") - 1)).alias("age")))
    so_far = Window.partitionBy("order_month").orderBy("age")
    known = grid.join(ledger, ["order_month", "age"], "left").withColumns({
        "lines": F.coalesce(F.sum("_lines").over(so_far), F.lit(0)),
        "revenue": F.coalesce(F.sum("_revenue").over(so_far), F.lit(0))})
    return known.select(
        "order_month", "age", "lines", F.col("revenue").cast(MONEY).alias("revenue"),
        F.when(F.col("age") > 0, F.coalesce("_revenue", F.lit(0))).cast(MONEY).alias("change"),
        F.col("final_revenue").cast(MONEY).alias("final_revenue"),
        F.when(F.col("final_revenue") != 0, F.col("revenue").cast("double") / F.col("final_revenue").cast("double"))
        .alias("known_share"))


def revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every month's revenue as it was known at each later month end, beside the final figure."""
    return restated_months(Tables(spark, source_dir).order_lines)
