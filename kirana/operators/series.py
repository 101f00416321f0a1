"""Time-series building blocks over long DataFrames (one row per series and period).

A series is gap-free: every period from the series' first period to the end
of the span has a row, so row offsets in a window are period offsets. Windows
partition by the series keys; a series holds one row per period, so a window
partition is bounded by the calendar, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kirana.operators.materialize import materialize
from kirana.operators.scalars import attach_row

GRAIN_MONTHS = {"month": 1, "quarter": 3, "year": 12}


def period_start(date: Column, grain: str) -> Column:
    """First day of the period holding ``date``."""
    if grain == "day":
        return date
    if grain == "week":
        return F.to_date(F.date_trunc("week", date))
    return F.to_date(F.date_trunc(grain, date))


def period_end(start: Column, grain: str) -> Column:
    """Last day of the period starting on ``start``."""
    if grain == "day":
        return start
    if grain == "week":
        return F.date_add(start, 6)
    return F.date_sub(F.add_months(start, GRAIN_MONTHS[grain]), 1)


def _step(grain: str) -> Column:
    return {"day": F.expr("INTERVAL 1 DAY"), "week": F.expr("INTERVAL 7 DAYS"),
            "month": F.expr("INTERVAL 1 MONTH"), "quarter": F.expr("INTERVAL 3 MONTHS"),
            "year": F.expr("INTERVAL 1 YEAR")}[grain]


def periods_between(start: Column, end: Column, grain: str) -> Column:
    """Whole periods from ``start`` to ``end`` (both period starts)."""
    if grain == "day":
        return F.datediff(end, start)
    if grain == "week":
        return F.floor(F.datediff(end, start) / 7)
    return F.floor(F.months_between(end, start) / GRAIN_MONTHS[grain])


def resample(df: DataFrame, date: str, value: str, keys: list[str], grain: str,
             value_type: str = "double", fill: str = "zero") -> DataFrame:
    """Gap-free series: ``(keys..., period, t, y, filled, complete)``.

    Sums ``value`` per key and period from each key's first period to the
    span's last period (span = the data's earliest to latest date); empty
    periods are 0 with ``filled`` true. ``t`` counts periods from the span's
    first period. ``complete`` is true when the whole period lies in the span.
    ``df`` is read once: its per-period sums, which carry the span, are stored.
    ``fill`` chooses what empty periods hold: ``zero``, ``null`` or ``forward``
    (the last value before them). Only the per-period sums and a one-row span
    reach the gap-filling step.
    """
    sums = materialize(df.groupBy(*keys, period_start(F.col(date), grain).alias("period"))
                       .agg(F.sum(value).alias("_sum"), F.min(date).alias("_lo"), F.max(date).alias("_hi")))
    span = sums.agg(F.min("_lo").alias("_span_lo"), F.max("_hi").alias("_span_hi"))
    sums = sums.drop("_lo", "_hi")
    firsts = sums.groupBy(*keys).agg(F.min("period").alias("_first"))
    grid = attach_row(firsts, span).select(
        *keys, "_span_lo", "_span_hi",
        F.explode(F.sequence(F.col("_first"), period_start(F.col("_span_hi"), grain),
                             _step(grain))).alias("period"))
    out = grid.join(sums, on=[*keys, "period"], how="left")
    first_period = period_start(F.col("_span_lo"), grain)
    if fill == "zero":
        filled = F.coalesce(F.col("_sum"), F.lit(0))
    elif fill == "null":
        filled = F.col("_sum")
    elif fill == "forward":
        filled = F.last("_sum", ignorenulls=True).over(
            Window.partitionBy(*keys).orderBy("period").rowsBetween(Window.unboundedPreceding, 0))
    else:
        raise ValueError(f"unknown fill: {fill}")
    return out.select(
        *keys, "period",
        periods_between(first_period, F.col("period"), grain).cast("bigint").alias("t"),
        filled.cast(value_type).alias("y"),
        F.col("_sum").isNull().alias("filled"),
        ((F.col("period") >= F.col("_span_lo"))
         & (period_end(F.col("period"), grain) <= F.col("_span_hi"))).alias("complete"))


def growth(df: DataFrame, keys: list[str], value: str, lag: int, order: str = "period",
           change: str = "change", rate: str = "growth") -> DataFrame:
    """Change and relative growth against ``lag`` rows earlier in each gap-free series."""
    w = Window.partitionBy(*keys).orderBy(order)
    prev = F.lag(F.col(value), lag).over(w)
    return df.withColumn("_prev", prev).withColumns({
        change: F.col(value) - F.col("_prev"),
        rate: F.when(F.col("_prev") != 0,
                     (F.col(value) - F.col("_prev")).cast("double") / F.col("_prev").cast("double")),
    }).drop("_prev")


def trailing_stats(df: DataFrame, keys: list[str], value: str, n: int, order: str) -> DataFrame:
    """Trailing ``n``-row sum, mean and sample deviation; NULL until ``n`` rows exist."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(1 - n, 0)
    full = F.count(F.col(value)).over(w) == n
    return df.withColumns({
        f"sum_{n}": F.when(full, F.sum(value).over(w)),
        f"mean_{n}": F.when(full, F.avg(value).over(w)),
        f"sd_{n}": F.when(full, F.stddev_samp(value).over(w)),
    })


def dense_days(df: DataFrame, date: str, value: str) -> DataFrame:
    """Daily totals of ``value`` for every date from the earliest to the latest, 0 when empty."""
    sums = materialize(df.groupBy(F.col(date).alias("day")).agg(F.sum(value).cast("double").alias("_sum")))
    span = sums.agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
    days = span.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi")).alias("day"))
    return days.join(sums, "day", "left").select(
        "day", F.coalesce(F.col("_sum"), F.lit(0.0)).alias("y"))
