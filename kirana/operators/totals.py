"""Group totals joined back to detail rows, and ordered running totals at scale.

``with_group_share`` divides a value by its group's total. The totals come
from a grouped aggregate (one row per group) joined back on the group keys,
not from an unbounded window, so no single task has to hold a whole group.

``running_total`` is a distributed prefix sum in a global order. A window
with no partition would run in one task; instead rows are partitioned by range
of that order, each partition is summed, and the (few) sums of earlier
partitions are added to a running sum inside each one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kirana.operators.joins import join_on_keys
from kirana.operators.materialize import materialize
from kirana.operators.scalars import attach_row


def with_group_share(df: DataFrame, value: str, by: list[str], out: str = "share",
                     total_col: str | None = None) -> DataFrame:
    """Add ``out = value / sum(value) over by`` (NULL when the total is 0)."""
    tot = total_col or "_group_total"
    totals = df.groupBy(*by).agg(F.sum(value).alias(tot))
    joined = join_on_keys(df, totals, by, "left") if by else attach_row(df, totals)
    joined = joined.withColumn(
        out, F.try_divide(F.col(value).cast("double"), F.col(tot).cast("double")))
    return joined if total_col else joined.drop(tot)


def running_total(df: DataFrame, value: str, lead_col: str, ascending: bool,
                  tie_cols: list[Column], out: str = "running", partitions: int | None = None,
                  by: list[str] | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows up to and including this one.

    Rows are ordered by ``lead_col`` (ascending or descending), then by
    ``tie_cols``, separately within each ``by`` group. Ranges are cut by rows, not
    by groups: a group with most of the rows spreads over many partitions, and
    small groups share one. Which partition a row is in is stored with it, so every
    reader sees the same ranges. ``df`` is read twice, once to find the ranges, and
    should be a stored or small table.
    """
    by = by or []
    order = [F.col(lead_col).asc() if ascending else F.col(lead_col).desc(), *tie_cols]
    counts = [partitions] if partitions else []
    placed = materialize(df.repartitionByRange(*counts, *by, *order).withColumn("_part", F.spark_partition_id()))
    sums = placed.groupBy(*by, "_part").agg(F.sum(value).alias("_sum"))
    # One row for each group and partition it reaches into.
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*by, "_part", F.coalesce(
        F.sum("_sum").over(earlier), F.lit(0).cast(sums.schema["_sum"].dataType)).alias("_offset"))
    inner = Window.partitionBy(*by, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (join_on_keys(placed, offsets, [*by, "_part"])
            .withColumn(out, F.col("_offset") + F.sum(value).over(inner))
            .drop("_part", "_offset"))
