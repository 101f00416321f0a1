"""Attach a one-row aggregate (bounds, totals, cut points) to every detail row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add every column of ``one_row`` to every row of ``df``.

    ``one_row`` must be an aggregate without grouping keys (exactly one row).
    The whole row is a single scalar subquery, so no join is planned, the
    aggregate runs once however many columns it has, and the detail rows keep
    their partitioning and whole-stage codegen.
    """
    row = one_row.select(F.struct(*one_row.columns)).scalar()
    return df.select("*", row.alias("_row")).select("*", "_row.*").drop("_row")
