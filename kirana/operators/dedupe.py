"""Keep one row per key: the latest version, chosen by an ordering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order_desc: list[Column]) -> DataFrame:
    """One row per ``keys``: the first row when sorted by ``order_desc``.

    Expressed as ``row_number() = 1`` over a window so Spark can insert a
    partial per-key limit before the shuffle (WindowGroupLimit): only the
    leading candidates of each key per input partition cross the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order_desc)
    return (df.withColumn("_rank", F.row_number().over(w))
              .where(F.col("_rank") == 1)
              .drop("_rank"))


def deduplicate(df: DataFrame, keys: list[str] | None = None,
                order_by: list[Column] | None = None) -> DataFrame:
    """Drop repeated rows, or keep one row per ``keys``.

    Without keys, identical rows collapse to one. With keys, the first row by
    ``order_by`` is kept, remaining ties broken by the other columns in
    ascending order so the choice does not depend on partitioning.
    """
    if not keys:
        return df.dropDuplicates()
    rest = [F.col(c).asc_nulls_first() for c in df.columns if c not in keys]
    return latest_per_key(df, keys, [*(order_by or []), *rest])
