"""Row filters over derived columns that are costly to compute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def where_once(df: DataFrame, condition: Column) -> DataFrame:
    """``df.where(condition)`` that uses the columns of ``df`` as they were computed.

    Spark moves a plain filter below the projection it follows, with a copy of
    every expression it reads, so a parsed date would be parsed twice. A row
    here passes by being generated once, and stays where it is.
    """
    return df.select("*", F.explode(F.when(condition, F.array(F.lit(True)))).alias("_passes")).drop("_passes")
