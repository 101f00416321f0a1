"""Filling missing values and treating outliers per group, with global fallbacks.

Group statistics are small grouped aggregates joined back on the group keys
(NULL keys form their own group); a group with no usable values takes the
statistic over all rows, from a one-row aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.operators.joins import join_on_keys
from kirana.operators.quantiles import exact_quantiles
from kirana.operators.scalars import attach_row


def _group_stat(df: DataFrame, col: str, strategy: str, by: list[str]) -> DataFrame:
    """One row per ``by`` group (one row overall when empty) with the statistic in ``_stat``.

    Every form is split across tasks even for a group holding a third of all
    rows: the mean is a plain partial aggregate, the median comes from the
    distributed exact-quantile operator, and the mode first counts each value
    (combined map-side) and then takes ``min((−count, value))``, the most
    frequent value with the smallest winning ties.
    """
    c = F.col(col)
    if strategy == "mean":
        return df.groupBy(*by).agg(F.avg(c).alias("_stat"))
    if strategy == "median":
        return exact_quantiles(df, col, [0.5], by).select(*by, F.col("quantiles")[0].alias("_stat"))
    if strategy == "mode":
        counts = df.where(c.isNotNull()).groupBy(*by, c.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        return counts.groupBy(*by).agg(F.min(F.struct((-F.col("_n")).alias("n"), F.col("_v").alias("v")))
                                       .alias("_best")).select(*by, F.col("_best.v").alias("_stat"))
    raise ValueError(f"unknown strategy: {strategy}")


def impute_missing(df: DataFrame, col: str, strategy: str = "mean", by: list[str] | None = None,
                   value=None, flag: str | None = None) -> DataFrame:
    """Fill NULLs of ``col`` with the group's mean, median, mode (smallest on ties) or a constant.

    A group without values takes the statistic over the whole table. ``flag``
    names an added boolean column that marks filled rows.
    """
    flag = flag or f"{col}_imputed"
    if strategy == "constant":
        fill = F.lit(value)
        out = df
    else:
        overall = _group_stat(df, col, strategy, []).withColumnRenamed("_stat", "_overall")
        out = attach_row(df, overall)
        if by:
            groups = _group_stat(df, col, strategy, by).withColumnRenamed("_stat", "_group")
            out = join_on_keys(out, groups, by, "left")
            fill = F.coalesce(F.col("_group"), F.col("_overall"))
        else:
            fill = F.col("_overall")
    out = out.withColumn(flag, F.col(col).isNull() & fill.isNotNull()) \
        .withColumn(col, F.coalesce(F.col(col), fill.cast(df.schema[col].dataType)))
    return out.drop("_group", "_overall")


def treat_outliers(df: DataFrame, col: str, by: list[str] | None = None, k: float = 1.5,
                   action: str = "flag", min_count: int = 1) -> DataFrame:
    """Fence ``col`` at ``Q1 − k·IQR`` and ``Q3 + k·IQR`` per group; flag, cap or drop outliers.

    Quartiles interpolate linearly between order statistics and come from the
    distributed exact-quantile operator (no group is reduced in one task). Values strictly
    outside the fences are outliers; NULLs pass through. Groups with fewer
    than ``min_count`` values get no fences. Adds ``lower``, ``upper`` and
    ``outlier``; ``cap`` also clips ``col``, ``drop`` removes outlier rows.
    """
    by = by or []
    v = F.col(col).cast("double")
    counts = df.groupBy(*by).agg(F.count(v).alias("_n"))
    quartiles = exact_quantiles(df, col, [0.25, 0.75], by).withColumnRenamed("quantiles", "_q")
    q = join_on_keys(counts, quartiles, by, "left") if by else attach_row(counts, quartiles)
    iqr = F.col("_q")[1] - F.col("_q")[0]
    fences = q.select(*by, F.when(F.col("_n") >= min_count, F.col("_q")[0] - k * iqr).alias("lower"),
                      F.when(F.col("_n") >= min_count, F.col("_q")[1] + k * iqr).alias("upper"))
    out = join_on_keys(df, fences, by, "left") if by else attach_row(df, fences)
    outlier = F.coalesce((v < F.col("lower")) | (v > F.col("upper")), F.lit(False))
    out = out.withColumn("outlier", outlier)
    if action == "cap":
        capped = F.when(F.col("lower").isNull() | v.isNull(), v) \
            .otherwise(F.least(F.greatest(v, F.col("lower")), F.col("upper")))
        out = out.withColumn(col, capped)
    elif action == "drop":
        out = out.where(~F.col("outlier"))
    elif action != "flag":
        raise ValueError(f"unknown action: {action}")
    return out
