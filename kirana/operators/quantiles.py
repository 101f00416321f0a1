"""Exact quantiles of one column over a whole table, computed without a single-task sort.

``percentile`` keeps every distinct value of a group in one aggregation
buffer; for one global group that is one task holding the whole column. Here
the column is first reduced to distinct values with counts, the counts get a
distributed running total, and each requested rank is
found by a range match against a handful of target ranks. Quantiles use
linear interpolation between order statistics at position ``p·(n − 1)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.operators.joins import join_on_keys
from kirana.operators.materialize import materialize
from kirana.operators.totals import running_total


def exact_quantiles(df: DataFrame, col: str, probs: list[float],
                    by: list[str] | None = None) -> DataFrame:
    """``quantiles`` of ``col`` per ``by`` group (one row when ``by`` is empty); NULLs ignored.

    NULL group keys form a group of their own. A group that holds a third of
    all rows is still spread over many tasks: work is per range of values.
    """
    by = by or []
    values = materialize(df.where(F.col(col).isNotNull())
                         .groupBy(*by, F.col(col).cast("double").alias("v")).agg(F.count(F.lit(1)).alias("c")))
    ranked = running_total(values, "c", "v", ascending=True, tie_cols=[], out="_end", by=by)
    ranked = ranked.withColumn("_start", F.col("_end") - F.col("c"))
    n = values.groupBy(*by).agg(F.sum("c").alias("_n"))
    # Target ranks: floor and ceiling of p·(n−1) per probability; a handful per group.
    targets = n.select(*by, "_n", F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(float(p)).alias("p")) for i, p in enumerate(probs)]))
        .alias("t")).select(*by, "t.i", (F.col("t.p") * (F.col("_n") - 1)).alias("pos"))
    targets = targets.select(*by, "i", "pos", F.explode(F.array(
        F.floor("pos").cast("long"), F.ceil("pos").cast("long"))).alias("rank")).distinct()
    in_range = (F.col("rank") >= F.col("_start")) & (F.col("rank") < F.col("_end"))
    if by:
        hits = join_on_keys(ranked, targets, by).where(in_range)
    else:
        hits = ranked.join(F.broadcast(targets), in_range)
    per_rank = hits.select(*by, "i", "pos", "rank", "v")
    lo = per_rank.where(F.col("rank") == F.floor("pos")).select(*by, "i", "pos", F.col("v").alias("_lo"))
    hi = per_rank.where(F.col("rank") == F.ceil("pos")).select(*by, "i", F.col("v").alias("_hi"))
    q = join_on_keys(lo, hi, [*by, "i"]).select(
        *by, "i",
        (F.col("_lo") + (F.col("pos") - F.floor("pos")) * (F.col("_hi") - F.col("_lo"))).alias("q"))
    collected = q.groupBy(*by).agg(F.array_sort(F.collect_list(F.struct("i", "q"))).alias("_qs"))
    return collected.select(*by, F.transform("_qs", lambda s: s["q"]).alias("quantiles"))
