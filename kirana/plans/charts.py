"""Chart data: Spark reduces the full table to the few rows a chart draws.

Histogram bins, box-plot statistics, a year-by-month matrix, a correlation
matrix. Each is one or two aggregates over the sales lines; only the small
result ever leaves the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.operators.joins import join_on_keys
from kirana.operators.materialize import materialize
from kirana.operators.quantiles import exact_quantiles
from kirana.operators.scalars import attach_row
from kirana.plans.common import sales_from_source


def equal_width_histogram(values: DataFrame, col: str, bins: int = 20,
                          count_name: str = "count") -> DataFrame:
    """Counts in ``bins`` equal-width bins over the global range, empty bins included.

    The maximum falls in the last bin; a constant column gives a single bin.
    Bins are generated from the one-row range aggregate with ``sequence``.
    """
    v = F.col(col).cast("double")
    rng = values.agg(F.min(v).alias("_lo"), F.max(v).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    tagged = attach_row(values.where(F.col(col).isNotNull()), rng).withColumn(
        "bin", F.when(F.col("_hi") == F.col("_lo"), F.lit(1))
        .otherwise(F.least(F.floor((v - F.col("_lo")) / width) + 1, F.lit(bins))).cast("int"))
    counts = tagged.groupBy("bin").agg(F.count(F.lit(1)).alias(count_name))
    grid = rng.where(F.col("_lo").isNotNull()).select(
        "_lo", "_hi",
        F.explode(F.when(F.col("_hi") == F.col("_lo"), F.array(F.lit(1)))
                  .otherwise(F.sequence(F.lit(1), F.lit(bins)))).alias("bin"))
    grid_width = (F.col("_hi") - F.col("_lo")) / bins
    return (grid.join(counts, "bin", "left")
            .select(F.col("bin").cast("int").alias("bin"),
                    (F.col("_lo") + (F.col("bin") - 1) * grid_width).alias("bin_lo"),
                    (F.col("_lo") + F.col("bin") * grid_width).alias("bin_hi"),
                    F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name)))


def order_value_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distribution of order values (revenue per order) in twenty bins."""
    orders = sales_from_source(spark, source_dir).groupBy("order_id") \
        .agg(F.sum("revenue").cast("double").alias("order_value"))
    return equal_width_histogram(orders, "order_value", 20, "orders")


def box_stats(df: DataFrame, col: str, by: list[str], k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers and outlier count of ``col`` per group (NULL keys form a group).

    Quartiles interpolate linearly between order statistics and come from the
    distributed exact-quantile operator, so a group holding a third of all
    rows is not reduced in a single task. The fences go back to the rows as a
    small per-group table for one more conditional aggregate.
    """
    v = F.col(col).cast("double")
    q = exact_quantiles(df, col, [0.25, 0.5, 0.75], by)
    counts = df.groupBy(*by).agg(F.count(F.lit(1)).alias("lines"))
    quart = (join_on_keys(counts, q, by, "left") if by else attach_row(counts, q)).select(
        *by, "lines", F.col("quantiles")[0].alias("q1"), F.col("quantiles")[1].alias("median"),
        F.col("quantiles")[2].alias("q3"))
    fences = quart.select(*by, (F.col("q1") - k * (F.col("q3") - F.col("q1"))).alias("_lo"),
                          (F.col("q3") + k * (F.col("q3") - F.col("q1"))).alias("_hi"))
    spread = join_on_keys(df, fences, by, "left") if by else attach_row(df, fences)
    inside = v.between(F.col("_lo"), F.col("_hi"))
    whiskers = spread.groupBy(*by).agg(
        F.min(F.when(inside, v)).alias("whisker_lo"),
        F.max(F.when(inside, v)).alias("whisker_hi"),
        F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("outliers"))
    joined = join_on_keys(quart, whiskers, by, "left") if by else attach_row(quart, whiskers)
    return joined.select(*by, "lines", "q1", "median", "q3", "whisker_lo", "whisker_hi", "outliers")


def line_value_box_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-plot statistics of line revenue per category (NULL category its own group)."""
    sales = materialize(sales_from_source(spark, source_dir).select("category", "revenue"))
    return box_stats(sales, "revenue", ["category"])


def year_month_matrix(sales: DataFrame) -> DataFrame:
    """Revenue per year (rows) and calendar month (columns m01..m12); empty months NULL."""
    months = list(range(1, 13))
    pivoted = (sales.withColumn("_m", F.month("order_date"))
               .groupBy("order_year").pivot("_m", months)
               .agg(F.sum("revenue").cast("double")))
    cols = [F.col(str(m)).alias(f"m{m:02d}") for m in months]
    totals = sales.groupBy("order_year").agg(F.sum("revenue").cast("double").alias("total"))
    return pivoted.select("order_year", *cols).join(totals, "order_year")


def year_month_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    return year_month_matrix(sales_from_source(spark, source_dir))


# Numeric measures of a sale, in chart order.
SALE_MEASURES = ["unit_price", "quantity", "discount_pct", "revenue", "delivery_days",
                 "customer_rating"]


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of each column pair over rows where both are present, long form.

    One aggregate computes every pair; NULL when either side has zero
    variance there or fewer than two rows.
    """
    aggs = []
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    for a, b in pairs:
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x = F.when(both, F.col(a).cast("double"))
        y = F.when(both, F.col(b).cast("double"))
        tag = f"{a}__{b}"
        aggs += [F.count(x).alias(f"{tag}__n"), F.corr(x, y).alias(f"{tag}__r"),
                 F.var_pop(x).alias(f"{tag}__vx"), F.var_pop(y).alias(f"{tag}__vy")]
    stats = df.agg(*aggs)
    rows = []
    for a, b in pairs:
        tag = f"{a}__{b}"
        ok = (F.col(f"{tag}__n") >= 2) & (F.col(f"{tag}__vx") > 0) & (F.col(f"{tag}__vy") > 0)
        rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                             F.col(f"{tag}__n").alias("n"),
                             F.when(ok, F.col(f"{tag}__r")).alias("corr")))
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def numeric_correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return correlation_matrix(sales_from_source(spark, source_dir), SALE_MEASURES)


def weekday_hour_matrix(typed_current: DataFrame) -> DataFrame:
    """Orders and revenue per ISO weekday and hour of day, all 168 cells, from timed extracts.

    Only sales lines whose raw date carried a time of day count; an order's
    time is that of its first such line. Empty cells appear with zeros.
    """
    from kirana.functions.dates import PATTERNS, iso_weekday
    timed = typed_current.where(F.col("date_pattern") == PATTERNS[0])
    valid = timed.where(~(F.col("bad_date") | F.col("bad_price") | F.col("bad_quantity")
                          | F.col("bad_discount")))
    valid = valid.where(~F.coalesce(F.col("status_label") == "Cancelled", F.lit(False)))
    orders = valid.groupBy("order_id").agg(
        F.min_by("order_ts", "line_no").alias("_ts"),
        F.sum("revenue_amount").alias("_rev"))
    cells = orders.groupBy(iso_weekday(F.to_date("_ts")).alias("iso_weekday"),
                           F.hour("_ts").cast("int").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("_rev").cast("double").alias("revenue"))
    cell = F.col("id").cast("int")
    grid = typed_current.sparkSession.range(7 * 24).select(
        (F.floor(cell / 24) + 1).cast("int").alias("iso_weekday"), (cell % 24).alias("hour_of_day"))
    return grid.join(cells, ["iso_weekday", "hour_of_day"], "left").select(
        F.col("iso_weekday").cast("int").alias("iso_weekday"),
        F.col("hour_of_day").cast("int").alias("hour_of_day"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"))


def order_hour_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    from kirana.plans.ingest import current_lines, typed_lines
    from kirana.sources.tables import Tables
    typed = typed_lines(current_lines(Tables(spark, source_dir).order_lines))
    return weekday_hour_matrix(typed)
