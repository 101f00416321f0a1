"""Sales aggregation and ranking: summaries, rollups, best sellers, ABC classes.

Every job starts from the sales lines (clean, not cancelled) and aggregates
with partial, map-side aggregation before any shuffle. Shares divide by group
totals computed as small aggregates and joined back, never by a window over
a whole year or the whole table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.operators.joins import left_join_nullable
from kirana.operators.materialize import materialize
from kirana.operators.scalars import attach_row
from kirana.operators.totals import running_total, with_group_share
from kirana.plans.common import sales_from_source

MONEY = "decimal(18,2)"


def summarize_sales(sales: DataFrame, by: list[str]) -> DataFrame:
    """Revenue, units, lines, orders, customers, order value and return rate by ``by``."""
    return (sales.groupBy(*by).agg(
        F.sum("revenue").alias("_rev"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_if("returned").alias("_returned"))
        .select(*by,
                F.col("_rev").cast(MONEY).alias("revenue"), "units", "lines", "orders",
                "customers",
                F.try_divide(F.col("_rev").cast("double"), F.col("orders")).alias("avg_order_value"),
                (F.col("_returned") / F.col("lines")).alias("return_rate")))


def sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by category and order year."""
    return summarize_sales(sales_from_source(spark, source_dir), ["category", "order_year"])


def rollup_sales(sales: DataFrame, dims: tuple[str, ...] = ("order_year", "state", "category"),
                 mode: str = "rollup") -> DataFrame:
    """Revenue, orders and customers by ``dims`` with subtotals (hierarchical or all combinations).

    ``mode`` is ``rollup`` (year > state > category, then a grand total) or
    ``cube`` (every combination). ``rollup_level`` counts the rolled-up
    columns, so a NULL label at a lower level is a real missing label, not a
    subtotal. Distinct counts are recomputed at each level, which copies rows
    several times, so an order's lines are first reduced to one row per group.
    """
    orders = sales.groupBy(*dims, "order_id", "customer_id").agg(F.sum("revenue").alias("revenue"))
    grouped = orders.rollup(*dims) if mode == "rollup" else orders.cube(*dims)
    return (grouped.agg(
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.grouping_id().alias("_gid"))
        .select(F.bit_count("_gid").cast("int").alias("rollup_level"),
                *dims, "revenue", "orders", "customers"))


def sales_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollup_sales(sales_from_source(spark, source_dir))


def top_n_products(sales: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with most revenue per order year, ties to the smaller id.

    Filtering on ``row_number`` lets Spark apply a per-year limit before the
    shuffle, so only a few candidates per year and partition move.
    """
    per_product = materialize(sales.groupBy("order_year", "product_id").agg(
        F.sum("revenue").alias("_rev"), F.sum("quantity").cast("bigint").alias("units")))
    year_totals = per_product.groupBy("order_year").agg(F.sum("_rev").alias("_year_rev"))
    rank = F.row_number().over(
        Window.partitionBy("order_year").orderBy(F.col("_rev").desc(), F.col("product_id").asc()))
    top = per_product.withColumn("sales_rank", rank).where(F.col("sales_rank") <= n)
    return (top.join(year_totals, "order_year")
            .select("order_year", F.col("sales_rank").cast("int").alias("sales_rank"), "product_id",
                    F.col("_rev").cast(MONEY).alias("revenue"), "units",
                    F.try_divide(F.col("_rev").cast("double"),
                                 F.col("_year_rev").cast("double")).alias("share")))


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_n_products(sales_from_source(spark, source_dir), 10)


def pareto_abc(sales: DataFrame, entity: str = "product_id",
               cuts: tuple[float, float] = (0.8, 0.95)) -> DataFrame:
    """ABC class of every entity by its place in the cumulative revenue curve.

    Entities are ordered by descending revenue, ties to the smaller key. The
    class depends on the cumulative share *before* the entity: A below the
    first cut, B below the second, C otherwise. The running total is the
    distributed prefix sum of ``running_total``.
    """
    per_entity = materialize(sales.groupBy(entity).agg(F.sum("revenue").alias("revenue")))
    total = per_entity.agg(F.sum("revenue").alias("_total"))
    ranked = running_total(per_entity, "revenue", "revenue", ascending=False,
                           tie_cols=[F.col(entity).asc()], out="_cum")
    ranked = attach_row(ranked, total)
    total_d = F.col("_total").cast("double")
    cum_before = F.try_divide((F.col("_cum") - F.col("revenue")).cast("double"), total_d)
    return ranked.select(
        entity,
        F.col("revenue").cast(MONEY).alias("revenue"),
        F.try_divide(F.col("revenue").cast("double"), total_d).alias("share"),
        F.try_divide(F.col("_cum").cast("double"), total_d).alias("cum_share"),
        F.when(cum_before < cuts[0], "A").when(cum_before < cuts[1], "B").otherwise("C").alias("abc"))


def pareto_abc_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return pareto_abc(sales_from_source(spark, source_dir), "product_id")


# Discount bands in percent: [lo, hi) with the last band closed, and their names.
DISCOUNT_BANDS = [(0, 10, "0-10"), (10, 20, "10-20"), (20, 30, "20-30"),
                  (30, 50, "30-50"), (50, 100, "50-100")]


def discount_band_summary(sales: DataFrame, by: list[str]) -> DataFrame:
    """Lines, units, gross, revenue and discount given per discount band."""
    disc = F.coalesce(F.col("discount_pct"), F.lit(0.0))
    band = None
    for i, (lo, hi, name) in enumerate(DISCOUNT_BANDS):
        last = i == len(DISCOUNT_BANDS) - 1
        cond = (disc >= lo) & ((disc <= hi) if last else (disc < hi))
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    gross = F.col("unit_price") * F.col("quantity").cast("decimal(10,0)")
    return (sales.withColumn("band", band).where(F.col("band").isNotNull())
            .groupBy(*by, "band").agg(
                F.count(F.lit(1)).alias("lines"),
                F.sum("quantity").cast("bigint").alias("units"),
                F.sum(gross).alias("_gross"),
                F.sum("revenue").alias("_rev"))
            .select(*by, "band", "lines", "units",
                    F.col("_gross").cast(MONEY).alias("gross"),
                    F.col("_rev").cast(MONEY).alias("revenue"),
                    (F.col("_gross") - F.col("_rev")).cast(MONEY).alias("discount_given")))


def discount_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    return discount_band_summary(sales_from_source(spark, source_dir), ["category"])


def state_geography(sales: DataFrame) -> DataFrame:
    """Revenue, orders and customers per year and state, with share and rank in the year."""
    per_state = materialize(sales.groupBy("order_year", "state").agg(
        F.sum("revenue").alias("_rev"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers")))
    shared = with_group_share(per_state, "_rev", ["order_year"], "share")
    rank = F.row_number().over(Window.partitionBy("order_year").orderBy(
        F.col("_rev").desc(), F.col("state").asc_nulls_last()))
    return shared.select("order_year", "state", F.col("_rev").cast(MONEY).alias("revenue"),
                         "orders", "customers", "share", rank.cast("int").alias("state_rank"))


def state_sales_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    return state_geography(sales_from_source(spark, source_dir))


def membership_summary(sales: DataFrame) -> DataFrame:
    """Members versus other customers per year: orders per customer, order value, delivery."""
    known = sales.where(F.col("customer_id").isNotNull() & F.col("is_member").isNotNull())
    return (known.groupBy("order_year", "is_member").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("revenue").cast("double").alias("revenue"),
        F.avg("delivery_days").alias("avg_delivery_days"))
        .select("order_year", "is_member", "customers", "orders", "revenue",
                F.try_divide(F.col("orders").cast("double"), F.col("customers")).alias("orders_per_customer"),
                F.try_divide(F.col("revenue"), F.col("orders").cast("double")).alias("avg_order_value"),
                "avg_delivery_days"))


def membership_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    return membership_summary(sales_from_source(spark, source_dir))


def kpi_lines(sales: DataFrame, start: dt.date, end: dt.date, categories: list[str] | None = None) -> DataFrame:
    """The lines of ``[start, end]`` and of the same dates a year earlier, tagged ``current`` and ``prior``."""
    if categories is not None:
        sales = sales.where(F.col("category").isin(*categories))
    in_current = F.col("order_date").between(F.lit(start), F.lit(end))
    in_prior = F.col("order_date").between(F.add_months(F.lit(start), -12), F.add_months(F.lit(end), -12))
    return sales.where(in_current | in_prior).select(
        F.when(in_current, "current").otherwise("prior").alias("_period"),
        "revenue", "quantity", "order_id", "customer_id", "returned")


def kpi_measures(lines: DataFrame) -> DataFrame:
    """Headline measures of both periods of ``kpi_lines``.

    Lines are aggregated per period; a pivot on the two period names turns that
    into one row with both, so both periods appear (with zero counts) even when
    one has no sales.
    """
    periods = ["current", "prior"]
    per = lines.groupBy().pivot("_period", periods).agg(
        F.sum("revenue").alias("rev"),
        F.sum("quantity").alias("units"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if("returned").alias("returned"))
    structs = []
    for p in periods:
        rev = F.coalesce(F.col(f"{p}_rev"), F.lit(0)).cast(MONEY)
        orders = F.coalesce(F.col(f"{p}_orders"), F.lit(0)).cast("bigint")
        lines = F.coalesce(F.col(f"{p}_lines"), F.lit(0)).cast("bigint")
        structs.append(F.struct(
            F.lit(p).alias("period"), rev.alias("revenue"),
            F.coalesce(F.col(f"{p}_units"), F.lit(0)).cast("bigint").alias("units"),
            orders.alias("orders"),
            F.coalesce(F.col(f"{p}_customers"), F.lit(0)).cast("bigint").alias("customers"),
            F.when(orders > 0, rev.cast("double") / orders).alias("avg_order_value"),
            F.when(lines > 0, F.col(f"{p}_returned").cast("double") / lines).alias("return_rate")))
    return per.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


# Dashboard defaults: the festive quarter of the latest year, two largest categories.
KPI_START = dt.date(2025, 10, 1)
KPI_END = dt.date(2025, 11, 15)
KPI_CATEGORIES = ["Electronics", "Fashion"]


def kpi_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpi_measures(kpi_lines(sales_from_source(spark, source_dir), KPI_START, KPI_END, KPI_CATEGORIES))


def delivery_by_tier(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivery speed per customer city tier and year."""
    tiers = customers.select(
        "customer_id", F.when(F.trim("city_tier") != "", F.trim("city_tier")).alias("city_tier"))
    lines = left_join_nullable(sales.where(F.col("delivery_days").isNotNull()), tiers, "customer_id",
                               ["order_id", "line_no"])
    return lines.groupBy("city_tier", "order_year").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("delivery_days").alias("avg_days"),
        (F.count_if(F.col("delivery_days") <= 3) / F.count(F.lit(1))).alias("within_3"),
        F.count_if(F.col("delivery_days") > 7).alias("slow"))


def delivery_performance_by_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    from kirana.sources.tables import Tables
    return delivery_by_tier(sales_from_source(spark, source_dir), Tables(spark, source_dir).customers)


def daily_customers(sales: DataFrame, log_entries: int = 14) -> DataFrame:
    """Distinct buying customers (estimated) and lines per day.

    Every day has one theta sketch of at most ``2 ** log_entries`` entries. It
    is exact until it is full; beyond that its relative error is about 1%.
    """
    return sales.where(F.col("customer_id").isNotNull()).groupBy("order_date").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("customer_id", log_entries)).cast("bigint").alias("customers"),
        F.count(F.lit(1)).alias("lines"))


def approx_daily_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_customers(sales_from_source(spark, source_dir))


def line_value_quantiles(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of line revenue per year.

    ``percentile_approx`` keeps a bounded sketch per year (rank error about
    1/accuracy of the count), mergeable across partitions.
    """
    q = F.percentile_approx(F.col("revenue").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (sales.groupBy("order_year").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
            .select("order_year", "lines", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def approx_line_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return line_value_quantiles(sales_from_source(spark, source_dir))


def heavy_hitters(sales: DataFrame, entity: str = "product_id", threshold: float = 0.01) -> DataFrame:
    """Entities holding more than ``threshold`` of all lines, with exact line counts.

    A single grouped count (combined on the map side, so the hot product costs
    one counter per partition) gives exact counts; the filter keeps entities
    above the threshold.
    """
    counts = sales.groupBy(entity).agg(F.count(F.lit(1)).alias("lines"))
    shared = with_group_share(counts, "lines", [], "share")
    return shared.where(F.col("share") > threshold).select(entity, "lines", "share")


def heavy_hitter_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return heavy_hitters(sales_from_source(spark, source_dir), "product_id", 0.01)


def basket_trend(sales: DataFrame) -> DataFrame:
    """Monthly basket size: orders, lines and units per order, order value, multi-category share.

    Lines are first reduced to one row per order (combined map-side), then
    aggregated per month of the order's first line date.
    """
    from kirana.operators.series import period_start
    orders = sales.groupBy("order_id").agg(
        F.min("order_date").alias("_date"),
        F.count(F.lit(1)).alias("_lines"),
        F.sum("quantity").alias("_units"),
        F.sum("revenue").alias("_rev"),
        F.count_distinct("category").alias("_cats"))
    return orders.groupBy(period_start(F.col("_date"), "month").alias("period")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("_lines").alias("lines_per_order"),
        F.avg("_units").alias("units_per_order"),
        F.avg(F.col("_rev").cast("double")).alias("avg_order_value"),
        (F.count_if(F.col("_cats") > 1) / F.count(F.lit(1))).alias("multi_category_share"))


def basket_size_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """How basket size and order value move month by month."""
    return basket_trend(sales_from_source(spark, source_dir))
