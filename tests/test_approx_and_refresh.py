"""Approximate answers within their stated bounds; the nightly refresh is restartable."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kirana.plans import ingest, refresh, sales
from kirana.plans.common import sales_from_source
from kirana.sources.tables import Tables
from tests.conftest import data_dir


def test_line_value_quantiles_within_one_percent_of_rank(spark):
    source = data_dir("sf0.01")
    lines = sales_from_source(spark, source)
    got = {r["order_year"]: r for r in sales.approx_line_value_quantiles(spark, source).collect()}
    values = {}
    for r in lines.select("order_year", F.col("revenue").cast("double").alias("v")).collect():
        values.setdefault(r["order_year"], []).append(r["v"])
    for year, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[year]["lines"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = got[year][col]
            lo = sum(1 for v in vals if v < value) + 1
            hi = sum(1 for v in vals if v <= value)
            target = p * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (year, col)


def test_heavy_hitters_bounds(spark):
    source = data_dir("odd")
    lines = sales_from_source(spark, source)
    n = lines.count()
    exact = {r["product_id"]: r["count"] for r in lines.groupBy("product_id").count().collect()}
    got = {r["product_id"]: r["lines"] for r in sales.heavy_hitter_products(spark, source).collect()}
    for pid, c in exact.items():
        if c > 0.01 * n:
            assert pid in got
        if c <= 0.005 * n:
            assert pid not in got
    for pid, c in got.items():
        assert exact[pid] - 0.005 * n <= c <= exact[pid]


def test_daily_customers_exact_when_small(spark):
    source = data_dir("sf0.01")
    lines = sales_from_source(spark, source).where(F.col("customer_id").isNotNull())
    exact = {r[0]: r[1] for r in lines.groupBy("order_date").agg(F.count_distinct("customer_id")).collect()}
    got = {r["order_date"]: r["customers"] for r in sales.approx_daily_customers(spark, source).collect()}
    assert got == exact


def test_nightly_refresh_counts_and_rerun(spark, scratch_dir):
    source = data_dir("sf0.001")
    run_date = dt.date(2025, 6, 30)
    first = {r["output"]: r["rows_written"]
             for r in refresh.run_refresh(spark, source, f"{scratch_dir}/r", run_date).collect()}
    end = F.lit(dt.datetime(2025, 7, 1))
    lines = Tables(spark, source).order_lines.where(F.col("ingested_at") < end)
    clean = ingest.clean_lines(lines)
    assert set(first) == {"build_sales_fact", "sales_summary", "yearly_category_growth",
                          "resample_monthly_category", "kpi_panel"}
    assert first["build_sales_fact"] == clean.count()
    assert first["sales_summary"] == sales.summarize_sales(ingest.sales_lines(clean), ["category", "order_year"]).count()
    assert first["kpi_panel"] == 2
    again = {r["output"]: r["rows_written"]
             for r in refresh.run_refresh(spark, source, f"{scratch_dir}/r", run_date).collect()}
    assert again == first


def test_daily_customers_sketch_path_within_bound(spark):
    # made-up lines: one day with 5,000 customers (sketch path), one with 7 (exact path)
    big = [(dt.date(2024, 1, 1), i) for i in range(5000)] * 2
    small = [(dt.date(2024, 1, 2), i) for i in range(7)]
    df = spark.createDataFrame(big + small, "order_date date, customer_id long")
    got = {r["order_date"]: (r["customers"], r["lines"]) for r in sales.daily_customers(df).collect()}
    assert got[dt.date(2024, 1, 2)] == (7, 7)
    customers, lines = got[dt.date(2024, 1, 1)]
    assert lines == 10000 and abs(customers - 5000) <= 0.05 * 5000
