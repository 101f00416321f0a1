"""Laws the jobs promise: idempotence, convergence of incremental loads, restartability."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from kirana.plans import forecast, ingest, refunds, sales
from kirana.sources.tables import Tables
from kirana.sources.writers import read_current, replace_table, write_partitioned
from tests.conftest import data_dir


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_dedupe_is_idempotent(spark):
    lines = Tables(spark, data_dir("odd")).order_lines
    once = ingest.current_lines(lines)
    assert _rows(ingest.current_lines(once)) == _rows(once)
    assert once.count() == lines.select("txn_id").distinct().count()


def test_refund_log_upsert_is_idempotent(spark, scratch_dir):
    feed = Tables(spark, data_dir("odd")).refund_requests
    path = f"{scratch_dir}/refunds"
    first = _rows(refunds.upsert_refund_changes(feed, path))
    second = _rows(refunds.upsert_refund_changes(feed.limit(50), path))
    assert first == second == _rows(refunds.refund_states(feed))


def test_partitioned_write_replaces_only_present_partitions(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    write_partitioned(spark.createDataFrame([(1, "a"), (2, "b")], "y int, v string"), path, ["y"])
    write_partitioned(spark.createDataFrame([(2, "c")], "y int, v string"), path, ["y"])
    assert sorted(tuple(r) for r in spark.read.parquet(path).select("v", "y").collect()) == [("a", 1), ("c", 2)]
    replace_table(spark.createDataFrame([(1,)], "x int"), f"{scratch_dir}/v")
    replace_table(spark.createDataFrame([(2,)], "x int"), f"{scratch_dir}/v")
    assert [r[0] for r in read_current(spark, f"{scratch_dir}/v").collect()] == [2]


def test_revenue_is_preserved_by_summaries(spark):
    source = data_dir("odd")
    clean = ingest.clean_lines(Tables(spark, source).order_lines)
    lines = ingest.sales_lines(clean)
    total = lines.agg(F.sum("revenue")).first()[0]
    assert sales.sales_summary(spark, source).agg(F.sum("revenue")).first()[0] == total
    grand = sales.sales_rollup(spark, source).where(F.col("rollup_level") == 3).first()
    assert grand["revenue"] == total


def test_no_row_wise_python_in_report_plans(spark):
    source = data_dir("sf0.001")
    for job in (sales.sales_summary, sales.top_products, sales.pareto_abc_products, ingest.validate_order_lines):
        plan = job(spark, source)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_reports_read_a_written_fact_when_named(spark, scratch_dir):
    from kirana.plans.common import FACT_PATH_SETTING
    source = data_dir("sf0.001")
    ingest.run_ingest(spark, source, f"{scratch_dir}/fact", f"{scratch_dir}/quarantine")
    derived = _rows(sales.sales_summary(spark, source))
    spark.conf.set(FACT_PATH_SETTING, f"{scratch_dir}/fact")
    try:
        from_fact = sales.sales_summary(spark, source)
        plan = from_fact._jdf.queryExecution().executedPlan().toString()
        assert f"{scratch_dir}/fact" in plan
        assert _rows(from_fact) == derived
    finally:
        spark.conf.unset(FACT_PATH_SETTING)


def test_jobs_write_what_they_return(spark, scratch_dir):
    source = data_dir("sf0.001")
    fact = ingest.ingest_order_extracts(spark, source, f"{scratch_dir}/sales")
    clean = ingest.clean_lines(Tables(spark, source).order_lines)
    assert _rows(fact) == _rows(clean.select(*fact.columns)) and "order_year=2020" in os.listdir(f"{scratch_dir}/sales/fact")
    checked = ingest.validate_order_lines(spark, source, f"{scratch_dir}/failed")
    kept = {r.txn_id: r.failed for r in read_current(spark, f"{scratch_dir}/failed").collect()}
    assert kept == {r.txn_id: r.failed for r in checked.where("blocking").collect()}
    published = forecast.monthly_forecast_run(spark, source, f"{scratch_dir}/plan")
    assert published.count() and read_current(spark, f"{scratch_dir}/plan/backtest_scores").where("best").count()
