"""The nightly refresh: load the day's extract rows, then rebuild the dashboard tables.

One command with a run date. It merges every not-yet-loaded row ingested up
to the end of that date into the written fact (see ``incremental``), records
the highest ``ingested_at`` loaded, and then rewrites each fact-derived
output as a new table version. Each output leaves a marker for the run date,
so a restart after a stop skips what is already written, and a second run
for the same date writes the same results.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.plans.dimensions import enrich_fact
from kirana.plans.incremental import FactStore, merge_batch
from kirana.plans.ingest import sales_lines
from kirana.plans.sales import KPI_CATEGORIES, KPI_END, KPI_START, kpi_lines, kpi_measures, summarize_sales
from kirana.plans.trend import category_series, yearly_growth
from kirana.session import work_dir
from kirana.sources.tables import Tables
from kirana.sources.writers import path_exists, read_text, replace_table, write_text

RUN_DATE = dt.date(2025, 6, 30)

RESULT_SCHEMA = T.StructType([T.StructField("output", T.StringType()),
                              T.StructField("rows_written", T.LongType())])


def _outputs(spark: SparkSession, fact: DataFrame, tables: Tables) -> dict[str, DataFrame]:
    sales = sales_lines(fact)
    return {
        "build_sales_fact": enrich_fact(fact, tables.customers, tables.products, tables.festival_calendar),
        "sales_summary": summarize_sales(sales, ["category", "order_year"]),
        "yearly_category_growth": yearly_growth(sales),
        "resample_monthly_category": category_series(sales, "month"),
        "kpi_panel": kpi_measures(kpi_lines(sales, KPI_START, KPI_END, KPI_CATEGORIES)),
    }


def run_refresh(spark: SparkSession, source_dir: str, root: str, run_date: dt.date) -> DataFrame:
    """Run (or resume) the refresh for ``run_date`` into ``root``; one row per rebuilt output.

    The merged fact itself lives in ``root/store/fact``; the rows returned
    are the tables rebuilt from it.
    """
    tables = Tables(spark, source_dir)
    store = FactStore(spark, f"{root.rstrip('/')}/store")
    end = dt.datetime.combine(run_date + dt.timedelta(days=1), dt.time())
    state = store.state()
    batch = tables.order_lines.where(F.col("ingested_at") < F.lit(end))
    if state.get("loaded_through"):
        batch = batch.where(F.col("ingested_at") > F.lit(dt.datetime.fromisoformat(state["loaded_through"])))
    batch_id = f"run-{run_date.isoformat()}"
    # A run that stopped between its merge and its state repeats the state only.
    if not store.committed(batch_id) or (state.get("last_run_date") or "") < run_date.isoformat():
        highest = batch.agg(F.max("ingested_at")).first()[0]
        merge_batch(store, batch, batch_id)
        if highest is not None:
            state["loaded_through"] = max(highest, dt.datetime.fromisoformat(state["loaded_through"])) \
                .isoformat() if state.get("loaded_through") else highest.isoformat()
        state["last_run_date"] = run_date.isoformat()
        store.save_state(state)
    fact = store.fact()
    rows = []
    for name, df in _outputs(spark, fact, tables).items():
        marker = f"{root.rstrip('/')}/outputs/{name}/_DONE_{run_date.isoformat()}"
        if not path_exists(spark, marker):
            folder = replace_table(df, f"{root.rstrip('/')}/outputs/{name}",
                                   ["order_year"] if name == "build_sales_fact" else None)
            count = spark.read.parquet(folder).count()
            write_text(spark, marker, json.dumps({"rows_written": count}))
        rows.append((name, json.loads(read_text(spark, marker))["rows_written"]))
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def nightly_sales_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """First run of the refresh for the default run date, in a fresh folder."""
    return run_refresh(spark, source_dir, work_dir(spark, "nightly-sales-refresh"), RUN_DATE)
