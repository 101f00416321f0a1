"""Inputs shared by the report jobs: the clean fact and its sales lines.

By default a job derives the clean fact from the raw extracts in its source
folder. When the session names a written fact in ``spark.kirana.fact.path``
(the fact folder written by the ingest, the incremental load or the nightly
refresh), jobs read that instead: the parse and dedupe then run once per
load, not once per report, and filters on ``order_year`` prune partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kirana.plans.ingest import clean_lines, read_fact, sales_lines
from kirana.sources.tables import Tables

FACT_PATH_SETTING = "spark.kirana.fact.path"


def written_fact(spark: SparkSession) -> DataFrame | None:
    """The written fact named by the session, or None when jobs should derive it."""
    path = spark.conf.get(FACT_PATH_SETTING, None)
    if not path:
        return None
    return read_fact(spark, path)


def clean_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean fact lines (cancelled included): the written fact if named, else built from the extracts."""
    fact = written_fact(spark)
    if fact is not None:
        return fact
    return clean_lines(Tables(spark, source_dir).order_lines)


def sales_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines (clean and not cancelled)."""
    return sales_lines(clean_from_source(spark, source_dir))
