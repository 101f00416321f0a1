"""Loads that are corrected, stopped and run again, and rows no load may trip over."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from kirana.plans.ingest import clean_lines, typed_lines
from kirana.sources.tables import read_table
from tests.conftest import data_dir


def one_line(spark, **changed):
    """A valid extract row, with some columns changed for the test."""
    lines = read_table(spark, data_dir("sf0.001"), "order_lines")
    good = clean_lines(lines).orderBy("txn_id").select("txn_id").limit(1)
    row = lines.join(good, "txn_id", "left_semi").orderBy(F.desc("ingested_at")).limit(1).select(lines.columns)
    return row.withColumns({c: F.lit(v).cast(lines.schema[c].dataType) for c, v in changed.items()})


@pytest.mark.parametrize("discount", [5000.0, -950.0, float("nan")])
def test_extreme_discounts_are_set_aside(spark, discount):
    typed = typed_lines(one_line(spark, discount_pct=discount)).select("bad_discount").collect()
    assert [r.bad_discount for r in typed] == [True]
    assert clean_lines(one_line(spark, discount_pct=discount)).collect() == []
