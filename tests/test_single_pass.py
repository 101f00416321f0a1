"""Reports read their input once, however many totals and shares they need."""

from __future__ import annotations

import pytest

from kirana.operators.materialize import materialize
from kirana.plans import dimensions
from kirana.plans.common import clean_from_source
from tests.conftest import data_dir


def counted(df):
    """``df``, and a counter of the rows that were read from it."""
    seen = df.sparkSession.sparkContext.accumulator(0)

    def run(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return df.mapInArrow(run, df.schema), seen


def test_imputation_reads_lines_once(spark):
    lines = materialize(clean_from_source(spark, data_dir("sf0.001")))
    watched, seen = counted(lines)
    dimensions.impute_ratings(watched).write.format("noop").mode("overwrite").save()
    assert seen.value == lines.count()
