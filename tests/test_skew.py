"""Hot keys stay split: copies, guest rows and dominant groups do not pile into one task."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kirana.operators.joins import left_join_nullable
from kirana.operators.quantiles import exact_quantiles
from kirana.plans import ingest


def test_dedupe_limits_each_key_before_the_shuffle(spark):
    # made-up extract rows: one transaction loaded 3,000 times, plus ordinary ones
    ts = dt.datetime(2024, 1, 1)
    hot = [("TXN-1-1", ts + dt.timedelta(seconds=i % 7)) for i in range(3000)]
    cold = [(f"TXN-{i}-1", ts) for i in range(2, 200)]
    df = spark.createDataFrame(hot + cold, "txn_id string, ingested_at timestamp_ntz").repartition(8)
    current = ingest.current_lines(df)
    plan = current._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    got = {r["txn_id"]: r["ingested_at"] for r in current.collect()}
    assert len(got) == 199 and got["TXN-1-1"] == ts + dt.timedelta(seconds=6)


def test_null_keys_are_salted_and_never_match(spark):
    # made-up lines: most are guests (no customer)
    lines = spark.createDataFrame([(i, None if i % 3 else i % 5) for i in range(300)], "line long, customer_id long")
    dims = spark.createDataFrame([(k, f"tier{k}") for k in range(5)], "customer_id long, tier string")
    out = left_join_nullable(lines, dims, "customer_id", ["line"])
    rows = out.collect()
    assert len(rows) == 300
    assert all((r["tier"] is None) == (r["customer_id"] is None) for r in rows)


def test_quantiles_of_a_dominant_group(spark):
    # made-up values: group "big" holds most rows
    rows = [("big", float(i % 997)) for i in range(20000)] + [("small", 1.0), ("small", 3.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["quantiles"] for r in exact_quantiles(df, "v", [0.5], ["g"]).collect()}
    import numpy as np
    assert np.isclose(got["big"][0], np.median([v for g, v in rows if g == "big"]))
    assert got["small"] == [2.0]
