"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from kirana.session import build_session, ensure_checkpoint_dir

TABLES = ["order_lines", "customers", "products", "price_changes", "refund_requests",
          "shipment_updates", "festival_calendar", "carrier_promises"]


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="kirana-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    scratch = tempfile.mkdtemp(prefix="kirana-tests-")
    ensure_checkpoint_dir(session, fallback=os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="kirana-test-run-")


def duck_connect(source_dir: str):
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con
