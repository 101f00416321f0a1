"""Whether the dashboard's year-on-year changes are more than chance.

Each change gets a 95% interval from a bootstrap over buyers: their number of
draws comes from a hash of the buyer and the draw (Poisson with mean 1, the limit
of drawing with replacement), so all draws are summed in one pass and the same
input gives the same interval.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.operators.materialize import materialize
from kirana.plans.common import sales_from_source
from kirana.plans.sales import KPI_CATEGORIES, KPI_END, KPI_START, kpi_lines, kpi_measures

DRAWS = 1000
COUNTS = ["paise", "units", "orders", "customers", "lines", "returned"]
MEASURES = {"revenue": ("paise", None), "units": ("units", None), "orders": ("orders", None), "customers": ("customers", None),
            "avg_order_value": ("paise", "orders"), "return_rate": ("returned", "lines")}
PERIODS = ["current", "prior"]
#: Chances of being drawn at most 0, 1, 2, ... times, as 64-bit numbers.
AT_MOST = np.array([int(sum(math.exp(-1) / math.factorial(i) for i in range(k + 1)) * 2**64) for k in range(15)], np.uint64)


def times_drawn(buyers: np.ndarray, draws: int) -> np.ndarray:
    """How often each draw (column) takes each buyer (row, given by a hash)."""
    with np.errstate(over="ignore"):
        x = buyers.view(np.uint64)[:, None] + np.arange(1, draws + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return np.searchsorted(AT_MOST, x ^ (x >> np.uint64(31)), "right")


def resampled_sums(buyers: DataFrame, draws: int = DRAWS) -> DataFrame:
    """Each draw's sums of the number columns of ``buyers(hash, ...)``."""
    columns = [c for c in buyers.columns if c != "hash"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((draws, len(columns)))
        for batch in batches:
            hashes = batch.column(0).to_numpy()
            values = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns[1:]])
            for k in range(0, len(hashes), 2000):
                # Whole numbers, so their sums don't depend on the order of rows.
                sums += times_drawn(hashes[k: k + 2000], draws).T.astype(float) @ values[k: k + 2000]
        yield pa.RecordBatch.from_arrays([pa.array(range(draws)), *map(pa.array, sums.T.copy())], ["draw", *columns])

    schema = ", ".join(["draw long", *(f"{c} double" for c in columns)])
    return buyers.select("hash", *columns).mapInArrow(run, schema).groupBy("draw").agg(*[F.sum(c).alias(c) for c in columns])


def change_intervals(lines: DataFrame, draws: int = DRAWS) -> DataFrame:
    """Change and interval of every headline measure over ``kpi_lines``.

    A buyer is a customer with all lines of both periods, or a single guest order.
    """
    lines = materialize(lines)
    buyer = [F.col("customer_id").isNotNull().alias("known"), F.coalesce("customer_id", "order_id").alias("buyer")]
    orders = lines.groupBy(*buyer, "order_id", "_period").agg(
        F.sum(F.col("revenue") * 100).cast("long").alias("paise"), F.sum("quantity").alias("units"),
        F.count("*").alias("lines"), F.count_if("returned").alias("returned"))
    of = lambda period, value: F.coalesce(F.sum(F.when(F.col("_period") == period, value)), F.lit(0))
    buyers = orders.groupBy("known", "buyer").agg(*[
        (F.max(((F.col("_period") == p) & F.col("known")).cast("int")) if c == "customers" else of(p, F.lit(1) if c == "orders" else F.col(c))).alias(f"{p}_{c}")
        for p in PERIODS for c in COUNTS])
    sums = resampled_sums(buyers.withColumn("hash", F.xxhash64("known", "buyer")).drop("known", "buyer"), draws)

    def value(period: str, measure: str):
        top, bottom = MEASURES[measure]
        return F.try_divide(F.col(f"{period}_{top}"), F.col(f"{period}_{bottom}")) if bottom else F.col(f"{period}_{top}")

    change = lambda now, before: F.try_divide(now, before) - 1
    bounds = sums.agg(*[F.percentile(change(value("current", m), value("prior", m)), [0.025, 0.975]).alias(m) for m in MEASURES])
    found = bounds.select(F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("bounds")) for m in MEASURES])))
    values = F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in MEASURES]))
    both = kpi_measures(lines).select("period", values).groupBy("measure").agg(
        *[F.max(F.when(F.col("period") == p, F.col("value"))).alias(p) for p in ("prior", "current")])
    both = both.withColumn("change", change(F.col("current"), F.col("prior")))
    bound = lambda i: F.when(F.col("change").isNotNull(), F.col("bounds")[i])
    return both.join(found, "measure").select("measure", "prior", "current", "change", bound(0).alias("lower"), bound(1).alias("upper"))


def kpi_change_intervals(spark: SparkSession, source_dir: str, start: dt.date = KPI_START, end: dt.date = KPI_END,
                         categories: list[str] = KPI_CATEGORIES) -> DataFrame:
    """The dashboard's changes on the year before, each with its 95% interval."""
    return change_intervals(kpi_lines(sales_from_source(spark, source_dir), start, end, categories))
