"""The refund change feed: current state per refund and the reports built on it.

The feed repeats rows, delivers them out of order and may replay after a
restart. The current state is a pure aggregate of a refund's rows
(latest-wins with a fixed status order for ties), so it does not depend on
row order and merging a row twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.functions.labels import clean_text
from kirana.operators.materialize import materialize
from kirana.plans.common import clean_from_source
from kirana.session import work_dir
from kirana.sources.batches import latest_rows, next_batch, write_batch
from kirana.sources.tables import Tables

# Refund statuses in lifecycle order; on equal timestamps the later one wins.
REFUND_STATUS_ORDER = ["REQUESTED", "APPROVED", "REJECTED", "REFUNDED"]


def _status_rank(col: Column) -> Column:
    return F.array_position(F.array(*[F.lit(s) for s in REFUND_STATUS_ORDER]), col)


def refund_states(feed: DataFrame) -> DataFrame:
    """Current state per refund: latest change, first non-empty reason, distinct versions."""
    rows = feed.withColumn("_rank", _status_rank(F.col("status"))) \
        .withColumn("_reason", F.when(F.trim("reason") != "", F.trim("reason")))
    order_key = F.struct("updated_at", "_rank")
    latest = F.struct("status", "refund_amount", "updated_at", "order_id", "line_no", "requested_at")
    first_reason = F.min_by(F.col("_reason"), F.when(F.col("_reason").isNotNull(),
                                                     F.struct("updated_at", "_rank", "_reason")))
    agg = rows.groupBy("refund_id").agg(
        F.max_by(latest, order_key).alias("_cur"),
        first_reason.alias("reason"),
        F.count_distinct("status", "updated_at").alias("versions"))
    return agg.select("refund_id", "_cur.order_id", "_cur.line_no", "_cur.status", "reason",
                      "_cur.refund_amount", "_cur.requested_at", "_cur.updated_at", "versions")


def upsert_refund_changes(changes: DataFrame, state_path: str) -> DataFrame:
    """Merge feed rows into the refund state table at ``state_path``; returns all current states.

    The table has one row per refund: its current state and the few distinct
    changes behind it. Only refunds in ``changes`` are worked out again, from old
    and new changes together, so neither the order of loads nor a replay after
    a stop matters.
    """
    change = F.struct(*[c for c in changes.columns if c != "refund_id"])
    new = materialize(changes.groupBy("refund_id").agg(F.collect_set(change).alias("changes")))
    schema = refund_states(changes).join(new, "refund_id").schema
    stored = latest_rows(changes.sparkSession, state_path, schema, ["refund_id"])
    old = stored.select("refund_id", "changes")
    merged = materialize(new.unionByName(old.join(new, "refund_id", "left_semi")).groupBy("refund_id")
                         .agg(F.array_distinct(F.flatten(F.collect_list("changes"))).alias("changes")))
    states = refund_states(merged.select("refund_id", F.inline("changes")))
    write_batch(states.join(merged, "refund_id"), state_path, next_batch(changes.sparkSession, state_path))
    return latest_rows(changes.sparkSession, state_path, schema, ["refund_id"]).drop("changes")


def merge_refund_feed(spark: SparkSession, source_dir: str, state_path: str | None = None) -> DataFrame:
    """Apply the feed to the state table at ``state_path`` (default: a new working folder)."""
    return upsert_refund_changes(Tables(spark, source_dir).refund_requests,
                                 state_path or f"{work_dir(spark, 'refund-states')}/table")


def reason_report(states: DataFrame, clean: DataFrame) -> DataFrame:
    """Refunds and refunded amount per product category and normalised reason."""
    lines = clean.select("order_id", "line_no", "category")
    joined = states.join(lines, ["order_id", "line_no"], "left")
    key = F.coalesce(F.lower(clean_text(F.col("reason"))), F.lit("unspecified"))
    refunded = F.col("status") == "REFUNDED"
    return joined.groupBy("category", key.alias("reason_key")).agg(
        F.count(F.lit(1)).alias("refunds"),
        F.count_if(refunded).alias("refunded"),
        F.coalesce(F.sum(F.when(refunded, F.col("refund_amount"))), F.lit(0.0)).alias("refunded_amount"))


def return_reasons_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = Tables(spark, source_dir)
    return reason_report(refund_states(tables.refund_requests), clean_from_source(spark, source_dir))


def turnaround(states: DataFrame) -> DataFrame:
    """Refund outcomes and days to refund by month requested."""
    refunded = F.col("status") == "REFUNDED"
    days = F.timestamp_diff("MICROSECOND", F.col("requested_at"), F.col("updated_at")) / 86_400_000_000.0
    return states.groupBy(F.to_date(F.date_trunc("month", "requested_at")).alias("request_month")).agg(
        F.count(F.lit(1)).alias("refunds"),
        F.count_if(refunded).alias("refunded"),
        F.count_if(F.col("status") == "REJECTED").alias("rejected"),
        F.count_if(F.col("status").isin("REQUESTED", "APPROVED")).alias("still_open"),
        F.avg(F.when(refunded, days)).alias("avg_days_to_refund"),
        F.coalesce(F.sum(F.when(refunded, F.col("refund_amount"))), F.lit(0.0)).alias("refunded_amount"))


def refund_turnaround(spark: SparkSession, source_dir: str) -> DataFrame:
    return turnaround(refund_states(Tables(spark, source_dir).refund_requests))


def product_returns(sales: DataFrame, states: DataFrame) -> DataFrame:
    """Returned lines, refunds and refunded amount per product and order year.

    Refunds are first summed per order line (a line may be refunded more than
    once), so the join to the lines adds no rows.
    """
    refunded = F.col("status") == "REFUNDED"
    per_line = states.groupBy("order_id", "line_no").agg(
        F.count(F.lit(1)).alias("_refunds"),
        F.sum(F.when(refunded, F.coalesce(F.col("refund_amount"), F.lit(0.0)))).alias("_amount"))
    lines = sales.select("order_id", "line_no", "product_id", "order_year", "returned") \
        .join(per_line, ["order_id", "line_no"], "left")
    out = lines.groupBy("product_id", "order_year").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("returned").alias("returned_lines"),
        F.coalesce(F.sum("_refunds"), F.lit(0)).cast("bigint").alias("refunds"),
        F.coalesce(F.sum("_amount"), F.lit(0.0)).alias("refunded_amount"))
    return out.select("product_id", "order_year", "lines", "returned_lines",
                      (F.col("returned_lines") / F.col("lines")).alias("return_rate"),
                      "refunds", "refunded_amount")


def product_return_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return rate and refunds per product and year, to spot products with quality problems."""
    from kirana.plans.ingest import sales_lines
    tables = Tables(spark, source_dir)
    return product_returns(sales_lines(clean_from_source(spark, source_dir)), refund_states(tables.refund_requests))


def reconcile_refunds(clean: DataFrame, states: DataFrame) -> DataFrame:
    """Every returned or refunded order line with what was paid back and what is wrong with it.

    Amounts are summed as decimals, so the order of rows can't change a finding.
    """
    refunded = F.col("status") == "REFUNDED"
    per_line = states.groupBy("order_id", "line_no").agg(
        F.count("*").alias("refunds"), F.count_if(refunded).alias("_refunded"),
        F.sum(F.when(refunded, F.col("refund_amount").try_cast("decimal(24,6)"))).alias("_paid"))
    lines = clean.select("order_id", "line_no", F.col("revenue").alias("line_revenue"), "returned",
                         F.lit(True).alias("_known"))
    both = lines.join(per_line, ["order_id", "line_no"], "full").where("returned or refunds > 0").withColumns({
        "refunds": F.coalesce("refunds", F.lit(0)),
        "paid_back": F.round(F.coalesce("_paid", F.lit(0)), 2).cast("decimal(18,2)")})
    paid = F.coalesce(F.col("_refunded") > 0, F.lit(False))
    finding = (F.when(F.col("_known").isNull(), "unknown_line")
               .when(F.col("refunds") == 0, "no_refund")
               .when(paid & ~F.col("returned"), "not_returned")
               .when(F.col("paid_back") - F.col("line_revenue") > 1, "overpaid")
               .when(paid & (F.col("line_revenue") - F.col("paid_back") > 1), "underpaid")
               .otherwise("ok"))
    return both.select("order_id", "line_no", "line_revenue", "refunds", "paid_back", finding.alias("finding"))


def refund_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing, wrong and unjustified refunds, line by line."""
    return reconcile_refunds(clean_from_source(spark, source_dir),
                             refund_states(Tables(spark, source_dir).refund_requests))
