"""Repurchase scores and product offers: laws over whole tables, small cases worked by hand."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from kirana.plans import demand, recommend, repurchase
from kirana.plans.common import sales_from_source
from kirana.sources.tables import Tables
from tests.conftest import data_dir


def test_repurchase_scores_cover_all_customers_and_rank_held_out_ones(spark, scratch_dir):
    source = data_dir("sf0.1")
    rows = repurchase.customer_repurchase_scores(spark, source, f"{scratch_dir}/report").collect()
    customers = sales_from_source(spark, source).where("customer_id is not null").select("customer_id").distinct().count()
    assert len(rows) == len({r.customer_id for r in rows}) == customers
    assert all(0 <= r.probability <= 1 for r in rows)
    report = spark.read.parquet(f"{scratch_dir}/report").first()
    assert report.examples > 0 and report.held_out_auc > 0.6


def test_training_sees_only_what_was_loaded_by_then(spark):
    lines = Tables(spark, data_dir("sf0.001")).order_lines
    then = dt.date(2024, 6, 30)
    orders = repurchase.customer_orders(sales_from_source(spark, data_dir("sf0.001")))
    late = lines.withColumn("quantity", F.when(F.col("ingested_at") < "2024-07-01", F.col("quantity")).otherwise(999))
    assert sorted(repurchase.past_examples(lines, orders, then).collect()) == \
        sorted(repurchase.past_examples(late, orders, then).collect())


def test_repurchase_with_one_outcome_or_no_past(spark):
    """Made-up orders: everybody returns, then nobody is known yet."""
    day = dt.date(2024, 1, 1)
    orders = spark.createDataFrame([(i, i, day, day, 10) for i in range(8)],
                                   "customer_id long, order_id long, first_date date, last_date date, revenue int")
    examples = repurchase.habits(orders, day).withColumn("label", F.lit(1.0))
    assert repurchase.ranking_quality(examples) is None
    scored = repurchase.score_customers(orders, day, examples).collect()
    assert len(scored) == 8 and all(not math.isnan(r.probability) for r in scored)
    unknown = repurchase.score_customers(orders, day, examples.limit(0)).collect()
    assert len(unknown) == 8 and all(r.probability is None for r in unknown)


def test_offers_keep_their_laws(spark):
    source = data_dir("sf0.01")
    sales, products = sales_from_source(spark, source), Tables(spark, source).products
    active = {r[0] for r in products.where("is_active").select("product_id").collect()}
    bought, sold = {}, set()
    for r in sales.select("customer_id", "product_id").distinct().collect():
        if r.customer_id is not None:
            bought.setdefault(r.customer_id, set()).add(r.product_id)
            sold.add(r.product_id)
    offers = {}
    for r in recommend.recommend(sales, products).collect():
        offers.setdefault(r.customer_id, []).append((r["rank"], r.product_id, r.score))
    for customer, has in bought.items():
        got = sorted(offers.pop(customer, []))
        candidates = (active & sold) - has
        assert [rank for rank, _, _ in got] == list(range(1, min(10, len(candidates)) + 1))
        assert {p for _, p, _ in got} <= candidates and len({p for _, p, _ in got}) == len(got)
        assert [(-s, p) for _, p, s in got] == sorted((-s, p) for _, p, s in got)
    assert not offers


def test_offers_follow_what_similar_customers_buy(spark):
    """Made-up catalogue: buyers of pens buy ink, never rope."""
    products = spark.createDataFrame([(1, "pens", True), (2, "ink", True), (3, "rope", True), (4, "ink", False)],
                                     "product_id long, subcategory string, is_active boolean")
    sales = spark.createDataFrame([(c, p) for c in range(5) for p in (1, 2)] + [(9, 3), (10, 3), (11, 1), (None, 3)],
                                  "customer_id long, product_id long")
    rows = {(r.customer_id, r["rank"]): r.product_id for r in recommend.recommend(sales, products).collect()}
    assert rows[11, 1] == 2 and rows[11, 2] == 3 and (None, 1) not in rows


def test_intermittent_demand_by_hand(spark):
    """Made-up product selling 4, 0 and 2 units in three months."""
    day = dt.date
    sales = spark.createDataFrame([(1, day(2024, 1, 1), 4), (1, day(2024, 3, 31), 2)],
                                  "product_id long, order_date date, quantity int")
    row = demand.intermittent_demand(sales).first()
    assert (row.months, row.sale_months) == (3, 2)
    assert math.isclose(row.size, 3.8) and math.isclose(row.chance, 0.91) and math.isclose(row.monthly_units, 3.458)
