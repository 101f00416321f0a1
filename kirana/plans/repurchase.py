"""Who is likely to order again soon: a classifier over customers' buying habits.

Training looks back: customers are described by the rows that had been loaded
``HORIZON_DAYS`` before the latest order, and only whether they ordered since then
comes from later. Ranking quality is measured on customers kept out of a first
fit; the model that scores everybody is then fitted on all of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.operators.materialize import materialize
from kirana.plans.common import sales_from_source
from kirana.plans.ingest import clean_lines, sales_lines
from kirana.session import work_dir
from kirana.sources.tables import Tables

HORIZON_DAYS = 90
#: One customer in this many is held out when ranking quality is measured.
HELD_OUT = 5
HABITS = ["recency", "tenure", "orders", "revenue", "orders_90", "orders_365"]


def customer_orders(sales: DataFrame) -> DataFrame:
    """One row per customer and order: first and last date, revenue. Guests are left out."""
    return sales.where("customer_id is not null").groupBy("customer_id", "order_id").agg(
        F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date"),
        F.sum("revenue").alias("revenue"))


def habits(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Each customer's standing at ``as_of``, and the model's inputs on a logarithmic scale."""
    days = F.datediff(F.lit(as_of), "last_date")
    per = orders.groupBy("customer_id").agg(
        F.min(days).cast("int").alias("recency_days"), F.max(F.datediff(F.lit(as_of), "first_date")).alias("_tenure"),
        F.count("*").alias("orders"), F.sum("revenue").cast("decimal(18,2)").alias("revenue"),
        F.count_if(days < 90).alias("_orders_90"), F.count_if(days < 365).alias("_orders_365"))
    inputs = dict(zip(HABITS, ["recency_days", "_tenure", "orders", "revenue", "_orders_90", "_orders_365"]))
    return per.select("customer_id", "recency_days", "orders", "revenue",
                      *[F.log1p(F.col(c).cast("double")).alias(f"{name}_log") for name, c in inputs.items()])


def fit_repurchase(examples: DataFrame) -> PipelineModel:
    """Logistic regression of ``label`` (1.0 for customers who ordered again) on the habits."""
    assemble = VectorAssembler(inputCols=[f"{h}_log" for h in HABITS], outputCol="features")
    return Pipeline(stages=[assemble, LogisticRegression(regParam=0.001)]).fit(examples)


def ranking_quality(examples: DataFrame) -> float | None:
    """Area under the ROC curve on customers held out of the fit; None without both outcomes among them."""
    held_out = F.pmod(F.xxhash64("customer_id"), F.lit(HELD_OUT)) == 0
    train, test = examples.where(~held_out), examples.where(held_out)
    if train.isEmpty() or test.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator().evaluate(fit_repurchase(train).transform(test))


def score_customers(orders: DataFrame, as_of: dt.date, examples: DataFrame) -> DataFrame:
    """All customers as they stand at ``as_of`` with their chance to order again; NULL without examples."""
    now = habits(orders, as_of)
    chance = F.lit(None).cast("double")
    if not examples.isEmpty():
        now = fit_repurchase(examples).transform(now)
        chance = vector_to_array("probability")[1]
    return now.select("customer_id", F.lit(as_of).alias("as_of"), "recency_days", "orders", "revenue",
                      chance.alias("probability"))


def past_examples(order_lines: DataFrame, orders: DataFrame, then: dt.date) -> DataFrame:
    """Customers as known at the end of day ``then``, labelled by whether ``orders`` has a later one."""
    loaded = order_lines.where(F.col("ingested_at") < F.lit(then + dt.timedelta(days=1)).cast("timestamp_ntz"))
    known = customer_orders(sales_lines(clean_lines(loaded)).where(F.col("order_date") <= F.lit(then)))
    later = orders.where(F.col("last_date") > F.lit(then)).select("customer_id").distinct().withColumn("label", F.lit(1.0))
    return habits(known, then).join(later, "customer_id", "left").fillna(0.0, ["label"])


def customer_repurchase_scores(spark: SparkSession, source_dir: str, report_path: str | None = None) -> DataFrame:
    """Every customer's chance to order within 90 days of the latest order date.

    The model's ranking quality is written to ``report_path`` (default: a new
    working folder) as one row: as_of, examples, held_out_auc.
    """
    orders = materialize(customer_orders(sales_from_source(spark, source_dir)))
    # Without any order no customer is scored, and any date serves.
    as_of = orders.agg(F.max("last_date")).first()[0] or dt.date(1970, 1, 1)
    examples = materialize(past_examples(Tables(spark, source_dir).order_lines, orders,
                                         as_of - dt.timedelta(days=HORIZON_DAYS)))
    report = [(as_of, examples.count(), ranking_quality(examples))]
    spark.createDataFrame(report, "as_of date, examples long, held_out_auc double") \
        .write.parquet(report_path or f"{work_dir(spark, 'repurchase-report')}/report")
    return score_customers(orders, as_of, examples)
