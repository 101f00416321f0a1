"""Products that are bought together in one order, in sets of any size."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.operators.materialize import materialize
from kirana.plans.common import sales_from_source

LEAST_BASKETS, LEAST_SHARE = 3, 1 / 10_000


def basket_rules(sales: DataFrame, least_baskets: int = LEAST_BASKETS, least_share: float = LEAST_SHARE) -> DataFrame:
    """For every frequent set of products, how much the others in it speak for each one.

    Baskets are compressed into trees of common prefixes, one per group of products, which
    Spark mines in parallel; no pairs of products are listed that aren't frequent.
    """
    baskets = materialize(sales.groupBy("order_id").agg(F.collect_set("product_id").alias("products")))
    n = baskets.count()
    least = max(least_baskets, math.ceil(n * least_share))
    # Half a basket less, so that rounding can't move the limit.
    model = FPGrowth(itemsCol="products", minSupport=min(1.0, (least - 0.5) / max(n, 1)), minConfidence=0.0).fit(baskets)
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent"),
        F.round(F.col("support") * n).cast("long").alias("together"), "confidence", "lift")


def product_basket_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products bought together, for bundles and cross-selling."""
    return basket_rules(sales_from_source(spark, source_dir))
