"""What to offer each customer next, learned from what all customers bought.

A customer's main interest is the subcategory they bought most products of. How
often customers of one subcategory also buy in another, times a product's share
of buyers in its subcategory, is how much such a customer would want it. So all
customers with one main interest share one ranked list, and each takes the first
products there that they don't have yet. A list only has to be as deep as the
longest purchase history among its readers requires: nothing is paired with
everything, and nobody runs out of offers early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.operators.materialize import materialize
from kirana.operators.scalars import attach_row
from kirana.plans.common import sales_from_source
from kirana.sources.tables import Tables

OFFERS = 10


def interest_shares(interests: DataFrame) -> DataFrame:
    """``(main, kind, share)``: how likely a customer who buys in ``main`` buys another product in ``kind``.

    ``interests(customer_id, kind, products)`` has a few rows per customer. Every
    pair of kinds has a positive share: unseen ones get a little of the overall one.
    """
    kinds = materialize(interests.groupBy("kind").agg(F.count("*").alias("n")))
    total = kinds.agg(F.collect_list(F.struct("kind", "n")).alias("_kinds"), F.sum("n").alias("_total"))
    grid = attach_row(kinds.select(F.col("kind").alias("main"), F.col("n").alias("_n")), total) \
        .select("main", "_n", "_total", F.inline("_kinds")).withColumn("_overall", F.col("n") / F.col("_total"))
    a = interests.select("customer_id", F.col("kind").alias("main"), "products")
    together = (a.join(interests.select("customer_id", "kind"), "customer_id")
                .where("main <> kind or products > 1").groupBy("main", "kind").agg(F.count("*").alias("_both")))
    return grid.join(together, ["main", "kind"], "left").select(
        "main", "kind", ((F.coalesce("_both", F.lit(0)) + F.col("_overall")) / (F.col("_n") + 1)).alias("share"))


def recommend(sales: DataFrame, products: DataFrame, offers: int = OFFERS) -> DataFrame:
    """Up to ``offers`` active products per customer that they never bought, best first.

    Only products that somebody bought are offered. Equal scores go to the smaller
    product_id. Guests get no offers.
    """
    catalogue = products.select("product_id", F.col("subcategory").alias("_kind"), "is_active")
    bought = materialize(
        sales.where("customer_id is not null and product_id is not null").select("customer_id", "product_id").distinct()
        .join(catalogue, "product_id", "left")
        .select("customer_id", "product_id", F.coalesce("_kind", F.lit("")).alias("kind"), "is_active"))
    interests = materialize(bought.groupBy("customer_id", "kind").agg(F.count("*").alias("products")))
    readers = materialize(interests.groupBy("customer_id").agg(
        F.max_by("kind", F.struct("products", "kind")).alias("main"), F.sum("products").alias("n_bought")))

    deepest = (readers.agg(F.max("n_bought")).first()[0] or 0) + offers
    popular = bought.groupBy("product_id", "kind", "is_active").agg(F.count("*").alias("_buyers"))
    buyers = bought.groupBy("kind").agg(F.count("*").alias("_all"))
    wanted = (popular.where("is_active").join(buyers, "kind").join(interest_shares(interests), "kind")
              .select("main", "product_id", (F.col("share") * F.col("_buyers") / F.col("_all")).alias("score")))
    best_first = [F.col("score").desc(), F.col("product_id")]
    lists = materialize(
        wanted.withColumn("place", F.row_number().over(Window.partitionBy("main").orderBy(*best_first)))
        .where(F.col("place") <= deepest))

    reads = readers.select("customer_id", "main", F.explode(F.sequence(F.lit(1), (F.col("n_bought") + offers).cast("int")))
                           .alias("place"))
    fresh = reads.join(lists, ["main", "place"]).join(bought, ["customer_id", "product_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy("place"))
    return fresh.withColumn("rank", rank).where(F.col("rank") <= offers).select("customer_id", "rank", "product_id", "score")


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten products to offer to every customer."""
    return recommend(sales_from_source(spark, source_dir), Tables(spark, source_dir).products)
