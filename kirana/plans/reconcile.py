"""One revenue forecast whose levels add up: total, categories and subcategories.

Every series is forecast by itself with its own best model, so the levels
disagree at first. The plan is the set of values that add up and lies closest
to those forecasts, in least squares. On a tree of sums that has a closed form:
the total is settled first, then each category's sum, and subcategories share
what is left of their category's difference equally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.operators.joins import join_on_keys
from kirana.operators.materialize import materialize
from kirana.operators.series import resample
from kirana.plans.common import sales_from_source
from kirana.plans.forecast import HORIZON, backtest, cutoff_forecasts, select_models
from kirana.session import work_dir
from kirana.sources.tables import Tables
from kirana.sources.writers import replace_table

NODE = "level string, category string, subcategory string"


def level_series(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly revenue of every node of the tree; ``category`` holds the node, as JSON.

    Lines without a category are left out at all levels, and products without a
    master row form a subcategory of their own (NULL).
    """
    kinds = products.where("product_id is not null").select("product_id", "subcategory")
    daily = materialize(sales.where("category is not null").groupBy("product_id", "category", "order_date").agg(F.sum("revenue").alias("revenue"))
                        .join(kinds, "product_id", "left").groupBy("category", "subcategory", "order_date").agg(F.sum("revenue").alias("revenue")))
    node = lambda level, *names: F.to_json(F.struct(F.lit(level).alias("level"), *names))
    nodes = F.explode(F.array(node("total"), node("category", "category"), node("subcategory", "category", "subcategory")))
    return resample(daily.select(nodes.alias("node"), "order_date", "revenue").withColumnRenamed("node", "category"),
                    "order_date", "revenue", ["category"], "month")


def add_up(forecasts: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``yhat``: per ``keys``, the values closest to ``base_yhat`` for which the levels sum.

    ``forecasts`` has one row per node of the tree (level, category, subcategory).
    """
    tree, branch = Window.partitionBy(*keys), Window.partitionBy(*keys, "category")
    at = lambda level: F.when(F.col("level") == level, F.col("base_yhat"))
    n, c = F.count(at("subcategory")).over(branch), F.max(at("category")).over(branch)
    settled = forecasts.withColumns({"_n": n, "_c": c, "_s": F.sum(at("subcategory")).over(branch), "_t": F.max(at("total")).over(tree)})
    settled = settled.withColumns({"_own": (F.col("_s") + F.col("_n") * F.col("_c")) / (1 + F.col("_n")), "_give": F.col("_n") / (1 + F.col("_n"))})
    of_categories = lambda c: F.coalesce(F.sum(F.when(F.col("level") == "category", F.col(c))).over(tree), F.lit(0.0))
    settled = settled.withColumn("_total", (of_categories("_own") + of_categories("_give") * F.col("_t")) / (1 + of_categories("_give")))
    shift = F.col("_total") - F.col("_t")
    category = F.col("_own") - F.col("_give") * shift
    return settled.withColumn("yhat", F.when(F.col("level") == "total", F.col("_total")).when(F.col("level") == "category", category)
                              .otherwise(F.col("base_yhat") - (category - F.col("_c")) - shift)) \
        .drop("_n", "_c", "_s", "_t", "_own", "_give", "_total")


def _by_node(df: DataFrame) -> DataFrame:
    return df.withColumn("_node", F.from_json("category", NODE)).drop("category").select("_node.*", "*").drop("_node")


def reconciled(series: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The plan for the twelve months after the last complete one, and its backtest errors per level.

    A series too short for a backtest is forecast by its last value, one without a
    complete month by 0.
    """
    tested = materialize(backtest(series))
    best = select_models(tested).where("best").select("category", "model")
    chosen = series.select("category").distinct().join(best, "category", "left").withColumn("model", F.coalesce("model", F.lit("naive")))
    chosen = materialize(chosen)
    origin = series.where("complete").agg(F.max("period")).first()[0]
    grid = chosen.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(HORIZON))))
    base = grid.withColumn("yhat", F.lit(None).cast("double")) if origin is None else \
        grid.join(cutoff_forecasts(series, origin, with_holt_winters=False).select("category", "model", "h", "yhat"), ["category", "model", "h"], "left")
    base = _by_node(base.select(
        "category", "h", F.add_months(F.lit(origin).cast("date"), F.col("h")).alias("period"),
        F.when(F.col("yhat").isNotNull(), F.col("model")).alias("model"), F.coalesce("yhat", F.lit(0.0)).alias("base_yhat")))
    plan = add_up(base, ["h"])
    replayed = _by_node(tested.join(chosen, ["category", "model"]).select(
        "category", "fold", "period", "y", F.coalesce("yhat", F.lit(0.0)).alias("base_yhat")))
    error = lambda c: F.sqrt(F.avg(F.pow(F.col(c) - F.col("y"), 2)))
    errors = add_up(replayed, ["fold", "period"]).groupBy("level").agg(
        F.count("*").alias("months"), error("base_yhat").alias("rmse_before"), error("yhat").alias("rmse_after"))
    return plan, errors


def reconciled_forecast(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Next year's revenue in total, per category and per subcategory, adding up.

    The backtest errors before and after are written beside it, under ``out_dir``
    (default: a new working folder).
    """
    series = materialize(level_series(sales_from_source(spark, source_dir), Tables(spark, source_dir).products))
    plan, errors = reconciled(series)
    replace_table(errors, f"{out_dir or work_dir(spark, 'reconciled-forecast')}/backtest_errors")
    return plan.select("level", "category", "subcategory", "h", "period", "model", "base_yhat", "yhat")
