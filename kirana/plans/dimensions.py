"""Dimensions (customers, products, price history) and the enriched sales fact.

Dimension joins are plain equi-joins; Spark broadcasts a side when its
measured size is under the broadcast threshold and shuffles otherwise, and
adaptive execution splits skewed join partitions (one phone model is a tenth
of all lines). The festival calendar is a fixed reference table whose
day-expansion is bounded by the calendar itself, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.functions import dates
from kirana.functions.labels import title_words
from kirana.operators.impute import treat_outliers
from kirana.operators.joins import join_on_keys, left_join_nullable
from kirana.operators.materialize import materialize
from kirana.operators.scalars import attach_row
from kirana.plans.common import clean_from_source, sales_from_source
from kirana.session import work_dir
from kirana.sources.tables import Tables
from kirana.sources.writers import publish


def _trimmed(col: str) -> F.Column:
    return F.when(F.trim(col) != "", F.trim(col))


def customer_dimension(customers: DataFrame, clean: DataFrame) -> DataFrame:
    """Customers with standard city, state, tier, age group and a suspect-signup flag."""
    firsts = clean.where(F.col("customer_id").isNotNull()).groupBy("customer_id") \
        .agg(F.min("order_date").alias("_first"))
    joined = customers.join(firsts, "customer_id", "left")
    suspect = F.col("signup_date").isNull() | F.coalesce(F.col("signup_date") > F.col("_first"), F.lit(False))
    return joined.select(
        "customer_id", "signup_date",
        title_words(F.col("city")).alias("city"), title_words(F.col("state")).alias("state"),
        _trimmed("city_tier").alias("city_tier"), _trimmed("age_group").alias("age_group"),
        _trimmed("gender").alias("gender"), "is_member", "member_since",
        suspect.alias("signup_suspect"))


def load_customer_dimension(spark: SparkSession, source_dir: str, table_path: str | None = None) -> DataFrame:
    """Replace the customer dimension at ``table_path`` (default: a new working folder)."""
    dimension = customer_dimension(Tables(spark, source_dir).customers, clean_from_source(spark, source_dir))
    return publish(dimension, table_path or work_dir(spark, "customer-dimension"))


def price_versions(changes: DataFrame) -> DataFrame:
    """List-price validity intervals per product from the change log.

    NULL prices are ignored; several rows at one instant collapse to the
    highest price. Each version is valid until the next one starts.
    """
    versions = changes.where(F.col("mrp").isNotNull()).groupBy("product_id", "effective_from") \
        .agg(F.max("mrp").alias("mrp"))
    w = Window.partitionBy("product_id").orderBy("effective_from")
    nxt = F.lead("effective_from").over(w)
    return versions.select(
        "product_id", F.row_number().over(w).cast("int").alias("version"),
        F.col("effective_from").alias("valid_from"), nxt.alias("valid_to"), "mrp",
        nxt.isNull().alias("is_current"))


def build_price_history(spark: SparkSession, source_dir: str, table_path: str | None = None) -> DataFrame:
    """Replace the price history at ``table_path`` (default: a new working folder)."""
    return publish(price_versions(Tables(spark, source_dir).price_changes), table_path or work_dir(spark, "price-history"))


def product_dimension(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Products with standard brand text and the list price currently in force."""
    latest = changes.where(F.col("mrp").isNotNull()).groupBy("product_id").agg(
        F.max_by("mrp", F.struct("effective_from", "mrp")).alias("_latest_mrp"))
    counts = changes.groupBy("product_id").agg(F.count(F.lit(1)).alias("_changes"))
    joined = products.join(latest, "product_id", "left").join(counts, "product_id", "left")
    return joined.select(
        "product_id", F.trim("product_name").alias("product_name"), "category", "subcategory",
        F.upper(F.trim("brand")).alias("brand"), "launch_date", "is_active",
        F.coalesce(F.col("_latest_mrp"), F.col("mrp")).alias("current_mrp"),
        F.coalesce(F.col("_changes"), F.lit(0)).cast("bigint").alias("price_changes"))


def load_product_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = Tables(spark, source_dir)
    return product_dimension(tables.products, tables.price_changes)


def sale_window_days(calendar: DataFrame) -> DataFrame:
    """The sale window (smallest festival id) of every day covered by the calendar."""
    days = calendar.select("festival_id", "festival",
                           F.explode(F.sequence("start_date", "end_date")).alias("day"))
    return days.groupBy("day").agg(F.min_by("festival", "festival_id").alias("sale_window"))


FACT_COLUMNS = ["txn_id", "order_id", "order_date", "order_year", "customer_id", "product_id",
                "category", "subcategory", "brand", "quantity", "revenue", "payment_method",
                "state", "city_tier", "age_group", "is_member", "sale_window", "cancelled",
                "returned"]


def enrich_fact(clean: DataFrame, customers: DataFrame, products: DataFrame,
                calendar: DataFrame) -> DataFrame:
    """The analysis fact: clean lines with customer, product and sale-window attributes.

    Left joins throughout, so a line with an unknown customer or product
    keeps its revenue with NULL attributes.
    """
    cust = customers.select("customer_id", _trimmed("city_tier").alias("city_tier"),
                            _trimmed("age_group").alias("age_group"))
    prod = products.select("product_id", "subcategory", F.upper(F.trim("brand")).alias("brand"))
    windows = sale_window_days(calendar)
    out = (left_join_nullable(clean, cust, "customer_id", ["txn_id"])
           .join(prod, "product_id", "left")
           .join(F.broadcast(windows), clean["order_date"] == windows["day"], "left"))
    return out.select(*FACT_COLUMNS)


def build_sales_fact(spark: SparkSession, source_dir: str, table_path: str | None = None) -> DataFrame:
    """Replace the enriched fact at ``table_path`` (default: a new working folder), partitioned by order year."""
    tables = Tables(spark, source_dir)
    fact = enrich_fact(clean_from_source(spark, source_dir), tables.customers, tables.products,
                       tables.festival_calendar)
    return publish(fact, table_path or work_dir(spark, "sales-fact"), ["order_year"])


def price_realization(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Selling price against the list price in force on the order date, per category and year.

    An as-of match on validity intervals: an equi-join on product plus the
    interval condition. Intervals of a product do not overlap, so each line
    matches at most one version and the join adds no rows; the equi key lets
    Spark hash-partition it (with skew splitting for the hot product).
    """
    lines = sales.select("txn_id", "product_id", "category", "order_year", "order_date",
                         "unit_price", "discount_pct")
    end_of_day = F.to_timestamp_ntz(F.date_add(lines["order_date"], 1))
    v = versions.select("product_id", "valid_from", "valid_to", F.col("mrp").alias("_list"))
    cond = ((lines["product_id"] == v["product_id"]) & (v["valid_from"] < end_of_day)
            & (v["valid_to"].isNull() | (v["valid_to"] >= end_of_day)))
    joined = lines.join(v, cond, "left").drop(v["product_id"])
    listed = F.when(F.col("_list") > 0, F.col("_list"))
    paid = F.col("unit_price").cast("double") * (1 - F.coalesce(F.col("discount_pct"), F.lit(0.0)) / 100)
    return joined.groupBy("category", "order_year").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(listed).alias("matched"),
        F.avg(paid / listed).alias("realization"),
        F.count_if(F.col("unit_price").cast("double") > listed).alias("above_list"))


def list_price_realization(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = Tables(spark, source_dir)
    return price_realization(sales_from_source(spark, source_dir), price_versions(tables.price_changes))


def fiscal_calendar(clean: DataFrame, start_month: int = 4) -> DataFrame:
    """Calendar and fiscal attributes of every order date, with its clean line count."""
    per = clean.groupBy("order_date").agg(F.count(F.lit(1)).alias("lines"))
    d = F.col("order_date")
    wd = dates.iso_weekday(d)
    return per.select(
        "order_date", F.year(d).cast("int").alias("cal_year"), F.quarter(d).cast("int").alias("cal_quarter"),
        F.month(d).cast("int").alias("cal_month"), wd.alias("iso_weekday"), (wd >= 6).alias("weekend"),
        dates.fiscal_year(d, start_month).alias("fiscal_year"),
        dates.fiscal_quarter(d, start_month).alias("fiscal_quarter"), "lines")


def add_fiscal_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return fiscal_calendar(clean_from_source(spark, source_dir))


def impute_ratings(clean: DataFrame) -> DataFrame:
    """Fill missing ratings with the product mean, else the category mean, else the overall mean."""
    lines = materialize(clean.where(~F.col("cancelled")).select("txn_id", "product_id", "category", "customer_rating"))
    by_product = lines.groupBy("product_id").agg(F.avg("customer_rating").alias("_p"))
    by_category = lines.groupBy("category").agg(F.avg("customer_rating").alias("_c"))
    overall = lines.agg(F.avg("customer_rating").alias("_o"))
    joined = attach_row(join_on_keys(lines.join(by_product, "product_id", "left"),
                                     by_category, ["category"], "left"), overall)
    r = F.col("customer_rating")
    source = (F.when(r.isNotNull(), "observed").when(F.col("_p").isNotNull(), "product")
              .when(F.col("_c").isNotNull(), "category").otherwise("overall"))
    return joined.select("txn_id", F.coalesce(r, F.col("_p"), F.col("_c"), F.col("_o")).alias("customer_rating"),
                         r.isNull().alias("imputed"), source.alias("source"))


def impute_missing_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    return impute_ratings(clean_from_source(spark, source_dir))


def price_outliers(clean: DataFrame, k: float = 1.5, min_lines: int = 4) -> DataFrame:
    """Flag and cap unit prices outside each product's ``k``·IQR fences.

    The lines' prices are stored once; counts, quartiles and flags read that.
    """
    lines = materialize(clean.select("txn_id", "product_id", F.col("unit_price").cast("double").alias("unit_price"))) \
        .withColumn("capped_price", F.col("unit_price"))
    treated = treat_outliers(lines, "capped_price", ["product_id"], k, "cap", min_lines)
    return treated.select("txn_id", "product_id", "unit_price", "lower", "upper", "outlier", "capped_price")


def treat_price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return price_outliers(clean_from_source(spark, source_dir))


def units_around_changes(sales: DataFrame, versions: DataFrame, weeks: int = 4) -> DataFrame:
    """Units sold in each of the ``weeks`` weeks before and after every list-price change.

    Sales are reduced to one row per product and day, and every change asks for
    its days by equality, so a product that is in every tenth line costs no more
    than its days. Weeks that the sales don't span in full have NULL units.
    """
    by_version = Window.partitionBy("product_id").orderBy("version")
    changes = versions.withColumn("old_mrp", F.lag("mrp").over(by_version)).where("mrp <> old_mrp") \
        .select("product_id", F.col("valid_from").alias("changed_at"), "old_mrp", F.col("mrp").alias("new_mrp"))
    daily = sales.groupBy("product_id", "order_date").agg(F.sum("quantity").alias("quantity"))
    week = F.explode(F.array(*[F.lit(w) for w in range(-weeks, weeks + 1) if w]))
    first = F.col("week") * 7 - F.when(F.col("week") > 0, 6).otherwise(0)
    asked = (changes.withColumn("week", week).withColumn("first_day", F.date_add(F.to_date("changed_at"), first))
             .withColumn("order_date", F.explode(F.sequence("first_day", F.date_add("first_day", 6)))))
    sold = asked.join(daily, ["product_id", "order_date"], "left") \
        .groupBy("product_id", "changed_at", "week", "old_mrp", "new_mrp", "first_day").agg(F.sum("quantity").alias("units"))
    spanned = attach_row(sold, sales.agg(F.min("order_date").alias("_from"), F.max("order_date").alias("_to")))
    inside = (F.col("first_day") >= F.col("_from")) & (F.date_add("first_day", 6) <= F.col("_to"))
    return spanned.select("product_id", "changed_at", "week", "old_mrp", "new_mrp",
                          F.when(inside, F.coalesce("units", F.lit(0))).cast("bigint").alias("units"))


def price_change_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    versions = price_versions(Tables(spark, source_dir).price_changes)
    return units_around_changes(sales_from_source(spark, source_dir), versions)
