"""Fixed schemas of the raw extracts and a lazy reader over one source folder.

Every table is read with an explicit schema, never inferred, so a drifting
extract fails loudly instead of silently changing types. Parquet is the
columnar format at rest: filters and column selections made later by the jobs
are pushed into the scan by Catalyst.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDER_LINES = T.StructType([
    T.StructField("txn_id", T.StringType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.StringType()),
    T.StructField("discount_pct", T.DoubleType()),
    T.StructField("delivery_fee", T.DoubleType()),
    T.StructField("final_amount", T.DoubleType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("customer_city", T.StringType()),
    T.StructField("customer_state", T.StringType()),
    T.StructField("is_member", T.StringType()),
    T.StructField("festival", T.StringType()),
    T.StructField("delivery_days", T.IntegerType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("customer_rating", T.DoubleType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("city_tier", T.StringType()),
    T.StructField("age_group", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("is_member", T.BooleanType()),
    T.StructField("member_since", T.DateType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("sku", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("mrp", T.DoubleType()),
    T.StructField("launch_date", T.DateType()),
    T.StructField("weight_kg", T.DoubleType()),
    T.StructField("avg_rating", T.DoubleType()),
    T.StructField("is_active", T.BooleanType()),
])

PRICE_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("effective_from", T.TimestampNTZType()),
    T.StructField("mrp", T.DoubleType()),
    T.StructField("reason", T.StringType()),
])

REFUND_REQUESTS = T.StructType([
    T.StructField("refund_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("refund_amount", T.DoubleType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

SHIPMENT_UPDATES = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("event_ts", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("hub_city", T.StringType()),
])

FESTIVAL_CALENDAR = T.StructType([
    T.StructField("festival_id", T.IntegerType()),
    T.StructField("festival", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
])

CARRIER_PROMISES = T.StructType([
    T.StructField("promise_id", T.LongType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("hub_city", T.StringType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("promised_days", T.IntegerType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "order_lines": ORDER_LINES,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "price_changes": PRICE_CHANGES,
    "refund_requests": REFUND_REQUESTS,
    "shipment_updates": SHIPMENT_UPDATES,
    "festival_calendar": FESTIVAL_CALENDAR,
    "carrier_promises": CARRIER_PROMISES,
}


def table_path(source_dir: str, name: str) -> str:
    """Location of a table inside a source folder (one Parquet dataset per table)."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


class Tables:
    """Lazily read raw tables of one source folder; each is read at most once per job."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    @cached_property
    def order_lines(self) -> DataFrame:
        return self.read("order_lines")

    @cached_property
    def customers(self) -> DataFrame:
        return self.read("customers")

    @cached_property
    def products(self) -> DataFrame:
        return self.read("products")

    @cached_property
    def price_changes(self) -> DataFrame:
        return self.read("price_changes")

    @cached_property
    def refund_requests(self) -> DataFrame:
        return self.read("refund_requests")

    @cached_property
    def shipment_updates(self) -> DataFrame:
        return self.read("shipment_updates")

    @cached_property
    def festival_calendar(self) -> DataFrame:
        return self.read("festival_calendar")

    @cached_property
    def carrier_promises(self) -> DataFrame:
        return self.read("carrier_promises")
