"""From raw order-line extracts to the typed, validated sales fact.

The extracts hold a decade of yearly files, loaded more than once, with late
and corrected re-exports. The current version of a transaction is its row
with the latest ``ingested_at``. A current row that fails one of the blocking
rules (date, price, quantity, discount) goes to quarantine; every other
current row becomes one line of the fact.

Jobs in this module:
    ingest_order_extracts   the fact itself (and ``run_ingest`` to write it)
    deduplicate_order_lines current raw rows, one per transaction
    validate_order_lines    the failed rules of every current row
    rule_failure_counts     failures per extract file and rule
    parse_order_dates, parse_rupee_amounts, standardize_labels
                            how each distinct raw text is read
    profile_order_lines     column profile of the raw extracts
    extract_manifest        what each extract file delivered
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.functions import dates, labels, money
from kirana.operators.dedupe import latest_per_key
from kirana.operators.filters import where_once
from kirana.operators.joins import left_join_nullable
from kirana.operators.scalars import attach_row
from kirana.session import work_dir
from kirana.sources.tables import ORDER_LINES, Tables
from kirana.sources.writers import replace_table, write_partitioned

# Data-quality rules in report order; the first four block a line from the fact.
RULES = ["bad_date", "bad_price", "bad_quantity", "bad_discount", "amount_mismatch",
         "unknown_product", "unknown_customer", "bad_delivery_days", "bad_rating"]
BLOCKING_RULES = RULES[:4]

FACT_SCHEMA = T.StructType([
    T.StructField("txn_id", T.StringType()), T.StructField("order_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()), T.StructField("order_date", T.DateType()),
    T.StructField("order_year", T.IntegerType()), T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()), T.StructField("category", T.StringType()),
    T.StructField("quantity", T.IntegerType()), T.StructField("unit_price", T.DecimalType(18, 2)),
    T.StructField("discount_pct", T.DoubleType()), T.StructField("revenue", T.DecimalType(18, 2)),
    T.StructField("payment_method", T.StringType()), T.StructField("state", T.StringType()),
    T.StructField("is_member", T.BooleanType()), T.StructField("festival", T.StringType()),
    T.StructField("order_status", T.StringType()), T.StructField("cancelled", T.BooleanType()),
    T.StructField("returned", T.BooleanType()), T.StructField("delivery_days", T.IntegerType()),
    T.StructField("customer_rating", T.DoubleType()), T.StructField("source_file", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])
FACT_COLUMNS = FACT_SCHEMA.fieldNames()


def current_lines(order_lines: DataFrame) -> DataFrame:
    """The current row of every transaction: its latest load (exact repeats count once)."""
    return latest_per_key(order_lines, ["txn_id"], [F.col("ingested_at").desc()])


def typed_lines(rows: DataFrame) -> DataFrame:
    """Parse and standardise raw rows; adds the typed columns and rule flags.

    Keeps the raw columns too, so reports can show what was received. Work is
    staged in successive projections so each parsed value is computed once.
    """
    df = dates.with_order_timestamp(rows, "order_date", "order_ts", "date_pattern")
    df = df.withColumns({
        "unit_price_amount": money.parse_rupees(F.col("unit_price")),
        "_cat": labels.clean_text(F.col("category")),
        "_pay": labels.clean_text(F.col("payment_method")),
        "_status": labels.clean_text(F.col("order_status")),
        "_member": labels.clean_text(F.col("is_member")),
        "state_label": labels.standard_state(F.col("customer_state")),
        "order_date_parsed": F.to_date("order_ts"),
    })
    df = df.withColumns({
        "category_label": labels.map_clean(F.col("_cat"), labels.CATEGORIES, labels.CATEGORY_ALIASES),
        "payment_label": labels.map_clean(F.col("_pay"), labels.PAYMENT_METHODS, labels.PAYMENT_ALIASES),
        "status_label": labels.map_clean(F.col("_status"), labels.ORDER_STATUSES, {}),
        "member_flag": labels.flag_clean(F.col("_member")),
    }).drop("_cat", "_pay", "_status", "_member")
    return df.withColumns({
        "bad_date": F.col("order_date_parsed").isNull(),
        "bad_price": F.coalesce(F.col("unit_price_amount") <= 0, F.lit(True)),
        "bad_quantity": F.coalesce(F.col("quantity") < 1, F.lit(True)),
        "bad_discount": F.coalesce(~F.col("discount_pct").between(0, 100), F.lit(False)),
        "revenue_amount": money.line_revenue(
            F.col("unit_price_amount"), F.col("quantity"), F.col("discount_pct")),
    })


def is_blocked(df: DataFrame) -> Column:
    return F.col("bad_date") | F.col("bad_price") | F.col("bad_quantity") | F.col("bad_discount")


def fact_from_typed(typed: DataFrame) -> DataFrame:
    """Project valid typed rows onto the fact's columns and types."""
    status = F.col("status_label")
    return where_once(typed, ~is_blocked(typed)).select(
        "txn_id", "order_id", "line_no",
        F.col("order_date_parsed").alias("order_date"),
        F.year("order_date_parsed").cast("int").alias("order_year"),
        "customer_id", "product_id",
        F.col("category_label").alias("category"),
        "quantity",
        F.col("unit_price_amount").alias("unit_price"),
        "discount_pct",
        F.col("revenue_amount").alias("revenue"),
        F.col("payment_label").alias("payment_method"),
        F.col("state_label").alias("state"),
        F.col("member_flag").alias("is_member"),
        "festival",
        status.alias("order_status"),
        F.coalesce(status == "Cancelled", F.lit(False)).alias("cancelled"),
        F.coalesce(status.isin("Returned", "Return Requested"), F.lit(False)).alias("returned"),
        F.when(F.col("delivery_days").between(0, 60), F.col("delivery_days")).alias("delivery_days"),
        F.when(F.col("customer_rating").between(1, 5), F.col("customer_rating")).alias("customer_rating"),
        "source_file", "ingested_at",
    )


def clean_lines(order_lines: DataFrame) -> DataFrame:
    """The sales fact from raw extracts: one row per valid current transaction.

    Rows are parsed after the dedupe's shuffle: superseded loads are never parsed,
    and the work is spread however few files an extract came in.
    """
    return fact_from_typed(typed_lines(current_lines(order_lines)))


def sales_lines(clean: DataFrame) -> DataFrame:
    """Lines that count as sales: clean and not cancelled."""
    return clean.where(~F.col("cancelled"))


def with_rule_failures(typed: DataFrame, products: DataFrame | None, customers: DataFrame | None) -> DataFrame:
    """Add ``failed`` (rules broken, in report order) and ``blocking`` to typed rows.

    Master keys are reduced to distinct ids before the join; Spark broadcasts
    them when their measured size is small and shuffles otherwise, with guest
    rows (no customer) spread instead of piled into one task. Without a master
    table its rule is not checked.
    """
    df = typed.withColumns({"_known_product": F.lit(True), "_known_customer": F.lit(True)})
    if products is not None:
        keys = products.where("product_id is not null").select("product_id").distinct().withColumn("_known_product", F.lit(True))
        df = df.drop("_known_product").join(keys, "product_id", "left")
    if customers is not None:
        keys = customers.where("customer_id is not null").select("customer_id").distinct().withColumn("_known_customer", F.lit(True))
        df = left_join_nullable(df.drop("_known_customer"), keys, "customer_id", ["txn_id"])
    expected = (money.line_revenue(F.col("unit_price_amount"), F.col("quantity"), F.col("discount_pct"))
                + F.col("delivery_fee").try_cast("decimal(18,2)"))
    final = F.col("final_amount").try_cast("decimal(20,2)")
    flags = {
        "amount_mismatch": F.coalesce(
            F.col("final_amount").isNotNull() & F.col("unit_price_amount").isNotNull()
            & F.col("quantity").isNotNull() & (F.abs(final - expected) > F.lit(1)), F.lit(False)),
        "unknown_product": F.col("_known_product").isNull(),
        "unknown_customer": F.col("customer_id").isNotNull() & F.col("_known_customer").isNull(),
        "bad_delivery_days": F.coalesce(~F.col("delivery_days").between(0, 60), F.lit(False)),
        "bad_rating": F.coalesce(~F.col("customer_rating").between(1, 5), F.lit(False)),
    }
    df = df.withColumns(flags)
    failed = F.array_compact(F.array(*[F.when(F.col(r), F.lit(r)) for r in RULES]))
    return df.withColumn("failed", failed).withColumn("blocking", is_blocked(df)) \
             .drop("_known_product", "_known_customer")


# ---------------------------------------------------------------- jobs


def ingest_order_extracts(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The typed, deduplicated, validated sales fact over all extracts, as written.

    out_dir: where the fact and its quarantine are kept (default: a new working folder).
    """
    out_dir = out_dir or work_dir(spark, "ingest")
    run_ingest(spark, source_dir, f"{out_dir}/fact", f"{out_dir}/quarantine")
    return read_fact(spark, f"{out_dir}/fact")


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """The written sales fact at ``path``; filters on ``order_year`` skip the other years' files."""
    return spark.read.schema(FACT_SCHEMA).parquet(path).where("txn_id is not null").select(*FACT_COLUMNS)


def quarantined(typed: DataFrame, products: DataFrame | None, customers: DataFrame | None) -> DataFrame:
    """The raw columns of rows that a blocking rule keeps out of the fact, with all rules they fail."""
    checked = with_rule_failures(where_once(typed, is_blocked(typed)), products, customers)
    return checked.select(*ORDER_LINES.fieldNames(), "failed")


def run_ingest(spark: SparkSession, source_dir: str, fact_path: str, quarantine_path: str) -> None:
    """Write the fact partitioned by order year and the quarantine beside it.

    Only the years present in this run are replaced (dynamic partition
    overwrite); a failed run leaves earlier output as it was.
    """
    tables = Tables(spark, source_dir)
    typed = typed_lines(current_lines(tables.order_lines))
    write_partitioned(fact_from_typed(typed).select(*FACT_COLUMNS), fact_path, ["order_year"])
    replace_table(quarantined(typed, tables.products, tables.customers), quarantine_path)


def deduplicate_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current raw row per transaction, all raw columns unchanged."""
    return current_lines(Tables(spark, source_dir).order_lines)


def validate_order_lines(spark: SparkSession, source_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Rules failed by each current row; ``blocking`` rows are also written to a quarantine table.

    quarantine_path: that table (default: in a new working folder).
    """
    tables = Tables(spark, source_dir)
    typed = typed_lines(current_lines(tables.order_lines))
    replace_table(quarantined(typed, tables.products, tables.customers), quarantine_path or work_dir(spark, "quarantine"))
    return with_rule_failures(typed, tables.products, tables.customers) \
        .select("txn_id", "failed", "blocking")


def rule_failure_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per extract file and rule: current lines, failing lines and their share.

    One aggregate per file computes all nine counts; the rule rows are then
    produced by exploding that small result, so zero counts appear too.
    """
    tables = Tables(spark, source_dir)
    typed = typed_lines(current_lines(tables.order_lines))
    checked = with_rule_failures(typed, tables.products, tables.customers)
    per_file = checked.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count_if(F.col(r)).alias(r) for r in RULES])
    pairs = F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).alias("failed")) for r in RULES]))
    return (per_file.select("source_file", "lines", pairs.alias("p"))
            .select("source_file", F.col("p.rule").alias("rule"), "lines",
                    F.col("p.failed").cast("bigint").alias("failed"))
            .withColumn("share", F.col("failed") / F.col("lines"))
            .select("source_file", "rule", "lines", "failed", "share"))


def parse_order_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw order-date text, how it parses and how many rows carry it.

    Rows are first reduced to distinct texts (a map-side partial aggregate), so
    the parser runs once per distinct text rather than once per row.
    """
    texts = Tables(spark, source_dir).order_lines.groupBy(F.col("order_date").alias("raw")) \
        .agg(F.count(F.lit(1)).alias("row_count"))
    parsed = dates.parse_order_timestamp(F.col("raw"))
    return texts.select("raw", F.to_date(parsed["ts"]).alias("parsed"),
                        parsed["pattern"].alias("pattern"), "row_count")


def parse_rupee_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw unit-price text, its decimal amount and how many rows carry it."""
    texts = Tables(spark, source_dir).order_lines.groupBy(F.col("unit_price").alias("raw")) \
        .agg(F.count(F.lit(1)).alias("row_count"))
    return texts.select("raw", money.parse_rupees(F.col("raw")).alias("amount"), "row_count")


_LABEL_COLUMNS = {
    "category": labels.standard_category,
    "payment_method": labels.standard_payment,
    "order_status": labels.standard_status,
    "customer_state": labels.standard_state,
    "is_member": labels.member_label,
}


def standardize_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw label of five label columns with its canonical text.

    The five columns are unpivoted into (column_name, raw) pairs and counted in
    one aggregate; mapping to canonical text then runs on distinct values only.
    """
    lines = Tables(spark, source_dir).order_lines
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw")) for c in _LABEL_COLUMNS]))
    counted = (lines.select(pairs.alias("p"))
               .select("p.column_name", "p.raw")
               .groupBy("column_name", "raw").agg(F.count(F.lit(1)).alias("row_count")))
    label = None
    for name, fn in _LABEL_COLUMNS.items():
        cond = F.col("column_name") == name
        label = F.when(cond, fn(F.col("raw"))) if label is None else label.when(cond, fn(F.col("raw")))
    return counted.select("column_name", "raw", label.alias("label"), "row_count")


_NUMERIC = {"int", "bigint", "double", "smallint", "tinyint", "float"}


def profile_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, NULLs, distinct values, ranges and spread of every raw column, repeats included."""
    return profile_columns(Tables(spark, source_dir).order_lines)


def profile_columns(lines: DataFrame, approx: bool = False) -> DataFrame:
    """Column profile of any table: one row per column.

    Each exact distinct count is an aggregate of its own, which reads one column
    and sends its different values once per task. Together in one aggregate they
    would copy every whole row once per column. So that ``lines`` is not computed
    anew for each, it is stored by column first. With ``approx`` the counts come
    from HyperLogLog sketches in the same pass as the rest (about 1% error), and
    nothing is stored.

    Numeric columns are shifted by their minimum before the mean and the
    deviation are taken: ids near 7·10^16 lose all their spread in a plain
    double sum. So one small aggregate finds the minima, and a second single
    aggregate over the table computes everything else; its one result row is
    unpivoted into one row per column.
    """
    fields = [(f.name, f.dataType.simpleString() in _NUMERIC, f.dataType.simpleString() == "string")
              for f in lines.schema.fields]
    # Shift by the minimum in the column's own type: integer ids stay exact.
    mins = lines.agg(*[F.min(F.col(n)).alias(f"{n}__shift") for n, numeric, _ in fields if numeric])
    shifted = attach_row(lines, mins)
    if not approx:
        path = work_dir(lines.sparkSession, "column-profile")
        shifted.write.parquet(path)
        shifted = lines.sparkSession.read.schema(shifted.schema).parquet(path)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for name, numeric, stringy in fields:
        c = F.col(name)
        aggs.append(F.count_if(c.isNull()).alias(f"{name}__nulls"))
        if approx:
            aggs.append(F.approx_count_distinct(c, 0.01).alias(f"{name}__distinct"))
        if numeric:
            d = (c - F.col(f"{name}__shift")).cast("double")
            aggs += [F.min(c).cast("double").alias(f"{name}__min"),
                     F.max(c).cast("double").alias(f"{name}__max"),
                     (F.first(f"{name}__shift").cast("double") + F.avg(d)).alias(f"{name}__mean"),
                     F.stddev_samp(d).alias(f"{name}__sd")]
        if stringy:
            aggs += [F.min(F.length(c)).cast("int").alias(f"{name}__minlen"),
                     F.max(F.length(c)).cast("int").alias(f"{name}__maxlen")]
    stats = shifted.agg(*aggs)
    if not approx:
        alone = [shifted.agg(F.struct(F.lit(name), F.count_distinct(name)).alias("_n")) for name, _, _ in fields]
        stats = attach_row(stats, reduce(DataFrame.union, alone).agg(F.map_from_entries(F.collect_list("_n")).alias("_distinct")))
    null_double = F.lit(None).cast("double")
    null_int = F.lit(None).cast("int")
    rows = []
    for name, numeric, stringy in fields:
        rows.append(F.struct(
            F.lit(name).alias("column_name"),
            F.col("_rows").alias("row_count"),
            F.col(f"{name}__nulls").cast("bigint").alias("null_count"),
            (F.col(f"{name}__distinct") if approx else F.col("_distinct")[name]).cast("bigint").alias("distinct_count"),
            (F.col(f"{name}__min") if numeric else null_double).alias("min_value"),
            (F.col(f"{name}__max") if numeric else null_double).alias("max_value"),
            (F.col(f"{name}__mean") if numeric else null_double).alias("mean"),
            (F.col(f"{name}__sd") if numeric else null_double).alias("stddev"),
            (F.col(f"{name}__minlen") if stringy else null_int).alias("min_length"),
            (F.col(f"{name}__maxlen") if stringy else null_int).alias("max_length"),
        ))
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def extract_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per extract file: rows, distinct transactions, exact repeats, superseded and late rows.

    Whole-row copies are collapsed first (carrying their multiplicity), so the
    window that finds each transaction's latest load runs over fewer rows.
    """
    lines = Tables(spark, source_dir).order_lines
    copies = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("_copies"))
    latest = F.max("ingested_at").over(Window.partitionBy("txn_id"))
    parsed_date = dates.parse_order_date(F.col("order_date"))
    enriched = copies.select(
        "source_file", "txn_id", "ingested_at", "_copies",
        (F.col("ingested_at") < latest).alias("_superseded"),
        parsed_date.alias("_date"))
    late = F.col("_date").isNotNull() & (
        F.col("ingested_at") > F.to_timestamp_ntz(F.col("_date")) + F.expr("INTERVAL 7 DAYS"))
    return enriched.groupBy("source_file").agg(
        F.sum("_copies").cast("bigint").alias("row_count"),
        F.count_distinct("txn_id").alias("distinct_txn"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("exact_repeats"),
        F.sum(F.when(F.col("_superseded"), F.col("_copies")).otherwise(0)).cast("bigint").alias("superseded"),
        F.sum(F.when(late, F.col("_copies")).otherwise(0)).cast("bigint").alias("late"),
        F.sum(F.when(F.col("_date").isNull(), F.col("_copies")).otherwise(0)).cast("bigint")
        .alias("unparsed_dates"),
        F.min("ingested_at").alias("first_ingest"),
        F.max("ingested_at").alias("last_ingest"),
    )
