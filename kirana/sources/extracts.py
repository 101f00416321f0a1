"""Raw extract files as they arrive: CSV or Parquet, one file or folder per year.

CSV is read with the table's fixed schema in PERMISSIVE mode: a malformed
line is kept, its fields NULL and its text in ``_corrupt_record``, so no row
is silently lost before validation. Yearly extracts whose column names drift
are aligned by name; columns missing from one year become NULL and repeated
rows are kept (deduplication is a later, explicit step).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.sources.tables import SCHEMAS


def read_extract(spark: SparkSession, path: str, fmt: str = "parquet",
                 schema: T.StructType | str = "order_lines") -> DataFrame:
    """Read extract files at ``path`` (``fmt`` parquet or csv) with a fixed schema."""
    struct = SCHEMAS[schema] if isinstance(schema, str) else schema
    if fmt == "parquet":
        return spark.read.schema(struct).parquet(path)
    if fmt == "csv":
        with_corrupt = T.StructType([*struct.fields, T.StructField("_corrupt_record", T.StringType())])
        return (spark.read.schema(with_corrupt)
                .option("header", True).option("mode", "PERMISSIVE")
                .option("columnNameOfCorruptRecord", "_corrupt_record")
                .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
                .csv(path))
    raise ValueError(f"unsupported extract format: {fmt}")


def union_extracts(frames: list[DataFrame], renames: dict[str, str] | None = None) -> DataFrame:
    """Stack extracts by column name after renaming drifted columns; duplicates stay."""
    renames = renames or {}
    out = None
    for df in frames:
        for old, new in renames.items():
            if old in df.columns:
                df = df.withColumnRenamed(old, new)
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out


#: What older order extracts call a column, and its name today.
EARLIER_NAMES = {"qty": "quantity", "state": "customer_state"}


def stack_extracts(spark: SparkSession, extracts: dict[str, str],
                   renames: dict[str, str] | None = None) -> DataFrame:
    """One raw order-line table from Parquet extracts (name → path), each in its own layout.

    Columns are matched by name, after ``renames`` (default ``EARLIER_NAMES``);
    those an extract lacks are NULL. Every row stays, values stay as they are,
    and ``source_file`` is the extract's name.
    """
    schema = SCHEMAS["order_lines"]
    frames = [spark.createDataFrame([], schema)]
    frames += [spark.read.parquet(path).withColumn("source_file", F.lit(name)) for name, path in extracts.items()]
    stacked = union_extracts(frames, EARLIER_NAMES if renames is None else renames)
    return stacked.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])
