"""kirana: sales analytics and forecasting for a marketplace's order extracts, on Spark.

The package turns raw, messy order-line extracts into a typed sales fact and
derives the reports, trends, forecasts and customer insights a sales team
reads, all as Spark DataFrame jobs that scale with the cluster.

Layout:
    sources/    fixed schemas, readers and atomic writers
    functions/  column expressions: date, money and label parsing
    operators/  reusable DataFrame operators (dedupe, series, quantiles...)
    plans/      the named jobs, each ``job(spark, source_dir) -> DataFrame``
    streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
