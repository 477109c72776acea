"""quarry: batch and streaming ETL jobs written on Spark's DataFrame, SQL and Structured Streaming APIs.

Layout:

* ``quarry.functions`` -- ``Column -> Column`` helpers (cleaning, masking, parsing, dates, nested data).
* ``quarry.operators`` -- ``DataFrame -> DataFrame`` building blocks (joins, aggregates, windows,
  change detection and slowly changing dimensions, table upkeep, data quality).
* ``quarry.sources`` -- readers and writers: files, catalog tables, JDBC, message topics.
* ``quarry.streaming`` -- Structured Streaming sinks with checkpoints and idempotent micro-batches.
* ``quarry.plans`` -- ready-made jobs over the project's tables; each takes ``(spark, data_dir)``.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
