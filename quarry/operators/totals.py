"""Daily totals that follow an incremental load: only the days that new rows touch are calculated again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import as_timestamp_literal, utc_date
from quarry.operators.changes import latest_per_key, scd1_merge
from quarry.operators.loads import LoadSpec, newest_first
from quarry.sources.catalog import rewrite_table, table_exists
from quarry.sources.parts import KEY_RANGE, merge_by_range, replace_parts, store_in_parts

DAY = "order_day"


def daily_totals(orders: DataFrame, run_time: dt.datetime | str) -> DataFrame:
    """orders, order_value and refreshed_at for each UTC day of ``order_date``; sums are exact to a millionth."""
    return orders.groupBy(utc_date("order_date").alias(DAY)).agg(
        F.count("*").alias("orders"), F.sum(F.col("order_value").cast("decimal(28, 6)")).cast("double").alias("order_value")
    ).withColumn("refreshed_at", as_timestamp_literal(run_time)).select("orders", "order_value", "refreshed_at", DAY)


def create_daily_totals(spark: SparkSession, gold: str, silver: str, run_time: dt.datetime | str, root: str) -> None:
    """Calculate the totals of all current orders and store them with one part per day."""
    store_in_parts(spark, gold, daily_totals(spark.table(silver), run_time), DAY, root)


def apply_changed_orders(spark: SparkSession, gold: str, silver: str, changed: DataFrame, run_time: dt.datetime | str,
                         root: str, spec: LoadSpec = LoadSpec()) -> None:
    """Upsert changed orders into silver and bring the daily totals up to date.

    Touched are the days to which a changed order belongs and those to which it belonged before.  They are noted in a
    table before silver changes and struck off after gold has followed, so a run that stopped half-way is made good by
    the next one.  A day without orders is removed.  Without changes nothing is written.
    """
    key, due = spec.key[0], f"{gold}_due"
    newest = latest_per_key(changed, [key], newest_first(spec.changed, spec.tiebreak)).checkpoint()
    before = spark.table(silver).join(newest.select(key), key, "left_semi")
    days = newest.select(utc_date("order_date").alias(DAY)).union(before.select(utc_date("order_date")))
    if table_exists(spark, due):
        days = days.union(spark.table(due))
    touched = [r[0] for r in days.distinct().collect()]
    if not touched:
        return
    rewrite_table(spark, due, spark.createDataFrame([(d,) for d in touched], f"{DAY} date"), root)
    merge_by_range(spark, silver, newest, key, spec.range_width, lambda stored, rows: scd1_merge(stored, rows, [key]), root)
    orders = spark.table(silver).drop(KEY_RANGE).where(utc_date("order_date").isin(touched))
    replace_parts(spark, gold, daily_totals(orders, run_time), DAY, touched, root)
    rewrite_table(spark, due, spark.table(due).limit(0), root)
