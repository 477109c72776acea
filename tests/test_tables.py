"""Catalog tables, views, SQL functions, upkeep jobs and streaming sinks on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.functions.columns import weight_offer
from quarry.operators.aggregates import pivot
from quarry.operators.upkeep import (SchemaMismatch, enforce_schema, file_stats, rebalance, reuse_cached,
                                     rows_per_partition, zorder_write)
from quarry.plans.common import new_run
from quarry.plans.employees import FEED_SCHEMA
from quarry.sources.catalog import (copy_table, create_table, global_view, insert_values, query_table,
                                    rewrite_table, sql_function)
from tests.bags import spark_bag


def test_create_insert_copy_rewrite(spark):
    run = new_run(spark, "tables")
    t, b = run.name("emp"), run.name("emp_backup")
    create_table(spark, t, "id INT, name STRING, salary INT, hired TIMESTAMP", f"{run.root}/emp")
    create_table(spark, b, "id INT, name STRING, salary INT, hired TIMESTAMP", f"{run.root}/emp_backup")
    # made-up employees for the test
    insert_values(spark, t, [(1, "O'Neil", 10, dt.datetime(2024, 1, 1, 9, 30)), (2, None, None, None)])
    copy_table(spark, t, b)
    assert spark_bag(spark.table(b)) == spark_bag(spark.table(t))
    rewrite_table(spark, t, spark.table(t).where("salary IS NOT NULL"), run.root)
    assert [tuple(r) for r in spark.table(t).collect()] == [(1, "O'Neil", 10, dt.datetime(2024, 1, 1, 9, 30))]
    assert query_table(spark, f"SELECT COUNT(*) AS n FROM {b} WHERE id > :k", {"k": 0}).first().n == 2


def test_global_view_and_sql_function(spark):
    df = spark.createDataFrame([(1, 100), (2, None)], "id int, salary bigint")
    name = global_view(df, "salaries_for_test")
    other = spark.newSession()
    assert other.table(name).count() == 2
    sql_function(spark, "double_it", "x BIGINT", "BIGINT", "x * 2")
    assert [r[0] for r in spark.sql("SELECT double_it(salary) FROM global_temp.salaries_for_test ORDER BY id").collect()] == [200, None]


def test_weight_offer_equals_python_udf(spark):
    def offer(w):
        if w is None:
            return None
        return "10% discount" if 10 < w <= 60 else "50% of insurance"

    udf = F.udf(offer, "string")
    df = spark.createDataFrame([(w,) for w in (None, 10.0, 10.5, 40.0, 60.0, 60.01, -1.0, 0.0)], "w double")
    got = df.select(weight_offer("w").alias("a"), udf("w").alias("b")).collect()
    assert all(r.a == r.b for r in got)


def test_pivot_and_rebalance(spark):
    df = spark.createDataFrame([("A", "x", 1), ("A", "y", 2), ("B", "x", 3), ("B", "x", 4)], "k string, c string, v int")
    got = {r.k: (r.x, r.y) for r in pivot(df, ["k"], "c", ["x", "y"], F.sum("v")).collect()}
    assert got == {"A": (1, 2), "B": (7, None)}
    big = spark.range(0, 1200).toDF("id")
    assert rebalance(big, 2).rdd.getNumPartitions() == 2
    assert rebalance(big, 1, shuffle=False).rdd.getNumPartitions() == 1
    assert rows_per_partition(rebalance(big, 3)).agg(F.sum("count")).first()[0] == 1200


def test_enforce_schema_rejects(spark, sf01):
    feed = spark.read.parquet(f"{sf01}/employee_feed.parquet")
    ok, bad = enforce_schema(feed, FEED_SCHEMA, ["employee_id", "name", "feed_time"])
    assert ok.count() + bad.count() == feed.count()
    with pytest.raises(SchemaMismatch):
        enforce_schema(feed.withColumn("extra", F.lit(1)), FEED_SCHEMA, ["employee_id"])
    with pytest.raises(SchemaMismatch):
        enforce_schema(feed.withColumn("salary", F.col("salary").cast("string")), FEED_SCHEMA, ["employee_id"])


def test_zorder_lets_scans_skip_files(spark, sf01):
    run = new_run(spark, "zorder")
    src = spark.read.parquet(f"{sf01}/purchase_events.parquet")
    zorder_write(src, ["user_id", "product_id"], f"{run.root}/z", 16)
    src.repartition(16).write.parquet(f"{run.root}/plain")

    def files_touched(path, col, value):
        stats = file_stats(spark.read.parquet(path).select(col, "_metadata"), [col])
        return stats.where((F.col(f"min_{col}") <= value) & (F.col(f"max_{col}") >= value)).count()

    uid = src.groupBy("user_id").count().orderBy("count").first().user_id
    pid = src.groupBy("product_id").count().orderBy("count").first().product_id
    assert files_touched(f"{run.root}/z", "user_id", uid) < files_touched(f"{run.root}/plain", "user_id", uid)
    assert files_touched(f"{run.root}/z", "product_id", pid) < files_touched(f"{run.root}/plain", "product_id", pid)


def test_reuse_cached_releases(spark):
    df = spark.range(0, 100).withColumn("g", F.col("id") % 3)
    out = reuse_cached(df, {"a": lambda d: d.groupBy("g").count(), "b": lambda d: d.agg(F.sum("id"))})
    assert out["b"].first()[0] == 4950 and out["a"].count() == 3
    assert not df.is_cached
