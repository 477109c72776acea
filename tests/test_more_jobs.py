"""Jobs whose results leave something open, and rules of single jobs on small tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.operators.windows import visits
from quarry.plans import purchases, sales_orders
from tests.bags import duck, spark_bag, sql_bag


def test_order_amounts_due(spark, sf01):
    due = sales_orders.order_amounts_due(spark, sf01)
    assert spark_bag(due.drop("fingerprint")) == sql_bag(duck(sf01), sales_orders.ORDER_AMOUNTS_DUE_SQL)[1]
    assert due.select("fingerprint").distinct().count() > 0.999 * due.count()


def test_order_amounts_due_tell_null_from_zero(spark, tmp_path):
    rows = [(1, None, 0.1), (2, 0.0, 0.0), (3, 10.0, 0.05), (3, 1.5, 0.0), (4, 5.0, 1.5), (None, 1.0, 0.0)]
    spark.createDataFrame(rows, "l_orderkey bigint, l_extendedprice double, l_discount double").write.parquet(f"{tmp_path}/lineitem.parquet")
    got = {r[0]: r for r in sales_orders.order_amounts_due(spark, str(tmp_path)).collect()}
    assert {k: r.amount_due for k, r in got.items()} == {1: None, 2: 0, 3: 12, 4: 0, None: 1}
    assert len({r.fingerprint for r in got.values()}) == 5


@pytest.mark.parametrize("parts", [1, 2, 7])
def test_rebalanced_parts_are_even(spark, sf01, parts):
    got = purchases.rebalance_purchase_events(spark, sf01, parts).orderBy("part").collect()
    total = purchases.purchases(spark, sf01).count()
    assert [r.part for r in got] == list(range(parts)) and sum(r.row_count for r in got) == total
    assert all(abs(r.row_count - total / parts) <= 0.05 * total / parts + 10 for r in got)


def test_batch_ids_must_be_new(spark, sf01):
    for taken in (3, None):
        with pytest.raises(ValueError):
            sales_orders.register_load_batch(spark, sf01, (taken, "t", "b", "s", "FullLoad", None))


def test_a_pause_as_long_as_allowed_does_not_end_a_visit(spark):
    start = dt.datetime(2025, 1, 1, 23, 45, tzinfo=dt.timezone.utc)
    seconds = [0, 1800, 1800, 3600, 5401, 20000]
    rows = spark.createDataFrame([("a", start + dt.timedelta(seconds=s), 1) for s in seconds], "ip string, at timestamp, n int")
    got = visits(rows, "ip", "at", 1800, ["n"]).select((F.unix_seconds("visit_start") - int(start.timestamp())).alias("s"), "n")
    assert sorted(map(tuple, got.collect())) == [(0, 4), (5401, 1), (20000, 1)]
