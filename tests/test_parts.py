"""Tables stored in parts: changes leave the files of other parts alone, and stopped runs can be repeated."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators import asof, replicas, totals
from quarry.operators.changes import scd1_merge
from quarry.plans.common import new_run
from quarry.sources.parts import KEY_RANGE, key_range, merge_by_range, store_in_parts
from tests.bags import spark_bag

ORDERS = "sales_order_id bigint, order_date timestamp, customer_id bigint, order_value double, tax_amt double, freight double, modified_date timestamp"
UTC = dt.timezone.utc


def files(table):
    return {(r[0], r[1]) for r in table.select("_metadata.file_path", table.columns[-1]).distinct().collect()}


def test_merge_writes_only_touched_ranges(spark):
    run = new_run(spark, "parts")
    name = run.name("t")

    def merge(rows):
        merge_by_range(spark, name, spark.createDataFrame(rows, "id bigint, v string"), "id", 10, lambda a, b: scd1_merge(a, b, ["id"]), run.root)
        return {r.id: r.v for r in spark.table(name).collect()}

    assert merge([(i, "a") for i in range(45)]) == dict.fromkeys(range(45), "a")
    before = files(spark.table(name))
    got = merge([(12, "b"), (19, "b"), (73, "new"), (None, "x")])
    assert got == {**dict.fromkeys(range(45), "a"), 12: "b", 19: "b", 73: "new", None: "x"}
    after = files(spark.table(name))
    assert {f for f in before if f[1] != 1} == {f for f in after if f[1] in (0, 2, 3, 4)}
    assert not {f for f in before if f[1] == 1} & after
    assert merge([]) == got and files(spark.table(name)) == after


class Stopped(RuntimeError):
    pass


def test_repair_copies_only_what_differs(spark):
    run = new_run(spark, "repair")
    source = spark.range(5000).select("id", (F.col("id") % 7).alias("v"), F.when(F.col("id") % 3 > 0, "x").alias("t"))
    stale = (source.where("id NOT IN (17, 4999)").withColumn("v", F.when(F.col("id") == 1203, -1).otherwise(F.col("v")))
             .withColumn("t", F.when(F.col("id") == 1206, "").otherwise(F.col("t")))
             .unionByName(spark.sql("SELECT 9000L AS id, 1L AS v, null AS t")))
    name = run.name("copy")
    store_in_parts(spark, name, stale.withColumn(KEY_RANGE, key_range("id", 500)), KEY_RANGE, run.root)
    before = files(spark.table(name))
    ranges = replicas.differing_ranges(*(replicas.range_checksums(df.select("id", "t", "v"), "id", 10) for df in (source, stale)), (10, 100, 1000))
    assert sorted(r.part for r in ranges.collect()) == [1, 120, 499, 900]

    found = replicas.repair_replica(spark, source, name, "id", run.root, 500, widths=(10, 100, 1000))
    assert sorted((r.id, r.difference) for r in found.collect()) == [(17, "missing"), (1203, "changed"), (1206, "changed"), (4999, "missing"), (9000, "extra")]
    assert spark_bag(spark.table(name).drop(KEY_RANGE)) == spark_bag(source)
    after = files(spark.table(name))
    assert {f for f in before if f[1] not in (0, 2, 9, 18)} == {f for f in after if f[1] not in (0, 2, 9)}
    assert replicas.repair_replica(spark, source, name, "id", run.root, 500).isEmpty() and files(spark.table(name)) == after


def test_daily_totals_follow_changes(spark):
    run = new_run(spark, "totals")
    gold, silver = run.name("gold"), run.name("silver")

    def rows(*orders):
        return spark.createDataFrame([(i, dt.datetime(2025, 1, day, 5, tzinfo=UTC), 1, v, None, None, dt.datetime(2025, 2, changed, tzinfo=UTC))
                                      for i, day, v, changed in orders], ORDERS)

    def stored():
        return {(r.order_day.day, r.orders, r.order_value, r.refreshed_at.astimezone(UTC).day) for r in spark.table(gold).collect()}

    merge_by_range(spark, silver, rows((1, 1, 0.1, 1), (2, 1, 0.2, 1), (3, 2, 5.0, 1), (4, 3, None, 1)), "sales_order_id", 1000000,
                   lambda a, b: b, run.root)
    totals.create_daily_totals(spark, gold, silver, "2025-02-01 00:00:00", run.root)
    assert stored() == {(1, 2, 0.3, 1), (2, 1, 5.0, 1), (3, 1, None, 1)}
    before = files(spark.table(gold))
    totals.apply_changed_orders(spark, gold, silver, rows((3, 1, 6.0, 2), (5, 9, 1.0, 2), (5, 8, 2.0, 3)), "2025-02-05 00:00:00", run.root)
    expected = {(1, 3, 6.3, 5), (3, 1, None, 1), (8, 1, 2.0, 5)}
    assert stored() == expected
    assert {f for f in before if f[1].day == 3} == {f for f in files(spark.table(gold)) if f[1].day == 3}
    totals.apply_changed_orders(spark, gold, silver, rows((1, 1, 0.1, 1)).limit(0), "2025-02-09 00:00:00", run.root)
    assert stored() == expected


def test_point_in_time_join_equals_a_search(spark):
    pick = random.Random(2)
    # One key holds most rows; times repeat, and some keys and times are null.
    key = [0] * 8 + [1, 2, None]
    left = [(i, pick.choice(key), pick.choice([None, *range(60)])) for i in range(300)] + [(7, 0, 30)] * 2
    right = [(pick.choice(key), pick.choice([None, *range(0, 60, 4)]), pick.choice([None, "a", "b"])) for _ in range(90)]
    got = asof.join_as_of(spark.createDataFrame(left, "n int, k int, t int"), spark.createDataFrame(right, "k int, u int, v string"), ["k"], "t", "u",
                          lambda t: F.floor(t / 10), prefer=["v"])

    def latest(k, t):
        found = [r for r in right if k is not None and r[0] == k and t is not None and r[1] is not None and r[1] <= t]
        return max(found, key=lambda r: (r[1], r[2] or ""), default=(None, None, None))[1:]

    def order(r):
        return [(x is not None, x) if x is not None else (False, 0) for x in r]

    assert sorted(map(tuple, got.collect()), key=lambda r: str(order(r))) == sorted(((n, k, t, *latest(k, t)) for n, k, t in left), key=lambda r: str(order(r)))
