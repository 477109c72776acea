"""Operators on small rows built here, and laws checked on the project's tables."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.functions.dates import as_timestamp_literal
from quarry.operators.aggregates import top_with_ties
from quarry.operators.changes import changed_rows, new_keys, scd1_merge, scd2_merge_history, scd2_merge_keep
from quarry.operators.joins import salted_join
from quarry.operators.windows import global_position, global_ranks
from tests.bags import spark_bag

HIST_DDL = ("employee_id bigint, name string, salary bigint, designation string, city string, "
            "active_status string, start_date timestamp, end_date timestamp")
OPEN = dt.datetime(9999, 12, 31)
T = [dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1), dt.datetime(2025, 1, 1)]
BUS = ["name", "salary", "designation", "city"]


def hist(spark, rows):
    return spark.createDataFrame(rows, HIST_DDL)


def src(spark, rows):
    return spark.createDataFrame(rows, "employee_id bigint, name string, salary bigint, designation string, city string")


def test_scd2_keep_two_and_a_b_a(spark):
    h = hist(spark, [(100, "A", 1, "d", "c", "N", T[0], T[1]), (100, "B", 2, "d", "c", "Y", T[1], OPEN),
                     (101, "C", 3, "d", "c", "Y", T[0], OPEN), (102, "D", 4, "d", None, "Y", T[0], OPEN)])
    s = src(spark, [(100, "A", 1, "d", "c"), (101, "C2", 3, "d", "c"), (102, "D", 4, "d", None), (103, "E", 5, "d", "c")])
    out = scd2_merge_keep(h, s, "employee_id", BUS, as_timestamp_literal(T[2])).collect()
    by = {(r.employee_id, r.start_date): r for r in out}
    # 100 goes back to A: matches a closed version, nothing is added
    assert {k for k in by if k[0] == 100} == {(100, T[0]), (100, T[1])}
    assert by[(101, T[2])].active_status == "Y" and by[(101, T[0])].active_status == "N"
    assert by[(101, T[0])].end_date == T[2]
    assert (102, T[2]) not in by and by[(103, T[2])].end_date == OPEN


def test_scd2_full_history_laws(spark):
    h = hist(spark, [(100, "A", 1, "d", "c", "N", T[0], T[1]), (100, "B", 2, "d", "c", "Y", T[1], OPEN),
                     (101, "C", 3, "d", "c", "Y", T[0], OPEN), (101, "C", 3, "d", "c", "Y", T[1], OPEN)])
    s = src(spark, [(100, "A", 1, "d", "c"), (101, "C", 3, "d", "c"), (104, None, None, None, None)])
    out = scd2_merge_history(h, s, "employee_id", BUS, as_timestamp_literal(T[2]))
    rows = out.collect()
    assert len([r for r in rows if r.employee_id == 100]) == 3  # A -> B -> A creates a version
    for k in (100, 101, 104):
        mine = sorted((r for r in rows if r.employee_id == k), key=lambda r: r.start_date)
        assert [r.active_status for r in mine].count("Y") == 1 and mine[-1].active_status == "Y"
        for a, b in zip(mine, mine[1:]):
            assert a.end_date == b.start_date
    again = scd2_merge_history(out, s, "employee_id", BUS, as_timestamp_literal(dt.datetime(2025, 2, 1)))
    assert again.count() == out.count()


def test_change_detection(spark):
    t = src(spark, [(1, "a", None, "x", "c"), (2, "b", 10, "y", "c"), (3, "c", 20, "z", "c")])
    s = src(spark, [(1, None, None, "x", "c"), (2, "b", 10, "y", "c"), (3, "c", 21, "z", "c"), (4, "d", 1, "w", "c"),
                    (None, "n", 1, "w", "c")])
    assert sorted((r.employee_id or 0) for r in new_keys(s, t, ["employee_id"]).collect()) == [0, 4]
    changed = sorted((r.employee_id or 0) for r in changed_rows(s, t, ["employee_id", *BUS]).collect())
    assert changed == [0, 1, 3, 4]
    # (a, null) and (null, a) share a null-skipping hash but are different rows
    a = spark.createDataFrame([("a", None)], "x string, y string")
    b = spark.createDataFrame([(None, "a")], "x string, y string")
    assert changed_rows(a, b, ["x", "y"]).count() == 1


def test_scd1_idempotent(spark):
    t = src(spark, [(1, "a", 1, "x", "c"), (2, "b", 2, "y", "c")])
    s = src(spark, [(2, "B", None, "y", "c"), (3, "c", 3, "z", "c")])
    once = scd1_merge(t, s, ["employee_id"])
    assert spark_bag(once) == spark_bag(src(spark, [(1, "a", 1, "x", "c"), (2, "B", None, "y", "c"), (3, "c", 3, "z", "c")]))
    assert spark_bag(scd1_merge(once, s, ["employee_id"])) == spark_bag(once)


def test_salted_equals_plain(spark, sf01):
    ev = spark.read.parquet(f"{sf01}/purchase_events.parquet").select("user_id", "price")
    people = spark.read.parquet(f"{sf01}/identity_records.parquet").select("record_id", "age")
    plain = ev.join(people, ev.user_id == people.record_id)
    assert spark_bag(salted_join(ev, people, ["user_id"], ["record_id"])) == spark_bag(plain)
    left = salted_join(ev, people, ["user_id"], ["record_id"], how="left")
    assert spark_bag(left) == spark_bag(ev.join(people, ev.user_id == people.record_id, "left"))


def test_global_ranks_equal_window(spark, sf01):
    df = spark.read.parquet(f"{sf01}/purchase_events.parquet").select("user_id", "product_id", "event_time", "price")
    got = global_ranks(df, "price", ["user_id", "product_id", "event_time"], rank="r", dense="d", number="n")
    w = Window.orderBy(F.col("price").desc_nulls_last())
    want = df.select("*", F.rank().over(w).alias("r"), F.dense_rank().over(w).alias("d"))
    assert sorted((r.r, r.d) for r in got.collect()) == sorted((r.r, r.d) for r in want.collect())
    pos = [r.n for r in got.collect()]
    assert sorted(pos) == list(range(1, df.count() + 1))
    g = global_position(df, [F.col("event_time").asc(), F.col("product_id").asc()], "p")
    assert sorted(r.p for r in g.collect()) == list(range(1, df.count() + 1))


def test_top_with_ties(spark):
    df = spark.createDataFrame([("a", 5), ("b", 5), ("c", 3), ("d", 2), ("e", None)], "k string, v int")
    assert sorted((r.k, r.rnk) for r in top_with_ties(df, "v", 1).collect()) == [("a", 1), ("b", 1)]
    assert sorted((r.k, r.rnk) for r in top_with_ties(df, "v", 3).collect()) == [("a", 1), ("b", 1), ("c", 3)]


def test_salting_spreads_the_hot_key_over_tasks(spark, sf01):
    ev = spark.read.parquet(f"{sf01}/purchase_events.parquet").select("user_id", "price")
    people = spark.read.parquet(f"{sf01}/identity_records.parquet").select("record_id", "age")
    hot = ev.groupBy("user_id").count().orderBy(F.col("count").desc()).first().user_id
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold",
                                            "spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.shuffle.partitions")}
    # small test data: keep the join a shuffle join with all its partitions, as it is at scale
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        def tasks(df):
            return (df.where(F.col("user_id") == hot).select(F.spark_partition_id().alias("p"))
                    .distinct().count())

        plain = ev.join(people, ev.user_id == people.record_id)
        salted = salted_join(ev, people, ["user_id"], ["record_id"])
        assert tasks(plain) == 1
        assert tasks(salted) > 1
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
