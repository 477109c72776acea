"""Physical plans: filters reach the scan, projections prune columns, joins use the intended strategy,
top-N per key trims rows before the shuffle."""

from pyspark.sql import functions as F

from quarry.operators.windows import top_n_per_key
from quarry.plans import employees as E
from quarry.plans import purchases as U
from quarry.plans import sales_orders as S


def formatted(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_equality_filter_pushed_into_scan(spark, sf01):
    p = formatted(S.pushdown_scan_orders(spark, sf01))
    assert "PushedFilters: [IsNotNull(customer_id), EqualTo(customer_id,999999999999)]" in p


def test_mark_filter_pushed_into_scan(spark, sf01):
    p = formatted(S.extract_since_mark(spark, sf01))
    assert "GreaterThan(modified_date," in p


def test_projection_prunes_columns(spark, sf01):
    p = formatted(U.spend_per_user(spark, sf01))
    assert "ReadSchema: struct<price:double,user_id:bigint>" in p
    assert "partial_sum" in p


def test_join_strategies(spark, sf01):
    assert "BroadcastHashJoin" in formatted(E.feed_department_broadcast(spark, sf01))
    assert "SortMergeJoin" in formatted(E.feed_salary_changes(spark, sf01))


def test_top_n_uses_group_limit(spark, sf01):
    df = spark.read.parquet(f"{sf01}/purchase_events.parquet")
    p = formatted(top_n_per_key(df, ["user_id"], [F.col("event_time").desc()], 3))
    assert "WindowGroupLimit" in p


def test_first_rows_is_distributed_top_k(spark, sf01):
    assert "TakeOrderedAndProject" in formatted(U.first_purchase_events(spark, sf01))


def test_top_with_ties_ranks_a_bounded_list(spark, sf01):
    from quarry.operators.aggregates import top_with_ties

    df = spark.read.parquet(f"{sf01}/purchase_events.parquet")
    p = formatted(top_with_ties(df.groupBy("user_id").count(), "count", 5))
    assert "TakeOrderedAndProject" in p and "BroadcastHashJoin" in p


def test_shared_projection_is_read_from_cache(spark, sf01):
    from quarry.operators.upkeep import reuse_cached

    df = spark.read.parquet(f"{sf01}/purchase_events.parquet").select("brand", "price")
    plans = {}

    def capture(d):
        plans["p"] = formatted(d.groupBy("brand").count())
        return d.groupBy("brand").count()

    reuse_cached(df, {"q": capture})
    assert "InMemoryTableScan" in plans["p"]
    assert not df.is_cached
