"""Aggregates that need more than one built-in call: exact money sums, group statistics attached to
rows, conditional pivots and top-k with ties.

All of them aggregate with partial (map-side) aggregation first, so a key that holds a large share
of the rows never lands whole on one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.workspace import checkpoint_root

MONEY = "decimal(38,10)"
"""Exact type for money sums: doubles are cast to it before adding, so the sum does not depend on order."""


def exact_sum(col: Column | str) -> Column:
    """Sum of a double column computed in decimal arithmetic; null when every value is null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(MONEY))


def spend_per_user(df: DataFrame, user: str = "user_id", price: str = "price") -> DataFrame:
    """Total price per user, summed exactly and rounded half away from zero to a whole number."""
    return df.groupBy(user).agg(F.round(exact_sum(price), 0).cast("double").alias("total_amount"))


def group_revenue(df: DataFrame, keys: Sequence[str], quantity: str = "quantity", price: str = "price",
                  name: str = "revenue", zero_when_empty: bool = False) -> DataFrame:
    """Sum of ``quantity * price`` per group; rows with a null factor add nothing."""
    s = exact_sum(F.col(quantity) * F.col(price))
    if zero_when_empty:
        s = F.coalesce(s, F.lit(0))
    return df.groupBy(*keys).agg(s.cast("double").alias(name))


def count_by_value(df: DataFrame, keys: Sequence[str], column: str, values: Sequence[str]) -> DataFrame:
    """One row per group with one count column per listed value of ``column`` (0 when absent)."""
    return df.groupBy(*keys).agg(*[F.count_if(F.col(column) == F.lit(v)).alias(v) for v in values])


def pivot(df: DataFrame, keys: Sequence[str], column: str, values: Sequence[object], agg: Column) -> DataFrame:
    """Rows to columns: one output column per listed value of ``column``, holding ``agg`` over its rows.

    Listing the values avoids the extra job Spark would run to discover them.
    """
    return df.groupBy(*keys).pivot(column, list(values)).agg(agg)


def attach_group_stats(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Add per-group aggregates to every row; null keys form their own group.

    The statistics are computed once with a partially aggregated ``groupBy`` and checkpointed, then joined
    back null-safely.  Spark picks the join by the size of the statistics; where it shuffles, adaptive
    execution splits a hot group.
    """
    checkpoint_root(df.sparkSession)
    stats = df.groupBy(*keys).agg(*aggs).checkpoint(eager=True)
    renamed = stats.select(*[F.col(k).alias(f"_g_{k}") for k in keys],
                           *[c for c in stats.columns if c not in keys])
    cond = None
    for k in keys:
        e = F.col(k).eqNullSafe(F.col(f"_g_{k}"))
        cond = e if cond is None else cond & e
    return df.join(renamed, cond, "left").drop(*[f"_g_{k}" for k in keys])


def label_extremes(df: DataFrame, keys: Sequence[str], column: str, name: str = "category",
                   high: str = "Highest Salary", low: str = "lower Salary") -> DataFrame:
    """Label rows equal to their group's maximum (wins ties), else minimum, else null."""
    out = attach_group_stats(df, keys, [F.max(column).alias("_max"), F.min(column).alias("_min")])
    label = (F.when(F.col(column) == F.col("_max"), F.lit(high))
             .when(F.col(column) == F.col("_min"), F.lit(low)))
    return out.withColumn(name, label).drop("_max", "_min")


def high_water_mark(df: DataFrame, column: str, name: str = "hwm") -> DataFrame:
    """One row: the maximum of ``column`` ignoring nulls (null for no value)."""
    return df.agg(F.max(column).alias(name))


def top_with_ties(df: DataFrame, column: str, k: int = 1, descending: bool = True,
                  rank_name: str = "rnk") -> DataFrame:
    """Rows whose rank by ``column`` is at most ``k``, all rows tied at the cut kept.

    rank = 1 + number of rows with a strictly better value.  Distinct values are counted with a
    partially aggregated ``groupBy``; only the best ``k`` distinct values can have rank <= k, so the
    ranked value list has at most ``k`` rows and is broadcast back to the data.  Null values are not ranked.
    """
    order = F.col(column).desc() if descending else F.col(column).asc()
    hist = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    best = hist.orderBy(order).limit(k)
    w = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (best.withColumn(rank_name, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int"))
              .where(F.col(rank_name) <= k).drop("_n"))
    return df.join(F.broadcast(ranked), column, "inner")
