"""Window analytics: keyed rankings, series movement labels, top-N per key and company-wide ranking.

Unpartitioned windows run on a single task in Spark.  ``global_position`` and ``global_ranks`` give
the same numbers as ``row_number``/``rank``/``dense_rank`` over the whole table while keeping the
work spread out: the rows are range-partitioned on the sort key, numbered inside each partition, and
shifted by the row counts of the preceding partitions (one small row per partition).  These two
functions run a job when called (they checkpoint the numbered rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.dates import utc_hour
from quarry.workspace import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def global_position(df: DataFrame, order: Sequence[Column], name: str = "pos",
                    partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in the total ``order`` (``row_number`` without a single task).

    Rows equal in every ordering column are interchangeable and may take their positions in any order.
    """
    spark = df.sparkSession
    # Without an explicit count, adaptive execution sizes the range partitions (it only merges adjacent
    # ones, which keeps them in order); give ``partitions`` to fix the count instead.
    ranged = (df.repartitionByRange(*order) if partitions is None else df.repartitionByRange(partitions, *order))
    ranged = (ranged.sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright("_mid", _LOCAL_BITS)))
    # The numbered rows are checkpointed (reliably, to the checkpoint folder) before they are read twice:
    # a range exchange samples its input anew each time it is planned, and two exchanges with different
    # boundaries would disagree on which partition holds a row.
    checkpoint_root(spark)
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_part"), _LOCAL_BITS)
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_off") + local + 1).cast("int"))
            .drop("_mid", "_part", "_off"))


def global_ranks(df: DataFrame, value: str, tiebreak: Sequence[str], descending: bool = True,
                 rank: str = "rnk", dense: str = "drank", number: str = "rownum") -> DataFrame:
    """rank, dense_rank and row_number over the whole table, ordered by ``value`` then ``tiebreak``.

    row_number comes from ``global_position``; rank is the smallest row number of each value; dense
    rank is the position among distinct values.
    """
    vcol = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_first()
    numbered = global_position(df, [vcol, *[F.col(c).asc_nulls_first() for c in tiebreak]], number)
    per_value = numbered.groupBy(value).agg(F.min(number).alias(rank))
    vcol2 = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_first()
    per_value = global_position(per_value, [vcol2], dense).withColumnRenamed(value, "_v")
    return numbered.join(per_value, F.col(value).eqNullSafe(F.col("_v")), "inner").drop("_v")


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "rnk",
                how: str = "rank") -> DataFrame:
    """rank / dense_rank / row_number within each key (null keys form one group)."""
    fn = {"rank": F.rank, "dense_rank": F.dense_rank, "row_number": F.row_number}[how]
    return df.withColumn(name, fn().over(Window.partitionBy(*keys).orderBy(*order)))


def top_n_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, name: str = "pos",
                  how: str = "row_number") -> DataFrame:
    """The first ``n`` rows of each key by ``order`` (``how='rank'`` keeps ties at the cut).

    The filter sits right above the window, so Spark plans a group limit that trims each map task's
    rows before the shuffle; a key holding a large share of the rows sends only its top rows.
    """
    return rank_within(df, keys, order, name, how).where(F.col(name) <= n)


def first_rows(df: DataFrame, n: int, order: Sequence[Column], name: str = "pos") -> DataFrame:
    """The first ``n`` rows of the whole table in ``order``, numbered 1..n (a distributed top-k)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def movement_label(price: Column, ref: Column) -> Column:
    """'0' when either side is null or they are equal; else the truncated absolute difference + up/down."""
    diff = F.abs(price - ref).cast("long").cast("string")
    return (F.when(price.isNull() | ref.isNull() | (price == ref), F.lit("0"))
            .when(price > ref, F.concat(diff, F.lit("up")))
            .otherwise(F.concat(diff, F.lit("down"))))


def reduce_daily(df: DataFrame, keys: Sequence[str], day: str, value: str) -> DataFrame:
    """One row per (keys, day): exact repeats count once; differing values keep the greatest (null least)."""
    return df.groupBy(*keys, day).agg(F.max(value).alias(value))


def series_window(keys: Sequence[str], day: str) -> Window:
    """Window over one series ordered by day."""
    return Window.partitionBy(*keys).orderBy(F.col(day).asc())


def shift_in_series(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str,
                    step: int = -1) -> DataFrame:
    """``lag`` (``step=-1``) or ``lead`` (``step=1``) of ``value`` within each series."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(o).asc_nulls_first() for o in order])
    fn = F.lag if step == -1 else F.lead
    return df.withColumn(name, fn(value, 1).over(w))


def step_change(df: DataFrame, keys: Sequence[str], day: str, value: str,
                prev: str = "previous_price", label: str = "day_change") -> DataFrame:
    """Previous row's value in each series and the movement label against it."""
    out = shift_in_series(df, keys, [day], value, prev, -1)
    return out.select(*df.columns, prev).withColumn(label, movement_label(F.col(value), F.col(prev)))


def change_since_start(df: DataFrame, keys: Sequence[str], day: str, value: str,
                       start: str = "starting_price", label: str = "since_start") -> DataFrame:
    """First value of each series (even when null) and the movement label against it."""
    out = df.withColumn(start, F.first(value, ignorenulls=False).over(series_window(keys, day)))
    return out.select(*df.columns, start).withColumn(label, movement_label(F.col(value), F.col(start)))


def earlier_value(df: DataFrame, keys: Sequence[str], day: str, value: str, name: str = "earlier_price") -> DataFrame:
    """With the series ordered by day descending, the next row's value: the nearest earlier day's value."""
    return shift_in_series(df, keys, [day], value, name, -1).select(*df.columns, name)


def visits(df: DataFrame, key: str, time: str, pause_seconds: int, totals: Sequence[str]) -> DataFrame:
    """Runs of a key's rows without a pause longer than ``pause_seconds``: key, visit_start, visit_end and the sum
    of each column of ``totals``.

    Rows are joined into visits within each hour first, and those of neighbouring hours then grow together, so
    a key with a large share of all rows is spread over many tasks.
    """
    def merge(parts: DataFrame, within: list[str]) -> DataFrame:
        order = Window.partitionBy(*within).orderBy("visit_start", "visit_end")
        pause = F.unix_micros("visit_start") - F.unix_micros(F.lag("visit_end").over(order))
        numbered = (parts.withColumn("opens", F.when(pause <= pause_seconds * 1_000_000, 0).otherwise(1))
                    .withColumn("visit", F.sum("opens").over(order)))
        return (numbered.groupBy(*within, "visit")
                .agg(F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"), *[F.sum(c).alias(c) for c in totals])
                .drop("visit"))

    rows = df.select(key, F.col(time).alias("visit_start"), F.col(time).alias("visit_end"), *totals, utc_hour(time).alias("hour"))
    return merge(merge(rows, [key, "hour"]), [key])
