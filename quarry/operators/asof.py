"""Point-in-time joins: every row meets the row of another table that was the latest at its own time."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.dates import utc_date


def days_of(time: Column) -> Column:
    """The UTC day of a timestamp."""
    return utc_date(time)


def join_as_of(left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: str, right_time: str,
               span: Callable[[Column], Column], prefer: Sequence[str] = ()) -> DataFrame:
    """All rows of ``left``, each with the columns of the latest row of ``right`` that has equal keys and is not later.

    Times can be of any type that sorts.  Of rows with the same time, the greatest values of ``prefer`` count (null
    least).  A left row with a null key or time, or without such a right row, gets nulls.  Apart from the keys, the
    tables share no column names.

    ``span`` maps times to spans in ascending order, such as days.  Each key and span is searched by itself, so that a
    key with very many rows is spread over tasks; the latest row of the spans before is added from a table with one
    row per key and span.
    """
    order = F.struct(F.col(right_time), *prefer)
    with_keys = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    found = [c for c in right.columns if c not in keys]
    l = left.select(*keys, F.col(left_time).alias("_time"), F.struct(*left.columns).alias("_left"))
    r = (right.where(with_keys & F.col(right_time).isNotNull())
         .select(*keys, F.col(right_time).alias("_time"), F.struct(order.alias("order"), F.struct(*found).alias("row")).alias("_right")))
    searched = with_keys & F.col("_time").isNotNull()
    rows = (l.where(searched).unionByName(r, allowMissingColumns=True).withColumn("_span", span(F.col("_time"))))

    here = Window.partitionBy(*keys, "_span").orderBy("_time", F.col("_left").isNotNull(), "_right.order").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*keys).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    latest = (rows.groupBy(*keys, "_span").agg(F.max_by("_right.row", "_right.order").alias("_latest"))
              .withColumn("_before", F.last("_latest", ignorenulls=True).over(before)).drop("_latest"))
    matched = (rows.withColumn("_here", F.last("_right.row", ignorenulls=True).over(here)).where("_left IS NOT NULL")
               .join(latest, [*keys, "_span"], "left")
               .select("_left", F.coalesce("_here", "_before").alias("_found")))
    rest = l.where(~searched).select("_left")
    return matched.unionByName(rest, allowMissingColumns=True).select("_left.*", *[F.col(f"_found.{c}").alias(c) for c in found])
