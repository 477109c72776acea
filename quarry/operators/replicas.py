"""Finding and repairing the differences between a table and its copy without comparing all rows.

Both sides are summarised by a tree of checksums: one for each small range of keys, and sums of these for larger
ranges.  Only ranges whose checksums differ are followed down, and only their rows are compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.parts import KEY_RANGE, key_range, replace_parts

#: Keys in a range, from the smallest ranges up.
WIDTHS = (100, 10_000, 1_000_000)


def range_checksums(df: DataFrame, key: str, width: int) -> DataFrame:
    """Columns part, n and checksum for each range of ``width`` keys; the order of rows doesn't matter.

    The columns' order does not matter either, but their types do.
    """
    fingerprint = F.xxhash64(*[F.struct(F.col(c).isNull(), c) for c in sorted(df.columns)]).cast("decimal(20, 0)")
    return df.groupBy(key_range(key, width).alias("part")).agg(F.count("*").alias("n"), F.sum(fingerprint).alias("checksum"))


def differing_ranges(left: DataFrame, right: DataFrame, widths: Sequence[int] = WIDTHS) -> DataFrame:
    """The smallest ranges (column part) in which two tables of checksums differ, found from the largest ranges down."""
    found = None
    for width in sorted(widths, reverse=True):
        up = F.floor(F.col("part") / F.lit(width // widths[0])).cast("bigint")
        sides = []
        for side in (left, right):
            if found is not None:
                side = side.join(found, F.floor(side["part"] / F.lit(above // widths[0])).cast("bigint") == found["wide"], "left_semi")
            sides.append(side.groupBy(up.alias("wide")).agg(F.sum("n").alias("n"), F.sum("checksum").alias("checksum")))
        a, b = sides
        found = (a.alias("a").join(b.alias("b"), "wide", "full")
                 .where(~(F.col("a.n").eqNullSafe(F.col("b.n")) & F.col("a.checksum").eqNullSafe(F.col("b.checksum")))).select("wide"))
        above = width
    return found.withColumnRenamed("wide", "part")


def differences(source: DataFrame, replica: DataFrame, key: str, widths: Sequence[int] = WIDTHS) -> DataFrame:
    """Rows key, difference, source_row and replica_row (structs) for every key on which the two tables differ.

    ``difference`` is missing (only the source has the key), extra (only the replica has it) or changed.  Keys are
    unique and not null on both sides, and both have the same columns.
    """
    columns = sorted(source.columns)
    sums = [range_checksums(df.select(*columns), key, widths[0]).checkpoint() for df in (source, replica)]
    ranges = differing_ranges(*sums, widths).checkpoint()

    def rows(df: DataFrame, name: str) -> DataFrame:
        return (df.withColumn("part", key_range(key, widths[0])).join(ranges, "part", "left_semi")
                .select(key, F.struct(*columns).alias(name)))

    both = rows(source, "source_row").join(rows(replica, "replica_row"), key, "full")
    return both.where(~F.col("source_row").eqNullSafe(F.col("replica_row"))).select(
        key, F.when(F.col("replica_row").isNull(), "missing").when(F.col("source_row").isNull(), "extra").otherwise("changed").alias("difference"),
        "source_row", "replica_row")


def repair_replica(spark: SparkSession, source: DataFrame, replica: str, key: str, root: str, range_width: int = 1_000_000,
                   widths: Sequence[int] = WIDTHS) -> DataFrame:
    """Make the replica equal to the source and return the differences there were.

    The replica is a table stored in ranges of ``range_width`` keys (see ``quarry.sources.parts``).  Differing rows alone are taken from the source, and ranges of
    the replica without differences are not written.
    """
    stored = spark.table(replica)
    found = differences(source, stored.drop(KEY_RANGE), key, widths).checkpoint()
    place = key_range(key, range_width)
    touched = [r[0] for r in found.select(place).distinct().collect()]
    if touched:
        kept = stored.where(F.col(KEY_RANGE).isin(touched)).drop(KEY_RANGE).join(found, key, "left_anti")
        new = kept.unionByName(found.where("source_row IS NOT NULL").select("source_row.*"))
        replace_parts(spark, replica, new.select(*stored.drop(KEY_RANGE).columns).withColumn(KEY_RANGE, place), KEY_RANGE, touched, root)
    return found
