"""Tables stored in parts, of which a change rewrites only those that it touches.

A part is a partition of the catalog table with a folder of its own.  New rows of a part go to a fresh folder, and
then the partition is pointed at it.  Files of other parts stay as they are, and a run that stops before the last
part is pointed to can simply be repeated.  One writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.catalog import quote_name, table_exists

#: Partition column of tables stored in key ranges.
KEY_RANGE = "key_range"


def key_range(key: str, width: int) -> Column:
    """The number of the range of ``width`` consecutive keys that holds a whole-number key; null keys share one."""
    return F.coalesce(F.floor(F.col(key) / F.lit(width)), F.lit(-1)).cast("bigint")


def _write_parts(df: DataFrame, name: str, part: str, root: str) -> tuple[str, list[str]]:
    """Write rows into one folder per part; returns the folder above them and the parts that have rows."""
    path = f"{root.rstrip('/')}/{name.replace('.', '/')}/v-{uuid.uuid4().hex[:12]}"
    df.hint("rebalance", part).write.partitionBy(part).parquet(path)
    rows = df.sparkSession.read.schema(df.schema).parquet(path).select(F.col(part).cast("string")).distinct().collect()
    return path, [r[0] for r in rows]


def store_in_parts(spark: SparkSession, name: str, df: DataFrame, part: str, root: str) -> None:
    """Make ``df`` the content of table ``name``, with one part for each value of its column ``part`` (never null).

    ``df`` may read the table itself.
    """
    path, _ = _write_parts(df, name, part, root)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    spark.sql(f"DROP TABLE IF EXISTS {quote_name(name)}")
    spark.sql(f"CREATE TABLE {quote_name(name)} ({columns}) USING parquet PARTITIONED BY (`{part}`) LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {quote_name(name)} RECOVER PARTITIONS")


def replace_parts(spark: SparkSession, name: str, df: DataFrame, part: str, touched: Iterable[object], root: str) -> None:
    """Replace the ``touched`` parts of a table by the rows of ``df``, which lie in these parts only.

    A touched part without rows is removed.  ``df`` may read the table itself.
    """
    path, filled = _write_parts(df, name, part, root)
    known = {r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {quote_name(name)}").collect()}
    table = f"ALTER TABLE {quote_name(name)}"
    for value in filled:
        at, to = f"PARTITION (`{part}` = '{value}')", f"LOCATION '{path}/{part}={value}'"
        spark.sql(f"{table} {at} SET {to}" if value in known else f"{table} ADD {at} {to}")
    for value in {str(t) for t in touched} & known - set(filled):
        spark.sql(f"{table} DROP PARTITION (`{part}` = '{value}')")
    spark.catalog.refreshTable(name)


def merge_by_range(spark: SparkSession, name: str, source: DataFrame, key: str, width: int,
                   merge: Callable[[DataFrame, DataFrame], DataFrame], root: str) -> None:
    """Merge ``source`` into a table that is stored in ranges of ``width`` keys, and rewrite only the ranges it touches.

    ``merge(stored rows, source)`` gives the new rows; rows of one key must not depend on other keys.  A table that
    is new, or not stored in ranges yet, is written whole once.  Only the numbers of the touched ranges reach the
    driver.
    """
    place = key_range(key, width)
    stored = spark.table(name) if table_exists(spark, name) else source.limit(0)
    if KEY_RANGE not in stored.columns:
        store_in_parts(spark, name, merge(stored, source).withColumn(KEY_RANGE, place), KEY_RANGE, root)
        return
    touched = [r[0] for r in source.select(place.alias(KEY_RANGE)).distinct().collect()]
    if touched:
        new = merge(stored.where(F.col(KEY_RANGE).isin(touched)).drop(KEY_RANGE), source).withColumn(KEY_RANGE, place)
        replace_parts(spark, name, new, KEY_RANGE, touched, root)
