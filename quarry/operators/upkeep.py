"""Table upkeep as ordinary Spark jobs: schema evolution and enforcement, compaction, two-column
clustering, repartitioning and shared cached projections."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def append_evolving(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Bag union by column name that accepts new columns: the existing columns first, then the added
    ones; rows lacking a column read null.  Shared columns must have compatible types."""
    return existing.unionByName(new, allowMissingColumns=True)


class SchemaMismatch(ValueError):
    """The input does not match the declared schema (an unexpected column or another type)."""


def check_schema(df: DataFrame, declared: StructType) -> None:
    """Raise ``SchemaMismatch`` when ``df`` has a column the declaration lacks, misses one, or differs in type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    want = {f.name: f.dataType for f in declared.fields}
    extra = sorted(set(have) - set(want))
    missing = sorted(set(want) - set(have))
    wrong = sorted(n for n in set(have) & set(want) if have[n] != want[n])
    if extra or missing or wrong:
        raise SchemaMismatch(f"unexpected columns {extra}, missing columns {missing}, other types {wrong}")


def enforce_schema(df: DataFrame, declared: StructType, required: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Check ``df`` against ``declared`` and split it into (accepted, quarantined) rows.

    A schema mismatch raises before anything is computed; rows with a null in a required field are
    quarantined unchanged.
    """
    check_schema(df, declared)
    ordered = df.select(*[f.name for f in declared.fields])
    ok = F.lit(True)
    for r in required:
        ok = ok & F.col(r).isNotNull()
    return ordered.where(ok), ordered.where(~ok)


def compact(df: DataFrame, target: str, files: int) -> None:
    """Rewrite a table as at most ``files`` files.

    Whole input files are joined without a shuffle, so a task reads no more than the compressed columns of its share.
    """
    df.coalesce(files).write.mode("errorifexists").parquet(target)


def rebalance(df: DataFrame, n: int, shuffle: bool = True) -> DataFrame:
    """Change the partition count: a full shuffle (``repartition``) or a merge of partitions (``coalesce``)."""
    return df.repartition(n) if shuffle else df.coalesce(n)


def rows_per_partition(df: DataFrame) -> DataFrame:
    """Rows in each partition, as a small table."""
    return df.groupBy(F.spark_partition_id().alias("partition")).count()


def _bucket(col: Column, bounds: list[float]) -> Column:
    """Index of the quantile bucket a value falls in (the number of boundaries at or below it).

    Written as a balanced tree of comparisons (a binary search over the sorted boundaries), so each row
    costs log2(len(bounds)) generated comparisons.
    """
    def search(lo: int, hi: int) -> Column:
        # bounds[lo:hi] are undecided; every boundary before lo is <= col
        if lo >= hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(col < F.lit(bounds[mid]), search(lo, mid)).otherwise(search(mid + 1, hi))

    return search(0, len(bounds))


def interleave_bits(a: Column, b: Column, bits: int) -> Column:
    """Morton (Z-order) code of two non-negative ints of ``bits`` bits each."""
    out = F.lit(0).cast("long")
    for i in range(bits):
        out = out.bitwiseOR(F.shiftleft(F.shiftright(a, i).bitwiseAND(1).cast("long"), 2 * i))
        out = out.bitwiseOR(F.shiftleft(F.shiftright(b, i).bitwiseAND(1).cast("long"), 2 * i + 1))
    return out


def zorder_buckets(df: DataFrame, columns: Sequence[str], bits: int = 8, rel_error: float = 0.005) -> DataFrame:
    """Add ``_za`` and ``_zb``: the quantile bucket (0 .. 2**bits) of each of two columns.

    Boundaries come from ``approxQuantile`` (one pass; a bounded list of ``2**bits`` values per column
    reaches the driver), so skewed value ranges still spread evenly; nulls go to bucket 0.
    """
    if len(columns) != 2:
        raise ValueError("Z-ordering takes exactly two columns")
    probs = [i / (2 ** bits) for i in range(1, 2 ** bits)]
    bounds = df.approxQuantile(list(columns), probs, rel_error)
    return (df.withColumn("_za", F.coalesce(_bucket(F.col(columns[0]), sorted(set(bounds[0]))), F.lit(0)))
              .withColumn("_zb", F.coalesce(_bucket(F.col(columns[1]), sorted(set(bounds[1]))), F.lit(0))))


def zorder_write(df: DataFrame, columns: Sequence[str], target: str, files: int, bits: int = 8) -> None:
    """Write ``files`` files clustered on two columns: each column is mapped to its quantile bucket, the
    two bucket numbers are bit-interleaved into a Z-order key, and the rows are range-partitioned on the
    key and sorted inside each file."""
    keyed = zorder_buckets(df, columns, bits)
    keyed = keyed.withColumn("_z", interleave_bits(F.col("_za"), F.col("_zb"), bits + 1)).drop("_za", "_zb")
    (keyed.repartitionByRange(files, "_z").sortWithinPartitions("_z").drop("_z")
     .write.mode("errorifexists").parquet(target))


def file_stats(df_with_files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per data file, the row count and the min and max of ``columns`` (read from the file metadata column)."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return df_with_files.groupBy(F.col("_metadata.file_path").alias("file")).agg(*aggs)


def reuse_cached(df: DataFrame, queries: Mapping[str, Callable[[DataFrame], DataFrame]],
                 level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> dict[str, DataFrame]:
    """Run several queries over one cached projection, then release it.

    Each result is checkpointed to the session's checkpoint folder before the cache is released, so
    the returned DataFrames neither recompute the projection nor depend on the released cache.
    """
    shared = df.persist(level)
    try:
        return {name: q(shared).checkpoint(eager=True) for name, q in queries.items()}
    finally:
        shared.unpersist()
