"""Join strategies beyond the plain ``DataFrame.join``.

* ``sort_merge_join``: ask for a sort-merge join of two large sides.
* ``salted_join``: spread hot keys of a skewed side over several buckets, replicating only the
  matching rows of the other side per bucket; the result equals the plain join as a bag.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sort_merge_join(left: DataFrame, right: DataFrame, on: str | Sequence[str] | Column,
                    how: str = "inner") -> DataFrame:
    """Join two large sides by sorting both on the key (no replication of either side)."""
    return left.hint("merge").join(right, on, how)


def hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that hold more rows than a shuffle partition gets on average, with ``salts``: how many times more.

    There are fewer of them than shuffle partitions, so they fit in every task.  Null keys are never hot.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    share = df.count() / parts
    return counts.where(F.col("n") > share).select(*keys, F.ceil(F.col("n") / F.lit(share)).cast("int").alias("salts"))


def salted_join(skewed: DataFrame, other: DataFrame, skewed_keys: Sequence[str], other_keys: Sequence[str],
                how: str = "inner") -> DataFrame:
    """Equi-join ``skewed`` to ``other`` with hot keys split into parts of about a shuffle partition's size.

    Rows of a hot key on the skewed side get a salt from their hash; rows of ``other`` with that key are
    replicated once per salt.  Other keys keep salt 0 and are not replicated.  ``how`` is ``inner`` or ``left``
    (skewed side preserved).
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    found = hot_keys(skewed, skewed_keys)
    hot = skewed.sparkSession.createDataFrame(found.collect(), found.schema).toDF(*[f"_hk{i}" for i in range(len(skewed_keys))], "_salts")

    def salts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        same = reduce(and_, [F.col(k) == F.col(f"_hk{i}") for i, k in enumerate(keys)])
        return df.join(F.broadcast(hot), same, "left").withColumn("_salts", F.coalesce("_salts", F.lit(1)))

    row_hash = F.xxhash64(*[F.col(c) for c in skewed.columns])
    left = salts(skewed, skewed_keys).select(*skewed.columns, F.pmod(row_hash, F.col("_salts")).alias("_salt"))
    right = salts(other, other_keys).select(*other.columns, F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)).alias("_rsalt"))
    cond = reduce(and_, [F.col(a) == F.col(b) for a, b in zip(skewed_keys, other_keys)]) & (F.col("_salt") == F.col("_rsalt"))
    return left.join(right, cond, how).drop("_salt", "_rsalt")
