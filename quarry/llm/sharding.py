"""Random assignment of documents to training shards by a two-pass external shuffle.

The first pass scatters rows over buckets that fit in memory, by a seeded hash.  The second pass puts each
bucket into a random order on its own (Fisher-Yates).  Buckets laid end to end are then one random
permutation of the whole table, which is cut into shards of equal row counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.window import Window

from quarry.workspace import new_run_dir, table_path

BUCKET_BYTES = 32 << 20


def text_bytes(text: str):
    """Bytes of a text in UTF-8 plus one, so that empty and null texts count too."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES,
                        key: str = "doc_id", text: str = "text") -> DataFrame:
    """All rows of ``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (the place in the shard, from 0).

    Row counts of shards differ by one at most.  The order depends on keys, texts, ``seed`` and the bucket
    count only, so a lost task gives the same rows again.  Rows may have null keys and texts; rows that are
    equal in both are placed one by one like any others.  An empty table gives an empty result.  Buckets take
    ``bucket_bytes`` of text on average; a longer document makes its own bucket that much larger.
    """
    total = docs.agg(F.sum(text_bytes(text))).first()[0] or 0
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(-(-total // bucket_bytes), 2 * partitions)

    mark = F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    rows = docs.select(F.struct(*kept).alias("row"), mark.alias("mark"), F.pmod(mark, F.lit(buckets)).alias("bucket"))

    def fisher_yates(group: tuple, table: pa.Table) -> pa.Table:
        order = np.random.default_rng([seed, group[0].as_py()]).permutation(table.num_rows)
        table = table.sort_by("mark").take(pa.array(order))
        return table.append_column("place", pa.array(np.arange(table.num_rows, dtype=np.int64)))

    out = StructType([*rows.schema.fields, StructField("place", LongType())])
    placed = rows.groupBy("bucket").applyInArrow(fisher_yates, out)

    # One row per bucket: rows before it, and rows in all.
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("bucket").agg(F.count("*").alias("n"))
              .select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"),
                      F.sum("n").over(Window.partitionBy()).alias("total")))
    return (placed.join(starts, "bucket")
            .withColumn("at", F.col("start") + F.col("place"))
            .withColumn("shard", F.expr(f"((at + 1) * {shards} - 1) div total"))
            .select("row.*", F.col("shard").cast("int").alias("shard"),
                    F.expr(f"at - (shard * total) div {shards}").alias("slot")))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, each file's rows in slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def documents_in_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Shuffle ``documents`` into shard folders and list, from those folders, each document's place.

    Columns: doc_id, size (bytes of text plus 1), text_crc32, law (``rows``: row counts are equal), shard,
    slot, grown_shard (null: another shard count gives another shuffle).
    """
    path = new_run_dir(spark, "shards")
    write_shards(shuffle_into_shards(spark.read.parquet(table_path(data_dir, "documents")), shards), path)
    return spark.read.parquet(path).select(
        "doc_id", text_bytes("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"), "slot",
        F.lit(None).cast("int").alias("grown_shard"))
