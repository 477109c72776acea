"""Near-duplicate documents by MinHash signatures made with darts (DartMinHash).

A document is a set of shingles (runs of five words), weighted by how often they occur: 1 for once, and 1 more for
each doubling, so that a text repeating itself does not drown in its refrain.  Hashed darts fall on the plane of every shingle
by weight and rank; a dart counts where its weight lies below the shingle's.  Each dart also names one of the
signature's coordinates, and the dart of lowest rank takes the coordinate.  Two documents agree on a coordinate
with the probability of their weighted Jaccard similarity, and the work grows with the size of the signature,
not with its product with the size of the document.

Signatures are joined by bands.  In every bucket of a band, documents are compared with the bucket's hub: the
document that meets the most others over all bands, which lies in the middle of its group.  So a group of n
copies costs in the order of n comparisons, not n squared.  Documents at a group's edge can be unlike its hub
and yet like each other.  Where a bucket then still holds several classes, all its documents of different classes
are compared, in blocks of bounded size.  So every two documents that share a bucket are compared or linked by others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.components import connected_components, join_counted, partition_share
from quarry.llm.words import mix, parts_of, shingles
from quarry.workspace import checkpoint_root, table_path

BANDS, BAND_ROWS = 24, 5
SIMILARITY = 0.8
#: Most documents of a block, most shingles they have together, and how many different shingles are counted at a time.
BLOCK_DOCS, BLOCK_SHINGLES, COUNTED = 256, 1 << 22, 4096


@cache
def _poisson(area: int) -> np.ndarray:
    """Cumulative Poisson probabilities for a mean of ``area`` darts."""
    n = np.arange(area + 12 * int(area**0.5) + 20)
    return np.exp(n * np.log(area) - area - np.append(0, np.log(np.arange(1, len(n))).cumsum())).cumsum()


def _unit(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(11)) * 2.0**-53


def dart_signature(elements: np.ndarray, weights: np.ndarray | None = None, size: int = BANDS * BAND_ROWS) -> np.ndarray:
    """The signature of a set of distinct 64-bit elements: one 64-bit number per coordinate.

    Weights are positive and 1 if not given.  Regions double in width, from weight and rank 0 on, and get one
    dart per unit of area on average; ranks grow until every coordinate has a dart.
    """
    signature, free = np.zeros(size, np.uint64), np.ones(size, bool)
    tallest = 1 if weights is None else int(np.ceil(np.log2(weights.max() + 1)))
    for p in count():
        darts, ranks = [], []
        for v in range(tallest):
            # Only shingles that reach into the region get darts there.
            high = slice(None) if v == 0 else np.flatnonzero(weights > 2**v - 1)
            region = mix(elements[high] + np.uint64((p << 8 | v) * 0x9E3779B97F4A7C15 % 2**64))
            falls = np.searchsorted(_poisson(1 << (p + v)), _unit(region))
            of = np.repeat(np.arange(len(region)), falls)
            nth = np.arange(len(of)) - np.repeat(falls.cumsum() - falls, falls)
            dart = mix(region[of] + (nth.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD1B54A32D192ED03))
            if weights is not None:
                low = (_unit(mix(dart + np.uint64(1))) + 1) * 2.0**v - 1 < weights[high][of]
                dart = dart[low]
            darts.append(dart)
            ranks.append(_unit(mix(dart + np.uint64(2))))
        dart = np.concatenate(darts)
        # The last dart written to a coordinate stays: the one of lowest rank.
        dart = dart[np.argsort(-np.concatenate(ranks))]
        at = (dart % np.uint64(size)).astype(np.int64)
        open_ = free[at]
        signature[at[open_]] = dart[open_]
        free[at] = False
        if not free.any():
            return signature


def band_keys(signature: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One 64-bit key per band of the signature; keys of different bands differ."""
    rows = signature.reshape(bands, -1)
    key = np.arange(1, bands + 1, dtype=np.uint64)
    for column in rows.T:
        key = mix(key * np.uint64(0xD1B54A32D192ED03) + column)
    return key


def document_signatures(docs: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """Rows id, content (fingerprint of the weighted shingles), size (their weight) and bands, for documents with an id and a word."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, contents, sizes, bands = [], [], [], []
            for k, t in zip(batch.column(0).to_pylist(), batch.column(1)):
                runs, weights = shingles(t.as_py(), width)
                if len(runs):
                    parts = parts_of(runs, weights)
                    ids.append(k)
                    contents.append(int(mix(parts).sum()) - 2**63)
                    sizes.append(len(parts))
                    bands.append(band_keys(dart_signature(runs, weights if len(parts) > len(runs) else None)).view(np.int64))
            yield pa.RecordBatch.from_pydict({"id": pa.array(ids, pa.int64()), "content": pa.array(contents, pa.int64()),
                                              "size": pa.array(sizes, pa.int64()), "bands": pa.array(bands, pa.list_(pa.int64()))})

    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(sign, "id bigint, content bigint, size bigint, bands array<bigint>")


def _texts(docs: DataFrame, ids: DataFrame, key: str, text: str) -> DataFrame:
    """One text (columns id and text) for each of ``ids``."""
    return (docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).join(ids.distinct(), "id", "left_semi")
            .groupBy("id").agg(F.min("text").alias("text")).checkpoint())


def _similar(pairs: DataFrame, docs: DataFrame, key: str, text: str, width: int, similarity: float) -> DataFrame:
    """Those of ``pairs`` (columns a and b) whose weighted shingles have the Jaccard similarity asked for."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("text_a"), batch.column("text_b")):
                x, y = (parts_of(*shingles(t.as_py(), width)) for t in (a, b))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(both >= similarity * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    texts = _texts(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")), key, text)
    return (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .mapInArrow(verify, "a bigint, b bigint"))


def _bucket_members(distinct: DataFrame) -> DataFrame:
    """The documents of every bucket but for its hub.

    Rows bucket, id, size, hub, hub_size and n: how many there are of the bucket, at least.
    """
    placed = distinct.select("id", "size", F.explode("bands").alias("bucket"))
    share = partition_share(placed)
    met = placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").checkpoint()
    members = join_counted(placed, met, "bucket", share).checkpoint()
    reach = members.groupBy("id").agg(F.sum("n").alias("reach"))
    ranked = members.join(reach, "id").select("bucket", "id", "size", "reach").checkpoint()
    hubs = (ranked.groupBy("bucket").agg(F.max(F.struct("reach", "id", "size")).alias("hub"), F.count("*").alias("n"))
            .select("bucket", F.col("hub.id").alias("hub"), F.col("hub.size").alias("hub_size"), "n").checkpoint())
    return join_counted(ranked.drop("reach"), hubs, "bucket", share).where("id != hub").checkpoint()


def _open_blocks(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Rows block, id and class: blocks in which all ``members`` of one bucket and different classes meet.

    The members of a bucket's largest class need not meet each other.  They and the rest are dealt over parts of half
    a block; each part of the rest meets every other part.  Buckets with the same members count once.
    """
    known = members.join(classes, "id", "left").select("bucket", "id", "size", F.coalesce("component", "id").alias("class"))
    known = known.checkpoint()
    share = partition_share(known)
    mark = F.sum(F.xxhash64("id").cast("decimal(20, 0)"))
    several = (known.groupBy("bucket", "class").agg(F.count("*").alias("n"), F.max("size").alias("size"), mark.alias("mark"))
               .groupBy("bucket").agg(F.sum("n").alias("n"), F.max(F.struct("n", "class")).alias("main"),
                                      F.max("size").alias("size"), F.sum("mark").alias("mark"))
               .where("main.n < n").groupBy("n", "mark").agg(F.min(F.struct("bucket", "main", "size")).alias("one")))
    half = F.expr(f"greatest(1, least({BLOCK_DOCS}, {BLOCK_SHINGLES} div one.size) div 2)")
    parts = (several.withColumn("half", half)
             .select("one.bucket", "n", F.col("one.main.class").alias("main"), F.expr("(n - one.main.n + half - 1) div half").alias("rest_parts"),
                     F.expr("(one.main.n + half - 1) div half").alias("main_parts")).checkpoint())
    part = F.expr("if(class = main, rest_parts + pmod(xxhash64(id), main_parts), pmod(xxhash64(id), rest_parts))")
    others = F.expr("sequence(0L, if(class = main, rest_parts, rest_parts + main_parts) - 1)")
    return (join_counted(known, parts, "bucket", share).withColumn("part", part).withColumn("other", F.explode(others)).where("part != other")
            .select(F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("block"), "id", "class"))


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets have in common (the diagonal is not filled)."""
    _, column, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    shared = n > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), COUNTED):
        low, high = np.searchsorted(column, [start, start + COUNTED])
        has = np.zeros((len(sets), min(COUNTED, int(shared.sum()) - start)), np.float32)
        has[row[low:high], column[low:high] - start] = 1
        both += has @ has.T
    return both


def block_links(classes: np.ndarray, texts: list[str], width: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Links between the classes of similar texts: enough to connect what is similar, one for each text at most."""
    sets = [parts_of(*shingles(t, width)) for t in texts]
    size = np.array([len(x) for x in sets])
    # Sets whose sizes differ too much cannot be similar.
    may = (classes[:, None] != classes) & (np.minimum(size[:, None], size) >= similarity * np.maximum(size[:, None], size))
    rows = np.flatnonzero(may.any(axis=1))
    if not len(rows):
        return classes[:0], classes[:0]
    classes, size, both = classes[rows], size[rows], shared_counts([sets[i] for i in rows])
    like = may[np.ix_(rows, rows)] & (both >= similarity * (size[:, None] + size - both))
    np.fill_diagonal(like, True)
    first, before = np.arange(len(rows)), None
    while before is None or (first != before).any():
        first, before = np.where(like, first, len(rows)).min(axis=1), first
    linked = classes != classes[first]
    return classes[linked], classes[first][linked]


def _open_links(blocks: DataFrame, docs: DataFrame, key: str, text: str, width: int, similarity: float) -> DataFrame:
    """Links a and b between the classes of similar documents that meet in a block."""
    def link(block: pa.Table) -> pa.Table:
        a, b = block_links(block.column("class").to_numpy(), block.column("text").to_pylist(), width, similarity)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return (blocks.join(_texts(docs, blocks.select("id"), key, text), "id").select("block", "class", "text")
            .groupBy("block").applyInArrow(link, "a bigint, b bigint"))


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                           similarity: float = SIMILARITY) -> DataFrame:
    """Rows of the key and ``class_id`` (the smallest key of the class), one for every key that is not null.

    Documents are linked when their weighted word runs have a Jaccard similarity of ``similarity`` or more: the sum
    of the smaller weights over that of the larger ones.  Classes are what links connect.  Case and punctuation do
    not count.  Documents without words and null texts are classes of their own, and an empty table has no classes.
    Keys must be whole numbers; rows that share a key share a class.
    """
    checkpoint_root(docs.sparkSession)
    signed = document_signatures(docs, key, text, width).checkpoint()
    # Copies share all bands: one of them stands for the rest.
    distinct = (signed.groupBy("content").agg(F.min("id").alias("id"), F.min("size").alias("size"), F.min("bands").alias("bands"),
                                             F.count("*").alias("n")).checkpoint())
    members = _bucket_members(distinct)
    # Texts whose sizes differ too much cannot be similar; they are not fetched.
    alike = F.least("size", "hub_size") >= similarity * F.greatest("size", "hub_size")
    pairs = members.where(alike).select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct().checkpoint()
    near = _similar(pairs, docs, key, text, width, similarity)
    firsts = distinct.select("content", F.col("id").alias("first"), "n")
    copies = join_counted(signed.select("content", "id"), firsts, "content", partition_share(signed)).where("id != first")
    classes = connected_components(near.union(copies.select("first", "id")))
    more = _open_links(_open_blocks(members, classes).checkpoint(), docs, key, text, width, similarity)
    # Links between classes; what is connected already is given by one link each.
    classes = connected_components(classes.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))
    ids = docs.where(F.col(key).isNotNull()).select(key).distinct()
    return (ids.join(classes, F.col(key) == F.col("id"), "left")
            .select(key, F.coalesce("component", F.col(key).cast("long")).alias("class_id")))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each class: the one with the smallest key.

    Rows with a null key belong to no class and stay; of rows that repeat a key and its text one stays.
    """
    gone = (near_duplicate_classes(docs, key, text, **options).where(F.col(key) != F.col("class_id"))
            .select(F.col(key).alias("gone_key")))
    named = docs.select(F.struct(*docs.columns).alias("row"), F.col(key).alias("own_key"), F.xxhash64(text).alias("mark"))
    kept = named.join(gone, F.col("own_key") == F.col("gone_key"), "left_anti")
    repeat = F.row_number().over(Window.partitionBy("own_key", "mark").orderBy(F.lit(1)))
    return kept.withColumn("repeat", repeat).where("repeat = 1 OR own_key IS NULL").select("row.*")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document.  Columns: doc_id, class_id, kept (one per class)."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return near_duplicate_classes(docs).withColumn("kept", F.col("doc_id") == F.col("class_id"))
