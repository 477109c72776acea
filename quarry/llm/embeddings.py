"""Near-duplicate embeddings: small-world graphs per shard, searched by every vector.

Vectors are dealt over shards that fit in memory, and each shard gets a navigable small-world graph.  Every
vector is a query to every shard, in slices as large as a shard, so that a graph moves no more often than needed.
Each batch of queries is audited: some are answered exactly as well, and the search beam widens until it finds
nearly all that they have.  Links are verified by their cosine in double
precision, and what they connect forms a component.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.small_world import SmallWorld
from quarry.workspace import checkpoint_root, table_path

SHARD_ROWS = 100_000
SHARDS = 8
BATCH = 512
AUDITED = 16
RECALL = 0.99


def _units(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length, scaled to length 1 in double precision."""
    vectors = np.concatenate([chunk.flatten().to_numpy() for chunk in column.chunks]).reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def linked(graph: SmallWorld, nodes: np.ndarray, queries: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, node) whose cosine is ``cosine`` or more, for one batch of queries against one shard."""
    beam, todo, pairs = 16, np.arange(len(queries)), [np.empty((2, 0), np.int64)]
    while len(todo):
        # A search that reaches a large part of the shard costs more than meeting every node.
        searched = beam < len(nodes) and (beam == 16 or 16 * beam < len(nodes))
        if searched:
            query, node, narrow = graph.within(queries[todo], cosine - 1e-5, beam)
            query = todo[query]
        else:
            met = [np.nonzero(queries[todo[i:i + 64]] @ nodes.T >= cosine - 1e-5) for i in range(0, len(todo), 64)]
            query, node = np.concatenate([todo[64 * i + q] for i, (q, _) in enumerate(met)]), np.concatenate([n for _, n in met])
            narrow = todo[:0]
        exact = np.concatenate([np.einsum("ij,ij->i", queries[query[i:i + 65536]], nodes[node[i:i + 65536]])
                                for i in range(0, len(query), 65536)] or [np.empty(0)]) >= cosine
        query, node = query[exact], node[exact]
        # Queries with a full beam go on with a wider one; so do all, if the audited ones of the rest miss too much.
        again = todo[narrow]
        if searched:
            settled = np.setdiff1d(todo, again)
            audited = settled[np.linspace(0, len(settled) - 1, min(AUDITED, len(settled))).astype(int)]
            if np.isin(query, audited).sum() < RECALL * np.count_nonzero(queries[audited] @ nodes.T >= cosine):
                again = todo
        keep = ~np.isin(query, again)
        pairs.append(np.stack([query[keep], node[keep]]))
        todo, beam = again, 4 * beam
    return tuple(np.concatenate(pairs, axis=1))


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95, key: str = "vec_id", vector: str = "embedding",
                           shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Rows of the key, n_links, component_id and kept, one for each row of ``vectors``.

    Two vectors are linked when they have one length and a cosine of ``cosine`` or more.  Vectors that are null,
    empty or zero, or hold null or non-finite numbers, link with nothing.  ``n_links`` counts the other vectors
    linked directly, ``component_id`` is the smallest key reachable by links, and ``kept`` marks the row that
    has it.  Keys must be distinct whole numbers; rows with a null key are left out.  An empty table gives no rows.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
    usable = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    good = rows.where(F.coalesce(usable, F.lit(False)))
    # Copies are searched once and counted by their number.
    distinct = good.groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("copies")).withColumn("length", F.size("v")).checkpoint()
    total = distinct.count()
    shards, slices = max(SHARDS, -(-total // shard_rows)), max(1, -(-total // shard_rows))

    def build(table: pa.Table) -> pa.Table:
        units = _units(table["v"])
        shard = SmallWorld(units).layers, units, table["id"].to_numpy(), table["copies"].to_numpy()
        return pa.table({"length": table["length"][:1], "shard": table["shard"][:1], "graph": pa.array([pickle.dumps(shard)], pa.binary())})

    def search(graphs: pa.Table, queries: pa.Table) -> pa.Table:
        sources, targets, counts = [], [], []
        if graphs.num_rows and queries.num_rows:
            layers, nodes, ids, copies = pickle.loads(graphs["graph"][0].as_py())
            graph = SmallWorld(nodes, layers)
            asked, units = queries["id"].to_numpy(), _units(queries["v"])
            for at in range(0, len(units), BATCH):
                own = asked[at:at + BATCH]
                query, node = linked(graph, nodes, units[at:at + BATCH], cosine)
                other = own[query] != ids[node]
                query, node = query[other], node[other]
                # Links of a query are passed on as links to the smallest of its nodes: they connect the same.
                smallest = np.full(len(own), np.iinfo(np.int64).max)
                np.minimum.at(smallest, query, ids[node])
                linked_ = np.unique(query)
                n = np.bincount(query, copies[node], len(own)).astype(np.int64)[linked_]
                more = np.unique(np.stack([ids[node], smallest[query]]), axis=1)
                more = more[:, more[0] != more[1]]
                sources += [own[linked_], more[0]]
                targets += [smallest[linked_], more[1]]
                counts += [n, np.zeros(more.shape[1], np.int64)]
        empty = np.empty(0, np.int64)
        return pa.table({"a": np.concatenate([empty, *sources]), "b": np.concatenate([empty, *targets]), "n": np.concatenate([empty, *counts])})

    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    graphs = (distinct.withColumn("shard", shard).groupBy("length", "shard").applyInArrow(build, "length int, shard int, graph binary").checkpoint()
              .withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))))
    queries = (distinct.select("id", "v", "length", F.pmod(F.xxhash64("id", F.lit("slice")), F.lit(slices)).cast("int").alias("slice"))
               .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    cell = ["length", "shard", "slice"]
    links = graphs.groupBy(*cell).cogroup(queries.groupBy(*cell)).applyInArrow(search, "a bigint, b bigint, n bigint").checkpoint()

    counts = links.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
    components = connected_components(links.select("a", "b")).withColumnRenamed("id", "first")
    copies = good.join(distinct.select("v", F.col("id").alias("first"), "copies"), "v").select("id", "first", "copies")
    found = (copies.join(counts, "first", "left").join(components, "first", "left")
             .select("id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id")))
    return (rows.select("id").join(found, "id", "left")
            .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(key) == F.col("component_id")))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all ``embeddings``.  Columns: vec_id, n_links, component_id, kept."""
    return near_duplicate_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
