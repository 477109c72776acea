"""Connected components of a graph given as a table of links, and joins that spread what many rows share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.workspace import checkpoint_root


def partition_share(rows: DataFrame) -> float:
    """How many rows a shuffle partition gets on average."""
    return rows.count() / int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def join_counted(rows: DataFrame, table: DataFrame, key: str, share: float) -> DataFrame:
    """``rows`` joined to ``table``, which has one row for each key and, as ``n``, how many of ``rows`` have it.

    Keys with more than ``share`` rows, a shuffle partition's part, are fewer than the partitions.  They are
    broadcast, so that their rows stay where they are instead of meeting in one task.
    """
    hot = table.where(F.col("n") > share)
    spread = rows.join(F.broadcast(hot), key)
    rest = rows.join(F.broadcast(hot.select(key)), key, "left_anti")
    return spread.unionByName(rest.join(table.where(F.col("n") <= share), key))


def connected_components(links: DataFrame) -> DataFrame:
    """Rows id and component (the smallest id reachable) for every id in ``links`` (columns a and b, no nulls).

    Each round moves every node to its smallest neighbour and links the nodes that remain.  Nodes are compared
    by hash, so a long chain shrinks by a constant part each round.  Then the moves are followed from the last
    round back to the first.  Links may repeat and join an id to itself.
    """
    checkpoint_root(links.sparkSession)

    def node(c):
        return F.struct(F.xxhash64(c).alias("mark"), F.col(c).alias("id"))

    edges = links.select(node("a").alias("a"), node("b").alias("b")).distinct().checkpoint()
    rounds = []
    while not rounds or share:
        both = edges.union(edges.select("b", "a"))
        moves = (both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to"), F.count("*").alias("n"))
                 .select("node", F.least("node", "to").alias("to"), "n").checkpoint())
        rounds.append((moves, 2 * partition_share(edges)))
        for end, other in (("a", "b"), ("b", "a")):
            edges = (join_counted(edges, moves.withColumnRenamed("node", end), end, rounds[-1][1])
                     .select(F.col("to").alias(end), other))
        edges = edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
        share = partition_share(edges)

    ends, share = rounds.pop()
    ends = ends.select("node", F.col("to").alias("end"))
    while rounds:
        moves, share = rounds.pop()
        # Only neighbours of a node, and the node itself, move to it.
        targets = moves.select("node", "n").join(ends, "node", "left").select(F.col("node").alias("to"), "n", F.coalesce("end", "node").alias("end"))
        ends = join_counted(moves.select("node", "to"), targets.checkpoint(), "to", share).select("node", "end").checkpoint()
    smallest = ends.groupBy("end").agg(F.min("node.id").alias("component"), F.count("*").alias("n")).checkpoint()
    return join_counted(ends, smallest, "end", partition_share(ends)).select(F.col("node.id").alias("id"), "component")
