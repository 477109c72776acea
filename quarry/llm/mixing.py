"""Interleaving of document sources by target weights, with the fair scheduling of periodic tasks (Pfair).

Each source's documents form blocks of equal size.  A source that is due ``share`` of every ``period`` turns
has its i-th block (from 0) released at turn ``i * period / share`` and due by turn
``(i + 1) * period / share``.  Taking the released block with the earliest deadline at every turn keeps each
source within one block of its target at all times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.workspace import table_path

BLOCK_ROWS = 64

#: Turns of one period: enough to give the smallest source this many, within bounds for one task.
LEAST_SHARE, SHORTEST, LONGEST = 20, 1000, 100_000

#: Turns of one period, each as (lane, nth): the lane whose nth block of the period (from 0) takes the turn.
#: ``due`` is the released block with the earliest deadline.  Turns are listed in groups of a thousand.
TURNS_SQL = """
aggregate(
  sequence(0L, (period - 1) div 1000),
  struct(transform(shares, share -> 0L) AS placed, cast(array() AS array<array<struct<lane: int, nth: bigint>>>) AS groups),
  (all, part) -> transform(
    array(aggregate(
      sequence(part * 1000 + 1, least(period, part * 1000 + 1000)),
      struct(all.placed AS placed, cast(array() AS array<struct<lane: int, nth: bigint>>) AS turns),
      (done, turn) -> transform(
        array(array_min(filter(
          transform(shares, (share, lane) -> struct(
            ((done.placed[lane] + 1) * period + share - 1) div share AS deadline,
            lane AS lane,
            (done.placed[lane] * period) div share AS release)),
          block -> block.release < turn))),
        due -> struct(
          transform(done.placed, (n, lane) -> if(lane = due.lane, n + 1, n)) AS placed,
          concat(done.turns, array(struct(due.lane AS lane, done.placed[due.lane] AS nth))) AS turns))[0])),
    ended -> struct(ended.placed AS placed, concat(all.groups, array(ended.turns)) AS groups))[0],
  all -> flatten(all.groups))
"""


def tempered_weights(docs: DataFrame, source: str = "source", power: float = 0.7) -> DataFrame:
    """Target weights by row count to a power below 1, which raises the part of small sources."""
    return docs.groupBy(source).agg(F.pow(F.count("*"), F.lit(power)).alias("weight"))


def period_turns(shares: DataFrame) -> DataFrame:
    """Rows lane, nth, turn for one period, from one row with ``shares`` (array of long) and their sum ``period``."""
    return shares.select(F.posexplode(F.expr(TURNS_SQL)).alias("turn", "due")).select("due.lane", "due.nth", "turn")


def lane_name(source: str) -> Column:
    """A source's name as a value that is never null and differs between null and any text."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def mix_sources(docs: DataFrame, weights: DataFrame, source: str = "source", key: str = "doc_id",
                block_rows: int = BLOCK_ROWS, period: int | None = None) -> DataFrame:
    """All rows of ``docs`` in a mix whose blocks follow ``weights`` (columns ``source`` and ``weight``).

    Adds ``position`` (from 0, without gaps) and ``epoch``.  The mix is as long as it takes to place every row once;
    sources that run out earlier start again with the next epoch, in the middle of a block if need be.  Weights are
    rounded to shares of ``period`` turns, one at least.  By default the period gives the smallest source about 20
    turns, if that takes 100,000 at most.  Null is a source like any other; a source without a positive weight is
    left out.  Rows may repeat, each counting, and have null keys.
    """
    cells = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = [c for c in docs.columns if c not in ("position", "epoch")]
    order = F.xxhash64(key, F.lit("order"))
    rows = docs.select(F.struct(*kept).alias("row"), lane_name(source).alias("src"), order.alias("mark"),
                       F.pmod(F.xxhash64(key), F.lit(cells)).alias("cell"))

    # Rows of each source, dealt over cells so that no task has to number a whole source.
    before = Window.partitionBy("src").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("src", "cell").agg(F.count("*").alias("n"))
    starts = counts.select("src", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))

    every = Window.partitionBy()
    part = F.col("weight") / F.sum("weight").over(every)
    turns_wanted = F.lit(period) if period else F.greatest(F.lit(SHORTEST), F.least(F.lit(LONGEST), F.ceil(LEAST_SHARE / F.min("part").over(every))))
    lanes = (counts.groupBy("src").agg(F.sum("n").alias("rows"))
             .join(weights.where("weight > 0").select(lane_name(source).alias("src"), "weight"), "src")
             .withColumn("part", part)
             .select("src", "rows", F.greatest(F.lit(1), F.round(turns_wanted * F.col("part"))).cast("long").alias("share"),
                     (F.row_number().over(Window.orderBy("src")) - 1).alias("lane"))
             .withColumn("period", F.sum("share").over(every)))
    turns = period_turns(lanes.groupBy("period").agg(
        F.expr("transform(array_sort(collect_list(struct(lane, share))), x -> x.share)").alias("shares")))

    # The mix ends with the turn that places the last row not placed before.
    last = F.expr(f"(rows - 1) div {block_rows}")
    placed = F.expr("(last div share) * period + turn")
    lanes = (lanes.withColumn("last", last).withColumn("nth", F.expr("last % share")).join(turns, ["lane", "nth"])
             .select("src", "lane", "rows", "share", "period", F.max(placed).over(every).alias("end")))
    # Lanes have a row per source and turns a row per turn of the period, so both fit in every task.
    numbered = (rows.withColumn("nth_row", F.row_number().over(Window.partitionBy("src", "cell").orderBy("mark")) - 1)
                .join(starts, ["src", "cell"])
                .join(F.broadcast(lanes), "src")
                .withColumn("nth_row", F.col("start") + F.col("nth_row")))
    copies = (numbered.withColumn("epoch", F.explode(F.expr(
                  f"sequence(0L, greatest(0L, ((end div period + 1) * share * {block_rows} - 1 - nth_row) div rows))")))
              .withColumn("nth_row", F.expr("epoch * rows + nth_row"))
              .withColumn("block", F.expr(f"nth_row div {block_rows}"))
              .withColumn("nth", F.expr("block % share")))
    return (copies.join(F.broadcast(turns), ["lane", "nth"])
            .withColumn("turn", F.expr("(block div share) * period + turn"))
            .where("turn <= end")
            .select("row.*", F.expr(f"turn * {block_rows} + nth_row % {block_rows}").alias("position"), "epoch"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order in which training reads ``documents`` when their sources are mixed by tempered weights.

    Columns: doc_id, source, position, epoch.  Every document occurs once at least.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "source")
    return mix_sources(docs, tempered_weights(docs))
