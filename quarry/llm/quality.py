"""Text quality from compression: good text compresses better with a dictionary of good text.

Two Zstandard dictionaries are built from labelled good and bad text.  The difference between a text's two
compressed sizes per byte of text is mapped to a probability by a logistic curve fitted on labelled rows
that the dictionaries were not built from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.llm.languages import held_out
from quarry.workspace import table_path

PIECE = 1024
DICTIONARY_BYTES = 112_640
CLEAR = 0.03
UNFITTED_SLOPE = 3.0


class CompressionScore:
    """Dictionaries of good and bad text and the curve that turns size differences into scores."""

    def __init__(self, good: bytes, bad: bytes, curve: tuple[float, ...] = (0.0, 1.0)):
        self.good, self.bad, self.curve = good, bad, curve

    def _compressors(self):
        if not hasattr(self, "_ready"):
            plain = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
            self._ready = [zstandard.ZstdCompressor(level=1, dict_data=zstandard.ZstdCompressionDict(d), **plain) for d in (self.good, self.bad)]
        return self._ready

    def __getstate__(self):
        return {"good": self.good, "bad": self.bad, "curve": self.curve}

    def difference(self, text: str | None) -> float:
        """Bytes that the good dictionary saves against the bad one, for the whole text; 0 if empty.

        Texts are compressed in pieces, so that the dictionaries and not the text's own start decide.  The
        unit is CLEAR bytes saved per byte of text.  More than that either way counts as 1 or -1, which keeps
        extreme texts from bending the curve.
        """
        data = (text or "").encode()
        good, bad = (sum(len(c.compress(data[i:i + PIECE])) for i in range(0, len(data), PIECE)) for c in self._compressors())
        return min(1.0, max(-1.0, (bad - good) / max(1, len(data)) / CLEAR))

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.polyval(self.curve[::-1], self.difference(text)))))


def fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Intercept and slope of a weighted logistic regression, by Newton's method with a slight pull to zero."""
    a = np.stack([np.ones(len(x)), x], axis=1)
    w, pull = np.zeros(2), 1e-3
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        w += np.linalg.solve(a.T @ (a * (weight * p * (1 - p))[:, None]) + pull * np.eye(2), a.T @ (weight * (y - p)) - pull * w)
    return tuple(map(float, w))


def learn_quality(docs: DataFrame, labels: DataFrame, text: str = "text", quality: str = "quality", key: str = "doc_id",
                  rows_per_class: int = 3000, stretch: int = 4096) -> CompressionScore:
    """Learn from documents that ``labels`` (key and ``quality``) calls good (1) or bad (0).

    About ``rows_per_class`` of each are picked by a hash of the key, so few that every task gets their list.

    Two thirds of them give the dictionaries, the rest the curve.  The driver gets one stretch of at most
    ``stretch`` characters from each dictionary row and one number from each other row.  Where there is too little
    text to train a dictionary, the text itself serves as one, and without rows for the curve a fixed one is used.
    With a class missing, all scores are one half.
    """
    known = labels.where(F.col(quality).isin(0, 1)).select(
        F.col(key).alias("id"), F.col(quality).cast("int").alias("y"), F.pmod(F.xxhash64(key, F.lit("pick")), F.lit(1 << 30)).alias("pick"))
    rows = {r.y: r.n for r in known.groupBy("y").agg(F.count("*").alias("n")).collect()}
    if len(rows) < 2:
        return CompressionScore(b"", b"", (0.0, 0.0))
    cut = {y: min(1 << 30, (1 << 30) * rows_per_class // n) for y, n in rows.items()}
    limit = F.when(F.col("y") == 1, cut[1]).otherwise(cut[0])
    texts = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("id"), F.col(text).alias("text"))
    picked = texts.join(F.broadcast(known.where(F.col("pick") < limit)), "id")
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - stretch, F.lit(1))) + 1
    stretches = picked.where(F.col("pick") < limit * (2 / 3)).select("y", F.col("text").substr(start.cast("int"), F.lit(stretch)).alias("t")).collect()
    samples = [[r.t.encode() for r in stretches if r.y == y] for y in (1, 0)]
    size = min(DICTIONARY_BYTES, min(sum(map(len, s)) for s in samples) // 8)
    if not all(map(any, samples)):
        return CompressionScore(b"", b"", (0.0, 0.0))
    try:
        good, bad = (zstandard.train_dictionary(size, s).as_bytes() for s in samples)
    except zstandard.ZstdError:
        good, bad = (b"\n".join(s)[:DICTIONARY_BYTES] for s in samples)
    model = CompressionScore(good, bad)

    def differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"y": batch.column("y"), "x": pa.array([model.difference(t.as_py()) for t in batch.column("text")], pa.float64())})

    points = picked.where(F.col("pick") >= limit * (2 / 3)).select("y", "text").mapInArrow(differences, "y int, x double").collect()
    x, y = np.array([p.x for p in points]), np.array([p.y for p in points], float)
    # Both classes were picked in about equal numbers: weigh them as they occur.
    share = rows[1] / (rows[0] + rows[1])
    curve = fit_curve(x, y, np.where(y == 1, share, 1 - share)) if len(set(y)) == 2 else (float(np.log(share / (1 - share))), UNFITTED_SLOPE)
    return CompressionScore(good, bad, curve)


def score_quality(docs: DataFrame, model: CompressionScore, text: str = "text") -> DataFrame:
    """All rows of ``docs`` with ``quality_score`` (0 to 1, higher is better), from whole texts.

    Null and empty texts get the score of a text that neither dictionary helps.
    """
    kept = [c for c in docs.columns if c != "quality_score"]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([shared.value.score(t.as_py()) for t in batch.column(text)], pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), scores], names=[*kept, "quality_score"])

    return docs.mapInArrow(score, StructType([*docs.select(*kept).schema, *StructType.fromDDL("quality_score double")]))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labelled ones.

    Columns: doc_id, held_out (not learned from), score, predicted (1 if the score is 0.3 or more).
    """
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text", held_out(5, 0).alias("held_out"))
    labels = spark.read.parquet(table_path(data_dir, "labels")).select("doc_id", "quality")
    model = learn_quality(docs, labels.where(~held_out(5, 0)))
    return (score_quality(docs.select("doc_id", "held_out", "text"), model)
            .select("doc_id", "held_out", F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.3).cast("int").alias("predicted")))
