"""Language identification with a bit-sliced Bloom filter of letter n-grams.

One filter serves all languages: each slot holds a bit per language, so a lookup gives every language that has
an n-gram at once.  A text belongs to the language that has most of its n-grams, after the hits that the filter
gives by chance are taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from quarry.llm.words import mix
from quarry.workspace import table_path

GRAM = 4
PIECE = 1 << 20
SLOT_BITS = 18


@cache
def _letters() -> np.ndarray:
    """For every code point its lower-case letter, or a space for what is no letter."""
    return np.fromiter((ord(chr(c).lower()[0]) if chr(c).isalpha() else 32 for c in range(0x110000)), np.uint32, 0x110000)


def letter_grams(text: str | None) -> Iterator[np.ndarray]:
    """Fingerprints of all runs of four letters or single spaces, piece by piece; nothing for a text without letters."""
    for at in range(0, len(text or ""), PIECE):
        piece = text[max(0, at - GRAM + 1):at + PIECE].encode("utf-32-le", "surrogatepass")
        letters = np.concatenate([[32], _letters()[np.frombuffer(piece, np.uint32)], [32]]).astype(np.uint64)
        letters = letters[np.append(True, (letters[1:] != 32) | (letters[:-1] != 32))]
        if len(letters) > 2:
            letters = np.pad(letters, (0, max(0, GRAM - len(letters))), constant_values=32)
            grams = sum(letters[i:len(letters) - GRAM + 1 + i] << np.uint64(16 * i) for i in range(GRAM))
            yield mix(grams)


class LanguageFilter:
    """A Bloom filter with two hashes whose slots are bit masks over the languages, 64 to a mask."""

    def __init__(self, grams: dict[str, np.ndarray]):
        self.languages = sorted(grams)
        self.slots = [np.zeros(1 << SLOT_BITS, np.uint64) for _ in range(0, len(grams), 64)]
        for i, name in enumerate(self.languages):
            for at in self._slots(grams[name]):
                self.slots[i // 64][at] |= np.uint64(1 << i % 64)
        self.chance = self._counts(self.slots) ** 2 / (1 << SLOT_BITS) ** 2

    def _counts(self, masks: list[np.ndarray]) -> np.ndarray:
        """How many masks hold each language."""
        return np.array([np.count_nonzero(masks[i // 64] & np.uint64(1 << i % 64)) for i in range(len(self.languages))], float)

    @staticmethod
    def _slots(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return grams >> np.uint64(64 - SLOT_BITS), grams & np.uint64((1 << SLOT_BITS) - 1)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and the part of the text's n-grams that it has; ``und`` and 0 for a text without letters."""
        hits, total = np.zeros(len(self.languages)), 0
        for grams in letter_grams(text):
            first, second = self._slots(grams)
            hits += self._counts([s[first] & s[second] for s in self.slots])
            total += len(grams)
        if not total or not self.languages:
            return "und", 0.0
        shares = (hits / total - self.chance) / (1 - self.chance)
        best = int(shares.argmax())
        return self.languages[best], float(min(1.0, max(0.0, shares[best])))


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                    rows_per_language: int = 1000, grams_per_language: int = 20_000) -> LanguageFilter:
    """A filter of each language's most frequent n-grams, from about ``rows_per_language`` of its rows.

    Rows are picked by a hash of their key; null texts and languages are left out.
    """
    known = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"), F.pmod(F.xxhash64(key), F.lit(1 << 30)).alias("pick"))
    rows = {r.lang: r.n for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    limits = F.create_map(*[F.lit(x) for name, n in rows.items() for x in (name, (1 << 30) * rows_per_language // n)])
    picked = F.col("pick") < limits[F.col("lang")] if rows else F.lit(False)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column("lang").to_pylist())
            for name in np.unique(names):
                texts = batch.column("text").filter(pa.array(names == name))
                grams = [g for t in texts for g in letter_grams(t.as_py())]
                if grams:
                    gram, n = np.unique(np.concatenate(grams), return_counts=True)
                    yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(gram)), "gram": gram.view(np.int64), "n": n.astype(np.int64)})

    counts = known.where(picked).select("lang", "text").mapInArrow(count, "lang string, gram bigint, n bigint")
    top = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    best = (counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
            .withColumn("rank", F.row_number().over(top)).where(F.col("rank") <= grams_per_language)
            .groupBy("lang").agg(F.collect_list("gram").alias("grams")))
    return LanguageFilter({r.lang: np.array(r.grams, np.int64).view(np.uint64) for r in best.collect()})


def identify_languages(docs: DataFrame, languages: LanguageFilter, text: str = "text") -> DataFrame:
    """All rows of ``docs`` with ``lang_pred`` and ``lang_score`` (0 to 1), from whole texts.

    Null texts and texts without a letter get ``und`` and 0.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "lang_score")]
    shared = docs.sparkSession.sparkContext.broadcast(languages)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch.column(text)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], names=[*kept, "lang_pred", "lang_score"])

    return docs.mapInArrow(predict, StructType([*docs.select(*kept).schema, *StructType.fromDDL("lang_pred string, lang_score double")]))


def held_out(parts: int, part: int, key: str = "doc_id") -> Column:
    """Whether a row is kept for testing: one of ``parts`` by the CRC32 of its key as text."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of those that have one.

    Columns: doc_id, held_out (not learned from), lang_pred, score.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text", "lang", held_out(3, 1).alias("held_out"))
    languages = learn_languages(docs.where(~F.col("held_out")))
    return (identify_languages(docs.select("doc_id", "held_out", "text"), languages)
            .select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score")))
