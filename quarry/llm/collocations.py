"""Phrases whose words stand together more often than chance, from exact counts over all documents.

A phrase is at most as frequent as any phrase within it, so the texts are read four times, and each time less is left
to count: all words; the pairs of frequent words; the triples of frequent pairs, in counters that several triples share;
and the runs of words in which every triple has a counter that reaches the least count.  Runs that begin with the same three words meet in one task, which partitions them by one word after another (multikey three-way
quicksort).  The weight of an equal partition is the count of the phrase that its runs share, and partitions below the
least count are abandoned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.workspace import table_path

#: A-Z in lower case, tabs as blanks, and the marks and line ends that part pieces as line feeds.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else 32 if b == 9 else 10 if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))

SLICE_BYTES = 16 << 20
HELD_WORDS = 1 << 22

#: Frequent pairs are marked in a map of so many bits (a prime).  A rare pair that shares its bit with a frequent one
#: stays in its runs and is dropped when these are counted.
PAIR_BITS = (1 << 27) - 39

#: Triples share so many counters (a power of two), which tasks send on in blocks.  A counter is never below the count of
#: any of its triples, so no frequent triple is lost; a rare one that is kept is dropped when the runs are counted.
TRIPLE_COUNTERS = 1 << 26
COUNTER_BLOCK = 1 << 18


def _texts_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.DictionaryArray]]:
    """The words of some texts of one language in their order, with a line feed wherever a piece ends."""
    def words() -> Iterator[tuple[str, pa.DictionaryArray]]:
        for lang, texts in held.items():
            folded = b"\n".join([*texts, b""]).translate(_FOLD).replace(b"\n", b" \n ")
            split = pc.split_pattern(pa.array([folded], pa.large_binary()), b" ").flatten()
            yield lang, split.filter(pc.greater(pc.binary_length(split), 0)).dictionary_encode()

    held: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = (text.as_py() or "").encode()
            held.setdefault(lang, []).append(text)
            size += len(text)
            if size > SLICE_BYTES:
                yield from words()
                held, size = {}, 0
    yield from words()


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows lang, word and n from rows of language and text."""
    for lang, words in _texts_by_language(batches):
        n = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
        found = pa.table({"lang": pa.repeat(lang, len(n)), "word": words.dictionary.cast(pa.string()), "n": n})
        yield from found.filter(pc.field("word") != "\n").to_batches(max_chunksize=100_000)


class Vocabulary:
    """Numbers for the frequent words of each language."""

    def __init__(self, words: pa.Table):
        words = words.select(["lang", "word"]).sort_by("lang").combine_chunks()
        self.lang, self.word = (pa.concat_arrays(words[c].chunks) if len(words) else pa.array([], pa.string()) for c in ("lang", "word"))
        runs = pc.run_end_encode(self.lang)
        ends = runs.run_ends.to_pylist()
        self.ranges = dict(zip(runs.values.to_pylist(), zip([0, *ends], ends)))

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts as 32-bit numbers of their words, with -1 for rare words and the ends of pieces, one or more in a row.

        Rows codes (compressed) and bytes (their size when they are not).
        """
        for lang, words in _texts_by_language(batches):
            first, end = self.ranges.get(lang, (0, 0))
            known = self.word[first:end].cast(pa.large_binary())
            numbers = pc.fill_null(pc.index_in(words.dictionary, value_set=known), -1 - first).to_numpy() + first
            codes = numbers.astype(np.int32)[words.indices.to_numpy()]
            codes = codes[(codes >= 0) | np.append(True, codes[:-1] >= 0)]
            packed = pa.compress(codes.tobytes(), "zstd", asbytes=True)
            yield pa.RecordBatch.from_pydict({"codes": pa.array([packed], pa.binary()), "bytes": pa.array([codes.nbytes], pa.int64())})

    def phrases(self, words: list[np.ndarray], n: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Rows lang, phrase, size and n from the numbers of the first words, of the second words, and so on."""
        joined = pc.binary_join_element_wise(*[self.word.take(pa.array(w)) for w in words], " ")
        found = pa.table({"lang": self.lang.take(pa.array(words[0])), "phrase": joined, "size": pa.repeat(pa.scalar(len(words), pa.int32()), len(n)), "n": n})
        yield from found.to_batches(max_chunksize=100_000)


def _codes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Encoded texts, some millions of words at a time."""
    held: list[np.ndarray] = []
    for batch in batches:
        for codes, size in zip(batch["codes"], batch["bytes"].to_pylist()):
            held.append(np.frombuffer(pa.decompress(codes.as_buffer(), size, "zstd"), np.int32))
            if sum(map(len, held)) > HELD_WORDS:
                yield np.concatenate(held)
                held = []
    if held:
        yield np.concatenate(held)


def _pairs(codes: np.ndarray) -> np.ndarray:
    """Each word with the next one as one number, below 0 where either is rare or a piece ends."""
    return np.where((codes[:-1] >= 0) & (codes[1:] >= 0), codes[:-1].astype(np.int64) << 31 | codes[1:], -1)


def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows pair and n from encoded texts."""
    for codes in _codes(batches):
        pairs = _pairs(codes)
        found = pa.table(dict(zip(("pair", "n"), np.unique(pairs[pairs >= 0], return_counts=True))))
        yield from found.to_batches(max_chunksize=100_000)


def _marked(bits: np.ndarray, marks: np.ndarray) -> np.ndarray:
    return (marks[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).astype(bool)


def triples_of_words(codes: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where three words stand whose two pairs are marked as frequent, and the counter of each such triple."""
    pairs = _pairs(codes)
    at = np.flatnonzero(pairs >= 0)
    linked = np.zeros(len(codes), bool)
    linked[at] = _marked(pairs[at] % PAIR_BITS, frequent)
    start = np.flatnonzero(linked[:-1] & linked[1:])
    factors = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
    mixed = sum(codes[start + i].astype(np.uint64) * factors[i] for i in range(3))
    return start, (mixed >> np.uint64(32)).astype(np.int64) % TRIPLE_COUNTERS


def count_triples(batches: Iterator[pa.RecordBatch], frequent: np.ndarray, least: int) -> Iterator[pa.RecordBatch]:
    """Rows block and counters (compressed, as most are 0) from encoded texts.  Counters stop at ``least``."""
    counters = np.zeros(TRIPLE_COUNTERS, np.min_scalar_type(least))
    for codes in _codes(batches):
        found, n = np.unique(triples_of_words(codes, frequent)[1], return_counts=True)
        counters[found] = np.minimum(counters[found] + n, least)
    for block, part in enumerate(counters.reshape(-1, COUNTER_BLOCK)):
        if part.any():
            packed = pa.compress(part.tobytes(), "zstd", asbytes=True)
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "counters": pa.array([packed], pa.binary())})


def mark_triples(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Rows block and marks, one bit for each counter whose sum over all tasks reaches ``least``."""
    sums: dict[int, np.ndarray] = {}
    kind = np.min_scalar_type(least)
    for batch in batches:
        for block, counters in zip(batch["block"].to_pylist(), batch["counters"]):
            part = np.frombuffer(pa.decompress(counters.as_buffer(), COUNTER_BLOCK * kind.itemsize, "zstd"), kind)
            sums[block] = np.minimum(sums[block].astype(np.int64) + part, least).astype(kind) if block in sums else part.copy()
    for block, total in sums.items():
        marks = np.packbits(total >= least, bitorder="little").tobytes()
        yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "marks": pa.array([marks], pa.binary())})


def runs_of_words(codes: np.ndarray, frequent: np.ndarray, width: int, triples: np.ndarray | None = None) -> list[np.ndarray]:
    """The runs of 3 to ``width`` words from every word on in which all pairs, and all ``triples`` if given, are marked as frequent.

    Returns the first words of all runs, their second words, and so on; -1 where a run has ended.
    """
    start, counter = triples_of_words(codes, frequent)
    if triples is not None:
        start = start[_marked(counter, triples)]
    linked = np.zeros(len(codes) + width, bool)
    linked[start] = True
    words, goes_on = [codes[start + i] for i in range(3)], np.ones(len(start), bool)
    for i in range(3, width):
        goes_on &= linked[start + i - 2]
        words.append(np.where(goes_on, codes[np.minimum(start + i, len(codes) - 1)], np.int32(-1)))
    return words


def equal_partitions(keys: list[np.ndarray], weights: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(row, depth, weight) of every partition of rows that agree in their first ``depth`` keys and weigh ``least`` or more.

    ``row`` is one of its rows.  Keys below 0 end a row.
    """
    stack = [(np.arange(len(weights)), 0)]
    while stack:
        rows, depth = stack.pop()
        column = keys[depth][rows]
        pivot = column[len(column) // 2]
        equal = column == pivot
        for part, deeper in ((rows[column < pivot], 0), (rows[column > pivot], 0), (rows[equal], 1)):
            if len(part) and (weight := int(weights[part].sum())) >= least:
                if not deeper:
                    stack.append((part, depth))
                elif pivot >= 0:
                    yield part[0], depth + 1, weight
                    if depth + 1 < len(keys):
                        stack.append((part, depth + 1))


def phrase_counts(docs: DataFrame, text: str, lang: str, width: int, least: int, range_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Rows lang, phrase, size and n for every phrase of up to ``width`` words that occurs ``least`` times in a language.

    Second come the languages with the count of all their words.
    """
    context = docs.sparkSession.sparkContext
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    words = rows.mapInArrow(count_words, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n")).checkpoint()
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    often = F.col("n") >= least
    found = [words.where(often).select("lang", F.col("word").alias("phrase"), F.lit(1).alias("size"), "n")]
    known = context.broadcast(Vocabulary(words.where(often).toArrow()))
    if width < 2:
        return found[0], totals

    def spell_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair = batch["pair"].to_numpy()
            yield from known.value.phrases([pair >> 31, pair & (1 << 31) - 1], batch["n"].to_numpy())

    schema = "lang string, phrase string, size int, n bigint"
    codes = rows.mapInArrow(lambda batches: known.value.encode(batches), "codes binary, bytes bigint").checkpoint()
    pairs = codes.mapInArrow(count_pairs, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).where(often).checkpoint()
    found.append(pairs.mapInArrow(spell_pairs, schema))
    if width < 3:
        return reduce(DataFrame.union, found), totals

    bit = F.col("pair") % PAIR_BITS
    marks = pairs.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pair % {PAIR_BITS} % 64 AS int))")).alias("bits")).toArrow()
    frequent = np.zeros(PAIR_BITS // 64 + 1, "<i8")
    frequent[marks["at"].to_numpy()] = marks["bits"].to_numpy()
    marked = context.broadcast(frequent.view(np.uint8))
    blocks = (codes.mapInArrow(lambda batches: count_triples(batches, marked.value, least), "block int, counters binary").repartition("block")
              .mapInArrow(lambda batches: mark_triples(batches, least), "block int, marks binary").toArrow())
    kept = np.zeros((TRIPLE_COUNTERS // COUNTER_BLOCK, COUNTER_BLOCK // 8), np.uint8)
    for block, marks in zip(blocks["block"].to_pylist(), blocks["marks"]):
        kept[block] = np.frombuffer(marks.as_buffer(), np.uint8)
    triples = context.broadcast(kept.reshape(-1))
    names = [f"w{i}" for i in range(width)]

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes in _codes(batches):
            held = pa.table(runs_of_words(codes, marked.value, width, triples.value), names=names)
            yield from held.group_by(names).aggregate([([], "count_all")]).rename_columns([*names, "n"]).to_batches(max_chunksize=100_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        *keys, weights = (np.concatenate([b.column(i).to_numpy() for b in held]) for i in range(width + 1))
        del held
        row, depth, weight = np.array([(0, 0, 0), *equal_partitions(keys, weights, least)]).T
        for size in range(3, width + 1):
            of = depth == size
            yield from known.value.phrases([k[row[of]] for k in keys[:size]], weight[of])

    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    found.append(codes.mapInArrow(runs, ", ".join(f"{w} int" for w in names) + ", n bigint")
                 .repartition(total // range_bytes + 1, *names[:3]).mapInArrow(count, schema))
    return reduce(DataFrame.union, found), totals


def find_collocations(docs: DataFrame, text: str = "text", lang: str = "lang", width: int = 5, least: int = 100,
                      best: int = 2000, range_bytes: int = 8 << 20) -> DataFrame:
    """The ``best`` phrases of two to ``width`` words in each language: lang, rank, phrase, a, l, r, n, score.

    A phrase that occurs ``a`` times is cut in two parts, which occur ``l`` and ``r`` times among the language's
    ``n`` words.  Its score is a thousand times the ratio of ``a`` to the count expected by chance, at the cut where
    this is lowest.  Phrases always found within the same longer phrase are left out.

    Null languages count as ``und``; null and empty texts have no words; repeated rows count each time; an empty
    table gives no rows.  ``range_bytes`` is the text behind each task that counts long phrases.  Every task holds the
    words that occur ``least`` times.
    """
    counts, totals = phrase_counts(docs, text, lang, width, least, range_bytes)
    counts = counts.checkpoint()
    phrases = counts.where("size > 1")

    # A phrase within a longer one is also within one that is longer by a word and at least as frequent.
    inside = (phrases.where("size > 2").withColumn("words", F.split("phrase", " "))
              .select("lang", F.explode(F.expr("array(array_join(slice(words, 1, size - 1), ' '), array_join(slice(words, 2, size - 1), ' '))")).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    kept = phrases.join(inside, ["lang", "phrase"], "left").where("longer IS NULL OR longer < n").withColumn("words", F.split("phrase", " "))

    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.expr("sequence(1, size - 1)")).alias("k")).selectExpr(
        "lang", "phrase", "a", "k", "array_join(slice(words, 1, k), ' ') AS first", "array_join(slice(words, k + 1, 9), ' ') AS rest")
    scored = (cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
              .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
              .join(F.broadcast(totals), "lang")
              .withColumn("score", F.expr("(1000BD * cast(a AS decimal(17, 0)) * cast(n AS decimal(17, 0))) "
                                          "div (cast(l AS decimal(19, 0)) * cast(r AS decimal(19, 0)))")))
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut")).select("lang", "phrase", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (lowest.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collocations of each language of ``documents``: lang, rank, phrase, a, l, r, n, score."""
    return find_collocations(spark.read.parquet(table_path(data_dir, "documents")).select("lang", "text"))
