"""Token ids in a directly addressable binary layout.

Ids are cut into chunks of eight bits.  The lowest chunks of all ids form the first level; a bitmap marks the
ids that go on, whose next chunks form the second level, and so on.  Running counts of the bitmap's ones (the
rank directory) lead from an id's place on one level to its place on the next, so any token can be read
without decoding those around it.

Files are Parquet tables with one row per segment: a run of whole documents with about a million tokens.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from quarry.workspace import new_run_dir, table_path

SEGMENT_TOKENS = 1 << 20
RANK_BYTES = 64
#: Texts encoded together: the more there are, the fewer words are encoded again, at about 15 times this much memory.
ENCODED_BYTES = 20 << 20
LETTERS = "".join(c for c in map(chr, range(256)) if c.isalpha() and c not in "\u00aa\u00b5\u00ba")
#: A line with one word: Latin letters and a tail of punctuation, or anything else.
WORD = re.compile(f"^(?:([{LETTERS}]+)([.,;:!?]*)|(.*))$", re.MULTILINE)

LEVEL = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
SEGMENT = """part int, part_start bigint, n_tokens bigint, keys array<bigint>, lengths array<bigint>,
             levels array<struct<chunks: binary, more: binary, ranks: binary>>"""


def encode_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of an array of token ids; each has its chunks, the bitmap of ids that go on, and its ranks."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        more = np.packbits(rest > 255, bitorder="little")
        counts = np.add.reduceat(np.bitwise_count(more).astype(np.uint32), np.arange(0, len(more), RANK_BYTES)) if len(more) else []
        ranks = np.append(0, np.cumsum(counts)).astype("<u4")
        levels.append({"chunks": rest.astype(np.uint8).tobytes(), "more": more.tobytes(), "ranks": ranks.tobytes()})
        rest = rest[rest > 255] >> 8
    return levels


class TokenIds:
    """Reads token ids from their levels."""

    def __init__(self, levels: list[dict[str, bytes]]):
        self.levels = [(np.frombuffer(x["chunks"], np.uint8), np.frombuffer(x["more"], np.uint8), np.frombuffer(x["ranks"], "<u4"))
                       for x in levels]

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, at: int) -> int:
        """One token id, from one chunk per level."""
        value = 0
        for shift, (chunks, more, ranks) in enumerate(self.levels):
            value |= int(chunks[at]) << (8 * shift)
            byte, bit = divmod(at, 8)
            if not more[byte] >> bit & 1:
                return value
            block = byte // RANK_BYTES
            below = int(more[byte]) & ((1 << bit) - 1)
            at = int(ranks[block]) + int(np.bitwise_count(more[block * RANK_BYTES:byte]).sum()) + below.bit_count()
        raise ValueError("the last level goes on")

    def all(self) -> np.ndarray:
        """All token ids."""
        higher = np.empty(0, np.uint32)
        for chunks, more, _ in reversed(self.levels):
            ids = chunks.astype(np.uint32)
            ids[np.unpackbits(more, count=len(ids), bitorder="little").view(bool)] |= higher << 8
            higher = ids
        return higher


class Pieces:
    """Sequences of ids kept one after another, each as long as its size."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray):
        self.ids, self.sizes = ids, sizes
        self.starts = np.cumsum(sizes) - sizes

    def join(self, order: np.ndarray) -> np.ndarray:
        """The sequences with the given numbers, one after another."""
        sizes = self.sizes[order]
        ends = np.cumsum(sizes)
        return self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[order] - ends + sizes, sizes)]


class WordEncoder:
    """Encodes texts with a BPE tokenizer that drops white space and marks word ends, and so takes words one by one.

    Every different word of a batch goes through the tokenizer once.  Texts are cut only at blanks and line feeds,
    where such a tokenizer cuts them too.  Words of Latin letters skip its normaliser and splitter, which map each of
    these letters by itself, and a tail of punctuation is encoded apart from its word.
    """

    def __init__(self, tokenizer: str):
        self.whole = Tokenizer.from_str(tokenizer)
        parts = json.loads(tokenizer)
        self.merges = Tokenizer.from_str(json.dumps(parts | {"normalizer": None, "pre_tokenizer": None, "added_tokens": []}))
        suffix = parts["model"]["end_of_word_suffix"]
        self.ends = np.array([self.whole.id_to_token(i).endswith(suffix) for i in range(self.whole.get_vocab_size())])
        self.letters = str.maketrans({c: self.whole.pre_tokenizer.pre_tokenize_str(self.whole.normalizer.normalize_str(c))[0][0]
                                      for c in LETTERS})

    def _words(self, words: list[str]) -> Pieces:
        """The ids of each word."""
        # Words hold no line feeds, so all of them go through each step as one text.
        parts = WORD.findall("\n".join(words))
        stems = {s: i for i, s in enumerate(dict.fromkeys(s for s, _, _ in parts if s))}
        spelled = "\n".join(stems).translate(self.letters).split("\n") if stems else []
        groups = [spelled[i:i + 1000] for i in range(0, len(spelled), 1000)]
        ids = [np.array(e.ids, "<u4") for e in self.merges.encode_batch_fast(groups, is_pretokenized=True, add_special_tokens=False)]
        ids = np.concatenate([*ids, np.empty(0, "<u4")])
        sizes = np.diff(np.flatnonzero(self.ends[ids]), prepend=-1)

        others = {w: i for i, w in enumerate(dict.fromkeys(t or o for _, t, o in parts), len(stems))}
        more = [np.array(e.ids, "<u4") for e in self.whole.encode_batch_fast(list(others), add_special_tokens=False)]
        pieces = Pieces(np.concatenate([ids, *more]), np.append(sizes, [len(x) for x in more]).astype(np.int64))
        empty = len(pieces.sizes)
        pieces.sizes, pieces.starts = np.append(pieces.sizes, 0), np.append(pieces.starts, 0)
        order = np.array([(stems[s], others[t] if t else empty) if s else (others[o], empty) for s, t, o in parts], np.int64)
        return Pieces(pieces.join(order.ravel()), pieces.sizes[order].sum(axis=1))

    def encode(self, texts: list[str | None] | pa.Array) -> list[np.ndarray]:
        """The token ids of each text; a null text has none."""
        split = pc.split_pattern(pc.replace_substring(pc.fill_null(pa.array(texts, pa.string()), ""), "\n", " "), " ")
        coded = split.flatten().dictionary_encode()
        if not len(coded):
            return []
        words, codes = self._words(coded.dictionary.to_pylist()), coded.indices.to_numpy()
        ends = np.cumsum(pc.list_value_length(split).to_numpy())
        found = [words.join(codes[a:b]) for a, b in zip([0, *ends], ends)]
        # Python workers outlive their tasks, and Arrow would keep this memory for as long.
        del split, coded, codes
        pa.default_memory_pool().release_unused()
        return found


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> WordEncoder:
    return WordEncoder(tokenizer)


def write_token_ids(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text",
                    order: Sequence[str] = ()) -> None:
    """Encode every text whole, append ``end_id`` to each, and write the ids in ascending order of ``order``.

    Without ``order`` they follow ``key``: null keys come first, and rows with one key are ordered by their texts'
    hashes.  Null texts count as empty.
    The tokenizer must encode words by themselves (see WordEncoder; a sample sentence is checked).  An empty
    table gives no segments.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = json.dumps(json.load(f))
    encoder = WordEncoder(tokenizer)
    sample = "It's 12 o'clock,\nisn't it?  <Çà> et là!"
    if encoder.whole.encode(sample, add_special_tokens=False).ids != encoder.encode([sample])[0].tolist():
        raise ValueError(f"{tokenizer_file} does not encode words by themselves")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, keys, ids, size = TaskContext.get().partitionId(), 0, [], [], 0
        # Tasks already run side by side.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"

        def segment() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([start], pa.int64()), pa.array([size], pa.int64()),
                 pa.array([keys], pa.list_(pa.int64())), pa.array([[len(x) for x in ids]], pa.list_(pa.int64())),
                 pa.array([encode_levels(np.concatenate(ids))], pa.list_(LEVEL))],
                names=["part", "part_start", "n_tokens", "keys", "lengths", "levels"])

        for batch in batches:
            group = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // ENCODED_BYTES
            edges = [0, *np.flatnonzero(np.diff(group)) + 1, batch.num_rows]
            for rows in (batch.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a):
                for k, found in zip(rows.column(0).to_pylist(), _encoder(tokenizer).encode(rows.column(1))):
                    keys.append(k)
                    ids.append(np.append(found, np.uint32(end_id)))
                    size += len(ids[-1])
                    if size >= SEGMENT_TOKENS:
                        yield segment()
                        start, keys, ids, size = start + size, [], [], 0
        if keys:
            yield segment()

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by = [F.col(c) for c in order] or [F.col(key).cast("long"), F.xxhash64(text)]
    places = [f"place_{i}" for i in range(len(by))]
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), *(c.alias(p) for c, p in zip(by, places)))
    (rows.repartitionByRange(parts, *places).sortWithinPartitions(*places).select("key", "text")
     .mapInArrow(encode, SEGMENT).write.parquet(path))


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents of written token ids: key, start (ids of all documents before it), n_tokens and ids_crc32.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """
    segments = spark.read.schema(SEGMENT).parquet(path)
    # One row per task that wrote segments.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in ("start", "keys", "lengths", "levels")}
                data, ends = TokenIds(row["levels"]).all().astype("<u4"), np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                sums = [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_pydict({"key": pa.array(row["keys"], pa.int64()), "start": pa.array(row["start"] + starts, pa.int64()),
                                                  "n_tokens": pa.array(row["lengths"], pa.int64()), "ids_crc32": pa.array(sums, pa.int64())})

    placed = segments.join(F.broadcast(parts), "part").withColumn("start", F.col("before") + F.col("part_start"))
    return placed.mapInArrow(decode, "key bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write ``documents`` as token ids and list from the files where each document lies.

    Columns: doc_id, start, n_tokens (with the end id 1), ids_crc32.  The tokenizer's folder defaults to the
    environment variable TOKENIZER_DIR.
    """
    return token_ids_of(spark, spark.read.parquet(table_path(data_dir, "documents")), tokenizer_dir)


def token_ids_of(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None, order: Sequence[str] = ()) -> DataFrame:
    """``tokenized_documents`` for any table with the columns doc_id and text, in ascending order of ``order`` if given."""
    path = new_run_dir(spark, "tokens")
    write_token_ids(docs, path, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1, order=order)
    return read_token_documents(spark, path).withColumnRenamed("key", "doc_id")
