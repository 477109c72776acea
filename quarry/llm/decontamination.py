"""Search for benchmark passages in documents, with a bounded number of edits.

Two stretches of m characters that differ by e edits share at least m - q + 1 - e * q of their q-grams, all near
one diagonal (place in the document less place in the passage).  Shared q-grams are counted in overlapping
bands of diagonals; bands that reach the bound are verified by an alignment limited to the band.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.llm.words import mix, powers, words_of
from quarry.workspace import table_path

Q = 8
WINDOW, STEP = 120, 30
EDIT_SHARE = 0.06
#: Documents are searched in pieces of this many bytes, and q-grams are compared in groups of at most so many pairs.
PIECE_BYTES = 1 << 20
PAIRS = 1 << 20
BLOCK_BYTES = 4 << 20
FILTER_BITS = 20


def grams(data: bytes) -> np.ndarray:
    """All runs of eight bytes, each as one 64-bit number."""
    x = np.frombuffer(data, np.uint8).astype(np.uint64)
    for step in (1, 2, 4):
        x = x[:-step] | x[step:] << np.uint64(8 * step)
    return x


def fewest_edits(pattern: bytes, data: bytes, most: int) -> tuple[int, int] | None:
    """(edits, end) of the stretch of ``data`` closest to ``pattern``, if it takes ``most`` edits at most.

    ``data`` starts at the lowest diagonal of a band and is longer than ``pattern`` by the band's width.
    """
    width = len(data) - len(pattern)
    row = [0] * (width + 1)
    for i, c in enumerate(pattern):
        above, row = row, []
        left = most + 1
        for j, diagonal in enumerate(above):
            left = min(diagonal + (data[i + j] != c), left + 1, above[j + 1] + 1 if j < width else most + 1)
            row.append(left)
        if min(row) > most:
            return None
    best = min(row)
    return best, len(pattern) + row.index(best)


def first_of_their_kind(data: bytes, at: np.ndarray, reach: int) -> np.ndarray:
    """Which of the places ``at`` have surroundings, ``reach`` bytes either way, that no earlier place has.

    What lies within the surroundings of another place has occurred before, so a search can leave it out.
    """
    padded = np.zeros(len(data) + 2 * reach + 1, np.uint64)
    padded[reach:reach + len(data)] = np.frombuffer(data, np.uint8)
    up, down = powers(max(16, len(padded).bit_length()))
    sums = np.append(np.uint64(0), (padded * up[:len(padded)]).cumsum())
    _, first = np.unique((sums[at + 2 * reach + 1] - sums[at]) * down[at], return_index=True)
    return np.sort(first)


class PassageIndex:
    """The q-grams of a set of passages.  Long passages are cut into windows of WINDOW bytes, one every STEP bytes.

    Passages of less than two q-grams are kept as they are and searched exactly.
    """

    def __init__(self, passages: list[tuple[int, str]]):
        self.windows = []
        for item, text in passages:
            words = words_of(text.lower())
            last = max(0, len(words) - WINDOW)
            self.windows += [(item, words[at:at + WINDOW]) for at in sorted({*range(0, last, STEP), last})]
        self.short = [(item, w) for item, w in self.windows if 1 < len(w) < 2 * Q]
        self.windows = [(item, w, int(len(w) * EDIT_SHARE)) for item, w in self.windows if len(w) >= 2 * Q]
        found = [grams(w) for _, w, _ in self.windows]
        gram = np.concatenate([*found, np.empty(0, np.uint64)])
        order = np.argsort(gram, kind="stable")
        self.gram, first = np.unique(gram[order], return_index=True)
        self.first = np.append(first, len(gram))
        self.window = np.repeat(np.arange(len(found)), [len(g) for g in found])[order]
        self.place = np.concatenate([*(np.arange(len(g)) for g in found), np.empty(0, np.int64)])[order].astype(np.int64)
        self.bound = np.array([max(1, len(w) - Q + 1 - e * Q) for _, w, e in self.windows], np.int64)
        self.edits = np.array([max(1, e) for _, _, e in self.windows], np.int64)
        self.seen = np.zeros(1 << FILTER_BITS, bool)
        self.seen[mix(self.gram) >> np.uint64(64 - FILTER_BITS)] = True

    def find(self, text: str | None) -> list[dict]:
        """The closest stretch for each passage found: item, start and end (bytes of the text's words), edits."""
        data = words_of((text or "").lower())
        best = {item: {"item_id": item, "start": data.find(w), "end": data.find(w) + len(w), "edits": 0} for item, w in self.short if w in data}
        for start in range(0, len(data), PIECE_BYTES):
            self._search(data[start:start + PIECE_BYTES + 4 * WINDOW], start, best)
        return list(best.values())

    def _search(self, data: bytes, offset: int, best: dict[int, dict]) -> None:
        """Search a piece of a text that starts at ``offset`` and improve the closest stretches found so far."""
        if len(data) < 2 * Q or not self.windows:
            return
        all_grams = grams(data)
        at = np.flatnonzero(self.seen[mix(all_grams) >> np.uint64(64 - FILTER_BITS)])
        gram = np.minimum(np.searchsorted(self.gram, all_grams[at]), len(self.gram) - 1)
        same = self.gram[gram] == all_grams[at]
        at, gram = at[same], gram[same]
        if not len(at):
            return
        if (self.first[gram + 1] - self.first[gram]).sum() > PAIRS:
            first = first_of_their_kind(data, at, WINDOW + 2 * int(self.edits.max()))
            at, gram = at[first], gram[first]
        low = self.first[gram]
        counts = self.first[gram + 1] - low
        pairs, begin, known = np.cumsum(counts), 0, {}
        while begin < len(at):
            end = max(np.searchsorted(pairs, pairs[begin] - counts[begin] + PAIRS, "right"), np.searchsorted(at, at[begin] + 3 * WINDOW))
            self._compare(data, at[begin:end], low[begin:end], counts[begin:end], offset, best, known)
            # Groups overlap, so that each stretch lies within one of them.
            begin = np.searchsorted(at, at[end] - 2 * WINDOW) if end < len(at) else end

    def _compare(self, data: bytes, at: np.ndarray, low: np.ndarray, counts: np.ndarray, offset: int, best: dict[int, dict], known: dict) -> None:
        """Count shared q-grams by band and verify the bands that reach the bound."""
        at = np.repeat(at, counts)
        hit = np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
        window = self.window[hit]
        # Bands are twice as wide as the edits allowed and overlap by half: a band's count includes the next half.
        band = (at - self.place[hit] + WINDOW) // self.edits[window]
        keys, shared = np.unique(window * (len(data) + 2 * WINDOW) + band, return_counts=True)
        shared[:-1] += np.where(np.diff(keys) == 1, shared[1:], 0)
        window, band = np.divmod(keys, len(data) + 2 * WINDOW)
        for k in np.flatnonzero(shared >= self.bound[window]):
            item, pattern, edits = self.windows[window[k]]
            if item in best and best[item]["edits"] == 0:
                continue
            step = int(self.edits[window[k]])
            start = max(0, int(band[k]) * step - WINDOW - edits)
            stretch = data[start:start + len(pattern) + 2 * step + 2 * edits]
            if (window[k], stretch) not in known:
                exact = stretch.find(pattern)
                # At the document's end the stretch keeps the band's width, so that every diagonal stays in it.
                known[window[k], stretch] = (0, exact + len(pattern)) if exact >= 0 else fewest_edits(
                    pattern, stretch.ljust(len(pattern) + 2 * step + 2 * edits, b"\0"), edits)
            found = known[window[k], stretch]
            if found and (item not in best or found[0] < best[item]["edits"]):
                end = min(len(data), start + found[1])
                best[item] = {"item_id": item, "start": offset + max(0, end - len(pattern)), "end": offset + end, "edits": found[0]}


PASSAGES = "passages array<struct<item_id: bigint, start: bigint, end: bigint, edits: int>>"


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """All rows of ``docs`` with ``passages``: the benchmark items found in them.

    Case and punctuation do not count.  Each item gives its closest stretch: start and end in bytes of the
    document's words joined by blanks, and the edits it took.  An item is found when 120 characters of it (all of it,
    if shorter) occur with at most 6 edits in 100 characters; windows start every 30 characters, so an excerpt of 150
    characters is found wherever it starts.  Items under 16 characters are found as whole words without edits.  Null
    and wordless texts hold nothing, and an empty table on either side gives no passages.  Long texts are searched
    whole, and what repeats in them is compared once.  Items are handed to the tasks in blocks of BLOCK_BYTES, one after another.
    """
    columns = [c for c in docs.columns if c != "passages"]
    out = docs.select(*columns, F.expr(f"cast(array() AS {PASSAGES.split(' ', 1)[1]}) AS passages"))

    def search(rows: DataFrame, block: list[tuple[int, str]]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(PassageIndex(block))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [old + shared.value.find(t.as_py()) for old, t in zip(batch.column("passages").to_pylist(), batch.column(text))]
                kind = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int32())]))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(found, kind)], names=[*columns, "passages"])

        return rows.mapInArrow(find, StructType([*docs.select(*columns).schema, *StructType.fromDDL(PASSAGES)]))

    block, size = [], 0
    for r in benchmark.where("text IS NOT NULL").select("item_id", "text").toLocalIterator():
        block.append((r.item_id, r.text))
        size += len(r.text)
        if size >= BLOCK_BYTES:
            out, block, size = search(out, block), [], 0
    return search(out, block) if block else out


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of ``benchmark``, one row per document and item.

    Columns: doc_id, item_id, start, end, edits.
    """
    docs, benchmark = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "benchmark"))
    return find_passages(docs.select("doc_id", "text"), benchmark).select("doc_id", F.inline("passages"))
