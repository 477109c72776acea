"""Spelling variants: words that differ by one letter, grouped under the form that is far more frequent.

Near words come from a composition of finite-state machines: the minimal acceptor of the vocabulary, a transducer
that makes one edit, and the acceptor again.  What one edit leaves of a word includes its first or its last half, so
the composition falls apart by the state that this half leads to: each partition starts from there, with an acceptor
of the words that share the half.  Last halves are read backwards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.workspace import checkpoint_root

LETTERS = r"[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_in(text: str, letters: int = 1) -> Column:
    """All maximal runs of at least ``letters`` Latin letters in a text, with A-Z in lower case."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(f"{LETTERS}{{{letters},}}"), F.lit(0))


class Acceptor:
    """The minimal acceptor of a sorted list of words: equal sets of endings share one state.

    ``arcs[state]`` maps letters to states, ``sizes[state]`` has bit i set if an ending of i letters is accepted.
    """

    def __init__(self, words: list[str]):
        self.arcs: list[dict[str, int]] = []
        self.sizes: list[int] = []
        self.known: dict[tuple, int] = {}
        self.endings: dict[tuple[int, int, int], list[str]] = {}
        self.start = self._state(words, 0)

    def _state(self, words: list[str], depth: int) -> int:
        final = len(words[0]) == depth
        arcs = {c: self._state(list(part), depth + 1) for c, part in groupby(words[final:], lambda w: w[depth])}
        key = (final, *arcs.items())
        if key not in self.known:
            self.known[key] = len(self.arcs)
            self.arcs.append(arcs)
            size = int(final)
            for state in arcs.values():
                size |= self.sizes[state] << 1
            self.sizes.append(size)
        return self.known[key]

    def common(self, a: int, b: int, size: int) -> list[str]:
        """Endings of ``size`` letters that both states accept."""
        if not (self.sizes[a] & self.sizes[b]) >> size & 1:
            return []
        if not size:
            return [""]
        if a > b:
            a, b = b, a
        if (found := self.endings.get((a, b, size))) is None:
            x, y = self.arcs[a], self.arcs[b]
            found = self.endings[a, b, size] = [c + rest for c in x.keys() & y.keys() for rest in self.common(x[c], y[c], size - 1)]
        return found

    def one_edit_pairs(self, size: int) -> Iterator[tuple[str, str]]:
        """Pairs of accepted words that are one edit apart, where the first has ``size`` letters and the second as many or one more."""
        stack = [(self.start, "")]
        while stack:
            state, read = stack.pop()
            arcs, left = list(self.arcs[state].items()), size - len(read)
            for i, (c, after) in enumerate(arcs):
                stack.append((after, read + c))
                if left > 0:
                    for d, other in arcs[:i]:
                        for rest in self.common(after, other, left - 1):
                            yield read + c + rest, read + d + rest
                for rest in self.common(state, after, left) if left >= 0 else ():
                    # An inserted letter that repeats the next one is the same word wherever it stands.
                    if rest[:1] != c:
                        yield read + rest, read + c + rest


def near_words(size: int, backwards: bool, half: str, words: Iterable[tuple[str, int]]) -> Iterator[tuple[str, int, str, int]]:
    """(word, near words, most frequent near word, its count) within the words that share a half.

    Pairs have a shorter word of ``size`` letters.  Those that share the first half belong to its partition alone.
    """
    counts = dict(words)
    turn = (lambda w: w[::-1]) if backwards else (lambda w: w)
    ends = sorted(turn(w)[len(half):] for w in counts)
    found: dict[str, tuple[int, int, str]] = {}
    half = turn(half)
    for pair in Acceptor(ends).one_edit_pairs(size - len(half)) if len(ends) > 1 else ():
        a, b = (turn(half + w) for w in pair)
        if not backwards or a[:len(half)] != b[:len(half)]:
            for word, near in ((a, b), (b, a)):
                n, most, best = found.get(word, (0, 0, ""))
                count = counts[near]
                if count > most or count == most and near < best:
                    most, best = count, near
                found[word] = n + 1, most, best
    for word, (n, most, best) in found.items():
        yield word, n, best, most


def _near_in_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    out: list[tuple] = []

    def table() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.string(), pa.int64(), pa.string(), pa.int64()))],
                                          names=["word", "n_near", "near", "near_n"])

    for (size, backwards, half), members in groupby(rows, lambda r: r[:3]):
        out += near_words(size, backwards, half, (r[3:] for r in members))
        if len(out) > 50_000:
            yield table()
            out.clear()
    if out:
        yield table()


def group_spellings(words: DataFrame, word: str = "word", least_letters: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Rows word, form, root, n, n_near, form_n for every different word of ``words`` (one row per occurrence).

    Words with fewer than ``least_letters`` letters or ``least_count`` occurrences are left out.  Two words are near
    if they differ by one inserted, deleted or replaced letter; ``n_near`` counts these.  The form of a word is its
    most frequent near word (of equal ones the first in order) if that occurs ``ratio`` times as often, else null.
    Forms followed to the last give the root; a word without form is its own.  Null words are left out, and an
    empty table gives no rows.
    """
    checkpoint_root(words.sparkSession)
    known = (words.groupBy(F.col(word).alias("word")).agg(F.count("*").alias("n"))
             .where((F.col("n") >= least_count) & (F.length("word") >= least_letters)).checkpoint())
    size = F.length("word")
    halves = (known.withColumn("size", F.explode(F.array(size, size - 1))).where(F.col("size") >= least_letters)
              .withColumn("backwards", F.explode(F.array(F.lit(False), F.lit(True))))
              .selectExpr("size", "backwards", "if(backwards, right(word, size div 2), left(word, size div 2)) AS half", "word", "n"))
    partition = ["size", "backwards", "half"]
    near = (halves.repartition(*partition).sortWithinPartitions(*partition)
            .mapInArrow(_near_in_partitions, "word string, n_near bigint, near string, near_n bigint")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    forms = known.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.less") >= ratio * F.col("n"), F.struct(F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n"))).alias("best")
    ).select("word", "n", "n_near", "best.*").checkpoint()

    # Counts grow by ``ratio`` with each step, so chains of forms are short.
    steps = forms.where("form IS NOT NULL").select(F.col("word").alias("root"), F.col("form").alias("next"))
    open_chains, roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), None
    while not open_chains.isEmpty():
        moved = open_chains.join(steps, "root", "left").checkpoint()
        ended = moved.where("next IS NULL").select("word", "root")
        roots = ended if roots is None else roots.union(ended)
        open_chains = moved.where("next IS NOT NULL").select("word", F.col("next").alias("root"))
    if roots is None:
        return forms.select("word", "form", F.col("word").alias("root"), "n", "n_near", "form_n")
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
