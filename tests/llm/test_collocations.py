"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import collocations


def plain(rows, width, least, best):
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + width, len(words)) + 1))
    phrases = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    inside = {(q[0], *q[i:j]) for q in phrases for i in range(1, len(q)) for j in range(i + 2, len(q) + 1)
              if j - i < len(q) - 1 and phrases[q] >= phrases[(q[0], *q[i:j])]}
    out = []
    for lang in n:
        found = []
        for p, a in phrases.items():
            if p[0] == lang and p not in inside:
                cuts = [(1000 * a * n[lang] // (f[p[:k + 1]] * f[(lang, *p[k + 1:])]), k) for k in range(1, len(p) - 1)]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(p[1:]).encode(), f[p[:k + 1]], f[(lang, *p[k + 1:])]))
        out += [(lang, i + 1, w.decode(), -a, l, r, n[lang], -s) for i, (s, a, w, l, r) in enumerate(sorted(found)[:best])]
    return sorted(out)


# Made-up texts: few words, so that phrases repeat and overlap, with odd marks, blanks and letters.
RANDOM = random.Random(11)
WORDS = ["a", "A", "b", "The", "the", "of", "é", "É", "日本", "x\x01", "x", "10%", "_", " "]
MARKS = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\r\n", " ;"]
TEXTS = [(RANDOM.choice(["en", "en", "en", "p q/%", None, "und"]),
          "".join(RANDOM.choice(WORDS) + RANDOM.choice(MARKS) for _ in range(RANDOM.choice([0, 1, 30, 80])))) for _ in range(200)]
ODD = [("en", None), ("en", ""), ("fr", " .\n"), ("en", "a b " * 3000), ("en", "w" * 5000), *[("en", "one two three four five six")] * 9]


@pytest.mark.parametrize("range_bytes", [700, 1 << 30])
def test_collocations_equal_a_plain_count(spark, range_bytes):
    rows = TEXTS + ODD
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, phrase string").repartition(4)
    got = collocations.find_collocations(docs, least=5, best=40, range_bytes=range_bytes)
    assert sorted(map(tuple, got.collect())) == plain(rows, 5, 5, 40)


def test_collocations_of_an_empty_table(spark):
    assert collocations.find_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_partitions_of_equal_keys():
    rows = np.random.default_rng(3).integers(0, 4, (500, 3))
    rows[rows[:, 1] == 0, 1:] = -1
    weights = np.arange(500) % 3
    got = {tuple(rows[r, :d].tolist()): w for r, d, w in collocations.equal_partitions(list(rows.T), weights, 7)}
    want = Counter()
    for row, w in zip(rows.tolist(), weights.tolist()):
        for d in range(1, 4):
            if row[d - 1] >= 0:
                want[tuple(row[:d])] += w
    assert got == {k: v for k, v in want.items() if v >= 7}


def test_only_runs_of_frequent_pairs_are_counted_further():
    codes = np.array([0, 1, 2, -1, 0, 1, 2, 3, 0, -1], np.int32)
    frequent = np.zeros(collocations.PAIR_BITS // 8 + 1, np.uint8)
    for first, second in ((0, 1), (1, 2), (2, 3)):
        bit = (first << 31 | second) % collocations.PAIR_BITS
        frequent[bit >> 3] |= 1 << (bit & 7)
    runs = np.transpose(collocations.runs_of_words(codes, frequent, 4))
    assert runs.tolist() == [[0, 1, 2, -1], [0, 1, 2, 3], [1, 2, 3, -1]]


def test_rare_triples_of_frequent_pairs_are_not_counted_further():
    # Made-up texts of two tasks: 0 1 2 3 occurs 300 times in all; 0 1 4 and 5 1 2 once, though both of their pairs are frequent.
    texts = [np.array([0, 1, 2, 3, -1] * 150 + rare, np.int32) for rare in ([0, 1, 4, -1], [5, 1, 2, -1])]
    frequent = np.full(collocations.PAIR_BITS // 8 + 1, 255, np.uint8)
    encoded = [pa.RecordBatch.from_pydict({"codes": [pa.compress(t.tobytes(), "zstd", asbytes=True)], "bytes": [t.nbytes]}) for t in texts]
    counted = [b for e in encoded for b in collocations.count_triples(iter([e]), frequent, 300)]
    triples = np.zeros(collocations.TRIPLE_COUNTERS // 8, np.uint8)
    for batch in collocations.mark_triples(iter(counted), 300):
        at = batch["block"][0].as_py() * collocations.COUNTER_BLOCK // 8
        triples[at:at + collocations.COUNTER_BLOCK // 8] = np.frombuffer(batch["marks"][0].as_py(), np.uint8)
    runs = [run for t in texts for run in np.transpose(collocations.runs_of_words(t, frequent, 4, triples)).tolist()]
    assert Counter(map(tuple, runs)) == {(0, 1, 2, 3): 300, (1, 2, 3, -1): 300}
