"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter
from itertools import combinations

import pytest

from quarry.llm import spellings


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(words, letters, least, ratio):
    n = {w: c for w, c in Counter(words).items() if w is not None and c >= least and len(w) >= letters}
    near = {w: [] for w in n}
    for a, b in combinations(n, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {w: min(near[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: f if f and n[f] >= ratio * n[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n)


# Made-up words over few letters, so that many are near each other.
RANDOM = random.Random(4)


def corpus(letters, alphabet):
    words = []
    for _ in range(400):
        w = "".join(RANDOM.choices(alphabet, k=RANDOM.randint(letters - 1, letters + 4)))
        words += [w] * RANDOM.choice([1, 2, 3, 40, 500])
    return [*words, None, "", "é" * letters, "é" * letters, "é" * (letters + 1)]


@pytest.mark.parametrize("letters, alphabet", [(7, "ab"), (4, "abé"), (7, "aabcdé")])
def test_groups_equal_a_comparison_of_all_pairs(spark, letters, alphabet):
    words = corpus(letters, alphabet)
    got = spellings.group_spellings(spark.createDataFrame([(w, 1) for w in words], "word string, n int"), least_letters=letters, ratio=3)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == plain(words, letters, 2, 3)


def test_words_of_texts_and_empty_tables(spark):
    texts = spark.createDataFrame([("Straße ÄB1cd, x×y", ), (None, ), ("", )], "text string")
    found = [r[0] for r in texts.select(spellings.words_in("text", 2)).collect()]
    assert found == [["straße", "Äb", "cd", "x×y"], None, []]
    assert spellings.group_spellings(spark.createDataFrame([], "word string")).count() == 0
