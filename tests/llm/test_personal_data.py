"""Personal data: patterns against plain regular expressions, and labels carried to other notations."""

import random
import re

import numpy as np
import pytest

from quarry.llm import personal_data as pd


def plain(text):
    """The patterns as plain expressions, which take long on long texts."""
    out = [(m.start(), 1, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
            if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        if 14 <= len(digits) <= 19 and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0:
            out.append((m.start(), 3, m.end()))
    out += [(m.start(), 4, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(out)


def test_patterns_equal_plain_expressions():
    pick = random.Random(8)
    parts = ["a", "b.c", "@", "@", ".", "1", "25", "300", ".", ".", "+", "-", " ", "(", ")", "é", "4111111111111111", "0000", "_", "%"]
    for _ in range(20_000):
        text = "".join(pick.choices(parts, k=pick.randint(0, 25)))
        assert [(s.start, s.kind, s.end) for s in pd.well_formed(text)] == plain(text), text


# Made-up people: none of these numbers and addresses belongs to anyone.
def letters(n, seed=0):
    pick = random.Random(seed)
    out = []
    for i in range(n):
        phone = f"+1 (555) {pick.randint(200, 999)}-{pick.randint(1000, 9999)}"
        ip = ".".join(str(pick.randint(1, 254)) for _ in range(4))
        out.append(f"Dear {i}, order {pick.randint(10**7, 10**11)} was sent. Write to p{i}@mail.example.com or call {phone}. Seen from {ip}.")
    return out


@pytest.fixture(scope="module")
def field():
    return pd.train_field(letters(300))


def found(spark, field, *texts):
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id int, text string, personal int")
    rows = pd.find_personal_data(docs, field).orderBy("doc_id").collect()
    return [[(s.kind, t[s.start:s.end], s.known) for s in r.personal] for r, t in zip(rows, texts)]


def test_other_notations_of_known_values_are_found(spark, field):
    far = "nothing to see here " * 500
    got = found(spark, field,
                f"Call +1 (555) 234-8765 today. {far} Again: 555-234-8765, order 77123456.",
                f"ann.lee (at) mail.example.com {far} ann.lee@mail.example.com",
                "Order 555-234-8765 has shipped, ref 2024-11-05 1234567.", None, "")
    assert got[0] == [("phone", "+1 (555) 234-8765", True), ("phone", "555-234-8765", False)]
    assert got[1] == [("email", "ann.lee (at) mail.example.com", False), ("email", "ann.lee@mail.example.com", True)]
    assert got[2:] == [[], [], []]


def test_belief_propagation_equals_all_assignments_on_a_tree(field):
    graph = pd.Graph()
    text = "1234567 then 555-888-9999 and +1 555 888 9999"
    known = pd.well_formed(text)
    graph.add(text, sorted(known + pd.loose(text, known)))
    graph.chain = [(0, 1)]
    unary = np.zeros((3, 5))
    np.add.at(unary, graph.rows, field.unary[graph.columns])
    joint = np.exp(unary[0][:, None] + unary[1][None] + field.pairs[0] + field.pairs[1][graph.known[2]][None])
    assert graph.skip == [(2, 1)]
    got = field.label(graph)
    assert np.allclose(got[0], joint.sum(1) / joint.sum(), atol=1e-3) and np.allclose(got[1], joint.sum(0) / joint.sum(), atol=1e-3)


def test_long_odd_texts_take_linear_time(spark, field):
    odd = ["a" * 2_000_000 + "@", "1" * 2_000_000, "1.2." * 500_000, "+1(((" * 400_000, "1 " * 1_000_000 + "a", "a@" * 1_000_000,
           "x@y.zz " * 20_000, "555-1234, " * 200_000]
    assert [len(x) for x in found(spark, field, *odd)] == [0, 0, 500_000 // 2, 0, 0, 0, 20_000, 0]


def test_without_examples_only_patterns_count(spark):
    docs = spark.createDataFrame([(1, "x@y.zz or x (at) y.zz"), (None, None)], "doc_id bigint, text string")
    field = pd.learn_field(docs.limit(0))
    assert found(spark, field, "x@y.zz or x (at) y.zz") == [[("email", "x@y.zz", True)]]
    assert pd.find_personal_data(docs.limit(0), field).count() == 0
