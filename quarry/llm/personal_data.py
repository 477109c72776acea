"""Personal data in documents: strict patterns, and a skip-chain conditional random field for what they miss.

Patterns find well-formed addresses and numbers.  Documents often repeat these in another notation, such as a phone
number without its country code or an address with "(at)".  The field has a variable for every pattern match
(whose label is known) and for every other number or address.  Factors join each variable to its features, to its
neighbour in the text, and, however far apart, to variables with the same digits or letters.  Loopy belief
propagation then gives equal things equal labels throughout a document.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.workspace import table_path

KINDS = ("email", "ip", "card", "phone")
LABELS = ("other", *KINDS)

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_NUMBER = re.compile(r"(?<![0-9A-Za-z])[0-9]++(?:[ ./()-]{1,2}[0-9]++)*+")
_ADDRESS = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?: ?[\[(]at[\])] ?)[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*+")
_APART = re.compile(r"[^0-9]+")

#: Neighbours in the text are joined up to this many characters apart.
NEAR = 60
PREVIOUS_WORDS = 128


class Span(NamedTuple):
    start: int
    kind: int
    end: int
    known: bool


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    return sum(map(int, digits[-1::-2] + "".join(str(2 * int(d)) for d in digits[-2::-2]))) % 10 == 0


def well_formed(text: str) -> list[Span]:
    """All pattern matches, by start and kind; within a kind they do not overlap."""
    found, done = [], 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            done = m.end()
            found.append(Span(start, 1, done, True))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part[-3:]) < 256 for part in m[0].split(".")):
            found.append(Span(m.start(), 2, m.end(), True))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _APART.sub("", m[0])) <= 19 and luhn(digits):
            found.append(Span(m.start(), 3, m.end(), True))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= len(_APART.sub("", m[0])) <= 15:
            found.append(Span(m.start(), 4, m.end(), True))
    return sorted(found)


def loose(text: str, taken: list[Span]) -> list[Span]:
    """Other numbers of 7 to 19 digits (or four groups) and addresses outside the ``taken`` spans.

    Groups of digits parted by one or two marks or blanks are one number.
    """
    found = [m.span() for m in _NUMBER.finditer(text) if m.end() - m.start() >= 7 and not text[m.end():m.end() + 1].isalpha()]
    found = [s for s in found if len(digits := _APART.sub(" ", text[slice(*s)])) < 60 and identity(digits)]
    if "at)" in text or "at]" in text:
        found += [m.span() for m in _ADDRESS.finditer(text)]
    out, at = [], 0
    for start, end in sorted(found):
        while at < len(taken) and taken[at].end <= start:
            at += 1
        if not any(t.start < end and start < t.end for t in taken[at:at + 4]) and (not out or out[-1].end <= start):
            out.append(Span(start, 0, end, False))
    return out


def identity(value: str) -> str:
    """What notations of one thing share: the last seven digits, the four parts of an IP address, or the letters."""
    if any(c.isalpha() for c in value):
        return re.sub(r"[^a-z0-9]+", "", re.sub(r"@| ?[\[(]at[\])] ?", "", value.lower()))
    groups = _APART.sub(" ", value).split()
    digits = "".join(groups)
    return ".".join(groups) if len(groups) == 4 and max(map(len, groups)) < 4 else digits[-7:] if 7 <= len(digits) <= 19 else ""


def features(value: str, before: str) -> list[int]:
    """Numbers of the features that a value has: its form and the word before it."""
    groups = _APART.sub(" ", value).split()
    word = re.search(r"(\w*)\W*$", before)[1].lower()
    return [0, 1 + min(sum(map(len, groups)), 20), 22 + min(len(groups), 6),
            *(29 + i for i, c in enumerate("@.-/( ") if c in value), 35 + any(c.isalpha() for c in value),
            37 + hash_of(word) % PREVIOUS_WORDS]


def hash_of(word: str) -> int:
    """A hash that is the same in every process."""
    return int.from_bytes(word.encode()[-7:], "little") * 2654435761 >> 11


N_FEATURES = 37 + PREVIOUS_WORDS


class Graph:
    """Variables and factors of many documents; edges never cross documents."""

    def __init__(self) -> None:
        self.known: list[int] = []
        self.rows: list[int] = []
        self.columns: list[int] = []
        self.chain: list[tuple[int, int]] = []
        self.skip: list[tuple[int, int]] = []

    def add(self, text: str, spans: list[Span]) -> None:
        """Add the variables of one document; ``spans`` are in text order."""
        hubs: dict[str, int] = {}
        names = [identity(text[s.start:s.end]) for s in spans]
        first = len(self.known)
        for i, (s, name) in enumerate(zip(spans, names), first):
            if s.known:
                hubs.setdefault(name, i)
        for i, (s, name) in enumerate(zip(spans, names), first):
            self.known.append(s.kind if s.known else -1)
            if not s.known:
                found = features(text[s.start:s.end], text[max(0, s.start - 24):s.start])
                self.rows += [i] * len(found)
                self.columns += found
            if i > first and s.start - spans[i - first - 1].end <= NEAR:
                self.chain.append((i - 1, i))
            if name and not s.known and (hub := hubs.setdefault(name, i)) != i:
                self.skip.append((hub, i))


class LabelField:
    """The trained field: weights of features, of neighbouring labels and of the labels of equal things."""

    def __init__(self, unary: np.ndarray, chain: np.ndarray, skip: np.ndarray):
        self.unary, self.pairs = unary, (chain, skip)

    def label(self, graph: Graph, rounds: int = 30) -> np.ndarray:
        """The probability of every label for every variable, by loopy belief propagation."""
        known = np.array(graph.known, int)
        score = _sums(np.array(graph.rows, int), self.unary[np.array(graph.columns, int)], len(known))
        score[known >= 0] = -50.0
        score[np.flatnonzero(known >= 0), known[known >= 0]] = 0.0

        edges = [np.array(e, int).reshape(-1, 2) for e in (graph.chain, graph.skip)]
        source, target = np.concatenate([part for e in edges for part in (e, e[:, ::-1])]).T
        back = np.concatenate([np.roll(np.arange(2 * len(e)), len(e)) + start for e, start in zip(edges, (0, 2 * len(edges[0])))])
        messages, belief = np.zeros((len(source), len(LABELS))), score
        for i in range(rounds if len(source) else 0):
            out = belief[source] - messages[back]
            out = np.exp(out - out.max(axis=1, keepdims=True))
            chain = 2 * len(edges[0])
            sent = np.concatenate([out[:chain] @ np.exp(self.pairs[0]), out[chain:] @ np.exp(self.pairs[1])])
            sent = np.log(sent / sent.sum(axis=1, keepdims=True))
            change = np.abs(sent - messages).max()
            # Later rounds move half way, which settles loops that swing.
            messages = sent if i < 10 else (messages + sent) / 2
            belief = score + _sums(target, messages, len(known))
            if change < 1e-3:
                break
        chances = np.exp(belief - belief.max(axis=1, keepdims=True))
        return chances / chances.sum(axis=1, keepdims=True)


def _sums(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """The sum of the values of each of ``n`` rows."""
    return np.stack([np.bincount(rows, column, n) for column in values.T], axis=1)


def other_notation(kind: int, value: str, pick: random.Random) -> str:
    """A well-formed value as people also write it, which the patterns do not match."""
    if kind == 1:
        return value.replace("@", pick.choice([" (at) ", "(at)", " [at] ", "[at]"]))
    groups = _APART.sub(" ", value).split()
    if kind == 2:
        return pick.choice("-/").join(groups)
    digits = "".join(groups)
    if kind == 3:
        return pick.choice("./").join(digits[i:i + 4] for i in range(0, len(digits), 4))
    digits = digits[pick.choice([0, max(0, len(digits) - 10), max(0, len(digits) - 10)]):]
    return pick.choice(["-", ".", " ", ""]).join((digits[:-7], digits[-7:-4], digits[-4:]))


def train_field(texts: list[str], steps: int = 400, rate: float = 1.0, decay: float = 1e-4) -> LabelField:
    """Weights of highest pseudo-likelihood on texts whose well-formed values stand for the labels.

    Every value also occurs in another notation: linked to the value it keeps its label; alone, or linked to its
    own repetition, it is an ordinary number.  Numbers that no pattern matches are ordinary too.
    """
    pick, truth, linked = random.Random(0), [], []
    graph = Graph()
    for text in texts:
        known = well_formed(text)
        spans = sorted(known + loose(text, known))
        graph.add(text, spans)
        truth += [s.kind for s in spans]
        for s in known:
            value, before = other_notation(s.kind, text[s.start:s.end], pick), text[max(0, s.start - 24):s.start]
            for label, link in ((s.kind, s.kind), (0, None), (0, 0)):
                found = features(value, before)
                graph.rows += [len(truth)] * len(found)
                graph.columns += found
                if link is not None:
                    linked.append((len(truth), link))
                truth.append(label)
                graph.known.append(-1)
    size, k = len(truth), len(LABELS)
    x = np.zeros((size, N_FEATURES), np.float32)
    x[graph.rows, graph.columns] = 1
    labels = np.array(truth, int)
    near = np.zeros((2, size, k), np.float32)
    for a, b in graph.chain:
        near[0, a, labels[b]] += 1
        near[0, b, labels[a]] += 1
    for a, b in graph.skip:
        near[1, a, labels[b]] += 1
        near[1, b, labels[a]] += 1
    for a, label in linked:
        near[1, a, label] += 1
    free = x.any(axis=1)
    x, near, wanted = x[free], near[:, free], np.eye(k, dtype=np.float32)[labels[free]]
    unary, pairs = np.zeros((N_FEATURES, k), np.float32), np.zeros((2, k, k), np.float32)
    for _ in range(steps if len(x) else 0):
        score = x @ unary + near[0] @ pairs[0] + near[1] @ pairs[1]
        score = np.exp(score - score.max(axis=1, keepdims=True))
        miss = (wanted - score / score.sum(axis=1, keepdims=True)) / len(x)
        unary += rate * (x.T @ miss - decay * unary)
        step = np.einsum("enk,nl->ekl", near, miss)
        pairs += rate * (step + step.transpose(0, 2, 1) - decay * pairs)
    return LabelField(unary, *pairs)


def learn_field(docs: DataFrame, text: str = "text", key: str = "doc_id", sample: int = 40_000, longest: int = 20_000) -> LabelField:
    """Train on those of about ``sample`` documents, picked by a hash of their key, that hold a well-formed value.

    Texts of more than ``longest`` characters take no part, so that what reaches the driver has a bounded size.
    """
    share = min(1.0, sample / max(1, docs.count()))
    rows = (docs.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30)))
            .select(F.col(text).alias("text")).where(F.length("text") <= longest)
            .where(F.col("text").rlike(r"@[A-Za-z0-9-]+\.|\+[0-9]|[0-9]\.[0-9]+\.[0-9]|[0-9]{4}[ -]?[0-9]{4}")).limit(sample))
    # Rows come in any order; training does not.
    return train_field(sorted(r.text for r in rows.collect()))


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("known", pa.bool_())]))


def find_personal_data(docs: DataFrame, field: LabelField, text: str = "text", least: float = 0.5) -> DataFrame:
    """All rows of ``docs`` with ``personal``: kind, start, end (in characters, end exclusive) and known, in text order.

    ``known`` marks well-formed values; the field adds others whose label has a probability above ``least``.
    Null and empty texts have none, long texts are searched whole, and repeated rows are treated alike.  A column
    ``personal`` of ``docs`` is replaced.
    """
    kept = [c for c in docs.columns if c != "personal"]
    schema = StructType([*docs.select(*kept).schema,
                         *StructType.fromDDL("personal array<struct<kind: string, start: bigint, end: bigint, known: boolean>>")])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            graph, found = Graph(), []
            for value in batch.column(text):
                value = value.as_py() or ""
                known = well_formed(value)
                found.append(sorted(known + loose(value, known)))
                graph.add(value, found[-1])
            chances, at, out = field.label(graph), 0, []
            for spans in found:
                rows = []
                for s, chance in zip(spans, chances[at:at + len(spans)]):
                    kind = s.kind if s.known else int(chance.argmax())
                    if s.known or kind and chance[kind] > least:
                        rows.append((s.start, kind, s.end, s.known))
                at += len(spans)
                out.append([{"kind": LABELS[k], "start": a, "end": b, "known": known} for a, k, b, known in sorted(rows)])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(out, SPANS)], names=[*kept, "personal"])

    return docs.mapInArrow(find, schema)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document.

    Columns: doc_id; n_email, n_ip, n_card and n_phone (well-formed values); base_sha256 (digest of these as
    kind:start:end, comma-joined in text order); spans (the same text for all values, other notations included).
    """
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return find_personal_data(docs, learn_field(docs)).withColumn("base", F.expr("filter(personal, s -> s.known)")).selectExpr(
        "doc_id", *(f"cast(size(filter(base, s -> s.kind = '{k}')) AS bigint) AS n_{k}" for k in KINDS),
        f"sha2({joined.format('base')}, 256) AS base_sha256", f"{joined.format('personal')} AS spans")
