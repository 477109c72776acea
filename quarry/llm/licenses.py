"""Search for licence notices in documents, exact and with small spelling errors.

A notice with at most k errors, cut into k + 1 pieces, keeps one piece intact (pigeonhole).  Exact search for
the pieces finds candidates; a regular expression with bounded errors verifies each candidate and gives its span.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quarry.llm.words import words_of
from quarry.workspace import table_path

#: Notices whose consecutive words count as places, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices searched with errors, with their labels.
NOTICES = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "apache license": "apache",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "creative commons attribution": "cc-by",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "licensed under the apache license version": "apache",
    "all rights reserved": "proprietary",
}

def phrase_places(words: bytes, phrase: str) -> list[int]:
    """Byte offsets in ``words`` at which the words of a phrase stand one after another."""
    return [m.start() for m in re.finditer(re.escape(f" {phrase}".encode()) + b"(?= )", words)]


class NoticeSearch:
    """Fuzzy search for notices; one error is allowed for every ``letters_per_error`` letters of a notice."""

    def __init__(self, notices: dict[str, str], letters_per_error: int = 10):
        self.notices = []
        for notice, label in notices.items():
            errors = len(notice) // letters_per_error
            cuts = [i * len(notice) // (errors + 1) for i in range(errors + 2)]
            seeds = [(notice[a:b].encode(), a) for a, b in zip(cuts, cuts[1:])]
            pattern = regex.compile(rf"(?<= )(?:{regex.escape(notice, literal_spaces=True)}){{e<={errors}}}(?= )".encode(), regex.BESTMATCH)
            self.notices.append((notice, label, errors, seeds, pattern))

    def find(self, words: bytes) -> Iterator[tuple[str, str, int, int, int]]:
        """(label, notice, start, end, errors) of each match, as byte offsets in ``words``."""
        for notice, label, errors, seeds, pattern in self.notices:
            done, known = 0, {}
            for at in sorted({m.start() - offset for seed, offset in seeds for m in re.finditer(re.escape(seed), words)}):
                start, end = max(done, at - errors - 1, 0), min(at + len(notice) + errors + 1, len(words))
                if end <= start:
                    continue
                # Long texts repeat themselves: equal stretches are verified once.  The letter before and after counts.
                first = max(0, start - 1)
                stretch = words[first:end + 1]
                if (start - first, stretch) not in known:
                    match = pattern.search(stretch, start - first, end - first)
                    known[start - first, stretch] = match and (match.start(), match.end(), sum(match.fuzzy_counts))
                if found := known[start - first, stretch]:
                    done = first + found[1]
                    yield label, notice, first + found[0], done, found[2]


MATCHES = "array<struct<label: string, notice: string, first_word: bigint, end_word: bigint, errors: int>>"
SCAN = f"n_words bigint, places {MATCHES}, notices {MATCHES}"


def scan_licenses(docs: DataFrame, text: str = "text", phrases: dict[str, str] = PHRASES,
                  notices: dict[str, str] = NOTICES) -> DataFrame:
    """All rows of ``docs`` with ``n_words``, ``places`` (exact phrases) and ``notices`` (with errors).

    Both lists hold label, phrase, span in words (from 0, end exclusive) and errors, in text order.  Null and
    empty texts have no words and empty lists.
    """
    kept = [c for c in docs.columns if c not in ("n_words", "places", "notices")]
    schema = StructType([*docs.select(*kept).schema, *StructType.fromDDL(SCAN)])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = NoticeSearch(notices)
        spans = pa.list_(pa.struct([("label", pa.string()), ("notice", pa.string()), ("first_word", pa.int64()),
                                    ("end_word", pa.int64()), ("errors", pa.int32())]))

        def spans_of(words, found):
            """Matches as a list column's value; ``found`` has their byte offsets, starting at the blank before a word."""
            if not found:
                return []
            label, notice, start, end, errors = zip(*found)
            blanks = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
            first = np.searchsorted(blanks, start)
            order = np.argsort(first, kind="stable")
            value = pa.StructArray.from_arrays([pa.array(label), pa.array(notice), pa.array(first, pa.int64()),
                                                pa.array(np.searchsorted(blanks, end), pa.int64()), pa.array(errors, pa.int32())], fields=list(spans.value_type))
            return value.take(pa.array(order))

        def column(values):
            offsets = np.append(0, np.cumsum([len(v) for v in values])).astype(np.int32)
            full = [v for v in values if len(v)]
            return pa.ListArray.from_arrays(pa.array(offsets), pa.concat_arrays(full) if full else pa.array([], spans.value_type))

        for batch in batches:
            counts, places, found = [], [], []
            for value in batch.column(text):
                words = words_of(value.as_py())
                counts.append(words.count(b" ") - 1)
                places.append(spans_of(words, [(label, phrase, at, at + 1 + len(phrase), 0) for phrase, label in phrases.items()
                                               for at in phrase_places(words, phrase)]))
                found.append(spans_of(words, [(label, notice, start - 1, end, errors) for label, notice, start, end, errors in search.find(words)]))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(counts, pa.int64()), column(places), column(found)],
                names=[*kept, "n_words", "places", "notices"])

    return docs.mapInArrow(scan, schema)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document.

    Columns: doc_id, n_words, n_base (places of exact phrases), first_word and last_word (their smallest and
    largest first word), base_labels, labels (fuzzy matches included), score (share of letters that agree in
    the best match; 0 without any).
    """
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return scan_licenses(docs).selectExpr(
        "doc_id", "n_words", "cast(size(places) AS bigint) AS n_base",
        "array_min(places.first_word) AS first_word", "array_max(places.first_word) AS last_word",
        "array_join(array_sort(array_distinct(places.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(concat(places.label, notices.label))), ',') AS labels",
        "coalesce(array_max(transform(concat(places, notices), x -> 1D - x.errors / length(x.notice))), 0D) AS score")
