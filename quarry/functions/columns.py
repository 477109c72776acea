"""Cleaning, banding, lookups, casts and fingerprints, all as built-in Spark expressions.

Every helper returns a ``Column`` so it composes into one ``select`` and stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

ColumnOrName = Column | str


def _c(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def sanitize_names(df: DataFrame, lower: bool = False) -> DataFrame:
    """Keep only ASCII letters and digits in every column name; two names that clean alike are an error."""
    cleaned = [re.sub(r"[^A-Za-z0-9]", "", n) for n in df.columns]
    if lower:
        cleaned = [n.lower() for n in cleaned]
    seen: dict[str, str] = {}
    for raw, new in zip(df.columns, cleaned):
        key = new.lower()
        if key in seen:
            raise ValueError(f"columns {seen[key]!r} and {raw!r} both clean to {new!r}")
        seen[key] = raw
    return df.toDF(*cleaned)


def fill_nulls(df: DataFrame, value: int = 0) -> DataFrame:
    """Replace nulls in numeric columns (integer, floating, decimal) with ``value``; others keep their nulls.

    NaN is a value and stays.
    """
    return df.withColumns({f.name: F.coalesce(F.col(f"`{f.name}`"), F.lit(value).cast(f.dataType))
                           for f in df.schema.fields if isinstance(f.dataType, NumericType)})


def conditional_discount(price: ColumnOrName, threshold: float = 25, factor: float = 0.9) -> Column:
    """``price * factor`` when ``price >= threshold``, the price itself below it, null for null."""
    p = _c(price)
    return F.when(p >= F.lit(threshold), p * F.lit(factor)).otherwise(p)


AGE_BANDS = ((25, "minor"), (40, "adult"), (None, "senior citizen"))
"""Age bands: under 25 minor, under 40 adult, from 40 on senior citizen."""


def band(col: ColumnOrName, bands: Sequence[tuple[float | None, str]] = AGE_BANDS) -> Column:
    """Label a number by the first band whose upper bound (exclusive) exceeds it; the last band is open.

    A null input gives a null label.
    """
    c = _c(col)
    expr = None
    for upper, label in bands:
        cond = c.isNotNull() if upper is None else c < F.lit(upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def map_codes(col: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Replace codes found in ``mapping`` by their labels; unknown codes pass through, null stays null."""
    c = _c(col)
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.coalesce(F.try_element_at(lookup, c), c)


def older_than(df: DataFrame, column: str, days: int, as_of: str) -> DataFrame:
    """Rows whose date lies strictly more than ``days`` calendar days before ``as_of``."""
    return df.where(F.datediff(F.lit(as_of).cast("date"), F.col(column)) > days)


def strip_pattern(col: ColumnOrName, pattern: str) -> Column:
    """Delete every match of a regular expression."""
    return F.regexp_replace(_c(col), pattern, "")


def extract_group(col: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """One capture group of the first match; '' when nothing matches, null for null."""
    return F.regexp_extract(_c(col), pattern, group)


def split_field(col: ColumnOrName, sep: str, index: int) -> Column:
    """Zero-based piece of a string split at every ``sep`` (a literal); null when there is no such piece."""
    return F.get(F.split(_c(col), re.escape(sep)), index)


def redact_if_contains(col: ColumnOrName, needle: str, text: str) -> Column:
    """Replace the whole value by ``text`` when it contains ``needle`` (case-sensitive); null stays null."""
    c = _c(col)
    return F.when(c.contains(needle), F.lit(text)).otherwise(c)


def concat_text(*cols: ColumnOrName, sep: str | None = None) -> Column:
    """Concatenate; without ``sep`` any null gives null, with ``sep`` nulls are skipped."""
    cs = [_c(c) for c in cols]
    return F.concat(*cs) if sep is None else F.concat_ws(sep, *cs)


def clamp_min(col: ColumnOrName, floor: int) -> Column:
    """Row-wise maximum of a value and a floor."""
    return F.greatest(_c(col), F.lit(floor))


def first_non_null(*cols: ColumnOrName) -> Column:
    """First non-null argument."""
    return F.coalesce(*[_c(c) for c in cols])


def net_price(price: ColumnOrName, discount: ColumnOrName) -> Column:
    """Price minus discount, rounded half away from zero to a whole number, as bigint."""
    return F.round(_c(price) - _c(discount), 0).cast("bigint")


def cast_lenient(col: ColumnOrName, to_type: str, null_token: str | None = None) -> Column:
    """Cast text to ``to_type``; unreadable values and the ``null_token`` sentinel become null."""
    c = _c(col)
    if null_token is not None:
        c = F.when(c == F.lit(null_token), F.lit(None)).otherwise(c)
    return c.try_cast(to_type)


def row_hash64(*cols: ColumnOrName) -> Column:
    """64-bit xxHash fingerprint of several columns (nulls are skipped, so compare columns as well)."""
    return F.xxhash64(*[_c(c) for c in cols])


def row_hash32(*cols: ColumnOrName) -> Column:
    """32-bit Murmur3 fingerprint of several columns (nulls are skipped, so compare columns as well)."""
    return F.hash(*[_c(c) for c in cols])


def weight_offer(weight: ColumnOrName) -> Column:
    """'10% discount' for a weight in (10, 60], '50% of insurance' for any other weight, null for null."""
    w = _c(weight)
    return (F.when(w.isNull(), F.lit(None))
            .when((w > 10) & (w <= 60), F.lit("10% discount"))
            .otherwise(F.lit("50% of insurance")))
