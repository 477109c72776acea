"""Personal-data masking and format validation as built-in expressions.

The masks keep the same visible parts as the original job they replace: the last four digits of an ID
number, and the first two characters of an e-mail's local part.  Values too short to hide anything
(an ID of four digits or fewer, a local part of two characters or fewer, text without an at-sign)
are returned as they are.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import ColumnOrName, _c


def mask_id(col: ColumnOrName, keep: int = 4, star: str = "*") -> Column:
    """Drop every non-digit, then replace all but the last ``keep`` digits by stars; null stays null."""
    digits = F.regexp_replace(_c(col), r"[^0-9]", "")
    n = F.char_length(digits)
    return F.when(n > keep, F.concat(F.repeat(F.lit(star), n - keep), F.right(digits, F.lit(keep)))).otherwise(digits)


def mask_email(col: ColumnOrName, keep: int = 2, star: str = "*") -> Column:
    """Star the local part after ``keep`` characters and keep the domain.

    The domain is the text between the first and the second at-sign; anything after a second at-sign is
    dropped.  Text without an at-sign, a short local part and null are returned unchanged.
    """
    c = _c(col)
    local = F.substring_index(c, "@", 1)
    domain = F.get(F.split(c, "@"), 1)
    n = F.char_length(local)
    masked = F.concat(F.substring(local, 1, keep), F.repeat(F.lit(star), n - keep), F.lit("@"), domain)
    return F.when(c.contains("@") & (n > keep), masked).otherwise(c)


ID_NUMBER_PATTERN = r"^[0-9]{12}\n?\z"
"""National ID: exactly twelve digits (one trailing line feed tolerated, as an end-of-line anchor would)."""

TAX_CODE_PATTERN = r"^[A-Z]{5}[0-9]{4}[A-Z]\n?\z"
"""Tax code: five capitals, four digits, one capital (one trailing line feed tolerated)."""


def matches_format(col: ColumnOrName, pattern: str) -> Column:
    """Regular-expression check (Java syntax, searched anywhere unless anchored); null gives null."""
    return _c(col).rlike(pattern)


def validate_formats(df: DataFrame, rules: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Add one boolean flag column per rule ``{flag: (column, pattern)}``; no row is dropped."""
    return df.withColumns({flag: matches_format(col, pat) for flag, (col, pat) in rules.items()})


IDENTITY_RULES = {"id_valid": ("id_number", ID_NUMBER_PATTERN), "tax_valid": ("tax_code", TAX_CODE_PATTERN)}


def mask_columns(df: DataFrame, rules: Mapping[str, tuple[str, Column]], drop_sources: bool = True) -> DataFrame:
    """Apply several masks in one projection: ``{output: (source column, masked expression)}``.

    With ``drop_sources`` the raw columns are removed, so the clear values never reach the written table.
    """
    out = df.withColumns({name: expr for name, (_, expr) in rules.items()})
    if drop_sources:
        raw = [src for _, (src, _) in rules.items() if src not in rules]
        out = out.drop(*raw)
    return out
