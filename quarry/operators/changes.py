"""Change detection, upserts and slowly changing dimensions as pure DataFrame transforms.

Each function computes the *next state* of a table; writing it is left to
``quarry.sources.catalog.rewrite_table``, which writes the new state to a fresh location and then
points the table at it.  That keeps every step a plain Spark job with no in-place mutation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.columns import row_hash64

OPEN_END = "9999-12-31 00:00:00"
"""End of an open validity interval."""


def open_end() -> Column:
    """The open end of a validity interval as a timestamp (UTC, whatever the session time zone)."""
    from quarry.functions.dates import as_timestamp_literal

    return as_timestamp_literal(OPEN_END)


def _and(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def new_keys(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key is absent from the target (a null key matches nothing, so it is kept).

    The target is first searched for the source's keys: where those are few, Spark sends them to every task
    and does not shuffle the target.
    """
    hits = target.select(*keys).join(source.select(*keys).distinct(), list(keys)).distinct()
    return source.join(hits, list(keys), "left_anti")


def changed_rows(source: DataFrame, target: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Source rows whose values in ``columns`` equal those of no target row (null equals null).

    Both sides carry a 64-bit fingerprint of the compared columns as the join key, and the columns are
    then compared null-safely, so two rows that merely share a fingerprint are still told apart.  The target
    is first searched for the source's values, as in ``new_keys``.
    """
    s = source.withColumn("_fp", row_hash64(*columns))
    wanted = s.select("_fp", *[F.col(c).alias(f"_s_{c}") for c in columns]).distinct()
    t = target.select(row_hash64(*columns).alias("_fp"), *columns)
    cond = (t["_fp"] == wanted["_fp"]) & _and([t[c].eqNullSafe(wanted[f"_s_{c}"]) for c in columns])
    hits = t.join(wanted, cond).select(wanted["_fp"], *[wanted[f"_s_{c}"] for c in columns]).distinct()
    back = (s["_fp"] == hits["_fp"]) & _and([s[c].eqNullSafe(hits[f"_s_{c}"]) for c in columns])
    return s.join(hits, back, "left_anti").drop("_fp")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key by ``order`` (one row per key)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def scd1_merge(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert without history: source rows replace target rows of the same key, new keys are inserted,
    target-only keys stay.  ``source`` must hold at most one row per key (see ``latest_per_key``).
    Applying the same source twice gives the same result.

    Spark sends the source's keys to every task where they are few, so the target is not shuffled.
    """
    kept = target.join(source.select(*keys), list(keys), "left_anti")
    return kept.unionByName(source.select(*target.columns))


def split_null_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(rows with every key set, rows with a null key) -- the latter go to quarantine."""
    ok = _and([F.col(k).isNotNull() for k in keys])
    return df.where(ok), df.where(~ok)


def scd2_merge_keep(history: DataFrame, source: DataFrame, key: str, tracked: Sequence[str], now: Column,
                    keep: int = 2, status: str = "active_status", start: str = "start_date",
                    end: str = "end_date") -> DataFrame:
    """Type 2 merge that keeps the ``keep`` newest versions per key, comparing with every stored version.

    A source row (one per key) is a new version when no stored row of any status has the same tracked
    values; a change back to a closed version's values therefore adds nothing.  New versions open at
    ``now``.  Per key the newest ``keep`` rows by start survive; each older survivor is closed ('N') at
    the start of the next newer one, the newest keeps its stored values.
    """
    cols = [key, *tracked]
    fresh = (changed_rows(source.select(*cols), history.select(*cols), cols)
             .withColumn(status, F.lit("Y")).withColumn(start, now).withColumn(end, open_end()))
    allv = history.select(*cols, status, start, end).unionByName(fresh)
    w = Window.partitionBy(key).orderBy(F.col(start).desc(), F.col(status).desc(), F.col(end).desc(),
                                        *[F.col(c).asc_nulls_first() for c in tracked])
    ranked = allv.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= keep)
    newer_start = F.lag(start, 1).over(w)
    return (ranked.withColumn("_newer", newer_start)
            .withColumn(status, F.when(F.col("_rn") == 1, F.col(status)).otherwise(F.lit("N")))
            .withColumn(end, F.when(F.col("_rn") == 1, F.col(end)).otherwise(F.col("_newer")))
            .drop("_rn", "_newer"))


def scd2_merge_history(history: DataFrame, source: DataFrame, key: str, tracked: Sequence[str], now: Column,
                       status: str = "active_status", start: str = "start_date",
                       end: str = "end_date") -> DataFrame:
    """Type 2 merge that keeps every version, comparing each source row with the key's current version.

    The current version is the key's active ('Y') row with the latest start.  A source row (one per key)
    is a new version when the key has no active row or any tracked value differs (null-safe).  After the
    merge each key's rows, ordered by start, are re-linked: every row but the newest is closed ('N') at
    the next row's start, the newest is open ('Y', end 9999-12-31).  Business values never change, and a
    rerun with the same source adds nothing.
    """
    cols = [key, *tracked]
    current = latest_per_key(history.where(F.col(status) == "Y"), [key],
                             [F.col(start).desc(), F.col(end).desc()]).select(*cols)
    fresh = (changed_rows(source.select(*cols), current, cols)
             .withColumn(status, F.lit("Y")).withColumn(start, now).withColumn(end, open_end()))
    allv = history.select(*cols, status, start, end).unionByName(fresh)
    from quarry.operators.windows import shift_in_series

    linked = shift_in_series(allv, [key], [start, status, end, *tracked], start, "_next", step=1)
    return (linked
            .withColumn(status, F.when(F.col("_next").isNull(), F.lit("Y")).otherwise(F.lit("N")))
            .withColumn(end, F.coalesce(F.col("_next"), open_end()))
            .drop("_next"))


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows that do not satisfy ``predicate``; a null predicate keeps the row."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def update_where(df: DataFrame, predicate: Column, values: dict[str, Column]) -> DataFrame:
    """Set columns on rows where ``predicate`` is true."""
    p = F.coalesce(predicate, F.lit(False))
    return df.withColumns({c: F.when(p, v).otherwise(F.col(c)) for c, v in values.items()})


def snapshot_as_of(history: DataFrame, instant: Column, start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Versions valid at ``instant``: start <= instant < end."""
    return history.where((F.col(start) <= instant) & (instant < F.col(end)))
