"""Date and time helpers.

Jobs that promise UTC calendar fields use the zone-free forms here (``utc_date``, ``utc_hour``,
``utc_wall_clock``), so their results do not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import ColumnOrName, _c

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def parse_date(col: ColumnOrName, fmt: str = "yyyy-MM-dd") -> Column:
    """Text to date by a pattern; text of another shape, or an impossible date, gives null."""
    return F.try_to_date(_c(col), fmt)


def parse_timestamp(col: ColumnOrName, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Text to timestamp by a pattern (zone offsets honoured); unreadable text gives null."""
    return F.try_to_timestamp(_c(col), F.lit(fmt))


def utc_date(ts: ColumnOrName) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: ColumnOrName) -> Column:
    """An instant truncated to its UTC hour."""
    m = F.unix_micros(_c(ts))
    return F.timestamp_micros(m - F.pmod(m, F.lit(MICROS_PER_HOUR)))


def utc_wall_clock(ts: ColumnOrName) -> Column:
    """The UTC wall-clock time of an instant as text ``yyyy-MM-dd HH:mm:ss``, whatever the session time zone."""
    seconds = F.floor(F.pmod(F.unix_micros(_c(ts)), F.lit(MICROS_PER_DAY)) / 1_000_000).cast("int")
    clock = [F.lpad(F.floor(part).cast("string"), 2, "0") for part in (seconds / 3600, seconds % 3600 / 60, seconds % 60)]
    return F.concat(utc_date(ts).cast("string"), F.lit(" "), F.concat_ws(":", *clock))


_TIME_12H = r"^(0[1-9]|1[0-2]):([0-5][0-9]):([0-5][0-9]) (AM|PM)\z"


def seconds_of_12h_time(col: ColumnOrName) -> Column:
    """Seconds after midnight of text shaped exactly ``hh:mm:ss AM|PM`` (12 AM is hour 0); else null."""
    c = _c(col)
    ok = c.rlike(_TIME_12H)
    h = F.regexp_extract(c, _TIME_12H, 1).try_cast("int")
    m = F.regexp_extract(c, _TIME_12H, 2).try_cast("int")
    s = F.regexp_extract(c, _TIME_12H, 3).try_cast("int")
    pm = F.regexp_extract(c, _TIME_12H, 4) == F.lit("PM")
    hour = F.pmod(h, F.lit(12)) + F.when(pm, F.lit(12)).otherwise(F.lit(0))
    return F.when(ok, hour * 3600 + m * 60 + s)


def combine_date_time(date: ColumnOrName, time_12h: ColumnOrName) -> Column:
    """A date and a 12-hour ``hh:mm:ss AM|PM`` time joined into a UTC instant; null when either is unusable."""
    secs = seconds_of_12h_time(time_12h)
    return F.timestamp_seconds(F.unix_date(_c(date)).cast("bigint") * 86400 + secs)


def add_days(col: ColumnOrName, n: int) -> Column:
    """Shift by ``n`` days; returns a date."""
    return F.date_add(_c(col), n)


def days_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Calendar days from ``start`` to ``end``."""
    return F.datediff(_c(end), _c(start))


def epoch_seconds(col: ColumnOrName, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Text in ``fmt``, read as UTC wall-clock time, to seconds since 1970-01-01 00:00:00 UTC."""
    ntz = F.to_timestamp_ntz(_c(col), F.lit(fmt))
    return (F.unix_date(F.to_date(ntz)).cast("bigint") * 86400
            + F.hour(ntz) * 3600 + F.minute(ntz) * 60 + F.second(ntz))


def add_audit_time(df: DataFrame, name: str = "load_date", now: dt.datetime | str | None = None) -> DataFrame:
    """Stamp every row with a load time: ``now`` when given (reruns then give equal tables), else the clock."""
    if now is None:
        return df.withColumn(name, F.current_timestamp())
    return df.withColumn(name, as_timestamp_literal(now))


def as_timestamp_literal(value: dt.datetime | str) -> Column:
    """A timestamp literal; naive datetimes and text are read as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int((value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))
