"""Jobs over daily vegetable prices: day-to-day movement, movement since the start of a series and the
previous close.  A series is one (vegetable, market); each (series, day) is first reduced to one row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.windows import change_since_start as _since, earlier_value, reduce_daily, step_change
from quarry.plans.common import read_table

SERIES = ["veg_name", "market"]


def reduced_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (vegetable, market, day): repeats once, the greatest of differing prices."""
    return reduce_daily(read_table(spark, data_dir, "daily_prices"), SERIES, "price_date", "price")


def price_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous day's price and the up/down label against it."""
    return step_change(reduced_prices(spark, data_dir), SERIES, "price_date", "price")


def price_change_since_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """First price of the series and the label against it."""
    return _since(reduced_prices(spark, data_dir), SERIES, "price_date", "price")


def previous_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price of the nearest earlier day in the same series."""
    return earlier_value(reduced_prices(spark, data_dir), SERIES, "price_date", "price")


_REDUCED = ("WITH r AS (SELECT veg_name, market, price_date, MAX(price) AS price FROM daily_prices "
            "GROUP BY veg_name, market, price_date)\n")


def _label(ref: str) -> str:
    return (f"CASE WHEN price IS NULL OR {ref} IS NULL OR price = {ref} THEN '0' "
            f"WHEN price > {ref} THEN CAST(CAST(trunc(abs(price - {ref})) AS BIGINT) AS VARCHAR) || 'up' "
            f"ELSE CAST(CAST(trunc(abs(price - {ref})) AS BIGINT) AS VARCHAR) || 'down' END")


PRICE_DAY_CHANGE_SQL = _REDUCED + f"""
SELECT veg_name, market, price_date, price, previous_price, {_label('previous_price')} AS day_change FROM (
  SELECT *, LAG(price) OVER (PARTITION BY veg_name, market ORDER BY price_date) AS previous_price FROM r)
"""

PRICE_SINCE_START_SQL = _REDUCED + f"""
SELECT veg_name, market, price_date, price, starting_price, {_label('starting_price')} AS since_start FROM (
  SELECT *, FIRST_VALUE(price) OVER (PARTITION BY veg_name, market ORDER BY price_date) AS starting_price FROM r)
"""

PREVIOUS_CLOSE_SQL = _REDUCED + """
SELECT veg_name, market, price_date, price,
       LEAD(price) OVER (PARTITION BY veg_name, market ORDER BY price_date DESC) AS earlier_price FROM r
"""
