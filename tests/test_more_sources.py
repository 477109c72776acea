"""Remaining readers, writers, stream triggers and small column helpers, on rows built here."""

import datetime as dt
import json

from quarry.functions.columns import clamp_min, concat_text, older_than, row_hash32, row_hash64
from quarry.functions.dates import parse_timestamp, utc_wall_clock


def test_small_helpers(spark):
    df = spark.createDataFrame([(3, "a", None, dt.date(2023, 1, 1)), (9, "b", "c", dt.date(2025, 4, 30))],
                               "n int, x string, y string, d date")
    r = df.select(clamp_min("n", 5), concat_text("x", "y"), concat_text("x", "y", sep="-")).collect()
    assert [tuple(v) for v in r] == [(5, None, "a"), (9, "bc", "b-c")]
    assert [v.n for v in older_than(df, "d", 400, "2025-05-01").collect()] == [3]
    a = spark.createDataFrame([("a", None), (None, "a")], "p string, q string")
    h = a.select(row_hash32("p", "q").alias("h32"), row_hash64("p", "q").alias("h64")).collect()
    assert h[0].h32 == h[1].h32 and h[0].h64 == h[1].h64  # nulls are skipped: compare columns too
    ts = spark.createDataFrame([("2025-03-01 12:30:00",), ("nonsense",)], "t string")
    parsed = ts.select(parse_timestamp("t").alias("p")).select(utc_wall_clock("p").alias("s")).collect()
    assert [v.s for v in parsed] == ["2025-03-01 12:30:00", None]
