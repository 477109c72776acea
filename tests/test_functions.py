"""Edge cases of the column helpers, on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.functions.columns import band, cast_lenient, map_codes, net_price, sanitize_names, split_field
from quarry.functions.dates import combine_date_time, epoch_seconds, parse_date, utc_date, utc_hour
from quarry.functions.masking import IDENTITY_RULES, mask_email, mask_id, validate_formats
from quarry.operators.windows import movement_label


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_mask_id(spark):
    df = one_col(spark, ["1111-2222-3333", "987", "none", None, "12345", " 2190 7949 4877\n"])
    got = [r[0] for r in df.select(mask_id("v")).collect()]
    assert got == ["********3333", "987", "", None, "*2345", "********4877"]


def test_mask_email(spark):
    # made-up addresses for the test
    df = one_col(spark, ["robin@example.org", "jo@example.org", "plain", None, "abc@x@y", "Ünïcode@mail.test", "@x"])
    got = [r[0] for r in df.select(mask_email("v")).collect()]
    assert got == ["ro***@example.org", "jo@example.org", "plain", None, "ab*@x", "Ün*****@mail.test", "@x"]


def test_validate_formats_trailing_newline(spark):
    df = spark.createDataFrame(
        [("123456789012", "ABCDE1234F"), ("123456789012\n", "ABCDE1234F\n"), ("12345678901 ", "abcde1234f"),
         (None, None), ("1234-5678-9012", " ABCDE1234F")], "id_number string, tax_code string")
    got = [(r.id_valid, r.tax_valid) for r in validate_formats(df, IDENTITY_RULES).collect()]
    assert got == [(True, True), (True, True), (False, False), (None, None), (False, False)]


def test_band_and_codes(spark):
    df = spark.createDataFrame([(-3, "KLM"), (24, "XXX"), (25, ""), (39, None), (40, "PCR"), (None, "NVL")],
                               "age int, code string")
    got = df.select(band("age"), map_codes("code", {"KLM": "Kelmarsh", "PCR": "Pinecrest", "NVL": "Northvale"})).collect()
    assert [tuple(r) for r in got] == [("minor", "Kelmarsh"), ("minor", "XXX"), ("adult", ""), ("adult", None),
                                       ("senior citizen", "Pinecrest"), (None, "Northvale")]


def test_split_and_casts(spark):
    df = one_col(spark, ["plain", "a@b@c", "@x", None, "a@"])
    got = [tuple(r) for r in df.select(split_field("v", "@", 0), split_field("v", "@", 1)).collect()]
    assert got == [("plain", None), ("a", "b"), ("", "x"), (None, None), ("a", "")]
    df = one_col(spark, ["12", "-", "x", None])
    assert [r[0] for r in df.select(cast_lenient("v", "int", "-")).collect()] == [12, None, None, None]
    df = spark.createDataFrame([(100.0, 10.0), (180.5, 10.0), (44.5, 0.0)], "p double, d double")
    assert [r[0] for r in df.select(net_price("p", "d")).collect()] == [90, 171, 45]


def test_sanitize_names_collision(spark):
    df = spark.createDataFrame([(1, 2)], "`a b` int, `c-d` int")
    assert sanitize_names(df).columns == ["ab", "cd"]
    with pytest.raises(ValueError):
        sanitize_names(spark.createDataFrame([(1, 2)], "`a_b` int, ab int"))


def test_dates(spark):
    df = spark.createDataFrame(
        [("27-09-1965", "08:55:15 PM"), ("1965/09/27", "08:55:15 PM"), ("31-02-1990", "01:00:00 AM"),
         ("01-01-2000", "12:00:00 AM"), ("01-01-2000", "12:30:00 PM"), ("01-01-2000", "13:00:00 PM"),
         ("1-1-2000", "01:00:00 AM"), (None, "01:00:00 AM"), ("01-01-2000", None), ("01-01-2000", "01:00:00 am")],
        "d string, t string")
    day = parse_date("d", "dd-MM-yyyy")
    got = [tuple(r) for r in df.select(day, combine_date_time(day, "t")).collect()]
    assert got[0][1] == dt.datetime(1965, 9, 27, 20, 55, 15)
    assert [g[0] for g in got] == [dt.date(1965, 9, 27), None, None, dt.date(2000, 1, 1), dt.date(2000, 1, 1),
                                   dt.date(2000, 1, 1), None, None, dt.date(2000, 1, 1), dt.date(2000, 1, 1)]
    secs = [r[0] for r in df.select(F.unix_seconds(combine_date_time(day, "t"))).collect()]
    base = 946684800
    assert secs[3:] == [base, base + 12 * 3600 + 1800, None, None, None, None, None]
    ts = spark.createDataFrame([(dt.datetime(2025, 1, 2, 23, 59, 59),)], "t timestamp")
    r = ts.select(utc_date("t"), F.unix_seconds(utc_hour("t")), epoch_seconds(F.lit("2025-01-02 23:59:59"))).first()
    assert r[0] == dt.date(2025, 1, 2) and r[1] == 1735858800 and r[2] == 1735862399


def test_movement_label(spark):
    df = spark.createDataFrame([(10.0, 9.0), (9.5, 9.0), (22.0, 29.0), (5.0, None), (None, 5.0), (7.0, 7.0)],
                               "p double, r double")
    got = [r[0] for r in df.select(movement_label(F.col("p"), F.col("r"))).collect()]
    assert got == ["1up", "0up", "7down", "0", "0", "0"]


def nested_df(spark):
    return spark.createDataFrame(
        [(1, {"x": "a"}, [1, 2], ["p", "q", "r"]), (2, None, [3], []), (3, {"x": None}, None, ["s"])],
        "id int, s struct<x:string>, a array<int>, b array<string>")
