"""Jobs over the identity records: masking, format validation, quality layers and text fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import band, redact_if_contains, split_field, weight_offer
from quarry.functions.dates import combine_date_time, parse_date
from quarry.functions.masking import IDENTITY_RULES, mask_columns, mask_email, mask_id, validate_formats
from quarry.plans.common import new_run, read_table
from quarry.sources.catalog import rewrite_table, temp_view


def people(spark: SparkSession, data_dir: str) -> DataFrame:
    """The identity records."""
    return read_table(spark, data_dir, "identity_records")


def mask_identity_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """ID numbers and e-mails masked; the masked table is written without the raw columns."""
    run = new_run(spark, "mask")
    masked = mask_columns(people(spark, data_dir),
                          {"id_masked": ("id_number", mask_id("id_number")),
                           "email_masked": ("email", mask_email("email"))})
    name = run.name("identity_masked")
    rewrite_table(spark, name, masked, run.root)
    return spark.table(name).select("record_id", "id_masked", "email_masked")


MASK_IDENTITY_SQL = r"""
WITH d AS (SELECT record_id, email, regexp_replace(id_number, '[^0-9]', '', 'g') AS digits,
                  split_part(email, '@', 1) AS loc, split_part(email, '@', 2) AS dom FROM identity_records)
SELECT record_id,
       CASE WHEN length(digits) > 4 THEN repeat('*', length(digits) - 4) || right(digits, 4) ELSE digits END AS id_masked,
       CASE WHEN email LIKE '%@%' AND length(loc) > 2 THEN left(loc, 2) || repeat('*', length(loc) - 2) || '@' || dom
            ELSE email END AS email_masked
FROM d
"""


def validate_identity_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags for a 12-digit ID number and a well-formed tax code; no row dropped."""
    p = people(spark, data_dir).select("record_id", "id_number", "tax_code")
    return validate_formats(p, IDENTITY_RULES)


def medallion_quality_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze (raw), silver (raw + validity flags) and gold (rows per flag combination) layers.

    Bronze and silver are published as views; gold is written as a table and returned.
    """
    run = new_run(spark, "medallion")
    bronze = people(spark, data_dir)
    temp_view(bronze, f"{run.database}_bronze")
    silver = validate_formats(spark.table(f"{run.database}_bronze"), IDENTITY_RULES)
    temp_view(silver, f"{run.database}_silver")
    gold = spark.table(f"{run.database}_silver").groupBy("id_valid", "tax_valid").agg(F.count(F.lit(1)).alias("n"))
    rewrite_table(spark, run.name("identity_gold"), gold, run.root)
    return spark.table(run.name("identity_gold"))


def age_band_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age band of every person: minor (<25), adult (<40), senior citizen; null age gives null."""
    return people(spark, data_dir).select("record_id", "age", band("age").alias("age_band"))


AGE_BAND_SQL = """
SELECT record_id, age, CASE WHEN age IS NULL THEN NULL WHEN age < 25 THEN 'minor' WHEN age < 40 THEN 'adult'
                            ELSE 'senior citizen' END AS age_band FROM identity_records
"""


def redact_email_by_domain(spark: SparkSession, data_dir: str, needle: str = "mail.test",
                           replacement: str = "removed") -> DataFrame:
    """Whole e-mail values containing ``needle`` replaced by a fixed word."""
    return people(spark, data_dir).select("record_id", redact_if_contains("email", needle, replacement)
                                          .alias("email_redacted"))


REDACT_SQL = ("SELECT record_id, CASE WHEN contains(email, 'mail.test') THEN 'removed' ELSE email END "
              "AS email_redacted FROM identity_records")


def email_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local part and domain of each e-mail (pieces 1 and 2 of a split at every at-sign)."""
    return people(spark, data_dir).select("record_id", split_field("email", "@", 0).alias("email_local"),
                                          split_field("email", "@", 1).alias("email_domain"))


EMAIL_PARTS_SQL = """
SELECT record_id, string_split(email, '@')[1] AS email_local, string_split(email, '@')[2] AS email_domain
FROM identity_records
"""


def weight_offer_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer by body weight: '10% discount' in (10, 60], otherwise '50% of insurance'."""
    return people(spark, data_dir).select("record_id", "weight_kg", weight_offer("weight_kg").alias("offer"))


WEIGHT_OFFER_SQL = """
SELECT record_id, weight_kg, CASE WHEN weight_kg IS NULL THEN NULL WHEN weight_kg > 10 AND weight_kg <= 60
       THEN '10% discount' ELSE '50% of insurance' END AS offer FROM identity_records
"""


def birth_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Birth date read strictly as dd-MM-yyyy and combined with the 12-hour birth time into a UTC instant."""
    day = parse_date("birth_date", "dd-MM-yyyy")
    return people(spark, data_dir).select("record_id", day.alias("birth_day"),
                                          combine_date_time(day, "birth_time").alias("birth_ts"))


VALIDATE_SQL = r"""
SELECT record_id, id_number, tax_code,
       regexp_full_match(id_number, '[0-9]{12}\n?') AS id_valid,
       regexp_full_match(tax_code, '[A-Z]{5}[0-9]{4}[A-Z]\n?') AS tax_valid
FROM identity_records
"""

MEDALLION_GOLD_SQL = f"SELECT id_valid, tax_valid, COUNT(*) AS n FROM ({VALIDATE_SQL}) GROUP BY id_valid, tax_valid"

BIRTH_TIMESTAMP_SQL = r"""
WITH d AS (SELECT record_id, birth_time,
                  CASE WHEN regexp_full_match(birth_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
                       THEN CAST(try_strptime(birth_date, '%d-%m-%Y') AS DATE) END AS birth_day
           FROM identity_records),
t AS (SELECT *, regexp_full_match(birth_time, '(0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') AS ok FROM d)
SELECT record_id, birth_day,
       CASE WHEN ok AND birth_day IS NOT NULL THEN
         CAST(birth_day AS TIMESTAMP) AT TIME ZONE 'UTC'
         + to_seconds((CAST(substr(birth_time, 1, 2) AS INTEGER) % 12
                       + CASE WHEN substr(birth_time, 10, 2) = 'PM' THEN 12 ELSE 0 END) * 3600
                      + CAST(substr(birth_time, 4, 2) AS INTEGER) * 60 + CAST(substr(birth_time, 7, 2) AS INTEGER))
       END AS birth_ts
FROM t
"""
