"""Jobs over the shop's purchase events: spend, revenue, event mix, ordered samples, skewed joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import band, conditional_discount
from quarry.functions.dates import utc_date
from quarry.operators.aggregates import MONEY, count_by_value, exact_sum, group_revenue, spend_per_user as _spend
from quarry.operators.joins import salted_join
from quarry.operators.upkeep import compact, file_stats, rebalance, reuse_cached, rows_per_partition, zorder_write
from quarry.operators.windows import first_rows, top_n_per_key
from quarry.plans.common import new_run, read_table

EVENT_TYPES = ("view", "cart", "remove_from_cart", "purchase")
"""The shop's event types, in funnel order."""

TIE_COLUMNS = ("product_id", "event_type", "price", "user_session", "category_id", "quantity", "brand",
               "category_code")
"""Columns that order purchase events sharing an event_time."""


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shop events."""
    return read_table(spark, data_dir, "purchase_events")


def spend_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total price per user over all events, summed exactly and rounded to a whole number."""
    return _spend(purchases(spark, data_dir))


SPEND_PER_USER_SQL = """
SELECT user_id, CAST(ROUND(SUM(CAST(price AS DECIMAL(38,10))), 0) AS DOUBLE) AS total_amount
FROM purchase_events GROUP BY user_id
"""


def brand_summary_shared_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand: events, distinct users, purchases, purchase revenue and first/last UTC day.

    The six needed columns are projected once and cached; the summary is a two-level aggregation
    (brand and user first, then brand), which counts distinct users without duplicating rows and
    pre-aggregates a heavy user before the shuffle.  The result is checkpointed and the cache released.
    """
    proj = purchases(spark, data_dir).select("user_id", "brand", "price", "quantity", "event_type", "event_time")

    def summary(df: DataFrame) -> DataFrame:
        is_purchase = F.col("event_type") == "purchase"
        per_user = df.groupBy("brand", "user_id").agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(is_purchase).alias("p"),
            F.sum(F.when(is_purchase, (F.col("price") * F.col("quantity")).cast(MONEY))).alias("r"),
            F.min("event_time").alias("t0"), F.max("event_time").alias("t1"))
        return per_user.groupBy("brand").agg(
            F.sum("n").alias("events"), F.count("user_id").alias("users"), F.sum("p").alias("purchases"),
            F.coalesce(F.sum("r"), F.lit(0)).cast("double").alias("revenue"),
            utc_date(F.min("t0")).alias("first_day"), utc_date(F.max("t1")).alias("last_day"))

    return reuse_cached(proj, {"summary": summary})["summary"]


BRAND_SUMMARY_SQL = """
SELECT brand, COUNT(*) AS events, COUNT(DISTINCT user_id) AS users,
       COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CAST(COALESCE(SUM(CASE WHEN event_type = 'purchase' THEN CAST(price * quantity AS DECIMAL(38,10)) END), 0) AS DOUBLE) AS revenue,
       CAST(MIN(event_time) AT TIME ZONE 'UTC' AS DATE) AS first_day,
       CAST(MAX(event_time) AT TIME ZONE 'UTC' AS DATE) AS last_day
FROM purchase_events GROUP BY brand
"""


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase revenue (quantity x price) per category code; null when no row has both factors."""
    p = purchases(spark, data_dir).where(F.col("event_type") == "purchase")
    return group_revenue(p, ["category_code"])


REVENUE_BY_CATEGORY_SQL = """
SELECT category_code, CAST(SUM(CAST(quantity * price AS DECIMAL(38,10))) AS DOUBLE) AS revenue
FROM purchase_events WHERE event_type = 'purchase' GROUP BY category_code
"""


def event_counts_by_type_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts per (event type, brand)."""
    return purchases(spark, data_dir).groupBy("event_type", "brand").agg(F.count(F.lit(1)).alias("n"))


EVENT_COUNTS_SQL = "SELECT event_type, brand, COUNT(*) AS n FROM purchase_events GROUP BY event_type, brand"


def pivot_events_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per brand, one count column per event type (conditional counts in a single aggregation)."""
    return count_by_value(purchases(spark, data_dir), ["brand"], "event_type", EVENT_TYPES)


PIVOT_EVENTS_SQL = """
SELECT brand, COUNT(*) FILTER (WHERE event_type = 'view') AS "view",
       COUNT(*) FILTER (WHERE event_type = 'cart') AS cart,
       COUNT(*) FILTER (WHERE event_type = 'remove_from_cart') AS remove_from_cart,
       COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchase
FROM purchase_events GROUP BY brand
"""


def discount_prices(spark: SparkSession, data_dir: str, threshold: float = 25, factor: float = 0.9) -> DataFrame:
    """Every event with its price after a discount applied at or above a threshold."""
    return purchases(spark, data_dir).select(
        "event_time", "product_id", "user_id", "price",
        conditional_discount("price", threshold, factor).alias("final_price"))


DISCOUNT_PRICES_SQL = """
SELECT event_time, product_id, user_id, price,
       CASE WHEN price >= 25 THEN price * 0.9 ELSE price END AS final_price
FROM purchase_events
"""


def first_purchase_events(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The earliest ``n`` events of the whole log in time order, numbered; a distributed top-k."""
    order = [F.col("event_time").asc()] + [F.col(c).asc_nulls_first() for c in TIE_COLUMNS] + [F.col("user_id").asc()]
    return first_rows(purchases(spark, data_dir), n, order)


def latest_events_per_user(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Each user's ``n`` most recent events, numbered from the newest."""
    order = [F.col("event_time").desc()] + [F.col(c).desc_nulls_first() for c in TIE_COLUMNS]
    return top_n_per_key(purchases(spark, data_dir), ["user_id"], order, n)


def purchases_with_person_salted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events joined to person records, with the heaviest users' events spread over many tasks."""
    ev = purchases(spark, data_dir).select("user_id", "event_time", "event_type", "price")
    people = read_table(spark, data_dir, "identity_records").select("record_id", "full_name", "age")
    joined = salted_join(ev, people, ["user_id"], ["record_id"])
    return joined.select("user_id", "event_time", "event_type", "price", "full_name", "age")


PURCHASES_WITH_PERSON_SQL = """
SELECT e.user_id, e.event_time, e.event_type, e.price, p.full_name, p.age
FROM purchase_events e JOIN identity_records p ON e.user_id = p.record_id
"""


def age_band_purchase_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers, purchases and spend per age band of the buyer.

    Purchases are first reduced to one row per user (partial aggregation absorbs a heavy account),
    then joined to the person records and aggregated per band.
    """
    per_user = (purchases(spark, data_dir).where(F.col("event_type") == "purchase")
                .groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("n"), exact_sum(F.col("price") * F.col("quantity")).alias("s")))
    people = read_table(spark, data_dir, "identity_records").select("record_id", "age")
    pairs = per_user.join(people, per_user["user_id"] == people["record_id"], "inner")
    return (pairs.withColumn("age_band", band("age"))
            .groupBy("age_band")
            .agg(F.count_distinct("user_id").alias("buyers"), F.sum("n").alias("purchases"),
                 F.coalesce(F.sum("s"), F.lit(0)).cast("double").alias("spend")))


AGE_BAND_PURCHASE_SPEND_SQL = """
WITH pairs AS (
  SELECT e.user_id, e.price, e.quantity,
         CASE WHEN p.age IS NULL THEN NULL WHEN p.age < 25 THEN 'minor' WHEN p.age < 40 THEN 'adult'
              ELSE 'senior citizen' END AS age_band
  FROM purchase_events e JOIN identity_records p ON e.user_id = p.record_id
  WHERE e.event_type = 'purchase')
SELECT age_band, COUNT(DISTINCT user_id) AS buyers, COUNT(*) AS purchases,
       CAST(COALESCE(SUM(CAST(price * quantity AS DECIMAL(38,10))), 0) AS DOUBLE) AS spend
FROM pairs GROUP BY age_band
"""


def cluster_by_two_columns(spark: SparkSession, data_dir: str, files: int = 16) -> DataFrame:
    """Rewrite the events as ``files`` files clustered on (user_id, product_id) by a Z-order key, and
    record each file's row count and min/max of both columns beside the data."""
    run = new_run(spark, "cluster")
    target = f"{run.root}/purchase_events_zorder"
    zorder_write(purchases(spark, data_dir), ["user_id", "product_id"], target, files)
    out = spark.read.parquet(target)
    file_stats(out.select("user_id", "product_id", "_metadata"), ["user_id", "product_id"]) \
        .write.mode("errorifexists").parquet(f"{run.root}/purchase_events_zorder_files")
    return out


def compact_files(spark: SparkSession, source_dir: str, files: int = 4) -> DataFrame:
    """Rewrite a folder of many small Parquet files as at most ``files`` files; returns the new table."""
    run = new_run(spark, "compact")
    target = f"{run.root}/compacted"
    compact(spark.read.parquet(source_dir), target, files)
    return spark.read.parquet(target)


FIRST_PURCHASE_EVENTS_SQL = """
SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY event_time, product_id NULLS FIRST, event_type NULLS FIRST,
       price NULLS FIRST, user_session NULLS FIRST, category_id NULLS FIRST, quantity NULLS FIRST, brand NULLS FIRST,
       category_code NULLS FIRST, user_id) AS INTEGER) AS pos
FROM purchase_events
ORDER BY pos LIMIT 100
"""

LATEST_EVENTS_SQL = """
SELECT * FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY event_time DESC, product_id DESC NULLS FIRST,
         event_type DESC NULLS FIRST, price DESC NULLS FIRST, user_session DESC NULLS FIRST,
         category_id DESC NULLS FIRST, quantity DESC NULLS FIRST, brand DESC NULLS FIRST,
         category_code DESC NULLS FIRST) AS INTEGER) AS pos
  FROM purchase_events) WHERE pos <= 3
"""

SAME_EVENTS_SQL = "SELECT * FROM purchase_events"


def daily_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: sessions whose first view fell on it, those of them that then filled a cart, and those that
    then bought.  Each step must not come before the one it follows; products don't matter."""
    events = (purchases(spark, data_dir).where(F.col("user_session").isNotNull())
              .select("user_session", "event_type", "event_time"))
    sessions = events.where("event_type = 'view'").groupBy("user_session").agg(F.min("event_time").alias("view"))
    for step, after in (("cart", "view"), ("purchase", "cart")):
        times = (events.where(F.col("event_type") == step).join(sessions.select("user_session", after), "user_session")
                 .where(F.col("event_time") >= F.col(after)).groupBy("user_session").agg(F.min("event_time").alias(step)))
        sessions = sessions.join(times, "user_session", "left")
    return (sessions.where(F.col("view").isNotNull()).groupBy(utc_date("view").alias("day"))
            .agg(F.count("view").alias("viewed"), F.count("cart").alias("carted"), F.count("purchase").alias("purchased")))


DAILY_PURCHASE_FUNNEL_SQL = """
WITH e AS (SELECT user_session AS s, event_type, event_time AS t FROM purchase_events WHERE user_session IS NOT NULL),
v AS (SELECT s, MIN(t) AS t FROM e WHERE event_type = 'view' GROUP BY s HAVING MIN(t) IS NOT NULL),
c AS (SELECT e.s, MIN(e.t) AS t FROM e JOIN v ON e.s = v.s AND e.t >= v.t WHERE event_type = 'cart' GROUP BY e.s),
p AS (SELECT DISTINCT e.s FROM e JOIN c ON e.s = c.s AND e.t >= c.t WHERE event_type = 'purchase')
SELECT CAST(v.t AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS viewed, COUNT(c.s) AS carted, COUNT(p.s) AS purchased
FROM v LEFT JOIN c ON v.s = c.s LEFT JOIN p ON v.s = p.s GROUP BY 1
"""


def rebalance_purchase_events(spark: SparkSession, data_dir: str, parts: int = 2) -> DataFrame:
    """Spread the events evenly over ``parts`` partitions, whoever they belong to, and count the rows in each."""
    spread = rows_per_partition(rebalance(purchases(spark, data_dir), parts))
    numbers = spark.range(parts).select(F.col("id").cast("int").alias("part"))
    return (numbers.join(spread, F.col("part") == F.col("partition"), "left")
            .select("part", F.coalesce("count", F.lit(0)).alias("row_count")))
