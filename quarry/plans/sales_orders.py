"""Jobs over the sales-order change feed: cleaning, reshaping, selective scans and control-driven loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.columns import clamp_min, net_price, row_hash32
from quarry.functions.dates import add_days, days_between, epoch_seconds, utc_date, utc_wall_clock
from quarry.operators.aggregates import high_water_mark as _hwm
from quarry.operators.asof import days_of, join_as_of
from quarry.operators.changes import latest_per_key, open_end
from quarry.operators.loads import (extract_since, newest_first, parse_mark, replicate_tables as _replicate, run_all_batches,
                                    run_batch)
from quarry.plans.common import Run, new_run, read_table
from quarry.sources.catalog import create_table, insert_values, save_table
from quarry.workspace import table_path

ORDER_COLUMNS = ("sales_order_id", "order_date", "customer_id", "order_value", "tax_amt", "freight", "modified_date")
HOT_CUSTOMER = 999999999999
DEFAULT_MARK = "2025-02-15 00:00:00"
DEFAULT_RUN_TIME = "2025-05-02 00:00:00"


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales-order change feed."""
    return read_table(spark, data_dir, "sales_order_feed")


def dedupe_sales_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct row of the feed once (rows equal in every column, nulls equal)."""
    return orders(spark, data_dir).dropDuplicates()


DEDUPE_SQL = "SELECT DISTINCT * FROM sales_order_feed"


def unpivot_order_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three money columns of each row as labelled rows (null amounts kept)."""
    return orders(spark, data_dir).unpivot(["sales_order_id", "modified_date"], ["order_value", "tax_amt", "freight"],
                                           "amount_kind", "amount")


UNPIVOT_SQL = """
SELECT sales_order_id, modified_date, 'order_value' AS amount_kind, order_value AS amount FROM sales_order_feed
UNION ALL SELECT sales_order_id, modified_date, 'tax_amt', tax_amt FROM sales_order_feed
UNION ALL SELECT sales_order_id, modified_date, 'freight', freight FROM sales_order_feed
"""


def pushdown_scan_orders(spark: SparkSession, data_dir: str, customer: int = HOT_CUSTOMER) -> DataFrame:
    """One customer's rows; the equality filter is pushed into the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, "sales_order_feed")).where(F.col("customer_id") == F.lit(customer))


PUSHDOWN_SCAN_SQL = f"SELECT * FROM sales_order_feed WHERE customer_id = {HOT_CUSTOMER}"


def extract_since_mark(spark: SparkSession, data_dir: str, mark: str = "2025-03-01 12:30:00.25") -> DataFrame:
    """Rows modified strictly after the mark, with the predicate evaluated inside the scan."""
    return extract_since(orders(spark, data_dir), "modified_date", parse_mark(mark))


EXTRACT_SINCE_SQL = "SELECT * FROM sales_order_feed WHERE modified_date > TIMESTAMPTZ '2025-03-01 12:30:00.25+00'"


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest modification time of the feed (null when none)."""
    return _hwm(orders(spark, data_dir).select("modified_date"), "modified_date")


HIGH_WATER_MARK_SQL = "SELECT MAX(modified_date) AS hwm FROM sales_order_feed"


def order_time_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text, epoch and calendar fields of each order, all in UTC."""
    o = orders(spark, data_dir)
    text = utc_wall_clock("modified_date")
    return o.select(
        "sales_order_id",
        text.alias("modified_text"),
        epoch_seconds(text).alias("modified_epoch"),
        utc_date("order_date").alias("order_day"),
        add_days(utc_date("order_date"), 7).alias("due_day"),
        days_between(utc_date("modified_date"), utc_date("order_date")).alias("days_to_change"),
    )


ORDER_TIME_FIELDS_SQL = """
SELECT sales_order_id,
       strftime(modified_date AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS modified_text,
       CAST(epoch(date_trunc('second', modified_date)) AS BIGINT) AS modified_epoch,
       CAST(order_date AT TIME ZONE 'UTC' AS DATE) AS order_day,
       CAST(CAST(order_date AT TIME ZONE 'UTC' AS DATE) + INTERVAL 7 DAY AS DATE) AS due_day,
       CAST(CAST(modified_date AT TIME ZONE 'UTC' AS DATE) - CAST(order_date AT TIME ZONE 'UTC' AS DATE) AS INTEGER)
         AS days_to_change
FROM sales_order_feed
"""


# ---- control-driven loads -----------------------------------------------------------------------

def load_run(spark: SparkSession, data_dir: str, label: str) -> tuple[Run, str]:
    """A run with the control table and the order source registered in its own catalog space.

    Control-table names are mapped into the run's database (``bronze.sales_orders`` becomes
    ``<run db>.bronze_sales_orders``), so runs never touch each other's tables.
    """
    run = new_run(spark, label)
    control = run.attach(data_dir, "load_control")
    run.attach(data_dir, "sales_order_feed")
    run.attach(data_dir, "employee_feed")
    return run, control


def full_load_sales_orders(spark: SparkSession, data_dir: str, batch_id: int = 1,
                           run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """Full load of the batch's source into bronze and silver; returns silver."""
    run, control = load_run(spark, data_dir, "full_load")
    silver = run_batch(spark, control, batch_id, dt.datetime.fromisoformat(run_time), run.name, run.root)
    return spark.table(silver)


FULL_LOAD_SQL = f"SELECT DISTINCT *, TIMESTAMPTZ '{DEFAULT_RUN_TIME}+00' AS load_date FROM sales_order_feed"


def run_load_batch(spark: SparkSession, data_dir: str, batch_id: int = 2,
                   run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """Run one batch of the control table (full or incremental) and return the control table after it."""
    run, control = load_run(spark, data_dir, "run_batch")
    run_batch(spark, control, batch_id, dt.datetime.fromisoformat(run_time), run.name, run.root)
    return spark.table(control)


def replicate_tables(spark: SparkSession, data_dir: str, suffix: str = "_replica",
                     tables: tuple[str, ...] = ("sales_order_feed", "employee_feed", "daily_prices")) -> DataFrame:
    """Copy each listed table with numeric nulls zeroed and exact repeats dropped, appended under a
    suffixed name; returns the rows appended for the order feed."""
    run = new_run(spark, "replicate")
    _replicate({t: read_table(spark, data_dir, t) for t in tables},
               lambda name, df: save_table(df, run.name(name), "append", f"{run.root}/{name}"), suffix)
    return spark.table(run.name(f"sales_order_feed{suffix}"))


REPLICATE_SQL = """
SELECT DISTINCT sales_order_id, order_date, COALESCE(customer_id, 0) AS customer_id,
       COALESCE(order_value, 0) AS order_value, COALESCE(tax_amt, 0) AS tax_amt, COALESCE(freight, 0) AS freight,
       modified_date
FROM sales_order_feed
"""


RUN_LOAD_BATCH_SQL = """
WITH m AS (SELECT MAX(modified_date) AS m FROM sales_order_feed WHERE modified_date > TIMESTAMPTZ '2025-02-15 00:00:00+00')
SELECT batch_id, source_tbl_name, bronze_tbl_name, silver_tbl_name, data_load_strategy,
       CASE WHEN batch_id = 2 AND (SELECT m FROM m) IS NOT NULL THEN
              CASE WHEN microsecond((SELECT m FROM m)) % 1000000 = 0
                   THEN strftime((SELECT m FROM m) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')
                   ELSE strftime((SELECT m FROM m) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') END
            ELSE watermark_column END AS watermark_column
FROM load_control
"""


def customer_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: orders and total order value over the newest version of each order (exact sum,
    rounded to cents); a null customer is its own group.  The newest version per order is picked with
    a keyed group limit, and the per-customer sum aggregates partially, so a customer holding a large
    share of the orders is never gathered on one task."""
    from quarry.operators.aggregates import exact_sum
    from quarry.operators.changes import latest_per_key
    from quarry.operators.loads import LoadSpec, newest_first

    spec = LoadSpec()
    newest = latest_per_key(orders(spark, data_dir).dropDuplicates(), list(spec.key),
                            newest_first(spec.changed, spec.tiebreak))
    return newest.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.round(exact_sum("order_value"), 2).cast("double").alias("total_value"))


CUSTOMER_ORDER_VALUE_SQL = """
WITH r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY sales_order_id ORDER BY modified_date DESC NULLS LAST,
             order_value DESC NULLS LAST, customer_id DESC NULLS LAST, tax_amt DESC NULLS LAST,
             freight DESC NULLS LAST) AS rn
           FROM (SELECT DISTINCT * FROM sales_order_feed))
SELECT customer_id, COUNT(*) AS orders, CAST(ROUND(SUM(CAST(order_value AS DECIMAL(38,10))), 2) AS DOUBLE) AS total_value
FROM r WHERE rn = 1 GROUP BY customer_id
"""


def load_all_batches(spark: SparkSession, data_dir: str, run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """Run every batch of the control table, whatever happens to the others, and report what each one did:
    its status, the rows it took and its mark afterwards."""
    run, control = load_run(spark, data_dir, "all_batches")
    done = run_all_batches(spark, control, dt.datetime.fromisoformat(run_time), run.name, run.root)
    return done.join(spark.table(control).select("batch_id", F.col("watermark_column").alias("new_mark")), "batch_id")


LOAD_ALL_BATCHES_SQL = r"""
WITH src AS (SELECT DISTINCT 'sales_order_feed' AS t, modified_date AS m, hash(sales_order_feed) AS h FROM sales_order_feed
             UNION ALL SELECT DISTINCT 'employee_feed', NULL, hash(employee_feed) FROM employee_feed),
b AS (SELECT *, source_tbl_name IN ('sales_order_feed', 'employee_feed') AND (data_load_strategy = 'FullLoad'
             OR data_load_strategy = 'DeltaLoad_SCD1'
                AND regexp_full_match(watermark_column, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?')) AS ok FROM load_control),
taken AS (SELECT batch_id, COUNT(h) AS n, MAX(m) AS m FROM b LEFT JOIN src ON t = source_tbl_name
            AND (data_load_strategy = 'FullLoad' OR m > TRY_CAST(watermark_column || '+00' AS TIMESTAMPTZ)) WHERE ok GROUP BY batch_id)
SELECT batch_id, CASE WHEN ok THEN 'loaded' ELSE 'failed' END AS status, n AS rows_loaded,
       CASE WHEN m IS NULL THEN watermark_column
            WHEN microsecond(m) % 1000000 = 0 THEN strftime(m AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')
            ELSE strftime(m AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') END AS new_mark
FROM b LEFT JOIN taken USING (batch_id)
"""

CONTROL_SCHEMA = """batch_id bigint, source_tbl_name string, bronze_tbl_name string, silver_tbl_name string,
                    data_load_strategy string, watermark_column string"""
NEW_BATCH = (11, "daily_prices", "bronze.daily_prices", "silver.daily_prices", "FullLoad", None)


def register_load_batch(spark: SparkSession, data_dir: str, batch: tuple = NEW_BATCH) -> DataFrame:
    """Set up the typed control table with the known batches and add one; its id must be new."""
    run = new_run(spark, "register")
    control = run.name("load_control")
    create_table(spark, control, CONTROL_SCHEMA, f"{run.root}/load_control")
    read_table(spark, data_dir, "load_control").write.insertInto(control)
    if batch[0] is None or not spark.table(control).where(F.col("batch_id") == batch[0]).isEmpty():
        raise ValueError(f"batch id {batch[0]} is null or taken")
    insert_values(spark, control, [batch])
    return spark.table(control)


REGISTER_LOAD_BATCH_SQL = """
SELECT * FROM load_control
UNION ALL SELECT 11, 'daily_prices', 'bronze.daily_prices', 'silver.daily_prices', 'FullLoad', NULL
"""


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every order with the time it held, in a typed history table.

    A version is an order's state at one change time; an unknown change time comes first.  Of rows that share
    a version, the one with the greatest values counts.
    """
    run = new_run(spark, "order_history")
    table = run.name("order_history")
    create_table(spark, table, """sales_order_id bigint, order_date timestamp, customer_id bigint, order_value double,
        tax_amt double, freight double, active_status string, start_date timestamp, end_date timestamp""", f"{run.root}/order_history")
    state = F.struct("order_value", "customer_id", "tax_amt", "freight", "order_date")
    versions = orders(spark, data_dir).groupBy("sales_order_id", "modified_date").agg(F.max(state).alias("state"))
    following = F.lead("modified_date").over(Window.partitionBy("sales_order_id").orderBy(F.asc_nulls_first("modified_date")))
    (versions.withColumn("following", following).select(
        "sales_order_id", "state.order_date", "state.customer_id", "state.order_value", "state.tax_amt", "state.freight",
        F.when(F.col("following").isNull(), "Y").otherwise("N").alias("active_status"), F.col("modified_date").alias("start_date"),
        F.coalesce("following", open_end()).alias("end_date")).write.insertInto(table))
    return spark.table(table)


ORDER_VERSION_HISTORY_SQL = """
WITH r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY sales_order_id, modified_date ORDER BY order_value DESC NULLS LAST,
             customer_id DESC NULLS LAST, tax_amt DESC NULLS LAST, freight DESC NULLS LAST, order_date DESC NULLS LAST) AS rn
           FROM sales_order_feed),
v AS (SELECT *, LEAD(modified_date) OVER (PARTITION BY sales_order_id ORDER BY modified_date NULLS FIRST) AS following FROM r WHERE rn = 1)
SELECT sales_order_id, order_date, customer_id, order_value, tax_amt, freight,
       CASE WHEN following IS NULL THEN 'Y' ELSE 'N' END AS active_status, modified_date AS start_date,
       COALESCE(following, TIMESTAMPTZ '9999-12-31 00:00:00+00') AS end_date
FROM v
"""


def order_amounts_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: its lines, the discounted amount due in whole currency units, and a fingerprint of these values
    by which the next run can tell changed orders."""
    price, discount = (F.col(c).cast("decimal(18,6)") for c in ("l_extendedprice", "l_discount"))
    net = net_price(price, price * discount)
    due = (read_table(spark, data_dir, "lineitem").select("l_orderkey", net.alias("net")).groupBy("l_orderkey")
           .agg(F.count("*").alias("lines"), F.sum(F.when(F.col("net").isNotNull(), clamp_min("net", 0))).alias("amount_due")))
    # The hash skips nulls, so their places are hashed too.
    nulls = [F.col(c).isNull() for c in ("l_orderkey", "amount_due")]
    return due.withColumn("fingerprint", row_hash32("l_orderkey", "lines", "amount_due", *nulls))


#: Without the fingerprint.
ORDER_AMOUNTS_DUE_SQL = """
WITH n AS (SELECT l_orderkey, CAST(l_extendedprice AS DECIMAL(18,4)) AS p, CAST(l_discount AS DECIMAL(18,4)) AS d FROM lineitem)
SELECT l_orderkey, COUNT(*) AS lines,
       CAST(SUM(CASE WHEN p - p * d < 0 THEN 0 ELSE ROUND(p - p * d, 0) END) AS BIGINT) AS amount_due
FROM n GROUP BY l_orderkey
"""


CURRENT_TIES = ("order_value", "customer_id", "tax_amt", "freight", "order_date")
"""Which version of an order counts when several have the latest ``modified_date``: the greater values."""


def current_orders(feed: DataFrame) -> DataFrame:
    """The newest version of every order in a change feed."""
    return latest_per_key(feed, ["sales_order_id"], newest_first("modified_date", CURRENT_TIES))


def last_event_before_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with the last thing its customer viewed, carted or bought in the shop before placing it.

    Columns: sales_order_id, customer_id, order_date, order_value, event_time, event_type, product_id, brand.
    """
    ordered = current_orders(orders(spark, data_dir)).select("sales_order_id", "customer_id", "order_date", "order_value")
    events = read_table(spark, data_dir, "purchase_events").select(
        F.col("user_id").alias("customer_id"), "event_time", "event_type", "product_id", "brand")
    return join_as_of(ordered, events, ["customer_id"], "order_date", "event_time", days_of, prefer=["product_id", "event_type", "brand"])


CURRENT_ORDERS_SQL = """
SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY sales_order_id ORDER BY modified_date DESC NULLS LAST,
  order_value DESC NULLS LAST, customer_id DESC NULLS LAST, tax_amt DESC NULLS LAST, freight DESC NULLS LAST, order_date DESC) AS rn
  FROM {feed}) WHERE rn = 1
"""

LAST_EVENT_BEFORE_ORDER_SQL = f"""
SELECT sales_order_id, customer_id, order_date, order_value, event_time, event_type, product_id, brand FROM (
  SELECT o.*, e.event_time, e.event_type, e.product_id, e.brand, ROW_NUMBER() OVER (PARTITION BY o.sales_order_id
    ORDER BY e.event_time DESC NULLS LAST, e.product_id DESC, e.event_type DESC, e.brand DESC NULLS LAST) AS n
  FROM ({CURRENT_ORDERS_SQL.format(feed="sales_order_feed")}) o
  LEFT JOIN purchase_events e ON e.user_id = o.customer_id AND e.event_time <= o.order_date) WHERE n = 1
"""
