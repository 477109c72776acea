"""Web-log jobs: stream ingestion of the log topic into a parsed table, and reports on parsed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import utc_hour
from quarry.functions.parsing import parse_access_log
from quarry.operators.aggregates import top_with_ties
from quarry.operators.windows import visits
from quarry.plans.common import new_run, read_table
from quarry.sources.messages import MESSAGE_KEY, file_message_stream
from quarry.streaming.sinks import MessageSink, read_output, run_to_completion
from quarry.workspace import table_path

LOG_COLUMNS = ("ip", "client_identd", "user_id", "datetime_str", "method", "endpoint", "protocol", "referrer",
               "user_agent", "timestamp", "event_time", "status", "content_size")


def parse_messages(msgs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode and parse log messages, keeping the named extra columns."""
    decoded = msgs.withColumn("_line", F.col("value").cast("string"))
    parsed = parse_access_log(decoded, "_line", "timestamp", keep=keep)
    return parsed


def weblog_sink(root: str, after_outputs=None) -> tuple[MessageSink, str]:
    """The exactly-once sink writing parsed log lines under ``root``, and the table folder."""
    target = f"{root}/weblog_parsed"
    keep = (*MESSAGE_KEY, "ingest_day", "batch_id")
    sink = MessageSink(f"{root}/weblog_ledger", lambda parsed: {target: parsed},
                       after_outputs=after_outputs, prepare=lambda m: parse_messages(m, keep))
    return sink, target


def ingest_weblogs(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None,
                   after_outputs=None) -> DataFrame:
    """Stream a log topic (kept as Parquet message files) into the parsed table under ``root``."""
    sink, target = weblog_sink(root, after_outputs)
    run_to_completion(file_message_stream(spark, source, max_files_per_trigger), sink, f"{root}/checkpoint")
    return read_output(target, parse_messages(spark.read.parquet(source), ()).select(*LOG_COLUMNS))


def weblog_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the web-log topic once to the end; every distinct message yields exactly one parsed row."""
    run = new_run(spark, "weblog")
    return ingest_weblogs(spark, table_path(data_dir, "weblog_msgs"), run.root)


def parsed_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the same parse: distinct messages of the topic, parsed."""
    msgs = read_table(spark, data_dir, "weblog_msgs").dropDuplicates(list(MESSAGE_KEY))
    return parse_messages(msgs)


def weblog_status_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and bytes per UTC hour of event time and status (late lines counted in their own hour)."""
    p = parsed_logs(spark, data_dir).where(F.col("event_time").isNotNull() & F.col("status").isNotNull())
    return (p.groupBy(utc_hour("event_time").alias("hour"), "status")
            .agg(F.count(F.lit(1)).alias("requests"), F.sum("content_size").alias("bytes")))


def weblog_top_clients(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Client addresses with the most requests, ties at the cut kept."""
    counts = (parsed_logs(spark, data_dir).where(F.col("ip") != "")
              .groupBy("ip").agg(F.count(F.lit(1)).alias("requests")))
    return top_with_ties(counts, "requests", k).select("ip", "requests", "rnk")


PARSED_LOGS_CTE = r"""
WITH m AS (SELECT DISTINCT * FROM weblog_msgs),
l AS (SELECT decode(value) AS line, "timestamp" AS ts FROM m),
g AS (SELECT ts, line,
        regexp_extract(line, '^(\S+) (\S+) (\S+) \[([^\]]+)\] "(\S+) (\S+)\s*(\S*)" (\d{3}) (\S+) "([^"]*)" "([^"]*)"',
                       ['ip','client_identd','user_id','datetime_str','method','endpoint','protocol','status_text',
                        'size_text','referrer','user_agent']) AS p FROM l),
parsed AS (
  SELECT p.ip, p.client_identd, p.user_id, p.datetime_str, p.method, p.endpoint, p.protocol, p.referrer,
         p.user_agent, ts AS "timestamp",
         try_strptime(p.datetime_str, '%d/%b/%Y:%H:%M:%S %z') AS event_time,
         TRY_CAST(p.status_text AS INTEGER) AS status,
         CASE WHEN regexp_full_match(p.size_text, '[+-]?[0-9]+') THEN TRY_CAST(p.size_text AS INTEGER) END AS content_size
  FROM g)
"""

WEBLOG_INGEST_SQL = PARSED_LOGS_CTE + "SELECT * FROM parsed"

WEBLOG_STATUS_BY_HOUR_SQL = PARSED_LOGS_CTE + """
SELECT date_trunc('hour', event_time) AS hour, status, COUNT(*) AS requests, CAST(SUM(content_size) AS BIGINT) AS bytes
FROM parsed WHERE event_time IS NOT NULL AND status IS NOT NULL GROUP BY 1, 2
"""

WEBLOG_TOP_CLIENTS_SQL = PARSED_LOGS_CTE + """
, c AS (SELECT ip, COUNT(*) AS requests FROM parsed WHERE ip <> '' GROUP BY ip),
r AS (SELECT ip, requests, CAST(RANK() OVER (ORDER BY requests DESC) AS INTEGER) AS rnk FROM c)
SELECT ip, requests, rnk FROM r WHERE rnk <= 10
"""


def late_log_lines_by_day(spark: SparkSession, data_dir: str, lateness_hours: int = 1) -> DataFrame:
    """Per UTC day of event time: parsed lines, lines that reached the broker more than ``lateness_hours``
    after their own time, and the largest delay in seconds (for sizing how late data may arrive)."""
    from quarry.functions.dates import utc_date

    p = parsed_logs(spark, data_dir).where(F.col("event_time").isNotNull())
    delay = F.unix_micros("timestamp") - F.unix_micros("event_time")
    late = delay > F.lit(lateness_hours * 3_600_000_000)
    return (p.groupBy(utc_date("event_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if(late).alias("late_lines"),
                 F.floor(F.max(delay) / 1_000_000).alias("max_delay_sec")))


LATE_LOG_LINES_SQL = PARSED_LOGS_CTE + """
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE epoch_us("timestamp") - epoch_us(event_time) > 3600000000) AS late_lines,
       CAST(floor(MAX(epoch_us("timestamp") - epoch_us(event_time)) / 1000000) AS BIGINT) AS max_delay_sec
FROM parsed WHERE event_time IS NOT NULL GROUP BY 1
"""


def weblog_visits(spark: SparkSession, data_dir: str, pause_minutes: int = 30) -> DataFrame:
    """Visits of each client address: requests without a pause of more than ``pause_minutes`` between them."""
    lines = parsed_logs(spark, data_dir).where((F.col("ip") != "") & F.col("event_time").isNotNull())
    return (visits(lines.withColumn("requests", F.lit(1)), "ip", "event_time", pause_minutes * 60, ["requests", "content_size"])
            .select("ip", "visit_start", "visit_end", "requests", F.col("content_size").alias("bytes")))


WEBLOG_VISITS_SQL = PARSED_LOGS_CTE + """
, r AS (SELECT ip, event_time AS t, content_size, LAG(event_time) OVER (PARTITION BY ip ORDER BY event_time) AS before
        FROM parsed WHERE ip <> '' AND event_time IS NOT NULL),
visits AS (SELECT *, SUM(CASE WHEN before IS NULL OR t - before > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
             OVER (PARTITION BY ip ORDER BY t RANGE UNBOUNDED PRECEDING) AS visit FROM r)
SELECT ip, MIN(t) AS visit_start, MAX(t) AS visit_end, COUNT(*) AS requests, CAST(SUM(content_size) AS BIGINT) AS bytes
FROM visits GROUP BY ip, visit
"""
