"""Message topics: subscribing, replaying topics kept as files, and publishing rows as messages.

All readers return the broker's message shape: ``key, value`` (binary), ``topic, partition, offset,
timestamp, timestamp_type``.  The parsers in ``quarry.functions.parsing`` take that shape, so the same
code serves a live broker subscription and a replay from files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                  "timestamp timestamp, timestamp_type int")
"""Shape of a message as a broker delivers it."""

MESSAGE_KEY = ("topic", "partition", "offset")
"""Identity of a message: a redelivery repeats all three."""


def kafka_stream(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
                 sasl_username: str | None = None, sasl_password: str | None = None,
                 extra: Mapping[str, str] | None = None) -> DataFrame:
    """Subscribe to a broker topic, in plain text or with SASL_SSL/PLAIN when credentials are given.

    Needs the Spark Kafka connector on the classpath; credentials always come from the caller.
    """
    r = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if sasl_username is not None:
        jaas = ("org.apache.kafka.common.security.plain.PlainLoginModule required "
                f'username="{sasl_username}" password="{sasl_password}";')
        r = (r.option("kafka.security.protocol", "SASL_SSL").option("kafka.sasl.mechanism", "PLAIN")
             .option("kafka.sasl.jaas.config", jaas))
    for k, v in (extra or {}).items():
        r = r.option(k, v)
    return r.load()


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a TCP socket (for demonstrations; the socket source is not fault tolerant)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def _as_stream_path(path: str) -> str:
    """File stream sources need a folder or a glob; a single file is addressed as a one-file glob."""
    if path.endswith(".parquet") and "*" not in path and "[" not in path:
        return path[:-1] + "[" + path[-1] + "]"
    return path


def file_message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                        max_bytes_per_trigger: int = 4 << 30) -> DataFrame:
    """Replay a topic kept as Parquet files (a folder, a glob or one file) as a stream of messages.

    A micro-batch takes files of up to ``max_bytes_per_trigger`` together, or the given number of files.
    """
    r = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        r = r.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return r.parquet(_as_stream_path(path))


def encode_records(df: DataFrame, columns: Sequence[str], sep: str = ",") -> DataFrame:
    """Rows as broker messages: ``value`` is the UTF-8 text of the columns joined by ``sep`` with nulls
    written as empty fields (no quoting, no trimming); ``key`` is null."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]
    value = F.concat_ws(sep, *fields) if len(fields) > 1 else fields[0]
    return df.select(F.lit(None).cast("binary").alias("key"), F.encode(value, "UTF-8").alias("value"))


def publish(messages: DataFrame, sink_format: str = "kafka", options: Mapping[str, str] | None = None,
            topic: str | None = None) -> None:
    """Send ``key``/``value`` rows to a topic (``kafka``) or to a message folder (any file format)."""
    w = messages.write.format(sink_format)
    if topic is not None:
        w = w.option("topic", topic)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    w.mode("append").save()
