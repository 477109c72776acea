"""Catalog tables, views and SQL functions.

Plain Parquet tables cannot be updated in place, and Spark refuses to overwrite a table it is reading.
``rewrite_table`` therefore writes the next state of a table to a new folder beside the current one
and then repoints the table with ``ALTER TABLE ... SET LOCATION``: one write per change, readers see
either the old or the new state, and the previous folder is left untouched.  It is single-writer.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def quote_name(name: str) -> str:
    """Back-quote each part of a dotted table name."""
    return ".".join(f"`{p}`" for p in name.split("."))


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a database, optionally at a caller-owned location."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{loc}")


def table_exists(spark: SparkSession, name: str) -> bool:
    """Whether the catalog knows the table."""
    return spark.catalog.tableExists(name)


def table_location(spark: SparkSession, name: str) -> str:
    """The folder a table reads."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(name)}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"]


def save_table(df: DataFrame, name: str, mode: str = "overwrite", path: str | None = None,
               partition_by: Sequence[str] = ()) -> None:
    """Append to or overwrite a named Parquet table (at ``path`` when given)."""
    w = df.write.mode(mode).format("parquet")
    if path:
        w = w.option("path", path)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.saveAsTable(name)


def save_in_buckets(df: DataFrame, name: str, keys: Sequence[str], buckets: int, path: str) -> None:
    """Store a table in sorted buckets of its keys.

    Tables with as many buckets of the same keys are joined and grouped on them without moving their rows.
    """
    (df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys).mode("overwrite").format("parquet")
     .option("path", path).saveAsTable(name))


def write_version(name: str, df: DataFrame, root: str) -> str:
    """Write a new state of a table to its own folder ``{root}/{name}/v-<id>``; returns the folder."""
    path = f"{root.rstrip('/')}/{name.replace('.', '/')}/v-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def point_table(spark: SparkSession, name: str, path: str) -> None:
    """Make ``name`` read the folder ``path``: repoint it, or (re-)register it when new or reshaped.

    Tables made here are external, so dropping a definition leaves every data folder in place.
    """
    if table_exists(spark, name) and spark.table(name).schema == spark.read.parquet(path).schema:
        spark.sql(f"ALTER TABLE {quote_name(name)} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
        return
    if table_exists(spark, name):
        spark.sql(f"DROP TABLE {quote_name(name)}")
    spark.sql(f"CREATE TABLE {quote_name(name)} USING parquet LOCATION '{path}'")


def rewrite_table(spark: SparkSession, name: str, df: DataFrame, root: str) -> str:
    """Replace a table's rows with ``df`` (which may read the table itself); returns the new location.

    The new state goes to ``{root}/{name}/v-<id>``; the table is created there or repointed to it (and
    re-registered when the new state has another schema).
    """
    path = write_version(name, df, root)
    point_table(spark, name, path)
    return path


def register_parquet(spark: SparkSession, name: str, path: str) -> None:
    """An external table over existing Parquet files."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote_name(name)} USING parquet LOCATION '{path}'")


def create_table(spark: SparkSession, name: str, schema_ddl: str, location: str | None = None) -> None:
    """Create a typed Parquet table to load into, managed or at an external location."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote_name(name)} ({schema_ddl}) USING parquet{loc}")


def insert_values(spark: SparkSession, name: str, rows: Sequence[Sequence[object]]) -> None:
    """Positional insert of literal rows (strings, numbers, None, dates and datetimes as typed literals)."""
    import datetime as dt

    def lit(v: object) -> str:
        if v is None:
            return "NULL"
        if isinstance(v, bool):
            return "TRUE" if v else "FALSE"
        if isinstance(v, (int, float)):
            return repr(v)
        if isinstance(v, dt.datetime):
            return f"TIMESTAMP '{v.isoformat(sep=' ')}'"
        if isinstance(v, dt.date):
            return f"DATE '{v.isoformat()}'"
        text = str(v).replace("\\", "\\\\").replace("'", "\\'")
        return f"'{text}'"

    values = ", ".join("(" + ", ".join(lit(v) for v in r) + ")" for r in rows)
    spark.sql(f"INSERT INTO {quote_name(name)} VALUES {values}")


def query_table(spark: SparkSession, name_or_sql: str, args: dict[str, object] | None = None) -> DataFrame:
    """A catalog table by name, or the result of a parameterised SQL query (``:name`` markers)."""
    if " " not in name_or_sql.strip():
        return spark.table(name_or_sql)
    return spark.sql(name_or_sql, args=args or {})


def write_external(df: DataFrame, fmt: str, options: dict[str, str], table: str | None = None,
                   mode: str = "append") -> None:
    """Append to or overwrite a table of an external system reached through a Spark data source."""
    w = df.write.format(fmt).options(**options)
    if table is not None:
        w = w.option("dbtable", table)
    w.mode(mode).save()


def copy_table(spark: SparkSession, source: str, target: str) -> None:
    """Replace the rows of ``target`` with those of ``source`` (both must differ)."""
    spark.sql(f"INSERT OVERWRITE TABLE {quote_name(target)} SELECT * FROM {quote_name(source)}")


def temp_view(df: DataFrame, name: str) -> None:
    """Expose a DataFrame to SQL in this session."""
    df.createOrReplaceTempView(name)


def global_view(df: DataFrame, name: str) -> str:
    """Expose ``df`` to every session of the application; returns the name to query it by."""
    df.createOrReplaceGlobalTempView(name)
    return f"global_temp.{name}"


def sql_function(spark: SparkSession, name: str, params: str, returns: str, body: str) -> None:
    """Define (or replace) a SQL scalar function, e.g. params ``'x INT'``, body ``'x + 1'``."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
