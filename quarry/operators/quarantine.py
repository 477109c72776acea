"""Loading delimited text while setting aside the lines that don't fit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, LongType, ShortType, StringType, StructType

from quarry.sources.catalog import quote_name

WHOLE_NUMBER = r"^[+-]?[0-9]+$"


def check_lines(spark: SparkSession, path: str, schema: str, sep: str = ",") -> DataFrame:
    """Every line of text files that is not blank, with the columns of ``schema``, ``line`` and ``reason``.

    ``reason`` is null where the line fits.  Otherwise it is ``fields`` when the number of fields is wrong, or the name
    of the first column whose field can't be read as its type.  Every ``sep`` parts two fields; quotes have no meaning.
    Text columns take any field, whole numbers need ASCII digits with an optional sign.
    """
    fields = StructType.fromDDL(schema).fields
    parts = F.split("line", f"\\Q{sep}\\E", -1)
    reason = F.when(F.size(parts) != len(fields), "fields")
    columns = []
    for i, f in enumerate(fields):
        text = F.get(parts, F.lit(i))
        value = text if isinstance(f.dataType, StringType) else text.try_cast(f.dataType)
        if isinstance(f.dataType, (ByteType, ShortType, IntegerType, LongType)):
            value = F.when(text.rlike(WHOLE_NUMBER), value)
        columns.append(value.alias(f.name))
        reason = reason.when(value.isNull(), f.name)
    lines = spark.read.text(path).withColumnRenamed("value", "line").where(~F.col("line").rlike(r"^\s*$"))
    return lines.select(*columns, "line", reason.alias("reason"))


def load_with_quarantine(spark: SparkSession, path: str, schema: str, accepted: str, quarantine: str, root: str, sep: str = ",") -> None:
    """Load delimited files into the typed table ``accepted`` and the other lines into ``quarantine`` (line, reason).

    The files are read once: both tables are written together, to two folders.
    """
    checked = check_lines(spark, path, schema, sep).withColumn("fits", F.col("reason").isNull())
    folder = f"{root.rstrip('/')}/{accepted.replace('.', '/')}_lines"
    checked.withColumn("line", F.when(~F.col("fits"), F.col("line"))).write.partitionBy("fits").parquet(folder)
    for table, columns, fits in ((accepted, schema, "true"), (quarantine, "line string, reason string", "false")):
        spark.sql(f"CREATE TABLE {quote_name(table)} ({columns}) USING parquet LOCATION '{folder}/fits={fits}'")
