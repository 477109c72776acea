"""Jobs over nested development-project documents: flattening, field picking and theme counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import parse_date
from quarry.functions.nested import array_item, flatten, flatten_once
from quarry.plans.common import read_table
from quarry.sources.files import read_json_lines, read_json_multiline

SCALARS = ("id", "project_name", "countryname", "countrycode", "boardapprovaldate", "closingdate", "impagency",
           "lendinginstr", "lendprojectcost", "idacommamt", "totalamt", "projectstatusdisplay")


def projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested project documents."""
    return read_table(spark, data_dir, "project_docs")


def flatten_project_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every array exploded and every struct lifted until the documents are flat."""
    return flatten(projects(spark, data_dir))


def flatten_project_docs_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``flatten_project_docs`` but documents with null or empty arrays are kept with nulls."""
    return flatten(projects(spark, data_dir), outer=True)


def flatten_once_project_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A single flattening pass."""
    return flatten_once(projects(spark, data_dir))


def project_sector_doc_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed project fields, one row per (major-sector share, project document) pair of a document."""
    p = (projects(spark, data_dir)
         .withColumn("ms", F.explode("majorsector_percent"))
         .withColumn("doc", F.explode("projectdocs")))
    return p.select(
        *SCALARS[:10], F.col("project_abstract.cdata").alias("project_abstract"),
        *[F.col(f"{s}.name").alias(s) for s in ("sector1", "sector2", "sector3", "sector4", "theme1")],
        "totalamt", "projectstatusdisplay",
        F.col("ms.name").alias("majorsector_name"), F.col("ms.percent").alias("majorsector_percent"),
        F.col("doc.doctypedesc").alias("doc_type_desc"), F.col("doc.doctype").alias("doc_type"),
        F.col("doc.docurl").alias("doc_url"), F.col("doc.docdate").alias("doc_date"))


def project_first_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested fields and first array elements of each document (one row per document)."""
    return projects(spark, data_dir).select(
        "id", F.col("sector1.name").alias("sector1_name"),
        array_item("projectdocs", 0)["docurl"].alias("first_doc_url"),
        array_item("mjtheme", 0).alias("first_theme"),
        F.when(F.col("projectdocs").isNotNull(), F.size("projectdocs")).alias("doc_count"))


def project_theme_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per theme: distinct projects having it and total mentions."""
    themes = projects(spark, data_dir).select("id", F.explode("mjtheme").alias("theme")).where(F.col("theme").isNotNull())
    per_doc = themes.groupBy("theme", "id").agg(F.count(F.lit(1)).alias("m"))
    return per_doc.groupBy("theme").agg(F.count("id").alias("projects"), F.sum("m").alias("mentions"))


def read_project_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read project documents kept as JSON lines (schema inferred, malformed lines dropped), then flatten."""
    return flatten(read_json_lines(spark, path, mode="DROPMALFORMED"))


_SCALAR_SQL = ("id, project_name AS projectname, countryname, countrycode, boardapprovaldate, closingdate, impagency, "
               "lendinginstr, lendprojectcost, idacommamt, totalamt, projectstatusdisplay, "
               "project_abstract.cdata AS projectabstractcdata, sector1.name AS sector1name, "
               "sector2.name AS sector2name, sector3.name AS sector3name, sector4.name AS sector4name, "
               "theme1.name AS theme1name")

_FLAT_SQL = """
SELECT {scalars}, ms.name AS majorsectorpercentname, ms.percent AS majorsectorpercentpercent,
       doc.doctypedesc AS projectdocsdoctypedesc, doc.doctype AS projectdocsdoctype, doc.docurl AS projectdocsdocurl,
       doc.docdate AS projectdocsdocdate, theme AS mjtheme
FROM (SELECT *, unnest({a}) AS ms FROM project_docs) p1,
     LATERAL (SELECT unnest({b}) AS doc) p2,
     LATERAL (SELECT unnest({c}) AS theme) p3
"""

FLATTEN_SQL = _FLAT_SQL.format(scalars=_SCALAR_SQL, a="majorsector_percent", b="p1.projectdocs", c="p1.mjtheme")


def _outer(col: str) -> str:
    return f"CASE WHEN len({col}) > 0 THEN {col} ELSE [NULL] END"


FLATTEN_OUTER_SQL = _FLAT_SQL.format(scalars=_SCALAR_SQL, a=_outer("majorsector_percent"),
                                     b=_outer("p1.projectdocs"), c=_outer("p1.mjtheme"))

SECTOR_DOC_ROWS_SQL = """
SELECT id, project_name, countryname, countrycode, boardapprovaldate, closingdate, impagency, lendinginstr,
       lendprojectcost, idacommamt, project_abstract.cdata AS project_abstract, sector1.name AS sector1,
       sector2.name AS sector2, sector3.name AS sector3, sector4.name AS sector4, theme1.name AS theme1, totalamt,
       projectstatusdisplay, ms.name AS majorsector_name, ms.percent AS majorsector_percent,
       doc.doctypedesc AS doc_type_desc, doc.doctype AS doc_type, doc.docurl AS doc_url, doc.docdate AS doc_date
FROM (SELECT *, unnest(majorsector_percent) AS ms FROM project_docs) p1, LATERAL (SELECT unnest(p1.projectdocs) AS doc) p2
"""

FIRST_ITEMS_SQL = """
SELECT id, sector1.name AS sector1_name, projectdocs[1].docurl AS first_doc_url, mjtheme[1] AS first_theme,
       CAST(len(projectdocs) AS INTEGER) AS doc_count
FROM project_docs
"""

THEME_COUNTS_SQL = """
WITH t AS (SELECT id, unnest(mjtheme) AS theme FROM project_docs)
SELECT theme, COUNT(DISTINCT id) AS projects, COUNT(*) AS mentions FROM t WHERE theme IS NOT NULL GROUP BY theme
"""


def lending_by_country_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projects and lent amount per country and major sector; each project's amount is split by its percentages,
    and goes to no sector (null) where it has none."""
    shares = (projects(spark, data_dir).dropDuplicates(["id"])
              .select("id", "countryname", "totalamt", F.explode_outer(
                  F.when(F.size("majorsector_percent") > 0, F.col("majorsector_percent"))
                  .otherwise(F.array(F.struct(F.lit(None).cast("string").alias("name"), F.lit(100).cast("bigint").alias("percent"))))).alias("share")))
    percents = F.sum(F.col("totalamt").cast("decimal(20,0)") * F.col("share.percent"))
    per_project = shares.groupBy("countryname", F.col("share.name").alias("sector"), "id").agg(percents.alias("hundredths"))
    return (per_project.groupBy("countryname", "sector")
            .agg(F.count("*").alias("projects"), (F.sum("hundredths").cast("double") / 100).alias("amount")))


LENDING_BY_COUNTRY_SECTOR_SQL = """
WITH p AS (SELECT DISTINCT ON (id) * FROM project_docs),
s AS (SELECT id, countryname, totalamt, unnest(CASE WHEN len(majorsector_percent) > 0 THEN majorsector_percent
             ELSE [{'name': NULL, 'percent': 100}] END) AS s FROM p)
SELECT countryname, s.name AS sector, COUNT(DISTINCT id) AS projects, CAST(SUM(totalamt * s.percent) AS DOUBLE) / 100 AS amount
FROM s GROUP BY 1, 2
"""


def project_document_timeline(spark: SparkSession, path: str) -> DataFrame:
    """Per project of whole-file JSON exports: its documents and the days of the first and last one.

    Malformed files give no rows; documents without a readable date count but set no day.
    """
    found = read_json_multiline(spark, path, schema="id string, countryname string, projectdocs array<struct<docdate: string>>")
    documents = F.filter(F.coalesce("projectdocs", F.array()), lambda d: d.isNotNull())
    days = F.transform(documents, lambda d: parse_date(d["docdate"], "dd-MMM-yyyy"))
    return found.select("id", "countryname", F.size(documents).cast("bigint").alias("documents"),
                        F.array_min(days).alias("first_date"), F.array_max(days).alias("last_date"))
