"""Shared plumbing for the jobs: reading the project's tables and giving each run its own catalog space."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.catalog import ensure_database, register_parquet
from quarry.workspace import new_run_dir, table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the project's Parquet tables."""
    return spark.read.parquet(table_path(data_dir, name))


@dataclass
class Run:
    """A job run: a private folder on shared storage and a private database in the session catalog."""

    spark: SparkSession
    root: str
    database: str

    def name(self, table: str) -> str:
        """Qualified catalog name of a table of this run."""
        return f"{self.database}.{table.replace('.', '_')}"

    def attach(self, data_dir: str, table: str) -> str:
        """Register one of the project's tables (read-only) as an external table of this run."""
        name = self.name(table)
        register_parquet(self.spark, name, table_path(data_dir, table))
        return name


def new_run(spark: SparkSession, label: str) -> Run:
    """Start a run: a fresh folder under the checkpoint folder and a fresh catalog database."""
    root = new_run_dir(spark, label)
    db = f"{label}_{uuid.uuid4().hex[:10]}"
    ensure_database(spark, db, f"{root}/catalog")
    return Run(spark, root, db)
