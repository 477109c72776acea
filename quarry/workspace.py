"""Where jobs keep the tables, checkpoints and staging folders they write.

Everything a job writes lives under the session's ``spark.checkpoint.dir``, which a cluster points at shared
storage (HDFS, object store).  In local mode, and only there, a private temporary folder is used when the
setting is absent.  Each run gets its own sub-folder, so concurrent or repeated runs never collide and no
job ever deletes a folder it did not create.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _context(spark: SparkSession):
    """The SparkContext, or None for a remote (Spark Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; set to a temporary folder only in local mode."""
    sc = _context(spark)
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc is not None:
        root = sc.getCheckpointDir()
    if not root:
        if sc is None or not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="quarry-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder path for one run of one job (not created until something is written into it)."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def table_path(sf_dir: str, name: str) -> str:
    """Path of one of the project's Parquet tables inside a data folder."""
    return f"{sf_dir.rstrip('/')}/{name}.parquet"
