"""Session helpers: empty tables, and where jobs may write intermediate and published tables.

Jobs cut lineage and keep scratch tables in the shared folder that the cluster names in
``spark.checkpoint.dir``. Only a local-mode session without that setting gets a private folder
under the system temp directory; on a cluster an unset checkpoint folder is an error, because a
machine-local folder is not visible to the other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting a private one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="encore-ckpt-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the checkpoint root for one run's own files."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def empty_frame(spark: SparkSession, schema) -> DataFrame:
    """A table without rows that Spark's optimizer knows to be empty.

    Without the limit its size counts as unknown and very large: joins with it, and with unions that
    hold it, then shuffle their other side.
    """
    return spark.createDataFrame([], schema).limit(0)
