"""Session-level helpers: the shared work folder and lineage cuts.

Intermediate tables and models go under the folder the cluster names in
``spark.checkpoint.dir`` (shared storage that survives executor loss). The
setting is read from the session; a private folder is only chosen when it is
unset on a local-mode session, as in tests and single-machine runs.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, the same at every call.

    On a cluster the setting must be present; a local-mode session without it
    gets a fresh private folder, which Spark then keeps for the session.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        if not root and not context.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs")
        context.setCheckpointDir(root or tempfile.mkdtemp(prefix="wearcast-ckpt-"))
    return root or context.getCheckpointDir()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder of this library."""
    return os.path.join(checkpoint_root(spark), "wearcast", *parts)


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the work folder for one intermediate table."""
    return work_path(spark, "tmp", f"{name}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Used where one expensive intermediate feeds several consumers: the
    lineage is cut, later stages read columnar files, and a lost executor
    does not force the upstream shuffles to run again.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)
