"""Session conventions shared by every job.

All timestamps in the warehouse are UTC wall time without a zone, so every
entry point pins the session zone to UTC before building a plan.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs rely on and return the session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A session that runs in this process alone may leave it unset and gets a
    temporary folder. A cluster must name one, because executors cannot see
    the driver's own disk.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
            configured = tempfile.mkdtemp(prefix="larder-")
        sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df``: write its rows once to the checkpoint folder and read them from there."""
    checkpoint_dir(df.sparkSession)
    # Cached first so that writing the checkpoint does not compute the plan a second time.
    cached = df.persist()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder under the checkpoint folder and read it back.

    Unlike a checkpoint, the table keeps its columns apart and its size is
    known to the planner. The folder stays until the cluster clears its
    checkpoints, because the returned frame reads from it.
    """
    path = new_workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shared_root(spark: SparkSession) -> str:
    """A folder all executors see, for tables that jobs write and read back."""
    return checkpoint_dir(spark).rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under :func:`shared_root` for one run of a job."""
    return f"{shared_root(spark)}/larder-{name}-{uuid.uuid4().hex[:12]}"
