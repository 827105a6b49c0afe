"""Session helpers: the shared work folder and the UTC session clock."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def pin_utc(spark: SparkSession) -> None:
    """Lake timestamps are UTC instants; make the session clock agree."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or, when that is unset, the
    checkpoint folder set on the context).

    On a cluster this is a distributed file system path visible to every executor, so
    intermediate tables written there survive the loss of any executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running jobs"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared work root for one run of ``job``."""
    return f"{work_root(spark)}/tidemark/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint()`` at the shared work root when the context has no
    checkpoint folder yet (the setting may have been given after the context started)."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = work_root(spark)
    sc.setCheckpointDir(root)
    return root
