"""Session helpers shared by every job."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    All feeds carry UTC instants or explicit offsets, and hourly buckets and
    UTC days must not move with the machine's zone.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (set by the cluster to a shared
    file system).  Only when it is unset in local mode, as in tests, a fresh
    folder under the system temporary directory is used and registered; on a
    cluster the executors could not see it, so the setting is required there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        import tempfile

        root = tempfile.mkdtemp(prefix="tidemark-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path below the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Used for small tables that feed several branches of a plan (the aligned
    grid, the feature matrix): each branch then reads the stored rows instead
    of recomputing the lineage, and a lost executor costs a re-read rather
    than a recomputation from raw files.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def evaluate_once(df: DataFrame) -> DataFrame:
    """Compute each column once per row before lambdas refer to it.

    Without this, the optimizer may inline a file's parsed table into every
    lambda that reads it, re-parsing the file once per record.  A generator
    over a one-element array keeps the columns as computed values.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
