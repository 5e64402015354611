"""Session settings the jobs rely on, and the shared folder they write under.

Every job in this library defines its dates and hours in UTC, so
:func:`prepare` pins the session time zone. Adaptive execution stays on so
that joins against tables that turn out small at run time become broadcast
joins (Spark checks the size), skewed shuffle partitions are split, and
tiny shuffle partitions are coalesced. Texts reach Python tasks a few megabytes
at a time, so that the memory of a task doesn't depend on their length.

Jobs that write tables put them below :func:`work_root`: the folder named by
``spark.checkpoint.dir``. On a cluster that setting points at storage all
executors share, so written tables and checkpoints survive a lost executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.caseSensitive": "false",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings above to a running session and return it."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    work_root(spark)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Uses ``spark.checkpoint.dir`` when the cluster names one. When it is
    unset (a bare local session), the catalog's warehouse folder is used and
    registered as the checkpoint folder so ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = current.rsplit("/", 1)[0]
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared work folder."""
    return f"{work_root(spark)}/quarry/{job}/{uuid.uuid4().hex}"
