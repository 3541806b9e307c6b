"""Where jobs keep the tables they write.

Every job that writes (feature tables, model versions, stream checkpoints, staged
chunks of an ordered pass) puts its output under one shared root: the folder the
session names in ``spark.checkpoint.dir``.  On a cluster that setting must point at
storage every executor can reach.  Only a local session with no setting gets a
fresh folder of its own, so that tests and one-machine runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """Return the shared work folder, setting a local one only when none is set."""
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        root = str(root).rstrip("/")
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root + "/rdd-checkpoints")
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError(
            f"{_CHECKPOINT_KEY} is not set; point it at a folder all executors share"
        )
    root = tempfile.mkdtemp(prefix="tessera-work-")
    spark.conf.set(_CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root + "/rdd-checkpoints")
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used: ``<root>/<job>/run-<uuid>``."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def table_path(base: str, name: str) -> str:
    """Path of a named parquet table inside a tables folder."""
    return f"{base.rstrip('/')}/{name}.parquet"
