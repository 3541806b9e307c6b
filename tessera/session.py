"""Preparing the Python workers that run grouped pandas steps.

Functions handed to ``applyInPandas`` or ``mapInPandas`` are pickled by
reference to their module, so every executor must be able to import
``tessera``.  On a cluster that is usually arranged with ``--py-files``; when
it is not, the package is zipped once per process and added with
``SparkContext.addPyFile``, which Spark copies to every executor.

Each Spark task owns one core, so NumPy's BLAS is limited to one thread per
Python worker (unless the session already says otherwise); otherwise every
worker starts a thread per core and they fight over the machine.
"""

from __future__ import annotations

import os
import tempfile
import threading
import zipfile

from pyspark.sql import SparkSession

_lock = threading.Lock()
_shipped: set[str] = set()
_zip_path: str | None = None


def _package_zip() -> str:
    global _zip_path
    if _zip_path is None:
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        root = os.path.dirname(pkg_dir)
        out = os.path.join(tempfile.mkdtemp(prefix="tessera-pkg-"), "tessera.zip")
        with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
            for base, _, files in os.walk(pkg_dir):
                for name in files:
                    if name.endswith(".py") or name.endswith(".sql"):
                        full = os.path.join(base, name)
                        zf.write(full, os.path.relpath(full, root))
        _zip_path = out
    return _zip_path


def ship_package(spark: SparkSession) -> None:
    """Add this package to the session's executors once, unless they already have it."""
    sc = spark.sparkContext
    key = sc.applicationId
    with _lock:
        if key in _shipped:
            return
        for var in ("OPENBLAS_NUM_THREADS", "OMP_NUM_THREADS", "MKL_NUM_THREADS"):
            sc.environment.setdefault(var, "1")
        if sc.getConf().get("spark.tessera.shipped", "false") != "true":
            sc.addPyFile(_package_zip())
        _shipped.add(key)


def spread_groups(df, key_cols: list[str], n_groups: int):
    """Give each of a few heavy groups its own partition before a grouped pandas step.

    Adaptive execution merges small shuffle partitions, which would run a handful
    of expensive groups one after another in a single task.  A range partitioning
    on the group keys with one partition per group keeps them parallel, and the
    grouped step reuses it without another shuffle.
    """
    return df.repartitionByRange(max(1, n_groups), *key_cols)


def spread_small_scan(df, key: str):
    """Hash-partition a scan on ``key`` when it yields fewer tasks than the cluster has cores.

    A table stored as one large row group is read by one task, and the
    per-row work after it (decoding, features, scoring) would run on one core.
    Large tables already scan in many parallel splits and are left alone.
    Partitioning on the row key also places copies of a row together, so a
    later drop of copies on that key needs no further shuffle.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots, key)
    return df
