"""Session helpers: where jobs write, and how timestamps are rendered.

Every job that produces a next table state writes it under a *work root*:
the shared folder the cluster names in ``spark.checkpoint.dir``.  Writing
state there (and reading it back) cuts lineage, so a lost executor only
recomputes from the last written table, never from the raw API landing.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_RUN_PREFIX = "podium"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only when unset.

    On a cluster ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``)
    must name a shared folder; a machine-local fallback is only taken for a
    ``local`` master, where driver and executors share one file system.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "that every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="podium-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_root(spark: SparkSession) -> str:
    """Folder (under the checkpoint root) that holds written job outputs."""
    root = checkpoint_root(spark)
    return root.rstrip("/") + "/" + _RUN_PREFIX


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-reused output folder for one job run."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def join_path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def utc_text(spark: SparkSession, ts: Column, fmt: str) -> Column:
    """Format an instant as UTC wall-clock text whatever the session zone is."""
    zone = spark.conf.get("spark.sql.session.timeZone", "UTC") or "UTC"
    if zone.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        return F.date_format(ts, fmt)
    return F.date_format(F.to_utc_timestamp(ts, zone), fmt)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Existence check through Hadoop's file system, so it works on any store."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def remove_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder.  Callers pass only folders that they wrote themselves in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
