"""Where jobs write: run folders on the cluster's shared file system.

A job writes every table of one run under ``<root>/run-<stamp>-<id>/`` and,
only after all its checks pass, drops a ``_COMMITTED`` marker there.  Readers
take the newest committed run, so a run that fails or stops part-way never
replaces the last good output, and a rerun simply writes a new run folder.
File-system calls go through Hadoop's ``FileSystem`` so the same code works on
HDFS, object stores and local disks.

The default root is the folder the cluster names in ``spark.checkpoint.dir``;
only a local session, where driver and executors are one machine, may leave
it unset and gets a private temporary folder.  On a cluster each executor would
write to its own disk there, so a missing setting is an error.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

COMMITTED = "_COMMITTED"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared work folder, from the session's checkpoint setting."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tellerflow-")
        sc.setCheckpointDir(root)
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_root(spark: SparkSession, job: str) -> str:
    return f"{shared_root(spark)}/tellerflow/{job}"


class Files:
    """Thin access to Hadoop's FileSystem for markers and listings."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(path).getFileSystem(conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def is_dir(self, path: str) -> bool:
        p = self._Path(path)
        return bool(self._fs.exists(p) and self._fs.getFileStatus(p).isDirectory())

    def subdirs(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(p) if s.isDirectory())

    def write_text(self, path: str, text: str) -> None:
        out = self._fs.create(self._Path(path), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str:
        source = self._fs.open(self._Path(path))
        try:
            return bytes(source.readAllBytes()).decode("utf-8")
        finally:
            source.close()


def _stamp() -> str:
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")


def new_run(root: str, prefix: str = "run") -> str:
    """A fresh, sortable run folder name under ``root`` (not created yet)."""
    return f"{root.rstrip('/')}/{prefix}-{_stamp()}-{uuid.uuid4().hex[:8]}"


def commit(spark: SparkSession, run_dir: str, note: str = "") -> None:
    Files(spark, run_dir).write_text(f"{run_dir}/{COMMITTED}", note or "ok")


def committed_runs(spark: SparkSession, root: str, prefix: str = "run") -> list[str]:
    fs = Files(spark, root)
    names = [d for d in fs.subdirs(root) if d.startswith(prefix + "-")]
    return [f"{root}/{d}" for d in names if fs.exists(f"{root}/{d}/{COMMITTED}")]


def latest_run(spark: SparkSession, root: str, prefix: str = "run") -> str | None:
    runs = committed_runs(spark, root, prefix)
    return runs[-1] if runs else None


def table_path(run_dir: str, table: str) -> str:
    return f"{run_dir}/{table}"


def write_table(df: DataFrame, run_dir: str, table: str) -> str:
    """Write one table of a run; the run folder is new, so nothing is replaced."""
    path = table_path(run_dir, table)
    df.write.mode("errorifexists").parquet(path)
    return path


def read_table(spark: SparkSession, run_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(run_dir, table))


def has_table(spark: SparkSession, run_dir: str, table: str) -> bool:
    return Files(spark, run_dir).exists(f"{table_path(run_dir, table)}/_SUCCESS")


def together(step: Callable, items: Iterable) -> list:
    """``step`` of every item, side by side, so that small jobs share the cluster; results in order."""
    with ThreadPoolExecutor(8) as pool:
        return list(pool.map(step, items))


def spark_read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
