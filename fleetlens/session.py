"""Spark session defaults and the shared working folder.

Jobs that write tables (snapshots, curated and quarantine tables, upsert
targets, streaming checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``. That folder is shared storage on a cluster, so written
tables survive the loss of an executor. Only when the setting is absent (a local
session, as in tests) does the library make a folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Session settings the jobs are tuned for: adaptive execution (runtime join
# strategy, partition coalescing, skew splitting), UTC wall-clock time, no UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "fleetlens", **conf: str) -> SparkSession:
    """Return a session with the library defaults; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``; if the session has none, a new local
    folder is made and registered as the checkpoint folder of this session.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by all executors")
    local = tempfile.mkdtemp(prefix="fleetlens-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder of a restartable job on ``source``: the same one whenever it runs again."""
    return work_dir(spark, f"{name}-{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:12]}", fresh=False)


def committed_folders(spark: SparkSession, pattern: str) -> list[tuple[str, int]]:
    """``(path, time)`` of the folders matching ``pattern`` whose last write was completed, in order of name."""
    jvm, conf = spark._jvm, spark._jsparkSession.sessionState().newHadoopConf()
    marks = jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = marks.getFileSystem(conf).globStatus(marks) or []
    return sorted((f.getPath().getParent().toString(), f.getModificationTime()) for f in found)


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Writes in this block free the disk of the shuffles behind them as soon as they are complete."""
    cleanup = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(cleanup)
    spark.conf.set(cleanup, "true")
    try:
        yield
    finally:
        spark.conf.set(cleanup, before)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to a new shared folder, free the disk of the shuffles behind them, and return them read back."""
    written = f"{work_dir(rows.sparkSession, name)}/rows"
    with freed_shuffles(rows.sparkSession):
        rows.write.parquet(written)
    return rows.sparkSession.read.parquet(written)


def write_new(rows: DataFrame, folder: str) -> str:
    """Write ``rows`` to a new folder ``attempt=<time>`` in ``folder`` and return its path. Nothing is ever replaced."""
    path = f"{folder}/attempt={time.time_ns():020d}"
    rows.write.parquet(path)
    return path


def last_written(spark: SparkSession, pattern: str) -> dict[str, str]:
    """Each folder matching ``pattern`` that ``write_new`` has completed a write in, in order of name, and the latest such write."""
    return {path.rsplit("/", 1)[0]: path for path, _ in committed_folders(spark, f"{pattern}/attempt=*")}


def work_dir(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder under the checkpoint root for one job's written tables.

    With ``fresh`` each call returns a new folder, so separate runs never share
    output; restartable jobs pass ``fresh=False`` to reuse a stable folder.
    """
    root = checkpoint_root(spark)
    leaf = f"{name}-{uuid.uuid4().hex[:12]}" if fresh else name
    path = f"{root}/fleetlens/{leaf}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path
