"""Stored result tables in a shared folder.

A :class:`SnapshotTable` keeps a table as a series of complete Parquet snapshots in
one folder. Replacing the table writes a new snapshot; readers always see the newest
snapshot whose write committed (Spark's job commit leaves a ``_SUCCESS`` marker). A
write that dies partway leaves an uncommitted folder that readers ignore, so rerunning
a job after a failure or an executor loss converges on exactly one copy of its rows,
and nothing is ever deleted.

The shared folder defaults to the cluster's ``spark.checkpoint.dir``, which every
executor can reach.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SNAPSHOT_PREFIX = "snapshot="
COMMIT_MARKER = "_SUCCESS"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder, from ``spark.checkpoint.dir``."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return d.rstrip("/")


def new_run_id() -> str:
    """A unique id that sorts in creation order."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder path under the shared folder for one run's intermediate output."""
    return f"{shared_dir(spark)}/sitescore-work/{purpose}/{new_run_id()}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """df written once to the shared folder and read back, so that no later step computes it again."""
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def content_mark(*inputs: DataFrame) -> str:
    """A short text that changes when rows of the inputs do; their order doesn't matter."""
    marks = [df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first() for df in inputs]
    return hashlib.sha256(repr([tuple(m) for m in marks]).encode()).hexdigest()[:16]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


class SnapshotTable:
    """A table replaced whole by writing new committed snapshots."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/{name}"
        self.name = name

    @classmethod
    def in_shared_dir(cls, spark: SparkSession, name: str, space: str = "tables") -> "SnapshotTable":
        return cls(spark, f"{shared_dir(spark)}/sitescore-{space}", name)

    def committed_snapshots(self) -> list[str]:
        snaps = [c for c in list_children(self.spark, self.path) if c.startswith(SNAPSHOT_PREFIX)]
        return [
            f"{self.path}/{s}" for s in sorted(snaps)
            if path_exists(self.spark, f"{self.path}/{s}/{COMMIT_MARKER}")
        ]

    def exists(self) -> bool:
        return bool(self.committed_snapshots())

    def replace(self, df: DataFrame) -> DataFrame:
        """Write df as the table's new contents and return the stored rows."""
        target = f"{self.path}/{SNAPSHOT_PREFIX}{new_run_id()}"
        df.write.mode("errorifexists").parquet(target)
        return self.spark.read.parquet(target)

    def read(self) -> DataFrame:
        snaps = self.committed_snapshots()
        if not snaps:
            raise FileNotFoundError(f"table {self.name} has no committed snapshot under {self.path}")
        return self.spark.read.parquet(snaps[-1])
