"""Shared working folders.

Jobs that need somewhere to write intermediate or output data (lake roots, staging
tables, stream checkpoints) take a path argument. When the caller leaves it out, a fresh
folder is made under the cluster's shared checkpoint folder, which every executor can
reach. That folder is read from the session (``spark.checkpoint.dir`` or the
SparkContext's checkpoint directory); only when neither is set is a local one created,
which is what a single-machine run or a test needs.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = tempfile.mkdtemp(prefix="tidewater-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared root, unique to this call."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def fresh_name(label: str) -> str:
    """A new catalog identifier (database or table name) unique to this call."""
    return f"{label}_{uuid.uuid4().hex[:10]}"


def move_files(spark: SparkSession, source: str, target: str, prefix: str) -> None:
    """Move the data files below ``source`` to the same folders below ``target``, named after ``prefix``.

    Files are renamed one by one. When the move is cut off, a second one moves what is left.
    """
    paths = spark._jvm.org.apache.hadoop.fs
    top, goal = paths.Path(source), paths.Path(target)
    system = top.getFileSystem(spark._jsc.hadoopConfiguration())
    root = system.resolvePath(top).toUri().getPath()
    found = system.listFiles(top, True)
    while found.hasNext():
        path = found.next().getPath()
        if path.getName().startswith(("_", ".")):
            continue
        inner = path.getParent().toUri().getPath()[len(root) :].strip("/")
        folder = paths.Path(goal, inner) if inner else goal
        system.mkdirs(folder)
        if not system.rename(path, paths.Path(folder, f"{prefix}-{path.getName()}")):
            raise OSError(f"could not move {path} to {folder}")


def path_exists(spark: SparkSession, path: str) -> bool:
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies directly in a folder, in order; none if it doesn't exist."""
    if not path_exists(spark, folder):
        return []
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    return sorted(entry.getPath().getName() for entry in found)


class Scratch:
    """Intermediate tables of one job, kept as Parquet in the shared folder.

    Stored rows stay the same however often they are read and whichever executors are
    left. ``clear`` removes the job's own folders once its results are written; a job that
    returns rows still to be computed leaves them.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: list[str] = []

    def store(self, df: DataFrame, label: str) -> DataFrame:
        path = fresh_dir(self._spark, label)
        df.write.option("compression", "zstd").parquet(path)
        self._made.append(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def clear(self) -> None:
        jvm_path = self._spark._jvm.org.apache.hadoop.fs.Path
        conf = self._spark._jsc.hadoopConfiguration()
        while self._made:
            folder = jvm_path(self._made.pop())
            folder.getFileSystem(conf).delete(folder, True)
