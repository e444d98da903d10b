"""Where jobs write, and the write patterns they use.

Jobs never change their inputs.  Every stage writes a new location under a
work folder in the cluster's shared checkpoint directory
(``spark.checkpoint.dir``), so a failed run leaves inputs intact and can be
repeated.  Only when that setting is unset *and* Spark runs in local mode is a
private temporary folder used, which is what tests and one-machine runs need.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructType

_LOCAL_ROOT: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When unset, a local-mode session gets a private temporary folder (and
    ``setCheckpointDir`` to match); a cluster session must configure it.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    key = id(sc)
    if key not in _LOCAL_ROOT:
        _LOCAL_ROOT[key] = tempfile.mkdtemp(prefix="dqloop-")
        sc.setCheckpointDir(os.path.join(_LOCAL_ROOT[key], "rdd"))
    return _LOCAL_ROOT[key]


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of a job."""
    return os.path.join(shared_root(spark), "dqloop", f"{purpose}-{uuid.uuid4().hex[:12]}")


def is_written(spark: SparkSession, path: str) -> bool:
    """True when a completed Parquet write exists at ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a single file (on any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Full refresh of a table at ``path``."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def materialize(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` once and return a DataFrame reading it back.

    This cuts lineage: later stages read the stored rows instead of
    recomputing the plan that produced them.
    """
    write_table(df, path, partition_by)
    if partition_by:
        return spark.read.parquet(path)
    return spark.read.schema(df.schema).parquet(path)  # a known schema saves the job that reads it from the files


def settled(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` stored in a new work folder and read back."""
    return materialize(df.sparkSession, df, os.path.join(new_work_dir(df.sparkSession, purpose), "rows"))


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def child_folders(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def latest_attempt(spark: SparkSession, path: str) -> str | None:
    """The newest completed write attempt under ``path``, if any.

    Writes that may be repeated (a resumed stage, a replaced slice, a replayed
    micro-batch) go to a new ``attempt=...`` folder each time instead of
    overwriting, so nothing written earlier is ever deleted; readers take the
    newest attempt that completed.
    """
    done = [c for c in child_folders(spark, path) if c.startswith("attempt=") and is_written(spark, os.path.join(path, c))]
    return os.path.join(path, done[-1]) if done else None


def complete_attempts(spark: SparkSession, path: str, last: str) -> list[str]:
    """Attempts of several tables under ``path``, oldest first, whose table ``last``, written after the others, is complete."""
    attempts = [os.path.join(path, c) for c in child_folders(spark, path) if c.startswith("attempt=")]
    return [a for a in attempts if is_written(spark, os.path.join(a, last))]


def new_attempt(path: str) -> str:
    """A folder under ``path`` that sorts after all earlier attempts."""
    return os.path.join(path, f"attempt={time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def write_attempt(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new attempt under ``path``; returns the attempt folder."""
    target = new_attempt(path)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(target)
    return target


def stage(spark: SparkSession, path: str, compute, partition_by: list[str] | None = None) -> DataFrame:
    """Resumable stage: reuse a finished write at ``path``, else compute it."""
    done = latest_attempt(spark, path)
    if done is None:
        df = compute()
        done = write_attempt(df, path, partition_by)
        return read_back(spark, done, df.schema, partition_by)
    return spark.read.parquet(done)


def write_slice(df: DataFrame, root: str, key: str, value) -> str:
    """Write (or replace) the slice ``key=value`` of a sliced table."""
    return write_attempt(df, os.path.join(root, f"{key}={value}"))


def read_slices(spark: SparkSession, root: str, schema, key: str, key_type: str = "string") -> DataFrame:
    """Every slice of a sliced table, each from its newest completed attempt."""
    paths = [p for p in (latest_attempt(spark, os.path.join(root, c)) for c in child_folders(spark, root)) if p]
    kinds = {"string": StringType(), "bigint": LongType()}
    full = StructType(list(schema.fields)).add(key, kinds[key_type]).add("attempt", StringType())
    if not paths:
        return spark.createDataFrame([], full).drop("attempt")
    return spark.read.option("basePath", root).schema(full).parquet(*paths).drop("attempt")


def read_back(spark: SparkSession, path: str, schema, partition_by: list[str] | None = None) -> DataFrame:
    """Read a table just written from ``schema``'s DataFrame (works when empty)."""
    df = spark.read.schema(schema).parquet(path)
    names = [f.name for f in schema.fields]
    return df.select(*[f"`{n}`" for n in names])
