"""Publishing result datasets so that readers never see one half written.

Each dataset is first written in full to a staging folder, then swapped into
place with a file-system rename (atomic on HDFS and other hierarchical
stores).  The version it replaces is moved, not deleted, to
``<root>/_history/<name>/<run id>`` for rollback; pruning that history is a
retention decision for whoever operates the store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def publish(df: DataFrame, root: str, name: str, fmt: str = "parquet", run_id: str | None = None,
            options: dict[str, str] | None = None) -> str:
    """Write ``df`` as dataset ``name`` under ``root``, replacing any previous version whole."""
    spark = df.sparkSession
    run_id = run_id or uuid.uuid4().hex
    root = root.rstrip("/")
    target = f"{root}/{name}"
    staging = f"{root}/_staging/{name}/{run_id}"
    df.write.mode("errorifexists").format(fmt).options(**(options or {})).save(staging)
    fs, target_path, jvm = _fs(spark, target)
    staging_path = jvm.org.apache.hadoop.fs.Path(staging)
    if fs.exists(target_path):
        history = jvm.org.apache.hadoop.fs.Path(f"{root}/_history/{name}/{run_id}")
        fs.mkdirs(history.getParent())
        if not fs.rename(target_path, history):
            raise IOError(f"could not retire {target}")
    fs.mkdirs(target_path.getParent())
    if not fs.rename(staging_path, target_path):
        raise IOError(f"could not publish {target}")
    return target


def read_dataset(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """The dataset's present version.

    Between the two renames of ``publish``, and after a stop there, the version last
    replaced is read instead, so a published dataset is always found.
    """
    target = f"{root.rstrip('/')}/{name}"
    fs, path, jvm = _fs(spark, target)
    if not fs.exists(path):
        history = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/_history/{name}")
        versions = list(fs.listStatus(history)) if fs.exists(history) else []
        if versions:
            target = max(versions, key=lambda version: version.getModificationTime()).getPath().toString()
    return spark.read.format(fmt).load(target)



def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))
