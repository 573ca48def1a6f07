"""Where jobs write their intermediate and output tables.

Every table a job writes goes below the shared folder the cluster names in
``spark.checkpoint.dir``. Jobs never pick a machine-local folder themselves: on a cluster only a
shared folder survives the loss of an executor or of the machine that wrote it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; without one, jobs cannot write tables."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    context_dir = spark.sparkContext.getCheckpointDir()
    if context_dir:
        return context_dir.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: taxroll writes its tables below that shared folder"
    )


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused path for a table written by this run."""
    return f"{shared_dir(spark)}/taxroll/{name}-{uuid.uuid4().hex[:12]}"


def report_path(spark: SparkSession, folder: str | None, name: str) -> str:
    """Where a job leaves a table beside its result: in the caller's folder if one is named."""
    return f"{folder.rstrip('/')}/{name}" if folder else new_table_path(spark, name)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame that reads it back.

    Reading back cuts the lineage, so later stages start from the written files instead of
    recomputing the plan, and a lost executor costs only the tasks of the current stage.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh table under the shared folder and read it back."""
    return write_table(df, new_table_path(df.sparkSession, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it (local, HDFS or
    an object store alike)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path)) and fs.getFileStatus(hadoop_path).isDirectory()


def list_dir_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
