"""Reading the study's Parquet tables from a folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def shared_base(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, which it names in ``spark.checkpoint.dir``."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job state")
    return base.rstrip("/")


def shared_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for this run under the cluster's shared checkpoint folder.

    Jobs that land tables or keep streaming progress need storage every executor and a
    restarted driver can see.
    """
    return os.path.join(shared_base(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def materialise(df: DataFrame, purpose: str = "table") -> DataFrame:
    """Write ``df`` once as Parquet in a fresh folder under ``spark.checkpoint.dir`` and read it back.

    Later steps start from the written rows, so a lost executor costs a re-read instead of a
    recomputation, and each of them reads only the columns it needs.
    """
    path = shared_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the file system that Spark reads it from.  A path
    that does not exist is an error."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(target).isDirectory()
