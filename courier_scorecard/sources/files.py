"""Paths in whichever file system Spark reads them from."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import SparkSession


@lru_cache(maxsize=4)
def _path_class(jvm):
    # Each part of the name is a call to the JVM.
    return jvm.org.apache.hadoop.fs.Path


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds `path`, and the path in its form."""
    p = _path_class(spark.sparkContext._jvm)(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_path(spark, path)
    return bool(fs.exists(p))
