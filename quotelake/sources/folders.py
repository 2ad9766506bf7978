"""Folders in any store that Spark reaches: local disk, HDFS, S3 and others."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _store(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; a missing folder has none. Any other trouble raises."""
    store, folder = _store(spark, path)
    return [entry.getPath().getName() for entry in store.listStatus(folder)] if store.exists(folder) else []


def make_until_exit(spark: SparkSession, path: str) -> str:
    """Make a folder that goes away when the session's JVM ends."""
    store, folder = _store(spark, path)
    store.mkdirs(folder)
    store.deleteOnExit(folder)
    return path
