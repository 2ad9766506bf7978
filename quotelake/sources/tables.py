"""Read the project's tables from a folder of Parquet files (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("listings", "index_pages", "publish_runs", "vendor_responses", "ticks", "topic_messages")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"
