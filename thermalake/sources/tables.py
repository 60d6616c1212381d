"""Parquet tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table in place; Spark prunes columns and pushes filters into the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def spread_over_cores(rows: DataFrame) -> DataFrame:
    """``rows`` of few, costly documents dealt over all cores when they come from fewer files than there are cores.

    A file of one row group is read by one task. With more files than cores the rows stay where they are read.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores) if len(rows.inputFiles()) < cores else rows
