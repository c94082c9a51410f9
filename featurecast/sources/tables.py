"""Reading the input tables of a tables folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def balanced(df: DataFrame) -> DataFrame:
    """df spread over at least the session's default parallelism.

    A small table stored as one row group is scanned by one task, which then
    runs every per-row step alone; such inputs are spread round-robin. Large
    inputs already have at least as many splits and are returned unchanged,
    so no shuffle is added where the scan is already parallel.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_table(spark: SparkSession, folder: str, name: str, balance: bool = True) -> DataFrame:
    """The table `name` stored as `<folder>/<name>.parquet`, balanced across tasks."""
    sep = "" if folder.endswith("/") else "/"
    df = spark.read.parquet(f"{folder}{sep}{name}.parquet")
    return balanced(df) if balance else df


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at path, or None if no write to it ever finished; any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        # A first write that was stopped leaves a folder without any file that counts.
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
