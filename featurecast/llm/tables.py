"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from featurecast.session import new_output_dir


def store(df: DataFrame, name: str) -> DataFrame:
    """Write df as Parquet in the session's shared folder and read it back.

    This cuts lineage, and a lost executor costs no earlier stage: every later
    job reads the files.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
