"""The list of finished training runs, by which later jobs and applications find a model.

It lies in the folder that ``spark.checkpoint.dir`` names. A run is found by
its tables, its spec with all settings, and the date up to which it saw sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurecast.session import lasting_root
from featurecast.sources.tables import read_if_there
from featurecast.spec import FeatureSpec

SCHEMA = "tables string, spec string, until string, run_dir string"


def _list(spark: SparkSession) -> str:
    return f"{lasting_root(spark).rstrip('/')}/finished_runs"


def record(spark: SparkSession, tables: str, spec: FeatureSpec, until: str | None, run_dir: str) -> None:
    row: DataFrame = spark.createDataFrame([(tables, repr(spec), until or "", run_dir)], SCHEMA)
    row.withColumn("finished_at", F.current_timestamp()).write.mode("append").parquet(_list(spark))


def latest(spark: SparkSession, tables: str, spec: FeatureSpec, until: str | None) -> str | None:
    """The folder of the latest such run, or None."""
    finished = read_if_there(spark, _list(spark))
    if finished is None:
        return None
    same = (F.col("tables") == tables) & (F.col("spec") == repr(spec)) & (F.col("until") == (until or ""))
    return finished.filter(same).agg(F.max_by("run_dir", "finished_at")).first()[0]
