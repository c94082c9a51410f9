"""Tables that streams keep up to date by key, rewriting only what a batch touches.

Rows lie in a fixed number of buckets by a hash of their key. A batch merges its
changes into the buckets that they fall into, writes these as a new version, and
then records which buckets it wrote. Readers take each bucket's latest recorded
version, so they never see half a batch. A batch that is stopped and run again
starts from the versions before it and replaces what it left, so nothing is lost
or counted twice.

    <table>/version=<batch>/bucket=<n>/…   the rows
    <table>/recorded/version=<batch>/…     the buckets that the batch wrote
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featurecast.sources.tables import read_if_there

BUCKETS = 64


def bucket_of(keys: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def _latest(spark: SparkSession, table: str, before: int | None) -> dict[int, int]:
    """The version that holds each bucket, as it was before a batch."""
    recorded = read_if_there(spark, f"{table}/recorded")
    if recorded is None:
        return {}
    earlier = recorded if before is None else recorded.filter(F.col("version") < before)
    return {r["bucket"]: r["version"] for r in earlier.groupBy("bucket").agg(F.max("version").alias("version")).collect()}


def read_keyed(spark: SparkSession, table: str, schema: StructType | str, before: int | None = None,
               buckets: set[int] | None = None) -> DataFrame:
    """The table's rows, or those of some buckets; empty if nothing was written yet."""
    paths = [f"{table}/version={version}/bucket={bucket}" for bucket, version in sorted(_latest(spark, table, before).items())
             if buckets is None or bucket in buckets]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merge_batch(table: str, batch: DataFrame, batch_id: int, keys: list[str], merge: Callable[[DataFrame], DataFrame],
                buckets: int = BUCKETS) -> None:
    """Merge a batch into the table.

    ``merge`` reduces the rows of old buckets and batch together to one row a
    key, with the same columns. The number of buckets must not change later.
    """
    spark = batch.sparkSession
    batch = batch.persist()
    touched = {r[0] for r in batch.select(bucket_of(keys, buckets)).distinct().collect()}
    if touched:
        old = read_keyed(spark, table, batch.schema, batch_id, touched)
        merged = merge(old.unionByName(batch)).select(*batch.columns).withColumn("bucket", bucket_of(keys, buckets))
        merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{table}/version={batch_id}")
        (spark.createDataFrame([(bucket,) for bucket in sorted(touched)], "bucket int").coalesce(1)
         .write.mode("overwrite").parquet(f"{table}/recorded/version={batch_id}"))
    batch.unpersist()
