"""Saving and loading fitted encoder state and model weights as tables.

Encoder state is a few small Parquet tables under one folder: the spec, its run settings, the
category vocabulary, the character vocabulary and the bucket bounds, plus the
feature layout for readers. Model weights are one table partitioned by epoch,
so loading a snapshot reads only that epoch's folder.
"""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurecast.operators.encoding import BucketBound, EncoderState, vocabulary_sizes
from featurecast.spec import CATEGORY, FeatureSpec, RunSettings, spec_from_rows

SPEC_SCHEMA = ("target string, position int, column_name string, encoder_type string, "
               "coeff double, max_length int")
SETTINGS_SCHEMA = ("batch_size int, dim_embed int, dim_hidden int, epochs int, delimiter string, "
                   "output_dir_name string")


def save_state(state: EncoderState, path: str) -> None:
    spark = state.category_vocab.sparkSession
    spec = state.spec
    rows = [(spec.target, c.position, c.name, c.encoder_type, c.coeff, c.max_length) for c in spec.columns]
    spark.createDataFrame(rows, SPEC_SCHEMA).write.mode("overwrite").parquet(f"{path}/spec")
    spark.createDataFrame([astuple(spec.settings)], SETTINGS_SCHEMA).write.mode("overwrite").parquet(f"{path}/settings")
    state.category_vocab.write.mode("overwrite").parquet(f"{path}/category_vocab")
    state.char_vocab_df(spark).write.mode("overwrite").parquet(f"{path}/char_vocab")
    state.bucket_df(spark).write.mode("overwrite").parquet(f"{path}/bucket_bounds")
    state.layout_df(spark).write.mode("overwrite").parquet(f"{path}/feature_layout")


def load_state(spark: SparkSession, path: str) -> EncoderState:
    spec_rows = [r.asDict() for r in spark.read.parquet(f"{path}/spec").collect()]
    target = spec_rows[0]["target"] if spec_rows else None
    settings = RunSettings(**spark.read.parquet(f"{path}/settings").first().asDict())
    spec: FeatureSpec = spec_from_rows(target, spec_rows, settings)
    vocab = spark.read.parquet(f"{path}/category_vocab")
    categories = [c.name for c in spec.of_type(CATEGORY)]
    found = {c: (0, 0, 0) for c in categories} | vocabulary_sizes(vocab)
    sizes = {c: found[c][0] for c in categories}
    # The values' ids and the unknown id fill 0 to n, so the unknown id is the one that is missing.
    unknown_ids = {c: found[c][0] * (found[c][0] + 1) // 2 - found[c][2] for c in categories}
    alphabet = "".join(r["ch"] for r in spark.read.parquet(f"{path}/char_vocab").orderBy("id").collect())
    buckets = {r["column_name"]: BucketBound(r["column_name"], r["coeff"], r["max_scaled"],
                                             int(r["cardinality"]), int(r["negatives"]))
               for r in spark.read.parquet(f"{path}/bucket_bounds").collect()}
    return EncoderState(spec, vocab, sizes, alphabet, buckets, unknown_ids, {c: found[c][1] for c in categories})


def state_entries(state: EncoderState) -> DataFrame:
    """The state as (kind, column_name, value, id) rows: categories, characters, cardinalities."""
    spark = state.category_vocab.sparkSession
    cats = state.category_vocab.select(F.lit("category").alias("kind"), "column_name", "value", "id")
    chars = state.char_vocab_df(spark).select(F.lit("char").alias("kind"),
                                              F.lit(None).cast("string").alias("column_name"),
                                              F.col("ch").alias("value"), "id")
    cards = state.layout_df(spark).select(F.lit("cardinality").alias("kind"), F.col("feature").alias("column_name"),
                                          F.lit(None).cast("string").alias("value"),
                                          F.col("cardinality").alias("id"))
    return cats.unionByName(chars).unionByName(cards)


WEIGHTS_SCHEMA = "epoch int, tensor string, row_id bigint, vector array<double>"


def save_weights(weights: DataFrame, path: str) -> None:
    """Write (epoch, tensor, row_id, vector) rows partitioned by epoch.

    Only the epochs present in `weights` are replaced, so writing an epoch
    again (a retried or resumed run) never doubles its rows.
    """
    (weights.select("epoch", "tensor", "row_id", "vector").write
     .option("partitionOverwriteMode", "dynamic").mode("overwrite").partitionBy("epoch").parquet(path))


def load_weights(spark: SparkSession, path: str, epoch: int) -> DataFrame:
    """(tensor, row_id, vector) of one saved epoch; the partition filter prunes other epochs."""
    return (spark.read.parquet(path).filter(F.col("epoch") == epoch)
            .select("tensor", "row_id", "vector"))
