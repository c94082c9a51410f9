"""Drift reports: how far new rows fall outside what the encoders were fitted on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurecast.functions.cells import is_bad_number_cell, is_encoder_missing
from featurecast.functions.encoders import bucket_scaled
from featurecast.operators.encoding import EncoderState
from featurecast.spec import BUCKET, CATEGORY, CHARS


def unseen_values(df: DataFrame, state: EncoderState) -> DataFrame:
    """Per category column present: n_rows, n_unseen, unseen_share, n_distinct_unseen.

    Values are counted per distinct (column, value) first, then looked up in
    the vocabulary with a join, so the join carries distinct values only.
    """
    cols = [c.name for c in state.spec.of_type(CATEGORY) if c.name in df.columns]
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c), F.lit("null")).alias("value"))
                      for c in cols])
    counts = df.select(F.inline(cells)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    seen = state.category_vocab.select("column_name", "value", F.lit(True).alias("seen"))
    joined = counts.join(seen, ["column_name", "value"], "left")
    unseen = F.col("seen").isNull()
    return (joined.groupBy("column_name").agg(
        F.sum("cnt").alias("n_rows"), F.sum(F.when(unseen, F.col("cnt")).otherwise(0)).alias("n_unseen"),
        F.count_if(unseen).alias("n_distinct_unseen"))
        .select("column_name", F.col("n_rows").cast("long"), F.col("n_unseen").cast("long"),
                (F.col("n_unseen") / F.col("n_rows")).alias("unseen_share"),
                F.col("n_distinct_unseen").cast("long")))


def unseen_chars(df: DataFrame, state: EncoderState) -> DataFrame:
    """Per text column present: characters looked at, those unseen, and the distinct unseen ones.

    Characters are counted per distinct (column, character) before any
    comparison, so the work after the first aggregation is bounded by the
    number of distinct characters.
    """
    cols = [c for c in state.spec.of_type(CHARS) if c.name in df.columns]
    parts = F.array(*[F.struct(F.lit(c.name).alias("column_name"),
                               F.split(F.substring(F.col(c.name), 1, int(c.max_length)), "").alias("chs"))
                      for c in cols])
    chars = (df.select(F.inline(parts)).select("column_name", F.explode("chs").alias("ch"))
             .filter(F.col("ch") != "").groupBy("column_name", "ch").agg(F.count(F.lit(1)).alias("cnt")))
    alphabet = F.lit(state.alphabet)
    unseen = F.instr(alphabet, F.col("ch")) == 0
    per = chars.groupBy("column_name").agg(
        F.sum("cnt").alias("n_chars"), F.sum(F.when(unseen, F.col("cnt")).otherwise(0)).alias("n_unseen"),
        F.array_sort(F.collect_list(F.when(unseen, F.col("ch")))).alias("_u"))
    present = df.sparkSession.createDataFrame([(c.name,) for c in cols], "column_name string")
    return (present.join(per, "column_name", "left")
            .select("column_name", F.coalesce(F.col("n_chars"), F.lit(0)).cast("long").alias("n_chars"),
                    F.coalesce(F.col("n_unseen"), F.lit(0)).cast("long").alias("n_unseen"),
                    F.coalesce(F.array_join("_u", ""), F.lit("")).alias("distinct_unseen")))


def bucket_caps(df: DataFrame, state: EncoderState) -> DataFrame:
    """Per bucket column present: n_rows, n_missing, n_bad, n_capped, n_negative (one aggregation)."""
    cols = [c for c in state.spec.of_type(BUCKET) if c.name in df.columns]
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(cols):
        b = state.buckets[c.name]
        s = bucket_scaled(c.name, b.coeff)
        aggs += [F.count_if(is_encoder_missing(c.name)).alias(f"m{i}"),
                 F.count_if(is_bad_number_cell(c.name)).alias(f"b{i}"),
                 F.count_if(s >= F.lit(float(b.cardinality))).alias(f"c{i}"),
                 F.count_if(s < 0).alias(f"n{i}")]
    wide = df.agg(*aggs)
    per = F.array(*[F.struct(F.lit(c.name).alias("column_name"), F.col(f"m{i}").alias("n_missing"),
                             F.col(f"b{i}").alias("n_bad"), F.col(f"c{i}").alias("n_capped"),
                             F.col(f"n{i}").alias("n_negative")) for i, c in enumerate(cols)])
    return wide.select("n_rows", F.inline(per)).select(
        "column_name", F.col("n_rows").cast("long"), F.col("n_missing").cast("long"), F.col("n_bad").cast("long"),
        F.col("n_capped").cast("long"), F.col("n_negative").cast("long"))
