"""Scoring with embedding tables that are too large to ship to every worker.

The first layer of the model is linear: every feature id adds a fixed share to
each hidden value. The shares of all ids are kept as a table (feature, row_id,
share), and a row's hidden values are the sums of its ids' shares.

Most features take few values, and some ids stand in nearly every row: days,
flags, the ids of absent columns. The most frequent ids, up to a fixed number
of bytes, are therefore shipped to the workers and summed where the rows are.
Only the other ids are sent to their shares, in a join without hot keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featurecast.operators.model import MAX_MODEL_BYTES, ModelTooLarge, collect_weights, id_matrix, score
from featurecast.session import cut_lineage, ship_library

#: Bytes of shares that are shipped to the workers at most.
FREQUENT_BYTES = 32 << 20


def check_share_table(shares: DataFrame, features: list[str], cardinalities: list[int]) -> int:
    """Refuse shares that are not one row per id of the layout, all equally wide; returns the width."""
    found = {r["feature"]: r for r in shares.groupBy("feature").agg(
        F.count("*").alias("rows"), F.count_distinct("row_id").alias("ids"), F.min("row_id").alias("first"),
        F.max("row_id").alias("last"), F.min(F.size("share")).alias("least"), F.max(F.size("share")).alias("most")).collect()}
    widths = {width for r in found.values() for width in (r["least"], r["most"])}
    expected = {f: (n, n, 0, n - 1) for f, n in zip(features, cardinalities)}
    wrong = [f for f in {*expected, *found}
             if f not in found or tuple(found[f])[1:5] != expected.get(f)]
    if wrong or len(widths) != 1:
        raise ValueError(f"weights do not match the feature layout: {sorted(wrong) or 'vectors of several lengths'}")
    return widths.pop()


def hidden_shares(weights: DataFrame, features: list[str]) -> tuple[DataFrame, np.ndarray, np.ndarray, float]:
    """A saved model as (feature, row_id, share), hidden bias, output weights and output bias.

    ``weights`` holds (tensor, row_id, vector) rows. Only the dense layers, whose
    size does not depend on how many ids there are, pass through the driver.
    """
    is_embedding = F.col("tensor").startswith("embed_")
    dense = weights.where(~is_embedding).orderBy("tensor", "row_id").toPandas()
    hidden, hidden_bias, output, output_bias = (
        np.stack(dense.loc[dense["tensor"] == name, "vector"]) for name in ("hidden", "hidden_bias", "output", "output_bias"))
    blocks = dict(zip(features, np.split(hidden, len(features))))

    def project(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for feature, own in frame.groupby("feature"):
                yield own[["feature", "row_id"]].assign(share=list(np.stack(own["vector"]) @ blocks[feature]))

    embeddings = weights.where(is_embedding).select(F.substring("tensor", 7, 1 << 20).alias("feature"), "row_id", "vector")
    unknown = embeddings.where(~F.col("feature").isin(features)).select("feature").first()
    if unknown:
        raise ValueError(f"weights for a feature that the layout lacks: {unknown[0]!r}")
    ship_library(weights.sparkSession)
    shares = embeddings.mapInPandas(project, "feature string, row_id bigint, share array<double>")
    return shares, hidden_bias[0], output[:, 0], float(output_bias[0, 0])


def frequent_ids(rows: DataFrame, most: int) -> DataFrame:
    """The ``most`` most frequent (position, row_id) of the feature arrays, positions from 0."""
    ids = rows.select(F.posexplode("features").alias("position", "row_id"))
    return ids.groupBy("position", "row_id").count().orderBy(F.desc("count"), "position", "row_id").limit(most)


def summed(vector: str, width: int) -> Column:
    """The sum of array columns, value by value."""
    return F.array(*[F.sum(F.get(vector, n)) for n in range(width)])


def score_by_gather(encoded: DataFrame, keys: list[str], shares: DataFrame, features: list[str], cardinalities: list[int],
                    hidden_bias: np.ndarray, output: np.ndarray, output_bias: float = 0.0,
                    frequent_bytes: int = FREQUENT_BYTES) -> DataFrame:
    """Keys and outcome of every encoded row: a linear output over ReLU hidden values, without a limit on the model's size.

    ``encoded`` holds the keys, which are unique, and ``features`` in layout
    order. An id that has no row in ``shares`` is an error.
    """
    ship_library(encoded.sparkSession)
    width = check_share_table(shares, features, cardinalities)
    positions = F.create_map(*[x for n, f in enumerate(features) for x in (F.lit(f), F.lit(n))])
    shares = shares.select(positions[F.col("feature")].alias("position"), "row_id", "share")
    encoded = cut_lineage(encoded.select(*keys, "features"))
    known = (shares.join(frequent_ids(encoded, max(1, frequent_bytes // (8 * width + 16))), ["position", "row_id"])
             .select("position", "row_id", "share").orderBy("position", "row_id").toPandas())
    tables = {position: (own["row_id"].to_numpy(), np.stack(own["share"])) for position, own in known.groupby("position")}
    held = encoded.sparkSession.sparkContext.broadcast(tables)

    def add_frequent(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids = id_matrix(frame["features"], len(features))
            total, rare = np.zeros((len(ids), width)), np.ones(ids.shape, bool)
            for position, (row_ids, own) in held.value.items():
                at = np.minimum(np.searchsorted(row_ids, ids[:, position]), len(row_ids) - 1)
                here = row_ids[at] == ids[:, position]
                total[here] += own[at[here]]
                rare[here, position] = False
            left = [[(int(p), int(row[p])) for p in np.flatnonzero(own)] for row, own in zip(ids, rare)]
            yield frame[keys].assign(total=list(total), left=left)

    schema = StructType([*encoded.select(*keys).schema,
                         *StructType.fromDDL("total array<double>, left array<struct<position: int, row_id: bigint>>")])
    partial = cut_lineage(encoded.mapInPandas(add_frequent, schema))
    rare = (partial.select(*keys, F.inline("left")).join(shares, ["position", "row_id"], "left")
            .select(*keys, F.coalesce("share", F.raise_error(F.format_string(
                "feature %d has no weights for id %d", F.col("position") + 1, F.col("row_id")))).alias("total")))
    sums = partial.select(*keys, "total").unionByName(rare).groupBy(*keys).agg(summed("total", width).alias("total"))
    outcome = F.lit(output_bias)
    for n in range(width):
        outcome = outcome + F.greatest(F.get("total", n) + float(hidden_bias[n]), F.lit(0.0)) * float(output[n])
    return sums.select(*keys, outcome.alias("outcome"))


def score_with_table(encoded: DataFrame, keys: list[str], weights: DataFrame, features: list[str], cardinalities: list[int],
                     limit_bytes: int = MAX_MODEL_BYTES) -> DataFrame:
    """Keys and outcome of every encoded row under a saved weights table of any size.

    Models within the limit are shipped to the workers whole, larger ones are gathered row by row.
    """
    try:
        return score(encoded, collect_weights(weights, features, cardinalities, limit_bytes), keys)
    except ModelTooLarge:
        shares, hidden_bias, output, output_bias = hidden_shares(weights, features)
        return score_by_gather(encoded, keys, shares, features, cardinalities, hidden_bias, output, output_bias)
