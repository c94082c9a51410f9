"""How much a model's error grows without each input column, measured in one pass.

The hidden layer is a sum over features. Without a column, its features' shares
are replaced by those of their fallback ids, while all others stay. So every row
is encoded and multiplied through once, whatever the number of columns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurecast.operators.encoding import EncoderState
from featurecast.operators.model import Weights, concat_embeddings, id_rows
from featurecast.session import ship_library


def fallback_ids(state: EncoderState) -> dict[str, list[tuple[int, int]]]:
    """For each input column, the places of its features in the layout and the ids they take when it is absent."""
    out: dict[str, list[tuple[int, int]]] = {}
    at = 0
    for column in state.spec.columns:
        ids = state.absent_ids(column)
        out[column.name] = list(zip(range(at, at + len(ids)), ids))
        at += len(ids)
    return out


def squared_errors(weights: Weights, ids: np.ndarray, labels: np.ndarray, columns: list[list[tuple[int, int]]]) -> np.ndarray:
    """Summed squared errors with all columns, then without each."""
    width = weights.embed[0].shape[1]
    values = concat_embeddings(weights, ids)
    hidden = values @ weights.hidden + weights.hidden_bias

    def error(hidden: np.ndarray) -> float:
        return float(np.square(np.maximum(hidden, 0) @ weights.output[:, 0] + weights.output_bias[0] - labels).sum())

    out = [error(hidden)]
    for places in columns:
        units = np.concatenate([np.arange(at * width, (at + 1) * width) for at, _ in places])
        absent = np.concatenate([weights.embed[at][fallback] for at, fallback in places])
        out.append(error(hidden + (absent - values[:, units]) @ weights.hidden[units]))
    return np.array(out)


def errors_without_columns(rows: DataFrame, weights: Weights, state: EncoderState) -> DataFrame:
    """position, column_name, n, mse, mse_without and increase of every spec column over (features, label) rows."""
    spark = rows.sparkSession
    ship_library(spark)
    absent = fallback_ids(state)
    held = spark.sparkContext.broadcast((weights, list(absent.values())))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                model, columns = held.value
                labels = batch.column("label").to_numpy(zero_copy_only=False)
                sums = squared_errors(model, id_rows(batch, "features", len(model.features)), labels, columns)
                yield pa.RecordBatch.from_pydict({
                    "nth": pa.array(range(len(columns)), pa.int32()), "n": [batch.num_rows] * len(columns),
                    "all": [sums[0]] * len(columns), "without": sums[1:]})

    sums = (rows.select("features", "label").mapInArrow(measure, "nth int, n long, all double, without double")
            .groupBy("nth").agg(F.sum("n").alias("n"), F.sum("all").alias("all"), F.sum("without").alias("without")))
    columns = spark.createDataFrame([(n, c.position, c.name) for n, c in enumerate(state.spec.columns)],
                                    "nth int, position int, column_name string")
    mse, without = F.col("all") / F.col("n"), F.col("without") / F.col("n")
    return columns.join(sums, "nth").select("position", "column_name", "n", mse.alias("mse"), without.alias("mse_without"),
                                            (without - mse).alias("increase"))
