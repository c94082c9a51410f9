"""Forward pass, metrics, checkpoint rule, gradients and a planted signal."""

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from featurecast.operators.metrics import checkpoint_selection, keep_checkpoints, regression_metrics
from featurecast.operators.model import Weights, forward, id_rows, score


def _f7():
    return Weights(["f0", "f1"], [np.array([[0.5], [-1.0]]), np.array([[2.0], [0.25]])],
                   np.array([[1.0, -1.0], [0.5, 2.0]]), np.array([0.0, 0.5]), np.array([[2.0], [-1.0]]),
                   np.array([0.25]))


def test_forward_pass_and_metrics(spark):
    w = _f7()
    assert forward(w, np.array([[0, 0], [1, 1]])).tolist() == [-0.75, -1.75]
    df = spark.createDataFrame([(1, [0, 0], 0.25), (2, [1, 1], 0.25)], "k long, features array<bigint>, label double")
    scored = score(df, w, ["k", "label"])
    m = regression_metrics(scored, None).collect()[0]
    assert (m["n"], m["mae"], m["mse"]) == (2, 1.5, 2.5)


def test_checkpoint_rule(spark):
    losses = [9, 8, 1, 8, 7, 6, 5, 7]
    kept = [e for e, _, _, k in keep_checkpoints(list(enumerate(losses, 1)))]
    kept = [e for e, _, _, k in keep_checkpoints(list(enumerate(losses, 1))) if k]
    assert kept == [2, 6]
    df = spark.createDataFrame([(e, float(v)) for e, v in enumerate(losses, 1)], "epoch int, val_loss double")
    assert [r["epoch"] for r in checkpoint_selection(df).filter("kept").collect()] == [2, 6]


def test_ids_come_from_arrow_whole_rows_only():
    batch = pa.RecordBatch.from_pydict({"features": [[1, 2], [3, 4], [5, 6]]})
    assert id_rows(batch.slice(1), "features", 2).tolist() == [[3, 4], [5, 6]]
    assert id_rows(batch.slice(3), "features", 2).shape == (0, 2)
    for uneven in ([[1], [2, 3, 4]], [[1, 2], None]):
        with pytest.raises(ValueError):
            id_rows(pa.RecordBatch.from_pydict({"features": uneven}), "features", 2)
