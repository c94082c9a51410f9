"""Saved training runs: prediction without the sales table, resuming, and what loading refuses."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from featurecast.operators.metrics import keep_checkpoints
from featurecast.operators.model import ModelTooLarge, collect_weights, concat_embeddings, init_weights
from featurecast.plans import training_jobs
from featurecast.plans.export_jobs import export_file_report

TABLES = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_weights_of_another_layout_are_refused(spark):
    saved = init_weights(["a", "b"], [3, 4], 2, 5).to_df(spark)
    same = collect_weights(saved, ["a", "b"], [3, 4])
    assert [e.shape for e in same.embed] == [(3, 2), (4, 2)]
    for features, sizes in ((["a", "b"], [3, 5]), (["a", "b"], [2, 4]), (["a"], [3]), (["a", "c"], [3, 4])):
        with pytest.raises(ValueError):
            collect_weights(saved, features, sizes)
    with pytest.raises(ValueError):
        concat_embeddings(same, np.array([[0, 4]]))


def test_epoch_without_validation_rows_is_not_kept():
    assert keep_checkpoints([(1, None), (2, None), (3, 5.0), (4, 7.0)]) == [
        (1, None, False, False), (2, None, True, False), (3, 5.0, False, False), (4, 7.0, True, True)]


def test_file_with_only_a_header_is_reported(spark, tmp_path):
    rows = [("x.csv", 0, "store_id,quantity"), ("y.tsv", 0, "store_id\tquantity"), ("y.tsv", 1, "s\t1")]
    spark.createDataFrame(rows, "file_name string, line_no long, line string").write.parquet(
        str(tmp_path / "export_lines.parquet"))
    found = {r["file_name"]: (r["n_columns"], r["n_lines"], r["n_kept"])
             for r in export_file_report(spark, str(tmp_path)).collect()}
    assert found == {"x.csv": (2, 0, 0), "y.tsv": (2, 1, 1)}


def test_model_too_large_is_refused_before_encoding(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(training_jobs, "encode", lambda *_, **__: pytest.fail("rows were encoded"))
    with pytest.raises(ModelTooLarge):
        training_jobs.run_training(spark, TABLES, 2, run_dir=str(tmp_path / "run"), max_model_bytes=1000)
