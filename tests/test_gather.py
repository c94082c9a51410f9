"""Scoring by a join on weight rows, against the model held in memory."""

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from featurecast.operators.gather import hidden_shares, score_by_gather, score_with_table
from featurecast.operators.model import forward, init_weights

FEATURES, SIZES = ["a", "b", "c"], [50, 3, 1]


@pytest.fixture(scope="module")
def requests():
    rng = np.random.default_rng(1)
    # Made up for the test: half of all rows share id 7 of the first feature.
    return np.stack([np.where(rng.random(400) < 0.5, 7, rng.integers(0, 50, 400)), rng.integers(0, 3, 400), np.zeros(400, int)], axis=1)


@pytest.mark.parametrize("frequent_bytes", [0, 400, 1 << 20])
def test_outcomes_equal_those_of_the_whole_model(spark, requests, frequent_bytes):
    weights = init_weights(FEATURES, SIZES, 4, 6, seed=3, output_bias=2.5)
    weights.hidden_bias += 0.01
    encoded = spark.createDataFrame([(n, ids.tolist()) for n, ids in enumerate(requests)], "k long, features array<long>")
    shares, *dense = hidden_shares(weights.to_df(spark), FEATURES)
    found = score_by_gather(encoded, ["k"], shares, FEATURES, SIZES, *dense, frequent_bytes=frequent_bytes)
    found = [r["outcome"] for r in found.orderBy("k").collect()]
    assert np.allclose(found, forward(weights, requests), atol=1e-12)
    if frequent_bytes == 0:
        refused = score_with_table(encoded, ["k"], weights.to_df(spark), FEATURES, SIZES, limit_bytes=100)
        assert np.allclose([r["outcome"] for r in refused.orderBy("k").collect()], found, atol=1e-12)


def test_missing_weights_are_an_error(spark):
    shares = spark.range(50).select(F.lit("a").alias("feature"), F.col("id").alias("row_id"), F.array(F.lit(1.0)).alias("share"))
    encoded = spark.createDataFrame([(1, [3]), (2, [50])], "k long, features array<long>")
    one = np.ones(1)
    for rows, size in ((shares.where("row_id != 4"), 50), (shares, 51), (shares.withColumn("feature", F.lit("b")), 50),
                       (shares.unionByName(shares.limit(1)), 50)):
        with pytest.raises(ValueError, match="layout"):
            score_by_gather(encoded, ["k"], rows, ["a"], [size], one, one)
    with pytest.raises(PySparkException, match="feature 1 has no weights for id 50"):
        score_by_gather(encoded, ["k"], shares, ["a"], [50], one, one).collect()
