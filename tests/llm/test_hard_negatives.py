"""Hard negatives against all scores, on vectors made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurecast.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, rank string, tile int"


def all_scores(rows, asks, positives=5, negatives=10):
    rows = [(i, np.floor(256 * np.array(v)).astype(int), label) for i, v, label, *_ in rows]
    out = []
    for anchor, vector, label in {(i, tuple(v), label): (i, v, label) for i, v, label in rows if asks(i)}.values():
        scored = sorted((-int(v @ vector), i, own == label) for i, v, own in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2]][:positives]:
            fits = [s for s in scored if not s[2] and 30 * -score <= 100 * -s[0] <= 90 * -score][:negatives]
            out += [(anchor, positive, rank + 1, i, -score, -near) for rank, (near, i, _) in enumerate(fits)]
    return sorted(out)


def test_boxes_bound_scores_and_tiles_hold_all_rows():
    rng = np.random.default_rng(2)
    values = np.concatenate([rng.integers(-9, 9, (500, 5)), np.zeros((300, 5), int)]).astype(float)
    tiles = hard_negatives.tiled(values, 50)
    own = hard_negatives.tile_of(tiles, values)
    assert len(set(own)) > 8 and len(set(own[500:])) == 1
    for tile in set(own):
        inside = values[own == tile]
        least, most = hard_negatives.score_bounds(values, inside.min(0)[None], inside.max(0)[None])
        scores = values @ inside.T
        assert (least <= scores).all() and (scores <= most).all()


@pytest.mark.parametrize("block", [20_000, 7])
def test_all_negatives_are_found(spark, monkeypatch, block):
    for name, rows in (("LEAF_ROWS", 5), ("PAGE_ROWS", 40), ("SAMPLE_ROWS", 60), ("BLOCK_ASKS", block)):
        monkeypatch.setattr(hard_negatives, name, rows)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(4, 6))
    rows = [(n, (centres[n % 4] + 0.3 * rng.normal(size=6)).tolist(), int(rng.integers(3)), "x", 1) for n in range(400)]
    rows += [(1000 + n, rows[7][1], n % 2, "x", 1) for n in range(90)]  # copies of one vector
    rows += [rows[10], rows[10], rows[11], (500, [0.0] * 6, 1, "x", 1)]  # repeated rows, a zero vector
    odd = [(20, None, 1, "x", 1), (30, [1.0] * 6, None, "x", 1), (None, [1.0] * 6, 1, "x", 1), (40, [float("nan")] * 6, 1, "x", 1),
           (50, [1.0] * 5 + [None], 1, "x", 1), (60, [float("inf")] + [1.0] * 5, 1, "x", 1), (70, [1.0], 1, "x", 1)]
    found = hard_negatives.mine(spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == all_scores(rows, lambda i: i % 10 == 0)


def test_tables_with_little_to_find(spark):
    def mined(rows):
        return hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") > 0)

    assert mined([]).count() == mined([(1, [], 1, "x", 1)]).count() == mined([(1, [1.0, 2.0], 1, "x", 1)]).count() == 0
    with pytest.raises(ValueError, match="too large"):
        mined([(1, [1e300, 1.0], 1, "x", 1)])
