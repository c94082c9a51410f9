"""Splits: holdout sizes, fold sizes, batches, date text comparison; independent of partitioning."""

import pytest
from pyspark.sql import functions as F

from featurecast.operators.splits import SplitError, epoch_batches, holdout_sides, kfold_assign, side_by_date, side_of


@pytest.mark.parametrize("n,train,holdout", [(19, 9, 10), (20, 18, 2), (200, 180, 20)])
def test_holdout_sizes(spark, n, train, holdout):
    df = spark.range(n).withColumnRenamed("id", "row_id")
    sides = holdout_sides(df.repartition(3), "row_id")
    counts = {r["side"]: r["count"] for r in sides.groupBy("side").count().collect()}
    assert counts == {"train": train, "holdout": holdout}
    last_train = sides.filter(F.col("side") == "train").agg(F.max("row_id")).collect()[0][0]
    assert last_train == train - 1


def test_holdout_needs_ten_rows(spark):
    with pytest.raises(SplitError):
        holdout_sides(spark.range(9).withColumnRenamed("id", "row_id"), "row_id")


@pytest.mark.parametrize("m,sizes", [(9, [2, 2, 2, 2, 1]), (18, [4, 4, 4, 3, 3]), (180, [36] * 5)])
def test_fold_sizes_and_stability(spark, m, sizes):
    df = spark.range(m).withColumnRenamed("id", "row_id")
    a = kfold_assign(df.repartition(1), "row_id")
    b = kfold_assign(df.repartition(7), "row_id")
    got = sorted(r["count"] for r in a.groupBy("fold").count().collect())
    assert got == sorted(sizes)
    assert [tuple(r) for r in a.orderBy("row_id").collect()] == [tuple(r) for r in b.orderBy("row_id").collect()]


def test_epoch_batches(spark):
    df = spark.range(1000).withColumnRenamed("id", "row_id")
    got = epoch_batches(df, "row_id", epochs=3, batch_size=256)
    per = got.groupBy("epoch", "batch").count().orderBy("epoch", "batch").collect()
    for e in (1, 2, 3):
        sizes = [r["count"] for r in per if r["epoch"] == e]
        assert sizes == [256, 256, 256, 232]
    orders = [[r["row_id"] for r in got.filter(F.col("epoch") == e).orderBy("batch", "row_id").collect()]
              for e in (1, 2)]
    assert orders[0] != orders[1]


def test_side_by_date_is_text_order(spark):
    df = spark.createDataFrame([("2020-06-29",), ("2020-06-30",), (None,), ("2020-07-01",), ("2020-1-5",), ("",)],
                               "d string")
    got = [r["s"] for r in df.select(side_by_date(F.col("d"), "2020-06-30").alias("s")).collect()]
    assert got == ["before", "before", "before", "after", "after", "before"]


def test_sides_follow_from_keys_stored_apart(spark):
    rows = spark.range(25).withColumnRenamed("id", "row_id")
    side = side_of(rows.filter("row_id >= 5"), "row_id")
    found = {r["row_id"]: r["side"] for r in rows.filter("row_id >= 5").withColumn("side", side).collect()}
    assert [key for key, own in found.items() if own == "holdout"] == [23, 24]
    assert found == {r["row_id"]: r["side"] for r in holdout_sides(rows.filter("row_id >= 5"), "row_id").collect()}
