"""Reproducible row splits: by date text, holdout tail, k folds, epoch batches.

Order-dependent splits use exact distributed ranks (operators.ranking), and
pseudo-random ones a seeded 64-bit hash of the row key, so that a split is the
same on every run whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurecast.operators.ranking import rank_within


class SplitError(ValueError):
    pass


def side_by_date(date_text: Column, threshold: str) -> Column:
    """'after' when the date text is not null and sorts above the threshold text, else 'before'.

    Comparison is by code point, with no parsing: '2020-1-5' is after '2020-06-30'.
    """
    return F.when(date_text.isNotNull() & (date_text > F.lit(threshold)), F.lit("after")).otherwise(F.lit("before"))


def rows_at(keys: DataFrame, order: list[str], positions: list[int]) -> list[tuple]:
    """The rows at some places (from 0) of a sort order that makes them unique."""
    found = rank_within(keys, [], order, rank_col="_pos").filter(F.col("_pos").isin(positions))
    return [tuple(r[c] for c in order) for r in found.orderBy("_pos").collect()]


def side_of(keys: DataFrame, order_col: str, train_side: str = "train", holdout_side: str = "holdout") -> Column:
    """The side of each of the keys: the first n div 10 * 9 in `order_col` order train, the rest are held out.

    `order_col` must be unique. Fewer than 10 rows is an error, since the
    training side would be empty. `keys` is read several times.
    """
    keys = keys.select(order_col)
    n = keys.count()
    if n < 10:
        raise SplitError(f"{n} rows: at least 10 are needed to hold out a tail")
    [(first,)] = rows_at(keys, [order_col], [n // 10 * 9])
    return F.when(F.col(order_col) < first, F.lit(train_side)).otherwise(F.lit(holdout_side))


def holdout_sides(df: DataFrame, order_col: str, train_side: str = "train",
                  holdout_side: str = "holdout") -> DataFrame:
    """Add the rows' `side`, see `side_of`."""
    return df.withColumn("side", side_of(df, order_col, train_side, holdout_side))


def seeded_hash(seed: int, *cols: str | Column) -> Column:
    """A 64-bit hash of the seed and the key columns."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])


def fold_of(keys: DataFrame, key_col: str, k: int = 5, seed: int = 1) -> Column:
    """The fold 0..k-1 of each of the keys: a seeded shuffle cut into k near-equal folds.

    With m rows the first m mod k folds hold m div k + 1 rows, the others m div k.
    """
    keys = keys.select(key_col, seeded_hash(seed, key_col).alias("_h"))
    m = keys.count()
    starts = [n * (m // k) + min(n, m % k) for n in range(1, k)]
    place = F.struct(seeded_hash(seed, key_col).alias("_h"), F.col(key_col).alias("_key"))
    cuts = rows_at(keys, ["_h", key_col], [start for start in starts if start < m])
    return sum((F.when(place >= F.struct(F.lit(h).alias("_h"), F.lit(key).alias("_key")), 1).otherwise(0) for h, key in cuts),
               F.lit(0))


def kfold_assign(df: DataFrame, key_col: str, k: int = 5, seed: int = 1, fold_col: str = "fold") -> DataFrame:
    """Add the rows' folds, see `fold_of`."""
    return df.withColumn(fold_col, fold_of(df, key_col, k, seed))


def epoch_batches(df: DataFrame, key_col: str, epochs: int, batch_size: int, seed: int = 1) -> DataFrame:
    """(key, epoch, batch): each epoch a new seeded permutation cut into batches of batch_size.

    Every row appears once per epoch; batches are numbered from 0 and only the
    last may be short.
    """
    per_epoch = df.select(key_col, F.explode(F.sequence(F.lit(1), F.lit(int(epochs)))).alias("epoch"))
    hashed = per_epoch.withColumn("_h", seeded_hash(seed, F.col("epoch"), F.col(key_col)))
    ranked = rank_within(hashed, ["epoch"], ["_h", key_col], rank_col="_pos", max_groups=epochs)
    return ranked.select(key_col, "epoch", F.floor(F.col("_pos") / F.lit(batch_size)).cast("long").alias("batch"))
