"""The embedding regressor: weights as a table, scoring as Arrow-batched NumPy.

Model: every feature id is looked up in that feature's own embedding table
(cardinality × dim_embed); the embeddings are concatenated in layout order,
go through one ReLU hidden layer (dropout 0.5 while fitting) and one linear
output. Weights are stored as rows (tensor, row_id, vector):

* ``embed_<feature>``: one row per id, dim_embed values;
* ``hidden``: one row per concatenated input unit (F × dim_embed rows), dim_hidden values;
* ``hidden_bias``: one row of dim_hidden values;
* ``output``: dim_hidden rows of one value; ``output_bias``: one row of one value.

Scoring runs in ``mapInArrow``: the weights, whose size is checked against a
limit before they are gathered, are shipped once to the executors, and each
Arrow batch of feature arrays is scored with vectorised NumPy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from featurecast.session import ship_library

# Models above this many bytes of float64 weights are refused.
MAX_MODEL_BYTES = 536_870_912

# Share of a batch from which on an id's rows are handled together.
MOSTLY = 0.75

# Embedding values that a batch may hold row by row while training, 16 MB of them.
ROWWISE_VALUES = 1 << 21

WEIGHT_ROW_SCHEMA = "tensor string, row_id bigint, vector array<double>"


class ModelTooLarge(ValueError):
    pass


def model_size(cardinalities: list[int], dim_embed: int, dim_hidden: int) -> tuple[int, int]:
    """(parameters, bytes as float64) of a model over features with these cardinalities."""
    f = len(cardinalities)
    n = sum(cardinalities) * dim_embed + f * dim_embed * dim_hidden + dim_hidden + dim_hidden + 1
    return n, 8 * n


def check_model_size(cardinalities: list[int], dim_embed: int, dim_hidden: int,
                     limit_bytes: int = MAX_MODEL_BYTES) -> int:
    _, nbytes = model_size(cardinalities, dim_embed, dim_hidden)
    if nbytes > limit_bytes:
        raise ModelTooLarge(f"model of {nbytes} bytes exceeds the limit of {limit_bytes}")
    return nbytes


@dataclass
class Weights:
    """Model weights as NumPy arrays, in layout order."""

    features: list[str]
    embed: list[np.ndarray]  # one (cardinality, E) array per feature
    hidden: np.ndarray  # (F*E, H)
    hidden_bias: np.ndarray  # (H,)
    output: np.ndarray  # (H, 1)
    output_bias: np.ndarray  # (1,)

    def copy(self) -> "Weights":
        return Weights(list(self.features), [e.copy() for e in self.embed], self.hidden.copy(),
                       self.hidden_bias.copy(), self.output.copy(), self.output_bias.copy())

    def nbytes(self) -> int:
        return sum(e.nbytes for e in self.embed) + self.hidden.nbytes + self.hidden_bias.nbytes \
            + self.output.nbytes + self.output_bias.nbytes

    def tensors(self):
        """(tensor name, 2-D array) pairs in storage order."""
        out = [(f"embed_{f}", e) for f, e in zip(self.features, self.embed)]
        out += [("hidden", self.hidden), ("hidden_bias", self.hidden_bias[None, :]),
                ("output", self.output), ("output_bias", self.output_bias[None, :])]
        return out

    def to_arrow(self) -> pa.Table:
        """(tensor, row_id, vector) rows as an Arrow table built from the arrays, without Python rows."""
        parts = []
        for name, m in self.tensors():
            m = np.ascontiguousarray(m, dtype=np.float64)
            n, d = m.shape
            offsets = pa.array(np.arange(0, (n + 1) * d, d, dtype=np.int32))
            vectors = pa.ListArray.from_arrays(offsets, pa.array(m.reshape(-1)))
            parts.append(pa.table({"tensor": pa.array(np.full(n, name, dtype=object), pa.string()),
                                   "row_id": pa.array(np.arange(n, dtype=np.int64)),
                                   "vector": vectors}))
        return pa.concat_tables(parts)

    def to_df(self, spark: SparkSession) -> DataFrame:
        """The weights as a DataFrame, in as many partitions as the session runs tasks at once."""
        return spark.createDataFrame(self.to_arrow()).coalesce(spark.sparkContext.defaultParallelism)


def init_weights(features: list[str], cardinalities: list[int], dim_embed: int, dim_hidden: int,
                 seed: int = 1, output_bias: float = 0.0) -> Weights:
    """Embeddings uniform in ±0.05, Glorot-uniform dense kernels, zero hidden bias.

    The output bias starts at `output_bias` (the mean label, when known), so
    training starts from the best constant prediction.
    """
    rng = np.random.default_rng(seed)
    embed = [rng.uniform(-0.05, 0.05, size=(c, dim_embed)) for c in cardinalities]
    fan_in = len(features) * dim_embed
    lim1 = np.sqrt(6.0 / (fan_in + dim_hidden))
    lim2 = np.sqrt(6.0 / (dim_hidden + 1))
    return Weights(list(features), embed, rng.uniform(-lim1, lim1, size=(fan_in, dim_hidden)),
                   np.zeros(dim_hidden), rng.uniform(-lim2, lim2, size=(dim_hidden, 1)),
                   np.array([float(output_bias)]))


def collect_weights(weights: DataFrame, features: list[str], cardinalities: list[int],
                    limit_bytes: int = MAX_MODEL_BYTES) -> Weights:
    """Gather a weights table into arrays, after checking the model's size.

    The table must hold exactly the rows and widths that the features and their
    cardinalities call for; a model fitted to another layout raises ValueError.
    """
    dims = weights.filter(F.col("tensor") == "hidden_bias").select(F.size("vector").alias("h")).collect()
    first = weights.filter(F.col("tensor") == f"embed_{features[0]}").select(F.size("vector").alias("e")).limit(1)
    e = first.collect()
    dim_embed = int(e[0]["e"]) if e else 1
    dim_hidden = int(dims[0]["h"]) if dims else 1
    check_model_size(cardinalities, dim_embed, dim_hidden, limit_bytes)
    table = weights.select("tensor", "row_id", "vector").toArrow()
    vectors = table.column("vector").combine_chunks()
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    names = table.column("tensor").to_numpy()
    row_ids = table.column("row_id").to_numpy()

    def mat(t, rows, cols):
        at = np.flatnonzero(names == t)
        at = at[np.argsort(row_ids[at], kind="stable")]
        if not np.array_equal(row_ids[at], np.arange(rows)) or not (lengths[at] == cols).all():
            raise ValueError(f"weights of {t!r} do not match the feature layout: {rows} rows of {cols} values expected")
        return flat[starts[at][:, None] + np.arange(cols)[None, :]]

    unknown = set(names) - {f"embed_{f}" for f in features} - {"hidden", "hidden_bias", "output", "output_bias"}
    if unknown:
        raise ValueError(f"weights for features that the layout lacks: {sorted(unknown)}")
    embed = [mat(f"embed_{f}", c, dim_embed) for f, c in zip(features, cardinalities)]
    hidden = mat("hidden", len(features) * dim_embed, dim_hidden)
    hb = mat("hidden_bias", 1, dim_hidden)[0]
    out = mat("output", dim_hidden, 1)
    ob = mat("output_bias", 1, 1)[0]
    return Weights(list(features), embed, hidden, hb, out, ob)


def concat_embeddings(w: Weights, ids: np.ndarray) -> np.ndarray:
    """(n, F*E) concatenated embeddings of an (n, F) id matrix; an id outside its table raises ValueError."""
    parts = []
    for feature, table, col in zip(w.features, w.embed, ids.T):
        if len(col) and (col.min() < 0 or col.max() >= len(table)):
            raise ValueError(f"{feature} has ids outside 0 to {len(table) - 1}")
        parts.append(table[col])
    return np.concatenate(parts, axis=1)


@dataclass
class ColumnIds:
    """One feature's ids in a batch: the distinct ones, and where they stand.

    If one id fills most of the batch, only the other rows are listed.
    """

    rows: np.ndarray  # distinct ids
    places: np.ndarray  # of the listed rows' ids among the distinct ones
    common: int | None = None  # place of the id of all rows that are not listed
    listed: np.ndarray | None = None  # None: all rows


def distinct_ids(w: Weights, ids: np.ndarray) -> list[ColumnIds]:
    """The ids of an (n, F) id matrix, n > 0, by feature; an id outside its table raises ValueError."""
    out = []
    for feature, table, col in zip(w.features, w.embed, np.ascontiguousarray(ids.T)):
        rows, places, counts = np.unique(col, return_inverse=True, return_counts=True)
        if rows[0] < 0 or rows[-1] >= len(table):
            raise ValueError(f"{feature} has ids outside 0 to {len(table) - 1}")
        common = int(counts.argmax())
        if counts[common] < MOSTLY * len(col):
            out.append(ColumnIds(rows, places))
        else:
            listed = np.flatnonzero(places != common)
            out.append(ColumnIds(rows, places[listed], common, listed))
    return out


def hidden_values(w: Weights, found: list[ColumnIds], n: int) -> np.ndarray:
    """(n, H) values of the hidden layer before its ReLU.

    An embedding meets the hidden weights once per distinct id, not once per row,
    and an id that fills most of a feature, such as the pad behind short texts, is
    added to all rows at once.
    """
    shared = w.hidden_bias.copy()
    out = np.zeros((n, len(shared)))
    for table, block, c in zip(w.embed, np.split(w.hidden, len(w.embed)), found):
        shares = table[c.rows] @ block
        if c.listed is None:
            out += np.take(shares, c.places, axis=0)
        else:
            shared += shares[c.common]
            out[c.listed] += np.take(shares - shares[c.common], c.places, axis=0)
    out += shared
    return out


class RowEmbeddings:
    """Concatenated embeddings of each row of a batch, all features looked up together.

    This suits small batches, in which handling each feature by itself costs more
    than the arithmetic. An id outside its table raises ValueError.
    """

    def __init__(self, w: Weights, ids: np.ndarray):
        sizes = np.array([len(table) for table in w.embed])
        outside = ((ids < 0) | (ids >= sizes)).any(axis=0)
        if outside.any():
            at = int(outside.argmax())
            raise ValueError(f"{w.features[at]} has ids outside 0 to {sizes[at] - 1}")
        firsts = np.cumsum(sizes) - sizes
        cells = (ids + firsts).ravel()
        self.order = np.argsort(cells)
        ordered = cells[self.order]
        new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
        self.starts = np.flatnonzero(new)
        found = ordered[self.starts]
        self.cuts = [*np.searchsorted(found, firsts).tolist(), len(found)]
        self.rows = [found[a:b] - first for a, b, first in zip(self.cuts, self.cuts[1:], firsts.tolist())]
        places = np.empty(len(cells), np.int64)
        places[self.order] = np.cumsum(new) - 1
        tables = np.concatenate([table[own] for table, own in zip(w.embed, self.rows)])
        self.values = np.take(tables, places, axis=0).reshape(len(ids), -1)

    def summed(self, changes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each feature its distinct ids, and their sums of changes shaped like ``values``."""
        cells = changes.reshape(len(self.order), -1)
        sums = np.add.reduceat(np.take(cells, self.order, axis=0), self.starts, axis=0)
        return [(own, sums[a:b]) for own, a, b in zip(self.rows, self.cuts, self.cuts[1:])]


def forward(w: Weights, ids: np.ndarray) -> np.ndarray:
    """Outcome of each row of an (n, F) id matrix, without dropout."""
    if not len(ids):
        return np.zeros(0)
    h = np.maximum(hidden_values(w, distinct_ids(w, ids), len(ids)), 0.0)
    return (h @ w.output + w.output_bias)[:, 0]


def id_matrix(series: pd.Series, n_features: int) -> np.ndarray:
    if len(series) == 0:
        return np.zeros((0, n_features), dtype=np.int64)
    return np.stack(series.to_numpy()).astype(np.int64)


def id_rows(batch: pa.RecordBatch, column: str, n_features: int) -> np.ndarray:
    """The (n, F) id matrix of an Arrow batch's array column, without an object per row."""
    arrays = batch.column(column)
    if arrays.null_count or not pc.all(pc.equal(pc.list_value_length(arrays), n_features), min_count=0).as_py():
        raise ValueError(f"every row needs {n_features} feature ids")
    return arrays.flatten().to_numpy(zero_copy_only=False).astype(np.int64, copy=False).reshape(-1, n_features)


def score(df: DataFrame, w: Weights, keep: list[str], features_col: str = "features",
          outcome_col: str = "outcome") -> DataFrame:
    """Add the model's outcome to every row; batch size and row order do not matter."""
    n_features = len(w.features)
    spark = df.sparkSession
    ship_library(spark)
    bw = spark.sparkContext.broadcast(w)
    schema = df.select(*keep).schema.add(outcome_col, "double")

    def run(batches):
        weights = bw.value
        for batch in batches:
            outcome = forward(weights, id_rows(batch, features_col, n_features))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in keep], pa.array(outcome)], names=[*keep, outcome_col])

    return df.select(*keep, features_col).mapInArrow(run, schema)


def embed(df: DataFrame, w: Weights, keep: list[str], features_col: str = "features",
          out_col: str = "embedding") -> DataFrame:
    """Add the concatenated embedding vector of every row, in layout order."""
    n_features = len(w.features)
    ship_library(df.sparkSession)
    bw = df.sparkSession.sparkContext.broadcast(w)
    schema = df.select(*keep).schema.add(out_col, ArrayType(DoubleType()))

    def run(batches):
        weights = bw.value
        for pdf in batches:
            ids = id_matrix(pdf[features_col], n_features)
            out = pdf[keep].copy()
            x = concat_embeddings(weights, ids) if len(pdf) else np.zeros((0, 0))
            out[out_col] = list(x)
            yield out

    return df.select(*keep, features_col).mapInPandas(run, schema)
