"""Fitting encoder state on kept rows and encoding tables with it.

The state of a fitted spec is:

* ``category_vocab`` (column_name, value, id): per category column, its
  distinct values (null read as 'null') numbered 0..K-1 in code-point order;
  K is the unknown id. A DataFrame, since item codes and barcodes can have
  very many values; the rank is computed range-partitioned.
* ``alphabet``: one shared character vocabulary, the distinct characters of
  every text column's first max_length positions, in code-point order; a
  character's id is its 1-based position and 0 is the pad. Its size is
  bounded by the Unicode range, so it travels as a string literal.
* bucket bounds: per bucket column, cardinality trunc(max(value*coeff)) + 1
  (missing cells counted as 0), at least 1, and the count of negatives.

There is one transform for training and prediction. Category lookups are
left joins on the vocabulary, broadcast while the column's vocabulary is
small and left to the planner (shuffle join, AQE skew handling) beyond.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurecast.functions.encoders import (
    DATE_CARDINALITIES,
    DATE_FALLBACK,
    bucket_id,
    bucket_is_bad,
    bucket_scaled,
    char_ids,
    date_ids,
    date_is_bad,
)
from featurecast.operators.cleaning import LABEL, bad_cell_checks
from featurecast.operators.ranking import rank_within
from featurecast.session import cut_lineage, prepare_wide_plans
from featurecast.spec import BUCKET, CATEGORY, CHARS, DATE, ColumnSpec, FeatureSpec

# A column's category vocabulary is broadcast to its lookup join up to this size.
BROADCAST_VOCAB_BYTES = 64 << 20
# Upper bound of a character alphabet: every Unicode code point.
MAX_ALPHABET = 0x110000

# Rows whose texts are searched for characters at a time.
ROWS_FOR_CHARS = 1000

# Distinct values of a category column that a task holds before it passes them on.
VALUES_HELD = 50_000

# Buckets a column can have at most: their numbers are exact as doubles.
MAX_BUCKETS = 2 ** 53

LAYOUT_SCHEMA = "position int, feature string, source_column string, encoder_type string, cardinality bigint"


def vocabulary_sizes(vocab: DataFrame) -> dict[str, tuple[int, int, int]]:
    """Per column of a (column_name, value, ...) table: values, bytes they take as rows, and the sum of their ids."""
    ids = F.sum("id") if "id" in vocab.columns else F.lit(0)
    found = vocab.groupBy("column_name").agg(F.count("*").alias("n"), F.sum(F.octet_length("value") + 40).alias("bytes"), ids.alias("ids"))
    return {r["column_name"]: (r["n"], r["bytes"], r["ids"]) for r in found.collect()}


@dataclass(frozen=True)
class BucketBound:
    column_name: str
    coeff: float
    max_scaled: int | None
    cardinality: int
    negatives: int


@dataclass
class EncoderState:
    spec: FeatureSpec
    category_vocab: DataFrame
    category_sizes: dict[str, int]
    alphabet: str
    buckets: dict[str, BucketBound]
    #: The unknown id of columns whose values were extended; it stays among the older ids.
    unknown_ids: dict[str, int] = field(default_factory=dict)
    #: About how much memory each column's values take.
    category_bytes: dict[str, int] = field(default_factory=dict)

    def unknown_id(self, column: str) -> int:
        return self.unknown_ids.get(column, self.category_sizes[column])

    def absent_ids(self, c: ColumnSpec) -> list[int]:
        """The ids that a column's features take where the input lacks the column."""
        if c.encoder_type == DATE:
            return list(DATE_FALLBACK)
        if c.encoder_type == CATEGORY:
            return [self.unknown_id(c.name)]
        return [0] * len(c.outputs())

    def cardinality(self, c: ColumnSpec) -> list[int]:
        if c.encoder_type == DATE:
            return list(DATE_CARDINALITIES)
        if c.encoder_type == CATEGORY:
            return [self.category_sizes.get(c.name, 0) + 1]
        if c.encoder_type == BUCKET:
            return [self.buckets[c.name].cardinality]
        return [len(self.alphabet) + 2] * int(c.max_length)

    def layout(self) -> list[tuple[int, str, str, str, int]]:
        """(position, feature, source_column, encoder_type, cardinality), 1-based, in layout order."""
        rows = []
        for c in self.spec.columns:
            for f, card in zip(c.outputs(), self.cardinality(c)):
                rows.append((len(rows) + 1, f, c.name, c.encoder_type, int(card)))
        return rows

    def restrict(self, names: list[str]) -> "EncoderState":
        """The same fitted state over a subset of the spec's columns, in spec order."""
        cols = tuple(c for c in self.spec.columns if c.name in names)
        spec = FeatureSpec(self.spec.target, cols, self.spec.settings, self.spec.config_id, self.spec.name)
        return EncoderState(spec, self.category_vocab, self.category_sizes, self.alphabet, self.buckets, self.unknown_ids,
                            self.category_bytes)

    def layout_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.layout(), LAYOUT_SCHEMA)

    def bucket_df(self, spark: SparkSession) -> DataFrame:
        rows = [(b.column_name, b.coeff, b.max_scaled, b.cardinality, b.negatives)
                for b in (self.buckets[c.name] for c in self.spec.of_type(BUCKET))]
        return spark.createDataFrame(
            rows, "column_name string, coeff double, max_scaled bigint, cardinality bigint, negatives bigint")

    def char_vocab_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(ch, i + 1) for i, ch in enumerate(self.alphabet)], "ch string, id bigint")


def _category_cells(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value) for every cell of the category columns, null read as 'null'."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.coalesce(F.col(c), F.lit("null")).alias("value")) for c in columns])
    return df.select(F.inline(cells))


def fit_category_vocab(kept: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, id): ids 0..K-1 per column in code-point order of value."""
    spark = kept.sparkSession
    if not columns:
        return spark.createDataFrame([], "column_name string, value string, id bigint")
    distinct = _category_cells(kept, columns).distinct()
    ranked = rank_within(distinct, ["column_name"], ["value"], rank_col="id", max_groups=len(columns))
    return ranked.select("column_name", "value", "id").persist()


def text_prefixes(columns: list[ColumnSpec]) -> Column:
    """The first max_length code points of each text column, joined."""
    return F.concat(*[F.coalesce(F.substring(F.col(c.name), 1, int(c.max_length)), F.lit("")) for c in columns])


def char_prefixes(columns: list[ColumnSpec]) -> Column:
    """The distinct characters in the first max_length code points of each text column."""
    return F.array_distinct(F.split(text_prefixes(columns), ""))


def fit_alphabet(kept: DataFrame, columns: list[ColumnSpec]) -> str:
    """Distinct characters of the text prefixes, in code-point order, as one string.

    The distinct set is reduced map-side and is bounded by the Unicode range,
    so it is gathered on the driver and checked against that bound.
    """
    if not columns:
        return ""
    chars = (kept.select(F.explode(char_prefixes(columns)).alias("ch"))
             .filter(F.col("ch") != "").distinct())
    found = sorted(r["ch"] for r in chars.collect())
    if len(found) > MAX_ALPHABET:
        raise ValueError(f"character vocabulary of {len(found)} entries exceeds the Unicode range")
    return "".join(found)


def fit_char_vocab(kept: DataFrame, columns: list[ColumnSpec]) -> DataFrame:
    """(ch, id): distinct characters of the text prefixes, ids 1..C by code point."""
    alphabet = fit_alphabet(kept, columns)
    return kept.sparkSession.createDataFrame([(ch, i + 1) for i, ch in enumerate(alphabet)], "ch string, id bigint")


def fit_bucket_bounds(kept: DataFrame, columns: list[ColumnSpec]) -> dict[str, BucketBound]:
    """Cardinality and negative count of every bucket column, in one aggregation."""
    if not columns:
        return {}
    aggs = []
    for i, c in enumerate(columns):
        s = bucket_scaled(c.name, c.coeff)
        aggs += [F.max(s).alias(f"m{i}"), F.count_if(s < 0).alias(f"n{i}")]
    row = kept.agg(*aggs).collect()[0]
    out = {}
    for i, c in enumerate(columns):
        m = row[f"m{i}"]
        max_scaled = None if m is None else int(m)
        card = max((max_scaled if max_scaled is not None else -1) + 1, 1)
        out[c.name] = BucketBound(c.name, float(c.coeff), max_scaled, card, int(row[f"n{i}"]))
    return out


def fit_cells(kept: DataFrame, spec: FeatureSpec, known_chars: str = "") -> DataFrame:
    """Everything fitting needs, from one scan: (kind, column_name, value, max_scaled, negatives).

    There is one row for each distinct value of every category column (null read
    as 'null'), one for each character of the text prefixes that is not among
    `known_chars`, and one per bucket column with its largest scaled value and its
    count of negatives. Tasks reduce their Arrow batches column by column before
    Spark aggregates by (kind, column_name, value), so that most cells never become
    rows of their own.
    """
    schema = "kind string, column_name string, value string, max_scaled double, negatives bigint"
    cells = pa.schema([("kind", pa.string()), ("column_name", pa.string()), ("value", pa.string()),
                       ("max_scaled", pa.float64()), ("negatives", pa.int64())])
    categories, buckets, text = ([c.name for c in spec.of_type(kind)] for kind in (CATEGORY, BUCKET, CHARS))
    columns = [F.col(c).alias(f"k{n}") for n, c in enumerate(categories)]
    columns += [bucket_scaled(c.name, c.coeff).alias(f"b{n}") for n, c in enumerate(spec.of_type(BUCKET))]
    if text:
        columns.append(text_prefixes(spec.of_type(CHARS)).alias("text"))
    if not columns:
        return kept.sparkSession.createDataFrame([], schema)

    def made(kind: str, column: str | None, values: pa.Array, scaled: float | None = None, negatives: int = 0) -> pa.RecordBatch:
        fixed = (pa.repeat(pa.scalar(value, t), len(values)) for value, t in
                 ((kind, pa.string()), (column, pa.string()), (scaled, pa.float64()), (negatives, pa.int64())))
        kinds, names, largest, below = fixed
        return pa.RecordBatch.from_arrays([kinds, names, values, largest, below], schema=cells)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {name: pa.array([], pa.string()) for name in categories}
        chars: set[str] = set()
        for batch in batches:
            for n, name in enumerate(categories):
                values = batch.column(f"k{n}").fill_null("null").unique()
                held[name] = pa.concat_arrays([held[name], values]).unique()
                if len(held[name]) > VALUES_HELD:
                    yield made("category", name, held[name])
                    held[name] = held[name].slice(0, 0)
            for n, name in enumerate(buckets if batch.num_rows else []):
                scaled = batch.column(f"b{n}")
                yield made("bucket", name, pa.nulls(1, pa.string()), pc.max(scaled).as_py(), pc.sum(pc.less(scaled, 0.0)).as_py())
            for start in range(0, batch.num_rows if text else 0, ROWS_FOR_CHARS):
                chars.update("".join(batch.column("text").slice(start, ROWS_FOR_CHARS).to_pylist()))
        for name, values in held.items():
            yield made("category", name, values)
        yield made("char", None, pa.array(sorted(chars.difference(known_chars)), pa.string()))

    return (kept.select(*columns).mapInArrow(reduce, schema).groupBy("kind", "column_name", "value")
            .agg(F.max("max_scaled").alias("max_scaled"), F.sum("negatives").alias("negatives")))


def fit_encoders(kept: DataFrame, spec: FeatureSpec) -> EncoderState:
    """Fit every encoder of the spec on kept rows (see cleaning.kept_rows) in one scan."""
    spark = kept.sparkSession
    prepare_wide_plans(spark)
    cells = cut_lineage(fit_cells(kept, spec))
    cats = [c.name for c in spec.of_type(CATEGORY)]
    if cats:
        distinct = cells.filter(F.col("kind") == "category").select("column_name", "value")
        vocab = (rank_within(distinct, ["column_name"], ["value"], rank_col="id", max_groups=len(cats))
                 .select("column_name", "value", "id").persist())
    else:
        vocab = spark.createDataFrame([], "column_name string, value string, id bigint")
    found = vocabulary_sizes(cells.filter(F.col("kind") == "category"))
    chars = sorted(r["value"] for r in cells.filter(F.col("kind") == "char").select("value").collect())
    if len(chars) > MAX_ALPHABET:
        raise ValueError(f"character vocabulary of {len(chars)} entries exceeds the Unicode range")
    bounds = {r["column_name"]: r for r in cells.filter(F.col("kind") == "bucket").collect()}
    buckets = {}
    for c in spec.of_type(BUCKET):
        r = bounds.get(c.name)
        m = None if r is None else r["max_scaled"]
        if m is not None and m >= MAX_BUCKETS:
            raise ValueError(f"column {c.name!r} holds {m / c.coeff:g}, which is too large for a bucket")
        max_scaled = None if m is None else int(m)
        card = max((max_scaled if max_scaled is not None else -1) + 1, 1)
        buckets[c.name] = BucketBound(c.name, float(c.coeff), max_scaled, card, 0 if r is None else int(r["negatives"]))
    return EncoderState(spec, vocab, {c: found[c][0] if c in found else 0 for c in cats}, "".join(chars), buckets,
                        category_bytes={c: found[c][1] if c in found else 0 for c in cats})


def extend_categories(state: EncoderState, kept: DataFrame) -> EncoderState:
    """The state with the category values of more rows added; no id that it knows moves.

    The values and the unknown id fill 0 to n without a gap, so the new values
    of a column, in code-point order, take n + 1 onwards.
    """
    columns = [c.name for c in state.spec.of_type(CATEGORY)]
    if not columns:
        return state
    known = state.category_vocab.select("column_name", "value", "id")
    new = _category_cells(kept, columns).distinct().join(known, ["column_name", "value"], "left_anti")
    ranked = rank_within(new, ["column_name"], ["value"], rank_col="rank", max_groups=len(columns))
    first = F.create_map(*[x for c in columns for x in (F.lit(c), F.lit(state.category_sizes[c] + 1).cast("long"))])
    ranked = cut_lineage(ranked.select("column_name", "value", (first[F.col("column_name")] + F.col("rank")).alias("id")))
    more = {c: (0, 0, 0) for c in columns} | vocabulary_sizes(ranked)
    return replace(state, category_vocab=known.unionByName(ranked),
                   category_sizes={c: state.category_sizes[c] + more[c][0] for c in columns},
                   category_bytes={c: state.category_bytes[c] + more[c][1] for c in columns},
                   unknown_ids={c: state.unknown_id(c) for c in columns})


def column_bad_flags(df: DataFrame, spec: FeatureSpec) -> dict[str, bool]:
    """Whether each date and bucket column present holds any bad cell (one aggregation)."""
    checks = bad_cell_checks(spec, df.columns)
    if not checks:
        return {}
    row = df.agg(*[F.max(bad.cast("int")).alias(f"b{i}") for i, (_, bad) in enumerate(checks)]).collect()[0]
    return {c: bool(row[f"b{i}"]) for i, (c, _) in enumerate(checks)}


def bad_cells(df: DataFrame, spec: FeatureSpec, keys: list[str]) -> DataFrame:
    """One row per bad cell: keys, column_name, raw_value."""
    checks = bad_cell_checks(spec, df.columns)
    if not checks:
        return df.sparkSession.createDataFrame([], "column_name string, raw_value string").select(
            *[F.lit(None).alias(k) for k in keys], "column_name", "raw_value")
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"),
                               bad.alias("bad")) for c, bad in checks])
    return (df.select(*keys, F.inline(cells))
            .filter(F.col("bad")).drop("bad"))


class BadCellsError(ValueError):
    """Encoding refused because the input holds bad cells; `cells` lists them."""

    def __init__(self, cells: DataFrame):
        super().__init__("input holds cells that cannot be encoded")
        self.cells = cells


def encode(df: DataFrame, state: EncoderState, carry: list[str], on_invalid: str = "row",
           with_label: bool = False, as_array: bool = True, features_col: str = "features",
           absent_col: str | None = None) -> DataFrame:
    """Encode every row of df with fitted state.

    on_invalid decides what a bad date or bucket cell does: 'row' gives that
    cell its fallback (date (20, 1, 1), bucket 0); 'column' gives the whole
    column its fallback on every row when any of its cells is bad, as the
    original tool does; 'error' raises BadCellsError listing the cells.
    Absent columns take fallbacks: date (20, 1, 1), category K, bucket 0,
    chars 0. Where rows come from files with different columns, `absent_col`
    names an array of the columns that each row's file lacks. Output: carry
    columns, `_label` when asked, then the features in layout order, as one
    array or as one column per feature.
    """
    spec = state.spec
    prepare_wide_plans(df.sparkSession)
    if on_invalid not in ("row", "column", "error"):
        raise ValueError(f"on_invalid must be row, column or error, not {on_invalid!r}")
    column_bad: dict[str, bool] = {}
    if on_invalid == "column":
        column_bad = column_bad_flags(df, spec)
    elif on_invalid == "error":
        cells = bad_cells(df, spec, carry)
        if cells.limit(1).count() > 0:
            raise BadCellsError(cells)

    def or_absent(name: str, ids: Column, fallback: Column) -> Column:
        return ids if absent_col is None else F.when(F.array_contains(absent_col, name), fallback).otherwise(ids)

    # Every cell but the category values is encoded before the lookup joins, so that no text travels through them.
    first = [F.col(k) for k in dict.fromkeys([*carry, *([LABEL] if with_label else [])])]
    lookups: list[tuple[str, str, str]] = []
    # Features are built as segments: runs of scalar ids, and one array per text column.
    segments: list[tuple[str, object]] = []

    def scalar(e: Column) -> None:
        if segments and segments[-1][0] == "scalars":
            segments[-1][1].append(e)
        else:
            segments.append(("scalars", [e]))

    for i, c in enumerate(spec.columns):
        name = c.name
        fallback = [F.lit(v).cast("long") for v in state.absent_ids(c)]
        here = name in df.columns and not column_bad.get(name, False)
        if c.encoder_type == CHARS:
            length = int(c.max_length)
            zeros = F.array_repeat(F.lit(0).cast("long"), length)
            if here:
                first.append(or_absent(name, char_ids(name, length, state.alphabet), zeros).alias(f"_c{i}"))
            segments.append(("array", (F.col(f"_c{i}") if here else zeros, length)))
        elif not here:
            for v in fallback:
                scalar(v)
        elif c.encoder_type == CATEGORY:
            value = F.coalesce(F.col(name), F.lit("null"))
            first.append(or_absent(name, value, F.lit(None)).alias(f"_k{i}"))
            lookups.append((name, f"_k{i}", f"_id{i}"))
            scalar(F.coalesce(F.col(f"_id{i}"), fallback[0]).cast("long"))
        elif c.encoder_type in (DATE, BUCKET):
            b = state.buckets.get(name)
            ids = date_ids(name) if c.encoder_type == DATE else [bucket_id(name, b.coeff, b.cardinality)]
            for n, (e, v) in enumerate(zip(ids, fallback)):
                first.append(or_absent(name, e, v).alias(f"_c{i}_{n}"))
                scalar(F.col(f"_c{i}_{n}"))
        else:
            raise ValueError(f"unknown encoder type {c.encoder_type!r} for {name}")

    out = df.select(*first)
    for name, key, found in lookups:
        vocab = (state.category_vocab.filter(F.col("column_name") == name)
                 .select(F.col("value").alias(key), F.col("id").alias(found)))
        if state.category_bytes.get(name, BROADCAST_VOCAB_BYTES + 1) <= BROADCAST_VOCAB_BYTES:
            vocab = F.broadcast(vocab)
        out = out.join(vocab, key, "left").drop(key)

    selected = [F.col(k) for k in carry]
    if with_label:
        selected.append(F.col(LABEL))
    if as_array:
        arrays = [F.array(*v) if kind == "scalars" else v[0] for kind, v in segments]
        features = arrays[0] if len(arrays) == 1 else F.concat(*arrays)
        selected.append(features.alias(features_col))
    else:
        exprs: list[Column] = []
        for kind, v in segments:
            if kind == "scalars":
                exprs += v
            else:
                arr, length = v
                exprs += [F.get(arr, p) for p in range(length)]
        selected += [e.alias(n) for e, n in zip(exprs, spec.feature_names())]
    return out.select(*selected)


def assemble_features(encoded: DataFrame, layout_features: list[str], carry: list[str],
                      label_col: str | None = None, features_col: str = "features") -> DataFrame:
    """Per-feature id columns, in any order, into one array bound to the layout by name."""
    missing = [f for f in layout_features if f not in encoded.columns]
    if missing:
        raise ValueError(f"encoded table lacks features {missing}")
    cols = [F.col(k) for k in carry]
    if label_col:
        cols.append(F.col(label_col).cast("double").alias("label"))
    cols.append(F.array(*[F.col(f).cast("long") for f in layout_features]).alias(features_col))
    return encoded.select(*cols)


def bucket_override(state: EncoderState, column: str, x: float) -> tuple[int, bool]:
    """What-if id and cap flag for setting a bucket column to x; other columns are refused."""
    c = state.spec.column(column) if column in state.spec.input_names else None
    if c is None or c.encoder_type != BUCKET:
        raise ValueError(f"only bucket columns can be overridden, not {column!r}")
    b = state.buckets[column]
    scaled = float(x) * b.coeff
    raw = int(scaled)
    return max(0, min(raw, b.cardinality - 1)), raw > b.cardinality - 1


__all__ = [
    "BucketBound", "EncoderState", "BadCellsError", "fit_encoders", "fit_category_vocab",
    "fit_char_vocab", "fit_bucket_bounds", "encode", "assemble_features", "bad_cells",
    "column_bad_flags", "bucket_override", "fit_alphabet", "date_is_bad", "bucket_is_bad",
]
