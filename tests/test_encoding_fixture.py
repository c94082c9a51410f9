"""Fitting and encoding on hand-worked rows, including nulls, dirty targets and unseen values."""

import pytest

from featurecast.operators.cleaning import LABEL, kept_rows, quarantined_rows
from featurecast.operators.encoding import BadCellsError, bucket_override, encode, fit_encoders
from featurecast.spec import FeatureSpec, ColumnSpec

SPEC = FeatureSpec("quantity", (
    ColumnSpec(1, "sold_on", "date"),
    ColumnSpec(2, "store", "label_encoder"),
    ColumnSpec(3, "title", "text_encoder", max_length=3),
    ColumnSpec(4, "rate", "as_label", coeff=100.0),
))
SCHEMA = "row_id long, sold_on string, store string, title string, rate string, quantity string"
ROWS = [
    (1, "2020-03-15", "s2", "abc", "0.29", "3"),
    (2, "1999-12-31", "s10", "ba", "4.35", "1"),
    (3, "2035-01-02", None, "あ😀zq", "-1.5", "2.5"),
    (4, None, "s2", None, None, "0"),
    (5, "2021-06-01", "s9", "xyz", "9.99", None),
    (6, "2021-06-02", "s9", "xyz", "9.99", "nan"),
    (7, "2021-06-03", "s9", "xyz", "9.99", ""),
]


@pytest.fixture(scope="module")
def fitted(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    kept = kept_rows(df, SPEC)
    return df, kept, fit_encoders(kept, SPEC)


def test_state(fitted):
    _, kept, state = fitted
    assert kept.count() == 4
    vocab = {(r["value"], r["id"]) for r in state.category_vocab.collect()}
    assert vocab == {("null", 0), ("s10", 1), ("s2", 2)}
    assert state.alphabet == "abczあ😀"
    assert state.buckets["rate"].cardinality == 435
    assert state.buckets["rate"].negatives == 1
    cards = [r[4] for r in state.layout()]
    assert cards == [31, 13, 32, 4, 8, 8, 8, 435]


def test_encoded_rows(fitted):
    _, kept, state = fitted
    got = {r["row_id"]: list(r["features"]) for r in encode(kept, state, ["row_id"]).collect()}
    assert got == {
        1: [20, 3, 15, 2, 1, 2, 3, 28],
        2: [0, 12, 31, 1, 2, 1, 0, 434],
        3: [30, 1, 2, 0, 5, 6, 4, 0],
        4: [0, 0, 0, 2, 0, 0, 0, 0],
    }


def test_quarantine_covers_the_rest(spark, fitted):
    df, kept, _ = fitted
    q = quarantined_rows(df, SPEC, ["row_id"])
    assert {r["row_id"] for r in q.collect()} == {5, 6, 7}
    assert {r["reason"] for r in q.collect()} == {"invalid_target"}
    assert kept.count() + q.count() == df.count()


def test_apply_to_new_rows(spark, fitted):
    _, _, state = fitted
    new = spark.createDataFrame([(10, "2022-07-04", "s9", "aqz", "9.99"), (11, "2022", None, "", "-2")],
                                "row_id long, sold_on string, store string, title string, rate string")
    got = {r["row_id"]: list(r["features"]) for r in encode(new, state, ["row_id"]).collect()}
    assert got[10] == [22, 7, 4, 3, 1, 0, 4, 434]
    assert got[11] == [22, 0, 0, 0, 0, 0, 0, 0]


def test_absent_columns_take_fallbacks(spark, fitted):
    _, _, state = fitted
    new = spark.createDataFrame([(1,)], "row_id long")
    row = encode(new, state, ["row_id"]).collect()[0]
    assert list(row["features"]) == [20, 1, 1, 3, 0, 0, 0, 0]


def test_bad_cells_by_mode(spark, fitted):
    _, _, state = fitted
    new = spark.createDataFrame([(1, "1.5"), (2, "oops")], "row_id long, rate string")
    by_row = {r["row_id"]: r["features"][-1] for r in encode(new, state, ["row_id"]).collect()}
    assert by_row == {1: 150, 2: 0}
    by_col = {r["row_id"]: r["features"][-1] for r in encode(new, state, ["row_id"], on_invalid="column").collect()}
    assert by_col == {1: 0, 2: 0}
    with pytest.raises(BadCellsError) as err:
        encode(new, state, ["row_id"], on_invalid="error")
    assert [r["raw_value"] for r in err.value.cells.collect()] == ["oops"]


def test_override(fitted):
    _, _, state = fitted
    assert bucket_override(state, "rate", 1.5) == (150, False)
    assert bucket_override(state, "rate", 4.35) == (434, False)
    assert bucket_override(state, "rate", 5) == (434, True)
    with pytest.raises(ValueError):
        bucket_override(state, "store", 1)


def test_encoding_ignores_partitioning(spark, fitted):
    df, _, _ = fitted
    one = fit_encoders(kept_rows(df.repartition(1), SPEC), SPEC)
    many = fit_encoders(kept_rows(df.repartition(5), SPEC), SPEC)
    a = {r["row_id"]: list(r["features"]) for r in encode(kept_rows(df, SPEC), one, ["row_id"]).collect()}
    b = {r["row_id"]: list(r["features"]) for r in encode(kept_rows(df, SPEC), many, ["row_id"]).collect()}
    assert a == b


def test_label_is_trimmed_number(spark):
    df = spark.createDataFrame([(1, " 12 "), (2, "NaN"), (3, "1e400"), (4, "-3")], "row_id long, quantity string")
    spec = FeatureSpec("quantity", ())
    got = {r["row_id"]: r[LABEL] for r in kept_rows(df, spec).collect()}
    assert got == {1: 12.0, 4: -3.0}


def test_row_checks_are_generated_in_methods_that_the_jvm_compiles(spark):
    spark.conf.unset("spark.sql.codegen.hugeMethodLimit")
    kept_rows(spark.createDataFrame([("1",)], f"{SPEC.target} string"), SPEC)
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
