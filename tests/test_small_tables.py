"""Jobs over a folder of small tables made up for the test, against results worked out by hand."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from featurecast.functions.encoders import char_ids
from featurecast.operators import encoding
from featurecast.operators.cleaning import kept_rows
from featurecast.plans import encoding_jobs, export_jobs, training_jobs
from featurecast.plans.forecast_jobs import forecast_error_by_revision, tune_model_settings

EXPORT = {
    "a/x.csv": ["store_id,quantity,wish_count,ymd_date", 's1,3,,2020-06-30', '"s,2", 4 ,7,2020-7-1', "", "s3,NA", "s4,5,6,2019-01-01,9"],
    "y.tsv": ["quantity\titem_name\tymd_date", "8\tcup\t2021-01-01"],
}


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    """Sales, requests, export files and two equal specs: a store, a discount in tenths, two characters of a name."""
    folder = tmp_path_factory.mktemp("small")
    sales = [("s1", "0.1", "abz"), ("s2", "0.3", "b"), (None, "", "ba"), ("s1", "oops", "zz")]
    sales = [(n, f"{n % 7 + 1}", *sales[n % 4]) for n in range(80)]
    at = dt.datetime(2022, 1, 1)
    requests = [(1, 1, at, None, "s2", "0.2", "abz"), (2, 1, at, "5", "new", "0.95", "q"), (2, 1, at, "5", "new", "0.95", "q"),
                (2, 2, at, " 7 ", "new", "-0.1", "ab"), (3, 1, None, "nan", None, "oops", None)]
    columns = [(c, n, name, kind, coeff, length) for c in (1, 2) for n, name, kind, coeff, length in (
        (1, "store_id", "label_encoder", None, None), (2, "discount_rate", "as_label", 10.0, None), (3, "item_name", "text_encoder", None, 2))]
    configs = [(c, f"spec{c}", "quantity", "int", "tab", 8, 2, 3, 2, None) for c in (1, 2)]
    lines = [(n, name, place, line) for n, (name, place, line) in enumerate((f, i, x) for f, own in EXPORT.items() for i, x in enumerate(own))]
    for name, rows, schema in (
            ("daily_item_sales", sales, "line_no long, quantity string, store_id string, discount_rate string, item_name string"),
            ("forecast_requests", requests, "request_id long, revision int, requested_at timestamp, quantity string, store_id string, "
                                            "discount_rate string, item_name string"),
            ("config_columns", columns, "config_id int, position int, column_name string, encoder_type string, coeff double, max_length int"),
            ("run_configs", configs, "config_id int, config_name string, target_column string, target_type string, delimiter string, "
                                     "batch_size int, dim_embed int, dim_hidden int, epochs int, output_dir_name string"),
            ("export_lines", lines, "line_id long, file_name string, line_no long, line string")):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_scans(spark, small):
    columns = dict(zip(export_jobs.EXPORT_COLUMNS, range(2, 20)))
    head = {(r[0], r[1]): r for r in export_jobs.scan_head(spark, small, n=2).collect()}
    assert head.keys() == {("a/x.csv", 1), ("a/x.csv", 2), ("y.tsv", 1)}
    second = head["a/x.csv", 2]
    assert (second[columns["store_id"]], second[columns["quantity"]], second[columns["item_name"]]) == ("s,2", " 4 ", None)

    found = {(r["file_name"], r["line_no"]): (r["features"], r["target"]) for r in export_jobs.scan_features_labels(spark, small).collect()}
    assert found == {("a/x.csv", 1): (["s1", None, "2020-06-30"], "3"), ("a/x.csv", 2): (["s,2", "7", "2020-7-1"], " 4 "),
                     ("a/x.csv", 4): (["s3", None, None], None), ("y.tsv", 1): (["cup", "2021-01-01"], "8")}

    kept = export_jobs.scan_ignore_columns(spark, small)
    assert "wish_count" not in kept.columns and "final_pr_rate" not in kept.columns
    assert rows(kept.select("file_name", "line_no", "quantity")) == [
        ("a/x.csv", 1, 3.0), ("a/x.csv", 2, 4.0), ("a/x.csv", 4, None), ("y.tsv", 1, 8.0)]

    sides = export_jobs.split_export_by_date(spark, small)
    assert rows(sides) == [("a/x.csv", 1, "before"), ("a/x.csv", 2, "after"), ("a/x.csv", 4, "before"), ("y.tsv", 1, "after")]


def test_selected_and_assembled_columns(spark, small):
    found = encoding_jobs.select_configured(spark, small)
    assert sorted(found.columns) == ["discount_rate", "item_name", "quantity", "request_id", "revision", "store_id"] and found.count() == 5
    # Ids: stores null, s1, s2 are 0, 1, 2; characters a and b are 1 and 2.
    assembled = {r["line_no"]: (r["label"], r["features"]) for r in encoding_jobs.assemble_features(spark, small).collect()}
    assert {n: assembled[n] for n in (0, 1, 2)} == {0: (1.0, [1, 1, 1, 2]), 1: (2.0, [2, 3, 2, 0]), 2: (3.0, [0, 0, 2, 1])}
    assert len(assembled) == 60 and 3 not in assembled


def test_jobs_on_one_trained_run(spark, small):
    history = training_jobs.training_history(spark, small).collect()
    assert [r["epoch"] for r in history] == [1, 2] and all(r["val_mae"] ** 2 <= r["val_loss"] for r in history)
    [metrics] = training_jobs.holdout_metrics(spark, small).collect()
    # 60 kept rows: the last 6 are held out.
    held_out = [n % 7 + 1 for n in range(80) if n % 4 != 3][-6:]
    mean = sum(held_out) / 6
    assert metrics["n"] == 6 and metrics["baseline_mse"] == pytest.approx(sum((x - mean) ** 2 for x in held_out) / 6)
    outcomes = {(r[0], r[1]): r[2] for r in training_jobs.predict_dry_run(spark, small).collect()}
    assert outcomes.keys() == {(1, 1), (2, 1), (2, 2), (3, 1)}
    assert outcomes == pytest.approx({(r[0], r[1]): r[2] for r in training_jobs.predict_with_snapshot(spark, small).collect()})

    by_revision = {r["revision"]: r for r in forecast_error_by_revision(spark, small).collect()}
    assert {k: (r["n"], r["mean_actual"], r["baseline_mse"]) for k, r in by_revision.items()} == {1: (1, 5.0, 0.0), 2: (1, 7.0, 0.0)}
    assert by_revision[2]["mse"] == pytest.approx((outcomes[2, 2] - 7) ** 2)


def test_best_settings_are_chosen(spark, small):
    runs = tune_model_settings(spark, small, dim_embed=(2,), dim_hidden=(1, 3)).collect()
    [best] = [r for r in runs if r["chosen"]]
    assert len(runs) == 2 and best["val_loss"] == min(r["val_loss"] for r in runs)
    assert [r["n_params"] for r in sorted(runs, key=lambda r: r["dim_hidden"])] == [43, 63]


def test_characters_are_found_beyond_the_rows_read_first(spark, small, monkeypatch):
    monkeypatch.setattr(encoding, "ROWS_FOR_CHARS", 1)
    fitted = encoding_jobs.fit_on_sales(spark, small, 1)
    kept = kept_rows(fitted.sales, fitted.spec).withColumn("item_name", F.char(F.col("line_no") % 20 + 97))
    letters = "".join(chr(n + 97) for n in range(20) if n % 4 != 3)
    assert encoding.fit_encoders(kept, fitted.spec).alphabet == letters
    # Known characters make no cells.
    cells = encoding.fit_cells(kept, fitted.spec, letters[1:]).filter("kind = 'char'")
    assert [r["value"] for r in cells.collect()] == [letters[0]]


def test_fitting_makes_no_row_for_every_cell(spark, small, monkeypatch, capsys):
    monkeypatch.setattr(encoding, "VALUES_HELD", 1)
    fitted = encoding_jobs.fit_on_sales(spark, small, 1)
    kept = kept_rows(fitted.sales, fitted.spec)
    cells = encoding.fit_cells(kept, fitted.spec)
    cells.explain()
    assert "Generate" not in capsys.readouterr().out
    stores = {r["value"] for r in cells.filter("column_name = 'store_id'").collect()}
    assert stores == {r[0] or "null" for r in kept.select("store_id").collect()}


def test_characters_are_looked_up_without_a_function_per_character(spark, capsys):
    cells = spark.createDataFrame([("b\U0001F600a?",), ("\0b",), ("abcabc",), ("",), (None,)], "cell string")
    ids = cells.select(char_ids("cell", 4, "\0 ab\U0001F600").alias("ids"))
    assert [r["ids"] for r in ids.collect()] == [[4, 5, 3, 0], [1, 4, 0, 0], [3, 4, 0, 3], [0] * 4, [0] * 4]
    ids.explain()
    assert "lambda" not in capsys.readouterr().out
