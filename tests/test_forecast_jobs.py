"""Late reports, missing columns, grown vocabularies and continued training, against plain Python."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurecast.operators.cleaning import kept_rows
from featurecast.operators.column_impact import errors_without_columns, fallback_ids
from featurecast.operators.encoding import encode, extend_categories, fit_encoders
from featurecast.operators.forecast_error import error_by_week
from featurecast.operators.model import forward, init_weights
from featurecast.plans.encoding_jobs import spec_for
from featurecast.plans.forecast_jobs import best_rates, coming_week, continue_run, grown_weights, tried_rates, with_rates
from featurecast.plans.training_jobs import load_run, run_training
from featurecast.sources.state_store import load_state, save_state


def test_error_as_known_on_each_monday(spark):
    rng = random.Random(9)
    outcomes = [(request, revision, rng.uniform(0, 9)) for request in range(12) for revision in (1, 2)]
    start = dt.datetime(2022, 1, 3, tzinfo=dt.timezone.utc)  # a Monday
    reports = [(n, start + dt.timedelta(hours=rng.choice([0, 24, 168, 5, 700, 901])), rng.randrange(14), rng.choice([1, 2]),
                rng.choice(["3", " 4.5 ", "nan", None, "1e30", "7"])) for n in range(80)]
    found = error_by_week(
        spark.createDataFrame(outcomes, "request_id long, revision int, outcome double"),
        spark.createDataFrame(reports, "report_id long, reported_at timestamp, request_id long, revision int, quantity string"))
    found = {r["known_by"]: tuple(r)[1:] for r in found.collect()}

    outcome = {(request, revision): value for request, revision, value in outcomes}
    counted = sorted((at, n, (request, revision), float(q)) for n, at, request, revision, q in reports
                     if q not in ("nan", None) and (request, revision) in outcome)
    monday, expected = start, {}
    while not expected or monday - dt.timedelta(days=7) <= counted[-1][0]:
        known = {key: actual for at, _, key, actual in counted if at < monday}
        if known:
            pairs = [(actual, outcome[key]) for key, actual in known.items()]
            expected[monday.date()] = (len(pairs), *(sum(x) / len(pairs) for x in zip(*pairs)), sum((o - a) ** 2 for a, o in pairs) / len(pairs))
        monday += dt.timedelta(days=7)
    assert found.keys() == expected.keys() and len(found) > 4
    assert all(found[day] == pytest.approx(expected[day]) for day in expected)


@pytest.fixture(scope="module")
def fitted(spark, tables):
    sales = spark.read.parquet(f"{tables}/daily_item_sales.parquet")
    spec = spec_for(spark, tables, 2)
    return sales, fit_encoders(kept_rows(sales, spec), spec)


def test_missing_columns_cost_what_scoring_without_them_says(spark, fitted):
    sales, state = fitted
    rows = encode(kept_rows(sales, state.spec), state, ["line_no"], with_label=True).withColumnRenamed("_label", "label").limit(300)
    rows = spark.createDataFrame(rows.collect(), rows.schema)
    layout = state.layout()
    weights = init_weights([r[1] for r in layout], [r[4] for r in layout], 4, 6, output_bias=3.0)
    found = {r["column_name"]: r for r in errors_without_columns(rows, weights, state).collect()}
    assert [found[c.name]["position"] for c in state.spec.columns] == [c.position for c in state.spec.columns]
    data = rows.toPandas()
    ids, labels = np.stack(data["features"]), data["label"].to_numpy()
    for column, places in fallback_ids(state).items():
        changed = ids.copy()
        for at, fallback in places:
            changed[:, at] = fallback
        assert found[column]["n"] == 300
        assert found[column]["mse"] == pytest.approx(np.square(forward(weights, ids) - labels).mean())
        assert found[column]["mse_without"] == pytest.approx(np.square(forward(weights, changed) - labels).mean())


def test_rows_of_files_without_a_column_take_its_fallbacks(spark, fitted):
    sales, state = fitted
    some = sales.filter("line_no < 40")
    for absent in (["store_id"], ["ymd_date", "item_name"], []):
        marked = some.withColumn("absent", F.array(*map(F.lit, absent)).cast("array<string>"))
        found = encode(marked, state, ["line_no"], absent_col="absent")
        assert sorted(found.collect()) == sorted(encode(some.drop(*absent), state, ["line_no"]).collect())


def test_new_values_leave_known_ids_in_place(spark, fitted, tmp_path):
    _, state = fitted
    known = {(r["column_name"], r["value"]): r["id"] for r in state.category_vocab.collect()}
    # Made up for the test: two new stores and one new brand, beside known ones.
    store = next(value for column, value in known if column == "store_id")
    new = spark.createDataFrame([("zz", "Br", "Mon"), ("aa", None, "Mon"), (store, "Br", "Mon")], "store_id string, brand_code string, day_of_week string")
    extended = extend_categories(state, new)
    save_state(extended, str(tmp_path / "state"))
    for found in (extended, load_state(spark, str(tmp_path / "state"))):
        ids = {(r["column_name"], r["value"]): r["id"] for r in found.category_vocab.collect()}
        stores, brands = state.category_sizes["store_id"], state.category_sizes["brand_code"]
        added = {("store_id", "aa"): stores + 1, ("store_id", "zz"): stores + 2, ("brand_code", "Br"): brands + 1}
        if ("brand_code", "null") not in known:
            added["brand_code", "null"] = brands + 2
        assert ids == known | added
        assert found.unknown_id("store_id") == stores and found.cardinality(found.spec.column("store_id")) == [stores + 3]
    again = extend_categories(extended, new.limit(1).withColumn("store_id", F.lit("bb")))
    assert again.unknown_id("store_id") == stores and again.category_vocab.filter("value = 'bb'").first()["id"] == stores + 3
    layout = state.layout()
    weights = init_weights([r[1] for r in layout], [r[4] for r in layout], 2, 3)
    at = [r[1] for r in layout].index("store_id")
    table = grown_weights(weights, extended).embed[at]
    assert np.array_equal(table[:stores + 1], weights.embed[at]) and np.array_equal(table[stores + 2], weights.embed[at][stores])


def test_continued_run_is_a_run_of_its_own(spark, tables, tmp_path):
    sales = spark.read.parquet(f"{tables}/daily_item_sales.parquet")
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    run_training(spark, tables, 2, sales=sales.filter("line_no % 2 = 0"), run_dir=first)
    later = sales.filter("line_no % 2 = 1").withColumn("store_id", F.when(F.col("line_no") % 3 == 0, "new").otherwise(F.col("store_id")))
    held_out = continue_run(spark, first, later, second)
    prep, weights = load_run(spark, second)
    assert held_out.count() == prep.rows.filter("side = 'holdout'").count() > 0
    assert held_out.filter("outcome is null or isnan(outcome)").isEmpty()
    assert weights.embed[[r[1] for r in prep.state.layout()].index("store_id")].shape[0] == prep.state.category_sizes["store_id"] + 1


def test_coming_week_follows_each_items_latest_record(spark):
    sales = spark.createDataFrame([
        (1, "a", "2021-12-31", "s1", "Fri"), (2, "a", "2021-12-31 00:00", "s2", "Fri"), (3, "a", "2022-01-01", "s3", "Sat"),
        (4, "a", "2021-9-5", "s4", "Sun"), (5, "b", "2021-02-30", "s5", None), (6, "b", "2021-1-5", "s6", None),
        (7, "c", None, "s7", "Mon"), (8, "c", "2021", None, "Mon"), (9, None, "2021-01-01", "s9", "Fri"), (10, "A", "", "s10", ""),
    ], "line_no long, item_code string, ymd_date string, store_id string, day_of_week string")
    found = coming_week(sales, "2022-01-01").orderBy("item_code", "ymd_date").collect()
    week = [(f"2022-01-0{i + 1}", day) for i, day in enumerate(("Sat", "Sun", "Mon", "Tue", "Wed", "Thu", "Fri"))]
    latest = (("A", 10, "s10"), ("a", 2, "s2"), ("b", 6, "s6"), ("c", 8, None))
    assert [tuple(r) for r in found] == [(line, item, date, store, day) for item, line, store in latest for date, day in week]


def test_tried_rates_and_the_best_of_them(spark, fitted):
    sales, state = fitted
    coeff, at = state.buckets["discount_rate"].coeff, state.spec.feature_names().index("discount_rate")
    texts = [" 0.101 ", "0.105", "0.109", "0", "1", "-0.2", "x", None, "0.101"]
    rates = tried_rates(spark.createDataFrame([(t,) for t in texts], "discount_rate string"), state)
    by_id = {}
    for rate in (0.0, 0.101, 0.105, 0.109):
        by_id.setdefault(min(int(rate * coeff), state.buckets["discount_rate"].cardinality - 1), []).append(rate)
    assert rates == sorted({(rate, i) for i, own in by_id.items() for rate in (min(own), max(own))})

    encoded = encode(sales.filter("line_no < 5"), state, ["line_no"])
    before = {r["line_no"]: r["features"] for r in encoded.collect()}
    changed = with_rates(encoded, state, rates).collect()
    assert len(changed) == len(before) * len(rates)
    assert all(r["features"] == [*before[r["line_no"]][:at], dict(rates)[r["rate"]], *before[r["line_no"]][at + 1:]] for r in changed)

    scored = spark.createDataFrame([(1, 2, 10.0, 0.0, 1.0), (1, 2, 10.0, 0.5, 4.0), (1, 2, 10.0, 0.75, 8.0), (2, 1, 4.0, 0.0, -2.0),
                                    (2, 1, 4.0, 0.5, -2.0)], "request_id long, revision int, price double, rate double, outcome double")
    assert sorted(map(tuple, best_rates(scored).collect())) == [(1, 2, 10.0, 0.5, 4.0, 20.0), (2, 1, 4.0, 0.5, -2.0, -4.0)]
