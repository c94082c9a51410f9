"""Named jobs on trained models: keeping them up to date, choosing and checking them.

All start from a saved run of ``training_jobs`` and train one only where none is
saved yet.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurecast.functions.cells import read_number, read_target
from featurecast.operators.cleaning import LABEL, kept_rows
from featurecast.operators.column_impact import errors_without_columns
from featurecast.operators.encoding import EncoderState, encode, extend_categories
from featurecast.operators.forecast_error import error_by_week, error_summary
from featurecast.operators.model import Weights, model_size, score
from featurecast.operators.records import latest_revisions
from featurecast.operators.splits import side_by_date, side_of
from featurecast.operators.training import train_regressor
from featurecast.plans.encoding_jobs import REQUEST_KEYS, REQUESTS, SALES, spec_for
from featurecast.plans.training_jobs import (
    Prepared,
    load_run,
    predict_quantity,
    prepare,
    score_encoded,
    score_holdout,
    train_config,
    train_prepared,
    trained_run,
)
from featurecast.session import new_output_dir
from featurecast.sources.state_store import load_state, save_state
from featurecast.sources.tables import read_table
from featurecast.sources.writers import write_csv

LAST_KNOWN_DAY = "2020-12-31"


def grown_weights(weights: Weights, state: EncoderState) -> Weights:
    """The weights with rows for the ids that an extended state adds; a new value starts as an unknown one."""
    tables = []
    for table, (_, _, column, _, size) in zip(weights.embed, state.layout()):
        more = size - len(table)
        unknown = table[state.unknown_id(column)] if more else table[0]
        tables.append(np.concatenate([table, np.repeat(unknown[None], more, axis=0)]))
    return replace(weights, embed=tables)


def continue_run(spark: SparkSession, run_dir: str, sales: DataFrame, new_dir: str) -> DataFrame:
    """Train a saved run further on more sales, of which the last tenth is held out, and save it as a new run.

    Category values that the run does not know get ids of their own; all other
    encoders stay as they are. Returns line_no, quantity, features and outcome
    of the held-out rows.
    """
    old, weights = load_run(spark, run_dir)
    kept = kept_rows(sales, old.spec)
    kept.select("line_no").write.parquet(f"{new_dir}/kept_lines")
    sided = kept.withColumn("side", side_of(spark.read.parquet(f"{new_dir}/kept_lines"), "line_no"))
    state = extend_categories(old.state, kept)
    save_state(state, f"{new_dir}/state")
    rows = encode(sided, state, ["line_no", "side"], with_label=True).withColumnRenamed(LABEL, "label")
    rows.withColumn("fold", F.lit(None).cast("int")).write.parquet(f"{new_dir}/rows")
    rows = spark.read.parquet(f"{new_dir}/rows")
    layout = state.layout()
    result = train_regressor(rows.filter("side = 'train'"), rows.select("features", "label").limit(0), [r[1] for r in layout],
                             [r[4] for r in layout], train_config(old.spec), new_dir, start_from=grown_weights(weights, state))
    scored = score_holdout(Prepared(old.spec, state, rows), result.weights, new_dir)
    return scored.join(rows.select("line_no", "features"), "line_no")


def continue_training_on_new_sales(spark: SparkSession, tables: str, until: str = LAST_KNOWN_DAY) -> DataFrame:
    """Continue the model of the sales up to a date on the later ones; new stores and brands get new ids."""
    run_dir = trained_run(spark, tables, until=until)
    sales = read_table(spark, tables, SALES).filter(side_by_date(F.col("ymd_date"), until) == "after")
    held_out = continue_run(spark, run_dir, sales, new_output_dir(spark, "train_continued"))
    names = spec_for(spark, tables, 2).feature_names()
    return held_out.select("line_no", "quantity", *[F.get("features", names.index(c)).alias(f"{c}_id")
                                                    for c in ("store_id", "brand_code")], "outcome")


def backtest_forecast_by_month(spark: SparkSession, tables: str, until: str = LAST_KNOWN_DAY) -> DataFrame:
    """Error by month of a model that has seen no sales after a date, beside that of the mean quantity until then."""
    run_dir = trained_run(spark, tables, until=until)
    prep, weights = load_run(spark, run_dir)
    mean = prep.rows.agg(F.avg("label")).first()[0]
    later = read_table(spark, tables, SALES).filter(side_by_date(F.col("ymd_date"), until) == "after")
    later = later.withColumn(LABEL, read_target(prep.spec.target)).filter(F.col(LABEL).isNotNull())
    encoded = encode(later, prep.state, ["line_no"], with_label=True).select(
        "line_no", F.col(LABEL).alias("quantity"), F.get("features", 0).alias("year_id"), F.get("features", 1).alias("month_id"), "features")
    out = new_output_dir(spark, "backtest")
    score(encoded, weights, ["line_no", "quantity", "year_id", "month_id"]).write.parquet(f"{out}/rows")
    scored = spark.read.parquet(f"{out}/rows")
    write_csv(scored.select("line_no", "quantity", "outcome"), f"{out}/csv")
    error, from_mean = F.col("outcome") - F.col("quantity"), F.col("quantity") - F.lit(mean)
    return scored.groupBy("year_id", "month_id").agg(
        F.count("*").alias("n"), F.avg(error * error).alias("mse"), F.avg(F.abs(error)).alias("mae"),
        F.avg(from_mean * from_mean).alias("baseline_mse"))


def missing_column_impact(spark: SparkSession, tables: str) -> DataFrame:
    """How much the saved model's holdout error grows when each input column is missing."""
    prep, weights = load_run(spark, trained_run(spark, tables))
    return errors_without_columns(prep.rows.filter("side = 'holdout'"), weights, prep.state)


def tune_model_settings(spark: SparkSession, tables: str, dim_embed: tuple[int, ...] = (8, 16),
                        dim_hidden: tuple[int, ...] = (16, 32)) -> DataFrame:
    """Train every pair of sizes on the same encoded rows, compare them on fold 0 and save the best run.

    The chosen run's folder has its state with the settings it was trained with,
    weights and scored holdout; the holdout takes no part in the choice.
    """
    out = new_output_dir(spark, "tuned")
    prep = prepare(spark, tables, 2, run_dir=out)
    layout = prep.state.layout()
    n_val = prep.rows.filter("fold = 0").count()
    runs = []
    for embed in dim_embed:
        for hidden in dim_hidden:
            run = train_prepared(prep, f"{out}/embed{embed}_hidden{hidden}", dim_embed=embed, dim_hidden=hidden)
            _, _, _, val_loss, val_mae = run.result.history[-1]
            runs.append((embed, hidden, model_size([r[4] for r in layout], embed, hidden)[0], n_val, val_loss, val_mae, run.run_dir))
    best = min(runs, key=lambda r: (r[4], r[2]))
    settings = replace(prep.spec.settings, dim_embed=best[0], dim_hidden=best[1])
    save_state(replace(prep.state, spec=replace(prep.spec, settings=settings)), f"{best[-1]}/state")
    rows = [(*run[:-1], run is best, run[-1]) for run in runs]
    schema = ("dim_embed int, dim_hidden int, n_params long, n_val long, val_loss double, val_mae double, chosen boolean, run_dir string")
    spark.createDataFrame(rows, schema).write.parquet(f"{out}/comparison")
    return spark.read.parquet(f"{out}/comparison").drop("run_dir")


def forecast_error_by_revision(spark: SparkSession, tables: str) -> DataFrame:
    """Error of the scored requests against the quantities filled in later, per revision number."""
    requests = read_table(spark, tables, REQUESTS).withColumn("actual", read_target("quantity")).filter("actual is not null")
    actuals = requests.groupBy(*REQUEST_KEYS).agg(F.max("actual").alias("actual"))
    return error_summary(predict_quantity(spark, tables).join(actuals, REQUEST_KEYS), "revision")


def forecast_error_over_time(spark: SparkSession, tables: str) -> DataFrame:
    """Error of the scored requests as it was known on each Monday, with the reports that had arrived by then."""
    return error_by_week(predict_quantity(spark, tables), read_table(spark, tables, "request_actuals"))


def coming_week(sales: DataFrame, first_day: str) -> DataFrame:
    """One row per item and day of the week from ``first_day``, otherwise like the item's latest sales record.

    The latest record has the latest ymd_date before that day, ties to the highest
    line_no; records without such a date come last. Records without item_code
    belong to no item.
    """
    text, first = F.substring_index("ymd_date", " ", 1), F.lit(first_day).cast("date")
    day = F.when(text.rlike("^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), text.try_cast("date"))
    latest = F.max_by(F.struct(*[c for c in sales.columns if c != "item_code"]), F.struct(F.when(day < first, day), "line_no"))
    days = F.explode(F.sequence(first, F.date_add(first, 6)))
    return (sales.filter("item_code is not null").groupBy("item_code").agg(latest.alias("latest"))
            .select("item_code", "latest.*", days.alias("forecast_day"))
            .withColumns({"ymd_date": F.date_format("forecast_day", "yyyy-MM-dd"), "day_of_week": F.date_format("forecast_day", "E")})
            .select(*sales.columns))


def forecast_coming_week(spark: SparkSession, tables: str, first_day: str = "2022-01-01") -> DataFrame:
    """Forecast every known item for each day of the week after the sales history ends, with the saved run."""
    run_dir = trained_run(spark, tables)
    state, out = load_state(spark, f"{run_dir}/state"), new_output_dir(spark, "coming_week")
    sales = read_table(spark, tables, SALES)
    used = [c for c in sales.columns if c in {"line_no", "item_code", "ymd_date", "store_id", "day_of_week", *state.spec.input_names}]
    coming_week(sales.select(*used), first_day).write.parquet(f"{out}/requests")
    keys = ["item_code", "ymd_date", "store_id", "day_of_week"]
    encoded = encode(spark.read.parquet(f"{out}/requests"), state, keys)
    score_encoded(spark, run_dir, state, encoded, keys).write.parquet(f"{out}/outcomes")
    scored = spark.read.parquet(f"{out}/outcomes")
    write_csv(scored.select("item_code", "ymd_date", "outcome"), f"{out}/csv")
    return scored


def tried_rates(sales: DataFrame, state: EncoderState) -> list[tuple[float, int]]:
    """Discount rates from 0 to below 1 in the sales records, each with its feature id.

    The model cannot tell rates with one id apart, so revenue is highest at the
    lowest of them, or at the highest if the outcome is negative. Only these two are
    kept, which bounds the list by the number of ids.
    """
    bucket = state.buckets["discount_rate"]
    rates = sales.select(read_number("discount_rate").alias("rate")).filter("rate >= 0 and rate < 1")
    ids = F.least(F.floor(F.col("rate") * bucket.coeff), F.lit(bucket.cardinality - 1)).cast("long")
    ends = rates.groupBy(ids.alias("id")).agg(F.min("rate").alias("low"), F.max("rate").alias("high")).collect()
    return sorted({(abs(rate), r["id"]) for r in ends for rate in (r["low"], r["high"])})


def with_rates(encoded: DataFrame, state: EncoderState, rates: list[tuple[float, int]]) -> DataFrame:
    """Every encoded row once per rate, with that rate's feature id."""
    at = state.spec.feature_names().index("discount_rate")
    options = F.array(*[F.struct(F.lit(rate).alias("rate"), F.lit(i).cast("long").alias("id")) for rate, i in rates])
    return (encoded.withColumn("option", F.explode(options.cast("array<struct<rate:double,id:long>>")))
            .withColumn("features", F.transform("features", lambda v, i: F.when(i == at, F.col("option.id")).otherwise(v)))
            .withColumn("rate", F.col("option.rate")).drop("option"))


def best_rates(scored: DataFrame) -> DataFrame:
    """The rate of highest revenue for each request, ties to the lowest rate."""
    revenue = F.col("price") * (1 - F.col("rate")) * F.col("outcome")
    best = F.max_by(F.struct("rate", "outcome", "revenue"), F.struct("revenue", -F.col("rate")))
    return (scored.withColumn("revenue", revenue).groupBy("request_id", "revision", "price").agg(best.alias("best"))
            .select("request_id", "revision", "price", "best.*"))


def recommend_discount(spark: SparkSession, tables: str) -> DataFrame:
    """For each current request with a price, the tried discount rate that promises the most revenue."""
    run_dir = trained_run(spark, tables)
    state = load_state(spark, f"{run_dir}/state")
    rates = tried_rates(kept_rows(read_table(spark, tables, SALES), state.spec), state)
    requests = latest_revisions(read_table(spark, tables, REQUESTS)).withColumn("price", read_target("original_price"))
    keys = [*REQUEST_KEYS, "price"]
    encoded = with_rates(encode(requests.filter("price > 0"), state, keys), state, rates)
    return best_rates(score_encoded(spark, run_dir, state, encoded, [*keys, "rate"]))
