"""Named training and prediction jobs over a folder of tables.

Training: validate the spec, set aside bad rows, fit the encoders on all kept
sales rows, hold out the tail in line order, take one seeded fifth of the
rest for validation, train, snapshot, and score the holdout. Everything a
later prediction or a resumed run needs (spec and settings, encoder state,
layout, encoded rows with their side and fold, weights per epoch, history,
snapshots) is written as tables under the run folder. ``score_saved_run``
predicts from such a folder alone. The prediction jobs use the latest finished
run over the same tables and train only when there is none.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurecast.operators.cleaning import LABEL, kept_rows, quarantined_rows
from featurecast.operators.encoding import EncoderState, encode, fit_encoders
from featurecast.operators.gather import score_with_table
from featurecast.operators.model import Weights, check_model_size, collect_weights, score
from featurecast.operators.splits import epoch_batches as epoch_batch_rows, fold_of, holdout_sides, kfold_assign, side_by_date, side_of
from featurecast.operators.training import TrainConfig, TrainingStopped, TrainResult, train_regressor
from featurecast.plans import saved_runs
from featurecast.plans.encoding_jobs import REQUEST_KEYS, REQUESTS, SALES, spec_for
from featurecast.session import new_output_dir
from featurecast.sources.state_store import load_state, load_weights, save_state
from featurecast.sources.tables import read_if_there, read_table
from featurecast.sources.writers import write_csv
from featurecast.spec import FeatureSpec

DRY_RUN_ROWS = 200


@dataclass
class Prepared:
    spec: FeatureSpec
    state: EncoderState
    rows: DataFrame  # line_no, label, features, side, fold (fold null outside train)


def prepare(spark: SparkSession, tables: str, config_id: int, sales: DataFrame | None = None,
            run_dir: str | None = None, check_state: Callable[[EncoderState], None] | None = None) -> Prepared:
    """Check, encode and split the sales rows; a run folder gets the result and the rows set aside.

    `check_state` may refuse the fitted encoders before any row is encoded.
    """
    spec = spec_for(spark, tables, config_id)
    return prepare_rows(sales if sales is not None else read_table(spark, tables, SALES), spec,
                        run_dir or new_output_dir(spark, "prepared"), check_state)


def prepare_rows(sales: DataFrame, spec: FeatureSpec, run_dir: str,
                 check_state: Callable[[EncoderState], None] | None = None) -> Prepared:
    """As `prepare`, for any spec and any rows with a unique line_no."""
    spark = sales.sparkSession
    spec.check(sales.columns)
    quarantined_rows(sales, spec, ["line_no"]).write.mode("overwrite").parquet(f"{run_dir}/quarantine")
    kept = kept_rows(sales, spec)
    state = fit_encoders(kept, spec)
    if check_state:
        check_state(state)
    save_state(state, f"{run_dir}/state")
    # Sides and folds follow from line numbers, so encoded rows are never sorted and the rows are checked once for both.
    lines = spark.read.parquet(_save(kept.select("line_no"), f"{run_dir}/kept_lines"))
    side = side_of(lines, "line_no")
    fold = fold_of(lines.filter(side == "train"), "line_no", k=5, seed=1)
    sided = kept.withColumn("side", side).withColumn("fold", F.when(F.col("side") == "train", fold))
    rows = encode(sided, state, ["line_no", "side", "fold"], with_label=True).withColumnRenamed(LABEL, "label")
    return Prepared(spec, state, spark.read.parquet(_save(rows, f"{run_dir}/rows")))


def load_prepared(spark: SparkSession, run_dir: str) -> Prepared | None:
    """What `prepare` saved in a run folder, or None if it did not finish there."""
    rows = read_if_there(spark, f"{run_dir}/rows")
    if rows is None:
        return None
    state = load_state(spark, f"{run_dir}/state")
    return Prepared(state.spec, state, rows)


def train_config(spec: FeatureSpec, **overrides) -> TrainConfig:
    s = spec.settings
    cfg = TrainConfig(batch_size=s.batch_size, dim_embed=s.dim_embed, dim_hidden=s.dim_hidden, epochs=s.epochs)
    for k, v in overrides.items():
        setattr(cfg, k, v)
    return cfg


@dataclass
class TrainingRun:
    prepared: Prepared
    result: TrainResult
    run_dir: str
    holdout: DataFrame  # line_no, quantity, outcome


def run_training(spark: SparkSession, tables: str, config_id: int, sales: DataFrame | None = None,
                 run_dir: str | None = None, resume: bool = False, stop_after_epoch: int | None = None,
                 until: str | None = None, **overrides) -> TrainingRun:
    """The whole training job; see the module docstring. Returns the scored holdout too.

    `until` leaves out sales after that date. A resumed run goes on with the
    encoders, holdout and folds that it saved, whatever was added to the sales
    table since.
    """
    def check_size(state: EncoderState) -> None:
        cfg = train_config(state.spec, **overrides)
        check_model_size([r[4] for r in state.layout()], cfg.dim_embed, cfg.dim_hidden, cfg.max_model_bytes)

    run_dir = run_dir or new_output_dir(spark, f"train_config{config_id}")
    rows = sales
    if until is not None:
        rows = sales if sales is not None else read_table(spark, tables, SALES)
        rows = rows.filter(side_by_date(F.col("ymd_date"), until) == "before")
    prep = ((load_prepared(spark, run_dir) if resume else None)
            or prepare(spark, tables, config_id, rows, run_dir, check_size))
    run = train_prepared(prep, run_dir, resume, stop_after_epoch, **overrides)
    if sales is None and not overrides:
        saved_runs.record(spark, tables, prep.spec, until, run_dir)
    return run


def train_prepared(prep: Prepared, run_dir: str, resume: bool = False, stop_after_epoch: int | None = None,
                   **overrides) -> TrainingRun:
    """Train on prepared rows and score their holdout; both are saved in the run folder."""
    cfg = train_config(prep.spec, **overrides)
    layout = prep.state.layout()
    fit_rows = prep.rows.filter((F.col("side") == "train") & (F.col("fold") != 0))
    val_rows = prep.rows.filter((F.col("side") == "train") & (F.col("fold") == 0)).select("features", "label")
    result = train_regressor(fit_rows, val_rows, [r[1] for r in layout], [r[4] for r in layout], cfg, run_dir,
                             resume=resume, stop_after_epoch=stop_after_epoch)
    return TrainingRun(prep, result, run_dir, score_holdout(prep, result.weights, run_dir))


def score_holdout(prep: Prepared, weights: Weights, run_dir: str) -> DataFrame:
    """line_no, quantity and outcome of the held-out rows, also written as CSV."""
    holdout = prep.rows.filter(F.col("side") == "holdout").select("line_no", "label", "features")
    scored = score(holdout, weights, ["line_no", "label"]).select("line_no", F.col("label").alias("quantity"), "outcome")
    scored = scored.sparkSession.read.parquet(_save(scored, f"{run_dir}/holdout"))
    write_csv(scored, f"{run_dir}/train_results")
    return scored


def trained_run(spark: SparkSession, tables: str, config_id: int = 2, until: str | None = None) -> str:
    """Folder of the latest finished run of a spec over these tables; trains one if there is none."""
    found = saved_runs.latest(spark, tables, spec_for(spark, tables, config_id), until)
    return found or run_training(spark, tables, config_id, until=until).run_dir


def load_run(spark: SparkSession, run_dir: str, epoch: int | None = None) -> tuple[Prepared, Weights]:
    """The prepared rows, encoders and weights of a finished run; the last epoch unless another is named."""
    prep = load_prepared(spark, run_dir)
    if epoch is None:
        epoch = spark.read.parquet(f"{run_dir}/history").agg(F.max("epoch")).first()[0]
    layout = prep.state.layout()
    return prep, collect_weights(load_weights(spark, f"{run_dir}/weights", epoch), [r[1] for r in layout], [r[4] for r in layout])


def _save(df: DataFrame, path: str) -> str:
    df.write.mode("overwrite").parquet(path)
    return path


def train_quantity_model(spark: SparkSession, tables: str) -> DataFrame:
    """Train on spec 2 and return the scored holdout (line_no, quantity, outcome)."""
    return run_training(spark, tables, 2).holdout


def train_full_catalog_model(spark: SparkSession, tables: str) -> DataFrame:
    """Train on the 46-column spec 1 (size-checked first) and return the scored holdout."""
    return run_training(spark, tables, 1).holdout


def train_dry_run(spark: SparkSession, tables: str) -> DataFrame:
    """The training job on the 200 sales rows with the smallest line numbers."""
    sales = read_table(spark, tables, SALES)
    head = sales.orderBy("line_no").limit(DRY_RUN_ROWS)
    return run_training(spark, tables, 2, sales=head).holdout


def holdout_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """n, mse, mae of the saved model on its holdout, and the holdout's variance."""
    holdout = spark.read.parquet(f"{trained_run(spark, tables)}/holdout")
    e = F.col("outcome") - F.col("quantity")
    return holdout.agg(F.count(F.lit(1)).alias("n"), F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"),
                       F.var_pop("quantity").alias("baseline_mse"))


def training_history(spark: SparkSession, tables: str) -> DataFrame:
    """Per-epoch loss and MAE of the saved model on fitting rows and on the validation fold."""
    return (spark.read.parquet(f"{trained_run(spark, tables)}/history")
            .select(F.col("epoch").cast("int"), "loss", "mae", "val_loss", "val_mae").orderBy("epoch"))


def train_regressor_weights(spark: SparkSession, tables: str) -> DataFrame:
    """The final weights of the spec 2 model, one row per tensor row."""
    run = run_training(spark, tables, 2)
    return load_weights(spark, f"{run.run_dir}/weights", run.prepared.spec.settings.epochs)


def split_holdout(spark: SparkSession, tables: str) -> DataFrame:
    """Kept spec 2 rows in line order: the first n div 10 * 9 train, the rest are held out."""
    spec = spec_for(spark, tables, 2)
    sales = read_table(spark, tables, SALES)
    spec.check(sales.columns)
    return holdout_sides(kept_rows(sales, spec).select("line_no"), "line_no")


def split_kfold(spark: SparkSession, tables: str) -> DataFrame:
    """Training rows of the holdout split in five seeded, shuffled folds."""
    train = split_holdout(spark, tables).filter(F.col("side") == "train").select("line_no")
    return kfold_assign(train, "line_no", k=5, seed=1)


def epoch_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Fitting rows (train, outside fold 0) reshuffled each epoch and cut into batches."""
    spec = spec_for(spark, tables, 2)
    fit = split_kfold(spark, tables).filter(F.col("fold") != 0).select("line_no")
    return epoch_batch_rows(fit, "line_no", spec.settings.epochs, spec.settings.batch_size, seed=1)


def score_encoded(spark: SparkSession, run_dir: str, state: EncoderState, encoded: DataFrame, keys: list[str],
                  epoch: int | None = None) -> DataFrame:
    """Keys and outcome of rows encoded with a run's state, under its weights of an epoch, the last by default."""
    if epoch is None:
        epoch = spark.read.parquet(f"{run_dir}/history").agg(F.max("epoch")).first()[0]
    layout = state.layout()
    return score_with_table(encoded, keys, load_weights(spark, f"{run_dir}/weights", epoch),
                            [r[1] for r in layout], [r[4] for r in layout])


def score_saved_run(spark: SparkSession, run_dir: str, requests: DataFrame, epoch: int | None = None) -> DataFrame:
    """Score every distinct request with a run's saved state and weights; the outcomes are also written as CSV.

    Reads nothing but the run folder and the requests. `epoch` picks a
    snapshot; the default is the last epoch.
    """
    state = load_state(spark, f"{run_dir}/state")
    encoded = encode(requests.dropDuplicates(REQUEST_KEYS), state, REQUEST_KEYS)
    scored = score_encoded(spark, run_dir, state, encoded, REQUEST_KEYS, epoch)
    out = new_output_dir(spark, "pred_results")
    scored = spark.read.parquet(_save(scored, f"{out}/outcomes"))
    write_csv(scored, f"{out}/csv")
    return scored


def predict_quantity(spark: SparkSession, tables: str) -> DataFrame:
    """Score every distinct request with the saved state and final weights of a spec 2 run."""
    return score_saved_run(spark, trained_run(spark, tables), read_table(spark, tables, REQUESTS))


def predict_dry_run(spark: SparkSession, tables: str) -> DataFrame:
    """Prediction on the first 200 requests by arrival (requested_at, nulls last)."""
    requests = read_table(spark, tables, REQUESTS)
    head = requests.orderBy(F.col("requested_at").asc_nulls_last(), "request_id", "revision").limit(DRY_RUN_ROWS)
    return score_saved_run(spark, trained_run(spark, tables), head)


def predict_with_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Score requests with the latest snapshot the training run kept."""
    run_dir = trained_run(spark, tables)
    epoch = spark.read.parquet(f"{run_dir}/snapshots").filter("kept").agg(F.max("epoch")).first()[0]
    if epoch is None:
        raise ValueError("the training run kept no snapshot")
    return score_saved_run(spark, run_dir, read_table(spark, tables, REQUESTS), epoch)


def resume_training_after_stop(spark: SparkSession, tables: str) -> DataFrame:
    """Stop a spec 2 run after its first epoch, resume it from the saved epoch and finish.

    Returns the finished run's history with the epoch each part started from.
    """
    run_dir = new_output_dir(spark, "train_resumed")
    try:
        run_training(spark, tables, 2, run_dir=run_dir, stop_after_epoch=1)
    except TrainingStopped:
        pass
    run = run_training(spark, tables, 2, run_dir=run_dir, resume=True)
    return (spark.read.parquet(f"{run_dir}/history")
            .select(F.col("epoch").cast("int"), "loss", "mae", "val_loss", "val_mae")
            .withColumn("resumed", F.col("epoch") > F.lit(run.result.resumed_from)).orderBy("epoch"))
