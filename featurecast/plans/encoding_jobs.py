"""Named jobs that fit encoders on the sales history and encode tables with them.

Every job takes a SparkSession and the folder holding the input tables
(``daily_item_sales``, ``forecast_requests``, ``config_columns``,
``run_configs``) and returns a DataFrame. Jobs that must leave files behind
(quarantine, state) write them under a fresh folder of the session's
checkpoint root. Specs are validated against the data's header before any
data is read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurecast.operators.cleaning import (
    LABEL,
    drop_invalid_target as drop_invalid_target_rows,
    kept_rows,
    quarantined_rows,
    select_configured as select_configured_columns,
)
from featurecast.operators.encoding import (
    EncoderState,
    assemble_features as assemble_by_name,
    bad_cells,
    bucket_override,
    encode,
    fit_encoders,
)
from featurecast.operators.splits import side_by_date
from featurecast.functions.cells import read_target
from featurecast.functions.encoders import bucket_capped, bucket_id, date_ids
from featurecast.session import new_output_dir
from featurecast.sources.state_store import load_state, save_state, state_entries
from featurecast.sources.tables import read_table
from featurecast.spec import FeatureSpec, load_spec

SALES = "daily_item_sales"
REQUESTS = "forecast_requests"
REQUEST_KEYS = ["request_id", "revision"]


@dataclass
class Fitted:
    spec: FeatureSpec
    sales: DataFrame
    state: EncoderState


def spec_for(spark: SparkSession, tables: str, config_id: int) -> FeatureSpec:
    return load_spec(read_table(spark, tables, "config_columns", balance=False),
                     read_table(spark, tables, "run_configs", balance=False), config_id)


def fit_on_sales(spark: SparkSession, tables: str, config_id: int, sales: DataFrame | None = None,
                 quarantine_to: str | None = None) -> Fitted:
    """Validate the spec against the sales header, set aside bad rows, fit on kept rows."""
    spec = spec_for(spark, tables, config_id)
    sales = sales if sales is not None else read_table(spark, tables, SALES)
    spec.check(sales.columns)
    if quarantine_to:
        quarantined_rows(sales, spec, ["line_no"]).write.mode("overwrite").parquet(quarantine_to)
    state = fit_encoders(kept_rows(sales, spec), spec)
    return Fitted(spec, sales, state)


def _encode_kept(spark: SparkSession, tables: str, config_id: int) -> DataFrame:
    out = new_output_dir(spark, f"encode_config{config_id}")
    fitted = fit_on_sales(spark, tables, config_id, quarantine_to=f"{out}/quarantine")
    encoded = encode(kept_rows(fitted.sales, fitted.spec), fitted.state, ["line_no"], with_label=True)
    return encoded.select("line_no", F.col(LABEL).alias("quantity"), "features")


def encode_table(spark: SparkSession, tables: str) -> DataFrame:
    """Fit spec 2 on kept sales rows and encode each as (line_no, quantity, 16 feature ids)."""
    return _encode_kept(spark, tables, 2)


def encode_full_spec(spark: SparkSession, tables: str) -> DataFrame:
    """Fit the 46-column spec 1 and encode kept sales rows into 129 feature ids."""
    return _encode_kept(spark, tables, 1)


def select_configured(spark: SparkSession, tables: str) -> DataFrame:
    """Requests pruned to request_id, revision, the target and spec 1's present columns."""
    spec = spec_for(spark, tables, 1)
    return select_configured_columns(read_table(spark, tables, REQUESTS), spec, carry=REQUEST_KEYS)


def drop_invalid_target(spark: SparkSession, tables: str) -> DataFrame:
    """Sales rows whose quantity is not null, not '' and does not start with 'nan'."""
    sales = read_table(spark, tables, SALES)
    return drop_invalid_target_rows(sales, "quantity").select("line_no", "quantity")


def split_by_date(spark: SparkSession, tables: str) -> DataFrame:
    """Each sales row labelled before or after 2020-06-30 by text comparison."""
    sales = read_table(spark, tables, SALES)
    return sales.select("line_no", side_by_date(F.col("ymd_date"), "2020-06-30").alias("side"))


def assemble_features(spark: SparkSession, tables: str) -> DataFrame:
    """Per-feature id columns (arriving in any order) assembled into the layout-ordered array."""
    fitted = fit_on_sales(spark, tables, 2)
    wide = encode(kept_rows(fitted.sales, fitted.spec), fitted.state, ["line_no"], with_label=True,
                  as_array=False)
    names = fitted.spec.feature_names()
    shuffled = wide.select("line_no", LABEL, *reversed(names))
    return assemble_by_name(shuffled, names, ["line_no"], label_col=LABEL)


def _requests_encoded(spark: SparkSession, tables: str, columns: list[str]) -> tuple[DataFrame, Fitted]:
    fitted = fit_on_sales(spark, tables, 2)
    requests = read_table(spark, tables, REQUESTS)
    sub = fitted.state.restrict(columns)
    return encode(requests, sub, REQUEST_KEYS, as_array=False), fitted


def encode_category(spark: SparkSession, tables: str) -> DataFrame:
    """Store and brand codes of requests as ids of the vocabulary fitted on sales."""
    enc, _ = _requests_encoded(spark, tables, ["store_id", "brand_code"])
    return enc.select(*REQUEST_KEYS, F.col("store_id").alias("store_id_id"),
                      F.col("brand_code").alias("brand_code_id"))


def encode_date(spark: SparkSession, tables: str) -> DataFrame:
    """Request dates as (year, month, day) ids; bad dates take the fallback (20, 1, 1)."""
    requests = read_table(spark, tables, REQUESTS)
    y, m, d = date_ids("ymd_date")
    return requests.select(*REQUEST_KEYS, y.alias("year_id"), m.alias("month_id"), d.alias("day_id"))


def encode_bucket(spark: SparkSession, tables: str) -> DataFrame:
    """Discount and review-rate cells of requests as bucket ids bounded by the fitted range."""
    fitted = fit_on_sales(spark, tables, 2)
    b1 = fitted.state.buckets["discount_rate"]
    b2 = fitted.state.buckets["store_review_rate"]
    requests = read_table(spark, tables, REQUESTS)
    return requests.select(
        *REQUEST_KEYS,
        bucket_id("discount_rate", b1.coeff, b1.cardinality).alias("discount_rate_id"),
        bucket_id("store_review_rate", b2.coeff, b2.cardinality).alias("store_review_rate_id"),
        (bucket_capped("discount_rate", b1.coeff, b1.cardinality)
         | bucket_capped("store_review_rate", b2.coeff, b2.cardinality)).alias("capped"))


def encode_chars(spark: SparkSession, tables: str) -> DataFrame:
    """The first 8 characters of request item names as ids of the fitted alphabet."""
    enc, fitted = _requests_encoded(spark, tables, ["item_name"])
    names = fitted.spec.column("item_name").outputs()
    return enc.select(*REQUEST_KEYS, F.array(*names).alias("item_name_ids"))


def fill_missing_features(spark: SparkSession, tables: str) -> DataFrame:
    """Requests encoded with the full spec 1; absent columns and bad cells take fallbacks."""
    fitted = fit_on_sales(spark, tables, 1)
    return encode(read_table(spark, tables, REQUESTS), fitted.state, REQUEST_KEYS)


def override_feature(spark: SparkSession, tables: str, column: str = "discount_rate",
                     x: float = 0.75) -> DataFrame:
    """What-if: every request's discount_rate feature set to x (capped), with the cap flag."""
    fitted = fit_on_sales(spark, tables, 2)
    new_id, over = bucket_override(fitted.state, column, x)
    requests = read_table(spark, tables, REQUESTS)
    return requests.select(*REQUEST_KEYS, F.lit(new_id).cast("long").alias(f"{column}_id"),
                           F.lit(over).alias("over"))


def apply_saved_encoders(spark: SparkSession, tables: str) -> DataFrame:
    """Every request encoded with spec 2 state; no target needed, bad cells fall back per row."""
    fitted = fit_on_sales(spark, tables, 2)
    return encode(read_table(spark, tables, REQUESTS), fitted.state, REQUEST_KEYS)


def apply_encoders_column_mode(spark: SparkSession, tables: str) -> DataFrame:
    """As apply_saved_encoders, but one bad cell resets its whole column to the fallback."""
    fitted = fit_on_sales(spark, tables, 2)
    return encode(read_table(spark, tables, REQUESTS), fitted.state, REQUEST_KEYS, on_invalid="column")


def apply_encoders_strict(spark: SparkSession, tables: str) -> DataFrame:
    """Bad cells of the requests, one row each; encoded rows are written only when there are none."""
    spec = spec_for(spark, tables, 2)
    requests = read_table(spark, tables, REQUESTS)
    cells = bad_cells(requests, spec, REQUEST_KEYS)
    if cells.limit(1).count() == 0:
        fitted = fit_on_sales(spark, tables, 2)
        out = new_output_dir(spark, "encoded_requests")
        encode(requests, fitted.state, REQUEST_KEYS, on_invalid="error").write.parquet(out)
    return cells


def fit_category_vocab(spark: SparkSession, tables: str) -> DataFrame:
    """The id vocabulary of each category column of spec 2."""
    return fit_on_sales(spark, tables, 2).state.category_vocab


def fit_char_vocab(spark: SparkSession, tables: str) -> DataFrame:
    """The shared character vocabulary of spec 1's text columns."""
    fitted = fit_on_sales(spark, tables, 1)
    return fitted.state.char_vocab_df(spark)


def fit_bucket_bounds(spark: SparkSession, tables: str) -> DataFrame:
    """Cardinality and negative count of each bucket column of spec 1."""
    return fit_on_sales(spark, tables, 1).state.bucket_df(spark)


def feature_layout(spark: SparkSession, tables: str) -> DataFrame:
    """The 16 ordered features of spec 2 with their cardinalities."""
    return fit_on_sales(spark, tables, 2).state.layout_df(spark)


def fit_before_transform_after(spark: SparkSession, tables: str, threshold: str = "2020-12-31") -> DataFrame:
    """Fit spec 2 on kept sales up to the threshold date; encode later rows with that state only."""
    sales = read_table(spark, tables, SALES)
    side = side_by_date(F.col("ymd_date"), threshold)
    fitted = fit_on_sales(spark, tables, 2, sales=sales.filter(side == "before"))
    after = sales.filter(side == "after").withColumn(LABEL, read_target("quantity")).filter(
        F.col(LABEL).isNotNull())
    enc = encode(after, fitted.state, ["line_no"], with_label=True)
    return enc.select("line_no", F.col(LABEL).alias("quantity"), "features")


def quarantine_bad_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Sales rows set aside before fitting spec 2, with reason and faulty column; also written."""
    spec = spec_for(spark, tables, 2)
    sales = read_table(spark, tables, SALES)
    spec.check(sales.columns)
    out = new_output_dir(spark, "quarantine")
    quarantined_rows(sales, spec, ["line_no"]).write.parquet(out)
    return spark.read.parquet(out)


def encoder_state_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """Fit spec 2, save the state as tables and load it back in a new session."""
    fitted = fit_on_sales(spark, tables, 2)
    path = new_output_dir(spark, "encoder_state")
    save_state(fitted.state, path)
    fresh = spark.newSession()
    loaded = load_state(fresh, path)
    return state_entries(loaded)


def model_size_check(spark: SparkSession, tables: str, limit_bytes: int = 536_870_912) -> DataFrame:
    """Weights a model of spec 1 and of spec 2 would hold, and whether each fits the limit."""
    from featurecast.operators.model import model_size

    rows = []
    for config_id in (1, 2):
        fitted = fit_on_sales(spark, tables, config_id)
        s = fitted.spec.settings
        cards = [r[4] for r in fitted.state.layout()]
        n_params, nbytes = model_size(cards, s.dim_embed, s.dim_hidden)
        rows.append((config_id, len(cards), sum(cards), n_params, nbytes, nbytes <= limit_bytes))
    return spark.createDataFrame(rows, "config_id int, n_features bigint, n_embedding_rows bigint, "
                                       "n_params bigint, bytes bigint, fits boolean")


def validate_spec(spark: SparkSession, tables: str) -> DataFrame:
    """Every problem of every spec against the sales header; valid specs give no rows."""
    from featurecast.spec import spec_problems

    sales = read_table(spark, tables, SALES)
    return spec_problems(read_table(spark, tables, "config_columns"), read_table(spark, tables, "run_configs"),
                         sales.columns)


# Reference SQL (DuckDB) for some of these jobs, over the tables as views.
DROP_INVALID_TARGET_SQL = """
SELECT line_no, quantity FROM daily_item_sales
WHERE quantity IS NOT NULL AND quantity <> '' AND NOT starts_with(quantity, 'nan')
"""

SPLIT_BY_DATE_SQL = """
SELECT line_no,
       CASE WHEN ymd_date IS NOT NULL AND ymd_date > '2020-06-30' THEN 'after' ELSE 'before' END AS side
FROM daily_item_sales
"""

ENCODE_DATE_SQL = """
WITH d AS (
  SELECT request_id, revision, split_part(ymd_date, ' ', 1) AS t FROM forecast_requests
), p AS (
  SELECT request_id, revision, t,
         (t IS NULL OR t IN ('', 'nan')) AS missing,
         TRY_CAST(split_part(t, '-', 1) AS DOUBLE) AS y,
         TRY_CAST(split_part(t, '-', 2) AS DOUBLE) AS m,
         TRY_CAST(split_part(t, '-', 3) AS DOUBLE) AS dd
  FROM d
), b AS (
  SELECT *, NOT missing AND (NOT regexp_full_match(t, '[0-9]+(-[0-9]+){0,2}')
                             OR coalesce(m > 12, false) OR coalesce(dd > 31, false)) AS bad
  FROM p
)
SELECT request_id, revision,
       CASE WHEN missing THEN 0 WHEN bad THEN 20 ELSE CAST(least(greatest(y - 2000, 0), 30) AS BIGINT) END AS year_id,
       CASE WHEN missing THEN 0 WHEN bad THEN 1 ELSE CAST(coalesce(m, 0) AS BIGINT) END AS month_id,
       CASE WHEN missing THEN 0 WHEN bad THEN 1 ELSE CAST(coalesce(dd, 0) AS BIGINT) END AS day_id
FROM b
"""

# Kept rows of spec 2: readable finite target, no bad date or bucket cell.
_KEPT_SPEC2 = """
kept AS (
  SELECT * FROM daily_item_sales
  WHERE regexp_full_match(trim(quantity), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(trim(quantity) AS DOUBLE))
    AND NOT (split_part(ymd_date, ' ', 1) IS NOT NULL AND split_part(ymd_date, ' ', 1) NOT IN ('', 'nan') AND (
          NOT regexp_full_match(split_part(ymd_date, ' ', 1), '[0-9]+(-[0-9]+){0,2}')
          OR coalesce(TRY_CAST(split_part(split_part(ymd_date, ' ', 1), '-', 2) AS DOUBLE) > 12, false)
          OR coalesce(TRY_CAST(split_part(split_part(ymd_date, ' ', 1), '-', 3) AS DOUBLE) > 31, false)))
    AND (discount_rate IS NULL OR discount_rate IN ('', 'nan')
         OR regexp_full_match(trim(discount_rate), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'))
    AND (store_review_rate IS NULL OR store_review_rate IN ('', 'nan')
         OR regexp_full_match(trim(store_review_rate), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'))
)"""

FIT_CATEGORY_VOCAB_SQL = "WITH" + _KEPT_SPEC2 + """,
cells AS (
  SELECT DISTINCT 'store_id' AS column_name, coalesce(store_id, 'null') AS value FROM kept
  UNION SELECT DISTINCT 'brand_code', coalesce(brand_code, 'null') FROM kept
  UNION SELECT DISTINCT 'day_of_week', coalesce(day_of_week, 'null') FROM kept
)
SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS id FROM cells
"""

ENCODE_CATEGORY_SQL = "WITH" + _KEPT_SPEC2 + """,
vs AS (SELECT DISTINCT coalesce(store_id, 'null') AS value FROM kept),
vb AS (SELECT DISTINCT coalesce(brand_code, 'null') AS value FROM kept),
ids AS (
  SELECT 'store_id' AS c, value, row_number() OVER (ORDER BY value) - 1 AS id, (SELECT count(*) FROM vs) AS k FROM vs
  UNION ALL
  SELECT 'brand_code', value, row_number() OVER (ORDER BY value) - 1, (SELECT count(*) FROM vb) FROM vb
)
SELECT r.request_id, r.revision,
       coalesce(s.id, (SELECT count(*) FROM vs)) AS store_id_id,
       coalesce(b.id, (SELECT count(*) FROM vb)) AS brand_code_id
FROM forecast_requests r
LEFT JOIN ids s ON s.c = 'store_id' AND s.value = coalesce(r.store_id, 'null')
LEFT JOIN ids b ON b.c = 'brand_code' AND b.value = coalesce(r.brand_code, 'null')
"""

ENCODE_BUCKET_SQL = "WITH" + _KEPT_SPEC2 + """,
scaled AS (
  SELECT CASE WHEN discount_rate IS NULL OR discount_rate IN ('', 'nan') THEN 0.0
              ELSE TRY_CAST(trim(discount_rate) AS DOUBLE) * 100.0 END AS d,
         CASE WHEN store_review_rate IS NULL OR store_review_rate IN ('', 'nan') THEN 0.0
              ELSE TRY_CAST(trim(store_review_rate) AS DOUBLE) * 100.0 END AS s
  FROM kept
),
card AS (SELECT greatest(CAST(trunc(max(d)) AS BIGINT) + 1, 1) AS cd,
                greatest(CAST(trunc(max(s)) AS BIGINT) + 1, 1) AS cs FROM scaled),
req AS (
  SELECT request_id, revision,
         CASE WHEN regexp_full_match(trim(discount_rate), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND discount_rate <> 'nan'
              THEN TRY_CAST(trim(discount_rate) AS DOUBLE) * 100.0 ELSE 0.0 END AS d,
         CASE WHEN regexp_full_match(trim(store_review_rate), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND store_review_rate <> 'nan'
              THEN TRY_CAST(trim(store_review_rate) AS DOUBLE) * 100.0 ELSE 0.0 END AS s
  FROM forecast_requests
)
SELECT request_id, revision,
       CAST(trunc(least(greatest(d, 0), cd - 1)) AS BIGINT) AS discount_rate_id,
       CAST(trunc(least(greatest(s, 0), cs - 1)) AS BIGINT) AS store_review_rate_id,
       (d >= cd) OR (s >= cs) AS capped
FROM req, card
"""

QUARANTINE_BAD_ROWS_SQL = """
WITH c AS (
  SELECT line_no, ymd_date, discount_rate, store_review_rate,
         regexp_full_match(trim(quantity), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
           AND isfinite(TRY_CAST(trim(quantity) AS DOUBLE)) AS target_ok,
         split_part(ymd_date, ' ', 1) IS NOT NULL AND split_part(ymd_date, ' ', 1) NOT IN ('', 'nan') AND (
           NOT regexp_full_match(split_part(ymd_date, ' ', 1), '[0-9]+(-[0-9]+){0,2}')
           OR coalesce(TRY_CAST(split_part(split_part(ymd_date, ' ', 1), '-', 2) AS DOUBLE) > 12, false)
           OR coalesce(TRY_CAST(split_part(split_part(ymd_date, ' ', 1), '-', 3) AS DOUBLE) > 31, false)) AS bad_date,
         NOT (discount_rate IS NULL OR discount_rate IN ('', 'nan')
              OR regexp_full_match(trim(discount_rate), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'))
           AS bad_discount,
         NOT (store_review_rate IS NULL OR store_review_rate IN ('', 'nan')
              OR regexp_full_match(trim(store_review_rate), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'))
           AS bad_review
  FROM daily_item_sales
)
SELECT line_no,
       CASE WHEN NOT coalesce(target_ok, false) THEN 'invalid_target' ELSE 'bad_cell' END AS reason,
       CASE WHEN NOT coalesce(target_ok, false) THEN NULL
            WHEN bad_date THEN 'ymd_date' WHEN bad_discount THEN 'discount_rate' ELSE 'store_review_rate' END
         AS column_name,
       CASE WHEN NOT coalesce(target_ok, false) THEN NULL
            WHEN bad_date THEN ymd_date WHEN bad_discount THEN discount_rate ELSE store_review_rate END AS raw_value
FROM c
WHERE NOT coalesce(target_ok, false) OR bad_date OR bad_discount OR bad_review
"""
