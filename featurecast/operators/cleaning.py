"""Row selection before fitting: pruning, target checks, bad cells, quarantine.

Fitting uses only *kept* rows: the target, trimmed, is a finite decimal number
and no date or bucket cell of the spec is bad. Every other row is set aside
with a reason, so that kept and quarantined rows together are the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurecast.functions.cells import read_target
from featurecast.functions.encoders import bucket_is_bad, date_is_bad
from featurecast.session import prepare_wide_plans
from featurecast.spec import BUCKET, DATE, FeatureSpec

LABEL = "_label"


def drop_invalid_target(df: DataFrame, target: str) -> DataFrame:
    """Drop rows whose target text is null, exactly '' or starts with 'nan'.

    The test is case-sensitive and does not trim, so 'NaN' or ' 12 ' pass;
    this is the loose filter of the original tool, kept for compatibility.
    """
    t = F.col(target)
    return df.filter(t.isNotNull() & (t != "") & ~t.startswith("nan"))


def select_configured(df: DataFrame, spec: FeatureSpec, carry: list[str] = (),
                      with_target: bool = True) -> DataFrame:
    """Carry columns, the target and the spec's input columns present in df.

    Spec columns missing from df are skipped; names match exactly.
    """
    wanted = list(carry) + ([spec.target] if with_target else []) + spec.input_names
    seen, cols = set(), []
    for c in wanted:
        if c in df.columns and c not in seen:
            seen.add(c)
            cols.append(c)
    return df.select(*cols)


def bad_cell_checks(spec: FeatureSpec, columns: list[str]) -> list[tuple[str, Column]]:
    """(column, is-bad expression) for the date and bucket columns present, in spec order."""
    out = []
    for c in spec.columns:
        if c.name not in columns:
            continue
        if c.encoder_type == DATE:
            out.append((c.name, date_is_bad(c.name)))
        elif c.encoder_type == BUCKET:
            out.append((c.name, bucket_is_bad(c.name)))
    return out


def first_bad_column(spec: FeatureSpec, columns: list[str]) -> tuple[Column, Column]:
    """Name and text of the first spec column, in position order, holding a bad cell."""
    checks = bad_cell_checks(spec, columns)
    if not checks:
        none = F.lit(None).cast("string")
        return none, none
    name = F.coalesce(*[F.when(bad, F.lit(c)) for c, bad in checks])
    value = F.coalesce(*[F.when(bad, F.col(c)) for c, bad in checks])
    return name, value


def with_row_checks(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Add the parsed target (`_label`) and the first bad column and its text."""
    prepare_wide_plans(df.sparkSession)
    name, value = first_bad_column(spec, df.columns)
    return (df.withColumn(LABEL, read_target(spec.target))
            .withColumn("_bad_column", name)
            .withColumn("_bad_value", value))


def kept_rows(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Rows usable for fitting, with the target read as a double in `_label`."""
    checked = with_row_checks(df, spec)
    return (checked.filter(F.col(LABEL).isNotNull() & F.col("_bad_column").isNull())
            .drop("_bad_column", "_bad_value"))


def quarantined_rows(df: DataFrame, spec: FeatureSpec, keys: list[str]) -> DataFrame:
    """Rows set aside before fitting: keys, reason, column_name, raw_value.

    reason is 'invalid_target' when the target is not a finite decimal number
    (column and value null), else 'bad_cell' with the first bad column.
    """
    checked = with_row_checks(df, spec)
    invalid = F.col(LABEL).isNull()
    return (checked.filter(invalid | F.col("_bad_column").isNotNull())
            .select(*keys,
                    F.when(invalid, F.lit("invalid_target")).otherwise(F.lit("bad_cell")).alias("reason"),
                    F.when(invalid, F.lit(None).cast("string")).otherwise(F.col("_bad_column")).alias("column_name"),
                    F.when(invalid, F.lit(None).cast("string")).otherwise(F.col("_bad_value")).alias("raw_value")))
