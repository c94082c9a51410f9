"""Spec validation, and jobs over the smallest tables compared with their reference SQL."""

import os

import duckdb
import pandas as pd
import pytest

from featurecast.plans import encoding_jobs
from featurecast.sources.tables import read_table
from featurecast.spec import spec_problems

ORACLES = {
    "drop_invalid_target": (encoding_jobs.drop_invalid_target, encoding_jobs.DROP_INVALID_TARGET_SQL),
    "split_by_date": (encoding_jobs.split_by_date, encoding_jobs.SPLIT_BY_DATE_SQL),
    "encode_date": (encoding_jobs.encode_date, encoding_jobs.ENCODE_DATE_SQL),
    "fit_category_vocab": (encoding_jobs.fit_category_vocab, encoding_jobs.FIT_CATEGORY_VOCAB_SQL),
    "encode_category": (encoding_jobs.encode_category, encoding_jobs.ENCODE_CATEGORY_SQL),
    "encode_bucket": (encoding_jobs.encode_bucket, encoding_jobs.ENCODE_BUCKET_SQL),
    "quarantine_bad_rows": (encoding_jobs.quarantine_bad_rows, encoding_jobs.QUARANTINE_BAD_ROWS_SQL),
}


def _duck(folder):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def _same(pdf: pd.DataFrame, ref: pd.DataFrame) -> bool:
    cols = list(pdf.columns)
    for frame in (pdf, ref):
        for c in cols:
            if str(frame[c].dtype).startswith("datetime"):
                frame[c] = pd.to_datetime(frame[c], utc=True)
    a = pdf[cols].astype(str).sort_values(cols).reset_index(drop=True)
    b = ref[cols].astype(str).sort_values(cols).reset_index(drop=True)
    return len(a) == len(b) and bool((a.values == b.values).all())


@pytest.mark.parametrize("folder_fixture", ["tables", "odd_tables"])
@pytest.mark.parametrize("name", list(ORACLES))
def test_matches_reference_sql(spark, request, folder_fixture, name):
    folder = request.getfixturevalue(folder_fixture)
    job, sql = ORACLES[name]
    got = job(spark, folder).toPandas()
    ref = _duck(folder).execute(sql).df()
    assert _same(got, ref)


def test_spec_problems(spark, tables):
    sales = read_table(spark, tables, "daily_item_sales")
    problems = spec_problems(read_table(spark, tables, "config_columns"), read_table(spark, tables, "run_configs"),
                             sales.columns)
    got = {(r["config_id"], r["position"], r["problem"]) for r in problems.collect()}
    assert {p for p in got if p[0] in (1, 2)} == set()
    assert {(3, 1, "unknown_type"), (3, 3, "bad_coeff"), (3, 4, "bad_max_length"), (3, 5, "repeated_column"),
            (3, 6, "absent_column"), (3, 7, "target_as_feature"), (3, 8, "name_clash")} <= got
