"""Jobs without reference SQL, checked against plain-Python versions of their rules on the tables."""

import csv
import re

import pandas as pd
import pytest

from featurecast.functions.cells import NA_SPELLINGS
from featurecast.plans import export_jobs

DECIMAL = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
INTEGER = re.compile(r"[+-]?[0-9]+")
COLUMNS = ["ymd_date", "store_id", "item_code", "brand_code", "day_of_week", "original_price", "discount_rate",
           "store_review_rate", "wish_count", "item_name", "final_pr_rate", "quantity"]


def _na(v):
    return None if v is None or v in NA_SPELLINGS else v


def _scan_by_hand(lines: pd.DataFrame) -> set:
    out = set()
    for name, g in lines.groupby("file_name"):
        g = g.sort_values("line_no")
        delim = "," if name.lower().endswith(".csv") else "\t"
        header = next(csv.reader([g["line"].iloc[0]], delimiter=delim, quotechar='"'))
        for no, line in zip(g["line_no"].iloc[1:], g["line"].iloc[1:]):
            if line == "":
                continue
            fields = next(csv.reader([line], delimiter=delim, quotechar='"'))
            if len(fields) > len(header):
                continue
            cells = dict(zip(header, fields))
            out.add((name, int(no), *[_na(cells.get(c)) for c in COLUMNS]))
    return out


@pytest.mark.parametrize("folder_fixture", ["tables", "odd_tables"])
def test_scan_delimited_matches_csv_module(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    lines = pd.read_parquet(f"{folder}/export_lines.parquet")
    got = {tuple(r) for r in export_jobs.scan_delimited(spark, folder).collect()}
    assert got == _scan_by_hand(lines)


def _infer(values: list) -> str:
    present = [v for v in values if v is not None]
    if len(present) == len(values) and present and all(INTEGER.fullmatch(v) for v in present):
        return "integer"
    if all(DECIMAL.fullmatch(v) for v in present):
        return "float"
    if all(v.lower() in ("true", "false") for v in present):
        return "boolean"
    return "string"
