"""Per-cell encoders as Spark Column expressions.

Each encoder turns one text cell into small integer ids:

* date: text before the first space, split at '-', becomes (year - 2000
  clamped to 0..30, month, day); missing parts are 0.
* bucket: the number times a coefficient, truncated toward zero and clamped
  to the fitted range.
* chars: one id per character position, looked up in a shared alphabet.

Categories are dictionary lookups and live in operators.encoding as joins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from featurecast.functions.cells import (
    col_of,
    is_bad_number_cell,
    read_number,
)

# Ids per date part: year 0..30, month 0..12, day 0..31.
DATE_CARDINALITIES = (31, 13, 32)
# Ids given to a date cell that cannot be read, or to an absent date column.
DATE_FALLBACK = (20, 1, 1)
DATE_SUFFIXES = ("_year", "_month", "_day")
# One to three runs of digits joined by '-'.
DATE_SHAPE_PATTERN = r"\A[0-9]+(?:-[0-9]+){0,2}\z"


def _date_text(c: str | Column) -> Column:
    return F.substring_index(col_of(c), " ", 1)


def _date_parts(c: str | Column) -> Column:
    return F.split(_date_text(c), "-")


def date_is_missing(c: str | Column) -> Column:
    t = _date_text(c)
    return t.isNull() | t.isin("", "nan")


def date_is_bad(c: str | Column) -> Column:
    """Over three parts, a part that is not digits, month over 12 or day over 31."""
    parts = _date_parts(c)
    month = F.get(parts, 1).cast("double")
    day = F.get(parts, 2).cast("double")
    malformed = ~F.coalesce(_date_text(c).rlike(DATE_SHAPE_PATTERN), F.lit(False))
    out_of_range = F.coalesce(month > 12, F.lit(False)) | F.coalesce(day > 31, F.lit(False))
    return ~date_is_missing(c) & (malformed | out_of_range)


def date_ids(c: str | Column) -> tuple[Column, Column, Column]:
    """(year_id, month_id, day_id) of a date cell.

    Missing cells give (0, 0, 0); bad cells give DATE_FALLBACK.
    """
    parts = _date_parts(c)
    missing = date_is_missing(c)
    year = F.get(parts, 0).cast("double")
    year_id = F.least(F.greatest(year - 2000, F.lit(0.0)), F.lit(30.0))
    month_id = F.least(F.coalesce(F.get(parts, 1).cast("double"), F.lit(0.0)), F.lit(1e9))
    day_id = F.least(F.coalesce(F.get(parts, 2).cast("double"), F.lit(0.0)), F.lit(1e9))
    bad = date_is_bad(c)
    out = []
    for value, fb in zip((year_id, month_id, day_id), DATE_FALLBACK):
        e = F.when(missing, F.lit(0)).when(bad, F.lit(fb)).otherwise(value.cast("long"))
        out.append(e.cast("long"))
    return tuple(out)


def bucket_scaled(c: str | Column, coeff: float) -> Column:
    """Cell times coeff in double arithmetic; missing and unreadable cells give 0."""
    return F.coalesce(read_number(c), F.lit(0.0)) * F.lit(float(coeff))


def bucket_id(c: str | Column, coeff: float, cardinality: int) -> Column:
    """trunc(value * coeff) clamped to 0..cardinality-1; missing and bad cells give 0."""
    s = bucket_scaled(c, coeff)
    clamped = F.least(F.greatest(s, F.lit(0.0)), F.lit(float(cardinality - 1)))
    return clamped.cast("long")


def bucket_capped(c: str | Column, coeff: float, cardinality: int) -> Column:
    """True when trunc(value * coeff) was lowered to cardinality - 1."""
    return bucket_scaled(c, coeff) >= F.lit(float(cardinality))


def bucket_is_bad(c: str | Column) -> Column:
    return is_bad_number_cell(c)


def char_ids(c: str | Column, max_length: int, alphabet: str) -> Column:
    """Array of max_length ids, one per character position of the cell.

    The id of a character is its 1-based position in `alphabet`, the fitted
    characters in code-point order; past-the-end, null and unseen characters
    give the pad id 0. All characters of an Arrow batch are looked up at once, in
    a table by code point.
    """
    length = int(max_length)
    if not alphabet:
        return F.array_repeat(F.lit(0).cast("long"), length)

    def ids(texts: pa.Array) -> pa.Array:
        known = np.frombuffer(alphabet.encode("utf-32-le"), "<u4")
        table = np.zeros(int(known.max()) + 2, np.int64)
        table[known] = np.arange(1, len(known) + 1)
        cells = texts.fill_null("").to_pylist()
        chars = np.frombuffer("".join([cell.ljust(length) for cell in cells]).encode("utf-32-le"), "<u4")
        found = table[np.minimum(chars, len(table) - 1)].reshape(len(cells), length)
        found[np.arange(length) >= np.fromiter(map(len, cells), np.int64, len(cells))[:, None]] = 0
        return pa.ListArray.from_arrays(np.arange(0, found.size + 1, length, dtype=np.int32), found.ravel())

    return F.arrow_udf(ids, "array<long>")(F.substring(col_of(c), 1, length))
