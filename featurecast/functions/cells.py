"""Rules for reading text cells, as Spark Column expressions.

Every input cell arrives as text. These helpers decide what counts as missing,
what counts as a number and how a number is read, so that fitting, encoding,
profiling and reporting all apply the same rules inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts read as missing by the delimited-file scans and by profiling
# (the pandas 1.x default NA spellings, plus '-NaN').
NA_SPELLINGS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
)

# Texts that the encoders read as a missing value: null, '' and 'nan'.
ENCODER_MISSING = ("", "nan")

# An optionally signed decimal number with an optional fraction and exponent.
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
# An optionally signed run of digits.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# True or False in any case.
BOOLEAN_PATTERN = r"\A(?i:true|false)\z"
DIGITS_PATTERN = r"\A[0-9]+\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_na_spelling(c: str | Column) -> Column:
    """True when the cell equals one of NA_SPELLINGS exactly (no trimming)."""
    return col_of(c).isin(*NA_SPELLINGS)


def null_if_na(c: str | Column) -> Column:
    """The cell, or null when it is one of the NA spellings."""
    c = col_of(c)
    return F.when(is_na_spelling(c), F.lit(None).cast("string")).otherwise(c)


def is_encoder_missing(c: str | Column) -> Column:
    """Null, '' or 'nan': the values the encoders treat as missing."""
    c = col_of(c)
    return c.isNull() | c.isin(*ENCODER_MISSING)


def is_decimal(c: str | Column) -> Column:
    """True when the text (as given, not trimmed) is a decimal number."""
    return F.coalesce(col_of(c).rlike(DECIMAL_PATTERN), F.lit(False))


def is_integer_text(c: str | Column) -> Column:
    return F.coalesce(col_of(c).rlike(INTEGER_PATTERN), F.lit(False))


def is_boolean_text(c: str | Column) -> Column:
    return F.coalesce(col_of(c).rlike(BOOLEAN_PATTERN), F.lit(False))


def trimmed(c: str | Column) -> Column:
    """The cell with leading and trailing spaces removed."""
    return F.trim(col_of(c))


# Characters a decimal number can hold; any other character makes a cell unreadable.
NUMBER_CHARS = "0123456789+-.eE"


def read_number(c: str | Column) -> Column:
    """Trimmed text read as a double when it is a decimal number, else null.

    Equivalent to matching DECIMAL_PATTERN and casting, but cheaper: the cast
    accepts exactly the decimal numbers among texts made of NUMBER_CHARS (the
    special words and type suffixes it also knows use other characters).
    """
    t = trimmed(c)
    return F.when(F.translate(t, NUMBER_CHARS, "") == "", t.try_cast("double"))


def read_target(c: str | Column) -> Column:
    """Target text trimmed and read as a double when it is a finite decimal number."""
    x = read_number(c)
    return F.when(F.abs(x) < F.lit(float("inf")), x)


def is_bad_number_cell(c: str | Column) -> Column:
    """A bucket cell that is not missing (null, '', 'nan') and not a decimal number once trimmed."""
    return ~is_encoder_missing(c) & read_number(c).isNull()
