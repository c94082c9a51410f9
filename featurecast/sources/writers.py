"""Delimited-text writers and readers that keep every cell's text.

Spark's CSV writer trims spaces and writes null and '' alike by default. Here
null is written as an empty unquoted field and '' as a quoted empty field,
spaces are kept, and quotes are doubled, so reading back with `read_csv`
gives the original text (delimiters, quotes, newlines and non-ASCII
included).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

DELIMITERS = {"tab": "\t", "comma": ",", "\t": "\t", ",": ","}

# Cells may hold line feeds, so that a file is read by one task; this bounds what that task reads.
ROWS_PER_FILE = 100_000


def delimiter_char(name_or_char: str) -> str:
    """Accept 'tab', 'comma' or the character itself."""
    if name_or_char in DELIMITERS:
        return DELIMITERS[name_or_char]
    if len(name_or_char) == 1:
        return name_or_char
    raise ValueError(f"unknown delimiter {name_or_char!r}")


_TEXT_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# Written: null as an empty field, '' as a quoted empty field ("").
_WRITE_OPTIONS = {**_TEXT_OPTIONS, "nullValue": ""}
# Read: an unquoted empty field comes back as the parser's null marker, which
# is mapped to null; a quoted empty field comes back as ''.
_READ_NULL_MARKER = "\u0000null\u0000"
_READ_OPTIONS = {**_TEXT_OPTIONS, "nullValue": _READ_NULL_MARKER, "emptyValue": ""}


def write_csv(df: DataFrame, path: str, delimiter: str = "comma", mode: str = "overwrite",
              partition_by: list[str] | None = None) -> None:
    """Write df as delimited text with a header row, keeping null and '' apart."""
    w = df.write.mode(mode).options(**_WRITE_OPTIONS).option("sep", delimiter_char(delimiter))
    w = w.option("maxRecordsPerFile", ROWS_PER_FILE)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def read_csv(spark: SparkSession, path: str, schema: str | StructType, delimiter: str = "comma") -> DataFrame:
    """Read files written by `write_csv` with an explicit schema (no type inference)."""
    return (spark.read.options(**_READ_OPTIONS).option("sep", delimiter_char(delimiter))
            .option("multiLine", "true").option("mode", "FAILFAST").schema(schema).csv(path))
