"""Named jobs over raw delimited export files held as lines (``export_lines``).

Each file_name is one file; see sources.delimited for the parsing rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurecast.functions.cells import read_number
from featurecast.operators.profiling import profile_cells, suggest_from_profile
from featurecast.operators.splits import side_by_date
from featurecast.session import new_output_dir
from featurecast.sources.delimited import (
    EXPORT_COLUMNS,
    bind_columns,
    cell,
    cells_long,
    delimiter_name,
    file_headers,
    kept_lines,
    long_lines,
    padded_cells,
    parse_lines,
)
from featurecast.sources.tables import read_table
from featurecast.spec import DEFAULT_SETTINGS

EXPORTS = "export_lines"
HEAD_ROWS = 200
FEATURE_LINES = 1000
SPLIT_DATE = "2020-06-30"


def _parsed(spark: SparkSession, tables: str) -> DataFrame:
    return parse_lines(read_table(spark, tables, EXPORTS))


def scan_delimited(spark: SparkSession, tables: str) -> DataFrame:
    """Every kept data line of every export file, the twelve sales columns bound by header name."""
    return bind_columns(_parsed(spark, tables))


def ingest_export_files(spark: SparkSession, tables: str) -> DataFrame:
    """Load all export files into one table; over-long lines go to a quarantine table.

    Both tables are written under a fresh run folder; the ingested table is returned.
    """
    parsed = _parsed(spark, tables)
    out = new_output_dir(spark, "ingested_exports")
    bind_columns(parsed).write.parquet(f"{out}/sales")
    long_lines(parsed).write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/sales")


def _first_kept(parsed: DataFrame, n: int) -> DataFrame:
    """Kept lines that are among the first n kept data lines of their file."""
    w = Window.partitionBy("file_name").orderBy("line_no")
    return kept_lines(parsed).withColumn("_k", F.row_number().over(w)).filter(F.col("_k") <= n).drop("_k")


def scan_head(spark: SparkSession, tables: str, n: int = HEAD_ROWS) -> DataFrame:
    """The first n kept data rows of each export file, for a dry run."""
    parsed = _first_kept(_parsed(spark, tables), n)
    return parsed.select("file_name", "line_no", *[cell(c).alias(c) for c in EXPORT_COLUMNS])


def scan_features_labels(spark: SparkSession, tables: str, target: str = "quantity",
                         load_lines: int = FEATURE_LINES) -> DataFrame:
    """First load_lines kept rows of each file as (feature cells in header order, target cell).

    load_lines = -1 reads every row.
    """
    parsed = _parsed(spark, tables)
    rows = kept_lines(parsed) if load_lines < 0 else _first_kept(parsed, load_lines)
    padded = padded_cells(rows)
    pos = F.array_position(F.col("header"), F.lit(target))
    return padded.select(
        "file_name", "line_no",
        F.filter(F.col("cells"), lambda x, i: (i + 1) != pos).alias("features"),
        F.when(pos > 0, F.get(F.col("cells"), (pos - 1).cast("int"))).alias("target"))


def scan_ignore_columns(spark: SparkSession, tables: str, ignore=("wish_count", "final_pr_rate"),
                        target: str = "quantity", row_cap: int = -1) -> DataFrame:
    """Export rows without the ignored columns, the target read as a number (null when unreadable)."""
    parsed = _parsed(spark, tables)
    rows = kept_lines(parsed) if row_cap < 0 else _first_kept(parsed, row_cap)
    keep = [c for c in EXPORT_COLUMNS if c not in ignore and c != target]
    return rows.select("file_name", "line_no", *[cell(c).alias(c) for c in keep],
                       read_number(cell(target)).alias(target))


def profile_files(lines: DataFrame) -> DataFrame:
    """Profile of every header column of every file.

    Columns without any cell, as in a file that is only a header, have zero
    rows and the type of a column of nulls.
    """
    profile = profile_cells(cells_long(parse_lines(lines)), keys=["file_name"])
    columns = (file_headers(lines).select("file_name", F.posexplode("header").alias("position", "column_name"))
               .groupBy("file_name", "column_name").agg((F.min("position") + 1).alias("position")))
    return (columns.join(profile.drop("position"), ["file_name", "column_name"], "left")
            .fillna("float", ["inferred_type"]).fillna(0, ["n_rows", "n_non_null", "n_null", "n_distinct"]))


def scan_inferred(spark: SparkSession, tables: str) -> DataFrame:
    """The inferred type of every column of every export file, with row and null counts."""
    prof = profile_files(read_table(spark, tables, EXPORTS))
    return prof.select("file_name", "column_name", "inferred_type", "n_rows", "n_null")


def draft_spec_from_export(spark: SparkSession, tables: str, target: str = "quantity") -> DataFrame:
    """Per export file, an encoder and parameter for every non-target column; drafts are written."""
    profile = profile_files(read_table(spark, tables, EXPORTS)).filter(F.col("column_name") != target)
    draft = suggest_from_profile(profile, keys=["file_name"])
    out = new_output_dir(spark, "draft_specs")
    settings = [F.lit(v).alias(k) for k, v in DEFAULT_SETTINGS.items()]
    (draft.select("*", F.lit(target).alias("target_column"), *settings)
     .write.partitionBy("file_name").parquet(out))
    return draft.select("file_name", "position", "column_name", "inferred_type", "encoder_type", "coeff",
                        "max_length")


def export_file_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per export file: delimiter, header width, and lines kept, padded, dropped, blank or repeated.

    A file with nothing but a header has its row too, with zero lines.
    """
    lines = read_table(spark, tables, EXPORTS)
    parsed = parse_lines(lines)
    # A kept line repeats when the physical line before it has the same text.
    prev = lines.select("file_name", (F.col("line_no") + 1).alias("line_no"), F.col("line").alias("_prev"))
    flagged = parsed.join(prev, ["file_name", "line_no"], "left")
    kept = ~F.col("blank") & ~F.col("long")
    report = flagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if("blank").alias("n_blank"),
        F.count_if("long").alias("n_long"),
        F.count_if("short").alias("n_short"),
        F.count_if(kept).alias("n_kept"),
        F.count_if(kept & (F.col("line") == F.col("_prev"))).alias("n_repeated"))
    counts = [c for c in report.columns if c != "file_name"]
    report = file_headers(lines).join(report, "file_name", "left").fillna(0, counts)
    return report.select("file_name", delimiter_name(F.col("file_name")).alias("delimiter"),
                         F.col("n_columns").cast("int"), "n_lines", "n_blank", "n_long", "n_short", "n_kept",
                         "n_repeated")


def split_export_by_date(spark: SparkSession, tables: str, threshold: str = SPLIT_DATE) -> DataFrame:
    """Every kept export row labelled before or after the date; each file is written as two files.

    The written files keep the original line text and the file's header and
    delimiter, so no cell is re-typed. Each output file is one folder named
    ``<file>_before-<date>`` or ``<file>_after-<date>`` under the run folder.
    """
    lines = read_table(spark, tables, EXPORTS)
    parsed = parse_lines(lines)
    sided = kept_lines(parsed).select("file_name", "line_no", "line",
                                      side_by_date(cell("ymd_date"), threshold).alias("side"))
    headers = lines.filter(F.col("line_no") == 0).select("file_name", "line")
    sides = F.array(F.lit("before"), F.lit("after"))
    header_rows = headers.select("file_name", F.lit(0).cast("long").alias("line_no"), "line",
                                 F.explode(sides).alias("side"))
    out = new_output_dir(spark, "split_exports")
    target = F.concat(F.col("file_name"), F.lit("_"), F.col("side"), F.lit("-" + threshold))
    (sided.unionByName(header_rows).withColumn("output_file", target)
     .repartition("output_file").sortWithinPartitions("output_file", "line_no")
     .select("output_file", "line").write.partitionBy("output_file").text(out))
    return sided.select("file_name", "line_no", "side")
