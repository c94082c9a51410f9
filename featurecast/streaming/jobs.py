"""Ingesting, encoding, scoring, upserting and matching with Structured Streaming.

Sources are folders where new Parquet files land; each job keeps its progress
in a checkpoint folder, so a stopped job restarts where it left off:

* file sinks (encode, score) are exactly-once through the sink's own log;
* ``foreachBatch`` sinks (ingest, upsert, match) write each micro-batch to a
  folder named by its batch id, replaced if the batch is replayed after a
  failure, so a replay never doubles rows.

``run`` drives a job with ``availableNow``: everything that has landed is
processed, then the query stops; calling it again later picks up new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from featurecast.functions.cells import read_target
from featurecast.operators.cleaning import LABEL
from featurecast.operators.encoding import EncoderState, encode
from featurecast.operators.model import Weights, score
from featurecast.operators.records import latest_revisions
from featurecast.sources.delimited import bind_columns, long_lines, parse_lines
from featurecast.sources.keyed_table import merge_batch, read_keyed


def landed(spark: SparkSession, landing_dir: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """A stream of the rows of Parquet files landing in `landing_dir`, a few files per micro-batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir))


def run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return query


def ingest_exports(stream: DataFrame, output_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Parse export files as they land; append kept rows and quarantine over-long lines.

    Each landing file must hold whole export files (header included), so that
    every line is parsed against its own file's header.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch).persist()
        bind_columns(parsed).write.mode("overwrite").parquet(f"{output_dir}/sales/batch={batch_id}")
        long_lines(parsed).write.mode("overwrite").parquet(f"{output_dir}/quarantine/batch={batch_id}")
        parsed.unpersist()

    return (stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def encode_sales(stream: DataFrame, state: EncoderState, output_dir: str, checkpoint_dir: str,
                 key: str = "line_no") -> StreamingQuery:
    """Encode arriving sales rows with frozen state; rows without a readable target are skipped."""
    rows = stream.withColumn(LABEL, read_target(state.spec.target)).filter(F.col(LABEL).isNotNull())
    encoded = encode(rows, state, [key], with_label=True).select(key, F.col(LABEL).alias("quantity"), "features")
    return (encoded.writeStream.format("parquet").option("path", output_dir)
            .option("checkpointLocation", checkpoint_dir).outputMode("append").trigger(availableNow=True).start())


def score_requests(stream: DataFrame, state: EncoderState, weights: Weights, output_dir: str,
                   checkpoint_dir: str, keys: list[str] = ("request_id", "revision")) -> StreamingQuery:
    """Score arriving requests once per key; re-sends and replays are dropped by the state store."""
    keys = list(keys)
    unique = stream.dropDuplicates(keys)
    scored = score(encode(unique, state, keys), weights, keys)
    return (scored.writeStream.format("parquet").option("path", output_dir)
            .option("checkpointLocation", checkpoint_dir).outputMode("append").trigger(availableNow=True).start())


def upsert_requests(stream: DataFrame, table_dir: str, checkpoint_dir: str, key: str = "request_id",
                    revision: str = "revision") -> StreamingQuery:
    """Merge each batch of revisions into the current-requests table (highest revision wins).

    Only the buckets that hold the batch's requests are rewritten; read the
    table with ``keyed_table.read_keyed``.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(table_dir, batch, batch_id, [key], lambda rows: latest_revisions(rows, key, revision))

    return (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


KEYS = ["request_id", "revision"]
LAST_REPORT = "struct<reported_at: timestamp, report_id: bigint, actual: double>"
MATCHED_SCHEMA = f"request_id bigint, revision int, outcome double, last {LAST_REPORT}, n_reports bigint"


def match_actuals(requests: DataFrame, reports: DataFrame, state: EncoderState, weights: Weights, table_dir: str,
                  checkpoint_dir: str) -> StreamingQuery:
    """Match a stream of forecast requests with one of reports on them, whichever comes first.

    Both wait in one keyed table, however far apart they arrive: a request
    revision with its outcome, its latest report and the number of reports.
    Re-sent requests change nothing. ``matched`` reads the pairs.
    """
    report = F.struct("reported_at", "report_id", read_target("quantity").alias("actual"))
    arrivals = requests.withColumn("last", F.lit(None).cast(LAST_REPORT)).unionByName(
        reports.select(*KEYS, report.alias("last")), allowMissingColumns=True)

    def merge(batch: DataFrame, batch_id: int) -> None:
        new = batch.filter("last is null").dropDuplicates(KEYS)
        scored = score(encode(new, state, KEYS), weights, KEYS)
        reported = batch.filter("last.actual is not null").select(*KEYS, "last", F.lit(1).cast("bigint").alias("n_reports"))
        changes = scored.unionByName(reported, allowMissingColumns=True)
        merge_batch(table_dir, changes.to(StructType.fromDDL(MATCHED_SCHEMA)), batch_id, KEYS, lambda rows: rows.groupBy(*KEYS).agg(
            F.max("outcome").alias("outcome"), F.max("last").alias("last"), F.sum("n_reports").alias("n_reports")))

    return (arrivals.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def matched(spark: SparkSession, table_dir: str) -> DataFrame:
    """Request revisions with an outcome and a report: both, the number of reports and the squared error."""
    rows = read_keyed(spark, table_dir, MATCHED_SCHEMA).filter("outcome is not null and last is not null")
    error = F.col("outcome") - F.col("last.actual")
    return rows.select(*KEYS, "outcome", "last.actual", "n_reports", (error * error).alias("squared_error"))
