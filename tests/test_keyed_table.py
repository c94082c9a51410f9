"""Keyed tables and the matching of two streams, also when a batch is stopped halfway."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from featurecast.operators.encoding import EncoderState
from featurecast.operators.model import init_weights
from featurecast.sources import keyed_table
from featurecast.spec import ColumnSpec, FeatureSpec
from featurecast.streaming import jobs

SCHEMA = "k long, n long"


def summed(rows):
    return rows.groupBy("k").agg(F.sum("n").alias("n"))


def test_a_stopped_batch_is_merged_once(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "table")
    batches = [spark.createDataFrame([(k, 1) for k in keys], SCHEMA) for keys in (range(20), [3, 3, 40], [], [5])]
    for n, batch in enumerate(batches):
        if n == 1:  # stopped after its rows were written, before they were recorded
            with monkeypatch.context() as stopped:
                stopped.setattr(type(spark), "createDataFrame", lambda *_, **__: (_ for _ in ()).throw(InterruptedError))
                with pytest.raises(InterruptedError):
                    keyed_table.merge_batch(table, batch, n, ["k"], summed, buckets=8)
            found = keyed_table.read_keyed(spark, table, batch.schema)
            assert sorted(map(tuple, found.collect())) == [(k, 1) for k in range(20)]
        keyed_table.merge_batch(table, batch, n, ["k"], summed, buckets=8)
    keyed_table.merge_batch(table, batches[3], 3, ["k"], summed, buckets=8)  # replayed
    expected = {k: 1 for k in range(20)} | {3: 3, 40: 1, 5: 2}
    assert dict(map(tuple, keyed_table.read_keyed(spark, table, batches[0].schema).collect())) == expected
    assert keyed_table.read_keyed(spark, str(tmp_path / "none"), batches[0].schema).count() == 0


@pytest.fixture(scope="module")
def model(spark):
    spec = FeatureSpec("quantity", (ColumnSpec(1, "ymd_date", "date"),))
    state = EncoderState(spec, spark.createDataFrame([], "column_name string, value string, id bigint"), {}, "", {})
    return state, init_weights(spec.feature_names(), [r[4] for r in state.layout()], 2, 3)


def test_streams_match_in_any_order(spark, tmp_path, model):
    requests = [(1, 1, "2022-01-01"), (1, 2, "2022-01-02"), (1, 2, "2022-01-02"), (2, 1, "2022-02-03"), (3, 1, None)]
    at = [dt.datetime(2022, 3, day) for day in range(1, 9)]
    reports = [(1, 1, 1, at[0], "5"), (2, 1, 2, at[3], " 7 "), (3, 1, 2, at[2], "8"), (4, 1, 2, at[3], "9.5"), (5, 2, 1, at[7], "nan"),
               (6, 3, 1, at[6], "1"), (7, 9, 1, at[6], "4")]
    requests = spark.createDataFrame(requests, "request_id long, revision int, ymd_date string")
    reports = spark.createDataFrame(reports, "report_id long, request_id long, revision int, reported_at timestamp, quantity string")

    def run(name, *waves):
        root = str(tmp_path / name)
        for wave in waves:
            for kind, rows in zip(("requests", "reports"), wave):
                rows.coalesce(1).write.mode("append").parquet(f"{root}/{kind}")
            jobs.run(jobs.match_actuals(jobs.landed(spark, f"{root}/requests", requests.schema),
                                        jobs.landed(spark, f"{root}/reports", reports.schema), *model, f"{root}/table", f"{root}/log"))
        return sorted(map(tuple, jobs.matched(spark, f"{root}/table").collect()))

    once = run("once", (requests, reports))
    assert [(r[0], r[1], r[3], r[4]) for r in once] == [(1, 1, 5.0, 1), (1, 2, 9.5, 3), (3, 1, 1.0, 1)]
    assert all(r[5] == (r[2] - r[3]) ** 2 for r in once)
    late = run("late", (requests.limit(0), reports.filter("report_id > 3")), (requests, reports.limit(0)),
               (requests.filter("revision = 2"), reports.filter("report_id <= 3")))
    assert late == once
