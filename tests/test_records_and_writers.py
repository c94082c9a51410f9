"""Record merges against brute force, and text-preserving delimited writes."""

import pytest

from featurecast.operators import records
from featurecast.operators.records import collapse_copies, latest_revisions, merge_revisions
from featurecast.sources import writers
from featurecast.sources.writers import read_csv, write_csv

REQ_SCHEMA = "request_id long, revision int, price string"
# Made-up request revisions for the test, with a late lower revision and an exact re-send.
REQS = [(1, 1, "10"), (1, 3, "12"), (1, 2, "11"), (2, 1, None), (2, 1, None), (3, 2, " 7 ")]


def test_latest_revision_any_batch_split(spark):
    df = spark.createDataFrame(REQS, REQ_SCHEMA)
    expected = {(1, 3, "12"), (2, 1, None), (3, 2, " 7 ")}
    assert {tuple(r) for r in latest_revisions(df).collect()} == expected
    current = None
    for i in range(len(REQS)):
        current = merge_revisions(current, spark.createDataFrame([REQS[i]], REQ_SCHEMA))
    assert {tuple(r) for r in current.collect()} == expected
    again = merge_revisions(current, df)
    assert {tuple(r) for r in again.collect()} == expected


@pytest.mark.parametrize("most", [0, 100])
def test_collapse_copies_with_and_without_broadcast(spark, monkeypatch, most):
    monkeypatch.setattr(records, "MOST_BROADCAST_HASHES", most)
    # Nulls do not count in hashes: the first four rows have the same one.
    rows = [(4, "a", None), (3, None, "a"), (None, None, "a"), (4, "a", None), (5, "b", "a"), (5, "c", "a")]
    df = spark.createDataFrame(rows, "line_no long, x string, y string")
    got = sorted(tuple(r) for r in collapse_copies(df, "line_no").collect())
    assert got == sorted([(4, "a", None, 2), (3, None, "a", 2), (5, "b", "a", 1), (5, "c", "a", 1)])


def test_collapse_copies_brute_force(spark):
    rows = [(1, "a", None), (2, "a", None), (3, "a", ""), (4, "A", None), (5, "a", None)]
    df = spark.createDataFrame(rows, "line_no long, x string, y string")
    got = {(r["line_no"], r["n_copies"]) for r in collapse_copies(df, "line_no").collect()}
    groups = {}
    for k, x, y in rows:
        groups.setdefault((x, y), []).append(k)
    assert got == {(min(v), len(v)) for v in groups.values()}


def test_text_survives_csv(spark, tmp_path):
    # Made-up cell texts for the test: quotes, delimiters, spaces, tabs, emoji, newline, null and ''.
    rows = [(1, None), (2, ""), (3, ' "q", x '), (4, "a\tb"), (5, "日本😀"), (6, "007"), (7, "line\nbreak")]
    df = spark.createDataFrame(rows, "k long, t string")
    for delim in ("comma", "tab"):
        path = str(tmp_path / delim)
        write_csv(df, path, delimiter=delim)
        back = read_csv(spark, path, "k long, t string", delim)
        assert sorted(tuple(r) for r in back.collect()) == rows


def test_csv_files_are_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(writers, "ROWS_PER_FILE", 3)
    write_csv(spark.range(8).coalesce(1), str(tmp_path / "rows"))
    sizes = [len(f.read_text().splitlines()) - 1 for f in (tmp_path / "rows").glob("part-*")]
    assert sorted(sizes) == [2, 3, 3]
    assert read_csv(spark, str(tmp_path / "rows"), "id long").count() == 8


def test_only_a_missing_table_reads_as_none(spark, tmp_path):
    from featurecast.sources.tables import read_if_there

    assert read_if_there(spark, str(tmp_path / "nothing")) is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_bytes(b"not a table")
    with pytest.raises(Exception):
        read_if_there(spark, str(tmp_path / "broken"))
