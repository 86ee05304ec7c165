"""Archived snapshots and logged runs. All rows are made up for the tests."""

from __future__ import annotations

import pytest

from lakemart.plans.archive import SnapshotArchive
from lakemart.plans.run_log import RunLog
from lakemart.sources import lake as L


def test_archive_rebuilds_every_snapshot(spark, tmp_path):
    snapshots = {
        "1": [("a", "x"), ("b", None), ("b", None), ("c", "")],
        "2": [("a", "x"), ("b", None), ("d", "y")],
        "3": [],
        "4": [("a", "x"), ("b", None)],
    }
    archive = SnapshotArchive(spark, str(tmp_path / "archive"))
    with pytest.raises(FileNotFoundError):
        archive.versions()
    for stamp, rows in snapshots.items():
        assert archive.add(spark.createDataFrame(rows, "k string, v string"), stamp)
    assert not archive.add(spark.createDataFrame([("late", "z")], "k string, v string"), "4")
    with pytest.raises(ValueError, match="older"):
        archive.add(spark.createDataFrame([], "k string, v string"), "0")
    got = sorted(tuple(r) for r in archive.versions().fillna("NULL").collect())
    assert got == [
        ("a", "x", 1, "1", "2"), ("a", "x", 1, "4", "4"), ("b", "NULL", 1, "2", "2"), ("b", "NULL", 1, "4", "4"),
        ("b", "NULL", 2, "1", "1"), ("c", "", 1, "1", "1"), ("d", "y", 1, "2", "2")]
    for stamp, rows in snapshots.items():
        assert sorted(map(repr, (tuple(r) for r in archive.rows_at(stamp).collect()))) == sorted(map(repr, rows))


def test_archive_stores_only_changes_and_takes_new_columns(spark, tmp_path):
    archive = SnapshotArchive(spark, str(tmp_path))
    archive.add(spark.range(100).selectExpr("id k", "'x' v"), "1")
    archive.add(spark.range(100).selectExpr("if(id = 7, 'new', NULL) w", "id k", "'x' v"), "2")
    assert spark.read.parquet(L.snapshot_path(str(tmp_path), "2")).count() == 2  # one row ended, one began
    assert {r["w"] for r in archive.rows_at("2").collect()} == {None, "new"} and archive.rows_at("2").count() == 100


def test_a_failed_stage_is_logged_and_raised(spark, tmp_path):
    log = RunLog(spark, str(tmp_path / "log"))
    assert log.read().count() == 0

    def fail():
        raise ValueError("no rows today")

    assert log.run({"land": lambda: 3, "gate": lambda: None}) == 1
    with pytest.raises(ValueError, match="no rows today"):
        log.run({"land": lambda: 4, "clean": fail, "gate": lambda: None})
    got = [tuple(r) for r in log.read().orderBy("run_no", "stage_no").select("run_no", "stage", "outcome", "row_count", "reason").collect()]
    assert got == [
        (1, "land", "done", 3, None), (1, "gate", "done", None, None),
        (2, "land", "done", 4, None), (2, "clean", "failed", None, "ValueError: no rows today"), (2, "gate", "skipped", None, None)]
    assert log.unfinished() == []

    def killed():
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        log.run({"land": killed})
    assert log.unfinished() == [3]
