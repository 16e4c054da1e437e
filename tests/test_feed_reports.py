"""What the jobs write beside their result: reports of a feed and the quarantine."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_dir
from tests.fixtures import worked_example, write_tables
from vitalspan.plans import feed, readings
from vitalspan.plans.pipeline import FirstDayPipeline


@pytest.fixture
def written(monkeypatch, tmp_path):
    """The folder that jobs write to in this test."""
    for jobs in (feed, readings):
        monkeypatch.setattr(jobs, "run_folder", lambda spark, name: str(tmp_path / name))
    return tmp_path


def _report(spark, folder) -> list[tuple]:
    rows = spark.read.parquet(f"{folder}/report").collect()
    return [(r.link_id, r.changed_cells, r.changed_records, r.status) for r in rows]


def test_full_feed_reports_changed_cells(spark, written):
    tables = write_tables(str(written / "tables"), worked_example())
    feed.full_feed(spark, tables)
    cells = feed.feed_cell_changes(spark, tables).collect()
    assert _report(spark, written / "record_store") == [(1, len(cells), len({c.record_id for c in cells}), "success")]


@pytest.mark.parametrize("update", ["extract_text", "gradient_text"])
def test_updates_with_repeated_keys_write_nothing(spark, written, monkeypatch, update):
    plan = feed.plan_feed

    def repeated(*args):
        run = plan(*args)
        setattr(run, update, getattr(run, update).union(getattr(run, update)))
        return run

    monkeypatch.setattr(feed, "plan_feed", repeated)
    tables = write_tables(str(written / "tables"), worked_example())
    with pytest.raises(ValueError, match="duplicate"):
        feed.run_feed(FirstDayPipeline.open(spark, tables), str(written / "store"))
    assert not os.path.exists(written / "store")


def test_project_feed_reports_failure_for_a_missing_field(spark, written):
    tables = worked_example()
    tables["project_fields"] = [r for r in tables["project_fields"] if r["field_name"] != "wbc_max"]
    rows = feed.project_feed(spark, write_tables(str(written / "tables"), tables), 1).collect()
    assert [r.changed_cells for r in rows] == [0, 0]
    assert _report(spark, written / "project_feed") == [(1, 0, 0, "failure")]


def test_rejected_values_are_kept_in_quarantine(spark, written):
    report = readings.rejected_values(spark, data_dir("sf0.001")).collect()
    kept = spark.read.parquet(str(written / "rejected_values" / "quarantine"))
    counts = {(r.concept, r.reason): r["count"] for r in kept.groupBy("concept", "reason").count().collect()}
    assert counts and counts == {(r.concept, r.reason): r.rows for r in report}
