"""The pipeline end to end on a hand-worked record, and the store merge
rules: an update erases with NULL, an absent record keeps its fields, a
second run changes nothing, a blocked project is left alone."""

from __future__ import annotations

import pytest

from tests.fixtures import worked_example, write_tables
from vitalspan.plans import anchors, feed, first_day
from vitalspan.plans.feed import change_summary_of
from vitalspan.plans.pipeline import FirstDayPipeline
from vitalspan.sources.tables import ClinicalTables


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    return write_tables(str(tmp_path_factory.mktemp("example")), worked_example())


def test_anchor_is_first_icu_event(spark, example_dir):
    rows = anchors.icu_anchors(spark, example_dir).collect()
    assert [(r.record_id, r.encounter_id, str(r.t0)) for r in rows] == [("1", 10, "2024-01-01 10:00:00")]
    age = anchors.age_at_anchor(spark, example_dir).collect()[0]
    assert (age.age, age.completed_years) == (45, 44)


def test_first_day_extremes(spark, example_dir):
    rows = first_day.first_day_extremes(spark, example_dir).collect()
    assert len(rows) == 1
    r = rows[0].asDict()
    assert r["record_id"] == "1" and r["age"] == 45
    assert float(r["fio2_max"]) == 0.6
    assert float(r["pao2_min"]) == 70 and float(r["pao2_max"]) == 100
    others = [k for k in r if k.endswith(("_min", "_max")) and k not in ("fio2_max", "pao2_min", "pao2_max")]
    assert all(r[k] is None for k in others)


def test_gas_series_and_gradients(spark, example_dir):
    assert first_day.gas_series(spark, example_dir).count() == 8
    grads = {str(r.ts): r.gradient for r in first_day.aligned_gradients(spark, example_dir).collect()}
    assert grads["2024-01-01 10:00:00"] is None
    assert grads["2024-01-01 11:00:00"] == pytest.approx(145.2, abs=1e-9)
    assert grads["2024-01-01 12:00:00"] == pytest.approx(125.2, abs=1e-9)
    assert grads["2024-01-02 10:00:00"] == pytest.approx(297.8, abs=1e-9)
    feed_rows = {r.record_id: (r.aao2_min, r.aao2_max) for r in first_day.gradient_feed(spark, example_dir).collect()}
    assert feed_rows["1"] == pytest.approx((125.2, 297.8), abs=1e-9)
    assert feed_rows["2"] == (-99.0, -99.0)


def test_full_feed_text_and_merge_rules(spark, example_dir):
    store = {r.record_id: r.asDict() for r in feed.full_feed(spark, example_dir).collect()}
    one, two = store["1"], store["2"]
    assert one["age"] == "45" and one["icu_admit_at"] == "2024-01-01 10:00:00"
    assert one["fio2_max"] == "0.6" and one["pao2_min"] == "70" and one["pao2_max"] == "100"
    assert one["temp_min"] is None  # stored 5, update NULL: erased
    assert (one["aao2_min"], one["aao2_max"]) == ("125.2", "297.8")
    assert (one["arf"], one["immuno_score"]) == ("1", "2")
    assert two["temp_min"] == "5" and two["hr_max"] == "120"  # no update row: kept
    assert (two["aao2_min"], two["aao2_max"]) == ("-99", "-99")


def test_second_run_changes_nothing(spark, example_dir):
    first = feed.full_feed(spark, example_dir)
    p = FirstDayPipeline(ClinicalTables(spark, example_dir).with_tables(record_store=first))
    second = feed.plan_feed(p).store
    summary = change_summary_of(first, second).collect()
    assert [(r.changed_cells, r.status) for r in summary] == [(0, "no new data")]


def test_blocked_project_is_left_unchanged(spark, tmp_path):
    tables = worked_example()
    tables["project_fields"] = [r for r in tables["project_fields"] if r["field_name"] != "wbc_max"]
    folder = write_tables(str(tmp_path / "blocked"), tables)
    audit = [(r.project_id, r.field_name) for r in feed.field_audit(spark, folder).collect()]
    assert audit == [(1, "wbc_max")]
    summary = feed.change_summary(spark, folder).collect()
    assert [(r.link_id, r.changed_cells, r.status) for r in summary] == [(1, 0, "no new data")]


def test_change_summary_counts_cells(spark, example_dir):
    cells = feed.feed_cell_changes(spark, example_dir).collect()
    summary = feed.change_summary(spark, example_dir).collect()
    assert summary[0].changed_cells == len(cells)
    assert summary[0].status == "success"
    assert {("1", "temp_min", "5", None), ("2", "aao2_min", None, "-99")} <= {
        (c.record_id, c.field, c.old_value, c.new_value) for c in cells}


def test_field_prefix_keeps_keys(spark, example_dir):
    out = feed.with_field_prefix(first_day.first_day_extremes(spark, example_dir), "icu_")
    assert out.columns[:3] == ["link_id", "record_id", "icu_age"]
    assert "icu_wbc_max" in out.columns
