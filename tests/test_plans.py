"""Physical plans of the jobs: no Cartesian product, no nested-loop join and
no Python evaluation; reading scans carry the label filter and read only
the columns they need."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from vitalspan.plans import anchors, extracts, feed, first_day, readings, scores, stays

JOBS = {
    "icu_anchors": anchors.icu_anchors,
    "dropout_reasons": anchors.dropout_reasons,
    "cohort_funnel": anchors.cohort_funnel,
    "time_to_icu": anchors.time_to_icu,
    "distinct_readings": readings.distinct_readings,
    "unmapped_labels": readings.unmapped_labels,
    "orphan_rows": readings.orphan_rows,
    "first_day_extremes": first_day.first_day_extremes,
    "aligned_gradients": first_day.aligned_gradients,
    "gradient_feed": first_day.gradient_feed,
    "sort_by_record_time": first_day.sort_by_record_time,
    "hourly_vitals": first_day.hourly_vitals,
    "field_audit": feed.field_audit,
    "feed_cell_changes": feed.feed_cell_changes,
    "severity_total": scores.severity_total,
    "overlapping_encounters": stays.overlapping_encounters,
    "rolling_worst_heart_rate": stays.rolling_worst_heart_rate,
    "icu_returns": stays.icu_returns,
    "route_by_type": extracts.route_by_type,
}
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_forbidden_operators(spark, name):
    plan = _plan(JOBS[name](spark, data_dir("sf0.01")))
    assert not [op for op in FORBIDDEN if op in plan]


def test_reading_scans_are_filtered_and_pruned(spark):
    shown = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")  # all filters of a scan
    try:
        plan = _plan(first_day.first_day_extremes(spark, data_dir("sf0.01")))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", shown)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line
             and ("flowsheet" in line or "lab_results" in line)]
    assert scans
    for line in scans:
        assert "PushedFilters: [" in line and "In(label" in line and "GreaterThanOrEqual(ts" in line
        assert "recorded_at" not in line and "resulted_at" not in line
