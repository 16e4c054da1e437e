"""Every job with a reference query must return exactly the reference
result on the small scale tables and on the odd tables (nulls, repeated
rows, repeated keys)."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_dir, duck_for, duck_rows, spark_rows
from vitalspan.plans import anchors, extracts, feed, first_day, readings, scores, stays

CASES = {
    "active_cohort": (anchors.active_cohort, anchors.ACTIVE_COHORT_SQL),
    "cohort_enrolment": (anchors.cohort_enrolment, anchors.COHORT_ENROLMENT_SQL),
    "link_patients": (anchors.link_patients, anchors.LINK_PATIENTS_SQL),
    "eligible_encounters": (anchors.eligible_encounters, anchors.ELIGIBLE_ENCOUNTERS_SQL),
    "encounter_start": (anchors.encounter_start, anchors.ENCOUNTER_START_SQL),
    "enrolment_encounter": (anchors.enrolment_encounter, anchors.ENROLMENT_ENCOUNTER_SQL),
    "classify_care_level": (anchors.classify_care_level, anchors.CLASSIFY_CARE_LEVEL_SQL),
    "encounter_events": (anchors.encounter_events, anchors.ENCOUNTER_EVENTS_SQL),
    "icu_events": (anchors.icu_events, anchors.ICU_EVENTS_SQL),
    "icu_anchors": (anchors.icu_anchors, anchors.ICU_ANCHORS_SQL),
    "age_at_anchor": (anchors.age_at_anchor, anchors.AGE_AT_ANCHOR_SQL),
    "multi_anchor_records": (anchors.multi_anchor_records, anchors.MULTI_ANCHOR_RECORDS_SQL),
    "time_to_icu": (anchors.time_to_icu, anchors.TIME_TO_ICU_SQL),
    "dropout_reasons": (anchors.dropout_reasons, anchors.DROPOUT_REASONS_SQL),
    "cohort_funnel": (anchors.cohort_funnel, anchors.COHORT_FUNNEL_SQL),
    "mrn_mismatches": (anchors.mrn_mismatches, anchors.MRN_MISMATCHES_SQL),
    "shared_patients": (anchors.shared_patients, anchors.SHARED_PATIENTS_SQL),
    "map_flowsheet_labels": (readings.map_flowsheet_labels_job, readings.MAP_FLOWSHEET_LABELS_SQL),
    "map_lab_labels": (readings.map_lab_labels_job, readings.MAP_LAB_LABELS_SQL),
    "white_cell_results": (readings.white_cell_results, readings.WHITE_CELL_RESULTS_SQL),
    "valid_vitals": (readings.valid_vitals, readings.VALID_VITALS_SQL),
    "valid_labs": (readings.valid_labs, readings.VALID_LABS_SQL),
    "normalize_fio2": (readings.normalize_fio2, readings.NORMALIZE_FIO2_SQL),
    "distinct_readings": (readings.distinct_readings, readings.DISTINCT_READINGS_SQL),
    "conflicting_readings": (readings.conflicting_readings, readings.CONFLICTING_READINGS_SQL),
    "latest_reading": (readings.latest_reading, readings.LATEST_READING_SQL),
    "typed_readings": (readings.typed_reading_groups, readings.TYPED_READINGS_SQL),
    "fio2_unit_mix": (readings.fio2_unit_mix, readings.FIO2_UNIT_MIX_SQL),
    "duplicate_readings": (readings.duplicate_readings, readings.DUPLICATE_READINGS_SQL),
    "orphan_rows": (readings.orphan_rows, readings.ORPHAN_ROWS_SQL),
    "unmapped_labels": (readings.unmapped_labels, readings.UNMAPPED_LABELS_SQL),
    "rejected_values": (readings.rejected_value_counts, readings.REJECTED_VALUES_SQL),
    "first_day_readings": (first_day.first_day_readings, first_day.FIRST_DAY_READINGS_SQL),
    "vital_extremes": (first_day.vital_extremes, first_day.VITAL_EXTREMES_SQL),
    "lab_extremes": (first_day.lab_extremes, first_day.LAB_EXTREMES_SQL),
    "fio2_max": (first_day.fio2_max, first_day.FIO2_MAX_SQL),
    "first_day_extremes": (first_day.first_day_extremes, first_day.FIRST_DAY_EXTREMES_SQL),
    "gas_series": (first_day.gas_series, first_day.GAS_SERIES_SQL),
    "aligned_gradients": (first_day.aligned_gradients, first_day.ALIGNED_GRADIENTS_SQL),
    "latest_paco2": (first_day.latest_paco2, first_day.LATEST_PACO2_SQL),
    "prior_fio2": (first_day.prior_fio2, first_day.PRIOR_FIO2_SQL),
    "gradient_extremes": (first_day.gradient_extremes, first_day.GRADIENT_EXTREMES_SQL),
    "gradient_feed": (first_day.gradient_feed, first_day.GRADIENT_FEED_SQL),
    "charting_density": (first_day.charting_density, first_day.CHARTING_DENSITY_SQL),
    "hourly_vitals": (first_day.hourly_vitals, first_day.HOURLY_VITALS_SQL),
    "late_readings": (first_day.late_readings, first_day.LATE_READINGS_SQL),
    "sort_by_record": (first_day.sort_by_record, first_day.SORT_BY_RECORD_SQL),
    "sort_by_record_time": (first_day.sort_by_record_time, first_day.SORT_BY_RECORD_TIME_SQL),
    "age_points": (scores.age_points, scores.AGE_POINTS_SQL),
    "vital_points": (scores.vital_points, scores.VITAL_POINTS_SQL),
    "lab_points": (scores.lab_points, scores.LAB_POINTS_SQL),
    "gcs_points": (scores.gcs_points, scores.GCS_POINTS_SQL),
    "oxygenation_points": (scores.oxygenation_points, scores.OXYGENATION_POINTS_SQL),
    "severity_subscores": (scores.severity_subscores, scores.SEVERITY_SUBSCORES_SQL),
    "severity_total": (scores.severity_total, scores.SEVERITY_TOTAL_SQL),
    "cohort_baseline": (scores.cohort_baseline, scores.COHORT_BASELINE_SQL),
    "icu_day_extremes": (stays.icu_day_extremes, stays.ICU_DAY_EXTREMES_SQL),
    "icu_day_rollup": (stays.icu_day_rollup, stays.ICU_DAY_EXTREMES_SQL),
    "extract_feed": (extracts.extract_feed, extracts.EXTRACT_FEED_SQL),
    "stay_chains": (stays.stay_chains, stays.STAY_CHAINS_SQL),
    "overlapping_encounters": (stays.overlapping_encounters, stays.OVERLAPPING_ENCOUNTERS_SQL),
    "icu_episodes": (stays.icu_episodes, stays.ICU_EPISODES_SQL),
    "icu_returns": (stays.icu_returns, stays.ICU_RETURNS_SQL),
    "rolling_worst_heart_rate": (stays.rolling_worst_heart_rate, stays.ROLLING_WORST_HEART_RATE_SQL),
    "route_by_type": (extracts.route_by_type, extracts.ROUTE_BY_TYPE_SQL),
    "gas_extract_ingest": (extracts.gas_extract_ingest, extracts.GAS_EXTRACT_INGEST_SQL),
    "field_audit": (feed.field_audit, feed.FIELD_AUDIT_SQL),
    "change_summary": (feed.change_summary, feed.CHANGE_SUMMARY_SQL),
    "feed_cell_changes": (feed.feed_cell_changes, feed.FEED_CELL_CHANGES_SQL),
    "record_export_json": (feed.record_export_json, feed.RECORD_EXPORT_JSON_SQL),
    "full_feed": (lambda spark, folder: feed.full_feed(spark, folder).drop("updated_at"), feed.FULL_FEED_SQL),
    "wide_extract_ingest": (extracts.wide_extract_ingest, extracts.WIDE_EXTRACT_INGEST_SQL),
    "wide_extract_export": (extracts.wide_extract_export, extracts.WIDE_EXTRACT_EXPORT_SQL),
    "gas_extract_export": (extracts.gas_extract_export, extracts.GAS_EXTRACT_EXPORT_SQL),
}

SCALES = [s for s in ("sf0.001", "sf0.01", "odd") if os.path.isdir(data_dir(s))]


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    folder = data_dir(request.param)
    return folder, duck_for(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference(spark, scale, name):
    folder, con = scale
    job, sql = CASES[name]
    df = job(spark, folder)
    expected_cols = [d[0] for d in con.execute(sql).description]
    assert df.columns == expected_cols
    got = spark_rows(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want)
    assert got == want
