"""Severity of ICU stays, control groups and written-back scores, against the
study jobs and brute force."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vitalspan.operators import scoring as sc
from vitalspan.plans import feed, scores, severity, stays
from vitalspan.plans.pipeline import FirstDayPipeline
from vitalspan.sources.tables import ClinicalTables

SCALES = ["sf0.001", "odd"]


def points(value, band):
    if value is None:
        return None
    below, steps = band
    return [below, *(p for bound, p in steps if Decimal(str(value)) >= Decimal(bound))][-1]


def worse(low, high, band):
    return max((p for p in (points(low, band), points(high, band)) if p is not None), default=None)


@pytest.fixture(scope="module", params=SCALES)
def scored(spark, request):
    folder = data_dir(request.param)
    rows = severity.StayPipeline(ClinicalTables(spark, folder)).severity().collect()
    return folder, {r.encounter_id: r for r in rows}


def test_all_stays_are_scored_by_their_first_day(spark, scored):
    folder, rows = scored
    days = {r.encounter_id: r for r in stays.icu_day_extremes(spark, folder).filter("day = 1").collect()}
    assert set(days) <= set(rows)
    for encounter, row in rows.items():
        day = days[encounter].asDict() if encounter in days else {}
        for concept, band in {**scores.VITAL_BANDS, **scores.LAB_BANDS}.items():
            assert row[f"{concept}_score"] == worse(day.get(f"{concept}_min"), day.get(f"{concept}_max"), band)
        parts = [row[name] for name in severity.PHYSIOLOGY]
        assert row.physiology == sum(p or 0 for p in parts) and row.n_missing == parts.count(None)


def test_records_with_one_anchor_score_like_their_stay(spark, scored):
    folder, rows = scored
    p = FirstDayPipeline.open(spark, folder)
    single = p.anchors.groupBy("link_id", "record_id").agg(F.count("*").alias("n"), F.min("encounter_id").alias("encounter_id")).filter("n = 1")
    # Only stored records have gradients in the study jobs.
    single = single.join(p.roster, ["link_id", "record_id"], "left_semi")
    want = scores.severity_subscores(spark, folder).join(single, ["link_id", "record_id"]).collect()
    compared = 0
    for record in want:
        if record.encounter_id in rows:
            row = rows[record.encounter_id]
            same = [name for name in severity.SUBSCORES if name != "cr_score"]  # renal failure doubles it
            assert [row[name] for name in same] == [record[name] for name in same]
            compared += 1
    assert compared > 3


def test_adjoining_periods_make_up_the_joint_period(spark, scored):
    folder, rows = scored
    cuts = [dt.datetime(2023, 6, 1), dt.datetime(2024, 1, 15, 12), dt.datetime(2024, 9, 1)]
    parts = [r for a, b in zip(cuts, cuts[1:]) for r in severity.icu_period_severity(spark, folder, a, b).collect()]
    assert sorted(map(tuple, parts), key=str) == sorted(
        (tuple(r) for r in rows.values() if cuts[0] <= r.t0 < cuts[-1]), key=str)


@pytest.mark.parametrize("number,years", [(3, 5), (40, 2)])
def test_controls_equal_brute_force(spark, scored, number, years):
    folder, rows = scored
    t = ClinicalTables(spark, folder)
    studied = {r.mrn.strip(" ") for r in t.cohort_records.collect() if r.mrn is not None}
    outside = {r.patient_id for r in t.patients.collect() if r.mrn.strip(" ") not in studied}
    cases = {}
    for a in FirstDayPipeline(t).anchors.filter("t0 is not null").collect():
        key = (a.link_id, a.record_id)
        cases[key] = min(cases.get(key, (dt.datetime.max, 0)), (a.t0, a.encounter_id))
    want = set()
    for key, (_, encounter) in cases.items():
        case, best = rows[encounter], {}
        for r in rows.values():
            if r.patient_id in outside and None not in (r.age, case.age) and abs(r.age - case.age) <= years:
                rank = (abs(r.physiology - case.physiology), abs(r.age - case.age), abs(r.t0 - case.t0), r.encounter_id)
                best[r.patient_id] = min(best.get(r.patient_id, (10**9,)), rank)
        for place, (*_, control) in enumerate(sorted(best.values())[:number], 1):
            r = rows[control]
            want.add((*key, place, encounter, control, r.physiology - case.physiology, r.age - case.age))
    got = severity.matched_controls(spark, folder, number, years).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_many_like_controls_are_compared_by_time(spark):
    """Cases with many controls of their own age and physiology meet few of them."""
    draw, start = random.Random(5), dt.datetime(2024, 1, 1)
    stays_of = "encounter_id bigint, patient_id bigint, t0 timestamp_ntz, age bigint, physiology int"
    # Patients return, and several stays begin at one time.
    controls = [(i, draw.randrange(250), start + dt.timedelta(hours=draw.randrange(900)), 60 + i % 2, 7) for i in range(800)]
    cases = [(1000 + i, None, start + dt.timedelta(hours=draw.randrange(900)), 60 + i % 2, 7) for i in range(200)]
    want = set()
    for case, _, t0, age, _ in cases:
        best = {}
        for control, patient, t, other_age, _ in controls:
            rank = (abs(other_age - age), abs(t - t0), control, other_age - age)
            best[patient] = min(best.get(patient, (9,)), rank)
        want |= {(case, place, case, control, 0, gap) for place, (_, _, control, gap) in enumerate(sorted(best.values())[:3], 1)}
    seekers = spark.createDataFrame(cases, stays_of).withColumn("case_no", F.col("encounter_id"))
    pool = spark.createDataFrame(controls, stays_of)
    got = severity.nearest_controls(seekers, pool, ["case_no"], 3, 5).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    side = pool.select(F.col("age").alias("at_age"), F.col("physiology").alias("at_physiology"), "patient_id",
                       F.col("encounter_id").alias("control_encounter_id"), F.col("t0").alias("control_t0"))
    left = seekers.select("case_no", F.col("encounter_id").alias("case_encounter_id"), "t0", "age", "physiology")
    alike = severity.beside_in_time(left, side, ["case_no"], 3)
    assert alike.select("case_no").distinct().count() > 180


def number_of(text):
    try:
        return Decimal(text) if text is not None and text.isascii() and text.strip() == text else None
    except InvalidOperation:
        return None


@pytest.mark.parametrize("scale", SCALES)
def test_written_scores_equal_brute_force(spark, scale):
    folder = data_dir(scale)
    t = ClinicalTables(spark, folder)
    blocked = {r.link_id for r in feed.blocked_links(t.project_fields).collect()}
    calc = {(r.project_id, r.field_name) for r in t.project_dictionary.collect() if r.field_type == "calc"}
    entries = {(r.link_id, r.record_id): r for r in t.record_entries.collect()}
    want = set()
    for r in feed.full_feed(spark, folder).collect():
        v = {f: number_of(r[f]) for f in feed.FED_FIELDS if f != "icu_admit_at"}
        new = {"age_score": points(v["age"], sc.AGE_BANDS)}
        for c, band in {**scores.VITAL_BANDS, **scores.LAB_BANDS}.items():
            new[f"{c}_score"] = worse(v[f"{c}_min"], v[f"{c}_max"], band)
        if r.arf == "1" and new["cr_score"] is not None:
            new["cr_score"] *= 2
        new["gcs_score"] = None if v["gcs_min"] is None else int(15 - v["gcs_min"])
        if v["fio2_max"] is not None and v["fio2_max"] >= Decimal("0.5"):
            new["o2_score"] = None if v["aao2_max"] == -99 else points(v["aao2_max"], sc.GRADIENT_BANDS)
        else:
            low = v["pao2_min"]
            new["o2_score"] = None if low is None else 4 if low < 55 else 3 if low < 61 else 1 if low <= 70 else 0
        entry = entries.get((r.link_id, r.record_id))
        row, numbers = {}, [int(r.immuno_score) if r.immuno_score in ("0", "2", "5") else None]
        for name in severity.SUBSCORES:
            old = entry[name] if entry else None
            fresh = r.link_id not in blocked and (r.link_id, name) in calc
            row[name] = (None if new[name] is None else str(new[name])) if fresh else old
            numbers.append(new[name] if fresh else int(old) if old and old.isascii() and old.isdigit() else None)
        total = None if None in numbers else str(sum(numbers))
        row["score"] = total if r.link_id not in blocked and (r.link_id, "score") in calc else entry["score"] if entry else None
        want.add((r.link_id, r.record_id, *row.values()))
    got = severity.score_writeback(spark, folder).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
