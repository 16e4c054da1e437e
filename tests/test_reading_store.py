"""Readings kept in buckets, and scans bounded by the windows' times."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

import pytest

from tests.conftest import data_dir, spark_rows
from vitalspan.operators import windows
from vitalspan.plans import pipeline
from vitalspan.plans.pipeline import KEYS, FirstDayPipeline
from vitalspan.session import run_folder
from vitalspan.sources.reading_store import ReadingStore
from vitalspan.sources.tables import ClinicalTables


def plan_of(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("formatted")
    return text.getvalue()


@pytest.fixture
def no_broadcast(spark, monkeypatch):
    monkeypatch.setattr(pipeline, "MAX_BROADCAST_ANCHORS", 0)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_stored_readings_join_without_moving(spark, no_broadcast):
    plain = FirstDayPipeline.open(spark, data_dir("sf0.001"))
    path = run_folder(spark, "reading-store")
    store = ReadingStore(spark, path, buckets=12)
    everything = plain.readings().persist()
    store.append(everything.filter("arrival < timestamp_ntz'2024-01-01'"))
    store.append(everything.filter("arrival >= timestamp_ntz'2024-01-01'"))
    stored = FirstDayPipeline(plain.tables, stored=ReadingStore(spark, path, buckets=12).readings())

    joined = stored.first_day_readings
    text = plan_of(joined)
    assert "Bucketed: true" in text
    # One exchange, for the anchors.
    tree = text.split("\n\n")[0]
    assert len(re.findall(r"\bExchange\b", tree)) == 1, tree
    assert spark_rows(joined.select("record_id", "encounter_id", "concept", "ts", "value")) == spark_rows(
        plain.first_day_readings.select("record_id", "encounter_id", "concept", "ts", "value"))
    assert spark_rows(stored.first_day_extremes) == spark_rows(plain.first_day_extremes)


def test_scans_are_bounded_by_the_windows(spark):
    p = FirstDayPipeline.open(spark, data_dir("sf0.001"))
    text = plan_of(p.first_day_readings)
    pushed = [line for line in text.splitlines() if "PushedFilters" in line and "ts" in line]
    assert len(pushed) == 2
    assert all("GreaterThanOrEqual(ts" in line and "LessThanOrEqual(ts" in line for line in pushed)


def test_no_reading_is_lost_at_either_end(spark):
    """Two made-up anchors with readings at, just inside and just outside their ends."""
    start, last = dt.datetime(2024, 1, 1, 8, 0, 0), dt.datetime(2024, 3, 1, 9, 30, 15)
    end = last + windows.FIRST_DAY
    ms = dt.timedelta(milliseconds=1)
    times = {start - ms: False, start: True, start + ms: True, end: True, end + 999 * ms: True, end + 1000 * ms: False}
    frames = {
        "flowsheet": [(1, t, t, "HR", "80") for t in times],
        "lab_results": [(1, t, t, "Na", None, None, "140") for t in times],
        "vocabulary": [("flowsheet", "HR", None, None, "hr"), ("lab", "Na", None, None, "na")],
    }
    from vitalspan.sources.tables import TABLE_SCHEMAS

    tables = ClinicalTables(spark, "", {n: spark.createDataFrame(r, TABLE_SCHEMAS[n]) for n, r in frames.items()})
    p = FirstDayPipeline(tables)
    p.__dict__["anchors"] = spark.createDataFrame(
        [(1, "1", 1, 1, start), (1, "2", 1, 2, last)],
        "link_id long, record_id string, patient_id long, encounter_id long, t0 timestamp_ntz")
    p._anchor_rows, p._anchor_times = 2, [start, last]
    got = {(r.concept, r.source_ts) for r in p.first_day_readings.collect()}
    assert got == {(c, t) for c in ("hr", "na") for t, counts in times.items() if counts}
    inside = [(r.concept, r.ts) for r in p.charted_in_windows().collect()]
    assert sorted(inside) == sorted((c, t.replace(microsecond=0)) for c, t in got)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_only_rows_inside_windows_are_parsed(spark, scale):
    p = FirstDayPipeline.open(spark, data_dir(scale))
    charted = p.charted_in_windows()
    # A filter on the text would run in the scan, on every row.
    conditions = [line for line in plan_of(charted).splitlines() if line.startswith("Condition")]
    assert conditions and not any("RLIKE" in line for line in conditions)
    columns = [*KEYS, "source", "arrival", "concept", "ts", "value"]
    assert spark_rows(charted.filter("value is not null").select(*columns)) == spark_rows(
        p.first_day_readings.select(*columns))


def test_shared_readings_come_from_rows_inside_windows(spark, monkeypatch):
    """Sharing the windows never asks for the parsed readings of whole tables."""
    p = FirstDayPipeline.open(spark, data_dir("sf0.001"))
    expected = spark_rows(p.first_day_extremes)
    shared = FirstDayPipeline.open(spark, data_dir("sf0.001"))
    monkeypatch.setattr(shared, "readings", None)
    assert spark_rows(shared.share_windows().first_day_extremes) == expected


def test_latest_paco2_reads_lab_results_only(spark):
    tables = ClinicalTables(spark, data_dir("sf0.001")).with_tables(flowsheet=None)
    assert FirstDayPipeline(tables).latest_paco2.count() > 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_readings_of_window_days_serve_all_windows(spark, scale):
    plain = FirstDayPipeline.open(spark, data_dir(scale))
    kept = plain.readings_of_window_days()
    assert kept.count() < plain.readings().count()
    stored = FirstDayPipeline(plain.tables, stored=kept)
    assert spark_rows(stored.first_day_extremes) == spark_rows(plain.first_day_extremes)
    assert spark_rows(stored.gradient_feed) == spark_rows(plain.gradient_feed)
