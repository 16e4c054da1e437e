"""Streaming jobs consume tables split into several files, stop half-way,
restart from their checkpoint with the remaining files added, and must end
equal to the batch jobs over the full tables."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, spark_rows
from vitalspan.plans import anchors, first_day, readings
from vitalspan.plans.pipeline import FirstDayPipeline
from vitalspan.streaming import jobs

PARTS = 4
# The tables each job reads as streams; all others are static.
STREAMED = {
    "vitals": {"flowsheet"},
    "labs": {"lab_results"},
    "anchors": {"care_events_coded", "care_events_located"},
    "gradients": {"flowsheet", "lab_results"},
    "quarantine": {"flowsheet", "lab_results"},
    "alerts": {"flowsheet"},
}


def _split_tables(src: str, dst: str, parts_present: int, streamed: set[str]) -> None:
    """Copies the tables; streamed ones become folders of shuffled parts, of
    which only the first `parts_present` are written."""
    os.makedirs(dst, exist_ok=True)
    for name in os.listdir(src):
        if not name.endswith(".parquet"):
            continue
        table = pq.read_table(os.path.join(src, name))
        base = name[: -len(".parquet")]
        if base not in streamed:
            target = os.path.join(dst, name)
            if not os.path.exists(target):
                pq.write_table(table, target)
            continue
        folder = os.path.join(dst, name)
        os.makedirs(folder, exist_ok=True)
        order = list(range(table.num_rows))
        random.Random(11).shuffle(order)
        shuffled = table.take(order)
        size = -(-table.num_rows // PARTS)
        for i in range(parts_present):
            part = os.path.join(folder, f"part-{i:02d}.parquet")
            if not os.path.exists(part):
                pq.write_table(shuffled.slice(i * size, size), part)


@pytest.fixture(scope="module")
def split_dirs(tmp_path_factory):
    src = data_dir("sf0.001")
    work = str(tmp_path_factory.mktemp("stream-work"))
    return src, work


def _run_twice(split_dirs, fn, name):
    src, work = split_dirs
    tables = os.path.join(work, name, "tables")
    run = jobs.StreamRun(os.path.join(work, name, "run"), max_files_per_trigger=1)
    _split_tables(src, tables, 2, STREAMED[name])
    fn(tables, run)
    _split_tables(src, tables, PARTS, STREAMED[name])
    return fn(tables, run)


@pytest.mark.parametrize("name,stream_fn,batch_fn", [
    ("vitals", jobs.vital_extremes_stream, first_day.vital_extremes),
    ("labs", jobs.lab_extremes_stream, first_day.lab_extremes),
    ("anchors", jobs.icu_anchors_stream, anchors.icu_anchors),
    ("gradients", jobs.gradients_stream, first_day.aligned_gradients),
])
def test_stream_equals_batch_after_restart(spark, split_dirs, name, stream_fn, batch_fn):
    result = _run_twice(split_dirs, lambda tables, run: stream_fn(spark, tables, run), name)
    src = split_dirs[0]
    assert spark_rows(result.select(*batch_fn(spark, src).columns)) == spark_rows(batch_fn(spark, src))


def test_reading_quarantine_counts_once(spark, split_dirs):
    def fn(tables, run):
        return jobs.reading_quarantine_stream(spark, tables, run)

    typed, quarantine = _run_twice(split_dirs, fn, "quarantine")
    src = split_dirs[0]
    want = readings.typed_reading_groups(spark, src)
    assert spark_rows(typed) == spark_rows(want)
    assert spark_rows(quarantine) == spark_rows(want.filter(F.col("value").isNull()))


def test_late_alerts_exactly_once(spark, split_dirs):
    alerts = _run_twice(split_dirs, lambda tables, run: jobs.late_alerts_stream(spark, tables, run), "alerts")
    p = FirstDayPipeline.open(spark, split_dirs[0])
    want = (
        p.windowed(p.readings(include_labs=False))
        .filter(F.col("arrival") > F.col("window_end"))
        .select("link_id", "record_id", "encounter_id", "label", F.col("source_ts").alias("ts"), "raw_value",
                F.col("arrival").alias("recorded_at"))
        .distinct()
    )
    assert spark_rows(alerts) == spark_rows(want)


def test_streamed_gradients_of_an_empty_cohort(spark, split_dirs, tmp_path):
    """Without anchors no reading counts, and the result is an empty table."""
    src = split_dirs[0]
    tables = str(tmp_path / "tables")
    _split_tables(src, tables, PARTS, set())
    cohort = os.path.join(tables, "cohort_records.parquet")
    pq.write_table(pq.read_table(os.path.join(src, "cohort_records.parquet")).slice(0, 0), cohort)
    result = jobs.gradients_stream(spark, tables, jobs.StreamRun(str(tmp_path / "run")))
    assert result.columns == first_day.aligned_gradients(spark, src).columns
    assert result.count() == 0
