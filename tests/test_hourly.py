"""Extremes of windows from hourly summaries, on readings made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from vitalspan.operators.hourly import hourly_extremes, merged, windowed_extremes

START = dt.datetime(2023, 12, 31, 5)


@pytest.mark.parametrize("hours", [1, 3, 24])
def test_window_extremes_equal_all_readings(spark, hours):
    rng = random.Random(hours)
    length = dt.timedelta(hours=hours)
    # Whole minutes and hours, so that many readings lie on the borders.
    readings = [(rng.randint(1, 3), rng.choice(["hr", "na"]), START + dt.timedelta(minutes=rng.choice([1, 30, 60]) * rng.randint(0, 60)),
                 rng.randint(0, 500)) for _ in range(900)]
    windows = [(i, rng.randint(1, 4), START + dt.timedelta(minutes=rng.choice([1, 30, 60]) * rng.randint(-9, 50))) for i in range(80)]
    frame = spark.createDataFrame(readings, "patient_id long, concept string, ts timestamp_ntz, value int").repartition(3)
    early = F.col("value") % 2 == 0
    summary = merged(hourly_extremes(frame.filter(early)), hourly_extremes(frame.filter(~early)))
    found = windowed_extremes(summary, frame, spark.createDataFrame(windows, "w long, patient_id long, t0 timestamp_ntz"), length=length)
    got = {(r.w, r.concept): (r.low, r.high) for r in found.groupBy("w", "concept").agg(
        F.min("value").alias("low"), F.max("value").alias("high")).collect()}
    want = {}
    for w, patient, t0 in windows:
        for concept in ("hr", "na"):
            values = [v for p, c, t, v in readings if p == patient and c == concept and t0 <= t <= t0 + length]
            if values:
                want[w, concept] = min(values), max(values)
    assert got == want
