"""Band join of readings to per-record time windows.

A reading belongs to an anchor when it is the anchor's patient's and
t0 <= ts <= t0 + length. Joining on patient alone would send every reading
of a long-stay patient to one task. Instead each anchor is expanded to the
calendar days its window touches (two for a 24-hour window) and the join
key is (patient_id, day): a hot patient is spread over its days, the
anchor side stays tiny, and the band condition is a residual filter.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspan.functions.values import to_second

FIRST_DAY = timedelta(hours=24)


def _interval(length: timedelta):
    micros = int(length.total_seconds() * 1_000_000)
    return F.expr(f"make_dt_interval(0, 0, 0, {micros} / 1000000.0)")


def window_bounds(anchors: DataFrame, start: str = "t0", length: timedelta = FIRST_DAY) -> DataFrame:
    """Anchors with `window_end` = start + length; NULL starts are dropped."""
    return anchors.filter(F.col(start).isNotNull()).withColumn(
        "window_end", F.col(start) + _interval(length)
    )


def window_days(anchors: DataFrame, start: str = "t0", length: timedelta = FIRST_DAY) -> DataFrame:
    """Anchors with their `window_end`, once for each `_day` that the window touches."""
    return window_bounds(anchors, start, length).withColumn(
        "_day", F.explode(F.sequence(F.to_date(start), F.to_date("window_end"))))


def window_join(readings: DataFrame, anchors: DataFrame, start: str = "t0",
                length: timedelta = FIRST_DAY, time_col: str = "ts",
                key: str = "patient_id", broadcast_anchors: bool = False, whole_seconds: bool = False) -> DataFrame:
    """Readings inside [start, start + length], both ends inclusive, paired
    with every anchor whose window holds them (a reading can serve several
    records or stays).

    `broadcast_anchors` ships the anchor side to every task, so the reading
    side is never shuffled; callers set it only after checking the anchor
    count against a bound. Otherwise the join shuffles on (key, day), where
    readings from a `ReadingStore` stay in their buckets, and adaptive
    execution may still pick a broadcast from runtime sizes. A `day` column of
    the readings must be the day of `time_col`. With `whole_seconds`, times
    count without their fraction, which is cut only on days that match."""
    anchor_days = window_days(anchors, start, length)
    if broadcast_anchors:
        anchor_days = F.broadcast(anchor_days)
    # Stored readings already have their day, by which they are bucketed.
    stored = "day" in readings.columns
    r = readings.withColumnRenamed("day", "_day") if stored else readings.withColumn("_day", F.to_date(time_col))
    time = to_second(time_col) if whole_seconds else F.col(time_col)
    joined = r.join(anchor_days, [key, "_day"]).filter((time >= F.col(start)) & (time <= F.col("window_end")))
    return joined.drop("_day")
