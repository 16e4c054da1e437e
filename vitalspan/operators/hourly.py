"""Hourly minima and maxima of readings, from which those of any window follow.

The summaries of two sets of readings merge into that of both, so a stored table
of them grows with new arrivals. A window takes the extremes of the hours that
lie wholly inside it, and single readings only from the hours at its two ends.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspan.functions.values import epoch, micros_between
from vitalspan.operators.windows import FIRST_DAY, window_bounds, window_join

HOUR_KEYS = ["patient_id", "concept", "ts"]
HOUR = timedelta(hours=1)


def hour_of(ts: str) -> Column:
    """The full hour at or before a time."""
    return F.timestamp_add("HOUR", F.floor(micros_between(epoch(), F.col(ts)) / 3_600_000_000), epoch())


def hourly_extremes(readings: DataFrame) -> DataFrame:
    """(patient_id, concept, ts, low, high), one row per hour with readings; ts is its start."""
    return readings.groupBy("patient_id", "concept", hour_of("ts").alias("ts")).agg(
        F.min("value").alias("low"), F.max("value").alias("high"))


def merged(*summaries: DataFrame) -> DataFrame:
    """The hourly extremes of all readings behind the given ones."""
    return reduce(DataFrame.unionByName, summaries).groupBy(*HOUR_KEYS).agg(F.min("low").alias("low"), F.max("high").alias("high"))


def windowed_extremes(hours: DataFrame, readings: DataFrame, windows: DataFrame, start: str = "t0",
                      length: timedelta = FIRST_DAY) -> DataFrame:
    """Values that have the extremes of all readings in each window: the columns of
    `windows`, concept and value.

    `hours` summarises `readings`. Windows are closed at both ends, as in `window_join`.
    """
    whole = window_join(hours, windows, start, length).filter(F.col("ts") + F.lit(HOUR) <= F.col("window_end"))
    inside = whole.select(*windows.columns, "concept", F.explode(F.array("low", "high")).alias("value"))

    ends = window_bounds(windows, start, length)
    ends = ends.withColumn("_hour", F.explode(F.array_distinct(F.array(hour_of(start), hour_of("window_end")))))
    partly = (F.col("_hour") < F.col(start)) | (F.col("_hour") + F.lit(HOUR) > F.col("window_end"))
    single = readings.select("patient_id", "concept", "ts", "value", hour_of("ts").alias("_hour")).join(
        ends.filter(partly), ["patient_id", "_hour"]).filter(F.col("ts").between(F.col(start), F.col("window_end")))
    return inside.unionByName(single.select(*windows.columns, "concept", "value"))
