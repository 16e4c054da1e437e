"""Severity-score points from banded values.

A band table is read as: points below the first bound, then for each
(inclusive lower bound, points) pair the points from that bound up. The
tables below follow the published APACHE II score (Knaus et al., Crit Care
Med 1985); they are inputs of the score, not rules of the feed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalspan.functions.values import DECIMAL

Band = tuple[int, list[tuple[str, int]]]

# APACHE II point bands: (points below the first bound, [(lower bound, points), ...]).
TEMP_BANDS: Band = (4, [("30", 3), ("32", 2), ("34", 1), ("36", 0), ("38.5", 1), ("39", 3), ("41", 4)])
MAP_BANDS: Band = (4, [("50", 2), ("70", 0), ("110", 2), ("130", 3), ("160", 4)])
HR_BANDS: Band = (4, [("40", 3), ("55", 2), ("70", 0), ("110", 2), ("140", 3), ("180", 4)])
RR_BANDS: Band = (4, [("6", 2), ("10", 1), ("12", 0), ("25", 1), ("35", 3), ("50", 4)])
PHA_BANDS: Band = (4, [("7.15", 3), ("7.25", 2), ("7.33", 0), ("7.5", 1), ("7.6", 3), ("7.7", 4)])
NA_BANDS: Band = (4, [("111", 3), ("120", 2), ("130", 0), ("150", 1), ("155", 2), ("160", 3), ("180", 4)])
K_BANDS: Band = (4, [("2.5", 2), ("3", 1), ("3.5", 0), ("5.5", 1), ("6", 3), ("7", 4)])
CR_BANDS: Band = (2, [("0.6", 0), ("1.5", 2), ("2", 3), ("3.5", 4)])
HCT_BANDS: Band = (4, [("20", 2), ("30", 0), ("46", 1), ("50", 2), ("60", 4)])
WBC_BANDS: Band = (4, [("1", 2), ("3", 0), ("15", 1), ("20", 2), ("40", 4)])
AGE_BANDS: Band = (0, [("45", 2), ("55", 3), ("65", 5), ("75", 6)])
GRADIENT_BANDS: Band = (0, [("200", 2), ("350", 3), ("500", 4)])
# PaO2 branch (FiO2 below 0.5): 4 below 55; 3 from 55; 1 from 61 to 70
# inclusive; 0 above 70.
PAO2_LOW, PAO2_MID, PAO2_HIGH = "55", "61", "70"
# FiO2 at or above this fraction scores oxygenation by the A-a gradient.
HIGH_FIO2 = "0.5"
GCS_NORMAL = 15
CHRONIC_HEALTH_POINTS = ("0", "2", "5")


def _dec(x: str) -> Column:
    return F.lit(x).cast(DECIMAL)


def band_points(value: Column, band: Band) -> Column:
    """Points of `value` under `band` as int; NULL stays NULL."""
    below, steps = band
    v = value.cast(DECIMAL)
    expr = F.lit(below)
    for bound, pts in steps:
        expr = F.when(v >= F.lit(bound).cast(DECIMAL), F.lit(pts)).otherwise(expr)
    return F.when(value.isNotNull(), expr).cast("int")


def worse_of(low: Column, high: Column, band: Band) -> Column:
    """Greater points of the two extremes, ignoring a NULL one."""
    return F.greatest(band_points(low, band), band_points(high, band))


def gcs_points(gcs_min: Column) -> Column:
    """15 minus the lowest coma scale, truncated toward zero, not clamped."""
    return (F.lit(GCS_NORMAL).cast(DECIMAL) - gcs_min).cast("int")


def pao2_points(pao2: Column) -> Column:
    v = pao2.cast(DECIMAL)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(v < _dec(PAO2_LOW), 4)
        .when(v < _dec(PAO2_MID), 3)
        .when(v <= _dec(PAO2_HIGH), 1)
        .otherwise(0)
        .cast("int")
    )
