"""Approximate jobs stay inside their error bounds against exact values:
percentiles within one percent of rank, distinct patients within 5%."""

from __future__ import annotations

import math

import pytest

from tests.conftest import data_dir, duck_for
from vitalspan.plans import readings
from vitalspan.plans.reference_ctes import FIRST_DAY_CTES_SQL

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_percentiles_within_rank_error(spark, scale):
    folder = data_dir(scale)
    con = duck_for(folder)
    exact = dict(con.execute(FIRST_DAY_CTES_SQL + """
        SELECT concept, list(CAST(value AS DOUBLE) ORDER BY value)
        FROM (SELECT DISTINCT patient_id, concept, ts, value FROM readings) GROUP BY concept
    """).fetchall())
    rows = readings.vital_percentiles(spark, folder).collect()
    assert {r.concept for r in rows} == set(exact)
    for r in rows:
        values = exact[r.concept]
        n = len(values)
        assert r.n == n
        for q, got in ((0.01, r.p01), (0.5, r.p50), (0.99, r.p99)):
            lo = values[max(0, math.floor((q - 0.01) * n) - 1)]
            hi = values[min(n - 1, math.ceil((q + 0.01) * n))]
            assert lo <= got <= hi


@pytest.mark.parametrize("scale", SCALES)
def test_label_reach_within_five_percent(spark, scale):
    folder = data_dir(scale)
    con = duck_for(folder)
    exact = {(s, lab): (n, p) for s, lab, n, p in con.execute("""
        SELECT 'flowsheet', label, count(*), count(DISTINCT patient_id) FROM flowsheet GROUP BY label
        UNION ALL SELECT 'lab', label, count(*), count(DISTINCT patient_id) FROM lab_results GROUP BY label
    """).fetchall()}
    rows = readings.label_reach(spark, folder).collect()
    assert {(r.source, r.label) for r in rows} == set(exact)
    for r in rows:
        n, p = exact[(r.source, r.label)]
        assert r.rows == n
        assert abs(r.patients - p) <= 0.05 * p
