"""Readings are compared and counted in shares that do not grow with their number."""

import pytest

from tests.conftest import data_dir
from vitalspan.operators import readings as operators
from vitalspan.plans import readings
from vitalspan.streaming import jobs


@pytest.mark.parametrize("job", [
    readings.conflicting_readings, readings.distinct_readings, readings.typed_reading_groups, jobs.stream_reading_quarantine])
def test_more_readings_are_dealt_to_more_tasks(spark, monkeypatch, job):
    monkeypatch.setattr(operators, "READINGS_PER_TASK", 100)
    tables = data_dir("sf0.001")
    number = sum(spark.read.parquet(f"{tables}/{name}.parquet").count() for name in ("flowsheet", "lab_results"))
    # Equal readings may be counted together before they are dealt.
    assert job(spark, tables).rdd.getNumPartitions() >= number // 110
