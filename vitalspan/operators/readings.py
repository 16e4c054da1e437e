"""Cleaning of charted readings: parse, range-check, normalise units.

Both reading tables are scanned once per job: labels are mapped with the
vocabulary (prefiltered in the scan), values parsed by the strict numeral
rule, and each concept's validity rule applied in a single projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspan.functions.values import DECIMAL, fio2_fraction, is_numeral, parse_number, to_second
from vitalspan.operators.vocabulary import (
    VITAL_CONCEPTS,
    Vocabulary,
    map_flowsheet_labels,
    map_lab_labels,
)

# Sentinel ceiling: values at or above it are placeholders, not readings.
SENTINEL = 9999999
# Readings that one task compares or counts.
READINGS_PER_TASK = 250_000


def _dec(x) -> Column:
    return F.lit(x).cast(DECIMAL)


def vital_value(value: Column) -> Column:
    """Keeps 0 <= v < 9999999."""
    return F.when((value >= _dec(0)) & (value < _dec(SENTINEL)), value)


def lab_value(value: Column) -> Column:
    """Keeps v < 9999999; negatives pass."""
    return F.when(value < _dec(SENTINEL), value)


def _numbers(mapped: DataFrame, numerals_only: bool) -> DataFrame:
    """`mapped` with `number`, the parsed raw_value. With `numerals_only`,
    rows that are not numerals are dropped first and the rest are cast
    directly: the pattern is then matched once per row, instead of once per
    use of `number` in the range rules that Spark pushes into the scan
    filter."""
    if numerals_only:
        return mapped.filter(is_numeral("raw_value")).withColumn(
            "number", F.col("raw_value").try_cast(DECIMAL))
    return mapped.withColumn("number", parse_number(F.col("raw_value")))


def clean_flowsheet(flowsheet: DataFrame, vocab: Vocabulary,
                    concepts: tuple[str, ...] | None = None, numerals_only: bool = False) -> DataFrame:
    """Mapped flowsheet rows with `number` (parsed text) and `value` (the
    number after the concept's rule: vital range or FiO2 normalisation)."""
    mapped = _numbers(map_flowsheet_labels(flowsheet, vocab, concepts), numerals_only)
    value = (
        F.when(F.col("concept") == "fio2", fio2_fraction(F.col("number")))
        .when(F.col("concept").isin(list(VITAL_CONCEPTS)), vital_value(F.col("number")))
    )
    return mapped.withColumn("value", value)


def clean_labs(labs: DataFrame, vocab: Vocabulary,
               concepts: tuple[str, ...] | None = None, numerals_only: bool = False) -> DataFrame:
    """Mapped lab rows with `number` and `value` (below the sentinel)."""
    mapped = _numbers(map_lab_labels(labs, vocab, concepts), numerals_only)
    return mapped.withColumn("value", lab_value(F.col("number")))


def valid_readings(flowsheet: DataFrame | None, labs: DataFrame | None, vocab: Vocabulary,
                   flowsheet_concepts: tuple[str, ...] | None = None,
                   lab_concepts: tuple[str, ...] | None = None,
                   include_flowsheet: bool = True, include_labs: bool = True) -> DataFrame:
    """Valid readings of both tables, ts cut to whole seconds:
    (patient_id, source, label, raw_value, arrival, concept, source_ts, ts,
    value); source_ts is the time as charted."""
    parts = []
    if include_flowsheet:
        fs = clean_flowsheet(flowsheet, vocab, flowsheet_concepts, numerals_only=True).filter(
            F.col("value").isNotNull())
        parts.append(fs.select(
            "patient_id", F.lit("flowsheet").alias("source"), "label", "raw_value",
            F.col("recorded_at").alias("arrival"), "concept", F.col("ts").alias("source_ts"),
            to_second("ts").alias("ts"), "value",
        ))
    if include_labs:
        lb = clean_labs(labs, vocab, lab_concepts, numerals_only=True).filter(F.col("value").isNotNull())
        parts.append(lb.select(
            "patient_id", F.lit("lab").alias("source"), "label", "raw_value",
            F.col("resulted_at").alias("arrival"), "concept", F.col("ts").alias("source_ts"),
            to_second("ts").alias("ts"), "value",
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dealt_by(readings: DataFrame, keys: list[str], number: int) -> DataFrame:
    """Readings dealt to tasks by `keys`, to more tasks the greater their `number`,
    so that the share of each stays the same size. Grouping by these keys, or by
    them and others, then moves no reading again."""
    return readings.repartition(max(1, -(-number // READINGS_PER_TASK)), *keys)


def typed_rows(flowsheet: DataFrame, labs: DataFrame) -> DataFrame:
    """Every row of both tables with its value parsed (no range rule) and
    ts cut to seconds: (source, patient_id, ts, label, raw_value, value)."""
    fs = flowsheet.select(
        F.lit("flowsheet").alias("source"), "patient_id", to_second("ts").alias("ts"), "label", "raw_value"
    )
    lb = labs.select(
        F.lit("lab").alias("source"), "patient_id", to_second("ts").alias("ts"), "label", "raw_value"
    )
    return fs.unionByName(lb).withColumn("value", parse_number(F.col("raw_value")))
