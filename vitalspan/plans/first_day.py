"""Jobs over the first-day windows: readings, extremes, gas series,
as-of aligned gradients, trends and ordered exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspan.functions.values import micros_between, numeric_id_key
from vitalspan.operators.ordering import positions
from vitalspan.operators.vocabulary import VITAL_CONCEPTS
from vitalspan.operators.windows import window_join
from vitalspan.plans.pipeline import FIO2_CONCEPTS, KEYS, FirstDayPipeline
from vitalspan.plans.reference_ctes import (
    FIRST_DAY_CTES_SQL,
    LAB_MINMAX_SQL,
    VITAL_MINMAX_SQL,
    WIDE_MINMAX_SQL,
)

MICROS_PER_HOUR = 3_600_000_000


def _pipe(spark: SparkSession, tables_dir: str) -> FirstDayPipeline:
    return FirstDayPipeline.open(spark, tables_dir)


def first_day_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings inside each anchor's 24-hour window, counted per value."""
    w = _pipe(spark, tables_dir).first_day_readings
    keys = [*KEYS, "encounter_id", "concept", "ts", "value"]
    return w.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))


def vital_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-day minima and maxima of the five vital signs per record."""
    return _pipe(spark, tables_dir).vital_extremes


def lab_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-day minima and maxima of the seven lab concepts per record."""
    return _pipe(spark, tables_dir).lab_extremes


def fio2_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest first-day inspired oxygen fraction per record."""
    return _pipe(spark, tables_dir).fio2_max


def first_day_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age, ICU admission time and 25 first-day extremes per anchored record."""
    return _pipe(spark, tables_dir).first_day_extremes


def gas_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean first-day FiO2, PaO2 and PaCO2 readings per record."""
    return _pipe(spark, tables_dir).gas_series.select(*KEYS, "type", "ts", "value")


def aligned_gradients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every first-day PaO2 with its paired FiO2, PaCO2 and A-a gradient."""
    return _pipe(spark, tables_dir).aligned_gradients


def gradient_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least and greatest gradient and their count per record with one."""
    return _pipe(spark, tables_dir).gradient_extremes


def latest_paco2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PaCO2 in force at each PaO2 reading (same time allowed)."""
    return _pipe(spark, tables_dir).latest_paco2


def prior_fio2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FiO2 set strictly before each PaO2 reading."""
    a = _pipe(spark, tables_dir).aligned_gas
    return a.select(*KEYS, "ts", "pao2", "fio2_ts", "fio2")


def gradient_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gradient extremes for every stored record, -99 where none exists."""
    return _pipe(spark, tables_dir).gradient_feed


def charting_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct readings and hours covered per record and concept."""
    w = _pipe(spark, tables_dir).first_day_readings
    hour = F.floor(micros_between("t0", "ts") / F.lit(MICROS_PER_HOUR))
    return (
        w.withColumn("_hour", hour)
        .groupBy(*KEYS, "concept")
        .agg(
            F.countDistinct("ts", "value").alias("readings"),
            F.countDistinct("_hour").alias("hours_covered"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def hourly_vitals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour-by-hour min and max of each flowsheet vital from the earliest
    anchor of each record: a tumbling one-hour window over the first day."""
    p = _pipe(spark, tables_dir)
    first = p.record_anchor.select(*KEYS, "patient_id", F.col("icu_admit_at").alias("t0"))
    readings = p.readings(flowsheet_concepts=VITAL_CONCEPTS + FIO2_CONCEPTS, include_labs=False)
    w = window_join(readings, first, broadcast_anchors=p.broadcast_anchors)
    hour = F.floor(micros_between("t0", "ts") / F.lit(MICROS_PER_HOUR)).cast("int")
    return (
        w.withColumn("hour", hour)
        .groupBy(*KEYS, "concept", "hour")
        .agg(F.min("value").alias("min_value"), F.max("value").alias("max_value"),
             F.countDistinct("ts", "value").alias("n"))
    )


def late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-day readings that arrived after their window had closed."""
    w = _pipe(spark, tables_dir).first_day_readings
    delay = micros_between("window_end", "arrival")
    return (
        w.filter(F.col("arrival") > F.col("window_end"))
        .groupBy(*KEYS, "concept")
        .agg(F.count(F.lit(1)).alias("late_rows"),
             (F.max(delay) / F.lit(float(MICROS_PER_HOUR))).alias("max_delay_hours"))
    )


def sort_by_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-day rows numbered per link in numeric record order."""
    ext = _pipe(spark, tables_dir).first_day_extremes.select(*KEYS, "icu_admit_at")
    ordered = positions(ext, "link_id", numeric_id_key(F.col("record_id")))
    return ordered.select("link_id", "position", "record_id", "icu_admit_at")


def sort_by_record_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gas series rows numbered per link by record (numeric), time, type, value."""
    gas = _pipe(spark, tables_dir).gas_series
    order = numeric_id_key(F.col("record_id")) + [F.col("ts"), F.col("type"), F.col("value")]
    ordered = positions(gas, "link_id", order)
    return ordered.select("link_id", "position", "record_id", "type", "ts", "value")


# ---- reference SQL (DuckDB), used by the tests ------------------------------

FIRST_DAY_READINGS_SQL = FIRST_DAY_CTES_SQL + """
SELECT link_id, record_id, encounter_id, concept, ts, value, count(*) AS row_count FROM windowed
GROUP BY link_id, record_id, encounter_id, concept, ts, value
"""
VITAL_EXTREMES_SQL = FIRST_DAY_CTES_SQL + f"""
SELECT link_id, record_id, {VITAL_MINMAX_SQL} FROM windowed
WHERE concept IN ('temp', 'map', 'hr', 'rr', 'gcs') GROUP BY link_id, record_id
"""
LAB_EXTREMES_SQL = FIRST_DAY_CTES_SQL + f"""
SELECT link_id, record_id, {LAB_MINMAX_SQL} FROM windowed
WHERE concept IN ('na', 'k', 'cr', 'hct', 'pha', 'pao2', 'wbc') GROUP BY link_id, record_id
"""
FIO2_MAX_SQL = FIRST_DAY_CTES_SQL + """
SELECT link_id, record_id, max(value) AS fio2_max FROM windowed WHERE concept = 'fio2' GROUP BY link_id, record_id
"""
FIRST_DAY_EXTREMES_SQL = FIRST_DAY_CTES_SQL + f"""
, ext AS (
  SELECT link_id, record_id, {WIDE_MINMAX_SQL} FROM windowed
  WHERE concept <> 'paco2' GROUP BY link_id, record_id
)
SELECT r.link_id, r.record_id, CAST(year(r.icu_admit_at) - year(p.birth_date) AS BIGINT) AS age,
       r.icu_admit_at, e.* EXCLUDE (link_id, record_id)
FROM record_anchor r LEFT JOIN patients p ON p.patient_id = r.patient_id
LEFT JOIN ext e ON e.link_id = r.link_id AND e.record_id = r.record_id
"""
GAS_SERIES_SQL = FIRST_DAY_CTES_SQL + "SELECT link_id, record_id, type, ts, value FROM gas"
ALIGNED_GRADIENTS_SQL = FIRST_DAY_CTES_SQL + (
    "SELECT link_id, record_id, ts, pao2, fio2, paco2, gradient FROM gradients")
LATEST_PACO2_SQL = FIRST_DAY_CTES_SQL + "SELECT link_id, record_id, ts, pao2, paco2_ts, paco2 FROM aligned"
PRIOR_FIO2_SQL = FIRST_DAY_CTES_SQL + "SELECT link_id, record_id, ts, pao2, fio2_ts, fio2 FROM aligned"
GRADIENT_EXTREMES_SQL = FIRST_DAY_CTES_SQL + """
SELECT link_id, record_id, min(gradient) AS aao2_min, max(gradient) AS aao2_max, count(*) AS n_gradients
FROM gradients WHERE gradient IS NOT NULL GROUP BY link_id, record_id
"""
GRADIENT_FEED_SQL = FIRST_DAY_CTES_SQL + """
, ext AS (SELECT link_id, record_id, min(gradient) AS lo, max(gradient) AS hi
          FROM gradients WHERE gradient IS NOT NULL GROUP BY link_id, record_id)
SELECT s.link_id, s.record_id, coalesce(e.lo, -99.0) AS aao2_min, coalesce(e.hi, -99.0) AS aao2_max
FROM (SELECT DISTINCT link_id, record_id FROM record_store) s
LEFT JOIN ext e ON e.link_id = s.link_id AND e.record_id = s.record_id
"""
CHARTING_DENSITY_SQL = FIRST_DAY_CTES_SQL + """
SELECT link_id, record_id, concept,
       count(DISTINCT (ts, value)) AS readings,
       count(DISTINCT floor(date_diff('microsecond', t0, ts) / 3600000000.0)) AS hours_covered,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM windowed GROUP BY link_id, record_id, concept
"""
HOURLY_VITALS_SQL = FIRST_DAY_CTES_SQL + """
SELECT r.link_id, r.record_id, x.concept,
       CAST(floor(date_diff('microsecond', r.icu_admit_at, x.ts) / 3600000000.0) AS INTEGER) AS hour,
       min(x.value) AS min_value, max(x.value) AS max_value, count(DISTINCT (x.ts, x.value)) AS n
FROM record_anchor r JOIN readings x ON x.patient_id = r.patient_id
WHERE r.icu_admit_at IS NOT NULL AND x.concept IN ('temp', 'map', 'hr', 'rr', 'gcs', 'fio2')
  AND x.ts >= r.icu_admit_at AND x.ts <= r.icu_admit_at + INTERVAL 24 HOUR
GROUP BY ALL
"""
LATE_READINGS_SQL = FIRST_DAY_CTES_SQL + """
SELECT link_id, record_id, concept, count(*) AS late_rows,
       max(date_diff('microsecond', window_end, arrival)) / 3600000000.0 AS max_delay_hours
FROM windowed WHERE arrival > window_end GROUP BY link_id, record_id, concept
"""
_NUMERIC_ID = r"regexp_full_match(record_id, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')"
SORT_BY_RECORD_SQL = FIRST_DAY_CTES_SQL + f"""
SELECT link_id,
       row_number() OVER (PARTITION BY link_id ORDER BY
         CASE WHEN {_NUMERIC_ID} THEN 1 ELSE 0 END,
         CASE WHEN {_NUMERIC_ID} THEN TRY_CAST(record_id AS DECIMAL(38,9)) END, record_id) AS position,
       record_id, icu_admit_at
FROM record_anchor
"""
SORT_BY_RECORD_TIME_SQL = FIRST_DAY_CTES_SQL + f"""
SELECT link_id,
       row_number() OVER (PARTITION BY link_id ORDER BY
         CASE WHEN {_NUMERIC_ID} THEN 1 ELSE 0 END,
         CASE WHEN {_NUMERIC_ID} THEN TRY_CAST(record_id AS DECIMAL(38,9)) END, record_id,
         ts, type, value) AS position,
       record_id, type, ts, value
FROM gas
"""
