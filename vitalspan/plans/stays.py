"""Jobs over stays and transfer sequences: hospitalisation chains,
overlapping stays, ICU episodes and returns, rolling heart-rate maxima."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspan.functions.values import DECIMAL, micros_between, to_second
from vitalspan.operators import cohort as co
from vitalspan.operators.extremes import extreme_columns
from vitalspan.operators.hourly import hourly_extremes, windowed_extremes
from vitalspan.operators.intervals import chain_intervals, episodes, overlapping_pairs, rolling_max_count
from vitalspan.operators.readings import clean_flowsheet
from vitalspan.operators.vocabulary import EXTREME_LAB_CONCEPTS, VITAL_CONCEPTS
from vitalspan.operators.windows import window_join
from vitalspan.plans.pipeline import EXTREME_FIELDS, FIO2_CONCEPTS, WIDE_CONCEPTS, FirstDayPipeline
from vitalspan.plans.reference_ctes import FIRST_DAY_CTES_SQL, WIDE_MINMAX_SQL
from vitalspan.session import run_folder

# Stays that follow within this gap form one hospitalisation.
CHAIN_GAP = timedelta(hours=6)
ROLLING_SPAN = timedelta(hours=24)
MICROS_PER_DAY = 86_400_000_000


def _pipe(spark: SparkSession, tables_dir: str) -> FirstDayPipeline:
    return FirstDayPipeline.open(spark, tables_dir)


def stay_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlapping or back-to-back eligible stays merged per patient."""
    p = _pipe(spark, tables_dir)
    return chain_intervals(p.stays, "patient_id", "encounter_id", "start_at", "discharged_at",
                           CHAIN_GAP).select(
        "patient_id", "first_encounter_id", "chain_start", "chain_end", "stays")


def overlapping_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of a patient's eligible stays whose intervals overlap."""
    p = _pipe(spark, tables_dir)
    return overlapping_pairs(p.stays, "patient_id", "encounter_id", "start_at", "discharged_at")


def icu_episode_frame(p: FirstDayPipeline) -> DataFrame:
    events = co.care_events(p.tables.care_events_coded, p.tables.care_events_located, p.vocab)
    flagged = events.select("encounter_id", "ts", F.coalesce(F.col("level") == co.ICU_LEVEL,
                                                             F.lit(False)).alias("is_icu"))
    return episodes(flagged, "encounter_id", "is_icu")


def icu_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contiguous ICU episodes within each stay from both transfer logs."""
    return icu_episode_frame(_pipe(spark, tables_dir))


def icu_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stays with a return to intensive care after leaving it."""
    ep = icu_episode_frame(_pipe(spark, tables_dir))
    first = F.col("episode_no") == 1
    second = F.col("episode_no") == 2
    agg = ep.groupBy("encounter_id").agg(
        F.count(F.lit(1)).cast("int").alias("episodes"),
        F.min(F.when(first, F.col("start_ts"))).alias("first_start"),
        F.min(F.when(first, F.col("end_ts"))).alias("_first_end"),
        F.min(F.when(second, F.col("start_ts"))).alias("first_return"),
    ).filter(F.col("episodes") >= 2)
    return agg.select(
        "encounter_id", "episodes", "first_start", "first_return",
        (micros_between("_first_end", "first_return") / F.lit(3_600_000_000.0)).alias("gap_hours"),
    )


def in_stay_readings(readings: DataFrame, stays: DataFrame) -> DataFrame:
    """Readings inside some stay of their patient (start_at <= ts <=
    discharged_at). Stays are expanded to their days and matched on
    (patient_id, day) as a semi-join, so overlapping stays never duplicate
    a reading and a hot patient is spread over its days."""
    s = stays.filter(F.col("start_at") <= F.col("discharged_at")).select(
        "patient_id", "start_at", "discharged_at",
        F.explode(F.sequence(F.to_date("start_at"), F.to_date("discharged_at"))).alias("_day"))
    r = readings.withColumn("_day", F.to_date("ts"))
    cond = [r["patient_id"] == s["patient_id"], r["_day"] == s["_day"],
            r["ts"] >= s["start_at"], r["ts"] <= s["discharged_at"]]
    return r.join(s, cond, "left_semi").drop("_day")


def rolling_worst_heart_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding 24-hour maximum heart rate at each in-stay reading."""
    p = _pipe(spark, tables_dir)
    hr = clean_flowsheet(p.tables.flowsheet, p.vocab, ("hr",), numerals_only=True).filter(F.col("value").isNotNull())
    rows = hr.select("patient_id", to_second("ts").alias("ts"), "value").distinct()
    kept = in_stay_readings(rows, p.stays)
    out = rolling_max_count(kept, "patient_id", "ts", "value", ROLLING_SPAN)
    return out.select("patient_id", "ts", F.col("max_value").alias("max_24h"), F.col("n").alias("n_24h"))


def icu_days(p: FirstDayPipeline) -> DataFrame:
    """Each 24 hours from ICU admission to discharge of every eligible stay with
    intensive care, enrolled or not: (encounter_id, day, patient_id, t0, day_start).

    Day 1 always counts; a later day counts if it starts before discharge."""
    stays = p.stays.join(co.first_icu_event(p.icu_events), "encounter_id").filter(F.col("t0").isNotNull())
    later_days = F.floor((micros_between("t0", "discharged_at") - 1) / F.lit(MICROS_PER_DAY))
    return stays.select(
        "encounter_id", "patient_id", "t0",
        F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), later_days.cast("int")))).alias("_after"),
    ).select(
        "encounter_id", (F.col("_after") + 1).alias("day"), "patient_id", "t0",
        (F.col("t0") + F.make_dt_interval(days=F.col("_after"))).alias("day_start"),
    )


def _extremes_by_day(values: DataFrame) -> DataFrame:
    keys = ["encounter_id", "day", "patient_id", "t0"]
    with_min = [c for c in WIDE_CONCEPTS if c != "fio2"]
    found = values.groupBy(*keys).agg(*extreme_columns(WIDE_CONCEPTS, with_min))
    return found.select(*keys, *[F.col(f).cast(DECIMAL).alias(f) for f in EXTREME_FIELDS])


def _extreme_readings(p: FirstDayPipeline) -> DataFrame:
    return p.readings(VITAL_CONCEPTS + FIO2_CONCEPTS, EXTREME_LAB_CONCEPTS).select("patient_id", "ts", "concept", "value")


def icu_day_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest and highest vitals and labs of each 24 hours in intensive care.

    Days are closed at both ends, so a reading on a border is in two of them."""
    p = FirstDayPipeline.open(spark, tables_dir)
    return _extremes_by_day(window_join(_extreme_readings(p), icu_days(p), start="day_start"))


def icu_day_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same extremes from a stored table of hourly ones, as a ward display
    that refreshes often would get them; long stays then cost a few rows a day."""
    p = FirstDayPipeline.open(spark, tables_dir)
    readings, folder = _extreme_readings(p), run_folder(spark, "hourly_extremes")
    hourly_extremes(readings).write.parquet(folder)
    return _extremes_by_day(windowed_extremes(spark.read.parquet(folder), readings, icu_days(p), start="day_start"))


# ---- reference SQL (DuckDB), used by the tests ------------------------------

STAY_CHAINS_SQL = FIRST_DAY_CTES_SQL + """
, ordered AS (
  SELECT patient_id, encounter_id, start_at, discharged_at,
         max(discharged_at) OVER (PARTITION BY patient_id ORDER BY start_at, encounter_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM stays
), chained AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR start_at > prev_end + INTERVAL 6 HOUR THEN 1 ELSE 0 END)
              OVER (PARTITION BY patient_id ORDER BY start_at, encounter_id ROWS UNBOUNDED PRECEDING) AS chain
  FROM ordered
)
SELECT patient_id, (array_agg(encounter_id ORDER BY start_at, encounter_id))[1] AS first_encounter_id,
       min(start_at) AS chain_start, max(discharged_at) AS chain_end, count(*) AS stays
FROM chained GROUP BY patient_id, chain
"""
OVERLAPPING_ENCOUNTERS_SQL = FIRST_DAY_CTES_SQL + """
SELECT a.patient_id, a.encounter_id AS first_id, b.encounter_id AS second_id,
       date_diff('microsecond', greatest(a.start_at, b.start_at), least(a.discharged_at, b.discharged_at))
         / 3600000000.0 AS overlap_hours
FROM stays a JOIN stays b ON a.patient_id = b.patient_id AND a.encounter_id < b.encounter_id
WHERE a.start_at <= a.discharged_at AND b.start_at <= b.discharged_at
  AND greatest(a.start_at, b.start_at) <= least(a.discharged_at, b.discharged_at)
"""
_EPISODES_CTES_SQL = FIRST_DAY_CTES_SQL + """
, ev AS (
  SELECT DISTINCT encounter_id, ts, coalesce(level = '8', false) AS is_icu FROM (
    SELECT encounter_id, ts, level_code AS level FROM care_events_coded
    UNION ALL SELECT encounter_id, ts, level FROM located_level) WHERE ts IS NOT NULL
), marked AS (
  SELECT *, lag(is_icu) OVER (PARTITION BY encounter_id ORDER BY ts, is_icu) AS prev FROM ev
), episodes AS (
  SELECT m.encounter_id, m.ts AS start_ts,
         (SELECT min(e.ts) FROM ev e WHERE e.encounter_id = m.encounter_id AND NOT e.is_icu AND e.ts > m.ts)
           AS end_ts
  FROM marked m WHERE m.is_icu AND (m.prev IS NULL OR NOT m.prev)
), numbered AS (
  SELECT encounter_id, CAST(row_number() OVER (PARTITION BY encounter_id ORDER BY start_ts) AS INTEGER)
           AS episode_no, start_ts, end_ts
  FROM episodes
)
"""
ICU_EPISODES_SQL = _EPISODES_CTES_SQL + "SELECT encounter_id, episode_no, start_ts, end_ts FROM numbered"
ICU_RETURNS_SQL = _EPISODES_CTES_SQL + """
SELECT a.encounter_id, CAST((SELECT count(*) FROM numbered n WHERE n.encounter_id = a.encounter_id) AS INTEGER)
         AS episodes,
       a.start_ts AS first_start, b.start_ts AS first_return,
       date_diff('microsecond', a.end_ts, b.start_ts) / 3600000000.0 AS gap_hours
FROM numbered a JOIN numbered b ON b.encounter_id = a.encounter_id AND a.episode_no = 1 AND b.episode_no = 2
"""
ROLLING_WORST_HEART_RATE_SQL = FIRST_DAY_CTES_SQL + """
, hr AS (
  SELECT DISTINCT r.patient_id, date_trunc('second', r.ts) AS ts, r.value FROM fs_valid r
  WHERE r.concept = 'hr' AND r.value IS NOT NULL
    AND EXISTS (SELECT 1 FROM stays s WHERE s.patient_id = r.patient_id
                AND s.start_at <= date_trunc('second', r.ts) AND date_trunc('second', r.ts) <= s.discharged_at)
)
SELECT p.patient_id, p.ts, max(w.value) AS max_24h, count(*) AS n_24h
FROM (SELECT DISTINCT patient_id, ts FROM hr) p
JOIN hr w ON w.patient_id = p.patient_id AND w.ts > p.ts - INTERVAL 24 HOUR AND w.ts <= p.ts
GROUP BY p.patient_id, p.ts
"""
ICU_DAY_EXTREMES_SQL = FIRST_DAY_CTES_SQL + f"""
, icu_stays AS (
  SELECT s.encounter_id, s.patient_id, s.discharged_at, min(e.ts) AS t0
  FROM stays s JOIN icu_events e ON e.encounter_id = s.encounter_id
  WHERE e.ts IS NOT NULL GROUP BY ALL
), stay_days AS (
  SELECT *, t0 + to_hours(24 * (day - 1)) AS day_start
  FROM (SELECT *, unnest(range(1, greatest(2, date_diff('day', t0, discharged_at) + 3))) AS day FROM icu_stays)
  WHERE day = 1 OR t0 + to_hours(24 * (day - 1)) < discharged_at
)
SELECT d.encounter_id, CAST(d.day AS INTEGER) AS day, d.patient_id, d.t0, {WIDE_MINMAX_SQL}
FROM stay_days d JOIN readings r
  ON r.patient_id = d.patient_id AND r.ts BETWEEN d.day_start AND d.day_start + INTERVAL 24 HOUR
WHERE r.concept <> 'paco2' GROUP BY d.encounter_id, d.day, d.patient_id, d.t0
"""
