"""Jobs over the cohort-to-anchor chain and its audits.

Each public function takes (spark, tables_dir) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspan.functions.values import micros_between
from vitalspan.operators import cohort as co
from vitalspan.plans.pipeline import KEYS, FirstDayPipeline
from vitalspan.plans.reference_ctes import FIRST_DAY_CTES_SQL

MICROS_PER_HOUR = 3_600_000_000.0


def _pipe(spark: SparkSession, tables_dir: str) -> FirstDayPipeline:
    return FirstDayPipeline.open(spark, tables_dir)


def active_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with status exactly 'A', one row per (link_id, record_id)."""
    return _pipe(spark, tables_dir).active.select("link_id", "record_id", "mrn")


def cohort_enrolment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active records with each calendar day they were enrolled."""
    return _pipe(spark, tables_dir).enrolment.select("link_id", "record_id", "mrn", "enrol_day")


def link_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrolment rows with the hospital patient matched by exact MRN."""
    return _pipe(spark, tables_dir).linked.select(
        "link_id", "record_id", "enrol_day", "patient_id", "birth_date"
    )


def eligible_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hospital stays a first-day ICU feature may come from."""
    return _pipe(spark, tables_dir).stays


def encounter_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start of every stay and the arrival-to-admission delay in seconds."""
    return co.encounter_start(_pipe(spark, tables_dir).tables.encounters)


def enrolment_encounter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible stays of each record's patient that hold an enrolment day."""
    return _pipe(spark, tables_dir).record_stays.select("link_id", "record_id", "patient_id", "encounter_id")


def classify_care_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located transfer events classified ICU ('8') or other ('99'),
    identical (encounter_id, ts, level) rows counted."""
    p = _pipe(spark, tables_dir)
    return (
        co.classify_care_level(p.tables.care_events_located, p.vocab)
        .groupBy("encounter_id", "ts", "level")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def encounter_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfer events of the enrolment stays from both logs, classified."""
    p = _pipe(spark, tables_dir)
    events = co.care_events(p.tables.care_events_coded, p.tables.care_events_located, p.vocab)
    stays = p.record_stays.select("link_id", "record_id", "encounter_id").distinct()
    return (
        stays.join(events, "encounter_id")
        .select("link_id", "record_id", "encounter_id", "source", "ts", "level")
        .distinct()
    )


def icu_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ICU events (encounter_id, ts) of both logs together."""
    return _pipe(spark, tables_dir).icu_events.distinct()


def icu_anchors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First ICU event of each stay holding an active record's enrolment day."""
    return _pipe(spark, tables_dir).anchors.select(
        "link_id", "record_id", "patient_id", "encounter_id", "t0"
    )


def age_at_anchor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age at the earliest anchor: calendar-year difference and completed years."""
    ra = _pipe(spark, tables_dir).record_anchor
    return ra.select(
        *KEYS,
        F.col("icu_admit_at").alias("t0"),
        co.age_in_calendar_years("icu_admit_at", "birth_date").alias("age"),
        co.completed_years("icu_admit_at", "birth_date").alias("completed_years"),
    )


def multi_anchor_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose enrolment matches two or more ICU stays."""
    return (
        _pipe(spark, tables_dir).anchors.groupBy(*KEYS)
        .agg(F.count(F.lit(1)).alias("anchors"), F.min("t0").alias("first_t0"), F.max("t0").alias("last_t0"))
        .filter(F.col("anchors") >= 2)
    )


def time_to_icu(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from stay start to the anchor, and whether the ICU transfer came
    before every enrolment day of the record."""
    p = _pipe(spark, tables_dir)
    first_enrol = p.enrolment.groupBy(*KEYS).agg(F.min("enrol_day").alias("_first_day"))
    return (
        p.anchors.filter(F.col("t0").isNotNull())
        .join(p.stays.select("encounter_id", "start_at"), "encounter_id")
        .join(first_enrol, KEYS, "left")
        .select(
            *KEYS, "encounter_id",
            (micros_between("start_at", "t0") / F.lit(MICROS_PER_HOUR)).alias("hours_to_icu"),
            (F.to_date("t0") < F.col("_first_day")).alias("before_enrolment"),
        )
    )


def dropout_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First stage at which an active record without an anchor fell out."""
    p = _pipe(spark, tables_dir)
    missing = p.active.select(*KEYS).join(p.anchors.select(*KEYS).distinct(), KEYS, "left_anti")
    enrolled = p.enrolment.select(*KEYS).distinct().withColumn("_enrolled", F.lit(True))
    linked = p.linked.filter(F.col("patient_id").isNotNull())
    with_patient = linked.select(*KEYS).distinct().withColumn("_linked", F.lit(True))
    stay_patients = p.stays.select("patient_id").distinct()
    with_stay = (
        linked.select(*KEYS, "patient_id").distinct()
        .join(stay_patients, "patient_id", "left_semi")
        .select(*KEYS).distinct().withColumn("_has_stay", F.lit(True))
    )
    in_stay = p.record_stays.select(*KEYS).distinct().withColumn("_in_stay", F.lit(True))
    flags = (
        missing.join(enrolled, KEYS, "left")
        .join(with_patient, KEYS, "left")
        .join(with_stay, KEYS, "left")
        .join(in_stay, KEYS, "left")
    )
    reason = (
        F.when(F.col("_enrolled").isNull(), "no_enrolment")
        .when(F.col("_linked").isNull(), "unknown_mrn")
        .when(F.col("_has_stay").isNull(), "no_stay")
        .when(F.col("_in_stay").isNull(), "outside_stay")
        .otherwise("no_icu")
    )
    return flags.select(*KEYS, reason.alias("reason"))


def _distinct_records_per_link(df: DataFrame, name: str) -> DataFrame:
    return df.select(*KEYS).distinct().groupBy("link_id").agg(F.count(F.lit(1)).alias(name))


def cohort_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per link, distinct records surviving each stage from cohort to features.
    The first-day readings are computed once and shared by the three
    feature stages."""
    p = _pipe(spark, tables_dir).share_windows()
    stages = [
        ("active", p.active),
        ("enrolled", p.enrolment),
        ("linked", p.linked.filter(F.col("patient_id").isNotNull())),
        ("in_stay", p.record_stays),
        ("anchored", p.anchors),
        ("with_vitals", p.vital_extremes),
        ("with_labs", p.lab_extremes),
        ("with_gradient", p.gradient_extremes),
    ]
    out = _distinct_records_per_link(p.tables.cohort_records, "records")
    for name, df in stages:
        out = out.join(_distinct_records_per_link(df, name), "link_id", "left")
    names = ["records"] + [n for n, _ in stages]
    return out.select("link_id", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def mrn_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active records whose MRN finds no patient, with a hint."""
    p = _pipe(spark, tables_dir)
    pats = p.tables.patients.select("mrn")
    unmatched = p.active.join(pats, "mrn", "left_anti")
    trimmed = pats.select(F.col("mrn").alias("_trimmed")).distinct()
    hinted = unmatched.join(trimmed, F.trim(unmatched["mrn"]) == trimmed["_trimmed"], "left")
    hint = (
        F.when(F.col("mrn").isNull(), "null")
        .when(F.col("_trimmed").isNotNull(), "whitespace")
        .otherwise("unknown")
    )
    return hinted.select(*KEYS, "mrn", hint.alias("hint"))


def shared_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients matched by two or more active records."""
    p = _pipe(spark, tables_dir)
    matched = p.active.join(p.tables.patients.select("mrn", "patient_id"), "mrn")
    return (
        matched.groupBy("patient_id")
        .agg(F.count(F.lit(1)).alias("records"), F.countDistinct("link_id").alias("links"))
        .filter(F.col("records") >= 2)
    )


# ---- reference SQL (DuckDB), used by the tests ------------------------------

ACTIVE_COHORT_SQL = FIRST_DAY_CTES_SQL + "SELECT link_id, record_id, mrn FROM active"
COHORT_ENROLMENT_SQL = FIRST_DAY_CTES_SQL + "SELECT link_id, record_id, mrn, enrol_day FROM enrolment"
LINK_PATIENTS_SQL = FIRST_DAY_CTES_SQL + "SELECT link_id, record_id, enrol_day, patient_id, birth_date FROM linked"
ELIGIBLE_ENCOUNTERS_SQL = FIRST_DAY_CTES_SQL + (
    "SELECT encounter_id, patient_id, start_at, admitted_at, discharged_at FROM stays")
ENCOUNTER_START_SQL = """
SELECT encounter_id,
       CASE WHEN arrived_at IS NULL THEN admitted_at WHEN admitted_at IS NULL THEN arrived_at
            WHEN arrived_at < admitted_at THEN arrived_at ELSE admitted_at END AS start_at,
       CAST(trunc(date_diff('microsecond', arrived_at, admitted_at) / 1000000.0) AS BIGINT) AS arrival_to_admit_s
FROM encounters
"""
ENROLMENT_ENCOUNTER_SQL = FIRST_DAY_CTES_SQL + (
    "SELECT link_id, record_id, patient_id, encounter_id FROM record_stays")
CLASSIFY_CARE_LEVEL_SQL = FIRST_DAY_CTES_SQL + (
    "SELECT encounter_id, ts, level, count(*) AS row_count FROM located_level GROUP BY encounter_id, ts, level")
ENCOUNTER_EVENTS_SQL = FIRST_DAY_CTES_SQL + """
SELECT DISTINCT rs.link_id, rs.record_id, rs.encounter_id, e.source, e.ts, e.level
FROM (SELECT DISTINCT link_id, record_id, encounter_id FROM record_stays) rs
JOIN (SELECT encounter_id, 'coded' AS source, ts, level_code AS level FROM care_events_coded
      UNION ALL SELECT encounter_id, 'located' AS source, ts, level FROM located_level) e
  ON e.encounter_id = rs.encounter_id
"""
ICU_EVENTS_SQL = FIRST_DAY_CTES_SQL + "SELECT DISTINCT encounter_id, ts FROM icu_events"
ICU_ANCHORS_SQL = FIRST_DAY_CTES_SQL + "SELECT link_id, record_id, patient_id, encounter_id, t0 FROM anchors"
AGE_AT_ANCHOR_SQL = FIRST_DAY_CTES_SQL + """
SELECT r.link_id, r.record_id, r.icu_admit_at AS t0,
       CAST(year(r.icu_admit_at) - year(p.birth_date) AS BIGINT) AS age,
       CAST(year(r.icu_admit_at) - year(p.birth_date)
            - CASE WHEN month(r.icu_admit_at) < month(p.birth_date)
                     OR (month(r.icu_admit_at) = month(p.birth_date) AND day(r.icu_admit_at) < day(p.birth_date))
                   THEN 1 ELSE 0 END AS BIGINT) AS completed_years
FROM record_anchor r LEFT JOIN patients p ON p.patient_id = r.patient_id
"""
MULTI_ANCHOR_RECORDS_SQL = FIRST_DAY_CTES_SQL + """
SELECT link_id, record_id, count(*) AS anchors, min(t0) AS first_t0, max(t0) AS last_t0
FROM anchors GROUP BY link_id, record_id HAVING count(*) >= 2
"""
TIME_TO_ICU_SQL = FIRST_DAY_CTES_SQL + """
SELECT a.link_id, a.record_id, a.encounter_id,
       date_diff('microsecond', s.start_at, a.t0) / 3600000000.0 AS hours_to_icu,
       CAST(a.t0 AS DATE) < (SELECT min(e.enrol_day) FROM enrolment e
                             WHERE e.link_id = a.link_id AND e.record_id = a.record_id) AS before_enrolment
FROM anchors a JOIN stays s ON s.encounter_id = a.encounter_id
WHERE a.t0 IS NOT NULL
"""
DROPOUT_REASONS_SQL = FIRST_DAY_CTES_SQL + """
SELECT a.link_id, a.record_id,
  CASE WHEN NOT EXISTS (SELECT 1 FROM enrolment e WHERE e.link_id = a.link_id AND e.record_id = a.record_id)
         THEN 'no_enrolment'
       WHEN NOT EXISTS (SELECT 1 FROM linked l WHERE l.link_id = a.link_id AND l.record_id = a.record_id
                        AND l.patient_id IS NOT NULL) THEN 'unknown_mrn'
       WHEN NOT EXISTS (SELECT 1 FROM linked l JOIN stays s ON s.patient_id = l.patient_id
                        WHERE l.link_id = a.link_id AND l.record_id = a.record_id) THEN 'no_stay'
       WHEN NOT EXISTS (SELECT 1 FROM record_stays r WHERE r.link_id = a.link_id AND r.record_id = a.record_id)
         THEN 'outside_stay'
       ELSE 'no_icu' END AS reason
FROM active a
WHERE NOT EXISTS (SELECT 1 FROM anchors x WHERE x.link_id = a.link_id AND x.record_id = a.record_id)
"""
COHORT_FUNNEL_SQL = FIRST_DAY_CTES_SQL + """
, stage AS (
  SELECT 'active' AS s, link_id, record_id FROM active
  UNION ALL SELECT 'enrolled', link_id, record_id FROM enrolment
  UNION ALL SELECT 'linked', link_id, record_id FROM linked WHERE patient_id IS NOT NULL
  UNION ALL SELECT 'in_stay', link_id, record_id FROM record_stays
  UNION ALL SELECT 'anchored', link_id, record_id FROM anchors
  UNION ALL SELECT 'with_vitals', link_id, record_id FROM windowed WHERE concept IN ('temp','map','hr','rr','gcs')
  UNION ALL SELECT 'with_labs', link_id, record_id FROM windowed
            WHERE concept IN ('na','k','cr','hct','pha','pao2','wbc')
  UNION ALL SELECT 'with_gradient', link_id, record_id FROM gradients WHERE gradient IS NOT NULL
)
SELECT c.link_id, count(DISTINCT c.record_id) AS records,
  (SELECT count(DISTINCT record_id) FROM stage WHERE s = 'active' AND link_id = c.link_id) AS active,
  (SELECT count(DISTINCT record_id) FROM stage WHERE s = 'enrolled' AND link_id = c.link_id) AS enrolled,
  (SELECT count(DISTINCT record_id) FROM stage WHERE s = 'linked' AND link_id = c.link_id) AS linked,
  (SELECT count(DISTINCT record_id) FROM stage WHERE s = 'in_stay' AND link_id = c.link_id) AS in_stay,
  (SELECT count(DISTINCT record_id) FROM stage WHERE s = 'anchored' AND link_id = c.link_id) AS anchored,
  (SELECT count(DISTINCT record_id) FROM stage WHERE s = 'with_vitals' AND link_id = c.link_id) AS with_vitals,
  (SELECT count(DISTINCT record_id) FROM stage WHERE s = 'with_labs' AND link_id = c.link_id) AS with_labs,
  (SELECT count(DISTINCT record_id) FROM stage WHERE s = 'with_gradient' AND link_id = c.link_id) AS with_gradient
FROM cohort_records c GROUP BY c.link_id
"""
MRN_MISMATCHES_SQL = FIRST_DAY_CTES_SQL + """
SELECT a.link_id, a.record_id, a.mrn,
  CASE WHEN a.mrn IS NULL THEN 'null'
       WHEN EXISTS (SELECT 1 FROM patients p WHERE p.mrn = trim(a.mrn)) THEN 'whitespace'
       ELSE 'unknown' END AS hint
FROM active a WHERE NOT EXISTS (SELECT 1 FROM patients p WHERE p.mrn = a.mrn)
"""
SHARED_PATIENTS_SQL = FIRST_DAY_CTES_SQL + """
SELECT p.patient_id, count(*) AS records, count(DISTINCT a.link_id) AS links
FROM active a JOIN patients p ON p.mrn = a.mrn
GROUP BY p.patient_id HAVING count(*) >= 2
"""
