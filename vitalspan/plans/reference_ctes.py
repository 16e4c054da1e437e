"""Reference SQL (DuckDB dialect) for the first-day pipeline, written
independently of the Spark plans: the vocabulary is joined as a table,
windows are plain range predicates and as-of lookups are correlated top-1
subqueries. Tests run it over the same Parquet tables, registered as views
under their table names, and compare it with the Spark jobs.

`FIRST_DAY_CTES_SQL` is the common WITH-list; each query's SQL appends its
final SELECT.
"""

# Whole-text ASCII decimal numeral (same rule as the Spark parser).
NUMERAL_REGEX_SQL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

FIRST_DAY_CTES_SQL = r"""
WITH vocab AS (
  SELECT DISTINCT source, label, base, panels, concept FROM vocabulary
),
active AS (
  SELECT DISTINCT link_id, record_id, mrn FROM cohort_records WHERE status = 'A'
),
enrolment AS (
  SELECT DISTINCT a.link_id, a.record_id, a.mrn, CAST(p.enrolled_at AS DATE) AS enrol_day
  FROM active a JOIN cohort_params p ON p.link_id = a.link_id AND p.record_id = a.record_id
  WHERE p.enrolled_at IS NOT NULL
),
linked AS (
  SELECT e.link_id, e.record_id, e.enrol_day, pt.patient_id, pt.birth_date
  FROM enrolment e LEFT JOIN patients pt ON pt.mrn = e.mrn
),
stays AS (
  SELECT encounter_id, patient_id,
         CASE WHEN arrived_at IS NULL THEN admitted_at
              WHEN admitted_at IS NULL THEN arrived_at
              WHEN arrived_at < admitted_at THEN arrived_at ELSE admitted_at END AS start_at,
         admitted_at, discharged_at
  FROM encounters
  WHERE encounter_type = 'Hospital Stay'
    AND patient_class IN ('Inpatient', 'Emergency', 'Observation')
    AND admission_type IN ('Admitted', 'Admitted then Discharged')
    AND admitted_at IS NOT NULL AND discharged_at IS NOT NULL
),
record_stays AS (
  SELECT DISTINCT l.link_id, l.record_id, l.patient_id, s.encounter_id
  FROM linked l JOIN stays s ON s.patient_id = l.patient_id
  WHERE CAST(s.start_at AS DATE) <= l.enrol_day AND l.enrol_day <= CAST(s.discharged_at AS DATE)
),
located_level AS (
  SELECT c.encounter_id, c.ts,
         CASE WHEN EXISTS (
           SELECT 1 FROM vocab v
           WHERE v.concept = 'icu' AND ((v.source = 'department' AND v.label = c.department)
              OR (v.source = 'service' AND v.label = c.service)
              OR (v.source = 'level' AND v.label = c.level_name)))
         THEN '8' ELSE '99' END AS level
  FROM care_events_located c
),
icu_events AS (
  SELECT encounter_id, ts FROM care_events_coded WHERE level_code = '8'
  UNION ALL
  SELECT encounter_id, ts FROM located_level WHERE level = '8'
),
anchors AS (
  SELECT rs.link_id, rs.record_id, rs.patient_id, rs.encounter_id, min(ie.ts) AS t0
  FROM record_stays rs JOIN icu_events ie ON ie.encounter_id = rs.encounter_id
  GROUP BY rs.link_id, rs.record_id, rs.patient_id, rs.encounter_id
),
fs_num AS (
  SELECT f.patient_id, v.concept, f.ts, f.recorded_at AS arrival, f.label, f.raw_value,
         CASE WHEN regexp_full_match(f.raw_value, '__NUMERAL__')
              THEN TRY_CAST(f.raw_value AS DECIMAL(38,9)) END AS num
  FROM flowsheet f JOIN vocab v ON v.source = 'flowsheet' AND v.label = f.label
),
fs_valid AS (
  SELECT *, CASE
      WHEN concept = 'fio2' THEN CASE WHEN num BETWEEN 21 AND 100 THEN CAST(num * 0.01 AS DECIMAL(38,9))
                                      WHEN num BETWEEN 0.21 AND 1 THEN num END
      WHEN concept IN ('temp', 'map', 'hr', 'rr', 'gcs') THEN CASE WHEN num >= 0 AND num < 9999999 THEN num END
    END AS value
  FROM fs_num
),
lab_num AS (
  SELECT l.patient_id, v.concept, l.ts, l.resulted_at AS arrival, l.label, l.raw_value,
         CASE WHEN regexp_full_match(l.raw_value, '__NUMERAL__')
              THEN TRY_CAST(l.raw_value AS DECIMAL(38,9)) END AS num
  FROM lab_results l JOIN vocab v
    ON v.source = 'lab' AND v.label = l.label
   AND (v.base IS NULL OR v.base = l.base)
   AND (v.panels IS NULL OR coalesce(list_contains(v.panels, l.panel), false))
),
lab_valid AS (
  SELECT *, CASE WHEN num < 9999999 THEN num END AS value FROM lab_num
),
readings AS (
  SELECT 'flowsheet' AS source, patient_id, concept, date_trunc('second', ts) AS ts, ts AS source_ts,
         arrival, label, raw_value, value
  FROM fs_valid WHERE value IS NOT NULL
  UNION ALL
  SELECT 'lab' AS source, patient_id, concept, date_trunc('second', ts) AS ts, ts AS source_ts,
         arrival, label, raw_value, value
  FROM lab_valid WHERE value IS NOT NULL
),
windowed AS (
  SELECT a.link_id, a.record_id, a.encounter_id, a.t0, a.t0 + INTERVAL 24 HOUR AS window_end, r.*
  FROM anchors a JOIN readings r ON r.patient_id = a.patient_id
  WHERE a.t0 IS NOT NULL AND r.ts >= a.t0 AND r.ts <= a.t0 + INTERVAL 24 HOUR
),
gas AS (
  SELECT DISTINCT link_id, record_id,
         CASE concept WHEN 'fio2' THEN 'FiO2' WHEN 'pao2' THEN 'PaO2' WHEN 'paco2' THEN 'PaCO2' END AS type,
         ts, value
  FROM windowed WHERE concept IN ('fio2', 'pao2', 'paco2')
),
aligned AS (
  SELECT p.link_id, p.record_id, p.ts, p.value AS pao2,
    (SELECT f.ts FROM gas f WHERE f.link_id = p.link_id AND f.record_id = p.record_id AND f.type = 'FiO2'
       AND f.ts < p.ts ORDER BY f.ts DESC, f.value DESC LIMIT 1) AS fio2_ts,
    (SELECT f.value FROM gas f WHERE f.link_id = p.link_id AND f.record_id = p.record_id AND f.type = 'FiO2'
       AND f.ts < p.ts ORDER BY f.ts DESC, f.value DESC LIMIT 1) AS fio2,
    (SELECT c.ts FROM gas c WHERE c.link_id = p.link_id AND c.record_id = p.record_id AND c.type = 'PaCO2'
       AND c.ts <= p.ts ORDER BY c.ts DESC, c.value DESC LIMIT 1) AS paco2_ts,
    (SELECT c.value FROM gas c WHERE c.link_id = p.link_id AND c.record_id = p.record_id AND c.type = 'PaCO2'
       AND c.ts <= p.ts ORDER BY c.ts DESC, c.value DESC LIMIT 1) AS paco2
  FROM gas p WHERE p.type = 'PaO2'
),
gradients AS (
  SELECT *, CASE WHEN fio2 IS NOT NULL AND paco2 IS NOT NULL
            THEN CAST(fio2 AS DOUBLE) * 713.0 - CAST(paco2 AS DOUBLE) / 0.8 - CAST(pao2 AS DOUBLE) END AS gradient
  FROM aligned
),
record_anchor AS (
  SELECT a.link_id, a.record_id, min(a.t0) AS icu_admit_at, min(a.patient_id) AS patient_id
  FROM anchors a GROUP BY a.link_id, a.record_id
)
""".replace("__NUMERAL__", NUMERAL_REGEX_SQL)


def _minmax(concepts: list[str], only_max: tuple[str, ...] = ()) -> str:
    parts = []
    for c in concepts:
        if c not in only_max:
            parts.append(f"min(value) FILTER (WHERE concept = '{c}') AS {c}_min")
        parts.append(f"max(value) FILTER (WHERE concept = '{c}') AS {c}_max")
    return ",\n  ".join(parts)


VITAL_MINMAX_SQL = _minmax(["temp", "map", "hr", "rr", "gcs"])
LAB_MINMAX_SQL = _minmax(["na", "k", "cr", "hct", "pha", "pao2", "wbc"])
WIDE_MINMAX_SQL = _minmax(["temp", "map", "hr", "rr", "gcs", "fio2", "na", "k", "cr", "hct", "pha", "pao2",
                           "wbc"], only_max=("fio2",))


# First-day extremes as CTEs `fde_ext` and `fde`, to append after
# FIRST_DAY_CTES_SQL.
FDE_CTES_SQL = f"""
, fde_ext AS (
  SELECT link_id, record_id, {WIDE_MINMAX_SQL} FROM windowed
  WHERE concept <> 'paco2' GROUP BY link_id, record_id
), fde AS (
  SELECT r.link_id, r.record_id, CAST(year(r.icu_admit_at) - year(p.birth_date) AS BIGINT) AS age,
         r.icu_admit_at, e.* EXCLUDE (link_id, record_id)
  FROM record_anchor r LEFT JOIN patients p ON p.patient_id = r.patient_id
  LEFT JOIN fde_ext e ON e.link_id = r.link_id AND e.record_id = r.record_id
), grad_feed AS (
  SELECT s.link_id, s.record_id, coalesce(e.hi, -99.0) AS aao2_max
  FROM (SELECT DISTINCT link_id, record_id FROM record_store) s
  LEFT JOIN (SELECT link_id, record_id, max(gradient) AS hi FROM gradients WHERE gradient IS NOT NULL
             GROUP BY link_id, record_id) e ON e.link_id = s.link_id AND e.record_id = s.record_id
), manual AS (
  SELECT link_id, record_id, min(arf) AS arf, min(immuno_score) AS immuno_score FROM record_store
  GROUP BY link_id, record_id
)
"""
