"""Jobs over the reading tables: label mapping, value cleaning, and the
load audits that keep the vocabulary and the cleaning rules honest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalspan.functions.values import DECIMAL, is_numeral, parse_number
from vitalspan.operators.asof import latest_per_key
from vitalspan.operators.readings import clean_flowsheet, clean_labs, dealt_by, typed_rows
from vitalspan.operators.vocabulary import (
    VITAL_CONCEPTS,
    map_flowsheet_labels,
    map_lab_labels,
    tag_flowsheet_labels,
    tag_lab_labels,
)
from vitalspan.plans.pipeline import FirstDayPipeline
from vitalspan.plans.reference_ctes import FIRST_DAY_CTES_SQL, NUMERAL_REGEX_SQL
from vitalspan.session import run_folder

# Relative accuracy of the approximate distinct count (HyperLogLog++).
REACH_RSD = 0.01
# Rank accuracy of the approximate percentiles (1 / accuracy of n).
PERCENTILE_ACCURACY = 10000


def _pipe(spark: SparkSession, tables_dir: str) -> FirstDayPipeline:
    return FirstDayPipeline.open(spark, tables_dir)


def _dec(x):
    return F.lit(x).cast(DECIMAL)


def _counted(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))


def map_flowsheet_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flowsheet rows tagged with their concept, counted per distinct row."""
    p = _pipe(spark, tables_dir)
    mapped = map_flowsheet_labels(p.tables.flowsheet, p.vocab)
    return _counted(mapped, ["patient_id", "concept", "ts", "raw_value"])


def map_lab_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lab results tagged by test name, component and panel rules."""
    p = _pipe(spark, tables_dir)
    mapped = map_lab_labels(p.tables.lab_results, p.vocab)
    return _counted(mapped, ["patient_id", "concept", "ts", "raw_value"])


def white_cell_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """White-cell counts from the listed blood panels only."""
    p = _pipe(spark, tables_dir)
    wbc = map_lab_labels(p.tables.lab_results, p.vocab, ("wbc",))
    return (
        wbc.groupBy("patient_id", "ts", "panel", "raw_value")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select("patient_id", "ts", "panel", "raw_value",
                parse_number(F.col("raw_value")).alias("value"), "row_count")
    )


def valid_vitals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric vital signs with 0 <= v < 9999999, counted per value."""
    p = _pipe(spark, tables_dir)
    rows = clean_flowsheet(p.tables.flowsheet, p.vocab, VITAL_CONCEPTS, numerals_only=True).filter(
        F.col("value").isNotNull())
    return _counted(rows, ["patient_id", "concept", "ts", "value"])


def valid_labs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric lab results below the sentinel, negatives allowed."""
    p = _pipe(spark, tables_dir)
    rows = clean_labs(p.tables.lab_results, p.vocab, numerals_only=True).filter(F.col("value").isNotNull())
    return _counted(rows, ["patient_id", "concept", "ts", "value"])


def normalize_fio2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inspired oxygen as a fraction; invalid readings dropped."""
    p = _pipe(spark, tables_dir)
    rows = clean_flowsheet(p.tables.flowsheet, p.vocab, ("fio2",), numerals_only=True).filter(
        F.col("value").isNotNull())
    return _counted(rows.withColumnRenamed("value", "fio2"), ["patient_id", "ts", "fio2"])


def _charted(p: FirstDayPipeline) -> int:
    """Rows of both reading tables, which Spark takes from the file footers."""
    return p.tables.flowsheet.count() + p.tables.lab_results.count()


def _distinct_valid(p: FirstDayPipeline) -> DataFrame:
    """Different valid readings; those of one patient, concept and time lie together."""
    rows = p.readings().select("patient_id", "concept", "ts", "value")
    return dealt_by(rows, ["patient_id", "concept", "ts"], _charted(p)).distinct()


def distinct_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings, equal after normalisation collapsed, with the number of
    distinct values at the same (patient, concept, ts).

    Repeated rows are gone before the window, so each of its groups holds only
    the different values charted at one time."""
    keys = ["patient_id", "concept", "ts"]
    rows = _distinct_valid(_pipe(spark, tables_dir))
    return rows.select(*keys, "value", F.count(F.lit(1)).over(Window.partitionBy(*keys)).alias("n_values"))


def conflicting_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(patient, concept, ts) charted with two or more different valid values."""
    rows = _distinct_valid(_pipe(spark, tables_dir))
    return (
        rows.groupBy("patient_id", "concept", "ts")
        .agg(F.min("value").alias("min_value"), F.max("value").alias("max_value"),
             F.count(F.lit(1)).alias("n_values"))
        .filter(F.col("n_values") >= 2)
    )


def latest_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most recent valid value of each concept per patient over all time."""
    p = _pipe(spark, tables_dir)
    return latest_per_key(p.readings(), ["patient_id", "concept"])


def typed_reading_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both tables with typed values and second-cut times, counted per row."""
    p = _pipe(spark, tables_dir)
    keys = ["source", "patient_id", "ts", "label", "raw_value"]
    rows = dealt_by(typed_rows(p.tables.flowsheet, p.tables.lab_results), keys, _charted(p))
    # value is a function of raw_value, so grouping by it adds no split.
    return rows.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("row_count")).select(
        *keys, "value", "row_count")


def typed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the typed rows and the quarantine (value not a number) as two
    tables in a fresh run folder and returns the typed table."""
    out = run_folder(spark, "typed_readings")
    groups = typed_reading_groups(spark, tables_dir)
    groups.write.mode("errorifexists").parquet(f"{out}/typed")
    spark.read.parquet(f"{out}/typed").filter(F.col("value").isNull()).write.mode(
        "errorifexists").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/typed")


def unmapped_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels no rule maps, by volume, with a near match in the vocabulary
    after lower-casing and collapsing runs of spaces."""
    p = _pipe(spark, tables_dir)
    fs = tag_flowsheet_labels(p.tables.flowsheet, p.vocab)
    lb = tag_lab_labels(p.tables.lab_results, p.vocab)
    rows = (
        fs.filter(F.col("concept").isNull()).select(F.lit("flowsheet").alias("source"), "label", "patient_id")
        .unionByName(lb.filter(F.col("concept").isNull()).select(F.lit("lab").alias("source"), "label", "patient_id"))
    )
    counted = rows.groupBy("source", "label").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("patient_id").alias("patients")
    )

    def folded(c):
        return F.regexp_replace(F.lower(c), " +", " ")

    near = (
        p.tables.vocabulary.filter(F.col("source").isin("flowsheet", "lab"))
        .select("source", folded(F.col("label")).alias("_folded"), "concept")
        .groupBy("source", "_folded").agg(F.min("concept").alias("near_concept"))
    )
    return (
        counted.withColumn("_folded", folded(F.col("label")))
        .join(near, ["source", "_folded"], "left")
        .select("source", "label", "rows", "patients", "near_concept")
    )


def _rejections(p: FirstDayPipeline) -> DataFrame:
    fs = clean_flowsheet(p.tables.flowsheet, p.vocab).select(
        F.lit("flowsheet").alias("source"), "patient_id", "ts", "label", "raw_value", "concept", "number", "value")
    lb = clean_labs(p.tables.lab_results, p.vocab).select(
        F.lit("lab").alias("source"), "patient_id", "ts", "label", "raw_value", "concept", "number", "value")
    reason = (
        F.when(F.col("raw_value").isNull(), "null")
        .when(~is_numeral("raw_value"), "not_number")
        .when(F.col("value").isNull(), "out_of_range")
    )
    return fs.unionByName(lb).withColumn("reason", reason).filter(F.col("reason").isNotNull())


def rejected_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mapped readings failing parsing or range rules, by concept and reason."""
    rej = _rejections(_pipe(spark, tables_dir))
    return rej.groupBy("concept", "reason").agg(
        F.count(F.lit(1)).alias("rows"), F.min("raw_value").alias("example")
    )


def rejected_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the rejected rows to a quarantine table and returns the report."""
    out = run_folder(spark, "rejected_values")
    rej = _rejections(_pipe(spark, tables_dir))
    rej.drop("number", "value").write.mode("errorifexists").parquet(f"{out}/quarantine")
    q = spark.read.parquet(f"{out}/quarantine")
    return q.groupBy("concept", "reason").agg(
        F.count(F.lit(1)).alias("rows"), F.min("raw_value").alias("example")
    )


def duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly repeated rows per source and label."""
    p = _pipe(spark, tables_dir)

    def repeats(df: DataFrame, source: str) -> DataFrame:
        return (
            df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") > 1)
            .select(F.lit(source).alias("source"), "label", "_n")
        )

    both = repeats(p.tables.flowsheet, "flowsheet").unionByName(repeats(p.tables.lab_results, "lab"))
    return both.groupBy("source", "label").agg(
        F.count(F.lit(1)).alias("distinct_rows"), F.sum(F.col("_n") - 1).cast("bigint").alias("extra_rows")
    )


def fio2_unit_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How oxygen was charted per label: percent, fraction or invalid."""
    p = _pipe(spark, tables_dir)
    rows = map_flowsheet_labels(p.tables.flowsheet, p.vocab, ("fio2",))
    v = parse_number(F.col("raw_value"))
    unit = (
        F.when(v.between(_dec(21), _dec(100)), "percent")
        .when(v.between(_dec("0.21"), _dec(1)), "fraction")
        .otherwise("invalid")
    )
    return rows.groupBy("label", unit.alias("unit")).agg(F.count(F.lit(1)).alias("rows"))


def vital_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of each concept's values."""
    rows = _distinct_valid(_pipe(spark, tables_dir))
    q = F.percentile_approx(F.col("value").cast("double"), [0.01, 0.5, 0.99], PERCENTILE_ACCURACY)
    return rows.groupBy("concept").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "concept", "n", F.col("_q")[0].alias("p01"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p99")
    )


def label_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and approximate distinct patients per label of both tables."""
    p = _pipe(spark, tables_dir)
    rows = p.tables.flowsheet.select(F.lit("flowsheet").alias("source"), "label", "patient_id").unionByName(
        p.tables.lab_results.select(F.lit("lab").alias("source"), "label", "patient_id"))
    return rows.groupBy("source", "label").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("patient_id", REACH_RSD).alias("patients"),
    )


def orphan_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child rows whose parent key is missing, for all five child tables.
    Children are reduced to (key, rows) map-side before the anti-join, so a
    hot key costs one row, not its row count."""
    p = _pipe(spark, tables_dir)
    t = p.tables
    checks = [
        ("care_events_coded", t.care_events_coded, "encounter_id", t.encounters.select("encounter_id")),
        ("care_events_located", t.care_events_located, "encounter_id", t.encounters.select("encounter_id")),
        ("encounters", t.encounters, "patient_id", t.patients.select("patient_id")),
        ("flowsheet", t.flowsheet, "patient_id", t.patients.select("patient_id")),
        ("lab_results", t.lab_results, "patient_id", t.patients.select("patient_id")),
    ]
    parts = []
    for name, child, key, parent in checks:
        per_key = child.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        orphans = per_key.join(parent.distinct(), per_key[key].eqNullSafe(parent[key]), "left_anti")
        parts.append(
            orphans.agg(F.sum("_n").alias("orphan_rows"), F.count(F.lit(1)).alias("orphan_keys"))
            .select(F.lit(name).alias("source_table"),
                    F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows"),
                    F.col("orphan_keys").cast("bigint"))
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ---- reference SQL (DuckDB), used by the tests ------------------------------

MAP_FLOWSHEET_LABELS_SQL = FIRST_DAY_CTES_SQL + """
SELECT patient_id, concept, ts, raw_value, count(*) AS row_count FROM fs_num
GROUP BY patient_id, concept, ts, raw_value
"""
MAP_LAB_LABELS_SQL = FIRST_DAY_CTES_SQL + """
SELECT patient_id, concept, ts, raw_value, count(*) AS row_count FROM lab_num
GROUP BY patient_id, concept, ts, raw_value
"""
WHITE_CELL_RESULTS_SQL = FIRST_DAY_CTES_SQL + """
SELECT l.patient_id, l.ts, l.panel, l.raw_value,
       CASE WHEN regexp_full_match(l.raw_value, '__NUMERAL__') THEN TRY_CAST(l.raw_value AS DECIMAL(38,9)) END
         AS value,
       count(*) AS row_count
FROM lab_results l JOIN (SELECT DISTINCT * FROM vocabulary) v
  ON v.source = 'lab' AND v.concept = 'wbc' AND v.label = l.label AND (v.base IS NULL OR v.base = l.base)
 AND (v.panels IS NULL OR coalesce(list_contains(v.panels, l.panel), false))
GROUP BY l.patient_id, l.ts, l.panel, l.raw_value
""".replace("__NUMERAL__", NUMERAL_REGEX_SQL)
VALID_VITALS_SQL = FIRST_DAY_CTES_SQL + """
SELECT patient_id, concept, ts, value, count(*) AS row_count FROM fs_valid
WHERE concept IN ('temp', 'map', 'hr', 'rr', 'gcs') AND value IS NOT NULL
GROUP BY patient_id, concept, ts, value
"""
VALID_LABS_SQL = FIRST_DAY_CTES_SQL + """
SELECT patient_id, concept, ts, value, count(*) AS row_count FROM lab_valid WHERE value IS NOT NULL
GROUP BY patient_id, concept, ts, value
"""
NORMALIZE_FIO2_SQL = FIRST_DAY_CTES_SQL + """
SELECT patient_id, ts, value AS fio2, count(*) AS row_count FROM fs_valid
WHERE concept = 'fio2' AND value IS NOT NULL GROUP BY patient_id, ts, value
"""
DISTINCT_READINGS_SQL = FIRST_DAY_CTES_SQL + """
SELECT patient_id, concept, ts, value, count(*) OVER (PARTITION BY patient_id, concept, ts) AS n_values
FROM (SELECT DISTINCT patient_id, concept, ts, value FROM readings)
"""
CONFLICTING_READINGS_SQL = FIRST_DAY_CTES_SQL + """
SELECT patient_id, concept, ts, min(value) AS min_value, max(value) AS max_value, count(*) AS n_values
FROM (SELECT DISTINCT patient_id, concept, ts, value FROM readings)
GROUP BY patient_id, concept, ts HAVING count(*) >= 2
"""
LATEST_READING_SQL = FIRST_DAY_CTES_SQL + """
SELECT patient_id, concept, ts, value FROM (
  SELECT patient_id, concept, ts, value,
         row_number() OVER (PARTITION BY patient_id, concept ORDER BY ts DESC, value DESC) AS rn
  FROM readings) WHERE rn = 1
"""
TYPED_READINGS_SQL = """
SELECT source, patient_id, ts, label, raw_value,
       CASE WHEN regexp_full_match(raw_value, '__NUMERAL__') THEN TRY_CAST(raw_value AS DECIMAL(38,9)) END AS value,
       count(*) AS row_count
FROM (SELECT 'flowsheet' AS source, patient_id, date_trunc('second', ts) AS ts, label, raw_value FROM flowsheet
      UNION ALL
      SELECT 'lab', patient_id, date_trunc('second', ts), label, raw_value FROM lab_results)
GROUP BY source, patient_id, ts, label, raw_value
""".replace("__NUMERAL__", NUMERAL_REGEX_SQL)
FIO2_UNIT_MIX_SQL = FIRST_DAY_CTES_SQL + """
SELECT label, CASE WHEN num BETWEEN 21 AND 100 THEN 'percent' WHEN num BETWEEN 0.21 AND 1 THEN 'fraction'
                   ELSE 'invalid' END AS unit, count(*) AS rows
FROM fs_num WHERE concept = 'fio2' GROUP BY ALL
"""
DUPLICATE_READINGS_SQL = """
SELECT source, label, count(*) AS distinct_rows, CAST(sum(n - 1) AS BIGINT) AS extra_rows FROM (
  SELECT 'flowsheet' AS source, label, count(*) AS n FROM flowsheet
  GROUP BY patient_id, ts, recorded_at, label, raw_value HAVING count(*) > 1
  UNION ALL
  SELECT 'lab', label, count(*) FROM lab_results
  GROUP BY patient_id, ts, resulted_at, label, base, panel, raw_value HAVING count(*) > 1)
GROUP BY source, label
"""
ORPHAN_ROWS_SQL = """
SELECT 'care_events_coded' AS source_table, count(*) AS orphan_rows, count(DISTINCT encounter_id) AS orphan_keys
FROM care_events_coded c WHERE NOT EXISTS (SELECT 1 FROM encounters e WHERE e.encounter_id = c.encounter_id)
UNION ALL
SELECT 'care_events_located', count(*), count(DISTINCT encounter_id)
FROM care_events_located c WHERE NOT EXISTS (SELECT 1 FROM encounters e WHERE e.encounter_id = c.encounter_id)
UNION ALL
SELECT 'encounters', count(*), count(DISTINCT patient_id)
FROM encounters c WHERE NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = c.patient_id)
UNION ALL
SELECT 'flowsheet', count(*), count(DISTINCT patient_id)
FROM flowsheet c WHERE NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = c.patient_id)
UNION ALL
SELECT 'lab_results', count(*), count(DISTINCT patient_id)
FROM lab_results c WHERE NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = c.patient_id)
"""
UNMAPPED_LABELS_SQL = FIRST_DAY_CTES_SQL + """
, unmapped AS (
  SELECT 'flowsheet' AS source, f.label, f.patient_id FROM flowsheet f
  WHERE NOT EXISTS (SELECT 1 FROM vocabulary v WHERE v.source = 'flowsheet' AND v.label = f.label)
  UNION ALL
  SELECT 'lab', l.label, l.patient_id FROM lab_results l
  WHERE NOT EXISTS (SELECT 1 FROM vocabulary v WHERE v.source = 'lab' AND v.label = l.label
                    AND (v.base IS NULL OR v.base = l.base)
                    AND (v.panels IS NULL OR coalesce(list_contains(v.panels, l.panel), false)))
)
SELECT u.source, u.label, count(*) AS rows, count(DISTINCT u.patient_id) AS patients,
  (SELECT min(v.concept) FROM vocabulary v WHERE v.source = u.source
     AND regexp_replace(lower(v.label), ' +', ' ', 'g') = regexp_replace(lower(u.label), ' +', ' ', 'g'))
    AS near_concept
FROM unmapped u GROUP BY u.source, u.label
"""
REJECTED_VALUES_SQL = FIRST_DAY_CTES_SQL + """
, mapped AS (
  SELECT concept, raw_value, num, value FROM fs_valid
  UNION ALL SELECT concept, raw_value, num, value FROM lab_valid
), rej AS (
  SELECT concept, raw_value,
         CASE WHEN raw_value IS NULL THEN 'null' WHEN num IS NULL THEN 'not_number'
              WHEN value IS NULL THEN 'out_of_range' END AS reason
  FROM mapped
)
SELECT concept, reason, count(*) AS rows, min(raw_value) AS example FROM rej WHERE reason IS NOT NULL
GROUP BY concept, reason
"""
