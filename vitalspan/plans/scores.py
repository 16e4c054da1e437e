"""Severity-score jobs over the first-day extract: age, vital, lab,
consciousness and oxygenation points, all subscores and the total."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspan.operators import scoring as sc
from vitalspan.plans.first_day import FIRST_DAY_EXTREMES_SQL
from vitalspan.plans.pipeline import EXTREME_FIELDS, KEYS, FirstDayPipeline
from vitalspan.plans.reference_ctes import FDE_CTES_SQL, FIRST_DAY_CTES_SQL

VITAL_BANDS = {"temp": sc.TEMP_BANDS, "map": sc.MAP_BANDS, "hr": sc.HR_BANDS, "rr": sc.RR_BANDS}
LAB_BANDS = {"pha": sc.PHA_BANDS, "na": sc.NA_BANDS, "k": sc.K_BANDS, "cr": sc.CR_BANDS,
             "hct": sc.HCT_BANDS, "wbc": sc.WBC_BANDS}
SUBSCORES = ["age_score", "temp_score", "map_score", "hr_score", "rr_score", "gcs_score", "o2_score",
             "pha_score", "na_score", "k_score", "cr_score", "hct_score", "wbc_score"]

BASELINE_VARIABLES = ["age", *EXTREME_FIELDS, "score"]


class Scores:
    """Point columns over one pipeline's first-day extract."""

    def __init__(self, p: FirstDayPipeline):
        self.p = p
        self.ext = p.first_day_extremes

    def manual(self) -> DataFrame:
        """Hand-entered fields per stored record (copies collapse)."""
        return self.p.tables.record_store.select(*KEYS, "arf", "immuno_score").dropDuplicates(KEYS)

    def age(self) -> DataFrame:
        return self.ext.select(*KEYS, "age", sc.band_points(F.col("age"), sc.AGE_BANDS).alias("age_score"))

    def vitals(self) -> DataFrame:
        return self.ext.select(*KEYS, *[
            sc.worse_of(F.col(f"{c}_min"), F.col(f"{c}_max"), band).alias(f"{c}_score")
            for c, band in VITAL_BANDS.items()
        ])

    def labs(self) -> DataFrame:
        renal = self.ext.join(self.manual().select(*KEYS, "arf"), KEYS, "left")
        cols = []
        for c, band in LAB_BANDS.items():
            pts = sc.worse_of(F.col(f"{c}_min"), F.col(f"{c}_max"), band)
            if c == "cr":
                pts = F.when(F.col("arf") == "1", pts * 2).otherwise(pts).cast("int")
            cols.append(pts.alias(f"{c}_score"))
        return renal.select(*KEYS, *cols)

    def gcs(self) -> DataFrame:
        return self.ext.select(*KEYS, "gcs_min", sc.gcs_points(F.col("gcs_min")).alias("gcs_score"))

    def oxygenation(self) -> DataFrame:
        g = self.p.gradient_feed.select(*KEYS, "aao2_max")
        j = self.ext.select(*KEYS, "fio2_max", "pao2_min").join(g, KEYS, "left")
        high = F.coalesce(F.col("fio2_max") >= F.lit(sc.HIGH_FIO2).cast("decimal(38,9)"), F.lit(False))
        gradient = F.when(F.col("aao2_max") != F.lit(-99.0), F.col("aao2_max"))
        score = F.when(high, sc.band_points(gradient, sc.GRADIENT_BANDS)).otherwise(
            sc.pao2_points(F.col("pao2_min")))
        return j.select(*KEYS, F.when(high, "gradient").otherwise("pao2").alias("branch"),
                        score.cast("int").alias("o2_score"))

    def oxygenation_by_record(self) -> DataFrame:
        """Oxygenation points from the greatest gradient at the record's highest
        FiO2 that a PaO2 reading is paired with."""
        paired = self.p.aligned_gradients.filter(F.col("fio2").isNotNull())
        at_fio2 = paired.groupBy(*KEYS, "fio2").agg(F.max("gradient").alias("gradient"))
        best = at_fio2.groupBy(*KEYS).agg(F.max(F.struct("fio2", "gradient")).alias("best"))
        j = self.ext.select(*KEYS, "pao2_min").join(best.select(*KEYS, "best.*"), KEYS, "left")
        high = F.coalesce(F.col("fio2") >= F.lit(sc.HIGH_FIO2).cast("decimal(38,9)"), F.lit(False))
        score = F.when(high, sc.band_points(F.col("gradient"), sc.GRADIENT_BANDS)).otherwise(
            sc.pao2_points(F.col("pao2_min")))
        return j.select(*KEYS, "fio2", "gradient", score.cast("int").alias("o2_score"))

    def subscores(self) -> DataFrame:
        out = self.age().select(*KEYS, "age_score")
        for part in (self.vitals(), self.gcs().select(*KEYS, "gcs_score"),
                     self.oxygenation().select(*KEYS, "o2_score"), self.labs()):
            out = out.join(part, KEYS)
        return out.select(*KEYS, *SUBSCORES)

    def total(self) -> DataFrame:
        immuno = F.when(F.col("immuno_score").isin(list(sc.CHRONIC_HEALTH_POINTS)),
                        F.col("immuno_score").cast("int"))
        j = self.subscores().join(self.manual().select(*KEYS, "immuno_score"), KEYS, "left").withColumn(
            "immuno_score", immuno)
        parts = [*SUBSCORES, "immuno_score"]
        total = F.lit(0)
        for c in parts:
            total = total + F.col(c)
        missing = F.lit(0)
        for c in parts:
            missing = missing + F.when(F.col(c).isNull(), 1).otherwise(0)
        return j.select(*KEYS, "immuno_score", total.cast("int").alias("score"),
                        missing.cast("int").alias("n_missing"))


def _scores(spark: SparkSession, tables_dir: str, shared: bool = False) -> Scores:
    """Scores over one pipeline; `shared` computes the first-day readings
    once (checkpointed) when both extremes and gradients are needed."""
    p = FirstDayPipeline.open(spark, tables_dir)
    return Scores(p.share_windows() if shared else p)


def age_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age points at ICU admission."""
    return _scores(spark, tables_dir).age()


def vital_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature, pressure, heart-rate and respiratory-rate points."""
    return _scores(spark, tables_dir).vitals()


def lab_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """pH, sodium, potassium, creatinine, haematocrit and white-cell points."""
    return _scores(spark, tables_dir).labs()


def gradient_points_by_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Oxygenation points from the gradient at each record's highest paired FiO2."""
    return _scores(spark, tables_dir, shared=True).oxygenation_by_record()


def gcs_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifteen minus the lowest first-day coma scale."""
    return _scores(spark, tables_dir).gcs()


def oxygenation_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gradient points at high FiO2, PaO2 points otherwise."""
    return _scores(spark, tables_dir, shared=True).oxygenation()


def severity_subscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All thirteen computed subscores per record."""
    return _scores(spark, tables_dir, shared=True).subscores()


def severity_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total score: subscores plus hand-entered chronic-health points."""
    return _scores(spark, tables_dir, shared=True).total()


def cohort_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, quartiles and missing values of age, the first-day extremes and
    the severity score in each study."""
    scores = _scores(spark, tables_dir, shared=True)
    rows = scores.ext.join(scores.total().select(*KEYS, "score"), KEYS, "left")
    values = F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("value")) for v in BASELINE_VARIABLES])
    quartiles = F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return rows.select("link_id", F.inline(values)).groupBy("link_id", "variable").agg(
        F.count("value").alias("n"), F.count_if(F.col("value").isNull()).alias("missing"), quartiles.alias("_q"),
    ).select("link_id", "variable", "n", "missing",
             *[F.get("_q", F.lit(i)).alias(name) for i, name in enumerate(("q1", "median", "q3"))])


# ---- reference SQL (DuckDB), used by the tests ------------------------------

def _points_sql(col: str, band: sc.Band) -> str:
    below, steps = band
    whens = " ".join(f"WHEN {col} >= {bound} THEN {pts}" for bound, pts in reversed(steps))
    return f"CASE WHEN {col} IS NULL THEN NULL {whens} ELSE {below} END"


def _worse_sql(c: str, band: sc.Band) -> str:
    lo, hi = _points_sql(f"{c}_min", band), _points_sql(f"{c}_max", band)
    return f"CASE WHEN ({lo}) IS NULL THEN ({hi}) WHEN ({hi}) IS NULL THEN ({lo}) ELSE greatest({lo}, {hi}) END"


_VITAL_SCORES = ", ".join(f"CAST({_worse_sql(c, b)} AS INTEGER) AS {c}_score" for c, b in VITAL_BANDS.items())
_LAB_SCORES = ", ".join(
    (f"CAST(CASE WHEN m.arf = '1' THEN 2 ELSE 1 END * ({_worse_sql(c, b)}) AS INTEGER) AS {c}_score" if c == "cr"
     else f"CAST({_worse_sql(c, b)} AS INTEGER) AS {c}_score")
    for c, b in LAB_BANDS.items())
_O2_SCORE = f"""CAST(CASE WHEN f.fio2_max >= {sc.HIGH_FIO2}
     THEN (CASE WHEN g.aao2_max IS NULL OR g.aao2_max = -99 THEN NULL
                ELSE {_points_sql('g.aao2_max', sc.GRADIENT_BANDS)} END)
     ELSE (CASE WHEN f.pao2_min IS NULL THEN NULL WHEN f.pao2_min < {sc.PAO2_LOW} THEN 4
                WHEN f.pao2_min < {sc.PAO2_MID} THEN 3 WHEN f.pao2_min <= {sc.PAO2_HIGH} THEN 1 ELSE 0 END)
     END AS INTEGER)"""
_SCORE_FROM = """FROM fde f LEFT JOIN manual m ON m.link_id = f.link_id AND m.record_id = f.record_id
LEFT JOIN grad_feed g ON g.link_id = f.link_id AND g.record_id = f.record_id"""
_ALL_SCORES_SQL = f"""
, scored AS (
  SELECT f.link_id, f.record_id,
         CAST({_points_sql('f.age', sc.AGE_BANDS)} AS INTEGER) AS age_score,
         {_VITAL_SCORES},
         f.gcs_min,
         {_O2_SCORE} AS o2_score,
         CASE WHEN f.fio2_max >= {sc.HIGH_FIO2} THEN 'gradient' ELSE 'pao2' END AS branch,
         {_LAB_SCORES},
         CASE WHEN m.immuno_score IN ('0', '2', '5') THEN CAST(m.immuno_score AS INTEGER) END AS immuno_score
  {_SCORE_FROM}
), scores AS (
  SELECT *,
         CAST(CASE WHEN gcs_min IS NULL THEN NULL ELSE trunc(15 - gcs_min) END AS INTEGER) AS gcs_score
  FROM scored
)
"""
_BASE = FIRST_DAY_CTES_SQL + FDE_CTES_SQL + _ALL_SCORES_SQL

AGE_POINTS_SQL = _BASE + "SELECT s.link_id, s.record_id, f.age, s.age_score FROM scores s JOIN fde f USING (link_id, record_id)"
VITAL_POINTS_SQL = _BASE + "SELECT link_id, record_id, temp_score, map_score, hr_score, rr_score FROM scores"
LAB_POINTS_SQL = _BASE + (
    "SELECT link_id, record_id, pha_score, na_score, k_score, cr_score, hct_score, wbc_score FROM scores")
GCS_POINTS_SQL = _BASE + "SELECT link_id, record_id, gcs_min, gcs_score FROM scores"
OXYGENATION_POINTS_SQL = _BASE + "SELECT link_id, record_id, branch, o2_score FROM scores"
SEVERITY_SUBSCORES_SQL = _BASE + (
    "SELECT link_id, record_id, " + ", ".join(SUBSCORES) + " FROM scores")
SEVERITY_TOTAL_SQL = _BASE + (
    "SELECT link_id, record_id, immuno_score, CAST("
    + " + ".join([*SUBSCORES, "immuno_score"]) + " AS INTEGER) AS score, CAST("
    + " + ".join(f"(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END)" for c in [*SUBSCORES, "immuno_score"])
    + " AS INTEGER) AS n_missing FROM scores")
COHORT_BASELINE_SQL = f"""
WITH records AS (
  SELECT e.*, s.score FROM ({FIRST_DAY_EXTREMES_SQL}) e LEFT JOIN ({SEVERITY_TOTAL_SQL}) s
    ON s.link_id = e.link_id AND s.record_id = e.record_id
), long AS (
  {" UNION ALL ".join(f"SELECT link_id, '{v}' AS variable, CAST({v} AS DOUBLE) AS value FROM records" for v in BASELINE_VARIABLES)}
)
SELECT link_id, variable, count(value) AS n, count(*) - count(value) AS missing, quantile_cont(value, 0.25) AS q1,
       quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
FROM long GROUP BY link_id, variable
"""
