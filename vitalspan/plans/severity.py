"""Severity beyond the study feed: all ICU stays of a period, control groups for
study records, and scores written back into the projects' records."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalspan.functions.values import micros_between, parse_number
from vitalspan.operators import cohort as co
from vitalspan.operators import scoring as sc
from vitalspan.operators.store import write_snapshot
from vitalspan.plans.feed import FED_FIELDS, blocked_links, run_feed
from vitalspan.plans.pipeline import KEYS, FirstDayPipeline
from vitalspan.plans.scores import LAB_BANDS, SUBSCORES, VITAL_BANDS
from vitalspan.session import run_folder
from vitalspan.sources.tables import ClinicalTables

PHYSIOLOGY = [s for s in SUBSCORES if s != "age_score"]
SCORE_FIELDS = [*SUBSCORES, "score"]
#: Differences in physiology up to which controls are sought, in turn, before
#: those of any physiology are.
RINGS = (1, 6)
# Cases and controls that one task compares in order of time.
STAYS_PER_TASK = 10_000


def subscores_of(value, renal_failure: Column) -> dict[str, Column]:
    """Points by subscore; `value` gives the number of a fed field, or NULL."""
    points = {"age_score": sc.band_points(value("age"), sc.AGE_BANDS)}
    for concept, band in {**VITAL_BANDS, **LAB_BANDS}.items():
        points[f"{concept}_score"] = sc.worse_of(value(f"{concept}_min"), value(f"{concept}_max"), band)
    doubled = F.when(renal_failure, points["cr_score"] * 2).otherwise(points["cr_score"])
    gradient = F.when(value("aao2_max") != -99, value("aao2_max"))
    high = F.coalesce(value("fio2_max") >= F.lit(sc.HIGH_FIO2).cast("decimal(38,9)"), F.lit(False))
    oxygenation = F.when(high, sc.band_points(gradient, sc.GRADIENT_BANDS)).otherwise(sc.pao2_points(value("pao2_min")))
    points |= {"cr_score": doubled, "gcs_score": sc.gcs_points(value("gcs_min")), "o2_score": oxygenation}
    return {name: points[name].cast("int") for name in SUBSCORES}


class StayPipeline(FirstDayPipeline):
    """First-day features of every ICU stay that begins in a period.

    A stay stands in the place of a record: `link_id` holds its encounter_id."""

    def __init__(self, tables: ClinicalTables, start: dt.datetime | None = None, end: dt.datetime | None = None):
        super().__init__(tables)
        self.start, self.end = start, end

    def found_anchors(self) -> DataFrame:
        stays = self.stays.join(co.first_icu_event(self.icu_events), "encounter_id").filter("t0 is not null")
        for bound, within in ((self.start, F.col("t0").__ge__), (self.end, F.col("t0").__lt__)):
            if bound is not None:
                stays = stays.filter(within(F.lit(bound.isoformat(sep=" ")).cast("timestamp_ntz")))
        return stays.select(F.col("encounter_id").alias("link_id"), F.lit("").alias("record_id"),
                            "patient_id", "encounter_id", "t0")

    def severity(self) -> DataFrame:
        """(encounter_id, patient_id, t0, age, the 13 subscores, physiology, n_missing)."""
        self.share_windows()
        values = self.first_day_extremes.join(self.gradient_extremes.select(*KEYS, "aao2_max"), KEYS, "left")
        patients = self.anchors.select("link_id", "patient_id")
        scored = values.join(patients, "link_id").select(
            F.col("link_id").alias("encounter_id"), "patient_id", F.col("icu_admit_at").alias("t0"), "age",
            *[c.alias(name) for name, c in subscores_of(F.col, F.lit(False)).items()])
        total, missing = F.lit(0), F.lit(0)
        for name in PHYSIOLOGY:
            total = total + F.coalesce(name, F.lit(0))
            missing = missing + F.col(name).isNull().cast("int")
        return scored.withColumns({"physiology": total.cast("int"), "n_missing": missing.cast("int")})


def icu_period_severity(spark: SparkSession, tables_dir: str, start: dt.datetime = dt.datetime(2024, 1, 1),
                        end: dt.datetime = dt.datetime(2024, 4, 1)) -> DataFrame:
    """First-day severity of every ICU stay that begins in [start, end), enrolled or not.

    The reading scans are bounded by the period."""
    return StayPipeline(ClinicalTables(spark, tables_dir), start, end).severity()


def beside_in_time(cases: DataFrame, side: DataFrame, keys: list[str], number: int) -> DataFrame:
    """The best controls of cases that find enough patients of their own age
    and physiology close to them in time: (*keys, control_no, ..).

    Each case sees the 2 * `number` nearest controls on either side of its time, of
    equal times those with the least encounter_id. It is left out if one that it
    does not see may be better than its last."""
    reach = 2 * number
    alike = ["at_age", "at_physiology"]
    controls = side.select(*alike, F.col("control_t0").alias("at"), "control_encounter_id",
                           F.struct("control_t0", "control_encounter_id", "patient_id").alias("control"))
    seekers = cases.distinct().select(
        F.col("age").alias("at_age"), F.col("physiology").alias("at_physiology"), F.col("t0").alias("at"),
        F.struct(*keys, "case_encounter_id").alias("case"))
    stays = controls.unionByName(seekers, allowMissingColumns=True)
    group, is_case = Window.partitionBy(*alike), F.col("case").isNotNull()
    # Controls are numbered by time, of equal times the least encounter_id last
    # for the cases after them and first for those before them.
    numbers = {"no_before": F.desc("control_encounter_id"), "no_after": F.asc("control_encounter_id")}
    numbered = stays.repartition(1 + stays.count() // STAYS_PER_TASK, *alike).withColumns({
        name: F.count("control").over(group.orderBy("at", is_case, order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow)) for name, order in numbers.items()})
    seen = numbered.withColumns({
        "before": F.collect_list("control").over(group.orderBy("no_before").rangeBetween(1 - reach, 0)),
        "after": F.collect_list("control").over(group.orderBy("no_after").rangeBetween(1, reach)),
    }).filter(is_case)
    ranked = seen.withColumns({where: F.transform(where, lambda c: F.struct(
        F.abs(micros_between(F.col("at"), c["control_t0"])).alias("time"), c["control_encounter_id"],
        F.struct(c["patient_id"]).alias("patient"))) for where in ("before", "after")})
    near = ranked.withColumn("near", F.array_sort(F.concat("before", "after")))
    # The nearest stay of each patient.
    best = near.withColumn("best", F.slice(F.filter("near", lambda c, i: F.array_position(
        F.col("near.patient"), c["patient"]) == i + 1), 1, number))
    last = F.get("best", F.lit(number - 1))
    settled = best.filter(last.isNotNull())
    for where in ("before", "after"):
        settled = settled.filter((F.size(where) < reach) | (last <= F.array_max(where)))
    return settled.select("case.*", F.posexplode("best").alias("place", "control")).select(
        *keys, (F.col("place") + 1).alias("control_no"), "case_encounter_id", "control.control_encounter_id",
        F.lit(0).alias("physiology_gap"), F.lit(0).alias("age_gap"))


def nearest_controls(cases: DataFrame, controls: DataFrame, keys: list[str], number: int, years: int) -> DataFrame:
    """The best `number` control patients of every case: (*keys, control_no, ..).

    Both sides have encounter_id, t0, age and physiology; controls also have
    patient_id. Ages differ by at most `years`; the nearest physiology comes
    first, then age, time and the least encounter_id. Cases meet the controls of
    their own age and physiology first, and of these only the nearest in time.
    Only those that find too few patients there go on to a wider ring, so few
    pairs are formed, however many controls are alike.
    """
    side = controls.filter("age is not null").select(
        F.col("age").alias("at_age"), F.col("physiology").alias("at_physiology"), "patient_id",
        F.col("encounter_id").alias("control_encounter_id"), F.col("t0").alias("control_t0"))
    left = cases.filter("age is not null").select(
        *keys, F.col("encounter_id").alias("case_encounter_id"), "t0", "age", "physiology")
    gaps = {f"{c}_gap": F.col(f"at_{c}") - F.col(c) for c in ("physiology", "age")}
    rank = F.struct(
        *[F.abs(gap).alias(name) for name, gap in gaps.items()], F.abs(micros_between("t0", "control_t0")).alias("time"),
        "control_encounter_id", F.struct(*[gap.alias(name) for name, gap in gaps.items()]).alias("gaps"))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("best"))
    found = []
    alike = beside_in_time(left, side, keys, number).checkpoint()
    left = left.join(alike.select(*keys), keys, "left_anti").checkpoint()
    for ring in (*RINGS, None):
        around = left.withColumn("at_age", F.explode(F.sequence(F.col("age") - years, F.col("age") + years)))
        if ring is not None:
            near = F.sequence(F.col("physiology") - ring, F.col("physiology") + ring)
            around = around.withColumn("at_physiology", F.explode(near))
        pairs = around.join(side, ["at_age"] if ring is None else ["at_age", "at_physiology"])
        best = pairs.groupBy(*keys, "case_encounter_id", "patient_id").agg(F.min(rank).alias("best"))
        ranked = best.withColumn("control_no", place).filter(F.col("control_no") <= number).checkpoint()
        if ring is None:
            found.append(ranked)
            break
        # A case with enough patients is done: all others are farther off.
        done = ranked.filter(F.col("control_no") == number).select(*keys)
        found.append(ranked.join(done, keys, "left_semi"))
        left = left.join(done, keys, "left_anti").checkpoint()
    return reduce(DataFrame.unionByName, found).select(
        *keys, "control_no", "case_encounter_id", "best.control_encounter_id", "best.gaps.*").unionByName(alike)


def matched_controls(spark: SparkSession, tables_dir: str, controls: int = 3, years: int = 5) -> DataFrame:
    """For each study record in intensive care, the most similar ICU stays of
    patients outside all studies."""
    p = FirstDayPipeline.open(spark, tables_dir)
    stays = StayPipeline(p.tables).severity().select("encounter_id", "patient_id", "t0", "age", "physiology").checkpoint()
    first = p.anchors.filter("t0 is not null").groupBy(*KEYS).agg(F.min(F.struct("t0", "encounter_id")).alias("first"))
    cases = first.select(*KEYS, "first.encounter_id").join(stays.drop("patient_id"), "encounter_id")
    studied = p.tables.cohort_records.select(F.trim("mrn").alias("mrn"))
    outside = p.tables.patients.select("patient_id", F.trim("mrn").alias("mrn")).join(studied, "mrn", "left_anti")
    pool = stays.join(outside.select("patient_id"), "patient_id", "left_semi")
    return nearest_controls(cases, pool, KEYS, controls, years).select(
        *KEYS, F.col("control_no").cast("int").alias("control_no"), "case_encounter_id", "control_encounter_id",
        "physiology_gap", "age_gap")


def written_scores(store: DataFrame, entries: DataFrame, dictionary: DataFrame, blocked: DataFrame) -> DataFrame:
    """The 14 score fields of each stored record after a run: (link_id, record_id, ..).

    Fields that a project defines as calculated follow from the record's fed
    fields; all others, and those of blocked links, keep their text. The total
    needs all subscores and the chronic-health points; a text that was entered
    by hand counts if it is a whole number."""
    calculated = dictionary.filter("field_type = 'calc'").filter(F.col("field_name").isin(SCORE_FIELDS)).join(
        blocked.withColumnRenamed("link_id", "project_id"), "project_id", "left_anti"
    ).groupBy(F.col("project_id").alias("link_id")).agg(F.collect_set("field_name").alias("_calc"))
    old = entries.select(*KEYS, *[F.col(f).alias(f"_{f}") for f in SCORE_FIELDS]).dropDuplicates(KEYS)
    rows = store.select(*KEYS, *FED_FIELDS, "arf", "immuno_score").join(old, KEYS, "left").join(calculated, "link_id", "left")

    def is_calculated(name: str) -> Column:
        return F.coalesce(F.array_contains("_calc", name), F.lit(False))

    fresh = subscores_of(lambda f: parse_number(F.col(f)), F.coalesce(F.col("arf") == "1", F.lit(False)))
    immuno = F.col("immuno_score").isin(list(sc.CHRONIC_HEALTH_POINTS))
    total, texts = F.when(immuno, F.col("immuno_score").cast("decimal(38,0)")), []
    for name, points in fresh.items():
        entered = F.when(F.col(f"_{name}").rlike(r"^[0-9]+\z"), F.col(f"_{name}").try_cast("decimal(38,0)"))
        total = total + F.when(is_calculated(name), points.cast("decimal(38,0)")).otherwise(entered)
        texts.append(F.when(is_calculated(name), points.cast("string")).otherwise(F.col(f"_{name}")).alias(name))
    score = F.when(is_calculated("score"), total.cast("string")).otherwise(F.col("_score")).alias("score")
    return rows.select(*KEYS, *texts, score)


def score_writeback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the feed, then writes the score fields of all records as one new snapshot."""
    p = FirstDayPipeline.open(spark, tables_dir)
    folder = run_folder(spark, "score_writeback")
    store = spark.read.parquet(run_feed(p, f"{folder}/store"))
    t = p.tables
    scores = written_scores(store, t.record_entries, t.project_dictionary, blocked_links(t.project_fields))
    return spark.read.parquet(write_snapshot(scores, f"{folder}/scores"))
