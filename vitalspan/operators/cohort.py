"""From study records to ICU anchors.

The chain is: active records -> enrolment days -> hospital patient ->
eligible stays that contain the enrolment day -> ICU transfer events of
those stays -> first ICU event (the anchor t0). All joins are equi-joins
on keys; stays and events are reduced before they meet the cohort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspan.operators.vocabulary import Vocabulary, tag_icu_locations

# Encounter kinds a first-day ICU feature may come from.
STAY_TYPE = "Hospital Stay"
STAY_CLASSES = ("Inpatient", "Emergency", "Observation")
STAY_ADMISSION_TYPES = ("Admitted", "Admitted then Discharged")
ACTIVE_STATUS = "A"
ICU_LEVEL = "8"
OTHER_LEVEL = "99"


def active_cohort(cohort_records: DataFrame) -> DataFrame:
    """Distinct (link_id, record_id, mrn) of records with status exactly 'A'."""
    return (
        cohort_records.filter(F.col("status") == ACTIVE_STATUS)
        .select("link_id", "record_id", "mrn")
        .dropDuplicates(["link_id", "record_id"])
    )


def cohort_enrolment(active: DataFrame, cohort_params: DataFrame) -> DataFrame:
    """Active records with each distinct calendar day they were enrolled."""
    days = (
        cohort_params.filter(F.col("enrolled_at").isNotNull())
        .select("link_id", "record_id", F.to_date("enrolled_at").alias("enrol_day"))
        .distinct()
    )
    return active.join(days, ["link_id", "record_id"]).select(
        "link_id", "record_id", "mrn", "enrol_day"
    )


def link_patients(enrolment: DataFrame, patients: DataFrame) -> DataFrame:
    """Enrolment rows with the patient whose MRN matches exactly (or NULL)."""
    pats = patients.select("mrn", "patient_id", "birth_date")
    return enrolment.join(pats, "mrn", "left").select(
        "link_id", "record_id", "enrol_day", "patient_id", "birth_date"
    )


def encounter_start(encounters: DataFrame) -> DataFrame:
    """Start of each stay (earlier of arrival and admission) and the
    arrival-to-admission delay in whole seconds."""
    delay_micros = F.timestamp_diff("MICROSECOND", F.col("arrived_at"), F.col("admitted_at"))
    return encounters.select(
        "encounter_id",
        F.least("arrived_at", "admitted_at").alias("start_at"),
        # Integer division truncates toward zero.
        (delay_micros / F.lit(1_000_000)).cast("bigint").alias("arrival_to_admit_s"),
    )


def eligible_encounters(encounters: DataFrame) -> DataFrame:
    """Hospital stays of the eligible kinds with admission and discharge."""
    return encounters.filter(
        (F.col("encounter_type") == STAY_TYPE)
        & F.col("patient_class").isin(list(STAY_CLASSES))
        & F.col("admission_type").isin(list(STAY_ADMISSION_TYPES))
        & F.col("admitted_at").isNotNull()
        & F.col("discharged_at").isNotNull()
    ).select(
        "encounter_id",
        "patient_id",
        F.least("arrived_at", "admitted_at").alias("start_at"),
        "admitted_at",
        "discharged_at",
    )


def enrolment_encounter(linked: DataFrame, stays: DataFrame) -> DataFrame:
    """Eligible stays of the record's patient holding an enrolment day."""
    s = stays.select("encounter_id", "patient_id", "start_at", "discharged_at")
    return (
        linked.filter(F.col("patient_id").isNotNull())
        .join(s, "patient_id")
        .filter(
            (F.to_date("start_at") <= F.col("enrol_day"))
            & (F.col("enrol_day") <= F.to_date("discharged_at"))
        )
        .select("link_id", "record_id", "patient_id", "encounter_id")
        .distinct()
    )


def classify_care_level(located: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Located transfer events with level '8' (ICU) or '99' (other)."""
    level = F.when(F.col("in_icu"), F.lit(ICU_LEVEL)).otherwise(F.lit(OTHER_LEVEL))
    return tag_icu_locations(located, vocab).withColumn("level", level).drop("in_icu")


def care_events(coded: DataFrame, located: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Both transfer logs as (encounter_id, source, ts, level)."""
    c = coded.select(
        "encounter_id", F.lit("coded").alias("source"), "ts", F.col("level_code").alias("level")
    )
    loc = classify_care_level(located, vocab).select(
        "encounter_id", F.lit("located").alias("source"), "ts", "level"
    )
    return c.unionByName(loc)


def icu_events(coded: DataFrame, located: DataFrame, vocab: Vocabulary) -> DataFrame:
    """ICU transfer events of either log, before de-duplication."""
    c = coded.filter(F.col("level_code") == ICU_LEVEL).select("encounter_id", "ts")
    loc = tag_icu_locations(located, vocab).filter("in_icu").select("encounter_id", "ts")
    return c.unionByName(loc)


def first_icu_event(events: DataFrame) -> DataFrame:
    """Earliest ICU event per encounter (NULL when every time is NULL).
    Aggregating per encounter first shrinks the event logs map-side before
    they meet the cohort."""
    return events.groupBy("encounter_id").agg(F.min("ts").alias("t0"))


def icu_anchors(stays_of_records: DataFrame, first_icu: DataFrame) -> DataFrame:
    """One anchor per (link_id, record_id, encounter_id) whose stay has an
    ICU event; t0 is that stay's first ICU event time."""
    return stays_of_records.join(first_icu, "encounter_id").select(
        "link_id", "record_id", "patient_id", "encounter_id", "t0"
    )


def age_in_calendar_years(t0: str, birth: str) -> F.Column:
    """Year difference of the calendar dates (born 1979-12-31 is 45 on
    2024-01-01)."""
    return (F.year(t0) - F.year(birth)).cast("bigint")


def completed_years(t0: str, birth: str) -> F.Column:
    """Full years lived at date(t0); a 29 February birthday counts as
    reached on 1 March in non-leap years."""
    d = F.to_date(t0)
    before_birthday = (F.month(d) < F.month(birth)) | (
        (F.month(d) == F.month(birth)) & (F.dayofmonth(d) < F.dayofmonth(birth))
    )
    return (F.year(d) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)).cast("bigint")
