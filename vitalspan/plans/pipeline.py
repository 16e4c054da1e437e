"""The first-day ICU feature pipeline as lazily built, shared DataFrames.

Stage by stage: active cohort -> enrolment days -> patient -> stays holding
an enrolment day -> first ICU event per stay (anchor t0) -> valid readings
in [t0, t0 + 24 h] -> extremes, gas series, as-of aligned gradients.
"""

from __future__ import annotations

from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspan.functions.values import DECIMAL, to_second
from vitalspan.operators import cohort as co
from vitalspan.operators.asof import Lookup, asof_join
from vitalspan.operators.extremes import extreme_columns
from vitalspan.operators.readings import clean_flowsheet, clean_labs, valid_readings
from vitalspan.operators.vocabulary import EXTREME_LAB_CONCEPTS, VITAL_CONCEPTS, Vocabulary
from vitalspan.operators.windows import FIRST_DAY, window_days, window_join
from vitalspan.session import configured_work_dir
from vitalspan.sources.tables import ClinicalTables

KEYS = ["link_id", "record_id"]
FIO2_CONCEPTS = ("fio2",)
GAS_LAB_CONCEPTS = ("pao2", "paco2")
# Gas series type names, by concept.
GAS_TYPES = {"fio2": "FiO2", "pao2": "PaO2", "paco2": "PaCO2"}
# Order of the extreme columns in the wide first-day row.
WIDE_CONCEPTS = ("temp", "map", "hr", "rr", "gcs", "fio2", "na", "k", "cr", "hct", "pha", "pao2", "wbc")
EXTREME_FIELDS = [
    f for c in WIDE_CONCEPTS for f in ((f"{c}_max",) if c == "fio2" else (f"{c}_min", f"{c}_max"))
]
# Anchors (one row per record and ICU stay, two window days each) are
# broadcast to the reading scan only up to this many rows; beyond it the
# window join shuffles on (patient_id, day). At about 80 bytes per exploded
# row (keys, patient, stay, t0, window end, day) the bound keeps the
# broadcast under 100 MB.
MAX_BROADCAST_ANCHORS = 500_000
# Alveolar gas constants: barometric pressure, water vapour pressure (mmHg)
# and the respiratory quotient.
BAROMETRIC_MMHG = 760.0
WATER_VAPOUR_MMHG = 47.0
RESPIRATORY_QUOTIENT = 0.8


def aa_gradient(fio2, paco2, pao2, barometric: float = BAROMETRIC_MMHG,
                water_vapour: float = WATER_VAPOUR_MMHG, quotient: float = RESPIRATORY_QUOTIENT):
    """Alveolar-arterial oxygen gradient in double arithmetic, no rounding."""
    return (
        F.col(fio2).cast("double") * F.lit(barometric - water_vapour)
        - F.col(paco2).cast("double") / F.lit(quotient)
        - F.col(pao2).cast("double")
    )


def align_gas(gas: DataFrame) -> DataFrame:
    """Each PaO2 row of a gas series with its strictly earlier FiO2 and its
    at-or-before PaCO2 of the same record (greatest value on equal times):
    (link_id, record_id, ts, pao2, fio2_ts, fio2, paco2_ts, paco2)."""
    probes = gas.filter(F.col("type") == "PaO2").select(*KEYS, "ts", F.col("value").alias("pao2"))
    fio2 = gas.filter(F.col("type") == "FiO2").select(*KEYS, "ts", "value")
    paco2 = gas.filter(F.col("type") == "PaCO2").select(*KEYS, "ts", "value")
    return asof_join(
        probes,
        [Lookup("fio2", fio2, inclusive=False), Lookup("paco2", paco2, inclusive=True)],
        keys=KEYS,
    )


def gradients_of(aligned: DataFrame) -> DataFrame:
    """Aligned PaO2 rows with the A-a gradient where both partners exist."""
    return aligned.select(
        *KEYS, "ts", "pao2", "fio2", "paco2",
        F.when(F.col("fio2").isNotNull() & F.col("paco2").isNotNull(),
               aa_gradient("fio2", "paco2", "pao2")).alias("gradient"),
    )


class FirstDayPipeline:
    """Shared plans over one set of clinical tables.

    `records`, when given, restricts the anchors (and so every feature) to
    the (link_id, record_id) pairs it holds, for incremental refreshes.
    `stored`, when given, holds the valid readings of the tables, which are
    then not read themselves.
    """

    def __init__(self, tables: ClinicalTables, records: DataFrame | None = None, stored: DataFrame | None = None):
        self.tables = tables
        self.spark = tables.spark
        self.records = records
        self.stored = stored
        self._shared_windows: DataFrame | None = None
        self._known_anchors: DataFrame | None = None

    @classmethod
    def open(cls, spark: SparkSession, tables_dir: str) -> "FirstDayPipeline":
        return cls(ClinicalTables(spark, tables_dir))

    def restricted_to(self, records: DataFrame) -> "FirstDayPipeline":
        """The same pipeline computing only the given records' features."""
        restricted = FirstDayPipeline(self.tables, records, self.stored)
        restricted._known_anchors = self.anchors
        return restricted

    # ---- cohort and anchors -------------------------------------------
    @cached_property
    def vocab(self) -> Vocabulary:
        return Vocabulary.from_frame(self.tables.vocabulary)

    @cached_property
    def active(self) -> DataFrame:
        return co.active_cohort(self.tables.cohort_records)

    @cached_property
    def enrolment(self) -> DataFrame:
        return co.cohort_enrolment(self.active, self.tables.cohort_params)

    @cached_property
    def linked(self) -> DataFrame:
        return co.link_patients(self.enrolment, self.tables.patients)

    @cached_property
    def stays(self) -> DataFrame:
        return co.eligible_encounters(self.tables.encounters)

    @cached_property
    def record_stays(self) -> DataFrame:
        return co.enrolment_encounter(self.linked, self.stays)

    @cached_property
    def icu_events(self) -> DataFrame:
        return co.icu_events(self.tables.care_events_coded, self.tables.care_events_located, self.vocab)

    def found_anchors(self) -> DataFrame:
        """The anchors before they are kept: the first ICU event of each record's stays."""
        return co.icu_anchors(self.record_stays, co.first_icu_event(self.icu_events))

    @cached_property
    def anchors(self) -> DataFrame:
        """(link_id, record_id, patient_id, encounter_id, t0)."""
        anchors = self.found_anchors() if self._known_anchors is None else self._known_anchors
        if self.records is not None:
            anchors = anchors.join(self.records.select(*KEYS).distinct(), KEYS, "left_semi")
        if configured_work_dir(self.spark) is not None:
            # Cohort-sized: materialised once in the shared checkpoint folder,
            # reused by every branch of the job, counted for the broadcast
            # decision, and its range of times bounds the reading scans.
            anchors = anchors.checkpoint(eager=True)
            self._anchor_rows, *self._anchor_times = anchors.agg(F.count(F.lit(1)), F.min("t0"), F.max("t0")).first()
        return anchors

    @property
    def broadcast_anchors(self) -> bool:
        """True when the materialised anchors are known to be small enough
        to send to every reading task."""
        _ = self.anchors
        rows = getattr(self, "_anchor_rows", None)
        return rows is not None and rows <= MAX_BROADCAST_ANCHORS

    @cached_property
    def record_anchor(self) -> DataFrame:
        """Per anchored record: earliest t0 (icu_admit_at) and birth date."""
        first = self.anchors.groupBy(*KEYS).agg(
            F.min("t0").alias("icu_admit_at"), F.min("patient_id").alias("patient_id")
        )
        births = self.tables.patients.select("patient_id", "birth_date")
        return first.join(births, "patient_id", "left").select(
            *KEYS, "patient_id", "icu_admit_at", "birth_date"
        )

    # ---- readings in the first-day windows -----------------------------
    def readings(self, flowsheet_concepts=None, lab_concepts=None,
                 include_flowsheet: bool = True, include_labs: bool = True, in_windows: bool = False) -> DataFrame:
        """Valid readings of the given concepts. With `in_windows`, the scans
        leave out times before the first window and after the last."""
        within = self.in_any_window("ts") if in_windows else F.lit(True)
        if self.stored is not None:
            keep = self._chosen(flowsheet_concepts, lab_concepts, include_flowsheet, include_labs)
            return self.stored.filter(within & keep)
        return valid_readings(
            self.tables.flowsheet.filter(within) if include_flowsheet else None,
            self.tables.lab_results.filter(within) if include_labs else None, self.vocab,
            flowsheet_concepts, lab_concepts, include_flowsheet, include_labs,
        )

    def in_any_window(self, time_col: str) -> Column:
        """True from the first anchor to a day after the last, as literals that
        reach the scan. Readings count by whole seconds, so one a fraction after
        the last window's end still counts."""
        _ = self.anchors
        times = getattr(self, "_anchor_times", None)
        if times is None:
            return F.lit(True)
        if times[0] is None:
            return F.lit(False)
        first, last = times[0], times[1] + FIRST_DAY + timedelta(seconds=1)
        return F.col(time_col).between(*(F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz") for t in (first, last)))

    @staticmethod
    def _chosen(flowsheet_concepts, lab_concepts, include_flowsheet: bool, include_labs: bool) -> Column:
        """True for rows of valid readings that come from a given source and concept."""
        keep = F.lit(False)
        for wanted, source, concepts in ((include_flowsheet, "flowsheet", flowsheet_concepts),
                                         (include_labs, "lab", lab_concepts)):
            if wanted:
                own = F.col("source") == source
                keep = keep | (own & F.col("concept").isin(list(concepts)) if concepts else own)
        return keep

    def windowed(self, readings: DataFrame) -> DataFrame:
        """Readings paired with every anchor whose 24-hour window holds them."""
        return window_join(readings, self.anchors.select(*KEYS, "patient_id", "encounter_id", "t0"),
                           broadcast_anchors=self.broadcast_anchors)

    def readings_of_window_days(self) -> DataFrame:
        """Valid readings of the patients and days that first-day windows touch."""
        days = window_days(self.anchors).select("patient_id", "_day").distinct()
        if self.broadcast_anchors:
            days = F.broadcast(days)
        readings = self.readings(in_windows=True).withColumn("_day", F.to_date("ts"))
        return readings.join(days, ["patient_id", "_day"], "left_semi").drop("_day")

    @cached_property
    def first_day_readings(self) -> DataFrame:
        return self.windowed(self.readings(in_windows=True))

    def charted_in_windows(self) -> DataFrame:
        """First-day readings and, with a NULL value, the mapped rows that are not
        valid: (*KEYS, source, arrival, concept, ts, value).

        Rows are matched to the windows as charted, and only those inside are
        parsed. Spark would move a filter on `value` ahead of the match and parse
        every row, so drop the NULL ones after a checkpoint or an aggregation."""
        if self.stored is not None:
            return self.first_day_readings.select(*KEYS, "source", "arrival", "concept", "ts", "value")
        anchors = self.anchors.select(*KEYS, "patient_id", "t0")
        parts = []
        for source, table, arrival, clean in (("flowsheet", self.tables.flowsheet, "recorded_at", clean_flowsheet),
                                              ("lab", self.tables.lab_results, "resulted_at", clean_labs)):
            inside = window_join(table.filter(self.in_any_window("ts")), anchors,
                                 broadcast_anchors=self.broadcast_anchors, whole_seconds=True)
            parts.append(clean(inside, self.vocab).select(
                *KEYS, F.lit(source).alias("source"), F.col(arrival).alias("arrival"), "concept",
                to_second("ts").alias("ts"), "value"))
        return parts[0].unionByName(parts[1])

    def share_windows(self) -> "FirstDayPipeline":
        """Computes the first-day readings of all concepts once, writes them
        to the session's checkpoint folder (cutting lineage), and derives
        every later feature from that copy. Jobs that need several features
        (the feed) then scan the large reading tables once."""
        self._shared_windows = self.charted_in_windows().drop("arrival").checkpoint(eager=True).filter("value is not null")
        return self

    def windowed_readings(self, flowsheet_concepts=None, lab_concepts=None,
                          include_flowsheet: bool = True, include_labs: bool = True) -> DataFrame:
        """Valid readings of the given concepts inside the first-day windows."""
        chosen = (flowsheet_concepts, lab_concepts, include_flowsheet, include_labs)
        if self._shared_windows is None:
            return self.windowed(self.readings(*chosen, in_windows=True))
        return self._shared_windows.filter(self._chosen(*chosen))

    # ---- features ------------------------------------------------------
    def extremes_of(self, windowed: DataFrame, concepts, with_min=None) -> DataFrame:
        concepts = list(concepts)
        return windowed.groupBy(*KEYS).agg(*extreme_columns(concepts, with_min))

    @cached_property
    def vital_extremes(self) -> DataFrame:
        w = self.windowed_readings(flowsheet_concepts=VITAL_CONCEPTS, include_labs=False)
        ext = self.extremes_of(w, VITAL_CONCEPTS)
        return ext.select(*KEYS, *[F.col(c).cast(DECIMAL).alias(c) for c in ext.columns[2:]])

    @cached_property
    def lab_extremes(self) -> DataFrame:
        w = self.windowed_readings(lab_concepts=EXTREME_LAB_CONCEPTS, include_flowsheet=False)
        ext = self.extremes_of(w, EXTREME_LAB_CONCEPTS)
        return ext.select(*KEYS, *[F.col(c).cast(DECIMAL).alias(c) for c in ext.columns[2:]])

    @cached_property
    def fio2_max(self) -> DataFrame:
        w = self.windowed_readings(flowsheet_concepts=FIO2_CONCEPTS, include_labs=False)
        ext = self.extremes_of(w, FIO2_CONCEPTS, with_min=())
        return ext.select(*KEYS, F.col("fio2_max").cast(DECIMAL).alias("fio2_max"))

    @cached_property
    def first_day_extremes(self) -> DataFrame:
        w = self.windowed_readings(
            flowsheet_concepts=VITAL_CONCEPTS + FIO2_CONCEPTS, lab_concepts=EXTREME_LAB_CONCEPTS
        )
        with_min = [c for c in WIDE_CONCEPTS if c != "fio2"]
        ext = self.extremes_of(w, WIDE_CONCEPTS, with_min)
        base = self.record_anchor.select(
            *KEYS,
            co.age_in_calendar_years("icu_admit_at", "birth_date").alias("age"),
            "icu_admit_at",
        )
        return base.join(ext, KEYS, "left").select(
            *KEYS, "age", "icu_admit_at", *[F.col(f).cast(DECIMAL).alias(f) for f in EXTREME_FIELDS]
        )

    def gas_rows(self, readings: DataFrame) -> DataFrame:
        """Windowed FiO2/PaO2/PaCO2 readings as (link_id, record_id, type,
        ts, value), rows with a NULL field dropped (not yet distinct)."""
        return self.gas_rows_of(self.windowed(readings))

    @staticmethod
    def gas_rows_of(windowed: DataFrame) -> DataFrame:
        type_name = F.create_map(*[F.lit(x) for kv in GAS_TYPES.items() for x in kv])
        return (
            windowed.select(*KEYS, F.try_element_at(type_name, F.col("concept")).alias("type"), "ts", "value")
            .dropna(how="any")
        )

    @cached_property
    def gas_series(self) -> DataFrame:
        """(link_id, record_id, type, ts, value), distinct, pooled over anchors."""
        w = self.windowed_readings(flowsheet_concepts=FIO2_CONCEPTS, lab_concepts=GAS_LAB_CONCEPTS)
        return self.gas_rows_of(w).distinct()

    @cached_property
    def aligned_gas(self) -> DataFrame:
        """Each PaO2 row with its strictly earlier FiO2 and its at-or-before
        PaCO2 of the same record: (.., ts, pao2, fio2_ts, fio2, paco2_ts, paco2).
        The alignment reads the gas rows by type, so they are kept first and
        the reading tables are scanned once."""
        return align_gas(self.gas_series.checkpoint())

    @cached_property
    def latest_paco2(self) -> DataFrame:
        """Each PaO2 row with the PaCO2 in force, from the lab results alone."""
        gas = self.gas_rows_of(self.windowed_readings(lab_concepts=GAS_LAB_CONCEPTS, include_flowsheet=False))
        return align_gas(gas.distinct().checkpoint()).select(*KEYS, "ts", "pao2", "paco2_ts", "paco2")

    @cached_property
    def aligned_gradients(self) -> DataFrame:
        return gradients_of(self.aligned_gas)

    @cached_property
    def gradient_extremes(self) -> DataFrame:
        return (
            self.aligned_gradients.filter(F.col("gradient").isNotNull())
            .groupBy(*KEYS)
            .agg(F.min("gradient").alias("aao2_min"), F.max("gradient").alias("aao2_max"),
                 F.count(F.lit(1)).alias("n_gradients"))
        )

    @cached_property
    def roster(self) -> DataFrame:
        return self.tables.record_store.select(*KEYS).distinct()

    @cached_property
    def gradient_feed(self) -> DataFrame:
        """Gradient extremes for every stored record, -99 where none."""
        ext = self.gradient_extremes.select(*KEYS, "aao2_min", "aao2_max")
        return self.roster.join(ext, KEYS, "left").select(
            *KEYS,
            F.coalesce("aao2_min", F.lit(-99.0)).alias("aao2_min"),
            F.coalesce("aao2_max", F.lit(-99.0)).alias("aao2_max"),
        )
