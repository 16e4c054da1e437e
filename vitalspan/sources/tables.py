"""Typed access to the clinical tables stored as Parquet.

Each table is read lazily with an explicit column list, so Catalyst prunes
columns and pushes filters into the Parquet scan. The same DataFrame object
is handed out on every call, which lets Spark reuse identical scans and
exchanges when one job reads a table along several paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_FED_TEXT_FIELDS = [
    "age", "icu_admit_at", "temp_min", "temp_max", "map_min", "map_max", "hr_min", "hr_max", "rr_min",
    "rr_max", "gcs_min", "gcs_max", "fio2_max", "na_min", "na_max", "k_min", "k_max", "cr_min", "cr_max",
    "hct_min", "hct_max", "pha_min", "pha_max", "pao2_min", "pao2_max", "wbc_min", "wbc_max", "aao2_min",
    "aao2_max", "arf", "immuno_score",
]

_SCORE_TEXT_FIELDS = [
    "age_score", "temp_score", "map_score", "hr_score", "rr_score", "gcs_score", "o2_score", "pha_score",
    "na_score", "k_score", "cr_score", "hct_score", "wbc_score", "score",
]

# Schema of each input table. Reading with a declared schema skips schema
# inference (a pass over file footers) and fixes the types the jobs rely on.
TABLE_SCHEMAS: dict[str, str] = {
    "patients": "patient_id bigint, mrn string, birth_date date",
    "encounters": (
        "encounter_id bigint, patient_id bigint, encounter_type string, patient_class string, "
        "admission_type string, arrived_at timestamp_ntz, admitted_at timestamp_ntz, discharged_at timestamp_ntz"
    ),
    "care_events_coded": "encounter_id bigint, ts timestamp_ntz, level_code string",
    "care_events_located": (
        "encounter_id bigint, ts timestamp_ntz, department string, service string, level_name string"
    ),
    "flowsheet": "patient_id bigint, ts timestamp_ntz, recorded_at timestamp_ntz, label string, raw_value string",
    "lab_results": (
        "patient_id bigint, ts timestamp_ntz, resulted_at timestamp_ntz, label string, base string, "
        "panel string, raw_value string"
    ),
    "cohort_records": "record_id string, link_id bigint, mrn string, status string",
    "cohort_params": "record_id string, link_id bigint, enrolled_at timestamp_ntz",
    "record_store": (
        "record_id string, link_id bigint, "
        + ", ".join(f"{f} string" for f in _FED_TEXT_FIELDS)
        + ", updated_at timestamp_ntz"
    ),
    "extract_files": "file_name string, body string",
    "vocabulary": "source string, label string, base string, panels array<string>, concept string",
    "project_fields": "project_id bigint, field_name string",
    "record_entries": (
        "record_id string, link_id bigint, mrn string, enrolled_at timestamp_ntz, "
        + ", ".join(f"{f} string" for f in _SCORE_TEXT_FIELDS)
    ),
    "project_dictionary": "project_id bigint, field_name string, field_type string",
}

# Columns of each input table, in the order the library expects them.
TABLE_COLUMNS: dict[str, list[str]] = {
    name: [part.strip().split(" ", 1)[0] for part in ddl.split(", ") if " " in part.strip()]
    for name, ddl in TABLE_SCHEMAS.items()
}


class ClinicalTables:
    """Lazy, cached DataFrames over `<root>/<table>.parquet`.

    `overrides` replaces a table by a DataFrame the caller built (a stream,
    a slice by arrival time, or a test fixture).
    """

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))
        return self._frames[name]

    def with_tables(self, **frames: DataFrame) -> "ClinicalTables":
        """A copy that reads the given tables from DataFrames instead."""
        merged = dict(self._frames)
        merged.update(frames)
        return ClinicalTables(self.spark, self.root, merged)

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
