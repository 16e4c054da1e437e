"""Small hand-built clinical tables written as Parquet, with the same
column types as the real tables. All people, numbers and labels are made
up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

TS = pa.timestamp("us")

SCHEMAS = {
    "patients": pa.schema([("patient_id", pa.int64()), ("mrn", pa.string()), ("birth_date", pa.date32())]),
    "encounters": pa.schema([
        ("encounter_id", pa.int64()), ("patient_id", pa.int64()), ("encounter_type", pa.string()),
        ("patient_class", pa.string()), ("admission_type", pa.string()), ("arrived_at", TS),
        ("admitted_at", TS), ("discharged_at", TS)]),
    "care_events_coded": pa.schema([("encounter_id", pa.int64()), ("ts", TS), ("level_code", pa.string())]),
    "care_events_located": pa.schema([
        ("encounter_id", pa.int64()), ("ts", TS), ("department", pa.string()), ("service", pa.string()),
        ("level_name", pa.string())]),
    "flowsheet": pa.schema([
        ("patient_id", pa.int64()), ("ts", TS), ("recorded_at", TS), ("label", pa.string()),
        ("raw_value", pa.string())]),
    "lab_results": pa.schema([
        ("patient_id", pa.int64()), ("ts", TS), ("resulted_at", TS), ("label", pa.string()),
        ("base", pa.string()), ("panel", pa.string()), ("raw_value", pa.string())]),
    "cohort_records": pa.schema([
        ("record_id", pa.string()), ("link_id", pa.int64()), ("mrn", pa.string()), ("status", pa.string())]),
    "cohort_params": pa.schema([("record_id", pa.string()), ("link_id", pa.int64()), ("enrolled_at", TS)]),
    "record_store": pa.schema(
        [("record_id", pa.string()), ("link_id", pa.int64())]
        + [(f, pa.string()) for f in [
            "age", "icu_admit_at", "temp_min", "temp_max", "map_min", "map_max", "hr_min", "hr_max", "rr_min",
            "rr_max", "gcs_min", "gcs_max", "fio2_max", "na_min", "na_max", "k_min", "k_max", "cr_min",
            "cr_max", "hct_min", "hct_max", "pha_min", "pha_max", "pao2_min", "pao2_max", "wbc_min",
            "wbc_max", "aao2_min", "aao2_max", "arf", "immuno_score"]]
        + [("updated_at", TS)]),
    "extract_files": pa.schema([("file_name", pa.string()), ("body", pa.string())]),
    "vocabulary": pa.schema([
        ("source", pa.string()), ("label", pa.string()), ("base", pa.string()),
        ("panels", pa.list_(pa.string())), ("concept", pa.string())]),
    "project_fields": pa.schema([("project_id", pa.int64()), ("field_name", pa.string())]),
}

REQUIRED = (
    ["record_id", "age", "icu_admit_at"]
    + [f"{c}_{m}" for c in ("temp", "map", "hr", "rr", "gcs") for m in ("min", "max")]
    + ["fio2_max"]
    + [f"{c}_{m}" for c in ("na", "k", "cr", "hct", "pha", "pao2", "wbc") for m in ("min", "max")]
    + ["aao2_min", "aao2_max", "arf"]
    + ["age_score", "immuno_score", "temp_score", "map_score", "hr_score", "rr_score", "gcs_score",
       "pha_score", "o2_score", "na_score", "k_score", "cr_score", "hct_score", "wbc_score", "score"]
)

# Invented label rules.
VOCABULARY = [
    ("flowsheet", "FiO2 Percent", None, None, "fio2"),
    ("flowsheet", "Heart Rate", None, None, "hr"),
    ("flowsheet", "Temp Celsius", None, None, "temp"),
    ("lab", "pO2 Arterial", None, None, "pao2"),
    ("lab", "pCO2 Arterial", None, None, "paco2"),
    ("lab", "WBC", "WBC", ["CBC", "HEMOGRAM"], "wbc"),
    ("department", "MEDICAL ICU", None, None, "icu"),
    ("service", "Critical Care", None, None, "icu"),
    ("level", "ICU", None, None, "icu"),
]


def t(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def store_row(record_id: str, link_id: int, **fields) -> dict:
    row = {name: None for name in SCHEMAS["record_store"].names}
    row.update(record_id=record_id, link_id=link_id, updated_at=t("2023-06-01 00:00:00"))
    row.update(fields)
    return row


def worked_example() -> dict[str, list]:
    """Record '1' (born 1979-12-31, enrolled 2024-01-02) has a stay from
    2024-01-01 08:00 to 2024-01-05 12:00 with ICU transfers at 10:00
    (located) and 11:00 (coded): t0 is 10:00. Record '2' has a stay but no
    ICU event."""
    fs = [
        (1, t("2024-01-01 09:59:59"), "100"), (1, t("2024-01-01 10:00:00"), "40"),
        (1, t("2024-01-01 12:00:00"), "0.6"), (1, t("2024-01-01 13:00:00"), "15"),
    ]
    labs = [
        (1, t("2024-01-01 10:00:00"), "pCO2 Arterial", "40"), (1, t("2024-01-01 12:00:00"), "pCO2 Arterial", "48"),
        (1, t("2024-01-01 10:00:00"), "pO2 Arterial", "80"), (1, t("2024-01-01 11:00:00"), "pO2 Arterial", "90"),
        (1, t("2024-01-01 12:00:00"), "pO2 Arterial", "100"), (1, t("2024-01-02 10:00:00"), "pO2 Arterial", "70"),
        (1, t("2024-01-02 10:00:01"), "pO2 Arterial", "50"),
    ]
    return {
        "patients": [
            {"patient_id": 1, "mrn": "0000000001", "birth_date": dt.date(1979, 12, 31)},
            {"patient_id": 2, "mrn": "0000000002", "birth_date": dt.date(1980, 5, 5)},
        ],
        "encounters": [
            {"encounter_id": 10, "patient_id": 1, "encounter_type": "Hospital Stay", "patient_class": "Inpatient",
             "admission_type": "Admitted", "arrived_at": None, "admitted_at": t("2024-01-01 08:00:00"),
             "discharged_at": t("2024-01-05 12:00:00")},
            {"encounter_id": 20, "patient_id": 2, "encounter_type": "Hospital Stay", "patient_class": "Inpatient",
             "admission_type": "Admitted", "arrived_at": None, "admitted_at": t("2024-01-01 08:00:00"),
             "discharged_at": t("2024-01-05 12:00:00")},
        ],
        "care_events_coded": [{"encounter_id": 10, "ts": t("2024-01-01 11:00:00"), "level_code": "8"}],
        "care_events_located": [
            {"encounter_id": 10, "ts": t("2024-01-01 10:00:00"), "department": "MEDICAL ICU", "service": None,
             "level_name": None},
            {"encounter_id": 20, "ts": t("2024-01-01 10:00:00"), "department": "Medical ICU", "service": None,
             "level_name": None},
        ],
        "flowsheet": [
            {"patient_id": p, "ts": ts, "recorded_at": ts, "label": "FiO2 Percent", "raw_value": v}
            for p, ts, v in fs
        ],
        "lab_results": [
            {"patient_id": p, "ts": ts, "resulted_at": ts, "label": lab, "base": None, "panel": "BLOOD GAS",
             "raw_value": v}
            for p, ts, lab, v in labs
        ],
        "cohort_records": [
            {"record_id": "1", "link_id": 1, "mrn": "0000000001", "status": "A"},
            {"record_id": "2", "link_id": 1, "mrn": "0000000002", "status": "A"},
        ],
        "cohort_params": [
            {"record_id": "1", "link_id": 1, "enrolled_at": t("2024-01-02 00:00:00")},
            {"record_id": "2", "link_id": 1, "enrolled_at": t("2024-01-02 00:00:00")},
        ],
        "record_store": [
            store_row("1", 1, temp_min="5", age="40", arf="1", immuno_score="2"),
            store_row("2", 1, temp_min="5", hr_max="120"),
        ],
        "extract_files": [],
        "vocabulary": [dict(zip(SCHEMAS["vocabulary"].names, r)) for r in VOCABULARY],
        "project_fields": [{"project_id": 1, "field_name": f} for f in REQUIRED],
    }


def write_tables(folder: str, tables: dict[str, list]) -> str:
    os.makedirs(folder, exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        table = pa.Table.from_pylist(rows, schema=schema)
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return folder
