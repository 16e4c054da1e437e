"""Shared fixtures: one local Spark session and DuckDB views over the test
tables. The folder holding sf0.001, sf0.01, sf0.1 (and odd) comes from the
TEST_DATA_DIR environment variable."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from vitalspan.session import build_session, ensure_work_dir

TABLES = [
    "patients", "encounters", "care_events_coded", "care_events_located", "flowsheet", "lab_results",
    "cohort_records", "cohort_params", "record_store", "extract_files", "vocabulary", "project_fields",
]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", shuffle_partitions=8)
    ensure_work_dir(session, str(tmp_path_factory.mktemp("work")))
    yield session


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """Engine-neutral value: numbers to 6 decimal places, times as text."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        r = round(f, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat(sep=" ") if isinstance(v, dt.datetime) else v.isoformat()
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    return normalized(df.collect())


def duck_rows(con, sql: str) -> list[tuple]:
    return normalized(con.execute(sql).fetchall())
