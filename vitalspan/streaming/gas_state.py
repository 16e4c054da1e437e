"""As-of lookups on a stream: each record's gas readings, kept in time order.

A late FiO2 or PaCO2 can change the partner of an earlier PaO2. The state of a
record therefore holds all its readings of the first-day windows, a few hundred
at most, and every batch pairs them anew for the records it touches. Nothing
that was stored before is read again.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from vitalspan.functions.values import DECIMAL, epoch, micros_between

KEYS = ["link_id", "record_id"]
Reading = tuple[int, str]


def _latest(readings: list[Reading]) -> pd.DataFrame:
    """One row per time, with the greatest value at it."""
    greatest: dict[int, str] = {}
    for us, value in readings:
        greatest[us] = max(value, greatest.get(us, value), key=Decimal)
    return pd.DataFrame(sorted(greatest.items()), columns=["us", "value"]).astype({"us": "int64", "value": "object"})


def pair_readings(series: dict[str, list[Reading]]) -> pd.DataFrame:
    """Each PaO2 with the FiO2 before it and the PaCO2 before or at its time."""
    rows = pd.DataFrame(sorted(series.get("PaO2", [])), columns=["us", "pao2"]).astype({"us": "int64", "pao2": "object"})
    for kind, same_time in (("FiO2", False), ("PaCO2", True)):
        found = _latest(series.get(kind, [])).rename(columns={"value": kind.lower()})
        rows = pd.merge_asof(rows, found, on="us", allow_exact_matches=same_time)
    return rows


def _pair(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    held = json.loads(state.get[0]) if state.exists else {}
    series = {kind: {tuple(reading) for reading in readings} for kind, readings in held.items()}
    for batch in batches:
        for kind, us, value in zip(batch["type"], batch["us"], batch["value"], strict=True):
            series.setdefault(kind, set()).add((int(us), value))
    ordered = {kind: sorted(readings) for kind, readings in series.items()}
    state.update((json.dumps(ordered),))
    yield pair_readings(ordered).assign(link_id=key[0], record_id=key[1])[["link_id", "record_id", "us", "pao2", "fio2", "paco2"]]


def aligned_gas_stream(gas: DataFrame) -> DataFrame:
    """All PaO2 rows, with their partners, of each record that a batch touches:
    (link_id, record_id, ts, pao2, fio2, paco2).

    `gas` streams (link_id, record_id, type, ts, value) in any order; repeated
    rows count once.
    """
    plain = gas.select(*KEYS, "type", micros_between(epoch(), F.col("ts")).alias("us"), F.col("value").cast("string").alias("value"))
    paired = plain.groupBy(*KEYS).applyInPandasWithState(
        _pair, "link_id long, record_id string, us long, pao2 string, fio2 string, paco2 string",
        "readings string", "update", GroupStateTimeout.NoTimeout,
    )
    time = F.timestamp_add("MICROSECOND", F.col("us"), epoch()).alias("ts")
    return paired.select(*KEYS, time, *[F.col(c).cast(DECIMAL).alias(c) for c in ("pao2", "fio2", "paco2")])
