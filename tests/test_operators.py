"""Operators against brute-force versions on seeded random rows, with
ties, NULLs and a hot key holding many of the rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from vitalspan.operators.asof import Lookup, asof_join, latest_per_key
from vitalspan.operators.intervals import chain_intervals, episodes, overlapping_pairs, rolling_max_count
from vitalspan.operators.ordering import positions
from vitalspan.operators.windows import window_join

BASE = dt.datetime(2024, 1, 1)


def _series(rng: random.Random, n: int, keys: int, spread_minutes: int):
    rows = []
    for _ in range(n):
        key = 0 if rng.random() < 0.4 else rng.randrange(1, keys)  # key 0 is hot
        ts = BASE + dt.timedelta(minutes=rng.randrange(spread_minutes))
        rows.append((key, ts, Decimal(rng.randrange(1, 6))))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_asof_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    probes = _series(rng, 120, 6, 600)
    strict = _series(rng, 120, 6, 600)
    inclusive = _series(rng, 120, 6, 600) + [(0, None, Decimal(9)), (1, BASE, None)]
    schema = "k long, ts timestamp_ntz, value decimal(38,9)"
    pdf = spark.createDataFrame(probes, schema).withColumnRenamed("value", "p")
    out = asof_join(
        pdf,
        [Lookup("s", spark.createDataFrame(strict, schema), inclusive=False),
         Lookup("i", spark.createDataFrame(inclusive, schema), inclusive=True)],
        keys=["k"], bucket_seconds=1800,
    ).collect()

    def best(rows, key, ts, inclusive_match):
        c = [(t, v) for k, t, v in rows if k == key and t is not None and v is not None
             and (t <= ts if inclusive_match else t < ts)]
        return max(c) if c else (None, None)

    got = sorted((r.k, r.ts, r.p, r.s_ts, r.s, r.i_ts, r.i) for r in out)
    want = sorted((k, ts, p, *best(strict, k, ts, False), *best(inclusive, k, ts, True)) for k, ts, p in probes)
    assert got == want


def test_latest_per_key_breaks_ties_by_value(spark):
    rows = [(1, BASE, Decimal(40)), (1, BASE, Decimal(44)), (1, BASE - dt.timedelta(hours=1), Decimal(99))]
    df = spark.createDataFrame(rows, "k long, ts timestamp_ntz, value decimal(38,9)")
    r = latest_per_key(df, ["k"]).collect()[0]
    assert (r.ts, r.value) == (BASE, Decimal(44))


@pytest.mark.parametrize("seed", [4, 5])
def test_rolling_window_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    rows = list({(k, ts, v) for k, ts, v in _series(rng, 300, 4, 60 * 24 * 5)})
    rows.append((0, BASE + dt.timedelta(days=1), Decimal(7)))  # exactly one day after a possible row
    rows.append((0, BASE, Decimal(3)))
    rows = list(set(rows))
    df = spark.createDataFrame(rows, "k long, ts timestamp_ntz, value decimal(38,9)")
    out = rolling_max_count(df, "k", "ts", "value", dt.timedelta(hours=24)).collect()
    got = sorted((r.k, r.ts, r.max_value, r.n) for r in out)
    want = set()
    for k, ts, _ in rows:
        window = [v for k2, t2, v in rows if k2 == k and ts - dt.timedelta(hours=24) < t2 <= ts]
        want.add((k, ts, max(window), len(window)))
    assert got == sorted(want)


def test_positions_are_dense_and_ordered(spark):
    rng = random.Random(7)
    rows = [(("hot" if rng.random() < 0.6 else f"g{rng.randrange(5)}"), i, rng.random()) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, id long, x double")
    out = positions(df, "g", [F.col("x"), F.col("id")], num_partitions=7).collect()
    got = {(r.g, r.id): r.position for r in out}
    want = {}
    for g in {r[0] for r in rows}:
        for pos, (_, i, _) in enumerate(sorted((r for r in rows if r[0] == g), key=lambda r: (r[2], r[1])), 1):
            want[(g, i)] = pos
    assert got == want


def test_positions_hold_beyond_the_range_sample(spark):
    # More rows than the sample that cuts the ranges, over several inputs.
    rows = spark.range(0, 150_000, numPartitions=6).select(
        F.when(F.col("id") % 10 < 6, 0).otherwise(F.col("id") % 7).alias("g"), F.xxhash64("id").alias("x"), "id")
    out = positions(rows, "g", [F.col("x")], num_partitions=13)
    right = F.row_number().over(Window.partitionBy("g").orderBy("x"))
    got = out.withColumn("right", right).agg(
        F.count("*").alias("n"), F.sum((F.col("position") != F.col("right")).cast("int")).alias("wrong")).first()
    assert (got["n"], got["wrong"]) == (150_000, 0)


def test_overlapping_pairs_match_brute_force(spark):
    rng = random.Random(8)
    stays = []
    for i in range(150):
        start = BASE + dt.timedelta(hours=rng.randrange(24 * 20))
        end = start + dt.timedelta(hours=rng.randrange(0, 24 * 6))
        stays.append((rng.randrange(5), i, start, end))
    stays.append((9, 1000, BASE, BASE + dt.timedelta(hours=5)))
    stays.append((9, 1001, BASE + dt.timedelta(hours=5), BASE + dt.timedelta(hours=8)))  # touching ends
    df = spark.createDataFrame(stays, "p long, id long, s timestamp_ntz, e timestamp_ntz")
    got = sorted((r.p, r.first_id, r.second_id, round(r.overlap_hours, 9))
                 for r in overlapping_pairs(df, "p", "id", "s", "e").collect())
    want = []
    for a in stays:
        for b in stays:
            if a[0] == b[0] and a[1] < b[1]:
                lo, hi = max(a[2], b[2]), min(a[3], b[3])
                if lo <= hi:
                    want.append((a[0], a[1], b[1], round((hi - lo).total_seconds() / 3600, 9)))
    assert got == sorted(want)


def test_chain_intervals_match_brute_force(spark):
    rng = random.Random(9)
    stays = []
    for i in range(120):
        start = BASE + dt.timedelta(hours=rng.randrange(24 * 30))
        stays.append((rng.randrange(4), i, start, start + dt.timedelta(hours=rng.randrange(1, 48))))
    df = spark.createDataFrame(stays, "p long, id long, s timestamp_ntz, e timestamp_ntz")
    gap = dt.timedelta(hours=6)
    got = sorted((r.p, r.first_id, r.chain_start, r.chain_end, r.stays)
                 for r in chain_intervals(df, "p", "id", "s", "e", gap).collect())
    want = []
    for p in {s[0] for s in stays}:
        groups = [[s] for s in stays if s[0] == p]
        merged = True
        while merged:  # transitive closure by repeated merging
            merged = False
            for i in range(len(groups)):
                for j in range(i + 1, len(groups)):
                    if any(a[2] <= b[3] + gap and b[2] <= a[3] + gap for a in groups[i] for b in groups[j]):
                        groups[i] += groups.pop(j)
                        merged = True
                        break
                if merged:
                    break
        for g in groups:
            first = min(g, key=lambda s: (s[2], s[1]))
            want.append((p, first[1], min(s[2] for s in g), max(s[3] for s in g), len(g)))
    assert got == sorted(want)


def test_episodes_follow_transfer_order(spark):
    def h(n: int) -> dt.datetime:
        return BASE + dt.timedelta(hours=n)

    events = [
        (1, h(1), False), (1, h(2), True), (1, h(3), True), (1, h(4), False), (1, h(5), True),
        (1, h(5), False), (1, None, True),
        (2, h(1), True),
    ]
    df = spark.createDataFrame(events, "e long, ts timestamp_ntz, icu boolean")
    got = sorted((r.e, r.episode_no, r.start_ts, r.end_ts) for r in episodes(df, "e", "icu").collect())
    assert got == [(1, 1, h(2), h(4)), (1, 2, h(5), None), (2, 1, h(1), None)]


@pytest.mark.parametrize("seed", [12, 13])
def test_forward_asof_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    probes = _series(rng, 100, 5, 900)
    strict = _series(rng, 100, 5, 900)
    inclusive = _series(rng, 100, 5, 900)
    schema = "k long, ts timestamp_ntz, value decimal(38,9)"
    pdf = spark.createDataFrame(probes, schema).withColumnRenamed("value", "p")
    out = asof_join(
        pdf,
        [Lookup("s", spark.createDataFrame(strict, schema), inclusive=False),
         Lookup("i", spark.createDataFrame(inclusive, schema), inclusive=True)],
        keys=["k"], bucket_seconds=1800, forward=True,
    ).collect()

    def first(rows, key, ts, inclusive_match):
        c = [(t, v) for k, t, v in rows if k == key and (t >= ts if inclusive_match else t > ts)]
        return min(c) if c else (None, None)

    got = sorted((r.k, r.ts, r.p, r.s_ts, r.s, r.i_ts, r.i) for r in out)
    want = sorted((k, ts, p, *first(strict, k, ts, False), *first(inclusive, k, ts, True)) for k, ts, p in probes)
    assert got == want


@pytest.mark.parametrize("broadcast_anchors", [False, True])
def test_window_join_matches_brute_force(spark, broadcast_anchors):
    rng = random.Random(11)
    readings = [(k, ts, v) for k, ts, v in _series(rng, 400, 5, 60 * 24 * 4)]
    # Edges: exactly at t0, exactly at t0 + 24 h, one microsecond past it.
    t0 = BASE + dt.timedelta(hours=30)
    readings += [(0, t0, Decimal(1)), (0, t0 + dt.timedelta(hours=24), Decimal(2)),
                 (0, t0 + dt.timedelta(hours=24, microseconds=1), Decimal(3))]
    anchors = [("a", 0, t0), ("b", 0, t0 - dt.timedelta(hours=6)), ("c", 3, BASE + dt.timedelta(hours=47)),
               ("d", 4, None), ("e", 9, BASE)]
    rdf = spark.createDataFrame(readings, "patient_id long, ts timestamp_ntz, value decimal(38,9)")
    adf = spark.createDataFrame(anchors, "record_id string, patient_id long, t0 timestamp_ntz")
    out = window_join(rdf, adf, broadcast_anchors=broadcast_anchors).collect()
    got = sorted((r.record_id, r.patient_id, r.ts, r.value) for r in out)
    want = sorted(
        (rec, p, ts, v) for rec, p, start in anchors if start is not None
        for k, ts, v in readings if k == p and start <= ts <= start + dt.timedelta(hours=24)
    )
    assert got == want
