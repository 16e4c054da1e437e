"""Backward as-of lookups: for each probe row, the latest lookup row of the
same key at (inclusive) or strictly before (strict) the probe's time.

Among lookup rows at the chosen time the greatest value wins, so the match
is `max(struct(ts, value))` over the qualifying rows: an associative
reduction. That allows a two-level prefix scan that never puts a whole key
in one task:

1. Rows are bucketed by time within the key. A window over each
   (key, bucket), ordered by (time, role), carries the running best match;
   inclusive lookups sort before probes at equal time, strict ones after.
2. A summary holds each (key, bucket)'s best lookup. A window over the
   summary (one row per bucket, small) gives the best match of all earlier
   buckets, which is joined back and combined with the in-bucket result.

A key with a third of all rows is thus split into as many tasks as it has
buckets; only the per-bucket summary is scanned per key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalspan.functions.values import epoch

INCLUSIVE_ROLE = 0
PROBE_ROLE = 1
STRICT_ROLE = 2


@dataclass
class Lookup:
    """A lookup series: `frame` holds the keys, `time_col` and `value_col`.
    The match is published as columns `<name>_ts` and `<name>`."""

    name: str
    frame: DataFrame
    inclusive: bool
    time_col: str = "ts"
    value_col: str = "value"


def _bucket(ts: Column, bucket_seconds: int) -> Column:
    return F.floor(F.timestamp_diff("SECOND", epoch(), ts) / F.lit(bucket_seconds))


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = None
    for c in cols:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else cond & part
    return cond


def asof_join(probes: DataFrame, lookups: list[Lookup], keys: list[str], time_col: str = "ts",
              bucket_seconds: int = 3600, forward: bool = False) -> DataFrame:
    """Probe rows with, per lookup, the matched time and value (NULL when no
    lookup row qualifies). Lookup rows with NULL time or value are ignored.

    Backward (default): the latest lookup at or before (strictly before) the
    probe, greatest value on ties. Forward: the earliest lookup at or after
    (strictly after) the probe, least value on ties; the same scan runs
    over descending time."""
    probe_cols = probes.columns
    lk_names = [f"_lk{i}" for i in range(len(lookups))]
    null_lk = {n: F.lit(None).cast(
        f"struct<ts:timestamp_ntz,value:{lk.frame.schema[lk.value_col].dataType.simpleString()}>")
        for n, lk in zip(lk_names, lookups)}

    parts = [probes.select(
        *[F.col(k).alias(f"_k{j}") for j, k in enumerate(keys)],
        F.col(time_col).alias("_t"),
        F.lit(PROBE_ROLE).alias("_role"),
        F.struct(*[F.col(c) for c in probe_cols]).alias("_probe"),
        *[null_lk[n].alias(n) for n in lk_names],
    )]
    probe_type = parts[0].schema["_probe"].dataType.simpleString()
    for i, lk in enumerate(lookups):
        f = lk.frame.filter(F.col(lk.time_col).isNotNull() & F.col(lk.value_col).isNotNull())
        parts.append(f.select(
            *[F.col(k).alias(f"_k{j}") for j, k in enumerate(keys)],
            F.col(lk.time_col).alias("_t"),
            F.lit(INCLUSIVE_ROLE if lk.inclusive else STRICT_ROLE).alias("_role"),
            F.lit(None).cast(probe_type).alias("_probe"),
            *[
                (F.struct(F.col(lk.time_col).alias("ts"), F.col(lk.value_col).alias("value"))
                 if n == lk_names[i] else null_lk[n]).alias(n)
                for n in lk_names
            ],
        ))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)

    kcols = [f"_k{j}" for j in range(len(keys))]
    rows = rows.withColumn("_b", _bucket(F.col("_t"), bucket_seconds))

    best_of = F.min if forward else F.max
    t_order = F.col("_t").desc() if forward else F.col("_t").asc()
    b_order = F.col("_b").desc() if forward else F.col("_b").asc()
    in_bucket = Window.partitionBy(*kcols, "_b").orderBy(t_order, F.col("_role")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    scanned = rows.select(
        *kcols, "_b", "_role", "_probe",
        *[best_of(n).over(in_bucket).alias(f"{n}_run") for n in lk_names],
    ).filter(F.col("_role") == PROBE_ROLE)

    earlier = Window.partitionBy(*kcols).orderBy(b_order).rowsBetween(Window.unboundedPreceding, -1)
    summary = (
        rows.groupBy(*kcols, "_b").agg(*[best_of(n).alias(f"{n}_bucket") for n in lk_names])
        .select(*kcols, "_b", *[best_of(f"{n}_bucket").over(earlier).alias(f"{n}_carry") for n in lk_names])
    )
    s = summary.alias("s")
    p = scanned.alias("p")
    joined = p.join(s, _null_safe_on(p, s, kcols + ["_b"]), "left")

    out_cols = [F.col(f"p._probe.{c}").alias(c) for c in probe_cols]
    for n, lk in zip(lk_names, lookups):
        combine = F.least if forward else F.greatest
        best = combine(F.col(f"p.{n}_run"), F.col(f"s.{n}_carry"))
        out_cols.append(best.getField("ts").alias(f"{lk.name}_ts"))
        out_cols.append(best.getField("value").alias(lk.name))
    return joined.select(*out_cols)


def latest_per_key(rows: DataFrame, keys: list[str], time_col: str = "ts",
                   value_col: str = "value") -> DataFrame:
    """Latest time and, at that time, the greatest value per key: a single
    hash aggregation of max(struct(ts, value)) with map-side partials."""
    best = F.max(F.struct(F.col(time_col).alias("ts"), F.col(value_col).alias("value")))
    return rows.groupBy(*keys).agg(best.alias("_best")).select(
        *keys, F.col("_best.ts").alias(time_col), F.col("_best.value").alias(value_col)
    )
