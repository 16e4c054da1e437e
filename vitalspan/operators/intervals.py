"""Interval and event-sequence operators: chaining stays, overlapping
pairs, episodes from ordered transfer events and sliding time windows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalspan.functions.values import epoch, micros_between

MICROS_PER_DAY = 86_400_000_000


def _interval(length: timedelta) -> Column:
    micros = int(length.total_seconds() * 1_000_000)
    return F.expr(f"make_dt_interval(0, 0, 0, {micros} / 1000000.0)")


def prefix_aggregate(df: DataFrame, key: str, order: list[str], time_col: str, value_col: str,
                     agg: str, include_current: bool, name: str, bucket_seconds: int = 86400) -> DataFrame:
    """`df` with `name` = max or sum of `value_col` over the key's rows that
    come before (and, with `include_current`, at) each row in `order`.

    `order` must start with `time_col` and make rows unique within the key.
    Rows are bucketed by time: a window inside each (key, bucket) gives the
    in-bucket part, and a window over one summary row per bucket gives the
    part carried in from earlier buckets, so a key holding a large share of
    the rows is spread over its buckets."""
    fn = {"max": F.max, "sum": F.sum}[agg]
    bucket = F.floor(micros_between(epoch(), F.col(time_col)) / F.lit(bucket_seconds * 1_000_000))
    b = df.withColumn("_pb", bucket)
    last = 0 if include_current else -1
    in_bucket = Window.partitionBy(key, "_pb").orderBy(*order).rowsBetween(Window.unboundedPreceding, last)
    earlier = Window.partitionBy(key).orderBy("_pb").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        b.groupBy(key, "_pb").agg(fn(value_col).alias("_bt"))
        .select(key, "_pb", fn("_bt").over(earlier).alias("_carry"))
    )
    scanned = b.withColumn("_in", fn(value_col).over(in_bucket)).join(carry, [key, "_pb"])
    if agg == "max":
        total = F.greatest("_in", "_carry")
    else:
        total = F.coalesce("_in", F.lit(0)) + F.coalesce("_carry", F.lit(0))
    return scanned.withColumn(name, total).drop("_pb", "_in", "_carry")


def chain_intervals(stays: DataFrame, key: str, id_col: str, start: str, end: str,
                    max_gap: timedelta) -> DataFrame:
    """Merge each key's intervals that overlap or follow within `max_gap`,
    transitively. Sorted by start, an interval opens a new chain when it
    starts more than `max_gap` after the latest end seen so far; the chain
    number is the running count of openings. Both running values come from
    bucketed prefix scans, never one window over a whole key."""
    rows = stays.filter(F.col(start).isNotNull()).select(key, id_col, start, end)
    with_end = prefix_aggregate(rows, key, [start, id_col], start, end, "max", False, "_latest_end")
    latest_end = F.col("_latest_end")
    opens = F.when(latest_end.isNull() | (F.col(start) > latest_end + _interval(max_gap)), 1).otherwise(0)
    chained = prefix_aggregate(with_end.withColumn("_opens", opens), key, [start, id_col], start, "_opens",
                               "sum", True, "_chain")
    return chained.groupBy(key, "_chain").agg(
        F.min(F.struct(F.col(start), F.col(id_col))).getField(id_col).alias("first_" + id_col),
        F.min(start).alias("chain_start"),
        F.max(end).alias("chain_end"),
        F.count(F.lit(1)).alias("stays"),
    ).drop("_chain")


def overlapping_pairs(stays: DataFrame, key: str, id_col: str, start: str, end: str) -> DataFrame:
    """Pairs of one key's intervals sharing at least one instant, each pair
    once, with the overlap length. For the pair (a, b) with b starting no
    earlier than a, they overlap iff b starts within a. Each interval a is
    expanded to the calendar days it covers and joined to b on
    (key, day of b's start): only intervals that can meet are compared."""
    valid = stays.filter(F.col(start) <= F.col(end)).select(key, id_col, start, end)
    a = valid.select(
        F.col(key), F.col(id_col).alias("_a_id"), F.col(start).alias("_a_start"), F.col(end).alias("_a_end"),
        F.explode(F.sequence(F.to_date(start), F.to_date(end))).alias("_day"),
    )
    b = valid.select(
        F.col(key), F.col(id_col).alias("_b_id"), F.col(start).alias("_b_start"), F.col(end).alias("_b_end"),
        F.to_date(start).alias("_day"),
    )
    later = (F.col("_b_start") > F.col("_a_start")) | (
        (F.col("_b_start") == F.col("_a_start")) & (F.col("_b_id") > F.col("_a_id")))
    pairs = a.join(b, [key, "_day"]).filter(later & (F.col("_b_start") <= F.col("_a_end")))
    overlap = micros_between(F.col("_b_start"), F.least("_a_end", "_b_end")) / F.lit(3_600_000_000.0)
    return pairs.select(
        key,
        F.least("_a_id", "_b_id").alias("first_id"),
        F.greatest("_a_id", "_b_id").alias("second_id"),
        overlap.alias("overlap_hours"),
    )


def episodes(events: DataFrame, key: str, flag: str, time_col: str = "ts") -> DataFrame:
    """Runs of flagged events per key: an episode starts at a flagged event
    whose previous event is unflagged or absent and ends at the next
    unflagged event's time (NULL if none follows). At one time an unflagged
    event sorts before a flagged one.

    Built from as-of lookups per flagged event (the previous flagged event,
    the previous unflagged one, the next unflagged one), so the events of a
    key are never sorted in a single task; only its few episodes are."""
    from vitalspan.operators.asof import Lookup, asof_join

    ev = events.filter(F.col(time_col).isNotNull()).select(key, time_col, flag).distinct()
    flagged = ev.filter(F.col(flag)).select(key, time_col, F.lit(1).alias("value"))
    other = ev.filter(~F.col(flag)).select(key, time_col, F.lit(1).alias("value"))
    probes = flagged.select(key, time_col)
    behind = asof_join(
        probes,
        [Lookup("_prev_flag", flagged, inclusive=False, time_col=time_col),
         Lookup("_prev_other", other, inclusive=True, time_col=time_col)],
        keys=[key], time_col=time_col, bucket_seconds=86400,
    )
    ahead = asof_join(
        behind.select(key, time_col, "_prev_flag_ts", "_prev_other_ts"),
        [Lookup("_next_other", other, inclusive=False, time_col=time_col)],
        keys=[key], time_col=time_col, bucket_seconds=86400, forward=True,
    )
    starts = ahead.filter(
        F.col("_prev_flag_ts").isNull()
        | (F.col("_prev_other_ts").isNotNull() & (F.col("_prev_other_ts") > F.col("_prev_flag_ts")))
    ).select(key, F.col(time_col).alias("start_ts"), F.col("_next_other_ts").alias("end_ts"))
    number = F.row_number().over(Window.partitionBy(key).orderBy("start_ts"))
    return starts.select(key, number.alias("episode_no"), "start_ts", "end_ts")


def rolling_max_count(rows: DataFrame, key: str, time_col: str, value_col: str,
                      length: timedelta = timedelta(hours=24)) -> DataFrame:
    """At each (key, time): greatest value and number of rows with time in
    (time - length, time]. Each row is placed in its own time bucket (one
    `length` wide) and copied into the next one, so a window over
    (key, bucket) sees every row it needs while a hot key is spread over
    its buckets instead of landing in one task."""
    span = int(length.total_seconds() * 1_000_000)
    micros = micros_between(epoch(), F.col(time_col))
    base = rows.select(key, time_col, value_col, micros.alias("_us")).withColumn(
        "_bucket", F.floor(F.col("_us") / F.lit(span)))
    copies = base.withColumn("_home", F.lit(True)).unionByName(
        base.withColumn("_bucket", F.col("_bucket") + 1).withColumn("_home", F.lit(False)))
    frame = Window.partitionBy(key, "_bucket").orderBy("_us").rangeBetween(-(span - 1), 0)
    scanned = copies.select(
        key, time_col, "_home",
        F.max(value_col).over(frame).alias("max_value"),
        F.count(F.lit(1)).over(frame).alias("n"),
    )
    return scanned.filter("_home").select(key, time_col, "max_value", "n").distinct()
