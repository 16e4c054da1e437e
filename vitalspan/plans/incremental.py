"""Incremental refresh of the record store.

Every run keeps, beside the version of the store that it wrote, the latest
arrival time of a reading it has seen and the anchors it used. The next run
recomputes only the records that need it: those with a reading that arrived
since inside one of their first-day windows, those whose anchors have changed
(new enrolments, corrected entries, late transfers, withdrawals), and those that
the last run added. All other records keep their values, so the result equals
a full feed. Only buckets of the store with recomputed records are written.

What a run keeps is written before its version of the store, so a run that
stops half-way leaves the previous version, with its own time and anchors, in
force.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspan.operators.keyed_store import KeyedStore
from vitalspan.plans.feed import STORE_COLUMNS, blocked_links, extract_as_text, gradients_as_text, merge_store, plan_feed
from vitalspan.plans.pipeline import KEYS, FirstDayPipeline

ANCHOR_COLUMNS = [*KEYS, "encounter_id", "t0"]


def record_store_at(p: FirstDayPipeline, root: str) -> KeyedStore:
    """The record store that incremental runs keep under `root`."""
    return KeyedStore(p.spark, root, KEYS, p.tables.record_store.select(*STORE_COLUMNS).schema)


def max_arrival(p: FirstDayPipeline) -> dt.datetime | None:
    """Latest arrival (recorded_at, resulted_at) over both reading tables."""
    fs = p.tables.flowsheet.agg(F.max("recorded_at").alias("a"))
    lb = p.tables.lab_results.agg(F.max("resulted_at").alias("a"))
    row = fs.unionByName(lb).agg(F.max("a").alias("a")).collect()[0]
    return row["a"]


def with_new_readings(p: FirstDayPipeline, since: dt.datetime | None) -> DataFrame:
    """Records with a valid reading that arrived at or after `since` inside one
    of their first-day windows. Readings can share the time of the last one
    processed and land later, so that time counts as new again; without a
    time, all readings are new."""
    fresh = p.charted_in_windows()
    if since is not None:
        fresh = fresh.filter(F.col("arrival") >= F.lit(since.isoformat(sep=" ")).cast("timestamp_ntz"))
    return fresh.groupBy(*KEYS).agg(F.count("value").alias("valid")).filter("valid > 0").select(*KEYS)


def with_changed_anchors(before: DataFrame, now: DataFrame) -> DataFrame:
    """Records whose set of anchors (encounter_id and t0) is not the same in both."""
    sides = before.select(*ANCHOR_COLUMNS, F.lit(0).alias("side")).unionByName(
        now.select(*ANCHOR_COLUMNS, F.lit(1).alias("side")))
    in_both = sides.groupBy(*ANCHOR_COLUMNS).agg((F.min("side") != F.max("side")).alias("in_both"))
    return in_both.filter(~F.col("in_both")).select(*KEYS).distinct()


def refresh_records(p: FirstDayPipeline, store: DataFrame, touched: DataFrame) -> DataFrame:
    """The touched records of the store, and new ones, with their fed fields recomputed."""
    sub = p.restricted_to(touched).share_windows()
    ext = extract_as_text(sub.first_day_extremes)
    grd = gradients_as_text(sub.gradient_feed.join(touched, KEYS, "left_semi"))
    return merge_store(store.join(touched, KEYS, "left_semi"), ext, grd, blocked_links(p.tables.project_fields))


def _beside(version: str, what: str) -> str:
    root, name = version.rstrip("/").rsplit("/", 1)
    return f"{root}/{what}-{name}"


def _keep_state(p: FirstDayPipeline, version: str, watermark: dt.datetime | None) -> None:
    """Writes what the next run has to know, beside a version still to be written."""
    p.anchors.select(*ANCHOR_COLUMNS).write.parquet(_beside(version, "anchors"))
    latest = F.lit(watermark and watermark.isoformat(sep=" ")).cast("timestamp_ntz")
    p.spark.range(1).coalesce(1).select(latest.alias("watermark")).write.parquet(_beside(version, "watermark"))


def read_watermark(spark: SparkSession, version: str) -> dt.datetime | None:
    return spark.read.parquet(_beside(version, "watermark")).collect()[0]["watermark"]


def incremental_run(p: FirstDayPipeline, root: str) -> DataFrame:
    """Refreshes the store under `root` and returns it.

    The roster, whose records get gradients, is the pipeline's `record_store`.
    """
    store = record_store_at(p, root)
    previous = store.version()
    if previous is None:
        raise ValueError(f"no store under {root}")
    # Taken before the readings are read: a reading landing during the run
    # is then newer than the watermark and is picked up again next run
    # (recomputing a record is idempotent), never skipped.
    watermark = max_arrival(p)
    rows = store.current()
    # Records that the last run added have no gradients yet.
    unfinished = (
        p.roster.join(rows.filter("aao2_min is null and aao2_max is null"), KEYS, "left_semi")
        .join(blocked_links(p.tables.project_fields), "link_id", "left_anti")
    )
    touched = (
        with_new_readings(p, read_watermark(p.spark, previous))
        .unionByName(with_changed_anchors(p.spark.read.parquet(_beside(previous, "anchors")), p.anchors))
        .unionByName(unfinished.select(*KEYS)).distinct().checkpoint()
    )
    version = store.new_version()
    _keep_state(p, version, watermark)
    store.upsert(refresh_records(p, rows, touched), version)
    return store.current()


def seed_run(p: FirstDayPipeline, root: str) -> DataFrame:
    """A full feed, written as the first version of the store under `root`."""
    store = record_store_at(p, root)
    version = store.new_version()
    _keep_state(p, version, max_arrival(p))
    store.upsert(plan_feed(p.share_windows()).store, version)
    return store.current()
