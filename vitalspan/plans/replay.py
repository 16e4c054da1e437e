"""Replaying the feed over past dates, to show when data reached each project."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspan.operators.store import latest_snapshot
from vitalspan.plans.feed import blocked_links, change_summary_of, run_feed
from vitalspan.plans.pipeline import KEYS, FirstDayPipeline
from vitalspan.session import run_folder
from vitalspan.sources.reading_store import ReadingStore
from vitalspan.sources.tables import ClinicalTables

# The column that tells when a row of each table became known.
KNOWN_FROM = {
    "encounters": "discharged_at",
    "care_events_coded": "ts",
    "care_events_located": "ts",
    "cohort_params": "enrolled_at",
    "flowsheet": "recorded_at",
    "lab_results": "resulted_at",
}
HALF_YEARS = (dt.datetime(2023, 7, 1), dt.datetime(2024, 1, 1), dt.datetime(2024, 7, 1), dt.datetime(2025, 1, 1))


def known_at(tables: ClinicalTables, time: dt.datetime | None) -> ClinicalTables:
    """The tables as they were at `time`; None stands for all rows."""
    if time is None:
        return tables
    until = F.lit(time).cast("timestamp_ntz")
    return tables.with_tables(**{name: tables.table(name).filter(F.col(c) <= until) for name, c in KNOWN_FROM.items()})


def feed_replay(spark: SparkSession, tables_dir: str,
                times: Sequence[dt.datetime | None] = (*HALF_YEARS, None)) -> DataFrame:
    """Changed cells and outcome per link of feeds run at `times`, each from the
    store that the one before left. Every run writes one store snapshot.

    The readings are cleaned once and kept in buckets, from which each run takes
    those that had arrived. Only days of first-day windows are kept: a window of
    an earlier time is also one of the whole tables."""
    tables = ClinicalTables(spark, tables_dir)
    folder = run_folder(spark, "feed_replay")
    blocked = blocked_links(tables.project_fields).withColumn("_blocked", F.lit(True))
    store = tables.record_store.dropDuplicates(KEYS)
    kept = ReadingStore(spark, run_folder(spark, "feed_replay_readings"),
                        int(spark.conf.get("spark.sql.shuffle.partitions")))
    kept.append(FirstDayPipeline(tables).readings_of_window_days())
    reports = []
    for number, time in enumerate(times, start=1):
        arrived = F.lit(True) if time is None else F.col("arrival") <= F.lit(time).cast("timestamp_ntz")
        known = known_at(tables, time).with_tables(record_store=store)
        run_feed(FirstDayPipeline(known, stored=kept.readings().filter(arrived)), folder)
        new = spark.read.parquet(latest_snapshot(spark, folder))
        report = change_summary_of(store, new).join(blocked, "link_id", "left")
        reports.append(report.select(
            F.lit(number).alias("run_no"), "link_id", "changed_cells", "changed_records",
            F.when(F.col("_blocked"), "failure").otherwise(F.col("status")).alias("status")))
        store = new
    return reduce(DataFrame.unionByName, reports)
