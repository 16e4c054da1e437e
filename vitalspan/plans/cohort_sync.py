"""Feeds that begin with a sync of the cohort from the projects' own entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspan.operators.cohort import ACTIVE_STATUS
from vitalspan.plans.feed import FED_FIELDS, MANUAL_FIELDS
from vitalspan.plans.incremental import incremental_run, seed_run, with_changed_anchors
from vitalspan.plans.pipeline import KEYS, FirstDayPipeline
from vitalspan.session import run_folder
from vitalspan.sources.tables import ClinicalTables


def synced_tables(tables: ClinicalTables, entries: DataFrame) -> ClinicalTables:
    """The tables with a cohort of exactly the given entries, all active."""
    return tables.with_tables(
        cohort_records=entries.select("record_id", "link_id", "mrn", F.lit(ACTIVE_STATUS).alias("status")),
        cohort_params=entries.select("record_id", "link_id", "enrolled_at"),
    )


def sync_run(tables: ClinicalTables, store: DataFrame, root: str, cohort: str) -> tuple[FirstDayPipeline, DataFrame]:
    """Syncs the cohort from `record_entries`, keeps it as a table in the folder
    `cohort`, and refreshes the store under `root` for the records that the sync
    affects. `store` is the current store, whose records get gradients. Returns
    the synced pipeline and the refreshed store.

    A sync that fails writes no version of the store, which stays as it was."""
    tables.record_entries.select("record_id", "link_id", "mrn", "enrolled_at").write.parquet(cohort)
    entries = tables.spark.read.parquet(cohort)
    p = FirstDayPipeline(synced_tables(tables, entries).with_tables(record_store=store))
    return p, incremental_run(p, root)


def cohort_sync_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The record store after a full feed, a sync of the cohort and a refresh.

    `anchors_changed` tells whether the sync gave a record other ICU anchors.
    """
    tables = ClinicalTables(spark, tables_dir)
    folder = run_folder(spark, "cohort_sync_feed")
    before = FirstDayPipeline(tables)
    store = seed_run(before, f"{folder}/store")
    after, final = sync_run(tables, store, f"{folder}/store", f"{folder}/cohort")
    changed = with_changed_anchors(before.anchors, after.anchors).withColumn("_changed", F.lit(True))
    return final.join(changed, KEYS, "left").select(
        *KEYS, *FED_FIELDS, *MANUAL_FIELDS, F.coalesce("_changed", F.lit(False)).alias("anchors_changed"))
