"""The incremental store refresh must end equal to a full recompute: seed
the store from the readings that had arrived by a cut-off, refresh from
all readings, and compare with a full feed over all readings."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, spark_rows
from vitalspan.functions.values import epoch, micros_between
from vitalspan.operators.store import latest_snapshot
from vitalspan.plans import feed, incremental
from vitalspan.plans.cohort_sync import cohort_sync_feed, synced_tables
from vitalspan.plans.incremental import incremental_run, seed_run
from vitalspan.plans.pipeline import FirstDayPipeline
from vitalspan.session import run_folder
from vitalspan.sources.tables import ClinicalTables

SCALES = [s for s in ("sf0.001", "odd") if os.path.isdir(data_dir(s))]


def _median_arrival(tables: ClinicalTables):
    arrivals = tables.flowsheet.select(F.col("recorded_at").alias("a")).unionByName(
        tables.lab_results.select(F.col("resulted_at").alias("a")))
    micros = arrivals.select(micros_between(epoch(), F.col("a")).alias("us"))
    m = micros.agg(F.expr("percentile_disc(0.5) within group (order by us)").alias("m")).collect()[0]["m"]
    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=int(m))


@pytest.mark.parametrize("scale", SCALES)
def test_incremental_refresh_equals_full_feed(spark, scale):
    folder = data_dir(scale)
    full = ClinicalTables(spark, folder)
    cut = F.lit(_median_arrival(full)).cast("timestamp_ntz")
    early = full.with_tables(
        flowsheet=full.flowsheet.filter(F.col("recorded_at") <= cut),
        lab_results=full.lab_results.filter(F.col("resulted_at") <= cut),
    )
    root = run_folder(spark, "incremental_test")
    seed_run(FirstDayPipeline(early), root)
    refreshed = incremental_run(FirstDayPipeline(full), root)

    cols = [c for c in refreshed.columns if c != "updated_at"]
    expected = feed.full_feed(spark, folder).select(*cols)
    assert spark_rows(refreshed.select(*cols)) == spark_rows(expected)

    # Nothing arrived since: a further run leaves every cell as it is.
    again = incremental_run(FirstDayPipeline(full), root)
    assert spark_rows(again.select(*cols)) == spark_rows(expected)


@pytest.mark.parametrize("scale", SCALES)
def test_synced_cohort_equals_full_feeds(spark, scale):
    """New, corrected and withdrawn records end as in a second full feed, run
    over the synced cohort from the store of the first."""
    folder = data_dir(scale)
    got = cohort_sync_feed(spark, folder)

    tables = ClinicalTables(spark, folder)
    first = feed.full_feed(spark, folder)
    second = FirstDayPipeline(synced_tables(tables, tables.record_entries).with_tables(record_store=first))
    want = spark.read.parquet(feed.run_feed(second, run_folder(spark, "second_feed")))
    cols = [c for c in got.columns if c != "anchors_changed"]
    assert spark_rows(got.select(*cols)) == spark_rows(want.select(*cols))

    def anchor_sets(p):
        sets = {}
        for r in p.anchors.collect():
            sets.setdefault((r.link_id, r.record_id), set()).add((r.encounter_id, r.t0))
        return sets

    old, new = anchor_sets(FirstDayPipeline(tables)), anchor_sets(second)
    changed = {(r.link_id, r.record_id): r.anchors_changed for r in got.collect()}
    assert changed == {key: old.get(key) != new.get(key) for key in changed}
    assert any(changed.values()) and not all(changed.values())


def test_a_stopped_run_leaves_the_store_and_its_state(spark, monkeypatch):
    tables = ClinicalTables(spark, data_dir("sf0.001"))
    root = run_folder(spark, "stopped_run")
    p = FirstDayPipeline(tables)
    before = spark_rows(seed_run(p, root).drop("updated_at"))
    version = latest_snapshot(spark, root)
    with monkeypatch.context() as broken:
        broken.setattr(incremental, "refresh_records", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            incremental_run(FirstDayPipeline(tables), root)
    assert latest_snapshot(spark, root) == version
    assert spark_rows(incremental_run(FirstDayPipeline(tables), root).drop("updated_at")) == before
