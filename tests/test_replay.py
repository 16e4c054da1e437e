"""Replayed feeds continue from each other and end where one full feed ends."""

import datetime as dt

from tests.conftest import data_dir, spark_rows
from vitalspan.operators.store import latest_snapshot
from vitalspan.plans import feed, replay


def test_replayed_runs_build_on_each_other(spark, monkeypatch, tmp_path):
    tables = data_dir("sf0.001")
    monkeypatch.setattr(replay, "run_folder", lambda _, job: str(tmp_path / job))
    rows = replay.feed_replay(spark, tables, [dt.datetime(2024, 1, 1), None, None, None]).collect()
    blocked = {r.link_id for r in feed.blocked_links(spark.read.parquet(f"{tables}/project_fields.parquet")).collect()}
    assert {r.run_no for r in rows} == {1, 2, 3, 4}
    assert all((r.status == "failure") == (r.link_id in blocked) for r in rows)
    assert sum(r.changed_cells for r in rows if r.run_no == 2) > 0
    # Records added by the second run get their gradients in the third; then nothing is new.
    assert sum(r.changed_cells for r in rows if r.run_no == 4) == 0
    last = spark.read.parquet(latest_snapshot(spark, str(tmp_path / "feed_replay")))
    known = spark.read.parquet(f"{tables}/record_store.parquet").select(feed.KEYS).distinct()
    columns = [*feed.KEYS, *feed.EXTRACT_FIELDS]
    full = feed.full_feed(spark, tables)
    assert last.join(known, feed.KEYS, "left_anti").count() == full.join(known, feed.KEYS, "left_anti").count()
    assert len(spark_rows(last.select(columns))) == full.count()
