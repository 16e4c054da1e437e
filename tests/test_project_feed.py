"""Feeding one project gives its rows of the full feed and leaves the others."""

from pyspark.sql import functions as F

from tests.conftest import data_dir, spark_rows
from vitalspan.operators.store import changed_cells
from vitalspan.plans import feed, scores


def test_one_project_equals_its_rows_of_the_full_feed(spark):
    tables = data_dir("sf0.001")
    links = [r[0] for r in spark.read.parquet(f"{tables}/record_store.parquet").select("link_id").distinct().collect()]
    full = feed.full_feed(spark, tables)
    old = spark.read.parquet(f"{tables}/record_store.parquet")
    cells = changed_cells(old, full, feed.KEYS, feed.FED_FIELDS)
    columns = ["record_id", *feed.FED_FIELDS, *feed.MANUAL_FIELDS]
    for link in sorted(links)[:2]:
        one = feed.project_feed(spark, tables, link)
        assert spark_rows(one.select(columns)) == spark_rows(full.where(F.col("link_id") == link).select(columns))
        assert one.agg(F.sum("changed_cells")).first()[0] == cells.where(F.col("link_id") == link).count()
    assert feed.project_feed(spark, tables, -1).isEmpty()


def test_gradient_points_use_the_highest_paired_fio2(spark):
    tables = data_dir("sf0.001")
    got = {(r.link_id, r.record_id): (r.fio2, r.gradient) for r in scores.gradient_points_by_record(spark, tables).collect()}
    want = {}
    from vitalspan.plans.first_day import aligned_gradients

    for r in aligned_gradients(spark, tables).collect():
        if r.fio2 is not None:
            want.setdefault((r.link_id, r.record_id), []).append((r.fio2, r.gradient))
    for key, pairs in want.items():
        top = max(f for f, _ in pairs)
        known = [g for f, g in pairs if f == top and g is not None]
        assert got[key] == (top, max(known) if known else None)
