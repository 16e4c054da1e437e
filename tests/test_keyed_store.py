"""A store whose writes replace only the buckets they touch."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import spark_rows
from vitalspan.operators.keyed_store import KeyedStore
from vitalspan.session import run_folder


@pytest.fixture
def store(spark):
    rows = spark.range(200).select((F.col("id") % 7).alias("link"), F.col("id").cast("string").alias("record"), F.lit("old").alias("value"))
    store = KeyedStore(spark, run_folder(spark, "keyed-store"), ["link", "record"], rows.schema, buckets=16)
    assert store.current().count() == 0
    store.upsert(rows)
    return store


def files(store) -> dict[str, float]:
    folders = store._folders(store.version()).values()
    return {f"{folder}/{name}": os.stat(f"{folder}/{name}").st_mtime_ns for folder in folders for name in os.listdir(folder)}


def test_a_small_write_leaves_other_files_alone(spark, store):
    before = files(store)
    store.upsert(spark.createDataFrame([(3, "3", "new"), (9, "added", None)], store.schema))
    after = files(store)
    assert len(store._folders(store.version())) == 16
    assert len([f for f in before if f.endswith(".parquet") and f not in after]) <= 2
    assert all(after[f] == t for f, t in before.items() if f in after)
    want = [(i % 7, str(i), "new" if i == 3 else "old") for i in range(200)] + [(9, "added", None)]
    assert sorted(map(tuple, store.current().collect()), key=str) == sorted(want, key=str)


def test_a_stop_half_way_leaves_the_store_whole(spark, store, monkeypatch):
    before = spark_rows(store.current())
    change = spark.createDataFrame([(3, "3", "new")], store.schema)
    with monkeypatch.context() as broken:
        # The buckets are written, the list of the version is not.
        broken.setattr(spark, "createDataFrame", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            store.upsert(change, store.new_version("snapshot-9999"))
    assert spark_rows(store.current()) == before
    store.upsert(change, store.new_version("snapshot-9999"))
    assert store.current().filter("value = 'new'").count() == 1


def test_no_rows_change_nothing(spark, store):
    before = spark_rows(store.current())
    store.upsert(spark.createDataFrame([], store.schema))
    assert spark_rows(store.current()) == before
