"""Idempotent micro-batch sinks over Parquet folders.

Spark's Parquet sink only appends. For result tables that change (the
latest extremes of a record), each micro-batch writes a new version named by
its batch id: a batch replayed after a restart rewrites its own version
instead of adding rows, and readers take the newest committed one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vitalspan.operators.keyed_store import KeyedStore


def batch_snapshot_name(batch_id: int) -> str:
    return f"snapshot-{batch_id:012d}"


class KeyedResultTable:
    """A result table of rows of `schema`; a batch replaces the rows whose
    `keys` appear in it, and rewrites only the buckets that hold them."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str], schema: StructType):
        self.store = KeyedStore(spark, root, keys, schema)

    def current(self) -> DataFrame:
        return self.store.current()

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        self.store.upsert(batch, self.store.new_version(batch_snapshot_name(batch_id)))


class BatchPartitionedTable:
    """An append-only table whose rows are written per batch id into
    `batch_id=<n>` folders; a replayed batch overwrites its own folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def batch_path(self, batch_id: int) -> str:
        return f"{self.root}/batch_id={batch_id}"

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(self.batch_path(batch_id))

    def read_batch(self, batch_id: int) -> DataFrame:
        """The rows one batch wrote: jobs that need a batch again read this
        copy instead of recomputing it."""
        return self.spark.read.parquet(self.batch_path(batch_id))

    def read(self, schema: str | None = None) -> DataFrame:
        reader = self.spark.read
        if schema:
            reader = reader.schema(schema)
        return reader.parquet(self.root)
