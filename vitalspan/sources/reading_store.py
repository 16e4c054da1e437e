"""Cleaned readings kept on disk in buckets of patient and day.

Feeds, refreshes and trend jobs all match readings to time windows of
patients. Readings stored here are parsed and range-checked once, and lie in
the buckets that the window join needs: it then moves only the windows, never
the readings. A long-stay patient is spread over the buckets of its days.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET_KEYS = ["patient_id", "day"]
#: Columns of `valid_readings`, and the day that the time falls on.
SCHEMA = (
    "patient_id bigint, source string, label string, raw_value string, arrival timestamp_ntz, concept string, "
    "source_ts timestamp_ntz, ts timestamp_ntz, value decimal(38,9), day date"
)


@dataclass(frozen=True)
class ReadingStore:
    """Readings under `path`, a shared folder that only this store writes to.

    `buckets` is fixed when the store is made. Choose it so that a bucket of the
    expected readings fits a task, about 128 MB of Parquet each.
    """

    spark: SparkSession
    path: str
    buckets: int = 64

    @property
    def _table(self) -> str:
        return f"readings_{hashlib.sha256(self.path.encode()).hexdigest()[:16]}"

    def _register(self) -> None:
        """Names the folder in the session's catalogue, which carries the bucket layout."""
        if not self.spark.catalog.tableExists(self._table):
            self.spark.sql(
                f"CREATE TABLE {self._table} ({SCHEMA}) USING parquet CLUSTERED BY ({', '.join(BUCKET_KEYS)}) "
                f"INTO {self.buckets} BUCKETS LOCATION '{self.path}'"
            )

    def append(self, readings: DataFrame) -> None:
        """Adds valid readings. A write that stops half-way adds none."""
        self._register()
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        rows = readings.withColumn("day", F.to_date("ts")).select(*names)
        # Tasks that hold whole buckets write one file for each.
        rows.repartition(self.buckets, *BUCKET_KEYS).write.insertInto(self._table)

    def readings(self) -> DataFrame:
        self._register()
        return self.spark.table(self._table)
