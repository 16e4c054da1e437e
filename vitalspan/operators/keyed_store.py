"""A keyed table of which a write replaces only the buckets it touches.

Rows lie in buckets by a hash of their key. A version lists one folder for
every bucket. An upsert writes the touched buckets anew and then a version that
names them beside the untouched folders of the version before. The version
counts once Spark has committed its list, so a write that stops half-way leaves
the store as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalspan.operators.store import committed, latest_snapshot, snapshot_folder


class KeyedStore:
    """Rows of `schema` under `root`, bucketed by `keys`.

    An upsert replaces all rows that share their `keys` with a new one, so the
    keys may name a group of rows. `buckets` is fixed for the life of a store;
    choose it so that a bucket fits a task. An upsert collects bucket numbers
    only, at most `buckets` of them.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], schema: T.StructType, buckets: int = 64):
        self.spark, self.root, self.keys, self.buckets = spark, root.rstrip("/"), keys, buckets
        # Files and nullability marks of an earlier schema read the same.
        self.schema = T.StructType([T.StructField(f.name, f.dataType) for f in schema])

    def _folders(self, version: str | None) -> dict[int, str]:
        if version is None:
            return {}
        return {row["bucket"]: f"{self.root}/{row['folder']}" for row in self.spark.read.parquet(version).collect()}

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def version(self, before: str | None = None) -> str | None:
        """The newest whole version, optionally of those whose name sorts before `before`."""
        return latest_snapshot(self.spark, self.root, before=before)

    def current(self) -> DataFrame:
        """All rows of the newest version; none before the first write."""
        return self._read(list(self._folders(self.version()).values()))

    def new_version(self, name: str | None = None) -> str:
        return f"{self.root}/{name}" if name else snapshot_folder(self.root)

    def upsert(self, rows: DataFrame, version: str | None = None) -> str:
        """Replaces the rows that share a key with `rows`; returns the new version.

        A version that is whole already is not written again.
        """
        version = version or self.new_version()
        if committed(self.spark, version):
            return version
        name = version.rsplit("/", 1)[1]
        bucket = F.pmod(F.hash(*self.keys), F.lit(self.buckets))
        new = rows.select(*self.schema.names).withColumn("bucket", bucket).persist()
        try:
            touched = [row["bucket"] for row in new.select("bucket").distinct().collect()]
            folders = self._folders(self.version(before=name))
            kept = self._read([folders[b] for b in touched if b in folders]).join(
                new.select(*self.keys).distinct(), self.keys, "left_anti")
            data = f"data-{name}"
            if touched:
                merged = kept.withColumn("bucket", bucket).unionByName(new)
                merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{self.root}/{data}")
        finally:
            new.unpersist()
        relative = {b: f.removeprefix(f"{self.root}/") for b, f in folders.items()}
        listed = relative | {b: f"{data}/bucket={b}" for b in touched}
        self.spark.createDataFrame(list(listed.items()), "bucket int, folder string").coalesce(1).write.mode(
            "overwrite").parquet(version)
        return version
