"""Streaming reads of the clinical tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalspan.operators.store import is_directory
from vitalspan.sources.tables import TABLE_SCHEMAS


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """`<tables_dir>/<name>.parquet` as a stream of new Parquet files.

    A folder table streams its files; a single-file table is picked out of
    its folder by name. Files are read with the table's declared schema.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        df = reader.parquet(path)
    else:
        df = reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return df
