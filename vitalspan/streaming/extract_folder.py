"""Extract files picked up as they land in a folder.

The folder is read as a stream of whole-text files; Spark's file source
records every file it has consumed in the checkpoint, so a restart never
loads a file twice. Each micro-batch parses both kinds of extract and
writes wide rows, gas rows, rejected gas lines and header-less files under
its batch id (a replayed batch overwrites its own output).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspan.plans.pipeline import EXTREME_FIELDS
from vitalspan.sources.extracts import read_gas_extracts, read_wide_extracts
from vitalspan.streaming.sinks import BatchPartitionedTable


@dataclass
class FolderIngest:
    wide: DataFrame
    gas: DataFrame
    rejects: DataFrame
    errors: DataFrame


def ingest_extract_folder(spark: SparkSession, landing: str, out_root: str,
                          max_files_per_trigger: int | None = None) -> FolderIngest:
    """Consumes every file now in `landing` and returns the four tables."""
    reader = spark.readStream.format("text").option("wholetext", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(landing).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("body"))

    tables = {name: BatchPartitionedTable(spark, f"{out_root}/{name}")
              for name in ("wide", "gas", "rejects", "errors")}

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        wide = read_wide_extracts(batch, EXTREME_FIELDS)
        gas = read_gas_extracts(batch)
        tables["wide"].write(wide.rows, batch_id)
        tables["gas"].write(gas.rows, batch_id)
        tables["rejects"].write(gas.rejects, batch_id)
        tables["errors"].write(wide.errors.unionByName(gas.errors), batch_id)
        batch.unpersist()

    query = (
        files.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", f"{out_root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return FolderIngest(*(tables[n].read().drop("batch_id") for n in ("wide", "gas", "rejects", "errors")))


def ingested_lines(ingest: FolderIngest) -> DataFrame:
    """(file_name, line_no, kind, record_id) of all loaded rows."""
    wide = ingest.wide.select("file_name", "line_no", F.lit("wide").alias("kind"), "record_id")
    gas = ingest.gas.select("file_name", "line_no", F.lit("gas").alias("kind"), "record_id")
    return wide.unionByName(gas)
