"""Streaming jobs over the reading and transfer-event tables.

Static tables (cohort, stays, vocabulary) are joined to the arriving rows
as stream-static joins; running minima and maxima live in Spark's state
store; results land in idempotent per-batch sinks. After a stream has been
consumed, each result equals its batch counterpart over the full tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspan.functions.values import DECIMAL
from vitalspan.operators import cohort as co
from vitalspan.operators.extremes import extreme_columns
from vitalspan.operators.readings import dealt_by, typed_rows, valid_readings
from vitalspan.operators.vocabulary import EXTREME_LAB_CONCEPTS, VITAL_CONCEPTS
from vitalspan.plans.pipeline import (
    FIO2_CONCEPTS,
    GAS_LAB_CONCEPTS,
    KEYS,
    FirstDayPipeline,
    gradients_of,
)
from vitalspan.plans.reference_ctes import FIRST_DAY_CTES_SQL
from vitalspan.session import run_folder
from vitalspan.streaming.gas_state import aligned_gas_stream
from vitalspan.streaming.sinks import BatchPartitionedTable, KeyedResultTable
from vitalspan.streaming.sources import stream_table


@dataclass
class StreamRun:
    """Where a streaming job keeps its checkpoint and its outputs, and how
    many new files each micro-batch may take (None: all available)."""

    root: str
    max_files_per_trigger: int | None = None

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def output(self, name: str) -> str:
        return f"{self.root}/{name}"


def _run_until_consumed(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _keep_result(changes: DataFrame, keys: list[str], run: StreamRun) -> DataFrame:
    """Consumes a stream of changed rows into a table, where they replace rows
    with the same keys, and returns the table."""
    table = KeyedResultTable(changes.sparkSession, run.output("result"), keys, changes.schema)
    _run_until_consumed(changes.writeStream.outputMode("update").foreachBatch(table.merge), run.checkpoint)
    return table.current()


def stream_extremes(p: FirstDayPipeline, readings: DataFrame, concepts, run: StreamRun,
                    with_min=None) -> DataFrame:
    """Keeps per-record extremes of streamed readings current in a keyed
    result table (update mode) and returns the table once consumed."""
    concepts = list(concepts)
    agg = p.windowed(readings).groupBy(*KEYS).agg(*extreme_columns(concepts, with_min))
    agg = agg.select(*KEYS, *[F.col(c).cast(DECIMAL).alias(c) for c in agg.columns[2:]])
    return _keep_result(agg, KEYS, run)


def vital_extremes_stream(spark: SparkSession, tables_dir: str, run: StreamRun) -> DataFrame:
    p = FirstDayPipeline.open(spark, tables_dir)
    fs = stream_table(spark, tables_dir, "flowsheet", run.max_files_per_trigger)
    readings = valid_readings(fs, None, p.vocab, flowsheet_concepts=VITAL_CONCEPTS, include_labs=False)
    return stream_extremes(p, readings, VITAL_CONCEPTS, run)


def lab_extremes_stream(spark: SparkSession, tables_dir: str, run: StreamRun) -> DataFrame:
    p = FirstDayPipeline.open(spark, tables_dir)
    labs = stream_table(spark, tables_dir, "lab_results", run.max_files_per_trigger)
    readings = valid_readings(None, labs, p.vocab, lab_concepts=EXTREME_LAB_CONCEPTS, include_flowsheet=False)
    return stream_extremes(p, readings, EXTREME_LAB_CONCEPTS, run)


def icu_anchors_stream(spark: SparkSession, tables_dir: str, run: StreamRun) -> DataFrame:
    """Anchors kept current as both transfer logs stream in; a late event
    with an earlier time lowers t0."""
    p = FirstDayPipeline.open(spark, tables_dir)
    coded = stream_table(spark, tables_dir, "care_events_coded", run.max_files_per_trigger)
    located = stream_table(spark, tables_dir, "care_events_located", run.max_files_per_trigger)
    events = co.icu_events(coded, located, p.vocab)
    stays = p.record_stays.select("link_id", "record_id", "patient_id", "encounter_id")
    agg = events.join(stays, "encounter_id").groupBy("link_id", "record_id", "patient_id", "encounter_id").agg(
        F.min("ts").alias("t0"))
    return _keep_result(agg, ["link_id", "record_id", "encounter_id"], run)


def gradients_stream(spark: SparkSession, tables_dir: str, run: StreamRun) -> DataFrame:
    """Aligned gradients kept current as oxygen and blood-gas readings
    stream in, in any order."""
    p = FirstDayPipeline.open(spark, tables_dir)
    fs = stream_table(spark, tables_dir, "flowsheet", run.max_files_per_trigger)
    labs = stream_table(spark, tables_dir, "lab_results", run.max_files_per_trigger)
    fio2 = valid_readings(fs, None, p.vocab, flowsheet_concepts=FIO2_CONCEPTS, include_labs=False)
    gases = valid_readings(None, labs, p.vocab, lab_concepts=GAS_LAB_CONCEPTS, include_flowsheet=False)
    cols = ["patient_id", "concept", "ts", "value"]
    gas_rows = p.gas_rows(fio2.select(*cols).unionByName(gases.select(*cols)))
    return _keep_result(gradients_of(aligned_gas_stream(gas_rows)), KEYS, run)


def late_alerts_stream(spark: SparkSession, tables_dir: str, run: StreamRun) -> DataFrame:
    """Flowsheet readings that count for a first-day window but were
    charted after it closed, appended exactly once to a Parquet table."""
    p = FirstDayPipeline.open(spark, tables_dir)
    fs = stream_table(spark, tables_dir, "flowsheet", run.max_files_per_trigger)
    readings = valid_readings(fs, None, p.vocab, include_labs=False)
    alerts = (
        p.windowed(readings)
        .filter(F.col("arrival") > F.col("window_end"))
        .select(*KEYS, "encounter_id", "label", F.col("source_ts").alias("ts"), "raw_value",
                F.col("arrival").alias("recorded_at"))
        .dropDuplicates()
    )
    out = run.output("alerts")
    writer = alerts.writeStream.outputMode("append").format("parquet").option("path", out)
    _run_until_consumed(writer, run.checkpoint)
    return spark.read.parquet(out)


def reading_quarantine_stream(spark: SparkSession, tables_dir: str, run: StreamRun) -> tuple[DataFrame, DataFrame]:
    """Typed rows and the quarantine of non-numeric values from both
    streams. Each batch's row counts are written under its batch id; the
    typed table sums them, so repeats split across batches count once each."""
    fs = stream_table(spark, tables_dir, "flowsheet", run.max_files_per_trigger)
    labs = stream_table(spark, tables_dir, "lab_results", run.max_files_per_trigger)
    rows = typed_rows(fs, labs)
    keys = ["source", "patient_id", "ts", "label", "raw_value"]
    typed = BatchPartitionedTable(spark, run.output("typed"))
    quarantine = BatchPartitionedTable(spark, run.output("quarantine"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        counted = dealt_by(batch, keys, batch.count()).groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("row_count"))
        typed.write(counted, batch_id)
        # The quarantine is cut from the written copy, not a second pass over the batch.
        quarantine.write(typed.read_batch(batch_id).filter(F.col("value").isNull()), batch_id)

    _run_until_consumed(rows.writeStream.foreachBatch(on_batch), run.checkpoint)

    def total(t: BatchPartitionedTable) -> DataFrame:
        rows = t.read()
        return dealt_by(rows, keys, rows.count()).groupBy(*keys, "value").agg(F.sum("row_count").cast("bigint").alias("row_count")).select(
            *keys, "value", "row_count")

    return total(typed), total(quarantine)


# ---- jobs taking (spark, tables_dir) ----------------------------------------

def _run(spark: SparkSession, name: str) -> StreamRun:
    return StreamRun(run_folder(spark, name))


def stream_vital_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-day vital extremes kept current from the flowsheet stream."""
    return vital_extremes_stream(spark, tables_dir, _run(spark, "stream_vital_extremes"))


def stream_lab_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-day lab extremes kept current from the lab stream."""
    return lab_extremes_stream(spark, tables_dir, _run(spark, "stream_lab_extremes"))


def stream_icu_anchors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ICU anchors maintained from both transfer-event streams."""
    return icu_anchors_stream(spark, tables_dir, _run(spark, "stream_icu_anchors"))


def stream_gradients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A-a gradients per first-day PaO2 from the oxygen and gas streams."""
    return gradients_stream(spark, tables_dir, _run(spark, "stream_gradients"))


def stream_late_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for first-day readings charted after their window closed."""
    return late_alerts_stream(spark, tables_dir, _run(spark, "stream_late_alerts"))


def stream_reading_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of both reading streams (the quarantine is written beside)."""
    typed, _ = reading_quarantine_stream(spark, tables_dir, _run(spark, "stream_reading_quarantine"))
    return typed


# ---- reference SQL (DuckDB), used by the tests ------------------------------

STREAM_LATE_ALERTS_SQL = FIRST_DAY_CTES_SQL + """
SELECT DISTINCT link_id, record_id, encounter_id, label, source_ts AS ts, raw_value, arrival AS recorded_at
FROM windowed WHERE source = 'flowsheet' AND arrival > window_end
"""
