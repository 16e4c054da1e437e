"""A vocabulary of 50,000 rules, most of them made up, maps like the given one."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, spark_rows
from vitalspan.operators.cohort import classify_care_level
from vitalspan.operators.vocabulary import Vocabulary, map_flowsheet_labels, tag_flowsheet_labels, tag_lab_labels
from vitalspan.plans.pipeline import FirstDayPipeline


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def pipelines(spark, request):
    plain = FirstDayPipeline.open(spark, data_dir(request.param))
    sources = F.element_at(F.array(*map(F.lit, ("flowsheet", "lab", "department", "service", "level"))), (F.col("id") % 5 + 1).cast("int"))
    more = spark.range(50_000).select(
        sources.alias("source"), F.concat(F.lit("Made-up label "), "id").alias("label"), F.lit(None).cast("string").alias("base"),
        F.lit(None).cast("array<string>").alias("panels"), F.when(F.col("id") % 5 < 2, "hr").otherwise("icu").alias("concept"),
    )
    known = plain.tables.vocabulary
    large = FirstDayPipeline(plain.tables.with_tables(vocabulary=known.unionByName(more).unionByName(known)))
    assert large.vocab.table is not None and plain.vocab.table is None
    return plain, large


def test_labels_map_the_same(pipelines):
    plain, large = pipelines
    t = plain.tables
    for tag, rows in ((tag_flowsheet_labels, t.flowsheet), (tag_lab_labels, t.lab_results), (classify_care_level, t.care_events_located)):
        assert spark_rows(tag(rows, large.vocab)) == spark_rows(tag(rows, plain.vocab))
    assert spark_rows(large.readings()) == spark_rows(plain.readings())
    assert spark_rows(large.first_day_extremes) == spark_rows(plain.first_day_extremes)


def test_labels_are_filtered_at_the_scan(spark, pipelines):
    """Without a broadcast, unmapped rows go before the shuffle."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    }
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        text = io.StringIO()
        with contextlib.redirect_stdout(text):
            map_flowsheet_labels(pipelines[1].tables.flowsheet, pipelines[1].vocab, ("hr",)).explain()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert "might_contain" in text.getvalue()


def test_conflicting_rules_fail(spark, pipelines):
    known = pipelines[1].tables.vocabulary
    clash = known.limit(1).withColumn("concept", F.lit("temp")).withColumn("source", F.lit("lab")).withColumn("label", F.lit("Made-up label 1"))
    with pytest.raises(ValueError, match="conflicting rules"):
        Vocabulary.from_frame(known.unionByName(clash))
