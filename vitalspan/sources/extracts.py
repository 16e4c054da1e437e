"""CSV extract files: reading preambled text bodies and writing ordered
per-link CSV text.

A body is split at '\n' (one trailing '\r' dropped per line). Everything up
to and including the first line that starts with 'record_id,' is preamble
and header. The header's line number is found with a regex on the whole
body before it is exploded into lines, so locating it needs no shuffle;
each file is handled in the task that holds it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspan.functions.values import is_numeral, parse_number, parse_seconds_text

HEADER_PREFIX = "record_id,"
GAS_HEADER = "record_id,type,ts,value"
GAS_TYPES = ("FiO2", "PaO2", "PaCO2")
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


@dataclass
class ExtractRead:
    """Parsed rows, files without a header, and rejected data lines."""

    rows: DataFrame
    errors: DataFrame
    rejects: DataFrame | None = None


def _header_line_no(body: Column) -> Column:
    # (?d): only '\n' ends a line; (?m): '^' matches at each line start.
    header = r"(?dm)^record_id,"
    preamble = F.split(body, header, 2)[0]
    newlines = F.length(preamble) - F.length(F.regexp_replace(preamble, "\n", ""))
    return F.when(body.rlike(header), newlines + F.lit(1))


def data_lines(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lines, errors): non-empty data lines after the header as
    (file_name, line_no, line), and files with no header line."""
    with_header = files.select("file_name", "body", _header_line_no(F.col("body")).alias("_header"))
    errors = with_header.filter(F.col("_header").isNull()).select(
        "file_name", F.lit("no header").alias("error"))
    exploded = with_header.filter(F.col("_header").isNotNull()).select(
        "file_name", "_header", F.posexplode(F.split("body", "\n", -1)).alias("_pos", "_raw"))
    raw = F.col("_raw")
    line = F.when(raw.endswith("\r"), F.expr("substring(_raw, 1, length(_raw) - 1)")).otherwise(raw)
    lines = (
        exploded.select("file_name", (F.col("_pos") + 1).cast("bigint").alias("line_no"), "_header",
                        line.alias("line"))
        .filter((F.col("line_no") > F.col("_header")) & (F.length("line") > 0))
        .drop("_header")
    )
    return lines, errors


def _cell(cells: Column, i: int) -> Column:
    v = F.try_element_at(cells, F.lit(i + 1))
    return F.when(F.length(v) > 0, v)


def parse_wide(lines: DataFrame, fields: list[str]) -> DataFrame:
    """Bind wide lines by position: record_id, age, icu_admit_at, extremes."""
    cells = F.split(F.col("line"), ",", -1)
    age = _cell(cells, 1)
    return lines.select(
        "file_name", "line_no",
        _cell(cells, 0).alias("record_id"),
        F.when(age.rlike(INTEGER_PATTERN), age.try_cast("bigint")).alias("age"),
        parse_seconds_text(_cell(cells, 2)).alias("icu_admit_at"),
        *[parse_number(_cell(cells, 3 + i)).alias(f) for i, f in enumerate(fields)],
    )


def read_wide_extracts(files: DataFrame, fields: list[str]) -> ExtractRead:
    wide = files.filter(F.col("file_name").endswith("_wide.csv"))
    lines, errors = data_lines(wide)
    return ExtractRead(parse_wide(lines, fields), errors)


def gas_cells(lines: DataFrame) -> DataFrame:
    """Gas lines split into text cells record_id, type, ts_text, value_text."""
    cells = F.split(F.col("line"), ",", -1)
    return lines.select(
        "file_name", "line_no", "line",
        F.try_element_at(cells, F.lit(1)).alias("record_id"),
        F.try_element_at(cells, F.lit(2)).alias("type"),
        F.try_element_at(cells, F.lit(3)).alias("ts_text"),
        F.try_element_at(cells, F.lit(4)).alias("value_text"),
    )


def read_gas_extracts(files: DataFrame) -> ExtractRead:
    """Accepted gas lines (typed) and rejects with a reason."""
    gas = files.filter(F.col("file_name").endswith("_gas.csv"))
    lines, errors = data_lines(gas)
    c = gas_cells(lines).withColumn("ts", parse_seconds_text(F.col("ts_text")))
    value_ok = F.coalesce(is_numeral(F.col("value_text")), F.lit(False))
    reason = (
        F.when(~F.coalesce(F.col("type").isin(list(GAS_TYPES)), F.lit(False)), "unknown type")
        .when(F.col("ts").isNull(), "bad time")
        .when(~value_ok, "bad value")
    )
    c = c.withColumn("reason", reason)
    rows = c.filter(F.col("reason").isNull()).select(
        "file_name", "line_no", "record_id", "type", "ts",
        F.col("value_text").try_cast("double").alias("value"),
    )
    rejects = c.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return ExtractRead(rows, errors, rejects)


def csv_line(cells: list[Column]) -> Column:
    """Comma-joined cells with NULL written as an empty cell."""
    return F.concat_ws(",", *[F.coalesce(c.cast("string"), F.lit("")) for c in cells])


def write_lines_per_link(lines: DataFrame, folder: str) -> None:
    """One text file per link_id (folder link_id=<id>/), lines in line_no
    order. Each link is written by one task: a file is a sequential unit."""
    (
        lines.repartition("link_id")
        .sortWithinPartitions("link_id", "line_no")
        .select("link_id", "line")
        .write.partitionBy("link_id")
        .mode("errorifexists")
        .text(folder)
    )
