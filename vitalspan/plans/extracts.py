"""Jobs that read and write the warehouse's CSV extract files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspan.functions.values import numeric_id_key, plain_decimal_text, seconds_text
from vitalspan.operators.ordering import positions
from vitalspan.plans.pipeline import EXTREME_FIELDS, FirstDayPipeline, align_gas, gradients_of
from vitalspan.plans.feed import plain_text_sql
from vitalspan.plans.reference_ctes import FDE_CTES_SQL, FIRST_DAY_CTES_SQL, NUMERAL_REGEX_SQL
from vitalspan.session import run_folder
from vitalspan.sources.extracts import (
    GAS_HEADER,
    GAS_TYPES,
    csv_line,
    data_lines,
    gas_cells,
    read_gas_extracts,
    read_wide_extracts,
    write_lines_per_link,
)

WIDE_HEADER = ",".join(["record_id", "age", "icu_admit_at", *EXTREME_FIELDS])


def _tables(spark: SparkSession, tables_dir: str) -> FirstDayPipeline:
    return FirstDayPipeline.open(spark, tables_dir)


def wide_extract_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed first-day rows of the wide extract files; files without a
    header are written to an error table in a fresh run folder."""
    files = _tables(spark, tables_dir).tables.extract_files
    read = read_wide_extracts(files, EXTREME_FIELDS)
    out = run_folder(spark, "wide_extract_ingest")
    read.errors.write.mode("errorifexists").parquet(f"{out}/errors")
    return read.rows


def gas_extract_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed gas readings of the long extract files; rejected lines and
    header-less files are written to quarantine tables."""
    files = _tables(spark, tables_dir).tables.extract_files
    read = read_gas_extracts(files)
    out = run_folder(spark, "gas_extract_ingest")
    read.rejects.write.mode("errorifexists").parquet(f"{out}/rejects")
    read.errors.write.mode("errorifexists").parquet(f"{out}/errors")
    return read.rows


def route_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gas extract lines counted per record and type, unknown types as rejects."""
    files = _tables(spark, tables_dir).tables.extract_files
    lines, _ = data_lines(files.filter(F.col("file_name").endswith("_gas.csv")))
    c = gas_cells(lines)
    group = F.when(F.coalesce(F.col("type").isin(list(GAS_TYPES)), F.lit(False)), F.col("type")).otherwise(
        "rejected")
    return c.groupBy("record_id", group.alias("type_group")).agg(F.count(F.lit(1)).alias("lines"))


def _with_header(data: DataFrame, header: str) -> DataFrame:
    heads = data.select("link_id").distinct().select(
        "link_id", F.lit(1).cast("bigint").alias("line_no"), F.lit(header).alias("line"))
    return heads.unionByName(data.select("link_id", "line_no", "line"))


def wide_extract_lines(p: FirstDayPipeline) -> DataFrame:
    ext = p.first_day_extremes
    ordered = positions(ext, "link_id", numeric_id_key(F.col("record_id")))
    line = csv_line([
        F.col("record_id"), F.col("age"), seconds_text("icu_admit_at"),
        *[plain_decimal_text(f) for f in EXTREME_FIELDS],
    ])
    data = ordered.select("link_id", (F.col("position") + 1).alias("line_no"), line.alias("line"))
    return _with_header(data, WIDE_HEADER)


def gas_extract_lines(p: FirstDayPipeline) -> DataFrame:
    gas = p.gas_series
    order = numeric_id_key(F.col("record_id")) + [F.col("ts"), F.col("type"), F.col("value")]
    ordered = positions(gas, "link_id", order)
    line = csv_line([F.col("record_id"), F.col("type"), seconds_text("ts"), plain_decimal_text("value")])
    data = ordered.select("link_id", (F.col("position") + 1).alias("line_no"), line.alias("line"))
    return _with_header(data, GAS_HEADER)


def _export(spark: SparkSession, lines: DataFrame, job: str) -> DataFrame:
    out = run_folder(spark, job)
    lines.write.mode("errorifexists").parquet(f"{out}/lines")
    written = spark.read.parquet(f"{out}/lines")
    write_lines_per_link(written, f"{out}/csv")
    return written.select("link_id", "line_no", "line")


def wide_extract_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the first-day extract as one CSV file per link and returns its lines."""
    return _export(spark, wide_extract_lines(_tables(spark, tables_dir)), "wide_extract_export")


def gas_extract_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the gas series as one long CSV file per link and returns its lines."""
    return _export(spark, gas_extract_lines(_tables(spark, tables_dir)), "gas_extract_export")


def extract_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One project's record store from its extract files alone.

    A record's last wide row counts, by file name and line; its gradients come
    from the gas lines of all files (-99 without one). Files without a header
    and rejected gas lines are written to a fresh run folder."""
    files = _tables(spark, tables_dir).tables.extract_files
    wide, gas = read_wide_extracts(files, EXTREME_FIELDS), read_gas_extracts(files)
    out = run_folder(spark, "extract_feed")
    wide.errors.unionByName(gas.errors).write.mode("errorifexists").parquet(f"{out}/errors")
    gas.rejects.write.mode("errorifexists").parquet(f"{out}/rejects")

    fields = ["age", "icu_admit_at", *EXTREME_FIELDS]
    last = F.max_by(F.struct(*fields), F.struct("file_name", "line_no"))
    saved = wide.rows.filter("record_id <> ''").groupBy("record_id").agg(last.alias("row")).select("record_id", "row.*")
    # The alignment reads the gas rows by type, so they are kept first.
    one_project = F.lit(0).cast("bigint").alias("link_id")
    series = gas.rows.select(one_project, "record_id", "type", "ts", "value").distinct().checkpoint()
    found = gradients_of(align_gas(series)).groupBy("record_id").agg(
        F.min("gradient").alias("aao2_min"), F.max("gradient").alias("aao2_max"))
    return saved.join(found, "record_id", "left").fillna(-99.0, ["aao2_min", "aao2_max"])


# ---- reference SQL (DuckDB), used by the tests ------------------------------

_EXTRACT_LINES_SQL = r"""
WITH raw AS (
  SELECT file_name, unnest(string_split(body, chr(10))) AS raw_line,
         unnest(range(1, len(string_split(body, chr(10))) + 1)) AS line_no
  FROM extract_files WHERE suffix(file_name, '__SUFFIX__')
), lines AS (
  SELECT file_name, CAST(line_no AS BIGINT) AS line_no,
         CASE WHEN suffix(raw_line, chr(13)) THEN raw_line[1:len(raw_line) - 1] ELSE raw_line END AS line
  FROM raw
), headers AS (
  SELECT file_name, min(line_no) AS header_no FROM lines WHERE starts_with(line, 'record_id,') GROUP BY file_name
), data AS (
  SELECT l.file_name, l.line_no, l.line FROM lines l JOIN headers h ON h.file_name = l.file_name
  WHERE l.line_no > h.header_no AND l.line <> ''
)
"""
ROUTE_BY_TYPE_SQL = _EXTRACT_LINES_SQL.replace("__SUFFIX__", "_gas.csv") + """
SELECT split_part(line, ',', 1) AS record_id,
       CASE WHEN split_part(line, ',', 2) IN ('FiO2', 'PaO2', 'PaCO2') THEN split_part(line, ',', 2)
            ELSE 'rejected' END AS type_group,
       count(*) AS lines
FROM data GROUP BY ALL
"""
GAS_EXTRACT_INGEST_SQL = _EXTRACT_LINES_SQL.replace("__SUFFIX__", "_gas.csv") + r"""
, cells AS (
  SELECT file_name, line_no, split_part(line, ',', 1) AS record_id, split_part(line, ',', 2) AS type,
         split_part(line, ',', 3) AS ts_text, split_part(line, ',', 4) AS value_text
  FROM data
)
SELECT file_name, line_no, record_id, type,
       CAST(TRY_CAST(ts_text AS TIMESTAMP) AS TIMESTAMP) AS ts, TRY_CAST(value_text AS DOUBLE) AS value
FROM cells
WHERE type IN ('FiO2', 'PaO2', 'PaCO2')
  AND regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND TRY_CAST(ts_text AS TIMESTAMP) IS NOT NULL
  AND regexp_full_match(value_text, '__NUMERAL__')
""".replace("__NUMERAL__", NUMERAL_REGEX_SQL)
_WIDE_CELLS = ",\n       ".join(
    [f"CASE WHEN regexp_full_match(split_part(line, ',', {4 + i}), '__NUMERAL__') "
     f"THEN TRY_CAST(split_part(line, ',', {4 + i}) AS DECIMAL(38,9)) END AS {f}"
     for i, f in enumerate(EXTREME_FIELDS)])
WIDE_EXTRACT_INGEST_SQL = _EXTRACT_LINES_SQL.replace("__SUFFIX__", "_wide.csv") + f"""
SELECT file_name, line_no, nullif(split_part(line, ',', 1), '') AS record_id,
       CASE WHEN regexp_full_match(split_part(line, ',', 2), '[+-]?[0-9]+')
            THEN TRY_CAST(split_part(line, ',', 2) AS BIGINT) END AS age,
       CASE WHEN regexp_full_match(split_part(line, ',', 3), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
            THEN TRY_CAST(split_part(line, ',', 3) AS TIMESTAMP) END AS icu_admit_at,
       {_WIDE_CELLS}
FROM data
""".replace("__NUMERAL__", NUMERAL_REGEX_SQL)

_ID_ORDER = ("CASE WHEN regexp_full_match(record_id, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN 1 ELSE 0 END, "
             "CASE WHEN regexp_full_match(record_id, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
             "THEN TRY_CAST(record_id AS DECIMAL(38,9)) END, record_id")
_WIDE_LINE = " || ',' || ".join(
    ["coalesce(record_id, '')", "coalesce(CAST(age AS VARCHAR), '')",
     "coalesce(strftime(icu_admit_at, '%Y-%m-%d %H:%M:%S'), '')"]
    + [f"coalesce({plain_text_sql(f)}, '')" for f in EXTREME_FIELDS])
WIDE_EXTRACT_EXPORT_SQL = FIRST_DAY_CTES_SQL + FDE_CTES_SQL + f"""
SELECT DISTINCT link_id, CAST(1 AS BIGINT) AS line_no, '{WIDE_HEADER}' AS line FROM fde
UNION ALL
SELECT link_id, CAST(1 + row_number() OVER (PARTITION BY link_id ORDER BY {_ID_ORDER}) AS BIGINT) AS line_no,
       {_WIDE_LINE} AS line
FROM fde
"""
GAS_EXTRACT_EXPORT_SQL = FIRST_DAY_CTES_SQL + f"""
SELECT DISTINCT link_id, CAST(1 AS BIGINT) AS line_no, '{GAS_HEADER}' AS line FROM gas
UNION ALL
SELECT link_id,
       CAST(1 + row_number() OVER (PARTITION BY link_id ORDER BY {_ID_ORDER}, ts, type, value) AS BIGINT) AS line_no,
       record_id || ',' || type || ',' || strftime(ts, '%Y-%m-%d %H:%M:%S') || ',' || {plain_text_sql('value')}
         AS line
FROM gas
"""
EXTRACT_FEED_SQL = f"""
WITH saved AS (
  SELECT * FROM ({WIDE_EXTRACT_INGEST_SQL}) WHERE record_id <> ''
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY file_name DESC, line_no DESC) = 1
), gas AS (SELECT DISTINCT record_id, type, ts, value FROM ({GAS_EXTRACT_INGEST_SQL})
), paired AS (
  SELECT p.record_id, p.value AS pao2,
    (SELECT f.value FROM gas f WHERE f.record_id = p.record_id AND f.type = 'FiO2' AND f.ts < p.ts
     ORDER BY f.ts DESC, f.value DESC LIMIT 1) AS fio2,
    (SELECT c.value FROM gas c WHERE c.record_id = p.record_id AND c.type = 'PaCO2' AND c.ts <= p.ts
     ORDER BY c.ts DESC, c.value DESC LIMIT 1) AS paco2
  FROM gas p WHERE p.type = 'PaO2'
), found AS (
  SELECT record_id, min(fio2 * 713.0 - paco2 / 0.8 - pao2) AS lo, max(fio2 * 713.0 - paco2 / 0.8 - pao2) AS hi
  FROM paired GROUP BY record_id
)
SELECT s.* EXCLUDE (file_name, line_no), coalesce(f.lo, -99.0) AS aao2_min, coalesce(f.hi, -99.0) AS aao2_max
FROM saved s LEFT JOIN found f ON f.record_id = s.record_id
"""
