"""Feeding the record store: field audit, the 29 fed fields as text, the
merged snapshot, change reports, JSON export and the incremental refresh."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspan.functions.values import plain_decimal_text, rounded_double_text, seconds_text
from vitalspan.operators.store import (
    assert_unique_keys,
    changed_cells,
    json_objects,
    missing_fields,
    write_snapshot,
)
from vitalspan.plans.pipeline import EXTREME_FIELDS, KEYS, FirstDayPipeline
from vitalspan.plans.reference_ctes import FDE_CTES_SQL, FIRST_DAY_CTES_SQL
from vitalspan.session import run_folder
from vitalspan.sources.tables import ClinicalTables

# Fields fed from the first-day extract, in store order.
EXTRACT_FIELDS = ["age", "icu_admit_at", *EXTREME_FIELDS]
# Fields fed from the gradient step.
GRADIENT_FIELDS = ["aao2_min", "aao2_max"]
FED_FIELDS = EXTRACT_FIELDS + GRADIENT_FIELDS
# Hand-entered fields the feed never touches.
MANUAL_FIELDS = ["arf", "immuno_score"]
SCORE_FIELDS = [
    "age_score", "immuno_score", "temp_score", "map_score", "hr_score", "rr_score", "gcs_score",
    "pha_score", "o2_score", "na_score", "k_score", "cr_score", "hct_score", "wbc_score", "score",
]
# Fields a target project must define before it can be fed.
REQUIRED_FIELDS = ["record_id", *FED_FIELDS, "arf", *SCORE_FIELDS]
STORE_COLUMNS = [*KEYS, *FED_FIELDS, *MANUAL_FIELDS, "updated_at"]


def with_field_prefix(df: DataFrame, prefix: str, keep: list[str] | None = None) -> DataFrame:
    """Renames every column but the keys to `prefix + name`, for targets
    whose field names carry a project prefix."""
    keep = KEYS if keep is None else keep
    return df.select(*[F.col(c) if c in keep else F.col(c).alias(f"{prefix}{c}") for c in df.columns])


def extract_as_text(extremes: DataFrame) -> DataFrame:
    """First-day rows in the store's text form."""
    return extremes.select(
        *KEYS,
        F.col("age").cast("string").alias("age"),
        seconds_text("icu_admit_at").alias("icu_admit_at"),
        *[plain_decimal_text(f).alias(f) for f in EXTREME_FIELDS],
    )


def gradients_as_text(feed: DataFrame) -> DataFrame:
    """Gradient extremes rounded to 6 places, -99 kept as '-99'."""
    return feed.select(*KEYS, *[rounded_double_text(f).alias(f) for f in GRADIENT_FIELDS])


def blocked_links(project_fields: DataFrame) -> DataFrame:
    """Links whose target project lacks a required field."""
    return missing_fields(project_fields, REQUIRED_FIELDS).select(
        F.col("project_id").alias("link_id")).distinct()


def merge_store(store: DataFrame, extract_text: DataFrame, gradient_text: DataFrame,
                blocked: DataFrame, run_time: Column | None = None) -> DataFrame:
    """The new store: updates replace the 27 extract fields of records they
    name (NULL erases), roster records get the gradient fields, new records
    get NULL gradients, blocked links stay as they were."""
    run_time = run_time if run_time is not None else F.localtimestamp()
    old = store.select(*STORE_COLUMNS).withColumn("_in_old", F.lit(True))
    upd = extract_text.select(*KEYS, *[F.col(f).alias(f"_x_{f}") for f in EXTRACT_FIELDS]).withColumn(
        "_in_upd", F.lit(True))
    grd = gradient_text.select(*KEYS, *[F.col(f).alias(f"_g_{f}") for f in GRADIENT_FIELDS]).withColumn(
        "_in_grd", F.lit(True))
    blk = blocked.select("link_id").withColumn("_blocked", F.lit(True))

    merged = old.join(upd, KEYS, "full").join(grd, KEYS, "left").join(blk, "link_id", "left")
    merged = merged.filter(F.col("_in_old").isNotNull() | F.col("_blocked").isNull())
    blocked_c = F.coalesce(F.col("_blocked"), F.lit(False))
    in_upd = F.coalesce(F.col("_in_upd"), F.lit(False))
    in_grd = F.coalesce(F.col("_in_grd"), F.lit(False))
    in_old = F.coalesce(F.col("_in_old"), F.lit(False))

    new_cols = {}
    for f in EXTRACT_FIELDS:
        new_cols[f] = F.when(blocked_c | ~in_upd, F.col(f)).otherwise(F.col(f"_x_{f}"))
    for f in GRADIENT_FIELDS:
        new_cols[f] = (
            F.when(blocked_c, F.col(f))
            .when(in_old & in_grd, F.col(f"_g_{f}"))
            .when(in_old, F.col(f))
            .otherwise(F.lit(None).cast("string"))
        )
    any_change = F.lit(False)
    for f in FED_FIELDS:
        any_change = any_change | ~F.col(f).eqNullSafe(new_cols[f])
    updated_at = F.when(in_old & ~any_change, F.col("updated_at")).otherwise(run_time.cast("timestamp_ntz"))
    return merged.select(
        *KEYS,
        *[new_cols[f].alias(f) for f in FED_FIELDS],
        *MANUAL_FIELDS,
        updated_at.alias("updated_at"),
    )


@dataclass
class FeedRun:
    store: DataFrame
    blocked: DataFrame
    extract_text: DataFrame
    gradient_text: DataFrame


def plan_feed(p: FirstDayPipeline, store: DataFrame | None = None) -> FeedRun:
    """The new store as a lazy plan (nothing written)."""
    store = store if store is not None else p.tables.record_store
    ext = extract_as_text(p.first_day_extremes)
    grd = gradients_as_text(p.gradient_feed)
    blocked = blocked_links(p.tables.project_fields)
    return FeedRun(merge_store(store, ext, grd, blocked), blocked, ext, grd)


def run_feed(p: FirstDayPipeline, snapshot_root: str, store: DataFrame | None = None) -> str:
    """Checks update keys, writes the merged store as one new snapshot under
    `snapshot_root` and returns its path. The first-day readings are
    computed once and checkpointed; extremes and gradients both read them."""
    p.share_windows()
    run = plan_feed(p, store)
    assert_unique_keys(run.extract_text, KEYS, "first-day update")
    assert_unique_keys(run.gradient_text, KEYS, "gradient update")
    return write_snapshot(run.store, snapshot_root)


def change_summary_of(old: DataFrame, new: DataFrame) -> DataFrame:
    """Changed cells and records per link, with the status message."""
    cells = changed_cells(old, new, KEYS, FED_FIELDS)
    per_link = cells.groupBy("link_id").agg(
        F.count(F.lit(1)).alias("changed_cells"), F.countDistinct("record_id").alias("changed_records"))
    links = old.select("link_id").unionByName(new.select("link_id")).distinct()
    return links.join(per_link, "link_id", "left").select(
        "link_id",
        F.coalesce("changed_cells", F.lit(0)).cast("bigint").alias("changed_cells"),
        F.coalesce("changed_records", F.lit(0)).cast("bigint").alias("changed_records"),
        F.when(F.coalesce("changed_cells", F.lit(0)) == 0, "no new data").otherwise("success").alias("status"),
    )


# ---- jobs ------------------------------------------------------------------

def field_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required fields each target project lacks."""
    p = FirstDayPipeline.open(spark, tables_dir)
    return missing_fields(p.tables.project_fields, REQUIRED_FIELDS)


def full_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Computes all fed fields, writes the merged store as a new snapshot in
    a fresh run folder and returns the snapshot. A report of the changed
    cells and the status of each link is written beside it, in `report`."""
    p = FirstDayPipeline.open(spark, tables_dir)
    folder = run_folder(spark, "record_store")
    new = spark.read.parquet(run_feed(p, folder))
    change_summary_of(p.tables.record_store, new).write.mode("errorifexists").parquet(f"{folder}/report")
    return new


def project_feed(spark: SparkSession, tables_dir: str, link_id: int = 4101) -> DataFrame:
    """Feeds one project and returns its records with the changed cells of each.

    Only the project's records are computed. The new snapshot holds the rows
    of all other projects as they were; a report with the outcome (success, no
    new data, or failure when the project lacks a required field) is written
    beside it, in `report`.
    """
    everything = ClinicalTables(spark, tables_dir)
    own = F.col("link_id") == link_id
    old = everything.record_store.filter(own).dropDuplicates(KEYS)
    p = FirstDayPipeline(everything.with_tables(
        cohort_records=everything.cohort_records.filter(own),
        cohort_params=everything.cohort_params.filter(own),
        record_store=old,
        project_fields=everything.project_fields.filter(F.col("project_id") == link_id),
    )).share_windows()
    run = plan_feed(p)
    assert_unique_keys(run.extract_text, KEYS, "first-day update")
    folder = run_folder(spark, "project_feed")
    others = everything.record_store.filter(~own).select(*STORE_COLUMNS)
    new = spark.read.parquet(write_snapshot(run.store.unionByName(others), folder)).filter(own)

    failed = F.lit(not run.blocked.isEmpty())
    report = change_summary_of(old, new).withColumn("status", F.when(failed, "failure").otherwise(F.col("status")))
    report.write.mode("errorifexists").parquet(f"{folder}/report")
    changed = changed_cells(old, new, KEYS, FED_FIELDS).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("_n"))
    return new.join(changed, KEYS, "left").select(
        "record_id", *FED_FIELDS, *MANUAL_FIELDS, F.coalesce("_n", F.lit(0)).cast("int").alias("changed_cells"))


def change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per link, the cells a feed run changes and its status message."""
    p = FirstDayPipeline.open(spark, tables_dir).share_windows()
    return change_summary_of(p.tables.record_store, plan_feed(p).store)


def feed_cell_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored cell a feed run would change, old and new text."""
    p = FirstDayPipeline.open(spark, tables_dir).share_windows()
    return changed_cells(p.tables.record_store, plan_feed(p).store, KEYS, FED_FIELDS).select(
        *KEYS, "field", "old_value", "new_value")


def record_json(store: DataFrame) -> DataFrame:
    """(link_id, record_id, json) with the record id and 29 fed fields."""
    return store.select(*KEYS, json_objects(store, "record_id", FED_FIELDS).alias("json"))


def record_export_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes one JSON object per stored record as JSON lines, a folder per
    link, and returns the objects read back."""
    p = FirstDayPipeline.open(spark, tables_dir)
    out = run_folder(spark, "record_json")
    record_json(p.tables.record_store).select("link_id", "json").write.partitionBy("link_id").mode(
        "errorifexists").text(out)
    lines = spark.read.text(out)
    return lines.select(
        F.col("link_id").cast("bigint").alias("link_id"),
        F.get_json_object("value", "$.record_id").alias("record_id"),
        F.col("value").alias("json"),
    )


# ---- reference SQL (DuckDB), used by the tests ------------------------------

def plain_text_sql(expr: str) -> str:
    """SQL: a decimal as plain text without trailing zeros or point."""
    text = f"CAST(CAST({expr} AS DECIMAL(38,9)) AS VARCHAR)"
    return f"regexp_replace(regexp_replace({text}, '(\\.[0-9]*?)0+$', '\\1'), '\\.$', '')"


def rounded_text_sql(expr: str) -> str:
    """SQL: a double rounded half away from zero to 6 places, as plain text."""
    text = f"CAST(round(CAST({expr} AS DECIMAL(38,12)), 6) AS VARCHAR)"
    return f"regexp_replace(regexp_replace({text}, '(\\.[0-9]*?)0+$', '\\1'), '\\.$', '')"


_REQUIRED_VALUES = ", ".join(f"('{f}')" for f in REQUIRED_FIELDS)
_EXTRACT_TEXT = ",\n    ".join(
    ["CAST(age AS VARCHAR) AS age", "strftime(icu_admit_at, '%Y-%m-%d %H:%M:%S') AS icu_admit_at"]
    + [f"{plain_text_sql(f)} AS {f}" for f in EXTREME_FIELDS])
_NEW_FIELDS = ",\n    ".join(
    [f"CASE WHEN b.link_id IS NOT NULL OR x.record_id IS NULL THEN o.{f} ELSE x.{f} END AS {f}"
     for f in EXTRACT_FIELDS]
    + [f"CASE WHEN b.link_id IS NOT NULL THEN o.{f} WHEN o.record_id IS NOT NULL AND g.record_id IS NOT NULL "
       f"THEN g.{f} WHEN o.record_id IS NOT NULL THEN o.{f} END AS {f}" for f in GRADIENT_FIELDS])
_CELLS = "\n  UNION ALL ".join(
    f"SELECT link_id, record_id, '{f}' AS field, o_{f} AS old_value, n_{f} AS new_value FROM both_sides "
    f"WHERE o_{f} IS DISTINCT FROM n_{f}" for f in FED_FIELDS)

FEED_CTES_SQL = FIRST_DAY_CTES_SQL + FDE_CTES_SQL + f"""
, ext_text AS (
  SELECT link_id, record_id,
    {_EXTRACT_TEXT}
  FROM fde
), grad_text AS (
  SELECT s.link_id, s.record_id, {rounded_text_sql('coalesce(e.lo, -99.0)')} AS aao2_min,
         {rounded_text_sql('coalesce(e.hi, -99.0)')} AS aao2_max
  FROM (SELECT DISTINCT link_id, record_id FROM record_store) s
  LEFT JOIN (SELECT link_id, record_id, min(gradient) AS lo, max(gradient) AS hi FROM gradients
             WHERE gradient IS NOT NULL GROUP BY link_id, record_id) e
    ON e.link_id = s.link_id AND e.record_id = s.record_id
), blocked AS (
  SELECT DISTINCT p.project_id AS link_id
  FROM (SELECT DISTINCT project_id FROM project_fields) p, (VALUES {_REQUIRED_VALUES}) r(f)
  WHERE NOT EXISTS (SELECT 1 FROM project_fields q WHERE q.project_id = p.project_id AND q.field_name = r.f)
), old AS (
  SELECT DISTINCT * EXCLUDE (updated_at) FROM record_store
), new_store AS (
  SELECT coalesce(o.link_id, x.link_id) AS link_id, coalesce(o.record_id, x.record_id) AS record_id,
    {_NEW_FIELDS}
  FROM old o FULL JOIN ext_text x ON x.link_id = o.link_id AND x.record_id = o.record_id
  LEFT JOIN blocked b ON b.link_id = coalesce(o.link_id, x.link_id)
  LEFT JOIN grad_text g ON g.link_id = o.link_id AND g.record_id = o.record_id
  WHERE o.record_id IS NOT NULL OR b.link_id IS NULL
), both_sides AS (
  SELECT n.link_id, n.record_id, {", ".join(f"o.{f} AS o_{f}, n.{f} AS n_{f}" for f in FED_FIELDS)}
  FROM new_store n LEFT JOIN old o ON o.link_id = n.link_id AND o.record_id = n.record_id
), cells AS (
  {_CELLS}
)
"""

FEED_CELL_CHANGES_SQL = FEED_CTES_SQL + "SELECT link_id, record_id, field, old_value, new_value FROM cells"
# The merged store without its write time: fed fields from the merge, the
# hand-entered fields as stored (NULL for records new to the store).
FULL_FEED_SQL = FEED_CTES_SQL + f"""
SELECT n.link_id, n.record_id, {", ".join(f"n.{f}" for f in FED_FIELDS)},
       {", ".join(f"o.{f}" for f in MANUAL_FIELDS)}
FROM new_store n LEFT JOIN old o ON o.link_id = n.link_id AND o.record_id = n.record_id
"""
CHANGE_SUMMARY_SQL = FEED_CTES_SQL + """
SELECT l.link_id, count(c.field) AS changed_cells, count(DISTINCT c.record_id) AS changed_records,
       CASE WHEN count(c.field) = 0 THEN 'no new data' ELSE 'success' END AS status
FROM (SELECT link_id FROM old UNION SELECT link_id FROM new_store) l
LEFT JOIN cells c ON c.link_id = l.link_id
GROUP BY l.link_id
"""
FIELD_AUDIT_SQL = f"""
SELECT p.project_id, r.f AS field_name
FROM (SELECT DISTINCT project_id FROM project_fields) p, (VALUES {_REQUIRED_VALUES}) r(f)
WHERE NOT EXISTS (SELECT 1 FROM project_fields q WHERE q.project_id = p.project_id AND q.field_name = r.f)
"""
RECORD_EXPORT_JSON_SQL = """
SELECT link_id, record_id, to_json(struct_pack(record_id := coalesce(record_id, ''), """ + ", ".join(
    f"{f} := coalesce({f}, '')" for f in FED_FIELDS) + """)) AS json
FROM record_store
"""
