"""Keyed record store maintenance: field audit, merge of updates into a new
snapshot, cell-level change detection and JSON export.

Parquet has no in-place MERGE, so every run writes a complete new snapshot
folder beside the old ones and never over the folder it reads. A snapshot
counts only once Spark's commit has written its `_SUCCESS` marker, so a run
stopped half-way leaves the previous snapshot as the latest whole one.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def missing_fields(project_fields: DataFrame, required: list[str]) -> DataFrame:
    """(project_id, field_name) for every required field a project lacks.
    Fields are first cut to the required names, so each project's set holds
    at most len(required) names."""
    have = (
        project_fields.filter(F.col("field_name").isin(required))
        .groupBy("project_id")
        .agg(F.collect_set("field_name").alias("_have"))
    )
    projects = project_fields.select("project_id").distinct()
    need = F.array(*[F.lit(f) for f in required])
    return (
        projects.join(have, "project_id", "left")
        .select("project_id", F.explode(F.array_except(need, F.coalesce("_have", F.array().cast("array<string>"))))
                .alias("field_name"))
    )


def assert_unique_keys(df: DataFrame, keys: list[str], what: str) -> None:
    """Raise when two rows share a key (checked with one aggregation)."""
    dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"duplicate {what} key: {dup[0].asDict()}")


def cell_changed(old: Column, new: Column) -> Column:
    """NULL-safe difference: NULL to NULL is no change."""
    return ~old.eqNullSafe(new)


def changed_cells(old: DataFrame, new: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    """One row per changed cell: (*keys, field, old_value, new_value).
    A row only in `new` counts its non-NULL fields."""
    o = old.select(*keys, *[F.col(f).alias(f"_old_{f}") for f in fields], F.lit(True).alias("_in_old"))
    n = new.select(*keys, *[F.col(f).alias(f"_new_{f}") for f in fields])
    # Only records that differ are taken apart into cells.
    was, now = (F.array(*[F.col(f"{side}_{f}").cast("string") for f in fields]) for side in ("_old", "_new"))
    both = o.join(n, keys, "full").filter(~was.eqNullSafe(now))
    cells = F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"_old_{f}").cast("string").alias("old_value"),
                 F.col(f"_new_{f}").cast("string").alias("new_value"))
        for f in fields
    ])
    return (
        both.select(*keys, F.inline(cells))
        .filter(cell_changed(F.col("old_value"), F.col("new_value")))
    )


def snapshot_folder(root: str, now: dt.datetime | None = None) -> str:
    """A new, never reused snapshot folder name under `root` (sortable)."""
    stamp = (now or dt.datetime.now(dt.timezone.utc)).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/snapshot-{stamp}-{uuid.uuid4().hex[:8]}"


def write_snapshot(df: DataFrame, root: str) -> str:
    """Write `df` as a new complete snapshot under `root`; returns its path."""
    path = snapshot_folder(root)
    df.write.mode("errorifexists").parquet(path)
    return path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def committed(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write into `folder` completed (`_SUCCESS` exists)."""
    return path_exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def latest_snapshot(spark: SparkSession, root: str, before: str | None = None) -> str | None:
    """The newest committed snapshot under `root` (names sort by time or
    batch), optionally only among names sorting before `before`."""
    fs, hpath = _fs(spark, root)
    if not fs.exists(hpath):
        return None
    names = sorted(
        (st.getPath().getName() for st in fs.listStatus(hpath)
         if st.isDirectory() and st.getPath().getName().startswith("snapshot-")),
        reverse=True,
    )
    for name in names:
        if before is not None and name >= before:
            continue
        if committed(spark, f"{root.rstrip('/')}/{name}"):
            return f"{root.rstrip('/')}/{name}"
    return None


def json_objects(df: DataFrame, key_col: str, fields: list[str]) -> Column:
    """A JSON object of `key_col` and `fields`, in that order, every value a
    string and NULL written as "" (never an omitted key)."""
    members = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in [key_col, *fields]]
    return F.to_json(F.struct(*members))
