"""Session settings and the shared work folder.

Jobs that must persist results (store snapshots, quarantine tables, stream
checkpoints) write under the folder the cluster names in
`spark.checkpoint.dir`. The library never invents a local folder: callers
that run without a cluster setting (tests, a laptop) pass one explicitly to
`ensure_work_dir`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins from
# runtime sizes, coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state (running extremes, alert de-duplication) lives in
    # RocksDB on executor disk with changelog checkpoints, not on the JVM
    # heap, so state that grows with the stream does not exhaust memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "vitalspan",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings and the web UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def configured_work_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, if one is configured."""
    conf_value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_value:
        return conf_value.rstrip("/")
    set_dir = spark.sparkContext.getCheckpointDir()
    if set_dir:
        return _parent_of_checkpoint(set_dir)
    return None


def _parent_of_checkpoint(path: str) -> str:
    # setCheckpointDir appends a per-application subfolder; outputs go beside it.
    return path.rstrip("/").rsplit("/", 1)[0]


def ensure_work_dir(spark: SparkSession, fallback: str) -> str:
    """Keep the session's checkpoint folder; set `fallback` only when unset."""
    current = configured_work_dir(spark)
    if current:
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback.rstrip("/")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs; fails when the session names none."""
    current = configured_work_dir(spark)
    if not current:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for job outputs"
        )
    return current


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the work folder."""
    return f"{work_dir(spark)}/{job}/run-{uuid.uuid4().hex}"
