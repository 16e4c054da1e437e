"""1-based positions within a group without a single-task window.

`row_number().over(partitionBy(group))` sorts each group in one task, so a
group holding a large share of the rows becomes one straggler. Instead the
rows are range-partitioned on (group, order) — Spark samples the keys, so
a hot group is cut across many partitions — and sorted within partitions.
A per-(partition, group) count table, one row per partition segment, gives
each segment its offset; the position is offset + index within segment.

The cut points come from a sample, and planning the same range exchange twice
can cut it differently. The ranged rows are therefore kept with `checkpoint()`
before both the count and the numbering read them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id puts the partition index in the upper 31 bits.
_PARTITION_SHIFT = 33


def positions(df: DataFrame, group: str, order: list[Column], name: str = "position",
              num_partitions: int | None = None) -> DataFrame:
    """`df` with a 1-based `name` column numbering rows per `group` in `order`."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.select("*", *[o.alias(f"_o{i}") for i, o in enumerate(order)])
    okeys = [f"_o{i}" for i in range(len(order))]
    ranged = (
        keyed.repartitionByRange(n, group, *okeys)
        .sortWithinPartitions(group, *okeys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_idx", F.monotonically_increasing_id()
                    - F.shiftleft(F.spark_partition_id().cast("long"), _PARTITION_SHIFT))
        .checkpoint()
    )
    segments = ranged.groupBy("_pid", group).agg(
        F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = segments.select(
        "_pid", group, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    out = ranged.join(offsets, ["_pid", group])
    pos = (F.col("_before") + F.col("_idx") - F.col("_first") + F.lit(1)).cast("bigint")
    return out.withColumn(name, pos).drop("_pid", "_idx", "_first", "_before", *okeys)
