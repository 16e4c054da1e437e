"""Exact duplicates by merging sorted runs of digests along a tree.

Every partition of the texts starts as a run: one entry per digest, in order,
with the number of rows and the row to keep. In each round neighbouring runs
are merged into one. Going down the same tree, every entry learns what its
digest became at the top. Only digests travel, never texts, and an entry meets
at most `FAN_IN` others at a time, so a text with any number of copies is
spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Runs that one round merges into one.
FAN_IN = 16
#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Rows are equal if SHA-256, a second hash and the length in bytes all agree.
DIGEST = ["sha256", "check", "n_bytes"]


def _digests(docs: DataFrame) -> DataFrame:
    """One small row per document: its run, digests and place in the order of preference."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.translate(text, WHITE_SPACE, "").alias("bare")).select(
        F.monotonically_increasing_id().alias("row"),
        F.spark_partition_id().alias("run"),
        "doc_id",
        F.unhex(F.sha2("bare", 256)).alias("sha256"),
        F.xxhash64("bare").alias("check"),
        F.octet_length("bare").alias("n_bytes"),
        F.length("text").alias("n_chars"),
    )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group every document with those whose texts are equal but for white space.

    Returns doc_id, keep_id, group_size, kept and text_sha256, the SHA-256 of
    the text without white space. Of a group the row with the longest text
    stays, then the one with the least doc_id.

    One row per input row. Null texts count as empty, null ids are the last to
    be kept, of repeated rows one stays, other columns are ignored. An empty
    table gives no rows.
    """
    rows = _digests(docs).checkpoint()
    best = F.struct(
        (-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("nameless"), "doc_id", "row"
    )
    # A minimum of structs makes Spark aggregate by sorting: the runs stay in order.
    runs = [rows.groupBy("run", *DIGEST).agg(F.min(best).alias("best"), F.count("*").alias("size")).checkpoint()]
    last = rows.agg(F.coalesce(F.max("run"), F.lit(0))).first()[0]
    while last > 0:
        merged = runs[-1].groupBy(F.floor(F.col("run") / FAN_IN).cast("int").alias("run"), *DIGEST)
        runs.append(merged.agg(F.min("best").alias("best"), F.sum("size").alias("size")).checkpoint())
        last //= FAN_IN

    found = runs.pop()
    while runs:
        entries = runs.pop().select("run", *DIGEST, F.floor(F.col("run") / FAN_IN).cast("int").alias("into"))
        found = entries.join(found.withColumnRenamed("run", "into"), ["into", *DIGEST]).drop("into")
    return rows.select("run", *DIGEST, "row", "doc_id").join(found, ["run", *DIGEST]).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )
