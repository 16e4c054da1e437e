"""Chat formatting: keep the longest snapshots of logged chats, then render.

Chat logs often hold a conversation again after every turn. A hash of the
turns so far identifies each prefix; conversations whose whole is a prefix of
a longer one go, and the rest become training texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Adds `place` (from 1) and `p1`, `p2`, 128 bits that name the turns so far.

    Each turn is hashed with its place, so the running XOR depends on order.
    """
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = turns.withColumn("place", F.row_number().over(ordered))
    # Nulls are skipped by the hash, so they are marked.
    said = [F.col("place"), F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")]
    return placed.withColumns(
        {
            "p1": F.bit_xor(F.xxhash64(F.lit(1), *said)).over(so_far),
            "p2": F.bit_xor(F.xxhash64(F.lit(2), *said, F.lit(3))).over(so_far),
        }
    )


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """Ids and turn counts of conversations that no longer one starts with.

    Of equal conversations the one with the least conv_id stays. Repeated
    rows count once; turns are ordered by `turn`, ties by role and text; rows
    with a null conv_id are ignored. An empty table gives no rows.
    """
    turns = conversations.select("conv_id", "turn", "role", "text").where("conv_id is not null").distinct()
    prefixes = _with_prefix_hashes(turns).select("conv_id", "place", "p1", "p2").checkpoint()
    sizes = prefixes.groupBy("conv_id").agg(F.max("place").alias("n_turns"))
    ends = prefixes.join(sizes, "conv_id")
    whole = (
        ends.where("place = n_turns")
        .groupBy("n_turns", "p1", "p2")
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    )
    begun = ends.where("place < n_turns").select(F.col("place").alias("n_turns"), "p1", "p2").distinct()
    return whole.join(begun, ["n_turns", "p1", "p2"], "left_anti").select("conv_id", "n_turns", "n_copies")


def format_chats(conversations: DataFrame) -> DataFrame:
    """Training text of every maximal conversation: conv_id, n_turns, n_copies, text.

    A turn becomes `<|role|>`, a line end, its text and a line end; a null
    role or text counts as empty. `<|` within a role or text becomes `< |`, so
    that no user can write a turn of another role. `n_copies` counts equal conversations.
    """
    kept = maximal_conversations(conversations)
    turns = conversations.select("conv_id", "turn", "role", "text").distinct().join(kept, "conv_id")
    role, text = (F.replace(F.coalesce(c, F.lit("")), F.lit("<|"), F.lit("< |")) for c in ("role", "text"))
    said = F.concat(F.lit("<|"), role, F.lit("|>\n"), text, F.lit("\n"))
    in_order = F.array_sort(F.collect_list(F.struct("turn", "role", "text", said.alias("said"))))
    return turns.groupBy("conv_id", "n_turns", "n_copies").agg(
        F.array_join(F.transform(in_order, lambda t: t["said"]), "").alias("text")
    )
