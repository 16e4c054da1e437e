"""The trie of conversation prefixes, with totals of every subtree.

A node stands for the turns that some conversations begin with. Totals are
found by parallel tree contraction: in every round leaves are raked into their
parents, and nodes with a single child are taken out of their chain, which
halves it. Once all are gone, the taken nodes come back in reverse order and
get their totals from their child. Deep chains thus need few rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalspan.operators.ordering import positions

#: Turns of a conversation over which one task runs its hashes.
STRETCH = 1_000
#: Depths are read bit by bit to choose the nodes that leave a chain.
DEPTH_BITS = 20


def _prefixes(turns: DataFrame) -> DataFrame:
    """Every conversation's prefixes: conv_id, depth, 128 bits for the turns so far and before."""
    said = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    placed = positions(said, "conv_id", [F.col("turn"), F.col("role"), F.col("text")], "depth")
    hashed = placed.select(
        "conv_id", "depth", F.octet_length("text").cast("long").alias("n_bytes"),
        F.xxhash64(F.lit(1), "depth", "role", "text").alias("h1"),
        F.xxhash64(F.lit(2), "text", "role", "depth").alias("h2"),
        F.floor((F.col("depth") - 1) / STRETCH).alias("stretch"),
    )
    # Running hashes of each stretch, then of the stretches before it.
    within = Window.partitionBy("conv_id", "stretch").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = hashed.groupBy("conv_id", "stretch").agg(F.bit_xor("h1").alias("s1"), F.bit_xor("h2").alias("s2")).select(
        "conv_id", "stretch",
        *[F.coalesce(F.bit_xor(f"s{i}").over(earlier), F.lit(0)).alias(f"b{i}") for i in (1, 2)],
    )
    running = hashed.withColumns({f"r{i}": F.bit_xor(f"h{i}").over(within) for i in (1, 2)})
    so_far = {f"p{i}": F.col(f"r{i}").bitwiseXOR(F.col(f"b{i}")) for i in (1, 2)}
    return running.join(before, ["conv_id", "stretch"]).withColumns(so_far).select(
        "conv_id", "depth", "n_bytes", "p1", "p2",
        F.col("p1").bitwiseXOR(F.col("h1")).alias("q1"), F.col("p2").bitwiseXOR(F.col("h2")).alias("q2"),
    )


def _contract(active: DataFrame, bit: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """One round: (raked leaves, nodes taken out of chains, the tree that is left).

    `up_leaves` and `up_saved` hold what was taken out between a node and its
    present parent.
    """
    kids = active.where("parent is not null").groupBy("parent").agg(F.count("*").alias("n_kids"), F.min("node").alias("kid"))
    counted = active.join(kids.withColumnRenamed("parent", "node"), "node", "left").checkpoint()
    leaves = counted.where("n_kids is null")
    inner = counted.where("n_kids is not null")
    # Of a node and its child, never both leave: the child could leave only if its own bit is set.
    leaving = f"n_kids = 1 and parent is not null and (shiftright(depth, {bit}) & 1) = 1"
    chained = inner.where(leaving).select(
        F.col("node").alias("above"), F.col("kid").alias("node"), F.col("parent").alias("grand"), "leaves", "saved",
        F.col("up_leaves").alias("above_leaves"), F.col("up_saved").alias("above_saved"),
    )
    taken = chained.join(
        inner.where(f"not ({leaving})").select(
            "node", F.col("up_leaves").alias("between_leaves"), F.col("up_saved").alias("between_saved")
        ),
        "node",
    ).checkpoint()

    none, zero = F.lit(None).cast("long"), F.lit(0).cast("long")

    def news(frame: DataFrame, node: str, parent=none, moved=none, depth=none, leaves=zero, saved=zero, up_leaves=zero,
             up_saved=zero, gone: bool = False) -> DataFrame:
        return frame.select(
            F.col(node).alias("node"), parent.alias("parent"), moved.alias("moved"), depth.alias("depth"),
            leaves.alias("leaves"), saved.alias("saved"), up_leaves.alias("up_leaves"), up_saved.alias("up_saved"),
            F.lit(gone).alias("gone"),
        )

    c = F.col
    left = (
        news(inner, "node", c("parent"), none, c("depth"), c("leaves"), c("saved"), c("up_leaves"), c("up_saved"))
        .union(news(leaves.where("parent is not null"), "parent",
                    leaves=c("leaves") + c("up_leaves"), saved=c("saved") + c("up_saved")))
        .union(news(taken, "node", moved=c("grand"), up_leaves=c("leaves") + c("above_leaves"),
                    up_saved=c("saved") + c("above_saved")))
        .union(news(taken, "above", gone=True))
        .groupBy("node").agg(
            F.coalesce(F.max("moved"), F.max("parent")).alias("parent"), F.max("depth").alias("depth"),
            *[F.sum(name).alias(name) for name in ("leaves", "saved", "up_leaves", "up_saved")],
            F.max("gone").alias("gone"),
        )
        .where("not gone").drop("gone")
    )
    return (
        leaves.select("node", "leaves", "saved"),
        taken.select(F.col("above").alias("node"), F.col("node").alias("child"),
                     *[(F.col(x) + F.col(f"between_{x}")).alias(x) for x in ("leaves", "saved")]),
        left.checkpoint(),
    )


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """Sums of `leaves` and `saved` over every subtree: (node, leaves, saved).

    `nodes` has long columns node, parent (null for roots), depth (greater than
    the parent's), leaves and saved. An empty table gives no rows.
    """
    active = nodes.select("node", "parent", "depth", "leaves", "saved", F.lit(0).cast("long").alias("up_leaves"),
                          F.lit(0).cast("long").alias("up_saved")).checkpoint()
    raked, rounds = [], []
    while not active.isEmpty():
        leaves, taken, active = _contract(active, len(rounds) % DEPTH_BITS)
        raked.append(leaves)
        rounds.append(taken)
    totals = nodes.select("node", "leaves", "saved").limit(0)
    for leaves, taken in zip(reversed(raked), reversed(rounds), strict=True):
        below = totals.union(leaves)
        back = taken.join(below.toDF("child", "child_leaves", "child_saved"), "child").select(
            "node", (F.col("leaves") + F.col("child_leaves")).alias("leaves"),
            (F.col("saved") + F.col("child_saved")).alias("saved"),
        )
        totals = below.union(back).checkpoint()
    return totals


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversation prefixes and where each conversation ends.

    `turns` has conv_id, turn, role and text; `conversations` lists conv_ids,
    for those without turns. The first result has one row per node: conv_id
    (its least member), depth, parent_conv_id (the parent's conv_id, null for
    the root), n_convs (members), n_children, n_leaves (childless nodes in its
    subtree) and saved_tokens: over its subtree, the UTF-8 bytes of each node's
    last text times its members beyond the first. The second has one row per
    conversation: conv_id, depth and node_conv_id, the conv_id of its last node.

    Turns are ordered by `turn`, nulls first, ties by role and text; a null
    role or text counts as empty, a repeated row is a further turn; rows with
    a null conv_id are ignored, and so are other columns. Without conversations
    both results are empty.
    """
    prefixes = _prefixes(turns).checkpoint()
    everyone = turns.select("conv_id")
    if conversations is not None:
        everyone = everyone.union(conversations.select("conv_id"))
    root = everyone.where("conv_id is not null").distinct().select(
        "conv_id", *[F.lit(0).cast("long").alias(c) for c in ("depth", "n_bytes", "p1", "p2")],
        F.lit(None).cast("long").alias("q1"), F.lit(None).cast("long").alias("q2"),
    )
    members = prefixes.union(root).checkpoint()
    key = ["depth", "p1", "p2"]
    nodes = (
        members.groupBy(*key)
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
             *[F.max(c).alias(c) for c in ("n_bytes", "q1", "q2")])
        .withColumn("node", F.monotonically_increasing_id())
        .checkpoint()
    )
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("p1").alias("q1"), F.col("p2").alias("q2"),
                           F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    linked = nodes.join(parents, ["depth", "q1", "q2"], "left").checkpoint()
    kids = linked.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    linked = linked.join(kids, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    totals = subtree_totals(linked.select(
        "node", "parent", "depth", (F.col("n_children") == 0).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved"),
    ))
    trie = linked.join(totals, "node").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"),
    )
    last = members.groupBy("conv_id").agg(F.max_by(F.struct("p1", "p2"), "depth").alias("last"), F.max("depth").alias("depth"))
    ends = last.select("conv_id", "depth", "last.*").join(
        nodes.select(*key, F.col("conv_id").alias("node_conv_id")), key
    )
    return trie, ends.select("conv_id", "depth", "node_conv_id")


def listed_hashes(ends: DataFrame) -> DataFrame:
    """SHA-256 of the conv_ids that end at each node: (conv_id, depth, ends_sha256).

    The ids are listed as decimals in ascending order, with commas between
    them. They stream through the hash, so a node may have any number.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        for batch in batches:
            done = []
            for owner, depth, conv in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if (owner, depth) == node:
                    sha.update(b",%d" % conv)
                    continue
                if node:
                    done.append((*node, sha.hexdigest()))
                node, sha = (owner, depth), hashlib.sha256(b"%d" % conv)
            yield _hash_rows(done)
        yield _hash_rows([(*node, sha.hexdigest())] if node else [])

    return (
        ends.select("node_conv_id", "depth", "conv_id").repartition("node_conv_id", "depth")
        .sortWithinPartitions("node_conv_id", "depth", "conv_id")
        .mapInArrow(run, "conv_id long, depth long, ends_sha256 string")
    )


def _hash_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)],
        names=["conv_id", "depth", "ends_sha256"],
    )
