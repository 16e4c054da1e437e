"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _towards_minimum(pairs: DataFrame, keep_larger: bool) -> DataFrame:
    """Link every node's neighbours to the least among them and the node.

    `pairs` lists each neighbour `v` once per node `u`. With `keep_larger`
    only neighbours above `u` are linked anew.
    """
    least = pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    links = pairs.where("v > u") if keep_larger else pairs
    relinked = links.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    if not keep_larger:
        relinked = relinked.union(least.select("u", F.col("m").alias("v")))
    return relinked.where("u != v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Least reachable node of every linked node: (node, root).

    `links` has two columns of one ordered type; their order, repeats and
    self-links do not matter, rows with a null are ignored. Alternates between
    linking larger neighbours and smaller neighbours of every node to the
    least one; each round shortens paths, and the rounds grow with the
    logarithm of the longest. Links stay distributed; each round is kept with
    `checkpoint()`, so a lost executor costs one round at most.
    """
    a, b = links.columns
    stars = (
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(f"`{a}` is not null and `{b}` is not null and `{a}` != `{b}`")
        .distinct()
        .checkpoint()
    )

    def state(frame: DataFrame):
        return tuple(frame.select(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())

    before = None
    while (now := state(stars)) != before:
        before = now
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _towards_minimum(both, keep_larger=True)
        stars = _towards_minimum(large, keep_larger=False).checkpoint()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        stars.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    )
