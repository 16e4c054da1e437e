"""Hard negatives: rows of another label that score nearly as high as a positive.

Anchors that lie near each other are joined by a spanning tree. For an anchor
c with parent p and a candidate x, the score c·x lies within |c - p| |x| of
p·x, so scores at the parent bound those at the child, and only candidates
whose bounds meet the anchor's window are scored again. Candidates come in
blocks, and every tree meets every block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalspan.llm.texts import ROWS_AT_ONCE, map_chunks

#: Candidates in a block. A task holds two bounds per candidate and anchor of a tree.
BLOCK_ROWS = 16_384
SCORES = "anchor_id long, positive_id long, positive_score long, other_id long, score long"


def _one_per_id(vectors: DataFrame) -> DataFrame:
    """Usable rows, one for each vec_id."""
    usable = vectors.select("vec_id", F.col("label").cast("long").alias("label"), "vector").where(
        "vec_id is not null and label is not null and vector is not null and not exists(vector, v -> v is null)"
    )
    return usable.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("least")).select("vec_id", "least.*")


def spanning_tree(points: np.ndarray) -> tuple[list[int], list[int], list[float]]:
    """Minimum spanning tree: order in which points join, their parents' places, edge lengths."""
    squares = (points**2).sum(axis=1)
    order, parents, edges = [0], [-1], [0.0]
    nearest, distance = np.zeros(len(points), int), np.full(len(points), np.inf)
    distance[0] = -1
    for _ in range(1, len(points)):
        new = order[-1]
        to_new = np.sqrt(np.maximum(squares + squares[new] - 2 * points @ points[new], 0))
        closer = to_new < distance
        nearest[closer], distance[closer] = len(order) - 1, to_new[closer]
        joining = int(np.where(distance < 0, np.inf, distance).argmin())
        order.append(joining)
        parents.append(int(nearest[joining]))
        edges.append(float(np.linalg.norm(points[joining] - points[order[parents[-1]]])))
        distance[joining] = -1
    return order, parents, edges


def _trees(anchors: DataFrame) -> DataFrame:
    """Anchors in trees of up to `ROWS_AT_ONCE`: tree, place, parent, edge, anchor_id, label, vector."""

    def start():
        def build(ids, labels, vectors, _):
            order, parents, edges = spanning_tree(np.array(vectors, float))
            return {
                "tree": [ids[0]] * len(ids), "place": range(len(ids)), "parent": parents, "edge": edges,
                "anchor_id": [ids[i] for i in order], "label": [labels[i] for i in order],
                "vector": [vectors[i] for i in order],
            }

        return build

    # Vectors with alike signs lie near each other; the id splits runs of equal ones.
    near = anchors.select("vec_id", "label", "vector", F.transform("vector", lambda v: v < 0).alias("signs"))
    return map_chunks(
        near.sort("signs", "vec_id"), start,
        "tree long, place int, parent int, edge double, anchor_id long, label long, vector array<long>",
    )


def _pack(block: pa.Table) -> pa.Table:
    """A block of candidates as one row, ordered by label and id."""
    block = block.sort_by([("label", "ascending"), ("vec_id", "ascending")]).combine_chunks()
    columns = {
        "block": [block["block"][0].as_py()],
        "ids": [block["vec_id"].to_numpy().tobytes()],
        "labels": [block["label"].to_numpy().tobytes()],
        "vectors": [pc.list_flatten(block["vector"]).to_numpy().tobytes()],
    }
    return pa.table({name: pa.array(v, pa.int64() if name == "block" else pa.binary()) for name, v in columns.items()})


class _Block:
    """Candidates of a block, with vectors in the smallest type that scores them exactly."""

    def __init__(self, ids: bytes, labels: bytes, vectors: bytes, anchors: np.ndarray):
        self.ids, self.labels = np.frombuffer(ids, np.int64), np.frombuffer(labels, np.int64)
        rows = np.frombuffer(vectors, np.int64).reshape(len(self.ids), -1)
        self.norms = np.sqrt((rows.astype(float) ** 2).sum(axis=1))
        largest = self.norms.max() * np.sqrt((anchors.astype(float) ** 2).sum(axis=1).max())
        self.type = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
        self.rows = rows.astype(self.type)
        self.rounding = 1e-3 + 1e-9 * largest  # bounds are doubles

    def scores(self, part: slice | np.ndarray, anchor: np.ndarray) -> np.ndarray:
        return (self.rows[part] @ anchor.astype(self.type)).astype(np.int64)

    def of_label(self, label: int) -> slice:
        return slice(*np.searchsorted(self.labels, [label, label + 1]))


def _first(k: int, scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Places of the k highest scores, ties by smaller id."""
    if len(scores) > k:
        among = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        among = np.arange(len(scores))
    return among[np.lexsort((ids[among], -scores[among]))][:k]


def _best_positives(k: int) -> Callable[[_Block, list[dict], np.ndarray], Iterator[tuple]]:
    """Finds each anchor's k best rows of its own label in a block."""

    def find(block: _Block, tree: list[dict], vectors: np.ndarray) -> Iterator[tuple]:
        for node, vector in zip(tree, vectors, strict=True):
            own = block.of_label(node["label"])
            ids, scores = block.ids[own], block.scores(own, vector)
            others = ids != node["anchor_id"]
            ids, scores = ids[others], scores[others]
            for i in _first(k, scores, ids):
                yield node["anchor_id"], None, None, int(ids[i]), int(scores[i])

    return find


def _best_negatives(k: int, low: int, high: int) -> Callable[[_Block, list[dict], np.ndarray], Iterator[tuple]]:
    """Finds, for each anchor and positive, the k best rows of other labels in the window."""

    def find(block: _Block, tree: list[dict], vectors: np.ndarray) -> Iterator[tuple]:
        bounds: list[tuple[np.ndarray, np.ndarray]] = []
        unknown = np.full(len(block.ids), np.inf)
        for node, vector in zip(tree, vectors, strict=True):
            below, above = bounds[node["parent"]] if bounds else (-unknown, unknown)
            reach = node["edge"] * block.norms + block.rounding
            below, above = below - reach, above + reach
            bounds.append((below, above))
            windows = [p for p in node["positives"] if low * p["score"] <= high * p["score"]]
            if not windows:
                continue
            floor = min(low * p["score"] for p in windows)
            ceiling = max(high * p["score"] for p in windows)
            meets = (100 * above >= floor) & (100 * below <= ceiling)
            # Most of a block is scored faster in place than picked out.
            again = slice(None) if meets.mean() > 0.5 else np.flatnonzero(meets)
            scores = block.scores(again, vector)
            if isinstance(again, slice):
                below = above = scores.astype(float)
            else:
                below[again] = above[again] = scores
            bounds[-1] = below, above
            fits = (block.labels[again] != node["label"]) & (100 * scores >= floor) & (100 * scores <= ceiling)
            scores, ids = scores[fits], block.ids[again][fits]
            for p in windows:
                inside = (100 * scores >= low * p["score"]) & (100 * scores <= high * p["score"])
                found, names = scores[inside], ids[inside]
                for i in _first(k, found, names):
                    yield node["anchor_id"], p["id"], p["score"], int(names[i]), int(found[i])

    return find


def _meet(blocks: DataFrame, trees: DataFrame, n_blocks: int, find: Callable) -> DataFrame:
    """Applies `find` to every tree and every block; a block serves one tree at a time."""
    sent = trees.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(f.split()[0], pa.int64()) for f in SCORES.split(", ")])
        for batch in batches:
            for i in range(batch.num_rows):
                ids, labels, vectors, tree = (batch[c][i].as_py() for c in ("ids", "labels", "vectors", "nodes"))
                points = np.array([node["vector"] for node in tree])
                rows = list(find(_Block(ids, labels, vectors, points), tree, points))
                columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=schema)

    return sent.join(blocks, "block").select("ids", "labels", "vectors", "nodes").mapInArrow(run, SCORES)


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 5,
                   low: int = 80, high: int = 100, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Each anchor's best positives and, for each of them, the best negatives in its window.

    `vectors` has vec_id, label (a whole number) and vector (`array<long>`);
    `is_anchor` is an SQL condition on vec_id and label. A row's score is its
    inner product with the anchor, a hundredfold of which must fit a long; ties
    go to the smaller vec_id. Positives are other rows of the anchor's label. Negatives
    have another label and score from `low` to `high` percent of the positive.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score.

    Rows with a null in vec_id, label, vector or one of its components take no
    part; of rows with one vec_id, the least label and vector count; short
    vectors are filled up with zeros; other columns are ignored. Anchors without
    positives, positives without negatives and empty tables give no rows.
    """
    rows = _one_per_id(vectors).checkpoint()
    n_rows, dims = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    n_blocks = max(1, -(-n_rows // block_rows))
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(dims) - F.size("vector"))
    rows = rows.withColumn("vector", F.concat("vector", zeros))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks))
    blocks = rows.withColumn("block", block).groupBy("block").applyInArrow(
        _pack, "block long, ids binary, labels binary, vectors binary"
    ).checkpoint()
    anchors = _trees(rows.where(is_anchor)).checkpoint()

    def packed(nodes: DataFrame, *more: str) -> DataFrame:
        node = F.struct("place", "parent", "edge", "anchor_id", "label", "vector", *more)
        return nodes.groupBy("tree").agg(F.array_sort(F.collect_list(node)).alias("nodes")).drop("tree")

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "other_id")
    chosen = (
        _meet(blocks, packed(anchors), n_blocks, _best_positives(positives))
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives)
        .groupBy("anchor_id").agg(F.collect_list(F.struct(F.col("other_id").alias("id"), "score")).alias("positives"))
    )
    windows = anchors.join(chosen, "anchor_id", "left").withColumn("positives", F.coalesce("positives", F.array()))
    in_window = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "other_id")
    return (
        _meet(blocks, packed(windows, "positives"), n_blocks, _best_negatives(negatives, low, high))
        .withColumn("rank", F.row_number().over(in_window)).where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score",
                F.col("score").alias("negative_score"))
    )
