"""Exact duplicates, hard negatives and the prefix trie against brute force.

All texts, vectors and chats here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitalspan.llm import exactdup, negatives, prefixes

DOCS = "doc_id long, text string, sha256 string, best string, run int"
VECTORS = "vec_id long, label int, vector array<long>, block string, tree int"
TURNS = "conv_id long, turn int, role string, text string, depth string, node int"


# ---- exact duplicates --------------------------------------------------------

@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(3)
    base = ["river maple", "river  maple", "rivermaple\n", None, "", " \t\r\n\x0b\x0c", "é🙂 x", "é🙂x", "a b", "a b", "word " * 20_000]
    rows = [(i, rng.choice(base)) for i in range(300)]
    return rows + [(7, rows[7][1]), (7, rows[7][1]), (None, "river maple"), (None, "alone"), (None, None)]


@pytest.mark.parametrize("fan_in", [2, 16])
def test_exact_duplicates_equal_brute_force(spark, texts, fan_in, monkeypatch):
    monkeypatch.setattr(exactdup, "FAN_IN", fan_in)
    docs = spark.createDataFrame([(i, t, "x", "y", 1) for i, t in texts], DOCS).repartition(9)
    got = exactdup.exact_duplicates(docs).collect()

    groups = defaultdict(list)
    for i, text in texts:
        bare = (text or "").translate(dict.fromkeys(map(ord, " \t\n\x0b\x0c\r")))
        groups[hashlib.sha256(bare.encode()).hexdigest()].append((-len(text or ""), i is None, i or 0))
    want = Counter()
    for digest, rows in groups.items():
        _, nameless, keep = min(rows)
        for _, none, i in rows:
            want[None if none else i, None if nameless else keep, len(rows), digest] += 1
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    kept = [r for r in got if r.kept]
    assert Counter(r.text_sha256 for r in kept) == Counter(dict.fromkeys(groups, 1))
    assert all(r.doc_id == r.keep_id for r in kept)


def test_exact_duplicates_of_an_empty_table(spark):
    assert exactdup.exact_duplicates(spark.createDataFrame([], DOCS)).count() == 0


# ---- hard negatives ----------------------------------------------------------

def vectors() -> list[tuple]:
    """Clusters of near copies, exact copies, ties, zeros, a negative-only row and odd rows."""
    rng = np.random.default_rng(4)
    centres = rng.integers(-200, 200, (6, 8))
    rows = [(i, int(rng.integers(3)), (centres[i % 6] + rng.integers(-3, 4, 8)).tolist()) for i in range(240)]
    rows += [(300 + i, i % 3, centres[0].tolist()) for i in range(30)]
    rows += [(400, 1, [0] * 8), (410, 2, [5, 5]), (420, 0, (-4 * centres[1]).tolist())]
    rows += [rows[10], (None, 1, [1] * 8), (430, None, [1] * 8), (440, 1, None), (450, 1, [1, None] * 4)]
    return rows


def brute_negatives(rows: list[tuple], k: int, low: int) -> set[tuple]:
    usable = {i: (label, np.array((v + [0] * 8)[:8])) for i, label, v in rows
              if i is not None and label is not None and v is not None and None not in v}
    found = set()
    for anchor in (i for i in usable if i % 10 == 0):
        label, vector = usable[anchor]
        ranked = sorted((-int(v @ vector), i, other) for i, (other, v) in usable.items())
        for score, positive, _ in [r for r in ranked if r[2] == label and r[1] != anchor][:k]:
            inside = [r for r in ranked if r[2] != label and low * -score <= 100 * -r[0] <= 100 * -score][:k]
            found |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(inside, 1)}
    return found


@pytest.mark.parametrize("block_rows", [50, 16_384])
def test_hard_negatives_equal_brute_force(spark, block_rows):
    rows = vectors()
    frame = spark.createDataFrame([(*r, "b", 1) for r in rows], VECTORS).repartition(3)
    got = negatives.hard_negatives(frame, "vec_id % 10 = 0", positives=3, negatives=3, low=80, block_rows=block_rows)
    assert {tuple(r) for r in got.collect()} == brute_negatives(rows, 3, 80)


@pytest.mark.parametrize("size", [1, 2**11, 2**24])
def test_scores_are_exact_at_any_size(spark, size):
    """Large components leave the range in which single or double precision is exact."""
    rows = [(i, i % 2, [size * (i + 1) + 1, size - i]) for i in range(12)]
    got = negatives.hard_negatives(spark.createDataFrame([(*r, "b", 1) for r in rows], VECTORS), "vec_id % 10 = 0", low=10)
    assert {tuple(r) for r in got.collect()} == brute_negatives(rows, 5, 10)


def test_bounds_leave_out_most_candidates():
    """Where anchors lie close together, few candidates are scored for all but the first."""
    rng = np.random.default_rng(2)
    rows = np.sort(rng.integers(-100, 100, (2000, 8)), axis=0)
    anchors = np.array([rows[1000] + rng.integers(-1, 2, 8) for _ in range(20)])
    block = negatives._Block(np.arange(2000).tobytes(), np.zeros(2000, int).tobytes(), rows.tobytes(), anchors)
    scored = []
    plain = block.scores
    block.scores = lambda part, a: scored.append(len(block.ids[part])) or plain(part, a)
    order, parents, edges = negatives.spanning_tree(anchors.astype(float))
    best = int((rows @ anchors[0]).max())
    tree = [{"anchor_id": i, "label": 1, "parent": p, "edge": e, "positives": [{"id": 0, "score": best}]}
            for i, p, e in zip(order, parents, edges)]
    list(negatives._best_negatives(5, 80, 100)(block, tree, anchors[order]))
    assert sum(scored[2:]) < 0.5 * 2000 * len(scored[2:])


def test_hard_negatives_of_an_empty_table(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], VECTORS), "true").count() == 0


# ---- prefix trie -------------------------------------------------------------

def brute_trie(chats: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in chats.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    kids = Counter(key[:-1] for key in members if key)
    leaves, saved = Counter(), Counter()
    for key, convs in members.items():
        cost = (len(convs) - 1) * len(key[-1][1].encode()) if key else 0
        for depth in range(len(key) + 1):
            leaves[key[:depth]] += not kids[key]
            saved[key[:depth]] += cost
    return {(min(m), len(k), min(members[k[:-1]]) if k else None, len(m), kids[k], leaves[k], saved[k]) for k, m in members.items()}


def chats() -> list[tuple]:
    """Shared first turns, copies, a deep chain, null and empty fields, ties and repeated rows."""
    rng = random.Random(8)
    rows = []
    for conv in range(60):
        rows += [(conv, t, "user" if t % 2 else "bot", f"said {rng.randint(0, 1)} é") for t in range(rng.randint(1, 7))]
    rows += [(conv, t, "user", f"step {t}") for conv in (100, 101) for t in range(90 if conv == 100 else 40)]
    rows += [(200, None, "user", "first"), (200, 1, None, None), (200, 1, "", ""), (200, 1, "a", "b"), (200, 1, "a", "b")]
    return rows + [(None, 1, "user", "lost")]


@pytest.mark.parametrize("stretch", [7, 1000])
def test_trie_equals_brute_force(spark, stretch, monkeypatch):
    monkeypatch.setattr(prefixes, "STRETCH", stretch)
    rows = chats()
    frame = spark.createDataFrame([(*r, "d", 1) for r in rows], TURNS).repartition(3)
    silent = spark.createDataFrame([(300,), (301,), (0,), (None,)], "conv_id long")
    trie, ends = prefixes.prefix_trie(frame, silent)

    by_conv = defaultdict(list, {300: [], 301: []})
    for conv, turn, role, text in rows:
        if conv is not None:
            by_conv[conv].append((turn is not None, turn or 0, role or "", text or ""))
    by_conv = {c: [t[2:] for t in sorted(turns)] for c, turns in by_conv.items()}
    assert {tuple(r) for r in trie.collect()} == brute_trie(by_conv)

    last = defaultdict(list)
    for conv in sorted(by_conv):
        last[tuple(by_conv[conv])].append(conv)
    first = {key: min(c for c, turns in by_conv.items() if tuple(turns[: len(key)]) == key) for key in last}
    want = {(first[k], len(k), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in last.items()}
    assert {tuple(r) for r in prefixes.listed_hashes(ends).collect()} == want


def test_contraction_takes_few_rounds_on_deep_chains(spark, monkeypatch):
    """A chain of 3000 nodes is gone after about as many rounds as its length has bits."""
    nodes = spark.range(3000).select(
        F.col("id").alias("node"), F.when(F.col("id") > 0, F.col("id") - 1).alias("parent"), F.col("id").alias("depth"),
        (F.col("id") == 2999).cast("long").alias("leaves"), F.lit(1).cast("long").alias("saved"),
    )
    rounds = []
    once = prefixes._contract
    monkeypatch.setattr(prefixes, "_contract", lambda *a: rounds.append(1) or once(*a))
    totals = {r.node: (r.leaves, r.saved) for r in prefixes.subtree_totals(nodes).collect()}
    assert totals == {i: (1, 3000 - i) for i in range(3000)}
    assert len(rounds) <= 16


def test_trie_of_no_conversations(spark):
    trie, ends = prefixes.prefix_trie(spark.createDataFrame([], TURNS))
    assert trie.count() == ends.count() == prefixes.listed_hashes(ends).count() == 0
